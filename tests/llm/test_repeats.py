"""Test suffix array and de Bruijn substring deduplication against brute-force window scans."""

import hashlib
import random
from collections import Counter
from itertools import groupby

import pytest

from firmbook.llm import de_bruijn, queries, suffix_array
from firmbook.llm.de_bruijn import remove_repeated_spans
from firmbook.llm.suffix_array import remove_earlier_seen
from tests.llm.samples import (
    documents,
    normalize_corpus,
    sort_rows,
    generate_text,
    stored,
    with_edge_case_rows,
)
from tests.support import collect_sorted_tuples


def outcome(units, starts, window):
    """Remove the windows at `starts` and return (original length, removed runs, retained units)."""
    removal_mask = bytearray(len(units))
    for start in starts:
        removal_mask[start : start + window] = b"\1" * window
    groups = [
        list(run)
        for is_removed, run in groupby(range(len(units)), removal_mask.__getitem__)
        if is_removed
    ]
    runs = [{"start": run[0], "stop": run[-1] + 1} for run in groups]
    return (
        len(units),
        runs,
        [unit for pos, unit in enumerate(units) if not removal_mask[pos]],
    )


def sliding_windows(units, window):
    return [units[start : start + window] for start in range(len(units) - window + 1)]


def reference_remove_seen_windows(rows, window):
    seen, results = set(), {}
    for doc_id, text in normalize_corpus(rows):
        starts = []
        for start, ngram in enumerate(sliding_windows(text.encode(), window)):
            starts += [start] * (ngram in seen)
            seen.add(ngram)
        length, runs, retained = outcome(text.encode(), starts, window)
        results[doc_id, text] = (doc_id, length, runs, bytes(retained))
    return sort_rows(results[doc_id, text or ""] for doc_id, text in rows)


def reference_remove_repeated_spans(rows, window):
    words = {row: tuple(row[1].encode().split()) for row in normalize_corpus(rows)}
    counts = Counter(
        ngram for units in words.values() for ngram in sliding_windows(units, window)
    )

    def build_expected_row(doc_id, text):
        units = words[doc_id, text or ""]
        starts = [
            start
            for start, ngram in enumerate(sliding_windows(units, window))
            if counts[ngram] > 1
        ]
        return doc_id, *outcome(units, starts, window)

    return sort_rows(build_expected_row(*row) for row in rows)


def collect_retained_words(result):
    return sort_rows(
        (*rest, retained.encode().split())
        for *rest, retained in collect_sorted_tuples(result)
    )


def make_rows_with_repeats():
    """Build rows with exact and near duplicates, near-threshold spans, periodic and long texts."""
    base = generate_text(1, 400)
    long_text = generate_text(2, 40_000)
    words = base.split()
    texts = [
        base,
        base,
        base.replace(words[200], "edit"),
        "\n\t".join(words[:90]),
        "ab " * 3000,
    ]
    texts += [
        f"{generate_text(n, 9)}#{base[300 : 300 + n]}%{generate_text(-n, 9)}"
        for n in range(88, 102)
    ]
    texts += [
        f"{generate_text(n, 3)} {' '.join(words[n : 2 * n])} {n}" for n in range(33, 38)
    ]
    texts += [
        long_text,
        f"intro {long_text[5000:]}",
        generate_text(3, 50) + " " + generate_text(3, 50),
    ]
    texts += [
        base[:60],
        base[60:120],
        *(f"{n} {base[:700]} {generate_text(n, 5)}" for n in range(200)),
    ]
    return with_edge_case_rows([*texts, "a" * 300_000])


def make_dense_repeat_rows(alphabet, separator):
    """Build random rows from a small alphabet so that repeats frequently overlap and branch."""
    rng = random.Random(0)
    return [
        (n, separator.join(rng.choices(alphabet, k=rng.randrange(300))))
        for n in range(150)
    ]


def test_removes_previously_seen_byte_spans(spark):
    rows = make_rows_with_repeats()
    result = remove_earlier_seen(documents(spark, rows), block_bytes=30_000)
    assert collect_sorted_tuples(result) == reference_remove_seen_windows(rows, 100)


@pytest.mark.parametrize("window", [7, 37])
def test_suffix_ranking_handles_dense_repeats_across_batches(
    spark, monkeypatch, window
):
    monkeypatch.setattr(suffix_array, "RECORDS_PER_BUCKET", 2000)
    monkeypatch.setattr(suffix_array, "MIN_WAVE_BYTES", 120_000)
    rows = make_dense_repeat_rows("aaaaaab", "")
    result = remove_earlier_seen(documents(spark, rows), window, block_bytes=4000)
    assert collect_sorted_tuples(result) == reference_remove_seen_windows(rows, window)


def test_removes_all_occurrences_of_repeated_word_spans(spark):
    rows = make_rows_with_repeats()
    result = remove_repeated_spans(documents(spark, rows), block_bytes=30_000)
    assert collect_retained_words(result) == reference_remove_repeated_spans(rows, 35)


def test_rebuilds_branching_graph_after_hash_collisions(spark, monkeypatch):
    original_edge_hashes = de_bruijn._edge_hashes

    def hash_with_initial_collisions(units, k, seed):
        return original_edge_hashes(units, k, seed) >> (0 if seed else 54)

    monkeypatch.setattr(de_bruijn, "_edge_hashes", hash_with_initial_collisions)
    rows = make_dense_repeat_rows(["a", "b", "é"], " ")
    result = remove_repeated_spans(documents(spark, rows), 11, block_bytes=8000)
    assert collect_retained_words(result) == reference_remove_repeated_spans(rows, 11)


def test_rows_with_same_id_and_different_text_are_distinct_documents(spark):
    rows = [(1, f"{generate_text(0, 40)} a"), (1, f"{generate_text(0, 40)} b")]
    assert sorted(
        row.kept for row in remove_repeated_spans(documents(spark, rows)).collect()
    ) == [
        " a",
        " b",
    ]
    retained_lengths = sorted(
        len(row.kept) for row in remove_earlier_seen(documents(spark, rows)).collect()
    )
    assert retained_lengths == [1, len(rows[0][1].encode())]


@pytest.mark.parametrize("remove", [remove_earlier_seen, remove_repeated_spans])
def test_empty_input_returns_no_rows(spark, remove):
    assert collect_sorted_tuples(remove(documents(spark, []))) == []


def test_sample_byte_summary_matches_reference(spark, tiny_dir):
    expected = reference_remove_seen_windows(
        stored(tiny_dir, "documents", "doc_id", "text"), 100
    )
    assert collect_sorted_tuples(
        queries.suffix_array_dedup(spark, tiny_dir)
    ) == sort_rows(
        (
            doc_id,
            length,
            length - len(retained),
            len(runs),
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, length, runs, retained in expected
    )


def test_sample_word_summary_matches_reference(spark, tiny_dir):
    expected = reference_remove_repeated_spans(
        stored(tiny_dir, "documents", "doc_id", "text"), 35
    )
    assert collect_sorted_tuples(queries.substring_dedup(spark, tiny_dir)) == sort_rows(
        (
            doc_id,
            length,
            length - len(retained),
            hashlib.sha256(b" ".join(retained)).hexdigest(),
        )
        for doc_id, length, _, retained in expected
    )
