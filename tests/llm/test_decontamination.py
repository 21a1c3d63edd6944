"""Test phrase and proximity search for benchmark passages against a brute-force scan."""

import hashlib
import re
from collections import defaultdict
from pathlib import Path
from urllib.parse import urlparse

import pytest

from firmbook.llm import queries
from firmbook.llm.decontamination import (
    extract_benchmark_phrases,
    build_index,
    find_contamination,
    search,
)
from firmbook.session import configured
from firmbook.storage.workspace import Scratch
from tests.llm.samples import (
    documents,
    sort_rows,
    generate_text,
    stored,
    with_edge_case_rows,
)
from tests.support import collect_sorted_tuples

ITEMS_SCHEMA = "item_id bigint, text string"


def tokenize(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def reference_contamination_scan(rows, items):
    item_ids_by_phrase = defaultdict(set)
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - 9, bool(words))):
            item_ids_by_phrase[words[start : start + 10]].add(item_id)
    lengths = set(map(len, item_ids_by_phrase))
    for doc_id, text in rows:
        words = tokenize(text)
        hits = set()
        matched_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if item_ids := item_ids_by_phrase.get(words[start : start + length]):
                    hits.update(range(start, start + length))
                    matched_ids |= item_ids
        yield doc_id, len(words), sorted(hits), sorted(matched_ids - {None})


def run_contamination_report(spark, rows, items):
    result = find_contamination(
        documents(spark, rows), documents(spark, items, ITEMS_SCHEMA)
    )
    return collect_sorted_tuples(result.drop("id", "variant"))


@pytest.mark.parametrize("broadcast_keys", [0, 1_000_000])
def test_windows_short_items_and_edge_cases_match_reference(
    spark, monkeypatch, broadcast_keys
):
    monkeypatch.setattr("firmbook.operators.joins.MAX_BROADCAST_KEYS", broadcast_keys)
    passage = generate_text(0, 30).split()
    items = [
        (1, " ".join(passage)),
        (2, " ".join(passage[5:17])),
        (3, "One"),
        (4, "two, Words"),
    ]
    items += [
        (5, "la " * 12),
        (6, None),
        (7, "?!"),
        (None, "no id here"),
        (4, "two words"),
    ]
    texts = [
        f"start {'-'.join(passage).replace('w', 'W')} end",
        " ".join(passage[:9]),
        " ".join(passage[20:]),
        " ".join(passage).upper(),
        " ".join([*passage[:5], "gap", *passage[5:14]]),
        "one_two\nWORDS two; no id here",
        "la " * 9,
        "la " * 5000,
        f"{generate_text(1, 60_000)} {' '.join(passage[3:16])}",
    ]
    rows = [*with_edge_case_rows(texts), (0, texts[0])]
    assert run_contamination_report(spark, rows, items) == sort_rows(
        reference_contamination_scan(rows, items)
    )


def test_proximity_search_matches_terms_within_slop(spark):
    texts = [
        "red green blue",
        "red and green blue",
        "red and so on and on green blue",
        "red blue",
    ]
    scratch = Scratch(spark, "test")
    index = build_index(documents(spark, enumerate(texts)), scratch)
    phrases = extract_benchmark_phrases(documents(spark, [(1, texts[0])], ITEMS_SCHEMA))
    assert collect_sorted_tuples(
        search(index, phrases, scratch, slop=1).select("id")
    ) == [(0,), (1,)]


def test_batched_search_finds_all_matches_in_multi_file_segments(spark, monkeypatch):
    monkeypatch.setattr("firmbook.llm.decontamination.DOCUMENTS_PER_WAVE", 12)
    items = [(n, generate_text(n, 12)) for n in range(3)]
    rows = [
        (n, f"{generate_text(-n, n)} {generate_text(n % 3, 9 + n % 4)} end")
        for n in range(1, 31)
    ] * 2
    docs = documents(spark, rows).repartition(6)
    with configured(spark, {"spark.sql.files.maxRecordsPerFile": "100"}):
        result = find_contamination(docs, documents(spark, items, ITEMS_SCHEMA))
    assert collect_sorted_tuples(result.drop("id", "variant")) == sort_rows(
        reference_contamination_scan(rows, items)
    )


def test_segment_filter_prunes_other_files(spark):
    docs = spark.range(4, numPartitions=4).selectExpr(
        "id AS doc_id", "'two words' AS text"
    )
    index = build_index(docs, Scratch(spark, "test"))
    segment = index.filter("id = 0").first().segment
    for file_uri in sorted(index.inputFiles())[1:]:
        Path(urlparse(file_uri).path).write_bytes(b"damaged on purpose")
    postings = index.filter(f"pmod(segment, 1000003) = {segment % 1000003}")
    assert collect_sorted_tuples(postings.select("id", "position")) == [
        (0, 0),
        (0, 1),
        (0, 2),
    ]


def test_duplicate_rows_do_not_cause_join_explosion(spark):
    text, num_copies = generate_text(0, 10), 50_000
    docs = spark.range(num_copies).selectExpr("7L AS doc_id", f"'{text}' AS text")
    result = find_contamination(docs, documents(spark, [(1, text)], ITEMS_SCHEMA))
    assert collect_sorted_tuples(result.groupBy("hits", "item_ids").count()) == [
        (list(range(10)), [1], num_copies)
    ]


def test_handles_empty_tables(spark):
    assert run_contamination_report(spark, [(1, "a b")], []) == [(1, 2, [], [])]
    assert run_contamination_report(spark, [], [(1, "a b")]) == []


def test_sample_summary_matches_reference(spark, small_dir):
    rows = stored(small_dir, "documents", "doc_id", "text")
    expected = []
    benchmark = stored(small_dir, "benchmark", "item_id", "text")
    for doc_id, length, hits, item_ids in reference_contamination_scan(rows, benchmark):
        digest = hashlib.sha256(
            ",".join(sorted(map(str, item_ids))).encode()
        ).hexdigest()
        expected.append((doc_id, length, len(hits), len(item_ids), digest, bool(hits)))
    assert any(row[-1] for row in expected)
    assert collect_sorted_tuples(
        queries.decontamination(spark, small_dir)
    ) == sort_rows(expected)
