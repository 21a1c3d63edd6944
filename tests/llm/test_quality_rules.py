"""Test the quality rules and their Kneser-Ney language model against the textbook formulas."""

import math
import random
import re
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest

from firmbook.llm import kneser_ney, quality_rules, queries
from firmbook.llm.quality_rules import COUNT_COLUMNS, apply_rules
from firmbook.storage.workspace import Scratch
from tests.llm.samples import documents, generate_text, stored, with_edge_case_rows
from tests.support import make_df, records

SCHEMA = "doc_id bigint, text string, lang string"


def reference_quality_counts(text):
    words = [word.decode() for word in text.encode().split()]
    lines = [line for line in text.encode().split(b"\n") if line.split()]
    windows = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    window_counts = Counter(windows)
    repeated_positions = {
        start + n
        for start, window in enumerate(windows)
        if window_counts[window] > 1
        for n in range(5)
    }
    num_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def count_char_ngrams(text, order):
    padded = b"\xff" * (order - 1) + text.encode() + b"\n"
    return Counter(
        padded[start : start + order] for start in range(len(padded) - order + 1)
    )


def reference_kneser_ney_model(counts):
    """Return a function that computes an n-gram's interpolated modified Kneser-Ney probability."""
    if not any(counts):
        return lambda ngram: 1 / 256
    lower_order_model = reference_kneser_ney_model(
        Counter(ngram[1:] for ngram in counts)
    )
    n, discounts = Counter(counts.values()), {0: 0}
    for k in (1, 2, 3):
        d = (
            k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
            if n[k] and n[1]
            else 0
        )
        discounts[k] = d if 0 < d < k else k / 2
    totals, backoff_mass = Counter(), Counter()
    for ngram, count in counts.items():
        totals[ngram[:-1]] += count
        backoff_mass[ngram[:-1]] += discounts[min(count, 3)]

    @cache
    def probability(ngram):
        context = ngram[:-1]
        backoff_prob = lower_order_model(ngram[1:])
        discounted_count = counts[ngram] - discounts[min(counts[ngram], 3)]
        if not totals[context]:
            return backoff_prob
        return (discounted_count + backoff_mass[context] * backoff_prob) / totals[
            context
        ]

    return probability


def passes_quality_rules(text):
    num_words, _, num_symbols, _, num_repeated = reference_quality_counts(text or "")
    return (
        num_words >= 10
        and 5 * num_repeated <= num_words
        and 10 * num_symbols <= num_words
    )


def assign_hash_split(text):
    return zlib.crc32((text or "").encode()) % 2


@pytest.mark.parametrize("broadcast_entries", [0, kneser_ney.MAX_BROADCAST_ENTRIES])
def test_counts_and_perplexities_match_reference_on_edge_cases(
    spark, monkeypatch, broadcast_entries
):
    monkeypatch.setattr(kneser_ney, "CHUNK_BYTES", 3000)
    monkeypatch.setattr(quality_rules, "MAX_BROADCAST_TEXTS", broadcast_entries)
    texts = [generate_text(n, 100, 300) for n in range(20)] + [
        generate_text("long", 60_000)
    ]
    texts += ["a\n\n \na\na\r\n<b> é#", "x " * 6, "a b c", "d e a b c", "d e a b c d e"]
    texts += [
        f"{generate_text(0, 5)} {generate_text(1, n)} {generate_text(0, 5)}"
        for n in (39, 40)
    ]
    texts += [generate_text(0, n) for n in (9, 10)]
    rows = [
        (n, text, ["xx", "yy", None][(n or 0) % 3])
        for n, text in with_edge_case_rows(texts)
    ]
    ngram_counts = defaultdict(Counter)
    for text, lang in {row[1:] for row in rows}:
        ngram_counts[lang, assign_hash_split(text)].update(
            count_char_ngrams(text, 5) if passes_quality_rules(text) else {}
        )
    models = {
        key: reference_kneser_ney_model(counts) for key, counts in ngram_counts.items()
    }

    docs = documents(spark, rows, SCHEMA)
    result = records(apply_rules(docs, max_broadcast_entries=broadcast_entries))
    assert len(result) == len(rows)
    inputs_by_id = {doc_id: (text or "", lang) for doc_id, text, lang in rows}
    for row in result:
        text, lang = inputs_by_id[row["doc_id"]]
        doc_ngrams, counts, model = (
            count_char_ngrams(text, 5),
            reference_quality_counts(text),
            models[lang, 1 - assign_hash_split(text)],
        )
        cross_entropy = (
            -sum(n * math.log(model(ngram)) for ngram, n in doc_ngrams.items())
            / doc_ngrams.total()
        )
        assert row["perplexity"] == pytest.approx(math.exp(cross_entropy), rel=1e-5)
        assert tuple(row[name] for name in COUNT_COLUMNS) == counts
        assert row["base_failed"] == (counts[0] < 10 or 5 * counts[4] > counts[0])
        assert not (row["base_failed"] and row["kept"])


def test_probabilities_sum_to_one_for_seen_and_unseen_contexts(spark):
    docs = make_df(spark, "lang string, text string", ("xx", generate_text(0, 2000)))
    model = kneser_ney.fit_kneser_ney(docs, Scratch(spark, "test"), order=3)
    arrays = kneser_ney.HashArrays.of(model.table.toArrow(), model.order)
    for context in (b" w", b"?w", b"??"):
        ngrams = int.from_bytes(b"\1" + context + b"\0") + np.arange(256)
        assert arrays.probabilities("xx", ngrams, 3).sum() == pytest.approx(1, rel=1e-5)


def test_rejects_documents_above_and_below_perplexity_band(spark, small_dir):
    # Synthetic cases: random noise, padding and a text labeled with the wrong language.
    rows = stored(small_dir, "documents", "doc_id", "text", "lang")
    rng = random.Random(0)
    noise = " ".join(
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(100)
    )
    padding, *training_padding = (
        " ".join("=" * n for n in range(20, end)) for end in range(50, 60)
    )
    german = next(text for _, text, lang in rows if lang == "de" and len(text) > 400)[
        :400
    ]
    synthetic_rows = [(-1, noise, "en"), (-2, padding, "en"), (-3, german, "fr")]
    # Near-duplicates are never used to score each other, so the model also needs shuffled padding.
    training_padding += [" ".join(rng.sample(padding.split(), 30)) for _ in range(9)]
    synthetic_rows += [(None, text, "en") for text in training_padding]
    result = apply_rules(documents(spark, rows + synthetic_rows, SCHEMA)).filter(
        "doc_id < 0"
    )
    flags_by_id = {
        row["doc_id"]: (
            row["base_failed"],
            row["kept"],
            row["perplexity"] > row["band_high"],
        )
        for row in records(result)
    }
    above_band = (False, False, True)
    below_band = (False, False, False)
    assert flags_by_id == {-1: above_band, -2: below_band, -3: above_band}


def test_model_trained_on_trusted_documents_rejects_frequent_junk(spark):
    clean = [(n, generate_text(n, 300, 200), "xx") for n in range(30)]
    junk = [(-1 - n, text.replace(" ", "$$$ "), lang) for n, text, lang in clean[:12]]
    trusted = make_df(spark, SCHEMA, *clean)
    result = apply_rules(documents(spark, clean + junk, SCHEMA), trusted=trusted)
    assert all(row["kept"] == (row["doc_id"] >= 0) for row in records(result))


def test_rejects_symbol_heavy_documents_even_when_in_majority(spark):
    # The junk documents are synthetic.
    clean = [(n, generate_text(n, 300, 200), "xx") for n in range(30)]
    junk = [
        (-n, generate_text(n, 300, 200).replace(" ", " ||| "), "xx")
        for n in range(30, 90)
    ]
    result = records(apply_rules(documents(spark, clean + junk, SCHEMA)))
    assert len(result) == 90
    assert all(row["kept"] == (row["doc_id"] >= 0) for row in result)


def make_text_variants(text, count):
    """Yield near-duplicates, each with one word replaced by a random word from the same text."""
    words, rng = text.split(), random.Random(0)
    for pos in rng.choices(range(len(words)), k=count):
        yield " ".join([*words[:pos], rng.choice(words), *words[pos + 1 :]])


def test_duplicates_do_not_skew_perplexity_band(spark, small_dir):
    rows = stored(small_dir, "documents", "doc_id", "text", "lang")
    labels = dict(stored(small_dir, "labels", "doc_id", "quality"))
    good_rows = [
        row for row in rows if labels.get(row[0]) == 1 and passes_quality_rules(row[1])
    ]
    base_texts = {
        lang: text for _, text, lang in good_rows if 60 < len(text.split()) < 300
    }
    # The duplicates and noise are synthetic. French near-duplicates make up a third of all rows.
    duplicates = [
        (text, "es")
        for text in make_text_variants(" ".join(base_texts["es"].split()[:15]), 300)
    ]
    duplicates += [(base_texts["de"], "de")] * 300
    noise = [
        (-1, text, "en") for text in make_text_variants(generate_text("noise", 100), 50)
    ]
    duplicates += [
        (text, "fr")
        for text in make_text_variants(
            base_texts["fr"], len(rows + duplicates + noise) // 2
        )
    ]
    rows += noise + [(None, *duplicate) for duplicate in duplicates]

    result = records(apply_rules(documents(spark, rows, SCHEMA)))
    assert len(result) == len(rows)
    retained_ids = {row["doc_id"] for row in result if row["kept"]}
    for language in ("fr", "es", "de", "en"):
        retained = [
            doc_id in retained_ids for doc_id, _, lang in good_rows if lang == language
        ]
        assert sum(retained) / len(retained) > 0.95
    assert all(
        row["perplexity"] > row["band_high"] for row in result if row["doc_id"] == -1
    )


def test_empty_input_returns_no_rows(spark):
    assert records(apply_rules(documents(spark, [], SCHEMA))) == []


def test_retains_high_quality_sample_documents(spark, small_dir):
    labels = dict(stored(small_dir, "labels", "doc_id", "quality"))
    rows = records(queries.quality_rules(spark, small_dir).filter("NOT base_failed"))
    retained = [row["kept"] for row in rows if labels.get(row["doc_id"]) == 1]
    assert sum(retained) / len(retained) > 0.98


def test_perplexity_band_rejects_low_quality_sample_documents(spark, small_dir):
    labels = dict(stored(small_dir, "labels", "doc_id", "quality"))
    rows = records(queries.quality_rules(spark, small_dir).filter("NOT base_failed"))
    rejected = [not row["kept"] for row in rows if labels.get(row["doc_id"]) == 0]
    assert sum(rejected) / len(rejected) > 0.9
