"""Test the NumPy helpers and boosted trees against plain Python reference implementations."""

import numpy as np
import pyarrow as pa
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from firmbook.llm import arrays, exchange
from firmbook.llm.boosting import fit_forest
from firmbook.llm.texts import TextBatch, slice_batches
from tests.support import make_df

FAST_SETTINGS = settings(max_examples=60, deadline=None, database=None)


def test_xxh64_matches_reference_across_span_lengths():
    data = np.random.default_rng(0).integers(0, 256, 200, dtype=np.uint8)
    starts, stops = np.arange(90), 2 * np.arange(90)
    expected = [
        xxhash.xxh64_intdigest(data[n : 2 * n].tobytes(), 42) for n in range(90)
    ]
    assert arrays.xxh64(data, starts, stops).tolist() == expected


def test_first_occurrence_indices_handles_hash_collisions(monkeypatch):
    rows = np.random.default_rng(0).integers(0, 5, (300, 2))
    expected = [rows.tolist().index(row) for row in rows.tolist()]
    assert arrays.first_occurrence_indices(*rows.T).tolist() == expected
    monkeypatch.setattr(
        arrays, "mix", lambda *columns, seed: np.zeros(len(columns[0]), np.uint64)
    )
    assert arrays.first_occurrence_indices(*rows.T).tolist() == expected


@FAST_SETTINGS
@given(st.lists(st.tuples(st.integers(0, 40), st.integers(1, 6))))
def test_merged_intervals_preserve_coverage_and_are_disjoint(intervals):
    starts, lengths = np.array(intervals, np.int64).reshape(-1, 2).T
    merged_starts, merged_stops = arrays.merge_intervals(starts, starts + lengths)
    covered = np.flatnonzero(arrays.interval_mask(merged_starts, merged_stops, 50))
    assert set(covered) == {
        start + n for start, length in intervals for n in range(length)
    }
    assert (merged_starts[1:] > merged_stops[:-1]).all()


@FAST_SETTINGS
@given(st.lists(st.none() | st.text("aé \t\n\x0b\x1c\x85"), min_size=1))
def test_words_are_split_on_ascii_whitespace_only(values):
    texts = TextBatch(pa.array(["skipped", *values]).slice(1))
    words = texts.words()
    actual = [
        texts.data[a:b].tobytes()
        for a, b in zip(words.starts, words.stops, strict=True)
    ]
    expected = [(value or "").encode().split() for value in values]
    assert (actual, words.counts.tolist()) == (
        sum(expected, []),
        list(map(len, expected)),
    )


def test_slice_batches_preserves_texts():
    texts = ["a" * 5000, None, "", *["b" * 300] * 20]
    batches = list(slice_batches([pa.record_batch({"text": texts})], limit=1000))
    assert len(batches) > 5
    assert [text for batch in batches for text in batch["text"].to_pylist()] == texts


def test_pack_by_bucket_round_trips_with_one_row_per_bucket():
    values = np.random.default_rng(0).integers(-(2**63), 2**63 - 1, (2, 10_000))
    buckets = values[0] % 3000 * 2**40
    packed = pa.table(exchange.pack_by_bucket(buckets, *values))
    assert len(packed) == len(set(buckets)) > 2000
    unpacked = [
        (bucket, *record)
        for row_index, bucket in enumerate(packed["bucket"].to_pylist())
        for record in exchange.unpack_records(packed.slice(row_index, 1), 2).T.tolist()
    ]
    assert sorted(unpacked) == sorted(
        zip(buckets.tolist(), *values.tolist(), strict=True)
    )


def test_forest_learns_feature_interaction_and_sql_margins_match(spark):
    features = np.random.default_rng(0).normal(size=(3000, 3))
    labels = (features[:, 0] > 0.5) != (features[:, 1] > -0.3)
    forest = fit_forest(features[:2000], labels[:2000], trees=20, depth=3)
    margins = forest.margins(features[2000:])
    assert ((margins > 0) == labels[2000:]).mean() > 0.96
    holdout_df = make_df(
        spark, "a double, b double, c double", *features[2000:].tolist()
    )
    sql_margins = [
        row[0] for row in holdout_df.selectExpr(forest.margin_sql("abc")).collect()
    ]
    assert np.allclose(sql_margins, margins)
