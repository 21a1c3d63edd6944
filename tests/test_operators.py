"""Test the general-purpose operators against brute-force results."""

import itertools
import math
import random
import statistics
from collections import defaultdict
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql.functions import desc, expr, spark_partition_id

from firmbook.operators import joins, quantiles
from firmbook.operators.dedupe import keep_max_per_key, keep_min_per_key
from firmbook.operators.neighbours import nearest_neighbours
from firmbook.operators.numbering import number_rows, top_per_group
from firmbook.operators.periods import month_over_month
from firmbook.operators.sampling import draw, sample_key_fraction
from firmbook.operators.similarity import find_similar_texts
from firmbook.session import configured
from tests.support import (
    NO_COALESCE_CONF,
    SKEW_JOIN_CONF,
    get_final_plan,
    make_df,
    collect_sorted_tuples,
)


def test_dedupe_compares_whole_rows_with_nulls_first(spark):
    df = make_df(
        spark,
        "a string, k int, b int",
        (None, 1, 9),
        ("", 1, 2),
        ("", 1, None),
        ("x", None, 1),
    )
    assert collect_sorted_tuples(keep_max_per_key(df, ["k"])) == [
        ("", 1, 2),
        ("x", None, 1),
    ]
    assert collect_sorted_tuples(keep_max_per_key(df, ["k"], by=["b"])) == [
        ("x", None, 1),
        (None, 1, 9),
    ]
    assert collect_sorted_tuples(keep_min_per_key(df, ["k"])) == [
        ("x", None, 1),
        (None, 1, 9),
    ]


def test_join_aggregates_enables_skew_join_optimization(spark):
    skewed_df = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS k", "id"
    )
    counts_df = spark.range(60_000).groupBy(expr("id % 50000 AS k")).count()
    with configured(spark, SKEW_JOIN_CONF):
        assert "skew=true" not in get_final_plan(skewed_df.join(counts_df, "k", "left"))
        assert "skew=true" in get_final_plan(
            joins.join_aggregates(skewed_df, counts_df, "k")
        )


def test_left_join_skewed_duplicates_matches_plain_left_join(spark, monkeypatch):
    monkeypatch.setattr(joins, "COPIES_PER_RUN", 7)
    left_df = make_df(
        spark, "k bigint, n string", (0, "a"), (0, "b"), (1, "c"), (None, "d"), (3, "e")
    )
    skewed_df = spark.range(90).selectExpr(
        "if(id % 3 = 0, 0, id) AS k", "nullif(id % 2, 0) AS v"
    )
    expected = collect_sorted_tuples(left_df.join(skewed_df, "k", "left"))
    assert (
        collect_sorted_tuples(
            joins.left_join_skewed_duplicates(left_df, skewed_df, "k")
        )
        == expected
    )


def test_hot_key_duplicates_are_spread_across_partitions(spark):
    left_df = spark.range(10).toDF("k")
    skewed_df = spark.range(900_000).selectExpr(
        "if(id % 3 = 0, 0, id) AS k", "'same' AS v"
    )
    joined_df = joins.left_join_skewed_duplicates(left_df, skewed_df, "k")
    partition_sizes = [
        count for _, count in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 300_009
    assert max(partition_sizes) < 100_000


def test_key_filter_applies_only_within_broadcast_limit(spark, monkeypatch):
    df, keys_df = spark.range(100), spark.range(5)
    assert joins.KeyFilter(keys_df, "id")(df, "id").count() == 5
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 4)
    assert joins.KeyFilter(keys_df, "id")(df, "id") is df


def test_quantiles_are_exact(spark):
    rng = random.Random(1)
    groups = {
        None: [
            Decimal(rng.randrange(-500, 10 ** rng.randrange(1, 9))) / 100
            for _ in range(801)
        ],
        "copies": [Decimal(1000)] * 300 + [Decimal("1000.01")] * 300,
        "huge": [
            Decimal("9999999999999999.99"),
            Decimal("9999999999999999.97"),
            Decimal(0),
        ],
        "single": [Decimal(7)],
    }
    values = [(key, value) for key, group in groups.items() for value in [*group, None]]
    df = make_df(spark, "k string, v decimal(18,2)", *values, ("empty", None))
    medians = dict(quantiles.medians(df, ["k"], "v").collect())
    assert medians == {
        key: float(statistics.median(group)) for key, group in groups.items()
    }
    for key, size, *actual in quantiles.percentiles(
        df, ["k"], "v", (0, 25, 99)
    ).collect():
        sorted_values = sorted(groups[key])
        assert size == len(sorted_values)
        assert actual == [
            sorted_values[max(math.ceil(size * p / 100), 1) - 1] for p in (0, 25, 99)
        ]


def test_row_numbers_are_consecutive_across_files_and_ties(spark, monkeypatch):
    monkeypatch.setattr("firmbook.operators.numbering.COPIES_PER_RUN", 100)
    df = spark.range(5000).selectExpr("if(id % 3 = 0, 7, nullif(id * 31 % 97, 5)) AS v")
    with configured(
        spark, NO_COALESCE_CONF | {"spark.sql.files.maxRecordsPerFile": "4"}
    ):
        numbered_rows = number_rows(df, [desc("v")], "n").collect()
    values = sorted(
        (row.v for row in df.collect()), key=lambda v: 1 if v is None else -v
    )
    assert numbered_rows == list(enumerate(values, 1))


def test_top_per_group_applies_partial_limit_before_shuffle(spark):
    top_df = top_per_group(
        spark.range(999).selectExpr("id % 2 AS k", "id"), ["k"], "id DESC", 1, "n"
    )
    assert collect_sorted_tuples(top_df) == [(0, 998, 1), (1, 997, 1)]
    assert "row_number(), 1, Partial" in get_final_plan(top_df)


def test_samples_have_exact_size_and_are_deterministic_per_seed(spark):
    df = spark.range(60_003).selectExpr("string(id % 20001) AS k")
    sample = collect_sorted_tuples(
        sample_key_fraction(df, "k", Fraction(1, 100), seed=1)
    )
    assert len(set(sample)) == len(sample) == 201
    assert 70 < sum(int(key) < 10_000 for (key,) in sample) < 130
    assert (
        collect_sorted_tuples(
            sample_key_fraction(df.repartition(5), "k", Fraction(1, 100), seed=1)
        )
        == sample
    )
    assert (
        len(
            set(
                collect_sorted_tuples(
                    sample_key_fraction(df, "k", Fraction(1, 100), seed=2)
                )
            )
            & set(sample)
        )
        < 15
    )
    assert sample_key_fraction(df.limit(0), "k", Fraction(1, 100), seed=1).isEmpty()


def test_sample_selects_lowest_key_hashes_regardless_of_sort_limit(spark, monkeypatch):
    df = spark.range(5000).selectExpr("string(id) AS k")
    expected = collect_sorted_tuples(df.orderBy(expr(draw("k", 7))).limit(1667))
    for max_sorted_keys in (1, 5000):
        monkeypatch.setattr(
            "firmbook.operators.sampling.MAX_SORTED_KEYS", max_sorted_keys
        )
        assert (
            collect_sorted_tuples(sample_key_fraction(df, "k", Fraction(1, 3), seed=7))
            == expected
        )


def test_month_over_month_returns_null_for_missing_months(spark):
    df = make_df(
        spark,
        "k string, mes string, v int",
        *[("a", "m1", 1), ("a", "m3", 3), ("b", "m1", 5), ("b", "m2", 6)],
    )
    assert collect_sorted_tuples(
        month_over_month(df, ["k"], "v", ["m1", "m2", "m3"])
    ) == [
        ("a", "m2", 1, None),
        ("a", "m3", None, 3),
        ("b", "m2", 5, 6),
        ("b", "m3", 6, None),
    ]


@pytest.mark.parametrize("threshold", [Fraction(3, 5), Fraction(4, 5)])
def test_find_similar_texts_matches_brute_force_jaccard(spark, threshold):
    rng = random.Random(2)
    texts = {"aaa", "aaaa", "abab", "baba", "ababa", "x🙂y🙂z🙂w", "x🙂y🙂z🙂w!"}
    for _ in range(60):
        base_text = "".join(rng.choices("abcdeç ", k=rng.choice([4, 12, 30, 200])))
        for _ in range(5):
            insert_pos = rng.randrange(len(base_text) + 1)
            texts.add(
                base_text[:insert_pos] + rng.choice("abz") + base_text[insert_pos:]
            )
    rows = [
        (block, text) for text in sorted(texts) for block in (1, rng.choice([1, 2]))
    ]

    expected = {}
    for (block, a), (other_block, b) in itertools.combinations(sorted(set(rows)), 2):
        x, y = ({text[i : i + 3] for i in range(len(text) - 2)} for text in (a, b))
        if block == other_block and Fraction(len(x & y), len(x | y)) >= threshold:
            expected[block, a, b] = len(x & y) / len(x | y)

    actual = find_similar_texts(
        make_df(spark, "block int, text string", *rows), threshold
    ).collect()
    assert len(actual) == len(expected) > 100
    assert {
        (block, *sorted((a, b))): similarity for block, a, b, similarity in actual
    } == expected


def test_nearest_neighbours_are_exact_across_arrow_batches_and_seed_chunks(
    spark, monkeypatch
):
    monkeypatch.setattr("firmbook.operators.neighbours.SEEDS_PER_SCAN", 3)
    rng = random.Random(3)
    points = {
        f"p{n:03}": (float(rng.randrange(6)), float(rng.randrange(20)))
        for n in range(300)
    }
    df = make_df(
        spark, "k string, x double, y double", *((k, *p) for k, p in points.items())
    )
    neighbours_by_seed = defaultdict(list)
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "37"}):
        nearest_df = nearest_neighbours(
            df.repartition(3), df.limit(5), "k", ["x", "y"], 4
        )
        for seed, _, neighbour, _ in sorted(nearest_df.collect()):
            neighbours_by_seed[seed].append(neighbour)
    assert len(neighbours_by_seed) == 5
    for seed, neighbours in neighbours_by_seed.items():
        candidates = sorted(
            (math.dist(points[seed], p), k) for k, p in points.items() if k != seed
        )
        assert neighbours == [key for _, key in candidates[:4]]
