"""Tests for versioned folders, upsert tables and the workspace."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from firmbook.storage.appends import AppendTable
from firmbook.storage.files import Folder
from firmbook.storage.upserts import ShardedTable, UpsertTable
from firmbook.storage.versions import VersionedFolder
from firmbook.storage.workspace import Scratch, get_workspace_root
from tests.support import (
    corrupt_parquet_except,
    get_final_plan,
    make_df,
    max_operator_output_rows,
    get_shard_dir,
    collect_sorted_tuples,
)


def test_failed_write_preserves_previous_version(spark, tmp_path):
    folder = VersionedFolder(spark, str(tmp_path))
    assert folder.read("id bigint").isEmpty()
    folder.write(spark.range(3), "first")
    with pytest.raises(Exception, match="on purpose"):
        folder.write(
            spark.range(9).filter("raise_error('on purpose') IS NULL"), "second"
        )
    assert folder.is_at("first")
    assert folder.read().count() == 3

    folder.write(spark.range(5), "second")
    assert folder.read().count() == 5


def test_version_label_does_not_allow_path_traversal(spark, tmp_path):
    folder = VersionedFolder(spark, str(tmp_path / "table"))
    label = "/../../a b*é"
    folder.write(spark.range(1), label)
    assert folder.is_at(label)
    assert folder.read().count() == 1
    assert len(list(tmp_path.glob("table/*/_SUCCESS"))) == 1


def test_upserts_match_dict_updates_across_compactions(spark, tmp_path):
    schema = "k int, v string"
    table = UpsertTable(spark, str(tmp_path), schema, ["k"], compact_every=2)
    expected = {}
    for step in range(6):
        expected_before = dict(expected)
        updates = {step: "new", step // 2: None, None: str(step)}
        table.upsert(make_df(spark, schema, *updates.items()), str(step))
        table.upsert(make_df(spark, schema, (99, "a repeat is ignored")), str(step))
        expected |= updates
        assert dict(table.read().collect()) == expected
        assert dict(table.read(before=str(step)).collect()) == expected_before
    assert len({Path(file).parent for file in table.read().inputFiles()}) <= 2


def test_append_compaction_does_not_rewrite_compacted_batches(spark, tmp_path):
    table = AppendTable(
        spark, str(tmp_path), "id bigint, odd bigint", "odd", compact_every=3
    )
    for step in range(7):
        table.append(
            spark.range(step, step + 1).selectExpr("id", "id % 2 AS odd"), str(step)
        )
    assert collect_sorted_tuples(table.read()) == [(n, n % 2) for n in range(7)]
    assert len({Path(file).parents[1] for file in table.read().inputFiles()}) == 3
    assert [merge.label for merge in table.merges.attempts()] == ["1-1-3", "1-4-6"]


def test_read_keys_prunes_shards_for_small_key_sets(spark, tmp_path):
    table = ShardedTable(spark, str(tmp_path), "k string, v string", ["k"])
    assert table.read_keys(make_df(spark, "k string", ("5",))).isEmpty()
    table.upsert(spark.range(900).selectExpr("string(id) AS k", "'old' AS v"), "a")
    table.upsert(
        spark.range(0, 900, 5).selectExpr("string(id) AS k", "'new' AS v"), "b"
    )
    bulk_result_df = table.read_keys(
        spark.range(500, 1000).selectExpr("string(id) AS k")
    )
    assert dict(bulk_result_df.groupBy("v").count().collect()) == {
        "old": 320,
        "new": 80,
    }

    corrupt_parquet_except(tmp_path, get_shard_dir(spark, "5"))
    single_key_df = make_df(spark, "k string", ("5",), ("5",), (None,))
    assert collect_sorted_tuples(table.read_keys(single_key_df)) == [("5", "new")]
    assert collect_sorted_tuples(table.read_keys(single_key_df, before="b")) == [
        ("5", "old")
    ]
    assert "EqualTo(k,5)" in get_final_plan(table.read_keys(single_key_df))


def test_sharded_upsert_evaluates_input_once(spark, tmp_path):
    row_counter = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(len(batch))
            yield batch

    table = ShardedTable(spark, str(tmp_path), "k string", ["k"])
    rows = [(None,), ("",), *((str(n),) for n in range(500))]
    table.upsert(
        make_df(spark, table.schema, *rows).mapInArrow(count_rows, table.schema), "a"
    )
    assert row_counter.value == len(rows)
    assert collect_sorted_tuples(table.read()) == sorted(rows, key=repr)


def test_skips_files_when_key_is_absent_but_within_min_max_range(spark, tmp_path):
    table = ShardedTable(spark, str(tmp_path), "k bigint", ["k"])
    table.upsert(spark.range(0, 8000, 2).toDF("k"), "a")
    result_df = table.read().filter("k = 4000").distinct()
    # Each of the sixteen files has about 250 rows.
    assert max_operator_output_rows(result_df) < 400
    assert collect_sorted_tuples(result_df) == [(4000,)]


@pytest.mark.parametrize("others", [0, 3, 400])
def test_read_keys_finds_keys_after_many_nulls_and_duplicates(spark, tmp_path, others):
    table = ShardedTable(spark, str(tmp_path), "k bigint", ["k"])
    table.upsert(spark.range(900).toDF("k"), "a")
    keys_df = make_df(spark, "k bigint", *[(None,), (899,)] * 3000, *zip(range(others)))
    assert sorted(collect_sorted_tuples(table.read_keys(keys_df))) == [
        *zip(range(others)),
        (899,),
    ]


def test_read_keys_with_allow_others_skips_join(spark, tmp_path):
    table = ShardedTable(spark, str(tmp_path), "k bigint, v string", ["k"])
    table.upsert(spark.range(50).selectExpr("id AS k", "'old' AS v"), "a")
    keys_df = make_df(spark, "k bigint", (5,), (5,), (None,), (77,))
    result_df = table.read_keys(keys_df, allow_others=True)
    assert collect_sorted_tuples(result_df) == [(5, "old")]
    assert "Join" not in get_final_plan(result_df)
    table.upsert(make_df(spark, table.schema, (5, "new")), "b")
    assert collect_sorted_tuples(table.read_keys(keys_df, allow_others=True)) == [
        (5, "new")
    ]


def test_write_text_overwrites_existing_file(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.write_text("note", "the first text")
    folder.write_text("note", "second")
    assert (folder.names(), folder.read_text("note")) == (["note"], "second")


def test_precedence_overrides_upsert_order(spark, tmp_path):
    schema = "k int, stamp int"
    table = UpsertTable(spark, str(tmp_path), schema, ["k"], precedence=["stamp"])
    table.upsert(make_df(spark, schema, (1, 5), (2, 5)), "a")
    table.upsert(make_df(spark, schema, (1, 4), (2, 6)), "b")
    assert collect_sorted_tuples(table.read()) == [(1, 5), (2, 6)]


def test_scratch_cleanup_deletes_only_unretained_data(spark):
    scratch = Scratch(spark, "test")
    stale_path = Path(urlparse(scratch.save(spark.range(1)).inputFiles()[0]).path)
    retained_df, metrics = scratch.save_measured(spark.range(4), "sum(id) AS total")
    scratch.keep_only(retained_df)
    assert (retained_df.count(), metrics, stale_path.exists()) == (
        4,
        {"total": 6},
        False,
    )


def test_workspace_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_spark = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert get_workspace_root(configured_spark) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_workspace_root(SimpleNamespace(sparkContext=context, conf={}))
