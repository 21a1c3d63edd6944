"""Helpers for building small test inputs and comparing results."""

import math
from pathlib import Path

import duckdb

from firmbook import Tables
from firmbook.duckdb_sql import render_statement
from firmbook.frames import create_local_df
from firmbook.schemas import COLUMNS, FILE_NAME_MARKERS, raw_schema
from firmbook.storage.shards import NUM_SHARDS

# Disable partition coalescing so that small inputs span several tasks, as large ones would.
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}

# Make Spark treat small tables like large ones: no broadcast joins and a skew threshold of 10 KB.
SKEW_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}


def make_df(spark, schema, *rows):
    """Create a DataFrame from tuples whose values follow the DDL schema's column order."""
    column_names = create_local_df(spark, [], schema).columns
    return create_local_df(
        spark, (dict(zip(column_names, row, strict=True)) for row in rows), schema
    )


def make_raw_df(spark, table_name, *rows):
    """Create a raw table DataFrame from dicts, filling missing columns with null."""
    return create_local_df(spark, rows, raw_schema(table_name))


def make_raw_tables(spark, **rows):
    """Create raw tables from lists of dicts, leaving unspecified tables empty."""
    return Tables.from_frames(
        spark, **{name: make_raw_df(spark, name, *rows[name]) for name in rows}
    )


def records(df):
    """Collect a DataFrame's rows as dicts."""
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df):
    """Collect a DataFrame's rows as tuples, sorted by `repr` for a deterministic order."""
    return sorted((tuple(row.values()) for row in records(df)), key=repr)


def get_final_plan(df):
    """Execute a DataFrame and return its final physical plan after adaptive execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def max_operator_output_rows(df):
    """Execute a DataFrame and return the largest output row count of any operator in its plan."""

    def iter_row_counts(node):
        if node.nodeName().endswith("QueryStage"):
            yield from iter_row_counts(node.plan())
        if node.metrics().contains("numOutputRows"):
            yield node.metrics().apply("numOutputRows").value()
        for i in range(node.children().size()):
            yield from iter_row_counts(node.children().apply(i))

    df.collect()
    return max(iter_row_counts(df._jdf.queryExecution().executedPlan().executedPlan()))


def corrupt_parquet_except(root_dir, excluded_dir_name):
    """Corrupt Parquet files outside directories named `excluded_dir_name` so that reads fail."""
    files_to_corrupt = [
        file
        for file in Path(root_dir).rglob("*.parquet")
        if file.parent.name != excluded_dir_name
    ]
    assert files_to_corrupt
    for file in files_to_corrupt:
        file.write_bytes(b"damaged on purpose")


def get_shard_dir(spark, key):
    """Return the name of the shard directory that stores a string key."""
    return f"shard={evaluate(spark, f'pmod(xxhash64(x), {NUM_SHARDS})', [key])[0]}"


def duckdb_table(data_dir, sql):
    """Run a DuckDB query over the Parquet tables in `data_dir` and return an Arrow table."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for file in Path(data_dir).glob("*.parquet"):
            pattern = f"{file}/*.parquet" if file.is_dir() else str(file)
            connection.read_parquet(pattern).create_view(file.stem)
        return connection.sql(sql).to_arrow_table()


def duckdb_rows(data_dir, sql):
    """Return the result of `duckdb_table` as a list of dicts."""
    return duckdb_table(data_dir, sql).to_pylist()


def _normalize_rows(table):
    rows = [tuple(row.values()) for row in table.to_pylist()]
    return sorted(
        rows, key=lambda row: [str(v) for v in row if not isinstance(v, float)]
    )


def _values_match(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-11, abs_tol=1e-11)
    return actual == expected


def assert_same_table(actual, expected):
    """Assert that two Arrow tables have the same columns and rows, ignoring row order."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    for actual_row, expected_row in zip(
        _normalize_rows(actual), _normalize_rows(expected), strict=True
    ):
        assert all(map(_values_match, actual_row, expected_row)), (
            actual_row,
            expected_row,
        )


def assert_matches_sql(df, query_name, data_dir):
    """Assert that a DataFrame matches the result of the named DuckDB query."""
    assert_same_table(
        df.toArrow(), duckdb_table(data_dir, render_statement(query_name))
    )


def evaluate(spark, expression, values):
    """Evaluate a SQL expression for each value, supplied as the string column `x`."""
    df = make_df(spark, "x string", *((value,) for value in values))
    return [row[0] for row in df.selectExpr(expression).collect()]


def site(key, **columns):
    """Build a raw establishment row for a 14-character CNPJ, by default an active headquarters."""
    key_parts = {"cnpj_basico": key[:8], "cnpj_ordem": key[8:12], "cnpj_dv": key[12:]}
    return (
        key_parts
        | {"identificador_matriz_filial": "1", "situacao_cadastral": "02"}
        | columns
    )


def format_csv_record(table_name, row):
    """Format a dict as a CSV record for the given table, with every field quoted."""
    fields = (
        (row.get(column) or "").replace('"', '""') for column in COLUMNS[table_name]
    )
    return ";".join(f'"{field}"' for field in fields)


def write_file(path, *lines):
    """Write lines to a CP1252-encoded file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(f"{line}\n" for line in lines).encode("cp1252"))


def write_drop(drop_dir, **tables):
    """Write one CSV file per table from lists of dicts."""
    for table_name, rows in tables.items():
        write_file(
            drop_dir / f"K1.{FILE_NAME_MARKERS[table_name]}",
            *(format_csv_record(table_name, row) for row in rows),
        )


def get_file_mtimes(root_dir):
    """Map each file under `root_dir` to its modification time, for detecting rewrites."""
    return {
        file: file.stat().st_mtime_ns
        for file in Path(root_dir).rglob("*")
        if file.is_file()
    }
