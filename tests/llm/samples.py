"""Small synthetic corpora for the tests."""

import random

import pyarrow.parquet as pq

from tests.support import make_df

DOCS_SCHEMA = "doc_id bigint, text string"

# Names that collide with the operators' internal columns or variables.
CONFLICTING_COLUMNS = (
    "id",
    "variant",
    "spans",
    "start",
    "word",
    "score",
    "found",
    "wide",
    "items",
    "row",
)

EDGE_CASE_TEXTS = [None, "", " \t\r\n", "x", "\x00", "﻿Été 😀 中文", "İ ß ǅ"]


def generate_text(seed, num_words, vocab_size=5000):
    """Generate a text of random words, some with accented characters."""
    rng = random.Random(seed)
    return " ".join(
        f"{'wéz'[n % 3]}{n:x}" for n in rng.choices(range(vocab_size), k=num_words)
    )


def with_edge_case_rows(texts):
    """Assign IDs to the texts and append edge cases, a duplicate row and a row with a null ID."""
    rows = list(
        enumerate([*texts, *EDGE_CASE_TEXTS, generate_text("twice", 80)], start=-2)
    )
    return [*rows, rows[-1], (None, texts[0])]


def documents(spark, rows, schema=DOCS_SCHEMA):
    """Build a multi-partition DataFrame with extra columns to test for name collisions."""
    extra_columns = (f"'clash' AS {name}" for name in CONFLICTING_COLUMNS)
    return make_df(spark, schema, *rows).selectExpr("*", *extra_columns).coalesce(3)


def stored(data_dir, table, *columns):
    """Read the given columns of a sample table as tuples."""
    rows = pq.read_table(
        f"{data_dir}/{table}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row[column] for column in columns) for row in rows]


def normalize_corpus(rows):
    """Replace null texts with empty strings, deduplicate, and sort by ID with nulls last."""
    distinct_docs = {(doc_id, text or "") for doc_id, text in rows}
    return sorted(distinct_docs, key=lambda row: (row[0] is None, row[0]))


def sort_rows(rows):
    """Sort rows in the same order as `tests.support.collect_sorted_tuples`."""
    return sorted(rows, key=repr)
