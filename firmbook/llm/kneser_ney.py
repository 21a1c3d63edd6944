"""Interpolated modified Kneser-Ney models over UTF-8 bytes, one per language.

Spark counts n-grams over the whole corpus and estimates the discounts (Chen and Goodman, 1998),
without pruning. A model is a table of hashed keys and weights, which each task loads as two arrays
sorted by key. Byte-level models need no tokenizer or unknown token, and also support writing
systems without spaces.

An n-gram is encoded as an integer: a leading 1 bit that marks its length, followed by its bytes in
text order. The discounted probability (`share`) is keyed by the n-gram, and the backoff weight
(`leftover`) by its negated context:

    P(n-gram) = share + leftover * P(n-gram without its first byte).
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from firmbook.frames import exprs, register_module_by_value, union_all
from firmbook.llm.arrays import (
    find_sorted,
    uint64_windows,
    find_runs,
    value_counts,
    xxh64,
)
from firmbook.llm.texts import TextBatch, slice_batches
from firmbook.storage.workspace import Scratch

register_module_by_value(__name__)

ORDER = 5

# Each entry takes 12 bytes.
MAX_BROADCAST_ENTRIES = 8_000_000

# Target text size per chunk when the model is too large to broadcast and is joined instead.
CHUNK_BYTES = 32 << 20

# Per-row overhead added to the text size, so chunks of empty texts are also bounded.
_ROW_BYTES = 64

_SLICE_BYTES = 1 << 20
_ROW_BITS = 15

# Texts are left-padded with this byte, which never occurs in valid UTF-8.
_PADDING = b"\xff"


def _iter_ngram_slices(batch: pa.RecordBatch, order: int):
    """Yield (language, rows, n-grams, n-gram count per row) for each single-language slice.

    Each text has one n-gram per byte, plus one for a trailing newline.
    """
    for language in pc.unique(batch["lang"]).to_pylist():
        for rows in slice_batches(
            [batch.filter(pc.equal(batch["lang"], language))], _SLICE_BYTES
        ):
            raw = rows["text"].cast(pa.binary())
            texts = TextBatch(
                pc.binary_replace_slice(raw, 0, 0, _PADDING * (order - 1))
            )
            is_start = np.ones(len(texts.data), bool)
            is_start[(texts.offsets[1:, None] - np.arange(1, order)).ravel()] = False
            ngrams = (uint64_windows(texts.data).byteswap() >> (64 - 8 * order)) | (
                1 << 8 * order
            )
            yield language, rows, ngrams[is_start].view(np.int64), np.diff(
                texts.offsets
            ) - order + 1


def _to_lower_order(ngrams, order: int):
    """Drop the first byte of n-grams of length `order`. Accepts NumPy arrays or Spark columns."""
    return ngrams % 256 ** (order - 1) + 256 ** (order - 1)


def _keys(language: str, ngrams: np.ndarray) -> np.ndarray:
    """Compute lookup keys matching Spark's `xxhash64(gram) ^ xxhash64(lang)`."""
    starts = np.arange(len(ngrams)) * 8
    hashes = xxh64(ngrams.view(np.uint8), starts, starts + 8)
    return (hashes ^ xxhash.xxh64_intdigest(language.encode(), 42)).view(np.int64)


def _compute_adjusted_counts(
    docs: DataFrame, order: int, scratch: Scratch
) -> DataFrame:
    """Return the adjusted count `n` for each `lang`, `order` and `gram`.

    The highest order uses raw counts. Lower orders use continuation counts: the number of distinct
    preceding bytes.
    """

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            partial_counts = {}
            for language, _, ngrams, _ in _iter_ngram_slices(batch, order):
                partial_counts.setdefault(language, []).append(
                    pa.table(value_counts(ngrams), ["gram", "n"])
                )
            for language, parts in partial_counts.items():
                grouped = pa.concat_tables(parts).group_by("gram", use_threads=False)
                sums = grouped.aggregate([("n", "sum")]).rename_columns({"n_sum": "n"})
                yield from sums.append_column(
                    "lang", pa.repeat(language, len(sums))
                ).to_batches()

    counts = scratch.save(
        docs.select("lang", "text")
        .mapInArrow(count_ngrams, "gram bigint, n bigint, lang string")
        .groupBy("lang", "gram")
        .agg(expr("sum(n) AS n"))
    )
    counts_by_order = [counts.withColumn("order", lit(order))]
    for current_order in range(order, 1, -1):
        suffix = _to_lower_order(col("gram"), current_order).alias("gram")
        counts = counts.groupBy("lang", suffix).agg(expr("count(n) AS n"))
        counts_by_order.append(counts.withColumn("order", lit(current_order - 1)))
    return scratch.save(union_all(counts_by_order))


def _estimate_discounts(counts: DataFrame) -> DataFrame:
    """Estimate `discounts` for counts 1, 2 and 3+, falling back to 0.5, 1, 1.5 on sparse data."""
    counts_of_counts = counts.groupBy("lang", "order").agg(
        *exprs(*(f"count_if(n = {k}) AS n{k}" for k in (1, 2, 3, 4)))
    )
    estimates = ", ".join(
        f"{k} - {k + 1} * try_divide(n1, n1 + 2 * n2) * try_divide(n{k + 1}, n{k})"
        for k in (1, 2, 3)
    )
    fallback_expr = "(d, i) -> if(d > 0 AND d < i + 1, d, (i + 1) / 2)"
    return counts_of_counts.selectExpr(
        "lang", "order", f"transform(array({estimates}), {fallback_expr}) AS discounts"
    )


class KneserNeyModel(NamedTuple):
    """A materialized `key`/`weight` table with its entry count and n-gram order."""

    table: DataFrame
    entries: int
    order: int


def fit_kneser_ney(
    docs: DataFrame, scratch: Scratch, order: int = ORDER
) -> KneserNeyModel:
    """Fit one model per `lang` on the `text` column. Neither column may contain nulls."""
    if not 1 <= order <= 5:
        raise ValueError("order must be from 1 to 5")
    counts = _compute_adjusted_counts(docs, order, scratch)
    # A context has at most 256 continuations, which bounds the window partition size.
    context_window = "OVER (PARTITION BY lang, context)"
    table, metrics = scratch.save_measured(
        counts.join(scratch.save(_estimate_discounts(counts)), ["lang", "order"])
        .selectExpr(
            "lang",
            "gram",
            "n",
            "gram DIV 256 AS context",
            "discounts[least(n, 3) - 1] AS discount",
        )
        .selectExpr(
            "lang",
            "gram",
            f"(n - discount) / sum(n) {context_window} AS share",
            f"if(gram = min(gram) {context_window}, -context, NULL) AS negated_context",
            f"sum(discount) {context_window} / sum(n) {context_window} AS leftover",
        )
        .selectExpr(
            "lang", "stack(2, gram, share, negated_context, leftover) AS (gram, weight)"
        )
        .filter("gram IS NOT NULL")
        .selectExpr(
            "xxhash64(gram) ^ xxhash64(lang) AS key", "float(weight) AS weight"
        ),
        "count(*) AS entries",
    )
    return KneserNeyModel(table, metrics["entries"], order)


class HashArrays(NamedTuple):
    """An in-memory lookup table for all or part of a model: sorted keys and their weights."""

    keys: np.ndarray
    weights: np.ndarray
    order: int

    @classmethod
    def of(cls, table: pa.Table, order: int) -> "HashArrays":
        ordered = table.sort_by("key")
        return cls(
            ordered["key"].to_numpy(),
            np.append(ordered["weight"], np.float32(0)),
            order,
        )

    def _weights(self, language: str, ngrams: np.ndarray, default: float) -> np.ndarray:
        indices = find_sorted(self.keys, _keys(language, ngrams))
        return np.where(indices < 0, default, self.weights[indices].astype(float))

    def probabilities(
        self, language: str, ngrams: np.ndarray, order: int
    ) -> np.ndarray:
        """Return P(last byte | context) for each n-gram. `ngrams` must be sorted."""
        if order == 0:
            return np.full(len(ngrams), 1 / 256)
        suffixes, inverse = np.unique(
            _to_lower_order(ngrams, order), return_inverse=True
        )
        starts, lengths = find_runs(ngrams >> 8)
        backoff_weights = np.repeat(
            self._weights(language, -(ngrams[starts] >> 8), 1.0), lengths
        )
        lower_order_probs = self.probabilities(language, suffixes, order - 1)[inverse]
        return (
            self._weights(language, ngrams, 0.0) + backoff_weights * lower_order_probs
        )

    def scored(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Yield slices of the batch with a per-byte `perplexity` column appended."""
        for language, rows, ngrams, counts in _iter_ngram_slices(batch, self.order):
            occurrences = (ngrams << _ROW_BITS) | np.repeat(
                np.arange(len(rows)), counts
            )
            occurrences.sort()
            starts, lengths = find_runs(occurrences >> _ROW_BITS)
            neg_log_probs = -np.log(
                self.probabilities(
                    language, occurrences[starts] >> _ROW_BITS, self.order
                )
            )
            totals = np.bincount(
                occurrences & (2**_ROW_BITS - 1), np.repeat(neg_log_probs, lengths)
            )
            yield rows.append_column("perplexity", pa.array(np.exp(totals / counts)))


def _assign_chunks(docs: DataFrame, scratch: Scratch) -> DataFrame:
    """Add a `chunk` id. Each chunk has a single language, so it needs only one model's entries."""
    num_chunks = expr(
        f"1 + sum(octet_length(text) + {_ROW_BYTES}) DIV {CHUNK_BYTES} AS chunks"
    )
    bucket_expr = f"pmod(xxhash64({', '.join(docs.columns)}), chunks)"
    return docs.join(
        scratch.save(docs.groupBy("lang").agg(num_chunks)), "lang"
    ).selectExpr(*docs.columns, f"xxhash64(lang, {bucket_expr}) AS chunk")


def _get_required_keys(chunk: pa.Table, order: int) -> pa.Table:
    required_keys = np.empty(0, np.int64)
    for batch in chunk.to_batches():
        for language, _, ngrams, _ in _iter_ngram_slices(batch, order):
            keys = [required_keys]
            for length in range(order, 0, -1):
                ngrams, _ = value_counts(ngrams)
                keys += [_keys(language, ngrams), _keys(language, -(ngrams >> 8))]
                ngrams = _to_lower_order(ngrams, length)
            required_keys, _ = value_counts(np.concatenate(keys))
    return pa.table(
        {"user": pa.repeat(chunk["chunk"][0], len(required_keys)), "key": required_keys}
    )


def map_with_perplexity(
    docs: DataFrame,
    model: KneserNeyModel,
    postprocess: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    scratch: Scratch,
    max_broadcast_entries: int = MAX_BROADCAST_ENTRIES,
) -> DataFrame:
    """Score each `text` with the model for its `lang`, then apply `postprocess` to the result.

    `postprocess` receives batches with an added `perplexity` column. A model with at most
    `max_broadcast_entries` entries is broadcast. Otherwise, each chunk of documents is cogrouped
    with only the entries it needs.
    """
    order = model.order
    if model.entries <= max_broadcast_entries:
        full_model = HashArrays.of(model.table.toArrow(), order)
        broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(full_model))

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            arrays = HashArrays(*broadcast_model.value)
            return (
                postprocess(rows) for batch in batches for rows in arrays.scored(batch)
            )

        return docs.mapInArrow(score_batches, schema)

    def score_chunk(chunk: pa.Table, entries: pa.Table) -> pa.Table:
        arrays = HashArrays.of(entries, order)
        batches = chunk.drop_columns("chunk").to_batches()
        return pa.Table.from_batches(
            postprocess(rows) for b in batches for rows in arrays.scored(b)
        )

    chunked = _assign_chunks(docs, scratch).groupBy("chunk")
    required_keys = chunked.applyInArrow(
        lambda rows: _get_required_keys(rows, order), "user bigint, key bigint"
    )
    return chunked.cogroup(
        required_keys.join(model.table, "key").groupBy("user")
    ).applyInArrow(score_chunk, schema)
