"""Reject documents that are too short, too repetitive, or perplexity outliers.

Unusually high perplexity under a language's model indicates noise or a different language.
Unusually low perplexity indicates padding, lists or boilerplate.

A model memorizes its training data, especially noise. Each language's documents are therefore
split into two folds by hash, and each fold is scored by the model trained on the other. Exact and
near duplicates share a fold and count as a single document in both training and the median.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from firmbook.frames import exprs, register_module_by_value
from firmbook.llm import kneser_ney
from firmbook.llm.arrays import (
    first_occurrence_indices,
    window_columns,
    merge_intervals,
)
from firmbook.llm.copies import band_hashes, find_group_representatives
from firmbook.llm.corpus import StepMaterializer
from firmbook.llm.language_id import UNDETERMINED
from firmbook.llm.texts import Spans, TextBatch, slice_batches

register_module_by_value(__name__)

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5

# Broadcast the cluster assignments for up to this many texts to avoid shuffling the corpus.
MAX_BROADCAST_TEXTS = 500_000

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_COUNTS_SCHEMA = ", ".join(f"{name} bigint" for name in COUNT_COLUMNS)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. A language's perplexity band is `lowest` to `highest` times its median."""

    min_words: int = 10
    max_repeat_percent: int = 20
    lowest: float = 0.7
    highest: float = 2.0
    max_symbol_percent: int = 10

    @property
    def base_failed(self) -> str:
        """SQL predicate over `COUNT_COLUMNS`: the document is too short or too repetitive."""
        too_repetitive = f"100 * n_repeat_words > {self.max_repeat_percent} * n_words"
        return f"(n_words < {self.min_words} OR {too_repetitive})"

    @property
    def plain(self) -> str:
        """SQL predicate over `COUNT_COLUMNS`: the document is eligible for model training."""
        within_symbol_limit = f"100 * n_symbols <= {self.max_symbol_percent} * n_words"
        return f"({within_symbol_limit} AND NOT {self.base_failed})"


DEFAULT_RULES = QualityRules()


def _count_repeated_words(texts: TextBatch, words: Spans) -> np.ndarray:
    """Count the words in each text that are covered by an n-gram repeated within that text."""
    rows = window_columns(words.rows, REPEAT_WINDOW)
    ngrams = window_columns(texts.codes(words), REPEAT_WINDOW)
    ngram_ids = first_occurrence_indices(rows[0] + rows[-1] * len(texts), *ngrams)
    starts = np.flatnonzero(
        (np.bincount(ngram_ids)[ngram_ids] > 1) & (rows[0] == rows[-1])
    )
    starts += rows[0][starts] << 32
    starts, stops = merge_intervals(starts, starts + REPEAT_WINDOW)
    return np.bincount(starts >> 32, stops - starts, len(texts)).astype(np.int64)


def _count_duplicate_lines(texts: TextBatch, words: Spans) -> np.ndarray:
    """Count the non-blank lines in each text that duplicate an earlier line."""
    lines = texts.lines()
    has_word = np.diff(np.searchsorted(words.starts, lines.stops), prepend=0) > 0
    is_duplicate = first_occurrence_indices(
        lines.rows, texts.codes(lines)
    ) != np.arange(len(lines.starts))
    return np.bincount(lines.rows[has_word & is_duplicate], minlength=len(texts))


def _compute_counts(texts: TextBatch, words: Spans) -> dict[str, np.ndarray]:
    word_bytes = np.bincount(words.rows, words.stops - words.starts, len(texts)).astype(
        np.int64
    )
    counts = (
        words.counts,
        word_bytes - texts.count((texts.data & 0xC0) == 0x80),
        texts.count(np.isin(np.arange(256), list(SYMBOLS))[texts.data]),
        _count_duplicate_lines(texts, words),
        _count_repeated_words(texts, words),
    )
    return dict(zip(COUNT_COLUMNS, counts, strict=True))


def _compute_batch_counts(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Replace the batch's `text` column with `COUNT_COLUMNS`."""
    texts = TextBatch(batch["text"])
    passthrough = {
        name: batch[name] for name in ("doc_id", "lang", "family", "perplexity")
    }
    return pa.record_batch(passthrough | _compute_counts(texts, texts.words()))


def _sketch_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
    texts = TextBatch(batch["text"])
    words = texts.words()
    passthrough = {name: batch[name] for name in ("lang", "digest", "half")}
    return pa.record_batch(
        passthrough
        | {"bands": band_hashes(texts, words)}
        | _compute_counts(texts, words)
    )


def _prepare_documents(docs: DataFrame) -> DataFrame:
    """Select `doc_id`, null-filled `lang` and `text`, their `digest`, and the fold (`half`)."""
    lang_expr = f"coalesce(string(lang), '{UNDETERMINED}') AS lang"
    return docs.selectExpr("doc_id", lang_expr, "nvl(text, '') AS text").selectExpr(
        "*", "xxhash64(lang, text) AS digest", "crc32(text) % 2 AS half"
    )


def _build_sketches(docs: DataFrame, usable_expr: str) -> DataFrame:
    """Build input for `find_group_representatives`; `usable_expr` is SQL over `COUNT_COLUMNS`."""
    sketches = _prepare_documents(docs).mapInArrow(
        lambda batches: map(_sketch_batch, slice_batches(batches)),
        f"lang string, digest bigint, half bigint, bands array<bigint>, {_COUNTS_SCHEMA}",
    )
    return sketches.withColumn("usable", expr(usable_expr)).drop(*COUNT_COLUMNS)


def _find_cluster_representatives(
    docs: DataFrame,
    rules: QualityRules,
    trusted: DataFrame | None,
    materializer: StepMaterializer,
) -> DataFrame:
    """Cluster scored and trusted texts together so that duplicates cannot leak across folds."""
    sketches = _build_sketches(docs, "false" if trusted else rules.plain)
    if trusted:
        sketches = sketches.unionByName(_build_sketches(trusted, "true"))
    representatives, metrics = materializer.save_measured(
        find_group_representatives(materializer.save(sketches), materializer),
        "count(*) AS texts",
    )
    materializer.keep_only(representatives)
    return (
        broadcast(representatives)
        if metrics["texts"] <= MAX_BROADCAST_TEXTS
        else representatives
    )


def _select_training_texts(docs: DataFrame, representatives: DataFrame) -> DataFrame:
    """Select one usable `text` per duplicate cluster, prefixing `lang` with the cluster's fold."""
    prepared_docs = _prepare_documents(docs)
    singleton_docs = prepared_docs.join(representatives, "digest", "left_anti")
    usable_representatives = representatives.filter(
        "digest = leader.digest AND NOT leader.unusable"
    )
    representative_docs = prepared_docs.join(
        usable_representatives, "digest", "left_semi"
    ).dropDuplicates(["digest"])
    return singleton_docs.unionByName(representative_docs).selectExpr(
        "half || lang AS lang", "text"
    )


def _prepare_scoring_rows(docs: DataFrame, representatives: DataFrame) -> DataFrame:
    """Add each row's cluster id (`family`) and prefix `lang` with the cluster's opposite fold."""
    clustered_docs = _prepare_documents(docs).join(representatives, "digest", "left")
    return clustered_docs.selectExpr(
        "doc_id",
        "(1 - coalesce(leader.half, half)) || lang AS lang",
        "coalesce(leader.digest, digest) AS family",
        "text",
    )


def _compute_perplexity_bands(scored: DataFrame, rules: QualityRules) -> DataFrame:
    """Compute each language's band from the median of per-cluster means over eligible rows."""
    # Rounding bounds the number of distinct values the median buffers, regardless of corpus size.
    mean_expr = "avg(round(1000 * ln(perplexity)))"
    cluster_means = scored.groupBy("lang", "family").agg(
        *exprs(
            f"round({mean_expr} FILTER (WHERE {rules.plain})) AS plain",
            f"round({mean_expr} FILTER (WHERE n_words > 0)) AS worded",
        )
    )
    return (
        cluster_means.groupBy("lang")
        .agg(expr("exp(coalesce(median(plain), median(worded)) / 1000) AS usual"))
        .selectExpr(
            "lang",
            f"usual * {rules.lowest} AS band_low",
            f"usual * {rules.highest} AS band_high",
        )
    )


def apply_rules(
    docs: DataFrame,
    rules: QualityRules = DEFAULT_RULES,
    trusted: DataFrame | None = None,
    order: int = kneser_ney.ORDER,
    max_broadcast_entries: int = kneser_ney.MAX_BROADCAST_ENTRIES,
) -> DataFrame:
    """Return `doc_id`, `COUNT_COLUMNS`, `base_failed`, `kept`, `perplexity` and its band per row.

    Training on low-quality text would make it score as normal, so the per-`lang` models and
    medians use the eligible documents: all that pass the base rule and the symbol limit. If
    `trusted` documents are given, the models are trained on all of those instead. Every row is
    scored.

    A cluster of exact or near duplicates counts once, contributing one text to the model and its
    mean to the median. If a language has no eligible documents, its median falls back to all
    documents that contain words.

    A null language is treated as a separate language. Null text is treated as empty and is
    therefore too short. Duplicate rows are preserved, band bounds are inclusive, and empty input
    produces empty output.
    """
    materializer = StepMaterializer(docs.sparkSession, "quality-rules")
    id_type = dict(docs.dtypes)["doc_id"]
    schema = f"doc_id {id_type}, lang string, family bigint, perplexity double, {_COUNTS_SCHEMA}"
    representatives = _find_cluster_representatives(docs, rules, trusted, materializer)
    model = kneser_ney.fit_kneser_ney(
        _select_training_texts(trusted or docs, representatives), materializer, order
    )
    scored = materializer.save(
        kneser_ney.map_with_perplexity(
            _prepare_scoring_rows(docs, representatives),
            model,
            _compute_batch_counts,
            schema,
            materializer,
            max_broadcast_entries,
        ).withColumn("lang", expr("substr(lang, 2)"))
    )
    bands = materializer.save(_compute_perplexity_bands(scored, rules))
    materializer.keep_only(scored, bands)
    return scored.join(bands, "lang").selectExpr(
        "doc_id",
        *COUNT_COLUMNS,
        f"{rules.base_failed} AS base_failed",
        f"NOT {rules.base_failed} AND (perplexity BETWEEN band_low AND band_high) IS TRUE AS kept",
        "perplexity",
        "band_low",
        "band_high",
    )
