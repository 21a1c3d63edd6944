"""Score documents for quality with histogram gradient-boosted trees over text statistics."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr, xxhash64

from firmbook.frames import register_module_by_value
from firmbook.llm.arrays import first_occurrence_indices
from firmbook.llm.boosting import Forest, fit_forest, sigmoid
from firmbook.llm.texts import Spans, TextBatch, to_list_array, sliced_udf

register_module_by_value(__name__)

MAX_TRAINING_ROWS = 50_000

# The fraction of a text's bytes in each class is used as a feature.
BYTE_CLASSES = {
    "lower_case": b"abcdefghijklmnopqrstuvwxyz",
    "upper_case": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digits": b"0123456789",
    "white_space": b" \t\n\v\f\r",
    "pauses": b".,;:",
    "exclamations": b"!?",
    "brackets": b"()[]{}<>",
    "symbols": b"#$%&*+=@\\^_|~",
    "non_ascii": bytes(range(128, 256)),
}


def _mean(spans: Spans, values: np.ndarray) -> np.ndarray:
    return np.bincount(spans.rows, values, len(spans.counts)) / np.maximum(
        spans.counts, 1
    )


def _byte_mask(values: np.ndarray, byte_class: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_class))[values]


def _byte_statistics(texts: TextBatch) -> dict[str, np.ndarray]:
    lengths = np.diff(texts.offsets)
    bin_indices = np.repeat(np.arange(len(texts)) * 256, lengths) + texts.data
    byte_freqs = (
        np.bincount(bin_indices, minlength=len(texts) * 256).reshape(-1, 256)
        / lengths[:, None]
    )
    return {
        "log_bytes": np.log(lengths),
        "byte_entropy": -(
            byte_freqs * np.log2(np.where(byte_freqs > 0, byte_freqs, 1))
        ).sum(axis=1),
    } | {
        name: byte_freqs[:, list(byte_class)].sum(axis=1)
        for name, byte_class in BYTE_CLASSES.items()
    }


def _word_statistics(texts: TextBatch) -> dict[str, np.ndarray]:
    words = texts.words()
    lengths = words.stops - words.starts
    indices = np.arange(len(words.starts))
    word_ids = first_occurrence_indices(words.rows, texts.hashes(words))
    prev_word_ids = np.where(
        indices == words.offsets[words.rows], -1, np.roll(word_ids, 1)
    )
    return {
        "word_length": _mean(words, lengths),
        "short_words": _mean(words, lengths <= 3),
        "long_words": _mean(words, lengths >= 15),
        "capitalized_words": _mean(
            words, _byte_mask(texts.data[words.starts], BYTE_CLASSES["upper_case"])
        ),
        "distinct_words": _mean(words, word_ids == indices),
        "word_concentration": _mean(words, np.bincount(word_ids)[word_ids] - 1)
        / (words.counts + 1),
        "doubled_words": _mean(words, word_ids == prev_word_ids),
        "repeated_pairs": _mean(
            words, first_occurrence_indices(word_ids, prev_word_ids) != indices
        ),
    }


def _line_statistics(texts: TextBatch) -> dict[str, np.ndarray]:
    lines = texts.lines()
    lengths = lines.stops - lines.starts
    is_duplicate = first_occurrence_indices(
        lines.rows, texts.codes(lines)
    ) != np.arange(len(lengths))
    return {
        "log_line_length": np.log1p(_mean(lines, lengths)),
        "repeated_lines": _mean(lines, is_duplicate & (lengths > 0)),
        "finished_lines": _mean(lines, _byte_mask(texts.data[lines.stops - 1], b'.?"')),
    }


def compute_document_statistics(column: pa.Array) -> np.ndarray:
    """Return a feature matrix with one row per document, computed over its full text."""
    texts = TextBatch(column)
    features = (
        _byte_statistics(texts) | _word_statistics(texts) | _line_statistics(texts)
    )
    return np.column_stack(list(features.values()))


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> Forest:
    """Train a model to predict `labels.quality` (0 or 1) from `docs.text`, joined on `doc_id`.

    At most `max_rows` labelled documents are sampled by a hash of their id. Label rows with nulls
    or no matching document are ignored. If a document has several labels, the minimum is used.
    With no labels, every text scores 0.5.
    """
    sampled_labels = (
        labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(expr("min(quality) AS label"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )

    def extract_features(column: pa.Array) -> pa.Array:
        features = compute_document_statistics(column)
        return to_list_array(
            np.full(len(features), features.shape[1]), features.ravel()
        )

    examples = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .withColumn("statistics", sliced_udf(extract_features, "array<double>")("text"))
        .groupBy("doc_id", "label")
        .agg(expr("min(statistics) AS statistics"))
        .toArrow()
        .sort_by("doc_id")
    )
    num_features = compute_document_statistics(pa.array([""])).shape[1]
    features = (
        examples["statistics"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, num_features)
    )
    targets = examples["label"].to_numpy()
    return fit_forest(
        features, targets, trees=80, depth=3, rate=0.15, feature_share=0.15
    )


def quality_score(model: Forest, text: Column | str = "text") -> Column:
    """Return the probability that a text is high quality. Null text is scored as empty."""

    def score_batch(column: pa.Array) -> pa.Array:
        return pa.array(sigmoid(model.margins(compute_document_statistics(column))))

    return sliced_udf(score_batch, "double")(text)
