"""Identify languages by rank-order profiles of character n-grams (Cavnar and Trenkle, 1994).

A profile ranks n-grams by descending frequency. Each text is assigned the language whose profile
has the smallest out-of-place distance (sum of rank differences) from the text's own profile.
"""

import unicodedata
from collections.abc import Iterator
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from firmbook.frames import register_module_by_value
from firmbook.llm.arrays import find_sorted, mix, concat_ranges, find_runs, value_counts
from firmbook.llm.texts import TextBatch, decode_code_points, sliced_udf, slice_batches

register_module_by_value(__name__)

UNDETERMINED = "und"

MAX_NGRAM_LENGTH = 3
LANGUAGE_PROFILE_SIZE = 1000
DOCUMENT_PROFILE_SIZE = 300

# Width of the n-gram hash. The higher bits hold the group id (language or document).
_NGRAM_BITS = 44
_NGRAM_MASK = 2**_NGRAM_BITS - 1

_SLICES_PER_AGGREGATION = 32


class LanguageProfiles(NamedTuple):
    """`ranks[i, j]` is the rank of `grams[i]` in the profile of `languages[j]`, or -1 if absent."""

    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray
    size: int


def _extract_letters(texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercase letter code points, with 0 as word separator, and their count per text."""
    code_points = decode_code_points(texts.data)
    lowercase_lookup = np.zeros(code_points.max() + 1, np.uint32)
    for code_point in np.flatnonzero(np.bincount(code_points)).tolist():
        if unicodedata.category(chr(code_point)).startswith("L"):
            lowercase_lookup[code_point] = ord(chr(code_point).lower()[0])
    letters = lowercase_lookup[code_points]
    keep_mask = (letters > 0) | np.roll(letters > 0, 1)
    text_ends = np.flatnonzero(code_points == 10)[texts.lines().offsets[1:] - 1]
    return letters[keep_mask], np.diff(np.cumsum(keep_mask)[text_ends], prepend=0)


def _count_ngrams(column: pa.Array, group_ids: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return sorted (group id, n-gram, count) arrays, given each text's group in `group_ids`.

    An n-gram may start or end with a word separator, but never spans two words.
    """
    letters, lengths = _extract_letters(TextBatch(column))
    group_bits = np.repeat(group_ids.astype(np.uint64) << _NGRAM_BITS, lengths)
    hashes, keys = mix(letters), []
    keys.append((group_bits | (hashes & _NGRAM_MASK))[letters > 0])
    within_word = np.ones(len(letters), bool)
    for lag in range(1, MAX_NGRAM_LENGTH):
        lagged_letters = np.roll(letters, lag)
        hashes = mix(hashes ^ lagged_letters)
        keys.append((group_bits | (hashes & _NGRAM_MASK))[within_word])
        within_word &= lagged_letters > 0
    unique_keys, counts = value_counts(np.concatenate(keys).view(np.int64))
    return unique_keys >> _NGRAM_BITS, unique_keys & _NGRAM_MASK, counts


def _count_ngrams_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def count_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        languages = batch["lang"].dictionary_encode()
        language_ids, ngrams, counts = _count_ngrams(
            batch["text"], languages.indices.to_numpy()
        )
        labels = languages.dictionary.take(language_ids)
        return pa.record_batch({"lang": labels, "gram": ngrams, "n": counts})

    for parts in batched(
        map(count_batch, slice_batches(batches)), _SLICES_PER_AGGREGATION
    ):
        grouped = pa.Table.from_batches(parts).group_by(
            ["lang", "gram"], use_threads=False
        )
        yield from grouped.aggregate([("n", "sum")]).rename_columns(
            {"n_sum": "n"}
        ).to_batches()


def fit_language_profiles(
    docs: DataFrame, size: int = LANGUAGE_PROFILE_SIZE
) -> LanguageProfiles:
    """Build a profile of the `size` most frequent n-grams in `text` for each `lang`.

    Rows with a null in either column are ignored, and duplicate rows are each counted. Frequency
    ties are broken by n-gram hash.
    """
    top_ngrams = (
        docs.selectExpr("CAST(lang AS string) AS lang", "text")
        .dropna()
        .mapInArrow(_count_ngrams_by_language, "lang string, gram bigint, n bigint")
        .groupBy("lang", "gram")
        .agg(expr("sum(n) AS n"))
        .selectExpr(
            "lang",
            "gram",
            "row_number() OVER (PARTITION BY lang ORDER BY n DESC, gram) AS place",
        )
        .filter(f"place <= {size}")
        .toArrow()
    )
    languages, columns = np.unique(top_ngrams["lang"].to_numpy(), return_inverse=True)
    ngrams, rows = np.unique(top_ngrams["gram"].to_numpy(), return_inverse=True)
    # The extra row represents out-of-vocabulary n-grams.
    ranks = np.full((len(ngrams) + 1, len(languages)), -1, np.int32)
    ranks[rows, columns] = top_ngrams["place"].to_numpy() - 1
    return LanguageProfiles(languages.tolist(), ngrams, ranks, size)


def _build_document_profiles(column: pa.Array, size: int) -> tuple[np.ndarray, ...]:
    """Return (row index, n-gram, rank) arrays for each text's `size` most frequent n-grams."""
    rows, ngrams, counts = _count_ngrams(column, np.arange(len(column)))
    order = np.argsort(rows * 2**32 - counts, kind="stable")
    starts, lengths = find_runs(rows)
    lengths = np.minimum(lengths, size)
    top_indices = order[concat_ranges(starts, lengths)]
    return (
        rows[top_indices],
        ngrams[top_indices],
        concat_ranges(np.zeros_like(starts), lengths),
    )


def identify_language(
    profiles: LanguageProfiles,
    text: Column | str = "text",
    size: int = DOCUMENT_PROFILE_SIZE,
) -> Column:
    """Return a struct column with the best-matching `lang` and its similarity `score`.

    Scores range from 0 (no shared n-grams) to 1 (identical ranks). Ties are broken by language
    name. The result is `und` with score 0 if the text is null or has no letters, or if `profiles`
    contains no languages.
    """
    labels = pa.array([*profiles.languages, UNDETERMINED])

    def predict_language(column: pa.Array) -> pa.Array:
        label_ids = np.full(len(column), len(labels) - 1)
        scores = np.zeros(len(column))
        rows, ngrams, doc_ranks = _build_document_profiles(
            column, min(size, profiles.size)
        )
        if len(rows) and profiles.languages:
            lang_ranks = profiles.ranks[find_sorted(profiles.grams, ngrams)]
            rank_diffs = np.where(
                lang_ranks < 0, profiles.size, np.abs(lang_ranks - doc_ranks[:, None])
            )
            starts, lengths = find_runs(rows)
            distances = np.add.reduceat(rank_diffs, starts)
            label_ids[rows[starts]] = distances.argmin(axis=1)
            scores[rows[starts]] = 1 - distances.min(axis=1) / (lengths * profiles.size)
        return pa.StructArray.from_arrays(
            [labels.take(label_ids), scores], ["lang", "score"]
        )

    return sliced_udf(predict_language, "lang string, score double")(text)
