"""Encode documents to SentencePiece ids and decode them, matching the model's tokenizer.

Text is split into words between any two characters that are never adjacent in a piece, so words
can be segmented independently. Each distinct word in the corpus is segmented once with the lattice.
The most frequent words are then broadcast, up to a size limit, and the rest are joined to the
documents that contain them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, make_valid_utf8, xxhash64
from sentencepiece import SentencePieceProcessor

from firmbook.frames import register_module_by_value
from firmbook.llm.arrays import (
    find_sorted,
    lengths_to_offsets,
    concat_ranges,
    value_counts,
    xxh64,
)
from firmbook.llm.corpus import (
    KEY_COLUMNS,
    KEY_SCHEMA,
    StepMaterializer,
    with_document_key,
)
from firmbook.llm.lattice import segment
from firmbook.llm.piece_model import SPACE_MARK, PieceModel
from firmbook.llm.texts import (
    to_binary_array,
    decode_code_points,
    flatten_bytes,
    to_list_array,
    sliced_udf,
    slice_batches,
)

register_module_by_value(__name__)

MAX_BROADCAST_BYTES = 128 << 20

# Lattice segmentation is quadratic in word length. Anything longer than this is not a natural
# language word and falls back to the SentencePiece library, which produces the same ids.
MAX_LATTICE_BYTES = 256

# Each word has a few dozen edges, and a task sorts the edges of all its words in memory.
_WORDS_PER_TASK = 25_000

_SLICE_BYTES = 1 << 21
_PAIR_BITS = 20
_IDS_TYPE = pa.list_(pa.int32())


class _Codec:
    """The model state that executors need to split, encode and decode text."""

    def __init__(self, model: PieceModel):
        self._pairs = np.array(sorted(model.joined_characters()), np.uint32).reshape(
            -1, 2
        )
        self._surfaces = pa.array(model.surfaces, pa.binary())
        self._adds_space = model.adds_space
        self._space_byte_id = model.byte_ids[ord(" ")]
        self._serialized = model.serialized_for_words()

    @staticmethod
    def _slots(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return ((left * 0x01000193 + right) * 0x9E3779B1) >> (32 - _PAIR_BITS)

    @cached_property
    def _separable(self) -> np.ndarray:
        """Lookup table of whether a character pair can be split, indexed by the pair's hash.

        A hash collision only leaves two words joined, which does not change the ids.
        """
        table = np.ones(1 << _PAIR_BITS, bool)
        table[self._slots(*self._pairs.T)] = False
        return table

    @cached_property
    def library(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._serialized)

    def words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts into words and return the flat word array and each text's offsets into it."""
        texts = pc.replace_substring(texts.cast(pa.string()), SPACE_MARK, " ")
        if self._adds_space:
            prefixed_texts = pc.binary_replace_slice(texts, 0, 0, " ")
            texts = pc.if_else(pc.equal(texts, ""), texts, prefixed_texts)
        data, offsets = flatten_bytes(texts)
        code_points = decode_code_points(data)
        is_word_start = np.ones(len(code_points), bool)
        is_word_start[1:] = self._separable[
            self._slots(code_points[:-1], code_points[1:])
        ]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-1][(data & 0xC0) != 0x80] = is_word_start
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        return to_binary_array(data, word_offsets).view(pa.string()), np.searchsorted(
            word_offsets, offsets
        )

    def decode(self, token_ids: pa.Array) -> pa.Array:
        """Decode lists of token ids to bytes, stripping the leading space added during encoding."""
        ids = token_ids.flatten().fill_null(-1).to_numpy()
        valid_ids = pa.array(ids, mask=(ids < 0) | (ids >= len(self._surfaces)))
        data, token_offsets = flatten_bytes(
            self._surfaces.take(valid_ids).fill_null(b"")
        )
        offsets = token_offsets[
            lengths_to_offsets(pc.list_value_length(token_ids).fill_null(0).to_numpy())
        ]
        texts = to_binary_array(data, offsets)
        has_dummy_prefix = np.zeros(len(token_ids), bool)
        if self._adds_space:
            non_empty_rows = np.flatnonzero(np.diff(offsets))
            first_ids = ids[
                np.searchsorted(token_offsets, offsets[non_empty_rows], "right") - 1
            ]
            is_space = data[offsets[non_empty_rows]] == ord(" ")
            has_dummy_prefix[non_empty_rows] = is_space & (
                first_ids != self._space_byte_id
            )
        return pc.if_else(
            has_dummy_prefix, pc.binary_replace_slice(texts, 0, 1, b""), texts
        )


class _Lexicon(NamedTuple):
    """Token id lookup table that maps the word hash `hashes[i]` to `ids[offsets[i]:offsets[i + 1]]`."""

    hashes: np.ndarray
    offsets: np.ndarray
    ids: np.ndarray

    def lookup(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids, or null if the word is not in the lexicon."""
        data, word_offsets = flatten_bytes(words)
        indices = find_sorted(
            self.hashes, xxh64(data, word_offsets[:-1], word_offsets[1:]).view(np.int64)
        )
        is_known = (indices >= 0) & ~_exceeds_lattice_limit(words)
        starts = self.offsets[indices]
        lengths = np.where(is_known, self.offsets[indices + 1] - starts, 0)
        token_ids = to_list_array(
            lengths, self.ids[concat_ranges(starts, lengths)].astype(np.int32)
        )
        return pa.ListArray.from_arrays(
            token_ids.offsets, token_ids.values, mask=pa.array(~is_known)
        )


def _exceeds_lattice_limit(words: pa.Array) -> np.ndarray:
    return pc.binary_length(words).to_numpy() > MAX_LATTICE_BYTES


def _count_words(
    batches: Iterator[pa.RecordBatch], codec: _Codec
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        word_chunks = [
            codec.words(chunk["text"])[0] for chunk in slice_batches([batch])
        ]
        words, counts = pc.value_counts(pa.chunked_array(word_chunks)).flatten()
        yield pa.record_batch({"word": words, "uses": counts}).filter(
            ~_exceeds_lattice_limit(words)
        )


def _segment_vocabulary(
    docs_df: DataFrame, model: PieceModel, codec: _Codec, materializer: StepMaterializer
):
    """Return each distinct `word` with its `hash`, `ids` and `tier` (integer log2 of its frequency).

    Words with colliding hashes get a null tier, so hash lookups on the remaining words are exact.
    """
    words_df, metrics = materializer.save_measured(
        docs_df.select("text")
        .mapInArrow(partial(_count_words, codec=codec), "word string, uses bigint")
        .groupBy("word")
        .agg(expr("int(log2(sum(uses))) AS tier")),
        "count(*) AS words",
    )
    parallelism = docs_df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(1 + metrics["words"] // _WORDS_PER_TASK, parallelism)
    hashed_df = (
        words_df.withColumn("hash", xxhash64("word"))
        .repartition(num_partitions, "hash")
        .selectExpr(
            "hash",
            "word",
            "if(count(*) OVER (PARTITION BY hash) = 1, tier, NULL) AS tier",
        )
    )
    return materializer.save(segment(hashed_df, model))


def _split_by_frequency(
    vocabulary_df: DataFrame, max_bytes: int
) -> tuple[_Lexicon, DataFrame | None]:
    """Return a lexicon of the highest tiers that fit in `max_bytes`, and the remaining words or None."""
    bytes_by_tier = dict(
        vocabulary_df.groupBy("tier").agg(expr("sum(12 + 4 * size(ids))")).collect()
    )
    tiers = sorted(bytes_by_tier.keys() - {None}, reverse=True)
    cumulative_bytes = np.cumsum([bytes_by_tier[tier] for tier in tiers])
    broadcast_tiers = tiers[: np.searchsorted(cumulative_bytes, max_bytes, "right")]
    is_frequent = coalesce(col("tier").isin(broadcast_tiers), lit(False))

    table = (
        vocabulary_df.filter(is_frequent)
        .select("hash", "ids")
        .orderBy("hash")
        .toArrow()
    )
    ids = pc.list_flatten(table["ids"])
    lexicon = _Lexicon(
        table["hash"].to_numpy(),
        lengths_to_offsets(pc.list_value_length(table["ids"]).to_numpy()).astype(
            np.int32
        ),
        ids.cast(
            pa.from_numpy_dtype(np.min_scalar_type(pc.max(ids).as_py() or 0))
        ).to_numpy(),
    )
    return lexicon, (
        vocabulary_df.filter(~is_frequent)
        if len(broadcast_tiers) < len(bytes_by_tier)
        else None
    )


def _find_missing_words(
    batches: Iterator[pa.RecordBatch], codec: _Codec, lexicon: Broadcast
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, _SLICE_BYTES):
        words, offsets = codec.words(batch["text"])
        words = words.dictionary_encode()
        is_missing = np.asarray(
            _Lexicon(*lexicon.value).lookup(words.dictionary).is_null()
        )
        codes = words.indices.to_numpy()
        positions = np.flatnonzero(
            (is_missing & ~_exceeds_lattice_limit(words.dictionary))[codes]
        )
        doc_word_pairs, _ = value_counts(
            ((np.searchsorted(offsets, positions, "right") - 1) << 32)
            + codes[positions]
        )
        doc_keys = batch.select(KEY_COLUMNS).take(doc_word_pairs >> 32)
        yield doc_keys.append_column(
            "word", words.dictionary.take(doc_word_pairs & 0xFFFFFFFF)
        )


def _look_up_ids(
    words: pa.Array, batch: pa.RecordBatch, codec: _Codec, lexicon: _Lexicon
) -> pa.Array:
    """Look up token ids for distinct words in the lexicon or the rare words joined to the batch.

    Words over the lattice limit are encoded by the SentencePiece library.
    """
    sources = [lexicon.lookup(words)]
    if "rare" in batch.column_names:
        rare_words, rare_ids = batch["rare"].flatten().flatten()
        sources.append(rare_ids.cast(_IDS_TYPE).take(pc.index_in(words, rare_words)))
    if len(long_words := words.filter(_exceeds_lattice_limit(words))):
        long_word_ids = pa.array(
            codec.library.encode(long_words.to_pylist(), num_threads=1), _IDS_TYPE
        )
        sources.append(long_word_ids.take(pc.index_in(words, long_words)))
    return pc.coalesce(*sources)


def _encode_batches(
    batches: Iterator[pa.RecordBatch], codec: _Codec, lexicon: Broadcast
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, _SLICE_BYTES):
        words, offsets = codec.words(batch["text"])
        words = words.dictionary_encode()
        ids = _look_up_ids(
            words.dictionary, batch, codec, _Lexicon(*lexicon.value)
        ).take(words.indices)
        token_ids = pa.ListArray.from_arrays(ids.offsets.take(offsets), ids.values)
        round_trip = pc.equal(codec.decode(token_ids), batch["text"].cast(pa.binary()))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "token_ids": token_ids,
                "round_trip": round_trip,
            }
        )


def encode(
    docs_df: DataFrame,
    model: PieceModel,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Tokenize each document, returning `doc_id`, `token_ids` and `round_trip`.

    `round_trip` is true if the ids decode back to the text. This always holds unless the text
    contains U+2581, which SentencePiece treats as a space. Null or empty text produces no ids.
    Duplicate rows and null document ids are encoded normally, and empty input gives empty output.
    """
    spark, codec = docs_df.sparkSession, _Codec(model)
    docs_df = with_document_key(docs_df).withColumn("text", make_valid_utf8("text"))
    materializer = StepMaterializer(spark, "pieces")
    lexicon, rare_words_df = _split_by_frequency(
        _segment_vocabulary(docs_df, model, codec, materializer), max_broadcast_bytes
    )
    udf_kwargs = {
        "codec": codec,
        "lexicon": spark.sparkContext.broadcast(tuple(lexicon)),
    }
    if rare_words_df is None:
        materializer.keep_only()
    else:
        doc_rare_words_df = materializer.save(
            docs_df.select(*KEY_COLUMNS, "text")
            .mapInArrow(
                partial(_find_missing_words, **udf_kwargs), f"{KEY_SCHEMA}, word string"
            )
            .join(rare_words_df, "word")
            .groupBy(*KEY_COLUMNS)
            .agg(expr("collect_set(struct(word, ids)) AS rare"))
        )
        materializer.keep_only(doc_rare_words_df)
        docs_df = docs_df.join(doc_rare_words_df, KEY_COLUMNS, "left")
    return docs_df.drop(*KEY_COLUMNS).mapInArrow(
        partial(_encode_batches, **udf_kwargs),
        f"doc_id {dict(docs_df.dtypes)['doc_id']}, token_ids array<int>, round_trip boolean",
    )


def decode(model: PieceModel, token_ids: Column | str = "token_ids") -> Column:
    """Decode a column of token id arrays to text.

    Control ids, nulls and out-of-range ids are skipped, and a null array decodes to an empty
    string. Invalid UTF-8 bytes are replaced with U+FFFD.
    """
    return make_valid_utf8(
        sliced_udf(_Codec(model).decode, "binary")(token_ids).cast("string")
    )
