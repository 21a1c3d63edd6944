"""Candidate selection and span removal shared by the two duplicate text searches.

Both search for identical windows of a fixed number of units (bytes or words). A prefilter first
drops windows that cannot have a duplicate. Each window selects a substring as its anchor, based
only on content (winnowing; Schleimer, Wilkerson and Aiken, 2003). Identical windows select
identical anchors, so a window whose anchor is selected nowhere else is unique. Adjacent windows
usually share an anchor, which keeps this cheap. The prefilter has no false negatives, but its
candidates still need to be verified.

The remaining windows are merged into passages. Identical passages are deduplicated and searched
once with a copy count, so a text that makes up a third of the corpus costs no more than any other.
"""

import hashlib
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from firmbook.frames import exprs, register_module_by_value
from firmbook.llm.arrays import (
    first_occurrence_indices,
    interval_mask,
    mix,
    uint64_windows,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
    sliding_reduce,
    merge_intervals,
)
from firmbook.llm.corpus import KEY_COLUMNS, KEY_SCHEMA, StepMaterializer
from firmbook.llm.exchange import (
    PACKED_RECORDS_SCHEMA,
    RECORDS_PER_BUCKET,
    unpack_records,
    pack_by_bucket,
)
from firmbook.llm.texts import TextBatch, to_binary_array, to_list_array, slice_batches

register_module_by_value(__name__)

# Longer runs of candidate windows are split into multiple passages.
WINDOWS_PER_PASSAGE = 1 << 15

# Distinct passages are searched in blocks of about this size. A position packs the block number
# into its high bits and the offset within the block into its low `OFFSET_BITS` bits.
BLOCK_BYTES = 1 << 20
OFFSET_BITS = 24
OFFSET_MASK = 2**OFFSET_BITS - 1
_BLOCKS_PER_TASK = 1 << 16

# Inclusive ranges of units within the passage identified by `digest`.
MATCHES_SCHEMA = "digest binary, first bigint, last bigint"

_SPANS_SCHEMA = f"{KEY_SCHEMA}, start bigint, stop bigint"


class ByteUnits:
    """A batch of texts as one byte sequence. Text `i` occupies positions `starts[i]:stops[i]`."""

    typical_bytes = 1

    def __init__(self, column: pa.Array):
        self.texts = TextBatch(column)
        self.starts, self.stops = self.texts.offsets[:-1], self.texts.offsets[1:] - 1

    def grams(self, max_width: int) -> tuple[np.ndarray, int]:
        """Return the n-gram at each position as an integer, and the n-gram width in units."""
        width = min(max_width, 8)
        return uint64_windows(self.texts.data) << (64 - 8 * width), width

    def byte_ranges(
        self, starts: np.ndarray, stops: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert ranges of unit positions to byte ranges."""
        return starts, stops


class WordUnits:
    """A batch of texts as one word sequence, with the same interface as `ByteUnits`."""

    typical_bytes = 6

    def __init__(self, column: pa.Array):
        self.texts = TextBatch(column)
        self.words = self.texts.words()
        self.starts, self.stops = self.words.offsets[:-1], self.words.offsets[1:]

    def grams(self, max_width: int) -> tuple[np.ndarray, int]:
        return self.texts.hashes(self.words), 1

    def byte_ranges(
        self, starts: np.ndarray, stops: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return self.words.starts[starts], self.words.stops[stops - 1]


Units = ByteUnits | WordUnits


class CandidatePassages(NamedTuple):
    """Passages that may contain duplicate text.

    `places` holds the `KEY_COLUMNS`, `start`, `stop` and `digest` of every occurrence, and `firsts`
    holds the first occurrence of each digest. `blocks` packs the first occurrences in corpus order,
    as a `block` number and the arrays `digests`, `contents` and `copies`. `text_bytes` is the size
    of the whole corpus.
    """

    places: DataFrame
    firsts: DataFrame
    blocks: DataFrame
    text_bytes: int

    @property
    def tables(self) -> tuple[DataFrame, ...]:
        return self.places, self.firsts, self.blocks


def _compute_anchors(
    batch: pa.RecordBatch, unit: type[Units], window: int
) -> np.ndarray:
    """Return the hash, id, variant, first window and window count of each anchor in a batch."""
    units = unit(batch["text"])
    anchor_size = (window + 1) // 2
    ngrams, width = units.grams(anchor_size)
    sort_keys = (mix(ngrams) << 32) | np.arange(len(ngrams), dtype=np.uint64)
    minimizers = sliding_reduce(np.minimum, sort_keys, window - anchor_size + 1)

    starts = np.concatenate(
        [find_runs(minimizers)[0], units.starts[units.starts < len(minimizers)]]
    )
    starts.sort()
    rows = np.searchsorted(units.starts, starts, "right") - 1
    remaining_windows = units.stops[rows] - window + 1 - starts
    lengths = np.minimum(np.diff(starts, append=len(minimizers)), remaining_windows)
    starts, rows, lengths = starts[lengths > 0], rows[lengths > 0], lengths[lengths > 0]

    anchor_starts = (minimizers[starts] & 0xFFFFFFFF).view(np.int64)
    hashes = mix(
        *(
            ngrams[anchor_starts + offset]
            for offset in range(0, anchor_size - width + 1, width)
        )
    )
    keys = (batch[name].to_numpy()[rows] for name in KEY_COLUMNS)
    return np.stack(
        [hashes.view(np.int64), *keys, starts - units.starts[rows], lengths]
    )


def _partition_anchors(
    batches: Iterator[pa.RecordBatch], unit: type[Units], window: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    """Hash-partition anchors into buckets. Duplicates within a batch are flagged, and all but the
    first occurrence are salted so that a frequent anchor does not cause skew."""
    for batch in batches:
        records = np.hstack(
            [_compute_anchors(chunk, unit, window) for chunk in slice_batches([batch])]
        )
        first_indices = first_occurrence_indices(records[0])
        is_repeated = (np.bincount(first_indices)[first_indices] > 1).astype(np.int64)
        partition_keys = np.where(
            first_indices == np.arange(len(first_indices)),
            mix(records[0]),
            mix(*records),
        )
        yield pack_by_bucket(partition_keys % buckets, *records, is_repeated)


def _filter_repeated_anchors(parcels: pa.Table) -> pa.Table:
    hashes, ids, variants, starts, lengths, is_repeated = unpack_records(parcels, 6)
    first_indices = first_occurrence_indices(hashes)
    columns = {"id": ids, "variant": variants.astype(np.int32), "start": starts}
    return pa.table(columns | {"stop": starts + lengths}).filter(
        (is_repeated > 0) | (np.bincount(first_indices)[first_indices] > 1)
    )


def _group_spans_by_document(spans_df: DataFrame) -> DataFrame:
    """Collect each document's distinct `spans`, packing start and length into one bigint.

    The JVM hashes a long by XORing its halves, so packing start and stop would make most collide.
    """
    packed_span = "shiftleft(start, 32) + stop - start"
    return spans_df.groupBy(*KEY_COLUMNS).agg(
        expr(f"collect_set({packed_span}) AS spans")
    )


def _merge_spans(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge each row's overlapping `spans` and return the row indices, starts and stops."""
    spans = batch["spans"].flatten().to_numpy()
    starts = (pc.list_parent_indices(batch["spans"]).to_numpy() << 32) + (spans >> 32)
    starts, stops = merge_intervals(starts, starts + (spans & 0xFFFFFFFF))
    return starts >> 32, starts & 0xFFFFFFFF, stops & 0xFFFFFFFF


def _extract_passages(
    batches: Iterator[pa.RecordBatch], unit: type[Units], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        units, (rows, starts, stops) = unit(batch["text"]), _merge_spans(batch)
        passage_counts = -((starts - stops) // WINDOWS_PER_PASSAGE)
        rows, starts, stops = (
            np.repeat(values, passage_counts) for values in (rows, starts, stops)
        )
        starts += (
            concat_ranges(np.zeros_like(passage_counts), passage_counts)
            * WINDOWS_PER_PASSAGE
        )
        stops = np.minimum(stops, starts + WINDOWS_PER_PASSAGE) + window - 1

        bounds = units.byte_ranges(
            units.starts[rows] + starts, units.starts[rows] + stops
        )
        contents = [
            units.texts.data[start:stop].tobytes()
            for start, stop in zip(*bounds, strict=True)
        ]
        digests = [hashlib.sha256(content).digest() for content in contents]
        yield pa.record_batch(
            {name: batch[name].take(rows) for name in KEY_COLUMNS}
            | {"start": starts, "stop": stops}
            | {
                "digest": pa.array(digests, pa.binary()),
                "content": pa.array(contents, pa.binary()),
            }
        )


def _pack_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    first_block_id = TaskContext.get().partitionId() * _BLOCKS_PER_TASK
    for block_index, batch in enumerate(slice_batches(batches, block_bytes, "content")):
        if block_index == _BLOCKS_PER_TASK:
            raise OverflowError(
                "too much text in a partition; raise spark.sql.shuffle.partitions"
            )
        list_columns = [to_list_array([len(batch)], column) for column in batch.columns]
        yield pa.record_batch(
            [pa.array([first_block_id + block_index]), *list_columns],
            ["block", "digests", "contents", "copies"],
        )


def find_candidates(
    docs_df: DataFrame,
    unit: type[Units],
    window: int,
    materializer: StepMaterializer,
    block_bytes: int = BLOCK_BYTES,
) -> CandidatePassages:
    """Find candidate passages such that every duplicated window is in exactly one passage.

    `docs_df` must have the key columns added by `with_document_key`.
    """
    if window < 1:
        raise ValueError("a window must have at least one unit")
    text_bytes = docs_df.selectExpr("coalesce(sum(octet_length(text)), 0)").first()[0]
    # Expect about four anchors per window length.
    expected_anchors = 4 * text_bytes // (unit.typical_bytes * window)
    buckets = 1 + expected_anchors // RECORDS_PER_BUCKET
    # Bucket assignment depends on row order, so materialize the anchors to keep retries consistent.
    anchors_df = materializer.save(
        docs_df.select(*KEY_COLUMNS, "text").mapInArrow(
            partial(_partition_anchors, unit=unit, window=window, buckets=buckets),
            PACKED_RECORDS_SCHEMA,
        )
    )
    by_bucket = anchors_df.groupBy("bucket")
    windows_df = materializer.save(
        _group_spans_by_document(
            by_bucket.applyInArrow(_filter_repeated_anchors, _SPANS_SCHEMA)
        )
    )
    materializer.keep_only(windows_df)
    passages_df = materializer.save(
        docs_df.select(*KEY_COLUMNS, "text")
        .join(windows_df, KEY_COLUMNS)
        .mapInArrow(
            partial(_extract_passages, unit=unit, window=window),
            f"{_SPANS_SCHEMA}, digest binary, content binary",
        )
    )
    occurrences_df = materializer.save(passages_df.drop("content").distinct())
    first_occurrences_df = materializer.save(
        occurrences_df.groupBy("digest")
        .agg(
            *exprs(
                "min(struct(id, variant, start, stop)) AS place", "count(*) AS copies"
            )
        )
        .select("digest", "place.*", "copies")
    )
    blocks_df = materializer.save(
        passages_df.select("digest", "content")
        .distinct()
        .join(first_occurrences_df, "digest")
        .orderBy(*KEY_COLUMNS, "start")
        .select("digest", "content", "copies")
        .mapInArrow(
            partial(_pack_blocks, block_bytes=block_bytes),
            "block bigint, digests array<binary>, contents array<binary>, copies array<bigint>",
        )
    )
    materializer.keep_only(occurrences_df, first_occurrences_df, blocks_df)
    return CandidatePassages(
        occurrences_df, first_occurrences_df, blocks_df, text_bytes
    )


def iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each block as a single-row batch."""
    return (batch.slice(row, 1) for batch in batches for row in range(len(batch)))


def build_match_columns(
    block: pa.Table,
    units: Units,
    first_positions: np.ndarray,
    last_positions: np.ndarray,
) -> dict:
    """Build the `MATCHES_SCHEMA` columns from inclusive position ranges in a block's `units`."""
    rows = np.searchsorted(units.starts, first_positions, "right") - 1
    base_offsets = (rows << 32) - units.starts[rows]
    starts, stops = merge_intervals(
        base_offsets + first_positions, base_offsets + last_positions + 1
    )
    digests = block["digests"][0].values.take(starts >> 32)
    return {
        "digest": digests,
        "first": starts & 0xFFFFFFFF,
        "last": (stops & 0xFFFFFFFF) - 1,
    }


def to_document_spans(matches_df: DataFrame, occurrences_df: DataFrame) -> DataFrame:
    """Map matches to document spans (`KEY_COLUMNS`, `start`, `stop`) for each given passage occurrence."""
    return occurrences_df.join(matches_df, "digest").selectExpr(
        *KEY_COLUMNS, "start + first AS start", "start + last + 1 AS stop"
    )


def _remove_spans_from_batches(
    batches: Iterator[pa.RecordBatch], unit: type[Units]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        units, (rows, starts, stops) = unit(batch["text"]), _merge_spans(batch)
        data = units.texts.data
        text_offsets = units.texts.offsets
        base_offsets = units.starts[rows]
        byte_starts, byte_stops = units.byte_ranges(
            base_offsets + starts, base_offsets + stops
        )
        keep_mask = ~interval_mask(byte_starts, byte_stops, len(data))
        keep_mask[text_offsets[1:] - 1] = False
        removed_bytes = np.bincount(rows, byte_stops - byte_starts, len(batch)).astype(
            np.int64
        )
        spans = pa.StructArray.from_arrays([starts, stops], ["start", "stop"])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "length": units.stops - units.starts,
                "removed": to_list_array(
                    np.bincount(rows, minlength=len(batch)), spans
                ),
                "kept": to_binary_array(
                    data[keep_mask],
                    lengths_to_offsets(np.diff(text_offsets) - 1 - removed_bytes),
                ),
            }
        )


def remove_spans(
    docs_df: DataFrame,
    spans_df: DataFrame,
    unit: type[Units],
    materializer: StepMaterializer,
) -> DataFrame:
    """Remove spans from documents keyed by `with_document_key`.

    Each output row has `doc_id`, the original `length` in units, the merged `removed` spans and the
    `kept` bytes. This is the final materialized step, so all earlier steps are released.
    """
    spans_df = materializer.save(_group_spans_by_document(spans_df))
    materializer.keep_only(spans_df)
    return docs_df.join(spans_df, KEY_COLUMNS, "left").mapInArrow(
        partial(_remove_spans_from_batches, unit=unit),
        f"doc_id {dict(docs_df.dtypes)['doc_id']}, length bigint,"
        " removed array<struct<start: bigint, stop: bigint>>, kept binary",
    )
