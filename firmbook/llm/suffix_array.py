"""Remove previously seen substrings by ranking suffixes with prefix doubling.

The rank of a position is the earliest position whose suffix begins with the same `known` bytes.
The ranks at a position and at a later offset therefore identify a longer prefix. Each round sorts
these pairs across the cluster and reranks, which doubles `known` (Manber and Myers, 1993).
Iteration stops when all ranks are unique or `known` reaches the threshold. Any position that
differs from its rank is then the start of a substring that also occurs earlier.

If the distance between a pair's ranks equals the offset between its two halves, the left rank is
already the rank of the longer prefix. Such pairs skip the sort, so later rounds shuffle little more
than the boundaries of repeated spans.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from firmbook.frames import register_module_by_value, union_all
from firmbook.llm.arrays import first_occurrence_indices, interval_mask, mix
from firmbook.llm.corpus import KEY_COLUMNS, StepMaterializer, with_document_key
from firmbook.llm.exchange import (
    PACKED_RECORDS_SCHEMA,
    RECORDS_PER_BUCKET,
    unpack_records,
    pack,
    pack_by_bucket,
    unpack,
)
from firmbook.llm.passages import (
    BLOCK_BYTES,
    MATCHES_SCHEMA,
    OFFSET_BITS,
    OFFSET_MASK,
    ByteUnits,
    CandidatePassages,
    iter_blocks,
    find_candidates,
    build_match_columns,
    to_document_spans,
    remove_spans,
)

register_module_by_value(__name__)

MIN_REPEAT_BYTES = 100

# The first round needs no ranks: each pair is two 8-byte chunks of the raw text.
_INITIAL_PREFIX_BYTES = 16

# Maximum shuffle size of one pair. Each round sorts its buckets in waves no larger than the
# corpus, with a minimum wave size to justify the overhead of a job.
_BYTES_PER_PAIR = 10
MIN_WAVE_BYTES = 512 << 20

# `lags` holds each position minus its rank, which is constant within a repeat and compresses well.
# `repeats` counts positions that differ from their rank; `pairs` counts the pairs to sort next.
_RANKS_SCHEMA = "block bigint, sizes binary, lags binary, repeats bigint, pairs bigint"


def _full_prefix_mask(sizes: np.ndarray, prefix_length: int) -> np.ndarray:
    """Return a mask of block positions with at least `prefix_length` bytes left in their passage."""
    stops = np.cumsum(sizes + 1) - 1
    starts = stops - sizes
    return interval_mask(
        starts, np.maximum(stops - prefix_length + 1, starts), stops[-1] + 1
    )


class _RankPairs(NamedTuple):
    """A block's rank pairs to sort, located at offsets `at`. `lags` encodes the remaining ranks."""

    at: np.ndarray
    left: np.ndarray
    right: np.ndarray
    sizes: np.ndarray
    lags: np.ndarray


class _RerankRound(NamedTuple):
    """One prefix-doubling round, extending the ranked prefixes from `known` to `reach` bytes."""

    known: int
    threshold: int
    buckets: int
    blocks: int

    @property
    def reach(self) -> int:
        return min(max(2 * self.known, _INITIAL_PREFIX_BYTES), self.threshold)

    def _needs_sorting(self, sizes: np.ndarray, lags: np.ndarray) -> np.ndarray:
        return _full_prefix_mask(sizes, self.reach) & (
            lags != np.roll(lags, self.known - self.reach)
        )

    def _pairs(self, block: pa.RecordBatch | pa.Table) -> _RankPairs:
        if not self.known:
            units = ByteUnits(block["contents"][0].values)
            sizes, (ngrams, width) = units.stops - units.starts, units.grams(self.reach)
            offsets = np.flatnonzero(_full_prefix_mask(sizes, self.reach))
            lags = np.zeros(len(ngrams), np.int64)
            return _RankPairs(
                offsets,
                ngrams[offsets],
                ngrams[offsets + self.reach - width],
                sizes,
                lags,
            )

        (sizes,), (lags,) = (
            unpack(block[name][0].as_py(), 1) for name in ("sizes", "lags")
        )
        offsets = np.flatnonzero(self._needs_sorting(sizes, lags))
        shift = self.reach - self.known
        positions = (block["block"][0].as_py() << OFFSET_BITS) + offsets
        left = positions - lags[offsets]
        right = positions + shift - lags[offsets + shift]
        return _RankPairs(
            offsets, left, right, sizes, lags * _full_prefix_mask(sizes, self.reach)
        )

    def send_pairs(
        self, batches: Iterator[pa.RecordBatch], wave: range
    ) -> Iterator[pa.RecordBatch]:
        """Emit each block's distinct pairs and their first positions for the buckets in `wave`."""
        for block in iter_blocks(batches):
            offsets, left, right, *_ = self._pairs(block)
            buckets = (mix(right, left) >> 32) * self.buckets >> 32
            selected = np.flatnonzero((buckets >= wave.start) & (buckets < wave.stop))
            selected = selected[
                first_occurrence_indices(left[selected], right[selected])
                == np.arange(len(selected))
            ]
            positions = (block["block"][0].as_py() << OFFSET_BITS) + offsets[selected]
            yield pack_by_bucket(
                buckets[selected], left[selected], right[selected], positions
            )

    def sort_pairs(self, packed_pairs: pa.Table) -> pa.Table:
        """Map each later occurrence of a pair in a bucket to the pair's earliest position."""
        left, right, positions = unpack_records(packed_pairs, 3)
        group_ids = first_occurrence_indices(left, right)
        min_positions = positions.copy()
        np.minimum.at(min_positions, group_ids, positions)
        ranks = min_positions[group_ids]
        positions, ranks = positions[ranks < positions], ranks[ranks < positions]
        return pa.table(pack_by_bucket(positions >> OFFSET_BITS, positions, ranks))

    def rerank(self, block: pa.Table, rank_updates: pa.Table) -> pa.Table:
        """Rank a block's longer prefixes. A pair with no rank update first occurs in this block."""
        offsets, left, right, sizes, lags = self._pairs(block)
        positions, ranks = unpack_records(rank_updates, 2)
        lags[offsets] = 0
        lags[positions & OFFSET_MASK] = positions - ranks
        first_offsets = offsets[first_occurrence_indices(left, right)]
        lags[offsets] = offsets - first_offsets + lags[first_offsets]
        next_sort_mask = self._replace(known=self.reach)._needs_sorting(sizes, lags)
        packed = {"sizes": [pack([sizes])], "lags": [pack([lags])]}
        counts = {
            "repeats": [np.count_nonzero(lags)],
            "pairs": [np.count_nonzero(next_sort_mask)],
        }
        return pa.table({"block": block["block"]} | packed | counts)

    def answers(self, ranks: DataFrame, wave: range) -> DataFrame:
        """Sort the buckets in `wave` and return rank updates keyed by destination block."""
        pairs = ranks.mapInArrow(
            partial(self.send_pairs, wave=wave), PACKED_RECORDS_SCHEMA
        )
        by_bucket = pairs.groupBy("bucket")
        return by_bucket.applyInArrow(
            lambda packed_pairs: self.sort_pairs(packed_pairs), PACKED_RECORDS_SCHEMA
        )

    def next_ranks(self, ranks: DataFrame, rank_updates: DataFrame) -> DataFrame:
        """Apply rank updates and return `_RANKS_SCHEMA` rows for prefixes of `reach` bytes."""
        # Packed ranks are small but expensive to process, so size partitions by blocks, not bytes.
        num_partitions = math.ceil(self.blocks / 4)
        rank_updates = rank_updates.repartition(num_partitions, "bucket")
        return (
            ranks.repartition(num_partitions, "block")
            .groupBy("block")
            .cogroup(rank_updates.groupBy("bucket"))
            .applyInArrow(
                lambda block, block_updates: self.rerank(block, block_updates),
                _RANKS_SCHEMA,
            )
        )


def _rank_suffixes(
    candidates: CandidatePassages, threshold: int, materializer: StepMaterializer
) -> DataFrame:
    """Run prefix doubling and return `_RANKS_SCHEMA` rows for prefixes of `threshold` bytes."""
    num_pairs = candidates.firsts.selectExpr("coalesce(sum(stop - start), 0)").first()[
        0
    ]
    num_blocks = 1 + num_pairs // BLOCK_BYTES
    pairs_per_wave = max(candidates.text_bytes, MIN_WAVE_BYTES) / _BYTES_PER_PAIR
    buckets_per_wave = math.ceil(pairs_per_wave / RECORDS_PER_BUCKET)
    ranks, prefix_length = candidates.blocks.select("block", "contents"), 0
    while prefix_length < threshold:
        buckets = range(1 + num_pairs // RECORDS_PER_BUCKET)
        current_round = _RerankRound(prefix_length, threshold, len(buckets), num_blocks)
        waves = (
            buckets[start : start + buckets_per_wave]
            for start in buckets[::buckets_per_wave]
        )
        rank_updates = union_all(
            materializer.save(current_round.answers(ranks, wave)) for wave in waves
        )
        ranks, metrics = materializer.save_measured(
            current_round.next_ranks(ranks, rank_updates),
            "sum(repeats) AS repeats",
            "sum(pairs) AS pairs",
        )
        materializer.keep_only(*candidates.tables, ranks)
        if not metrics["repeats"]:
            break
        prefix_length = current_round.reach
        num_pairs = metrics["pairs"]
    return ranks


def remove_earlier_seen(
    docs: DataFrame, min_bytes: int = MIN_REPEAT_BYTES, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove every byte covered by a substring of `min_bytes` bytes that also occurs earlier.

    An earlier occurrence starts in a document with a smaller `doc_id`, or at a smaller offset in
    the same document. Matches never cross documents, may overlap, and are evaluated against the
    original input. Each output row has `doc_id`, its `length` in UTF-8 bytes, the maximal `removed`
    spans and the `kept` bytes, which are binary because a span may end inside a character.

    Null text is treated as empty. Null and duplicate ids are ordered as in `with_document_key`, so
    identical rows do not match each other. Empty input produces empty output.
    """
    docs, materializer = with_document_key(docs), StepMaterializer(
        docs.sparkSession, "suffix-array"
    )
    candidates = find_candidates(docs, ByteUnits, min_bytes, materializer, block_bytes)

    def extract_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches):
            starts = np.flatnonzero(unpack(block["lags"][0].as_py(), 1))
            units = ByteUnits(block["contents"][0].values)
            yield pa.record_batch(
                build_match_columns(block, units, starts, starts + min_bytes - 1)
            )

    matches = (
        _rank_suffixes(candidates, min_bytes, materializer)
        .join(candidates.blocks, "block")
        .select("lags", "digests", "contents")
        .mapInArrow(extract_matches, MATCHES_SCHEMA)
    )
    # Remove duplicate passages entirely: their suffixes share the ranks of the first occurrence.
    duplicate_passages = candidates.places.join(
        candidates.firsts, [*KEY_COLUMNS, "start"], "left_anti"
    ).drop("digest")
    spans = to_document_spans(matches, candidates.firsts).unionByName(
        duplicate_passages
    )
    return remove_spans(docs, spans, ByteUnits, materializer)
