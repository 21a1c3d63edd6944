"""Remove long duplicate word sequences using a compacted de Bruijn graph.

Each k-mer of words is an edge from its (k - 1)-word prefix to its suffix, and each text is a walk.
A node is non-branching if all walks on one edge continue to the same next edge and no other walk
enters that edge. Repeated edges are merged across these nodes into unitigs. A walk that enters a
unitig follows it to the end, so the positions of its first edge locate all its occurrences.

Edges are identified by hash, so spans are checked for collisions: every occurrence of a unitig
must contain the same words. On a mismatch, the graph is rebuilt with a new hash seed.
"""

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, inline

from firmbook.frames import exprs, register_module_by_value
from firmbook.llm.arrays import mix, concat_ranges, sliding_reduce
from firmbook.llm.corpus import StepMaterializer, with_document_key
from firmbook.llm.passages import (
    BLOCK_BYTES,
    MATCHES_SCHEMA,
    OFFSET_BITS,
    OFFSET_MASK,
    CandidatePassages,
    WordUnits,
    iter_blocks,
    find_candidates,
    build_match_columns,
    to_document_spans,
    remove_spans,
)
from firmbook.llm.texts import to_list_array

register_module_by_value(__name__)

WINDOW_WORDS = 35

_VERIFIED_SCHEMA = (
    f"found array<struct<{MATCHES_SCHEMA}>>,"
    " readings array<struct<unitig bigint, words binary>>"
)


def _edge_hashes(units: WordUnits, k: int, seed: int) -> np.ndarray:
    return sliding_reduce(mix, units.texts.hashes(units.words, seed), k).view(np.int64)


def _emit_edges(
    batches: Iterator[pa.RecordBatch], k: int, seed: int
) -> Iterator[pa.RecordBatch]:
    """Emit one row per k-mer occurrence, with its `edge` hash and predecessor edge (`entry`)."""
    for block in iter_blocks(batches):
        units = WordUnits(block["contents"][0].values)
        edges = _edge_hashes(units, k, seed)
        edge_counts = units.words.counts - k + 1
        offsets = concat_ranges(units.starts, edge_counts)
        yield pa.record_batch(
            {
                "edge": edges[offsets],
                "entry": pa.array(
                    edges[offsets - 1],
                    mask=offsets == np.repeat(units.starts, edge_counts),
                ),
                "position": (block["block"][0].as_py() << OFFSET_BITS) + offsets,
                "copies": np.repeat(block["copies"][0].values.to_numpy(), edge_counts),
            }
        )


def _find_repeated_edges(edge_occurrences: DataFrame) -> DataFrame:
    """Return each repeated `edge` with its `weight`, `first` position and predecessor (`entry`).

    `entry` is null unless all occurrences have the same predecessor.
    """
    has_unique_predecessor = "count(entry) = count(*) AND min(entry) = max(entry)"
    return (
        edge_occurrences.groupBy("edge")
        .agg(
            *exprs(
                "sum(copies) AS weight",
                "min(position) AS first",
                f"if({has_unique_predecessor}, min(entry), NULL) AS entry",
            )
        )
        .filter("weight > 1")
    )


def _build_unitigs(edges: DataFrame) -> DataFrame:
    """Return each maximal non-branching path as its first `edge` and its edge count (`edges`).

    An edge extends its predecessor's path if their weights are equal. The edges of a path have
    consecutive first positions, so one ordered pass per block assembles paths of any length.
    """
    predecessors = edges.selectExpr("edge AS before", "weight AS weight_before")
    # Edges without a predecessor use their own hash as the join key to avoid skew on nulls.
    flagged_edges = edges.join(
        predecessors, expr("coalesce(entry, edge) = before"), "left"
    ).selectExpr(
        "edge",
        "first",
        "entry IS NULL OR weight IS DISTINCT FROM weight_before AS opens",
    )
    block_window = f"PARTITION BY shiftright(first, {OFFSET_BITS}) ORDER BY first"
    return (
        flagged_edges.selectExpr(
            "last(if(opens, edge, NULL)) IGNORE NULLS"
            f" OVER ({block_window} ROWS UNBOUNDED PRECEDING) AS edge"
        )
        .groupBy("edge")
        .agg(expr("count(*) AS edges"))
    )


def _read_spans(block: pa.Table, spans: pa.Table, k: int) -> pa.Table:
    """Return a block's matched spans and, per unitig, digests of the words in those spans."""
    units = WordUnits(block["contents"][0].values)
    starts = spans["position"].to_numpy() & OFFSET_MASK
    stops = starts + spans["edges"].to_numpy() + k - 1
    stops = np.minimum(
        stops, units.stops[np.searchsorted(units.starts, starts, "right") - 1]
    )

    raw = units.texts.data.tobytes()
    bounds = (b.tolist() for b in units.byte_ranges(starts, stops))
    excerpts = {
        (edge, raw[a:b])
        for edge, a, b in zip(spans["edge"].to_numpy().tolist(), *bounds)
    }
    digests = [hashlib.sha256(b" ".join(text.split())).digest() for _, text in excerpts]
    unitig_digests = {
        "unitig": pa.array([edge for edge, _ in excerpts], pa.int64()),
        "words": pa.array(digests, pa.binary()),
    }
    outputs = {
        "found": build_match_columns(block, units, starts, stops - 1),
        "readings": unitig_digests,
    }
    structs = {
        name: pa.record_batch(columns).to_struct_array()
        for name, columns in outputs.items()
    }
    return pa.table(
        {name: to_list_array([len(rows)], rows) for name, rows in structs.items()}
    )


def _verify_spans(
    candidates: CandidatePassages, k: int, materializer: StepMaterializer
) -> DataFrame:
    """Return passage spans that match repeated unitigs, retrying with a new seed on collision."""
    for seed in count():
        edge_occurrences = candidates.blocks.drop("digests").mapInArrow(
            partial(_emit_edges, k=k, seed=seed),
            "edge bigint, entry bigint, position bigint, copies bigint",
        )
        unitigs = materializer.save(
            _build_unitigs(materializer.save(_find_repeated_edges(edge_occurrences)))
        )
        spans = edge_occurrences.join(unitigs, "edge").selectExpr(
            f"shiftright(position, {OFFSET_BITS}) AS source",
            "position",
            "edge",
            "edges",
        )
        block_results = materializer.save(
            candidates.blocks.groupBy("block")
            .cogroup(spans.groupBy("source"))
            .applyInArrow(
                lambda block, rows: _read_spans(block, rows, k), _VERIFIED_SCHEMA
            )
        )
        materializer.keep_only(*candidates.tables, block_results)
        digest_counts = (
            block_results.select(inline("readings"))
            .distinct()
            .groupBy("unitig")
            .count()
        )
        if digest_counts.filter("count > 1").isEmpty():
            return block_results.select(inline("found"))


def remove_repeated_spans(
    docs: DataFrame, window: int = WINDOW_WORDS, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove every sequence of `window` consecutive words that occurs more than once.

    All occurrences are removed, including repeats within a document. Duplicates are detected on
    the original input. Each output row has `doc_id`, its `length` in words, the maximal `removed`
    word spans and the `kept` text. Whitespace outside the removed spans is preserved.

    Null text has no words. Identical rows with the same id do not count as duplicates of each
    other (see `with_document_key`). Empty input returns an empty DataFrame.
    """
    docs, materializer = with_document_key(docs), StepMaterializer(
        docs.sparkSession, "de-bruijn"
    )
    candidates = find_candidates(docs, WordUnits, window, materializer, block_bytes)
    spans = to_document_spans(
        _verify_spans(candidates, window, materializer), candidates.places
    )
    deduplicated = remove_spans(docs, spans, WordUnits, materializer)
    return deduplicated.withColumn("kept", col("kept").cast("string"))
