"""Group near-duplicate documents by their SimHash fingerprints (Charikar, 2002)."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr

from firmbook.frames import register_module_by_value
from firmbook.llm.arrays import interval_mask, lengths_to_offsets, concat_ranges, xxh64
from firmbook.llm.corpus import StepMaterializer, with_document_key
from firmbook.llm.hamming_index import choose_key_block_count, find_spanning_edges
from firmbook.llm.texts import TextBatch, sliced_udf
from firmbook.operators.components import connected_components
from firmbook.operators.joins import join_aggregates

register_module_by_value(__name__)

SHINGLE_WORDS = 4
MAX_DISTANCE = 4


def _shingle_hashes(
    column: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return all shingle hashes and the number of shingles per text."""
    texts = TextBatch(pc.ascii_lower(column))
    words = texts.words()
    normalized = texts.data[
        interval_mask(words.starts, words.stops + 1, len(texts.data))
    ]
    byte_offsets = lengths_to_offsets(words.stops + 1 - words.starts)
    normalized[byte_offsets[1:] - 1] = ord(" ")

    widths = np.minimum(words.counts, shingle_words)
    counts = np.where(widths > 0, words.counts - widths + 1, 0)
    starts = concat_ranges(words.offsets[:-1], counts)
    return (
        xxh64(
            normalized,
            byte_offsets[starts],
            byte_offsets[starts + np.repeat(widths, counts)] - 1,
        ),
        counts,
    )


def fingerprint(
    text: Column | str = "text", shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Return a text's 64-bit SimHash as a bigint.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. A shingle is a
    sequence of consecutive ASCII-lowercased words joined by spaces. A text with fewer than
    `shingle_words` words forms a single shingle. Null or blank text has fingerprint 0.
    """

    def compute_simhash(column: pa.Array) -> pa.Array:
        hashes, counts = _shingle_hashes(column, shingle_words)
        bin_offsets = np.repeat(np.arange(len(counts)) * 256, counts)
        byte_to_bits = (np.arange(256)[:, None] >> np.arange(8)) & 1
        bit_counts = [
            np.bincount(bin_offsets + byte, minlength=len(counts) * 256).reshape(
                -1, 256
            )
            @ byte_to_bits
            for byte in hashes.view(np.uint8).reshape(-1, 8).T
        ]
        majority_bits = 2 * np.hstack(bit_counts) > counts[:, None]
        return pa.array(np.packbits(majority_bits, bitorder="little").view(np.int64))

    return sliced_udf(compute_simhash, "bigint")(text)


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return `doc_id`, `KEY_COLUMNS`, `fingerprint`, `component_id` and `is_first` per row.

    Fingerprints within Hamming distance `max_distance` are connected. `component_id` is the minimum
    `doc_id` in the connected component, and `is_first` flags that document. Texts without words
    share one group. Null and duplicate ids are ordered as in `with_document_key`. Empty input
    produces empty output.
    """
    materializer = StepMaterializer(docs.sparkSession, "simhash")
    fingerprints = materializer.save(
        with_document_key(docs)
        .withColumn("fingerprint", fingerprint("text", shingle_words))
        .drop("text")
    )
    distinct_fingerprints, metrics = materializer.save_measured(
        fingerprints.groupBy("fingerprint").agg(
            expr("min(struct(id, variant, doc_id)) AS first")
        ),
        "count(*) AS fingerprints",
    )
    num_key_blocks = choose_key_block_count(metrics["fingerprints"], max_distance)
    edges = find_spanning_edges(
        distinct_fingerprints.select("fingerprint"),
        max_distance,
        materializer,
        num_key_blocks,
    )
    components = connected_components(edges).selectExpr(
        "node AS fingerprint", "component"
    )
    assignments = distinct_fingerprints.join(
        components, "fingerprint", "left"
    ).withColumn("component", coalesce("component", "fingerprint"))
    first_docs = assignments.groupBy("component").agg(expr("min(first) AS first"))
    representatives = materializer.save(
        join_aggregates(assignments.drop("first"), first_docs, "component", "inner")
    )
    materializer.keep_only(fingerprints, representatives)
    return fingerprints.join(representatives, "fingerprint").selectExpr(
        *fingerprints.columns,
        "first.doc_id AS component_id",
        "id = first.id AND variant = first.variant AS is_first",
    )
