"""Group exact and near duplicates with MinHash (Broder, 1997) and pick a representative per group.

In a short text, changing one word flips many SimHash bits but leaves most MinHash values intact.
Two texts are linked if any LSH band matches. The match probability is 99.8% at a shingle Jaccard
similarity of 0.8, 40% at 0.5, and 0.5% at 0.2.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from firmbook.frames import exprs, register_module_by_value
from firmbook.llm.arrays import mix, window_columns
from firmbook.llm.texts import Spans, TextBatch, to_list_array
from firmbook.operators.components import connected_components, build_star_edges
from firmbook.operators.joins import join_aggregates
from firmbook.storage.workspace import Scratch

register_module_by_value(__name__)

SHINGLE_WORDS = 3
NUM_BANDS = 16
HASHES_PER_BAND = 5


def band_hashes(texts: TextBatch, words: Spans) -> pa.Array:
    """Compute `NUM_BANDS` LSH band hashes per text. Texts without words all get the same hashes."""
    # Pad each text so that its first and last words appear in as many shingles as the others.
    pad_width = SHINGLE_WORDS - 1
    padded = np.zeros(len(words.starts) + pad_width * (len(texts) + 1), np.uint64)
    padded[np.arange(len(words.starts)) + pad_width * (words.rows + 1)] = texts.hashes(
        words
    )
    shingles = mix(*window_columns(padded, SHINGLE_WORDS))
    text_starts = words.offsets[:-1] + pad_width * np.arange(len(texts))
    factors = mix(np.arange(NUM_BANDS * HASHES_PER_BAND)) | 1
    signatures = np.column_stack(
        [np.minimum.reduceat(shingles * factor, text_starts) for factor in factors]
    )
    hashes = mix(*signatures.reshape(-1, HASHES_PER_BAND).T)
    return to_list_array(np.full(len(texts), NUM_BANDS), hashes.view(np.int64))


def find_group_representatives(sketches: DataFrame, scratch: Scratch) -> DataFrame:
    """Map each `digest` to its group's representative, a `leader` struct (unusable, digest, half).

    `sketches` has one row per document, with `lang`, the `digest` of language and text, `half`,
    `bands` and a `usable` flag. Groups are connected components of band matches within a language.
    The representative is usable if any member is. Usable documents without duplicates represent
    themselves and are omitted.
    """
    distinct_texts = scratch.save(
        sketches.groupBy("digest").agg(
            *exprs(
                "min(half) AS half", "NOT max(usable) AS unusable", "count(*) AS copies"
            )
        )
    )
    bucket_members = (
        sketches.select("digest", "lang", "bands")
        .distinct()
        .selectExpr("digest AS node", "lang", "explode(bands) AS band")
        .selectExpr("node", "xxhash64(lang, band) AS tie")
    )
    components = connected_components(scratch.save(build_star_edges(bucket_members)))
    group_members = scratch.save(
        distinct_texts.join(
            components.selectExpr("node AS digest", "component"), "digest", "left"
        )
        .filter("component IS NOT NULL OR copies > 1 OR unusable")
        .withColumn("component", coalesce("component", "digest"))
    )
    representatives = group_members.groupBy("component").agg(
        expr("min(struct(unusable, digest, half)) AS leader")
    )
    return join_aggregates(group_members, representatives, "component", "inner").select(
        "digest", "leader"
    )
