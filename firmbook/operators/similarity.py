"""An exact similarity join on sets of character trigrams, without comparing all pairs.

With trigrams sorted by ascending frequency, two sufficiently similar texts must share two trigrams
in their prefixes (the prefix filter of Wang, Li and Feng, 2012). These pairs of rare trigrams form
the join key. A 64-bit bitmap of each set (the bitmap filter of Sandes, Teodoro and Melo, 2020)
prunes nearly all false positives during the join. The few remaining candidates are compared in
full.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, shiftleft, sort_array, substring, transform

from firmbook.storage.workspace import materialize

BUCKETS = 1 << 16
HASH_BITS = 56


def _trigrams(text: str) -> str:
    return f"array_distinct(transform(sequence(1, length({text}) - 2), i -> substr({text}, i, 3)))"


def _sort_by_frequency(texts: DataFrame) -> Column:
    """Return `grams` sorted rarest first, with each hash's frequency encoded in its high bits.

    Any consistent order gives the same join result, so it is enough to count hashes in a bounded
    number of buckets and keep only the magnitude of each count.
    """
    buckets = texts.selectExpr("explode(grams) AS gram").groupBy(
        expr(f"gram % {BUCKETS}")
    )
    magnitudes = bytearray(BUCKETS)
    for bucket, count in buckets.count().collect():
        magnitudes[bucket] = (count * count).bit_length()

    def add_frequency_prefix(gram: Column) -> Column:
        magnitude = substring(lit(magnitudes), (gram % BUCKETS + 1).cast("int"), 1)
        return shiftleft(F.ascii(magnitude).cast("bigint"), HASH_BITS) + gram

    return sort_array(transform("grams", add_frequency_prefix))


def _build_signatures(texts: DataFrame, threshold: Fraction) -> DataFrame:
    """Build one signature row for each pair of trigrams in each text's prefix."""
    bitmap_expr = (
        "aggregate(grams, 0L, (bits, gram) -> bits ^ shiftleft(1L, int(gram % 64)))"
    )
    max_dist = 1 - threshold
    prefix_length = (
        f"int(size(grams) * {max_dist.numerator} DIV {max_dist.denominator}) + 2"
    )
    return (
        texts.withColumn("rarest_first", _sort_by_frequency(texts))
        .selectExpr(
            "id",
            "block",
            "size(grams) AS size",
            f"coalesce({bitmap_expr}, 0) AS bitmap",
            f"slice(rarest_first, 1, {prefix_length}) AS prefix",
        )
        .selectExpr("*", "posexplode_outer(prefix) AS (position, first)")
        .selectExpr(
            "*", "explode(if(size = 1, prefix, slice(prefix, 1, position))) AS second"
        )
        .selectExpr(
            "xxhash64(block, first, second) AS signature", "id", "size", "bitmap"
        )
    )


def find_similar_texts(df: DataFrame, threshold: Fraction) -> DataFrame:
    """Find pairs of distinct texts in a block whose trigram Jaccard similarity meets `threshold`.

    `df` has `block` and `text` (at least three characters); duplicates count once. The result has
    `block`, `text_a`, `text_b` and `similarity`. Each pair appears once, in either order.
    """
    if not Fraction(1, 2) < threshold <= 1:
        raise ValueError("the threshold must be above one half and at most one")
    hashes_expr = (
        f"transform({_trigrams('text')}, gram -> xxhash64(gram) >>> {64 - HASH_BITS})"
    )
    hashed = materialize(
        df.select("block", "text")
        .distinct()
        .selectExpr(
            "*", "monotonically_increasing_id() AS id", f"{hashes_expr} AS grams"
        ),
        "trigrams",
    )
    texts = hashed.drop("grams")
    signatures = _build_signatures(hashed, threshold)

    # Each trigram in the symmetric difference flips one bit, and similar texts have few of them.
    max_diff_ratio = (1 - threshold) / (1 + threshold)
    join_condition = (
        "a.signature = b.signature AND a.id < b.id AND"
        f" bit_count(a.bitmap ^ b.bitmap) * {max_diff_ratio.denominator}"
        f" <= (a.size + b.size) * {max_diff_ratio.numerator}"
    )
    candidates = (
        signatures.alias("a")
        .join(signatures.alias("b").hint("merge"), expr(join_condition))
        .selectExpr("a.id AS id_a", "b.id AS id_b")
        .distinct()
    )
    return (
        candidates.join(texts.toDF("block", "text_a", "id_a"), "id_a")
        .join(texts.toDF("block", "text_b", "id_b"), ["id_b", "block"])
        .selectExpr("*", f"{_trigrams('text_a')} AS a", f"{_trigrams('text_b')} AS b")
        .selectExpr("*", "size(array_intersect(a, b)) AS shared")
        .selectExpr("*", "size(a) + size(b) - shared AS either")
        .filter(f"shared * {threshold.denominator} >= either * {threshold.numerator}")
        .selectExpr("block", "text_a", "text_b", "shared / either AS similarity")
    )
