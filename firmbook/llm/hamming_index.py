"""Link 64-bit fingerprints within a Hamming distance using a Gray-ordered hierarchical index.

Neighbours in Gray order share many bits. Each index node stores the bits common to all fingerprints
in its subtree as a mask and a pattern (Tang et al., 2015). A pair of subtrees is pruned when the
distance between their patterns already exceeds the threshold.

If the bits are split into d + k blocks, fingerprints within distance d match on at least k blocks
(Manku, Jain and Das Sarma, 2007). One index is built per combination of k blocks, over codes
permuted to have those blocks as their key prefix, and only codes with the same key are compared.
k grows with the number of fingerprints. Spark sorts each index and splits it into pages of bounded
size, regardless of key skew. Candidate page pairs are selected by comparing root nodes, and each
task traverses one pair at a time.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    expr,
    shiftrightunsigned,
    struct,
)

from firmbook.frames import register_module_by_value
from firmbook.functions.cases import literals
from firmbook.llm.arrays import find_runs
from firmbook.storage.workspace import Scratch

register_module_by_value(__name__)

PAGE_SIZE = 10_000

# Stop adding key blocks if doing so would require more indexes than this.
MAX_INDEXES = 100

# Maximum number of node pairs processed per traversal step.
_PAIRS_PER_STEP = 1 << 15

_PAGE_SCHEMA = (
    "layout int, head bigint, tail bigint, mask bigint, pattern bigint,"
    " codes array<bigint>, fingerprints array<bigint>"
)

TreeLevel = tuple[np.ndarray, np.ndarray]


def _build_tree_levels(codes: np.ndarray, height: int) -> list[TreeLevel]:
    """Build the masks and patterns of a binary tree over `codes`, from the leaves to `height`."""
    levels = [(np.full(len(codes), -1), codes)]
    for _ in range(height):
        masks, patterns = levels[-1]
        left = np.arange(0, len(masks), 2)
        right = np.minimum(left + 1, len(masks) - 1)
        parent_masks = masks[left] & masks[right] & ~(patterns[left] ^ patterns[right])
        levels.append((parent_masks, patterns[left] & parent_masks))
    return levels


def _split_into_pages(
    batches: Iterator[pa.RecordBatch], page_size: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, length in zip(*find_runs(batch["layout"].to_numpy()), strict=True):
            for offset in range(0, length, page_size):
                page = batch.slice(start, length).slice(offset, page_size)
                codes = page["code"].to_numpy()
                mask, pattern = _build_tree_levels(codes, len(codes).bit_length())[-1]
                root = {
                    "head": codes[:1],
                    "tail": codes[-1:],
                    "mask": mask,
                    "pattern": pattern,
                }
                leaves = {
                    "codes": [codes],
                    "fingerprints": [page["fingerprint"].to_numpy()],
                }
                yield pa.record_batch({"layout": page["layout"][:1]} | root | leaves)


def _find_close_pairs(
    left_codes: np.ndarray, right_codes: np.ndarray, max_distance: int, key_bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Traverse two pages' trees and yield index pairs of same-key codes within `max_distance`."""
    height = max(len(left_codes), len(right_codes)).bit_length()
    left_tree = _build_tree_levels(left_codes, height)
    right_tree = _build_tree_levels(right_codes, height)
    same_page = left_codes[0] == right_codes[0]
    stack = [(height, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while stack:
        level, a, b = stack.pop()
        left_masks, left_patterns = left_tree[level]
        right_masks, right_patterns = right_tree[level]
        is_valid = (
            (a < len(left_masks)) & (b < len(right_masks)) & (~same_page | (a <= b))
        )
        a, b = a[is_valid], b[is_valid]
        diff_bits = (
            (left_patterns[a] ^ right_patterns[b]) & left_masks[a] & right_masks[b]
        )
        diff_bits = diff_bits.view(np.uint64)
        keys_match = diff_bits < 2 ** (64 - key_bits)
        is_candidate = keys_match & (np.bitwise_count(diff_bits) <= max_distance)
        a, b = a[is_candidate], b[is_candidate]
        if level == 0:
            yield a, b
            continue
        a = (2 * a[:, None] + [0, 0, 1, 1]).ravel()
        b = (2 * b[:, None] + [0, 1, 0, 1]).ravel()
        for i in range(0, len(a), _PAIRS_PER_STEP):
            stack.append(
                (level - 1, a[i : i + _PAIRS_PER_STEP], b[i : i + _PAIRS_PER_STEP])
            )


def _union_sets(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Union the sets of each (`a`, `b`) pair and return each element's root (its set's minimum)."""
    while (roots_differ := roots[a] != roots[b]).any():
        a = roots[a[roots_differ]]
        b = roots[b[roots_differ]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
    return roots


def _link_pages(
    batches: Iterator[pa.RecordBatch], max_distance: int, key_bits: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in zip(*batch.columns, strict=True):
            left_codes, right_codes, *fingerprints = (
                field.values.to_numpy() for field in row
            )
            nodes, node_ids = np.unique(
                np.concatenate(fingerprints), return_inverse=True
            )
            roots = np.arange(len(nodes))
            for a, b in _find_close_pairs(
                left_codes, right_codes, max_distance, key_bits
            ):
                roots = _union_sets(roots, node_ids[a], node_ids[len(left_codes) + b])
            is_non_root = roots != np.arange(len(nodes))
            yield pa.record_batch(
                {"src": nodes[is_non_root], "dst": nodes[roots[is_non_root]]}
            )


def choose_key_block_count(num_fingerprints: int, max_distance: int) -> int:
    """Return the fewest key blocks that give at most one page per key, subject to `MAX_INDEXES`.

    Assumes uniformly distributed fingerprints.
    """
    key_blocks = 1
    while (
        num_fingerprints >> (64 // (max_distance + key_blocks) * key_blocks) > PAGE_SIZE
        and math.comb(max_distance + key_blocks + 1, max_distance) <= MAX_INDEXES
    ):
        key_blocks += 1
    return key_blocks


def _compute_gray_order_codes(
    fingerprints: DataFrame, num_blocks: int, key_blocks: int
) -> DataFrame:
    """Compute each fingerprint's permuted `code` for every `layout`, sorted in Gray order.

    Trailing bits that belong to no block stay in place.
    """
    width = 64 // num_blocks
    shifts = range(64 - width, -1, -width)[:num_blocks]
    layouts = ", ".join(
        f"array({literals(sorted(shifts, key=lambda shift: shift not in key))})"
        for key in combinations(shifts, key_blocks)
    )
    block_exprs = (
        f"((fingerprint >>> sources[{i}]) & (-1L >>> {64 - width})) << {shift}"
        for i, shift in enumerate(shifts)
    )
    ranked = (
        fingerprints.selectExpr(
            "*", f"posexplode(array({layouts})) AS (layout, sources)"
        )
        .withColumn(
            "code",
            expr(f"{' | '.join(block_exprs)} | fingerprint & {2 ** shifts[-1] - 1}"),
        )
        .withColumn("gray_rank", col("code"))
    )
    for shift in (1, 2, 4, 8, 16, 32):
        ranked = ranked.withColumn(
            "gray_rank", expr(f"gray_rank ^ (gray_rank >>> {shift})")
        )
    return ranked.orderBy("layout", "gray_rank").select("layout", "code", "fingerprint")


def _find_candidate_page_pairs(
    pages: DataFrame, max_distance: int, key_bits: int
) -> DataFrame:
    """Return the `head` codes of page pairs that may contain matches, including self-pairs.

    Pages are contiguous sorted ranges, so only their first and last keys can span other pages.
    """
    boundary_keys = [
        shiftrightunsigned(column, 64 - key_bits) for column in ("head", "tail")
    ]
    roots = pages.select(
        "layout",
        explode(array_distinct(array(*boundary_keys))).alias("key"),
        struct("head", "mask", "pattern").alias("a"),
    )
    return (
        roots.join(roots.withColumnRenamed("a", "b"), ["layout", "key"])
        .filter("a.head <= b.head")
        .filter(
            f"bit_count((a.pattern ^ b.pattern) & a.mask & b.mask) <= {max_distance}"
        )
        .selectExpr("layout", "a.head AS our_head", "b.head AS their_head")
        .distinct()
    )


def find_spanning_edges(
    fingerprints: DataFrame,
    max_distance: int,
    scratch: Scratch,
    key_blocks: int = 1,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Return `src`, `dst` edges spanning the components formed by pairs within `max_distance` bits.

    `fingerprints` must have a single bigint column, `fingerprint`, with no duplicates. Each page
    pair emits fewer edges than it has fingerprints, so dense clusters never expand into all pairs.
    The connected components do not depend on `key_blocks` or `page_size`.
    """
    num_blocks = max_distance + key_blocks
    if not 0 < key_blocks <= num_blocks <= 64:
        raise ValueError(
            "max_distance must be from 0 to 64 minus the number of key blocks"
        )
    key_bits = 64 // num_blocks * key_blocks
    pages = scratch.save(
        _compute_gray_order_codes(fingerprints, num_blocks, key_blocks).mapInArrow(
            partial(_split_into_pages, page_size=page_size), _PAGE_SCHEMA
        )
    )
    page_pairs = _find_candidate_page_pairs(pages, max_distance, key_bits)
    for side in ("our", "their"):
        page_expr = f"struct(codes, fingerprints) AS {side}"
        leaves = pages.selectExpr("layout", f"head AS {side}_head", page_expr)
        page_pairs = page_pairs.join(leaves, ["layout", f"{side}_head"])
    pair_arrays = page_pairs.select(
        "our.codes", "their.codes", "our.fingerprints", "their.fingerprints"
    )
    return pair_arrays.toDF("ours", "theirs", "our_prints", "their_prints").mapInArrow(
        partial(_link_pages, max_distance=max_distance, key_bits=key_bits),
        "src bigint, dst bigint",
    )
