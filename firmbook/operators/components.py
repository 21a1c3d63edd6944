"""Connected and strongly connected components of an edge list with bigint `src` and `dst`."""

from collections.abc import Iterator
from itertools import batched, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from firmbook.frames import create_empty_df, exprs, register_module_by_value, union_all
from firmbook.operators.joins import join_aggregates, shuffle_join_aggregates
from firmbook.operators.paths import propagate_min_label, get_nodes
from firmbook.storage.workspace import Scratch

register_module_by_value(__name__)

# Number of Arrow batches of edges merged at a time, which bounds memory use per task.
BATCHES_PER_MERGE = 200

_LABELS_SCHEMA = "node bigint, label bigint"


def _merge_locally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield a candidate label per node: the lowest-ranked node in its task-local component."""
    for chunk in batched(batches, BATCHES_PER_MERGE):
        edges = pa.Table.from_batches(chunk)
        endpoints = np.concatenate([edges["src"], edges["dst"]])
        ranks, first_idx, inverse = np.unique(
            np.concatenate([edges["src_rank"], edges["dst_rank"]]),
            return_index=True,
            return_inverse=True,
        )
        nodes = endpoints[first_idx]
        root = np.arange(len(ranks))
        pairs = inverse.reshape(2, -1)
        while pairs.size:
            np.minimum.at(root, pairs.max(axis=0), pairs.min(axis=0))
            while not np.array_equal(root, root[root]):
                root = root[root]
            pairs = root[pairs]
            pairs = pairs[:, pairs[0] != pairs[1]]
        yield pa.record_batch(
            {"node": nodes, "label": nodes[root], "rank": ranks[root]}
        )


def _canonicalize_labels(labels: DataFrame) -> DataFrame:
    """Replace each arbitrary label with `component`, its minimum node ID, and add its `size`."""
    components = labels.groupBy("label").agg(
        *exprs("min(node) AS component", "count(*) AS size")
    )
    return join_aggregates(labels, components, "label", "inner").drop("label")


def build_star_edges(members: DataFrame) -> DataFrame:
    """Build an edge from each `node` to the minimum node with the same `tie` value.

    This gives the same connectivity as joining all pairs, with only one edge per row.
    """
    hubs = members.groupBy("tie").agg(*exprs("min(node) AS dst", "max(node) AS last"))
    return shuffle_join_aggregates(
        members, hubs.filter("dst != last"), "tie", "inner"
    ).selectExpr("node AS src", "dst")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `node`, `component` and `size` for each node linked to another, ignoring direction.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each iteration reranks the
    nodes with a one-to-one hash and merges every node into the lowest-ranked node connected to it
    in any task. The graph shrinks by at least a constant factor regardless of its diameter, and
    the edges of high-degree nodes stay distributed across all tasks.
    """
    scratch = Scratch(edges.sparkSession, "components")
    mappings = []
    for seed in count():
        undirected = edges.filter("src != dst").selectExpr(
            "least(src, dst) AS src", "greatest(src, dst) AS dst"
        )
        edges, metrics = scratch.save_measured(
            undirected.distinct(), "count(*) AS edges"
        )
        scratch.keep_only(edges, *mappings)
        if not metrics["edges"]:
            break
        mapping = scratch.save(
            edges.selectExpr(
                "*", *(f"xxhash64({seed}, {c}) AS {c}_rank" for c in ("src", "dst"))
            )
            .mapInArrow(_merge_locally, f"{_LABELS_SCHEMA}, rank bigint")
            .groupBy("node")
            .agg(expr("min_by(label, rank) AS label"))
        )
        mappings.append(mapping)
        for endpoint in ("src", "dst"):
            labelled = edges.join(mapping.toDF(endpoint, "label"), endpoint)
            edges = labelled.drop(endpoint).withColumnRenamed("label", endpoint)

    labels = (
        mappings.pop()
        if mappings
        else create_empty_df(edges.sparkSession, _LABELS_SCHEMA)
    )
    for prev_mapping in reversed(mappings):
        joined = prev_mapping.join(labels.toDF("label", "later"), "label", "left")
        labels = scratch.save(
            joined.selectExpr("node", "coalesce(later, label) AS label")
        )
    scratch.keep_only(labels)
    return _canonicalize_labels(labels)


def _trim_dangling_edges(edges: DataFrame) -> DataFrame:
    """Drop edges whose source has no incoming edge or whose destination has no outgoing edge."""
    with_incoming = edges.selectExpr("dst AS src")
    with_outgoing = edges.selectExpr("src AS dst")
    trimmed = join_aggregates(edges, with_incoming.distinct(), "src", "left_semi")
    return join_aggregates(trimmed, with_outgoing.distinct(), "dst", "left_semi")


def strong_components(edges: DataFrame) -> DataFrame:
    """Return `node`, `component` and `size` for strongly connected components of 2 or more nodes.

    Each iteration gives every node a random label and finds the minimum label among its ancestors
    and among its descendants. If the two match, the node shares a component with that label's
    node. Edges between nodes with different label pairs cannot be on a cycle and are pruned, which
    leaves few for the next iteration.
    """
    scratch = Scratch(edges.sparkSession, "strong-components")
    resolved = [create_empty_df(edges.sparkSession, _LABELS_SCHEMA)]
    for seed in count():
        edges, metrics = scratch.save_measured(
            _trim_dangling_edges(edges), "count(*) AS edges"
        )
        if not metrics["edges"]:
            break
        bidirectional = edges.selectExpr(
            "stack(2, true, src, dst, false, dst, src) AS (forward, tail, head)"
        ).selectExpr(
            "struct(forward, tail AS id) AS src", "struct(forward, head AS id) AS dst"
        )
        labels = get_nodes(bidirectional).selectExpr(
            "node", f"xxhash64({seed}, node.id) AS origin"
        )
        min_labels = scratch.save(
            propagate_min_label(bidirectional, labels)
            .groupBy(expr("node.id AS node"))
            .agg(
                *exprs(
                    "max(if(node.forward, origin, NULL)) AS above",
                    "max(if(node.forward, NULL, origin)) AS below",
                )
            )
        )
        resolved.append(
            min_labels.filter("above = below").selectExpr("node", "above AS label")
        )
        unresolved = min_labels.filter("above != below")
        edges = scratch.save(
            edges.join(unresolved.withColumnRenamed("node", "src"), "src")
            .join(
                unresolved.withColumnRenamed("node", "dst"), ["dst", "above", "below"]
            )
            .select("src", "dst")
        )
    return _canonicalize_labels(union_all(resolved)).filter("size > 1")
