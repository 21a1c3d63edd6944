"""Traversals of a directed graph, given as a DataFrame of distinct (`src`, `dst`) edges.

Traversing one hop per Spark job would take as many jobs as the longest path has edges. These
operators use path doubling instead: they repeatedly self-join the edges, so a path of a thousand
hops takes about ten iterations. Every iteration is checkpointed to the workspace.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from firmbook.frames import exprs, union_all
from firmbook.operators.dedupe import keep_min_per_key
from firmbook.storage.workspace import Scratch

# Maximum output size of an edge self-join, as a multiple of the original edge count.
MAX_EDGE_GROWTH = 4


def _count_two_hop_walks(edges: DataFrame) -> DataFrame:
    """Count the two-hop `walks` through each `node` (in-degree times out-degree)."""
    endpoints = edges.selectExpr(
        "stack(2, src, 1D, 0D, dst, 0D, 1D) AS (node, leaves, enters)"
    )
    return (
        endpoints.groupBy("node")
        .agg(expr("sum(leaves) * sum(enters) AS walks"))
        .filter("walks > 0")
    )


class _ShortcutHierarchy:
    """The original edges plus levels of shortcuts, each spanning two edges of the previous level.

    If a level would be too large, shortcuts through the nodes with the most two-hop walks are
    skipped. A hub then adds one iteration to the paths through it, without affecting the rest of
    the graph.
    """

    def __init__(self, edges: DataFrame, scratch: Scratch):
        self._scratch = scratch
        base_level, metrics = scratch.save_measured(
            edges.selectExpr("src", "dst", "1 AS length"), "count(*) AS edges"
        )
        self.levels = [base_level]
        self._budget = MAX_EDGE_GROWTH * metrics["edges"]
        self._exhausted = False

    def add_level(self) -> None:
        if self._exhausted:
            return
        last_level = self.levels[-1]
        walks = _count_two_hop_walks(last_level).selectExpr(
            "*", "int(log2(walks)) AS magnitude"
        )
        totals = sorted(walks.groupBy("magnitude").sum("walks").collect())
        num_in_budget = sum(
            acc <= self._budget for acc in accumulate(row[1] for row in totals)
        )
        self._exhausted = not num_in_budget
        if num_in_budget:
            eligible_nodes = walks.filter(
                f"magnitude <= {totals[num_in_budget - 1].magnitude}"
            )
            two_hop_edges = (
                last_level.join(eligible_nodes, expr("dst = node"), "left_semi")
                .join(last_level.selectExpr("src AS dst", "dst AS beyond"), "dst")
                .selectExpr("src", "beyond AS dst", "2 * length AS length")
            )
            shortcuts = two_hop_edges.filter(
                f"src != dst AND length <= {min(self._budget, 2**29)}"
            )
            self.levels.append(self._scratch.save(shortcuts.distinct()))


class _ShortcutLevel:
    """Shortcut `edges` between the endpoints of all `length`-hop walks, with summed `weight`."""

    def __init__(self, weighted_edges: DataFrame):
        self._scratch = Scratch(weighted_edges.sparkSession, "steps")
        self.edges, metrics = self._scratch.save_measured(
            weighted_edges, "count(*) AS edges"
        )
        self.length = 1
        self._budget = MAX_EDGE_GROWTH * metrics["edges"]
        self._can_double = True

    def lengthen(self) -> None:
        """Double the shortcut length, unless hubs would push the edge count over budget."""
        self._can_double = (
            self._can_double and self._walks_of_two_steps() <= self._budget
        )
        if not self._can_double:
            return
        next_hop = self.edges.selectExpr(
            "src AS dst", "dst AS beyond", "weight AS onward_weight"
        )
        self.edges = self._scratch.save(
            self.edges.join(next_hop, "dst")
            .groupBy(*exprs("src", "beyond AS dst"))
            .agg(expr("sum(weight * onward_weight) AS weight"))
        )
        self._scratch.keep_only(self.edges)
        self.length *= 2

    def _walks_of_two_steps(self) -> float:
        return (
            _count_two_hop_walks(self.edges)
            .agg(expr("coalesce(sum(walks), 0)"))
            .first()[0]
        )

    def release(self) -> None:
        self._scratch.keep_only()


def get_nodes(edges: DataFrame) -> DataFrame:
    """Return the distinct edge endpoints as `node`."""
    return edges.selectExpr("explode(array(src, dst)) AS node").distinct()


def _spread(
    edges: DataFrame, seeds: DataFrame, keys: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Propagate each seed's `origin` from its `node`, keeping the minimum `by` per `keys`.

    Each iteration expands only the frontier (entries added or improved by the previous iteration)
    along every edge and shortcut, and writes only new or improved entries.
    """
    scratch = Scratch(edges.sparkSession, "spread")
    shortcuts = _ShortcutHierarchy(edges, scratch)
    frontiers = [scratch.save(seeds.selectExpr("node", "origin", "0 AS distance"))]
    order_by = dict.fromkeys(
        column for column in (*by, "origin", "distance") if column not in keys
    )
    old, new = (
        ", ".join(f"{side}.{column}" for column in order_by) for side in ("old", "new")
    )
    not_improved = " AND ".join(
        [*(f"old.{k} = new.{k}" for k in keys), f"({old}) <= ({new})"]
    )
    while True:
        candidates = (
            frontiers[-1]
            .join(union_all(shortcuts.levels), expr("node = src"))
            .selectExpr("dst AS node", "origin", "distance + length AS distance")
        )
        improved, metrics = scratch.save_measured(
            keep_min_per_key(candidates, keys, by)
            .alias("new")
            .join(union_all(frontiers).alias("old"), expr(not_improved), "left_anti"),
            "count(*) AS entries",
        )
        if not metrics["entries"]:
            result = scratch.save(keep_min_per_key(union_all(frontiers), keys, by))
            scratch.keep_only(result)
            return result
        frontiers.append(improved)
        shortcuts.add_level()


def compute_shortest_distances(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the shortest `distance` from each source (`origin`) to every `node` it reaches.

    Each source is included at distance 0.
    """
    return _spread(
        edges, sources.selectExpr("node", "node AS origin"), ["node", "origin"], []
    )


def find_nearest_source(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the nearest source (`origin`) and its `distance` for each reachable `node`.

    Ties are broken by the smallest source ID.
    """
    return _spread(
        edges, sources.selectExpr("node", "node AS origin"), ["node"], ["distance"]
    )


def propagate_min_label(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the minimum `origin` label among each `node` and its ancestors."""
    return _spread(edges, labels, ["node"], ["origin"]).drop("distance")


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-5
) -> DataFrame:
    """Compute PageRank as `node` and `rank`, normalised to a mean of 1.

    The relative error is at most about `tolerance`.

    Redistributing the rank of dangling nodes only scales the solution, so the ranks are
    proportional to the series 1 + M1 + M²1 + ..., where M is the damped transition matrix. `total`
    is the partial sum, `term` the next term, and `head` the sum of the first k terms, where k is
    the shortcut length. Each iteration multiplies `total` and `term` by M^k and adds `head` to
    `total`. The remainder of the series is at most the largest `term` times the solution, which
    gives the error bound.
    """
    scratch = Scratch(edges.sparkSession, "page-rank")
    weights = scratch.save(
        edges.groupBy("src").agg(expr(f"{damping}D / count(*) AS weight"))
    )
    shortcuts = _ShortcutLevel(edges.join(weights, "src"))
    series = get_nodes(shortcuts.edges).selectExpr(
        "node", "1D AS head", "1D AS total", "0D AS term"
    )
    first_term = shortcuts.edges.selectExpr("dst AS node", "weight AS term")
    sum_exprs = exprs(
        *(f"coalesce(sum({c}), 0) AS {c}" for c in ("head", "total", "term"))
    )
    series = scratch.save(
        union_all([series, first_term]).groupBy("node").agg(*sum_exprs)
    )
    while True:
        contributions = series.join(shortcuts.edges, expr("node = src")).selectExpr(
            "dst AS node", "weight * total AS total", "weight * term AS term"
        )
        head_terms = series.selectExpr("node", "head", "head AS total")
        series, metrics = scratch.save_measured(
            union_all([head_terms, contributions]).groupBy("node").agg(*sum_exprs),
            "coalesce(max(term), 0) AS error",
            "coalesce(avg(total), 1) AS mean",
        )
        scratch.keep_only(series)
        if metrics["error"] <= tolerance:
            shortcuts.release()
            return series.select("node", (col("total") / metrics["mean"]).alias("rank"))
        prev_length = shortcuts.length
        shortcuts.lengthen()
        if shortcuts.length > prev_length:
            series = series.withColumn("head", col("total"))
