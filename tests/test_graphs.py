"""Test graph operators against reference implementations on graphs with chains, hubs and cycles."""

import random
from collections import defaultdict

import numpy as np
import pytest

from firmbook.operators import components, paths
from firmbook.ownership.queries import owner_influence, ownership_links
from firmbook.session import configured
from firmbook.storage.workspace import Scratch
from tests.support import NO_COALESCE_CONF, get_final_plan, make_df

_RANDOM = random.Random(4)

GRAPHS = {
    "sparse": {tuple(_RANDOM.sample(range(120), 2)) for _ in range(150)},
    "rings on a chain": {(n, n + 1) for n in range(40)} | {(9, 3), (21, 20), (40, 25)},
    "hub": {(n, 0) for n in range(1, 30)}
    | {(0, n) for n in range(28, 60)}
    | {(59, 60), (60, 61)},
    "empty": set(),
}


@pytest.fixture(params=GRAPHS)
def edges(request):
    return sorted(GRAPHS[request.param])


def make_edges_df(spark, edges):
    return make_df(spark, "src bigint, dst bigint", *edges)


def get_nodes(edges):
    return sorted({node for edge in edges for node in edge})


def search(edges, source):
    adjacency = defaultdict(list)
    for src, dst in edges:
        adjacency[src].append(dst)
    distances, queue = {source: 0}, [source]
    for node in queue:
        for neighbour in adjacency[node]:
            if neighbour not in distances:
                distances[neighbour] = distances[node] + 1
                queue.append(neighbour)
    return distances


def solve_page_rank(edges):
    index = {node: position for position, node in enumerate(get_nodes(edges))}
    adjacency = np.zeros((len(index), len(index)))
    for src, dst in edges:
        adjacency[index[dst], index[src]] = 1
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    coefficients = np.eye(len(index)) - 0.85 * adjacency / adjacency.sum(axis=0)
    return dict(
        zip(
            index, np.linalg.solve(coefficients, np.full(len(index), 0.15)), strict=True
        )
    )


def test_shortest_distances_and_nearest_sources_match_bfs(spark, edges):
    sources = [*get_nodes(edges)[1::9], 999]
    sources_df = make_df(spark, "node bigint", *zip(sources))
    expected = sorted(
        (n, source, d) for source in sources for n, d in search(edges, source).items()
    )
    assert (
        sorted(
            paths.compute_shortest_distances(
                make_edges_df(spark, edges), sources_df
            ).collect()
        )
        == expected
    )

    nearest = {}
    for node, source, distance in sorted(expected, key=lambda row: (row[2], row[1])):
        nearest.setdefault(node, (node, source, distance))
    actual = paths.find_nearest_source(
        make_edges_df(spark, edges), sources_df
    ).collect()
    assert sorted(actual) == sorted(nearest.values())


@pytest.mark.parametrize(("spokes", "most_saves"), [(0, 25), (300, 30)])
def test_long_chain_converges_in_few_iterations_with_or_without_hub(
    spark, monkeypatch, spokes, most_saves
):
    save_calls, original_save = [], Scratch.save
    monkeypatch.setattr(
        Scratch, "save", lambda *args: save_calls.append(1) or original_save(*args)
    )
    edges = [(n, n + 1) for n in range(1000)]
    edges += [edge for n in range(spokes) for edge in ((2000 + n, 0), (0, 3000 + n))]
    distances_df = paths.compute_shortest_distances(
        make_edges_df(spark, edges), make_df(spark, "node bigint", (0,))
    )
    assert sorted(distances_df.collect()) == sorted(
        (n, 0, d) for n, d in search(edges, 0).items()
    )
    assert len(save_calls) < most_saves


def test_star_edges_do_not_broadcast_members_exploded_from_small_file(spark):
    saved_df = Scratch(spark, "members").save(spark.range(3))
    members_df = saved_df.selectExpr(
        "id AS node", "explode(sequence(500 * id, 500 * id + 500)) AS tie"
    )
    edges_df = components.build_star_edges(members_df)
    assert "Broadcast" not in get_final_plan(edges_df)
    assert sorted(edges_df.collect()) == [(0, 0), (1, 0), (1, 1), (2, 1)]


def test_connected_components(spark, edges):
    undirected_edges = edges + [edge[::-1] for edge in edges]
    reachable = {node: search(undirected_edges, node) for node in get_nodes(edges)}
    with configured(spark, NO_COALESCE_CONF):
        actual = components.connected_components(make_edges_df(spark, edges)).collect()
    assert sorted(actual) == [
        (node, min(component), len(component)) for node, component in reachable.items()
    ]


def test_strongly_connected_components(spark, edges):
    reachable = {node: search(edges, node) for node in get_nodes(edges)}
    scc_by_node = {
        node: [other for other in reachable[node] if node in reachable[other]]
        for node in reachable
    }
    expected = [
        (node, min(scc), len(scc)) for node, scc in scc_by_node.items() if len(scc) > 1
    ]
    assert (
        sorted(components.strong_components(make_edges_df(spark, edges)).collect())
        == expected
    )


def test_page_rank_matches_linear_system_solution(spark, edges):
    actual = dict(paths.page_rank(make_edges_df(spark, edges)).collect())
    assert actual == pytest.approx(solve_page_rank(edges), rel=2e-5)


def test_owner_influence_matches_page_rank_on_owned_to_owner_edges(spark, small_dir):
    owner_edges = ownership_links(spark, small_dir).select("owned", "owner").collect()
    actual = dict(owner_influence(spark, small_dir).collect())
    assert actual == pytest.approx(solve_page_rank(owner_edges), rel=2e-5)
