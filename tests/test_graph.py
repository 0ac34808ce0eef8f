"""Compare the graph operators with naive traversals in plain Python."""

from __future__ import annotations

import random

import pytest

from tests.support import to_multiset, create_df
from varve.operators import graph


def make_shuffled_chain(length: int, closed: bool) -> dict[int, int | None]:
    nodes = random.Random(length).sample(range(length), length)
    return dict(zip(nodes, [*nodes[1:], nodes[length // 3] if closed else None]))


def make_random_parents(seed: int) -> dict[int, int | None]:
    rng = random.Random(seed)
    return {
        node: rng.choice([None, 0, *rng.choices(range(-3, 65), k=9)])
        for node in range(60)
    }


GRAPH_CASES = {
    "long_chain": make_shuffled_chain(70, closed=False),
    "tail_into_a_cycle": make_shuffled_chain(36, closed=True),
    "loops_and_unknown_parents": {1: 1, 2: 1, 3: 4, 4: 3, 5: 99, 6: 5, 7: None},
    "random": make_random_parents(1),
    "empty": {},
}


@pytest.fixture(params=GRAPH_CASES)
def parents(request) -> dict[int, int | None]:
    return GRAPH_CASES[request.param]


def get_ancestor_path(parents: dict[int, int | None], node: int) -> list[int]:
    path = [node]
    while (node := parents[node]) in parents and node not in path:
        path.append(node)
    return path


def test_find_roots(spark, parents):
    expected = []
    for node in parents:
        path = get_ancestor_path(parents, node)
        has_cycle = parents[path[-1]] in parents
        root, depth = (None, None) if has_cycle else (path[-1], len(path) - 1)
        expected.append((node, root, depth, has_cycle))
    nodes_df = create_df(spark, parents.items(), "id bigint, up bigint")
    assert to_multiset(graph.find_roots(nodes_df, "id", "up")) == to_multiset(expected)


def test_subtree_totals(spark, parents):
    rows = [(node, parent, node + 1) for node, parent in parents.items()]
    expected = [
        (
            root,
            parent,
            sum(
                node + 1 for node in parents if root in get_ancestor_path(parents, node)
            ),
        )
        for root, parent in parents.items()
    ]
    nodes_df = create_df(spark, rows, "id bigint, up bigint, weight bigint")
    assert to_multiset(
        graph.compute_subtree_totals(nodes_df, "id", "up", ["weight"])
    ) == to_multiset(expected)


def test_connected_components(spark, parents):
    edges = [*parents.items(), *parents.items(), (None, 1)]
    edges += [(node, node + 30) for node in list(parents)[:2]]
    labels = {node: node for node in parents}
    for _ in parents:
        for src, dst in edges:
            if src in labels and dst in labels:
                labels[src] = labels[dst] = min(labels[src], labels[dst])
    components_df = graph.components(
        create_df(spark, edges, "id bigint, twin bigint"), "id", "twin"
    )
    assert to_multiset(components_df) == to_multiset(labels.items())
