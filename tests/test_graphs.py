"""Tests that connected components and tree roots match an in-memory traversal of small graphs."""

from collections import defaultdict
from itertools import pairwise
from random import Random

from stepwell.analytics.graphs import connected_components, find_tree_roots
from tests.support import to_multiset, make_df, collect_as_dict


def test_connected_components_on_path_star_cyclic_and_random_graphs(spark):
    rng = Random(3)
    edges = [
        *pairwise(rng.sample(range(100), 100)),
        *((199, leaf) for leaf in range(100, 199)),
        *((rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(150)),
        *[(500, 501), (501, 500), (500, 501), (502, 502), (503, None), (None, None)],
    ]
    adjacency = defaultdict(set)
    for src, dst in edges:
        if None not in (src, dst) and src != dst:
            adjacency[src].add(dst)
            adjacency[dst].add(src)
    expected = {}
    for component_id in sorted(adjacency):
        queue = [component_id]
        for node in queue:
            if (node,) not in expected:
                expected[node,] = component_id
                queue.extend(adjacency[node])

    assert (
        collect_as_dict(connected_components(make_df(spark, "a INT, b INT", edges)))
        == expected
    )


def test_find_tree_roots_handles_deep_and_wide_trees_and_excludes_cycles(spark):
    rng = Random(4)
    parents = {node: node - 1 for node in range(1, 65)}
    parents |= {node: 100 for node in range(101, 200)}
    parents |= {node: rng.randrange(200, 310) for node in range(200, 300)}
    parents |= {400: 401, 401: 402, 402: 400, 403: 402}
    expected = []
    for node in parents:
        ancestor, depth = node, 0
        while ancestor in parents and depth <= len(parents):
            ancestor, depth = parents[ancestor], depth + 1
        if ancestor not in parents:
            expected.append((node, ancestor, depth))

    roots_df = find_tree_roots(
        make_df(spark, "node INT, parent INT", list(parents.items()))
    )
    assert sorted(to_multiset(roots_df).elements()) == sorted(expected)


def test_empty_graph_returns_empty_results(spark):
    empty_df = make_df(spark, "node INT, parent INT", [])
    assert connected_components(empty_df).isEmpty()
    assert find_tree_roots(empty_df).isEmpty()
