"""Test hierarchies and connected components against plain Python, with broadcast joins off as on large tables."""

import random

import pytest

from docintake.operators import graphs
from tests.support.comparing import assert_rows
from tests.support.tables import make_df


@pytest.fixture(autouse=True)
def no_broadcasts(with_settings):
    with_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.fixture(scope="module")
def parents():
    """Return a parent map with deep and orphaned chains, various cycles, a long path into a cycle and a high-fan-out node."""
    rng = random.Random(4)
    unused_ids = iter(rng.sample(range(-500, 500), 1000))
    parent_by_node = {}
    for length, tail_target in [
        (40, None),
        (5, 9999),
        (1, 0),
        (2, 0),
        (3, 0),
        (8, 0),
        (21, 0),
        (25, 22),
    ]:
        chain = [next(unused_ids) for _ in range(length)]
        tail_parent = tail_target if tail_target in (None, 9999) else chain[tail_target]
        parent_by_node.update(zip(chain, [*chain[1:], tail_parent]))
    for _ in range(200):
        parent_by_node[next(unused_ids)] = rng.choice(
            [next(iter(parent_by_node)), rng.choice(list(parent_by_node))]
        )
    return parent_by_node


def walk_ancestors(parents, node):
    """Return the node and its distinct ancestors, plus the null, unknown or repeated ID that ended the traversal."""
    visited = []
    while node in parents and node not in visited:
        visited.append(node)
        node = parents[node]
    return visited, node


@pytest.mark.parametrize("broadcast_bytes", ["-1", "10m"])
def test_resolve_roots(spark, parents, with_settings, broadcast_bytes):
    with_settings({"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes})
    result = graphs.resolve_roots(
        make_df(spark, "id bigint, parent bigint", parents.items())
    ).collect()
    assert sorted(row.id for row in result) == sorted(parents)
    for row in result:
        visited, last_parent = walk_ancestors(parents, row.id)
        if last_parent in visited:
            assert row.status == "cyclic"
        else:
            expected = (
                ("rooted", visited[-1], len(visited) - 1)
                if last_parent is None
                else ("orphaned", last_parent, len(visited))
            )
            assert (row.status, row.top, row.depth) == expected


def test_subtree_totals(spark, parents):
    totals = dict.fromkeys(parents, 0)
    for node in parents:
        for ancestor in walk_ancestors(parents, node)[0]:
            totals[ancestor] += node * node
    nodes_df = make_df(
        spark,
        "id bigint, parent bigint, weight bigint",
        [(*edge, edge[0] ** 2) for edge in parents.items()],
    )
    assert_rows(graphs.compute_subtree_totals(nodes_df, ["weight"]), totals.items())


def test_connected_components(spark):
    rng = random.Random(5)
    edges = [
        (scope, rng.randrange(70), rng.randrange(70))
        for scope in "ab"
        for _ in range(55)
    ]
    components = {
        (scope, endpoint): {endpoint}
        for scope, *endpoints in edges
        for endpoint in endpoints
    }
    for scope, src, dst in edges:
        merged = components[scope, src] | components[scope, dst]
        components.update({(scope, member): merged for member in merged})
    expected = [
        (*node, min(component))
        for node, component in components.items()
        if node[1] != min(component)
    ]
    edges_df = make_df(spark, "scope string, id bigint, other bigint", edges)
    assert_rows(graphs.find_connected_components(edges_df, ["scope"]), expected)
