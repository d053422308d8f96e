"""Tests comparing connected components and chain segments with a breadth-first search."""

from collections import defaultdict
from random import Random

import pytest

from stakescope.operators.components import connected_components
from stakescope.plans.blocks import chain_segments
from stakescope.plans.validators import operator_clusters
from tests.comparison import assert_same_rows, fetch_sql_rows
from tests.rows import frame, make_snapshot


def reference_connected_components(nodes, edges) -> set[frozenset]:
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    unvisited, components = set(nodes), set()
    while unvisited:
        component, frontier = set(), {unvisited.pop()}
        while frontier:
            component |= frontier
            frontier = {
                neighbour for node in frontier for neighbour in neighbours[node]
            } - component
        unvisited -= component
        components.add(frozenset(component))
    return components


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = Random(1)
    edges = [(f"chain{n}", f"chain{n + 1}") for n in range(200)]
    edges += [("hub", f"leaf{n}") for n in range(150)]
    edges += [
        (f"any{rng.randrange(150)}", f"any{rng.randrange(150)}") for _ in range(90)
    ]
    edges += [("", "a"), ("a", ""), ("loop", "loop")]

    nodes_by_component = defaultdict(list)
    edges_df = frame(spark, edges + [("lone", None)], "a string, b string")
    for node, component in connected_components(edges_df).collect():
        nodes_by_component[component].append(node)

    linked_nodes = {node for edge in edges if edge[0] != edge[1] for node in edge}
    assert sum(map(len, nodes_by_component.values())) == len(linked_nodes)
    assert set(
        map(frozenset, nodes_by_component.values())
    ) == reference_connected_components(linked_nodes, edges)
    assert all(component in nodes for component, nodes in nodes_by_component.items())


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_chain_segments(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    blocks = fetch_sql_rows(
        "SELECT block_hash, previous_block_hash, slot FROM chain_blocks WHERE block_hash NOTNULL",
        data_dir,
    )
    slots_by_hash = defaultdict(list)
    for block_hash, _, slot in blocks:
        slots_by_hash[block_hash].append(slot)
    edges = [(child, parent) for child, parent, _ in blocks if parent in slots_by_hash]

    expected = []
    for segment in reference_connected_components(slots_by_hash, edges):
        segment_slots = [
            slot for block_hash in segment for slot in slots_by_hash[block_hash]
        ]
        expected.append(
            (min(segment), len(segment), min(segment_slots), max(segment_slots))
        )
    assert_same_rows(chain_segments(spark, data_dir).collect(), expected)


def test_vote_keys_are_linked_only_by_shared_non_empty_node_keys(spark, land):
    pairs = [
        ("c", "n1"),
        ("b", "n1"),
        ("b", "n2"),
        ("a", "n2"),
        ("x", ""),
        ("y", ""),
        ("n1", None),
    ]
    landed = land(validator_snapshots=[make_snapshot(*pair) for pair in pairs])
    assert_same_rows(
        operator_clusters(spark, landed.folder).collect(),
        [(key, "a", 3, 2) for key in "abc"]
        + [(key, key, 1, 0) for key in ("x", "y", "n1")],
    )


def test_long_chain_of_shared_node_keys_forms_one_cluster(spark, land):
    vote_keys = [f"vote{n:03}" for n in range(400)]
    rows = [
        make_snapshot(key, f"node{n + offset}")
        for n, key in enumerate(vote_keys)
        for offset in (0, 1)
    ]
    clusters_df = operator_clusters(spark, land(validator_snapshots=rows).folder)
    assert_same_rows(
        clusters_df.collect(), [(key, "vote000", 400, 401) for key in vote_keys]
    )
