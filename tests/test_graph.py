"""Tests for the graph algorithms against a breadth-first search reference, on mixed topologies."""

import random
from collections import defaultdict
from functools import cache
from itertools import pairwise

import pytest

from tallyworks.operators import graph, joins
from tallyworks.sinks.workspace import IterationCheckpoint
from tests.support import to_multiset


def path(prefix, *node_ids):
    return {
        (f"{prefix}{source}", f"{prefix}{target}")
        for source, target in pairwise(node_ids)
    }


def build_edges():
    rng = random.Random(5)
    edges = path("chain", *range(40)) | path("ring", *range(21), 0)
    edges |= path("eight", 0, 1, 2, 0, 3, 4, 0)
    edges |= path("diamond", 0, 1, 2, 3) | path("diamond", 0, 3)
    # A chain of cycles, with nodes before, between and after them that belong to no cycle.
    edges |= (
        path("row", *range(14))
        | path("row", 3, 2)
        | path("row", 7, 5)
        | path("row", 11, 10)
    )
    for spoke in range(25):
        edges |= {
            (f"in{spoke}", "hub"),
            ("hub", f"out{spoke}"),
            (f"out{spoke}", "chain30"),
        }
    for subgraph, (num_nodes, num_edges) in enumerate(
        [(30, 25), (30, 40), (30, 60), (12, 70)] * 2
    ):
        for _ in range(num_edges):
            endpoints = rng.sample(range(num_nodes), 2)
            edges |= path(
                f"drawn{subgraph}_", *(sorted(endpoints) if subgraph < 4 else endpoints)
            )
    return sorted(edges)


EDGES = build_edges()
NODES = sorted({node for edge in EDGES for node in edge})
SUCCESSORS = {
    node: [target for source, target in EDGES if source == node] for node in NODES
}


@cache
def hops_from(start):
    hops, queue = {start: 0}, [start]
    for node in queue:
        for target in SUCCESSORS[node]:
            if target not in hops:
                hops[target] = hops[node] + 1
                queue.append(target)
    return hops


def circle_of(node):
    return frozenset(target for target in hops_from(node) if node in hops_from(target))


@cache
def depth_of(node):
    if any(len(circle_of(reachable_node)) > 1 for reachable_node in hops_from(node)):
        return None
    return max((1 + depth_of(target) for target in SUCCESSORS[node]), default=0)


@pytest.fixture(scope="module")
def links(table):
    return table(EDGES, "source string, target string")


@pytest.fixture(params=["plain", "salted"])
def either_join(request, monkeypatch):
    if request.param == "salted":
        monkeypatch.setattr(joins, "HOT_KEY_ROWS", 20)


@pytest.mark.usefixtures("either_join")
def test_reachable_pairs(links):
    expected = [
        (node, target, hops)
        for node in NODES
        for target, hops in hops_from(node).items()
        if hops
    ]
    assert to_multiset(graph.reachable_pairs(links)) == to_multiset(expected)


@pytest.mark.usefixtures("either_join")
def test_min_reachable_labels(table, links):
    rng = random.Random(9)
    labels = {node: rng.randint(-5, 99) for node in rng.sample(NODES, 40)} | {
        "chain39": -9
    }
    reachable = {
        node: [labels[n] for n in hops_from(node) if n in labels] for node in NODES
    }
    labels_df = table(
        [*labels.items(), ("alone", 3), ("blank", None)], "node string, value int"
    )
    expected = [
        (node, min(candidates)) for node, candidates in reachable.items() if candidates
    ]
    assert to_multiset(graph.min_reachable_labels(links, labels_df)) == to_multiset(
        [*expected, ("alone", 3)]
    )


def test_longest_path_lengths(links):
    assert to_multiset(graph.longest_path_lengths(links)) == to_multiset(
        (node, depth_of(node)) for node in NODES
    )


def test_cycle_groups_match_strongly_connected_components(links):
    groups = defaultdict(list)
    for node, group in graph.cycle_groups(links).collect():
        groups[group].append(node)
    components = {
        component for component in map(circle_of, NODES) if len(component) > 1
    }
    assert sorted(map(sorted, groups.values())) == sorted(map(sorted, components))


def test_long_chain_converges_in_few_iterations(table, monkeypatch):
    iterations = []
    original_advance = IterationCheckpoint.advance

    def spy_advance(*args, **kwargs):
        iterations.append(1)
        return original_advance(*args, **kwargs)

    monkeypatch.setattr(IterationCheckpoint, "advance", spy_advance)
    chain_df = table(pairwise(range(2001)), "source int, target int")
    assert to_multiset(graph.longest_path_lengths(chain_df)) == to_multiset(
        (node, 2000 - node) for node in range(2001)
    )
    assert len(iterations) < 15
