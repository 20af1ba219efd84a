import random
from itertools import pairwise

import pytest

from driftline.operators import graphs
from tests.support import frame, collect_sorted_rows


def find_root_and_depth(parents, node):
    visited = set()
    while node in parents and node not in visited:
        visited.add(node)
        node = parents[node]
    return (None, None) if node in parents else (node, len(visited))


def find_reference_components(edges):
    components = {}
    for a, b in edges:
        if a != b:
            merged = components.get(a, {a}) | components.get(b, {b})
            components.update(dict.fromkeys(merged, merged))
    return sorted((node, min(component)) for node, component in components.items())


def test_find_roots_matches_reference_within_five_passes(spark, monkeypatch):
    rng = random.Random(2)
    materialize_calls = []
    original_materialize = graphs.materialize_counting
    monkeypatch.setattr(
        graphs,
        "materialize_counting",
        lambda *args: materialize_calls.append(args) or original_materialize(*args),
    )
    parents = {node: node - 1 for node in range(1, 1_000)}
    parents |= {node: rng.randrange(2_000, 2_310) for node in range(2_000, 2_300)}
    parents |= {5_000: 5_000, 5_001: 5_000, 5_002: 5_003, 5_003: 5_002}

    roots_df = graphs.find_roots(
        frame(spark, "node bigint, parent bigint", parents.items())
    )

    assert collect_sorted_rows(roots_df) == [
        (node, *find_root_and_depth(parents, node)) for node in sorted(parents)
    ]
    assert len(materialize_calls) <= 5


@pytest.mark.parametrize("length", [0, 1, 3, 4, 5, 15, 16])
def test_chain_ending_at_pass_boundary_is_not_treated_as_cycle(spark, length):
    parents = {node: node - 1 for node in range(1, length + 1)} | {-1: -1}
    roots_df = graphs.find_roots(
        frame(spark, "node bigint, parent bigint", parents.items())
    )
    assert collect_sorted_rows(roots_df) == [
        (node, *find_root_and_depth(parents, node)) for node in sorted(parents)
    ]


@pytest.mark.parametrize(
    "links",
    [
        list(pairwise(random.Random(3).sample(range(-100, 100), 200))),
        [(500, leaf) for leaf in range(300)] + [(7, 7), (900, 900)],
        [tuple(random.Random(seed).sample(range(400), 2)) for seed in range(220)],
    ],
    ids=["shuffled path", "star", "sparse"],
)
def test_connected_components_match_reference(spark, links):
    assert collect_sorted_rows(
        graphs.connected_components(frame(spark, "a bigint, b bigint", links))
    ) == find_reference_components(links)
