"""Tests for connected components."""

import random

import pytest

from linecycle.operators.components import connected_components
from tests.support.results import assert_rows


def _compute_expected_components(edges: list[tuple[int, int]]) -> dict[int, int]:
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return {
        node: min(component)
        for node, component in components.items()
        if node != min(component)
    }


def _generate_mixed_graph(rng: random.Random) -> list[tuple[int, int]]:
    shuffled = rng.sample(range(1_000, 1_200), 200)
    chains = [*zip(range(-100, 100), range(-99, 101)), *zip(shuffled, shuffled[1:])]
    star = [(2_500, node) for node in range(2_000, 2_300)]
    sparse = [
        (rng.randrange(3_000, 3_400), rng.randrange(3_000, 3_400)) for _ in range(250)
    ]
    return [*chains, *star, *sparse, *sparse[:20], (5_000, 5_000)]


@pytest.mark.parametrize(
    "edges",
    [[], [(3, 1), (3, 2)], _generate_mixed_graph(random.Random(4))],
    ids=["none", "fork", "mixed"],
)
def test_components_match_set_union_reference(frame, edges):
    result_df = connected_components(
        frame("a bigint, b bigint", *edges, (7_000, None)), "a", "b"
    )
    assert_rows(result_df, _compute_expected_components(edges).items())
