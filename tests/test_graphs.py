"""Edge-case tests for connected components and PageRank."""

import random
from collections import Counter
from itertools import pairwise

import pytest

from tests.brute_force import exact, terms
from tests.compare import assert_same_rows, collect_rows
from veilspan.operators import skew
from veilspan.operators.components import connected_components
from veilspan.operators.pagerank import pagerank


def test_components_handle_long_chain_star_and_isolated_vertices(frame):
    chain = [f"c{n}" for n in random.Random(5).sample(range(3000), 3000)]
    edges = [*pairwise(chain), *(("hub", f"s{n}") for n in range(1500))]
    edges += [("loner", "loner"), ("x", "y"), ("y", "x"), ("", "")]
    components_df = connected_components(frame(edges, "a string, b string"))
    assert_same_rows(
        collect_rows(components_df),
        terms.components({v for e in edges for v in e}, edges),
    )


def test_components_handle_empty_graph(frame):
    assert connected_components(frame([], "a string, b string")).isEmpty()


@pytest.mark.parametrize(
    "links",
    [
        pytest.param([], id="no links"),
        pytest.param(
            [*pairwise(range(8)), (7, 0), (3, 9), (3, 9), (8, 0)], id="cycle with exit"
        ),
    ],
)
def test_pagerank_solves_the_walk(frame, links):
    vertices = frame([(n,) for n in range(11)], "vertex int")
    weighted_edges = [(*link, weight) for link, weight in Counter(links).items()]
    scores = pagerank(
        vertices, frame(weighted_edges, "source int, target int, weight int")
    )
    assert_same_rows(
        collect_rows(scores), exact.solve_stationary_distribution(range(11), links)
    )


@pytest.mark.parametrize("broadcasts", [True, False])
def test_pagerank_with_large_graph_query_plans(frame, request, monkeypatch, broadcasts):
    monkeypatch.setattr(skew, "MAX_UNSHUFFLED_BYTES", 0)
    if not broadcasts:
        request.getfixturevalue("no_broadcasts")
    test_pagerank_solves_the_walk(frame, [(0, 1), (1, 2), (0, 2), (0, 2)])
