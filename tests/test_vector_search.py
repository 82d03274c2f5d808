"""Test dense top-k vector search against brute force, using small cells to exercise pruning."""

import numpy as np
import pyarrow as pa
import pytest

from broadsheet.frames import to_list_array
from broadsheet.search import vectors as vector_search
from broadsheet.search.cell_tree import CellBounds, CellTree, to_direction_and_norm
from broadsheet.search.tiles import TilingConfig, leading_scores
from broadsheet.search.vectors import (
    ApproximationConfig,
    VectorIndex,
    nearest_by_cosine,
)
from tests.helpers import assert_same_rows, rank_top_k, record_calls

SMALL_CELLS = TilingConfig(shard_rows=40, slice_rows=100, cell_rows=64)


def generate_skewed_vectors(n, seed, width=4):
    """Generate random vectors: about a third are identical, and some are zero or parallel."""
    rng = np.random.default_rng(seed)
    vectors = rng.normal(size=(n, width)) * rng.lognormal(size=(n, 1))
    vectors[::3] = vectors[0]
    vectors[1::50] = 0
    vectors[2::40] = vectors[2] * rng.uniform(0.1, 9, size=(len(vectors[2::40]), 1))
    return {f"id{i:04d}": vector for i, vector in enumerate(vectors)}


def brute_force_neighbours(vectors, k):
    unit_vectors = {key: v / np.linalg.norm(v) for key, v in vectors.items() if v.any()}
    matrix = np.array(list(unit_vectors.values()))
    for key, unit_vector in unit_vectors.items():
        scores = dict(zip(unit_vectors, matrix @ unit_vector, strict=True))
        del scores[key]
        yield from ((key, *match) for match in rank_top_k(scores, k))


@pytest.fixture
def table(frame):
    def build_vector_df(vectors):
        return frame(
            "id string, factors array<double>",
            [(k, list(v)) for k, v in vectors.items()],
        )

    return build_vector_df


@pytest.mark.parametrize("width", [4, 20, 100])
def test_pruned_search_by_dot_product_is_exact(frame, table, width):
    queries = generate_skewed_vectors(120, 1, width)
    candidates = generate_skewed_vectors(900, 2, width)
    k_by_query = {key: (0, 1, 10, 10, 100)[i % 5] for i, key in enumerate(queries)}
    queries_df = frame(
        "query_id string, k int, vector array<double>",
        [(key, k_by_query[key], list(vector)) for key, vector in queries.items()],
    )
    actual = VectorIndex(
        table(candidates).toDF("match_id", "vector"), SMALL_CELLS
    ).nearest(queries_df)
    expected = [
        (key, *match)
        for key, query in queries.items()
        for match in rank_top_k(
            {match_id: v @ query for match_id, v in candidates.items()}, k_by_query[key]
        )
    ]
    assert_same_rows(actual.select("query_id", "rank", "match_id", "score"), expected)


def test_pruned_search_by_cosine_is_exact(table):
    vectors = generate_skewed_vectors(900, seed=3)
    actual = nearest_by_cosine(table(vectors), "id", 10, tiling=SMALL_CELLS)
    assert_same_rows(actual, brute_force_neighbours(vectors, 10))


def test_approximate_search_has_high_recall_with_few_probes(table):
    vectors = generate_skewed_vectors(1500, seed=4)
    tiling = TilingConfig(shard_rows=200, cell_rows=128)
    approx_config = ApproximationConfig(probes=3, n_unproven=10)
    actual = nearest_by_cosine(
        table(vectors), "id", 10, allowance=approx_config, tiling=tiling
    ).collect()
    exact_matches = list(brute_force_neighbours(vectors, 10))
    kth_scores = {key: score for key, rank, _, score in exact_matches if rank == 10}
    assert len({(row.id, row.match_id) for row in actual}) == len(exact_matches)
    assert (
        np.mean([row.similarity >= kth_scores[row.id] - 1e-9 for row in actual]) >= 0.9
    )


def test_cosine_search_handles_extreme_magnitudes(table):
    actual = nearest_by_cosine(
        table({"a": [3e-200, 4e-200], "b": [1e200, 0.0]}), "id", 5
    )
    assert_same_rows(actual, [("a", 1, "b", 0.6), ("b", 1, "a", 0.6)])


@pytest.mark.parametrize("spread_of_lengths", [0.0, 0.5])
def test_bounds_prune_most_cells_without_missing_top_k(spread_of_lengths):
    rng = np.random.default_rng(5)
    directions = to_direction_and_norm(rng.normal(size=(2**17, 5)))[:, :-1]
    vectors = directions * rng.lognormal(
        sigma=spread_of_lengths, size=(len(directions), 1)
    )
    points, depth = to_direction_and_norm(vectors), 8
    cells = CellTree.fit(points[:8192], depth).cells_of(points)
    corners = [
        np.array([agg_fn(points[cells == cell], axis=0) for cell in range(2**depth)])
        for agg_fn in (np.min, np.max)
    ]
    bounds = CellBounds.around(depth, np.arange(2**depth), *corners)
    scores = vectors[:50] @ vectors.T
    kth_scores = np.sort(scores, axis=1)[:, -10]
    query_cell_pairs = set(zip(*bounds.reaching(points[:50], kth_scores), strict=True))
    query_indices, match_indices = np.nonzero(scores >= kth_scores[:, None])
    assert (
        set(zip(query_indices, cells[match_indices], strict=True)) <= query_cell_pairs
    )
    assert len(query_cell_pairs) / 50 < 12


@pytest.mark.parametrize(("sign", "max_share"), [(1, 0.4), (-1, 1.0)])
def test_low_norm_candidates_are_pruned_unless_they_can_reach_top_k(
    monkeypatch, sign, max_share
):
    score_calls = record_calls(monkeypatch, vector_search, "leading_scores")
    queries, candidates = (
        np.abs(list(generate_skewed_vectors(n, seed=n, width=5).values()))
        for n in (90, 6_000)
    )
    queries, k_values = sign * queries, np.resize([1, 10, 10, 10, 300], len(queries))
    query_table = pa.table(
        {"vector": to_list_array(queries), "k": k_values, "floor": -np.inf * k_values}
    )
    hits = vector_search._score_by_dot(
        query_table, pa.table({"vector": to_list_array(candidates)})
    )
    rows, columns, scores = map(np.concatenate, zip(*hits, strict=True))
    for i, (query, k) in enumerate(zip(queries, k_values, strict=True)):
        actual = dict(zip(columns[rows == i].tolist(), scores[rows == i], strict=True))
        assert_same_rows(
            rank_top_k(actual, k), rank_top_k(dict(enumerate(candidates @ query)), k)
        )
    assert sum(matrix.size for matrix, _ in score_calls) <= max_share * len(
        queries
    ) * len(candidates)


def test_tied_scores_keep_only_lowest_column_indices():
    scores = np.zeros((1, 1000))
    scores[0, [0, 500]] = -np.inf, 1.0
    assert list(leading_scores(scores, 3)[1]) == [1, 2, 3, 500]


def test_high_dimensional_queries_skip_cell_routing(table, monkeypatch):
    route_calls = record_calls(monkeypatch, vector_search, "_route")
    vectors = generate_skewed_vectors(150, seed=7, width=100)
    actual = nearest_by_cosine(table(vectors), "id", 3, tiling=SMALL_CELLS)
    assert_same_rows(actual, brute_force_neighbours(vectors, 3))
    assert not route_calls
