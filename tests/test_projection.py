"""Tests for truncated SVD, using NumPy's dense SVD as the reference implementation."""

import numpy as np

from broadsheet.models import projection
from tests.helpers import record_calls, collect_factor_matrix


def test_features_unique_to_an_item_are_merged_before_power_iteration(
    frame, monkeypatch
):
    monkeypatch.setattr(projection, "_MIN_CELLS_TO_MERGE", 0)
    power_iteration_calls = record_calls(
        monkeypatch, projection, "start_power_iteration"
    )
    rng = np.random.default_rng(1)
    unique_features = np.repeat(np.eye(6), 10, axis=1) * rng.normal(size=(6, 60))
    matrix = np.hstack([rng.random((6, 3)), unique_features])
    entries = [
        (*map(int, index), value) for index, value in np.ndenumerate(matrix) if value
    ]
    coordinates_df = projection.svd_coordinates(
        frame("item int, feature int, value double", entries), 3
    )
    left_vectors, singular_values, _ = np.linalg.svd(matrix, full_matrices=False)
    coordinates = collect_factor_matrix(coordinates_df.toDF("item", "factors"), "item")
    np.testing.assert_allclose(
        np.abs(coordinates), np.abs(left_vectors * singular_values)[:, :3], atol=1e-8
    )
    assert [n_entries for _, n_entries, *_ in power_iteration_calls] == [6 * 4]
