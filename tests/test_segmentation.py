"""Test feature encoding, PCA and k-means against dense reference implementations."""

import numpy as np
import pytest
from broadsheet.plans import segmentation
from broadsheet.plans.preparation_sql import SCALE_READER_ACTIVITY
from broadsheet.plans.segmentation_sql import ENCODE_READERS
from broadsheet.schemas import READER_TOTALS
from tests.helpers import assert_same_rows, to_dense_matrix
from tests.sites import write_site


def build_reader_vectors(db, scale):
    vectors = to_dense_matrix(
        db.sql(ENCODE_READERS).df(), "user_id", "feature_index", "feature_value"
    )
    if scale:
        totals = db.sql(SCALE_READER_ACTIVITY).df().set_index("user_id").fillna(0.0)
        vectors.iloc[:, -3:] = totals.loc[vectors.index, READER_TOTALS].to_numpy()
    return vectors


def compute_squared_distances(points, centroids):
    return np.array(
        [np.square(points - centroid).sum(axis=1) for centroid in centroids]
    ).T


def compute_best_kmeans_cost(points, k):
    rng, costs = np.random.default_rng(0), []
    for _ in range(10):
        centroids = [rng.choice(points)]
        while len(centroids) < k:
            min_distances = compute_squared_distances(points, centroids).min(axis=1)
            centroids.append(rng.choice(points, p=min_distances / min_distances.sum()))
        for _ in range(30):
            labels = compute_squared_distances(points, centroids).argmin(axis=1)
            centroids = [points[labels == label].mean(axis=0) for label in set(labels)]
        costs.append(compute_squared_distances(points, centroids).min(axis=1).sum())
    return min(costs)


def assert_good_clustering(assignments, vectors):
    assignments = assignments.toPandas().set_index("user_id").loc[vectors.index]
    points = vectors.to_numpy()
    labels = assignments.cluster_id.to_numpy()
    assert set(labels) == set(range(5))
    distances = compute_squared_distances(
        points, [points[labels == label].mean(axis=0) for label in range(5)]
    )
    assigned_distances = distances[np.arange(len(points)), labels]
    np.testing.assert_allclose(assignments.distance2, assigned_distances, atol=1e-9)
    assert np.mean(distances.argmin(axis=1) == labels) >= 0.99
    assert assigned_distances.sum() <= 1.1 * compute_best_kmeans_cost(points, 5)


def make_readers(*cities):
    return [
        {"user_id": str(i), "city": city, "active_time": 3.0}
        for i, city in enumerate(cities)
    ]


def test_kmeans_on_scaled_readers_is_near_optimal(spark, site, db):
    assert_good_clustering(
        segmentation.kmeans_fit(spark, site), build_reader_vectors(db, scale=True)
    )


def test_elbow_wcss_is_exact_for_one_cluster_and_near_optimal_for_more(
    spark, site, db, output
):
    points = build_reader_vectors(db, scale=True).to_numpy()
    elbow = (
        segmentation.kmeans_elbow(spark, site, output.path)
        .toPandas()
        .set_index("n_clusters")
    )
    assert list(elbow.index) == list(range(1, 11)) and set(elbow.n_readers) == {
        len(points)
    }
    assert elbow.wcss[1] == pytest.approx(np.square(points - points.mean(axis=0)).sum())
    assert all(
        elbow.wcss[k] <= 1.1 * compute_best_kmeans_cost(points, k) for k in (2, 6, 10)
    )
    assert output.read("elbow_centres").count() == sum(elbow.index)


def test_wcss_is_zero_when_each_distinct_reader_has_a_cluster(spark, tmp_path):
    site = write_site(tmp_path, readers=make_readers("a", "a", "b", None))
    elbow = segmentation.kmeans_elbow(spark, site, max_clusters=4)
    assert_same_rows(elbow, [(1, 4, 2.5), (2, 4, 1.0), (3, 4, 0.0), (4, 4, 0.0)])


def test_kmeans_with_large_k_has_no_empty_clusters(spark, site):
    clustered_df = segmentation.kmeans_fit(spark, site, n_clusters=300)
    assert clustered_df.select("cluster_id").distinct().count() == 300


def test_pca_raises_when_not_converged(spark, site, monkeypatch):
    monkeypatch.setattr("broadsheet.models.projection._MAX_PASSES", 1)
    with pytest.raises(RuntimeError, match="not settled"):
        segmentation.reader_pca(spark, site)


def test_principal_components_match_dense_svd(spark, site, db):
    vectors = build_reader_vectors(db, scale=True)
    actual = (
        segmentation.reader_pca(spark, site)
        .toPandas()
        .set_index("user_id")
        .loc[vectors.index]
    )
    u, singular_values, _ = np.linalg.svd(vectors - vectors.mean(), full_matrices=False)
    expected = u[:, :3] * singular_values[:3]
    coordinates = actual.iloc[:, :3].to_numpy()
    signs = np.sign((expected * coordinates).sum(axis=0))
    np.testing.assert_allclose(coordinates * signs, expected, atol=1e-6)
    np.testing.assert_allclose(
        actual.iloc[0, 3:], singular_values[:3] ** 2 / (len(vectors) - 1), rtol=1e-9
    )


@pytest.mark.parametrize(("cities", "variance"), [("a", None), ("aaa", 0.0)])
def test_pca_projects_identical_readers_to_origin(spark, tmp_path, cities, variance):
    pca_df = segmentation.reader_pca(
        spark, write_site(tmp_path, readers=make_readers(*cities))
    )
    assert_same_rows(
        pca_df.drop("user_id"), [(0.0,) * 3 + (variance,) * 3] * len(cities)
    )
