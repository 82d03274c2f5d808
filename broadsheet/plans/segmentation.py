"""Reader segmentation jobs: feature encoding, PCA and k-means clustering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from broadsheet.frames import create_small_df
from broadsheet.models.encoding import ReaderEncoding
from broadsheet.models.kmeans import fit_kmeans
from broadsheet.models.projection import pca_coordinates
from broadsheet.models.segments import DEFAULT_CLUSTERS, Segments, centres_frame
from broadsheet.schemas import DEFAULT_SEED
from broadsheet.sources.dataset import Dataset
from broadsheet.sources.output import Output


def encode_readers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode reader profiles as numeric features for clustering.

    Writes ``reader_encoding``, so that new readers can be encoded with the same feature indices.
    """
    readers = Dataset(spark, data_dir)["readers"]
    return ReaderEncoding.fit(readers, Output(spark, output_dir), scale=False).entries(
        readers
    )


def reader_pca(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_components: int = 3,
) -> DataFrame:
    """Project reader profiles onto their principal components, to check for cluster structure."""
    readers = Dataset(spark, data_dir)["readers"]
    encoding = ReaderEncoding.fit(readers, Output(spark, output_dir), scale=True)
    features = encoding.entries(readers).select(
        "user_id", "feature_index", "feature_value"
    )
    coordinates, variances = pca_coordinates(features, readers.count(), n_components)
    return coordinates.select(
        "user_id",
        *[col("vector")[axis].alias(f"c{axis + 1}") for axis in range(n_components)],
        *[
            lit(variance).cast("double").alias(f"variance{component}")
            for component, variance in enumerate(variances, start=1)
        ],
    )


def kmeans_fit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_clusters: int = DEFAULT_CLUSTERS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Cluster readers with k-means on device, location and scaled activity features.

    Writes ``reader_encoding``, ``cluster_centres`` and the labelled readers as ``reader_clusters``.
    """
    readers = Dataset(spark, data_dir)["readers"]
    output = Output(spark, output_dir)
    _, clustered = Segments.fit(readers, output, n_clusters, scale=True, seed=seed)
    return output.publish("reader_clusters", clustered).select(
        "user_id", "cluster_id", "distance2"
    )


def kmeans_assign(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign every reader to the nearest stored cluster, so that new readers need no refit."""
    readers = Dataset(spark, data_dir)["readers"]
    segments = Segments.from_stored_labels(readers, Output(spark, output_dir))
    assignments = segments.assign(readers, near_ties=True)
    return assignments.select("user_id", "stored_cluster", "cluster_id", "distance2")


def kmeans_elbow(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_clusters: int = 10,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute the within-cluster sum of squares (WCSS) per cluster count, for the elbow method.

    Writes ``elbow_centres``.
    """
    readers = Dataset(spark, data_dir)["readers"]
    output = Output(spark, output_dir)
    encoding = ReaderEncoding.fit(readers, output, scale=True)
    k_values = range(1, max_clusters + 1)
    models = fit_kmeans(encoding.points(readers), encoding.width, k_values, seed)
    models_by_k = dict(zip(k_values, models, strict=True))
    n_readers = readers.count()
    output.publish("elbow_centres", centres_frame(spark, models_by_k))
    rows = [(k, n_readers, model.wcss) for k, model in models_by_k.items()]
    return create_small_df(spark, rows, "n_clusters int, n_readers bigint, wcss double")
