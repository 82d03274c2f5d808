"""Jobs that build rating matrices, train/test splits and samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from broadsheet.frames import materialize
from broadsheet.models.implicit_als import publish_indexes
from broadsheet.operators.events import (
    first_views,
    registered_reader_history,
    longest_reads,
)
from broadsheet.operators.numbering import dense_ids, dense_ids_by_first_occurrence
from broadsheet.operators.ratings import (
    attach_ids,
    top_rating_per_user,
    highest_ratings,
    raw_dwell_ratings,
    scaled_dwell_ratings,
)
from broadsheet.operators.relational import lookup, with_titles
from broadsheet.operators.sampling import (
    sample_from_history,
    hold_out_per_user,
    sample_rows,
    split_three_way,
    split_two_way,
)
from broadsheet.recommenders.collaborative import publish_split
from broadsheet.schemas import DEFAULT_SEED, USER_ARTICLE_KEY
from broadsheet.sources.dataset import Dataset
from broadsheet.sources.output import Output


def dwell_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Derive implicit ratings from dwell time, since news readers give no explicit ratings.

    Writes ``ratings``: the dwell time of each user-article pair's first view, scaled to [0, 1].
    """
    ratings = scaled_dwell_ratings(Dataset(spark, data_dir)["page_views"])
    return Output(spark, output_dir).publish("ratings", ratings)


def binary_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign a rating of 1 to every viewed user-article pair, for models that ignore dwell time.

    Indices start at 1, with users ordered by ID and articles by first occurrence. The ID mappings
    are written to ``user_numbers`` and ``article_numbers``.
    """
    views = Dataset(spark, data_dir)["page_views"]
    output = Output(spark, output_dir)
    clicks = materialize(
        first_views(views).select(*USER_ARTICLE_KEY, "unix_time", "seq")
    )
    user_index = dense_ids(clicks, "user_id", "uid", start=1)
    order_by = ["user_id", "unix_time", "seq"]
    article_index = dense_ids_by_first_occurrence(
        clicks, "document_id", order_by, "tid", start=1
    )
    return attach_ids(
        clicks.select(*USER_ARTICLE_KEY, lit(1.0).alias("rating")),
        output.publish("user_numbers", user_index),
        output.publish("article_numbers", article_index),
    )


def indexed_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return dwell time in seconds with matrix indices, for libraries that need integer IDs.

    Writes ``user_index`` and ``article_index``, which map the indices back to the original IDs.
    """
    ratings = materialize(
        raw_dwell_ratings(Dataset(spark, data_dir)["wide_views"], "export_seq")
    )
    return attach_ids(ratings, *publish_indexes(ratings, Output(spark, output_dir)))


def holdout_per_reader(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    test_share: float = 0.2,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Hold out the same fraction of every user's ratings, so that each user can be evaluated.

    Writes ``rating_split``, in which ``is_test`` flags the held-out rows.
    """
    views = Dataset(spark, data_dir)["page_views"]
    return publish_split(views, Output(spark, output_dir), test_share, seed)


def top_heldout_items(
    spark: SparkSession, data_dir: str, n: int = 10, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return the top ``n`` held-out ratings across all users.

    These are the ground truth for evaluating collaborative filtering recommendations.
    """
    ratings = scaled_dwell_ratings(Dataset(spark, data_dir)["page_views"])
    return highest_ratings(hold_out_per_user(ratings, seed=seed).filter("is_test"), n)


def split_readers(
    spark: SparkSession,
    data_dir: str,
    train_share: float = 0.8,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Randomly split readers into train and test sets, to evaluate a model on unseen users."""
    readers = Dataset(spark, data_dir)["readers"].select("user_id")
    return split_two_way(readers, ["user_id"], train_share, seed)


def sample_users(
    spark: SparkSession, data_dir: str, n_users: int = 10, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Randomly sample readers for manual review of their recommendations."""
    return sample_rows(Dataset(spark, data_dir)["readers"], "user_id", n_users, seed)


def split_articles_three_way(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Randomly split the rated articles 60/20/20, to evaluate a model on unseen articles.

    Writes ``ratings_by_split``, partitioned by ``split_name``.
    """
    ratings = materialize(
        raw_dwell_ratings(Dataset(spark, data_dir)["wide_views"], "export_seq")
    )
    articles = ratings.groupBy("document_id").agg(count("*").alias("n_users"))
    article_splits = split_three_way(articles, ["document_id"], seed=seed)
    ratings_by_split = lookup(ratings, article_splits.drop("n_users"), ["document_id"])
    writer = ratings_by_split.write.format("parquet").partitionBy("split_name")
    Output(spark, output_dir).table("ratings_by_split").save(writer)
    return article_splits


def sample_history(
    spark: SparkSession, data_dir: str, n_draws: int = 10, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample seed articles for evaluation from each reader's history, with replacement."""
    dataset = Dataset(spark, data_dir)
    history = registered_reader_history(
        dataset["page_views"], dataset["readers"], dataset["articles"]
    )
    return sample_from_history(history, [n_draws], seed).drop("batch_size")


def top_dwell_articles(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return each user's top ``k`` articles by first-view dwell time, to seed the content model."""
    return longest_reads(Dataset(spark, data_dir)["page_views"], k)


def favourite_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top-rated article, which is the one recommended to similar users."""
    dataset = Dataset(spark, data_dir)
    return with_titles(
        top_rating_per_user(scaled_dwell_ratings(dataset["page_views"])),
        dataset.catalogue,
    )
