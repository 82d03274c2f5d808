"""Tests for splits and sampling: exact sizes, uniformity and independence from input partitioning."""

import math

import pytest

from broadsheet.operators.sampling import (
    check_disjoint,
    sample_from_history,
    hold_out_per_user,
    sample_rows,
    split_two_way,
)
from broadsheet.plans import ratings
from broadsheet.plans.ratings_sql import DWELL_RATINGS, INDEXED_RATINGS
from broadsheet.schemas import USER_ARTICLE_KEY
from tests.helpers import assert_same_rows


@pytest.fixture
def grid(spark):
    """Return ratings for 1000 users who have each rated the same five articles."""
    return spark.range(5000).selectExpr(
        "id div 5 AS user_id", "id % 5 AS document_id", "1D rating"
    )


def test_holds_out_one_fifth_of_positive_ratings_per_user(spark, site, db):
    split_pdf = ratings.holdout_per_reader(spark, site).toPandas()
    positive_ratings = db.sql(f"FROM ({DWELL_RATINGS}) WHERE rating > 0").fetchall()
    assert_same_rows(
        split_pdf[[*USER_ARTICLE_KEY, "rating"]].values.tolist(), positive_ratings
    )
    is_test_by_user = split_pdf.groupby("user_id").is_test
    assert (split_pdf.n_ratings == is_test_by_user.transform("size")).all()
    assert (is_test_by_user.sum() == is_test_by_user.size() // 5).all()

    test_pdf = split_pdf[split_pdf.is_test].sort_values(
        ["rating", *USER_ARTICLE_KEY], ascending=[False, True, True]
    )
    top_ratings = enumerate(
        test_pdf[[*USER_ARTICLE_KEY, "rating"]].head(10).values.tolist(), 1
    )
    assert_same_rows(
        ratings.top_heldout_items(spark, site),
        [(rank, *row) for rank, row in top_ratings],
    )


def test_holdout_is_uniform_over_ratings(grid):
    holdout_counts = (
        hold_out_per_user(grid)
        .where("is_test")
        .groupBy("document_id")
        .count()
        .collect()
    )
    assert len(holdout_counts) == 5 and all(
        160 < count < 240 for _, count in holdout_counts
    )


def test_history_sampling_is_uniform_over_articles(grid):
    sample_counts = (
        sample_from_history(grid, [10]).groupBy("document_id").count().collect()
    )
    assert len(sample_counts) == 5 and all(
        1870 < count < 2130 for _, count in sample_counts
    )


@pytest.mark.parametrize(
    "draw",
    [
        hold_out_per_user,
        lambda df, seed: split_two_way(df, USER_ARTICLE_KEY, seed=seed),
        lambda df, seed: sample_from_history(df, [2], seed),
        lambda df, seed: sample_rows(df.where("document_id = 0"), "user_id", 3, seed),
    ],
    ids=["holdout", "split", "history", "sample"],
)
def test_sampling_depends_on_seed_not_partitioning(grid, draw):
    baseline = set(draw(grid, seed=1).collect())
    assert set(draw(grid.repartition(7), seed=1).collect()) == baseline
    assert set(draw(grid, seed=2).collect()) != baseline


def test_holdout_fraction_is_exact_and_range_checked(spark):
    df = spark.range(100).selectExpr(
        "0 AS user_id", "id AS document_id", "1D AS rating"
    )
    assert hold_out_per_user(df, 0.29).where("is_test").count() == 29
    with pytest.raises(ValueError, match="between 0 and 1"):
        hold_out_per_user(df, 20)


def test_overlapping_split_raises(frame):
    schema = "user_id string, document_id string, is_test boolean"
    with pytest.raises(ValueError, match="both sides"):
        check_disjoint(frame(schema, [("u", "d", True), ("u", "d", False)]))


def test_reader_split_and_sample_have_exact_sizes(spark, site, db):
    reader_ids = sorted(db.sql("FROM readers").df().user_id)
    split_pdf = ratings.split_readers(spark, site).toPandas()
    assert sorted(split_pdf.user_id) == reader_ids
    assert (split_pdf.split_name == "train").sum() == round(0.8 * len(reader_ids))
    sampled_ids = set(ratings.sample_users(spark, site, n_users=7).toPandas().user_id)
    assert len(sampled_ids) == 7 and sampled_ids <= set(reader_ids)


def test_three_way_split_keeps_article_ratings_together(spark, site, db, output):
    split_df = ratings.split_articles_three_way(spark, site, output.path)
    rating_counts_sql = (
        f"SELECT document_id, count(*) FROM ({INDEXED_RATINGS}) GROUP BY ALL"
    )
    assert_same_rows(split_df.drop("split_name"), db.sql(rating_counts_sql).fetchall())
    sizes = dict(split_df.groupBy("split_name").count().collect())
    assert sizes["validation"] == math.ceil(sum(sizes.values()) / 5)
    assert sizes["test"] == math.ceil((sizes["test"] + sizes["train"]) / 4)
    written_df = (
        output.read("ratings_by_split").groupBy("document_id", "split_name").count()
    )
    assert_same_rows(
        written_df.select("document_id", "count", "split_name"), split_df.collect()
    )


def test_samples_ten_catalogue_articles_from_each_readers_history(spark, site, db):
    histories = dict(db.sql("""
        SELECT user_id, list(DISTINCT document_id) FROM page_views
        SEMI JOIN readers USING (user_id) SEMI JOIN articles USING (document_id) GROUP BY ALL
        """).fetchall())
    samples = ratings.sample_history(spark, site).collect()
    expected = [
        (user, n, len(history))
        for user, history in histories.items()
        for n in range(1, 11)
    ]
    assert_same_rows([sample[:3] for sample in samples], expected)
    assert all(sample.document_id in histories[sample.user_id] for sample in samples)
