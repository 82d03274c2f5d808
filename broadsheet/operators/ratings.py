"""Implicit ratings. A rating matrix is a long-format table of user_id, document_id and rating."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    desc,
    lit,
    posexplode,
    sort_array,
    struct,
)

from broadsheet.functions.numeric import rescale
from broadsheet.operators.cleaning import fill_missing, compute_column_stats
from broadsheet.operators.events import first_views, distinct_user_article_pairs
from broadsheet.operators.relational import lookup, top_k
from broadsheet.schemas import USER_ARTICLE_KEY


def scaled_dwell_ratings(views: DataFrame) -> DataFrame:
    """Rate each (user, article) pair by its first view's dwell time, min-max scaled to [0, 1].

    Missing dwell is imputed with the mean. The mean and range cover all views, including front-page
    and repeat views. The minimum dwell maps to 0, which the models treat as unobserved.
    """
    stats = compute_column_stats(views, ["active_time"])["active_time"]
    rating = rescale(fill_missing("active_time", stats.mean), stats.low, stats.high)
    return first_views(views).select(
        *USER_ARTICLE_KEY, coalesce(rating, lit(0.0)).alias("rating")
    )


def raw_dwell_ratings(views: DataFrame, order_by: str = "seq") -> DataFrame:
    """Rate each (user, article) pair by its first view's dwell time in seconds, or 0 if missing."""
    rating = fill_missing("active_time", 0.0)
    return first_views(views, order_by).select(
        *USER_ARTICLE_KEY, rating.alias("rating")
    )


def click_ratings(views: DataFrame) -> DataFrame:
    """Assign a rating of 1 to each viewed (user, article) pair."""
    return distinct_user_article_pairs(views).withColumn("rating", lit(1.0))


RATING_KINDS = {"dwell": scaled_dwell_ratings, "click": click_ratings}


def ratings_of_kind(views: DataFrame, kind: str) -> DataFrame:
    """Build ratings from views using the ``RATING_KINDS`` function for ``kind``."""
    if kind not in RATING_KINDS:
        raise ValueError(
            f"A rating kind is one of {', '.join(RATING_KINDS)}, not {kind!r}."
        )
    return RATING_KINDS[kind](views)


def attach_ids(
    ratings: DataFrame, user_index: DataFrame, article_index: DataFrame
) -> DataFrame:
    """Add numeric user and article ids to each rating by joining the two mapping tables."""
    joined = lookup(
        lookup(ratings, user_index, ["user_id"]), article_index, ["document_id"]
    )
    id_cols = [name for name in joined.columns if name not in ratings.columns]
    return joined.select(*USER_ARTICLE_KEY, *id_cols, "rating")


def top_rating_per_user(ratings: DataFrame) -> DataFrame:
    """Return each user's highest positive rating, breaking ties by lowest article id."""
    observed = ratings.filter(col("rating") > 0).select(*USER_ARTICLE_KEY, "rating")
    return top_k(observed, ["user_id"], [desc("rating"), "document_id"], 1).drop("rank")


def highest_ratings(ratings: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` ratings across all users, with their ``rank``."""
    top_ratings = ratings.orderBy(desc("rating"), *USER_ARTICLE_KEY).limit(n)
    entry = struct((-col("rating")).alias("order"), *USER_ARTICLE_KEY, "rating")
    sorted_entries = top_ratings.agg(sort_array(collect_list(entry)).alias("entries"))
    return sorted_entries.select(posexplode("entries").alias("place", "entry")).select(
        (col("place") + 1).alias("rank"),
        "entry.user_id",
        "entry.document_id",
        "entry.rating",
    )
