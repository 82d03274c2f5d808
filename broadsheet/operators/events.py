"""Filtering, deduplication, aggregation and backfilling of page-view logs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc_nulls_last,
    lit,
    min_by,
    struct,
    when,
)

from broadsheet.frames import materialize
from broadsheet.functions.numeric import finite
from broadsheet.operators.numbering import number_rows
from broadsheet.operators.relational import (
    broadcast_if_small,
    anti_join,
    first_per_key,
    lookup,
    semi_join,
    top_k,
    union_all,
    drop_superseded,
)
from broadsheet.schemas import USER_ARTICLE_KEY, READER_ATTRIBUTES

# Fields that are lost in the wide export and backfilled from the event log.
RESTORED_FIELDS = ["category", "publish_time"]


def article_views(views: DataFrame) -> DataFrame:
    """Return article views, excluding front-page views."""
    return views.filter(col("document_id").isNotNull())


def interactions(views: DataFrame) -> DataFrame:
    """Return article views with a non-null user id."""
    return article_views(views).filter(col("user_id").isNotNull())


def filter_views(views: DataFrame, key: str, values: Sequence[str]) -> DataFrame:
    """Filter views to a few users or articles. The predicate is pushed down to the file scan."""
    return views.filter(col(key).isin(list(values)))


def distinct_user_article_pairs(views: DataFrame) -> DataFrame:
    """Return the distinct (user, article) pairs in the views."""
    return interactions(views).select(*USER_ARTICLE_KEY).distinct()


def registered_reader_history(
    views: DataFrame, readers: DataFrame, catalogue: DataFrame
) -> DataFrame:
    """Return the distinct viewed pairs, restricted to registered readers and catalogue articles."""
    return semi_join(
        semi_join(distinct_user_article_pairs(views), readers, ["user_id"]),
        catalogue,
        ["document_id"],
    )


def first_views(views: DataFrame, order_by: str = "seq") -> DataFrame:
    """Keep the first view per user and article in load order. Non-finite dwell becomes null."""
    cleaned_views = interactions(views).withColumn("active_time", finite("active_time"))
    return first_per_key(cleaned_views, USER_ARTICLE_KEY, order_by)


def longest_reads(views: DataFrame, k: int = 10) -> DataFrame:
    """Return each user's top ``k`` articles by first-view dwell time, with nulls last."""
    order_by = [desc_nulls_last("active_time"), "document_id"]
    ranked = top_k(
        first_views(views).select(*USER_ARTICLE_KEY, "active_time"),
        ["user_id"],
        order_by,
        k,
    )
    return ranked.select("user_id", "rank", "document_id", "active_time")


def earliest_reads(views: DataFrame) -> DataFrame:
    """Return the first article each user read, by event time."""
    earliest = min_by("document_id", struct("unix_time", "seq"))
    return interactions(views).groupBy("user_id").agg(earliest.alias("document_id"))


def restore_fields(
    export: DataFrame, log: DataFrame, join_keys: Sequence[str] = ("event_id",)
) -> DataFrame:
    """Overwrite the export's lost fields from every log row that matches on ``join_keys``.

    Adds the log row's ``seq``. Unmatched export rows get nulls.
    """
    return _overwrite_fields(
        export, log.select(*join_keys, "seq", *RESTORED_FIELDS), join_keys
    )


def restore_fields_for_counting(export: DataFrame, log: DataFrame) -> DataFrame:
    """Like ``restore_fields``, for statistics that only check whether the publish time is null.

    Log rows are pre-aggregated by event id, category and publish time presence, with their count
    as ``weight``. This avoids a join explosion when an event id is frequent on both sides.
    """
    has_time = when(col("publish_time").isNotNull(), True).alias("publish_time")
    backfill = log.groupBy("event_id", "category", has_time).agg(
        count("*").alias("weight")
    )
    return _overwrite_fields(export, backfill, ["event_id"]).fillna({"weight": 1})


def _overwrite_fields(
    export: DataFrame, backfill: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Emulate a left join by padding ``backfill`` with a null row for each unmatched key.

    Spark can only split skewed keys on both sides in an inner join.
    """
    unmatched = anti_join(
        export.select(*join_keys), backfill, join_keys, match_nulls=True
    ).distinct()
    padded_backfill = union_all([backfill, unmatched])
    return lookup(
        export.drop(*RESTORED_FIELDS), padded_backfill, join_keys, match_nulls=True
    )


def derive_catalogue(export: DataFrame, log: DataFrame) -> DataFrame:
    """Return each article's first export row, backfilled from that event's first log row.

    Both sides are deduplicated before the join, so the full backfilled log is never built.
    """
    fields = [
        "document_id",
        "export_seq",
        "event_id",
        "title",
        "keywords",
        "author",
        "url",
    ]
    views = article_views(export).select(*fields)
    first_rows = materialize(first_per_key(views, ["document_id"], "export_seq"))
    event_ids = broadcast_if_small(first_rows.select("event_id").distinct())
    log_rows = lookup(
        log.select("event_id", "seq", *RESTORED_FIELDS), event_ids, ["event_id"]
    )
    backfill = first_per_key(log_rows, ["event_id"], "seq")
    return lookup(first_rows, backfill, ["event_id"], "left").select(
        "document_id", "title", "category", "keywords", "author", "url", "publish_time"
    )


def total_dwell(weight: Column | int = 1) -> Column:
    """Return the weighted sum of finite dwell times, or 0 if there are none."""
    return coalesce(F.sum(finite("active_time") * weight), lit(0.0))


def derive_profiles(export: DataFrame) -> DataFrame:
    """Build one row per user with their first row's device and location, and activity totals."""
    return (
        export.filter(col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            *[min_by(name, "export_seq").alias(name) for name in READER_ATTRIBUTES],
            total_dwell().alias("active_time"),
            count("*").alias("number_events"),
            count_distinct("document_id").alias("number_of_articles_visited"),
        )
    )


def upsert_events(log: DataFrame, new_events: DataFrame) -> DataFrame:
    """Upsert new events into the log, keeping the latest version per user and event id.

    New events continue the log's ``seq`` numbering, ordered by file_name and line_no.
    """
    last_seq = log.agg(F.max("seq")).first()[0] or 0
    numbered, _ = number_rows(
        new_events, ["file_name", "line_no"], "seq", start=last_seq + 1
    )
    all_events = log.unionByName(numbered.select(*log.columns))
    return drop_superseded(all_events, ["user_id", "event_id"], "seq")
