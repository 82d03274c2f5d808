"""Jobs that filter, sort, impute and scale the logs and the reader table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, count, isnotnull, lit

from broadsheet.functions.numeric import finite
from broadsheet.functions.text import category_labels
from broadsheet.operators import cleaning
from broadsheet.operators.events import article_views, first_views, filter_views
from broadsheet.operators.numbering import number_rows, get_page
from broadsheet.operators.profiling import most_frequent
from broadsheet.operators.relational import semi_join, union_all
from broadsheet.schemas import (
    USER_ARTICLE_KEY,
    RAW_EVENT_NAMES,
    READER_TOTALS,
    WIDE_EVENT_SCHEMA,
)
from broadsheet.sources.dataset import Dataset
from broadsheet.sources.output import Output


def project_columns(
    spark: SparkSession,
    data_dir: str,
    drop_pattern: str = "^(os|device_type|city|country|region_name|keywords|author)$",
) -> DataFrame:
    """Select and rename the wide export's columns to match the raw log schema."""
    export = Dataset(spark, data_dir)["wide_views"]
    return cleaning.project_columns(export, RAW_EVENT_NAMES, drop_pattern)


def item_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out front-page views, which carry no signal about article preferences."""
    return article_views(Dataset(spark, data_dir)["page_views"])


def events_for_key(
    spark: SparkSession, data_dir: str, key: str = "user_id", values: Sequence[str] = ()
) -> DataFrame:
    """Return all page views for the given users or articles.

    Defaults to the ``key`` value with the most views; for users, this is often a bot.
    """
    views = Dataset(spark, data_dir)["page_views"]
    if not values:
        counts = (
            views.filter(isnotnull(key)).groupBy(key).agg(count("*").alias("n_views"))
        )
        values = [row[key] for row in most_frequent(counts, key, 1).collect()]
    return filter_views(views, key, values)


def complete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the export rows with no missing values, to assess dropping incomplete rows."""
    return Dataset(spark, data_dir)["wide_views"].dropna()


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact duplicates from the catalogue to avoid double-counting articles."""
    return Dataset(spark, data_dir)["articles"].distinct()


def split_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each categorised view's category string into an array of labels."""
    views = Dataset(spark, data_dir)["page_views"].filter(col("category").isNotNull())
    return views.select(
        "seq", "document_id", category_labels("category").alias("labels")
    )


def union_event_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the event log and the wide export so that they can be queried as one table.

    Columns missing from the event log are null in its rows. ``batch`` identifies the source table.
    """
    dataset = Dataset(spark, data_dir)
    batches = [
        dataset[name]
        .withColumnRenamed(seq_col, "batch_seq")
        .withColumn("batch", lit(name))
        for name, seq_col in (("page_views", "seq"), ("wide_views", "export_seq"))
    ]
    return union_all(batches).select("batch", "batch_seq", *WIDE_EVENT_SCHEMA)


def first_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate views for use in ratings, keeping the first ingested per user-article pair."""
    views = Dataset(spark, data_dir)["page_views"]
    return first_views(
        views.select(*USER_ARTICLE_KEY, "seq", "event_id", "unix_time", "active_time")
    )


def requested_reader_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the log to users with a recommendation request, as serving needs only their views."""
    dataset = Dataset(spark, data_dir)
    dwell_time = finite("active_time").alias("active_time")
    histories = semi_join(dataset["page_views"], dataset["rec_requests"], ["user_id"])
    return histories.select(
        "seq", "user_id", "unix_time", "document_id", "title", dwell_time
    )


def ordered_events(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    offset: int = 0,
    limit: int | None = None,
) -> DataFrame:
    """Sort the log by user and time and add a consecutive ``row_no`` for pagination.

    Writes ``ordered_events`` and returns the full table, or the page selected by ``offset`` and
    ``limit``.
    """
    columns = ["user_id", "unix_time", "document_id"]
    views = Dataset(spark, data_dir)["page_views"].select("seq", *columns)
    numbered, _ = number_rows(
        views, [asc_nulls_last("user_id"), "unix_time", "seq"], "row_no"
    )
    projected = numbered.select("seq", "row_no", *columns)
    return get_page(
        Output(spark, output_dir).publish("ordered_events", projected), offset, limit
    )


def impute_dwell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing dwell time, with one column per strategy: mean, rounded mean and zero."""
    views = Dataset(spark, data_dir)["page_views"]
    mean = cleaning.compute_column_stats(views, ["active_time"])["active_time"].mean
    fill_values = {
        "mean": mean,
        "rounded": None if mean is None else round(mean, 0),
        "zero": 0.0,
    }
    return views.select(
        "seq",
        finite("active_time").isNull().alias("was_missing"),
        *[
            cleaning.fill_missing("active_time", fill_value).alias(f"{strategy}_filled")
            for strategy, fill_value in fill_values.items()
        ],
    )


def impute_dwell_by_category(
    spark: SparkSession, data_dir: str, keep_uncategorised: bool = False
) -> DataFrame:
    """Impute missing dwell time with the category mean, as reading time varies by section."""
    views = Dataset(spark, data_dir)["wide_views"].select(
        "export_seq", "category", "active_time"
    )
    return cleaning.impute_group_mean(
        views, "active_time", "category", keep_null_group=keep_uncategorised
    )


def scale_reader_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale the activity totals so that no feature dominates distance calculations."""
    totals = Dataset(spark, data_dir)["readers"].select("user_id", *READER_TOTALS)
    return cleaning.minmax_scale(
        totals, cleaning.compute_column_stats(totals, READER_TOTALS)
    )
