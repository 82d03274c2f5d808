"""Exploratory statistics for the event logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    desc,
    isnotnull,
    isnull,
    sort_array,
    struct,
    when,
)

from broadsheet.frames import materialize
from broadsheet.functions.numeric import finite
from broadsheet.operators import profiling
from broadsheet.operators.events import restore_fields_for_counting
from broadsheet.operators.numbering import number_rows
from broadsheet.operators.relational import labelled_union
from broadsheet.schemas import READER_ATTRIBUTES, WIDE_EVENT_SCHEMA
from broadsheet.sources.dataset import Dataset
from broadsheet.sources.output import Output

LOG_KEYS = ["category", "url", "user_id", "document_id"]

_ONLY_CHECKED_FOR_PRESENCE = [*READER_ATTRIBUTES, "url", "title", "keywords", "author"]


def dataset_statistics(
    spark: SparkSession, data_dir: str, n_users: int | None = None
) -> DataFrame:
    """Report the size and density of the logs, and the effect of dropping rows with nulls."""
    dataset = Dataset(spark, data_dir)
    logs = {
        "page_views": dataset["page_views"],
        "wide_views": dataset["wide_views"],
        "wide_complete": dataset["wide_views"].dropna(),
    }
    stats = {name: profiling.size_and_density(df, n_users) for name, df in logs.items()}
    return labelled_union("dataset", stats)


def dwell_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event log's total dwell time and the average per user and per article."""
    return profiling.dwell_summary(Dataset(spark, data_dir)["page_views"])


def describe_reader_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics and quartiles for the number of distinct articles per user."""
    return profiling.describe_articles_per_user(Dataset(spark, data_dir)["page_views"])


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per column of the logs and the catalogue to assess completeness."""
    dataset = Dataset(spark, data_dir)
    tables = {
        "page_views": dataset["page_views"].drop("seq"),
        "wide_views": dataset["wide_views"].drop("export_seq"),
        "articles": dataset["articles"].distinct(),
    }
    counts = {name: profiling.missing_counts(df) for name, df in tables.items()}
    return labelled_union("table_name", counts)


def cardinality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct keys and attribute values, which determine matrix and encoding sizes."""
    dataset = Dataset(spark, data_dir)
    counts = {
        "page_views": profiling.distinct_counts(dataset["page_views"], LOG_KEYS),
        "readers": profiling.distinct_counts(dataset["readers"], READER_ATTRIBUTES),
    }
    return labelled_union("table_name", counts)


def approx_cardinality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily and overall cardinality of the log's keys in one scan, using sketches."""
    return profiling.sketched_distinct_counts(
        Dataset(spark, data_dir)["page_views"], LOG_KEYS
    )


def approx_activity_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles of dwell time and articles per user without sorting the log."""
    views_df = Dataset(spark, data_dir)["page_views"]
    article_counts_df = profiling.articles_per_user(views_df)
    quartiles = {
        "dwell": profiling.sketched_quartiles(views_df, "active_time"),
        "articles_per_user": profiling.sketched_quartiles(
            article_counts_df, "n_articles"
        ),
    }
    return labelled_union("metric", quartiles)


def reader_view_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return article views per user with the overall mean, to identify bots and inactive users."""
    view_counts_df = materialize(
        profiling.readings_per_user(Dataset(spark, data_dir)["page_views"])
    )
    return view_counts_df.withColumn(
        "mean_readings", view_counts_df.agg(avg("n_readings")).scalar()
    )


def article_mean_dwell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean dwell time per article, excluding views with unknown dwell time."""
    return profiling.mean_dwell_per_article(Dataset(spark, data_dir)["page_views"])


def dwell_extreme_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return views of the articles with the lowest and highest mean dwell, for outlier review."""
    views_df = profiling.views_of_dwell_extremes(Dataset(spark, data_dir)["page_views"])
    columns = ["extreme", "seq", "document_id", "mean_dwell", "user_id", "unix_time"]
    return views_df.select(*columns, finite("active_time").alias("active_time"))


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all category labels by view count."""
    counts_df = profiling.label_counts(Dataset(spark, data_dir)["page_views"])
    ranked_df, _ = number_rows(counts_df, [desc("n_views"), "label"], "rank")
    return ranked_df.withColumn("rank", col("rank").cast("int"))


def top_categories(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Return the ``n`` most viewed category labels."""
    counts_df = profiling.label_counts(Dataset(spark, data_dir)["page_views"])
    return profiling.most_frequent(counts_df, "label", n)


def dwell_histogram(
    spark: SparkSession, data_dir: str, n_bins: int = 1000
) -> DataFrame:
    """Build an equal-width histogram of dwell time, including empty bins and flagging the mode."""
    return profiling.histogram(
        Dataset(spark, data_dir)["page_views"], "active_time", n_bins
    )


def read_count_density(
    spark: SparkSession, data_dir: str, n_points: int = 200
) -> DataFrame:
    """Compute a kernel density estimate of article views per user for plotting."""
    view_counts_df = profiling.readings_per_user(Dataset(spark, data_dir)["page_views"])
    return profiling.kernel_density(view_counts_df, "n_readings", n_points)


def exploration_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile the restored wide log and return its summary metrics as a single row.

    Writes detailed results to ``missing_values``, ``reads_per_user``, ``dwell_distribution`` and
    ``top_labels``.
    """
    dataset = Dataset(spark, data_dir)
    output = Output(spark, output_dir)
    # Most columns are only checked for nulls, so replace their values with a presence flag.
    presence_flags = {
        name: when(isnotnull(name), True) for name in _ONLY_CHECKED_FOR_PRESENCE
    }
    wide_views_df = dataset["wide_views"].withColumns(presence_flags)
    restored_df = restore_fields_for_counting(wide_views_df, dataset["page_views"])
    events_df = materialize(restored_df.select(*WIDE_EVENT_SCHEMA, "weight"))
    weight = col("weight")
    null_counts_df = profiling.missing_counts(events_df, weight).filter(
        col("column_name") != "weight"
    )
    output.publish("missing_values", null_counts_df)
    output.publish("reads_per_user", profiling.readings_per_user(events_df, weight))
    dwell_df = output.publish(
        "dwell_distribution", profiling.dwell_frequencies(events_df, weight)
    )
    label_counts_df = materialize(profiling.label_counts(events_df, weight))
    top_labels_df = output.publish(
        "top_labels", profiling.most_frequent(label_counts_df, "label", 20)
    )

    n_missing = sum(isnull(name).cast("int") for name in WIDE_EVENT_SCHEMA)
    modal_dwell_df = profiling.most_frequent(dwell_df, "active_time", 1).select(
        "active_time"
    )
    sorted_labels = sort_array(collect_list(struct(-col("n_views"), "label")))["label"]
    return profiling.dwell_summary(events_df, weight).select(
        events_df.agg(profiling.count_rows(weight)).scalar().alias("n_events"),
        events_df.agg(profiling.count_rows(weight, n_missing == 0))
        .scalar()
        .alias("n_complete"),
        "*",
        modal_dwell_df.scalar().alias("modal_dwell"),
        label_counts_df.agg(count("*")).scalar().alias("n_labels"),
        profiling.most_frequent(top_labels_df, "label", 5)
        .agg(sorted_labels)
        .scalar()
        .alias("top_labels"),
    )
