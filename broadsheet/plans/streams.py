"""Streaming jobs that process all available files and return the updated tables.

Rerun a job with the same ``output_dir`` to resume from its checkpoint. Given an inbox directory, it
reads new files from there; otherwise it backfills from the stored table. To run a stream
indefinitely, call ``start`` on the result of the matching ``broadsheet.streaming.upkeep`` function.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from broadsheet.models.factors import Factors
from broadsheet.recommenders.audience import DEFAULT_K
from broadsheet.recommenders.clusters import stored_members
from broadsheet.schemas import USER_ARTICLE_KEY
from broadsheet.sources.dataset import Dataset
from broadsheet.sources.output import Output
from broadsheet.streaming import upkeep
from broadsheet.streaming.inputs import read_log_stream, read_table_stream


def stream_ingest_event_log(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    log_dir: str | None = None,
) -> DataFrame:
    """Ingest incoming log files into the ``events`` table, dropping duplicate events."""
    output = Output(spark, output_dir)
    lines = read_log_stream(Dataset(spark, data_dir), output, log_dir)
    return upkeep.ingest_events(lines, output).catch_up()


def stream_restore_wide_log(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    inbox_dir: str | None = None,
) -> DataFrame:
    """Restore missing fields in incoming export rows, updating them when log rows arrive late."""
    dataset = Dataset(spark, data_dir)
    output = Output(spark, output_dir)
    export = read_table_stream(
        dataset, "wide_views", upkeep.EXPORT_COLUMNS, output, inbox_dir
    )
    views = read_table_stream(
        dataset, "page_views", upkeep.LOG_COLUMNS, output, inbox_dir
    )
    return upkeep.restore_export(export, views, output).catch_up()


def stream_first_interactions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    inbox_dir: str | None = None,
) -> DataFrame:
    """Incrementally update the first view per user-article pair, from which ratings are derived."""
    output = Output(spark, output_dir)
    columns = [*USER_ARTICLE_KEY, "seq", "unix_time", "active_time"]
    views = read_table_stream(
        Dataset(spark, data_dir), "page_views", columns, output, inbox_dir
    )
    return upkeep.track_first_views(views, output).catch_up()


def stream_reader_activity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    inbox_dir: str | None = None,
) -> DataFrame:
    """Incrementally update the per-reader activity totals used for clustering."""
    output = Output(spark, output_dir)
    columns = [*USER_ARTICLE_KEY, "unix_time", "active_time"]
    views = read_table_stream(
        Dataset(spark, data_dir), "page_views", columns, output, inbox_dir
    )
    return upkeep.track_reader_activity(views, output).catch_up()


def stream_category_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    inbox_dir: str | None = None,
) -> DataFrame:
    """Maintain hourly view counts per category label, updating past hours for late data."""
    output = Output(spark, output_dir)
    columns = ["unix_time", "category"]
    views = read_table_stream(
        Dataset(spark, data_dir), "page_views", columns, output, inbox_dir
    )
    return upkeep.count_labels_by_hour(views, output).catch_up()


def stream_cluster_popular(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    inbox_dir: str | None = None,
    k: int = DEFAULT_K,
) -> DataFrame:
    """Maintain each stored cluster's ``k`` most viewed articles, to reflect breaking news."""
    dataset = Dataset(spark, data_dir)
    output = Output(spark, output_dir)
    views = read_table_stream(
        dataset, "page_views", USER_ARTICLE_KEY, output, inbox_dir
    )
    rankings = upkeep.track_cluster_lists(
        views, stored_members(dataset["readers"]), output, k
    ).catch_up()
    return rankings.withColumnRenamed("cluster_id", "stored_cluster")


def stream_serve_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    inbox_dir: str | None = None,
) -> DataFrame:
    """Serve incoming recommendation requests from the saved factors, deduplicating retries."""
    dataset = Dataset(spark, data_dir)
    output = Output(spark, output_dir)
    requests = read_table_stream(
        dataset, "rec_requests", upkeep.REQUEST_COLUMNS, output, inbox_dir
    )
    responses = upkeep.serve_requests(
        requests, Factors.saved_in(dataset), dataset.catalogue, output
    )
    return responses.catch_up()
