"""Load raw log files and CSV deliveries, and export CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit

from broadsheet.frames import materialize, create_small_df
from broadsheet.operators.events import derive_catalogue, derive_profiles
from broadsheet.schemas import (
    ARTICLE_SCHEMA,
    EVENT_SCHEMA,
    USER_ARTICLE_KEY,
    RAW_EVENT_NAMES,
    READER_HEADERS,
)
from broadsheet.sources.csv_files import read_csv_folder, write_csv_folder
from broadsheet.sources.dataset import Dataset
from broadsheet.sources.deliveries import (
    delivered_articles,
    delivered_lines,
    delivered_readers,
    numbered_lines,
)
from broadsheet.sources.event_log import (
    audit_lines,
    bad_lines_of,
    events_of,
    refuse_bad_lines,
    validate_lines,
)
from broadsheet.sources.output import Output


def ingest_event_log(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    log_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Validate raw JSON Lines files and write their page views as typed events.

    Collectors can send truncated lines or invalid types. These lines go to ``quarantine`` with a
    reason, so they neither fail the load nor get silently dropped. With ``strict``, they fail the
    job before ``events`` is written. Reads the ``log_lines`` archive if ``log_dir`` is not set.
    """
    dataset = Dataset(spark, data_dir)
    output = Output(spark, output_dir)
    validated_df = materialize(validate_lines(delivered_lines(dataset, log_dir)))
    quarantine_df = output.publish("quarantine", bad_lines_of(validated_df))
    if strict:
        refuse_bad_lines(quarantine_df)
    return output.publish("events", events_of(validated_df))


def audit_event_files(
    spark: SparkSession, data_dir: str, log_dir: str | None = None
) -> DataFrame:
    """Count valid, null and invalid lines per raw file to find faulty collectors before a load."""
    return audit_lines(
        validate_lines(numbered_lines(Dataset(spark, data_dir), log_dir))
    )


def export_events_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    log_dir: str | None = None,
) -> DataFrame:
    """Export the raw log's events as CSV, using the raw field names.

    Writes ``events_csv`` and returns the data read back from it, which shows that the round trip
    loses only the distinction between empty strings and nulls.
    """
    events_df = events_of(
        validate_lines(delivered_lines(Dataset(spark, data_dir), log_dir))
    )
    export_df = events_df.select(
        *[col(name).alias(raw_name) for name, raw_name in RAW_EVENT_NAMES.items()]
    )
    csv_dir = write_csv_folder(export_df, Output(spark, output_dir).table("events_csv"))
    return read_csv_folder(spark, csv_dir, EVENT_SCHEMA, RAW_EVENT_NAMES)


def load_articles_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv_dir: str | None = None,
) -> DataFrame:
    """Load article records from CSV deliveries, matching columns by each file's header.

    Writes valid records to ``delivered_articles``. Records that do not match their header or have
    no id go to ``article_quarantine``.
    """
    output = Output(spark, output_dir)
    articles_df = delivered_articles(Dataset(spark, data_dir), output, csv_dir)
    return output.publish("delivered_articles", articles_df.drop("record_no"))


def load_readers_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv_dir: str | None = None,
) -> DataFrame:
    """Load user records from CSV deliveries and conform them to the reader table's schema.

    Unparseable numbers become null. Writes valid records to ``delivered_readers``. Records that do
    not match their header or have no id go to ``reader_quarantine``.
    """
    output = Output(spark, output_dir)
    readers_df = delivered_readers(Dataset(spark, data_dir), output, csv_dir)
    return output.publish("delivered_readers", readers_df.drop("record_no"))


def prepare_model_inputs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export user-article interactions, the catalogue and user profiles as CSV for model training.

    Writes the ``events``, ``articles`` and ``users`` directories. The returned counts are computed
    from the written files to expose quoting errors and duplicate ids.
    """
    dataset = Dataset(spark, data_dir)
    output = Output(spark, output_dir)
    views_df = dataset["page_views"]
    wide_views_df = dataset["wide_views"]
    exports = [
        (
            "events",
            views_df.filter(col("user_id").isNotNull()).select(*USER_ARTICLE_KEY),
            None,
        ),
        (
            "articles",
            derive_catalogue(wide_views_df, views_df).select(*ARTICLE_SCHEMA),
            "document_id",
        ),
        ("users", derive_profiles(wide_views_df), "user_id"),
    ]
    report_rows = []
    for name, df, unique_key in exports:
        csv_dir = write_csv_folder(
            df.withColumnsRenamed(READER_HEADERS), output.table(name)
        )
        reloaded_df = read_csv_folder(spark, csv_dir, dict(df.dtypes), READER_HEADERS)
        report_rows.append((name, *_validate_and_count(reloaded_df, unique_key)))
    return create_small_df(
        spark,
        report_rows,
        "dataset string, n_rows bigint, n_users bigint, n_articles bigint",
    )


def _validate_and_count(df: DataFrame, unique_key: str | None) -> list[int | None]:
    """Count rows and distinct users and articles, raising if ``unique_key`` has duplicates."""
    distinct_counts = [
        count_distinct(key) if key in df.columns else lit(None)
        for key in USER_ARTICLE_KEY
    ]
    duplicate_count_expr = (
        count(unique_key) - count_distinct(unique_key) if unique_key else lit(0)
    )
    n_duplicates, *counts = df.agg(
        duplicate_count_expr, count("*"), *distinct_counts
    ).first()
    if n_duplicates:
        raise ValueError(f"{n_duplicates} exported rows repeat a {unique_key}.")
    return counts
