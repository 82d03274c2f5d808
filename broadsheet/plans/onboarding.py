"""Import a site's raw files into the data directory that all other jobs read."""

from __future__ import annotations

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, isnotnull, monotonically_increasing_id

from broadsheet.frames import materialize, create_small_df
from broadsheet.operators.numbering import number_rows
from broadsheet.operators.relational import first_per_key, labelled_union
from broadsheet.schemas import (
    ARTICLE_SCHEMA,
    EVENT_SCHEMA,
    EXPORT_HEADERS,
    READER_SCHEMA,
    READER_HEADERS,
    WIDE_EVENT_SCHEMA,
)
from broadsheet.sources.csv_files import read_csv_folder
from broadsheet.sources.event_log import (
    bad_lines_of,
    events_of,
    read_numbered_log_folder,
    validate_lines,
)
from broadsheet.sources.output import Output


def _first_record_per_id(df: DataFrame, key: str) -> DataFrame:
    indexed = df.filter(isnotnull(key)).withColumn(
        "_place", monotonically_increasing_id()
    )
    return first_per_key(indexed, [key], "_place").drop("_place")


def import_site(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    log_folder: str = "log",
    articles_csv: str = "articles.csv",
    users_csv: str = "users.csv",
    export_csv: str | None = None,
    language: str = "norwegian",
) -> DataFrame:
    """Convert a JSON Lines log and CSV files into input tables and return their row counts.

    Input paths are relative to ``data_dir``. Page views are numbered in order of file name and line
    number. The stop words are Spark's defaults for ``language``.
    """
    output = Output(spark, output_dir)
    articles = read_csv_folder(spark, f"{data_dir}/{articles_csv}", ARTICLE_SCHEMA)
    readers = read_csv_folder(
        spark,
        f"{data_dir}/{users_csv}",
        READER_SCHEMA,
        READER_HEADERS,
        optional=["stored_cluster"],
    )
    stop_words = [(word,) for word in StopWordsRemover.loadDefaultStopWords(language)]
    lines = materialize(
        validate_lines(read_numbered_log_folder(spark, f"{data_dir}/{log_folder}"))
    )
    views, _ = number_rows(events_of(lines), ["file_name", "line_no"], "seq")
    tables = {
        "quarantine": bad_lines_of(lines),
        "page_views": views.select("seq", *EVENT_SCHEMA),
        "articles": _first_record_per_id(articles, "document_id"),
        "readers": _first_record_per_id(readers, "user_id"),
        "stop_words": create_small_df(spark, stop_words, "word string"),
    }
    if export_csv:
        export = read_csv_folder(
            spark, f"{data_dir}/{export_csv}", WIDE_EVENT_SCHEMA, EXPORT_HEADERS
        )
        tables["wide_views"] = export.withColumn(
            "export_seq", monotonically_increasing_id()
        )
    count_expr = count("*").alias("n_rows")
    row_counts = {
        name: output.publish(name, df).agg(count_expr) for name, df in tables.items()
    }
    return labelled_union("table_name", row_counts)
