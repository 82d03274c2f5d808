"""Streaming sources for incoming files and for replaying stored tables in backfills."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id
from pyspark.sql.streaming import DataStreamReader

from broadsheet.schemas import TABLE_SCHEMAS, to_ddl
from broadsheet.sources.dataset import Dataset
from broadsheet.sources.event_log import read_log_folder
from broadsheet.sources.output import Output

BYTES_PER_BATCH = 64 * 2**30
REPLAY_BATCHES = 3


def _live_reader(output: Output) -> DataStreamReader:
    return output.spark.readStream.option("maxBytesPerTrigger", BYTES_PER_BATCH)


def _replay_reader(output: Output, source_df: DataFrame) -> DataStreamReader:
    files_per_batch = max(1, math.ceil(len(source_df.inputFiles()) / REPLAY_BATCHES))
    return output.spark.readStream.option("maxFilesPerTrigger", files_per_batch)


def read_table_stream(
    dataset: Dataset,
    name: str,
    columns: Sequence[str],
    output: Output,
    inbox_dir: str | None,
) -> DataFrame:
    """Stream the selected columns of a table with their declared types.

    Reads Parquet files as they arrive in ``<inbox_dir>/<name>``. Without ``inbox_dir``, the stored
    table is written to partitioned files once and replayed in a few micro-batches.
    """
    schema = to_ddl({column: TABLE_SCHEMAS[name][column] for column in columns})
    if inbox_dir:
        reader = _live_reader(output).schema(schema)
        return reader.parquet(f"{inbox_dir}/{name}", recursiveFileLookup=True)
    replay_table = output.table(f"replay/{name}")
    bucket = (monotonically_increasing_id() % REPLAY_BATCHES).alias("deal")
    writer = (
        dataset[name]
        .select(*columns, bucket)
        .write.format("parquet")
        .partitionBy("deal")
    )
    folder = (replay_table.latest() or replay_table.save(writer)).path
    reader = _replay_reader(output, output.spark.read.schema(schema).parquet(folder))
    return reader.schema(schema).parquet(folder, recursiveFileLookup=True)


def read_log_stream(dataset: Dataset, output: Output, log_dir: str | None) -> DataFrame:
    """Stream file_name and line_text from ``log_dir`` if given; otherwise replay archived lines."""
    if log_dir:
        return read_log_folder(output.spark, _live_reader(output), log_dir)
    return read_table_stream(
        dataset, "log_lines", ["file_name", "line_text"], output, inbox_dir=None
    )
