"""Helpers for checkpointing DataFrames and for moving small results in and out of Spark."""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow as pa
from pyspark import RDD, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from broadsheet.session import ensure_checkpoint_dir

_PACKET_BYTES, _PACKET_STEP_ROWS = 2**25, 500


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage so that the result survives executor loss."""
    ensure_checkpoint_dir(rows.sparkSession)
    # Re-alias the columns, or joining the checkpoint back to its source can be ambiguous.
    return rows.toDF(*rows.columns).checkpoint()


def materialize_rdd(rows: DataFrame) -> RDD:
    """Checkpoint ``rows`` as an RDD of tuples, for large rows that Python tasks read repeatedly.

    A checkpointed DataFrame is converted for Python on every read, copying each row several times.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    rdd = rows.rdd.map(tuple)
    rdd.checkpoint()
    rdd.count()
    return rdd


def run_concurrently(
    spark: SparkSession, builders: Mapping[str, Callable[[], DataFrame]]
) -> dict[str, DataFrame]:
    """Run independent DataFrame builders in parallel threads, under the caller's job group."""
    with ThreadPoolExecutor(len(builders)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(fn))
            for fn in builders.values()
        ]
    return {
        name: future.result() for name, future in zip(builders, futures, strict=True)
    }


def task_count(spark: SparkSession, n_rows: int, rows_per_task: int) -> int:
    """Return a task count that uses every core, with at most about ``rows_per_task`` rows each."""
    return max(spark.sparkContext.defaultParallelism, math.ceil(n_rows / rows_per_task))


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as model parameters or scores."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def collect_if_small(rows: DataFrame, max_rows: int) -> pa.Table | None:
    """Collect ``rows`` as an Arrow table, or return None if there are more than ``max_rows``."""
    table = rows.limit(max_rows + 1).toArrow()
    return table if table.num_rows <= max_rows else None


def collect_bounded(rows: DataFrame, max_rows: int, description: str) -> pa.Table:
    """Collect ``rows`` as an Arrow table; raise ValueError if there are more than ``max_rows``."""
    table = collect_if_small(rows, max_rows)
    if table is None:
        raise ValueError(f"There are more than {max_rows:,} {description}.")
    return table


def split_batches(
    batches: Iterable[pa.RecordBatch], max_rows: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of at most ``max_rows`` rows. A limit below 1 is treated as 1."""
    step = max(1, max_rows)
    for batch in batches:
        yield from (
            batch.slice(offset, step) for offset in range(0, batch.num_rows, step)
        )


def to_arrow_chunks(
    rows: DataFrame, max_rows: int, max_bytes: int = _PACKET_BYTES
) -> DataFrame:
    """Serialise ``rows``, in order, into numbered Arrow tables of bounded row count and size."""

    def group_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[list[pa.RecordBatch]]:
        buffer, n_rows, n_bytes = [], 0, 0
        for batch in split_batches(batches, min(max_rows, _PACKET_STEP_ROWS)):
            # Copy the slice, or pickling it would include every row of its parent batch.
            buffer.append(batch.take(np.arange(batch.num_rows)))
            n_rows = n_rows + batch.num_rows
            n_bytes = n_bytes + batch.nbytes
            if n_rows >= max_rows or n_bytes >= max_bytes:
                yield buffer
                buffer, n_rows, n_bytes = [], 0, 0
        if buffer:
            yield buffer

    def serialise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in group_batches(batches):
            table = pa.Table.from_batches(group).combine_chunks()
            yield pa.record_batch({"packed": [pickle.dumps(table)]})

    chunks = rows.mapInArrow(serialise, "packed binary")
    return chunks.withColumn("number", monotonically_increasing_id())


def arrow_rdd_to_df(spark: SparkSession, tables: RDD, schema: StructType) -> DataFrame:
    """Convert an RDD of Arrow tables to a DataFrame without creating per-row Python objects."""

    def deserialise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for payload in batch["packed"]:
                yield from pickle.loads(payload.as_py()).to_batches()

    payloads = tables.map(lambda table: (pickle.dumps(table),))
    return spark.createDataFrame(payloads, "packed binary").mapInArrow(
        deserialise, schema
    )


def extend_schema(rows: DataFrame, columns_ddl: str) -> StructType:
    """Return the schema of ``rows`` with the fields in ``columns_ddl`` appended."""
    return StructType(rows.schema.fields + StructType.fromDDL(columns_ddl).fields)


def to_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Convert an Arrow column of equal-length lists to a matrix with one row per list."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), dim)


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
