"""Consecutive row numbers without a single-partition window.

Range partitioning distributes rows evenly, even for skewed groups. A row's number is its
position within its partition plus the row counts of all preceding partitions.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from broadsheet.frames import materialize
from broadsheet.functions.numeric import long_array

# monotonically_increasing_id stores a row's position within its partition in the low 33 bits.
_PARTITION_OFFSET_MASK = (1 << 33) - 1


def _sort_with_positions(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Sort the rows and add each row's partition id and position within that partition.

    Range boundaries are sampled, so the result is materialized before any rows are counted.
    """
    pos = monotonically_increasing_id().bitwiseAND(_PARTITION_OFFSET_MASK) + 1
    sorted_df = df.orderBy(*order_by).withColumns(
        {"_part": spark_partition_id(), "_place": pos}
    )
    return materialize(sorted_df)


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str, start: int = 1
) -> tuple[DataFrame, int]:
    """Number rows from ``start`` and also return the row count. Requires a total ordering."""
    sorted_df = _sort_with_positions(df, order_by)
    sizes = dict(sorted_df.groupBy("_part").count().collect())
    partitions = range(max(sizes, default=0))
    offsets = accumulate(
        (sizes.get(partition, 0) for partition in partitions), initial=start - 1
    )
    row_number = long_array(offsets)[col("_part")] + col("_place")
    return sorted_df.withColumn(output_col, row_number).drop("_part", "_place"), sum(
        sizes.values()
    )


def number_rows_per_group(
    df: DataFrame,
    key: str,
    order_by: Sequence[Column | str],
    output_col: str,
    size_col: str,
) -> DataFrame:
    """Number the rows of each non-null ``key`` from 1, and add the group size as ``size_col``.

    The window only runs over one summary row per group and partition.
    """
    sorted_df = _sort_with_positions(df, [key, *order_by])
    partition_stats = sorted_df.groupBy(key, "_part").agg(
        count("*").alias("_rows"), F.max("_place").alias("_last_place")
    )
    window = Window.partitionBy(key)
    offsets = partition_stats.select(
        key,
        "_part",
        (F.sum("_rows").over(window.orderBy("_part")) - col("_last_place")).alias(
            "_offset"
        ),
        F.sum("_rows").over(window).alias(size_col),
    )
    row_number = col("_offset") + col("_place")
    return sorted_df.join(offsets, [key, "_part"]).select(
        *df.columns, row_number.alias(output_col), size_col
    )


def dense_ids(df: DataFrame, key: str, output_col: str, start: int) -> DataFrame:
    """Map the distinct values of ``key`` to consecutive ids in ascending order."""
    return number_rows(df.select(key).distinct(), [key], output_col, start)[0]


def dense_ids_by_first_occurrence(
    df: DataFrame, key: str, order_by: Sequence[str], output_col: str, start: int
) -> DataFrame:
    """Map the distinct values of ``key`` to consecutive ids by first occurrence in ``order_by``."""
    earliest = (
        df.groupBy(key)
        .agg(F.min(struct(*order_by)).alias("first"))
        .select(key, "first.*")
    )
    return number_rows(earliest, order_by, output_col, start)[0].select(key, output_col)


def get_page(df: DataFrame, offset: int = 0, limit: int | None = None) -> DataFrame:
    """Paginate by ``row_no``. Tables stored in that order benefit from data skipping."""
    page = df.filter(col("row_no") > offset)
    return page if limit is None else page.filter(col("row_no") <= offset + limit)
