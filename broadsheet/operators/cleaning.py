"""Projection, imputation and scaling. Null, NaN and infinite values are treated as missing."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    lit,
    struct,
    try_divide,
    when,
)

from broadsheet.frames import materialize
from broadsheet.functions.numeric import finite, rescale
from broadsheet.operators.relational import broadcast_if_small, lookup


class ColumnStats(NamedTuple):
    """Summary statistics of a column's finite values; all fields are None if it has none."""

    low: float | None
    high: float | None
    mean: float | None


def compute_column_stats(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, ColumnStats]:
    """Compute the minimum, maximum and mean of each column in a single pass."""
    agg_exprs = [
        struct(F.min(value), F.max(value), avg(value)) for value in map(finite, columns)
    ]
    stats_row = df.agg(*agg_exprs).first()
    return {
        name: ColumnStats(*stats)
        for name, stats in zip(columns, stats_row, strict=True)
    }


def project_columns(
    df: DataFrame,
    rename: Mapping[str, str] | None = None,
    drop_pattern: str | None = None,
) -> DataFrame:
    """Drop the columns whose name matches a regular expression, then rename others."""
    drop_cols = [
        name for name in df.columns if drop_pattern and re.search(drop_pattern, name)
    ]
    return df.drop(*drop_cols).withColumnsRenamed(dict(rename or {}))


def fill_missing(column: str, value: float | None) -> Column:
    """Replace null, NaN and infinite values in a column with ``value``."""
    return coalesce(finite(column), lit(value).cast("double"))


def impute_group_mean(
    df: DataFrame, column: str, group_col: str, *, keep_null_group: bool = False
) -> DataFrame:
    """Impute missing values with the group mean, or the global mean for single-row groups.

    Larger groups with no finite values stay null. Rows with a null group key are dropped
    unless ``keep_null_group`` is set, in which case they form their own group.
    """
    finite_value = finite(column)
    group_stats = materialize(
        df.groupBy(group_col).agg(
            count("*").alias("n_rows"),
            F.sum(finite_value).alias("total"),
            count(finite_value).alias("n_known"),
        )
    )
    global_mean = group_stats.agg(try_divide(F.sum("total"), F.sum("n_known"))).scalar()
    mean = when(col("n_rows") > 1, try_divide("total", "n_known")).otherwise(
        global_mean
    )
    fill_values = broadcast_if_small(
        group_stats.select(group_col, mean.alias("_filler"))
    )
    joined = lookup(df, fill_values, [group_col], match_nulls=keep_null_group)
    return joined.withColumn(column, coalesce(finite_value, "_filler")).drop("_filler")


def minmax_scale(df: DataFrame, ranges: Mapping[str, ColumnStats]) -> DataFrame:
    """Min-max scale columns from the given ranges to [0, 1]. Missing values become null."""
    return df.withColumns(
        {
            name: rescale(finite(name), stats.low, stats.high)
            for name, stats in ranges.items()
        }
    )
