"""Reader feature vectors: one-hot encoded device and location attributes, then activity totals."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    asc_nulls_last,
    coalesce,
    col,
    lit,
    stack,
)

from broadsheet.frames import create_small_df
from broadsheet.functions.numeric import finite, rescale
from broadsheet.operators.cleaning import compute_column_stats
from broadsheet.operators.numbering import number_rows
from broadsheet.operators.relational import lookup, union_all
from broadsheet.schemas import READER_ATTRIBUTES, READER_TOTALS
from broadsheet.sources.output import Output

ENCODING_TABLE = "reader_encoding"
UNSEEN = -1

_LEVEL_KEYS = ["field_name", "level_name"]
_DEFAULT_SCALING = (0.0, 1.0)


@dataclass(frozen=True)
class ReaderEncoding:
    """A fitted feature encoding that can also be applied to new readers.

    ``positions`` has field_name, level_name and feature_index; null is treated as its own level.
    Rows for the totals also have ``low`` and ``high``, the bounds for min-max scaling.
    """

    positions: DataFrame
    width: int
    ranges: dict[str, tuple[float | None, float | None]]

    @classmethod
    def fit(
        cls, readers: DataFrame, output: Output, *, scale: bool, tag: str = ""
    ) -> ReaderEncoding:
        """Fit and publish the categorical levels, plus the totals' ranges if ``scale`` is set."""
        levels = readers.unpivot([], READER_ATTRIBUTES, *_LEVEL_KEYS).distinct()
        field_order = array_position(lit(READER_ATTRIBUTES), col("field_name"))
        sort_keys = [field_order, asc_nulls_last("level_name")]
        indexed, n_levels = number_rows(levels, sort_keys, "feature_index", start=0)
        if scale:
            stats = compute_column_stats(readers, READER_TOTALS)
            ranges = {
                name: (stats[name].low, stats[name].high) for name in READER_TOTALS
            }
        else:
            ranges = dict.fromkeys(READER_TOTALS, _DEFAULT_SCALING)
        totals = create_small_df(
            output.spark,
            [
                (name, index, *ranges[name])
                for index, name in enumerate(READER_TOTALS, n_levels)
            ],
            "field_name string, feature_index int, low double, high double",
        )
        indexed = indexed.withColumn("feature_index", col("feature_index").cast("int"))
        positions = output.table(ENCODING_TABLE).publish(
            union_all([indexed, totals]), tag
        )
        return cls(positions, n_levels + len(READER_TOTALS), ranges)

    @classmethod
    def load(cls, output: Output) -> ReaderEncoding:
        """Load the most recently fitted encoding from ``output``."""
        positions = output.read(ENCODING_TABLE)
        totals = positions.filter(col("field_name").isin(READER_TOTALS)).collect()
        n_features = max(total.feature_index for total in totals) + 1
        return cls(
            positions,
            n_features,
            {row.field_name: (row.low, row.high) for row in totals},
        )

    def entries(self, readers: DataFrame, key: str = "user_id") -> DataFrame:
        """Encode in long format, one row per reader and field. Unseen levels are dropped."""
        null_level = lit(None).cast("string")
        fields = [(lit(name), col(name), lit(1.0)) for name in READER_ATTRIBUTES]
        fields += [(lit(name), null_level, self._total(name)) for name in READER_TOTALS]
        stacked = stack(lit(len(fields)), *[expr for field in fields for expr in field])
        long_df = readers.select(key, stacked.alias(*_LEVEL_KEYS, "feature_value"))
        return lookup(long_df, self.positions, _LEVEL_KEYS, match_nulls=True).select(
            key, "field_name", "feature_index", "level_name", "feature_value"
        )

    def points(self, readers: DataFrame) -> DataFrame:
        """Add the array columns ``levels`` (feature indices, or UNSEEN) and ``totals``."""
        df = readers
        for name in READER_ATTRIBUTES:
            levels = self.positions.filter(col("field_name") == name).select(
                col("level_name").alias(name),
                col("feature_index").alias(f"{name}_index"),
            )
            df = lookup(df, levels, [name], "left", match_nulls=True)
        indices = [coalesce(f"{name}_index", lit(UNSEEN)) for name in READER_ATTRIBUTES]
        return df.select(
            *readers.columns,
            array(*indices).alias("levels"),
            array(*map(self._total, READER_TOTALS)).alias("totals"),
        )

    def _total(self, name: str) -> Column:
        return coalesce(rescale(finite(name), *self.ranges[name]), lit(0.0))
