"""Skew-tolerant joins and per-key row selection."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    collect_list,
    expr,
    lit,
    max_by,
    min_by,
    octet_length,
    pmod,
    row_number,
    sort_array,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import NumericType

from broadsheet.frames import materialize

MAX_BROADCAST_BYTES = 32 * 2**20
MAX_BROADCAST_HASHES = MAX_BROADCAST_BYTES // 8

_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"
_LONG_LIST_SALTS = 256
# The low bits of a key's hash select a 64-bit Bloom filter word; each shift selects a bit in it.
_FILTER_WORDS = 2**19
_FILTER_SHIFTS = (40, 46, 52, 58)


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    match_nulls: bool = False,
) -> DataFrame:
    """Equi-join ``df`` to ``lookup_df`` so that Spark can split skewed keys across tasks.

    Adaptive query execution broadcasts a side whose runtime size is small. Otherwise it splits
    skewed partitions, but only if both sides are shuffled specifically for this join and no later
    step reuses that partitioning. A deduplicated ``lookup_df``, or an aggregation after the join,
    would break one of these conditions. Also joining on a hash of the keys preserves both.
    """
    dtypes = dict(df.dtypes)
    key_aliases = {key: f"_{key}_looked_up" for key in keys}
    lookup_df = lookup_df.select(
        *[
            col(key).cast(dtypes[key]).alias(alias)
            for key, alias in key_aliases.items()
        ],
        *[name for name in lookup_df.columns if name not in key_aliases],
    )
    conditions = [
        col(key).eqNullSafe(col(alias)) if match_nulls else col(key) == col(alias)
        for key, alias in key_aliases.items()
    ]
    conditions.append(F.hash(*key_aliases) == F.hash(*key_aliases.values()))
    return df.join(lookup_df, conditions, how).drop(*key_aliases.values())


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize a derived DataFrame and add a broadcast hint if its measured size allows it.

    Spark cannot estimate the size of such a DataFrame, and would shuffle the other side of a join
    before runtime statistics are available. A DataFrame over the limit gets no hint.
    """
    materialized_df = materialize(df)
    n_bytes = (
        materialized_df.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    )
    return (
        broadcast(materialized_df)
        if n_bytes <= MAX_BROADCAST_BYTES
        else materialized_df
    )


def never_broadcast(df: DataFrame) -> DataFrame:
    """Add a sort-merge join hint so that neither side of the join is broadcast.

    Spark estimates size from the compressed source files, even for a materialized DataFrame, and
    so underestimates exploded text and long arrays.
    """
    return df.hint("merge")


def semi_join(df: DataFrame, other_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose join key exists in ``other_df``."""
    return lookup(df, other_df.select(*keys).distinct(), keys, "left_semi")


def bloom_prefilter(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the ``semi_join`` result plus some false positives, without shuffling ``df``.

    Only a Bloom filter of bounded size is broadcast. The false positive rate grows with the number
    of keys in ``other_df``, and is about 5% at five million keys.
    """
    dtypes = dict(other_df.dtypes)
    key_hash = xxhash64(*[col(key).cast(dtypes[key]) for key in keys])
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright(_hash, {n}) & 63))" for n in _FILTER_SHIFTS
    )
    bloom_cols = {"_word": pmod("_hash", lit(_FILTER_WORDS)), "_bits": expr(mask)}
    probe_df, build_df = (
        side.withColumn("_hash", key_hash).withColumns(bloom_cols)
        for side in (df, other_df)
    )
    bloom_df = build_df.groupBy("_word").agg(bit_or("_bits").alias("_set"))
    candidates_df = probe_df.join(broadcast(bloom_df), "_word").filter(
        "(_bits & _set) = _bits"
    )
    return candidates_df.drop("_hash", "_set", *bloom_cols)


def anti_join(
    df: DataFrame,
    other_df: DataFrame,
    keys: Sequence[str],
    *,
    match_nulls: bool = False,
) -> DataFrame:
    """Return the rows whose join key does not exist in ``other_df``."""
    return lookup(
        df,
        other_df.select(*keys).distinct(),
        keys,
        "left_anti",
        match_nulls=match_nulls,
    )


def flag_matching(
    df: DataFrame,
    other_df: DataFrame,
    keys: Sequence[str],
    flag_col: str,
    *,
    match_nulls: bool = False,
) -> DataFrame:
    """Add a non-null boolean ``flag_col`` indicating whether the key exists in ``other_df``."""
    keys_df = other_df.select(*keys).distinct().withColumn(flag_col, lit(True))
    flagged_df = lookup(df, keys_df, keys, "left", match_nulls=match_nulls)
    return flagged_df.withColumn(flag_col, col(flag_col).isNotNull())


def with_titles(
    df: DataFrame, catalogue_df: DataFrame, key: str = "document_id", how: str = "left"
) -> DataFrame:
    """Join catalogue titles on the article id in ``key``. ``how="inner"`` drops unmatched rows."""
    return lookup(
        df, catalogue_df.select(col("document_id").alias(key), "title"), [key], how
    )


def _pick_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Column | str,
    agg_fn: Callable[..., Column],
) -> DataFrame:
    """Select one row per key using ``agg_fn``.

    Numeric columns are aggregated separately, which avoids a sort if only they are used downstream.
    """
    value_fields = [field for field in df.schema if field.name not in keys]
    numeric_cols = [
        field.name for field in value_fields if isinstance(field.dataType, NumericType)
    ]
    non_numeric = struct(
        *[field.name for field in value_fields if field.name not in numeric_cols]
    )
    aggregated_df = df.groupBy(*keys).agg(
        *[agg_fn(name, order_by).alias(name) for name in numeric_cols],
        agg_fn(non_numeric, order_by).alias("_others"),
    )
    return aggregated_df.select("*", "_others.*").select(*df.columns)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Column | str
) -> DataFrame:
    """Return the row with the lowest ``order_by`` per key. Distinct rows must not tie.

    Uses an aggregate rather than a window, so skewed keys are reduced before the shuffle.
    """
    return _pick_per_key(df, keys, order_by, min_by)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Column | str
) -> DataFrame:
    """Return the row with the highest ``order_by`` per key. Distinct rows must not tie."""
    return _pick_per_key(df, keys, order_by, max_by)


def drop_superseded(
    df: DataFrame, keys: Sequence[str], order_by: Column | str
) -> DataFrame:
    """Deduplicate like ``last_per_key``, for a wide, materialized table with few duplicate keys.

    Duplicate keys are detected by hash, and only their rows are shuffled. Falls back to a full
    shuffle if there are too many duplicate hashes to broadcast.
    """
    hashed_df = df.withColumn("_hash", xxhash64(*keys))
    duplicate_hashes_df = materialize(
        hashed_df.groupBy("_hash").count().filter("count > 1").select("_hash")
    )
    if duplicate_hashes_df.count() > MAX_BROADCAST_HASHES:
        return last_per_key(df, keys, order_by)
    unique_df, duplicates_df = (
        hashed_df.join(broadcast(duplicate_hashes_df), "_hash", how).drop("_hash")
        for how in ("left_anti", "left_semi")
    )
    return unique_df.unionByName(last_per_key(duplicates_df, keys, order_by))


def top_k(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows per key according to ``order_by``, with a 1-based ``rank``.

    Spark limits each group to ``k`` rows before the shuffle, which keeps skewed keys cheap.
    If ``k`` exceeds the threshold for that optimisation, a salted top-k pass runs first.
    """

    def limit_per_group(
        input_df: DataFrame, *partition_cols: Column | str
    ) -> DataFrame:
        rank = row_number().over(Window.partitionBy(*partition_cols).orderBy(*order_by))
        return input_df.withColumn("rank", rank).filter(col("rank") <= k)

    if k > int(df.sparkSession.conf.get(_GROUP_LIMIT_SETTING)):
        df = limit_per_group(
            df, *keys, pmod(xxhash64(*df.columns), lit(_LONG_LIST_SALTS))
        )
    return limit_per_group(df, *keys)


def ordered_list(value: str, position: str) -> Column:
    """Aggregate a group of bounded size, such as a top-k list, into an array sorted by position."""
    return sort_array(collect_list(struct(position, value)))[value]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def labelled_union(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames, recording each one's name in a leading ``label_col`` column."""
    return union_all(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    )
