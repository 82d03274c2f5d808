"""Descriptive statistics for profiling an event log before model training.

Where a function takes a ``weight``, it is the number of rows that each input row represents.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    bround,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    date_from_unix_date,
    desc,
    exp,
    explode,
    floor,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    least,
    lit,
    map_from_entries,
    min_by,
    nanvl,
    percentile,
    percentile_approx,
    posexplode,
    sequence,
    stddev_samp,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from broadsheet.frames import materialize, create_small_df
from broadsheet.functions.numeric import finite, tie_key
from broadsheet.functions.text import category_labels
from broadsheet.operators.cleaning import compute_column_stats
from broadsheet.operators.events import (
    article_views,
    distinct_user_article_pairs,
    total_dwell,
    filter_views,
)
from broadsheet.schemas import USER_ARTICLE_KEY

QUARTILES = (25, 50, 75)

_SECONDS_PER_DAY = 86_400
# 2**14 HyperLogLog registers give distinct counts with a standard error of 0.8%.
_SKETCH_BITS = 14
# Approximate quantiles have a relative rank error of at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000
_DENSITY_MARGIN_IN_BANDWIDTHS = 3
_MIN_DENSITY = 1e-100


def _column_stats_array(
    columns: Sequence[str], build_stats: Callable[[str], list[Column]]
) -> Column:
    """Build an array with one struct of statistics per column, to be expanded with ``inline``."""
    structs = [
        struct(lit(name).alias("column_name"), *build_stats(name)) for name in columns
    ]
    return array(*structs).alias("per_column")


def count_rows(weight: Column | int = 1, condition: Column | bool = True) -> Column:
    """Return the weighted count of rows matching ``condition``, or 0 if there are none."""
    return zeroifnull(F.sum(when(lit(condition), weight)))


def size_and_density(views: DataFrame, n_users: int | None = None) -> DataFrame:
    """Return one row with event, user, article and pair counts, and interaction matrix density.

    ``n_users`` overrides the observed user count when the audience size is known.
    """
    has_article = col("document_id").isNotNull()
    pair_counts = views.groupBy(*USER_ARTICLE_KEY).count()
    user_count = (
        count_distinct("user_id") if n_users is None else lit(n_users).cast("bigint")
    )
    totals = pair_counts.agg(
        count_rows(col("count")).alias("n_events"),
        count_rows(col("count"), has_article).alias("n_article_events"),
        user_count.alias("n_users"),
        count_distinct("document_id").alias("n_articles"),
        count_if(has_article & col("user_id").isNotNull()).alias("n_pairs"),
    )
    n_cells = col("n_users").cast("double") * col("n_articles")
    return totals.withColumns(
        {
            "density_pct": try_divide(100.0 * col("n_article_events"), n_cells),
            "pair_density_pct": try_divide(100.0 * col("n_pairs"), n_cells),
        }
    )


def dwell_summary(views: DataFrame, weight: Column | int = 1) -> DataFrame:
    """Return one row with total, per-user and per-article dwell, and article views per user."""
    totals = views.agg(
        count_distinct("user_id").alias("n_users"),
        count_distinct("document_id").alias("n_articles"),
        total_dwell(weight).alias("total_dwell"),
        count_rows(weight, isnotnull("user_id") & isnotnull("document_id")).alias(
            "reads"
        ),
    )
    return totals.withColumns(
        {
            "dwell_per_user": bround(try_divide("total_dwell", "n_users"), 2),
            "dwell_per_article": bround(try_divide("total_dwell", "n_articles"), 2),
            "mean_reads": try_divide("reads", "n_users"),
        }
    ).drop("reads")


def missing_counts(df: DataFrame, weight: Column | int = 1) -> DataFrame:
    """Count the missing (null or NaN) and non-missing values in each column."""
    dtypes = dict(df.dtypes)

    def build_stats(name: str) -> list[Column]:
        value = (
            nanvl(name, lit(None)) if dtypes[name] in ("float", "double") else col(name)
        )
        return [
            count_rows(weight, value.isNull()).alias("n_missing"),
            count_rows(weight, value.isNotNull()).alias("n_present"),
        ]

    return df.agg(_column_stats_array(df.columns, build_stats)).select(
        inline("per_column")
    )


def distinct_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's exact distinct count, both excluding and including null."""

    def build_stats(name: str) -> list[Column]:
        in_column = col("column_name") == name
        return [
            count_if(in_column & col("value").isNotNull()).alias("n_distinct"),
            count_if(in_column).alias("n_distinct_with_null"),
        ]

    string_df = df.select(*[col(name).cast("string") for name in columns])
    values = string_df.unpivot([], list(columns), "column_name", "value").distinct()
    return values.agg(_column_stats_array(columns, build_stats)).select(
        inline("per_column")
    )


def sketched_distinct_counts(views: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Estimate each column's distinct count per UTC day and overall (period 'all').

    The log is scanned once and only HLL sketches are shuffled; the total merges the daily sketches.
    """

    def build_sketch(name: str) -> list[Column]:
        # Hash the values first, because sketches ignore empty strings.
        hashed = when(col(name).isNotNull(), xxhash64(name))
        return [
            count(name).alias(f"{name}_rows"),
            hll_sketch_agg(hashed, _SKETCH_BITS).alias(f"{name}_sketch"),
        ]

    def build_stats(name: str) -> list[Column]:
        return [
            zeroifnull(F.sum(f"{name}_rows")).alias("n_rows"),
            hll_sketch_estimate(hll_union_agg(f"{name}_sketch")).alias("n_distinct"),
        ]

    day = date_from_unix_date(floor(col("unix_time") / _SECONDS_PER_DAY).cast("int"))
    daily_sketches = materialize(
        views.groupBy(day.alias("day")).agg(
            *[expr for name in columns for expr in build_sketch(name)]
        )
    )
    estimates = _column_stats_array(columns, build_stats)
    daily = daily_sketches.groupBy(col("day").cast("string").alias("period_name")).agg(
        estimates
    )
    overall = daily_sketches.agg(lit("all").alias("period_name"), estimates)
    return daily.unionByName(overall).select("period_name", inline("per_column"))


def articles_per_user(views: DataFrame) -> DataFrame:
    """Count the distinct articles read by each user who has read at least one."""
    return (
        distinct_user_article_pairs(views)
        .groupBy("user_id")
        .agg(count("*").alias("n_articles"))
    )


def readings_per_user(views: DataFrame, weight: Column | int = 1) -> DataFrame:
    """Count article views per user, including repeats; users with only front-page views get 0."""
    by_user = views.filter(col("user_id").isNotNull()).groupBy("user_id")
    return by_user.agg(count_rows(weight, isnotnull("document_id")).alias("n_readings"))


def describe_articles_per_user(views: DataFrame) -> DataFrame:
    """Return one row with summary statistics and exact quartiles of distinct articles per user.

    Exact quartiles need one counter per distinct value, which is at most sqrt(2n) for n pairs.
    """
    quartiles = percentile("n_articles", [pct / 100 for pct in QUARTILES])
    return articles_per_user(views).agg(
        count("*").alias("n_users"),
        avg("n_articles").alias("mean_articles"),
        stddev_samp("n_articles").alias("std_articles"),
        F.min("n_articles").alias("min_articles"),
        *[quartiles[i].alias(f"q{pct}") for i, pct in enumerate(QUARTILES)],
        F.max("n_articles").alias("max_articles"),
    )


def sketched_quartiles(df: DataFrame, column: str) -> DataFrame:
    """Return approximate quartiles of a column's finite values as pct, n_values and estimate."""
    value = finite(col(column).cast("double"))
    estimates = percentile_approx(
        value, [pct / 100 for pct in QUARTILES], _QUANTILE_ACCURACY
    )
    summary = df.agg(count(value).alias("n_values"), estimates.alias("estimates"))
    return summary.select(
        "*", posexplode(lit(list(QUARTILES))).alias("place", "pct")
    ).select("pct", "n_values", get("estimates", "place").alias("estimate"))


def mean_dwell_per_article(views: DataFrame) -> DataFrame:
    """Compute the count and mean of finite dwell times for each article that has any."""
    timed_views = article_views(views).filter(finite("active_time").isNotNull())
    return timed_views.groupBy("document_id").agg(
        count("*").alias("n_timed_views"), avg("active_time").alias("mean_dwell")
    )


def views_of_dwell_extremes(views: DataFrame) -> DataFrame:
    """Return all views of the articles with the 'shortest' and the 'longest' mean dwell time."""
    mean = tie_key("mean_dwell")
    article = struct("document_id", "mean_dwell")
    extremes = mean_dwell_per_article(views).agg(
        min_by(article, struct(mean, "document_id")).alias("shortest"),
        min_by(article, struct(-mean, "document_id")).alias("longest"),
    )
    records = [(label, *row) for label, row in extremes.first().asDict().items() if row]
    schema = "extreme string, document_id string, mean_dwell double"
    lookup_df = broadcast(create_small_df(views.sparkSession, records, schema))
    ids = [document_id for _, document_id, _ in records]
    return filter_views(views, "document_id", ids).join(lookup_df, "document_id")


def label_counts(views: DataFrame, weight: Column | int = 1) -> DataFrame:
    """Count the occurrences of each category label across all views."""
    labels = views.withColumn("label", explode(category_labels("category")))
    return labels.groupBy("label").agg(count_rows(weight).alias("n_views"))


def most_frequent(counts: DataFrame, value_col: str, n: int) -> DataFrame:
    """Return the top ``n`` rows by ``n_views``, breaking ties by ascending ``value_col``."""
    return counts.orderBy(desc("n_views"), value_col).limit(n)


def dwell_frequencies(views: DataFrame, weight: Column | int = 1) -> DataFrame:
    """Count the occurrences of each finite dwell time."""
    timed_views = views.filter(finite("active_time").isNotNull())
    return timed_views.groupBy("active_time").agg(count_rows(weight).alias("n_views"))


def histogram(df: DataFrame, column: str, n_bins: int) -> DataFrame:
    """Build an equal-width histogram of finite values, keeping empty bins and flagging the mode."""
    low, high, _ = compute_column_stats(df, [column])[column]
    if low is None:
        schema = "bin_no int, lower_edge double, upper_edge double, n_views bigint, is_mode boolean"
        return create_small_df(df.sparkSession, [], schema)
    span = high - low
    n_bins = n_bins if span else 1
    value, bin_no = finite(column), col("bin_no")
    bin_index = least(floor(n_bins * (value - low) / (span or 1.0)), lit(n_bins - 1))
    counts = (
        df.filter(value.isNotNull())
        .groupBy(bin_index.cast("int").alias("bin_no"))
        .count()
    )
    bins = counts.agg(
        map_from_entries(collect_list(struct("bin_no", "count"))).alias("counts"),
        min_by("bin_no", struct(-col("count"), "bin_no")).alias("fullest"),
    ).withColumn("bin_no", explode(sequence(lit(0), lit(n_bins - 1))))
    return bins.select(
        bin_no,
        (low + bin_no * span / n_bins).alias("lower_edge"),
        (low + (bin_no + 1) * span / n_bins).alias("upper_edge"),
        zeroifnull(try_element_at("counts", bin_no)).alias("n_views"),
        (bin_no == col("fullest")).alias("is_mode"),
    )


def kernel_density(df: DataFrame, column: str, n_points: int) -> DataFrame:
    """Compute a Gaussian kernel density estimate at evenly spaced points, using Scott's rule.

    Kernels are evaluated per distinct value, not per row. Zero-variance input returns no rows.
    """
    values = materialize(df.select(col(column).cast("double").alias("value")))
    n, stddev, low, high = values.agg(
        count("*"), stddev_samp("value"), F.min("value"), F.max("value")
    ).first()
    if low == high:
        return create_small_df(
            df.sparkSession, [], "point_no int, x double, density double"
        )
    bandwidth = stddev * n ** (-1 / 5)
    margin = _DENSITY_MARGIN_IN_BANDWIDTHS * bandwidth
    x = low - margin + col("point_no") * (high - low + 2 * margin) / (n_points - 1)
    kernel = exp(-F.pow((x - col("value")) / bandwidth, 2) / 2)
    density = F.sum(col("count") * kernel) / (n * bandwidth * math.sqrt(2 * math.pi))
    return (
        values.groupBy("value")
        .count()
        .withColumn("point_no", explode(sequence(lit(0), lit(n_points - 1))))
        .groupBy("point_no")
        .agg(when(density < _MIN_DENSITY, 0.0).otherwise(density).alias("density"))
        .select("point_no", x.alias("x"), "density")
    )
