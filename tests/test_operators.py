"""Tests for cleaning, profiling, ratings and metrics on inputs small enough to verify by hand."""

import pytest
from pyspark.sql.functions import lit

from broadsheet.operators import profiling
from broadsheet.operators.cleaning import (
    impute_group_mean,
    compute_column_stats,
    minmax_scale,
)
from broadsheet.operators.events import restore_fields
from broadsheet.operators.ratings import top_rating_per_user, scaled_dwell_ratings
from broadsheet.plans.exploration import (
    LOG_KEYS,
    approx_activity_quartiles,
    approx_cardinality_profile,
    exploration_report,
)
from tests.helpers import assert_same_rows
from tests.sites import write_site


@pytest.fixture
def views(frame):
    return frame(
        "seq int, user_id string, document_id string, active_time double, category string",
        [
            (1, "u1", "d1", 10.0, "news|local"),
            (2, "u1", "d2", None, "sport"),
            (3, "u1", "d1", 50.0, "news|local"),
            (4, "u1", None, 2.0, None),
            (5, "u2", "d2", 30.0, "sport"),
            (6, "u2", "d4", 2.0, "news"),
            (7, "u3", "d3", None, "culture"),
            (8, "u3", "d1", 26.0, "news|local"),
        ],
    )


def with_dwell(views, value):
    return views.withColumn("active_time", lit(value).cast("double"))


def test_rating_is_scaled_dwell_time_of_first_view(views):
    expected_dwell = [
        ("u1", "d1", 10),
        ("u1", "d2", 20),
        ("u2", "d2", 30),
        ("u2", "d4", 2),
    ]
    expected_dwell += [("u3", "d1", 26), ("u3", "d3", 20)]
    ratings = scaled_dwell_ratings(views)
    assert_same_rows(
        ratings,
        [(user, item, (dwell - 2) / 48) for user, item, dwell in expected_dwell],
    )
    assert_same_rows(
        top_rating_per_user(ratings).drop("rating"),
        [("u1", "d2"), ("u2", "d2"), ("u3", "d1")],
    )


@pytest.mark.parametrize("dwell", [None, float("inf"), 5.0])
def test_ratings_are_zero_for_null_infinite_or_constant_dwell(views, dwell):
    assert {
        row.rating for row in scaled_dwell_ratings(with_dwell(views, dwell)).collect()
    } == {0.0}


def test_constant_column_scales_to_zero_and_has_one_histogram_bin(views):
    constant_df = with_dwell(views, 5.0)
    scaled_df = minmax_scale(
        constant_df, compute_column_stats(constant_df, ["active_time"])
    )
    assert {row.active_time for row in scaled_df.collect()} == {0.0}
    assert_same_rows(
        profiling.histogram(constant_df, "active_time", 10), [(0, 5.0, 5.0, 8, True)]
    )
    assert profiling.kernel_density(constant_df, "active_time", 10).isEmpty()


def test_same_article_can_have_shortest_and_longest_dwell(views):
    extremes = profiling.views_of_dwell_extremes(with_dwell(views, 5.0)).select(
        "extreme", "seq"
    )
    assert_same_rows(
        extremes,
        [(label, seq) for label in ("shortest", "longest") for seq in (1, 3, 8)],
    )


def test_density_accepts_explicit_user_count(views):
    assert_same_rows(
        profiling.size_and_density(views), [(8, 7, 3, 4, 6, 700 / 12, 50.0)]
    )
    assert_same_rows(
        profiling.size_and_density(views, 1000), [(8, 7, 1000, 4, 6, 0.175, 0.15)]
    )


def test_imputes_group_mean_with_global_mean_fallback(views):
    def filled(**options):
        imputed_df = impute_group_mean(views, "active_time", "category", **options)
        return dict(imputed_df.select("seq", "active_time").collect())

    expected = {1: 10.0, 2: 30.0, 3: 50.0, 5: 30.0, 6: 2.0, 7: 20.0, 8: 26.0}
    assert filled() == expected
    assert filled(keep_null_group=True) == {**expected, 4: 2.0}


def test_adding_user_id_to_join_key_prevents_fan_out(frame):
    export_df = frame(
        "event_id int, user_id string, category string", [(1, "a", "x"), (2, "a", "x")]
    )
    log_df = frame(
        "seq int, event_id int, user_id string, category string, publish_time string",
        [(1, 1, "a", "own", None), (2, 1, "b", "other", None)],
    )
    by_event = restore_fields(export_df, log_df).select("event_id", "category")
    assert_same_rows(by_event, [(1, "own"), (1, "other"), (2, None)])
    by_event_and_user = restore_fields(
        export_df, log_df, ["event_id", "user_id"]
    ).select("event_id", "category")
    assert_same_rows(by_event_and_user, [(1, "own"), (2, None)])


def test_report_counts_skewed_event_id_without_materializing_fan_out(spark, tmp_path):
    view = {
        "event_id": 1,
        "unix_time": 0,
        "user_id": "u",
        "category": "a",
        "active_time": 2.0,
    }
    rows = [{**view, "seq": seq, "export_seq": seq} for seq in range(100_000)]
    report = exploration_report(
        spark, write_site(tmp_path, page_views=rows, wide_views=rows)
    )
    assert_same_rows(report.select("n_events", "total_dwell"), [(10**10, 2e10)])


def test_approx_distinct_counts_are_within_five_percent(spark, site, db):
    period_expr = (
        "unnest(['all', make_timestamp(unix_time * 1000000)::DATE::VARCHAR]) AS period"
    )
    exact_counts = {
        (period, column): counts
        for column in LOG_KEYS
        for period, *counts in db.sql(
            f"""
            SELECT period, count({column}), count(DISTINCT {column})
            FROM (SELECT *, {period_expr} FROM page_views) GROUP BY period"""
        ).fetchall()
    }
    estimates = approx_cardinality_profile(spark, site).collect()
    assert sorted(row[:2] for row in estimates) == sorted(exact_counts)
    for row in estimates:
        n_rows, n_distinct = exact_counts[row[:2]]
        assert (
            row.n_rows == n_rows
            and abs(row.n_distinct - n_distinct) <= 0.05 * n_distinct
        )


def test_approx_quartile_rank_error_is_within_half_a_percent(spark, site, db):
    values = {
        "dwell": db.sql("SELECT active_time x FROM page_views WHERE isfinite(x)")
        .df()
        .x,
        "articles_per_user": db.sql("""
            SELECT count(DISTINCT document_id) x FROM page_views
            WHERE user_id IS NOT NULL GROUP BY user_id HAVING x > 0""").df()["x"],
    }
    quartiles = approx_activity_quartiles(spark, site).collect()
    assert len(quartiles) == 6
    for metric, pct, n_values, estimate in quartiles:
        assert n_values == len(values[metric]) and (values[metric] == estimate).any()
        assert (values[metric] < estimate).mean() <= pct / 100 + 0.005
        assert (values[metric] <= estimate).mean() >= pct / 100 - 0.005
