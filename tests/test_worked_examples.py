"""Test jobs on small datasets with hand-computed expected results."""

import math

import pytest

from broadsheet.plans import exploration, maintenance
from tests.helpers import assert_same_rows
from tests.sites import write_site


def make_rows(column_names, *rows):
    return [dict(zip(column_names.split(), row, strict=True)) for row in rows]


def test_read_count_density_for_two_users(spark, tmp_path):
    views = make_rows(
        "user_id document_id", ("ann", None), ("bo", "a"), ("bo", "a"), (None, "a")
    )
    curve = sorted(
        exploration.read_count_density(
            spark, write_site(tmp_path, page_views=views)
        ).collect()
    )
    # The read counts are 0 and 2, so their sample standard deviation is sqrt(2).
    bandwidth = math.sqrt(2) * 2**-0.2
    near_kernel = math.exp(-4.5)
    far_kernel = math.exp(-((3 + 2 / bandwidth) ** 2) / 2)
    endpoint_density = (
        (near_kernel + far_kernel) / 2 / bandwidth / math.sqrt(2 * math.pi)
    )
    assert len(curve) == 200
    assert curve[0] == pytest.approx((0, -3 * bandwidth, endpoint_density))
    assert curve[-1] == pytest.approx((199, 2 + 3 * bandwidth, endpoint_density))


def test_catalogue_joins_first_export_row_to_first_matching_log_row(spark, tmp_path):
    site = write_site(
        tmp_path,
        wide_views=make_rows(
            "export_seq event_id user_id document_id title author category",
            (2, 8, "ann", "a", "edited", "Åse", "wrong"),
            (1, 7, "ann", "a", "first", None, "wrong"),
            (3, 9, "ann", "b", "unmatched", None, "wrong"),
            (4, 7, "ann", None, "front page", None, None),
        ),
        page_views=make_rows(
            "seq event_id user_id category publish_time",
            (2, 7, "ann", "later", "t2"),
            (1, 7, "bo", "sport", "t1"),
        ),
    )
    expected = [
        ("a", "first", "sport", None, None, None, "t1"),
        ("b", "unmatched", *[None] * 5),
    ]
    assert_same_rows(maintenance.build_article_catalogue(spark, site), expected)


def test_refresh_upserts_profiles_and_preserves_stored_cluster(spark, tmp_path):
    site = write_site(
        tmp_path,
        readers=make_rows(
            "user_id os active_time stored_cluster",
            ("ann", "old", 99.0, 3),
            ("bo", "old", math.nan, 4),
        ),
        wide_views=make_rows(
            "export_seq user_id os active_time document_id",
            (2, "ann", "new", 4.0, "a"),
            (1, "ann", None, math.inf, "a"),
            (3, "ann", "new", 1.0, None),
            (4, "cy", "new", None, None),
            (5, None, "new", 1.0, "a"),
        ),
    )
    refreshed_df = maintenance.refresh_reader_profiles(spark, site)
    expected = [
        ("ann", None, 5.0, 3.0, 1.0, 3, "updated"),
        ("bo", "old", None, None, None, 4, "kept"),
        ("cy", "new", 0.0, 1.0, 0.0, None, "inserted"),
    ]
    assert_same_rows(
        refreshed_df.drop("device_type", "city", "country", "region_name"), expected
    )
