"""Tests for joins, per-key selection and row numbering, with a third of the rows on one hot key."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, spark_partition_id
from broadsheet.operators import relational
from broadsheet.operators.numbering import number_rows, number_rows_per_group
from broadsheet.operators.relational import (
    broadcast_if_small,
    anti_join,
    first_per_key,
    lookup,
    top_k,
    drop_superseded,
)
from broadsheet.plans.preparation import ordered_events
from tests.helpers import assert_same_rows, get_executed_plan, record_calls

N_ROWS = 30_000


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in a session with auto-broadcast and partition coalescing disabled."""
    session = spark.newSession()
    for setting, value in {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }.items():
        session.conf.set(setting, value)
    return session.range(N_ROWS).withColumn("key", expr("if(id % 3 = 0, 0, id % 1000)"))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_skew_join_splits_hot_key_between_aggregations(skewed, how):
    joined_df = lookup(skewed, skewed.groupBy("key").count(), ["key"], how)
    totals_df = joined_df.groupBy("key").agg(
        F.sum("id").alias("total"), *map(F.max, joined_df.columns)
    )
    assert sum(row.total for row in totals_df.collect()) == sum(range(N_ROWS))
    assert "skew=true" in get_executed_plan(totals_df)


@pytest.mark.parametrize(("limit", "is_broadcast"), [(10**6, True), (10**3, False)])
def test_table_is_broadcast_only_within_size_limit(
    skewed, monkeypatch, limit, is_broadcast
):
    monkeypatch.setattr("broadsheet.operators.relational.MAX_BROADCAST_BYTES", limit)
    joined_df = lookup(
        skewed, broadcast_if_small(skewed.select("key").distinct()), ["key"]
    )
    assert ("BroadcastHashJoin" in get_executed_plan(joined_df)) == is_broadcast
    assert joined_df.count() == N_ROWS


def test_anti_join_matches_null_keys_only_when_enabled(frame):
    left_df = frame("key bigint", [(1,), (2,), (None,)])
    right_df = frame("key int", [(1,), (None,)])
    assert_same_rows(anti_join(left_df, right_df, ["key"]), [(2,), (None,)])
    assert_same_rows(anti_join(left_df, right_df, ["key"], match_nulls=True), [(2,)])


def test_first_per_key_returns_entire_row_including_nulls(frame):
    df = frame("key int, seq int, text string", [(1, 2, "later"), (1, 1, None)])
    assert_same_rows(first_per_key(df, ["key"], "seq"), [(1, 1, None)])


def test_top_k_applies_partial_limit_before_shuffle(skewed):
    assert "Partial" in get_executed_plan(top_k(skewed, ["key"], ["id"], 3))


@pytest.mark.parametrize("k", [0, 3, 1500])
def test_top_k_ranks_rows_of_hot_key(skewed, k):
    hot_key_ids = sorted(row.id for row in skewed.where("key = 0").collect())
    top_df = top_k(skewed, ["key"], ["id"], k).where("key = 0")
    assert_same_rows(top_df.select("rank", "id"), enumerate(hot_key_ids[:k], 1))


def test_row_numbering_is_distributed_across_partitions(skewed):
    numbered_df, n_rows = number_rows(skewed, ["key", desc("id")], "n", start=0)
    pdf = numbered_df.toPandas().sort_values(["key", "id"], ascending=[True, False])
    assert n_rows == N_ROWS and list(pdf.n) == list(range(N_ROWS))
    partition_sizes = (
        numbered_df.groupBy(spark_partition_id()).count().toPandas()["count"]
    )
    assert partition_sizes.max() < N_ROWS / 6


def test_group_row_numbers_are_contiguous_across_partitions(skewed):
    pdf = (
        number_rows_per_group(skewed, "key", ["id"], "n", "n_rows")
        .toPandas()
        .sort_values("id")
    )
    assert (pdf.n == pdf.groupby("key").cumcount() + 1).all()
    assert (pdf.n_rows == pdf.groupby("key").id.transform("size")).all()


def test_ordered_events_pushes_down_pagination_filter(spark, site):
    page_df = ordered_events(spark, site, offset=40, limit=5)
    assert sorted(row.row_no for row in page_df.collect()) == [41, 42, 43, 44, 45]
    assert "GreaterThan(row_no,40)" in get_executed_plan(page_df)


@pytest.mark.parametrize(("limit", "n_grouped"), [(10, 5), (1, 104)])
def test_deduplication_groups_only_duplicate_key_hashes_within_limit(
    frame, monkeypatch, limit, n_grouped
):
    monkeypatch.setattr(relational, "MAX_BROADCAST_HASHES", limit)
    last_per_key_calls = record_calls(monkeypatch, relational, "last_per_key")
    # Hashing ignores nulls, so the last two keys collide.
    later_rows = [(0, 0, 100, None), (None, 7, 102, "new"), (7, None, 103, "other")]
    initial_rows = [(i, i, i, "first") for i in range(100)]
    df = frame(
        "a int, b int, seq int, note string",
        [*initial_rows, (None, 7, 101, "old"), *later_rows],
    )
    assert_same_rows(
        drop_superseded(df, ["a", "b"], "seq"), [*initial_rows[1:], *later_rows]
    )
    assert [candidates_df.count() for candidates_df, *_ in last_per_key_calls] == [
        n_grouped
    ]
