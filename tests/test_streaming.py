"""Test streaming jobs with out-of-order data, restarts between batches and mid-batch failures."""

import pytest
from pyspark.errors import StreamingQueryException

from broadsheet.plans import streams, streams_sql
from broadsheet.schemas import TABLE_SCHEMAS
from broadsheet.search.tiles import PartitionedInput
from broadsheet.sources.dataset import Dataset
from broadsheet.sources.incremental import AppendTable, UpsertTable, read_batches
from broadsheet.streaming import upkeep
from broadsheet.streaming.inputs import read_table_stream
from tests.helpers import assert_same_rows, open_database, record_calls
from tests.sites import make_event_line, write_site, write_table


def view(seq, event_id, user_id, document_id, unix_time):
    row = {
        "seq": seq,
        "event_id": event_id,
        "user_id": user_id,
        "document_id": document_id,
    }
    return {
        **row,
        "unix_time": unix_time,
        "active_time": float(seq),
        "category": f"all|{seq % 2}",
    }


def exported(export_seq, event_id, user_id):
    return {
        "export_seq": export_seq,
        "event_id": event_id,
        "user_id": user_id,
        "unix_time": 0,
    }


def make_request(request_id, user_id, top_k):
    return {"request_id": request_id, "user_id": user_id, "top_k": top_k}


STATIC_TABLES = {
    "readers": [
        {"user_id": "ann", "stored_cluster": 1},
        {"user_id": "bo", "stored_cluster": 2},
    ],
    "reader_factors": [{"user_id": "ann", "factors": [1.0, -1.0]}],
    "article_factors": [
        {"document_id": key, "factors": [ord(key), 98.0]} for key in "abc"
    ],
}
# The second batch has lower sequence numbers, much earlier event times and duplicates of the first.
INPUT_BATCHES = [
    {
        "page_views": [
            view(7, 1, "ann", "a", 10**7),
            view(8, 2, None, "a", 5),
            view(9, 3, "bo", "c", 5),
        ],
        "wide_views": [
            exported(1, 1, "ann"),
            exported(2, 4, "ann"),
            exported(3, 1, "bo"),
        ],
        "rec_requests": [make_request(1, "ann", 2), make_request(2, "bo", 2)],
    },
    {
        "page_views": [
            view(1, 1, "ann", "a", 9),
            *[view(seq, 4, "ann", "b", -1) for seq in (2, 3, 4)],
            view(10, 2, None, None, 10**7),
        ],
        "wide_views": [exported(4, 2, None), exported(5, 1, "ann")],
        "rec_requests": [
            make_request(1, "ann", 2),
            make_request(3, "ann", 5),
            make_request(3, "ann", 5),
        ],
    },
]


@pytest.fixture
def crashing(monkeypatch):
    """Return a runner that crashes a job once after each write and restarts it until it finishes."""
    original_save, crashes = AppendTable._save, []

    def save_and_crash(*args):
        crashes.append(original_save(*args))
        raise OSError("made-up crash")

    def run_with_restarts(job, *args):
        with monkeypatch.context() as patch:
            patch.setattr(AppendTable, "_save", save_and_crash)
            while True:
                try:
                    result = job(*args)
                except StreamingQueryException as error:
                    assert "made-up crash" in str(error) and len(crashes) < 5
                else:
                    assert crashes
                    return result

    return run_with_restarts


@pytest.mark.parametrize(
    "name",
    [
        "stream_restore_wide_log",
        "stream_first_interactions",
        "stream_reader_activity",
        "stream_category_counts",
        "stream_cluster_popular",
        "stream_serve_requests",
    ],
)
def test_stream_handles_crashes_and_late_data(spark, tmp_path, output, crashing, name):
    first_batch, second_batch = INPUT_BATCHES
    combined_tables = {
        table: first_batch[table] + second_batch[table] for table in first_batch
    }
    site = write_site(tmp_path / "site", **STATIC_TABLES, **combined_tables)
    input_dir = tmp_path / "inbox"
    job = getattr(streams, name)
    args = (spark, site, output.path, str(input_dir))
    for table, rows in first_batch.items():
        write_table(input_dir / table / "first.parquet", table, rows)
    crashing(job, *args)
    for table, rows in second_batch.items():
        write_table(input_dir / table / "second.parquet", table, rows)
    database = open_database(site)
    assert_same_rows(
        job(*args), database.sql(getattr(streams_sql, name.upper())).fetchall()
    )


def test_log_ingestion_deduplicates_events_across_files(
    spark, tmp_path, output, crashing
):
    log_dir = tmp_path / "log"
    (log_dir / "old").mkdir(parents=True)
    (log_dir / "old" / "skipped").write_text(make_event_line(9))
    # The last line of each file is intentionally malformed.
    (log_dir / "monday").write_text(
        f"{make_event_line(1)}\n{make_event_line(1)}\nnull\n{{"
    )
    args = spark, "", output.path, str(log_dir)
    crashing(streams.stream_ingest_event_log, *args)
    reformatted_duplicate = '{"time":1,"title":null,"eventId":1}'
    (log_dir / "tuesday").write_text(
        f"{reformatted_duplicate}\n{make_event_line(1, activeTime=4)}\n{{"
    )
    events_df = streams.stream_ingest_event_log(*args)
    assert_same_rows(events_df.select("event_id", "active_time"), [(1, None), (1, 4.0)])
    quarantine = AppendTable(output.table("quarantine"), {"file_name": "string"})
    assert_same_rows(quarantine.read(), [("monday",), ("tuesday",)])


def test_stream_processes_new_files_after_backfill(spark, tmp_path, output):
    backfill_rows, new_rows = (batch["page_views"] for batch in INPUT_BATCHES)
    site = write_site(tmp_path / "site", page_views=backfill_rows)
    input_dir = tmp_path / "inbox"
    streams.stream_category_counts(spark, site, output.path)
    write_table(input_dir / "page_views" / "new.parquet", "page_views", new_rows)
    counts_df = streams.stream_category_counts(spark, site, output.path, str(input_dir))
    database = open_database(
        write_site(tmp_path / "all", page_views=backfill_rows + new_rows)
    )
    assert_same_rows(
        counts_df, database.sql(streams_sql.STREAM_CATEGORY_COUNTS).fetchall()
    )


def test_reader_activity_keeps_one_state_row_per_pair_and_user(spark, tmp_path, output):
    views = [
        view(seq, seq, f"user {seq % 3}", f"article {seq % 2}", 0) for seq in range(600)
    ]
    dataset = Dataset(spark, write_site(tmp_path / "site", page_views=views))
    stream_df = read_table_stream(
        dataset, "page_views", list(TABLE_SCHEMAS["page_views"]), output, None
    )
    query = upkeep.track_reader_activity(stream_df, output).start()
    query.awaitTermination()
    assert sorted(
        state.numRowsTotal for state in query.lastProgress.stateOperators
    ) == [3, 6]


def test_late_match_reads_only_batches_with_matching_pending_rows(
    spark, tmp_path, output, monkeypatch
):
    input_dir = tmp_path / "inbox"
    batches = [([exported(1, 1, "ann")], []), ([exported(2, 2, "bo")], [])]
    batches.append(([], [view(5, 1, "ann", "a", 0)]))
    with monkeypatch.context() as patch:
        patch.setattr(UpsertTable, "read", lambda table: None)
        lookup_calls = record_calls(patch, upkeep, "lookup")
        for batch_index, (exports, views) in enumerate(batches):
            write_table(
                input_dir / "wide_views" / f"{batch_index}.parquet",
                "wide_views",
                exports,
            )
            write_table(
                input_dir / "page_views" / f"{batch_index}.parquet", "page_views", views
            )
            streams.stream_restore_wide_log(spark, "", output.path, str(input_dir))
    assert_same_rows(lookup_calls[-1][0].select("export_seq"), [(1,)])
    restored_df = read_batches(output.table("restored_log"))
    assert_same_rows(restored_df.select("export_seq", "seq"), [(1, 5), (2, None)])


def test_articles_are_indexed_once_for_all_batches(spark, tmp_path, monkeypatch):
    partition_calls = record_calls(monkeypatch, PartitionedInput, "of")
    requests = [make_request(request_id, "ann", 1) for request_id in range(3)]
    site = write_site(tmp_path, **STATIC_TABLES, rec_requests=requests)
    assert streams.stream_serve_requests(spark, site).count() == 3
    assert (
        sorted(df.columns[0] for (df,) in partition_calls)
        == ["match_id"] + ["query_id"] * 3
    )
