"""Tests for raw log ingestion. All lines are synthetic, and many are intentionally malformed."""

import pytest

from broadsheet.plans.ingestion import (
    audit_event_files,
    export_events_csv,
    ingest_event_log,
)
from broadsheet.plans.maintenance import merge_event_delivery
from broadsheet.plans.streams import stream_ingest_event_log
from broadsheet.sources.folders import HiddenFileError
from tests.helpers import assert_same_rows
from tests.sites import EDGE_CASE_TEXT, make_event_line, write_site

NOT_AN_OBJECT = "not one JSON object"
LINE_VALIDATION_CASES = [
    (' {"time": 2, "x": {"eventId": "a"}, "eventId": -0}\t', "event", None),
    (make_event_line(-(2**63), activeTime=10**30), "event", None),
    (make_event_line(1, line_end=[1]), "event", None),
    (" null ", "null", None),
    ("", "bad", "blank line"),
    ("NULL", "bad", NOT_AN_OBJECT),
    ('"null"', "bad", NOT_AN_OBJECT),
    (f"[{make_event_line(1)}]", "bad", NOT_AN_OBJECT),
    (make_event_line(1)[:-1], "bad", NOT_AN_OBJECT),
    (make_event_line(1) * 2, "bad", NOT_AN_OBJECT),
    (make_event_line(1) + ", {}]", "bad", NOT_AN_OBJECT),
    ("{'eventId': 1, 'time': 1}", "bad", NOT_AN_OBJECT),
    (make_event_line(1, activeTime=float("nan")), "bad", NOT_AN_OBJECT),
    ("{}", "bad", "eventId is missing"),
    ('{"EventId": 1, "time": 1}', "bad", "eventId is missing"),
    (make_event_line(1, None), "bad", "time is missing"),
    (make_event_line("1"), "bad", "eventId is not a bigint"),
    (make_event_line(1.0), "bad", "eventId is not a bigint"),
    (make_event_line(2**63), "bad", "eventId is not a bigint"),
    (make_event_line(1, activeTime="3"), "bad", "activeTime is not a double"),
    (make_event_line(1, activeTime=True), "bad", "activeTime is not a double"),
    (make_event_line(1, title=["a"]), "bad", "title is not a string"),
    (make_event_line(1, userId=7), "bad", "userId is not a string"),
]


def write_log(log_dir, files):
    for name, lines in files.items():
        (log_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (log_dir / name).write_text(
            "".join(f"{line}\n" for line in lines), encoding="utf-8"
        )
    return str(log_dir)


def test_ingestion_skips_subdirectories_and_is_idempotent(spark, tmp_path, output):
    files = {
        "day 1+%": [make_event_line(1), "null", "{", make_event_line(1)],
        "old/day 0": [make_event_line(2)],
        "day=0/part": [make_event_line(3)],
    }
    log_dir = write_log(tmp_path / "raw log", files)
    for _ in range(2):
        events_df = ingest_event_log(spark, "", output.path, log_dir)
        assert_same_rows(
            events_df.select("file_name", "event_id"), [("day 1+%", 1)] * 2
        )
    assert output.read("events").count() == 2
    assert_same_rows(output.read("quarantine"), [("day 1+%", "{", NOT_AN_OBJECT)])


def test_batch_stream_and_audit_agree_on_edge_case_file_names_and_boms(spark, tmp_path):
    file_names = ["ø" * 300, "_b", ".c", "", "sub/" + "ø" * 30]
    lines = [
        {
            "file_name": name,
            "line_no": line_no,
            "line_text": bom + make_event_line(event_id, line_no),
        }
        for event_id, name in enumerate(file_names)
        for line_no, bom in enumerate(["\ufeff", "", "\ufeff"], start=1)
    ]
    site = write_site(tmp_path, log_lines=lines)
    expected_files = list(enumerate(file_names[:-1]))
    events_df = ingest_event_log(spark, site).select(
        "event_id", "file_name", "unix_time"
    )
    assert_same_rows(
        events_df, [(event_id, name, 2) for event_id, name in expected_files]
    )
    streamed_df = stream_ingest_event_log(spark, site).select("event_id", "unix_time")
    assert_same_rows(streamed_df, [(event_id, 2) for event_id, _ in expected_files])
    assert_same_rows(
        audit_event_files(spark, site),
        [(name, 3, 1, 0, 2, 1) for _, name in expected_files],
    )


@pytest.mark.parametrize(
    "job", [ingest_event_log, audit_event_files, stream_ingest_event_log]
)
def test_hidden_file_error_lists_files_spark_would_skip(spark, tmp_path, job):
    files = dict.fromkeys(
        ["a", "_b", ".c", "_d=1", "_SUCCESS", ".x.crc"], [make_event_line(1)]
    )
    log_dir = write_log(
        tmp_path / "log", {**files, ".keep": [], "_old/e": [make_event_line(2)]}
    )
    with pytest.raises(HiddenFileError, match=r"them: \.c, _b\.$"):
        job(spark, "", log_dir=log_dir)


def test_export_writes_standard_csv_and_replaces_previous_export(
    spark, tmp_path, output
):
    export_events_csv(
        spark, "", output.path, write_log(tmp_path / "a", {"f": [make_event_line(1)]})
    )
    log_dir = write_log(
        tmp_path / "b", {"f": [make_event_line(2, title=EDGE_CASE_TEXT, url="\r")]}
    )
    exported_df = export_events_csv(spark, "", output.path, log_dir)
    assert_same_rows(
        exported_df.select("event_id", "title", "url"), [(2, EDGE_CASE_TEXT, "\r")]
    )
    latest_dir = tmp_path / output.table("events_csv").latest().path
    header = (
        "eventId,category,activeTime,title,url,userId,publishtime,time,documentId\n"
    )
    escaped_title = EDGE_CASE_TEXT.replace('"', '""')
    texts = {file.read_bytes().decode() for file in latest_dir.glob("*.csv")}
    assert texts - {header} == {f'{header}2,,,"{escaped_title}","\r",,,1,\n'}


def test_delivery_merge_is_incremental_and_idempotent(spark, tmp_path, output):
    existing_views = [
        {"seq": seq, "event_id": event_id, "unix_time": 0, "title": title}
        for seq, event_id, title in [
            (1, 1, "first"),
            (2, 1, "revised"),
            (3, 2, "stored"),
        ]
    ]
    site = write_site(tmp_path / "site", page_views=existing_views)
    monday_dir = write_log(
        tmp_path / "monday", {"a": [make_event_line(2, title="x"), make_event_line(2)]}
    )
    tuesday_dir = write_log(
        tmp_path / "tuesday", {"b": [make_event_line(3, title="new")]}
    )
    merge_event_delivery(spark, site, output.path, monday_dir)
    for outcome in ("inserted", "updated"):
        merged_df = merge_event_delivery(spark, site, output.path, tuesday_dir)
        expected = [(1, "revised", "kept"), (2, None, "updated"), (3, "new", outcome)]
        assert_same_rows(merged_df.select("event_id", "title", "outcome"), expected)
