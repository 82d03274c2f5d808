"""Tests for CSV ingestion, using Python's csv module as the reference implementation."""

import csv
import io
import math
import random

import pytest
from pyspark.sql import DataFrameReader

from broadsheet.plans.ingestion import load_articles_csv, load_readers_csv
from broadsheet.plans.maintenance import upsert_article_catalogue
from broadsheet.schemas import ARTICLE_SCHEMA, READER_SCHEMA, READER_HEADERS
from broadsheet.sources.csv_files import (
    parse_deliveries,
    read_csv_folder,
    write_csv_folder,
)
from broadsheet.sources.dataset import MissingInputError
from broadsheet.sources.output import Output
from tests.helpers import assert_same_rows

ID_TEXT_FIELDS = {"id": "string", "text": "string"}


def parse_typed_value(text, data_type):
    if not text or data_type == "string":
        return text or None
    try:
        number = float(text) if data_type == "double" else int(text)
    except ValueError:
        return None
    return (
        number if abs(number) < (math.inf if data_type == "double" else 2**31) else None
    )


def parse_valid_records(files, fields):
    for file_name, text in files:
        header, *records = list(
            filter(None, csv.reader(io.StringIO(text, newline="")))
        ) or [[]]
        for record in (record for record in records if len(record) == len(header)):
            values_by_header = dict(zip(header, record, strict=True))
            values = [
                parse_typed_value(
                    values_by_header.get(READER_HEADERS.get(name, name)), data_type
                )
                for name, data_type in fields.items()
            ]
            if values[0] is not None:
                yield file_name, *values


def fetch_delivered_files(db, subfolder):
    return db.sql(
        f"FROM csv_files WHERE file_name ^@ '{subfolder}/' ORDER BY file_name"
    ).fetchall()


def generate_fuzz_texts(n):
    """Generate random strings with a high proportion of CSV special characters."""
    rng = random.Random(1)
    return [
        "".join(rng.choices(',"\r\n\\ \t#$aø😀', k=rng.randrange(8))) for _ in range(n)
    ]


def test_article_csv_is_parsed_with_per_file_headers(spark, site, db, output):
    expected = parse_valid_records(
        fetch_delivered_files(db, "articles"), ARTICLE_SCHEMA
    )
    assert_same_rows(load_articles_csv(spark, site, output.path), expected)
    quarantined_df = output.read("article_quarantine").filter(
        "file_name = 'articles/~odd.csv'"
    )
    assert_same_rows(
        quarantined_df.select("record", "reason"),
        [("no id,,", "document_id is missing"), ("short", "wrong number of fields")],
    )


def test_user_csv_columns_are_cast_and_renamed(spark, site, db):
    assert_same_rows(
        load_readers_csv(spark, site),
        parse_valid_records(fetch_delivered_files(db, "users"), READER_SCHEMA),
    )


def test_article_upsert_keeps_latest_record_and_is_idempotent(spark, site, db, output):
    existing = {row[0]: row for row in db.sql("FROM articles").fetchall()}
    latest = {
        row[1]: row[1:]
        for row in parse_valid_records(
            fetch_delivered_files(db, "articles"), ARTICLE_SCHEMA
        )
    }
    expected = [
        (
            *row,
            (
                "kept"
                if key not in latest
                else "updated" if key in existing else "inserted"
            ),
        )
        for key, row in (existing | latest).items()
    ]
    assert_same_rows(upsert_article_catalogue(spark, site, output.path), expected)
    rerun_df = upsert_article_catalogue(spark, site, output.path)
    assert_same_rows(rerun_df.drop("outcome"), (existing | latest).values())


def test_loads_deliveries_from_directory(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        '\ufeffdocument_id,title\n1,5" disk\n', encoding="utf-8"
    )
    (tmp_path / "b.csv").write_text("title,document_id\nother,2", encoding="utf-8")
    loaded_df = load_articles_csv(spark, "", csv_dir=str(tmp_path))
    expected = [("a.csv", "1", '5" disk'), ("b.csv", "2", "other")]
    assert_same_rows(loaded_df.select("file_name", "document_id", "title"), expected)


def test_partitioned_read_of_large_delivery_matches_whole_file_parse(
    spark, frame, tmp_path, monkeypatch
):
    # The files are synthetic, and most are intentionally malformed.
    header = "document_id,title\n"
    buffer = io.StringIO()
    csv.writer(buffer).writerows(
        enumerate([*generate_fuzz_texts(300), 'a",\n\n' * 1_000, "last"])
    )
    texts = {
        "quoted.csv": header + buffer.getvalue(),
        "scrambled.csv": header + "".join(generate_fuzz_texts(2_000)),
        "unclosed.csv": f'\r\n\n{header}1,5" disk\n\n2,"open\r\n\n',
        "unended.csv": f"\ufeff{header}1,a\r",
        "header.csv": header,
        "empty.csv": "",
    }
    (csv_dir := tmp_path / "delivery").mkdir()
    for name, text in texts.items():
        (csv_dir / name).write_bytes(text.encode())
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "500")
    read_text, scans = DataFrameReader.text, []

    def record_scan(*args, **kwargs):
        scans.append(read_text(*args, **kwargs))
        return scans[-1]

    monkeypatch.setattr(DataFrameReader, "text", record_scan)
    output = Output(session, str(tmp_path / "output"))
    loaded_df = load_articles_csv(session, "", output.path, str(csv_dir))

    whole_files_df = frame("file_name string, file_text string", texts.items())
    valid_df, invalid_df = parse_deliveries(
        whole_files_df, ARTICLE_SCHEMA, "document_id"
    )
    assert_same_rows(loaded_df, valid_df.drop("record_no").collect())
    assert_same_rows(output.read("article_quarantine"), invalid_df.collect())
    assert max(len(row.value) for df in scans for row in df.collect()) < 500


def test_parses_quoted_fields_of_any_length(frame):
    texts = [*generate_fuzz_texts(500), 'a"\n' * 50_000]
    buffer = io.StringIO()
    csv.writer(buffer).writerows([ID_TEXT_FIELDS, *enumerate(texts)])
    files_df = frame("file_name string, file_text string", [("f", buffer.getvalue())])
    valid_df, invalid_df = parse_deliveries(files_df, ID_TEXT_FIELDS, "id")
    expected = [(str(i), text or None) for i, text in enumerate(texts)]
    assert_same_rows(valid_df.select(*ID_TEXT_FIELDS), expected)
    assert invalid_df.isEmpty()


def test_csv_round_trip_preserves_text(spark, frame, output):
    texts = [
        *generate_fuzz_texts(1000),
        "\0",
        "a\0b",
        "null",
        "NaN",
        "\ufeff",
        "\x1a",
        "\u2028",
        '""',
    ]
    rows = list(zip(texts, reversed(texts), strict=True))
    csv_dir = write_csv_folder(
        frame("id string, text string", rows), output.table("texts")
    )
    expected = [(left or None, right or None) for left, right in rows]
    assert_same_rows(read_csv_folder(spark, csv_dir, ID_TEXT_FIELDS), expected)


def test_read_csv_folder_matches_by_name_and_requires_all_columns(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(b"extra,n,id\r\nx,12,a\r\nx,junk,b\r\n")
    df = read_csv_folder(
        spark, str(tmp_path), {"id": "string", "n": "int"}, multi_line=False
    )
    assert_same_rows(df, [("a", 12), ("b", None)])
    with pytest.raises(MissingInputError, match="lack the columns: text"):
        read_csv_folder(spark, str(tmp_path), ID_TEXT_FIELDS)
