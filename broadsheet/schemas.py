"""Input table schemas."""

from __future__ import annotations

from collections.abc import Mapping

DEFAULT_SEED = 42

USER_ARTICLE_KEY = ["user_id", "document_id"]
READER_ATTRIBUTES = ["os", "device_type", "city", "country", "region_name"]
READER_TOTALS = ["active_time", "number_events", "number_of_articles_visited"]

# One page view. A null document_id means a front page view; active_time is dwell time in seconds.
EVENT_SCHEMA = {
    "event_id": "bigint",
    "category": "string",
    "active_time": "double",
    "title": "string",
    "url": "string",
    "user_id": "string",
    "publish_time": "string",
    "unix_time": "bigint",
    "document_id": "string",
}

# Maps EVENT_SCHEMA columns to their field names in the raw log files.
RAW_EVENT_NAMES = {
    "event_id": "eventId",
    "category": "category",
    "active_time": "activeTime",
    "title": "title",
    "url": "url",
    "user_id": "userId",
    "publish_time": "publishtime",
    "unix_time": "time",
    "document_id": "documentId",
}

# A page view in the wide export, which adds device, location, keywords and author.
WIDE_EVENT_SCHEMA = {
    "event_id": "bigint",
    "active_time": "double",
    "os": "string",
    "device_type": "string",
    "user_id": "string",
    "category": "string",
    "city": "string",
    "country": "string",
    "region_name": "string",
    "unix_time": "bigint",
    "url": "string",
    "document_id": "string",
    "title": "string",
    "keywords": "string",
    "author": "string",
    "publish_time": "string",
}

ARTICLE_SCHEMA = dict.fromkeys(
    ["document_id", "title", "category", "keywords", "author"], "string"
)

READER_SCHEMA = {
    "user_id": "string",
    **dict.fromkeys(READER_ATTRIBUTES, "string"),
    **dict.fromkeys(READER_TOTALS, "double"),
    "stored_cluster": "int",
}

# Maps READER_SCHEMA columns to source CSV headers where the names differ.
READER_HEADERS = {
    "device_type": "deviceType",
    "region_name": "region",
    "stored_cluster": "cluster",
}

# Maps WIDE_EVENT_SCHEMA columns to the CSV headers of the wide export.
EXPORT_HEADERS = {**RAW_EVENT_NAMES, **READER_HEADERS, "publish_time": "publishTime"}

TABLE_SCHEMAS = {
    "page_views": {"seq": "bigint", **EVENT_SCHEMA},
    "wide_views": {"export_seq": "bigint", **WIDE_EVENT_SCHEMA},
    "log_lines": {"file_name": "string", "line_no": "bigint", "line_text": "string"},
    "csv_files": {"file_name": "string", "file_text": "string"},
    "articles": ARTICLE_SCHEMA,
    "readers": READER_SCHEMA,
    "rec_requests": {
        "request_id": "bigint",
        "user_id": "string",
        "top_k": "int",
        "viewed_ids": "array<string>",
    },
    "candidate_lists": {
        "list_id": "bigint",
        "user_id": "string",
        "placement": "string",
        "candidates": "array<struct<document_id: string, score: double>>",
        "opened_id": "string",
    },
    "title_searches": {"search_id": "bigint", "query_text": "string"},
    "reader_factors": {"user_id": "string", "factors": "array<double>"},
    "article_factors": {"document_id": "string", "factors": "array<double>"},
    "stop_words": {"word": "string"},
}


def to_ddl(fields: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a Spark DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in fields.items())
