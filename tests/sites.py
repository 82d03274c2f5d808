"""Test dataset builders. All rows are synthetic, and the malformed ones are intentional."""

import json
from math import inf, nan

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from broadsheet.schemas import TABLE_SCHEMAS, to_ddl

EDGE_CASE_TEXT = ' a,"b"\r\n\\c\t\rø😀\n'
# The last two IDs sort in the opposite order under UTF-16.
EDGE_CASE_IDS = ["", " ", "\uffff", "😀"]


def make_event_line(event_id, time=1, **fields):
    return json.dumps({"eventId": event_id, "time": time, **fields})


def _make_edge_case_views(order_col):
    rows = [
        {
            "user_id": user,
            "document_id": article,
            "active_time": dwell,
            "category": category,
        }
        for user in [*EDGE_CASE_IDS, None]
        for article, dwell, category in [
            ("", inf, ""),
            ("😀", nan, "a||a|"),
            ("\uffff", 7.5, " a|Mobile"),
            ("😀", 900.0, None),
            (None, -inf, "|"),
        ]
    ]
    rows += [
        {"user_id": "front page only"},
        {
            "user_id": "alone",
            "document_id": "unlisted",
            "category": "a category of one view",
        },
    ]
    defaults = {"title": EDGE_CASE_TEXT, "device_type": "Mobile", "os": ""}
    return [
        {
            order_col: -i,
            "event_id": i % 7,
            "unix_time": 5000 - 1000 * i,
            **defaults,
            **row,
        }
        for i, row in enumerate(rows)
    ]


_EDGE_CASE_LOG_LINES = [
    make_event_line(2**63 - 1, -1, title=EDGE_CASE_TEXT, url="", activeTime=1.5e3),
    make_event_line(2**63),
    make_event_line(1, userId=None, activeTime=3),
    make_event_line(1, userId=None, activeTime=4),
    make_event_line(3, userId="😀", documentId="no text"),
    make_event_line(4, title=5),
    make_event_line(5) + " trailing",
    make_event_line(6.5),
    "\tnull ",
    "",
]
_DUPLICATE_ARTICLE_FIELDS = {
    "title": "Snø på <b>vei</b>\u00a0i dag <i\n> e\u0301n",
    "keywords": "snø vei",
    "author": "Åse",
}
_VECTORS = [[0.0] * 5, [1.0, 0, 0, 0, -2], [1.0, 0, 0, 0, -2], [3.0, 0, 0, 0, -6]]

EDGE_CASE_ROWS = {
    "page_views": _make_edge_case_views("seq"),
    "wide_views": _make_edge_case_views("export_seq"),
    "log_lines": [
        {"file_name": name, "line_no": 2 * i + 1, "line_text": text}
        for name in ["_a b+c%20=ø", "sub/folder"]
        for i, text in enumerate(_EDGE_CASE_LOG_LINES)
    ],
    "csv_files": [
        {"file_name": "articles/~empty.csv", "file_text": ""},
        {
            "file_name": "articles/~odd.csv",
            "file_text": 'title,x,document_id\r\n\r\n" a,""b""\r\n\\",,😀\r\nno id,,\nshort\n$1,,😀',
        },
        {
            "file_name": "users/~odd.csv",
            "file_text": 'cluster,user_id,active_time\n2147483648,a,1e999\n1.0,b,1d\n-3,"c",.5e1\n',
        },
    ],
    "articles": [
        *[
            {"document_id": article, **_DUPLICATE_ARTICLE_FIELDS}
            for article in [*EDGE_CASE_IDS, "😀"]
        ],
        {"document_id": "no text"},
    ],
    "readers": [
        {
            "user_id": user,
            "os": "",
            "city": user,
            "active_time": total,
            "stored_cluster": label,
        }
        for user, total, label in zip(
            [*EDGE_CASE_IDS, "front page only"],
            [inf, nan, -inf, -5.0, None],
            [-1, None, 70, 70, None],
            strict=True,
        )
    ],
    "rec_requests": [
        {
            "request_id": -1,
            "user_id": "😀",
            "top_k": 5000,
            "viewed_ids": ["😀", None, "😀", "?"],
        },
        {"request_id": -2, "user_id": "😀", "top_k": -3, "viewed_ids": [""]},
        {"request_id": -3, "user_id": "", "top_k": 2, "viewed_ids": ["no text"]},
        {"request_id": -3, "user_id": "", "top_k": 2, "viewed_ids": ["no text"]},
    ],
    "candidate_lists": [
        {
            "list_id": -1,
            "user_id": "",
            "opened_id": "x",
            "candidates": [
                None,
                {"document_id": "x", "score": inf},
                {"document_id": ""},
            ]
            * 2,
        }
    ],
    "title_searches": [
        {"search_id": -i, "query_text": text}
        for i, text in enumerate(["?!", "x", "VEI b b på snø i i dag e n", "𝒳 " * 70])
    ],
    "reader_factors": [
        {"user_id": user, "factors": vector}
        for user, vector in zip(EDGE_CASE_IDS, _VECTORS, strict=True)
    ],
    "article_factors": [
        {"document_id": article, "factors": vector}
        for article, vector in zip(EDGE_CASE_IDS, _VECTORS, strict=True)
    ],
    "stop_words": [{"word": "på"}, {"word": "it's"}],
}


def write_edge_case_site(source_dir, data_dir):
    """Copy the tables in ``source_dir`` to ``data_dir``, appending the edge-case rows."""
    for name, rows in EDGE_CASE_ROWS.items():
        table = pq.read_table(source_dir / f"{name}.parquet")
        combined = pa.concat_tables([table, pa.Table.from_pylist(rows, table.schema)])
        pq.write_table(combined, data_dir / f"{name}.parquet")
    return str(data_dir)


def write_table(path, name, rows):
    """Write a Parquet file with the schema of input table ``name``; missing values are null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    schema = to_arrow_schema(StructType.fromDDL(to_ddl(TABLE_SCHEMAS[name])))
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_site(data_dir, **rows_by_table):
    """Write a dataset containing the given rows; all other tables are empty."""
    for name in TABLE_SCHEMAS:
        write_table(data_dir / f"{name}.parquet", name, rows_by_table.get(name, []))
    return str(data_dir)
