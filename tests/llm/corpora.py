"""Small synthetic corpora with edge-case rows."""

import os
import random
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENT_SCHEMA = "doc_id bigint, text string"
CORPUS_SCHEMAS = {
    "documents": {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    },
    "labels": {"doc_id": "int64", "quality": "int32", "toxic": "int32"},
    "pages": {"page_id": "int64", "url": "string", "html": "string"},
    "benchmark": {"item_id": "int64", "text": "string"},
}

# Names that collide with the operators' internal columns or need quoting.
CONFLICTING_COLUMN_NAMES = (
    *(
        "_0",
        "_1",
        "_struct",
        "a.b",
        "count",
        "cuts",
        "digest",
        "draw",
        "first_id",
        "fold",
    ),
    *(
        "found",
        "group",
        "Host",
        "keeper",
        "label",
        "line",
        "lost",
        "n_words",
        "node",
        "original",
    ),
    *(
        "passages",
        "position",
        "rank",
        "SCORE",
        "shard",
        "size",
        "slot",
        "start",
        "with space",
    ),
)


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text):
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def generate_text(n_words, seed, vocabulary=5_000):
    """Generate a text of randomly sampled synthetic words."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def edited(text, n_edits, seed):
    """Return the text with random words replaced, deleted or duplicated."""
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = rng.choice(
            [[], [f"x{rng.randrange(9)}"], [words[index]] * 2]
        )
    return " ".join(words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "ONE",
    "two words",
    "words two",
    "12 + 30 = 42",
    "no\u00a0break\u2003here\x00nor\x1fhere",
    "Ærlig İstanbul ΣΟΦΟΣ 日本語のテキスト 👩‍👩‍👧 e\u0301",
    "\n\nline\r\nline\r\n\nline\n",
    "again " * 40,
    "x" * 70_000,
    generate_text(30_000, "long"),
]


def write_corpus(output_dir, base_dataset=None, **table_rows):
    """Write the corpus tables as Parquet, appending the given rows to ``base_dataset`` if set."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, column_types in CORPUS_SCHEMAS.items():
        schema = pa.schema(column_types.items())
        records = [
            dict(zip(column_types, row, strict=False))
            for row in table_rows.get(name, [])
        ]
        tables = [pa.Table.from_pylist(records, schema)]
        if base_dataset:
            base_path = (
                Path(os.environ["TEST_DATA_DIR"]) / base_dataset / f"{name}.parquet"
            )
            tables.insert(0, pq.read_table(base_path).cast(schema))
        pq.write_table(pa.concat_tables(tables), output_dir / f"{name}.parquet")
    return str(output_dir)
