"""Shared DataFrame helpers for column handling, Arrow text UDFs and checkpointing."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Mapping
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    lit,
    octet_length,
    sha2,
    unhex,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from broadsheet.llm.words import group_offsets
from broadsheet.session import ensure_checkpoint_dir

# Approximate bytes of text per kernel call, to bound memory use. Longer texts are never split.
BLOCK_BYTES = 2 * 2**20

_MAX_ID = 2**63 - 1
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_CONF_LOCK = threading.Lock()


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory and clean up its upstream shuffle files.

    Corpus-sized shuffle files would otherwise stay on disk until the next JVM garbage collection.
    """
    conf = df.sparkSession.conf
    ensure_checkpoint_dir(df.sparkSession)
    # A DataFrame captures this setting on creation, so enable it only while creating one.
    with _CONF_LOCK:
        previous_value = conf.get(_SHUFFLE_CLEANUP_KEY)
        conf.set(_SHUFFLE_CLEANUP_KEY, "true")
        try:
            df_with_cleanup = df.toDF(*df.columns)
        finally:
            conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)
    return df_with_cleanup.checkpoint()


def stash_columns(df: DataFrame, **working_cols: Column) -> DataFrame:
    """Add ``working_cols`` and rename the input columns by position to avoid name collisions."""
    stashed_names = [f"_{index}" for index in range(len(df.columns))]
    return df.select("*", *working_cols.values()).toDF(*stashed_names, *working_cols)


def restore_columns(
    stashed_df: DataFrame, original_df: DataFrame, *result_cols: str
) -> DataFrame:
    """Undo ``stash_columns`` and add ``result_cols``, replacing same-named columns in place."""
    columns, remaining = [], list(result_cols)
    for index, name in enumerate(original_df.columns):
        if name.lower() in remaining:
            columns.append(remaining.pop(remaining.index(name.lower())))
        elif name.lower() not in result_cols:
            columns.append(col(f"_{index}").alias(name))
    return stashed_df.select(*columns, *remaining)


def with_fields(df: DataFrame, struct: Column, **derived_cols: Column) -> DataFrame:
    """Add the fields of ``struct`` as columns, plus any ``derived_cols`` computed from them."""
    stashed_df = stash_columns(df, _struct=struct)
    names = dict.fromkeys([*stashed_df.schema["_struct"].dataType.names, *derived_cols])
    return restore_columns(
        stashed_df.select("*", "_struct.*").withColumns(derived_cols), df, *names
    )


def text_of(name: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(col(name).cast("string"), lit(""))


def digest(text: Column) -> Column:
    """Return the 32-byte SHA-256 digest of ``text``, for use as a join key."""
    return unhex(sha2(text, 256))


def id_rank(doc_id: Column | str) -> Column:
    """Return a sort key for ``doc_id`` that orders nulls last."""
    return coalesce(doc_id, lit(_MAX_ID))


def distinct_texts(docs: DataFrame) -> tuple[DataFrame, int]:
    """Return ``digest``, ``first_id`` and ``n_copies`` per distinct text, and their total bytes."""
    texts = checkpoint(
        docs.groupBy(digest(text_of()).alias("digest")).agg(
            F.min(col("doc_id").cast("bigint")).alias("first_id"),
            count("*").alias("n_copies"),
            F.max(octet_length(text_of())).alias("n_bytes"),
        )
    )
    return texts.drop("n_bytes"), texts.agg(F.sum("n_bytes")).first()[0] or 0


def as_bytes(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Convert an Arrow text column to a list of UTF-8 byte strings, treating nulls as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def lists_of(lengths: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given ``lengths``."""
    return pa.ListArray.from_arrays(group_offsets(lengths).astype(np.int32), values)


def records(**fields: Any) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.record_batch(fields).to_struct_array()


def _blocks(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    sizes = pc.binary_length(texts).fill_null(0).to_numpy() + 1
    boundaries = np.flatnonzero(np.diff(group_offsets(sizes)[:-1] // max_bytes)) + 1
    return map(slice, [0, *boundaries], [*boundaries, len(texts)])


def text_udf(
    kernel: Callable[..., Mapping[str, Any]],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> Callable[..., Column]:
    """Create a struct-valued Arrow UDF that applies ``kernel`` to blocks of whole texts.

    The kernel receives the texts as bytes, followed by any extra columns as Arrow arrays, and
    returns one array per field of ``schema``.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def apply_kernel(*columns: pa.Array) -> pa.Array:
        texts, *extra_cols = columns
        results = (
            kernel(as_bytes(texts[block]), *[column[block] for column in extra_cols])
            for block in _blocks(texts, block_bytes)
        )
        batches = [
            pa.RecordBatch.from_pydict(result, arrow_schema) for result in results
        ]
        return pa.concat_arrays([batch.to_struct_array() for batch in batches])

    # Kernels are deterministic; the flag stops Catalyst from re-evaluating the UDF in filters.
    return arrow_udf(apply_kernel, spark_schema).asNondeterministic()
