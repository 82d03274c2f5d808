"""Remove boilerplate lines that repeat across a host's documents, such as menus and footers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    array_prepend,
    col,
    collect_set,
    explode,
    flatten,
    length,
    lit,
    posexplode,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from broadsheet.llm.rows import (
    checkpoint,
    digest,
    restore_columns,
    stash_columns,
    text_of,
)
from broadsheet.operators.relational import broadcast_if_small, lookup

MAX_DOCUMENTS = 5
MIN_KEPT_RATIO = 0.5

_DOCUMENT_KEYS = ["host", "digest"]


def normalise_line(line: Column) -> Column:
    """Reduce a line to lowercase letters, with 0 for each number so dates and counters match."""
    masked_line = regexp_replace(F.lower(line), r"\p{N}++", "0")
    return regexp_replace(masked_line, r"[^\p{L}\p{M}0]++", "")


def frequent_lines(
    docs: DataFrame, host_col: str = "source", max_documents: int = MAX_DOCUMENTS
) -> DataFrame:
    """Find lines in more than ``max_documents`` of a host's documents, regardless of host size.

    Returns ``host``, ``line_key`` (a hash of the host and normalised line) and ``n_documents``.
    Counts are partially aggregated before every shuffle, so hot hosts or lines do not cause skew.
    """
    return _find_frequent_lines(
        _line_signatures(_with_document_keys(docs, host_col)), max_documents
    )


def remove_frequent_lines(
    docs: DataFrame,
    host_col: str = "source",
    max_documents: int = MAX_DOCUMENTS,
    min_kept_ratio: float = MIN_KEPT_RATIO,
) -> DataFrame:
    """Remove ``frequent_lines`` anywhere in ``text`` and flag documents that lose too much text.

    Adds ``n_lines_removed``, ``kept_share`` (the fraction of characters retained) and ``depleted``
    (whether that fraction is below ``min_kept_ratio``). A count or fraction equal to its threshold
    passes.

    Null hosts are grouped as one host. Rows with identical text count as one document, so heavily
    duplicated text is left for deduplication to handle. Lines without a letter or digit are always
    kept. Null and empty texts are unchanged and get a ``kept_share`` of 1.
    """
    df = _with_document_keys(docs, host_col)
    signatures = _line_signatures(df)
    frequent = broadcast_if_small(
        _find_frequent_lines(signatures, max_documents).select("line_key")
    )
    lines = signatures.select(
        *_DOCUMENT_KEYS, posexplode("lines").alias("line_no", "line")
    )
    removed_lines = lookup(
        lines.select("*", "line.*"), frequent, ["line_key"], "left_semi"
    )
    removed_lines = removed_lines.groupBy(*_DOCUMENT_KEYS).agg(
        sort_array(collect_set(struct("line_no", "n_characters"))).alias("lost")
    )
    df = lookup(df, checkpoint(removed_lines), _DOCUMENT_KEYS, "left", match_nulls=True)

    is_unchanged = col("lost").isNull()
    n_chars_removed = aggregate("lost.n_characters", lit(0), lambda acc, x: acc + x)
    kept_ratio = when(is_unchanged, 1.0).otherwise(
        1 - n_chars_removed / col("n_characters")
    )
    output_cols = {
        "text": when(is_unchanged, col("text")).otherwise(
            _remove_lines(col("lost.line_no"))
        ),
        "n_lines_removed": when(is_unchanged, 0).otherwise(size("lost")).cast("bigint"),
        "kept_share": kept_ratio,
        "depleted": kept_ratio < min_kept_ratio,
    }
    return restore_columns(df.withColumns(output_cols), docs, *output_cols)


def _with_document_keys(docs: DataFrame, host_col: str) -> DataFrame:
    return stash_columns(
        docs,
        host=col(host_col).cast("string"),
        digest=digest(text_of()),
        n_characters=length(text_of()) + 1,
        text=col("text").cast("string"),
    )


def _line_signatures(df: DataFrame) -> DataFrame:
    """Compute the hash key and length (including the newline) of each distinct document's lines."""

    def build_signature(line: Column) -> Column:
        key = when(line.rlike(r"[\p{L}\p{N}]"), xxhash64("host", normalise_line(line)))
        return struct(key.alias("line_key"), (length(line) + 1).alias("n_characters"))

    lines = transform(split("text", "\n"), build_signature).alias("lines")
    return checkpoint(df.select(*_DOCUMENT_KEYS, lines).distinct())


def _find_frequent_lines(signatures: DataFrame, max_documents: int) -> DataFrame:
    keys = explode(array_distinct(array_compact("lines.line_key"))).alias("line_key")
    counts = signatures.select("host", keys).groupBy("host", "line_key").count()
    return counts.filter(col("count") > max_documents).withColumnRenamed(
        "count", "n_documents"
    )


def _remove_lines(indices: Column) -> Column:
    """Remove the lines of ``text`` at ``indices``, which must be zero-based and ascending."""

    def join_kept_lines(lines: Column) -> Column:
        lower = array_prepend(indices, -1)
        upper = array_append(indices, size(lines))
        spans = zip_with(
            lower, upper, lambda low, high: F.slice(lines, low + 2, high - low - 1)
        )
        return array_join(flatten(spans), "\n")

    # Bind the split to a lambda argument so it is evaluated once, not once per removed line.
    return transform(array(split("text", "\n")), join_kept_lines)[0]
