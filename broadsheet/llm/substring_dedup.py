"""Cross-document substring deduplication by iteratively doubling the window length.

A window of words can only repeat if both of its halves do. The search therefore starts with short
windows, keeps only the passages in which every window repeats, and searches those passages for
windows of twice the length. Each level scans less text than the previous one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    col,
    collect_list,
    isnull,
    lit,
    ltrim,
    octet_length,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from broadsheet.llm.rows import (
    as_bytes,
    checkpoint,
    digest,
    distinct_texts,
    id_rank,
    restore_columns,
    stash_columns,
    text_of,
)
from broadsheet.llm.shards import (
    COUNT_AT_MOST,
    SMALLEST,
    AggregationRequest,
    aggregate_across_shards,
)
from broadsheet.llm.words import Words, count_words, whitespace_words
from broadsheet.operators.relational import lookup

WINDOW_WORDS = 13
# Shorter windows repeat almost everywhere in natural language, so they would prune few candidates.
FIRST_LENGTH = 4

# A passage is a substring of the text identified by ``digest``, at byte offset ``start``.
_PASSAGE_SCHEMA = "digest binary, start bigint, text binary"


class Level(NamedTuple):
    """Candidate passages in which every ``length``-word window may repeat, and their byte size."""

    length: int
    passages: DataFrame
    n_bytes: int


def doubling_levels(
    passages: DataFrame,
    n_bytes: int,
    initial_length: int = FIRST_LENGTH,
    min_words: int = 1,
) -> Iterator[Level]:
    """Prune ``passages``, doubling the window length at each level until no candidates remain.

    A level's passages cover every repeat of at least ``max(min_words, length)`` words. They may
    include a few false positives, because these levels compare short hashes.
    """
    length = initial_length
    while n_bytes:
        build_request = partial(
            _build_count_request, length=length, min_words=min_words
        )
        passages = checkpoint(
            aggregate_across_shards(
                passages, n_bytes, build_request, COUNT_AT_MOST, _PASSAGE_SCHEMA
            )
        )
        n_bytes = passages.agg(F.sum(octet_length("text"))).first()[0] or 0
        yield Level(length, passages, n_bytes)
        length *= 2


def documents_as_passages(docs: DataFrame) -> DataFrame:
    """Convert each document to a single passage covering its full text."""
    return docs.select(
        digest(text_of()).alias("digest"),
        lit(0).cast("bigint").alias("start"),
        text_of().alias("text"),
    )


def remove_repeats(
    docs: DataFrame,
    window_words: int = WINDOW_WORDS,
    initial_length: int = FIRST_LENGTH,
) -> DataFrame:
    """Remove from ``text`` every window that also occurs in a document with a smaller ``doc_id``.

    A window is ``window_words`` consecutive words, matched exactly but ignoring the whitespace
    between them. All matches are computed on the original input. Spaces and tabs after a removed
    range are also dropped; everything else is preserved. Adds ``n_words`` (the word count before
    removal) and ``n_removed``.

    Repeats within a document or across rows with the same id are kept, so duplicate rows produce
    the same text. Null ids sort last. Texts that are null, empty or shorter than a window are
    unchanged. Long texts are never truncated, and other columns pass through.
    """
    deduplicated = _deduplicate_substrings(docs, window_words, initial_length)
    return restore_columns(deduplicated, docs, "text", "n_words", "n_removed")


def keep_first_occurrences(
    docs: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Deduplicate ``text`` as in ``remove_repeats``, dropping documents with all words removed."""
    deduplicated = _deduplicate_substrings(docs, window_words, FIRST_LENGTH)
    is_fully_removed = col("text").rlike(r"\A\s*+\z") & (col("n_removed") > 0)
    return restore_columns(deduplicated.filter(~is_fully_removed), docs, "text")


def _deduplicate_substrings(
    docs: DataFrame, window_words: int, initial_length: int
) -> DataFrame:
    if window_words < 1 or initial_length < 1:
        raise ValueError("Windows need at least one word.")
    texts, n_bytes = distinct_texts(docs)
    candidates = _candidates(
        documents_as_passages(docs), n_bytes, window_words, initial_length
    )
    first_occurrences = texts.select("digest", id_rank("first_id").alias("rank"))
    removals = lookup(
        first_occurrences,
        _find_duplicate_ranges(candidates, first_occurrences, window_words),
        ["digest"],
        "left",
    )
    removals = checkpoint(removals.withColumn("is_first_holder", lit(True)))

    df = stash_columns(
        docs,
        rank=id_rank(col("doc_id").cast("bigint")),
        original=col("text").cast("string"),
        digest=digest(text_of()),
    )
    # Later exact duplicates have no match. Including their ids in the join key avoids skew.
    df = lookup(df, removals, ["digest", "rank"], "left")
    df = df.withColumn("n_words", count_words("original"))
    is_duplicate = isnull("is_first_holder") & (col("n_words") >= window_words)
    is_unchanged = ~is_duplicate & col("cuts").isNull()
    remaining_text = when(is_unchanged, col("original")).when(is_duplicate, "")
    df = df.withColumn(
        "text",
        remaining_text.otherwise(_remove_byte_ranges(col("original"), col("cuts"))),
    )
    n_removed = when(is_unchanged, 0).otherwise(col("n_words") - count_words("text"))
    return df.withColumn("n_removed", n_removed)


def _candidates(
    passages: DataFrame, n_bytes: int, window_words: int, initial_length: int
) -> Level:
    """Return the last level below ``window_words``. Longer repeats consist of full windows."""
    level = Level(0, passages, n_bytes)
    if initial_length < window_words:
        for level in doubling_levels(passages, n_bytes, initial_length, window_words):
            if 2 * level.length >= window_words:
                break
    return level


def _find_duplicate_ranges(
    level: Level, first_occurrences: DataFrame, window_words: int
) -> DataFrame:
    """Return, per digest, the byte ranges of its first occurrence found in earlier documents."""
    ranked_passages = lookup(level.passages, first_occurrences, ["digest"])
    build_request = partial(_build_first_occurrence_request, length=window_words)
    duplicates = aggregate_across_shards(
        ranked_passages, level.n_bytes, build_request, SMALLEST, _PASSAGE_SCHEMA
    )
    byte_range = struct("start", (col("start") + octet_length("text")).alias("end"))
    return duplicates.groupBy("digest").agg(
        sort_array(collect_list(byte_range)).alias("cuts")
    )


def _build_count_request(
    shard: pa.Table, length: int, min_words: int
) -> AggregationRequest:
    words = whitespace_words(as_bytes(shard["text"]))
    window_starts, keys = words.windows(length)
    build_passages = _make_passage_builder(shard, words, length, min_words)
    ones = np.ones(len(keys), dtype=np.int64)
    return AggregationRequest(
        keys, keys, ones, lambda counts: build_passages(window_starts[counts > 1])
    )


def _build_first_occurrence_request(shard: pa.Table, length: int) -> AggregationRequest:
    """Build a request for the minimum document rank of each window.

    This level determines what is removed, so it uses two independent hashes to limit collisions:
    one selects the bucket and the other identifies the window within it.
    """
    words = whitespace_words(as_bytes(shard["text"]))
    (window_starts, keys), (_, tags) = words.windows(length), words.windows(
        length, seed=1
    )
    ranks = shard["rank"].to_numpy()[words.rows[window_starts]]
    build_passages = _make_passage_builder(shard, words, length, length)
    return AggregationRequest(
        keys,
        tags,
        ranks,
        lambda min_ranks: build_passages(window_starts[min_ranks < ranks]),
    )


def _make_passage_builder(
    shard: pa.Table, words: Words, length: int, min_words: int
) -> Callable[[np.ndarray], dict]:
    def build_passages(window_starts: np.ndarray) -> dict:
        first_words, last_words = words.stretches(window_starts)
        last_words = last_words + length - 1
        has_min_words = last_words - first_words + 1 >= min_words
        first_words = first_words[has_min_words]
        last_words = last_words[has_min_words]
        row_indices = words.rows[first_words]
        return {
            "digest": shard["digest"].take(row_indices),
            "start": shard["start"].to_numpy()[row_indices]
            + words.starts[first_words]
            - words.origins[row_indices],
            "text": words.quote(first_words, last_words),
        }

    return build_passages


def _remove_byte_ranges(text: Column, byte_ranges: Column) -> Column:
    """Remove sorted byte ranges from ``text``. Ranges may overlap but must not be nested."""

    def concat_segments(data: Column) -> Column:
        def extract_segment(start: Column, end: Column) -> Column:
            segment = data.substr(
                (start + 1).cast("int"), (end - start).cast("int")
            ).cast("string")
            return when(start > 0, ltrim(segment, lit(" \t"))).otherwise(segment)

        starts = array_prepend(byte_ranges["end"], lit(0).cast("bigint"))
        ends = array_append(byte_ranges["start"], F.length(data).cast("bigint"))
        return array_join(zip_with(starts, ends, extract_segment), "")

    # Bind the text as a lambda argument so it is cast to binary once rather than per segment.
    return transform(array(text.cast("binary")), concat_segments)[0]
