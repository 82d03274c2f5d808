"""Detect benchmark contamination in training text with an Aho-Corasick automaton.

Benchmark and training text are both normalised to lower-case words separated by single spaces. The
automaton contains every benchmark n-gram, so a single pass over a text finds all matches. Each
match is then mapped back to word and character offsets in the original text.
"""

from __future__ import annotations

import math
import string
from collections.abc import Sequence

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    flatten,
    lit,
    octet_length,
    pmod,
    size,
    struct,
    translate,
    when,
    xxhash64,
)

from broadsheet.functions.text import word_ngrams
from broadsheet.llm.rows import (
    checkpoint,
    digest,
    lists_of,
    text_udf,
    restore_columns,
    records,
    stash_columns,
    text_of,
)
from broadsheet.llm.words import (
    ALPHANUMERIC,
    Words,
    alphanumeric_words,
    byte_class,
    split_words,
)
from broadsheet.operators.relational import lookup, union_all

WINDOW_WORDS = 13
MIN_HIT_PERCENT = 5
# In each task, an automaton uses up to about 80 times its patterns' size in memory.
MAX_PATTERN_BYTES = 4 * 2**20

_SCAN_RESULT_SCHEMA = (
    "n_words bigint, n_hit bigint, item_ids array<string>, "
    "passages array<struct<start: bigint, end: bigint, first_word: bigint, n_words: bigint>>"
)
_is_word_byte = byte_class(ALPHANUMERIC)


class Benchmark:
    """Benchmark items to exclude from a corpus. ``items`` needs ``item_id`` and ``text_columns``.

    Words are runs of letters, digits and non-ASCII characters, with A-Z lower-cased. A window is
    ``window_words`` consecutive words of a question or answer, or the whole text if it is shorter.
    Items that are null or have no words produce no windows, and duplicate items count once. An
    item with a null id is still matched but is omitted from ``item_ids``.

    If the windows exceed ``max_pattern_bytes``, they are partitioned across several automata, each
    of which scans the corpus once. Partitioning does not affect the result.
    """

    def __init__(
        self,
        items: DataFrame,
        text_columns: Sequence[str] = ("text",),
        window_words: int = WINDOW_WORDS,
        max_pattern_bytes: int = MAX_PATTERN_BYTES,
    ) -> None:
        self._windows = checkpoint(_windows(items, text_columns, window_words))
        total_size = F.sum(octet_length(concat_ws("", "pattern", "item_id")))
        n_bytes = self._windows.agg(total_size).first()[0] or 1
        self._n_parts = math.ceil(n_bytes / max_pattern_bytes)

    def find(
        self, docs: DataFrame, min_hit_percent: int = MIN_HIT_PERCENT
    ) -> DataFrame:
        """Add benchmark overlap columns, scanning each ``text`` in full regardless of length.

        ``n_hit`` counts how many of the ``n_words`` fall in matched windows, and ``passages`` holds
        their spans. ``item_ids`` lists the matched items, sorted as strings. A text is
        ``contaminated`` if it has hits and they cover at least ``min_hit_percent`` of its words.
        A null or empty text has no words and is never contaminated.
        """
        output_columns = "n_words", "n_hit", "item_ids", "passages", "contaminated"
        return restore_columns(
            self._scanned(docs, min_hit_percent), docs, *output_columns
        )

    def drop_contaminated(
        self, docs: DataFrame, min_hit_percent: int = MIN_HIT_PERCENT
    ) -> DataFrame:
        """Drop the rows that ``find`` flags as contaminated and return the rest unchanged."""
        return restore_columns(
            self._scanned(docs, min_hit_percent).filter(~col("contaminated")), docs
        )

    def _scanned(self, docs: DataFrame, min_hit_percent: int) -> DataFrame:
        df = stash_columns(docs, text=text_of(), digest=digest(text_of()))
        input_columns = ["text"]
        if self._n_parts > 1:
            df = lookup(df, self._findings_of_further_parts(df), ["digest"], "left")
            input_columns.append("earlier")
        df = df.withColumn("found", self._scan(0, *input_columns)).select(
            "*", "found.*"
        )
        meets_threshold = 100 * col("n_hit") >= min_hit_percent * col("n_words")
        return df.withColumn("contaminated", (col("n_hit") > 0) & meets_threshold)

    def _findings_of_further_parts(self, df: DataFrame) -> DataFrame:
        def find_matches(partition: int) -> DataFrame:
            scanned = df.select("digest", self._scan(partition, "text").alias("found"))
            return checkpoint(
                scanned.filter(col("found.n_hit") > 0).dropDuplicates(["digest"])
            )

        aggregations = [
            flatten(collect_list(f"found.{name}")).alias(name)
            for name in ("item_ids", "passages")
        ]
        matches = union_all(map(find_matches, range(1, self._n_parts)))
        return matches.groupBy("digest").agg(struct(*aggregations).alias("earlier"))

    def _scan(self, partition: int, *input_columns: str) -> Column:
        in_partition = (
            pmod(xxhash64("pattern", "item_id"), lit(self._n_parts)) == partition
        )
        ids_by_pattern: dict[bytes, list[str]] = {}
        for window in self._windows.filter(in_partition).toArrow().to_pylist():
            ids = ids_by_pattern.setdefault(window["pattern"], [])
            if window["item_id"] is not None:
                ids.append(window["item_id"])
        return text_udf(_Scanner(ids_by_pattern), _SCAN_RESULT_SCHEMA)(*input_columns)


def _windows(
    items: DataFrame, text_columns: Sequence[str], window_words: int
) -> DataFrame:
    text = explode(array(*map(text_of, text_columns))).alias("text")
    texts = items.select(col("item_id").cast("string"), text)
    lowered = translate("text", string.ascii_uppercase, string.ascii_lowercase)
    tokenised = texts.select(
        "item_id", split_words(lowered, ALPHANUMERIC).alias("words")
    )
    short_text = when(
        size("words").between(1, window_words), array(array_join("words", " "))
    )
    windows = explode(short_text.otherwise(word_ngrams("words", window_words))).alias(
        "window"
    )
    pattern = concat(lit(" "), "window", lit(" ")).cast("binary").alias("pattern")
    return tokenised.select("item_id", windows).select(pattern, "item_id").distinct()


class _Scanner:
    """UDF kernel that serialises its patterns and builds the much larger automaton in each task."""

    def __init__(self, ids_by_pattern: dict[bytes, list[str]]) -> None:
        self._patterns = list(ids_by_pattern)
        self._item_ids = list(ids_by_pattern.values())
        self._lengths = np.array(
            [pattern.count(b" ") - 1 for pattern in ids_by_pattern], dtype=np.int64
        )
        self._automaton = None

    def __call__(
        self, texts: list[bytes], prior_matches: pa.Array | None = None
    ) -> dict:
        words = alphanumeric_words(texts)
        first_words, pattern_ids = self._matches(words)
        is_hit = words.covered(first_words, self._lengths[pattern_ids])
        item_ids = [set() for _ in texts]
        for row, pattern_id in set(
            zip(words.rows[first_words].tolist(), pattern_ids.tolist(), strict=True)
        ):
            item_ids[row].update(self._item_ids[pattern_id])
        if prior_matches is not None:
            _merge_matches(prior_matches.to_pylist(), words, is_hit, item_ids)

        first_words, last_words = words.stretches(np.flatnonzero(is_hit))
        passages = records(
            **words.locate(first_words, last_words),
            first_word=first_words
            - np.searchsorted(words.rows, words.rows[first_words]),
            n_words=last_words - first_words + 1,
        )
        return {
            "n_words": words.counts,
            "n_hit": words.count_by_text(is_hit),
            "item_ids": [sorted(ids) for ids in item_ids],
            "passages": lists_of(words.count_by_text(first_words), passages),
        }

    def _matches(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and pattern id of each match contained in a single text."""
        matches = self._built().iter(_normalise_words(words)) if self._patterns else ()
        end_offsets, pattern_ids = np.fromiter(matches, np.dtype((np.int64, 2))).T
        last_words = np.searchsorted(
            np.cumsum(words.ends - words.starts + 1), end_offsets
        )
        first_words = last_words - self._lengths[pattern_ids] + 1
        in_same_text = words.rows[first_words] == words.rows[last_words]
        return first_words[in_same_text], pattern_ids[in_same_text]

    def _built(self) -> ahocorasick.Automaton:
        if self._automaton is None:
            self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
            for pattern_id, pattern in enumerate(self._patterns):
                self._automaton.add_word(pattern.decode("latin-1"), pattern_id)
            self._automaton.make_automaton()
        return self._automaton


def _normalise_words(words: Words) -> str:
    """Return all words delimited by single spaces, decoded as one character per byte."""
    data = np.frombuffer(words.data, np.uint8).copy()
    keep_mask = _is_word_byte(words.data).copy()
    data[words.ends], keep_mask[words.ends] = ord(" "), True
    return " " + data[keep_mask].tobytes().decode("latin-1")


def _merge_matches(
    prior_matches: list[dict | None],
    words: Words,
    is_hit: np.ndarray,
    item_ids: list[set[str]],
) -> None:
    for row, matches in enumerate(prior_matches):
        if matches:
            item_ids[row].update(matches["item_ids"])
            for passage in matches["passages"]:
                start = np.searchsorted(words.rows, row) + passage["first_word"]
                is_hit[start : start + passage["n_words"]] = True
