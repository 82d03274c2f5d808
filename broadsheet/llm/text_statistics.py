"""Per-document text statistics used by common quality filters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from broadsheet.llm.rows import text_udf, text_of, with_fields
from broadsheet.llm.words import whitespace_words

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

_SYMBOLS = b"#*$%&|<>"
# Whitespace and UTF-8 continuation bytes.
_NOT_WORD_CHARACTERS = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))
_REPEAT_WINDOW = 3
_COUNTS_SCHEMA = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint"


def with_text_statistics(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    max_repeat_percent: int = MAX_REPEAT_PERCENT,
) -> DataFrame:
    """Add counts computed over each full ``text``. All counts are 0 for null or empty texts.

    The added columns are:

    - ``n_words``: number of words.
    - ``word_chars``: number of characters in those words.
    - ``n_symbols``: number of ``#*$%&|<>`` characters.
    - ``n_dup_lines``: number of non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: number of words in trigrams that occur more than once in the text.
    - ``base_failed``: whether the text has fewer than ``min_words`` words, or more than
      ``max_repeat_percent`` percent of them are in repeated trigrams.
    """
    is_repetitive = 100 * col("n_repeat_words") > max_repeat_percent * col("n_words")
    base_failed = (col("n_words") < min_words) | is_repetitive
    return with_fields(
        docs,
        text_udf(_compute_text_counts, _COUNTS_SCHEMA)(text_of()),
        base_failed=base_failed,
    )


def _compute_text_counts(texts: list[bytes]) -> dict:
    words = whitespace_words(texts)
    lines_per_text = (
        [line for line in text.split(b"\n") if line.strip()] for text in texts
    )
    return {
        "n_words": words.counts,
        "word_chars": [
            len(text.translate(None, _NOT_WORD_CHARACTERS)) for text in texts
        ],
        "n_symbols": [
            len(text) - len(text.translate(None, _SYMBOLS)) for text in texts
        ],
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in lines_per_text],
        "n_repeat_words": words.count_by_text(words.repeated(_REPEAT_WINDOW)),
    }
