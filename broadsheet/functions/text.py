"""Text cleaning, tokenisation and string similarity."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat_ws,
    greatest,
    levenshtein,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    transform,
    try_divide,
    when,
)

# Java's \w is ASCII only, and its Unicode form also matches combining marks.
_WORD_CHARACTER = r"[\p{L}\p{N}_]"
_ALPHA_TOKEN_PATTERN = r"(?U)(?<!\S)\p{L}++(?!\S)"
_HTML_TAG_PATTERN = r"<[^>\n]*+>"


def lower_text(text: Column | str) -> Column:
    """Lowercase the text, replacing null with an empty string."""
    return coalesce(lower(text), lit(""))


def words(text: Column | str, min_length: int = 1) -> Column:
    """Tokenise text into maximal runs of Unicode letters, numbers and underscores."""
    return regexp_extract_all(text, lit(f"{_WORD_CHARACTER}{{{min_length},}}+"), 0)


def letter_tokens(text: Column | str) -> Column:
    """Extract whitespace-delimited tokens that contain only letters, so ``end.`` is excluded."""
    return regexp_extract_all(text, lit(_ALPHA_TOKEN_PATTERN), 0)


def drop_stop_words(tokens: Column, stop_words: Collection[str]) -> Column:
    """Remove stop words from ``tokens``, preserving order and duplicates."""
    return (
        F.filter(tokens, lambda token: ~token.isin(list(stop_words)))
        if stop_words
        else tokens
    )


def strip_punctuation(text: Column | str) -> Column:
    """Remove punctuation by extracting the words and joining them with single spaces."""
    return array_join(words(text), " ")


def strip_html(text: Column | str) -> Column:
    """Remove HTML tags, matched from ``<`` to the next ``>`` on the same line."""
    return regexp_replace(text, _HTML_TAG_PATTERN, "")


def category_labels(category: Column | str) -> Column:
    """Split a ``|``-delimited category into labels, keeping empty and duplicate labels."""
    return split(category, r"\|")


def _window_starts(n_items: Column, length: int) -> Column:
    return when(n_items >= length, sequence(lit(1), n_items - length + 1)).otherwise(
        array()
    )


def word_ngrams(tokens: Column | str, length: int) -> Column:
    """Return all n-grams of ``length`` tokens, each joined with single spaces."""
    starts = _window_starts(size(tokens), length)
    return transform(
        starts, lambda start: concat_ws(" ", F.slice(tokens, start, length))
    )


def character_ngrams(text: Column | str, length: int) -> Column:
    """Extract all n-grams of ``length`` characters in a single pass over the text."""
    return regexp_extract_all(text, lit(f"(?s)(?=(.{{{length}}}))."), 1)


def sort_words(text: Column | str) -> Column:
    """Sort space-separated words in code point order."""
    return array_join(sort_array(split(text, " ")), " ")


def levenshtein_similarity(left: Column | str, right: Column | str) -> Column:
    """Return ``1 - edit distance / max length``, or null if both strings are empty."""
    max_length = greatest(F.length(left), F.length(right))
    return 1 - try_divide(levenshtein(left, right), max_length)
