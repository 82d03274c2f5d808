"""Document quality scoring with a conditional random field (CRF) that labels lines good or bad.

Each line's features come from its own surface metrics and those of its two neighbours. The metrics
are vocabulary-independent, so one model covers all languages. A document's score is the expected
fraction of its characters that are in good lines.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, lit, pmod, size

from broadsheet.frames import to_list_array, to_matrix
from broadsheet.functions.hashing import seeded_hash
from broadsheet.llm.crf import Crf, Observations, fit_crf
from broadsheet.llm.rows import lists_of, text_udf, records, text_of, with_fields
from broadsheet.llm.samples import sample_labelled_texts
from broadsheet.llm.words import Words, byte_class, group_positions, whitespace_words
from broadsheet.schemas import DEFAULT_SEED

MIN_QUALITY = 0.3
MAX_DOCUMENTS = 4_000
MAX_LINES = 16

_RATIO_THRESHOLDS = (0.02, 0.05, 0.1, 0.2, 0.35, 0.5, 0.75)
# Thresholds per line metric. Each threshold exceeded activates one binary feature.
_FEATURE_THRESHOLDS = {
    "n_words": (1, 2, 4, 8, 16, 32, 64, 128),
    "word_length": (3, 4, 5, 6, 7, 8, 10, 14, 24),
    "capitals": _RATIO_THRESHOLDS,
    "digits": _RATIO_THRESHOLDS,
    "punctuation": _RATIO_THRESHOLDS,
    "exclamations": _RATIO_THRESHOLDS,
    "symbols": _RATIO_THRESHOLDS,
    "short_words": _RATIO_THRESHOLDS,
    "words_ending_in_symbols": _RATIO_THRESHOLDS,
    "stutters": _RATIO_THRESHOLDS,
    "repeated_phrases": _RATIO_THRESHOLDS,
}
_N_LINE_FEATURES = sum(map(len, _FEATURE_THRESHOLDS.values())) + 1
_CONTEXT_OFFSETS = (-1, 0, 1)

_CHARACTER_CLASSES = {
    "capitals": byte_class("[A-Z]"),
    "digits": byte_class("[0-9]"),
    "punctuation": byte_class("""[.,;:'"()-]"""),
    "exclamations": byte_class("[!?]"),
    "symbols": byte_class(r"[#$%&*+/<=>@\[\\\]^_`{|}~]"),
}
_is_plain_ending = byte_class(r"""[A-Za-z0-9.,;:'")\x80-\xFF]""")


class LineQualityModel(NamedTuple):
    """A fitted CRF in which label 1 marks a good line."""

    crf: Crf

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_col: str = "quality",
        max_documents: int = MAX_DOCUMENTS,
        max_lines: int = MAX_LINES,
        seed: int = DEFAULT_SEED,
    ) -> LineQualityModel:
        """Train on up to ``max_documents`` labelled documents.

        Each contributes up to ``max_lines`` consecutive lines, which inherit its label. Half of
        the documents are concatenated in pairs so that the model sees quality change within a
        sequence. If there are no labels, every line gets a probability of 0.5.
        """
        texts = sample_labelled_texts(docs, labels, label_col, max_documents, seed)
        metrics_udf = text_udf(_extract_line_metrics, "lines array<array<double>>")
        sample_key = seeded_hash(seed, "lines", "text", "label")
        metrics_df = texts.select(
            "label", sample_key.alias("draw"), metrics_udf("text").lines.alias("lines")
        )
        n_starts = greatest(size("lines") - max_lines + 1, lit(1))
        excerpt = F.slice("lines", (pmod("draw", n_starts) + 1).cast("int"), max_lines)
        excerpts = metrics_df.filter(size("lines") > 0).select(
            "label", "draw", excerpt.alias("lines")
        )
        sample = excerpts.orderBy("draw").limit(max_documents).toArrow()

        lines = sample["lines"].combine_chunks()
        lengths = lines.value_lengths().to_numpy()
        metrics = to_matrix(lines.flatten(), len(_FEATURE_THRESHOLDS))
        is_sequence_start = np.arange(len(lengths)) % 4 != 3
        sequence_lengths = np.add.reduceat(lengths, np.flatnonzero(is_sequence_start))
        targets = np.repeat(sample["label"].to_numpy(), lengths)
        return cls(
            fit_crf(
                _build_observations(metrics, sequence_lengths),
                targets,
                2,
                len(_CONTEXT_OFFSETS) * _N_LINE_FEATURES,
            )
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a quality ``score`` from 0 to 1 and a ``lines`` array for each ``text``.

        ``lines`` covers every non-blank line, with no limit, giving its ``start``, ``end`` and
        probability of being ``good``. Null or blank texts have no lines and score 0.
        """
        return with_fields(docs, self._judge())

    def keep_good(self, docs: DataFrame, min_score: float = MIN_QUALITY) -> DataFrame:
        """Filter to rows that score at least ``min_score``, leaving their columns unchanged."""
        return docs.filter(self._judge().score >= min_score)

    def _judge(self) -> Column:
        schema = "score double, lines array<struct<start: bigint, end: bigint, good: double>>"
        # Each line can activate a few hundred features; small blocks limit memory for short lines.
        return text_udf(partial(_score_lines, crf=self.crf), schema, 2**19)(text_of())


def _line_bounds(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last word indices of each non-blank line."""
    newlines = np.flatnonzero(np.frombuffer(words.data, np.uint8) == ord("\n"))
    bounds = np.unique(np.append(np.searchsorted(words.starts, newlines), 0))
    return bounds[:-1], bounds[1:] - 1


def _compute_line_metrics(
    words: Words, first_words: np.ndarray, last_words: np.ndarray
) -> np.ndarray:
    """Return a matrix with one row per line and one column per metric."""
    data = np.frombuffer(words.data, np.uint8)
    starts = words.starts[first_words]
    ends = words.ends[last_words]
    lengths = words.ends - words.starts
    n_words = last_words - first_words + 1
    n_bytes = np.add.reduceat(lengths, first_words)
    has_plain_ending = _is_plain_ending(data[words.ends - 1].tobytes())
    repeats_previous = np.zeros(len(words), dtype=bool)
    repeats_previous[1:] = (np.diff(words.hashes) == 0) & (np.diff(words.rows) == 0)

    def compute_word_ratio(mask: np.ndarray) -> np.ndarray:
        return np.add.reduceat(mask, first_words, dtype=np.int64) / n_words

    def compute_byte_ratio(mask: np.ndarray) -> np.ndarray:
        positions = np.flatnonzero(mask)
        return (
            np.searchsorted(positions, ends) - np.searchsorted(positions, starts)
        ) / n_bytes

    metrics = {
        "n_words": n_words,
        "word_length": n_bytes / n_words,
        **{
            name: compute_byte_ratio(matcher(words.data))
            for name, matcher in _CHARACTER_CLASSES.items()
        },
        "short_words": compute_word_ratio((lengths > 1) & (lengths <= 3)),
        "words_ending_in_symbols": compute_word_ratio(~has_plain_ending),
        "stutters": compute_word_ratio(repeats_previous),
        "repeated_phrases": compute_word_ratio(words.repeated(3)),
    }
    return np.column_stack([metrics[name] for name in _FEATURE_THRESHOLDS])


def _build_observations(metrics: np.ndarray, lengths: np.ndarray) -> Observations:
    """Build binary threshold features from each line and its neighbours in the same sequence."""
    exceeded = [
        metrics[:, [index]] > thresholds
        for index, thresholds in enumerate(_FEATURE_THRESHOLDS.values())
    ]
    lines, feature_ids = np.nonzero(
        np.hstack([*exceeded, np.ones((len(metrics), 1), dtype=bool)])
    )
    sequence_ids, positions = group_positions(lengths)
    line_indices, features = [], []
    for index, offset in enumerate(_CONTEXT_OFFSETS):
        in_bounds = (
            (positions + offset >= 0) & (positions + offset < lengths[sequence_ids])
        )[lines]
        line_indices.append(lines[in_bounds] + offset)
        features.append(feature_ids[in_bounds] + index * _N_LINE_FEATURES)
    return Observations(
        lengths, np.arange(len(metrics)), *map(np.concatenate, (line_indices, features))
    )


def _extract_line_metrics(texts: list[bytes]) -> dict:
    words = whitespace_words(texts)
    first_words, last_words = _line_bounds(words)
    metrics = to_list_array(_compute_line_metrics(words, first_words, last_words))
    return {"lines": lists_of(words.count_by_text(first_words), metrics)}


def _score_lines(texts: list[bytes], crf: Crf) -> dict:
    words = whitespace_words(texts)
    first_words, last_words = _line_bounds(words)
    n_lines = words.count_by_text(first_words)
    spans = words.locate(first_words, last_words)
    good_probs = crf.marginals(
        _build_observations(
            _compute_line_metrics(words, first_words, last_words), n_lines
        )
    )[:, 1].round(9)
    row_indices = words.rows[first_words]
    lengths = spans["end"] - spans["start"]
    total_chars = np.maximum(np.bincount(row_indices, lengths, len(texts)), 1)
    return {
        "score": np.bincount(row_indices, good_probs * lengths, len(texts))
        / total_chars,
        "lines": lists_of(n_lines, records(**spans, good=good_probs)),
    }
