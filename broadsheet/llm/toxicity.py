"""Toxic passage detection using maximal-scoring segments.

Each word is scored by its log-odds in toxic versus clean text, which is slightly negative for
ordinary words. One linear scan finds all maximal segments (Ruzzo and Tompa, 1999). In clean text
the top segment score follows an extreme value distribution (Karlin and Altschul, 1990), which gives
each segment a length-adjusted surprise score. These are summed into the document's evidence score.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_max,
    asinh,
    coalesce,
    col,
    concat,
    count,
    exp,
    explode,
    expm1,
    greatest,
    left,
    lit,
    log,
    nullif,
    pmod,
    size,
    transform,
    when,
)

from broadsheet.frames import to_matrix
from broadsheet.functions.hashing import seeded_hash
from broadsheet.llm.crf import minimise
from broadsheet.llm.rows import (
    checkpoint,
    lists_of,
    text_udf,
    records,
    text_of,
    with_fields,
)
from broadsheet.llm.samples import sample_labelled_texts
from broadsheet.llm.words import group_offsets, letter_words, split_letters
from broadsheet.schemas import DEFAULT_SEED

MIN_TOXICITY = 0.5
MAX_DOCUMENTS = 50_000
MAX_TERMS = 50_000
PRIOR_COUNT = 1.0
MAX_P_VALUE = 0.05

# Out-of-vocabulary words fall back to a prefix lookup, longest prefix first.
_STEM_LENGTHS = (6, 4)
# A term needs this absolute log-odds and must pass a G-test at the 0.1% level to enter the lexicon.
_MIN_LOG_ODDS, _MIN_G = 2.0, 10.8
_N_FOLDS = 5
# Scores are fixed-point integers, so sums do not depend on a text's position within a batch.
_SCORE_SCALE = 1000
_MAX_BACKGROUND = -10

_SEGMENTS_SCHEMA = "n_words bigint, passages array<struct<start: bigint, end: bigint, log_odds: double>>"


class Lexicon(NamedTuple):
    """Scores for discriminative words and ``stem-`` prefixes, with a default background score."""

    scores: dict[str, int]
    background: int

    def score(self, word: str) -> int:
        """Return the word's score, falling back to its longest known stem, then the background."""
        if word in self.scores:
            return self.scores[word]
        for length in _STEM_LENGTHS:
            if (stem := word[:length] + "-") in self.scores:
                return self.scores[stem]
        return self.background


class ExtremeValueDistribution(NamedTuple):
    """Null model for clean text: ``rate`` segments per word, with exponential score ``decay``."""

    rate: float
    decay: float

    def surprise(self, log_odds: Column) -> Column:
        """Return the negative log E-value of a segment in a clean text of ``n_words`` words."""
        n_expected = self.rate * greatest("n_words", lit(1))
        return self.decay * (log_odds - _MIN_LOG_ODDS) - log(n_expected)

    def p_value(self, log_odds: Column) -> Column:
        """Return the probability of a segment scoring this high in a clean text of ``n_words``."""
        return -expm1(-exp(-self.surprise(log_odds)))

    def significant(self) -> Column:
        """Return the statistically significant ``passages``, each with its ``p_value``."""
        with_p_values = transform(
            "passages", lambda x: x.withField("p_value", self.p_value(x.log_odds))
        )
        return F.filter(with_p_values, lambda x: x.p_value <= MAX_P_VALUE)

    def evidence(self) -> Column:
        """Return asinh of the significant passages' total surprise, or else the top passage's."""
        surprises = transform(self.significant(), lambda x: self.surprise(x.log_odds))
        total = aggregate(surprises, lit(0.0), lambda acc, x: acc + x)
        max_surprise = self.surprise(coalesce(array_max("passages.log_odds"), lit(0.0)))
        return asinh(coalesce(nullif(total, lit(0.0)), max_surprise))


class ToxicityModel(NamedTuple):
    """A lexicon, its null distribution and a logistic calibration from evidence to probability.

    ``floor`` is the fraction of toxic documents among those with no positive-scoring word.
    """

    lexicon: Lexicon
    law: ExtremeValueDistribution
    slope: float
    intercept: float
    floor: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_col: str = "toxic",
        max_documents: int = MAX_DOCUMENTS,
        max_terms: int = MAX_TERMS,
        prior_count: float = PRIOR_COUNT,
        seed: int = DEFAULT_SEED,
    ) -> ToxicityModel:
        """Fit the model on the full text of at most ``max_documents`` labelled documents.

        Texts are deduplicated, as are the words within each text. The Dirichlet prior adds
        ``prior_count`` pseudocounts per term, split in proportion to class size. The lexicon is
        selected from the ``max_terms`` most discriminative terms. Calibration uses out-of-fold
        scores. If there are no toxic examples, no text is classified as toxic.
        """
        texts = sample_labelled_texts(
            docs, labels, label_col, max_documents, seed
        ).distinct()
        hashed = seeded_hash(seed, "toxicity", "text")
        texts = checkpoint(
            texts.withColumns({"draw": hashed, "fold": pmod(hashed, lit(_N_FOLDS))})
        )
        terms, counts, totals = _count_terms(texts, max_terms)

        def fit_lexicon(folds: np.ndarray) -> Lexicon:
            return _build_lexicon(
                terms, counts[:, folds].sum(1), totals[folds].sum(0), prior_count
            )

        folds = np.arange(_N_FOLDS)
        scan_udf = text_udf(
            partial(_scan, [fit_lexicon(folds != fold) for fold in folds]),
            _SEGMENTS_SCHEMA,
        )
        scanned = texts.select("label", "draw", scan_udf("text", "fold").alias("found"))
        scanned = checkpoint(scanned.select("label", "draw", "found.*"))
        null_dist = _fit_null_distribution(scanned.filter(col("label") == 0))
        has_passages = size("passages") > 0
        samples = scanned.filter(has_passages).select(
            "draw", "label", null_dist.evidence().alias("evidence")
        )
        samples = samples.orderBy("draw", "label").limit(max_documents).toArrow()
        platt_params = _fit_platt_scaling(
            samples["evidence"].to_numpy(), samples["label"].to_numpy()
        )
        n_missed, n_unflagged = (
            scanned.filter(~has_passages).agg(F.sum("label"), count("*")).first()
        )
        return cls(
            fit_lexicon(folds),
            null_dist,
            *platt_params,
            (n_missed or 0) / (n_unflagged + 1),
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``n_words``, toxic ``passages`` and ``score`` for each ``text``, without truncation.

        Each passage has ``start``, ``end``, ``log_odds`` and a ``p_value`` of at most
        ``MAX_P_VALUE``. The score is the probability that the text is toxic. A text that is null
        or contains no letters has no passages and scores 0.
        """
        segments = text_udf(partial(_scan, [self.lexicon]), _SEGMENTS_SCHEMA)(text_of())
        probability = 1 / (1 + exp(-self.slope * self.law.evidence() - self.intercept))
        score = (
            when(col("n_words") == 0, 0.0)
            .when(size("passages") == 0, self.floor)
            .otherwise(greatest(probability, lit(self.floor)))
        )
        return with_fields(docs, segments, passages=self.law.significant(), score=score)


def maximal_segments(
    sums_before: Sequence[int], sums_after: Sequence[int]
) -> list[tuple[int, int]]:
    """Return the first and last index of every maximal-scoring segment, in linear time.

    The inputs are the cumulative sums before and after each positive score in a sequence.
    Segments are not extended over runs that sum to zero.
    """
    segments: list[tuple[int, int]] = []
    # For each segment, the index of the nearest earlier one that starts at a lower cumulative sum.
    predecessors: list[int] = []
    for last in range(len(sums_before)):
        first, prev = last, len(segments) - 1
        while True:
            while prev >= 0 and sums_before[segments[prev][0]] >= sums_before[first]:
                prev = predecessors[prev]
            if prev < 0 or sums_after[segments[prev][1]] >= sums_after[last]:
                break
            first = segments[prev][0]
            merge_from = prev
            prev = predecessors[prev]
            del segments[merge_from:], predecessors[merge_from:]
        segments.append((first, last))
        predecessors.append(prev)
    return segments


def _scan(
    lexicons: Sequence[Lexicon], texts: list[bytes], choice: pa.Array | None = None
) -> dict:
    """Find each text's maximal segments using the lexicon indexed by ``choice`` (default 0)."""
    words = letter_words(texts)
    vocab, token_ids = words.vocabulary()
    choice = (
        np.zeros(len(words), int) if choice is None else choice.to_numpy()[words.rows]
    )
    scores = np.zeros(len(words), dtype=np.int64)
    for i, lexicon in enumerate(lexicons):
        indices = token_ids[choice == i]
        used_ids, vocab_scores = np.flatnonzero(np.bincount(indices)), np.zeros(
            len(vocab), dtype=np.int64
        )
        vocab_scores[used_ids] = [
            lexicon.score(vocab[j].decode()) for j in used_ids.tolist()
        ]
        scores[choice == i] = vocab_scores[indices]

    prefix_sums = group_offsets(scores)
    positives = np.flatnonzero(scores > 0)
    segments = []
    for indices in np.split(
        positives, np.flatnonzero(np.diff(words.rows[positives])) + 1
    ):
        ranges = maximal_segments(
            prefix_sums[indices].tolist(), prefix_sums[indices + 1].tolist()
        )
        segments.append(indices[np.array(ranges, dtype=np.int64).reshape(-1, 2)])
    first_idx, last_idx = np.concatenate(segments).T
    log_odds = (prefix_sums[last_idx + 1] - prefix_sums[first_idx]) / _SCORE_SCALE
    passages = records(**words.locate(first_idx, last_idx), log_odds=log_odds)
    return {
        "n_words": words.counts,
        "passages": lists_of(words.count_by_text(first_idx), passages),
    }


def _count_terms(
    texts: DataFrame, max_terms: int
) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Return the most discriminative terms, with term counts and word totals by fold and label."""
    cells = range(2 * _N_FOLDS)
    words = texts.select(
        (2 * col("fold") + col("label")).alias("cell"),
        explode(array_distinct(split_letters("text"))).alias("word"),
    )
    words = checkpoint(words.groupBy("word", "cell").count())
    cell_counts = [
        when(col("cell") == cell, col("count")).otherwise(0) for cell in cells
    ]
    cell_sums = array(*map(F.sum, cell_counts))
    totals = np.array(
        [total or 0 for total in words.agg(cell_sums).first()[0]]
    ).reshape(-1, 2)

    stems = [
        when(F.length("word") >= length, concat(left("word", lit(length)), lit("-")))
        for length in _STEM_LENGTHS
    ]
    terms = words.withColumn("term", explode(array("word", *stems))).dropna(
        subset="term"
    )
    terms = terms.groupBy("term").agg(
        cell_sums.alias("counts"),
        F.sum("count").alias("n_all"),
        F.sum(col("count") * (col("cell") % 2)).alias("n_toxic"),
    )
    n_expected = col("n_all") * float(totals[:, 1].sum() / max(totals.sum(), 1))
    deviation = (col("n_toxic") - n_expected) ** 2 / col("n_all")
    top_terms = (
        terms.filter(col("n_all") > 1)
        .orderBy(deviation.desc(), "term")
        .limit(max_terms)
    )
    top_terms = top_terms.select("term", "counts").toArrow()
    counts = to_matrix(top_terms["counts"], len(cells)).reshape(-1, _N_FOLDS, 2)
    return top_terms["term"].to_pylist(), counts, totals


def _build_lexicon(
    terms: list[str], counts: np.ndarray, totals: np.ndarray, prior: float
) -> Lexicon:
    """Build a log-odds lexicon from per-term clean and toxic counts and the class totals."""
    if not totals.all():
        return Lexicon({}, _MAX_BACKGROUND)
    class_priors = totals / totals.sum()

    def log_odds(observed: np.ndarray) -> np.ndarray:
        rates = (observed + prior * class_priors) / totals
        return np.log(rates[..., 1] / rates[..., 0])

    expected = np.maximum(counts.sum(1, keepdims=True), 1) * class_priors
    g_stat = 2 * (counts * np.log(np.maximum(counts, 1) / expected)).sum(1)
    scores = log_odds(counts)
    selected = np.flatnonzero((g_stat >= _MIN_G) & (np.abs(scores) >= _MIN_LOG_ODDS))
    whole_words = [i for i in selected if not terms[i].endswith("-")]
    background = round(_SCORE_SCALE * log_odds(totals - counts[whole_words].sum(0)))
    term_scores = {terms[i]: round(_SCORE_SCALE * scores[i]) for i in selected}
    return Lexicon(term_scores, min(background, _MAX_BACKGROUND))


def _fit_null_distribution(clean_df: DataFrame) -> ExtremeValueDistribution:
    """Fit an exponential tail to clean segments, smoothed towards the theoretical decay of 1."""
    excess = aggregate(
        "passages.log_odds", lit(0.0), lambda acc, x: acc + x - _MIN_LOG_ODDS
    )
    sums = clean_df.agg(
        F.sum("n_words"), F.sum(size("passages")), F.round(F.sum(excess), 3)
    ).first()
    n_words, n_segments, total_excess = [(value or 0) + 1 for value in sums]
    return ExtremeValueDistribution(n_segments / n_words, n_segments / total_excess)


def _fit_platt_scaling(evidence: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Return the slope and intercept of a logistic fit with Platt's label smoothing."""
    n_toxic = labels.sum()
    targets = np.where(
        labels, (n_toxic + 1) / (n_toxic + 2), 1 / (len(labels) - n_toxic + 2)
    )
    features = np.column_stack([evidence, np.ones(len(evidence))])

    def loss_and_grad(params: np.ndarray) -> tuple[float, np.ndarray]:
        logits = features @ params
        softplus = np.logaddexp(0, logits)
        return (softplus - targets * logits).sum(), (
            np.exp(logits - softplus) - targets
        ) @ features

    slope, intercept = minimise(loss_and_grad, np.zeros(2), max_steps=100)
    return float(slope), float(intercept)
