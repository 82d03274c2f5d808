"""Word-level language identification with a conditional random field (CRF).

Each word's features are its affixes, its character n-grams and its frequency in each language's
lexicon. Learned transition weights use neighbouring words to resolve ambiguous ones, while still
allowing a text to switch language mid-sentence.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    greatest,
    lit,
    pmod,
    when,
    xxhash64,
)

from broadsheet.frames import collect_bounded
from broadsheet.functions.hashing import seeded_hash, seeded_uniform
from broadsheet.llm.crf import Crf, Observations, fit_crf
from broadsheet.llm.rows import (
    BLOCK_BYTES,
    as_bytes,
    checkpoint,
    lists_of,
    text_udf,
    records,
    text_of,
    with_fields,
)
from broadsheet.llm.words import (
    hash_pairs,
    letter_words,
    group_positions,
    whitespace_words,
    split_letters,
)
from broadsheet.operators.relational import lookup
from broadsheet.schemas import DEFAULT_SEED

UNDETERMINED = "und"
MAX_LANGUAGES = 256
MAX_EXCERPTS = 3_000
EXCERPT_CHARACTERS = 200
MIN_WORD_SHARE = 1e-5

_N_FEATURES = 2**17
_NGRAM_LENGTHS = (1, 2, 3)
_AFFIX_LENGTHS = (1, 2, 3, 4)
_EXCERPTS_PER_CHAIN = 3
# Exclude rare words so that, on a small corpus, the lexicon doesn't memorise every training word.
_MIN_WORD_COUNT = 3


class Lexicon(NamedTuple):
    """Sorted word hashes, each paired with a feature encoding a language and frequency band."""

    words: np.ndarray
    features: np.ndarray

    def look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the input index and feature of every entry that matches one of ``hashes``."""
        starts = np.searchsorted(self.words, hashes)
        word_indices, offsets = group_positions(
            np.searchsorted(self.words, hashes, "right") - starts
        )
        return word_indices, self.features[starts[word_indices] + offsets]


class LanguageModel(NamedTuple):
    """A fitted CRF with one label per entry in ``languages``."""

    languages: list[str]
    lexicon: Lexicon
    crf: Crf

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        max_excerpts: int = MAX_EXCERPTS,
        excerpt_characters: int = EXCERPT_CHARACTERS,
        min_word_share: float = MIN_WORD_SHARE,
        seed: int = DEFAULT_SEED,
    ) -> LanguageModel:
        """Train on documents with a non-null ``lang`` and at least one letter in ``text``.

        Each language's lexicon contains words with a relative frequency of at least
        ``min_word_share``, which caps its size at ``1 / min_word_share``. Weights are fitted on at
        most ``max_excerpts`` excerpts, roughly balanced across languages and randomly concatenated
        so that training sequences include language switches. Raises if there are more than
        ``MAX_LANGUAGES`` languages. With no languages, every text is predicted as undetermined.
        """
        texts = docs.select(col("lang").cast("string"), text_of().alias("text"))
        texts = texts.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
        lang_counts = collect_bounded(
            texts.groupBy("lang").count(), MAX_LANGUAGES, "languages"
        )
        languages = sorted(lang_counts["lang"].to_pylist()) or [UNDETERMINED]
        lexicon = _build_lexicon(texts, languages, min_word_share)

        texts_with_counts = texts.join(
            broadcast(docs.sparkSession.createDataFrame(lang_counts)), "lang"
        )
        excerpts = _sample_excerpts(
            texts_with_counts, max_excerpts, excerpt_characters, seed
        )
        words = letter_words(as_bytes(excerpts["text"]))
        vocab, vocab_ids = words.vocabulary()
        sequence_lengths = np.add.reduceat(
            words.counts, np.arange(0, len(excerpts), _EXCERPTS_PER_CHAIN)
        )
        observations = Observations(
            sequence_lengths, vocab_ids, *_extract_word_features(vocab, lexicon)
        )
        targets = _encode_languages(excerpts["lang"], languages)[words.rows]
        return cls(
            languages,
            lexicon,
            fit_crf(observations, targets, len(languages), _N_FEATURES),
        )

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add the predicted language and single-language ``spans`` of each untruncated ``text``.

        ``lang_pred`` is the language with the largest expected fraction of words, and ``score``
        is that fraction. Ties resolve to the first language in code point order. Each span has a
        ``start``, an ``end`` and the ``lang`` that is most probable for each of its words. Texts
        that are null or contain no letters get ``und``, a score of 0 and no spans.
        """
        schema = (
            "lang_pred string, score double, "
            "spans array<struct<start: bigint, end: bigint, lang: string>>"
        )
        # Lattice memory scales with words x languages, so use smaller blocks for more languages.
        block_bytes = 4 * BLOCK_BYTES // max(4, len(self.languages))
        predict_udf = text_udf(partial(_predict_languages, *self), schema, block_bytes)
        return with_fields(
            docs, predict_udf(when(text_of().rlike(r"\p{L}"), text_of()))
        )


def _predict_languages(
    languages: list[str], lexicon: Lexicon, crf: Crf, texts: list[bytes]
) -> dict:
    words = letter_words(texts)
    vocab, vocab_ids = words.vocabulary()
    observations = Observations(
        words.counts, vocab_ids, *_extract_word_features(vocab, lexicon)
    )
    marginals = crf.marginals(observations)
    expected_counts = np.column_stack(
        [words.sum_by_text(column) for column in marginals.T]
    )
    scores = (expected_counts / np.maximum(words.counts, 1)[:, None]).round(9)

    names = pa.array([*languages, UNDETERMINED])
    labels = marginals.argmax(axis=1)
    keys = words.rows * len(names) + labels
    bounds = np.flatnonzero(np.diff(keys, prepend=-1, append=-1))
    first_words = bounds[:-1]
    last_words = bounds[1:] - 1
    spans = records(
        **words.locate(first_words, last_words), lang=names.take(labels[first_words])
    )
    return {
        "lang_pred": names.take(
            np.where(words.counts, scores.argmax(axis=1), len(names) - 1)
        ),
        "score": scores.max(axis=1),
        "spans": lists_of(words.count_by_text(first_words), spans),
    }


def _encode_languages(names: pa.ChunkedArray, languages: Sequence[str]) -> np.ndarray:
    name_to_index = {name: index for index, name in enumerate(languages)}
    return np.array([name_to_index[name] for name in names.to_pylist()], dtype=np.int64)


def _build_lexicon(
    texts: DataFrame, languages: Sequence[str], min_share: float
) -> Lexicon:
    words = texts.select("lang", explode(split_letters("text")).alias("word"))
    counts = checkpoint(words.groupBy("lang", "word").count())
    totals = counts.groupBy("lang").agg(F.sum("count").alias("total"))
    frequencies = lookup(
        counts.filter(col("count") >= _MIN_WORD_COUNT), broadcast(totals), ["lang"]
    )
    frequencies = frequencies.select(
        "lang", "word", (col("count") / col("total")).alias("share")
    )
    entries = frequencies.filter(col("share") >= min_share).toArrow()
    hashes = whitespace_words(as_bytes(entries["word"])).hashes
    bands = (-np.log10(entries["share"].to_numpy())).astype(np.int64)
    features = hash_pairs(
        _encode_languages(entries["lang"], languages).astype(np.uint64), ~bands
    )
    order = np.lexsort((features, hashes))
    return Lexicon(hashes[order], features[order])


def _sample_excerpts(
    texts: DataFrame, n_excerpts: int, n_characters: int, seed: int
) -> pa.Table:
    """Sample excerpts at random offsets from random texts and return them in random order.

    Texts are weighted inversely to their language's document ``count`` to balance the languages.
    """
    sample_key = seeded_uniform(seed, "excerpt", "text", "lang") * col("count")
    n_starts = greatest(F.length("text") - n_characters + 1, lit(1))
    start = pmod(seeded_hash(seed, "excerpt start", "text"), n_starts) + 1
    excerpt = col("text").substr(start.cast("int"), lit(n_characters))
    excerpts = texts.select(
        "lang", sample_key.alias("draw"), excerpt.alias("text")
    ).distinct()
    sampled = excerpts.orderBy("draw").limit(n_excerpts)
    return sampled.withColumn("draw", xxhash64("draw")).toArrow().sort_by("draw")


def _extract_word_features(
    vocab: list[bytes], lexicon: Lexicon
) -> tuple[np.ndarray, np.ndarray]:
    """Return hashed word features as parallel arrays of word indices and feature indices."""
    code_points = np.frombuffer(
        b" ".join([*vocab, b""]).decode().encode("utf-32-le"), np.uint32
    )
    lengths = np.diff(np.flatnonzero(code_points == ord(" ")), prepend=-1) - 1
    char_to_word, positions = group_positions(lengths + 1)
    n_remaining = lengths[char_to_word] - positions

    feature_groups = [lexicon.look_up(whitespace_words(vocab).hashes)]
    ngram_hashes = np.zeros(len(code_points), dtype=np.uint64)
    for length in range(1, max(*_NGRAM_LENGTHS, *_AFFIX_LENGTHS) + 1):
        ngram_hashes = hash_pairs(ngram_hashes, np.roll(code_points, 1 - length))
        in_bounds = n_remaining >= length
        if length in _NGRAM_LENGTHS:
            feature_groups.append((char_to_word[in_bounds], ngram_hashes[in_bounds]))
        if length in _AFFIX_LENGTHS:
            for side, is_affix in enumerate(
                [in_bounds & (positions == 0), n_remaining == length]
            ):
                feature_groups.append(
                    (char_to_word[is_affix], hash_pairs(ngram_hashes[is_affix], side))
                )
    word_indices, hashes = map(np.concatenate, zip(*feature_groups, strict=True))
    return word_indices, (hashes & np.uint64(_N_FEATURES - 1)).view(np.int64)
