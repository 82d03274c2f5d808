"""One job per corpus operator. Each reads a corpus directory and returns per-row results."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, get, sha2, size

from broadsheet.functions.text import strip_html
from broadsheet.llm import (
    boilerplate,
    curriculum,
    decontamination,
    jaccard_join,
    languages,
    line_quality,
    substring_dedup,
    toxicity,
)
from broadsheet.llm.corpus import ensure_parallelism, read_corpus_table
from broadsheet.llm.samples import in_fold, is_label_held_out, training_labels
from broadsheet.llm.text_statistics import with_text_statistics
from broadsheet.llm.token_counts import PieceCounter, read_vocabulary
from broadsheet.llm.url_templates import ALLOW, BLOCK, Rule, TreeSettings, classify_urls
from broadsheet.llm.words import split_words
from broadsheet.schemas import DEFAULT_SEED

URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)
# Keywords that indicate gambling, pharmacy and adult spam.
SPAM_WORDS = (
    "casino",
    "bets",
    "betting",
    "poker",
    "pills",
    "viagra",
    "adult",
    "porn",
    "spam",
)
DEFAULT_VOCABULARY = "piece_bpe_32k.model"


def url_verdicts(
    spark: SparkSession,
    data_dir: str,
    spam_words: Sequence[str] = SPAM_WORDS,
    min_purity: float = TreeSettings().min_purity,
) -> DataFrame:
    """Allow or block each page's URL using the rules, falling back to its host's path templates.

    If no rule matches, a page is labelled bad when it contains a spam word and good otherwise.
    A single spam page blocks nothing, but a template made up of spam pages blocks all its URLs.
    """
    spam_pattern = "|".join(rf"\Q{word}\E" for word in spam_words) or "(?!)"
    has_spam = strip_html(col("html").cast("string")).rlike(
        rf"(?i)\b(?:{spam_pattern})\b"
    )
    pages = read_corpus_table(spark, data_dir, "pages")
    classified = classify_urls(
        pages, has_spam, URL_RULES, TreeSettings(min_purity=min_purity)
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "template", "purity"
    )


def quality_scores(
    spark: SparkSession,
    data_dir: str,
    min_score: float = line_quality.MIN_QUALITY,
    max_documents: int = line_quality.MAX_DOCUMENTS,
) -> DataFrame:
    """Score each document by the fraction of its text in high-quality lines.

    The model is trained on at most ``max_documents`` labels. A fifth of all ids are held out.
    """
    docs = _read_documents(spark, data_dir)
    labels = training_labels(spark, data_dir)
    model = line_quality.LineQualityModel.fit(docs, labels, max_documents=max_documents)
    return model.score(docs).select(
        *_prediction_columns(min_score),
        size("lines").alias("n_lines"),
        size(F.filter("lines", lambda line: line.good < 0.5)).alias("n_bad_lines"),
    )


def boilerplate_verdicts(
    spark: SparkSession,
    data_dir: str,
    max_documents: int = boilerplate.MAX_DOCUMENTS,
    min_kept_share: float = boilerplate.MIN_KEPT_RATIO,
) -> DataFrame:
    """Flag documents that are short, repetitive, or mostly boilerplate lines from their source."""
    docs_with_stats = with_text_statistics(_read_documents(spark, data_dir))
    cleaned = boilerplate.remove_frequent_lines(
        docs_with_stats, "source", max_documents, min_kept_share
    )
    return cleaned.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        (~col("base_failed") & ~col("depleted")).alias("kept"),
        "n_lines_removed",
        "kept_share",
    )


def token_counts(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Count the tokens in each document using greedy subword tokenisation.

    ``vocabulary`` is the path to a vocabulary file and defaults to one in ``TOKENIZER_DIR``.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    counts = PieceCounter(read_vocabulary(path)).count(_read_documents(spark, data_dir))
    return counts.select("doc_id", "n_words", "n_tokens", "n_unknown")


def curriculum_mix(
    spark: SparkSession,
    data_dir: str,
    budget: float = curriculum.BUDGET,
    max_epochs: int = curriculum.MAX_EPOCHS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Plan how many times each document is sampled and its positions in the training order."""
    docs = read_corpus_table(spark, data_dir, "documents")
    plan = curriculum.Curriculum(
        docs, budget=budget, max_epochs=max_epochs, seed=seed
    ).plan()
    first_position = get("positions", 0).alias("first_position")
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", first_position
    )


def language_predictions(
    spark: SparkSession, data_dir: str, max_excerpts: int = languages.MAX_EXCERPTS
) -> DataFrame:
    """Predict each document's primary language and count its monolingual spans.

    The model is trained on at most ``max_excerpts`` excerpts. A quarter of all ids are held out.
    """
    docs = _read_documents(spark, data_dir)
    held_out = in_fold("doc_id", 2, n_folds=4)
    model = languages.LanguageModel.fit(docs.filter(~held_out), max_excerpts)
    return model.predict(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        size("spans").alias("n_spans"),
    )


def near_duplicate_groups(
    spark: SparkSession,
    data_dir: str,
    min_similarity: float = jaccard_join.MIN_SIMILARITY,
    shingle_words: int = jaccard_join.SHINGLE_WORDS,
    count_links: bool = False,
) -> DataFrame:
    """Group near-duplicate documents into connected components by shingle set similarity.

    ``count_links`` adds each document's link count, which compares all near-duplicate pairs.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    join = jaccard_join.JaccardJoin(
        docs.select("doc_id", "text"), min_similarity, shingle_words
    )
    return join.groups(count_links).drop("text")


def toxicity_scores(
    spark: SparkSession,
    data_dir: str,
    min_score: float = toxicity.MIN_TOXICITY,
    max_documents: int = toxicity.MAX_DOCUMENTS,
) -> DataFrame:
    """Score each document's toxicity based on its toxic passages.

    The model is trained on at most ``max_documents`` labels. A fifth of all ids are held out.
    """
    docs = _read_documents(spark, data_dir)
    labels = training_labels(spark, data_dir)
    model = toxicity.ToxicityModel.fit(docs, labels, max_documents=max_documents)
    return model.score(docs).select(
        *_prediction_columns(min_score), size("passages").alias("n_passages")
    )


def benchmark_overlap(
    spark: SparkSession,
    data_dir: str,
    window_words: int = decontamination.WINDOW_WORDS,
    min_hit_percent: int = decontamination.MIN_HIT_PERCENT,
) -> DataFrame:
    """Measure each document's benchmark overlap, and count and hash the matched item ids."""
    items = read_corpus_table(spark, data_dir, "benchmark")
    benchmark = decontamination.Benchmark(items, window_words=window_words)
    return benchmark.find(_read_documents(spark, data_dir), min_hit_percent).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def repeated_passages(
    spark: SparkSession, data_dir: str, window_words: int = substring_dedup.WINDOW_WORDS
) -> DataFrame:
    """Count the words each document duplicates from earlier ones, and hash the remaining text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    remaining_text = array_join(split_words("text"), " ")
    return substring_dedup.remove_repeats(docs, window_words).select(
        "doc_id", "n_words", "n_removed", sha2(remaining_text, 256).alias("kept_sha256")
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(read_corpus_table(spark, data_dir, "documents"))


def _prediction_columns(min_score: float) -> list[Column | str]:
    predicted = (col("score") >= min_score).cast("int")
    return [
        "doc_id",
        is_label_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    ]
