"""Build an ordered training corpus from raw documents: filter, deduplicate, decontaminate and mix.

Each stage consumes the previous stage's output. All but the last preserve the input columns,
including any extra ones, and empty input produces empty output.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from broadsheet.llm.corpus import (
    corpus_fingerprint,
    ensure_parallelism,
    read_corpus_table,
)
from broadsheet.llm.curriculum import Curriculum
from broadsheet.llm.decontamination import Benchmark
from broadsheet.llm.jaccard_join import JaccardJoin
from broadsheet.llm.line_quality import LineQualityModel
from broadsheet.llm.samples import training_labels
from broadsheet.llm.substring_dedup import keep_first_occurrences
from broadsheet.sources.output import Output, compute_fingerprint


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a line quality model trained on the labelled data in ``sf_dir``.

    Null texts and texts with no words are dropped too. Only the text is scored, so duplicate rows
    get the same result.
    """
    labelled = read_corpus_table(spark, sf_dir, "documents")
    return LineQualityModel.fit(labelled, training_labels(spark, sf_dir)).keep_good(
        docs
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each group of near duplicates.

    Duplicate rows collapse to one. A text that is null or has no words forms its own group.
    """
    return JaccardJoin(docs).one_per_group()


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that also occur in a document with a smaller id, and recompute ``n_chars``.

    Documents that lose all their words are dropped; texts that were null or had no words are
    unchanged. Null ids sort last, and rows sharing an id are not deduplicated against each other.
    """
    return keep_first_occurrences(docs).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps the benchmark in ``sf_dir``.

    Null texts and texts with no words are kept. Only the text is compared, so duplicate rows get
    the same result.
    """
    return Benchmark(read_corpus_table(spark, sf_dir, "benchmark")).drop_contaminated(
        docs
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return documents in training order, one row per occurrence, with size, epoch and position.

    Null texts and texts with no words are excluded. A null source is treated as a separate source,
    and duplicate rows as separate documents.
    """
    return Curriculum(docs).training_order()


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("jaccard_join", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's output.

    Each stage is written as Parquet under its name in ``output_dir`` (by default, in the shared
    scratch folder) and read back for the next. The final table's files are in training order.

    A rerun with the same ``output_dir`` resumes after the last completed stage, unless the input
    files or the stage names up to that point have changed.
    """
    output = Output(spark, output_dir)
    tag = (
        corpus_fingerprint(spark, sf_dir, "documents", "labels", "benchmark")
        if output_dir
        else ""
    )
    docs = ensure_parallelism(read_corpus_table(spark, sf_dir, "documents"))
    for name, stage in STAGES:
        tag = compute_fingerprint(tag, name)
        docs = output.table(name).reuse(tag, partial(stage, spark, docs, sf_dir))
    return docs
