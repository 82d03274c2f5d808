"""Train/holdout splitting and sampling of labelled documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32

from broadsheet.functions.hashing import seeded_hash
from broadsheet.llm.corpus import read_corpus_table
from broadsheet.llm.rows import text_of


def in_fold(doc_id: Column | str, fold: int, n_folds: int) -> Column:
    """Return whether the id string's CRC-32 modulo ``n_folds`` equals ``fold``; false for null."""
    doc_id = col(doc_id) if isinstance(doc_id, str) else doc_id
    return (crc32(doc_id.cast("string").cast("binary")) % n_folds).eqNullSafe(fold)


def is_label_held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% holdout set reserved for model evaluation."""
    return in_fold("doc_id", 0, n_folds=5)


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels from a corpus directory, excluding the holdout set."""
    return read_corpus_table(spark, data_dir, "labels").filter(~is_label_held_out())


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, label_col: str, max_documents: int, seed: int
) -> DataFrame:
    """Return ``text`` and ``label`` for a seeded sample of up to ``max_documents`` labelled ids.

    ``labels`` must contain ``doc_id`` and the column named by ``label_col``. Labels other than 0
    and 1 are ignored, as are ids with conflicting labels.
    """
    label = col(label_col).cast("int")
    labels_by_doc = labels.filter(label.isin(0, 1)).groupBy(
        col("doc_id").cast("bigint").alias("doc_id")
    )
    consistent_labels = labels_by_doc.agg(
        F.min(label).alias("label"), F.max(label).alias("highest")
    ).filter(col("doc_id").isNotNull() & (col("label") == col("highest")))
    sampled_labels = consistent_labels.orderBy(
        seeded_hash(seed, "labelled", "doc_id")
    ).limit(max_documents)
    texts = docs.select(col("doc_id").cast("bigint"), text_of().alias("text"))
    return texts.join(broadcast(sampled_labels), "doc_id").select("text", "label")
