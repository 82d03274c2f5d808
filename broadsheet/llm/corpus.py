"""Read and fingerprint the tables in a corpus directory."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from broadsheet.functions.hashing import content_digest
from broadsheet.operators.relational import union_all
from broadsheet.sources.dataset import MissingInputError
from broadsheet.sources.output import compute_fingerprint

_FILE_METADATA_COLUMNS = [
    "_metadata.file_path",
    "_metadata.file_size",
    "_metadata.file_modification_time",
]


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``: ``documents``, ``labels``, ``pages`` or ``benchmark``."""
    path = f"{data_dir}/{name}.parquet"
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        raise MissingInputError(
            f"Input table {name} cannot be read from {path}."
        ) from error


def corpus_fingerprint(spark: SparkSession, data_dir: str, *names: str) -> str:
    """Fingerprint the named tables to detect added, rewritten or removed non-empty files.

    Uses only file paths, sizes and modification times, so no document text is read.
    """
    tables = (
        read_corpus_table(spark, data_dir, name).select(_FILE_METADATA_COLUMNS)
        for name in names
    )
    files = union_all(tables).distinct()
    return compute_fingerprint(files.agg(content_digest(*files.columns)).first()[0])


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a file scan if its partitions would use at most half of the available cores."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n_cores) if 2 * df.rdd.getNumPartitions() <= n_cores else df
