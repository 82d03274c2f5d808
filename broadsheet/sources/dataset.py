"""Read a site's input tables from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from broadsheet.frames import collect_bounded
from broadsheet.schemas import TABLE_SCHEMAS
from broadsheet.sources.output import Output

MAX_STOP_WORDS = 100_000


class MissingInputError(ValueError):
    """Raised when an input table or a required column is missing."""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table and cast it to its declared schema.

    Prefer a table published in ``data_dir``, falling back to ``<data_dir>/<name>.parquet``.
    NaN is converted to null, because Spark would count it and propagate it through sum and max.
    """
    published = Output(spark, str(data_dir)).table(name)
    path = f"{data_dir}/{name}.parquet"
    try:
        df = published.read() if published.latest() else spark.read.parquet(path)
    except AnalysisException as error:
        raise MissingInputError(
            f"Input table {name} cannot be read from {path}."
        ) from error
    missing = [column for column in TABLE_SCHEMAS[name] if column not in df.columns]
    if missing:
        raise MissingInputError(
            f"Input table {name} lacks the columns: {', '.join(missing)}."
        )
    return df.selectExpr(
        *[
            _build_cast_expr(column, dtype)
            for column, dtype in TABLE_SCHEMAS[name].items()
        ]
    )


def _build_cast_expr(column: str, dtype: str) -> str:
    expr = f"CAST({column} AS {dtype})"
    return (
        f"nanvl({expr}, NULL) AS {column}"
        if dtype == "double"
        else f"{expr} AS {column}"
    )


class Dataset:
    """Access to a data folder's tables by name. Each table is loaded and validated once."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark = spark
        self._data_dir = data_dir
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        self.require(name)
        return self._opened[name]

    def require(self, *names: str) -> None:
        """Load tables up front so that a long job fails fast if one is missing."""
        for name in names:
            if name not in self._opened:
                self._opened[name] = read_table(self.spark, self._data_dir, name)

    @property
    def catalogue(self) -> DataFrame:
        """Articles deduplicated by ``document_id``; rows that share an id are duplicates."""
        return self["articles"].dropDuplicates(["document_id"])

    @property
    def requests(self) -> DataFrame:
        """Recommendation requests deduplicated by ``request_id`` to remove retries."""
        return self["rec_requests"].dropDuplicates(["request_id"])

    @property
    def stop_words(self) -> list[str]:
        """The language's distinct stop words, sorted."""
        words = collect_bounded(self["stop_words"], MAX_STOP_WORDS, "stop words")
        return sorted(set(words["word"].drop_null().to_pylist()))
