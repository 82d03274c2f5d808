"""Write a stream to a table with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, sha2, struct, to_json, unhex
from pyspark.sql.streaming import StreamingQuery

from broadsheet.frames import extend_schema
from broadsheet.sources.incremental import AppendTable


def preaggregate_counts(stream: DataFrame) -> DataFrame:
    """Collapse identical rows within each Arrow batch into one row with an ``n_rows`` count.

    This reduces hot-key skew before a shuffle. Unlike a streaming aggregation, it is stateless.
    """

    def count_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            counts = groups.aggregate([([], "count_all")])
            yield from counts.rename_columns(
                [*batch.schema.names, "n_rows"]
            ).to_batches()

    return stream.mapInArrow(count_rows, extend_schema(stream, "n_rows bigint"))


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row in the first batch that contains it, dropping all later duplicates.

    There is no watermark. The state store holds only a 32-byte digest of each row.
    """
    # Adding zero normalizes -0.0 to 0.0 so that equal values have the same digest.
    values = [
        col(name) + 0.0 if dtype == "double" else name for name, dtype in stream.dtypes
    ]
    digest = unhex(sha2(to_json(struct(*values)), 256))
    hashed_df = preaggregate_counts(stream).withColumn("_digest", digest)
    return hashed_df.dropDuplicates(["_digest"]).select(*stream.columns)


@dataclass(frozen=True)
class StreamingTableWriter:
    """Writes a stream to a table, checkpointing offsets and state under the table's path.

    ``prepare`` maps a micro-batch and its name to the rows to write. It may first write to other
    tables under the same batch name; the batch is committed once it is written to ``table``.
    """

    stream: DataFrame
    table: AppendTable
    prepare: Callable[[DataFrame, str], DataFrame] | None = None

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Trigger at an ``interval`` such as '1 minute', or process available data and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.stream.writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.table.path}/stream_checkpoint")
            .trigger(**trigger)
            .foreachBatch(self._apply)
            .start()
        )

    def catch_up(self) -> DataFrame:
        """Process all available data and return the table's rows."""
        self.start().awaitTermination()
        return self.table.read()

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        name = f"batch-{batch_id}"
        if self.table.has(name):
            # Spark only commits state when a batch is evaluated, so consume replayed batches too.
            batch_df.write.format("noop").mode("append").save()
        else:
            # Stateful streams disable adaptive query execution, but the per-batch joins need it.
            batch_df.sparkSession.conf.set("spark.sql.adaptive.enabled", "true")
            self.table.write(
                self.prepare(batch_df, name) if self.prepare else batch_df, name
            )
