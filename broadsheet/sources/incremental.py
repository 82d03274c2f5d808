"""Incremental append and upsert tables that avoid a full rewrite for each batch."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Mapping, Sequence
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from broadsheet.frames import materialize, create_small_df
from broadsheet.operators.relational import (
    broadcast_if_small,
    anti_join,
    flag_matching,
    last_per_key,
    lookup,
    union_all,
)
from broadsheet.schemas import to_ddl
from broadsheet.sources.output import BATCH_METADATA_KEY, Table, Version

MAX_BATCHES = 16

_SNAPSHOT_TAG = "snapshot"
_MERGED_TAG = re.compile(r"merged-(?P<tier>\d+)-from-(?P<first>\d+)")


class _CompactedPart(NamedTuple):
    """A version covering all versions from number ``first`` to itself, compacted ``tier`` times."""

    version: Version
    tier: int
    first: int

    @classmethod
    def of(cls, version: Version) -> _CompactedPart:
        if tag_match := _MERGED_TAG.fullmatch(version.tag):
            return cls(version, int(tag_match["tier"]), int(tag_match["first"]))
        return cls(version, 0, version.number)


class AppendTable:
    """An append-only table with tiered compaction.

    Every ``max_batches`` batches are compacted into one part, every ``max_batches`` such parts into
    a larger one, and so on. Both the number of folders to read and the write amplification
    therefore grow logarithmically with the number of batches.
    """

    keys: Sequence[str] = ()

    def __init__(
        self, table: Table, fields: Mapping[str, str], max_batches: int = MAX_BATCHES
    ) -> None:
        if max_batches < 2:
            raise ValueError("It takes at least two batches to merge.")
        self.path = table.path
        self._table = table
        self._fields = fields
        self._max_batches = max_batches

    def has(self, batch_name: str) -> bool:
        """Return whether the named batch has been committed."""
        return self._table.latest(batch_name) is not None

    def write(self, df: DataFrame, batch_name: str = "") -> DataFrame:
        """Write one batch and return its stored rows. Writing a named batch is idempotent."""
        version = self._table.latest(batch_name) if batch_name else None
        version = version or self._save(df, batch_name)
        self._compact()
        return self._rows_of([version])

    def read(self) -> DataFrame:
        """Return the table's current rows."""
        return self._rows_of([part.version for part in self._parts()])

    def _parts(self) -> Iterator[_CompactedPart]:
        """Yield the committed parts not superseded by a later compaction, newest first."""
        min_covered = math.inf
        for version in reversed(self._table.attempts()):
            if version.number < min_covered and self._table.is_finished(version):
                part = _CompactedPart.of(version)
                min_covered = part.first
                yield part

    def _compact(self) -> None:
        tier, latest_parts = next(groupby(self._parts(), lambda part: part.tier))
        parts = list(latest_parts)
        if len(parts) >= self._max_batches:
            compacted_df = self._rows_of([part.version for part in parts]).hint(
                "rebalance"
            )
            self._save(compacted_df, f"merged-{tier + 1}-from-{parts[-1].first}")
            self._compact()

    def _save(self, df: DataFrame, tag: str) -> Version:
        typed_df = df.select(
            *[col(name).cast(dtype) for name, dtype in self._fields.items()]
        )
        metadata = {"fields": dict(self._fields), "keys": list(self.keys)}
        return self._table.save(
            typed_df.write.format("parquet"), tag, {BATCH_METADATA_KEY: metadata}
        )

    def _rows_of(self, versions: Sequence[Version]) -> DataFrame:
        spark = self._table.spark
        schema = to_ddl(self._fields)
        if not versions:
            return create_small_df(spark, [], schema)
        return spark.read.schema(schema).parquet(
            *[version.path for version in versions]
        )


class UpsertTable(AppendTable):
    """A merge-on-read table that upserts each batch by key, using null-safe equality.

    Keys must be unique within a batch. The table is stored as a snapshot plus subsequent batches.
    Reads merge the batches with the snapshot, and every ``max_batches`` batches they are compacted
    into a new snapshot.
    """

    def __init__(
        self,
        table: Table,
        fields: Mapping[str, str],
        keys: Sequence[str],
        max_batches: int = MAX_BATCHES,
    ) -> None:
        super().__init__(table, fields, max_batches)
        self.keys = list(keys)

    def seed(self, df: DataFrame) -> None:
        """Write ``df`` as the initial snapshot unless the table exists. Keys must be unique."""
        if self._table.latest() is None:
            self._save(df, _SNAPSHOT_TAG)

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        snapshot, batches = self._layers()
        if not batches:
            return self._rows_of(snapshot)
        changes = (
            self._rows_of(batches)
            if len(batches) == 1
            else self._newest_rows_of(batches)
        )
        unchanged = anti_join(
            self._rows_of(snapshot), changes, self.keys, match_nulls=True
        )
        return unchanged.unionByName(changes)

    def _compact(self) -> None:
        if len(self._layers()[1]) >= self._max_batches:
            self._save(self.read(), _SNAPSHOT_TAG)

    def _layers(self) -> tuple[list[Version], list[Version]]:
        batches = []
        for version in self._table.versions():
            if version.tag == _SNAPSHOT_TAG:
                return [version], batches
            batches.append(version)
        return [], batches

    def _newest_rows_of(self, batches: Sequence[Version]) -> DataFrame:
        changes = union_all(
            self._rows_of([batch]).withColumn("_batch", lit(batch.number))
            for batch in batches
        )
        return last_per_key(changes, self.keys, "_batch").drop("_batch")


def read_batches(table: Table) -> DataFrame:
    """Read all current rows of an append, upsert or full-refresh table."""
    latest_version = table.latest()
    metadata = (latest_version and table.notes(latest_version) or {}).get(
        BATCH_METADATA_KEY
    )
    if metadata is None:
        return table.read()
    if metadata["keys"]:
        return UpsertTable(table, **metadata).read()
    return AppendTable(table, metadata["fields"]).read()


def merge_delivery(
    target: UpsertTable, stored: DataFrame, delivered: DataFrame
) -> DataFrame:
    """Upsert ``delivered`` into ``target``, seeded from ``stored`` if new, and return its rows.

    The ``outcome`` column records the last operation on each row: 'kept' (unchanged since seeding),
    'inserted' or 'updated'.
    """
    target.seed(stored.withColumn("outcome", lit("kept")))
    delivered = materialize(delivered)
    delivered_keys = broadcast_if_small(delivered.select(*target.keys))
    matched_df = lookup(
        target.read(), delivered_keys, target.keys, "left_semi", match_nulls=True
    )
    flagged_df = flag_matching(
        delivered, matched_df, target.keys, "_known", match_nulls=True
    )
    outcome = when(col("_known"), "updated").otherwise("inserted")
    target.write(flagged_df.withColumn("outcome", outcome))
    return target.read()
