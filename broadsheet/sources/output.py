"""Versioned output tables that stay consistent when a job is interrupted or rerun.

Each write goes to a new numbered folder, ``<table>/v00000003-<tag>``, and is committed once Spark
writes its ``_SUCCESS`` marker. Readers therefore only see complete versions, and a job can read
the table it is replacing. The tag identifies a version's inputs, which lets a rerun skip completed
work. Cleanup of old versions is left to the storage retention policy.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Callable, Iterator
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from broadsheet.session import new_scratch_path
from broadsheet.sources.folders import Folder

_VERSION_NAME_PATTERN = re.compile(r"v(?P<number>\d{8})(?:-(?P<tag>.+))?")
_SUCCESS_MARKER_OPTION = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
_METADATA_FILE = "_notes.json"
# Metadata key that marks a version as a single batch of an incremental table.
BATCH_METADATA_KEY = "batch_of"


def compute_fingerprint(*inputs: object) -> str:
    """Return a short hash of the settings and input digests that determine a result."""
    return hashlib.sha256(repr(inputs).encode()).hexdigest()[:16]


class Version(NamedTuple):
    """A table version produced by a single write."""

    name: str
    number: int
    tag: str
    path: str


class Table:
    """A single-writer table stored as immutable versions."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path
        self._folder = Folder(spark, path)
        self._known: list[Version] | None = None

    def attempts(self) -> list[Version]:
        """Return all versions, including uncommitted ones, oldest first.

        The listing is cached once this instance writes, as it is assumed to be the only writer.
        """
        if self._known is not None:
            return self._known
        matches = filter(
            None, map(_VERSION_NAME_PATTERN.fullmatch, self._folder.names())
        )
        return [
            self._version(int(match["number"]), match["tag"] or "") for match in matches
        ]

    def _version(self, number: int, tag: str) -> Version:
        name = f"v{number:08d}-{tag}" if tag else f"v{number:08d}"
        return Version(name, number, tag, f"{self._folder.path}/{name}")

    def is_finished(self, version: Version) -> bool:
        """Return whether a version has been committed."""
        return self._folder.has(f"{version.name}/_SUCCESS")

    def versions(self, tag: str | None = None) -> Iterator[Version]:
        """Yield committed versions, newest first, optionally filtered by ``tag``."""
        for version in reversed(self.attempts()):
            if tag in (None, version.tag) and self.is_finished(version):
                yield version

    def latest(self, tag: str | None = None) -> Version | None:
        """Return the latest committed version, if any, optionally filtered by ``tag``."""
        return next(self.versions(tag), None)

    def is_current(self, tag: str) -> bool:
        """Return whether the latest committed version has this ``tag``."""
        latest_version = self.latest()
        return latest_version is not None and latest_version.tag == tag

    def save(
        self, writer: DataFrameWriter, tag: str = "", metadata: Any = None
    ) -> Version:
        """Write a new version with a configured writer, plus an optional JSON ``metadata`` file."""
        self._known = self.attempts()
        version = self._version(self._known[-1].number + 1 if self._known else 1, tag)
        self._known.append(version)
        if metadata is not None:
            self._folder.create_text(
                f"{version.name}/{_METADATA_FILE}", json.dumps(metadata)
            )
            writer = writer.mode("append")
        writer.option(_SUCCESS_MARKER_OPTION, "true").save(version.path)
        return version

    def notes(self, version: Version) -> Any:
        """Return the metadata saved with a version, if any."""
        name = f"{version.name}/{_METADATA_FILE}"
        return (
            json.loads(self._folder.read_text(name)) if self._folder.has(name) else None
        )

    def publish(self, df: DataFrame, tag: str = "", metadata: Any = None) -> DataFrame:
        """Write ``df`` as a new Parquet version and read it back."""
        version = self.save(df.write.format("parquet"), tag, metadata)
        return self.spark.read.schema(df.schema).parquet(version.path)

    def reuse(self, tag: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Read the latest version if it has this ``tag``; otherwise publish ``build()``."""
        return self.read() if self.is_current(tag) else self.publish(build(), tag)

    def read(self) -> DataFrame:
        """Read the latest committed Parquet version, failing if the table is incremental."""
        version = self.latest()
        if version is None:
            raise FileNotFoundError(
                f"Nothing has been published in {self._folder.path}."
            )
        if BATCH_METADATA_KEY in (self.notes(version) or {}):
            raise ValueError(
                f"{self.path} is kept in batches; use incremental.read_batches."
            )
        return self.spark.read.parquet(version.path)


class Output:
    """A job's output folder. Defaults to a new path in the shared scratch folder."""

    def __init__(self, spark: SparkSession, path: str | None = None) -> None:
        self.spark = spark
        self.path = (path or new_scratch_path(spark)).rstrip("/")

    def table(self, name: str) -> Table:
        """Return a handle to the named table, which may not exist yet."""
        return Table(self.spark, f"{self.path}/{name}")

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Replace the named table's contents with ``df`` and read it back."""
        return self.table(name).publish(df)

    def read(self, name: str) -> DataFrame:
        """Read the current rows of a published table."""
        return self.table(name).read()
