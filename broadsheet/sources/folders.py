"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession

# File names that Spark's file sources skip, and the subset that only ever holds metadata.
_HIDDEN_FILE_GLOB = "{_*,.*,*._COPYING_}"
_METADATA_FILE_PATTERN = re.compile(r"_SUCCESS|\..*\.crc")


class HiddenFileError(ValueError):
    """Raised when an input folder contains files that Spark would skip because of their names."""


class Folder:
    """A folder on local disk, HDFS or an object store. No method deletes or overwrites files."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._io_utils = getattr(spark._jvm, "org.apache.commons.io.IOUtils")
        self._name_filter = getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")
        self._root = self._hadoop_path(self.path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def url_path(self) -> str:
        """Return the absolute, percent-encoded path as it appears in file metadata columns."""
        return self._files.makeQualified(self._root).toUri().getRawPath()

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self._files.exists(self._root):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._root)
        )

    def refuse_hidden_files(self) -> None:
        """Raise ``HiddenFileError`` listing any non-empty data files that Spark would skip."""
        if not self._files.exists(self._root):
            return
        entries = self._files.listStatus(
            self._root, self._name_filter(_HIDDEN_FILE_GLOB)
        )
        names = [
            file.getPath().getName()
            for file in entries
            if file.isFile() and file.getLen()
        ]
        # Spark treats a name like _a=b as a partition and does not skip it.
        hidden = [name for name in names if not (name.startswith("_") and "=" in name)]
        if skipped := sorted(
            name for name in hidden if not _METADATA_FILE_PATTERN.fullmatch(name)
        ):
            raise HiddenFileError(
                f"Spark cannot read these files of {self.path}; rename them: {', '.join(skipped)}."
            )

    def has(self, name: str) -> bool:
        """Return whether a file or folder exists at this relative path."""
        return self._files.exists(self._hadoop_path(self._root, name))

    def create_text(self, name: str, text: str) -> None:
        """Create a small text file, failing if it already exists."""
        stream = self._files.create(self._hadoop_path(self._root, name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 text file."""
        stream = self._files.open(self._hadoop_path(self._root, name))
        try:
            return self._io_utils.toString(stream, "UTF-8")
        finally:
            stream.close()
