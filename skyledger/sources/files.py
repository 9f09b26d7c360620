"""Utilities for directories and small files on any Hadoop-compatible file system."""

from __future__ import annotations

import re
import uuid
from fnmatch import fnmatchcase

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators.frames import create_literal_df


def literal_path(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def is_hidden(name: str) -> bool:
    """Return whether Spark's readers skip files with this name."""
    return name.startswith((".", "_"))


def list_folder(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """List the ``file_name`` and ``path`` of matching directory entries without opening them."""
    fs = FileSystem(spark, folder)
    if not fs.is_folder(folder):
        raise FileNotFoundError(f"No such folder: {folder}")
    names = [name for name in fs.names(folder) if fnmatchcase(name, pattern)]
    return create_literal_df(
        spark,
        [(name, f"{folder}/{name}") for name in names],
        "file_name string, path string",
    )


class FileSystem:
    """Hadoop FileSystem wrapper for file operations that Spark's readers and writers lack."""

    def __init__(self, spark: SparkSession, location: str):
        self._hadoop = spark._jvm.org.apache.hadoop
        self._path = self._hadoop.fs.Path
        self._to_paths = self._hadoop.fs.FileUtil.stat2Paths
        self._to_sequence = spark._jvm.scala.Predef.genericWrapArray
        self._settings = spark._jsc.hadoopConfiguration()
        self._system = self._path(location).getFileSystem(self._settings)

    def names(self, folder: str) -> list[str]:
        """Return the sorted entry names of a directory, or an empty list if it does not exist."""
        path = self._path(folder)
        if not self._system.exists(path):
            return []
        # Concatenate in the JVM, since fetching entries individually takes several Py4J calls each.
        joined = self._to_sequence(
            self._to_paths(self._system.listStatus(path))
        ).mkString("\0")
        return sorted(entry.rpartition("/")[2] for entry in joined.split("\0") if entry)

    def is_folder(self, path: str) -> bool:
        """Return whether the path exists and is a directory."""
        return self._system.isDirectory(self._path(path))

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files in a directory."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, as Spark reports it for a file."""
        return self._system.makeQualified(self._path(path)).toString()

    def head(self, path: str, n_bytes: int) -> bytes:
        """Read the first ``n_bytes`` of a file, decompressing according to its extension."""
        file = self._path(path)
        codec = self._hadoop.io.compress.CompressionCodecFactory(
            self._settings
        ).getCodec(file)
        stream = self._system.open(file)
        try:
            stream = codec.createInputStream(stream) if codec else stream
            return stream.readNBytes(n_bytes)
        finally:
            stream.close()

    def copy(self, path: str, new_path: str) -> None:
        """Copy a file, possibly across file systems. The destination must not exist."""
        source = self._path(path)
        target = self._path(new_path)
        target_fs = target.getFileSystem(self._settings)
        self._hadoop.fs.FileUtil.copy(
            self._system, source, target_fs, target, False, False, self._settings
        )

    def make_folder(self, folder: str) -> None:
        """Create a directory and its parents if they do not exist."""
        self._system.mkdirs(self._path(folder))

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._system.open(self._path(path))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def publish_text(self, folder: str, name: str, text: str) -> None:
        """Create a small file atomically, so readers never see a partial write."""
        temp_path = f"{folder}/_{uuid.uuid4().hex}"
        stream = self._system.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_path, f"{folder}/{name}")

    def rename(self, path: str, new_path: str) -> None:
        """Rename a file. The destination must not exist."""
        target = self._path(new_path)
        if self._system.exists(target):
            raise FileExistsError(new_path)
        if not self._system.rename(self._path(path), target):
            raise OSError(f"Could not rename {path} to {new_path}")
