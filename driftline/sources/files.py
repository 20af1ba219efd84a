"""File system utilities that use the Spark session's Hadoop configuration."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import closing, contextmanager
from functools import cached_property
from urllib.parse import unquote

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark treats `path` literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def file_uris(spark: SparkSession, pattern: str) -> list[str]:
    """List the URIs Spark would read for a file, directory or glob, in `_metadata.file_path` format.

    Spark lists them, on the executors if there are many directories, and returns them in one Py4J call.
    """
    try:
        input_files = spark.read.text(pattern)._jdf.inputFiles()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    joined_uris = getattr(spark._jvm, "org.apache.hadoop.util.StringUtils").join(
        " ", input_files
    )
    return [short_uri(uri) for uri in joined_uris.split(" ") if uri]


def short_uri(uri: str) -> str:
    """Normalize `uri` by removing an empty authority, which Spark includes inconsistently."""
    return re.sub(r"^([^/]+:)///", r"\1/", uri)


def exact_paths(uris: Iterable[str]) -> list[str]:
    """Convert URIs to glob-escaped paths so that Spark reads exactly these files."""
    return [escape_glob(unquote(uri)) for uri in sorted(set(uris))]


class FileSystem:
    """A wrapper around the Hadoop file system for `path`: local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._path = self._class("hadoop.fs.Path")
        self._fs = self._path(path).getFileSystem(self._settings)

    def _class(self, name: str) -> JavaClass:
        return getattr(self._spark._jvm, f"org.apache.{name}")

    @cached_property
    def _codecs(self) -> JavaObject:
        return self._class("hadoop.io.compress.CompressionCodecFactory")(self._settings)

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def usage(self, path: str) -> tuple[int, int]:
        """Return the recursive file count and total size in bytes of `path`."""
        summary = self._fs.getContentSummary(self._path(path))
        return summary.getFileCount(), summary.getLength()

    def data_files(self, pattern: str) -> list[str]:
        """List the file paths Spark would read for a file, directory or glob."""
        return [unquote(uri) for uri in file_uris(self._spark, pattern)]

    def folder_names(self, path: str) -> list[str]:
        """List the names of the immediate subdirectories of `path`."""
        return [
            entry.getPath().getName()
            for entry in self._fs.listStatus(self._path(path))
            if entry.isDirectory()
        ]

    def first_line(self, path: str) -> str | None:
        """Read the first non-blank line of a UTF-8 file, decompressing it if needed."""
        hadoop_path = self._path(path)
        codec = self._codecs.getCodec(hadoop_path)
        with closing(self._fs.open(hadoop_path)) as stream:
            reader = self._class("hadoop.util.LineReader")(
                stream if codec is None else codec.createInputStream(stream)
            )
            text = self._class("hadoop.io.Text")()
            with closing(reader):
                while reader.readLine(text):
                    line = text.toString().removeprefix("\N{BYTE ORDER MARK}")
                    if any(character > " " for character in line):
                        return line
        return None

    def publish_line(self, path: str, line: str) -> bool:
        """Atomically create a one-line file. Return False without overwriting if `path` already exists."""
        parent_dir, name = path.rsplit("/", 1)
        temp_path = f"{parent_dir}/.{name}.{uuid.uuid4().hex}"
        with closing(self._fs.create(self._path(temp_path), False)) as stream:
            stream.write(f"{line}\n".encode())
        return self.move(temp_path, path)

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def move(self, source: str, target: str) -> bool:
        """Rename a file or directory. Return False without overwriting if `target` already exists."""
        return not self.exists(target) and self._fs.rename(
            self._path(source), self._path(target)
        )

    def make_temporary_folder(self, parent: str) -> str:
        """Create a temporary directory under `parent` that is deleted when the application exits."""
        temp_dir = f"{parent}/{uuid.uuid4().hex}"
        self.make_folder(temp_dir)
        self._fs.deleteOnExit(self._path(temp_dir))
        return temp_dir

    @contextmanager
    def working_folder(self, parent: str) -> Iterator[str]:
        """Create a temporary directory under `parent` that is deleted when the context exits."""
        temp_dir = self.make_temporary_folder(parent)
        try:
            yield temp_dir
        finally:
            self._fs.delete(self._path(temp_dir), True)
