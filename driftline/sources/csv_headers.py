"""Read the header lines of any number of CSV files on the executors, scanning only the start of each file."""

from __future__ import annotations

from collections.abc import Collection, Iterable
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from driftline.errors import UnreadableBatchError
from driftline.sources.files import FileSystem, exact_paths, file_uris

# A file's first non-blank line, None if it has none, or the error if it is unreadable.
Header = str | None | UnreadableBatchError

# The huge partition size prevents file splitting, and the huge open cost prevents packing files into one task.
_ONE_FILE_PER_TASK = {
    "spark.sql.files.maxPartitionBytes": "1024t",
    "spark.sql.files.openCostInBytes": "1024t",
}


def list_batch_files(spark: SparkSession, path: str) -> list[str]:
    """Return the URIs of a batch's files."""
    try:
        uris = file_uris(spark, path)
    except Py4JJavaError as error:
        raise UnreadableBatchError(error.java_exception.toString()) from error
    if not uris:
        raise UnreadableBatchError(f"no files at {path}")
    return uris


def read_headers(spark: SparkSession, uris: Collection[str]) -> dict[str, Header]:
    """Read each file's header. A corrupt or missing file does not affect the others."""
    if not uris:
        return {}
    reader = _session_with_one_file_per_task(spark).read.options(
        ignoreCorruptFiles=True, ignoreMissingFiles=True
    )
    lines = reader.text(exact_paths(uris)).filter(col("value").rlike(r"[^\x00-\x20]"))
    headers = dict(
        _first_row_per_partition(lines.select("_metadata.file_path", "value")).collect()
    )
    return {
        uri: (
            headers[uri]
            if uri in headers
            else _check_empty_or_unreadable(spark, unquote(uri))
        )
        for uri in uris
    }


def shared_header(headers: Iterable[Header]) -> str | None:
    """The one header of a batch's files. Empty files do not count; unreadable ones and different headers are errors."""
    distinct_headers = set(headers) - {None}
    for header in distinct_headers:
        if isinstance(header, UnreadableBatchError):
            raise header
    if len(distinct_headers) > 1:
        raise UnreadableBatchError(
            f"files have different headers: {min(distinct_headers)!r} and {max(distinct_headers)!r}"
        )
    return min(distinct_headers, default=None)


def _session_with_one_file_per_task(spark: SparkSession) -> SparkSession:
    session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    session.conf.unset("spark.sql.files.maxPartitionNum")
    for key, value in _ONE_FILE_PER_TASK.items():
        session.conf.set(key, value)
    return session


def _first_row_per_partition(df: DataFrame) -> DataFrame:
    """Apply the LocalLimit of `limit(1)` without its GlobalLimit, so each task stops after its first row."""
    spark = df.sparkSession
    local_limit_plan = df.limit(1)._jdf.queryExecution().analyzed().child()
    dataset_class = getattr(spark._jvm, "org.apache.spark.sql.classic.Dataset")
    return DataFrame(
        dataset_class.ofRows(spark._jsparkSession, local_limit_plan), spark
    )


def _check_empty_or_unreadable(spark: SparkSession, path: str) -> Header:
    """Check whether a file that returned no lines is empty or unreadable, which the scan cannot distinguish."""
    try:
        return FileSystem(spark, path).first_line(path)
    except Py4JJavaError as error:
        return UnreadableBatchError(f"{path}: {error.java_exception.toString()}")
