"""Materialize large intermediate results to shared storage, and collect small ones with a row limit."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql.functions import count_if
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from driftline.errors import DriftlineError, MetadataTooLargeError
from driftline.sources.files import FileSystem

MAX_METADATA_ROWS = 500_000

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`, which outlives any executor.

    Only a session in local mode may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if sc.master != "local" and not sc.master.startswith("local["):
        raise DriftlineError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="driftline-"))
    return sc.getCheckpointDir()


def output_folder(spark: SparkSession, path: str | None = None) -> str:
    """Return `path`, which must contain no files, or default to a new path under the shared folder."""
    if not path:
        return f"{shared_folder(spark)}/outputs/{uuid.uuid4().hex}"
    fs = FileSystem(spark, path)
    if fs.exists(path) and fs.usage(path)[0]:
        raise DriftlineError(f"the output folder {path} is not empty")
    return path.rstrip("/")


def temporary_folder(spark: SparkSession) -> str:
    """Create a folder under the shared folder that lasts until the application exits."""
    parent = f"{shared_folder(spark)}/temporary"
    return FileSystem(spark, parent).make_temporary_folder(parent)


def materialize(frame: DataFrame) -> DataFrame:
    """Write `frame` to shared storage and read it back.

    This truncates its lineage in a way that survives executor loss. It also gives the planner accurate
    size statistics, so a small result is broadcast and a large one is joined with skew handling.
    """
    path = f"{temporary_folder(frame.sparkSession)}/rows"
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def materialize_counting(frame: DataFrame, condition: Column) -> tuple[DataFrame, int]:
    """Materialize `frame` and count the rows matching `condition` in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        frame.observe(observation, count_if(condition).alias("n"))
    )
    return materialized_df, observation.get["n"]


def materialize_compressed(frame: DataFrame) -> DataFrame:
    """Materialize `frame` with zstd compression and eager shuffle cleanup, for jobs with many large steps."""
    return _write_compressed(frame, temporary_folder(frame.sparkSession))


@contextmanager
def stored_compactly(frame: DataFrame) -> Iterator[DataFrame]:
    """Like `materialize_compressed`, but delete the files on exit. Nothing may read the result after the block."""
    parent = f"{shared_folder(frame.sparkSession)}/temporary"
    with FileSystem(frame.sparkSession, parent).working_folder(parent) as folder:
        yield _write_compressed(frame, folder)


def _write_compressed(frame: DataFrame, folder: str) -> DataFrame:
    spark, path = frame.sparkSession, f"{folder}/rows"
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        frame.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_setting)
    return spark.read.schema(frame.schema).parquet(path)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache `frame` for the duration of the block. Lineage is preserved, so lost partitions are recomputed."""
    try:
        yield frame.persist()
    finally:
        frame.unpersist()


def collect_metadata(
    frame: DataFrame, description: str, max_rows: int = MAX_METADATA_ROWS
) -> list[Row]:
    """Collect a metadata DataFrame, such as a list of columns, to the driver; raise if it exceeds `max_rows`."""
    rows = frame.take(max_rows + 1)
    if len(rows) > max_rows:
        raise MetadataTooLargeError(f"more than {max_rows} {description}")
    return rows


def distinct_values(frame: DataFrame, column_name: str) -> list[Any]:
    """Collect the distinct values of a low-cardinality column, such as a partition column."""
    return [
        value
        for (value,) in collect_metadata(
            frame.select(column_name).distinct(), f"values of {column_name}"
        )
    ]


def create_metadata_df(
    spark: SparkSession, rows: Sequence[dict[str, Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from in-memory rows. The planner knows its size, and it needs no Python worker."""
    struct = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(struct)), struct
    )
