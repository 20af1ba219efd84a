"""A versioned Parquet table with atomic commits.

Spark writes each change to a new folder, and a small manifest file then lists the active folders:

    <path>/data/segment=<id>/[<partition>=<value>/]*.parquet
    <path>/versions/<number>.json

A failed write never appears in a manifest, so it is invisible to readers and safe to retry. Files are
never overwritten or deleted, so a job can read the table it is replacing.

Only one writer is supported at a time, enforced by optimistic concurrency control. Each write has a base version,
`after` (by default the latest when the write began), and raises `TableError` if another version has been committed
since. A read-modify-write caller should pass the version it read.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Mapping
from dataclasses import asdict, dataclass, field
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from driftline.errors import TableError
from driftline.sources.files import FileSystem, escape_glob

PartitionValue = str | int


@dataclass(frozen=True)
class Segment:
    """Staged rows that become part of the table only when committed."""

    folders: list[str]
    schema: StructType
    n_rows: int


@dataclass(frozen=True)
class Version:
    """Metadata for one snapshot of the table."""

    number: int = 0
    schema: dict[str, Any] | None = None
    folders: list[str] = field(default_factory=list)
    properties: dict[str, Any] = field(default_factory=dict)


class VersionedTable:
    """A versioned table at `path`, optionally partitioned by a column of integers or non-empty strings."""

    def __init__(
        self, spark: SparkSession, path: str, partition_by: str | None = None
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.partition_by = partition_by
        self._data = f"{self.path}/data"
        self._files = FileSystem(spark, self.path)
        self._last_seen = Version()

    def version(self) -> Version:
        """Return the latest version, or version 0 if nothing has been committed.

        Version numbers are contiguous, so an exponential search finds it with few existence checks.
        """
        number, step = self._last_seen.number, 1
        while step:
            if self._files.exists(self._version_file(number + step)):
                number, step = number + step, step * 2
            else:
                step //= 2
        if number != self._last_seen.number:
            self._last_seen = Version(
                **json.loads(self._files.first_line(self._version_file(number)))
            )
        return self._last_seen

    def exists(self) -> bool:
        return self.version().number > 0

    def properties(self) -> dict[str, Any]:
        """Return the table properties committed with the data, such as a stream's progress."""
        return self.version().properties

    def read(self) -> DataFrame:
        """Read the latest snapshot. Later commits do not affect the returned DataFrame."""
        version = self.version()
        if version.schema is None:
            raise TableError(f"no table has been published at {self.path}")
        reader = self.spark.read.schema(StructType.fromJson(version.schema)).option(
            "basePath", self._data
        )
        return reader.parquet(
            *(escape_glob(f"{self._data}/{folder}") for folder in version.folders)
        ).drop("segment")

    def append(
        self,
        df: DataFrame,
        properties: Mapping[str, Any] | None = None,
        after: int | None = None,
    ) -> int:
        """Append `df` and return the number of rows written. New columns read as null in existing rows."""
        return self._change(df, after, properties=properties)

    def replace(
        self,
        df: DataFrame,
        properties: Mapping[str, Any] | None = None,
        after: int | None = None,
    ) -> int:
        """Replace the table's contents with `df` and return the number of rows written."""
        return self._change(df, after, replace_all=True, properties=properties)

    def replace_partitions(
        self,
        df: DataFrame,
        partitions: Iterable[PartitionValue],
        properties: Mapping[str, Any] | None = None,
        after: int | None = None,
    ) -> int:
        """Remove the existing rows in `partitions`, append `df` and return the number of rows written."""
        return self._change(df, after, withdraw=partitions, properties=properties)

    def _change(self, df: DataFrame, after: int | None, **options: Any) -> int:
        after = self.version().number if after is None else after
        return self.publish(self.stage(df), after=after, **options)

    def stage(self, df: DataFrame) -> Segment:
        """Write `df` to a new segment without making it visible to readers."""
        name = f"segment=s{uuid.uuid4().hex}"
        observation = Observation()
        df.observe(observation, count("*").alias("n")).write.parquet(
            f"{self._data}/{name}", partitionBy=self.partition_by
        )
        return Segment(self._folders_of(name), df.schema, observation.get["n"])

    def publish(
        self,
        segment: Segment,
        *,
        after: int,
        withdraw: Iterable[PartitionValue] = (),
        replace_all: bool = False,
        properties: Mapping[str, Any] | None = None,
    ) -> int:
        """Atomically commit a staged segment, remove the rows it replaces and update the table properties."""
        current = self.version()
        retained_folders = []
        schema = segment.schema
        if current.number != after:
            raise TableError(
                f"another writer published version {current.number} of {self.path}"
            )
        if current.schema is not None and not replace_all:
            removed = {f"{self.partition_by}={value}" for value in withdraw}
            retained_folders = [
                folder
                for folder in current.folders
                if unquote(folder.partition("/")[2]) not in removed
            ]
            schema = _merge_schemas(StructType.fromJson(current.schema), schema)
        merged_properties = {**current.properties, **(properties or {})}
        new_version = Version(
            after + 1,
            schema.jsonValue(),
            retained_folders + segment.folders,
            merged_properties,
        )
        if not self._files.publish_line(
            self._version_file(new_version.number), json.dumps(asdict(new_version))
        ):
            raise TableError(
                f"another writer published version {new_version.number} of {self.path}"
            )
        return segment.n_rows

    def unused_folders(self) -> list[str]:
        """List folders left by replaced data and failed writes. They are safe to delete while no job is running."""
        used = set(self.version().folders)
        partly_used = {folder.partition("/")[0] for folder in used} - used
        on_disk = set(self._files.folder_names(self._data)) - partly_used
        for segment in partly_used:
            on_disk.update(
                f"{segment}/{name}"
                for name in self._files.folder_names(f"{self._data}/{segment}")
            )
        return sorted(f"{self._data}/{folder}" for folder in on_disk - used)

    def _folders_of(self, segment: str) -> list[str]:
        if self.partition_by is None:
            return [segment]
        names = self._files.folder_names(f"{self._data}/{segment}")
        return [
            f"{segment}/{name}"
            for name in names
            if name.startswith(f"{self.partition_by}=")
        ]

    def _version_file(self, number: int) -> str:
        return f"{self.path}/versions/{number:012d}.json"


def _merge_schemas(existing: StructType, incoming: StructType) -> StructType:
    """Append new columns to the existing schema; raise `TableError` if a column's type changes."""
    existing_types = {
        column.name.lower(): column.dataType.simpleString() for column in existing
    }
    for column in incoming:
        incoming_type = column.dataType.simpleString()
        if existing_types.get(column.name.lower(), incoming_type) != incoming_type:
            raise TableError(
                f"column {column.name} is {existing_types[column.name.lower()]}, not {incoming_type}"
            )
    return StructType(
        [
            *existing,
            *(
                column
                for column in incoming
                if column.name.lower() not in existing_types
            ),
        ]
    )
