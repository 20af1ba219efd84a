"""A merge-on-read table, whose write cost depends only on the size of the change."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from driftline.sources.versioned_table import VersionedTable


class MergingTable:
    """A merge-on-read table at `path`. `merge` reduces rows and must give the same result on partially merged input."""

    def __init__(
        self, spark: SparkSession, path: str, merge: Callable[[DataFrame], DataFrame]
    ) -> None:
        self.table = VersionedTable(spark, path)
        self._merge = merge

    def upsert(
        self, changes: DataFrame, properties: Mapping[str, Any] | None = None
    ) -> int:
        """Merge and append `changes` without reading existing rows; return the number of rows written."""
        return self.table.append(self._merge(changes), properties)

    def read(self) -> DataFrame:
        """Return the current rows, skipping the merge if the table has a single segment, e.g. after `compact`."""
        version = self.table.version()
        stored_df = self.table.read()
        is_merged = len(version.folders) == 1 and self.table.version() == version
        return stored_df if is_merged else self._merge(stored_df)

    def compact(self) -> None:
        """Rewrite the table with its merged rows to speed up reads. No other writer may run concurrently."""
        version = self.table.version()
        if len(version.folders) > 1:
            self.table.replace(self.read(), after=version.number)
