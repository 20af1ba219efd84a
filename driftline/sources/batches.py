"""Represent multiple CSV batches, each with its own header, as one pair of DataFrames.

Headers are stored as data rather than as schemas, so one scan and one plan handle any number of
layouts, and a large batch is split across tasks like any other input. Records are joined to their
headers with `lookup_join`, which avoids shuffling them by batch.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    get,
    lit,
    lower,
    nullif,
    posexplode_outer,
    size,
    transform,
    when,
)

from driftline.functions.cells import cell_at, is_blank, split_cells
from driftline.functions.codes import decode
from driftline.functions.names import index_of, lowercase_names
from driftline.joins import lookup_join

BatchId = int | str


@dataclass(frozen=True)
class Batches:
    """The metadata and records of a set of CSV batches.

    `catalog` has one row per batch: `batch_id`, `feed`, `file_name`, `arrived_at`, `header_line`,
    `header` (the parsed names) and `keys` (the lowercased names, null for empty or duplicate names,
    which are not treated as columns). `records` has one row per non-blank line: `batch_id`, `cells`
    and, if the source provides them, `line_id` and `line_text`.
    """

    catalog: DataFrame
    records: DataFrame

    @classmethod
    def from_records(cls, catalog: DataFrame, records: DataFrame) -> Batches:
        """Build batches from a catalog with raw header lines and records already split into cells."""
        line = col("header_line")
        header = when(~is_blank(line), split_cells(line)).otherwise(array())
        return cls(_with_header(catalog, header), records)

    @classmethod
    def from_lines(cls, catalog: DataFrame, lines: DataFrame) -> Batches:
        """Build batches from the landing tables `csv_batches` and `csv_lines`."""
        text = col("line_text")
        return cls.from_records(
            catalog,
            lines.filter(~is_blank(text)).withColumn("cells", split_cells(text)),
        )

    @property
    def key_schema(self) -> str:
        """The DDL for the `batch_id` join key, for DataFrames that are joined to these batches."""
        return f"batch_id {self.catalog.schema['batch_id'].dataType.simpleString()}"

    def only(self, batch_ids: Iterable[BatchId]) -> Batches:
        """Filter to `batch_ids`. The predicate is pushed down to the scan, so other batches' lines are skipped."""
        is_selected = col("batch_id").isin(list(batch_ids))
        return Batches(
            self.catalog.filter(is_selected), self.records.filter(is_selected)
        )

    def having(self, required: Sequence[str]) -> Batches:
        """Filter the catalog to batches whose header has all `required` columns."""
        return replace(
            self, catalog=self.catalog.filter(size(missing_columns(required)) == 0)
        )

    def renamed(self, rename_map: Mapping[str, str]) -> Batches:
        """Rename header columns using `rename_map` and add `n_renamed` to the catalog."""
        n_renamed = size(
            F.filter("header", lambda name: decode(name, rename_map).isNotNull())
        )
        header = transform(
            "header", lambda name: coalesce(decode(name, rename_map), name)
        )
        return replace(
            self,
            catalog=_with_header(
                self.catalog.withColumn("n_renamed", n_renamed), header
            ),
        )

    def columns(self) -> DataFrame:
        """Explode the catalog to one row per batch and column, with `column_no`, `column_name` and `key`."""
        exploded_df = self.catalog.select(
            "*", posexplode_outer("keys").alias("column_no", "key")
        )
        index = col("column_no")
        return (
            exploded_df.filter(col("key").isNotNull())
            .withColumns({"column_no": index + 1, "column_name": get("header", index)})
            .drop("header_line", "header", "keys")
        )

    def cells(self) -> DataFrame:
        """Return one row per source cell: its record's ids, `column_no` and `cell` (null if empty).

        Cells are identified by position only. Aggregate them first, then join `columns()` to the result.
        """
        return explode_cells(self.records.drop("line_text"))

    def with_columns(self, names: Sequence[str]) -> DataFrame:
        """Join records to the catalog and add one string column per name, null where the cell is missing."""
        index_cols = {f"_index_{position}": name for position, name in enumerate(names)}
        keys, cells = col("keys"), col("cells")
        catalog = self.catalog.withColumns(
            {index_col: index_of(keys, name) for index_col, name in index_cols.items()}
        )
        value_cols = {
            name: cell_at(cells, col(index_col))
            for index_col, name in index_cols.items()
        }
        return (
            lookup_join(self.records, catalog, "batch_id")
            .withColumns(value_cols)
            .drop(*index_cols)
        )


def missing_columns(required: Sequence[str]) -> Column:
    """Return an array of the `required` names that are missing from a catalog row's header."""
    return F.filter(
        lit(list(required)), lambda name: array_position("keys", lower(name)) == 0
    )


def explode_cells(records: DataFrame) -> DataFrame:
    """Explode the `cells` array to one row per cell, with `column_no` and `cell`."""
    # Every record has at least one cell. The outer explode only stops Spark from splitting each line
    # a second time to filter out empty arrays.
    exploded_df = records.select(
        "*", posexplode_outer("cells").alias("column_no", "cell")
    ).drop("cells")
    return exploded_df.withColumns(
        {"column_no": col("column_no") + 1, "cell": nullif("cell", lit(""))}
    )


def _with_header(catalog: DataFrame, header: Column) -> DataFrame:
    def null_if_empty_or_duplicate(key: Column, index: Column) -> Column:
        return when((key != "") & (array_position("keys", key) == index + 1), key)

    return (
        catalog.withColumn("header", header)
        .withColumn("keys", lowercase_names(col("header")))
        .withColumn("keys", transform("keys", null_if_empty_or_duplicate))
    )
