"""A typed table for all layouts, with schema evolution that adds columns and widens types without rewriting data.

Each logical column is stored as one Parquet column per type that it has had, and reads cast them all to the
current type. An extra column preserves the raw text wherever the typed value would not round-trip, so a column
that widens to string returns `007` rather than `7`.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import astuple, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_and,
    coalesce,
    count,
    lit,
    posexplode_outer,
    when,
)

from driftline.errors import MissingColumnsError
from driftline.functions.cells import cell_at
from driftline.functions.names import column, index_of
from driftline.functions.text_types import ALL_TYPES_MASK, SQL_TYPES, narrowest_type
from driftline.operators.deliveries import (
    Delivery,
    finished_deliveries,
    ids,
    list_deliveries,
    filter_loadable,
    build_delivery_properties,
)
from driftline.operators.features import (
    DERIVED_TYPES,
    PICKUP,
    REQUIRED_COLUMNS,
    enrich_trips,
)
from driftline.operators.inference import types_by_position
from driftline.operators.ingest import LoadReport
from driftline.sources.batches import Batches
from driftline.sources.scratch import collect_metadata
from driftline.sources.versioned_table import VersionedTable

_DELIVERED_COLUMNS_KEY = "delivered_columns"
_COMPUTED_TYPES = {PICKUP: "timestamp", **DERIVED_TYPES}


@dataclass
class _DeliveredColumn:
    """`fitting` is a bitmask of the types compatible with all values so far; `stored_as` lists the non-string types used."""

    name: str
    no: int
    fitting: int = ALL_TYPES_MASK
    stored_as: list[str] = field(default_factory=list)

    @property
    def type_name(self) -> str:
        return narrowest_type(self.fitting)

    def widen(self, type_mask: int) -> None:
        self.fitting &= type_mask
        if self.type_name not in ("string", *self.stored_as):
            self.stored_as.append(self.type_name)

    def written(self, cell: Column) -> list[Column]:
        if self.type_name == "string":
            return [cell.alias(self._part("string"))]
        value = cell.cast(SQL_TYPES[self.type_name])
        raw_text = when(value.cast("string") != cell, cell)
        return [
            value.alias(self._part(self.type_name)),
            raw_text.alias(self._part("string")),
        ]

    def read(self) -> Column:
        stored_types = (
            ["string", *self.stored_as]
            if self.type_name == "string"
            else self.stored_as
        )
        return coalesce(
            *(
                F.col(self._part(dtype)).cast(SQL_TYPES[self.type_name])
                for dtype in stored_types
            )
        ).alias(self.name)

    def _part(self, type_name: str) -> str:
        return f"c{self.no}_{type_name}"


class WideningTable:
    """A table at `path` with every delivered column (names lowercased), the parsed pickup and the derived columns."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = VersionedTable(spark, path)

    def load(self, batches: Batches) -> LoadReport:
        """Atomically append the `batches` that have the required columns and are not already loaded."""
        read_version = self.table.version().number
        deliveries = list_deliveries(batches)
        loaded_ids = set(ids(finished_deliveries(self.table)))
        new_deliveries = [
            delivery
            for delivery in filter_loadable(deliveries)
            if delivery.batch_id not in loaded_ids
        ]
        batches = batches.only(ids(new_deliveries))
        columns = self._widened(batches, new_deliveries)

        positions = array(*(index_of(F.col("keys"), col.name) for col in columns)).cast(
            "array<int>"
        )
        indexed_batches = Batches(
            batches.catalog.withColumn("places", positions), batches.records
        )
        physical_columns = [
            expr
            for col in columns
            for expr in col.written(cell_at(F.col("cells"), F.col("places")[col.no]))
        ]
        rows = enrich_trips(indexed_batches.with_columns(REQUIRED_COLUMNS)).select(
            *_COMPUTED_TYPES, *physical_columns
        )
        properties = {
            _DELIVERED_COLUMNS_KEY: [astuple(col) for col in columns],
            **build_delivery_properties(self.table, new_deliveries),
        }
        rejected = {
            d.batch_id: MissingColumnsError(d.missing_columns)
            for d in deliveries
            if d.missing_columns
        }
        return LoadReport(
            self.table.append(rows, properties, read_version),
            ids(new_deliveries),
            rejected,
        )

    def read(self) -> DataFrame:
        """Read all rows using the current schema."""
        delivered_columns = [col.read() for col in self._columns()]
        return self.table.read().select(*delivered_columns, *_COMPUTED_TYPES)

    def column_types(self) -> dict[str, str]:
        """Map each column to the narrowest type compatible with all of its values, or to string if it has none."""
        return {col.name: col.type_name for col in self._columns()} | _COMPUTED_TYPES

    def _columns(self) -> list[_DeliveredColumn]:
        column_metadata = self.table.properties().get(_DELIVERED_COLUMNS_KEY, [])
        return [
            _DeliveredColumn(name, index, type_mask, list(stored_types))
            for name, index, type_mask, stored_types in column_metadata
        ]

    def _widened(
        self, batches: Batches, deliveries: Sequence[Delivery]
    ) -> list[_DeliveredColumn]:
        columns = {col.name: col for col in self._columns()}
        typed_columns = batches.columns().join(
            types_by_position(batches), ["batch_id", "column_no"]
        )
        type_masks = dict(
            collect_metadata(
                typed_columns.groupBy("key").agg(bit_and("types")), "columns"
            )
        )
        for name in dict.fromkeys(
            key for delivery in deliveries for key in delivery.keys
        ):
            if name is not None and name not in _COMPUTED_TYPES:
                columns.setdefault(name, _DeliveredColumn(name, len(columns))).widen(
                    type_masks.get(name, ALL_TYPES_MASK)
                )
        return list(columns.values())


def count_values(rows: DataFrame) -> DataFrame:
    """Compute `n_rows`, `n_values` and exact `n_distinct` per column of a non-empty table. NaN is one distinct value."""
    # Adding zero normalizes -0.0 to 0.0; the two are equal but cast to different strings.
    values = (
        (column(name) + 0.0 if dtype == "double" else column(name)).cast("string")
        for name, dtype in rows.dtypes
    )
    counts = (
        rows.select(posexplode_outer(array(*values)).alias("no", "value"))
        .groupBy("no", "value")
        .count()
    )
    return counts.groupBy(lit(rows.columns)[F.col("no")].alias("column_name")).agg(
        F.sum("count").alias("n_rows"),
        F.sum(when(F.col("value").isNotNull(), F.col("count")).otherwise(0)).alias(
            "n_values"
        ),
        count("value").alias("n_distinct"),
    )
