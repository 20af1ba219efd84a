"""A schemaless document collection, stored as Parquet with one VARIANT column and partitioned by batch.

New fields and type changes need no migration, a field may be a number in one batch and a string in the
next, and a null field is distinct from a missing one. Spark shreds the common fields of each file into
separate columns, so reading a few fields does not read whole documents.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    schema_of_variant,
    struct,
    to_json,
    to_variant_object,
    try_variant_get,
    when,
)
from pyspark.sql.types import NumericType, StructField, StructType, TimestampNTZType

from driftline.functions.names import column
from driftline.functions.values import valid_time, cast_text_columns
from driftline.sources.batches import BatchId
from driftline.sources.scratch import create_metadata_df
from driftline.sources.versioned_table import VersionedTable

_FIELD_NAMES = "field_names"


def to_documents(df: DataFrame, batch_id: BatchId) -> DataFrame:
    """Convert each row to a document with one field per column, including nulls."""
    return df.select(
        lit(batch_id).alias("batch_id"), to_variant_object(struct("*")).alias("doc")
    )


class Collection:
    """A document collection at `path` with no primary key. It is empty until the first append."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.table = VersionedTable(spark, path, partition_by="batch_id")

    def append(
        self,
        documents: DataFrame,
        field_names: Iterable[str],
        *,
        replacing: Iterable[BatchId] = (),
        properties: Mapping[str, Any] | None = None,
        after: int | None = None,
    ) -> int:
        """Atomically append rows of `batch_id` and `doc`, and return the row count.

        `field_names` are saved in the table properties so that readers can resolve every case variant of
        a field. Existing documents of the batches in `replacing` are removed in the same commit. `after`
        is the base version for the commit; see `VersionedTable`.
        """
        after = self.table.version().number if after is None else after
        field_properties = {_FIELD_NAMES: sorted({*self.field_names(), *field_names})}
        df = documents.withColumn("batch_id", col("batch_id").cast("string"))
        return self.table.replace_partitions(
            df, map(str, replacing), {**field_properties, **(properties or {})}, after
        )

    def append_rows(
        self,
        df: DataFrame,
        batch_id: BatchId,
        *,
        replace: bool = False,
        properties: Mapping[str, Any] | None = None,
    ) -> int:
        """Append one document per row to batch `batch_id`, or overwrite that batch if `replace` is set."""
        replacing = [batch_id] if replace else []
        return self.append(
            to_documents(df, batch_id),
            df.columns,
            replacing=replacing,
            properties=properties,
        )

    def field_names(self) -> list[str]:
        """Return every field name ever appended, including all case variants."""
        return self.table.properties().get(_FIELD_NAMES, [])

    def documents(self) -> DataFrame:
        """Return all documents as `doc`, with a string `batch_id`, plus `line_id` if any came from landed lines."""
        if self.table.exists():
            return self.table.read()
        empty_df = create_metadata_df(self.spark, [], "batch_id string, line_id bigint")
        return empty_df.withColumn("doc", lit(None).cast("variant"))

    def find_one(
        self, batch_id: BatchId | None = None, order_by: str | None = None
    ) -> dict[str, Any] | None:
        """Return one document, optionally filtered by `batch_id`, or None if there is no match.

        With `order_by` (DDL fields such as `trip_id bigint`), return the first document in ascending
        order. Otherwise the choice is arbitrary.
        """
        documents = self.scan(order_by)
        if order_by is not None:
            documents = documents.orderBy(
                *(
                    column(field.name).asc_nulls_last()
                    for field in _parse_schema_fields(order_by)
                )
            )
        if batch_id is not None:
            documents = documents.filter(col("batch_id") == str(batch_id))
        row = documents.select(to_json("doc")).first()
        return json.loads(row[0]) if row else None

    def has_field(self, name: str) -> Column:
        """Return a predicate on `documents()` that is true where the field exists, even if it is null."""
        return _extract_field(self.field_names(), name, "variant").isNotNull()

    def scan(
        self, schema: str | None = None, *, as_stored: str | None = None
    ) -> DataFrame:
        """Return `documents()` with one typed column per field, matched case-insensitively and null if missing.

        Fields in `schema` may have been stored with any type. Numbers convert exactly or become null,
        and strings convert to `timestamp_ntz` only if they are valid timestamps. Fields in `as_stored`
        are assumed to fit their type and are cast without validation, which preserves NaN.
        """
        checked_fields = _parse_schema_fields(schema)
        trusted_fields = _parse_schema_fields(as_stored)
        numeric_types = {
            field.name: field.dataType
            for field in checked_fields
            if isinstance(field.dataType, NumericType)
        }
        stored_names = self.field_names()
        field_exprs = {
            field.name: _extract_field(
                stored_names,
                field.name,
                (
                    "string"
                    if field.name in numeric_types
                    else field.dataType.simpleString()
                ),
            )
            for field in checked_fields + trusted_fields
        }
        for field in checked_fields:
            if isinstance(field.dataType, TimestampNTZType):
                field_exprs[field.name] = _to_timestamp_ntz(
                    _extract_field(stored_names, field.name, "variant")
                )
        return cast_text_columns(
            self.documents().withColumns(field_exprs), numeric_types
        )


def _to_timestamp_ntz(value: Column) -> Column:
    is_timestamp = schema_of_variant(value).startswith("TIMESTAMP")
    return when(is_timestamp, value.cast("timestamp_ntz")).otherwise(
        valid_time(value.cast("string"))
    )


def _parse_schema_fields(schema: str | None) -> list[StructField]:
    return list(StructType.fromDDL(schema)) if schema else []


def _extract_field(stored_names: Iterable[str], name: str, data_type: str) -> Column:
    """Extract a field case-insensitively, using literal paths that Spark can push down to the scan."""
    matching_keys = [
        stored_name
        for stored_name in stored_names
        if stored_name.lower() == name.lower()
    ] or [name]
    paths = (f"$['{key}']" if '"' in key else f'$["{key}"]' for key in matching_keys)
    return coalesce(*(try_variant_get("doc", path, data_type) for path in paths))
