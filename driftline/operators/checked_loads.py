"""Validated loads: conform to a fixed schema, reject whole batches, or quarantine invalid records."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, size, when
from pyspark.sql.types import StructType

from driftline.functions.names import column
from driftline.functions.values import (
    is_cast_failure,
    valid_time,
    whole_number,
    cast_text_columns,
)
from driftline.operators.deliveries import ids, list_deliveries, filter_loadable
from driftline.operators.features import (
    DROPOFF,
    PICKUP,
    RATE_CODE,
    REQUIRED_COLUMNS,
    enrich_trips,
)
from driftline.operators.ingest import (
    chunk_deliveries,
    load_batches,
    store_deliveries,
    with_stored_counts,
)
from driftline.sources.batches import Batches, missing_columns
from driftline.sources.collection import Collection
from driftline.sources.scratch import materialize
from driftline.sources.versioned_table import VersionedTable

STORED = "stored"


def conform_batches(batches: Batches, schema: str) -> DataFrame:
    """Select and cast the records of all loadable batches to `schema`, then enrich them."""
    target_schema = StructType.fromDDL(schema)
    raw_df = batches.having(REQUIRED_COLUMNS).with_columns(target_schema.names)
    typed_df = cast_text_columns(
        raw_df, {field.name: field.dataType for field in target_schema}
    )
    return enrich_trips(typed_df.select("batch_id", *map(column, target_schema.names)))


def validate_batches(batches: Batches) -> DataFrame:
    """Return each batch's all-or-nothing validation `status`, record counts and first malformed line ID."""
    bad_line_id = when(_first_invalid_cell().isNotNull(), col("line_id"))
    counts = (
        batches.with_columns(REQUIRED_COLUMNS)
        .withColumn("bad_line_id", bad_line_id)
        .groupBy("batch_id")
        .agg(
            count("*").alias("n_records"),
            count("bad_line_id").alias("n_malformed"),
            F.min("bad_line_id").alias("first_bad_line_id"),
        )
    )
    status = (
        when(size(missing_columns(REQUIRED_COLUMNS)) > 0, "missing_columns")
        .when(col("n_malformed") > 0, "malformed")
        .otherwise("loaded")
    )
    return (
        batches.catalog.join(counts, "batch_id", "left")
        .select(
            "batch_id",
            status.alias("status"),
            "n_records",
            "n_malformed",
            "first_bad_line_id",
        )
        .fillna(0, ["n_records", "n_malformed"])
    )


def load_strictly(batches: Batches, collection: Collection) -> DataFrame:
    """Load only batches with no malformed timestamps or rate codes, and return a report for all batches."""
    report = materialize(validate_batches(batches))
    valid_catalog = batches.catalog.join(
        report.filter(col("status") == "loaded"), "batch_id", "semi"
    )
    load_batches(replace(batches, catalog=valid_catalog), collection)
    return with_stored_counts(report, collection)


def classify_records(batches: Batches) -> DataFrame:
    """Add an `outcome` to each record: its first quarantine reason, or `stored` if it is valid."""
    catalog = batches.catalog.withColumns(
        {
            "is_loadable": size(missing_columns(REQUIRED_COLUMNS)) == 0,
            "width": size("header"),
        }
    )
    outcome = (
        when(~col("is_loadable"), "missing_columns")
        .when(size("cells") != col("width"), "ragged")
        .otherwise(coalesce(_first_invalid_cell(), lit(STORED)))
    )
    records = replace(batches, catalog=catalog).with_columns(REQUIRED_COLUMNS)
    return records.select(*batches.records.columns, outcome.alias("outcome"))


def load_with_quarantine(
    batches: Batches, collection: Collection, quarantine_path: str
) -> VersionedTable:
    """Load valid records and write the rest to a quarantine table with their raw line and rejection reason.

    Both writes overwrite existing data for these batches, so the load is idempotent. A run that fails
    between the writes can be retried, and every record still ends up in exactly one output.
    """
    deliveries = list_deliveries(batches)
    records = classify_records(batches)
    is_valid = col("outcome") == STORED
    quarantine = VersionedTable(
        collection.spark, quarantine_path, partition_by="batch_id"
    )
    invalid_df = records.filter(~is_valid).select(
        "line_id", "batch_id", "outcome", col("line_text").alias("raw_line")
    )
    quarantine.replace_partitions(invalid_df, ids(deliveries))

    valid_batches = replace(batches, records=records.filter(is_valid).drop("outcome"))
    for chunk in chunk_deliveries(filter_loadable(deliveries)):
        store_deliveries(valid_batches, chunk, collection, withdrawn=chunk)
    return quarantine


def _first_invalid_cell() -> Column:
    """Return the error code for a record's first non-null, invalid required cell, or null if there is none."""
    pickup = col(PICKUP)
    dropoff = col(DROPOFF)
    rate_code = col(RATE_CODE)
    return (
        when(is_cast_failure(pickup, valid_time(pickup)), "bad_pickup")
        .when(is_cast_failure(dropoff, valid_time(dropoff)), "bad_dropoff")
        .when(
            is_cast_failure(rate_code, whole_number(rate_code, "int")), "bad_rate_code"
        )
    )
