"""Jobs that read landed CSV batches, infer their schemas and track schema drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from driftline.errors import UnreadableBatchError
from driftline.functions.names import column
from driftline.operators import inference, schema_tracking
from driftline.plans.inputs import read_landed_batches
from driftline.sources.batch_files import read_batches, write_batches
from driftline.sources.scratch import output_folder, temporary_folder
from driftline.sources.tables import read_table
from driftline.sources.versioned_table import VersionedTable

SCANNED_COLUMNS = (
    "trip_id",
    "tpep_pickup_datetime",
    "ratecodeid",
    "passenger_count",
    "fare_amount",
    "channel",
    "surcharge",
    "badge",
    "fare.currency",
    "driver_note",
)


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each batch's CSV files with that batch's header, preserving the raw string values."""
    catalog = read_table(spark, data_dir, "csv_batches")
    lines = read_table(spark, data_dir, "csv_lines")
    batches, rejected = read_batches(
        spark, write_batches(catalog, lines, f"{temporary_folder(spark)}/csv")
    )
    if rejected:
        raise UnreadableBatchError(f"refused batches: {rejected}")
    raw_cols = (column(name).alias(name.replace(".", "_")) for name in SCANNED_COLUMNS)
    return batches.with_columns(SCANNED_COLUMNS).select("batch_id", *raw_cols)


def csv_infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each batch's schema from all of its records."""
    return inference.infer_schemas(read_landed_batches(spark, data_dir))


def sampled_schema_inference(
    spark: SparkSession, data_dir: str, fraction: float = 0.1
) -> DataFrame:
    """Infer each batch's schema from a random sample; rare type mismatches may be missed."""
    return inference.infer_schemas(
        inference.sample_records(read_landed_batches(spark, data_dir), fraction)
    )


def unified_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a single schema covering all batches, widening types as needed."""
    return inference.unify_schemas(read_landed_batches(spark, data_dir))


def schema_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect added or removed columns and case, order or type changes between each feed's consecutive batches."""
    return schema_tracking.detect_schema_changes(read_landed_batches(spark, data_dir))


def schema_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a registry of each feed's header versions, with validity periods and per-version statistics."""
    registry = VersionedTable(spark, f"{output_folder(spark, output)}/header_versions")
    registry.replace(
        schema_tracking.header_versions(read_landed_batches(spark, data_dir))
    )
    return registry.read()


def rename_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each feed's removed and added columns as rename candidates, scored by value similarity."""
    return schema_tracking.score_renames(read_landed_batches(spark, data_dir))
