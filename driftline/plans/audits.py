"""Jobs that profile the landed CSV batches and report the data a load would drop or duplicate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from driftline.operators import batch_audits, profiling
from driftline.operators.conform import expected_columns
from driftline.operators.features import DROPOFF, PICKUP
from driftline.plans.inputs import read_landed_batches
from driftline.sources.scratch import output_folder
from driftline.sources.tables import read_table
from driftline.sources.versioned_table import VersionedTable


def cast_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each batch against the expected schema and report missing columns and cast failures."""
    expected = expected_columns(read_table(spark, data_dir, "expected_columns"))
    return batch_audits.count_cast_failures(
        read_landed_batches(spark, data_dir), expected
    )


def rescued_values(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the values that schema enforcement would drop to a rescue table for later recovery."""
    expected = expected_columns(read_table(spark, data_dir, "expected_columns"))
    rescue_table = VersionedTable(
        spark, f"{output_folder(spark, output)}/rescued_values"
    )
    rescue_table.replace(
        batch_audits.find_dropped_values(read_landed_batches(spark, data_dir), expected)
    )
    return rescue_table.read()


def timestamp_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse pickup and drop-off timestamps that arrived in an unexpected format."""
    return batch_audits.repair_times(
        read_landed_batches(spark, data_dir), [PICKUP, DROPOFF]
    )


def line_shape_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines per batch that a permissive read would silently skip, pad, truncate or load as duplicates."""
    catalog_df = read_table(spark, data_dir, "csv_batches")
    lines_df = read_table(spark, data_dir, "csv_lines")
    return batch_audits.profile_lines(catalog_df, lines_df)


def batch_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of batches that share trips, regardless of file name or layout."""
    return batch_audits.find_overlapping_batches(read_landed_batches(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of each batch to help choose expected types and detect anomalous batches."""
    return profiling.profile_columns(read_landed_batches(spark, data_dir))


def approx_column_cardinality(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store a compact sketch per batch and column, and estimate distinct counts from the sketches alone."""
    sketch_table = VersionedTable(
        spark, f"{output_folder(spark, output)}/column_sketches"
    )
    sketch_table.append(profiling.sketch_columns(read_landed_batches(spark, data_dir)))
    return profiling.estimate_cardinality(sketch_table.read())


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent values in each source column, such as placeholders and hot keys."""
    return profiling.frequent_values(read_landed_batches(spark, data_dir))
