"""Jobs that repair, reorganise and export stored data, then read back and return the written result."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    is_variant_null,
    lit,
    size,
    sort_array,
)

from driftline.operators import document_repair, housekeeping
from driftline.operators.conform import current_names
from driftline.operators.documents import parse_documents, with_typed_fields
from driftline.operators.features import (
    DERIVED_COLUMNS,
    DERIVED_TYPES,
    DROPOFF,
    RATE_CODE,
    with_duration,
)
from driftline.operators.upsert import (
    create_trip_table,
    latest_rows,
    prefer_newer,
    upsert,
)
from driftline.plans.inputs import read_raw_documents, read_trips_by_layout
from driftline.sources.json_lines import (
    from_json_documents,
    read_json_lines,
    write_json_lines,
)
from driftline.sources.scratch import output_folder
from driftline.sources.tables import read_table
from driftline.sources.versioned_table import VersionedTable


def document_dedup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rewrite the collection without the duplicates created by repeated loads."""
    deduplicated_df = _write_and_read_back(
        document_repair.drop_copies(read_raw_documents(spark, data_dir)), output
    )
    return deduplicated_df.filter(col("n_copies").isNotNull()).select(
        "document_id", "load_name", "n_copies"
    )


def document_backfill(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rewrite the collection, backfilling or recomputing the five derived fields in every document."""
    backfilled_df = _write_and_read_back(
        document_repair.backfill_features(read_raw_documents(spark, data_dir)), output
    )
    return with_typed_fields(parse_documents(backfilled_df), DERIVED_COLUMNS).select(
        "document_id", *DERIVED_TYPES, "n_replaced", size("names").alias("n_fields")
    )


def document_migrate(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rewrite the collection with current field names, casting rate codes and passenger counts to integers."""
    renames = current_names(read_table(spark, data_dir, "column_renames"))
    migrated_df = document_repair.migrate_fields(
        read_raw_documents(spark, data_dir), renames, [RATE_CODE, "passenger_count"]
    )
    return with_typed_fields(
        parse_documents(_write_and_read_back(migrated_df, output)),
        "ratecodeid int, passenger_count int",
    ).select(
        "document_id",
        "n_renamed",
        "n_conflicts",
        array_join(sort_array("names"), "|").alias("field_names"),
        "ratecodeid",
        "passenger_count",
    )


def document_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write one document per trip, merging versions field by field to preserve fields dropped by later layouts."""
    merged_df = parse_documents(
        _write_and_read_back(
            document_repair.merge_versions(read_raw_documents(spark, data_dir)), output
        )
    )
    return with_typed_fields(
        merged_df,
        "fare_amount double, surcharge double, passenger_count int, channel string",
    ).select(
        "trip_id",
        "n_documents",
        "last_document_id",
        size("names").alias("n_fields"),
        "fare_amount",
        "surcharge",
        "passenger_count",
        "channel",
    )


def trip_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the latest row per trip from the base layout, then upsert the changed layout, ignoring stale versions."""
    trips_by_layout = read_trips_by_layout(spark, data_dir)
    common_columns = ["received_at", "fare_amount", "duration"]
    base_df = latest_rows(
        with_duration(trips_by_layout["base"]), "trip_id", [*common_columns, "channel"]
    )
    updates_df = latest_rows(
        with_duration(trips_by_layout["changed"]),
        "trip_id",
        [*common_columns, "surcharge"],
    )
    table = create_trip_table(base_df, f"{output_folder(spark, output)}/trips")
    upsert(table, updates_df, prefer_newer)
    return (
        table.read()
        .select("trip_id", "action", *common_columns, "channel", "surcharge")
        .fillna("kept", "action")
    )


def collection_compact(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compact a collection partitioned by load into a few large files per pickup month."""
    output_dir = output_folder(spark, output)
    source_table = housekeeping.write_partitioned_by_load(
        read_raw_documents(spark, data_dir), f"{output_dir}/by_load"
    )
    return housekeeping.describe_months(
        housekeeping.compact_by_month(source_table, f"{output_dir}/by_month")
    )


def collection_retention(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: str = "2023-07-01",
) -> DataFrame:
    """Move trips older than `cutoff` from the collection to an archive, and return each document's location."""
    output_dir = output_folder(spark, output)
    collection = housekeeping.write_partitioned_by_date(
        read_raw_documents(spark, data_dir), f"{output_dir}/collection"
    )
    archive = VersionedTable(spark, f"{output_dir}/archive")
    housekeeping.archive_before(collection, archive, datetime.fromisoformat(cutoff))
    retained_df, archived_df = (
        table.read().select(
            "document_id", "load_name", "dated_at", lit(location).alias("place")
        )
        for location, table in (("collection", collection), ("archive", archive))
    )
    return retained_df.union(archived_df)


def collection_csv_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export documents with mixed schemas to CSV with a single header, then read back and summarise each column."""
    return housekeeping.export_csv(
        read_raw_documents(spark, data_dir), f"{output_folder(spark, output)}/csv"
    )


def rows_to_documents(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the changed layout as JSON Lines, one self-describing document per row, then read back and parse it."""
    trips_df = read_table(spark, data_dir, "trips_changed")
    path = f"{output_folder(spark, output)}/json_lines"
    write_json_lines(trips_df, path)
    decoded_df = from_json_documents(read_json_lines(spark, path), trips_df.schema)
    return parse_documents(decoded_df, "document", keep_invalid=True).select(
        "trip_id",
        "document",
        size("names").alias("n_fields"),
        size(F.filter("values", lambda value: is_variant_null(value))).alias(
            "n_null_fields"
        ),
        DROPOFF,
        "passenger_count",
        "driver_note",
    )


def _write_and_read_back(rows: DataFrame, output: str | None) -> DataFrame:
    table = VersionedTable(
        rows.sparkSession, f"{output_folder(rows.sparkSession, output)}/documents"
    )
    table.replace(rows)
    return table.read()
