"""Jobs that load trips into collections and tables, then read back and return the stored result."""

from __future__ import annotations

import logging
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count, count_if, lit, row_number, size

from driftline.errors import MissingColumnsError, TableError
from driftline.joins import lookup_join
from driftline.operators import ingest
from driftline.operators.checked_loads import (
    STORED,
    conform_batches,
    load_strictly,
    load_with_quarantine,
)
from driftline.operators.conform import current_names
from driftline.operators.features import (
    DERIVED_COLUMNS,
    DERIVED_TYPES,
    DROPOFF,
    PICKUP,
    TIME_COLUMNS,
    enrich_trips,
)
from driftline.operators.reconciliation import reconcile
from driftline.operators.widening import WideningTable, count_values
from driftline.plans.inputs import read_landed_batches, read_trips_by_layout
from driftline.sources.batch_files import write_batches
from driftline.sources.collection import Collection
from driftline.sources.csv_files import write_csv
from driftline.sources.document_store import export_documents, dry_run_export
from driftline.sources.scratch import (
    collect_metadata,
    create_metadata_df,
    output_folder,
    temporary_folder,
)
from driftline.sources.tables import read_table
from driftline.sources.versioned_table import VersionedTable

_log = logging.getLogger(__name__)

FIXED_TRIP_SCHEMA = (
    f"trip_id bigint, cab_id bigint, {TIME_COLUMNS}, ratecodeid int, passenger_count int, trip_distance double, "
    "pickup_zone_id bigint, dropoff_zone_id bigint, payment_type bigint, fare_amount double, tip_amount double, "
    "channel string"
)


def trip_batch_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the base layout from CSV with schema inference, enrich it and store each row as a document."""
    collection = _create_collection(spark, output)
    _load_through_csv(read_table(spark, data_dir, "trips_base"), collection, "base")
    schema = (
        f"trip_id bigint, cab_id bigint, {TIME_COLUMNS}, ratecodeid int, passenger_count int, fare_amount double, "
        f"channel string, {DERIVED_COLUMNS}"
    )
    return collection.scan(as_stored=schema).drop("doc", "batch_id")


def schema_change_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load both layouts sequentially into one collection, and read them back with a combined schema."""
    collection = _create_collection(spark, output)
    for layout, trips_df in read_trips_by_layout(spark, data_dir).items():
        n_stored = _load_through_csv(trips_df, collection, layout)
        if n_stored and collection.find_one(layout) is None:
            raise TableError(f"the documents of batch {layout} cannot be read back")
    schema = f"passenger_count string, channel string, surcharge double, driver_note string, {DERIVED_COLUMNS}"
    stored_df = collection.scan(
        f"trip_id bigint, {PICKUP} timestamp_ntz", as_stored=schema
    )
    return stored_df.drop("doc").withColumnRenamed("batch_id", "layout")


def evolving_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse each landed CSV file with its own header and load it into one collection of enriched documents."""
    collection = _create_collection(spark, output)
    _load_landed_through_csv(data_dir, collection)
    return collection.scan(
        f"trip_id bigint, {TIME_COLUMNS}, ratecodeid int", as_stored=DERIVED_COLUMNS
    ).select(
        _batch_id(),
        "trip_id",
        PICKUP,
        DROPOFF,
        "ratecodeid",
        *DERIVED_TYPES,
        size(col("doc").cast("map<string,variant>")).alias("n_fields"),
    )


def load_reconciliation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load all landed CSV files and reconcile the collection against the source, column by column."""
    output_dir = output_folder(spark, output)
    collection = _create_collection(spark, output_dir)
    _load_landed_through_csv(data_dir, collection)
    table = VersionedTable(spark, f"{output_dir}/reconciliation")
    table.replace(reconcile(read_landed_batches(spark, data_dir), collection))
    for row in collect_metadata(
        table.read().filter(size("differences") > 0), "columns that differ"
    ):
        _log.error(
            "batch %s, column %s differs in %s",
            row.batch_id,
            row.column_name,
            ", ".join(row.differences),
        )
    return table.read().drop("differences")


def widening_table_load(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    second_run_from: str = "2024-01-01",
) -> DataFrame:
    """Load all batches into one table in two runs, adding columns and widening types, and summarise each column."""
    table = WideningTable(spark, f"{output_folder(spark, output)}/trips")
    batches = read_landed_batches(spark, data_dir)
    in_first_run = col("arrived_at") < lit(second_run_from).cast("timestamp_ntz")
    table.load(replace(batches, catalog=batches.catalog.filter(in_first_run)))
    initial_types = table.column_types()
    table.load(replace(batches, catalog=batches.catalog.filter(~in_first_run)))
    column_metadata = [
        {
            "column_name": name,
            "first_type": initial_types.get(name),
            "data_type": data_type,
        }
        for name, data_type in table.column_types().items()
    ]
    columns_df = create_metadata_df(
        spark,
        column_metadata,
        "column_name string, first_type string, data_type string",
    )
    return columns_df.join(count_values(table.read()), "column_name", "left").fillna(0)


def ingest_status_log(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load all batches and log the status of each, so that failed or empty batches are visible."""
    output_dir = output_folder(spark, output)
    batches = read_landed_batches(spark, data_dir)
    collection = _create_collection(spark, output_dir)
    status_table = VersionedTable(spark, f"{output_dir}/status_log")
    report = ingest.load_batches(batches, collection)
    status_table.replace(ingest.status_log(batches, report, collection))
    return status_table.read()


def document_append(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append both layouts, replay the base layout, and count documents and field occurrences per trip.

    The collection has no unique key, so the replay duplicates that batch.
    """
    collection = _create_collection(spark, output)
    trips_by_layout = read_trips_by_layout(spark, data_dir)
    for layout in ("base", "changed", "base"):
        collection.append_rows(trips_by_layout[layout], layout)
    return (
        collection.scan(as_stored="trip_id bigint")
        .withColumns(
            {
                f"has_{name}": collection.has_field(name)
                for name in ("channel", "surcharge")
            }
        )
        .groupBy(col("batch_id").alias("batch_name"), "trip_id")
        .agg(
            count("*").alias("n_documents"),
            count_if("has_channel").alias("n_with_channel"),
            count_if("has_surcharge").alias("n_with_surcharge"),
        )
    )


def batch_replace(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load each file's first delivery, then overwrite it with any valid redeliveries."""
    collection = _create_collection(spark, output)
    batches = read_landed_batches(spark, data_dir)
    delivery_no = row_number().over(
        Window.partitionBy("feed", "file_name").orderBy("arrived_at", "batch_id")
    )
    ranked_df = batches.catalog.withColumn("delivery_no", delivery_no)
    for delivery_filter in (col("delivery_no") == 1, col("delivery_no") > 1):
        ingest.apply_deliveries(
            replace(batches, catalog=ranked_df.filter(delivery_filter)), collection
        )
    stored_df = collection.scan(
        "trip_id bigint, fare_amount double", as_stored="duration bigint"
    )
    joined_df = lookup_join(
        stored_df.withColumn("batch_id", _batch_id()), batches.catalog, "batch_id"
    )
    return joined_df.select(
        "feed", "file_name", "batch_id", "trip_id", "fare_amount", "duration"
    )


def conformed_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load all batches into one fixed-schema table: select and cast the columns, then derive the features."""
    table = VersionedTable(spark, f"{output_folder(spark, output)}/trips")
    table.append(
        conform_batches(read_landed_batches(spark, data_dir), FIXED_TRIP_SCHEMA)
    )
    return table.read()


def strict_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load each batch in full, or reject it entirely if any timestamp or rate code is malformed."""
    return load_strictly(
        read_landed_batches(spark, data_dir), _create_collection(spark, output)
    )


def quarantine_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load valid records, quarantine invalid ones, and return the outcome for each record."""
    output_dir = output_folder(spark, output)
    collection = _create_collection(spark, output_dir)
    quarantine = load_with_quarantine(
        read_landed_batches(spark, data_dir), collection, f"{output_dir}/quarantine"
    )
    stored_df = collection.scan(as_stored="duration bigint").select(
        "line_id",
        _batch_id(),
        lit(STORED).alias("outcome"),
        lit(None).alias("raw_line"),
        "duration",
    )
    return stored_df.unionByName(quarantine.read(), allowMissingColumns=True)


def renamed_column_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Resolve known column renames and load the batches with the current column names."""
    collection = _create_collection(spark, output)
    batches = read_landed_batches(spark, data_dir).renamed(
        current_names(read_table(spark, data_dir, "column_renames"))
    )
    ingest.load_batches(batches, collection)
    schema = "trip_id bigint, ratecodeid int, passenger_count int, tip_amount double"
    stored_df = collection.scan(schema, as_stored="duration bigint").withColumn(
        "batch_id", _batch_id()
    )
    return lookup_join(stored_df, batches.catalog, "batch_id").select(
        "batch_id",
        "n_renamed",
        "trip_id",
        "ratecodeid",
        "passenger_count",
        "tip_amount",
        "duration",
    )


def document_store_export(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    address: str | None = None,
    database: str = "taxi",
    collection: str = "trips",
) -> DataFrame:
    """Export enriched trips to a document database, and report field and document counts for each layout.

    If `address` is omitted, perform a dry run that writes the documents as JSON Lines under `output`.
    """
    output_dir = None if address else output_folder(spark, output)
    report = []
    for layout, trips_df in read_trips_by_layout(spark, data_dir).items():
        enriched_df = enrich_trips(trips_df)
        if address:
            n_documents = export_documents(enriched_df, address, database, collection)
        else:
            n_documents = dry_run_export(
                enriched_df, f"{output_dir}/{database}/{collection}"
            )
        report.append(
            {
                "layout": layout,
                "n_fields": len(enriched_df.columns),
                "n_documents": n_documents,
            }
        )
    return create_metadata_df(
        spark, report, "layout string, n_fields int, n_documents bigint"
    )


def _create_collection(spark: SparkSession, output: str | None) -> Collection:
    return Collection(spark, f"{output_folder(spark, output)}/collection")


def _batch_id() -> Column:
    return col("batch_id").cast("bigint").alias("batch_id")


def _load_through_csv(
    trips_df: DataFrame, collection: Collection, batch_id: str
) -> int:
    """Stage a DataFrame as CSV and load it into the collection as one batch."""
    staging_path = f"{temporary_folder(collection.spark)}/csv"
    write_csv(trips_df, staging_path)
    return ingest.load_csv(staging_path, collection, batch_id)


def _load_landed_through_csv(data_dir: str, collection: Collection) -> None:
    """Stage the landed batches as CSV files and load them into the collection."""
    spark = collection.spark
    catalog_df, lines_df = (
        read_table(spark, data_dir, name) for name in ("csv_batches", "csv_lines")
    )
    report = ingest.load_csv_batches(
        write_batches(catalog_df, lines_df, f"{temporary_folder(spark)}/csv"),
        collection,
    )
    for batch_id, error in report.failed.items():
        # The files were just staged, so a read failure is an internal error rather than bad source data.
        if not isinstance(error, MissingColumnsError):
            raise error
        _log.warning("batch %s was not loaded: %s", batch_id, error)
