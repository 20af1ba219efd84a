"""Jobs that run data quality checks on typed trips and link related trips."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from driftline.functions.times import epoch_seconds
from driftline.operators import trip_links, trip_quality
from driftline.operators.conform import cast_expected
from driftline.operators.features import DROPOFF, PICKUP, enrich_trips
from driftline.plans.inputs import read_enriched_trips, read_trips_by_layout
from driftline.sources.tables import read_table


def trip_rule_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips with null or invalid derived columns, per layout and rule."""
    rules = trip_quality.trip_rules()
    results = (
        trip_quality.check_rules(enrich_trips(trips), rules).select(
            lit(layout).alias("layout"), "*"
        )
        for layout, trips in read_trips_by_layout(spark, data_dir).items()
    )
    return reduce(DataFrame.union, results)


def layout_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which layouts contain each trip and which fields differ between them."""
    trips = read_enriched_trips(
        spark,
        data_dir,
        "fare_amount double",
        "passenger_count int",
        "tip_amount double",
    )
    fields = {
        name: col(name)
        for name in ("fare_amount", "passenger_count", "ratecodeid", "tip_amount")
    }
    fields |= {name: epoch_seconds(col(name)) for name in (DROPOFF, PICKUP)}
    return trip_quality.reconcile_layouts(
        cast_expected(trips, "ratecodeid int"), fields
    )


def value_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure distribution drift in fares, tips, distances and durations between layouts."""
    source_columns = ["fare_amount", "tip_amount", "trip_distance"]
    trips = read_enriched_trips(
        spark, data_dir, *(f"{name} double" for name in source_columns)
    )
    return trip_quality.compare_distributions(trips, [*source_columns, "duration"])


def arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize arrival lag per layout and day, which indicates when a day's data is complete."""
    return trip_quality.arrival_lags(
        read_enriched_trips(spark, data_dir, "received_at timestamp_ntz"), ["layout"]
    )


def duration_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips whose duration is an IQR outlier for their rate code and weekday."""
    trips = enrich_trips(read_table(spark, data_dir, "trips_base"))
    group_keys = ["ratecodeid", "weekday"]
    return trip_quality.find_iqr_outliers(
        trips.select("trip_id", *group_keys, "duration"), group_keys, "duration"
    )


def overlapping_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips that overlap an earlier trip of the same cab, a sign of clock errors or shared cab ids."""
    return trip_quality.find_overlapping_trips(
        read_table(spark, data_dir, "trips_base")
    )


def replacement_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each rebooked trip to its original trip, through replacement chains of any length."""
    return trip_links.trace_rebookings(read_table(spark, data_dir, "trips_changed"))


def duplicate_trip_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group trip ids that refer to the same ride, across layouts and rebookings."""
    id_fields = (
        f"{name} bigint"
        for name in ("cab_id", "pickup_zone_id", "dropoff_zone_id", "replaces_trip_id")
    )
    return trip_links.group_duplicate_trips(
        read_enriched_trips(spark, data_dir, *id_fields)
    )
