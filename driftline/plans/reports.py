"""Reporting jobs over trips from all layouts."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from driftline.operators import reports
from driftline.operators.daily_summary import DailySummary
from driftline.operators.documents import parse_documents, with_typed_fields
from driftline.operators.features import PICKUP
from driftline.plans.inputs import (
    read_enriched_trips,
    read_landed_batches,
    read_raw_documents,
)
from driftline.sources.scratch import output_folder
from driftline.sources.tables import read_table


def rate_calendar_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trip count and total duration by rate name, year, month and weekday across both layouts."""
    return reports.summarize_by_rate_and_calendar(read_enriched_trips(spark, data_dir))


def daily_summary_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    first_build_at: str = "2024-01-10",
) -> DataFrame:
    """Build the daily summary from batches that arrived before `first_build_at`, then refresh it with the rest."""
    summary = DailySummary(spark, output_folder(spark, output))
    batches = read_landed_batches(spark, data_dir)
    is_initial_load = col("arrived_at") < lit(first_build_at).cast("timestamp_ntz")
    for batch_filter in (is_initial_load, ~is_initial_load):
        summary.refresh(replace(batches, catalog=batches.catalog.filter(batch_filter)))
    return summary.read()


def calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up trip counts and fares by month, year and grand total, directly from mixed-schema documents."""
    documents = parse_documents(read_raw_documents(spark, data_dir))
    return reports.fares_by_period(
        with_typed_fields(documents, f"{PICKUP} timestamp_ntz, fare_amount double")
    )


def duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact trip duration percentiles by rate name and weekday."""
    return reports.compute_duration_percentiles(read_enriched_trips(spark, data_dir))


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate monthly duration quantiles, avoiding a full sort."""
    return reports.approx_monthly_duration_percentiles(
        read_enriched_trips(spark, data_dir)
    )


def weekday_hour_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate demand and mean duration by weekday and hour, deduplicating resent trips."""
    return reports.demand_by_hour(
        read_enriched_trips(spark, data_dir, "received_at timestamp_ntz")
    )


def monthly_rate_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each rate's monthly share of trips across both layouts."""
    return reports.rate_mix(read_enriched_trips(spark, data_dir))


def longest_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten longest trips per month for manual review."""
    return reports.longest_trips_per_month(read_enriched_trips(spark, data_dir))


def district_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trip counts, durations and fares by origin and destination district across both layouts."""
    trips = read_enriched_trips(
        spark,
        data_dir,
        "pickup_zone_id bigint",
        "dropoff_zone_id bigint",
        "fare_amount double",
        "surcharge double",
    )
    return reports.flows_between_districts(trips, read_table(spark, data_dir, "zones"))
