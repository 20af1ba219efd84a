"""Read-only jobs that conform and enrich typed trips with row-level transforms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count_if, get, posexplode, when

from driftline.functions import codes, times
from driftline.operators.conform import cast_expected, select_expected, union_layouts
from driftline.operators.features import (
    DERIVED_TYPES,
    DROPOFF,
    PICKUP,
    RATE_CODE,
    RATE_CODE_NAMES,
    REQUIRED_COLUMNS,
    TIME_COLUMNS,
    decode_with_lookup,
    enrich_trips,
    parse_timestamps,
    with_calendar,
    with_duration,
    with_rate_code_name,
)
from driftline.plans.inputs import read_enriched_trips, read_trips_by_layout
from driftline.sources.tables import read_table

CORE_TRIP_SCHEMA = (
    f"trip_id bigint, cab_id bigint, {TIME_COLUMNS}, ratecodeid int, passenger_count int, fare_amount double, "
    "channel string"
)


def sql_view(
    spark: SparkSession, data_dir: str, view: str = "delivered_trips"
) -> DataFrame:
    """Register the changed layout as the temp view `view` and summarize its raw passenger counts."""
    read_table(spark, data_dir, "trips_changed").createOrReplaceTempView(view)
    return spark.sql(
        """
        SELECT passenger_count,
               count(*) AS n_rows,
               count(DISTINCT trip_id) AS n_trips,
               min(received_at) AS first_received,
               max(received_at) AS last_received
        FROM IDENTIFIER(:view)
        GROUP BY passenger_count
        """,
        {"view": view},
    )


def select_expected_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select only the expected columns from the changed layout, null-filling missing ones and keeping source types."""
    return select_expected(
        read_table(spark, data_dir, "trips_changed"), CORE_TRIP_SCHEMA, REQUIRED_COLUMNS
    )


def cast_expected_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the changed layout's expected columns to their target types, passing other columns through."""
    return cast_expected(read_table(spark, data_dir, "trips_changed"), CORE_TRIP_SCHEMA)


def conform_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform both layouts to the expected schema and union them."""
    return union_layouts(
        read_trips_by_layout(spark, data_dir), CORE_TRIP_SCHEMA, REQUIRED_COLUMNS
    )


def enriched_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changed layout with the pickup timestamp parsed in place and five derived columns added."""
    return enrich_trips(read_table(spark, data_dir, "trips_changed"))


def trip_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changed layout's derived columns alongside their inputs."""
    return enriched_trips(spark, data_dir).select(
        "trip_id",
        "surcharge",
        PICKUP,
        times.epoch_seconds(col(PICKUP)).alias("pickup_epoch"),
        times.epoch_seconds(col(DROPOFF)).alias("dropoff_epoch"),
        codes.is_known(col(RATE_CODE), RATE_CODE_NAMES).alias("is_known_code"),
        *DERIVED_TYPES,
    )


def parsed_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw pickup string in the changed layout alongside its parsed timestamp."""
    trips = read_table(spark, data_dir, "trips_changed").withColumn(
        "delivered_pickup", col(PICKUP)
    )
    return parse_timestamps(trips).select("trip_id", "delivered_pickup", PICKUP)


def trip_epochs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's pickup and drop-off times as integer epoch seconds."""
    return read_enriched_trips(spark, data_dir).select(
        "layout",
        "trip_id",
        times.epoch_seconds(col(PICKUP)).alias("pickup_epoch"),
        times.epoch_seconds(col(DROPOFF)).alias("dropoff_epoch"),
    )


def trip_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each trip's signed duration in seconds, without the other enrichment steps."""
    return with_duration(conform_layouts(spark, data_dir)).select(
        "layout", "trip_id", "duration"
    )


def zoned_duration(
    spark: SparkSession, data_dir: str, zone: str = "America/New_York"
) -> DataFrame:
    """Compute each trip's timezone-naive duration and its DST-aware elapsed duration in `zone`."""
    pickup, dropoff = col(PICKUP), col(DROPOFF)
    return read_table(spark, data_dir, "trips_base").select(
        "trip_id",
        times.truncate_time(times.to_utc(pickup, zone)).alias("pickup_utc"),
        times.duration_seconds(pickup, dropoff).alias("clock_duration"),
        times.duration_seconds(pickup, dropoff, zone).alias("elapsed_duration"),
    )


def calendar_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changed layout's parsed pickup timestamp with its month, year and weekday."""
    trips = with_calendar(read_table(spark, data_dir, "trips_changed"))
    return trips.select("trip_id", PICKUP, "month", "year", "weekday")


def pickup_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's pickup month (1-12)."""
    return read_enriched_trips(spark, data_dir).select("layout", "trip_id", "month")


def pickup_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calendar year of each trip's pickup."""
    return read_enriched_trips(spark, data_dir).select("layout", "trip_id", "year")


def pickup_weekdays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's pickup weekday (1 = Sunday, 7 = Saturday)."""
    return read_enriched_trips(spark, data_dir).select("layout", "trip_id", "weekday")


def known_code_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each trip's rate code is known; the flag is null for a null code."""
    is_known = codes.is_known(col("ratecodeid"), RATE_CODE_NAMES)
    return read_enriched_trips(spark, data_dir).select(
        "layout", "trip_id", "ratecodeid", is_known.alias("is_known_code")
    )


def known_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's rate code, replacing unknown codes with null. No rows are dropped."""
    known_code = when(col("is_known_code"), col("ratecodeid").cast("int"))
    return known_code_flags(spark, data_dir).select(
        "layout", "trip_id", known_code.alias("known_code")
    )


def rate_code_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the label for each trip's integer rate code in the base layout."""
    label = codes.decode(col("ratecodeid"), RATE_CODE_NAMES)
    return read_table(spark, data_dir, "trips_base").select(
        "trip_id", "ratecodeid", label.alias("label")
    )


def rate_code_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the rate name for each trip in the changed layout, where codes arrive as doubles."""
    trips = with_rate_code_name(read_table(spark, data_dir, "trips_changed"))
    return trips.select("trip_id", "ratecodeid", "rate_code_name")


def rate_dictionary_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips for every code in the rate dictionary, including codes with no trips."""
    code = col("ratecodeid")
    counts = array(*(count_if(code == known_code) for known_code in RATE_CODE_NAMES))
    entries = posexplode(codes.literal_map(RATE_CODE_NAMES)).alias(
        "index", "ratecodeid", "rate_code_name"
    )
    return (
        conform_layouts(spark, data_dir)
        .agg(counts.alias("counts"))
        .select("counts", entries)
        .select(code, "rate_code_name", get("counts", col("index")).alias("n_trips"))
    )


def dictionary_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each trip's payment type with the user-supplied lookup table, keeping rows with unknown codes."""
    trips = union_layouts(
        read_trips_by_layout(spark, data_dir), "trip_id bigint, payment_type bigint"
    )
    decoded = decode_with_lookup(
        trips, read_table(spark, data_dir, "payment_types"), "payment_type"
    )
    return decoded.select(
        "layout", "trip_id", "payment_type", "is_known", "payment_name"
    )
