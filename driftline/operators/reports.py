"""Reports over enriched trips. Each uses partial aggregation before shuffling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    dayofweek,
    desc,
    grouping,
    hour,
    lit,
    month,
    percentile_approx,
    row_number,
    try_divide,
    when,
    year,
    zeroifnull,
)

from driftline.functions.times import epoch_seconds, from_epoch_seconds
from driftline.functions.values import finite_or_null
from driftline.joins import lookup_join
from driftline.operators.features import DROPOFF, PICKUP
from driftline.operators.ordered import exact_quantiles
from driftline.operators.upsert import latest_rows

PERCENTILES = {"p50": 50, "p90": 90, "p99": 99}


def trip_aggregates() -> list[Column]:
    """Return aggregate expressions for trip count, non-null duration count and total duration."""
    return [
        count("*").alias("n_trips"),
        count("duration").alias("n_timed"),
        F.sum("duration").alias("total_duration"),
    ]


def summarize_by_rate_and_calendar(trips: DataFrame) -> DataFrame:
    """Aggregate trip counts and total duration by rate name, year, month and weekday."""
    return trips.groupBy("rate_code_name", "year", "month", "weekday").agg(
        *trip_aggregates()
    )


def fares_by_period(trips: DataFrame) -> DataFrame:
    """Roll up trip counts and fares by month, by year and overall. `grain` identifies the level."""
    count_exprs = [count("*").alias("n_trips"), count("fare_amount").alias("n_fares")]
    monthly_totals = trips.groupBy(
        year(PICKUP).alias("year"), month(PICKUP).alias("month")
    ).agg(*count_exprs, F.sum("fare_amount").alias("total_fare"))
    # A rollup of empty input has no grand total. Force one with a zero-count month that is filtered out later.
    placeholder = trips.sparkSession.range(1, numPartitions=1).select(
        lit(0).alias("n_trips"), lit(0).alias("n_fares")
    )
    grain = (
        when(grouping("year") == 1, "all")
        .when(grouping("month") == 1, "year")
        .otherwise("month")
    )
    return (
        monthly_totals.unionByName(placeholder, allowMissingColumns=True)
        .rollup("year", "month")
        .agg(
            grain.alias("grain"),
            *(F.sum(name).alias(name) for name in monthly_totals.columns[2:]),
        )
        .filter((col("n_trips") > 0) | (col("grain") == "all"))
        .select("grain", *monthly_totals.columns)
    )


def compute_duration_percentiles(trips: DataFrame) -> DataFrame:
    """Compute exact percentiles of positive durations by rate name and weekday."""
    cleaned_trips = trips.withColumn("duration", _positive_or_null("duration"))
    percentiles = exact_quantiles(
        cleaned_trips, ["rate_code_name", "weekday"], "duration", PERCENTILES
    )
    return percentiles.withColumnRenamed("n", "n_trips")


def approx_monthly_duration_percentiles(
    trips: DataFrame, accuracy: int = 2_000
) -> DataFrame:
    """Estimate monthly duration percentiles with a mergeable sketch. Relative rank error is at most `1 / accuracy`."""
    estimates = percentile_approx(
        "duration", [percent / 100 for percent in PERCENTILES.values()], accuracy
    )
    return (
        trips.groupBy("year", "month")
        .agg(
            count("duration").alias("n_trips"),
            *(estimates[i].alias(name) for i, name in enumerate(PERCENTILES)),
        )
        .filter(col("n_trips") > 0)
    )


def demand_by_hour(trips: DataFrame) -> DataFrame:
    """Compute trip count, day count and mean duration for all 168 hours of the week from each trip's latest version."""
    epoch_columns = {
        "start": epoch_seconds(col(PICKUP)),
        "end": epoch_seconds(col(DROPOFF)),
    }
    # A version with a null pickup has the lowest precedence, and matches no hour if it is the only version.
    versions = trips.withColumns(
        {**epoch_columns, "has_pickup": col(PICKUP).isNotNull()}
    )
    demand = (
        latest_rows(versions, "trip_id", ["has_pickup", "received_at", "start", "end"])
        .withColumns(
            {
                "pickup": from_epoch_seconds(col("start")),
                "duration": col("end") - col("start"),
            }
        )
        .groupBy(dayofweek("pickup").alias("weekday"), hour("pickup").alias("hour"))
        .agg(
            count("*").alias("n_trips"),
            count_distinct(col("pickup").cast("date")).alias("n_days"),
            avg(_positive_or_null("duration")).alias("mean_duration"),
        )
    )
    hours = trips.sparkSession.range(7 * 24, numPartitions=1)
    hour_spine = hours.selectExpr(
        "int(id DIV 24 + 1) AS weekday", "int(id % 24) AS hour"
    )
    return hour_spine.join(demand, ["weekday", "hour"], "left").fillna(
        0, ["n_trips", "n_days"]
    )


def rate_mix(trips: DataFrame) -> DataFrame:
    """Compute trip count, monthly share, previous-month count and year-to-date count by month and rate."""
    counts = trips.groupBy("year", "month", "rate_code_name").agg(
        count("year").alias("n_trips")
    )
    n_trips = col("n_trips")
    month_index = col("year") * 12 + col("month")
    previous_month_window = (
        Window.partitionBy("rate_code_name").orderBy(month_index).rangeBetween(-1, -1)
    )
    return counts.filter(n_trips > 0).withColumns(
        {
            "month_share": n_trips
            / F.sum(n_trips).over(Window.partitionBy("year", "month")),
            "previous_trips": zeroifnull(F.sum(n_trips).over(previous_month_window)),
            "year_to_date": F.sum(n_trips).over(
                Window.partitionBy("rate_code_name", "year").orderBy("month")
            ),
        }
    )


def longest_trips_per_month(trips: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` longest trips per month. Each task keeps only its local top N before the final ranking."""
    rank_window = Window.partitionBy("year", "month").orderBy(
        desc("duration"), "trip_id"
    )
    return (
        trips.groupBy("year", "month", "trip_id")
        .agg(F.max("duration").alias("duration"))
        .filter(col("duration").isNotNull())
        .select(
            "year",
            "month",
            row_number().over(rank_window).alias("place"),
            "trip_id",
            "duration",
        )
        .filter(col("place") <= top_n)
    )


def flows_between_districts(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute trip count, mean duration, fares and surcharges per district pair, aggregating before the zone join."""
    flows = trips.groupBy("pickup_zone_id", "dropoff_zone_id").agg(
        count("*").alias("n_trips"),
        count(_positive_or_null("duration")).alias("n_timed"),
        F.sum(_positive_or_null("duration").cast("double")).alias("seconds"),
        F.sum(finite_or_null(col("fare_amount"))).alias("total_fare"),
        F.sum(finite_or_null(col("surcharge"))).alias("total_surcharge"),
    )
    for zone_col, district_col in (
        ("pickup_zone_id", "from_district"),
        ("dropoff_zone_id", "to_district"),
    ):
        flows = lookup_join(
            flows,
            zones.select("zone_id", "district").toDF(zone_col, district_col),
            zone_col,
            "left",
        )
    return flows.groupBy("from_district", "to_district").agg(
        F.sum("n_trips").alias("n_trips"),
        try_divide(F.sum("seconds"), F.sum("n_timed")).alias("mean_duration"),
        F.sum("total_fare").alias("total_fare"),
        F.sum("total_surcharge").alias("total_surcharge"),
    )


def _positive_or_null(name: str) -> Column:
    return when(col(name) > 0, col(name))
