"""Tables that grow with data volume and are updated incrementally from trip streams.

The latest-version and shift queries are stateless. Their tables hold the state, and each micro-batch appends
only its own pre-aggregated rows, regardless of table size or how late the trips arrive.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, explode, expr, greatest, lit
from pyspark.sql.streaming import StreamingQuery

from driftline.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    truncate_time,
    epoch_seconds,
    period_index,
)
from driftline.operators.features import PICKUP, parse_timestamps, with_duration
from driftline.operators.upsert import latest_rows
from driftline.sources.merging_table import MergingTable
from driftline.sources.versioned_table import VersionedTable
from driftline.streaming.ingest import ARRIVAL, deduplicate_deliveries
from driftline.streaming.sinks import use_rocksdb_state_store, write_once

_DELIVERY = ("trip_id", "received_at", "fare_amount")


def create_trip_version_table(
    spark: SparkSession, path: str, precedence: Sequence[str]
) -> MergingTable:
    """Create a table with each trip's latest row, ranked by the `precedence` columns, and its `n_versions`."""
    n_versions = F.sum("n_versions").alias("n_versions")
    return MergingTable(
        spark,
        path,
        lambda versions: latest_rows(versions, "trip_id", precedence, n_versions),
    )


def start_latest_versions(
    trips: DataFrame, versions: MergingTable, checkpoint: str
) -> StreamingQuery:
    """Upsert each micro-batch into a table from `create_trip_version_table`."""
    return write_once(
        trips.withColumn("n_versions", lit(1)),
        versions.table,
        checkpoint,
        versions.upsert,
    )


def create_shift_table(
    spark: SparkSession, path: str, break_seconds: int = 2 * SECONDS_PER_HOUR
) -> MergingTable:
    """Create a table that sessionizes each cab's pickups into shifts, split by gaps of at least `break_seconds`.

    Spans that start in the same `break_seconds` time bucket always share a shift and are pre-aggregated,
    so a cab contributes at most one row per bucket, regardless of its trip count.
    """
    time_bucket = period_index(epoch_seconds(col("first_pickup")), break_seconds)
    session_gap = lit(timedelta(seconds=break_seconds))
    return MergingTable(
        spark,
        path,
        lambda spans: _merge_spans(_aggregate_spans(spans, time_bucket), session_gap),
    )


def start_cab_shifts(
    trips: DataFrame, shifts: MergingTable, checkpoint: str
) -> StreamingQuery:
    """Upsert trips into a table from `create_shift_table`. An arbitrarily late trip can still merge two shifts."""
    pickup = truncate_time(col(PICKUP))
    trip_spans = (
        with_duration(parse_timestamps(trips))
        .dropna(subset=["cab_id", PICKUP])
        .select(
            "cab_id",
            pickup.alias("first_pickup"),
            pickup.alias("last_pickup"),
            lit(1).alias("n_trips"),
            greatest("duration", lit(0)).alias("busy_seconds"),
        )
    )
    return write_once(trip_spans, shifts.table, checkpoint, shifts.upsert)


def join_resent_trips(
    base: DataFrame,
    changed: DataFrame,
    max_delay: timedelta = timedelta(days=7),
    horizon: timedelta | None = None,
) -> DataFrame:
    """Join each distinct trip delivery in `base` to its resends in `changed` received up to `max_delay` later.

    The join key includes a time bucket, so a skewed trip id is spread across tasks and each row is compared
    only with deliveries in two adjacent buckets. `horizon` sets a watermark, as in `deduplicate_deliveries`,
    so streaming queries can evict state for deliveries that can no longer match.
    """
    bucket_seconds = int(max_delay.total_seconds()) + 1

    def prepare_join_side(trips: DataFrame, side: str) -> DataFrame:
        return deduplicate_deliveries(
            trips.select(*_DELIVERY), _DELIVERY, horizon
        ).select(
            "trip_id",
            col("received_at").alias(f"{side}_received"),
            col("fare_amount").alias(f"{side}_fare"),
            col(ARRIVAL).alias(f"{side}_arrival"),
            period_index(epoch_seconds(col("received_at")), bucket_seconds).alias(
                "period"
            ),
        )

    resent_df = prepare_join_side(changed, "changed").withColumn(
        "period", explode(array("period", col("period") - 1))
    )
    delay = col("changed_received") - col("base_received")
    # A looser event-time range condition, in the form Spark needs for state eviction. Spark adds whole days
    # in the session time zone, so the extra day keeps a daylight saving transition from cutting the range short.
    join_interval = f"INTERVAL {bucket_seconds + SECONDS_PER_DAY} SECONDS"
    in_time_range = expr(
        f"changed_arrival BETWEEN base_arrival AND base_arrival + {join_interval}"
    )
    return (
        prepare_join_side(base, "base")
        .join(resent_df, ["trip_id", "period"])
        .filter(delay.between(timedelta(0), max_delay) & in_time_range)
        .drop("period", "base_arrival", "changed_arrival")
        .withColumn("fare_differs", ~col("base_fare").eqNullSafe(col("changed_fare")))
    )


def start_resend_match(
    base: DataFrame,
    changed: DataFrame,
    table: VersionedTable,
    checkpoint: str,
    *,
    horizon: timedelta | None = None,
    state_partitions: int | None = None,
    count_state_rows: bool = True,
) -> StreamingQuery:
    """Append each match from `join_resent_trips` to `table` exactly once, as soon as both deliveries have arrived.

    Disabling `count_state_rows` makes the query cheaper, but its progress no longer reports the state row count.
    """
    with use_rocksdb_state_store(base.sparkSession, state_partitions, count_state_rows):
        return write_once(
            join_resent_trips(base, changed, horizon=horizon),
            table,
            checkpoint,
            table.append,
        )


def _aggregate_spans(spans: DataFrame, group: Column) -> DataFrame:
    totals = spans.groupBy("cab_id", group.alias("group")).agg(
        F.min("first_pickup").alias("first_pickup"),
        F.max("last_pickup").alias("last_pickup"),
        F.sum("n_trips").alias("n_trips"),
        F.sum("busy_seconds").alias("busy_seconds"),
    )
    return totals.drop("group")


def _merge_spans(spans: DataFrame, session_gap: Column) -> DataFrame:
    """Merge each cab's pickup spans that overlap or are less than `session_gap` apart."""
    cab_window = Window.partitionBy("cab_id").orderBy("first_pickup", "last_pickup")
    previous_end = F.max("last_pickup").over(
        cab_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = spans.withColumn(
        "starts_shift", col("first_pickup") - previous_end >= session_gap
    )
    return _aggregate_spans(
        flagged_df.withColumn("shift_no", count_if("starts_shift").over(cab_window)),
        col("shift_no"),
    )
