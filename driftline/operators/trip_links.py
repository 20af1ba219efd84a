"""Record linkage for trip ids, needed because the feed has no reliable key."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lit, when

from driftline.functions.times import epoch_seconds, period_index
from driftline.joins import lookup_join
from driftline.operators.features import DROPOFF
from driftline.operators.graphs import connected_components, find_roots
from driftline.sources.scratch import materialize

_ROUTE_KEYS = ["cab_id", "pickup_zone_id", "dropoff_zone_id"]


def trace_rebookings(trips: DataFrame) -> DataFrame:
    """Resolve each rebooked trip to its original trip, flagging chains that contain a cycle."""
    parents = (
        trips.filter(col("replaces_trip_id").isNotNull())
        .groupBy(col("trip_id").alias("node"))
        .agg(F.min("replaces_trip_id").alias("parent"))
    )
    roots = find_roots(parents).withColumnRenamed("root", "trip_id")
    has_root = col("trip_id").isNotNull()
    return lookup_join(
        roots,
        _existing_trip_ids(roots, trips).withColumn("is_found", lit(True)),
        "trip_id",
        "left",
    ).select(
        col("node").alias("trip_id"),
        col("trip_id").alias("original_trip_id"),
        "n_steps",
        when(has_root, col("is_found").isNotNull()).alias("original_found"),
        (~has_root).alias("is_loop"),
    )


def group_duplicate_trips(trips: DataFrame, tolerance_seconds: int = 60) -> DataFrame:
    """Group trip ids that describe the same ride, adding `group_id` (the minimum id) and `group_size`.

    Two ids are linked by a rebooking, or by the same cab and zones with drop-offs at most
    `tolerance_seconds` apart. Groups are the connected components of these links.
    """
    components = connected_components(
        _duplicate_trip_edges(trips, tolerance_seconds).union(_rebooking_edges(trips))
    )
    component_sizes = materialize(components.groupBy("root").count())
    return (
        lookup_join(components, component_sizes, "root")
        .select("node", "root", "count")
        .toDF("trip_id", "group_id", "group_size")
    )


def _duplicate_trip_edges(trips: DataFrame, tolerance_seconds: int) -> DataFrame:
    """Build at most two edges per row, giving the same connected components as all matching pairs would.

    Drop-offs in a time bucket of `tolerance_seconds + 1` seconds are all within tolerance, so each id links
    to the bucket's minimum id. Two buckets are linked if the last drop-off of one is within tolerance of the
    first of the next. A route aggregates to at most one row per bucket, regardless of its trip count.
    """
    bucket_keys = [*_ROUTE_KEYS, "slot"]
    bucketed_trips = (
        trips.dropna(subset=[*_ROUTE_KEYS, DROPOFF])
        .select(*_ROUTE_KEYS, "trip_id", epoch_seconds(col(DROPOFF)).alias("end"))
        .withColumn("slot", period_index(col("end"), tolerance_seconds + 1))
    )
    route_window = Window.partitionBy(*_ROUTE_KEYS).orderBy("slot")
    is_within_tolerance = (
        col("first_end") - lag("last_end").over(route_window) <= tolerance_seconds
    )
    buckets = materialize(
        bucketed_trips.groupBy(*bucket_keys)
        .agg(
            F.min("trip_id").alias("least_id"),
            (F.min("trip_id") != F.max("trip_id")).alias("is_shared"),
            F.min("end").alias("first_end"),
            F.max("end").alias("last_end"),
        )
        .withColumn(
            "neighbour_id",
            when(is_within_tolerance, lag("least_id").over(route_window)),
        )
        .filter(col("is_shared") | (col("neighbour_id") != col("least_id")))
    )
    intra_bucket_edges = lookup_join(
        bucketed_trips, buckets.filter("is_shared"), bucket_keys
    ).select("trip_id", "least_id")
    return intra_bucket_edges.union(
        buckets.select("neighbour_id", "least_id").dropna()
    ).toDF("a", "b")


def _rebooking_edges(trips: DataFrame) -> DataFrame:
    edges = (
        trips.select("trip_id", "replaces_trip_id")
        .filter("replaces_trip_id IS NOT NULL")
        .toDF("a", "trip_id")
    )
    return lookup_join(edges, _existing_trip_ids(edges, trips), "trip_id").select(
        "a", col("trip_id").alias("b")
    )


def _existing_trip_ids(candidates: DataFrame, trips: DataFrame) -> DataFrame:
    """Return the distinct trip ids in `candidates` that exist in `trips`. Both sides are deduplicated to avoid skew."""
    return materialize(
        trips.select("trip_id")
        .distinct()
        .join(candidates.select("trip_id").distinct(), "trip_id")
    )
