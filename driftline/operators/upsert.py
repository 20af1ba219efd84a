"""Upserts into tables with one row per key, rewriting only the partitions that a batch affects."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from driftline.functions.names import column
from driftline.functions.times import month_label
from driftline.joins import lookup_join
from driftline.sources.scratch import cached, distinct_values
from driftline.sources.versioned_table import VersionedTable

MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]

RECEIVED_MONTH = "received_month"


def latest_rows(
    rows: DataFrame, key: str, order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the `order_by` columns of the row that sorts last for each `key`, plus any extra `aggregates`.

    Nulls sort first and NaN last. This uses an aggregation rather than a window, so each task
    deduplicates its own rows before the shuffle.
    """
    deduplicated = rows.groupBy(key).agg(
        F.max(struct(*map(column, order_by))).alias("_winner"), *aggregates
    )
    return deduplicated.select(key, "_winner.*", *deduplicated.columns[2:])


def open_trip_table(spark: SparkSession, path: str) -> VersionedTable:
    """Open a target table for `upsert`, partitioned by the month in which each trip's version was received."""
    return VersionedTable(spark, path, partition_by=RECEIVED_MONTH)


def create_trip_table(rows: DataFrame, path: str) -> VersionedTable:
    """Create a trip table initialized with `rows`, which must be unique by key."""
    table = open_trip_table(rows.sparkSession, path)
    table.replace(_rebalance_by_month(rows))
    return table


def upsert(
    table: VersionedTable,
    changes: DataFrame,
    merge: MergeFunction,
    key: str = "trip_id",
) -> None:
    """Upsert `changes` into a trip table. They must be unique by key and have a non-null `received_at`.

    A scan of the key column finds the partitions that contain a changed key. These are atomically
    replaced with the result of `merge(stored, changes)`. No other partition is rewritten.
    """
    if not table.exists():
        table.append(_rebalance_by_month(merge(changes.limit(0), changes)), after=0)
        return
    with cached(changes):
        read_version = table.version().number
        stored = table.read()
        # Populating the cache provides size statistics for the changes, and their key range enables file skipping.
        min_key, max_key = changes.agg(F.min(key), F.max(key)).first()
        candidates = stored.filter(col(key).between(min_key, max_key))
        affected_partitions = distinct_values(
            lookup_join(candidates, changes.select(key), key, "semi"), RECEIVED_MONTH
        )
        affected_rows = stored.filter(
            col(RECEIVED_MONTH).isin(affected_partitions)
        ).drop(RECEIVED_MONTH)
        table.replace_partitions(
            _rebalance_by_month(merge(affected_rows, changes)),
            affected_partitions,
            after=read_version,
        )


def prefer_newer(
    stored: DataFrame, changes: DataFrame, key: str = "trip_id"
) -> DataFrame:
    """Merge `changes` into `stored`, ignoring any change received before the stored row.

    The result has the columns of both inputs. An applied change overwrites all of its columns, even with
    nulls, and leaves the others unchanged. `action` records whether the row was last inserted or updated,
    and is null if no merge has modified it.
    """
    stored_columns = stored.drop(key).columns
    change_columns = changes.drop(key).columns
    old, new = col("old"), col("new")
    should_apply = old.isNull() | (new["received_at"] >= old["received_at"])

    def merge_column(name: str) -> Column:
        stored_value = old[name] if name in stored_columns else lit(None)
        return (
            when(should_apply, new[name]).otherwise(stored_value)
            if name in change_columns
            else stored_value
        )

    merged_columns = {
        name: merge_column(name) for name in stored_columns + change_columns
    }
    merged_columns["action"] = (
        when(old.isNull(), "inserted")
        .when(should_apply, "updated")
        .otherwise(merge_column("action"))
    )
    return (
        stored.select(key, struct(*map(column, stored_columns)).alias("old"))
        .join(
            changes.select(key, struct(*map(column, change_columns)).alias("new")),
            key,
            "full",
        )
        .select(key, *(value.alias(name) for name, value in merged_columns.items()))
    )


def _rebalance_by_month(rows: DataFrame) -> DataFrame:
    """Add the month partition column and rebalance on it, to avoid small files and split large months across tasks."""
    return rows.withColumn(RECEIVED_MONTH, month_label(col("received_at"))).hint(
        "rebalance", RECEIVED_MONTH
    )
