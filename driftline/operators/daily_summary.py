"""A daily trip summary table, refreshed incrementally without rereading processed batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from driftline.operators.deliveries import (
    ids,
    list_deliveries,
    plan_replacements,
    build_delivery_properties,
)
from driftline.operators.features import (
    DROPOFF,
    PICKUP,
    parse_timestamps,
    with_duration,
)
from driftline.operators.reports import trip_aggregates
from driftline.sources.batches import Batches, BatchId
from driftline.sources.versioned_table import VersionedTable


class DailySummary:
    """A daily summary and its per-batch partial aggregates, stored under `path`.

    When a file is redelivered, its previous contribution is removed and the summary is recomputed
    from the partial aggregates, which have one row per batch and day.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._contributions = VersionedTable(
            spark, f"{path}/contributions", partition_by="batch_id"
        )
        self._summary = VersionedTable(spark, f"{path}/summary")

    def refresh(self, batches: Batches) -> list[BatchId]:
        """Process new batches that are the latest delivery of their file, and return their IDs."""
        base_version = self._contributions.version().number
        added, removed = plan_replacements(
            self._contributions, list_deliveries(batches)
        )
        trips = with_duration(
            parse_timestamps(batches.only(ids(added)).with_columns([PICKUP, DROPOFF]))
        )
        daily_df = trips.groupBy(
            "batch_id", col(PICKUP).cast("date").alias("pickup_date")
        ).agg(*trip_aggregates())
        properties = build_delivery_properties(self._contributions, added, removed)
        self._contributions.replace_partitions(
            daily_df, ids(removed), properties, base_version
        )
        sums = (F.sum(name).alias(name) for name in daily_df.columns[2:])
        self._summary.replace(
            self._contributions.read().groupBy("pickup_date").agg(*sums)
        )
        return ids(added)

    def read(self) -> DataFrame:
        """Return one row per `pickup_date`, which is null for trips without a valid pickup time."""
        return self._summary.read()
