"""Exactly-once sinks that write micro-batches to versioned tables."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by
from pyspark.sql.streaming import StreamingQuery

from driftline.sources.merging_table import MergingTable
from driftline.sources.versioned_table import VersionedTable

WriteFunction = Callable[[DataFrame, Mapping[str, Any]], object]

METRICS_VERSION_COLUMN = "version"

_SETTINGS_LOCK = threading.RLock()
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_STATE_CONFIG = {
    f"{_STATE_STORE_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    # Use one state store per stream-stream join instead of four.
    "spark.sql.streaming.join.stateFormatVersion": "3",
}


def write_once(
    stream: DataFrame, table: VersionedTable, checkpoint: str, write: WriteFunction
) -> StreamingQuery:
    """Call `write(batch_df, progress)` for each micro-batch not yet committed to `table`.

    `write` must commit `progress` as table properties atomically with its rows. Spark replays a
    micro-batch if the job stopped before the checkpoint was saved, and the stored progress identifies the replay.
    """

    def process_batch(batch_df: DataFrame, micro_batch_id: int) -> None:
        progress_key = f"stream {table.spark.sparkContext.getLocalProperty('sql.streaming.queryId')}"
        if micro_batch_id > table.properties().get(progress_key, -1):
            write(batch_df, {progress_key: micro_batch_id})
        else:
            # Stateful operators save their state only when their output is consumed.
            batch_df.write.format("noop").mode("append").save()

    return (
        stream.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", checkpoint)
        .start()
    )


def create_metrics_table(
    spark: SparkSession, path: str, keys: Sequence[str]
) -> MergingTable:
    """Create a table for `keep_current` with the latest metrics per `keys` group and their `METRICS_VERSION_COLUMN`."""

    def get_latest_metrics(df: DataFrame) -> DataFrame:
        metric_columns = df.drop(*keys).columns
        return df.groupBy(*keys).agg(
            *(
                max_by(name, METRICS_VERSION_COLUMN).alias(name)
                for name in metric_columns
            )
        )

    return MergingTable(spark, path, get_latest_metrics)


def keep_current(
    aggregate: DataFrame, figures: MergingTable, checkpoint: str, n_partitions: int = 2
) -> StreamingQuery:
    """Upsert a streaming aggregate into a table from `create_metrics_table`, writing only the changed groups.

    Intended for aggregates whose group count does not grow with data volume, such as one group per hour.
    Partial aggregation still runs in every task, but `n_partitions` are enough to hold the totals.
    """

    def write_batch(batch_df: DataFrame, _: int) -> None:
        base_version = figures.table.version().number
        figures.table.append(
            batch_df.withColumn(METRICS_VERSION_COLUMN, lit(base_version + 1)),
            after=base_version,
        )

    writer = aggregate.writeStream.outputMode("update").foreachBatch(write_batch)
    with _settings(
        aggregate.sparkSession, {_SHUFFLE_PARTITIONS_KEY: str(n_partitions)}
    ):
        return writer.option("checkpointLocation", checkpoint).start()


def use_rocksdb_state_store(
    spark: SparkSession, n_partitions: int | None = None, count_rows: bool = True
) -> AbstractContextManager[None]:
    """Use the RocksDB state store for queries started in the block, unless the session already sets a provider.

    `n_partitions` permanently fixes a query's state partition count and defaults to the shuffle partition count.
    `count_rows` tracks `numRowsTotal` in progress reports, at the cost of an extra lookup before each key is written.
    """
    settings = (
        {}
        if spark.conf.get(f"{_STATE_STORE_PREFIX}.providerClass", None)
        else dict(_ROCKSDB_STATE_CONFIG)
    )
    if n_partitions is not None:
        settings[_SHUFFLE_PARTITIONS_KEY] = str(n_partitions)
    if not count_rows:
        settings[f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows"] = "false"
    return _settings(spark, settings)


@contextmanager
def _settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings. A query copies them at startup and keeps them after the block exits."""
    with _SETTINGS_LOCK:
        previous_settings = {key: spark.conf.get(key, None) for key in settings}
        try:
            for key, value in settings.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in previous_settings.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)
