"""Jobs that backfill the streaming tables by replaying the landing tables in arrival order."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from driftline.functions.times import epoch_seconds
from driftline.operators.conform import cast_expected
from driftline.operators.features import (
    DERIVED_COLUMNS,
    DERIVED_TYPES,
    DROPOFF,
    PICKUP,
    RATE_CODE,
    REQUIRED_COLUMNS,
    with_duration,
)
from driftline.sources.collection import Collection
from driftline.sources.scratch import output_folder
from driftline.sources.tables import read_table
from driftline.sources.versioned_table import VersionedTable
from driftline.streaming import ingest, monitors, trip_tables
from driftline.streaming.replay import Replay, run_replays
from driftline.streaming.sinks import (
    METRICS_VERSION_COLUMN,
    create_metrics_table,
    keep_current,
)

# A backfill stops after this many slices and resumes from its checkpoint.
SLICES_PER_RUN = 2
# CSV lines and JSON bodies need parsing, so it takes far fewer of them than typed rows to justify a task.
TEXTS_PER_TASK = 3_500
ROWS_PER_STATE_PARTITION = 50_000_000


def stream_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest a stream of CSV lines with schema evolution and exactly-once writes."""
    output_dir = output_folder(spark, output)
    replay = Replay(
        read_table(spark, data_dir, "csv_lines"),
        col("line_id"),
        min_rows_per_task=TEXTS_PER_TASK,
    )
    collection = Collection(spark, f"{output_dir}/collection")
    read_catalog = partial(read_table, spark, data_dir, "csv_batches")
    start_query = partial(
        ingest.start_line_ingest,
        replay.stream,
        read_catalog,
        collection,
        f"{output_dir}/checkpoint",
    )
    run_replays([replay], start_query, SLICES_PER_RUN)
    records = collection.scan(
        "trip_id bigint, surcharge double", as_stored=DERIVED_COLUMNS
    )
    return records.select(
        "line_id",
        col("batch_id").cast("bigint"),
        "trip_id",
        "surcharge",
        *DERIVED_TYPES,
    )


def stream_dedup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate resent trips before writing to the collection, which has no unique key. Corrections are kept."""
    output_dir = output_folder(spark, output)
    replay = _create_replay(spark, data_dir, "trips_base")
    collection = Collection(spark, f"{output_dir}/collection")
    start_query = partial(
        ingest.start_trip_dedup, replay.stream, collection, f"{output_dir}/checkpoint"
    )
    run_replays(
        [replay],
        partial(start_query, state_partitions=_num_state_partitions(replay)),
        SLICES_PER_RUN,
    )
    schema = (
        f"trip_id bigint, {PICKUP} timestamp_ntz, ratecodeid int, fare_amount double, tip_amount double, "
        "channel string, duration bigint"
    )
    return collection.scan(as_stored=schema).drop("doc", "batch_id", "line_id")


def stream_field_registry(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain a registry of the fields and value types seen in incoming documents."""
    documents = read_table(spark, data_dir, "trip_documents")
    replay = Replay(
        documents, epoch_seconds(col("stored_at")), min_rows_per_task=TEXTS_PER_TASK
    )
    registry = monitors.field_registry(replay.stream)
    return _run_monitor(
        replay, registry, ["field_name", "value_type"], output, SLICES_PER_RUN
    )


def stream_hourly_trips(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate trip count and total duration by pickup hour and rate, counting very late rows separately."""
    replay = _create_replay(spark, data_dir, "trips_base", *REQUIRED_COLUMNS)
    return _run_monitor(
        replay,
        monitors.hourly_trips(replay.stream),
        ["hour_start", "rate_code_name"],
        output,
    )


def stream_bad_value_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Monitor the feed for cast failures and flag days with a high failure rate."""
    replay = _create_replay(
        spark, data_dir, "trips_changed", PICKUP, RATE_CODE, "passenger_count"
    )
    return _run_monitor(
        replay, monitors.daily_bad_values(replay.stream), ["received_date"], output
    )


def stream_trip_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the latest version of each trip, handling out-of-order arrivals."""
    output_dir = output_folder(spark, output)
    replay = _create_replay(
        spark,
        data_dir,
        "trips_changed",
        "trip_id",
        PICKUP,
        DROPOFF,
        "fare_amount",
        "passenger_count",
    )
    versions = cast_expected(with_duration(replay.stream), "passenger_count int")
    ordering_cols = ["received_at", "fare_amount", "duration", "passenger_count"]
    table = trip_tables.create_trip_version_table(
        spark, f"{output_dir}/trips", ordering_cols
    )
    start_query = partial(
        trip_tables.start_latest_versions, versions, table, f"{output_dir}/checkpoint"
    )
    run_replays([replay], start_query, SLICES_PER_RUN)
    table.compact()
    return table.read()


def stream_cab_shifts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sessionize each cab's incoming trips into shifts and sum the occupied time."""
    output_dir = output_folder(spark, output)
    replay = _create_replay(spark, data_dir, "trips_base", "cab_id", PICKUP, DROPOFF)
    table = trip_tables.create_shift_table(spark, f"{output_dir}/shifts")
    run_replays(
        [replay],
        partial(
            trip_tables.start_cab_shifts,
            replay.stream,
            table,
            f"{output_dir}/checkpoint",
        ),
    )
    table.compact()
    return table.read()


def stream_resend_match(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Join trips resent by the new feed to their originals in the old feed while both layouts run in parallel."""
    output_dir = output_folder(spark, output)
    base = _create_replay(spark, data_dir, "trips_base", "trip_id", "fare_amount")
    changed = _create_replay(spark, data_dir, "trips_changed", "trip_id", "fare_amount")
    table = VersionedTable(spark, f"{output_dir}/matches")
    start_query = partial(
        trip_tables.start_resend_match,
        base.stream,
        changed.stream,
        table,
        f"{output_dir}/checkpoint",
    )
    run_replays(
        [base, changed],
        partial(
            start_query,
            state_partitions=_num_state_partitions(base, changed),
            count_state_rows=False,
        ),
    )
    return table.read()


def _create_replay(
    spark: SparkSession, data_dir: str, name: str, *columns: str
) -> Replay:
    """Create a trip table replay ordered by `received_at`, projected to that column plus `columns` if given."""
    trips = read_table(spark, data_dir, name)
    return Replay(
        trips.select("received_at", *columns) if columns else trips,
        epoch_seconds(col("received_at")),
    )


def _num_state_partitions(*replays: Replay) -> int:
    """Return the number of state store partitions: one per core, or more if the row count requires it."""
    n_cores = replays[0].stream.sparkSession.sparkContext.defaultParallelism
    return max(
        n_cores, sum(replay.n_rows for replay in replays) // ROWS_PER_STATE_PARTITION
    )


def _run_monitor(
    replay: Replay,
    metrics: DataFrame,
    keys: list[str],
    output: str | None,
    slices_per_run: int | None = None,
) -> DataFrame:
    output_dir = output_folder(metrics.sparkSession, output)
    table = create_metrics_table(metrics.sparkSession, f"{output_dir}/figures", keys)
    run_replays(
        [replay],
        partial(keep_current, metrics, table, f"{output_dir}/checkpoint"),
        slices_per_run,
    )
    return table.read().drop(METRICS_VERSION_COLUMN)
