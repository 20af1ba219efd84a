from datetime import datetime, timedelta
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, xxhash64

from driftline.plans import streams, streams_sql
from driftline.sources.tables import read_table
from driftline.sources.versioned_table import VersionedTable
from driftline.streaming import ingest, monitors, trip_tables
from driftline.streaming.replay import Replay, run_replays
from driftline.streaming.sinks import (
    METRICS_VERSION_COLUMN,
    create_metrics_table,
    keep_current,
    use_rocksdb_state_store,
    write_once,
)
from tests.awkward_tables import DROPOFF, PICKUP, SCHEMAS
from tests.support import (
    assert_results_equal,
    data_files,
    frame,
    collect_sorted_rows,
    run_sql,
)

TRIP_SCHEMA = f"trip_id bigint, cab_id bigint, {PICKUP} timestamp_ntz, {DROPOFF} timestamp_ntz, RatecodeID int"
NOON = datetime(2024, 1, 15, 12)


def create_replay(spark, schema, *micro_batches):
    """Return a Replay and its stream for the given micro-batches, in order. Batches must be equal in size."""
    rows = [
        (batch_index, *row)
        for batch_index, batch in enumerate(micro_batches)
        for row in batch
    ]
    replay = Replay(
        frame(spark, f"slice_no int, {schema}", rows),
        col("slice_no"),
        len(micro_batches),
    )
    return replay, replay.stream.drop("slice_no")


def shuffled(spark, data_dir, table_name):
    df = read_table(spark, data_dir, table_name)
    return Replay(df, xxhash64(*df.columns))


def replay_with_crash(replay, start_query, table, monkeypatch):
    """Fail the query after it publishes its second micro-batch but before it checkpoints, then restart it."""
    original_publish = table.publish

    def publish_then_fail(*args, **kwargs):
        n_rows = original_publish(*args, **kwargs)
        if table.version().number == 2:
            raise InterruptedError
        return n_rows

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(table, "publish", publish_then_fail)
        run_replays([replay], start_query)
    run_replays([replay], start_query)


def test_new_schema_is_ingested_without_restart(spark, collection, tmp_path):
    catalog = [(1, "feed", "a", NOON, f"{PICKUP},{DROPOFF},RatecodeID")]
    replay, lines = create_replay(
        spark, SCHEMAS["csv_lines"], [(1, 1, ",,1")], [(2, 2, "2,0.5,,")]
    )
    read_catalog = partial(frame, spark, SCHEMAS["csv_batches"], catalog)
    replay.release(0)
    query = ingest.start_line_ingest(
        lines, read_catalog, collection, str(tmp_path / "checkpoint")
    )
    query.processAllAvailable()
    assert collection.documents().count() == 1

    catalog.append((2, "feed", "b", NOON, f"ratecodeid,surcharge,{DROPOFF},{PICKUP}"))
    run_replays([replay], lambda: query)

    stored_df = collection.scan("rate_code_name string, surcharge double")
    assert collect_sorted_rows(stored_df["line_id", "rate_code_name", "surcharge"]) == [
        (1, "Standard rate", None),
        (2, "JFK", 0.5),
    ]


@pytest.mark.parametrize("restart", ["never", "before the header", "after the header"])
def test_lines_that_arrive_before_their_header_are_stored_exactly_once(
    spark, collection, tmp_path, restart
):
    catalog = [(1, "feed", "a", NOON, f"{PICKUP},{DROPOFF},RatecodeID")]
    micro_batches = [(1, 1, ",,1"), (2, 2, "2,,"), (3, 3, "3,,")], [
        (4, 1, ",,1"),
        (5, 2, "2,,"),
        (6, 3, "3,,"),
    ]
    replay, lines = create_replay(spark, SCHEMAS["csv_lines"], *micro_batches)
    read_catalog = partial(frame, spark, SCHEMAS["csv_batches"], catalog)
    start_query = partial(
        ingest.start_line_ingest,
        lines,
        read_catalog,
        collection,
        str(tmp_path / "checkpoint"),
    )

    def read_stored_rows():
        return collect_sorted_rows(
            collection.scan("ratecodeid int")["line_id", "ratecodeid"]
        )

    replay.release(0)
    query = start_query()
    query.processAllAvailable()
    assert (read_stored_rows(), ingest.pending_batches(collection)) == (
        [(1, 1)],
        [2, 3],
    )

    if restart == "before the header":
        query = query.stop() or start_query()
    catalog.append((2, "feed", "b", NOON, f"ratecodeid,{DROPOFF},{PICKUP}"))
    if restart == "after the header":
        query = query.stop() or start_query()
        assert read_stored_rows() == [(1, 1), (2, 2)]
    run_replays([replay], lambda: query)
    assert (read_stored_rows(), ingest.pending_batches(collection)) == (
        [(1, 1), (2, 2), (4, 1), (5, 2)],
        [3],
    )


def test_deduplication_state_is_recovered_after_crash(
    spark, collection, tmp_path, monkeypatch
):
    def make_trip(trip_id, delay_days, code=1):
        return (trip_id, None, NOON, NOON, code, NOON + timedelta(days=delay_days))

    micro_batches = (
        [make_trip(1, 0), make_trip(1, 1)],
        [make_trip(2, 2), make_trip(1, 3)],
        [make_trip(2, 900), make_trip(1, 4, code=2)],
    )
    replay, trips = create_replay(
        spark, f"{TRIP_SCHEMA}, received_at timestamp_ntz", *micro_batches
    )
    start_query = partial(
        ingest.start_trip_dedup, trips, collection, str(tmp_path / "checkpoint")
    )
    replay_with_crash(replay, start_query, collection.table, monkeypatch)
    assert collect_sorted_rows(
        collection.scan("trip_id int, ratecodeid int")["trip_id", "ratecodeid"]
    ) == [(1, 1), (1, 2), (2, 1)]


def test_upsert_is_idempotent_and_keeps_latest_version(spark, tmp_path, monkeypatch):
    updated_at = NOON + timedelta(days=40)
    micro_batches = [(1, NOON, 5.0)], [(1, updated_at, None)], [(1, NOON, 9.0)]
    replay, trips = create_replay(
        spark, "trip_id bigint, received_at timestamp_ntz, fare double", *micro_batches
    )
    table = trip_tables.create_trip_version_table(
        spark, str(tmp_path / "trips"), ["received_at", "fare"]
    )
    start_query = partial(
        trip_tables.start_latest_versions, trips, table, str(tmp_path / "checkpoint")
    )
    replay_with_crash(replay, start_query, table.table, monkeypatch)
    assert collect_sorted_rows(
        table.read()["trip_id", "received_at", "fare", "n_versions"]
    ) == [(1, updated_at, None, 3)]


@pytest.mark.parametrize("kept", ["versions", "shifts"])
def test_small_micro_batch_writes_only_its_own_rows(spark, tmp_path, kept):
    path = str(tmp_path / "table")
    if kept == "versions":
        table = trip_tables.create_trip_version_table(spark, path, [PICKUP])
        start_query = trip_tables.start_latest_versions
    else:
        table = trip_tables.create_shift_table(spark, path)
        start_query = trip_tables.start_cab_shifts
    for n_trips in (1_000, 3):
        replay, trips = create_replay(
            spark, TRIP_SCHEMA, [(i, i, NOON, NOON, 1) for i in range(n_trips)]
        )
        run_replays(
            [replay],
            partial(start_query, trips, table, str(tmp_path / f"checkpoint{n_trips}")),
        )
    assert sum(pq.read_metadata(file).num_rows for file in data_files(path)) == 1_003

    merged_rows = collect_sorted_rows(table.read())
    table.compact()
    assert (
        len(merged_rows) == 1_000
        and collect_sorted_rows(table.table.read()) == merged_rows
    )


def test_late_trip_merges_two_shifts_even_across_month_boundary(spark, tmp_path):
    def make_trips(offset_minutes):
        pickup_times = (
            start + timedelta(minutes=offset_minutes)
            for start in (NOON, datetime(2024, 1, 31, 22, 30))
        )
        return [
            (0, cab_id, time, time + timedelta(minutes=1), 1)
            for cab_id, time in enumerate(pickup_times)
        ]

    replay, trips = create_replay(
        spark,
        TRIP_SCHEMA,
        make_trips(0),
        make_trips(220),
        make_trips(110),
        make_trips(340),
    )
    table = trip_tables.create_shift_table(spark, str(tmp_path / "shifts"))
    run_replays(
        [replay],
        partial(
            trip_tables.start_cab_shifts, trips, table, str(tmp_path / "checkpoint")
        ),
    )
    shifts = collect_sorted_rows(table.read()["cab_id", "n_trips", "busy_seconds"])
    assert shifts == [(0, 1, 60), (0, 3, 180), (1, 1, 60), (1, 3, 180)]


def test_shifts_are_independent_of_arrival_order(spark, sample_dir, tmp_path):
    trips = shuffled(spark, sample_dir, "trips_base")
    table = trip_tables.create_shift_table(spark, str(tmp_path / "shifts"))
    run_replays(
        [trips],
        partial(
            trip_tables.start_cab_shifts,
            trips.stream,
            table,
            str(tmp_path / "checkpoint"),
        ),
        1,
    )
    assert_results_equal(
        table.read(), run_sql(sample_dir, streams_sql.STREAM_CAB_SHIFTS_SQL)
    )


def test_resend_matches_are_independent_of_arrival_order(spark, awkward_dir, tmp_path):
    base, changed = (
        shuffled(spark, awkward_dir, name) for name in ("trips_base", "trips_changed")
    )
    table = VersionedTable(spark, str(tmp_path / "matches"))
    checkpoint = str(tmp_path / "checkpoint")
    run_replays(
        [base, changed],
        partial(
            trip_tables.start_resend_match,
            base.stream,
            changed.stream,
            table,
            checkpoint,
        ),
        1,
    )
    assert_results_equal(
        table.read(), run_sql(awkward_dir, streams_sql.STREAM_RESEND_MATCH_SQL)
    )


@pytest.mark.parametrize(
    "horizon, is_forgetful", [(None, False), (timedelta(days=10), True)]
)
def test_watermark_bounds_state_for_in_order_feeds_without_losing_matches(
    spark, tmp_path, horizon, is_forgetful
):
    def create_feed(delay_days):
        day_batches = (
            [start_day + i for i in range(20)] for start_day in (0, 100, 200)
        )
        micro_batches = (
            [(day, NOON + timedelta(days=day + delay_days), 1.0) for day in days]
            for days in day_batches
        )
        return create_replay(
            spark,
            "trip_id bigint, received_at timestamp_ntz, fare_amount double",
            *micro_batches,
        )

    replays, input_streams = zip(create_feed(0), create_feed(7))
    table = VersionedTable(spark, str(tmp_path / "matches"))
    checkpoint = str(tmp_path / "checkpoint")
    query = trip_tables.start_resend_match(
        *input_streams, table, checkpoint, horizon=horizon, state_partitions=1
    )
    run_replays(replays, lambda: query)

    assert table.read().count() == 60
    assert [state.numRowsTotal < 60 for state in query.lastProgress.stateOperators] == [
        is_forgetful
    ] * 3


def test_resend_match_backfill_disables_state_row_tracking(
    spark, small_dir, monkeypatch
):
    queries = []
    monkeypatch.setattr(
        trip_tables,
        "write_once",
        lambda *args: queries.append(write_once(*args)) or queries[-1],
    )
    assert_results_equal(
        streams.stream_resend_match(spark, small_dir),
        run_sql(small_dir, streams_sql.STREAM_RESEND_MATCH_SQL),
    )

    state_operators = queries[-1].lastProgress.stateOperators
    assert [state.numRowsTotal > 0 for state in state_operators] == [False] * 3
    assert (
        spark.conf.get(
            "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows", None
        )
        is None
    )


@pytest.mark.parametrize("count_state_rows", [True, False])
def test_duplicates_match_once_across_restarts_and_null_keys_never_match(
    spark, tmp_path, count_state_rows
):
    schema = "trip_id bigint, received_at timestamp_ntz, fare_amount double"
    resent_at = NOON + timedelta(days=7)
    null_key_rows = [(None, NOON, 1.0), (3, None, 1.0)]
    base = [(1, NOON, None), (1, NOON, None), *null_key_rows], [
        (1, NOON, None),
        (2, NOON, 5.0),
        *null_key_rows,
    ]
    changed = [(1, resent_at, None), (2, NOON, None), *null_key_rows], [
        (1, resent_at, None),
        (2, NOON, None),
        *null_key_rows,
    ]
    replays, input_streams = zip(
        create_replay(spark, schema, *base), create_replay(spark, schema, *changed)
    )
    table = VersionedTable(spark, str(tmp_path / "matches"))
    start_query = partial(
        trip_tables.start_resend_match,
        *input_streams,
        table,
        str(tmp_path / "checkpoint"),
    )
    run_replays(
        replays,
        partial(start_query, state_partitions=1, count_state_rows=count_state_rows),
        1,
    )
    assert collect_sorted_rows(table.read()) == [
        (1, NOON, None, resent_at, None, False),
        (2, NOON, 5.0, NOON, None, True),
    ]


def test_field_registry_is_published_after_every_micro_batch(
    spark, awkward_dir, tmp_path
):
    documents = shuffled(spark, awkward_dir, "trip_documents")
    table = create_metrics_table(
        spark, str(tmp_path / "registry"), ["field_name", "value_type"]
    )
    run_replays(
        [documents],
        partial(
            keep_current,
            monitors.field_registry(documents.stream),
            table,
            str(tmp_path / "checkpoint"),
        ),
    )
    assert table.table.version().number == 3
    assert_results_equal(
        table.read().drop(METRICS_VERSION_COLUMN),
        run_sql(awkward_dir, streams_sql.STREAM_FIELD_REGISTRY_SQL),
    )


def test_micro_batch_writes_only_updated_metrics(spark, tmp_path):
    replay, stream_df = create_replay(
        spark, "hour int", [(1,), (None,)], [(None,), (None,)]
    )
    table = create_metrics_table(spark, str(tmp_path / "figures"), ["hour"])
    run_replays(
        [replay],
        partial(
            keep_current,
            stream_df.groupBy("hour").count(),
            table,
            str(tmp_path / "checkpoint"),
        ),
    )
    assert collect_sorted_rows(
        table.read()["hour", "count", METRICS_VERSION_COLUMN]
    ) == [(None, 3, 2), (1, 1, 1)]


def test_second_stream_to_same_table_is_not_skipped_as_a_retry(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "table"))
    for value in (1, 2):
        replay, stream_df = create_replay(spark, "value int", [(value,)])
        run_replays(
            [replay],
            partial(
                write_once,
                stream_df,
                table,
                str(tmp_path / f"checkpoint{value}"),
                table.append,
            ),
        )
    assert collect_sorted_rows(table.read()) == [(1,), (2,)]


def test_state_store_config_does_not_leak_into_session(spark):
    key = "spark.sql.streaming.stateStore.providerClass"
    with use_rocksdb_state_store(spark):
        assert "RocksDB" in spark.conf.get(key)
    assert spark.conf.get(key, None) is None
