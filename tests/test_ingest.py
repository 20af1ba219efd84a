import gzip
import json
import random
from dataclasses import replace
from datetime import date, datetime

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, schema_of_variant, to_json, when

from driftline import Collection, MissingColumnsError, load_csv, load_csv_batches
from driftline.errors import TableError
from driftline.operators import ingest
from driftline.operators.checked_loads import load_with_quarantine
from driftline.operators.daily_summary import DailySummary
from driftline.operators.documents import count_fields
from driftline.operators.ingest import apply_deliveries, load_batches, resume_load
from driftline.operators.reconciliation import reconcile
from driftline.operators.widening import WideningTable
from driftline.sources.versioned_table import VersionedTable
from tests.support import create_batches, data_files, collect_sorted_rows, write_file

HEADER = "trip_id,tpep_pickup_datetime,tpep_dropoff_datetime,RatecodeID"
HEADER_WITHOUT_RATE_CODE = HEADER.removesuffix(",RatecodeID")


def trip(trip_id, rate_code="2", day=7):
    return f"{trip_id},2024-01-{day:02} 10:00:00,2024-01-{day:02} 10:15:30,{rate_code}"


def get_stored_trip_ids(collection):
    return [
        trip_id
        for (trip_id,) in collect_sorted_rows(
            collection.scan("trip_id bigint").select("trip_id")
        )
    ]


@pytest.fixture(params=["one batch", "many batches"])
def load(request, collection, tmp_path):
    """Return a function that loads lines as one CSV file, using the single-batch or multi-batch loader."""

    def load_lines(batch_id, *lines):
        path = write_file(tmp_path / f"{batch_id}.csv", *lines)
        if request.param == "one batch":
            load_csv(path, collection, batch_id)
        else:
            assert not load_csv_batches({batch_id: path}, collection).failed

    return load_lines


def test_stores_raw_timestamps_regardless_of_format(collection, load):
    timestamps = [
        "2024-01-07 10:15:30",
        "2024-01-07T10:15:30",
        "2024-01-07 10:15:30.25",
        "n/a",
        "01/07/2024 10:15",
    ]
    load(
        "a",
        HEADER,
        *(f"{i},{timestamp},{timestamp},1" for i, timestamp in enumerate(timestamps)),
    )
    stored_df = collection.scan(
        "trip_id int, tpep_dropoff_datetime timestamp_ntz, duration int"
    )
    rows = collect_sorted_rows(
        stored_df.select("trip_id", to_json("doc"), "tpep_dropoff_datetime", "duration")
    )
    for name in ("tpep_pickup_datetime", "tpep_dropoff_datetime"):
        assert [json.loads(row[1])[name] for row in rows] == timestamps
    assert [row[2:] for row in rows] == [(datetime(2024, 1, 7, 10, 15, 30), 0)] + [
        (None, None)
    ] * 4


def test_high_precision_decimals_are_not_rounded_to_integers(collection, load):
    load(
        "a",
        HEADER,
        trip("4503599627370497.5", "2.00000000000000001"),
        trip("1e-400", "1e-400"),
        trip("7.0", "2.0"),
    )
    stored_df = collection.scan("trip_id bigint, ratecodeid int, rate_code_name string")
    assert collect_sorted_rows(
        stored_df["trip_id", "ratecodeid", "rate_code_name"]
    ) == [(None, None, None)] * 2 + [(7, 2, "JFK")]


def test_keeps_first_column_when_header_names_are_duplicated(collection, load):
    load("a", f"{HEADER},ratecodeid", f"{trip(1, '3')},5")
    document = collection.find_one()
    assert (
        document["RatecodeID"],
        document["rate_code_name"],
        "ratecodeid" in document,
    ) == (3, "Newark", False)


def test_all_stored_values_are_typed_and_timestamp_conflicts_with_string(
    collection, load
):
    load(
        "a",
        f"{HEADER},seen,day,receipt",
        f"{trip(1)},2024-01-07 10:00:00,2024-01-07,{'9' * 21}",
    )
    load("b", f"{HEADER},seen", f"{trip(2)},yesterday")
    fields_df = count_fields(collection.documents(), "batch_id", "doc")[
        "field_name", "value_type", "has_conflict"
    ]
    assert fields_df.filter("value_type IS NULL").isEmpty()
    assert collect_sorted_rows(
        fields_df.filter("field_name IN ('seen', 'day', 'receipt')")
    ) == [
        ("day", "date", False),
        ("receipt", "integer", False),
        ("seen", "string", True),
        ("seen", "timestamp", True),
    ]


def test_document_contains_input_and_derived_fields(spark, collection, tmp_path):
    path = write_file(
        tmp_path / "a.csv", f"{HEADER},b.c,duration", f"{trip(1)},Zürich,15 min"
    )
    assert load_csv(path, collection, "a", view="just_loaded") == 1
    assert collection.find_one() == {
        "trip_id": 1,
        "tpep_pickup_datetime": "2024-01-07 10:00:00",
        "tpep_dropoff_datetime": "2024-01-07 10:15:30",
        "RatecodeID": 2,
        "b.c": "Zürich",
        "duration": 930,
        "rate_code_name": "JFK",
        "month": 1,
        "year": 2024,
        "weekday": 1,
    }
    assert collect_sorted_rows(spark.sql("SELECT duration FROM just_loaded")) == [
        ("15 min",)
    ]


def test_reload_duplicates_batch_unless_replace_is_set(collection, tmp_path):
    path = write_file(tmp_path / "a.csv", HEADER, trip(1))
    load_csv(path, collection, "a")
    load_csv(path, collection, "a")
    assert get_stored_trip_ids(collection) == [1, 1]
    load_csv(path, collection, "a", replace=True)
    assert get_stored_trip_ids(collection) == [1]


def test_header_only_file_loads_as_empty_batch(collection, tmp_path):
    assert load_csv(write_file(tmp_path / "a.csv", HEADER), collection, "a") == 0


@pytest.mark.parametrize(
    "lines",
    [(), (HEADER_WITHOUT_RATE_CODE, trip(1))],
    ids=["zero bytes", "column removed"],
)
def test_missing_column_is_reported_and_nothing_is_stored(collection, tmp_path, lines):
    with pytest.raises(MissingColumnsError, match="RatecodeID"):
        load_csv(write_file(tmp_path / "a.csv", *lines), collection, "a")
    assert not collection.table.exists()


def test_strict_load_rejects_entire_malformed_batch(collection, tmp_path):
    with pytest.raises(PySparkException, match="RatecodeID is not a valid int: 2.7"):
        load_csv(
            write_file(tmp_path / "a.csv", HEADER, trip(1), trip(2, "2.7")),
            collection,
            "a",
            strict=True,
        )
    assert get_stored_trip_ids(collection) == []


def test_batch_failures_are_isolated_and_corrupt_file_triggers_one_retry(
    collection, tmp_path, monkeypatch
):
    # Synthetic corrupt file: a gzip stream truncated well past the CSV header.
    csv_text = "\n".join(
        [HEADER, *(trip(random.Random(seed).getrandbits(60)) for seed in range(20_000))]
    )
    (tmp_path / "cut.csv.gz").write_bytes(gzip.compress(csv_text.encode())[:-5_000])
    paths = {
        "first": write_file(tmp_path / "first.csv", HEADER, trip(1)),
        "absent": str(tmp_path / "absent.csv"),
        "cut": str(tmp_path / "cut.csv.gz"),
        "narrow": write_file(
            tmp_path / "narrow.csv", HEADER_WITHOUT_RATE_CODE, trip(2)
        ),
        "last": write_file(
            tmp_path / "last.csv", f"note,{HEADER.upper()}", f"x,{trip(3)}"
        ),
    }
    attempts = []
    monkeypatch.setattr(
        ingest,
        "load_batches",
        lambda *args: attempts.append(args) or load_batches(*args),
    )
    report = load_csv_batches(paths, collection)
    assert len(attempts) == 2
    assert (report.n_stored, report.loaded) == (2, ["first", "last"])
    assert sorted(report.failed) == ["absent", "cut", "narrow"]
    assert report.failed["narrow"].columns == ("RatecodeID",)
    assert get_stored_trip_ids(collection) == [1, 3]


def test_unwritable_target_raises_instead_of_marking_batch_failed(spark, tmp_path):
    path = write_file(tmp_path / "a.csv", HEADER, trip(1))
    with pytest.raises(Py4JJavaError):
        load_csv_batches({"a": path}, Collection(spark, f"{path}/below_a_file"))


def test_infers_types_per_batch(spark, collection):
    values = {
        1: ("007", "8"),
        2: ("007", "1.5"),
        3: ("007", "n/a"),
        4: ("TRUE", ""),
        5: ("2024-01-01", ""),
    }
    files = {
        batch_id: ("f", f"{HEADER},badge", f"{trip(1)},{a}", f"{trip(2)},{b}")
        for batch_id, (a, b) in values.items()
    }
    load_batches(create_batches(spark, files), collection)
    first_trips_df = collection.scan("trip_id int", as_stored="badge variant").filter(
        "trip_id = 1"
    )
    assert collect_sorted_rows(
        first_trips_df.select("batch_id", schema_of_variant("badge"), to_json("badge"))
    ) == [
        ("1", "BIGINT", "7"),
        ("2", "DOUBLE", "7.0"),
        ("3", "STRING", '"007"'),
        ("4", "BOOLEAN", "true"),
        ("5", "DATE", '"2024-01-01"'),
    ]


@pytest.mark.parametrize("n_finished", [0, 1, 2])
def test_interrupted_load_resumes_without_data_loss_or_duplication(
    spark, collection, monkeypatch, n_finished
):
    batches = create_batches(
        spark,
        {
            batch_id: ("f", HEADER, trip(batch_id), trip(batch_id))
            for batch_id in (1, 2, 3)
        },
    )
    original_publish = VersionedTable.publish

    def publish_or_interrupt(table, segment, **kwargs):
        if table.version().number == n_finished:
            raise InterruptedError
        return original_publish(table, segment, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(VersionedTable, "publish", publish_or_interrupt)
        resume_load(batches, collection, batches_per_step=1)

    assert get_stored_trip_ids(collection) == [1, 1, 2, 2][: 2 * n_finished]
    assert resume_load(batches, collection) == [1, 2, 3][n_finished:]
    assert resume_load(batches, collection) == []
    assert get_stored_trip_ids(collection) == [1, 1, 2, 2, 3, 3]


def test_interrupted_load_keeps_progress_with_default_settings(spark, collection):
    batches = create_batches(
        spark, {batch_id: ("f", HEADER, trip(batch_id)) for batch_id in range(1, 7)}
    )
    failing_expr = when(col("batch_id") == 6, raise_error("stopped")).otherwise(
        col("cells")
    )
    with pytest.raises(PySparkException, match="stopped"):
        resume_load(
            replace(batches, records=batches.records.withColumn("cells", failing_expr)),
            collection,
        )
    assert resume_load(batches, collection) == [5, 6]
    assert get_stored_trip_ids(collection) == [1, 2, 3, 4, 5, 6]


def test_load_fails_on_concurrent_write_and_can_be_resumed(
    spark, collection, monkeypatch
):
    batches = create_batches(
        spark, {batch_id: ("f", HEADER, trip(batch_id)) for batch_id in (1, 2)}
    )
    original_stage = collection.table.stage

    def stage_after_concurrent_load(df):
        resume_load(batches.only([2]), Collection(spark, collection.table.path))
        return original_stage(df)

    with monkeypatch.context() as patch, pytest.raises(
        TableError, match="another writer"
    ):
        patch.setattr(collection.table, "stage", stage_after_concurrent_load)
        resume_load(batches.only([1]), collection)
    assert resume_load(batches, collection) == [1]
    assert get_stored_trip_ids(collection) == [1, 2]


def test_reconciliation_reports_mismatched_columns_and_metrics(spark, collection):
    def create_source_batches(fare, note):
        return create_batches(
            spark,
            {
                1: ("f", f"{HEADER},fare,note", f"{trip(1)},{fare},{note}"),
                2: ("g", HEADER),
            },
        )

    def collect_mismatches(batches):
        return collect_sorted_rows(
            reconcile(batches, collection).filter("size(differences) > 0")[
                "column_name", "differences"
            ]
        )

    load_batches(create_source_batches("9.5", "ab"), collection)
    assert collect_mismatches(create_source_batches("9.50", "ab")) == []
    assert collect_mismatches(create_source_batches("9.6", "ac")) == [
        ("fare", ["number_total"]),
        ("note", ["least_text", "greatest_text"]),
    ]


def test_schema_widening_preserves_raw_text_without_rewriting_files(spark, tmp_path):
    files = {
        1: ("f", f"{HEADER},Badge,fare", f"{trip(1)},007,3"),
        2: ("f", f"{HEADER},badge,fare,cells", f"{trip(2)},1.50,2.5,2024-01-01"),
        3: ("f", f"{HEADER},badge", f"{trip(3)},n/a"),
        4: ("f", HEADER_WITHOUT_RATE_CODE, trip(4)),
    }
    batches = create_batches(spark, files)
    table = WideningTable(spark, str(tmp_path))
    table.load(batches.only([1]))
    initial_files = data_files(tmp_path)
    table.load(batches.only([2]))
    assert collect_sorted_rows(table.read()["trip_id", "badge"]) == [(1, 7.0), (2, 1.5)]

    report = table.load(batches)
    assert (report.loaded, list(report.failed)) == ([3], [4])
    assert collect_sorted_rows(
        table.read()["trip_id", "badge", "fare", "cells", "duration"]
    ) == [
        (1, "007", 3.0, None, 930),
        (2, "1.50", 2.5, date(2024, 1, 1), 930),
        (3, "n/a", None, None, 930),
    ]
    assert initial_files.items() <= data_files(tmp_path).items()


def test_only_valid_newer_delivery_replaces_file(spark, collection):
    batches = create_batches(
        spark,
        {
            1: ("a.csv", HEADER, trip(10)),
            2: ("b.csv", HEADER, trip(20)),
            3: ("a.csv", HEADER, trip(30), trip(31)),
            4: ("a.csv", HEADER_WITHOUT_RATE_CODE, trip(40)),
            5: ("a.csv", HEADER),
        },
    )
    apply_deliveries(batches.only([1, 2]), collection)
    initial_files = data_files(collection.table.path)

    assert apply_deliveries(batches.only([3]), collection) == [3]
    assert apply_deliveries(batches.only([1, 3, 4]), collection) == []
    assert get_stored_trip_ids(collection) == [20, 30, 31]
    assert apply_deliveries(batches, collection) == [5]
    assert get_stored_trip_ids(collection) == [20]
    assert initial_files.items() <= data_files(collection.table.path).items()


def test_quarantine_load_is_idempotent(spark, collection, tmp_path):
    batches = create_batches(
        spark,
        {
            1: ("f", HEADER, trip(1), trip(2, "x"), "3,short"),
            2: ("g", HEADER_WITHOUT_RATE_CODE, "4"),
        },
    )
    for _ in range(2):
        quarantine = load_with_quarantine(
            batches, collection, str(tmp_path / "quarantine")
        )
    assert get_stored_trip_ids(collection) == [1]
    assert collect_sorted_rows(quarantine.read()["outcome", "raw_line"]) == [
        ("bad_rate_code", trip(2, "x")),
        ("missing_columns", "4"),
        ("ragged", "3,short"),
    ]


def test_summary_refresh_does_not_need_records_of_processed_batches(spark, tmp_path):
    files = {
        1: ("a", HEADER, trip(1, day=1)),
        2: ("b", HEADER, trip(2, day=2)),
        3: ("a", HEADER, trip(3, day=2)),
    }
    batches = create_batches(spark, files)
    summary = DailySummary(spark, str(tmp_path))
    summary.refresh(batches.only([1, 2]))
    assert summary.read().count() == 2

    assert summary.refresh(replace(batches, records=batches.only([3]).records)) == [3]
    assert summary.refresh(batches) == []
    assert collect_sorted_rows(summary.read()) == [(date(2024, 1, 2), 2, 2, 1860)]
