import csv
import json
from datetime import datetime

import pytest

from driftline.errors import TableError
from driftline.operators import housekeeping
from driftline.operators.upsert import create_trip_table, prefer_newer, upsert
from driftline.sources.csv_files import write_csv
from driftline.sources.tables import read_table
from driftline.sources.versioned_table import VersionedTable
from tests.support import create_json_bodies_df, frame, collect_sorted_rows

CUTOFF = datetime(2023, 7, 1, 0, 0, 10)


@pytest.fixture
def rows(spark, awkward_dir):
    return read_table(spark, awkward_dir, "trip_documents")


def test_compaction_preserves_all_rows(rows, tmp_path):
    source_table = housekeeping.write_partitioned_by_load(rows, str(tmp_path / "loads"))
    compacted_table = housekeeping.compact_by_month(
        source_table, str(tmp_path / "months")
    )
    assert collect_sorted_rows(
        compacted_table.read().select(*rows.columns)
    ) == collect_sorted_rows(rows)


def test_compaction_is_not_published_when_rows_are_lost(
    spark, rows, tmp_path, monkeypatch
):
    original_with_pickup = housekeeping.with_pickup
    monkeypatch.setattr(
        housekeeping, "with_pickup", lambda df: original_with_pickup(df).dropna()
    )
    with pytest.raises(TableError, match="compaction read"):
        housekeeping.compact_by_month(
            housekeeping.write_partitioned_by_load(rows, str(tmp_path / "a")),
            str(tmp_path / "b"),
        )
    assert not VersionedTable(spark, str(tmp_path / "b")).exists()


@pytest.mark.parametrize(
    "stopped_table", [0, 1], ids=["stopped before removing", "stopped before archiving"]
)
def test_archiving_recovers_from_interruption_and_is_idempotent(
    spark, rows, tmp_path, monkeypatch, stopped_table
):
    tables = housekeeping.write_partitioned_by_date(
        rows, str(tmp_path / "live")
    ), VersionedTable(spark, str(tmp_path / "archive"))

    def interrupt_publish(*args, **kwargs):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(tables[stopped_table], "publish", interrupt_publish)
        housekeeping.archive_before(*tables, CUTOFF)
    assert tables[0].read().count() == rows.count()

    housekeeping.archive_before(*tables, CUTOFF)
    assert housekeeping.archive_before(*tables, CUTOFF) == 0
    live_df, archived_df = (table.read() for table in tables)
    assert collect_sorted_rows(
        live_df.unionByName(archived_df).select(*rows.columns)
    ) == collect_sorted_rows(rows)
    assert (
        max(collect_sorted_rows(archived_df.select("dated_at")))
        < (CUTOFF,)
        <= min(collect_sorted_rows(live_df.select("dated_at")))
    )


def test_exported_csv_is_readable_by_stdlib_reader(spark, tmp_path):
    documents = [
        {"Tolls, Bridge": 'say "hi"', " é ": " a\\ "},
        {"n": 2.5, "list": [1, "x"]},
        {"n": None, "ok": True},
    ]
    write_csv(
        housekeeping.flatten(create_json_bodies_df(spark, map(json.dumps, documents))),
        str(tmp_path / "csv"),
    )
    files = [
        list(csv.reader(path.read_text("utf-8").splitlines()))
        for path in tmp_path.glob("csv/*.csv")
    ]
    assert {tuple(file[0]) for file in files} == {
        (" é ", "list", "n", "ok", "tolls, bridge")
    }
    assert sorted(record for file in files for record in file[1:]) == [
        ["", "", "", "true", ""],
        ["", '[1,"x"]', "2.5", "", ""],
        [" a\\ ", "", "", "", 'say "hi"'],
    ]


def test_flatten_preserves_numeric_literals(spark):
    body = f'{{"a": 1e400, "b": {"7" * 42}, "c": 1.0, "d": {{"z": 1.50, "y": "a b"}}, "e": "1.0"}}'
    flattened_df = housekeeping.flatten(create_json_bodies_df(spark, [body]))
    assert collect_sorted_rows(flattened_df) == [
        ("1e400", "7" * 42, "1.0", '{"z":1.50,"y":"a b"}', "1.0")
    ]


def test_upsert_evolves_schema_and_rewrites_only_affected_partitions(spark, tmp_path):
    january, february, march = (datetime(2024, month, 1) for month in (1, 2, 3))
    initial_rows = [(1, january, "app"), (2, february, "rank"), (3, february, "phone")]
    updates = [(2, march, 0.5), (3, january, 9.0), (4, march, None)]
    initial_df = frame(
        spark, "trip_id int, received_at timestamp_ntz, channel string", initial_rows
    )
    table = create_trip_table(initial_df, str(tmp_path))
    january_files = [file for file in table.read().inputFiles() if "=2024-01" in file]

    for _ in range(2):
        upsert(
            table,
            frame(
                spark,
                "trip_id int, received_at timestamp_ntz, surcharge double",
                updates,
            ),
            prefer_newer,
        )
        assert collect_sorted_rows(
            table.read()["trip_id", "received_at", "channel", "surcharge"]
        ) == [
            (1, january, "app", None),
            (2, march, "rank", 0.5),
            (3, february, "phone", None),
            (4, march, None, None),
        ]
    assert [
        file for file in table.read().inputFiles() if "=2024-01" in file
    ] == january_files
