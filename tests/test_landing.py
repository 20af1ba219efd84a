import json
from datetime import datetime

from driftline.cli import main
from driftline.plans.maintenance import document_dedup
from driftline.plans.schemas import schema_changes
from driftline.sources.landing import land_collection, land_csv_files
from driftline.sources.tables import read_table
from tests.support import frame, collect_sorted_rows, setting, write_file


def test_landing_preserves_all_lines_in_order_across_file_splits(spark, tmp_path):
    lines = ["a,b", "", '"x', *(f"{i},é" for i in range(500))]
    write_file(tmp_path / "in" / "long [1].csv", "a,b", *lines)
    write_file(tmp_path / "in" / "zero.csv")
    tables_dir = str(tmp_path / "tables")

    with setting(spark, "spark.sql.files.maxPartitionBytes", "700"):
        assert land_csv_files(
            spark,
            str(tmp_path / "in"),
            "feed",
            datetime(2024, 3, 10, 2, 30),
            tables_dir,
        ) == [1, 2]

    assert [
        row[1:]
        for row in collect_sorted_rows(read_table(spark, tables_dir, "csv_lines"))
    ] == [(1, line) for line in lines]
    assert collect_sorted_rows(read_table(spark, tables_dir, "csv_batches")) == [
        (1, "feed", "long [1].csv", datetime(2024, 3, 10, 2, 30), "a,b"),
        (2, "feed", "zero.csv", datetime(2024, 3, 10, 2, 30), None),
    ]


def test_detects_schema_changes_between_consecutively_landed_batches(spark, tmp_path):
    tables_dir = str(tmp_path / "tables")
    for lines in (("a", "1"), ("a,b", "x,2")):
        assert (
            main(
                [
                    "land",
                    write_file(tmp_path / "trips.csv", *lines),
                    tables_dir,
                    "--feed",
                    "meters",
                ],
                spark,
            )
            == 0
        )
    changes = schema_changes(spark, tables_dir)[
        "batch_id", "column_name", "change_kind"
    ]
    assert collect_sorted_rows(changes) == [(2, "a", "retyped"), (2, "b", "added")]
    assert (
        read_table(spark, tables_dir, "csv_lines").select("line_id").distinct().count()
        == 2
    )


def test_deduplicates_repeated_load_in_landed_collection(spark, collection, tmp_path):
    for _ in range(2):
        collection.append_rows(
            frame(spark, "fare double, note string", [(2.0, None)]), "a"
        )
    land_collection(collection, str(tmp_path))
    bodies = [
        json.loads(row.body)
        for row in read_table(spark, str(tmp_path), "trip_documents").collect()
    ]
    assert bodies == [{"fare": 2.0, "note": None}] * 2
    assert collect_sorted_rows(
        document_dedup(spark, str(tmp_path))["load_name", "n_copies"]
    ) == [("a", 2)]
