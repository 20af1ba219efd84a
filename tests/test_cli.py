import json

import pytest

from driftline.cli import main
from driftline.plans.index import all_jobs
from tests.support import write_file

LINES = (
    "tpep_pickup_datetime,tpep_dropoff_datetime,RatecodeID",
    "2024-03-10 01:30:00,2024-03-10 03:30:00,3",
)


def test_load_continues_after_failed_file_and_exits_nonzero(spark, tmp_path, capsys):
    invalid_path = write_file(tmp_path / "bad.csv", "a", "1")
    valid_path = write_file(tmp_path / "good.csv", *LINES)
    collection_path = str(tmp_path / "collection")

    assert (
        main(
            [
                "load",
                invalid_path,
                valid_path,
                "--collection",
                collection_path,
                "--zone",
                "America/New_York",
            ],
            spark,
        )
        == 1
    )
    captured = capsys.readouterr()
    assert (
        "good.csv: stored 1 documents" in captured.out and "RatecodeID" in captured.err
    )

    assert main(["show", collection_path, "--batch", valid_path], spark) == 0
    assert (
        json.loads(capsys.readouterr().out).items()
        >= {"duration": 3600, "rate_code_name": "Newark"}.items()
    )
    assert main(["fields", collection_path], spark) == 0
    assert "weekday" in capsys.readouterr().out
    assert main(["show", collection_path, "--batch", invalid_path], spark) == 1


def test_export_dry_run_writes_to_directory(spark, tmp_path):
    options = ["--dry-run", str(tmp_path), "--database", "db", "--collection", "trips"]
    assert (
        main(["export", write_file(tmp_path / "a.csv", *LINES), *options], spark) == 0
    )
    assert [
        json.loads(path.read_text())["duration"]
        for path in tmp_path.glob("db/trips/part-*")
    ] == [7200]


@pytest.mark.parametrize("options, n_documents", [([], 2), (["--replace"], 1)])
def test_landed_files_are_loaded_once(
    spark, collection, tmp_path, capsys, options, n_documents
):
    tables_dir = str(tmp_path / "tables")
    resume_args = [
        "resume",
        tables_dir,
        "--collection",
        collection.table.path,
        *options,
    ]
    for _ in range(2):
        assert (
            main(
                [
                    "land",
                    write_file(tmp_path / "a.csv", *LINES),
                    tables_dir,
                    "--feed",
                    "meters",
                ],
                spark,
            )
            == 0
        )
        assert main(resume_args, spark) == 0
    assert main(resume_args, spark) == 0
    assert capsys.readouterr().out.endswith("loaded 1 batches\nloaded 0 batches\n")
    assert collection.documents().count() == n_documents


def test_jobs_are_listed_and_run_by_name(spark, small_dir, tmp_path, capsys):
    assert main(["jobs"]) == 0
    assert len(capsys.readouterr().out.splitlines()) == len(all_jobs())

    options = ["--output", str(tmp_path / "tables"), "--save", str(tmp_path / "result")]
    assert main(["run", "schema_history", small_dir, *options], spark) == 0
    assert (tmp_path / "tables" / "header_versions").is_dir() and list(
        tmp_path.glob("result/*.parquet")
    )
    assert main(["run", "longest_trips", small_dir, *options], spark) == 1
