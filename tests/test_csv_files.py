import gzip
import os
from datetime import datetime

import pytest

from driftline import UnreadableBatchError, read_csv
from driftline.sources.batch_files import read_batches, write_batches
from driftline.sources.batches import Batches
from driftline.sources.csv_files import write_csv
from driftline.sources.csv_headers import read_headers, list_batch_files
from driftline.sources.tables import read_table
from tests.support import create_batches, frame, collect_sorted_rows, write_file


def test_infers_types_unless_strings_are_requested(spark, tmp_path):
    path = write_file(
        tmp_path / "a.csv", "badge,fare,at,ok", "007,1.5,2024-03-10 02:30:00.25,true"
    )
    assert collect_sorted_rows(read_csv(spark, path)) == [
        (7, 1.5, datetime(2024, 3, 10, 2, 30, 0, 250_000), True)
    ]
    assert read_csv(spark, path, text_columns=["BADGE"]).first()[:2] == ("007", 1.5)
    assert collect_sorted_rows(read_csv(spark, path, infer=False)) == [
        ("007", "1.5", "2024-03-10 02:30:00.25", "true")
    ]


def test_round_trip_preserves_special_characters(spark, tmp_path):
    texts = ["Zürich", "a,b", 'say "hi"', " padded ", "end\\", "#"]
    rows = [(text, datetime(1500, 1, 1, 0, 0, 0, 1)) for text in texts]
    write_csv(
        frame(spark, "`b.c` string, `tolls, bridge` timestamp_ntz", rows),
        str(tmp_path / "out"),
    )
    df = read_csv(spark, str(tmp_path / "out"))
    assert (df.columns, collect_sorted_rows(df)) == (
        ["b.c", "tolls, bridge"],
        sorted(rows),
    )


def test_ragged_rows_are_padded_or_truncated(spark, tmp_path):
    assert collect_sorted_rows(
        read_csv(spark, write_file(tmp_path / "a.csv", "a,b", "1", "2,3,4"))
    ) == [(1, None), (2, 3)]


def test_drops_columns_with_empty_or_duplicate_names(spark, tmp_path):
    df = read_csv(
        spark,
        write_file(tmp_path / "a.csv", ";Code;code;a3;CODE", "0;1;2;3;4"),
        sep=";",
    )
    assert (df.columns, collect_sorted_rows(df)) == (["Code", "a3"], [(1, 3)])


def test_column_stays_string_when_cast_would_change_value(spark, tmp_path):
    lines = [
        "id,tiny,fare,clock,at",
        "4503599627370497.5,1e-400,0.30000000000000004,10:30,2024-01-07T10:00:00+02:00",
    ]
    assert collect_sorted_rows(
        read_csv(spark, write_file(tmp_path / "a.csv", *lines))
    ) == [("4503599627370497.5", "1e-400", 0.1 + 0.2, "10:30", datetime(2024, 1, 7, 8))]


@pytest.mark.parametrize("headers", [("a,b", "b,a"), (",a,b", ",b,a")])
def test_rejects_files_with_mismatched_headers(spark, tmp_path, headers):
    for i, header in enumerate(headers):
        write_file(tmp_path / f"{i}.csv", header, "1,2")
    with pytest.raises(Exception, match="header"):
        read_csv(spark, str(tmp_path)).collect()


def test_missing_path_raises_unreadable_batch_error(spark, tmp_path):
    with pytest.raises(UnreadableBatchError, match="no files"):
        read_csv(spark, str(tmp_path / "absent.csv"))


def test_corrupt_file_among_thousands_fails_only_its_own_batch(spark, tmp_path):
    for i in range(2_001):
        write_file(tmp_path / "many" / f"{i}.csv", "a", str(i))
    # Synthetic corrupt file: plain text with a .gz extension.
    write_file(tmp_path / "corrupt.csv.gz", "not compressed")
    batches, rejected = read_batches(
        spark, {name: str(tmp_path / name) for name in ("many", "corrupt.csv.gz")}
    )
    assert batches.records.count() == 2_001
    assert list(rejected) == ["corrupt.csv.gz"] and "gzip" in str(
        rejected["corrupt.csv.gz"]
    )


def test_reads_header_without_scanning_whole_file(spark, tmp_path):
    # Extend to a 4 GiB sparse file, whose last line is too long to read.
    path = write_file(tmp_path / "a.csv", "", "a,b", "1,2", "3,4")
    os.truncate(path, 4 << 30)
    assert list(read_headers(spark, list_batch_files(spark, path)).values()) == ["a,b"]


def test_reads_multiple_schemas_and_rejects_invalid_batches(spark, tmp_path):
    write_file(
        tmp_path / "parts" / "part [1] 5%.csv", "\N{BYTE ORDER MARK}a,b", "1,2", "a,b"
    )
    write_file(tmp_path / "parts" / "part 2.csv", "", "a,b", "3")
    write_file(tmp_path / "parts" / "part 3.csv")
    write_file(tmp_path / "mixed" / "1.csv", "a,b", "1,2")
    write_file(tmp_path / "mixed" / "2.csv", "b,a", "1,2")
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(b"c,B,A\r\n7,8,9\r\n"))
    paths = {
        name: str(tmp_path / name)
        for name in ("parts", "mixed", "packed.csv.gz", "absent")
    }

    batches, rejected = read_batches(spark, paths)

    assert collect_sorted_rows(
        batches.with_columns(["a", "b"])["batch_id", "a", "b"]
    ) == [
        ("packed.csv.gz", "9", "8"),
        ("parts", "1", "2"),
        ("parts", "3", None),
        ("parts", "a", "b"),
    ]
    assert sorted(rejected) == ["absent", "mixed"]
    assert "different headers" in str(rejected["mixed"])


def test_exports_large_batch_as_multiple_files_with_headers(
    spark, awkward_dir, tmp_path
):
    catalog_df, lines_df = (
        read_table(spark, awkward_dir, name) for name in ("csv_batches", "csv_lines")
    )
    exported, rejected = read_batches(
        spark, write_batches(catalog_df, lines_df.repartition(3), str(tmp_path / "csv"))
    )

    def collect_named_cells(batches):
        cells_df = batches.cells().join(batches.columns(), ["batch_id", "column_no"])
        return collect_sorted_rows(cells_df["batch_id", "column_name", "cell"].dropna())

    assert not rejected
    assert (
        max(
            len(list(batch_dir.glob("*.txt")))
            for batch_dir in tmp_path.glob("csv/batch_id=*")
        )
        == 3
    )
    assert collect_named_cells(exported) == collect_named_cells(
        Batches.from_lines(catalog_df, lines_df)
    )


def test_keeps_records_with_malformed_quotes_or_nonprintable_characters(
    spark, tmp_path
):
    # Synthetic, deliberately malformed lines.
    lines = [
        '1,"open',
        '2,"a"b',
        '3,"',
        "4,\x00",
        "\x00",
        "\x1a",
        "\N{BYTE ORDER MARK}5",
        "6,\x85\N{LINE SEPARATOR}",
    ]
    landed = create_batches(spark, {1: ("f", "\N{BYTE ORDER MARK}id,note", *lines)})
    exported, _ = read_batches(
        spark, write_batches(landed.catalog, landed.records, str(tmp_path / "csv"))
    )
    for batches in (landed, exported):
        ids_df = batches.with_columns(["\N{BYTE ORDER MARK}id"]).select(
            "\N{BYTE ORDER MARK}id"
        )
        assert collect_sorted_rows(ids_df) == sorted(
            (line.split(",")[0],) for line in lines
        )
