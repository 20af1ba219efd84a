from datetime import datetime

import pytest
from pyspark.errors import PySparkException

from driftline import MissingColumnsError, cast_expected, conform, select_expected
from driftline.operators.conform import current_names
from tests.support import frame, collect_sorted_rows

EXPECTED_SCHEMA = "RatecodeID int, `fare.net` double, channel string"


@pytest.fixture
def delivered(spark):
    return frame(
        spark,
        "extra int, `FARE.NET` string, ratecodeid double",
        [(1, "9.5", 2.0), (2, "$9.5", 2.7)],
    )


def test_select_expected_restores_order_and_case_and_adds_missing_columns(delivered):
    selected_df = select_expected(delivered, EXPECTED_SCHEMA)
    assert selected_df.dtypes == [
        ("RatecodeID", "double"),
        ("fare.net", "string"),
        ("channel", "string"),
    ]
    assert select_expected(delivered, EXPECTED_SCHEMA, keep_extra=True).columns == [
        *selected_df.columns,
        "extra",
    ]


def test_cast_expected_preserves_extra_columns(delivered):
    assert collect_sorted_rows(cast_expected(delivered, EXPECTED_SCHEMA)) == [
        (1, 9.5, 2),
        (2, None, None),
    ]


def test_cast_expected_supports_per_column_timestamp_format(spark):
    raw_df = frame(
        spark,
        "AT string",
        [("03/10/2024 02:30",), ("02/30/2024 02:30",), ("2024-03-10 02:30:00",)],
    )
    parsed_df = cast_expected(
        raw_df, "at timestamp_ntz", formats={"at": "MM/dd/yyyy HH:mm"}
    )
    assert collect_sorted_rows(parsed_df) == [
        (None,),
        (None,),
        (datetime(2024, 3, 10, 2, 30),),
    ]


def test_conform_is_idempotent(delivered):
    conformed_df = conform(delivered, EXPECTED_SCHEMA)
    assert (
        collect_sorted_rows(conform(conformed_df, EXPECTED_SCHEMA))
        == collect_sorted_rows(conformed_df)
        == [(None, None, None), (2, 9.5, None)]
    )


def test_error_lists_missing_required_columns(delivered):
    with pytest.raises(MissingColumnsError, match="columns: channel, trip_id$"):
        conform(
            delivered, EXPECTED_SCHEMA, required=["RATECODEID", "channel", "trip_id"]
        )


def test_strict_mode_raises_on_lossy_cast(delivered):
    with pytest.raises(PySparkException, match="2.7"):
        conform(delivered, "RatecodeID int", strict=True).collect()


def test_resolves_rename_chains_and_ignores_cycles(spark):
    renames = [
        ("a", "b"),
        ("b", "c"),
        ("x", "y"),
        ("y", "x"),
        ("w", "x"),
        ("same", "same"),
    ]
    assert current_names(frame(spark, "old_name string, new_name string", renames)) == {
        "a": "c",
        "b": "c",
    }
