from datetime import datetime

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.functions import concat, lit, to_timestamp

from driftline import (
    MissingColumnsError,
    enrich_trips,
    with_calendar,
    with_duration,
    with_rate_code_name,
)
from driftline.operators.features import DERIVED_TYPES, DROPOFF, PICKUP
from tests.support import frame, collect_sorted_rows

SCHEMA = f"no int, {PICKUP} string, {DROPOFF} string, RatecodeID string"

TRIPS = {
    ("2024-01-07 10:00:00", "2024-01-07 10:15:30", "1"): (
        930,
        "Standard rate",
        1,
        2024,
        1,
    ),
    ("2024-01-06 23:50:00", "2024-01-07 00:20:00", "2.0"): (1800, "JFK", 1, 2024, 7),
    ("2024-12-31 23:59:59", "2025-01-01 00:00:01", "3"): (2, "Newark", 12, 2024, 3),
    ("2024-02-29 12:00:00", "2024-02-29 12:00:00", "4"): (
        0,
        "Nassau or Westchester",
        2,
        2024,
        5,
    ),
    ("2024-05-01 08:10:00", "2024-05-01 08:00:00", "5"): (
        -600,
        "Negotiated fare",
        5,
        2024,
        4,
    ),
    ("2024-03-10 01:30:00", "2024-03-10 03:30:00", "6"): (
        7200,
        "Group ride",
        3,
        2024,
        1,
    ),
    ("2024-06-03 09:00:00", None, "99"): (None, None, 6, 2024, 2),
    ("n/a", "2024-06-03 09:00:00", None): (None, None, None, None, None),
    ("2024-02-30 01:02:03", "2024-03-01 01:02:03", "2.7"): (
        None,
        None,
        None,
        None,
        None,
    ),
}
DST_TRANSITION_TRIP = (0, "2024-03-10 01:30:00", "2024-03-10 03:30:00", "1")


@given(
    order=st.permutations(["no", PICKUP, DROPOFF, "RatecodeID", "extra"]),
    uppercase=st.booleans(),
)
def test_derived_values_are_independent_of_column_order_and_case(
    spark, order, uppercase
):
    trips_df = frame(
        spark, SCHEMA, ((i, *trip) for i, trip in enumerate(TRIPS))
    ).withColumn("extra", lit(1))
    column_names = [name.upper() if uppercase else name for name in order]
    enriched_df = enrich_trips(trips_df.select(*order).toDF(*column_names))
    assert enriched_df.columns == [
        *column_names,
        "duration",
        "rate_code_name",
        "month",
        "year",
        "weekday",
    ]
    assert collect_sorted_rows(enriched_df.select("no", *DERIVED_TYPES)) == [
        (i, *row) for i, row in enumerate(TRIPS.values())
    ]


def test_duration_truncates_timestamps_to_seconds_before_subtracting(spark):
    timestamps = (
        datetime(2024, 1, 1, 0, 0, 0, 900_000),
        datetime(2024, 1, 1, 0, 0, 1, 100_000),
    )
    trips_df = frame(
        spark, "`left.at` timestamp_ntz, arrived timestamp_ntz", [timestamps]
    )
    assert with_duration(trips_df, "left.at", "arrived").first().duration == 1


def test_duration_accounts_for_dst_with_timezone_or_aware_timestamps(spark):
    trips_df = frame(spark, SCHEMA, [DST_TRANSITION_TRIP])
    tz_aware_df = trips_df.withColumns(
        {name: to_timestamp(name) for name in (PICKUP, DROPOFF)}
    )
    assert enrich_trips(trips_df, zone="America/New_York").first().duration == 3600
    assert enrich_trips(tz_aware_df).first().duration == 3600


def test_rate_code_lookup_accepts_custom_mapping(spark):
    mapped_df = with_rate_code_name(
        spark.range(1, 7).toDF("RatecodeID"), names={1: 2, 3: 4, 5: 6}
    )
    assert [name for _, name in collect_sorted_rows(mapped_df)] == [
        2,
        None,
        4,
        None,
        6,
        None,
    ]


def test_derived_column_overwrites_existing_column_in_place(spark):
    trips_df = with_calendar(
        frame(
            spark,
            f"Year string, {PICKUP} string",
            [("built 1999", "2024-01-07 10:00:00")],
        )
    )
    assert trips_df.columns == ["year", PICKUP, "month", "weekday"]
    assert collect_sorted_rows(trips_df) == [(2024, datetime(2024, 1, 7, 10), 1, 1)]


def test_error_lists_all_missing_columns(spark):
    with pytest.raises(MissingColumnsError) as exc_info:
        enrich_trips(frame(spark, f"{PICKUP} string", []))
    assert exc_info.value.columns == ("RatecodeID", DROPOFF)


@pytest.mark.parametrize("name", [PICKUP, DROPOFF, "RatecodeID"])
def test_strict_enrichment_reports_malformed_value(spark, name):
    trips_df = frame(spark, SCHEMA, [DST_TRANSITION_TRIP, (1, None, None, "99")])
    assert len(enrich_trips(trips_df, strict=True).collect()) == 2
    with pytest.raises(PySparkException, match=f"{name} is not a valid .*oops"):
        enrich_trips(
            trips_df.withColumn(name, concat(name, lit("oops"))), strict=True
        ).collect()
