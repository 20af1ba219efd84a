from datetime import datetime, timedelta
from zoneinfo import ZoneInfo

from hypothesis import given
from hypothesis import strategies as st

from driftline.functions.times import (
    SECONDS_PER_HOUR,
    truncate_time,
    epoch_seconds,
    month_label,
    repair_time,
    to_utc,
)
from tests.support import evaluate

EDGE_CASE_TIMES = [
    datetime(1969, 12, 31, 23, 59, 59, 500_000),
    datetime(2024, 3, 10, 2, 30),
    datetime.min,
    datetime.max,
]


@given(times=st.lists(st.datetimes(), min_size=40, max_size=40))
def test_timestamps_are_floored_regardless_of_session_time_zone(spark, times):
    times = times + EDGE_CASE_TIMES
    expected_seconds = [
        (time - datetime(1970, 1, 1)) // timedelta(seconds=1) for time in times
    ]
    expected_hours = [time.replace(minute=0, second=0, microsecond=0) for time in times]
    assert evaluate(spark, epoch_seconds, times, "timestamp_ntz") == expected_seconds
    assert (
        evaluate(
            spark,
            lambda col: truncate_time(col, SECONDS_PER_HOUR),
            times,
            "timestamp_ntz",
        )
        == expected_hours
    )


def test_month_labels_use_sortable_year_month_format(spark):
    assert evaluate(spark, month_label, EDGE_CASE_TIMES, "timestamp_ntz") == [
        "1969-12",
        "2024-03",
        "0001-01",
        "9999-12",
    ]


def test_dst_gaps_and_overlaps_use_pre_transition_offset(spark):
    transition_days = [datetime(2024, 3, 10), datetime(2024, 11, 3)]
    times = [
        day + timedelta(minutes=minutes)
        for day in transition_days
        for minutes in range(0, 240, 30)
    ]
    expected = [
        time - time.replace(tzinfo=ZoneInfo("America/New_York")).utcoffset()
        for time in times
    ]
    assert (
        evaluate(
            spark, lambda col: to_utc(col, "America/New_York"), times, "timestamp_ntz"
        )
        == expected
    )


def test_repair_time_parses_alternative_timestamp_formats(spark):
    cases = {
        " 2024-03-10 02:30:00 ": ("padded", datetime(2024, 3, 10, 2, 30)),
        "2024-03-10T02:30:00": ("iso", datetime(2024, 3, 10, 2, 30)),
        "2024-03-10 02:30:00.25": (
            "fraction",
            datetime(2024, 3, 10, 2, 30, 0, 250_000),
        ),
        "03/10/2024 02:30:00": ("month_first", datetime(2024, 3, 10, 2, 30)),
        "02/30/2024 02:30:00": ("month_first", None),
        "2024-03-10": ("date", datetime(2024, 3, 10)),
        "0000000060": ("epoch", datetime(1970, 1, 1, 0, 1)),
        "noon": (None, None),
    }
    formats = evaluate(spark, lambda col: repair_time(col)["found_format"], list(cases))
    times = evaluate(spark, lambda col: repair_time(col)["repaired"], list(cases))
    assert list(zip(formats, times)) == list(cases.values())
