"""Derived trip features: duration, rate code name and calendar fields.

Each transform accepts any DataFrame that has its input columns, regardless of their case and types.
Other columns pass through, and an existing column with the same name as a derived one is overwritten.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, dayofweek, lit, month, unix_seconds, when, year
from pyspark.sql.types import IntegerType, TimestampNTZType, TimestampType

from driftline.functions.codes import decode
from driftline.functions.names import column
from driftline.functions.times import duration_seconds
from driftline.joins import lookup_join
from driftline.operators.conform import cast_expected, cast_column, find_columns

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"
RATE_CODE = "RatecodeID"
REQUIRED_COLUMNS = (RATE_CODE, DROPOFF, PICKUP)

TIME_COLUMNS = f"{PICKUP} timestamp_ntz, {DROPOFF} timestamp_ntz"
DERIVED_TYPES = {
    "duration": "bigint",
    "rate_code_name": "string",
    "month": "int",
    "year": "int",
    "weekday": "int",
}
DERIVED_COLUMNS = ", ".join(
    f"{name} {data_type}" for name, data_type in DERIVED_TYPES.items()
)

# The rate codes of New York taxi trip records and their names.
RATE_CODE_NAMES = {
    1: "Standard rate",
    2: "JFK",
    3: "Newark",
    4: "Nassau or Westchester",
    5: "Negotiated fare",
    6: "Group ride",
}


def parse_timestamps(trips: DataFrame, strict: bool = False) -> DataFrame:
    """Cast pickup and drop-off to `timestamp_ntz`. By default, invalid timestamps become null."""
    find_columns(trips, (PICKUP, DROPOFF))
    return cast_expected(trips, TIME_COLUMNS, strict)


def with_duration(
    trips: DataFrame,
    start_col: str = PICKUP,
    end_col: str = DROPOFF,
    zone: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Add `duration` in whole seconds from `start_col` to `end_col`: wall-clock, or elapsed time in `zone`."""
    time_fields = find_columns(trips, (start_col, end_col))
    if all(isinstance(field.dataType, TimestampType) for field in time_fields):
        start, end = (unix_seconds(column(field.name)) for field in time_fields)
        return trips.withColumn("duration", end - start)
    start, end = (
        cast_column(field, TimestampNTZType(), strict) for field in time_fields
    )
    seconds = duration_seconds(start, end, zone)
    if strict:
        # Subtraction short-circuits on a null operand, so force both sides to be evaluated and validated.
        seconds = when(start.isNull() == end.isNull(), seconds)
    return trips.withColumn("duration", seconds)


def with_rate_code_name(
    trips: DataFrame,
    code_col: str = RATE_CODE,
    names: Mapping[int, Any] = RATE_CODE_NAMES,
    strict: bool = False,
) -> DataFrame:
    """Add `rate_code_name`, which is null unless the code is an integer listed in `names`."""
    (code_field,) = find_columns(trips, (code_col,))
    return trips.withColumn(
        "rate_code_name", decode(cast_column(code_field, IntegerType(), strict), names)
    )


def calendar_parts(timestamp: Column) -> dict[str, Column]:
    """Extract `month`, `year` and `weekday` from a timestamp. Weekdays run from 1 (Sunday) to 7 (Saturday)."""
    return {
        "month": month(timestamp),
        "year": year(timestamp),
        "weekday": dayofweek(timestamp),
    }


def with_calendar(trips: DataFrame, time_col: str = PICKUP) -> DataFrame:
    """Cast `time_col` to `timestamp_ntz` and add its `month`, `year` and `weekday`."""
    (time_field,) = find_columns(trips, (time_col,))
    parsed_df = trips.withColumn(
        time_field.name, cast_column(time_field, TimestampNTZType())
    )
    return parsed_df.withColumns(calendar_parts(column(time_field.name)))


def with_features(
    trips: DataFrame, *, strict: bool = False, zone: str | None = None
) -> DataFrame:
    """Add all five derived columns, leaving their source columns unchanged.

    A malformed timestamp or rate code produces nulls, or fails the job if `strict` is set.
    """
    _, dropoff_field, pickup_field = find_columns(trips, REQUIRED_COLUMNS)
    duration_df = with_duration(
        trips, pickup_field.name, dropoff_field.name, zone, strict
    )
    calendar_cols = calendar_parts(
        cast_column(pickup_field, TimestampNTZType(), strict)
    )
    return with_rate_code_name(duration_df, strict=strict).withColumns(calendar_cols)


def enrich_trips(
    trips: DataFrame, *, strict: bool = False, zone: str | None = None
) -> DataFrame:
    """Apply `with_features` and cast the pickup column to `timestamp_ntz`."""
    _, *time_fields = find_columns(trips, REQUIRED_COLUMNS)
    pickup_schema = f"{PICKUP} timestamp_ntz"
    if all(isinstance(field.dataType, TimestampType) for field in time_fields):
        return cast_expected(with_features(trips, strict=strict), pickup_schema)
    return with_features(
        cast_expected(trips, pickup_schema, strict), strict=strict, zone=zone
    )


def decode_with_lookup(df: DataFrame, lookup_df: DataFrame, code_col: str) -> DataFrame:
    """Left join a lookup table that is unique on `code_col`, adding its other columns and `is_known`.

    No rows are dropped, and `is_known` is null for a null code.
    """
    joined_df = lookup_join(
        df, lookup_df.withColumn("is_known", lit(True)), code_col, "left"
    )
    return joined_df.withColumn(
        "is_known", when(column(code_col).isNotNull(), col("is_known").isNotNull())
    )
