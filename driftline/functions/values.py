"""Strict casts from raw feed values to the types that consumers expect.

Casts are either exact or return null: `2.0` becomes the integer 2, while `2.7` becomes null and is never
truncated to 2. Strings are validated against a regex before casting, because Spark's casts accept values
that should be rejected in a feed (`1d`, `Infinity`, `2024`), and because a failed cast costs a JVM
exception per row.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, get, lit, substring_index, transform, when
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    FractionalType,
    IntegralType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from driftline.functions.names import column

DATE = r"(?!0000)\d{4}-\d\d-\d\d"
TIME_OF_DAY_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"

_NUMBER_PATTERN = r" *+[+-]?(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"
_PLAIN_INTEGER_PATTERN = r" *+[+-]?\d++(?:\.0*+)? *+\z"
_ZERO_PATTERN = r" *+[+-]?(?:0++\.?+0*+|\.0++)(?:[eE][+-]?\d++)? *+\z"
# A 64-bit integer has at most 19 significant digits, and decimal(38,19) represents such candidates exactly.
_AT_MOST_19_DIGITS = r"(?! *+[+-]?[0.]*+[1-9](?:\.?\d){18}[0.]*+[1-9])"

_INTEGER_BITS = {"tinyint": 8, "smallint": 16, "int": 32, "bigint": 64}
_MAX_UNROLLED_CONVERSIONS = 5


def number(text: Column) -> Column:
    """Parse `text` as a finite double (sign, digits, decimal point, exponent), or return null."""
    value = text.try_cast("double")
    return when(text.rlike(f"^{_NUMBER_PATTERN}") & is_finite(value), value)


def whole_number(text: Column, data_type: str = "bigint") -> Column:
    """Parse `text` as an integer, returning null if it is invalid, has a fractional part or overflows `data_type`."""
    decimal_value = text.try_cast("decimal(38,19)")
    is_scientific_integer = (
        text.rlike(f"^(?=.*[eE]){_AT_MOST_19_DIGITS}{_NUMBER_PATTERN}")
        & (F.abs(text.try_cast("double")) >= 1)
        & (decimal_value % 1 == 0)
    )
    return (
        when(
            text.rlike(f"^{_PLAIN_INTEGER_PATTERN}"),
            substring_index(text, ".", 1).try_cast(data_type),
        )
        .when(is_scientific_integer, decimal_value.try_cast(data_type))
        .when(text.rlike(f"^{_ZERO_PATTERN}"), lit(0).cast(data_type))
    )


def valid_time(text: Column) -> Column:
    """Parse `text` to `timestamp_ntz`, returning null unless it is exactly a valid `yyyy-MM-dd HH:mm:ss`."""
    return when(
        text.rlike(rf"^{DATE} {TIME_OF_DAY_PATTERN}\z"), text.try_cast("timestamp_ntz")
    )


def is_finite(value: Column) -> Column:
    """Return false for NaN and infinite values. Spark orders NaN above infinity, so one comparison is enough."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(value), value)


def safe_cast(value: Column, source: DataType, target: DataType) -> Column:
    """Cast `value` from type `source` to `target`, returning null if the cast would change its meaning."""
    if source == target:
        return value
    if isinstance(source, StringType):
        return cast_text(value, target)
    if isinstance(target, StringType):
        return value.cast(target)
    if _get_type_family(source) != _get_type_family(target):
        return lit(None).cast(target)
    if isinstance(source, FractionalType) and isinstance(target, IntegralType):
        bound = lit(str(2 ** (_INTEGER_BITS[target.simpleString()] - 1))).cast(
            "decimal(19,0)"
        )
        return when(
            (value % 1 == 0) & (value >= -bound) & (value < bound), value.cast(target)
        )
    return value.try_cast(target)


def cast_text(text: Column, target: DataType) -> Column:
    """Cast `text` to `target`, returning null if it is not a valid value of that type."""
    if isinstance(target, IntegralType):
        return whole_number(text, target.simpleString())
    if isinstance(target, DoubleType):
        return number(text)
    if isinstance(target, TimestampNTZType | TimestampType):
        return valid_time(text).cast(target)
    return text.try_cast(target)


def cast_text_columns(df: DataFrame, target_types: Mapping[str, DataType]) -> DataFrame:
    """Apply `cast_text` to each string column named in `target_types`.

    With many casts in one stage, codegen produces a method too large for the JVM to JIT-compile, which
    runs several times slower. Above a small threshold, columns of the same type are cast in a single loop.
    """
    target_types = {
        name: target
        for name, target in target_types.items()
        if not isinstance(target, StringType)
    }
    if len(target_types) <= _MAX_UNROLLED_CONVERSIONS:
        return df.withColumns(
            {
                name: cast_text(column(name), target)
                for name, target in target_types.items()
            }
        )

    def cast_as_array(names: list[str], target: DataType) -> Column:
        return transform(
            array(*map(column, names)), lambda text: cast_text(text, target)
        )

    array_columns, cast_columns = {}, {}
    for type_index, target in enumerate(dict.fromkeys(target_types.values())):
        names = [name for name in target_types if target_types[name] == target]
        array_columns[f"_converted_{type_index}"] = cast_as_array(names, target)
        cast_columns |= {
            name: col(f"_converted_{type_index}")[index]
            for index, name in enumerate(names)
        }
    return df.withColumns(array_columns).withColumns(cast_columns).drop(*array_columns)


def is_cast_failure(value: Column, converted: Column) -> Column:
    """Return whether a cast turned a non-null value into null. Null input is not a failure."""
    return value.isNotNull() & converted.isNull()


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once however often `func` references it."""
    return get(transform(array(value), func), 0)


def _get_type_family(data_type: DataType) -> str:
    if isinstance(data_type, NumericType):
        return "number"
    if isinstance(data_type, DateType | TimestampType | TimestampNTZType):
        return "time"
    return data_type.typeName()
