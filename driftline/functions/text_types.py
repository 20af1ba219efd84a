"""Type inference for strings, implemented as a mergeable aggregate.

Each string maps to a bitmask of compatible types. A column's compatible types are the `bit_and`
of its cells' masks, which Spark partially aggregates within each task. Masks from multiple batches
merge in the same way.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, octet_length, when

from driftline.functions.values import TIME_OF_DAY_PATTERN, DATE, number, valid_time

# Ordered narrowest first. Values that fit none of these fall back to string.
INFERRED_TYPES = ("int", "bigint", "decimal", "double", "date", "timestamp", "boolean")
SQL_TYPES = {name: name for name in (*INFERRED_TYPES, "string")} | {
    "decimal": "decimal(38,0)",
    "timestamp": "timestamp_ntz",
}
# Pseudo-type: cast to timestamp only if the value round-trips to the same string. Other values stay unchanged.
VALID_TIME_TYPE = "valid time"


def _bits(*type_names: str) -> int:
    return sum(1 << INFERRED_TYPES.index(name) for name in type_names)


ALL_TYPES_MASK = _bits(*INFERRED_TYPES)
_INT_MASK = _bits("int", "bigint", "decimal", "double")
_BIGINT_MASK = _bits("bigint", "decimal", "double")
_DECIMAL_MASK = _bits("decimal", "double")


def compatible_type_mask(text: Column) -> Column:
    """Return the bitmask of types compatible with `text`. Only null is compatible with every type."""
    is_valid_date = text.try_cast("date").isNotNull()
    is_timestamp = (
        (octet_length(text) >= 19)
        & text.rlike(rf"^{DATE}[ T]{TIME_OF_DAY_PATTERN}(?:\.\d++)?\z")
        & is_valid_date
    )
    fits_int = text.try_cast("bigint").between(-(2**31), 2**31 - 1)
    fits_bigint = text.try_cast("decimal(38,0)").between(-(2**63), 2**63 - 1)
    # The first three branches cover nearly all cells in a real feed.
    return (
        when(is_timestamp, _bits("timestamp"))
        .when(
            text.rlike(r"^[+-]?(?=\d)0*+\d{0,18}+\z"),
            when(fits_int, _INT_MASK).otherwise(_BIGINT_MASK),
        )
        .when(text.rlike(r"^[+-]?\d{1,38}+\.\d*+\z"), _bits("double"))
        .when(
            text.rlike(r"^[+-]?(?=\d)0*+\d{0,38}+\z"),
            when(fits_bigint, _BIGINT_MASK).otherwise(_DECIMAL_MASK),
        )
        .when(number(text).isNotNull() | (text == "NaN"), _bits("double"))
        .when(text.rlike(rf"^{DATE}\z") & is_valid_date, _bits("date", "timestamp"))
        .when(text.rlike(r"^(?i:true|false)\z"), _bits("boolean"))
        .when(text.isNull(), ALL_TYPES_MASK)
        .otherwise(0)
    )


def narrowest_type_column(type_mask: Column) -> Column:
    """Return the name of the narrowest type in `type_mask`, or null if no value was seen."""
    type_name = when(type_mask.isNull() | (type_mask == ALL_TYPES_MASK), None)
    for name in INFERRED_TYPES:
        type_name = type_name.when(type_mask.bitwiseAND(_bits(name)) != 0, name)
    return type_name.otherwise("string")


def narrowest_type(type_mask: int) -> str:
    """Like `narrowest_type_column`, but for a collected bitmask. Returns "string" if no value was seen."""
    return next(
        (
            name
            for name in INFERRED_TYPES
            if type_mask != ALL_TYPES_MASK and type_mask & _bits(name)
        ),
        "string",
    )


def is_exact_as_double(text: Column) -> Column:
    """Return whether `text` round-trips through a double: it has at most 15 digits or is a double's string form."""
    is_short_decimal = (
        (octet_length(text) <= 15) & ~text.contains("e") & ~text.contains("E")
    )
    value = text.try_cast("double")
    # Tiny numbers underflow, and long integers are treated as IDs that must keep every digit.
    is_in_range = (
        F.abs(value).between(1e-300, 2.0**53)
        | (F.abs(value) > 1e19)
        | ~text.rlike(r"^[^eE]*[1-9]")
    )
    fits_precision = ~text.rlike(r"^[ +0.-]*+[1-9](?:\.?\d){14}[0.]*+[1-9]")
    return (
        when(is_short_decimal, True)
        .when(
            number(text).isNotNull(),
            (fits_precision & is_in_range) | (value.cast("string") == text),
        )
        .otherwise(False)
    )


def to_typed_variant(text: Column, type_name: Column) -> Column:
    """Cast `text` to a VARIANT using the per-row `type_name`: an inferred type or `VALID_TIME_TYPE`.

    Numbers that would lose precision as a double are kept as strings.
    """
    return (
        when(type_name.isin("int", "bigint"), text.cast("bigint").cast("variant"))
        .when(
            (type_name == "double") & is_exact_as_double(text),
            text.cast("double").cast("variant"),
        )
        .when(
            type_name == VALID_TIME_TYPE,
            coalesce(valid_time(text).cast("variant"), text.cast("variant")),
        )
        .when(type_name == "decimal", text.cast("decimal(38,0)").cast("variant"))
        .when(type_name == "date", text.cast("date").cast("variant"))
        .when(type_name == "timestamp", text.cast("timestamp_ntz").cast("variant"))
        .when(type_name == "boolean", text.cast("boolean").cast("variant"))
        .otherwise(text.cast("variant"))
    )
