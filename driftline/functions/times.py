"""Arithmetic on wall-clock timestamps (`timestamp_ntz`).

`unix_timestamp`, `date_trunc` and `timestampdiff` convert through the session time zone, which shifts
timestamps that fall in a daylight saving time (DST) gap. These functions use interval arithmetic, so their
results are the same on every cluster.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    convert_timezone,
    expr,
    floor,
    lit,
    regexp_replace,
    struct,
    substring,
    trim,
    try_to_timestamp,
    unix_micros,
    when,
)

from driftline.functions.values import TIME_OF_DAY_PATTERN, DATE

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_SECONDS_FROM_YEAR_ONE_TO_1970 = 62_135_596_800


def epoch_seconds(time: Column) -> Column:
    """Return whole seconds since 1970-01-01 00:00:00, rounded down.

    Casting truncates towards zero, so the interval is measured from year 1 to keep it non-negative.
    """
    since_year_one = time - expr("TIMESTAMP_NTZ '0001-01-01 00:00:00'")
    return since_year_one.cast("bigint") - _SECONDS_FROM_YEAR_ONE_TO_1970


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert `seconds` since 1970-01-01 00:00:00 to a `timestamp_ntz`."""
    return expr(_EPOCH) + seconds.cast("interval second")


def period_index(seconds: Column, period_seconds: int) -> Column:
    """Return the index of the time bucket of width `period_seconds` that contains `seconds`."""
    return floor(seconds / period_seconds)


def truncate_time(time: Column, period_seconds: int = 1) -> Column:
    """Round `time` down to a multiple of `period_seconds`."""
    return from_epoch_seconds(
        period_index(epoch_seconds(time), period_seconds) * period_seconds
    )


def to_utc(time: Column, zone: str) -> Column:
    """Convert a local timestamp in `zone` to UTC.

    An ambiguous timestamp resolves to the earlier instant, and a nonexistent one uses the offset
    from before the transition.
    """
    return convert_timezone(lit(zone), lit("UTC"), time)


def instant_to_utc_ntz(instant: Column) -> Column:
    """Convert an instant (`timestamp`) to a `timestamp_ntz` in UTC."""
    return expr(_EPOCH) + unix_micros(instant) * expr("INTERVAL '0.000001' SECOND")


def parse_time(text: Column, pattern: str) -> Column:
    """Parse `text` to `timestamp_ntz` using a Spark datetime `pattern` without a zone; null if it does not match."""
    return instant_to_utc_ntz(
        try_to_timestamp(concat(text, lit(" Z")), lit(f"{pattern} X"))
    )


def duration_seconds(start: Column, end: Column, zone: str | None = None) -> Column:
    """Return the signed difference `end - start`, flooring each to whole seconds first; null if either is null.

    Without a `zone`, the wall-clock timestamps are subtracted directly. With one, the result is the actual
    elapsed time, even across DST transitions.
    """
    if zone is not None:
        start = to_utc(start, zone)
        end = to_utc(end, zone)
    return epoch_seconds(end) - epoch_seconds(start)


def month_label(time: Column) -> Column:
    """Format a timestamp as `yyyy-MM`."""
    return substring(time.cast("date").cast("string"), 1, 7)


def repair_time(text: Column) -> Column:
    """Parse a timestamp in a known alternative format into `struct(found_format, repaired)`.

    The struct is null for unknown formats, and `repaired` is null for invalid dates.
    """
    trimmed = trim(text)
    parsed = trimmed.try_cast("timestamp_ntz")
    year_first = regexp_replace(trimmed, r"^(\d\d)/(\d\d)/(\d{4})", "$3-$1-$2")
    formats = (
        ("padded", f"{DATE} {TIME_OF_DAY_PATTERN}", parsed),
        ("iso", f"{DATE}T{TIME_OF_DAY_PATTERN}", parsed),
        ("fraction", rf"{DATE}[ T]{TIME_OF_DAY_PATTERN}\.\d{{1,6}}", parsed),
        (
            "month_first",
            rf"\d\d/\d\d/(?!0000)\d{{4}} {TIME_OF_DAY_PATTERN}",
            year_first.try_cast("timestamp_ntz"),
        ),
        ("date", DATE, parsed),
        ("epoch", r"\d{10}", from_epoch_seconds(trimmed.try_cast("bigint"))),
    )
    return coalesce(
        *(
            when(
                trimmed.rlike(rf"^{pattern}\z"),
                struct(lit(name).alias("found_format"), time.alias("repaired")),
            )
            for name, pattern, time in formats
        )
    )
