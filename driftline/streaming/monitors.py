"""Running metrics for a feed. Each aggregation works on a stream, via `sinks.keep_current`, or on a static table.

State has one row per field and type, hour and rate code, or day. Lateness is determined from each row's
own timestamps rather than a watermark, which a single clock reset could advance by years.
"""

from __future__ import annotations

from datetime import timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, greatest, lit, when
from pyspark.sql.types import IntegerType, TimestampNTZType

from driftline.functions.times import SECONDS_PER_HOUR, truncate_time
from driftline.functions.values import is_cast_failure
from driftline.operators.conform import cast_column, find_columns
from driftline.operators.documents import explode_field_types
from driftline.operators.features import PICKUP, RATE_CODE, enrich_trips

_MONITORED_COLUMNS = {
    "n_bad_pickup": (PICKUP, TimestampNTZType()),
    "n_bad_rate_code": (RATE_CODE, IntegerType()),
    "n_bad_passengers": ("passenger_count", IntegerType()),
}


def field_registry(documents: DataFrame) -> DataFrame:
    """Return each field and value type in the JSON bodies, with its document count and first occurrence."""
    # Pack the timestamp and id into one number: unlike min over a struct, a numeric min needs no sort.
    sort_key = _scaled_epoch_micros(col("stored_at")) + col("document_id")
    first_document_id = (
        F.min("place") - _scaled_epoch_micros(F.min("stored_at"))
    ).cast("bigint")
    return (
        explode_field_types(documents.withColumn("place", sort_key))
        .groupBy("field_name", "value_type")
        .agg(
            count("*").alias("n_documents"),
            F.min("stored_at").alias("first_stored"),
            F.max("stored_at").alias("last_stored"),
            first_document_id.alias("first_document_id"),
        )
    )


def hourly_trips(
    trips: DataFrame, late_after: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Aggregate trip count and duration by pickup hour and rate code. Late rows count only toward `n_late`."""
    pickup = col(PICKUP)
    is_late = col("received_at") - pickup > lit(late_after)
    return (
        enrich_trips(trips)
        .filter(pickup.isNotNull())
        .groupBy(
            truncate_time(pickup, SECONDS_PER_HOUR).alias("hour_start"),
            "rate_code_name",
        )
        .agg(
            count_if(~is_late).alias("n_trips"),
            count_if(is_late).alias("n_late"),
            F.sum(when(~is_late, col("duration"))).alias("total_duration"),
        )
    )


def daily_bad_values(trips: DataFrame, alert_percent: int = 25) -> DataFrame:
    """Count cast failures per received date, and flag dates where they affect more than `alert_percent` of rows."""
    failure_flags = {}
    for metric, (name, expected_type) in _MONITORED_COLUMNS.items():
        (source_column,) = find_columns(trips, [name])
        failure_flags[metric] = is_cast_failure(
            col(name), cast_column(source_column, expected_type)
        )
    return (
        trips.withColumns(failure_flags)
        .groupBy(col("received_at").cast("date").alias("received_date"))
        .agg(
            count("*").alias("n_rows"),
            *(count_if(metric).alias(metric) for metric in failure_flags),
            count_if(greatest(*failure_flags)).alias("n_bad_rows"),
        )
        .withColumn("is_alert", col("n_bad_rows") * 100 > col("n_rows") * alert_percent)
    )


def _scaled_epoch_micros(timestamp: Column) -> Column:
    """Return epoch microseconds multiplied by 2**64, leaving room to add any 64-bit id."""
    seconds = (timestamp - expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")).cast(
        "decimal(18,6)"
    )
    return (seconds * 1_000_000).cast("decimal(18,0)") * lit(Decimal(2**64))
