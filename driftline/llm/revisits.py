"""Deduplicate web archive payloads and resolve revisit records to their original responses.

Only headers are shuffled by payload digest. The original for each digest is selected with map-side partial
aggregation and joined back with salting, so a very common payload does not send all its copies to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when

from driftline.joins import lookup_join, skewed_lookup_join
from driftline.sources.scratch import materialize

_HEADER_COLUMNS = (
    "record_id",
    "record_type",
    "page_id",
    "url",
    "date",
    "payload_digest",
    "payload_bytes",
)
_REFERS_TO_COLUMNS = {
    "refers_to_id": "record_id",
    "refers_to_url": "url",
    "refers_to_date": "date",
}


def deduplicate_records(records: DataFrame, min_bytes: int = 1000) -> DataFrame:
    """Convert responses with duplicate payloads of at least `min_bytes` into revisits, keeping one original.

    The response with the largest `page_id` is kept; nulls sort lowest, and the largest record id breaks ties.
    Exact duplicates of that record are also kept, since a record cannot revisit itself. Existing revisits are
    updated to refer to the retained response.

    Smaller payloads, including empty ones, cost less to store than a revisit and are left unchanged, as are
    records with a null id or digest. Payloads are compared by digest regardless of length. Extra columns are
    dropped regardless of name, and empty input produces empty output.
    """
    headers = materialize(records.select(*_HEADER_COLUMNS))
    originals = _find_original_responses(
        headers.filter(
            (col("payload_bytes") >= min_bytes) | (col("record_type") == "revisit")
        )
    )
    join_keys = ["record_id", "payload_digest"]
    revisits = skewed_lookup_join(
        headers.select(*join_keys), originals, "payload_digest"
    )
    revisits = materialize(
        revisits.filter(col("record_id") != col("original.record_id")).distinct()
    )

    revisit_values = {
        "record_type": lit("revisit"),
        "payload": lit(b""),
        "payload_bytes": lit(0),
        **{name: col("original")[field] for name, field in _REFERS_TO_COLUMNS.items()},
    }
    is_revisit = col("original").isNotNull()
    output_columns = [*_HEADER_COLUMNS, *_REFERS_TO_COLUMNS, "http_head", "payload"]
    return (
        lookup_join(records.select(*output_columns), revisits, join_keys, "left")
        .withColumns(
            {
                name: when(is_revisit, value).otherwise(col(name))
                for name, value in revisit_values.items()
            }
        )
        .select(*output_columns)
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return all record headers, with each revisit resolved to its original response.

    A revisit gets the response's `payload_bytes` and an `original` struct with its ids. Both are null if the
    response is missing from `records`. For responses, `original` is null.
    """
    headers = materialize(records.select(*_HEADER_COLUMNS))
    is_revisit = col("record_type").eqNullSafe("revisit")
    resolved = skewed_lookup_join(
        headers.filter(is_revisit),
        _find_original_responses(headers),
        "payload_digest",
        "left",
    )
    resolved = resolved.withColumn("payload_bytes", col("original.payload_bytes"))
    return headers.filter(~is_revisit).unionByName(resolved, allowMissingColumns=True)


def _find_original_responses(headers: DataFrame) -> DataFrame:
    """Return the `original` response for each `payload_digest` shared by multiple records."""
    response = struct("page_id", "record_id", "url", "date", "payload_bytes")
    digest_groups = headers.groupBy("payload_digest").agg(
        F.max(when(col("record_type") == "response", response)).alias("original"),
        count("*").alias("n_records"),
    )
    return materialize(
        digest_groups.filter("n_records > 1 AND original IS NOT NULL").drop("n_records")
    )
