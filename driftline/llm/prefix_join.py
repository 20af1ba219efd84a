"""Join keys to all of their prefixes in another table using a sort-merge range join.

In byte order, keys that share a prefix form one interval, and any two such intervals are nested or disjoint.
A single sweep over both sorted tables therefore needs only a stack of the open intervals. Neither side
is broadcast, so both can be arbitrarily large.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_first, col, explode, xxhash64
from pyspark.sql.types import ArrayType, IntegerType, StructType

_SAMPLES_PER_RANGE = 32
# This byte never occurs in UTF-8, so a prefix followed by it sorts after every key with that prefix.
_UPPER_BOUND_SENTINEL = b"\xff"


def prefix_join(
    points: DataFrame, prefixes: DataFrame, n_ranges: int | None = None
) -> DataFrame:
    """Return each `point` with a `matches` array holding the `value` of every prefix of its `key`, shortest first.

    `prefixes` must have a unique string `key` and a `value`. Keys must be non-null. `points` is scanned twice.
    Rows are range-partitioned into `n_ranges`, which defaults to the number of shuffle partitions. Points are
    sorted by key and a hash salt, so a skewed key spreads across partitions. Each prefix is replicated to every
    partition that its interval overlaps.
    """
    spark = points.sparkSession
    n_ranges = n_ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    join_key = col("key").cast("binary").alias("key")
    salted = points.select(join_key, xxhash64("point").alias("salt"), "point")
    shuffled = salted.select("key", "salt").orderBy(xxhash64("key", "salt"))
    sample = sorted(shuffled.take(n_ranges * _SAMPLES_PER_RANGE))
    bounds = spark.sparkContext.broadcast(
        [tuple(row) for row in sample[_SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE]]
    )
    combined = salted.unionByName(
        prefixes.select(join_key, "value"), allowMissingColumns=True
    )

    def add_range_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sort_keys = zip(batch["key"].to_pylist(), batch["salt"].to_pylist())
            ranges = [_assign_ranges(bounds.value, *sort_key) for sort_key in sort_keys]
            yield batch.append_column("ranges", pa.array(ranges, pa.list_(pa.int32())))

    partitioned = (
        combined.mapInArrow(
            add_range_ids,
            StructType([*combined.schema]).add("ranges", ArrayType(IntegerType())),
        )
        .select(*combined.columns, explode("ranges").alias("range"))
        .repartitionById(len(bounds.value) + 1, "range")
        .sortWithinPartitions("key", asc_nulls_first("salt"))
    )
    matches_type = ArrayType(prefixes.schema["value"].dataType)
    return partitioned.mapInArrow(
        _sweep_prefix_matches,
        StructType([combined.schema["point"]]).add("matches", matches_type),
    )


def _assign_ranges(
    bounds: list[tuple[bytes, int]], key: bytes, salt: int | None
) -> list[int]:
    """Return the single range ID for a point, or all overlapping range IDs for a prefix. Only points have a salt."""
    if salt is not None:
        return [bisect_right(bounds, (key, salt))]
    return list(
        range(
            bisect_right(bounds, (key,)),
            bisect_right(bounds, (key + _UPPER_BOUND_SENTINEL,)) + 1,
        )
    )


def _sweep_prefix_matches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    stack: list[tuple[bytes, object]] = []
    for batch in batches:
        point_mask, matches = batch["salt"].is_valid(), []
        keys = batch["key"].to_pylist()
        values = batch["value"].to_pylist()
        for key, value, is_point in zip(keys, values, point_mask.to_pylist()):
            while stack and not key.startswith(stack[-1][0]):
                stack.pop()
            if is_point:
                matches.append([prefix_value for _, prefix_value in stack])
            else:
                stack.append((key, value))
        matches_array = pa.array(matches, pa.list_(batch["value"].type))
        yield pa.record_batch(
            {"point": batch["point"].filter(point_mask), "matches": matches_array}
        )
