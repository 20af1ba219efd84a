"""Exact running aggregates and quantiles for skewed data.

A window sorts all rows of a group in a single task, which fails when one group holds a third of the
data. These functions split each group into range buckets (blocks) along its sort order. Buckets are
processed in parallel, and the per-group sort sees only one summary row per bucket.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    from_json,
    get,
    greatest,
    lit,
    min_by,
    pmod,
    shiftright,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)

from driftline.functions.values import evaluate_once

_BUCKET_COLUMN = "_block"
_BUCKETS_PER_TASK = 16
_MAX_BLOCKS = 1 << 16


def integer_blocks(value: Column, bits: int = 16) -> Column:
    """Assign integers to range buckets of at most `2**bits` distinct values each."""
    return shiftright(value, bits)


def balanced_range_buckets(df: DataFrame, order_cols: Sequence[str]) -> Column:
    """Assign range buckets over the non-null `order_cols`, with roughly equal numbers of distinct rows.

    Scans `df` once to sample a bounded number of boundaries, so buckets stay balanced even when
    values are tightly clustered.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = min(_BUCKETS_PER_TASK * n_partitions, _MAX_BLOCKS)
    sort_key_hash = xxhash64(*order_cols)
    boundaries_df = (
        df.select(*order_cols, sort_key_hash.alias("_ticket"))
        .groupBy(pmod("_ticket", lit(n_buckets)))
        .agg(*(min_by(name, "_ticket").alias(name) for name in order_cols))
        .agg(sort_array(collect_list(struct(*order_cols))).alias("boundaries"))
    )
    (boundaries_json,) = boundaries_df.select(to_json("boundaries")).first()
    boundaries = from_json(
        lit(boundaries_json), boundaries_df.schema["boundaries"].dataType
    )
    steps = lit([1 << bit for bit in reversed(range(n_buckets.bit_length()))])

    def binary_search(sort_key: Column) -> Column:
        def advance(offset: Column, step: Column) -> Column:
            return when(
                get(boundaries, offset + step - 1) <= sort_key, offset + step
            ).otherwise(offset)

        return aggregate(steps, lit(0), advance)

    # The bucket is never null. Marking it non-nullable stops Spark repeating the search in a filter below each join.
    return coalesce(evaluate_once(struct(*order_cols), binary_search), lit(0))


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    bucket: Column,
    sum_cols: Sequence[str],
) -> DataFrame:
    """Add the per-group running sum `<col>_so_far` and total `<col>_total` for each of `sum_cols`.

    `bucket` must be non-decreasing in `order_col`. Null keys are grouped like any other value.
    """
    group_window = Window.partitionBy(*(f"{_BUCKET_COLUMN}.{key}" for key in keys))
    preceding_buckets = group_window.orderBy(f"{_BUCKET_COLUMN}.no").rowsBetween(
        Window.unboundedPreceding, -1
    )
    # Null fields compare equal inside structs, so joining on this column is null-safe.
    bucketed_df = df.withColumn(_BUCKET_COLUMN, struct(*keys, bucket.alias("no")))
    offsets_df = (
        bucketed_df.groupBy(_BUCKET_COLUMN)
        .agg(*(F.sum(name).alias(name) for name in sum_cols))
        .select(
            _BUCKET_COLUMN,
            *(
                zeroifnull(F.sum(name).over(preceding_buckets)).alias(f"{name}_carried")
                for name in sum_cols
            ),
            *(
                F.sum(name).over(group_window).alias(f"{name}_total")
                for name in sum_cols
            ),
        )
    )
    bucket_window = (
        Window.partitionBy(_BUCKET_COLUMN)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        bucketed_df.withColumns(
            {f"{name}_so_far": F.sum(name).over(bucket_window) for name in sum_cols}
        )
        .join(offsets_df, _BUCKET_COLUMN)
        .withColumns(
            {
                f"{name}_so_far": col(f"{name}_so_far") + col(f"{name}_carried")
                for name in sum_cols
            }
        )
        .drop(_BUCKET_COLUMN, *(f"{name}_carried" for name in sum_cols))
    )


def with_preceding_max(
    df: DataFrame, key: str, order_cols: Sequence[str], value: str, output_col: str
) -> DataFrame:
    """Deduplicate rows and add `output_col`, the maximum `value` over preceding rows with the same `key`.

    `key` and `order_cols` must not contain nulls. Buckets are ordered by key first, so only a bucket's
    last key can continue into a later bucket, and each bucket carries forward one key and its maximum.
    """
    bucketed_df = df.withColumn(
        _BUCKET_COLUMN, balanced_range_buckets(df, [key, *order_cols])
    )
    preceding_buckets = Window.orderBy(_BUCKET_COLUMN).rowsBetween(
        Window.unboundedPreceding, -1
    )
    carryover_df = (
        bucketed_df.groupBy(_BUCKET_COLUMN, key)
        .agg(F.max(value).alias(value))
        .groupBy(_BUCKET_COLUMN)
        .agg(F.max(struct(key, value)).alias("_carried"))
        .withColumn("_carried", F.max("_carried").over(preceding_buckets))
    )
    bucket_window = (
        Window.partitionBy(_BUCKET_COLUMN, key)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover_max = when(col("_carried")[key] == col(key), col("_carried")[value])
    # `carryover_df` is safe to broadcast: it has one row per bucket, so at most `_MAX_BLOCKS` + 1 rows.
    return (
        bucketed_df.distinct()
        .withColumn(output_col, F.max(value).over(bucket_window))
        .join(broadcast(carryover_df), _BUCKET_COLUMN)
        .withColumn(output_col, greatest(output_col, carryover_max))
        .drop(_BUCKET_COLUMN, "_carried")
    )


def quantile(value: str, weight_col: str, percent: int) -> Column:
    """Return the smallest value whose cumulative weight reaches `percent`, given `with_running_totals` output."""
    meets_threshold = (
        col(f"{weight_col}_so_far") * 100 >= col(f"{weight_col}_total") * percent
    )
    return F.min(when(meets_threshold & (col(weight_col) > 0), col(value)))


def value_histogram(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    blocks: Callable[[Column], Column] = integer_blocks,
) -> DataFrame:
    """Count each distinct non-null `value` per group as `n`, with cumulative `n_so_far` and `n_total`."""
    counts_df = df.groupBy(*keys, value).agg(count(value).alias("n"))
    # Filter on the count, because a filter on `value` would be pushed below the aggregate and recompute it.
    return with_running_totals(
        counts_df.filter(col("n") > 0), keys, value, blocks(col(value)), ["n"]
    )


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    percentiles: Mapping[str, int],
    blocks: Callable[[Column], Column] = integer_blocks,
) -> DataFrame:
    """Return each group's non-null count `n` and one uninterpolated quantile per entry in `percentiles`."""
    quantiles = (
        quantile(value, "n", percent).alias(name)
        for name, percent in percentiles.items()
    )
    return (
        value_histogram(df, keys, value, blocks)
        .groupBy(*keys)
        .agg(F.sum("n").alias("n"), *quantiles)
    )
