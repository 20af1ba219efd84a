"""Join a large DataFrame to a lookup table that is expected, but not guaranteed, to be small."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from driftline.sources.scratch import materialize

MAX_BROADCAST_BYTES = 8 << 20

_SAMPLED_SHARE = 0.01
_MAX_SALTED_KEYS = 10_000


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: str | list[str] | Column,
    how: str = "inner",
) -> DataFrame:
    """Join `rows` to `lookup_df`, broadcasting the lookup table to avoid a shuffle if it is known to be small.

    The size is estimated from the files or in-memory rows backing `lookup_df`. Larger tables use
    a shuffle join, where adaptive query execution (AQE) splits skewed partitions.
    """
    return rows.join(
        broadcast(lookup_df) if _is_broadcastable(lookup_df) else lookup_df, on, how
    )


def skewed_lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "inner",
    rows_per_salt: int = 100_000,
) -> DataFrame:
    """Run an inner or left `lookup_join` that handles any skew in `rows` on `key`, regardless of session config.

    If the lookup table is too large to broadcast, hot keys are detected from a sample of `rows`. Their rows are salted
    by content hash into buckets of about `rows_per_salt`, and matching lookup rows are replicated per salt. Sampling
    affects only partitioning, never the join result. In that case `rows` is read twice, so it should be materialized.
    """
    if _is_broadcastable(lookup_df):
        return lookup_join(rows, lookup_df, key, how)
    n_salts = ceil(count("*") / (_SAMPLED_SHARE * rows_per_salt)).alias("_n_salts")
    salts_per_key = (
        rows.select(key).sample(_SAMPLED_SHARE, seed=0).groupBy(key).agg(n_salts)
    )
    hot_keys = materialize(
        salts_per_key.filter("_n_salts > 1")
        .orderBy(desc("_n_salts"))
        .limit(_MAX_SALTED_KEYS)
    )

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.join(broadcast(hot_keys), key, "left")
            .withColumn("_salt", salt)
            .drop("_n_salts")
        )

    n = coalesce("_n_salts", lit(1))
    replicated_df = add_salt(lookup_df, explode(sequence(lit(0), n - 1)))
    return (
        add_salt(rows, pmod(xxhash64(*rows.columns), n))
        .join(replicated_df, [key, "_salt"], how)
        .drop("_salt")
    )


def _is_broadcastable(df: DataFrame) -> bool:
    return (
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        <= MAX_BROADCAST_BYTES
    )
