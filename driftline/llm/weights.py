"""Sum model weights per text, for models of any size.

The most frequent keys are broadcast in sorted hash arrays of bounded size. The rest stay in a DataFrame
and are joined, with salting for skewed keys that are far more frequent in the scored texts than in the
training texts. No weights are dropped.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    log2,
    monotonically_increasing_id,
    zeroifnull,
)

from driftline.joins import skewed_lookup_join
from driftline.llm.hash_arrays import HashArrays, SortedHashTable, sort_by_hash
from driftline.llm.texts import ColumnMap, map_texts
from driftline.sources.scratch import collect_metadata, materialize

# Returns its output columns, the lookup keys, and the index of the text each key belongs to.
MeasureFn = Callable[
    [list[bytes], pa.RecordBatch, SortedHashTable],
    tuple[ColumnMap, np.ndarray, np.ndarray],
]


@dataclass(frozen=True)
class Weights:
    frequent: Broadcast[HashArrays]
    rare: DataFrame | None


def broadcast_weights(entries: DataFrame, max_broadcast_keys: int) -> Weights:
    """Broadcast the most frequent entries and keep the rest in a DataFrame.

    `entries` should be materialized, with a unique `key`, a positive `count` and any weight columns.
    """
    frequency_bucket = floor(4 * log2("count"))
    histogram = sorted(
        collect_metadata(
            entries.groupBy(frequency_bucket).agg(count("*")), "frequency levels"
        ),
        reverse=True,
    )
    cumulative_sizes = np.cumsum([size for _, size in histogram])
    overflow_buckets = [
        bucket
        for (bucket, _), total in zip(histogram, cumulative_sizes)
        if total > max_broadcast_keys
    ]
    is_frequent = frequency_bucket > max(overflow_buckets, default=-1)

    table = entries.filter(is_frequent).drop("count").toArrow()
    columns = {name: table[name].to_numpy() for name in table.column_names}
    frequent = entries.sparkSession.sparkContext.broadcast(
        sort_by_hash(columns.pop("key"), columns)
    )
    return Weights(
        frequent,
        entries.filter(~is_frequent).drop("count") if overflow_buckets else None,
    )


def sum_weights(
    docs: DataFrame,
    weights: Weights,
    weight_cols: Sequence[str],
    measure: MeasureFn,
    schema: str,
) -> DataFrame:
    """Sum `weight_cols` over the keys of each text.

    Returns the non-text input columns, the `schema` columns from `measure`, and the sums. Keys missing from the
    model contribute zero.
    """
    frequent, has_rare = weights.frequent, weights.rare is not None
    table = None

    def sum_broadcast_weights(texts: list[bytes], chunk: pa.RecordBatch) -> ColumnMap:
        nonlocal table
        table = table or SortedHashTable(*frequent.value)
        columns, keys, row_indices = measure(texts, chunk, table)
        table_indices = table.find(keys)
        sums = {
            name: np.bincount(
                row_indices, table.values[name][table_indices], len(texts)
            )
            for name in weight_cols
        }
        misses = np.flatnonzero((table_indices < 0) & has_rare)
        misses = misses[np.argsort(row_indices[misses], kind="stable")]
        offsets = np.searchsorted(row_indices[misses], np.arange(len(texts) + 1))
        return {
            **columns,
            **sums,
            "rare_keys": pa.ListArray.from_arrays(offsets, keys[misses]),
        }

    sums_schema = ", ".join(f"{name} double" for name in weight_cols)
    partial_sums = map_texts(
        docs, sum_broadcast_weights, f"{schema}, {sums_schema}, rare_keys array<bigint>"
    )
    if not has_rare:
        return partial_sums.drop("rare_keys")

    partial_sums = materialize(
        partial_sums.withColumn("row_no", monotonically_increasing_id())
    )
    rare_keys = partial_sums.select("row_no", explode("rare_keys").alias("key"))
    rare_weights = skewed_lookup_join(rare_keys, weights.rare, "key")
    rare_sums = rare_weights.groupBy("row_no").agg(
        *(F.sum(name).alias(f"rare_{name}") for name in weight_cols)
    )
    totals = {name: col(name) + zeroifnull(f"rare_{name}") for name in weight_cols}
    return (
        partial_sums.join(rare_sums, "row_no", "left")
        .withColumns(totals)
        .select(partial_sums.drop("rare_keys", "row_no").columns)
    )
