"""Column profiling for delivered batches, using exact statistics and bounded-size sketches."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline_outer,
    length,
    lit,
    struct,
    when,
)

from driftline.functions.values import number
from driftline.joins import lookup_join
from driftline.sources.batches import Batches, explode_cells

_COLUMN_POSITION_KEYS = ["batch_id", "column_no"]

# 2**14 registers take about 8 KiB and give a standard error of 0.8 percent.
SKETCH_BITS = 14


def profile_columns(batches: Batches) -> DataFrame:
    """Compute null and distinct counts, maximum length, numeric range and mode per batch and column.

    Values are pre-aggregated within each task and the shuffle key includes the value, so neither a
    large batch nor a dominant value causes skew.
    """
    cell = col("cell")
    count = col("count")
    value = col("value")
    non_null_count = when(cell.isNotNull(), count)
    column_stats = (
        batches.cells()
        .groupBy(*_COLUMN_POSITION_KEYS, "cell")
        .count()
        .withColumn("value", number(cell))
        .groupBy(*_COLUMN_POSITION_KEYS)
        .agg(
            F.sum(count).alias("n_cells"),
            F.sum(non_null_count).alias("n_values"),
            F.count(cell).alias("n_distinct"),
            F.max(length(cell)).alias("max_length"),
            F.sum(when(value.isNotNull(), count)).alias("n_numbers"),
            F.min(value).alias("min_number"),
            F.max(value).alias("max_number"),
            F.min(when(cell.isNotNull(), struct(-count, cell)))["cell"].alias(
                "top_value"
            ),
            F.max(non_null_count).alias("top_count"),
        )
    )
    # Every record has a first cell, so the highest cell count of any position is the batch's record count.
    n_records = F.max("n_cells").over(Window.partitionBy("batch_id"))
    return (
        batches.columns()
        .join(column_stats, _COLUMN_POSITION_KEYS, "full")
        .fillna(0, ["n_cells", "n_values", "n_distinct", "n_numbers", "top_count"])
        .select(
            "batch_id",
            "column_name",
            (n_records - col("n_values")).alias("n_null"),
            *column_stats.columns[3:],
        )
        .filter(col("column_name").isNotNull())
    )


def sketch_columns(batches: Batches) -> DataFrame:
    """Compute the non-null count and a HyperLogLog sketch for each non-empty column of each batch."""
    sketches = (
        batches.cells()
        .filter(col("cell").isNotNull())
        .groupBy(*_COLUMN_POSITION_KEYS)
        .agg(
            F.count("*").alias("n_values"),
            hll_sketch_agg("cell", SKETCH_BITS).alias("sketch"),
        )
    )
    named_sketches = sketches.join(batches.columns(), _COLUMN_POSITION_KEYS)
    return named_sketches.select(
        "batch_id", "feed", col("key").alias("column_name"), "n_values", "sketch"
    )


def estimate_cardinality(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate each column's distinct count, per feed and across all feeds."""
    return (
        sketches.groupingSets(
            [["feed", "column_name"], ["column_name"]], "feed", "column_name"
        )
        .agg(
            F.sum("n_values").alias("n_values"), hll_union_agg("sketch").alias("sketch")
        )
        .select(
            "feed",
            "column_name",
            "n_values",
            hll_sketch_estimate("sketch").alias("approx_distinct"),
        )
    )


def frequent_values(batches: Batches, min_support: float = 0.02) -> DataFrame:
    """Find each column's most frequent values across all batches using a frequent-items sketch.

    The result includes every value with a relative frequency of at least `min_support`, and none below
    half of that. The frequency error is less than a tenth of `min_support`.
    """
    k = math.ceil(2 / min_support)
    max_items_tracked = math.ceil(40 / min_support)
    top_k = call_function("approx_top_k", col("cell"), lit(k), lit(max_items_tracked))
    return (
        explode_cells(lookup_join(batches.records, batches.catalog, "batch_id"))
        .withColumn("key", get("keys", col("column_no") - 1))
        .dropna(subset=["key", "cell"])
        .groupBy("key")
        .agg(F.count("*").alias("n_values"), top_k.alias("top"))
        .select("key", "n_values", inline_outer("top"))
        .filter(col("count") >= col("n_values") * (0.75 * min_support))
        .select("key", "item", "n_values", "count")
        .toDF("column_name", "cell_text", "n_values", "approx_count")
    )
