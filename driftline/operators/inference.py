"""Schema inference for CSV batches, in a single scan that shuffles only a few aggregates per column."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_and,
    coalesce,
    col,
    count,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from driftline.functions.text_types import (
    ALL_TYPES_MASK,
    narrowest_type_column,
    compatible_type_mask,
)
from driftline.sources.batches import Batches


def types_by_position(batches: Batches) -> DataFrame:
    """Return `types` (bitmask of types valid for all cells), `n_values` and `n_cells` per batch and column."""
    # Group by the type mask. As an aggregate argument, it would be evaluated twice for every cell.
    counts_df = (
        batches.cells()
        .groupBy(
            "batch_id", "column_no", compatible_type_mask(col("cell")).alias("types")
        )
        .count()
    )
    return counts_df.groupBy("batch_id", "column_no").agg(
        bit_and("types").alias("types"),
        F.sum(when(col("types") != ALL_TYPES_MASK, col("count")).otherwise(0)).alias(
            "n_values"
        ),
        F.sum("count").alias("n_cells"),
    )


def observed_types(batches: Batches) -> DataFrame:
    """Return `batches.columns()` with each column's inferred `data_type`, or null if it has no values."""
    types_df = batches.columns().join(
        types_by_position(batches), ["batch_id", "column_no"], "left"
    )
    return types_df.withColumn("data_type", narrowest_type_column(col("types"))).drop(
        "types", "n_values", "n_cells"
    )


def infer_schemas(batches: Batches) -> DataFrame:
    """Infer the narrowest compatible type for each batch's columns. Empty columns default to string."""
    columns_df = observed_types(batches).select(
        "batch_id", "column_no", "column_name", "data_type"
    )
    return columns_df.fillna("string", "data_type")


def sample_records(batches: Batches, fraction: float, seed: int = 0) -> Batches:
    """Take a reproducible random sample of each batch's records before lines are split into cells."""
    normalized_hash = xxhash64("line_id", lit(seed)) / 2.0**64 + 0.5
    return replace(batches, records=batches.records.filter(normalized_hash < fraction))


def unify_schemas(batches: Batches) -> DataFrame:
    """Merge the batch schemas into one row per column, with a type compatible with all of its values."""
    join_keys = ["batch_id", "column_no"]
    types_df = (
        batches.columns()
        .select(*join_keys, "key")
        .join(types_by_position(batches), join_keys, "full")
    )
    # Keep positions without a column key until the end, since records are counted by their first cell.
    merged_df = (
        types_df.join(batches.catalog.select("batch_id", "arrived_at"), "batch_id")
        .groupBy("key")
        .agg(
            bit_and("types").alias("types"),
            count("*").alias("n_batches"),
            min_by("batch_id", struct("arrived_at", "batch_id")).alias(
                "first_batch_id"
            ),
            F.sum(zeroifnull("n_values")).alias("n_values"),
            F.sum(zeroifnull(when(col("column_no") == 1, col("n_cells")))).alias(
                "n_first_cells"
            ),
        )
        .withColumn("n_records", F.sum("n_first_cells").over(Window.partitionBy()))
    )
    return merged_df.filter(col("key").isNotNull()).select(
        col("key").alias("column_name"),
        coalesce(narrowest_type_column(col("types")), lit("string")).alias("data_type"),
        "n_batches",
        "first_batch_id",
        "n_values",
        (col("n_records") - col("n_values")).alias("n_without"),
    )
