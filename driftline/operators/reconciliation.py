"""Reconcile a loaded collection against its source batches.

Both sides are aggregated to the same metrics per batch and column, which avoids a row-level join.
Only the distinct values of string columns are shuffled, partitioned by value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    explode_outer,
    length,
    lower,
    nullifzero,
    struct,
    when,
    zeroifnull,
)

from driftline.functions.cells import cell_at
from driftline.functions.values import number
from driftline.joins import lookup_join
from driftline.operators.features import DERIVED_TYPES, PICKUP, REQUIRED_COLUMNS
from driftline.operators.inference import observed_types
from driftline.sources.batches import Batches
from driftline.sources.collection import Collection
from driftline.sources.scratch import materialize

METRIC_COLUMNS = (
    "n_documents",
    "n_stored",
    "number_total",
    "text_chars",
    "n_texts",
    "least_text",
    "greatest_text",
)

_COLUMN_KEYS = ["batch_id", "key"]
# Floating-point sums vary with summation order, by up to about this fraction of the sum of absolute values.
_ROUNDING_TOLERANCE = 1e-12


def reconcile(batches: Batches, collection: Collection) -> DataFrame:
    """Compare source and target metrics per loadable batch and column, excluding pickup and derived columns.

    `n_delivered` counts non-null source cells. The `METRIC_COLUMNS` describe the stored documents: the number
    with the field, the non-null count, the numeric sum and, for string columns, the total length, distinct count,
    minimum and maximum. `differences` lists the metrics that do not match the source.
    """
    copied_columns = observed_types(batches.having(REQUIRED_COLUMNS)).filter(
        ~col("key").isin(PICKUP, *DERIVED_TYPES)
    )
    columns = materialize(
        copied_columns.select(
            *_COLUMN_KEYS, "column_no", (col("data_type") == "string").alias("is_text")
        )
    )

    cells = lookup_join(
        batches.records.select("batch_id", "cells"), columns, "batch_id"
    )
    source_metrics = _compute_column_metrics(
        cells.withColumn("text", cell_at(col("cells"), col("column_no") - 1))
    )
    batch_id = (
        col("batch_id").try_cast(columns.schema["batch_id"].dataType).alias("batch_id")
    )
    fields = collection.documents().select(
        batch_id, explode_outer(col("doc").cast("map<string,string>"))
    )
    fields = fields.select(
        "batch_id", lower("key").alias("key"), col("value").alias("text")
    )
    target_metrics = _compute_column_metrics(lookup_join(fields, columns, _COLUMN_KEYS))

    def flag_mismatch(metric: str) -> Column:
        is_match = col(metric).eqNullSafe(col("delivered")[metric])
        if metric == "number_total":
            is_match |= F.abs(
                col(metric) - col("delivered")[metric]
            ) <= _ROUNDING_TOLERANCE * col("delivered.magnitude")
        return when(is_match, None).otherwise(metric)

    return (
        columns.join(
            source_metrics.select(
                *_COLUMN_KEYS, struct(*METRIC_COLUMNS, "magnitude").alias("delivered")
            ),
            _COLUMN_KEYS,
            "left",
        )
        .join(target_metrics, _COLUMN_KEYS, "left")
        .select(
            "batch_id",
            col("key").alias("column_name"),
            zeroifnull("delivered.n_stored").alias("n_delivered"),
            *METRIC_COLUMNS,
            array_compact(array(*map(flag_mismatch, METRIC_COLUMNS))).alias(
                "differences"
            ),
        )
        .fillna(0, ["n_documents", "n_stored"])
    )


def _compute_column_metrics(values: DataFrame) -> DataFrame:
    text = col("text")
    value_stats = (
        values.withColumn("number", number(text))
        .groupBy(*_COLUMN_KEYS, when(col("is_text"), text).alias("value"))
        .agg(
            count("*").alias("n"),
            count(text).alias("n_filled"),
            F.sum("number").alias("total"),
            F.sum(F.abs("number")).alias("magnitude"),
        )
    )
    return value_stats.groupBy(*_COLUMN_KEYS).agg(
        F.sum("n").alias("n_documents"),
        F.sum("n_filled").alias("n_stored"),
        F.sum("total").alias("number_total"),
        F.sum(length("value") * col("n")).alias("text_chars"),
        nullifzero(count("value")).alias("n_texts"),
        F.min("value").alias("least_text"),
        F.max("value").alias("greatest_text"),
        F.sum("magnitude").alias("magnitude"),
    )
