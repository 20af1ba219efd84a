"""Column matching and drift detection based only on value distributions.

A single scan reduces each column of each batch to a signature: a normalized histogram over a fixed set
of value classes, such as "timestamp" or "non-integer near 12". Signature size is independent of data
volume. The similarity of two signatures is their Bhattacharyya coefficient, from 0 to 1.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    floor,
    greatest,
    least,
    lit,
    log2,
    map_from_entries,
    rint,
    sqrt,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from driftline.functions.codes import decode
from driftline.functions.values import number
from driftline.operators.features import DROPOFF, PICKUP, with_duration
from driftline.sources.batches import Batches
from driftline.sources.scratch import materialize

DURATION_COLUMN = "(drop-off minus pickup)"

# Timestamps, dates, booleans, uppercase codes and single words. All other text shares a fallback class.
_TEXT_PATTERNS = (
    r"^ *\d{2,4}[-/]\d\d[-/]\d{2,4}[ T]\d",
    r"^ *\d{2,4}[-/]\d\d[-/]\d{2,4}",
    r"^(?i:true|false)\z",
    r"^[A-Z]++\z",
    r"^ *\p{L}++ *\z",
)
_BUCKETS_PER_DOUBLING = 3
# Numbers with at least this many bits are treated as sequential IDs, whose growth across batches is not drift.
_SERIAL_BITS = 20
# A column matches a different column only if that similarity exceeds the one to its own history by this margin.
_MIN_MATCH_MARGIN = 0.02


def value_class(cell: Column, numeric_value: Column, max_bits: int) -> Column:
    """Return the value class ID of a cell, given its parsed `numeric_value`.

    Numbers are bucketed by magnitude, capped at `max_bits`, and by kind: negative, integer or fractional.
    Non-numeric text gets negative class IDs.
    """
    magnitude = floor(
        least(log2(F.abs(numeric_value) + 1), lit(max_bits)) * _BUCKETS_PER_DOUBLING
    )
    kind = (
        when(numeric_value < 0, 0)
        .when(numeric_value == rint(numeric_value), 1)
        .when(numeric_value.isNotNull(), 2)
    )
    text_classes = (
        when(cell.rlike(pattern), -index)
        for index, pattern in enumerate(_TEXT_PATTERNS, 2)
    )
    return coalesce(magnitude * 3 + kind, *text_classes, lit(-1))


def compute_column_signatures(batches: Batches, max_bits: int = 64) -> DataFrame:
    """Compute the count `n` and its `share` of `n_values` per batch, column and value class, ignoring nulls."""
    cell = col("cell")
    counts = (
        batches.cells()
        .filter(cell.isNotNull())
        .withColumn("value", number(cell))
        .groupBy(
            "batch_id",
            "column_no",
            value_class(cell, col("value"), max_bits).alias("value_class"),
        )
        .agg(count("*").alias("n"))
    )
    return materialize(
        _with_shares(
            counts.join(batches.columns(), ["batch_id", "column_no"]), "batch_id", "key"
        )
    )


def match_columns(
    signatures: DataFrame, labels: Sequence[str], is_training: Column
) -> DataFrame:
    """Predict the label with the most similar training profile for each column outside the training batches.

    Training columns are labelled by a case-insensitive match of their name against `labels`. Predictions
    do not use column names or positions. A column that overlaps no profile gets the first label in sort order.
    """
    labels_by_key = {name.lower(): name for name in sorted(labels, reverse=True)}
    labelled = signatures.withColumn("label", decode(col("key"), labels_by_key))
    training = labelled.filter(is_training & col("label").isNotNull())
    pooled = training.groupBy("label", "value_class").agg(F.sum("share").alias("n"))
    profiles = _with_shares(pooled, "label")["label", "value_class", "share"].toDF(
        "candidate", "value_class", "usual"
    )

    group_cols = ["batch_id", "column_name", "n_values", "label"]
    candidate = col("candidate")
    best_match = F.min(
        when(candidate.isNotNull(), struct(-col("likeness"), candidate))
    )["candidate"]
    return (
        labelled.filter(~is_training)
        .join(profiles, "value_class", "left")
        .groupBy(*group_cols, candidate)
        .agg(_bhattacharyya_coefficient())
        .groupBy(*group_cols)
        .agg(best_match.alias("predicted_column"))
        .withColumn(
            "predicted_column",
            coalesce("predicted_column", profiles.agg(F.min(candidate)).scalar()),
        )
    )


def with_duration_column(batches: Batches) -> Batches:
    """Prepend a trip duration column to each batch to expose swapped or shifted timestamps."""
    trips = with_duration(batches.with_columns([PICKUP, DROPOFF]))
    cells = array_prepend("cells", col("duration").cast("string"))
    catalog = batches.catalog.withColumns(
        {name: array_prepend(name, DURATION_COLUMN) for name in ("header", "keys")}
    )
    return replace(
        batches, catalog=catalog, records=trips.select("batch_id", cells.alias("cells"))
    )


def score_columns(signatures: DataFrame) -> DataFrame:
    """Score each column's drift, from 0 to 1, against the same column in all earlier batches of its feed.

    `score` is the Hellinger distance, corrected for sampling noise. `resembles` is the most similar
    column in the feed's history, which is a different column after a swap.
    """
    baselines = (
        _with_shares(_compute_historical_counts(signatures), "batch_id", "key")
        .select("batch_id", "key", "value_class", "share", "n_values")
        .toDF("batch_id", "candidate", "value_class", "usual", "n_usual")
        .groupBy("batch_id", "candidate", "n_usual")
        .agg(
            map_from_entries(collect_list(struct("value_class", "usual"))).alias(
                "usual"
            )
        )
    )
    is_same_column = col("candidate") == col("key")
    adjusted_similarity = col("likeness") + when(
        is_same_column, _MIN_MATCH_MARGIN
    ).otherwise(0.0)
    sampling_noise = col("n_classes") / 4 * (1 / col("n_values") + 1 / col("n_usual"))
    distance = sqrt(greatest(1 - col("likeness") - sampling_noise, lit(0.0)))
    return (
        signatures.join(baselines, "batch_id")
        .withColumn("usual", zeroifnull(try_element_at("usual", "value_class")))
        .groupBy("batch_id", "key", "column_name", "n_values", "candidate", "n_usual")
        .agg(_bhattacharyya_coefficient(), count("*").alias("n_classes"))
        .groupBy("batch_id", "column_name")
        .agg(
            F.max(when(is_same_column, distance)).alias("score"),
            F.max(struct(adjusted_similarity, "candidate"))["candidate"].alias(
                "resembles"
            ),
        )
        .filter(col("score").isNotNull())
    )


def score_batches(batches: Batches, threshold: float = 0.15) -> DataFrame:
    """Return each batch with its most drifted column. The score is null if it has no values or no history."""
    scores = score_columns(
        compute_column_signatures(with_duration_column(batches), _SERIAL_BITS)
    )
    batch_scores = scores.groupBy("batch_id").agg(
        count("*").alias("n_compared"),
        count_if(col("score") > threshold).alias("n_unusual"),
        F.max(struct("score", "column_name", "resembles")).alias("worst"),
    )
    return (
        batches.catalog.join(batch_scores, "batch_id", "left")
        .fillna(0, ["n_compared", "n_unusual"])
        .select(
            "batch_id",
            "feed",
            "n_compared",
            "n_unusual",
            "worst.*",
            (col("n_unusual") > 0).alias("is_anomaly"),
        )
    )


def _compute_historical_counts(signatures: DataFrame) -> DataFrame:
    """For each batch, compute the cumulative count `n` per column and value class over its feed's earlier batches."""
    keys = ["feed", "key", "value_class"]
    arrivals = (
        signatures.select("feed", "batch_id", "arrived_at")
        .distinct()
        .toDF("own_feed", "batch_id", "arrived_at")
    )
    grid = (
        signatures.select(*keys)
        .distinct()
        .join(arrivals, col("feed").eqNullSafe(col("own_feed")))
    )
    counts = grid.join(
        signatures.select("batch_id", "key", "value_class", "n"),
        ["batch_id", *keys[1:]],
        "left",
    )
    window = (
        Window.partitionBy(*keys)
        .orderBy("arrived_at", "batch_id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return counts.withColumn("n", F.sum("n").over(window)).filter(col("n").isNotNull())


def _with_shares(counts: DataFrame, *keys: str) -> DataFrame:
    totals = counts.withColumn("n_values", F.sum("n").over(Window.partitionBy(*keys)))
    return totals.withColumn("share", col("n") / col("n_values"))


def _bhattacharyya_coefficient() -> Column:
    return F.sum(sqrt(col("share") * col("usual"))).alias("likeness")
