"""Trip duration prediction from distance, rate code, hour and day of week.

Traffic has a multiplicative effect on duration, so the model is linear in log duration. It is fitted
with the normal equation solver, which needs a single aggregation instead of repeated passes over the trips.
"""

from __future__ import annotations

import math
import warnings

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, dayofweek, exp, greatest, hour, least, lit, log

from driftline.models.vectors import numeric_features, one_hot, assemble_vector
from driftline.operators.features import PICKUP, RATE_CODE, RATE_CODE_NAMES

MIN_SECONDS, MAX_SECONDS = 60, 10_800
MAX_MILES = 100
TYPICAL_DURATION_SECONDS = 900


def is_plausible_trip() -> Column:
    """Check whether an enriched trip's duration and distance are within plausible bounds."""
    distance = col("trip_distance")
    return (
        col("duration").between(MIN_SECONDS, MAX_SECONDS)
        & (distance > 0)
        & (distance <= MAX_MILES)
    )


def train_duration_model(trips: DataFrame, model_path: str) -> None:
    """Train on the plausible rows of enriched `trips` and save the model to `model_path`, which must not exist."""
    valid_trips = trips.filter(is_plausible_trip())
    if valid_trips.isEmpty():
        warnings.warn(
            f"no plausible trips to learn from; always predicting {TYPICAL_DURATION_SECONDS} seconds",
            stacklevel=2,
        )
        fallback_df = trips.sparkSession.range(1).select(
            lit(TYPICAL_DURATION_SECONDS).alias("duration")
        )
        valid_trips = valid_trips.unionByName(fallback_df, allowMissingColumns=True)
    training_df = valid_trips.select(
        _build_features().alias("features"), log("duration").alias("label")
    )
    LinearRegression(solver="normal", regParam=0.001).fit(training_df).save(model_path)


def predict_durations(trips: DataFrame, model_path: str) -> DataFrame:
    """Add `predicted_duration` using the model at `model_path`, clamped to the plausible range."""
    scored = LinearRegressionModel.load(model_path).transform(
        trips.withColumn("features", _build_features())
    )
    log_duration = greatest(
        least("prediction", lit(math.log(MAX_SECONDS))), lit(math.log(MIN_SECONDS))
    )
    return scored.withColumn("predicted_duration", exp(log_duration)).drop(
        "features", "prediction"
    )


def _build_features() -> Column:
    log_distance = log(greatest(col("trip_distance"), lit(0.1)))
    return assemble_vector(
        numeric_features([log_distance, log_distance**2]),
        one_hot(hour(PICKUP), range(24)),
        one_hot(dayofweek(PICKUP), range(1, 8)),
        one_hot(col(RATE_CODE), list(RATE_CODE_NAMES)),
    )
