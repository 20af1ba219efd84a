"""ML jobs that train on historical data and score the remaining records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from driftline.functions.codes import is_known
from driftline.models.clusters import cluster_by_magnitude
from driftline.models.columns import (
    compute_column_signatures,
    match_columns,
    score_batches,
)
from driftline.models.duration import (
    is_plausible_trip,
    predict_durations,
    train_duration_model,
)
from driftline.models.rate_codes import predict_rate_codes
from driftline.operators.conform import expected_columns
from driftline.operators.features import RATE_CODE_NAMES, with_duration
from driftline.plans.inputs import read_landed_batches
from driftline.sources.scratch import output_folder
from driftline.sources.tables import read_table

MAX_FARE = 1_000


def duration_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    train_before: str = "2024-07-01",
) -> DataFrame:
    """Train and save a trip duration model, then score plausible trips received on or after `train_before`."""
    model_path = f"{output_folder(spark, output)}/duration_model"
    is_training = _is_before("received_at", train_before)
    trips = _read_trips_with_duration(spark, data_dir).filter(is_plausible_trip())
    train_duration_model(trips.filter(is_training), model_path)
    predictions = predict_durations(trips.filter(~is_training), model_path)
    return predictions.select(
        "trip_id", "trip_distance", "duration", "predicted_duration"
    )


def rate_code_imputation(
    spark: SparkSession, data_dir: str, train_before: str = "2024-07-01"
) -> DataFrame:
    """Predict rate codes for trips outside the training set; those with a known code form the holdout set."""
    has_known_code = coalesce(is_known(col("ratecodeid"), RATE_CODE_NAMES), lit(False))
    trips = _read_trips_with_duration(spark, data_dir).withColumn(
        "is_check", has_known_code
    )
    is_training = col("is_check") & _is_before("received_at", train_before)
    predictions = predict_rate_codes(
        trips.filter(is_training), trips.filter(~is_training)
    )
    return predictions.select("trip_id", "ratecodeid", "is_check", "predicted_code")


def trip_clusters(spark: SparkSession, data_dir: str, n_clusters: int = 6) -> DataFrame:
    """Cluster plausible trips by duration, distance and fare."""
    fare = col("fare_amount")
    feature_cols = ["duration", "trip_distance", "fare_amount"]
    trips = _read_trips_with_duration(spark, data_dir).filter(
        is_plausible_trip() & (fare > 0) & (fare <= MAX_FARE)
    )
    return cluster_by_magnitude(
        trips.select("trip_id", *feature_cols), feature_cols, n_clusters
    )


def column_matcher(
    spark: SparkSession, data_dir: str, train_before: str = "2024-01-01"
) -> DataFrame:
    """Match source columns to expected columns by their values, to resolve unmapped renames."""
    labels = [
        entry.name
        for entry in expected_columns(read_table(spark, data_dir, "expected_columns"))
    ]
    signatures = compute_column_signatures(read_landed_batches(spark, data_dir))
    return match_columns(signatures, labels, _is_before("arrived_at", train_before))


def batch_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each batch against its feed's history for silent data drift, such as unit changes or swapped columns."""
    return score_batches(read_landed_batches(spark, data_dir))


def _read_trips_with_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_duration(read_table(spark, data_dir, "trips_base"))


def _is_before(name: str, cutoff: str) -> Column:
    return col(name) < lit(cutoff).cast("timestamp_ntz")
