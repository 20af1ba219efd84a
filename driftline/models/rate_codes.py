"""Rate code imputation for trips with a null or unknown code.

Each rate has its own tariff, so the code can be inferred from how the fare relates to distance and duration.
A decision tree learns those boundaries, including flat fares, in one pass over the trips per tree level.
"""

from __future__ import annotations

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_divide

from driftline.functions.codes import is_known
from driftline.models.vectors import numeric_features, assemble_vector
from driftline.operators.features import RATE_CODE, RATE_CODE_NAMES

STANDARD_RATE = 1


def predict_rate_codes(
    history: DataFrame, trips: DataFrame, max_depth: int = 8
) -> DataFrame:
    """Add `predicted_code` to enriched `trips`, training on the rows of `history` with a known code.

    Falls back to the standard rate if there is no training data.
    """
    rate_code = col(RATE_CODE)
    # Declaring the number of classes saves MLlib a pass to count them.
    label_metadata = {
        "ml_attr": {"type": "nominal", "num_vals": max(RATE_CODE_NAMES) + 1}
    }
    training_df = history.filter(is_known(rate_code, RATE_CODE_NAMES)).select(
        _build_features().alias("features"),
        rate_code.cast("double").alias("label", metadata=label_metadata),
    )
    if training_df.isEmpty():
        return trips.withColumn("predicted_code", lit(STANDARD_RATE))
    model = DecisionTreeClassifier(
        maxDepth=max_depth, maxBins=128, minInstancesPerNode=3, seed=0
    ).fit(training_df)
    scored = model.transform(trips.withColumn("features", _build_features()))
    return scored.select(
        trips["*"], col("prediction").cast("int").alias("predicted_code")
    )


def _build_features() -> Column:
    """Build the feature vector, using the absolute fare because refunds negate the original amount."""
    fare = F.abs("fare_amount")
    distance = col("trip_distance")
    duration = col("duration")
    per_mile = (try_divide(fare, distance + offset) for offset in (0, 1))
    features = [
        fare,
        fare % 5,
        *per_mile,
        try_divide(fare, duration),
        distance,
        duration,
        col("passenger_count"),
    ]
    return assemble_vector(numeric_features(features, missing=-1.0))
