import math
import random
from datetime import datetime, timedelta

import numpy as np
import pyarrow.parquet as pq
import pytest

from driftline.models.clusters import cluster_by_magnitude
from driftline.models.columns import DURATION_COLUMN, score_batches
from driftline.plans import models
from driftline.plans.terms_sql import CSV_TRIPS, TRIPS
from tests.awkward_tables import DROPOFF, PICKUP, write_tables
from tests.support import (
    assert_results_equal,
    create_batches,
    frame,
    collect_sorted_rows,
    run_sql,
)

PLAUSIBLE_TRIP_FILTER = (
    "duration BETWEEN 60 AND 10800 AND trip_distance > 0 AND trip_distance <= 100"
)
TRAINING_CUTOFF = datetime(2024, 7, 1)

PREDICTION_INPUT_SQL = {
    models.duration_model: f"""WITH {TRIPS}
        SELECT trip_id, trip_distance, duration FROM base WHERE {PLAUSIBLE_TRIP_FILTER} AND received_at >= '2024-07-01'""",
    models.rate_code_imputation: """
        SELECT trip_id, ratecodeid, coalesce(ratecodeid BETWEEN 1 AND 6, false) AS is_check FROM trips_base
        WHERE NOT is_check OR received_at >= '2024-07-01'""",
    models.trip_clusters: f"""WITH {TRIPS}
        SELECT trip_id, duration, trip_distance, fare_amount FROM base
        WHERE {PLAUSIBLE_TRIP_FILTER} AND fare_amount > 0 AND fare_amount <= 1000""",
    models.column_matcher: f"""WITH {CSV_TRIPS}
        SELECT batch_id, column_name, count(cell) AS n_values,
               (SELECT min(e.column_name) FROM expected_columns e WHERE lower(e.column_name) = name) AS label
        FROM cells JOIN csv_batches USING (batch_id) WHERE arrived_at >= '2024-01-01' AND cell IS NOT NULL
        GROUP BY batch_id, column_name, name""",
}


def read_sample_trips(sample_dir):
    return pq.read_table(f"{sample_dir}/trips_base.parquet").to_pylist()


def compute_within_cluster_variance_ratio(rows):
    points = np.log([row[:-1] for row in rows])
    labels = np.array([row[-1] for row in rows])
    within_cluster_sse = sum(
        points[labels == label].var(axis=0).sum() * (labels == label).sum()
        for label in set(labels)
    )
    return within_cluster_sse / (points.var(axis=0).sum() * len(points))


@pytest.mark.filterwarnings("ignore:no plausible trips")
@pytest.mark.parametrize("data_dir", ["small", "awkward", "empty"], indirect=True)
@pytest.mark.parametrize("job", PREDICTION_INPUT_SQL)
def test_every_row_gets_a_prediction(spark, data_dir, job):
    result = job(spark, data_dir)
    assert_results_equal(
        result.drop(result.columns[-1]), run_sql(data_dir, PREDICTION_INPUT_SQL[job])
    )
    assert all(
        isinstance(row[-1], str) or 0 < row[-1] < math.inf for row in result.collect()
    )


def test_duration_model_beats_mean_baseline_on_holdout(spark, sample_dir, tmp_path):
    baseline_sql = f"WITH {TRIPS} SELECT avg(duration) FROM base WHERE {PLAUSIBLE_TRIP_FILTER} AND received_at < '2024-07-01'"
    ((mean_duration,),) = collect_sorted_rows(run_sql(sample_dir, baseline_sql))
    trips = models.duration_model(spark, sample_dir, str(tmp_path)).toPandas()
    mae = (trips.predicted_duration - trips.duration).abs().mean()
    assert mae < 0.35 * (mean_duration - trips.duration).abs().mean()
    assert (tmp_path / "duration_model" / "metadata").is_dir()


def test_duration_model_falls_back_to_default_without_training_data(
    spark, sample_dir, tmp_path
):
    holdout_trips = [
        trip
        for trip in read_sample_trips(sample_dir)
        if trip["received_at"] >= TRAINING_CUTOFF
    ]
    with pytest.warns(UserWarning, match="no plausible trips"):
        trips = models.duration_model(
            spark, write_tables(tmp_path, trips_base=holdout_trips)
        ).toPandas()
    assert np.allclose(trips.predicted_duration, 900)


def test_rate_code_imputation_beats_majority_baseline_without_label_leakage(
    spark, sample_dir, tmp_path
):
    imputed_df = models.rate_code_imputation(spark, sample_dir)
    holdout = imputed_df.where("is_check").toPandas()
    assert (holdout.predicted_code != holdout.ratecodeid).sum() < 0.3 * (
        holdout.ratecodeid != 1
    ).sum()

    relabeled_trips = [
        t | {"ratecodeid": 4} if t["received_at"] >= TRAINING_CUTOFF else t
        for t in read_sample_trips(sample_dir)
    ]
    rerun_df = models.rate_code_imputation(
        spark, write_tables(tmp_path, trips_base=relabeled_trips)
    )
    assert collect_sorted_rows(
        rerun_df["trip_id", "predicted_code"]
    ) == collect_sorted_rows(imputed_df["trip_id", "predicted_code"])


def test_six_clusters_explain_most_trip_variance(spark, sample_dir):
    rows = collect_sorted_rows(models.trip_clusters(spark, sample_dir).drop("trip_id"))
    assert {row[-1] for row in rows} == {1, 2, 3, 4, 5, 6}
    assert compute_within_cluster_variance_ratio(rows) < 0.15


def test_low_variance_points_populate_all_clusters(spark):
    points = frame(spark, "fare double", ((20 + i / 100_000,) for i in range(150)))
    rows = collect_sorted_rows(cluster_by_magnitude(points, ["fare"], 6))
    assert len({cluster for _, cluster in rows}) == 6
    assert compute_within_cluster_variance_ratio(rows) < 0.1


def test_clusters_are_fitted_on_unbinned_points(spark):
    # Two dense groups a few percent apart, plus sparse points spread just widely enough to mask the gap.
    dense_points = [(math.exp(0.01),) * 7, (math.exp(0.09),) * 7] * 300
    sparse_points = [
        tuple(math.exp(0.101 if i >> axis & 1 else 0.099) for axis in range(7))
        for i in range(1, 40)
    ]
    feature_cols = list("abcdefg")
    points = frame(
        spark,
        ", ".join(f"{name} double" for name in feature_cols),
        dense_points + sparse_points,
    )
    cluster_sizes = (
        cluster_by_magnitude(points, feature_cols, 2).groupBy("cluster_no").count()
    )
    assert collect_sorted_rows(cluster_sizes.select("count")) == [(300,), (339,)]


def test_extreme_outliers_do_not_leave_clusters_empty(spark):
    fares = [1e-300, 1e-3, *(20 + i / 100_000 for i in range(150))]
    rows = collect_sorted_rows(
        cluster_by_magnitude(frame(spark, "fare double", zip(fares)), ["fare"], 6)
    )
    assert len({cluster for _, cluster in rows}) == 6


def test_distinct_points_get_separate_clusters_when_fewer_than_k(spark):
    rows = collect_sorted_rows(
        cluster_by_magnitude(
            frame(spark, "fare double", [(1.0,), (1.0,), (9.0,)]), ["fare"], 6
        )
    )
    assert rows[0] == rows[1] and rows[1][1] != rows[2][1]


def test_column_matcher_identifies_columns_from_values(spark, sample_dir):
    def normalize_label(name):
        return name.replace("dropoff", "pickup")

    predictions = (
        models.column_matcher(spark, sample_dir).where("n_values >= 100").collect()
    )
    is_correct = [
        normalize_label(row.label) == normalize_label(row.predicted_column)
        for row in predictions
        if row.label
    ]
    renamed_columns = [
        row
        for row in predictions
        if row.column_name in ("miles", "fare_total", "booked_via")
    ]
    column_mapping = {row.column_name: row.predicted_column for row in renamed_columns}
    assert len(is_correct) > 50 and np.mean(is_correct) > 0.95
    assert column_mapping == {
        "miles": "trip_distance",
        "fare_total": "fare_amount",
        "booked_via": "channel",
    }


def test_flags_unit_changes_and_swapped_columns_but_not_normal_batches(spark):
    rng = random.Random(4)
    header = f"{PICKUP},{DROPOFF},fare,tip"

    def generate_lines(fare_scale=1):
        start = datetime(2024, 1, 1)
        for _ in range(90):
            end = start + timedelta(seconds=int(rng.lognormvariate(6.8, 0.5)))
            yield f"{start},{end},{rng.lognormvariate(2.7, 0.5) * fare_scale:.2f},{rng.lognormvariate(0.7, 0.5):.2f}"

    baseline_files = {
        batch_id: ("f", header, *generate_lines()) for batch_id in range(1, 5)
    }

    def compute_scores(last_header, fare_unit=1):
        batches = create_batches(
            spark, baseline_files | {5: ("f", last_header, *generate_lines(fare_unit))}
        )
        return score_batches(batches).orderBy("batch_id").collect()

    first_batch, *normal_batches, cents_batch = compute_scores(header, fare_unit=100)
    assert first_batch.score is None and not any(
        batch.is_anomaly for batch in [first_batch, *normal_batches]
    )
    assert (
        cents_batch.n_unusual,
        cents_batch.column_name,
        cents_batch.score > 0.9,
    ) == (1, "fare", True)
    swapped_amounts = compute_scores(f"{PICKUP},{DROPOFF},tip,fare")[-1]
    assert (
        swapped_amounts.n_unusual,
        {swapped_amounts.column_name, swapped_amounts.resembles},
    ) == (2, {"fare", "tip"})
    swapped_times = compute_scores(f"{DROPOFF},{PICKUP},fare,tip")[-1]
    assert (swapped_times.is_anomaly, swapped_times.column_name) == (
        True,
        DURATION_COLUMN,
    )


def test_column_is_scored_against_full_feed_history(spark):
    files = {batch_id: ("f", "fare", "10.5") for batch_id in range(2, 12)}
    files |= {
        1: ("f", "fare,toll", *["10.5,2.5"] * 50),
        12: ("f", "fare,toll", *["10.5,250"] * 50),
    }
    last_batch = (
        score_batches(create_batches(spark, files)).where("batch_id = 12").first()
    )
    assert (last_batch.n_compared, last_batch.column_name, last_batch.score) == (
        2,
        "toll",
        pytest.approx(math.sqrt(0.99)),
    )
