from collections import Counter

from pyspark.sql.functions import col, spark_partition_id

from driftline.operators import trip_quality
from tests.support import frame, collect_sorted_rows, setting

FIELDS = ("fare", "tip")


def reconcile(trips):
    return trip_quality.reconcile_layouts(trips, {name: col(name) for name in FIELDS})


def test_values_per_task_are_bounded_regardless_of_shuffle_partitions(spark):
    trips = spark.range(400_000).selectExpr(
        "xxhash64(id) AS trip_id", "'base' AS layout", "1.0 AS fare", "2.0 AS tip"
    )
    with setting(spark, "spark.sql.shuffle.partitions", "1"):
        partition_ids = (
            reconcile(trips).select(spark_partition_id()).toArrow()[0].to_pylist()
        )
    assert len(partition_ids) == 400_000
    assert max(Counter(partition_ids).values()) * len(FIELDS) <= 500_000


def test_skewed_trip_ids_reconcile_like_other_keys(spark, monkeypatch):
    monkeypatch.setattr(trip_quality, "_VALUES_PER_TASK", 5_000)
    nan = float("nan")
    rows = [
        (trip_id, layout, nan, None)
        for trip_id in (None, 1, 2)
        for layout in ("base", "changed")
    ] * 1_000
    rows += [
        (2, "changed", nan, 0.0),
        (3, "base", 1.0, 1.0),
        (4, "base", 1.0, 0.0),
        (4, "changed", 2.0, -0.0),
    ]
    trips = frame(spark, "trip_id bigint, layout string, fare double, tip double", rows)
    assert collect_sorted_rows(reconcile(trips)) == [
        (None, "same", 1_000, 1_000, None),
        (1, "same", 1_000, 1_000, None),
        (2, "different", 1_000, 1_001, "tip"),
        (3, "base_only", 1, 0, None),
        (4, "different", 1, 1, "fare"),
    ]
