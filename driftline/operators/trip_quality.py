"""Data quality checks on enriched trips: invalid values, late arrivals, outliers and drift between layouts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_get,
    bit_or,
    col,
    concat_ws,
    count,
    count_if,
    expr,
    inline_outer,
    least,
    lit,
    posexplode,
    struct,
    try_divide,
    when,
)

from driftline.functions.codes import is_known
from driftline.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    duration_seconds,
    epoch_seconds,
    from_epoch_seconds,
)
from driftline.functions.values import is_finite
from driftline.joins import lookup_join
from driftline.operators.features import DROPOFF, PICKUP, RATE_CODE, RATE_CODE_NAMES
from driftline.operators.ordered import (
    balanced_range_buckets,
    exact_quantiles,
    quantile,
    value_histogram,
    with_preceding_max,
    with_running_totals,
)
from driftline.sources.scratch import materialize, create_metadata_df

_VALUES_PER_TASK = 500_000
_SAMPLED_SHARE = 0.01


def trip_rules() -> dict[str, Column]:
    """Return failure conditions by rule name, covering the causes of null or invalid derived columns."""
    pickup = col(PICKUP)
    duration = col("duration")
    rate_code = col(RATE_CODE)
    return {
        "no_pickup": pickup.isNull(),
        "no_dropoff": col(DROPOFF).isNull(),
        "negative_duration": duration < 0,
        "zero_duration": duration == 0,
        "over_one_day": duration > SECONDS_PER_DAY,
        "pickup_after_receipt": pickup > col("received_at"),
        "no_rate_code": rate_code.isNull(),
        "unknown_rate_code": ~is_known(rate_code, RATE_CODE_NAMES),
    }


def check_rules(trips: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Evaluate all rules in a single aggregation and return one row per rule, even if it has no failures."""
    results = (
        struct(
            lit(name).alias("rule_name"),
            count("*").alias("n_rows"),
            count_if(failure_condition).alias("n_failed"),
            F.min(when(failure_condition, col("trip_id"))).alias("example_trip_id"),
        )
        for name, failure_condition in rules.items()
    )
    return trips.agg(array(*results).alias("results")).select(inline_outer("results"))


def arrival_lags(trips: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Summarize the lag from drop-off to receipt, in seconds, by `keys` and `dropoff_date`."""
    group_keys = [*keys, "dropoff_date"]
    lag = col("lag")
    n = col("n")
    lags = trips.withColumns(
        {
            "dropoff_date": col(DROPOFF).cast("date"),
            "lag": duration_seconds(col(DROPOFF), col("received_at")),
        }
    )
    return (
        value_histogram(lags, group_keys, "lag")
        .groupBy(*group_keys)
        .agg(
            F.sum(n).alias("n_rows"),
            F.sum(when(lag > SECONDS_PER_HOUR, n).otherwise(0)).alias("n_over_hour"),
            F.sum(when(lag > SECONDS_PER_DAY, n).otherwise(0)).alias("n_over_day"),
            quantile("lag", "n", 95).alias("p95_lag"),
            F.max(lag).alias("max_lag"),
        )
    )


def find_iqr_outliers(
    rows: DataFrame, keys: Sequence[str], value_col: str, iqr_multiplier: int = 3
) -> DataFrame:
    """Return rows whose integer `value_col` is more than `iqr_multiplier` IQRs outside their group's `q1` to `q3`."""
    group_key = struct(*keys).alias("_group")
    quartiles = materialize(
        exact_quantiles(rows, keys, value_col, {"q1": 25, "q3": 75})
    ).select(group_key, "q1", "q3")
    q1, q3 = col("q1"), col("q3")
    is_inlier = col(value_col).between(
        q1 - (q3 - q1) * iqr_multiplier, q3 + (q3 - q1) * iqr_multiplier
    )
    return (
        lookup_join(rows.select("*", group_key), quartiles, "_group")
        .filter(~is_inlier)
        .drop("_group")
    )


def find_overlapping_trips(trips: DataFrame) -> DataFrame:
    """Return the distinct trips that start before an earlier trip of the same cab has ended.

    Each trip is compared with the running maximum drop-off time, which avoids a self-join. A cab's trips
    are split across tasks, so skew from a placeholder cab id or a stuck clock adds no per-row cost.
    """
    start = col("start")
    end = col("end")
    busy_until = col("busy")
    intervals = (
        trips.withColumns(
            {"start": epoch_seconds(col(PICKUP)), "end": epoch_seconds(col(DROPOFF))}
        )
        .filter(col("cab_id").isNotNull() & col("trip_id").isNotNull() & (end > start))
        .select("cab_id", "trip_id", start, end)
    )
    return (
        with_preceding_max(
            intervals, "cab_id", ["start", "end", "trip_id"], "end", "busy"
        )
        .filter(start < busy_until)
        .select(
            "cab_id",
            "trip_id",
            from_epoch_seconds(start).alias("pickup"),
            from_epoch_seconds(end).alias("dropoff"),
            from_epoch_seconds(busy_until).alias("busy_until"),
            (least(end, busy_until) - start).alias("overlap_seconds"),
        )
    )


def compare_distributions(trips: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Compare each measure between the `base` and `changed` layouts, returning exact medians and `max_gap`.

    `max_gap` is the Kolmogorov-Smirnov distance. Only finite values are included.
    """
    layouts = ("base", "changed")
    value = col("value")
    exploded_measures = posexplode(
        array(*(col(name).cast("double") for name in measures))
    ).alias("measure_no", "value")
    values = trips.select("layout", exploded_measures).filter(is_finite(value))
    counts = values.groupBy("measure_no", "value").agg(
        *(count_if(col("layout") == name).alias(name) for name in layouts)
    )
    base_cdf, changed_cdf = (
        try_divide(f"{name}_so_far", f"{name}_total") for name in layouts
    )
    measure_stats = (
        with_running_totals(
            counts,
            ["measure_no"],
            "value",
            balanced_range_buckets(values, ["measure_no", "value"]),
            layouts,
        )
        .groupBy("measure_no")
        .agg(
            *(F.sum(name).alias(f"n_{name}") for name in layouts),
            *(quantile("value", name, 50).alias(f"median_{name}") for name in layouts),
            F.max(F.abs(base_cdf - changed_cdf)).alias("max_gap"),
        )
    )
    measure_rows = [
        {"measure_no": i, "measure": name} for i, name in enumerate(measures)
    ]
    measure_names = create_metadata_df(
        trips.sparkSession, measure_rows, "measure_no int, measure string"
    )
    return (
        measure_names.join(measure_stats, "measure_no", "left")
        .drop("measure_no")
        .fillna(0, [f"n_{name}" for name in layouts])
    )


def reconcile_layouts(trips: DataFrame, fields: Mapping[str, Column]) -> DataFrame:
    """Return each trip's row counts in the `base` and `changed` layouts, and the `fields` that differ.

    Fields are compared as doubles. A field differs if any value, including null and NaN, occurs in only one
    layout. Grouping by value detects this without collecting a trip's values, regardless of its row count.

    Trips are first repartitioned to bound the number of values per partition, so task memory does not grow with
    the input. Skewed trip ids are partitioned by value instead. They are detected by sampling, which affects
    only the partitioning and not the result.
    """
    n_base = col("n_base")
    n_changed = col("n_changed")
    diff_mask = col("differing")
    values = array(*(value.cast("double") for value in fields.values()))
    rows = trips.select("trip_id", "layout", values.alias("values"))

    n_values = rows.count() * len(fields)
    n_partitions = max(
        n_values // _VALUES_PER_TASK + 1,
        rows.sparkSession.sparkContext.defaultParallelism,
    )
    sample_by_id = (
        rows.select(col("trip_id").alias("crowded_id"))
        .sample(_SAMPLED_SHARE, seed=0)
        .groupBy("crowded_id")
    )
    skewed_ids = materialize(
        sample_by_id.count().filter(
            col("count") * len(fields) > _SAMPLED_SHARE * _VALUES_PER_TASK / 10
        )
    )
    is_skewed = col("trip_id").eqNullSafe(col("crowded_id"))
    non_skewed_rows = lookup_join(rows, skewed_ids, is_skewed, "anti").repartition(
        n_partitions, "trip_id"
    )
    trip_diffs = _compare_values(non_skewed_rows).union(
        _compare_values(lookup_join(rows, skewed_ids, is_skewed, "semi"))
    )
    status = (
        when(n_changed == 0, "base_only")
        .when(n_base == 0, "changed_only")
        .when(diff_mask.isNull(), "same")
        .otherwise("different")
    )
    differing_fields = concat_ws(
        ",",
        *(when(bit_get(diff_mask, lit(i)) == 1, name) for i, name in enumerate(fields)),
    )
    return trip_diffs.select(
        "trip_id",
        status.alias("status"),
        n_base,
        n_changed,
        when(status == "different", differing_fields).alias("differing_fields"),
    )


def _compare_values(rows: DataFrame) -> DataFrame:
    """Return each trip's row count per layout and `differing`, a bitmask of the mismatched positions in `values`."""
    n_base = col("n_base")
    n_changed = col("n_changed")
    is_unmatched = (n_base == 0) | (n_changed == 0)
    return (
        rows.select(
            "trip_id", "layout", posexplode("values").alias("field_no", "value")
        )
        .groupBy("trip_id", "field_no", "value")
        .agg(
            *(
                count_if(col("layout") == name).alias(f"n_{name}")
                for name in ("base", "changed")
            )
        )
        .groupBy("trip_id")
        .agg(
            F.sum(when(col("field_no") == 0, n_base)).alias("n_base"),
            F.sum(when(col("field_no") == 0, n_changed)).alias("n_changed"),
            bit_or(when(is_unmatched, expr("shiftleft(1L, field_no)"))).alias(
                "differing"
            ),
        )
    )
