import math
import random
from collections import Counter

from hypothesis import given
from hypothesis import strategies as st

from driftline.operators.ordered import (
    balanced_range_buckets,
    exact_quantiles,
    integer_blocks,
    with_preceding_max,
)
from tests.support import frame, collect_sorted_rows

KEYS = st.sampled_from([None, "hot", "hot", "hot", "cold"])


@given(
    rows=st.lists(
        st.tuples(KEYS, st.none() | st.integers(-40, 40)), min_size=60, max_size=90
    )
)
def test_exact_quantiles_across_blocks_match_sorted_reference(spark, rows):
    percentiles = {"p1": 1, "p50": 50, "p95": 95, "p100": 100}
    df = frame(spark, "key string, value bigint", rows)
    result = exact_quantiles(
        df, ["key"], "value", percentiles, lambda value: integer_blocks(value, 3)
    )
    values_by_key = {
        key: sorted(v for k, v in rows if k == key and v is not None) for key, _ in rows
    }
    assert {key: tuple(stats) for key, *stats in result.collect()} == {
        key: (
            len(values),
            *(
                values[math.ceil(len(values) * percentile / 100) - 1]
                for percentile in percentiles.values()
            ),
        )
        for key, values in values_by_key.items()
        if values
    }


def test_running_max_propagates_across_blocks(spark):
    rng = random.Random(1)
    rows = [
        (rng.choice([5, 5, rng.randrange(99)]), position, rng.randrange(position + 1))
        for position in range(900)
    ]
    result = with_preceding_max(
        frame(spark, "key int, place int, value int", rows),
        "key",
        ["place"],
        "value",
        "max",
    )
    assert dict(collect_sorted_rows(result["place", "max"])) == {
        position: max(
            (v for k, p, v in rows if k == key and p < position), default=None
        )
        for key, position, _ in rows
    }


def test_range_buckets_stay_ordered_and_balanced_under_skew(spark):
    rng = random.Random(2)
    points = [(1, rng.random() * 1e-12) for _ in range(4_000)]
    points += [(rng.randrange(3), rng.gauss(0, 1e9)) for _ in range(999)]
    df = frame(spark, "key int, value double", points)
    buckets = [
        bucket
        for *_, bucket in sorted(
            df.select("*", balanced_range_buckets(df, ["key", "value"])).collect()
        )
    ]
    assert buckets == sorted(buckets)
    assert max(Counter(buckets).values()) < len(points) / 10
