"""DuckDB SQL reference queries for the trip quality jobs."""

from driftline.plans.terms_sql import TRIPS, exact_percentile, seconds

_RULES = {
    "no_pickup": "pickup IS NULL",
    "no_dropoff": "dropoff IS NULL",
    "negative_duration": "duration < 0",
    "zero_duration": "duration = 0",
    "over_one_day": "duration > 86400",
    "pickup_after_receipt": "pickup > received_at",
    "no_rate_code": "ratecodeid IS NULL",
    "unknown_rate_code": "ratecodeid IS NOT NULL AND rate_code_name IS NULL",
}

TRIP_RULE_CHECKS_SQL = f"WITH {TRIPS} " + " UNION ALL ".join(
    f"""SELECT '{layout}' AS layout, '{name}' AS rule_name, count(*) AS n_rows, count(*) FILTER ({violation}) AS n_failed,
               min(trip_id) FILTER ({violation}) AS example_trip_id FROM {layout}"""
    for layout in ("base", "changed")
    for name, violation in _RULES.items()
)

_COMPARED_FIELDS = {
    "fare_amount": "fare_amount",
    "passenger_count": "passengers",
    "ratecodeid": "code",
    "tip_amount": "tip_amount",
    "tpep_dropoff_datetime": seconds("dropoff"),
    "tpep_pickup_datetime": seconds("pickup"),
}

_DIFFERING_FIELDS = ", ".join(
    f"""CASE WHEN list_sort(list(DISTINCT {expr}) FILTER (layout = 'base'))
        IS DISTINCT FROM list_sort(list(DISTINCT {expr}) FILTER (layout = 'changed')) THEN '{name}' END"""
    for name, expr in _COMPARED_FIELDS.items()
)

LAYOUT_RECONCILE_SQL = f"""
WITH {TRIPS}
SELECT trip_id, CASE WHEN n_changed = 0 THEN 'base_only' WHEN n_base = 0 THEN 'changed_only'
                     WHEN differing = '' THEN 'same' ELSE 'different' END AS status,
       n_base, n_changed, if(status = 'different', differing, NULL) AS differing_fields
FROM (SELECT trip_id, count(*) FILTER (layout = 'base') AS n_base, count(*) FILTER (layout = 'changed') AS n_changed,
             concat_ws(',', {_DIFFERING_FIELDS}) AS differing FROM trips GROUP BY trip_id)
"""

VALUE_DRIFT_SQL = f"""
WITH {TRIPS},
measured AS (
    SELECT *, if(layout = 'base', x, NULL) AS a, if(layout = 'changed', x, NULL) AS b
    FROM (SELECT layout, unnest(['fare_amount', 'tip_amount', 'trip_distance', 'duration']) AS measure,
                 unnest([fare_amount, tip_amount, trip_distance, duration::DOUBLE]) AS x FROM trips)
    WHERE isfinite(x)),
gaps AS (
    SELECT *, abs(count(a) OVER below / nullif(count(a) OVER everything, 0)
                  - count(b) OVER below / nullif(count(b) OVER everything, 0)) AS gap
    FROM measured WINDOW everything AS (PARTITION BY measure), below AS (PARTITION BY measure ORDER BY x))
SELECT measure, count(a) AS n_base, count(b) AS n_changed, {exact_percentile(50, "a")} AS median_base,
       {exact_percentile(50, "b")} AS median_changed, max(gap) AS max_gap
FROM (VALUES ('fare_amount'), ('tip_amount'), ('trip_distance'), ('duration')) t(measure)
LEFT JOIN gaps USING (measure) GROUP BY measure
"""

ARRIVAL_LAG_SQL = f"""
WITH {TRIPS}
SELECT layout, dropoff::DATE AS dropoff_date, count(*) AS n_rows, count(*) FILTER (delay > 3600) AS n_over_hour,
       count(*) FILTER (delay > 86400) AS n_over_day, {exact_percentile(95, "delay")} AS p95_lag, max(delay) AS max_lag
FROM (SELECT *, {seconds("received_at")} - {seconds("dropoff")} AS delay FROM trips WHERE dropoff IS NOT NULL)
GROUP BY layout, dropoff_date
"""

DURATION_OUTLIERS_SQL = f"""
WITH {TRIPS},
quartiles AS (
    SELECT ratecodeid, weekday, {exact_percentile(25, "duration")} AS q1, {exact_percentile(75, "duration")} AS q3
    FROM base GROUP BY ratecodeid, weekday)
SELECT trip_id, t.ratecodeid, t.weekday, duration, q1, q3
FROM base t JOIN quartiles q ON q.ratecodeid IS NOT DISTINCT FROM t.ratecodeid AND q.weekday = t.weekday
WHERE duration < q1 - 3 * (q3 - q1) OR duration > q3 + 3 * (q3 - q1)
"""

OVERLAPPING_TRIPS_SQL = """
WITH spans AS (
    SELECT DISTINCT cab_id, trip_id, date_trunc('second', tpep_pickup_datetime) AS pickup,
           date_trunc('second', tpep_dropoff_datetime) AS dropoff
    FROM trips_base WHERE cab_id IS NOT NULL AND dropoff > pickup)
SELECT *, date_diff('second', pickup, least(dropoff, busy_until)) AS overlap_seconds
FROM (SELECT *, max(dropoff) OVER (PARTITION BY cab_id ORDER BY pickup, dropoff, trip_id
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS busy_until FROM spans)
WHERE pickup < busy_until
"""

REPLACEMENT_CHAINS_SQL = """
WITH RECURSIVE parents AS (
    SELECT trip_id, min(replaces_trip_id) AS parent FROM trips_changed
    WHERE replaces_trip_id IS NOT NULL GROUP BY trip_id),
ancestors(trip_id, ancestor) AS (
    SELECT * FROM parents UNION SELECT a.trip_id, parent FROM ancestors a JOIN parents p ON p.trip_id = ancestor),
ends AS (
    SELECT trip_id, min(ancestor) FILTER (ancestor NOT IN (SELECT trip_id FROM parents)) AS original, count(*) AS n
    FROM ancestors GROUP BY trip_id)
SELECT trip_id, original AS original_trip_id, if(original IS NULL, NULL, n) AS n_steps,
       original IN (SELECT trip_id FROM trips_changed) AS original_found, original IS NULL AS is_loop
FROM ends
"""

DUPLICATE_TRIP_GROUPS_SQL = f"""
WITH RECURSIVE {TRIPS},
one_way AS (
    SELECT a.trip_id AS a, b.trip_id AS b FROM trips a JOIN trips b USING (cab_id, pickup_zone_id, dropoff_zone_id)
    WHERE abs({seconds("a.dropoff")} - {seconds("b.dropoff")}) <= 60
    UNION SELECT trip_id, replaces_trip_id FROM trips WHERE replaces_trip_id IN (SELECT trip_id FROM trips)),
links AS (SELECT a, b FROM one_way WHERE a <> b UNION SELECT b, a FROM one_way WHERE a <> b),
reach(a, b) AS (SELECT * FROM links UNION SELECT r.a, l.b FROM reach r JOIN links l ON l.a = r.b)
SELECT a AS trip_id, min(b) AS group_id, count(*) AS group_size FROM reach GROUP BY a
"""
