"""DuckDB reference queries for the reporting jobs."""

from driftline.plans.terms_sql import (
    CSV_TRIPS,
    DOCUMENTS,
    TRIPS,
    exact_percentile,
    number,
    seconds,
    text_of,
)

_TRIP_AGGREGATES = "count(*) AS n_trips, count(duration) AS n_timed, sum(duration)::BIGINT AS total_duration"

RATE_CALENDAR_SUMMARY_SQL = f"""
WITH {TRIPS}
SELECT rate_code_name, "year", "month", weekday, {_TRIP_AGGREGATES} FROM trips GROUP BY ALL
"""

DAILY_SUMMARY_REFRESH_SQL = f"""
WITH {CSV_TRIPS}
SELECT pickup::DATE AS pickup_date, {_TRIP_AGGREGATES} FROM csv_trips JOIN last_deliveries USING (batch_id) GROUP BY ALL
"""

CALENDAR_ROLLUP_SQL = f"""
WITH {DOCUMENTS}
SELECT CASE grouping("year", "month") WHEN 0 THEN 'month' WHEN 1 THEN 'year' ELSE 'all' END AS grain, "year", "month",
       count(*) AS n_trips, count(fare) AS n_fares, sum(fare) AS total_fare
FROM (SELECT *, {number(text_of("fare_amount"))} AS fare FROM document_trips) GROUP BY ROLLUP ("year", "month")
"""

DURATION_PERCENTILES_SQL = f"""
WITH {TRIPS}
SELECT rate_code_name, weekday, count(*) AS n_trips, {exact_percentile(50, "duration")} AS p50,
       {exact_percentile(90, "duration")} AS p90, {exact_percentile(99, "duration")} AS p99
FROM trips WHERE duration > 0 GROUP BY rate_code_name, weekday
"""

WEEKDAY_HOUR_DEMAND_SQL = f"""
WITH {TRIPS},
latest AS (
    SELECT *, hour(pickup) AS "hour" FROM trips WHERE pickup IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY trip_id ORDER BY received_at DESC, {seconds("pickup")} DESC, dropoff DESC NULLS LAST) = 1),
hours AS (SELECT d::INT AS weekday, h::INT AS "hour" FROM range(1, 8) a(d), range(24) b(h))
SELECT hours.weekday, hours."hour", count(trip_id) AS n_trips, count(DISTINCT pickup::DATE) AS n_days,
       avg(duration) FILTER (duration > 0) AS mean_duration
FROM hours LEFT JOIN latest USING (weekday, "hour") GROUP BY ALL
"""

MONTHLY_RATE_MIX_SQL = f"""
WITH {TRIPS},
months AS (SELECT "year", "month", rate_code_name, count(*) AS n_trips FROM trips WHERE pickup IS NOT NULL GROUP BY ALL)
SELECT *, n_trips / (SELECT sum(n_trips) FROM months o WHERE o.year = m.year AND o.month = m.month) AS month_share,
       (SELECT coalesce(sum(n_trips), 0) FROM months o WHERE o.rate_code_name IS NOT DISTINCT FROM m.rate_code_name
        AND o.year * 12 + o.month + 1 = m.year * 12 + m.month)::BIGINT AS previous_trips,
       (SELECT sum(n_trips) FROM months o WHERE o.rate_code_name IS NOT DISTINCT FROM m.rate_code_name
        AND o.year = m.year AND o.month <= m.month)::BIGINT AS year_to_date
FROM months m
"""

LONGEST_TRIPS_SQL = f"""
WITH {TRIPS}
SELECT "year", "month",
       (row_number() OVER (PARTITION BY "year", "month" ORDER BY duration DESC, trip_id))::INT AS place,
       trip_id, duration
FROM (SELECT "year", "month", trip_id, max(duration) AS duration FROM trips WHERE duration IS NOT NULL GROUP BY ALL)
QUALIFY place <= 10
"""

DISTRICT_FLOWS_SQL = f"""
WITH {TRIPS}
SELECT a.district AS from_district, b.district AS to_district, count(*) AS n_trips,
       avg(duration) FILTER (duration > 0) AS mean_duration,
       sum(fare_amount) FILTER (isfinite(fare_amount)) AS total_fare,
       sum(surcharge) FILTER (isfinite(surcharge)) AS total_surcharge
FROM trips LEFT JOIN zones a ON a.zone_id = pickup_zone_id LEFT JOIN zones b ON b.zone_id = dropoff_zone_id GROUP BY ALL
"""
