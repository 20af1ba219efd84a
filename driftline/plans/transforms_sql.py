"""DuckDB reference queries for the row-level transform jobs."""

from driftline.plans.terms_sql import DERIVED_COLUMN_LIST, TRIPS, rate_name, seconds

_EPOCHS = f"{seconds('pickup')} AS pickup_epoch, {seconds('dropoff')} AS dropoff_epoch"
_IS_KNOWN = "ratecodeid IN (1, 2, 3, 4, 5, 6)"

SQL_VIEW_SQL = """
SELECT passenger_count, count(*) AS n_rows, count(DISTINCT trip_id) AS n_trips, min(received_at) AS first_received,
       max(received_at) AS last_received
FROM trips_changed GROUP BY passenger_count
"""

SELECT_EXPECTED_COLUMNS_SQL = """
SELECT trip_id, cab_id, tpep_pickup_datetime, tpep_dropoff_datetime, ratecodeid, passenger_count, fare_amount,
       NULL::VARCHAR AS channel
FROM trips_changed
"""

CAST_EXPECTED_TYPES_SQL = f"""
WITH {TRIPS}
SELECT * EXCLUDE (pickup, dropoff, code, passengers, {DERIVED_COLUMN_LIST})
         REPLACE (pickup AS tpep_pickup_datetime, code AS ratecodeid, passengers AS passenger_count)
FROM changed
"""

CONFORM_LAYOUTS_SQL = f"""
WITH {TRIPS}
SELECT layout, trip_id, cab_id, pickup AS tpep_pickup_datetime, tpep_dropoff_datetime, code AS ratecodeid,
       passengers AS passenger_count, fare_amount, channel
FROM trips
"""

ENRICHED_TRIPS_SQL = f"""
WITH {TRIPS}
SELECT * EXCLUDE (pickup, dropoff, code, passengers) REPLACE (pickup AS tpep_pickup_datetime) FROM changed
"""

TRIP_FEATURES_SQL = f"""
WITH {TRIPS}
SELECT trip_id, surcharge, pickup AS tpep_pickup_datetime, {_EPOCHS}, {_IS_KNOWN} AS is_known_code, {DERIVED_COLUMN_LIST}
FROM changed
"""

PARSED_PICKUPS_SQL = f"""
WITH {TRIPS}
SELECT trip_id, tpep_pickup_datetime AS delivered_pickup, pickup AS tpep_pickup_datetime FROM changed
"""

TRIP_EPOCHS_SQL = f"WITH {TRIPS} SELECT layout, trip_id, {_EPOCHS} FROM trips"

TRIP_DURATIONS_SQL = f"WITH {TRIPS} SELECT layout, trip_id, duration FROM trips"


def _to_utc_sql(timestamp: str) -> str:
    """Convert New York time to UTC. DuckDB picks the later instant when ambiguous, so also try an hour earlier."""
    local_time = f"date_trunc('second', {timestamp})"
    later_instant = f"timezone('America/New_York', {local_time})"
    is_ambiguous = f"timezone('America/New_York', {later_instant} - INTERVAL 1 HOUR) = {local_time}"
    return f"timezone('UTC', if({is_ambiguous}, {later_instant} - INTERVAL 1 HOUR, {later_instant}))"


ZONED_DURATION_SQL = f"""
WITH {TRIPS}
SELECT trip_id, {_to_utc_sql("pickup")} AS pickup_utc, duration AS clock_duration,
       date_diff('second', pickup_utc, {_to_utc_sql("dropoff")}) AS elapsed_duration
FROM base
"""

CALENDAR_COLUMNS_SQL = f"""
WITH {TRIPS}
SELECT trip_id, pickup AS tpep_pickup_datetime, "month", "year", weekday FROM changed
"""

PICKUP_MONTHS_SQL = f'WITH {TRIPS} SELECT layout, trip_id, "month" FROM trips'

PICKUP_YEARS_SQL = f'WITH {TRIPS} SELECT layout, trip_id, "year" FROM trips'

PICKUP_WEEKDAYS_SQL = f"WITH {TRIPS} SELECT layout, trip_id, weekday FROM trips"

KNOWN_CODE_FLAGS_SQL = f"WITH {TRIPS} SELECT layout, trip_id, ratecodeid, {_IS_KNOWN} AS is_known_code FROM trips"

KNOWN_CODES_SQL = f"WITH {TRIPS} SELECT layout, trip_id, CASE WHEN {_IS_KNOWN} THEN code END AS known_code FROM trips"

RATE_CODE_LABELS_SQL = (
    f"SELECT trip_id, ratecodeid, {rate_name('ratecodeid')} AS label FROM trips_base"
)

RATE_CODE_NAMES_SQL = f"SELECT trip_id, ratecodeid, {rate_name('ratecodeid')} AS rate_code_name FROM trips_changed"

RATE_DICTIONARY_USAGE_SQL = f"""
WITH {TRIPS}
SELECT listed::INT AS ratecodeid, {rate_name("listed")} AS rate_code_name,
       (SELECT count(*) FROM trips WHERE code = listed) AS n_trips
FROM range(1, 7) t(listed)
"""

DICTIONARY_DECODE_SQL = f"""
WITH {TRIPS}
SELECT layout, trip_id, t.payment_type,
       CASE WHEN t.payment_type IS NOT NULL THEN p.payment_type IS NOT NULL END AS is_known, payment_name
FROM trips t LEFT JOIN payment_types p ON p.payment_type = t.payment_type
"""
