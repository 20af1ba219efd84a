"""DuckDB reference queries for the streaming jobs' output once all input has been processed."""

from driftline.plans.terms_sql import (
    CSV_TRIPS,
    DERIVED_COLUMN_LIST,
    DOCUMENTS,
    TRIPS,
    number,
    text_of,
    whole,
)

STREAM_INGEST_SQL = f"""
WITH {CSV_TRIPS}
SELECT line_id, batch_id, {whole(text_of("trip_id"))} AS trip_id, {number(text_of("surcharge"))} AS surcharge, {DERIVED_COLUMN_LIST}
FROM csv_trips WHERE is_loadable
"""

STREAM_DEDUP_SQL = f"""
WITH {TRIPS}
SELECT trip_id, tpep_pickup_datetime, ratecodeid, fare_amount, tip_amount, channel, duration
FROM (SELECT DISTINCT * EXCLUDE (received_at) FROM base)
"""

STREAM_FIELD_REGISTRY_SQL = f"""
WITH {DOCUMENTS}
SELECT field_name, value_type, count(*) AS n_documents, min(stored_at) AS first_stored, max(stored_at) AS last_stored,
       first(document_id ORDER BY stored_at, document_id) AS first_document_id
FROM fields GROUP BY field_name, value_type
"""

STREAM_HOURLY_TRIPS_SQL = f"""
WITH {TRIPS}
SELECT date_trunc('hour', pickup) AS hour_start, rate_code_name, count(*) FILTER (NOT is_late) AS n_trips,
       count(*) FILTER (is_late) AS n_late, (sum(duration) FILTER (NOT is_late))::BIGINT AS total_duration
FROM (SELECT *, received_at > pickup + INTERVAL 24 HOUR AS is_late FROM base WHERE pickup IS NOT NULL) GROUP BY ALL
"""

STREAM_BAD_VALUE_ALERTS_SQL = f"""
WITH {TRIPS}
SELECT received_at::DATE AS received_date, count(*) AS n_rows, count(*) FILTER (a) AS n_bad_pickup,
       count(*) FILTER (b) AS n_bad_rate_code, count(*) FILTER (c) AS n_bad_passengers,
       count(*) FILTER (a OR b OR c) AS n_bad_rows, n_bad_rows * 4 > n_rows AS is_alert
FROM (SELECT received_at, tpep_pickup_datetime IS NOT NULL AND pickup IS NULL AS a,
             ratecodeid IS NOT NULL AND code IS NULL AS b, passenger_count IS NOT NULL AND passengers IS NULL AS c
      FROM changed)
GROUP BY received_date
"""

STREAM_TRIP_UPSERT_SQL = f"""
WITH {TRIPS}
SELECT trip_id, received_at, fare_amount, duration, passengers AS passenger_count,
       count(*) OVER (PARTITION BY trip_id) AS n_versions
FROM changed QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY received_at DESC, fare_amount DESC NULLS LAST,
                                        duration DESC NULLS LAST, passengers DESC NULLS LAST) = 1
"""

STREAM_CAB_SHIFTS_SQL = f"""
WITH {TRIPS},
timed AS (
    SELECT cab_id, date_trunc('second', pickup) AS began, duration FROM base
    WHERE cab_id IS NOT NULL AND pickup IS NOT NULL),
marked AS (
    SELECT *, date_diff('second', lag(began) OVER (PARTITION BY cab_id ORDER BY began), began) >= 7200 AS is_new
    FROM timed)
SELECT cab_id, min(began) AS first_pickup, max(began) AS last_pickup, count(*) AS n_trips,
       coalesce(sum(duration) FILTER (duration > 0), 0)::BIGINT AS busy_seconds
FROM (SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY cab_id ORDER BY began) AS shift_no FROM marked)
GROUP BY cab_id, shift_no
"""

STREAM_RESEND_MATCH_SQL = """
SELECT DISTINCT trip_id, b.received_at AS base_received, b.fare_amount AS base_fare, c.received_at AS changed_received,
       c.fare_amount AS changed_fare, b.fare_amount IS DISTINCT FROM c.fare_amount AS fare_differs
FROM trips_base b JOIN trips_changed c USING (trip_id)
WHERE c.received_at BETWEEN b.received_at AND b.received_at + INTERVAL 168 HOUR
"""
