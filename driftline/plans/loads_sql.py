"""DuckDB reference queries that define the expected output of the load jobs."""

from driftline.plans.terms_sql import (
    CSV_TRIPS,
    DERIVED_COLUMN_LIST,
    RENAMED_CSV_TRIPS,
    TRIPS,
    inferred_type,
    number,
    text_of,
    whole,
)


def _integer_columns(data_type: str, *names: str) -> str:
    return ", ".join(f"{whole(text_of(name), data_type)} AS {name}" for name in names)


def _double_columns(*names: str) -> str:
    return ", ".join(f"{number(text_of(name))} AS {name}" for name in names)


_REJECTION_REASON = f"""CASE WHEN {text_of("tpep_pickup_datetime")} IS NOT NULL AND pickup IS NULL THEN 'bad_pickup'
    WHEN {text_of("tpep_dropoff_datetime")} IS NOT NULL AND dropoff IS NULL THEN 'bad_dropoff'
    WHEN {text_of("ratecodeid")} IS NOT NULL AND code IS NULL THEN 'bad_rate_code' END"""

TRIP_BATCH_LOAD_SQL = f"""
WITH {TRIPS}
SELECT trip_id, cab_id, tpep_pickup_datetime, tpep_dropoff_datetime, ratecodeid, passenger_count, fare_amount,
       nullif(channel, '') AS channel, {DERIVED_COLUMN_LIST}
FROM base
"""

SCHEMA_CHANGE_LOAD_SQL = f"""
WITH {TRIPS}
SELECT 'base' AS layout, trip_id, pickup AS tpep_pickup_datetime, passenger_count::VARCHAR AS passenger_count,
       nullif(channel, '') AS channel, NULL::DOUBLE AS surcharge, NULL::VARCHAR AS driver_note, {DERIVED_COLUMN_LIST}
FROM base
UNION ALL
SELECT 'changed', trip_id, pickup, nullif(passenger_count, ''), NULL, surcharge, nullif(driver_note, ''), {DERIVED_COLUMN_LIST}
FROM changed
"""

EVOLVING_INGEST_SQL = f"""
WITH {CSV_TRIPS}
SELECT batch_id, {_integer_columns("BIGINT", "trip_id")}, pickup AS tpep_pickup_datetime, dropoff AS tpep_dropoff_datetime,
       code AS ratecodeid, {DERIVED_COLUMN_LIST},
       list_unique(map_keys(texts) || ['duration', 'rate_code_name', 'month', 'year', 'weekday'])::INT AS n_fields
FROM csv_trips WHERE is_loadable
"""

_COMPUTED_COLUMNS = (
    "('tpep_pickup_datetime', 'duration', 'rate_code_name', 'month', 'year', 'weekday')"
)

LOAD_RECONCILIATION_SQL = f"""
WITH {CSV_TRIPS},
figures AS (
    SELECT batch_id, name, count(*) AS n, count(cell) AS n_filled, sum({number("cell")}) AS number_total,
           {inferred_type("cell")} = 'string' AS is_text, sum(length(cell))::BIGINT AS chars,
           count(DISTINCT cell) AS texts, min(cell) AS lowest, max(cell) AS highest
    FROM cells GROUP BY batch_id, name)
SELECT batch_id, name AS column_name, coalesce(n_filled, 0) AS n_delivered, coalesce(n, 0) AS n_documents,
       coalesce(n_filled, 0) AS n_stored, number_total, if(is_text, chars, NULL) AS text_chars,
       if(is_text, texts, NULL) AS n_texts, if(is_text, lowest, NULL) AS least_text,
       if(is_text, highest, NULL) AS greatest_text
FROM cols JOIN batches USING (batch_id) LEFT JOIN figures USING (batch_id, name)
WHERE is_loadable AND name NOT IN {_COMPUTED_COLUMNS}
"""

WIDENING_TABLE_LOAD_SQL = f"""
WITH {CSV_TRIPS},
loading AS (SELECT batch_id, arrived_at < '2024-01-01' AS is_early FROM batches WHERE is_loadable),
listed AS (
    SELECT name, bool_or(is_early) AS came_early FROM cols JOIN loading USING (batch_id)
    WHERE name NOT IN {_COMPUTED_COLUMNS} GROUP BY name),
pooled AS (
    SELECT name, {inferred_type("if(is_early, cell, NULL)")} AS early, {inferred_type("cell")} AS final,
           count(cell) AS n, count(DISTINCT TRY_CAST(cell AS DECIMAL(38, 0))) AS wholes,
           count(DISTINCT TRY_CAST(cell AS DOUBLE)) AS doubles, count(DISTINCT TRY_CAST(cell AS TIMESTAMP)) AS times,
           count(DISTINCT lower(cell)) AS flags, count(DISTINCT cell) AS texts
    FROM cells JOIN loading USING (batch_id) GROUP BY name),
stored AS (SELECT * FROM csv_trips WHERE is_loadable)
SELECT name AS column_name, if(came_early, coalesce(early, 'string'), NULL) AS first_type,
       coalesce(final, 'string') AS data_type, (SELECT count(*) FROM stored) AS n_rows, coalesce(n, 0) AS n_values,
       CASE WHEN final IN ('int', 'bigint', 'decimal') THEN wholes WHEN final = 'double' THEN doubles
            WHEN final IN ('date', 'timestamp') THEN times WHEN final = 'boolean' THEN flags
            ELSE coalesce(texts, 0) END AS n_distinct
FROM listed LEFT JOIN pooled USING (name)
""" + "".join(
    f"UNION ALL SELECT '{name}', '{dtype}', '{dtype}', count(*), count({expr}), count(DISTINCT {expr}) FROM stored\n"
    for name, dtype, expr in [
        ("tpep_pickup_datetime", "timestamp", "pickup"),
        ("duration", "bigint", "duration"),
        ("rate_code_name", "string", "rate_code_name"),
        ("month", "int", '"month"'),
        ("year", "int", '"year"'),
        ("weekday", "int", "weekday"),
    ]
)

INGEST_STATUS_LOG_SQL = f"""
WITH {CSV_TRIPS},
counted AS (
    SELECT *, (SELECT count(*) FROM records r WHERE r.batch_id = b.batch_id) AS n_records,
           (SELECT string_agg(wanted, ',' ORDER BY wanted)
            FROM (VALUES ('RatecodeID'), ('tpep_dropoff_datetime'), ('tpep_pickup_datetime')) t(wanted)
            WHERE lower(wanted) NOT IN (SELECT name FROM cols c WHERE c.batch_id = b.batch_id)) AS missing_columns
    FROM batches b)
SELECT batch_id, (row_number() OVER arrival)::INT AS run_no, if(is_loadable, 'loaded', 'failed') AS status,
       missing_columns, n_records, if(is_loadable, n_records, 0) AS n_stored,
       (sum(if(is_loadable, n_records, 0)) OVER arrival)::BIGINT AS n_total
FROM counted WINDOW arrival AS (ORDER BY arrived_at, batch_id)
"""

DOCUMENT_APPEND_SQL = """
SELECT 'base' AS batch_name, trip_id, 2 * count(*) AS n_documents, 2 * count(*) AS n_with_channel,
       0::BIGINT AS n_with_surcharge
FROM trips_base GROUP BY trip_id
UNION ALL SELECT 'changed', trip_id, count(*), 0, count(*) FROM trips_changed GROUP BY trip_id
"""

BATCH_REPLACE_SQL = f"""
WITH {CSV_TRIPS}
SELECT feed, file_name, batch_id, {_integer_columns("BIGINT", "trip_id")}, {_double_columns("fare_amount")}, duration
FROM csv_trips JOIN last_deliveries USING (batch_id)
"""

CONFORMED_LOAD_SQL = f"""
WITH {CSV_TRIPS}
SELECT batch_id, {_integer_columns("BIGINT", "trip_id", "cab_id")}, pickup AS tpep_pickup_datetime,
       dropoff AS tpep_dropoff_datetime, {_integer_columns("INT", "ratecodeid", "passenger_count")},
       {_double_columns("trip_distance")}, {_integer_columns("BIGINT", "pickup_zone_id", "dropoff_zone_id", "payment_type")},
       {_double_columns("fare_amount", "tip_amount")}, {text_of("channel")} AS channel, {DERIVED_COLUMN_LIST}
FROM csv_trips WHERE is_loadable
"""

STRICT_LOAD_SQL = f"""
WITH {CSV_TRIPS},
checked AS (SELECT batch_id, line_id, {_REJECTION_REASON} AS fault FROM csv_trips)
SELECT batch_id,
       CASE WHEN NOT is_loadable THEN 'missing_columns' WHEN count(fault) > 0 THEN 'malformed'
            ELSE 'loaded' END AS status,
       count(line_id) AS n_records, count(fault) AS n_malformed,
       min(line_id) FILTER (fault IS NOT NULL) AS first_bad_line_id,
       if(is_loadable AND count(fault) = 0, count(line_id), 0) AS n_stored
FROM batches LEFT JOIN checked USING (batch_id) GROUP BY batch_id, is_loadable
"""

QUARANTINE_LOAD_SQL = f"""
WITH {CSV_TRIPS}
SELECT line_id, batch_id, outcome, if(outcome = 'stored', NULL, line_text) AS raw_line,
       if(outcome = 'stored', duration, NULL) AS duration
FROM (SELECT *, CASE WHEN NOT is_loadable THEN 'missing_columns' WHEN len(parts) <> len(names) THEN 'ragged'
                     ELSE coalesce({_REJECTION_REASON}, 'stored') END AS outcome FROM csv_trips)
"""

RENAMED_COLUMN_LOAD_SQL = f"""
WITH RECURSIVE {RENAMED_CSV_TRIPS}
SELECT batch_id,
       (SELECT count(*) FROM delivered_names d JOIN current_names ON old_name = column_name
        WHERE d.batch_id = t.batch_id)::INT AS n_renamed,
       {_integer_columns("BIGINT", "trip_id")}, {_integer_columns("INT", "ratecodeid", "passenger_count")}, {_double_columns("tip_amount")},
       duration
FROM csv_trips t WHERE is_loadable
"""
