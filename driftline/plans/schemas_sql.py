"""DuckDB reference queries for the schema jobs."""

from driftline.plans.terms_sql import CSV_TRIPS, inferred_type

_TYPED_COLUMNS = f"""
typed AS (
    SELECT * FROM cols LEFT JOIN
        (SELECT batch_id, name, {inferred_type("cell")} AS data_type FROM cells GROUP BY batch_id, name)
    USING (batch_id, name))"""

_CONSECUTIVE_BATCHES = """
consecutive AS (
    SELECT batch_id AS later, lag(batch_id) OVER (PARTITION BY feed ORDER BY arrived_at, batch_id) AS earlier
    FROM csv_batches WHERE batch_id IN (SELECT batch_id FROM cols) QUALIFY earlier IS NOT NULL)"""

CSV_SCAN_SQL = f"""
WITH {CSV_TRIPS}
SELECT batch_id, texts['trip_id'] AS trip_id, texts['tpep_pickup_datetime'] AS tpep_pickup_datetime,
       texts['ratecodeid'] AS ratecodeid, texts['passenger_count'] AS passenger_count,
       texts['fare_amount'] AS fare_amount, texts['channel'] AS channel, texts['surcharge'] AS surcharge,
       texts['badge'] AS badge, texts['fare.currency'] AS fare_currency, texts['driver_note'] AS driver_note
FROM named
"""

CSV_INFER_SCHEMA_SQL = f"""
WITH {CSV_TRIPS}, {_TYPED_COLUMNS}
SELECT batch_id, column_no, column_name, coalesce(data_type, 'string') AS data_type FROM typed
"""

UNIFIED_SCHEMA_SQL = f"""
WITH {CSV_TRIPS},
pooled AS (SELECT name, {inferred_type("cell")} AS data_type, count(cell) AS n FROM cells GROUP BY name),
listed AS (
    SELECT name, count(*) AS n_batches, first(batch_id ORDER BY arrived_at, batch_id) AS first_batch_id
    FROM cols JOIN csv_batches USING (batch_id) GROUP BY name)
SELECT name AS column_name, coalesce(data_type, 'string') AS data_type, n_batches, first_batch_id,
       coalesce(n, 0) AS n_values, (SELECT count(*) FROM records) - coalesce(n, 0) AS n_without
FROM listed LEFT JOIN pooled USING (name)
"""

SCHEMA_CHANGES_SQL = f"""
WITH {CSV_TRIPS}, {_TYPED_COLUMNS}, {_CONSECUTIVE_BATCHES},
olds AS (SELECT * FROM consecutive JOIN typed ON batch_id = earlier),
news AS (SELECT * FROM consecutive JOIN typed ON batch_id = later),
shared AS (
    SELECT later, earlier, name, o.data_type AS old_type, n.data_type AS new_type,
           o.column_name <> n.column_name AS respelled,
           rank() OVER (PARTITION BY later ORDER BY o.column_no)
               <> rank() OVER (PARTITION BY later ORDER BY n.column_no) AS moved
    FROM olds o JOIN news n USING (later, earlier, name))
SELECT later AS batch_id, name AS column_name, 'respelled' AS change_kind, earlier AS previous_batch_id,
       old_type, new_type FROM shared WHERE respelled
UNION ALL SELECT later, name, 'moved', earlier, old_type, new_type FROM shared WHERE moved
UNION ALL SELECT later, name, 'retyped', earlier, old_type, new_type FROM shared WHERE old_type <> new_type
UNION ALL SELECT later, name, 'added', earlier, NULL, data_type FROM news ANTI JOIN shared USING (later, name)
UNION ALL SELECT later, name, 'removed', earlier, data_type, NULL FROM olds ANTI JOIN shared USING (later, name)
"""

SCHEMA_HISTORY_SQL = f"""
WITH {CSV_TRIPS},
layouts AS (SELECT batch_id, list(name ORDER BY column_no) AS layout FROM cols GROUP BY batch_id),
marked AS (
    SELECT *, layout IS DISTINCT FROM lag(layout) OVER (PARTITION BY feed ORDER BY arrived_at, batch_id) AS is_new
    FROM csv_batches JOIN layouts USING (batch_id)),
numbered AS (
    SELECT *, (sum(is_new::INT) OVER (PARTITION BY feed ORDER BY arrived_at, batch_id))::INT AS version_no FROM marked)
SELECT n.feed, version_no, array_to_string(layout, '|') AS column_names, min(n.arrived_at) AS valid_from,
       lead(min(n.arrived_at)) OVER (PARTITION BY n.feed ORDER BY version_no) AS valid_to,
       count(DISTINCT batch_id) AS n_batches, count(line_id) AS n_records,
       min(pickup) AS first_pickup, max(pickup) AS last_pickup
FROM numbered n LEFT JOIN csv_trips USING (batch_id) GROUP BY n.feed, version_no, layout
"""

RENAME_CANDIDATES_SQL = f"""
WITH {CSV_TRIPS}, {_CONSECUTIVE_BATCHES},
filled AS (SELECT DISTINCT batch_id, name FROM cells WHERE cell IS NOT NULL),
pairs AS (
    SELECT later, earlier, o.name AS old_name, n.name AS new_name
    FROM consecutive JOIN filled o ON o.batch_id = earlier JOIN filled n ON n.batch_id = later
    WHERE NOT EXISTS (FROM cols c WHERE c.batch_id = later AND c.name = o.name)
      AND NOT EXISTS (FROM cols c WHERE c.batch_id = earlier AND c.name = n.name)),
shares AS (
    SELECT batch_id, name, kind, token, count(*) / sum(count(*)) OVER (PARTITION BY batch_id, name, kind) AS part
    FROM (SELECT batch_id, name, unnest(['value', 'pattern']) AS kind,
                 unnest([cell, regexp_replace(regexp_replace(cell, '[0-9]+', '9', 'g'), '[A-Za-z]+', 'a', 'g')])
                     AS token
          FROM cells WHERE cell IS NOT NULL)
    GROUP BY batch_id, name, kind, token),
common AS (
    SELECT later, old_name, new_name, o.kind, least(o.part, n.part) AS part
    FROM pairs JOIN shares o ON o.batch_id = earlier AND o.name = old_name
    JOIN shares n ON n.batch_id = later AND n.name = new_name AND n.kind = o.kind AND n.token = o.token)
SELECT later AS batch_id, old_name, new_name, coalesce(sum(part) FILTER (kind = 'value'), 0) AS value_overlap,
       coalesce(sum(part) FILTER (kind = 'pattern'), 0) AS pattern_overlap
FROM pairs LEFT JOIN common USING (later, old_name, new_name) GROUP BY later, old_name, new_name
"""
