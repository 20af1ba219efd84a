"""DuckDB reference queries that define the expected output of the maintenance jobs."""

from driftline.plans.terms_sql import (
    CURRENT_NAMES,
    DERIVED_COLUMN_LIST,
    DOCUMENTS,
    TRIPS,
    number,
    string_of,
    text_of,
    whole,
)

DOCUMENT_DEDUP_SQL = f"""
WITH {DOCUMENTS},
contents AS (
    SELECT document_id, load_name, stored_at, list_sort(list([t.fullkey,
           CASE WHEN t.type IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN coalesce(TRY_CAST(t.atom::VARCHAR AS DECIMAL(38, 12))::VARCHAR, '')
                     || ' ' || (TRY_CAST(t.atom::VARCHAR AS DOUBLE) + 0.0)::VARCHAR
                ELSE t.type || coalesce(t.atom::VARCHAR, '') END])) AS content
    FROM valid_documents, json_tree(body) t GROUP BY document_id, load_name, stored_at)
SELECT document_id, load_name, count(*) OVER (PARTITION BY content) AS n_copies FROM contents
QUALIFY row_number() OVER (PARTITION BY content ORDER BY stored_at, document_id) = 1
"""

DOCUMENT_BACKFILL_SQL = f"""
WITH {DOCUMENTS}
SELECT document_id, {DERIVED_COLUMN_LIST},
       coalesce(len(list_filter(map_keys(kinds),
           lambda k: k IN ('duration', 'rate_code_name', 'month', 'year', 'weekday'))), 0)::INT AS n_replaced,
       (len(json_keys(body)) + 5 - n_replaced)::INT AS n_fields
FROM document_trips
"""

DOCUMENT_MIGRATE_SQL = f"""
WITH RECURSIVE {CURRENT_NAMES}, {DOCUMENTS},
aimed AS (SELECT f.*, new_name AS target FROM fields f LEFT JOIN current_names ON old_name = field_name),
judged AS (
    SELECT *, EXISTS (FROM aimed o WHERE o.document_id = a.document_id AND o.field_name <> a.field_name
                      AND lower(a.target) IN (o.name, lower(o.target))) AS is_conflict
    FROM aimed a),
renamed AS (SELECT *, if(is_conflict, field_name, coalesce(target, field_name)) AS final_name FROM judged),
folded AS (
    SELECT document_id, (count(target) FILTER (NOT is_conflict))::INT AS n_renamed,
           (count(target) FILTER (is_conflict))::INT AS n_conflicts,
           coalesce(string_agg(final_name, '|' ORDER BY final_name), '') AS field_names,
           max(cell) FILTER (lower(final_name) = 'ratecodeid') AS code,
           max(cell) FILTER (lower(final_name) = 'passenger_count') AS passengers
    FROM valid_documents LEFT JOIN renamed USING (document_id) GROUP BY document_id)
SELECT document_id, n_renamed, n_conflicts, field_names, {whole("code", "INT")} AS ratecodeid,
       {whole("passengers", "INT")} AS passenger_count
FROM folded
"""

DOCUMENT_MERGE_SQL = f"""
WITH {DOCUMENTS},
versions AS (SELECT document_id, stored_at, {whole(text_of("trip_id"))} AS trip_id FROM docs WHERE trip_id IS NOT NULL),
latest AS (
    SELECT * FROM versions JOIN fields USING (document_id, stored_at)
    QUALIFY row_number() OVER (PARTITION BY trip_id, name ORDER BY stored_at DESC, document_id DESC) = 1),
merged AS (
    SELECT trip_id, count(*)::INT AS n_fields, map_from_entries(list((name, cell))) AS texts,
           map_from_entries(list((name, value_type))) AS kinds
    FROM latest GROUP BY trip_id)
SELECT trip_id, n_documents, last_document_id, n_fields, {number(text_of("fare_amount"))} AS fare_amount,
       {number(text_of("surcharge"))} AS surcharge, {whole(text_of("passenger_count"), "INT")} AS passenger_count,
       {string_of("channel")} AS channel
FROM merged JOIN (
    SELECT trip_id, count(*) AS n_documents, last(document_id ORDER BY stored_at, document_id) AS last_document_id
    FROM versions GROUP BY trip_id) USING (trip_id)
"""


def _latest_per_trip_sql(table: str, tiebreaker: str) -> str:
    order_by = ", ".join(
        f"{name} DESC NULLS LAST"
        for name in ("received_at", "fare_amount", "duration", tiebreaker)
    )
    return f"(SELECT * FROM {table} QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY {order_by}) = 1)"


TRIP_UPSERT_SQL = f"""
WITH {TRIPS}, olds AS {_latest_per_trip_sql("base", "channel")}, news AS {_latest_per_trip_sql("changed", "surcharge")}
SELECT trip_id, if(o.trip_id IS NULL, 'inserted', 'updated') AS action, n.received_at, n.fare_amount, n.duration,
       channel, surcharge
FROM news n LEFT JOIN olds o USING (trip_id) WHERE o.trip_id IS NULL OR n.received_at >= o.received_at
UNION ALL
SELECT trip_id, 'kept', o.received_at, o.fare_amount, o.duration, channel, NULL
FROM olds o LEFT JOIN news n USING (trip_id) WHERE n.trip_id IS NULL OR n.received_at < o.received_at
"""

COLLECTION_RETENTION_SQL = f"""
WITH {DOCUMENTS}
SELECT document_id, d.load_name, coalesce(pickup, d.stored_at) AS dated_at,
       if(dated_at < TIMESTAMP '2023-07-01', 'archive', 'collection') AS place
FROM trip_documents d LEFT JOIN document_trips USING (document_id)
"""

# Expected compaction output, excluding `n_files` because it depends on the cluster.
PICKUP_MONTH_CONTENTS_SQL = f"""
WITH {DOCUMENTS}
SELECT coalesce(strftime(pickup, '%Y-%m'), 'unknown') AS pickup_month, count(*) AS n_rows,
       count(DISTINCT d.load_name) AS n_loads, sum(coalesce(length(d.body), 0))::BIGINT AS body_chars,
       min(document_id) AS min_document_id, max(document_id) AS max_document_id
FROM trip_documents d LEFT JOIN document_trips USING (document_id) GROUP BY pickup_month
"""

COLLECTION_CSV_EXPORT_SQL = f"""
WITH {DOCUMENTS}
SELECT name AS column_name, (row_number() OVER (ORDER BY name))::INT AS column_no,
       (SELECT count(*) FROM docs) AS n_records, count(*) FILTER (cell <> '') AS n_filled,
       count({number("cell")}) AS n_numbers
FROM fields GROUP BY name
"""
