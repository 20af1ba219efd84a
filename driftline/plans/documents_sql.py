"""DuckDB reference queries that define the expected output of the document jobs."""

from driftline.plans.terms_sql import DOCUMENTS, number, string_of, text_of, whole

_AMOUNT_COLUMNS = f"{number(text_of('fare_amount'))} AS fare_amount, {number(text_of('surcharge'))} AS surcharge"

DOCUMENT_SCAN_SQL = f"""
WITH {DOCUMENTS}
SELECT document_id, load_name, {whole(text_of("trip_id"))} AS trip_id, pickup AS tpep_pickup_datetime,
       code AS ratecodeid, {whole(text_of("passenger_count"), "INT")} AS passenger_count, {_AMOUNT_COLUMNS},
       {string_of("channel")} AS channel,
       CASE WHEN kinds['is_shared'] = 'boolean' THEN {text_of("is_shared")} = 'true' END AS is_shared,
       {string_of("fare.currency")} AS fare_currency
FROM document_trips
"""

DOCUMENT_FIND_SQL = f"""
WITH {DOCUMENTS}
SELECT document_id, load_name, code AS ratecodeid, {_AMOUNT_COLUMNS}
FROM document_trips WHERE code IN (2, 3) AND fare_amount >= 50 AND kinds['surcharge'] IS NOT NULL
"""

DOCUMENT_FIND_ONE_SQL = f"""
WITH {DOCUMENTS}
SELECT load_name, field_name, document_id, value_type FROM fields
WHERE document_id IN (SELECT first(document_id ORDER BY stored_at, document_id) FROM docs GROUP BY load_name)
"""

DOCUMENT_FIELDS_SQL = f"""
WITH {DOCUMENTS}
SELECT load_name, field_name, value_type, count(*) AS n_documents,
       field_name IN (SELECT field_name FROM fields WHERE value_type <> 'null'
                      GROUP BY field_name HAVING count(DISTINCT value_type) > 1) AS has_conflict
FROM fields GROUP BY load_name, field_name, value_type
"""

DOCUMENT_SHAPES_SQL = f"""
WITH {DOCUMENTS}
SELECT coalesce(array_to_string(list_sort(json_keys(body)), '|'), '') AS shape, count(*) AS n_documents,
       count(DISTINCT load_name) AS n_loads, min(stored_at) AS first_stored, max(stored_at) AS last_stored,
       min(document_id) AS example_document_id
FROM docs GROUP BY shape
"""

FIELD_COVERAGE_DRIFT_SQL = f"""
WITH {DOCUMENTS},
counted AS (
    SELECT load_name, name AS field_name, min(stored_at) AS first_stored, count(*) AS n,
           count(*) FILTER (kinds[name] IS NULL) AS n_missing, count(*) FILTER (kinds[name] = 'null') AS n_null,
           count(*) FILTER (kinds[name] <> 'null') AS n_filled
    FROM docs, (SELECT DISTINCT name FROM fields) GROUP BY load_name, name)
SELECT load_name, field_name, n_missing, n_null, n_filled, n_filled / n AS filled_share,
       lag(n_filled / n) OVER loads AS previous_share,
       coalesce(4 * abs(n_filled * lag(n) OVER loads - n * lag(n_filled) OVER loads) > n * lag(n) OVER loads, false)
           AS is_shift
FROM counted WINDOW loads AS (PARTITION BY field_name ORDER BY first_stored, load_name)
"""
