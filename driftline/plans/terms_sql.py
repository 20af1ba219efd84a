"""Shared DuckDB expressions and CTEs for numbers, timestamps, CSV fields, documents and trips.

The SQL favors readability over performance and shares no logic with the Spark implementation.
"""

from __future__ import annotations

DATE = r"\d{4}-\d\d-\d\d"
TIME_PATTERN = r"([01]\d|2[0-3]):[0-5]\d:[0-5]\d"


def number(expr: str) -> str:
    pattern = r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *"
    as_double = f"TRY_CAST({expr} AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') AND isfinite({as_double}) THEN {as_double} END"


def whole(expr: str, data_type: str = "BIGINT") -> str:
    as_decimal = f"TRY_CAST({expr} AS DECIMAL(38, 19))"
    return f"""CASE WHEN {number(expr)} = 0 THEN 0
        WHEN abs({number(expr)}) >= 1 AND {as_decimal} = floor({as_decimal}) THEN TRY_CAST({as_decimal} AS {data_type}) END"""


def timestamp_if_matches(expr: str, pattern: str = f"{DATE} {TIME_PATTERN}") -> str:
    matches = f"regexp_full_match({expr}, '{pattern}') AND {expr} NOT LIKE '0000%'"
    return f"CASE WHEN {matches} THEN TRY_CAST({expr} AS TIMESTAMP) END"


def fits_type(data_type: str, expr: str) -> str:
    return f"""CASE {data_type} WHEN 'int' THEN {whole(expr, "INT")} IS NOT NULL
        WHEN 'bigint' THEN {whole(expr)} IS NOT NULL WHEN 'double' THEN {number(expr)} IS NOT NULL
        WHEN 'timestamp' THEN {timestamp_if_matches(expr)} IS NOT NULL ELSE true END"""


def inferred_type(expr: str) -> str:
    """Build an aggregate returning the first type that matches all non-null strings, or null if there are none."""
    is_integer = rf"regexp_full_match({expr}, '[+-]?\d+')"
    timestamp_pattern = rf"{DATE}([ T]{TIME_PATTERN}(\.\d+)?)?"
    checks = {
        "int": f"{is_integer} AND TRY_CAST({expr} AS INT) IS NOT NULL",
        "bigint": f"{is_integer} AND TRY_CAST({expr} AS BIGINT) IS NOT NULL",
        "decimal": f"{is_integer} AND length(ltrim({expr}, '+-0')) <= 38",
        "double": f"{number(expr)} IS NOT NULL OR {expr} = 'NaN'",
        "date": f"{timestamp_if_matches(expr, DATE)} IS NOT NULL",
        "timestamp": f"{timestamp_if_matches(expr, timestamp_pattern)} IS NOT NULL",
        "boolean": f"lower({expr}) IN ('true', 'false')",
    }
    branches = " ".join(
        f"WHEN count(*) FILTER ({check}) = count({expr}) THEN '{name}'"
        for name, check in checks.items()
    )
    return f"CASE WHEN count({expr}) = 0 THEN NULL {branches} ELSE 'string' END"


def seconds(timestamp: str) -> str:
    return f"epoch(date_trunc('second', {timestamp}))::BIGINT"


def rate_name(code: str) -> str:
    """Build an expression that maps an NYC taxi rate code to its name."""
    return f"""CASE {code} WHEN 1 THEN 'Standard rate' WHEN 2 THEN 'JFK' WHEN 3 THEN 'Newark'
        WHEN 4 THEN 'Nassau or Westchester' WHEN 5 THEN 'Negotiated fare' WHEN 6 THEN 'Group ride' END"""


def exact_percentile(percent: int, expr: str) -> str:
    """Build an aggregate returning the nearest-rank percentile of the non-null values."""
    return f"list_sort(list({expr}) FILTER ({expr} IS NOT NULL))[(count({expr}) * {percent} + 99) // 100]"


def text_of(name: str) -> str:
    """Build an expression for the raw string value of a CSV or document field."""
    return f"texts['{name}']"


def string_of(name: str) -> str:
    return f"CASE WHEN kinds['{name}'] = 'string' THEN {text_of(name)} END"


DERIVED_COLUMN_LIST = 'duration, rate_code_name, "month", "year", weekday'

_FEATURES = f"""{seconds("dropoff")} - {seconds("pickup")} AS duration, {rate_name("code")} AS rate_code_name,
    month(pickup)::INT AS "month", year(pickup)::INT AS "year", (dayofweek(pickup) + 1)::INT AS weekday"""

_REQUIRED_VALUES = f"""{timestamp_if_matches(text_of("tpep_pickup_datetime"))} AS pickup,
    {timestamp_if_matches(text_of("tpep_dropoff_datetime"))} AS dropoff, {whole(text_of("ratecodeid"), "INT")} AS code"""

TRIPS = f"""
base AS (
    SELECT *, {_FEATURES}
    FROM (SELECT *, tpep_pickup_datetime AS pickup, tpep_dropoff_datetime AS dropoff, ratecodeid AS code,
                 passenger_count AS passengers FROM trips_base)),
changed AS (
    SELECT *, {_FEATURES}
    FROM (SELECT *, {timestamp_if_matches("tpep_pickup_datetime")} AS pickup, tpep_dropoff_datetime AS dropoff,
                 CASE WHEN ratecodeid = floor(ratecodeid) THEN TRY_CAST(ratecodeid AS INT) END AS code,
                 {whole("passenger_count", "INT")} AS passengers FROM trips_changed)),
trips AS (
    SELECT 'base' AS layout, * EXCLUDE (tpep_pickup_datetime, passenger_count) FROM base
    UNION ALL BY NAME SELECT 'changed' AS layout, * EXCLUDE (tpep_pickup_datetime, passenger_count) FROM changed)"""

CURRENT_NAMES = """
rename_steps(old_name, new_name, n) AS (
    SELECT old_name, new_name, 1 FROM column_renames
    UNION ALL SELECT s.old_name, r.new_name, n + 1 FROM rename_steps s JOIN column_renames r ON r.old_name = s.new_name
    WHERE n <= (SELECT count(*) FROM column_renames)),
current_names AS (
    SELECT old_name, new_name FROM rename_steps WHERE new_name NOT IN (SELECT old_name FROM column_renames))"""


def _split_csv_line(line: str) -> str:
    return f"""list_transform(regexp_extract_all({line} || ',', '("([^"]|"")*"|[^,]*),', 1), lambda c:
        nullif(CASE WHEN regexp_full_match(c, '"([^"]|"")*"') THEN replace(c[2:-2], '""', '"') ELSE c END, ''))"""


def _build_csv_ctes(header_relation: str) -> str:
    return f"""
headers AS (
    SELECT *, CASE WHEN trim(header_line, ' ') <> '' THEN {_split_csv_line("header_line")} ELSE [] END AS names
    FROM csv_batches),
delivered_names AS (
    SELECT batch_id, generate_subscripts(names, 1)::INT AS column_no, unnest(names) AS column_name FROM headers),
cols AS (
    SELECT *, lower(column_name) AS name FROM {header_relation} WHERE column_name IS NOT NULL
    QUALIFY column_no = min(column_no) OVER (PARTITION BY batch_id, lower(column_name))),
batches AS (
    SELECT *, (SELECT count(*) FROM cols c WHERE c.batch_id = h.batch_id
               AND name IN ('ratecodeid', 'tpep_pickup_datetime', 'tpep_dropoff_datetime')) = 3 AS is_loadable
    FROM headers h),
records AS (
    SELECT *, {_split_csv_line("line_text")} AS parts FROM csv_lines
    WHERE trim(line_text, ' ') <> '' AND batch_id IN (SELECT batch_id FROM csv_batches)),
cells AS (SELECT line_id, cols.*, parts[column_no] AS cell FROM records JOIN cols USING (batch_id)),
named AS (
    SELECT * FROM records JOIN batches USING (batch_id) LEFT JOIN
        (SELECT line_id, map_from_entries(list((name, cell))) AS texts FROM cells GROUP BY line_id) USING (line_id)),
csv_trips AS (SELECT *, {_FEATURES} FROM (SELECT *, {_REQUIRED_VALUES} FROM named)),
last_deliveries AS (
    SELECT batch_id FROM batches WHERE is_loadable
    QUALIFY row_number() OVER (PARTITION BY feed, file_name ORDER BY arrived_at DESC, batch_id DESC) = 1)"""


CSV_TRIPS = _build_csv_ctes("delivered_names")

RENAMED_CSV_TRIPS = f"{CURRENT_NAMES}, " + _build_csv_ctes(
    """(SELECT batch_id, column_no, coalesce(new_name, column_name) AS column_name
        FROM delivered_names LEFT JOIN current_names ON old_name = column_name)"""
)

# DuckDB accepts trailing commas, NaN and Infinity, which are not valid JSON, so reject them explicitly.
DOCUMENTS = rf"""
valid_documents AS MATERIALIZED (
    SELECT * FROM trip_documents WHERE json_valid(body) AND regexp_matches(body, '^\s*\{{')
    AND NOT regexp_matches(regexp_replace(body, '"([^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}}]')),
fields AS (
    SELECT d.* EXCLUDE (body), e.key AS field_name, lower(e.key) AS name, (e.value ->> '$') AS cell,
           CASE WHEN e.type = 'VARCHAR' THEN 'string'
                WHEN e.type IN ('NULL', 'BOOLEAN', 'ARRAY', 'OBJECT') THEN lower(e.type)
                WHEN regexp_full_match(e.value::VARCHAR, '-?\d+') THEN 'integer' ELSE 'float' END AS value_type
    FROM valid_documents d, json_each(d.body) e),
docs AS (
    SELECT * FROM valid_documents LEFT JOIN (
        SELECT document_id, map_from_entries(list((name, cell))) AS texts,
               map_from_entries(list((name, value_type))) AS kinds
        FROM fields GROUP BY document_id) USING (document_id)),
document_trips AS (SELECT *, {_FEATURES} FROM (SELECT *, {_REQUIRED_VALUES} FROM docs))"""
