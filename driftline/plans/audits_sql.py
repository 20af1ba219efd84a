"""DuckDB reference queries that define the expected output of the audit jobs."""

from driftline.plans.terms_sql import (
    TIME_PATTERN,
    CSV_TRIPS,
    DATE,
    number,
    fits_type,
    timestamp_if_matches,
    whole,
)

_FRACTIONAL_TIMESTAMP_PATTERN = rf"{DATE}[ T]{TIME_PATTERN}\.\d{{1,6}}"

CAST_LOSS_REPORT_SQL = f"""
WITH {CSV_TRIPS},
counted AS (
    SELECT batch_id, e.column_name, count(cell) AS n_values, count(lost) AS n_lost, min(lost) AS example
    FROM cells JOIN expected_columns e ON name = lower(e.column_name),
         LATERAL (SELECT CASE WHEN NOT {fits_type("data_type", "cell")} THEN cell END AS lost)
    GROUP BY batch_id, e.column_name)
SELECT b.batch_id, e.column_name,
       CASE WHEN c.name IS NULL THEN if(is_required, 'missing_required', 'missing_optional')
            WHEN n_lost > 0 THEN 'lossy' ELSE 'ok' END AS verdict,
       coalesce(n_values, 0) AS n_values, coalesce(n_lost, 0) AS n_lost, example
FROM csv_batches b JOIN expected_columns e ON true
LEFT JOIN cols c ON c.batch_id = b.batch_id AND c.name = lower(e.column_name)
LEFT JOIN counted n ON n.batch_id = b.batch_id AND n.column_name = e.column_name
"""

RESCUED_VALUES_SQL = f"""
WITH {CSV_TRIPS}
SELECT DISTINCT line_id, c.column_no AS cell_no, batch_id, c.column_name,
       if(data_type IS NULL, 'unexpected_column', 'bad_value') AS reason, cell AS raw_text
FROM cells c LEFT JOIN expected_columns e ON name = lower(e.column_name)
WHERE cell IS NOT NULL AND (data_type IS NULL OR NOT {fits_type("data_type", "cell")})
UNION ALL
SELECT line_id, cell_no, batch_id, names[cell_no], if(cell_no > len(names), 'surplus_cell', 'ignored_column'), cell
FROM (SELECT line_id, batch_id, generate_subscripts(parts, 1)::INT AS cell_no, unnest(parts) AS cell FROM records) r
JOIN headers USING (batch_id)
WHERE cell IS NOT NULL AND NOT EXISTS (FROM cols c WHERE c.batch_id = r.batch_id AND c.column_no = r.cell_no)
"""

TIMESTAMP_REPAIR_SQL = rf"""
WITH {CSV_TRIPS},
invalid AS (
    SELECT *, trim(cell, ' ') AS bare, regexp_replace(trim(cell, ' '), '^(\d\d)/(\d\d)/(\d{{4}})', '\3-\1-\2') AS turned
    FROM cells WHERE name IN ('tpep_pickup_datetime', 'tpep_dropoff_datetime')
    AND cell IS NOT NULL AND {timestamp_if_matches("cell")} IS NULL),
tried AS (
    SELECT *, list_filter([
        {{form: 'padded', found: {timestamp_if_matches("bare")}}},
        {{form: 'iso', found: {timestamp_if_matches("bare", f"{DATE}T{TIME_PATTERN}")}}},
        {{form: 'fraction', found: {timestamp_if_matches("bare", _FRACTIONAL_TIMESTAMP_PATTERN)}}},
        {{form: 'month_first', found: {timestamp_if_matches("turned")}}},
        {{form: 'date', found: {timestamp_if_matches("bare", DATE)}}},
        {{form: 'epoch', found: CASE WHEN regexp_full_match(bare, '\d{{10}}')
                                     THEN make_timestamp(TRY_CAST(bare AS BIGINT) * 1000000) END}}
    ], lambda f: f.found IS NOT NULL)[1] AS best FROM invalid)
SELECT line_id, name AS column_name, batch_id, cell AS raw_text, coalesce(best.form, 'none') AS found_format,
       best.found AS repaired
FROM tried
"""

LINE_SHAPE_AUDIT_SQL = f"""
WITH {CSV_TRIPS}
SELECT h.batch_id, len(names)::INT AS n_header_cells, count(l.line_id) AS n_lines,
       count(l.line_id) - count(r.line_id) AS n_blank, count(*) FILTER (len(parts) < len(names)) AS n_short,
       count(*) FILTER (len(parts) > len(names)) AS n_long,
       count(r.line_text) - count(DISTINCT r.line_text) AS n_repeated
FROM headers h LEFT JOIN csv_lines l ON l.batch_id = h.batch_id LEFT JOIN records r ON r.line_id = l.line_id
GROUP BY h.batch_id, names
"""

BATCH_OVERLAP_SQL = f"""
WITH {CSV_TRIPS},
members AS (SELECT DISTINCT batch_id, {whole("cell")} AS trip FROM cells WHERE name = 'trip_id'),
described AS (
    SELECT batch_id, (SELECT count(trip) FROM members m WHERE m.batch_id = b.batch_id) AS n,
           [header_line] || (SELECT list_sort(list(line_text)) FROM records r WHERE r.batch_id = b.batch_id) AS lines
    FROM csv_batches b),
pairs AS (
    SELECT a.batch_id AS batch_a, b.batch_id AS batch_b, count(*) AS n_shared
    FROM members a JOIN members b ON a.trip = b.trip AND a.batch_id < b.batch_id GROUP BY ALL)
SELECT batch_a, batch_b, a.n AS n_trips_a, b.n AS n_trips_b, n_shared, n_shared / (a.n + b.n - n_shared) AS similarity,
       a.lines = b.lines AS is_replay
FROM pairs JOIN described a ON a.batch_id = batch_a JOIN described b ON b.batch_id = batch_b
"""

COLUMN_PROFILE_SQL = f"""
WITH {CSV_TRIPS},
valued AS (
    SELECT line_id, batch_id, name, cell, {number("cell")} AS amount,
           count(cell) OVER (PARTITION BY batch_id, name, cell) AS n FROM cells)
SELECT batch_id, column_name, count(line_id) - count(cell) AS n_null, count(cell) AS n_values,
       count(DISTINCT cell) AS n_distinct, max(length(cell))::INT AS max_length, count(amount) AS n_numbers,
       min(amount) AS min_number, max(amount) AS max_number, first(cell ORDER BY n DESC, cell) AS top_value,
       coalesce(max(n), 0) AS top_count
FROM cols LEFT JOIN valued USING (batch_id, name) GROUP BY batch_id, column_name
"""
