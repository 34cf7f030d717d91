"""DuckDB reference queries for the ``responses`` plans, plus SQL fragments shared with other modules."""

NUMBER_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def number(expr: str) -> str:
    """Return SQL that casts ``expr`` to a double, or null if it is not a finite numeric literal."""
    cast_expr = f"TRY_CAST({expr} AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({expr}, '{NUMBER_PATTERN}') AND isfinite({cast_expr}) THEN {cast_expr} END"


def parse_date_sql(expr: str) -> str:
    """Return SQL that casts ``expr`` to a date, or null if it is not a valid yyyy-MM-dd date."""
    matches_format = (
        rf"regexp_full_match({expr}, '\d{{4}}-\d\d-\d\d') AND {expr} >= '0001'"
    )
    return f"CASE WHEN {matches_format} THEN TRY_CAST({expr} AS DATE) END"


PAYLOAD_CTES = f"""
payloads AS MATERIALIZED (
    SELECT *,
           CASE WHEN json_type(payload, '$.observations') = 'ARRAY' THEN payload -> '$.observations[*]' END AS entries
    FROM (SELECT DISTINCT *, CASE WHEN json_type(TRY_CAST(body AS JSON)) = 'OBJECT' THEN body END AS payload
          FROM responses)),
records AS MATERIALIZED (
    SELECT * EXCLUDE (entry), entry ->> 'date' AS date_text, entry ->> 'value' AS value_text,
           {parse_date_sql("date_text")} AS obs_date, {number("trim(value_text, ' ')")} AS obs_value
    FROM (SELECT run_id, series, fetched_at, http_status, generate_subscripts(entries, 1)::INT AS record_no,
                 unnest(entries) AS entry FROM payloads)),
verdicts AS MATERIALIZED (
    SELECT run_id, series, fetched_at,
           CASE WHEN http_status IS NULL THEN 'network_error' WHEN http_status <> 200 THEN 'http_error'
                WHEN payload IS NULL THEN 'malformed' WHEN entries IS NULL THEN 'no_observations'
                WHEN is_broken THEN 'bad_record' WHEN coalesce(numbers, 0) = 0 THEN 'empty' ELSE 'ok' END AS status,
           CASE WHEN http_status = 200 THEN len(entries)::INT END AS n_records,
           CASE WHEN n_records IS NOT NULL THEN coalesce(numbers, 0)::INT END AS n_numbers
    FROM payloads LEFT JOIN (
        SELECT run_id, series, count(obs_value) AS numbers,
               bool_or(value_text IS NULL OR (date_text IS NULL AND value_text <> '.')) AS is_broken
        FROM records GROUP BY ALL) USING (run_id, series)),
points AS (
    SELECT run_id, series, (row_number() OVER (PARTITION BY run_id, series ORDER BY record_no))::INT AS point_no,
           date_text AS d, obs_value AS v
    FROM records JOIN verdicts USING (run_id, series) WHERE status = 'ok' AND obs_value IS NOT NULL),
readings AS (
    SELECT run_id, series, record_no, obs_date, obs_value FROM records
    WHERE http_status < 400 AND date_text IS NOT NULL AND obs_value IS NOT NULL
    QUALIFY bool_and(obs_date IS NOT NULL) OVER (PARTITION BY run_id, series))"""

VALIDATE_RESPONSES = f"WITH {PAYLOAD_CTES} SELECT * EXCLUDE (fetched_at) FROM verdicts"

PARSE_OBSERVATIONS = f"WITH {PAYLOAD_CTES} SELECT run_id, series, record_no, date_text, value_text FROM records"

CLEAN_STRICT = f"WITH {PAYLOAD_CTES} SELECT * FROM points"

CLEAN_COERCE = f"WITH {PAYLOAD_CTES} SELECT * FROM readings"

DROPPED_RECORD_AUDIT = f"""
WITH {PAYLOAD_CTES}
SELECT fetched_at::DATE AS fetch_date, series,
       CASE WHEN value_text IS NULL THEN 'no_value' WHEN value_text = '.' THEN 'placeholder'
            WHEN date_text IS NULL THEN 'no_date' WHEN obs_value IS NULL THEN 'not_a_number'
            WHEN obs_date IS NULL THEN 'bad_date' ELSE 'usable' END AS kind,
       count(*) AS n_records, count(DISTINCT run_id) AS n_responses
FROM records WHERE http_status = 200 GROUP BY ALL"""
