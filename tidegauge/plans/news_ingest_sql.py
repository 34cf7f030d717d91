"""DuckDB reference queries for the jobs in ``news_ingest``."""

from tidegauge.plans.responses_sql import number, parse_date_sql
from tidegauge.plans.tone_sql import ECONOMIC_THEMES_EXPR, TONE_AGGREGATES

_CSV_FIELD_PATTERN = '("([^"]|"")*"|[^",]*),'

_LINE_CTES = f"""
texts AS (
    SELECT file_id, string_split(replace(csv_text, chr(13) || chr(10), chr(10)), chr(10)) AS lines FROM news_files),
split AS (
    SELECT file_id, line_no, regexp_full_match(line || ',', '({_CSV_FIELD_PATTERN}){{4}}') AS has_shape,
           [nullif(CASE WHEN starts_with(f, '"') THEN replace(f[2:-2], '""', '"') ELSE f END, '')
            FOR f IN regexp_extract_all(line || ',', '{_CSV_FIELD_PATTERN}', 1)] AS field
    FROM (SELECT file_id, generate_subscripts(lines, 1)::INT AS line_no, unnest(lines) AS line FROM texts)
    WHERE line_no > 1 AND line <> ''),
typed AS (
    SELECT *, {parse_date_sql("field[1]")} AS news_date, field[2] AS themes, {number("field[3]")} AS tone,
           CASE WHEN regexp_full_match(field[4], '[+-]?[0-9]+') THEN TRY_CAST(field[4] AS BIGINT) END AS volume,
           CASE WHEN NOT has_shape THEN 'bad_shape' WHEN news_date IS NULL THEN 'bad_date'
                WHEN tone IS NULL AND field[3] IS NOT NULL THEN 'bad_tone'
                WHEN volume IS NULL AND field[4] IS NOT NULL THEN 'bad_volume' ELSE 'ok' END AS status
    FROM split)"""

READ_NEWS_CSV = f"""
WITH {_LINE_CTES}
SELECT file_id, line_no, status, news_date, themes, tone, volume FROM typed WHERE status = 'ok'
UNION ALL SELECT file_id, line_no, status, NULL, NULL, NULL, NULL FROM typed WHERE status <> 'ok'"""

NEWS_TONE_INGEST = f"""
WITH {_LINE_CTES},
newest AS (
    SELECT file_id, market_id FROM news_files
    QUALIFY row_number() OVER (PARTITION BY market_id, file_date ORDER BY received_at DESC, file_id DESC) = 1)
SELECT market_id, news_date, {TONE_AGGREGATES} FROM typed JOIN newest USING (file_id)
WHERE status = 'ok' AND len({ECONOMIC_THEMES_EXPR}) > 0 GROUP BY 1, 2"""
