"""DuckDB reference query for running ``fetch`` against recorded responses."""

SERIES_FETCH = r"""
SELECT r.run_id, market_id, c.series,
       started_at::DATE - CASE job WHEN 'snapshot' THEN 3653 ELSE 365 END AS observation_start,
       CASE job WHEN 'index' THEN frequency END AS frequency, a.run_id IS NOT NULL AS answered, http_status,
       strlen(body) AS body_bytes, regexp_replace(error_text, 'api_key=[^&\s]*', 'api_key=***', 'g') AS error_text
FROM fetch_runs r
JOIN series_catalog c ON (job = 'snapshot' AND snapshot_pos IS NOT NULL) OR (job = 'index' AND index_pos IS NOT NULL)
LEFT JOIN (SELECT DISTINCT * FROM responses) a ON a.run_id = r.run_id AND a.series = c.series"""
