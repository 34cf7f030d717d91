"""DuckDB SQL equivalents of the ``snapshots`` queries."""

from tidegauge.plans.panels_sql import DAILY_MAX_OBS, VALID_OBS
from tidegauge.plans.responses_sql import PAYLOAD_CTES

PUBLISH_CHECK_CTES = f"""{PAYLOAD_CTES},
decisions AS (
    SELECT r.run_id, market_id, started_at, (count(*) - count(v.status))::INT AS n_failed,
           first(c.series ORDER BY snapshot_pos, c.series) FILTER (v.status IS NULL) AS first_failed,
           max(fetched_at) AS completed_at, sum(n_numbers)::BIGINT AS n_points
    FROM fetch_runs r JOIN series_catalog c ON r.job = 'snapshot' AND c.snapshot_pos IS NOT NULL
    LEFT JOIN verdicts v ON v.run_id = r.run_id AND v.series = c.series AND v.status = 'ok'
    GROUP BY 1, 2, 3),
visible AS (
    SELECT * FROM decisions WHERE n_failed = 0
    QUALIFY row_number() OVER (PARTITION BY market_id ORDER BY started_at DESC, run_id DESC) = 1)"""

SNAPSHOT_PUBLISH = f"""
WITH {PUBLISH_CHECK_CTES}
SELECT market_id, run_id, strftime(started_at, '%Y-%m-%d %H:%M:%S UTC') AS updated, alias_name, point_no, d, v
FROM visible JOIN points USING (run_id) JOIN series_catalog USING (series) WHERE snapshot_pos IS NOT NULL"""

SNAPSHOT_RUN_LOG = f"""
WITH {PUBLISH_CHECK_CTES}
SELECT run_id, market_id, n_failed, first_failed, n_failed = 0 AS published,
       last_value(CASE WHEN n_failed = 0 THEN run_id END IGNORE NULLS)
           OVER (PARTITION BY market_id ORDER BY started_at, run_id) AS visible_run_id
FROM decisions"""

SNAPSHOT_DIFF = f"""
WITH {PAYLOAD_CTES},
pairs AS (
    SELECT market_id, run_id,
           lag(run_id) OVER (PARTITION BY market_id, series ORDER BY started_at, run_id) AS old_run_id, series
    FROM verdicts JOIN fetch_runs USING (run_id) WHERE status = 'ok' AND job = 'snapshot'
    QUALIFY old_run_id IS NOT NULL),
earlier AS (
    SELECT p.*, d, max(v) AS old_v
    FROM pairs p JOIN points x ON x.run_id = p.old_run_id AND x.series = p.series GROUP BY ALL),
later AS (SELECT p.*, d, max(v) AS new_v FROM pairs p JOIN points USING (run_id, series) GROUP BY ALL)
SELECT *, CASE WHEN old_v IS NULL THEN 'added' WHEN new_v IS NULL THEN 'removed' ELSE 'revised' END AS change
FROM earlier FULL JOIN later USING (market_id, run_id, old_run_id, series, d) WHERE old_v IS DISTINCT FROM new_v"""

APPLY_CATALOG = f"""
SELECT market_id, alias_name, snapshot_pos, obs_date, obs_value FROM {VALID_OBS} JOIN series_catalog USING (series)
WHERE snapshot_pos IS NOT NULL AND obs_date BETWEEN DATE '2014-06-30' AND DATE '2024-06-30'"""

NEST_SERIES = f"""
SELECT market_id, series, count(*)::INT AS n_points,
       list(struct_pack(d := strftime(obs_date, '%Y-%m-%d'), v := obs_value) ORDER BY obs_date) AS points
FROM {DAILY_MAX_OBS} GROUP BY ALL"""

SNAPSHOT_FAILURE_REPORT = rf"""
WITH {PAYLOAD_CTES}
SELECT run_id, market_id, series, coalesce(status, 'missing') AS reason, http_status,
       if(reason = 'http_error', regexp_replace(body, 'api_key=[^&\s]*', 'api_key=***', 'g'), NULL) AS server_answer,
       regexp_replace(error_text, 'api_key=[^&\s]*', 'api_key=***', 'g') AS error_text
FROM fetch_runs JOIN series_catalog ON job = 'snapshot' AND snapshot_pos IS NOT NULL
LEFT JOIN verdicts USING (run_id, series) LEFT JOIN payloads USING (run_id, series)
WHERE reason <> 'ok'"""
