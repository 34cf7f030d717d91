"""DuckDB SQL equivalent of the ``serving`` query."""

from tidegauge.plans.panels_sql import complete
from tidegauge.plans.snapshots_sql import PUBLISH_CHECK_CTES
from tidegauge.plans.tone_sql import WEIGHTED_TONE

SERVING_FOLDER_PUBLISH = f"""
WITH {PUBLISH_CHECK_CTES},
runs AS (SELECT *, started_at::DATE AS run_date FROM fetch_runs WHERE job = 'index'),
inputs AS (
    SELECT run_id AS market_id, series, obs_date, obs_value FROM readings JOIN runs USING (run_id)
    WHERE series IN ('SPREAD', 'REPO', 'ASSETS', 'CLAIMS') AND obs_date BETWEEN run_date - INTERVAL 1 YEAR AND run_date
    UNION ALL
    SELECT run_id, 'TONE', news_date, tone FROM ({WEIGHTED_TONE}) JOIN runs USING (market_id)
    WHERE tone IS NOT NULL AND news_date BETWEEN run_date - 364 AND run_date),
sizes AS (SELECT market_id AS run_id, count(*) AS n_entries FROM {complete("inputs")} GROUP BY 1 HAVING n_entries > 1)
SELECT market_id, 'snapshot' AS job, 'snapshot/' || market_id || '.json' AS path, run_id, n_points AS n_entries
FROM visible
UNION ALL
SELECT market_id, 'index', 'index/' || market_id || '.json', run_id, n_entries FROM sizes JOIN runs USING (run_id)
QUALIFY row_number() OVER (PARTITION BY market_id ORDER BY started_at DESC, run_id DESC) = 1"""
