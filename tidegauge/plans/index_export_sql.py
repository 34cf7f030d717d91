"""DuckDB reference query for the index job in ``index_export``."""

from tidegauge.plans.panels_sql import complete
from tidegauge.plans.responses_sql import PAYLOAD_CTES
from tidegauge.plans.scores_sql import build_index_ctes
from tidegauge.plans.tone_sql import WEIGHTED_TONE

INDEX_PUBLISH = f"""
WITH RECURSIVE {PAYLOAD_CTES},
runs AS (
    SELECT run_id, market_id, started_at::DATE AS run_date FROM fetch_runs WHERE job = 'index'
    QUALIFY row_number() OVER (PARTITION BY market_id ORDER BY started_at DESC, run_id DESC) = 1),
inputs AS (
    SELECT market_id, series, obs_date, obs_value FROM readings JOIN runs USING (run_id)
    WHERE series IN ('SPREAD', 'REPO', 'ASSETS', 'CLAIMS') AND obs_date BETWEEN run_date - INTERVAL 1 YEAR AND run_date
    UNION ALL
    SELECT market_id, 'TONE', news_date, round(tone, 12) FROM ({WEIGHTED_TONE}) JOIN runs USING (market_id)
    WHERE tone IS NOT NULL AND news_date BETWEEN run_date - 364 AND run_date),
{build_index_ctes(complete("inputs"))}
SELECT market_id, epoch_ms(obs_date::TIMESTAMP) AS date_ms, score, pc1, pc2 FROM scored"""
