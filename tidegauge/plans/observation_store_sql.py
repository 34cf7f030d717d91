"""DuckDB reference queries for the ``observation_store`` plans."""

from tidegauge.plans.panels_sql import DAILY_MAX_OBS
from tidegauge.plans.responses_sql import PAYLOAD_CTES


def _latest_values_sql(condition: str) -> str:
    return f"""(
    SELECT market_id, series, obs_date, max(obs_value) AS obs_value, run_id
    FROM records JOIN fetch_runs USING (run_id) WHERE http_status = 200 AND obs_date IS NOT NULL AND {condition}
    GROUP BY market_id, series, obs_date, run_id, started_at
    QUALIFY row_number() OVER (PARTITION BY market_id, series, obs_date ORDER BY started_at DESC, run_id DESC) = 1)"""


OBSERVATION_STORE_MERGE = f"WITH {PAYLOAD_CTES} SELECT * FROM {_latest_values_sql('true')} WHERE obs_value IS NOT NULL"

FEED_RECONCILIATION = f"""
WITH {PAYLOAD_CTES}
SELECT market_id, series,
       count(*) FILTER (abs(p.obs_value - f.obs_value) <= 1e-6) AS n_equal,
       count(*) FILTER (abs(p.obs_value - f.obs_value) > 1e-6) AS n_different,
       count(*) FILTER (f.obs_value IS NULL) AS n_provider_only, count(*) FILTER (p.obs_value IS NULL) AS n_feed_only
FROM {_latest_values_sql("obs_value IS NOT NULL")} p FULL JOIN {DAILY_MAX_OBS} f USING (market_id, series, obs_date)
GROUP BY 1, 2"""
