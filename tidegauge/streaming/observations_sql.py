"""DuckDB SQL equivalents of the final tables produced by the ``observations`` streaming jobs."""

from tidegauge.plans.panels_sql import DAILY_MAX_OBS, VALID_OBS, render_per_feature
from tidegauge.plans.scores_sql import MARKET_INDEX_CTES

_IS_FEATURE = "series IN (" + render_per_feature("'{code}'") + ")"
_FEATURE_AGGREGATES = render_per_feature(
    "max(obs_value) FILTER (series = '{code}') AS {name}"
)

STREAM_OBSERVATION_UPSERT = f"""
SELECT * FROM {VALID_OBS}
QUALIFY row_number() OVER (PARTITION BY market_id, series, obs_date ORDER BY received_at DESC, obs_value DESC) = 1"""

STREAM_INDEX_REFRESH = (
    f"{MARKET_INDEX_CTES} SELECT market_id, obs_date, pc1, pc2, score FROM scored"
)

STREAM_LATEST_FEATURES = f"""
SELECT market_id, {_FEATURE_AGGREGATES}, max(obs_date) AS newest_date, min(obs_date) AS oldest_date, count(*) = 5 AS is_complete
FROM (SELECT * FROM {DAILY_MAX_OBS} WHERE {_IS_FEATURE} QUALIFY obs_date = max(obs_date) OVER (PARTITION BY market_id, series))
GROUP BY market_id"""

STREAM_FEED_SILENCES = f"""
SELECT market_id, series, received_at AS silent_since,
       lead(received_at) OVER (PARTITION BY market_id, series ORDER BY received_at) AS resumed_at
FROM (SELECT DISTINCT market_id, series, received_at FROM {VALID_OBS} WHERE {_IS_FEATURE} AND received_at < '2024-07-01')
QUALIFY coalesce(resumed_at, TIMESTAMP '2024-07-01') > silent_since + INTERVAL 240 HOUR"""
