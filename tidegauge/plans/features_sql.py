"""DuckDB reference queries for the ``features`` jobs."""

from tidegauge.plans.panels_sql import (
    DAILY_MAX_OBS,
    PANEL,
    VALID_OBS,
    YEAR_FILTER,
    complete,
    render_per_feature,
)

Z_SCORES = render_per_feature(
    "CASE WHEN min({name}) OVER w = max({name}) OVER w THEN 0 "
    "ELSE ({name} - avg({name}) OVER w) / stddev_pop({name}) OVER w END AS z_{name}"
)

_LONG_PANEL = f"""(
    SELECT market_id, obs_date, unnest([{render_per_feature("{place}")}]) AS place, unnest([{render_per_feature("'{code}'")}]) AS feature,
           unnest([{render_per_feature("{name}")}]) AS x
    FROM {PANEL})"""

FEATURE_MOMENTS = f"""
SELECT market_id, feature, count(*) AS n_rows, avg(x) AS mean_value, stddev_pop(x - middle) AS std_dev,
       min(x) AS min_value, max(x) AS max_value
FROM (SELECT *, median(x) OVER (PARTITION BY market_id, feature) AS middle FROM {_LONG_PANEL}) GROUP BY ALL"""

ZSCORE_PANEL = f"SELECT market_id, obs_date, {Z_SCORES} FROM {PANEL} WINDOW w AS (PARTITION BY market_id)"

ROLLING_ZSCORE = f"""
SELECT market_id, obs_date, {Z_SCORES} FROM {complete(VALID_OBS)}
WINDOW w AS (PARTITION BY market_id ORDER BY obs_date ROWS 251 PRECEDING)
QUALIFY count(*) OVER w = 252"""

MINMAX_SERIES_SCORE = f"""
SELECT *, min(obs_value) OVER w AS low, max(obs_value) OVER w AS high,
       (obs_value - low) / nullif(high - low, 0) * 100 AS score
FROM {DAILY_MAX_OBS} WHERE {YEAR_FILTER} WINDOW w AS (PARTITION BY market_id, series)"""

FEATURE_CORRELATIONS = f"""
WITH cells AS {_LONG_PANEL}
SELECT market_id, a.feature AS feature_a, b.feature AS feature_b, count(*) AS n_rows,
       CASE WHEN min(a.x) < max(a.x) AND min(b.x) < max(b.x) THEN corr(a.x, b.x) END AS correlation
FROM cells a JOIN cells b USING (market_id, obs_date) WHERE a.place < b.place GROUP BY 1, 2, 3"""
