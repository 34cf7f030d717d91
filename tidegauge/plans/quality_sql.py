"""DuckDB reference queries for the exact (non-approximate) ``quality`` plans."""

from tidegauge.plans.panels_sql import (
    DAILY_MAX_OBS,
    IS_COMPLETE,
    VALID_OBS,
    VALID_OBS_YEAR,
    render_per_feature,
    forward_fill_sql,
)

LATEST_OBSERVATION = f"""
SELECT m.market_id, c.series, max(obs_date) AS last_date, arg_max(obs_value, obs_date) AS latest_value,
       (DATE '2024-06-30' - last_date)::INT AS age_days
FROM markets m CROSS JOIN series_catalog c
LEFT JOIN {DAILY_MAX_OBS} o ON o.market_id = m.market_id AND o.series = c.series AND obs_date <= DATE '2024-06-30'
GROUP BY 1, 2"""

SERIES_GAPS = f"""
WITH steps AS (
    SELECT market_id, series, lag(obs_date) OVER (PARTITION BY market_id, series ORDER BY obs_date) AS previous_date,
           obs_date AS next_date
    FROM {DAILY_MAX_OBS}),
skipped AS (SELECT *, previous_date + unnest(range(1, next_date - previous_date))::INT AS day FROM steps)
SELECT market_id, series, previous_date, next_date, count(*)::INT AS n_missing
FROM skipped JOIN series_catalog USING (series) LEFT JOIN markets m USING (market_id)
WHERE CASE WHEN frequency = 'w' THEN isodow(day) = week_end
           ELSE isodow(day) <= 5
                AND NOT EXISTS (SELECT 1 FROM holidays h WHERE h.calendar = m.calendar AND h.holiday_date = day) END
GROUP BY ALL"""

REVISION_SUMMARY = f"""
SELECT market_id, series, obs_date, count(DISTINCT obs_value) AS n_values,
       first(obs_value ORDER BY received_at, obs_value) AS initial_value,
       last(obs_value ORDER BY received_at, obs_value) AS latest_value,
       max(obs_value) AS max_value, max_value <> latest_value AS max_is_stale
FROM {VALID_OBS} GROUP BY 1, 2, 3 HAVING n_values > 1"""

OUTLIER_SCREEN = f"""
WITH readings AS (SELECT DISTINCT market_id, series, obs_date, obs_value FROM {VALID_OBS}),
centred AS (SELECT *, median(obs_value) OVER (PARTITION BY market_id, series) AS median_value FROM readings)
SELECT *, median(abs(obs_value - median_value)) OVER (PARTITION BY market_id, series) AS mad,
       0.6745 * (obs_value - median_value) / nullif(mad, 0) AS robust_z
FROM centred QUALIFY abs(robust_z) > 3.5"""

_MISSING_FEATURE_EXPRS = render_per_feature(
    "CASE WHEN count({name}) = 0 THEN '{code}' END"
)
_ALL_FEATURES_CONSTANT = render_per_feature(
    "count(DISTINCT {name}) FILTER (is_complete) = 1", " AND "
)

PANEL_READINESS = f"""
SELECT market_id,
       CASE WHEN n_dates = 0 THEN 'no_data' WHEN missing_features <> '' THEN 'missing_feature'
            WHEN n_rows < 2 THEN 'too_short' WHEN is_constant THEN 'constant' ELSE 'ready' END AS status,
       n_dates, n_rows, first_date, missing_features
FROM (
    SELECT market_id, count(obs_date)::INT AS n_dates, (count(*) FILTER (is_complete))::INT AS n_rows,
           min(obs_date) FILTER (is_complete) AS first_date, concat_ws(',', {_MISSING_FEATURE_EXPRS}) AS missing_features,
           {_ALL_FEATURES_CONSTANT} AS is_constant
    FROM markets LEFT JOIN (SELECT *, {IS_COMPLETE} AS is_complete FROM {forward_fill_sql(VALID_OBS_YEAR)}) USING (market_id)
    GROUP BY market_id)"""
