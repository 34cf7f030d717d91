"""DuckDB SQL equivalents of the ``tone`` queries, plus SQL fragments reused by other modules."""

from tidegauge.plans.panels_sql import DAILY_MAX_OBS, VALID_OBS

ECONOMIC_THEMES_EXPR = "list_distinct([code FOR code IN string_split(themes, ';') IF starts_with(code, 'ECON_')])"
ECONOMIC_NEWS = f"(SELECT DISTINCT *, published_at::DATE AS news_date FROM news WHERE len({ECONOMIC_THEMES_EXPR}) > 0)"
MARKET_NEWS = f"""(
    SELECT *, date_trunc('month', news_date)::DATE AS month_start FROM {ECONOMIC_NEWS}
    WHERE market_id IS NOT NULL AND news_date IS NOT NULL)"""
WEIGHTABLE_NEWS = f"(SELECT * FROM {MARKET_NEWS} WHERE isfinite(tone) AND volume > 0)"

TONE_AGGREGATES = """count(*) AS n_records,
    coalesce(sum(volume) FILTER (isfinite(tone) AND volume > 0), 0)::BIGINT AS total_volume,
    sum(tone * volume) FILTER (isfinite(tone) AND volume > 0) / total_volume AS tone"""

FILTER_ECON_NEWS = f"""
SELECT record_id, market_id, news_date, array_to_string(list_sort({ECONOMIC_THEMES_EXPR}), ';') AS econ_themes,
       CASE WHEN isfinite(tone) THEN tone END AS tone, volume
FROM {ECONOMIC_NEWS}"""

WEIGHTED_TONE = (
    f"SELECT market_id, news_date, {TONE_AGGREGATES} FROM {MARKET_NEWS} GROUP BY 1, 2"
)

THEME_TONE_DRIVERS = f"""
SELECT market_id, month_start,
       (row_number() OVER (PARTITION BY market_id, month_start ORDER BY total_volume DESC, theme))::INT AS theme_rank,
       theme, n_records, total_volume, tone
FROM (SELECT market_id, month_start, theme, {TONE_AGGREGATES}
      FROM (SELECT *, unnest({ECONOMIC_THEMES_EXPR}) AS theme FROM {WEIGHTABLE_NEWS}) GROUP BY 1, 2, 3)
QUALIFY theme_rank <= 5"""

TONE_ROLLUP = f"""
WITH records AS (SELECT * FROM {WEIGHTABLE_NEWS} LEFT JOIN markets USING (market_id))
SELECT month_start, 'market' AS scope, bloc_id, market_id, {TONE_AGGREGATES} FROM records GROUP BY 1, 3, 4
UNION ALL SELECT month_start, 'bloc', bloc_id, NULL, {TONE_AGGREGATES} FROM records GROUP BY 1, 3
UNION ALL SELECT month_start, 'world', NULL, NULL, {TONE_AGGREGATES} FROM records GROUP BY 1"""

TONE_LEAD_LAG = f"""
SELECT t.market_id, (obs_date - news_date)::INT AS lag_days, count(*) AS n_pairs,
       CASE WHEN max(tone) - min(tone) >= 1e-9 AND max(obs_value) - min(obs_value) >= 1e-9
            THEN corr(tone, obs_value) END AS correlation
FROM ({WEIGHTED_TONE}) t JOIN {DAILY_MAX_OBS} s ON s.market_id = t.market_id AND abs(obs_date - news_date) <= 14
WHERE series = 'SPREAD' AND tone IS NOT NULL GROUP BY 1, 2 HAVING n_pairs >= 30"""

RELEASE_TONE_REACTION = f"""
SELECT r.market_id, obs_date, released_at,
       count(*) FILTER (published_at < released_at) AS n_before,
       count(*) FILTER (published_at >= released_at) AS n_after,
       sum(tone * volume) FILTER (published_at < released_at)
           / sum(volume) FILTER (published_at < released_at) AS tone_before,
       sum(tone * volume) FILTER (published_at >= released_at)
           / sum(volume) FILTER (published_at >= released_at) AS tone_after
FROM (SELECT market_id, obs_date, min(received_at) AS released_at FROM {VALID_OBS} WHERE series = 'CLAIMS' GROUP BY ALL) r
LEFT JOIN {WEIGHTABLE_NEWS} n ON n.market_id = r.market_id
    AND published_at >= released_at - INTERVAL 72 HOUR AND published_at < released_at + INTERVAL 72 HOUR
GROUP BY 1, 2, 3"""

NEWS_ASOF_SPREAD = f"""
SELECT record_id, market_id, best[1] AS quote_date, best[3] AS spread,
       (epoch_us(published_at) - epoch_us(best[2])) // 1000000 AS age_seconds
FROM (
    SELECT record_id, n.market_id, published_at, max((obs_date, q.received_at, obs_value)) AS best
    FROM news n LEFT JOIN (SELECT * FROM {VALID_OBS} WHERE series = 'SPREAD') q
        ON q.market_id = n.market_id AND q.received_at <= published_at
    WHERE n.market_id IS NOT NULL AND published_at IS NOT NULL GROUP BY ALL)"""
