"""DuckDB SQL equivalents of the final tables produced by the ``news`` streaming jobs."""

from tidegauge.plans.panels_sql import FEATURE_MAX_EXPRS, VALID_OBS
from tidegauge.plans.tone_sql import TONE_AGGREGATES, WEIGHTABLE_NEWS, WEIGHTED_TONE

STREAM_DAILY_TONE = WEIGHTED_TONE

STREAM_SLIDING_TONE = f"""
SELECT market_id, time_bucket(INTERVAL 6 HOUR, published_at) - to_hours(6 * back) AS window_start, {TONE_AGGREGATES}
FROM {WEIGHTABLE_NEWS}, range(4) windows(back) WHERE received_at <= published_at + INTERVAL 48 HOUR GROUP BY 1, 2"""

STREAM_WIDE_MERGE = f"""
SELECT market_id, obs_date, {FEATURE_MAX_EXPRS} FROM (
    SELECT market_id, series, obs_date, obs_value FROM {VALID_OBS} WHERE series IN ('SPREAD', 'REPO', 'ASSETS', 'CLAIMS')
    UNION ALL SELECT market_id, 'TONE', news_date, tone FROM ({WEIGHTED_TONE}) WHERE tone IS NOT NULL)
GROUP BY 1, 2"""
