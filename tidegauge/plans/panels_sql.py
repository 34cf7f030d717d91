"""DuckDB reference queries for the ``panels`` plans, plus SQL fragments shared with other modules."""

from tidegauge.settings import FEATURES

YEAR_FILTER = "obs_date BETWEEN DATE '2023-06-30' AND DATE '2024-06-30'"
VALID_OBS = (
    "(SELECT * FROM observations WHERE obs_date IS NOT NULL AND isfinite(obs_value))"
)
VALID_OBS_YEAR = f"(SELECT * FROM {VALID_OBS} WHERE {YEAR_FILTER})"
DAILY_MAX_OBS = f"(SELECT market_id, series, obs_date, max(obs_value) AS obs_value FROM {VALID_OBS} GROUP BY ALL)"


def render_per_feature(template: str, separator: str = ", ") -> str:
    """Render ``template`` per feature with its series ``{code}``, column ``{name}`` and 1-based position ``{place}``."""
    return separator.join(
        template.format(code=code, name=name, place=position)
        for position, (code, name) in enumerate(FEATURES.items(), 1)
    )


def days(start_date: str, end_date: str) -> str:
    """Return a subquery with one ``day`` row per date in the inclusive range."""
    return f"(SELECT unnest(generate_series(DATE '{start_date}', DATE '{end_date}', INTERVAL 1 DAY))::DATE AS day)"


FEATURE_MAX_EXPRS = render_per_feature(
    "max(obs_value) FILTER (series = '{code}') AS {name}"
)
IS_COMPLETE = render_per_feature("{name} IS NOT NULL", " AND ")


def forward_fill_sql(source: str) -> str:
    """Return a subquery that pivots and forward-fills ``source``, which must contain only valid observations."""
    return f"""(
    SELECT market_id, obs_date, {render_per_feature("arg_max({name}, obs_date) OVER so_far AS {name}")}
    FROM (SELECT market_id, obs_date, {FEATURE_MAX_EXPRS} FROM {source} GROUP BY market_id, obs_date)
    WINDOW so_far AS (PARTITION BY market_id ORDER BY obs_date))"""


def complete(source: str) -> str:
    """Return a subquery that builds panels from the valid observations in ``source`` and drops incomplete rows."""
    return f"(SELECT * FROM {forward_fill_sql(source)} WHERE {IS_COMPLETE})"


def _asof_join_sql(spine: str, condition: str) -> str:
    series_subquery = (
        f"(SELECT * FROM {DAILY_MAX_OBS} WHERE series = '{{code}}' AND {condition})"
    )
    join_condition = (
        "s.market_id = f{place}.market_id AND s.obs_date >= f{place}.obs_date"
    )
    joins = render_per_feature(
        f"ASOF LEFT JOIN {series_subquery} f{{place}} ON {join_condition}", "\n"
    )
    return f"""(
    SELECT s.*, {render_per_feature("f{place}.obs_value AS {name}")}, least({render_per_feature("f{place}.obs_date")}) AS oldest
    FROM {spine} s {joins})"""


PANEL = complete(VALID_OBS_YEAR)

RESAMPLE_SERIES = f"""
WITH daily AS (
    SELECT market_id, series, week_end, obs_date, avg(obs_value) AS mean_value, count(*) AS n_values
    FROM (SELECT DISTINCT * FROM {VALID_OBS}) JOIN series_catalog USING (series) GROUP BY ALL)
SELECT market_id, series, 'd' AS frequency, obs_date AS period_end, mean_value, n_values FROM daily
UNION ALL
SELECT market_id, series, 'w', obs_date + ((week_end - isodow(obs_date) + 7) % 7)::INT, avg(mean_value), count(*)
FROM daily GROUP BY ALL"""

PIVOT_MAX = f"""
SELECT market_id, obs_date, count(DISTINCT series)::INT AS n_series, {FEATURE_MAX_EXPRS}
FROM {VALID_OBS} GROUP BY market_id, obs_date"""

FORWARD_FILL = f"""
SELECT * EXCLUDE (oldest), (obs_date - oldest)::INT AS max_age_days
FROM {_asof_join_sql(f"(SELECT DISTINCT market_id, obs_date FROM {VALID_OBS})", "true")}"""

ALIGN_PANEL = f"""
SELECT market_id, obs_date, (row_number() OVER (PARTITION BY market_id ORDER BY obs_date))::INT AS row_no,
       {render_per_feature("{name}")}
FROM {PANEL}"""

_CALENDAR = f"""(
    SELECT market_id, day AS obs_date,
           EXISTS (SELECT 1 FROM {VALID_OBS} o WHERE o.market_id = m.market_id AND o.obs_date = day) AS observed
    FROM markets m, {days("2023-07-02", "2024-06-30")})"""

DAILY_CALENDAR_PANEL = "SELECT * EXCLUDE (oldest) FROM " + _asof_join_sql(
    _CALENDAR, "obs_date >= DATE '2023-07-02'"
)

_TRADING_DAYS = f"""(
    SELECT market_id, day AS obs_date FROM markets m, {days("2023-06-30", "2024-06-30")}
    WHERE isodow(day) <= 5
      AND NOT EXISTS (SELECT 1 FROM holidays h WHERE h.calendar = m.calendar AND h.holiday_date = day))"""

TRADING_DAY_PANEL = f"SELECT * EXCLUDE (oldest) FROM {_asof_join_sql(_TRADING_DAYS, YEAR_FILTER)} WHERE {IS_COMPLETE}"

_LATEST_VALUE_EXPRS = render_per_feature(
    "(max((obs_date, obs_value)) FILTER (series = '{code}'))[2] AS {name}"
)

POINT_IN_TIME_PANEL = f"""
SELECT * FROM (
    SELECT market_id, day AS known_on, {_LATEST_VALUE_EXPRS}
    FROM {VALID_OBS_YEAR} JOIN {days("2023-06-30", "2024-06-30")} ON greatest(obs_date, received_at::DATE) <= day
    GROUP BY market_id, day)
WHERE {IS_COMPLETE}"""

LIQUIDITY_AND_SPREAD = f"""
SELECT DISTINCT market_id, obs_date,
    arg_max(obs_value, obs_date) FILTER (series = 'ASSETS') OVER so_far
        - arg_max(obs_value, obs_date) FILTER (series = 'TREASURY') OVER so_far
        - arg_max(obs_value, obs_date) FILTER (series = 'REPO') OVER so_far AS net_liquidity,
    arg_max(obs_value, obs_date) FILTER (series = 'CORPYIELD') OVER so_far
        - arg_max(obs_value, obs_date) FILTER (series = 'GOVYIELD') OVER so_far AS credit_spread
FROM {DAILY_MAX_OBS}
WHERE series IN ('ASSETS', 'TREASURY', 'REPO', 'GOVYIELD', 'CORPYIELD')
  AND obs_date BETWEEN DATE '2014-06-30' AND DATE '2024-06-30'
WINDOW so_far AS (PARTITION BY market_id ORDER BY obs_date)"""

SMOOTHED_SERIES = f"""
WITH RECURSIVE steps AS MATERIALIZED (
    SELECT *, row_number() OVER history AS step, pow(0.5, (obs_date - lag(obs_date) OVER history) / 10) AS k
    FROM {DAILY_MAX_OBS} WINDOW history AS (PARTITION BY market_id, series ORDER BY obs_date)),
walk AS (
    SELECT market_id, series, obs_date, obs_value, obs_value AS smoothed, step FROM steps WHERE step = 1
    UNION ALL
    SELECT s.market_id, s.series, s.obs_date, s.obs_value, s.k * w.smoothed + (1 - s.k) * s.obs_value, s.step
    FROM walk w JOIN steps s ON s.market_id = w.market_id AND s.series = w.series AND s.step = w.step + 1)
SELECT * EXCLUDE (step) FROM walk"""
