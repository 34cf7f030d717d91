"""DuckDB SQL equivalents of the ``steps`` queries."""

from tidegauge.plans.panels_sql import (
    PANEL,
    VALID_OBS,
    VALID_OBS_YEAR,
    YEAR_FILTER,
    complete,
    days,
)
from tidegauge.plans.responses_sql import PAYLOAD_CTES
from tidegauge.plans.scores_sql import MARKET_INDEX_CTES
from tidegauge.plans.snapshots_sql import PUBLISH_CHECK_CTES
from tidegauge.plans.tone_sql import WEIGHTED_TONE

LOOKBACK_DAYS = "SELECT * FROM observations WHERE obs_date BETWEEN DATE '2023-07-01' AND DATE '2024-06-30'"

LOOKBACK_WINDOW = f"SELECT * FROM observations WHERE {YEAR_FILTER}"

PARSE_DATE = f"WITH {PAYLOAD_CTES} SELECT run_id, series, record_no, date_text, obs_date FROM records"

FORMAT_TIME = """
SELECT run_id, strftime(started_at, '%Y-%m-%d') AS date_text, strftime(started_at, '%Y-%m-%d %H:%M:%S UTC') AS updated
FROM fetch_runs"""

TAG_SERIES = f"SELECT market_id, 'TONE' AS series, news_date AS obs_date, tone AS obs_value FROM ({WEIGHTED_TONE})"

UNION_SERIES = f"""
SELECT market_id, series, obs_date, obs_value FROM {VALID_OBS} WHERE series <> 'TONE'
UNION ALL {TAG_SERIES} WHERE tone IS NOT NULL"""

DATE_SPINE = f"SELECT DISTINCT market_id, obs_date FROM {VALID_OBS_YEAR}"

EPOCH_MILLIS = f"SELECT *, epoch_ms(obs_date::TIMESTAMP) AS date_ms FROM ({DATE_SPINE})"

DAILY_CALENDAR = f"SELECT market_id, day AS obs_date FROM markets, {days('2023-07-02', '2024-06-30')}"

JOIN_SPINE = f"""
SELECT c.*, n_records, total_volume, tone
FROM ({DAILY_CALENDAR}) c LEFT JOIN ({WEIGHTED_TONE}) t ON t.market_id = c.market_id AND news_date = obs_date"""

COMPLETE_CASES = f"SELECT * FROM {complete(VALID_OBS)}"

ORDER_BY_DATE = f"""
SELECT market_id, obs_date, (row_number() OVER (PARTITION BY market_id ORDER BY obs_date))::INT AS row_no
FROM {complete(VALID_OBS)}"""

LATEST_ROW = f"SELECT * FROM {PANEL} QUALIFY obs_date = max(obs_date) OVER (PARTITION BY market_id)"

ASSIGN_BATCHES = f"""
SELECT market_id, obs_date,
       (ceil(row_no / 30) - (row_no = n_rows AND row_no % 30 = 1 AND row_no > 1)::INT)::INT AS batch_no
FROM (SELECT *, row_number() OVER (PARTITION BY market_id ORDER BY obs_date) AS row_no,
             count(*) OVER (PARTITION BY market_id) AS n_rows FROM {PANEL})"""

EXPLAINED_VARIANCE = f"""{MARKET_INDEX_CTES}
SELECT model_id AS market_id, unnest([1, 2]) AS component, unnest([w1, w2]) AS variance_share
FROM models WHERE varies"""

PROJECT_COMPONENTS = f"{MARKET_INDEX_CTES} SELECT p.*, pc1, pc2 FROM {PANEL} p JOIN scored USING (market_id, obs_date)"

WEIGHTED_COMPOSITE = (
    f"{MARKET_INDEX_CTES} SELECT market_id, obs_date, w1, w2, raw_index FROM scored"
)

VALUE_EXTENT = f"{MARKET_INDEX_CTES} SELECT market_id, min(raw_index) AS low, max(raw_index) AS high FROM scored GROUP BY 1"

WRITE_RECORDS = f"""{MARKET_INDEX_CTES}
SELECT market_id, epoch_ms(obs_date::TIMESTAMP) AS date_ms, score, pc1, pc2 FROM scored"""

PUBLISH_IF_COMPLETE = f"""
WITH {PUBLISH_CHECK_CTES}
SELECT market_id, run_id, n_failed = 0 AS published FROM decisions
QUALIFY row_number() OVER (PARTITION BY market_id ORDER BY started_at DESC, run_id DESC) = 1"""
