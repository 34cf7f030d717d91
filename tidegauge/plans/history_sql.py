"""DuckDB reference queries for the jobs in ``history``."""

from tidegauge.plans.panels_sql import VALID_OBS, complete, render_per_feature
from tidegauge.plans.scores_sql import MARKET_INDEX_CTES, build_index_ctes


def _index_at_month_ends(months: str, condition: str) -> str:
    observations_sql = f"""(
    SELECT struct_pack(id := market_id, as_of) AS market_id, series, obs_date, obs_value
    FROM {VALID_OBS}, (SELECT last_day(make_date(2024, unnest({months}), 1)) AS as_of)
    WHERE obs_date BETWEEN as_of - INTERVAL 1 YEAR AND as_of AND {condition})"""
    return f"WITH RECURSIVE {build_index_ctes(complete(observations_sql))}"


SCORE_TABLE_REFRESH = f"""{_index_at_month_ends("[5, 6]", "true")}
SELECT scored.market_id.id AS market_id, obs_date,
       max(score) FILTER (month(scored.market_id.as_of) = 5) AS old_score,
       max(score) FILTER (month(scored.market_id.as_of) = 6) AS new_score,
       CASE WHEN old_score IS NULL THEN 'insert' WHEN new_score IS NULL THEN 'delete' ELSE 'update' END AS change
FROM scored WHERE varies GROUP BY 1, 2"""

INDEX_BACKFILL = f"""{_index_at_month_ends("range(1, 7)", "received_at::DATE <= as_of")}
SELECT scored.market_id.id AS market_id, scored.market_id.as_of AS as_of, count(*) AS n_rows,
       max(obs_date) AS last_date, arg_max(score, obs_date) AS score
FROM scored WHERE varies GROUP BY 1, 2"""

PCA_BATCH_TRACE = f"""{MARKET_INDEX_CTES}
SELECT market_id, batch_no::INT AS batch_no, min(obs_date) AS first_date, max(obs_date) AS last_date,
       count(*)::INT AS n_rows,
       max(l1 / total) FILTER (total > 1e-20) AS share1, max(l2 / total) FILTER (total > 1e-20) AS share2
FROM standard JOIN fold USING (model_id, batch_no) GROUP BY 1, 2"""

_TRAINING = f"(SELECT * FROM {complete(VALID_OBS)} WHERE year(obs_date) = 2023)"
_SCALERS = render_per_feature(
    "avg({name}) AS mean{place}, CASE WHEN min({name}) < max({name}) THEN stddev_pop({name}) END AS sd{place}"
)
_FROZEN_TERMS = render_per_feature(
    "coalesce(({name} - mean{place}) / sd{place}, 0) * (w1 * v1[{place}] + w2 * v2[{place}])",
    " + ",
)

FROZEN_MODEL_SCORING = f"""
WITH RECURSIVE {build_index_ctes(_TRAINING)}
SELECT market_id, obs_date, {_FROZEN_TERMS} AS raw_index, (raw_index - low) / (high - low) * 100 AS score
FROM {complete(VALID_OBS)}
JOIN (SELECT market_id, {_SCALERS} FROM {_TRAINING} GROUP BY 1) USING (market_id)
JOIN (SELECT market_id, min(raw_index) AS low, max(raw_index) AS high FROM scored GROUP BY 1) USING (market_id)
JOIN models ON model_id = market_id
WHERE varies AND year(obs_date) > 2023"""

_OBSERVATIONS_BEFORE_LABELS = f"""(
    SELECT struct_pack(id := market_id, label_date, stressed) AS market_id, series, obs_date, obs_value
    FROM {VALID_OBS} JOIN (
        SELECT market_id, label_date, max(stressed) AS stressed FROM stress_labels WHERE stressed IN (0, 1) GROUP BY ALL
    ) USING (market_id)
    WHERE obs_date BETWEEN label_date - INTERVAL 1 YEAR AND label_date AND received_at < label_date)"""

STRESS_BACKTEST = f"""
WITH RECURSIVE {build_index_ctes(complete(_OBSERVATIONS_BEFORE_LABELS))},
read AS MATERIALIZED (
    SELECT label.id AS market_id, label.stressed AS stressed, score
    FROM (SELECT market_id AS label, arg_max(score, obs_date) AS score FROM scored WHERE varies GROUP BY 1)),
pairs AS (
    SELECT market_id, avg(if(abs(a.score - b.score) <= 1e-6, 0.5, (a.score > b.score)::INT)) AS auc
    FROM read a JOIN read b USING (market_id) WHERE a.stressed = 1 AND b.stressed = 0 GROUP BY 1)
SELECT market_id, count(*) FILTER (stressed = 1) AS n_stressed, count(*) FILTER (stressed = 0) AS n_calm,
       max(auc) AS auc
FROM read LEFT JOIN pairs USING (market_id) GROUP BY 1"""
