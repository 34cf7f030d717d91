"""DuckDB reference queries for the ``diagnostics`` jobs that have exact results."""

from tidegauge.plans.panels_sql import PANEL, render_per_feature
from tidegauge.plans.scores_sql import (
    COMPOSITE_INDEX,
    EXACT_PCA_INDEX,
    MARKET_INDEX_CTES,
    build_index_ctes,
)

_FEATURES = (
    "(VALUES "
    + render_per_feature("({place}, '{code}')")
    + ") features(place, feature)"
)

INCREMENTAL_PCA_MODEL = f"""{MARKET_INDEX_CTES}
SELECT model_id AS market_id, component, feature, [v1, v2][component][place] AS loading,
       [w1, w2][component] AS variance_share
FROM models, (VALUES (1), (2)) components(component), {_FEATURES} WHERE variance_share >= 1e-9"""

SCORE_CONTRIBUTIONS = f"""{MARKET_INDEX_CTES}
SELECT market_id, obs_date, feature, scored.z[place] AS z, w1 * v1[place] + w2 * v2[place] AS weight,
       scored.z[place] * weight AS contribution
FROM scored, {_FEATURES} WHERE varies"""

_ABLATED_FEATURES = render_per_feature(
    "CASE WHEN left_out = '{code}' THEN 0 ELSE {name} END AS {name}"
)
_LEAVE_ONE_OUT_PANELS = f"""(
    SELECT struct_pack(id := market_id, left_out) AS market_id, obs_date, {_ABLATED_FEATURES}
    FROM {PANEL}, (SELECT feature AS left_out FROM {_FEATURES} UNION ALL SELECT ''))"""

FEATURE_SENSITIVITY = f"""
WITH RECURSIVE {build_index_ctes(_LEAVE_ONE_OUT_PANELS)}
SELECT refit.market_id.id AS market_id, refit.market_id.left_out AS left_out,
       arg_max(refit.score, refit.obs_date) AS last_score, avg(abs(refit.score - whole.score)) AS mean_gap
FROM scored refit JOIN scored whole ON whole.market_id.id = refit.market_id.id AND whole.obs_date = refit.obs_date
WHERE whole.varies AND whole.market_id.left_out = '' AND refit.market_id.left_out <> '' GROUP BY 1, 2"""

INDEX_METHOD_GAP = f"""
SELECT market_id, avg(abs(a.score - b.score)) AS mean_gap, max(abs(a.score - b.score)) AS max_gap,
       corr(a.score, b.score) AS correlation
FROM ({COMPOSITE_INDEX}) a JOIN ({EXACT_PCA_INDEX}) b USING (market_id, obs_date)
WHERE a.score IS NOT NULL GROUP BY market_id"""

DIVERGENCE_EPISODES = f"""{MARKET_INDEX_CTES},
warnings AS (
    SELECT market_id, obs_date, pc2, row_number() OVER (PARTITION BY market_id ORDER BY obs_date) AS row_no,
           stddev_pop(pc2) OVER (PARTITION BY market_id) AS usual
    FROM scored QUALIFY usual >= 1e-6 AND abs(pc2) > 2 * usual)
SELECT market_id, min(obs_date) AS start_date, max(obs_date) AS end_date, count(*)::INT AS n_rows, max(abs(pc2)) AS peak
FROM (SELECT *, row_no - row_number() OVER (PARTITION BY market_id ORDER BY obs_date) AS episode FROM warnings)
GROUP BY market_id, episode"""
