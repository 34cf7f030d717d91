"""DuckDB reference queries for the ``cross_market`` jobs expressible in SQL, using all-pairs self-joins."""

from tidegauge.plans.panels_sql import DAILY_MAX_OBS, YEAR_FILTER
from tidegauge.plans.scores_sql import MARKET_INDEX_CTES

BLOC_SCORE_RANKING = f"""{MARKET_INDEX_CTES},
members AS (
    SELECT bloc_id, market_id, obs_date, score, CASE WHEN isfinite(weight) AND weight > 0 THEN weight END AS weight
    FROM scored JOIN markets USING (market_id) WHERE varies)
SELECT bloc_id, a.market_id, obs_date, a.score, (1 + count(*) FILTER (b.score > a.score + 1e-6))::INT AS bloc_rank,
       sum(b.score * b.weight) / sum(b.weight) AS bloc_score
FROM members a JOIN members b USING (bloc_id, obs_date) GROUP BY 1, 2, 3, 4"""

COMOVEMENT_CLUSTERS = f"""
WITH RECURSIVE spreads AS (SELECT * FROM {DAILY_MAX_OBS} JOIN markets USING (market_id) WHERE series = 'SPREAD' AND {YEAR_FILTER}),
links AS MATERIALIZED (
    SELECT a.market_id, b.market_id AS other FROM spreads a JOIN spreads b USING (bloc_id, obs_date)
    WHERE a.market_id <> b.market_id GROUP BY 1, 2
    HAVING count(*) >= 60 AND min(a.obs_value) < max(a.obs_value) AND min(b.obs_value) < max(b.obs_value)
       AND corr(a.obs_value, b.obs_value) >= 0.8),
reach AS (
    SELECT market_id, market_id AS other FROM markets
    UNION
    SELECT r.market_id, l.other FROM reach r JOIN links l ON l.market_id = r.other)
SELECT market_id, min(other) AS cluster_id, count(*)::INT AS cluster_size,
       (SELECT count(*)::INT FROM links l WHERE l.market_id = reach.market_id) AS n_links
FROM reach GROUP BY market_id"""
