"""DuckDB SQL equivalents of the ``scores`` queries, plus the incremental PCA fit shared with other modules.

A 5 x 5 matrix is stored as a flat list of 25 numbers. Repeatedly squaring a symmetric matrix and normalising
its trace to 1 converges to the projector onto its leading eigenvector, so no eigensolver is needed.
"""

from tidegauge.plans.features_sql import Z_SCORES
from tidegauge.plans.panels_sql import PANEL, complete, render_per_feature

_MATRIX_SQUARE_ELEMENT = " + ".join(
    f"a[c // 5 * 5 + {i + 1}] * a[c % 5 * 5 + {i + 1}]" for i in range(5)
)
_ZERO_MATRIX = "[0::DOUBLE FOR c IN range(25)]"


def _projector_sql(matrix: str) -> str:
    squared = f"[({_MATRIX_SQUARE_ELEMENT}) / greatest(list_dot_product(a, a), 1e-300) FOR c IN range(25)]"
    return f"list_reduce([{matrix} FOR turn IN range(25)], lambda a, unused: {squared})"


def _signed_eigenvector_sql(projector: str, eigenvalue: str) -> str:
    magnitudes = f"[sqrt(abs({projector}[c * 6 + 1])) FOR c IN range(5)]"
    pivot = f"(list_position([size >= list_max({magnitudes}) - 1e-9 FOR size IN {magnitudes}], true) - 1)"
    loading = f"{projector}[{pivot} * 5 + i + 1] / list_max({magnitudes})"
    return f"[CASE WHEN {eigenvalue} > 1e-12 * total THEN {loading} ELSE 0 END FOR i IN range(5)]"


def build_index_ctes(panel: str, batch_size: int = 30, pooled: bool = False) -> str:
    """Build the ``models`` and ``scored`` CTEs for a ``WITH RECURSIVE`` clause, with one model per ``market_id``.

    If ``pooled`` is set, the standardised rows of all markets share one model and one min-max scaling range.
    """
    return f"""
standard AS MATERIALIZED (
    SELECT market_id, obs_date, {"0" if pooled else "market_id"} AS model_id, [{render_per_feature("z_{name}")}] AS z,
           count(*) OVER (PARTITION BY model_id) AS n_rows,
           least(row_number() OVER (PARTITION BY model_id ORDER BY obs_date) - 1, n_rows - 2)
               // {batch_size} + 1 AS batch_no
    FROM (SELECT market_id, obs_date, {Z_SCORES} FROM {panel} WINDOW w AS (PARTITION BY market_id))
    QUALIFY n_rows > 1),
batches AS MATERIALIZED (
    SELECT model_id, batch_no, max(m) AS m, list(mean ORDER BY c) FILTER (c < 5) AS mean,
           list(scatter ORDER BY c) AS scatter
    FROM (SELECT model_id, batch_no, c, count(*) AS m, avg(z[c % 5 + 1]) AS mean,
                 count(*) * covar_pop(z[c // 5 + 1], z[c % 5 + 1]) AS scatter
          FROM standard, range(25) cells(c) GROUP BY 1, 2, 3)
    GROUP BY 1, 2),
fold AS (
    SELECT model_id, 0::BIGINT AS batch_no, 0::BIGINT AS n, [0::DOUBLE FOR c IN range(5)] AS mean, 0::DOUBLE AS total,
           {_ZERO_MATRIX} AS p1, 0::DOUBLE AS l1, {_ZERO_MATRIX} AS p2, 0::DOUBLE AS l2
    FROM batches WHERE batch_no = 1
    UNION ALL
    SELECT model_id, batch_no, n, mean, total, p1, l1, p2, list_dot_product(rest, p2) FROM (
        SELECT *, {_projector_sql("rest")} AS p2 FROM (
            SELECT *, [combined[c] - l1 * p1[c] FOR c IN range(1, 26)] AS rest FROM (
                SELECT *, list_dot_product(combined, p1) AS l1 FROM (
                    SELECT *, {_projector_sql("combined")} AS p1 FROM (
                        SELECT model_id, batch_no, n, mean, total + list_sum(gained[1:25:6]) AS total,
                               [l1 * p1[c] + l2 * p2[c] + gained[c] FOR c IN range(1, 26)] AS combined
                        FROM (
                            SELECT b.model_id, b.batch_no, f.n + m AS n, total, l1, p1, l2, p2,
                                   [(f.n * f.mean[i] + m * b.mean[i]) / (f.n + m) FOR i IN range(1, 6)] AS mean,
                                   [scatter[c + 1] + f.n * m / (f.n + m) * (b.mean[c // 5 + 1] - f.mean[c // 5 + 1])
                                        * (b.mean[c % 5 + 1] - f.mean[c % 5 + 1]) FOR c IN range(25)] AS gained
                            FROM fold f JOIN batches b
                                ON b.model_id = f.model_id AND b.batch_no = f.batch_no + 1))))))),
models AS MATERIALIZED (
    SELECT model_id, total > 0 AS varies, l1 / nullif(total, 0) AS w1, l2 / nullif(total, 0) AS w2,
           {_signed_eigenvector_sql("p1", "l1")} AS v1, {_signed_eigenvector_sql("p2", "l2")} AS v2
    FROM fold QUALIFY batch_no = max(batch_no) OVER (PARTITION BY model_id)),
scored AS (
    SELECT *, (raw_index - min(raw_index) OVER w)
           / nullif(max(raw_index) OVER w - min(raw_index) OVER w, 0) * 100 AS score
    FROM (SELECT *, list_dot_product(z, v1) AS pc1, list_dot_product(z, v2) AS pc2, pc1 * w1 + pc2 * w2 AS raw_index
          FROM standard JOIN models USING (model_id))
    WINDOW w AS (PARTITION BY model_id))"""


SINGLE_BATCH_SIZE = 2**62
MARKET_INDEX_CTES = f"WITH RECURSIVE {build_index_ctes(PANEL)}"
_SELECT_SCORES = "SELECT market_id, obs_date, pc1, pc2, raw_index, score FROM scored"

COMPOSITE_INDEX = f"{MARKET_INDEX_CTES} {_SELECT_SCORES}"

EXACT_PCA_INDEX = (
    f"WITH RECURSIVE {build_index_ctes(PANEL, SINGLE_BATCH_SIZE)} {_SELECT_SCORES}"
)

_NON_CONSTANT_PANELS = f"""(
    SELECT * FROM {PANEL} WINDOW w AS (PARTITION BY market_id)
    QUALIFY {render_per_feature("min({name}) OVER w < max({name}) OVER w", " OR ")})"""

POOLED_PCA_INDEX = f"WITH RECURSIVE {build_index_ctes(_NON_CONSTANT_PANELS, SINGLE_BATCH_SIZE, pooled=True)} {_SELECT_SCORES}"

LATEST_READING_REPORT = f"""{MARKET_INDEX_CTES}
SELECT market_id, strftime(obs_date, '%Y-%m-%d') AS date_text, printf('%.2f', score) AS score_text,
       printf('%.2f', pc1) AS pc1_text, printf('%.2f', pc2) AS pc2_text
FROM scored WHERE varies QUALIFY obs_date = max(obs_date) OVER (PARTITION BY market_id)"""

# The five sales series and the five event types are each mapped to the five feature codes by position.
_CODES = "[" + render_per_feature("'{code}'") + "]"

SALES_SERIES = """
SELECT * FROM (
    SELECT 'revenue' AS series, l_shipdate::DATE AS obs_date, sum(l_extendedprice) AS obs_value
    FROM lineitem WHERE isodow(l_shipdate) <= 5 AND isfinite(l_extendedprice) GROUP BY 2
    UNION ALL SELECT 'units', l_shipdate::DATE, sum(l_quantity)
    FROM lineitem WHERE isodow(l_shipdate) <= 5 AND isfinite(l_quantity) GROUP BY 2
    UNION ALL SELECT 'bookings', o_orderdate::DATE + ((10 - isodow(o_orderdate)) % 7)::INT, sum(o_totalprice)
    FROM orders WHERE isfinite(o_totalprice) GROUP BY 2
    UNION ALL SELECT 'order_count', o_orderdate::DATE + ((13 - isodow(o_orderdate)) % 7)::INT, count(*)
    FROM orders GROUP BY 2
    UNION ALL SELECT 'discount', l_shipdate::DATE, avg(l_discount) FROM lineitem WHERE isfinite(l_discount) GROUP BY 2)
WHERE obs_date IS NOT NULL"""

_SALES = f"""(
    SELECT 0 AS market_id, obs_date, obs_value,
           {_CODES}[list_position(['revenue', 'units', 'bookings', 'order_count', 'discount'], series)] AS series
    FROM ({SALES_SERIES}) WHERE obs_date BETWEEN DATE '2000-06-30' AND DATE '2001-06-30')"""

BUSINESS_ACTIVITY_INDEX = f"""
WITH RECURSIVE {build_index_ctes(complete(_SALES))} SELECT obs_date, pc1, pc2, score FROM scored WHERE varies"""

_EVENTS = f"""(
    SELECT user_id AS market_id, ts::DATE AS obs_date, value AS obs_value,
           {_CODES}[list_position(['click', 'error', 'purchase', 'signup', 'view'], event_type)] AS series
    FROM events
    WHERE user_id IS NOT NULL AND isfinite(value) AND ts::DATE BETWEEN DATE '2023-01-30' AND DATE '2024-01-30')"""

EVENT_PANEL_INDEX = f"""
WITH RECURSIVE {build_index_ctes(complete(_EVENTS), batch_size=10)}
SELECT market_id AS user_id, obs_date, pc1, pc2, raw_index, score FROM scored WHERE varies"""
