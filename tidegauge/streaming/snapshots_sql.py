"""DuckDB SQL equivalent of the final listing produced by the ``snapshots`` streaming job."""

from tidegauge.plans.snapshots_sql import PUBLISH_CHECK_CTES

STREAM_SNAPSHOT_GATE = f"WITH {PUBLISH_CHECK_CTES} SELECT market_id, run_id, completed_at, n_points FROM visible"
