"""In-memory NumPy reference implementation of the index, used to validate the Spark jobs."""

from __future__ import annotations

import numpy as np
import pandas as pd

from tests.support import run_duckdb_query
from tidegauge.plans.panels_sql import PANEL
from tidegauge.settings import FEATURE_COLUMNS


def standardise(x: np.ndarray) -> np.ndarray:
    x = x - x[0]
    return (x - x.mean(axis=0)) / np.where(np.ptp(x, axis=0) > 0, x.std(axis=0), 1)


def fit_incremental_pca(
    z: np.ndarray, batch_size: int | None = 30, k: int = 2
) -> tuple[np.ndarray, np.ndarray]:
    """Return components and explained variance ratios using the published method: one stacked SVD per batch."""
    split_indices = (
        [i for i in range(batch_size, len(z), batch_size) if len(z) - i >= k]
        if batch_size
        else []
    )
    seen_rows, scaled_components = z[:0], z[:0]
    for batch in np.split(z, split_indices):
        blocks = [scaled_components, batch - batch.mean(axis=0)]
        if len(seen_rows):
            weight = np.sqrt(
                len(seen_rows) * len(batch) / (len(seen_rows) + len(batch))
            )
            blocks.append(weight * (seen_rows.mean(axis=0) - batch.mean(axis=0)))
        _, singular_values, components = np.linalg.svd(
            np.vstack(blocks), full_matrices=False
        )
        seen_rows = np.vstack([seen_rows, batch])
        scaled_components = singular_values[:k, None] * components[:k]
    signs = [
        np.sign(v[np.flatnonzero(np.abs(v) >= np.abs(v).max() - 1e-9)[0]])
        for v in components[:k]
    ]
    return (
        components[:k] * np.array(signs)[:, None],
        singular_values[:k] ** 2 / (z**2).sum(),
    )


def compute_reference_index(
    x: np.ndarray, batch_size: int | None = 30, k: int = 2
) -> np.ndarray:
    """Return a matrix whose columns are the ``k`` projections, the raw index and the 0-100 score."""
    z = standardise(x)
    components, variance_ratios = fit_incremental_pca(z, batch_size, k)
    raw_index = z @ components.T @ variance_ratios
    return np.column_stack(
        [
            z @ components.T,
            raw_index,
            (raw_index - raw_index.min()) / np.ptp(raw_index) * 100,
        ]
    )


def load_panels(
    data_dir: str, panel_sql: str = PANEL
) -> dict[int, tuple[list, np.ndarray]]:
    """Return the dates and feature matrix for each market."""
    panel_pdf = run_duckdb_query(
        data_dir, f"SELECT * FROM {panel_sql} ORDER BY obs_date"
    ).to_pandas()
    return {
        market: (list(group.obs_date), group[list(FEATURE_COLUMNS)].to_numpy())
        for market, group in panel_pdf.groupby("market_id")
    }


def load_standardised_rows(data_dir: str) -> pd.DataFrame:
    """Return standardised rows, indexed by market and date, for markets with a non-constant feature."""
    standardised_by_market = {
        market: pd.DataFrame(standardise(x), dates)
        for market, (dates, x) in load_panels(data_dir).items()
        if np.ptp(x, axis=0).any()
    }
    return pd.concat(standardised_by_market, names=["market_id", "obs_date"])
