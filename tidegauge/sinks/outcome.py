"""Result type and exit codes for publishing jobs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

SUCCESS, FAILURE, PARTIAL = 0, 1, 3


@dataclass(frozen=True)
class Outcome:
    """Markets whose output is up to date, and failed markets, which keep any previous output."""

    published: DataFrame
    failed: DataFrame

    def exit_code(self) -> int:
        """Return ``SUCCESS`` if all markets are up to date, ``FAILURE`` if none are, otherwise ``PARTIAL``."""
        if self.published.isEmpty():
            return FAILURE
        return SUCCESS if self.failed.isEmpty() else PARTIAL
