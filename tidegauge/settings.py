"""Default settings for the published index and snapshot."""

from datetime import date

# Default reporting date. Jobs never derive it from the system clock.
AS_OF = date(2024, 6, 30)

# Key columns that identify a panel.
MARKET_KEY = ("market_id",)

# Sort columns that order a job's runs from oldest to newest.
RUN_ORDER = ("started_at", "run_id")

# The index features in model order, as series code -> panel column.
FEATURES = {
    "SPREAD": "spread",
    "REPO": "repo",
    "ASSETS": "assets",
    "CLAIMS": "claims",
    "TONE": "tone",
}
FEATURE_COLUMNS = tuple(FEATURES.values())

# Series that the index job requests from the provider. Tone is computed from news instead.
INDEX_SERIES = ("SPREAD", "REPO", "ASSETS", "CLAIMS")
TONE = "TONE"

# The index keeps two principal components and updates them every thirty rows.
N_COMPONENTS = 2
BATCH_SIZE = 30

# Rolling window size (one year of trading days) for statistics that must avoid look-ahead bias.
ROLLING_ROWS = 252

# Days of history that each job requests from the provider.
SNAPSHOT_DAYS = 3653
INDEX_DAYS = 365

# Prefix that identifies economic news themes.
ECONOMIC_PREFIX = "ECON_"
