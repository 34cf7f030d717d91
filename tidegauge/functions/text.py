"""String helpers for theme matching, secret redaction and identifier quoting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

THEME_SEPARATOR = ";"


def has_theme(themes: Column, prefix: str) -> Column:
    """Check whether any theme starts with ``prefix``. Both predicates can be pushed down to a Parquet scan."""
    return themes.startswith(prefix) | themes.contains(THEME_SEPARATOR + prefix)


def matching_themes(themes: Column, prefix: str) -> Column:
    """Return the distinct themes in the list that start with ``prefix``."""
    return F.array_distinct(
        F.filter(
            F.split(themes, THEME_SEPARATOR), lambda theme: theme.startswith(prefix)
        )
    )


def redact_api_key(text: Column | str) -> Column:
    """Replace the value of every ``api_key=`` parameter with ``***``."""
    return F.regexp_replace(text, r"api_key=[^&\s]*", "api_key=***")


def quoted(name: str) -> str:
    """Backtick-quote a column name for use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"
