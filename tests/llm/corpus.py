"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random
import unicodedata
from collections.abc import Iterable
from itertools import groupby
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import make_arrow_table, make_df
from tidegauge.llm.tables import SCHEMAS

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = "key KEY2 _key count size score hash leaks rank label row kept origin digest _salt words shard a.b".split()


def prose(seed: int, n_words: int, alphabet: str = "abdeiklmnorstu") -> str:
    """Generate random words. Texts from different seeds have no passages in common."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(n_words)
    )


LONG_TEXT = prose(-1, 150_000)

# Null, empty, blank and very long texts, duplicate rows, an id with two texts, and null ids.
EDGE_CASE_ROWS = [
    (-1, None),
    (-2, ""),
    (-3, " \t\n"),
    (-4, "?! \0 😀"),
    (-5, LONG_TEXT),
    (-6, "said twice over"),
    (-6, "said twice over"),
    (-7, "one id"),
    (-7, "has two texts"),
    (None, "no id at all"),
    (None, None),
]


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *[F.lit(name).alias(name) for name in CONFLICTING_COLUMNS])


def documents(spark, records: Iterable[tuple], extra_schema: str = "") -> DataFrame:
    """Build a multi-partition DataFrame of ids and texts, with extra columns to expose name collisions."""
    return add_conflicting_columns(
        make_df(spark, f"doc_id BIGINT, text STRING{extra_schema}", records).coalesce(3)
    )


def reference_split_words(text: str | None) -> list[str]:
    runs = groupby(
        (text or "").casefold(), lambda char: unicodedata.category(char)[0] in "LMN"
    )
    return ["".join(run) for is_word, run in runs if is_word]


def fewest_edits(pattern: list[str], text: list[str], anywhere: bool = True) -> int:
    """Compute the Levenshtein distance from ``pattern`` to ``text`` by dynamic programming.

    If ``anywhere`` is true, use the best-matching span of ``text`` instead of the whole text.
    """
    row = [0] * (len(text) + 1) if anywhere else list(range(len(text) + 1))
    for pattern_word in pattern:
        prev_row, row = row, [row[0] + 1]
        for i, word in enumerate(text):
            row.append(
                min(
                    prev_row[i] + (word != pattern_word),
                    prev_row[i + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row) if anywhere else row[-1]


def edited(text: str, n_edits: int, rng: random.Random) -> str:
    """Apply ``n_edits`` random word substitutions, insertions or deletions to ``text``."""
    words = text.split()
    for _ in range(n_edits):
        pos, (n_removed, n_added) = rng.randrange(len(words)), rng.choice(
            [(1, 1), (0, 1), (1, 0)]
        )
        words[pos : pos + n_removed] = [f"x{rng.randrange(10**9)}"] * n_added
    return " ".join(words)


def write_corpus(output_dir: Path, **tables: Iterable[tuple]) -> str:
    for name, records in tables.items():
        pq.write_table(
            make_arrow_table(SCHEMAS[name], records), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
