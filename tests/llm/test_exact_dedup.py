"""Tests for exact deduplication."""

from __future__ import annotations

from hashlib import sha256

import pytest

from tests.llm.corpus import CONFLICTING_COLUMNS, EDGE_CASE_ROWS, documents
from tests.support import assert_rows_equal, run_duckdb_query, rows
from tidegauge.llm.exact_dedup import (
    EXACT_DUPLICATES_SQL,
    drop_exact_duplicates,
    exact_duplicates,
    find_exact_duplicates,
)


def test_sample_data_duplicates_match_reference_sql(spark, sample_dir):
    assert_rows_equal(
        exact_duplicates(spark, sample_dir),
        run_duckdb_query(sample_dir, EXACT_DUPLICATES_SQL),
    )


def test_handles_edge_case_rows_and_ties(spark):
    extra_rows = [
        (1, "é b"),
        (2, "é\x0b\r b"),
        (3, " é b "),
        (None, "é\n\n\nb"),
        (4, "é\xa0b"),
        (5, "É b"),
    ]
    actual = rows(
        find_exact_duplicates(
            documents(spark, EDGE_CASE_ROWS + extra_rows), prefer_longest=True
        )
    )
    assert [row[:4] for row in actual] == rows(
        [
            *[(doc_id, -3, 4, doc_id == -3) for doc_id in (-1, -2, -3, None)],
            *[(doc_id, doc_id, 1, True) for doc_id in (-4, -5, -7, -7, None, 4, 5)],
            *[(-6, -6, 2, is_kept) for is_kept in (True, False)],
            *[(doc_id, 2, 4, doc_id == 2) for doc_id in (1, 2, 3, None)],
        ]
    )
    assert {row[4] for row in actual if row[1] == 2} == {
        sha256("éb".encode()).hexdigest()
    }


def test_resolves_hash_collisions_with_skewed_keys(spark):
    records = [(doc_id, f"text {min(doc_id // 2, 999)}") for doc_id in range(3000)]
    expected = [
        (n, min(n // 2, 999) * 2, 2 if n < 1998 else 1002, n % 2 == 0 and n < 2000)
        for n in range(3000)
    ]
    assert (
        rows(
            find_exact_duplicates(documents(spark, records), hash_bytes=1).drop(
                "text_sha256"
            )
        )
        == expected
    )


@pytest.mark.parametrize(("broadcast_keys", "n_copies"), [(0, 0), (100, 50)])
def test_deduplication_keeps_one_unchanged_row_per_group(
    spark, monkeypatch, broadcast_keys, n_copies
):
    monkeypatch.setattr("tidegauge.llm.rows.BROADCAST_KEYS", broadcast_keys)
    docs = documents(
        spark, EDGE_CASE_ROWS + [(doc_id, "one id") for doc_id in range(n_copies)]
    )
    expected = [row for row in set(EDGE_CASE_ROWS) if row[1] and row[0] != -3] + [
        (-3, " \t\n")
    ]
    assert rows(drop_exact_duplicates(docs)) == rows(
        (*row, *CONFLICTING_COLUMNS) for row in expected
    )
