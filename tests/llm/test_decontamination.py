"""Tests for benchmark decontamination, validated against a reference edit-distance implementation."""

from __future__ import annotations

import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    edited,
    fewest_edits,
    prose,
    add_conflicting_columns,
)
from tests.support import run_duckdb_query, make_df, rows
from tidegauge.llm import decontamination
from tidegauge.llm.decontamination import (
    benchmark_leaks,
    find_best_match,
    drop_contaminated,
    cgk_embed,
    find_leaks,
)
from tidegauge.llm.tables import SCHEMAS
from tidegauge.sinks.folders import IterationMaterializer


def benchmark(spark, items):
    return add_conflicting_columns(make_df(spark, SCHEMAS["benchmark"], items))


@settings(deadline=None)
@given(st.text("abc", min_size=1, max_size=70), st.text("abcd", max_size=90))
def test_bit_parallel_edit_distance_matches_reference(pattern, text):
    assert find_best_match([*pattern], [*text])[0] == fewest_edits([*pattern], [*text])


def test_cgk_embedding_realigns_after_deletion():
    word_hashes = np.random.default_rng(0).integers(1, 2**64, 201, np.uint64)
    embeddings = cgk_embed(
        np.array([word_hashes[:-1], np.delete(word_hashes, 3)]), range(200)
    )
    assert np.median((embeddings[:, :, 0] != embeddings[:, :, 1]).mean(axis=0)) < 0.05


def test_edited_items_meet_target_recall_without_false_positives(spark):
    rng = random.Random(1)
    items = [prose(size, size) for size in (4, 5, 9, 10, 15, 20, 33, 45, 60, 64)]
    records, expected = [], {}
    for doc_id in range(2000):
        item = items[doc_id % len(items)].split()
        max_edits = len(item) // 5
        edited_item = edited(" ".join(item), max_edits + (doc_id >= 1500), rng)
        records.append(
            (
                doc_id,
                " ".join(
                    [
                        prose(100 + doc_id, rng.choice([0, 30])),
                        edited_item,
                        prose(99, doc_id % 3),
                    ]
                ),
            )
        )
        if (edits := fewest_edits(item, records[-1][1].split())) <= max_edits:
            expected[doc_id] = edits
    leaks_df = find_leaks(documents(spark, records), benchmark(spark, enumerate(items)))
    leaks_by_doc = dict(rows(leaks_df.filter("size(leaks) > 0")))
    assert leaks_by_doc.keys() <= expected.keys()
    assert len(leaks_by_doc) >= 0.99 * len(expected)
    for doc_id, leaks in leaks_by_doc.items():
        (leak,) = leaks
        span = records[doc_id][1].split()[leak["first_word"] : leak["last_word"] + 1]
        assert (
            leak["edits"]
            == expected[doc_id]
            == fewest_edits(items[leak["item_id"]].split(), span, anywhere=False)
        )


def test_handles_edge_case_documents_and_items_across_shards(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "SHARD_BYTES", 600)
    item, long_item = prose(7, 20), prose(8, 150)
    items = [
        (1, item),
        (1, item),
        (2, long_item),
        (None, "Maß für Maß, süß"),
        (3, None),
        (4, "one id"),
        (5, "la " * 9),
    ]
    extra_rows = [
        (1, f"{LONG_TEXT} {item.upper().replace(' ', '!!  ')}"),
        (2, " ".join(long_item.split()[45:105])),
        (3, "MASS FÜR MASS SÜSS"),
        (4, item[: len(item) // 2]),
        (5, item[len(item) // 2 :]),
        (6, f"{item} {item}"),
        (7, "la " * 9),
    ]
    docs = documents(spark, EDGE_CASE_ROWS + extra_rows)
    actual = rows(find_leaks(docs, benchmark(spark, items)))
    assert len(actual) == len(EDGE_CASE_ROWS + extra_rows)
    assert [(doc_id, *leak.values()) for doc_id, leaks in actual for leak in leaks] == [
        (1, 1, 0, 20, 150_000, 150_019, 0),
        (2, 2, 50, 50, 5, 54, 0),
        (3, None, 0, 4, 0, 3, 0),
        (6, 1, 0, 20, 0, 19, 0),
        (6, 1, 0, 20, 20, 39, 0),
        (7, 5, 0, 9, 0, 8, 0),
    ]
    clean_rows = rows(
        (*row, *CONFLICTING_COLUMNS) for row in EDGE_CASE_ROWS + extra_rows[3:5]
    )
    assert rows(drop_contaminated(docs, benchmark(spark, items))) == clean_rows


def test_sharded_index_matches_single_index_without_materializing_text(
    spark, monkeypatch
):
    items = [(item_id, prose(200 + item_id, 12)) for item_id in range(8)]
    all_items_text = " ".join(text for _, text in items)
    records = [
        *items,
        (8, all_items_text),
        (8, all_items_text),
        (None, all_items_text),
        (8, prose(9, 40)),
        (None, None),
    ]
    docs = documents(spark, records)
    expected = rows(find_leaks(docs, benchmark(spark, items)))
    original_advance = IterationMaterializer.advance
    materialized_columns = []

    def spy_advance(materializer, df):
        materialized_columns.append(df.columns)
        return original_advance(materializer, df)

    monkeypatch.setattr(IterationMaterializer, "advance", spy_advance)
    monkeypatch.setattr(decontamination, "SHARD_BYTES", 250)
    assert rows(find_leaks(docs, benchmark(spark, items))) == expected
    assert materialized_columns == [["key", "leak"]] * 2
    assert rows(
        drop_contaminated(docs, benchmark(spark, items)).select("doc_id", "text")
    ) == rows(records[-2:])


def test_empty_benchmark_returns_no_leaks(spark):
    assert rows(
        find_leaks(documents(spark, [(1, "some text")]), benchmark(spark, []))
    ) == [(1, [])]


def test_sample_data_leaks_match_substring_search(spark, sample_dir):
    reference_sql = "SELECT DISTINCT doc_id FROM documents d JOIN benchmark b ON contains(lower(d.text), lower(b.text))"
    contaminated_df = (
        benchmark_leaks(spark, sample_dir).filter("contaminated").select("doc_id")
    )
    assert (
        rows(contaminated_df) == rows(run_duckdb_query(sample_dir, reference_sql)) != []
    )
