"""Tests for the Jaccard similarity join, checked against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    edited,
    prose,
    reference_split_words,
)
from tests.support import run_duckdb_query, rows
from tidegauge.llm import near_dedup
from tidegauge.llm.near_dedup import (
    LshForestConfig,
    drop_near_duplicates,
    jaccard_join,
    near_duplicates,
)


def brute_force_jaccard_join(records: list[tuple]) -> list[tuple]:
    tokenized = [
        (doc_id, reference_split_words(text) or [(text or "").strip()])
        for doc_id, text in records
        if doc_id is not None
    ]
    shingle_sets = [
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        for _, words in tokenized
    ]
    clusters = {doc_id: {doc_id} for doc_id, _ in tokenized}
    match_counts = [0] * len(tokenized)
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if min(len(a), len(b)) / max(len(a), len(b)) >= 0.8 and 9 * len(a & b) >= 4 * (
            len(a) + len(b)
        ):
            match_counts[i], match_counts[j] = match_counts[i] + 1, match_counts[j] + 1
            merged = clusters[tokenized[i][0]] | clusters[tokenized[j][0]]
            clusters.update(dict.fromkeys(merged, merged))
    results = [
        (doc_id, min(clusters[doc_id]), count)
        for (doc_id, _), count in zip(tokenized, match_counts)
    ]
    return rows(results + [(None, None, 0)] * (len(records) - len(tokenized)))


def test_matches_brute_force_on_sample_documents(spark, sample_dir):
    records = rows(run_duckdb_query(sample_dir, "SELECT doc_id, text FROM documents"))
    assert rows(near_duplicates(spark, sample_dir)) == brute_force_jaccard_join(records)


@pytest.mark.usefixtures("without_broadcasts")
def test_handles_large_clusters_transitive_matches_threshold_and_edge_cases(
    spark, monkeypatch
):
    monkeypatch.setattr(near_dedup, "BLOCK_LEAVES", 16)
    rng = random.Random(1)
    chain_words = prose(2, 400).split()
    short_words = prose(3, 14).split()
    texts = [
        *[edited(prose(1, 200), rng.randrange(5), rng) for _ in range(120)],
        *[" ".join(chain_words[start : start + 104]) for start in range(0, 120, 10)],
        *[" ".join(short_words[:length]) for length in (14, 12, 10)],
        *[prose(4, 60) + " " + prose(10 + i, 12) for i in range(40)],
        *[prose(5, 30), prose(5, 30).upper().replace(" ", ", ")] * 150,
        prose(5, 31),
        edited(LONG_TEXT, 500, rng),
        "!!",
    ]
    records = [*enumerate(texts), *EDGE_CASE_ROWS]
    actual = rows(jaccard_join(documents(spark, records)))
    assert actual == brute_force_jaccard_join(records)
    assert {(132, 132, 1), (133, 132, 1), (134, 134, 0), (131, 120, 1)} <= set(actual)


def test_overlapping_clusters_count_each_match_exactly_once(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_LEAVES", 8)
    rng = random.Random(2)
    words = prose(6, 400).split()
    # Clusters around three base texts: the first two just meet the similarity threshold, the third does not.
    base_texts = [" ".join(words[start : start + 200]) for start in (0, 18, 50)]
    records = [
        *enumerate(
            edited(base_text, rng.randrange(6), rng) for base_text in base_texts * 70
        )
    ]
    docs_df = documents(spark, records)
    expected = brute_force_jaccard_join(records)
    assert rows(jaccard_join(docs_df)) == expected
    assert rows(drop_near_duplicates(docs_df).select("doc_id")) == sorted(
        {row[1:2] for row in expected}
    )


@pytest.fixture
def tiles(monkeypatch) -> list[int]:
    """Record the number of tiles passed to each ``_search`` call."""
    original_search = near_dedup._search
    tile_counts = []

    def search_spy(tries, *args):
        tile_counts.append(tries.count())
        return original_search(tries, *args)

    monkeypatch.setattr(near_dedup, "_search", search_spy)
    return tile_counts


def test_dense_cluster_is_matched_without_searching_tiles(spark, tiles):
    text = prose(7, 80)
    docs_df = documents(spark, [(doc_id, f"{text} {doc_id}") for doc_id in range(3000)])
    assert rows(jaccard_join(docs_df)) == [(doc_id, 0, 2999) for doc_id in range(3000)]
    assert tiles == [0]


def fill_template(template: str, doc_id: int, n_words: int) -> str:
    """Append ``n_words`` words unique to ``doc_id`` to the template."""
    return " ".join([template, *(f"n{doc_id}w{i}" for i in range(n_words))])


def test_templated_documents_are_resolved_without_searching_tiles(
    spark, monkeypatch, tiles
):
    monkeypatch.setattr(near_dedup, "BLOCK_LEAVES", 8)
    # Pairwise Jaccard similarity within the three groups is 0.83, 0.71 and 0.62.
    groups = [(prose(20, 104), 10), (prose(21, 104), 20), (prose(22, 104), 30)]
    records = [
        (n, fill_template(groups[n % 3][0], n, groups[n % 3][1])) for n in range(4500)
    ]
    expected = [(n, n, 0) if n % 3 else (n, 0, 1499) for n in range(4500)]
    assert rows(jaccard_join(documents(spark, records))) == expected
    assert tiles == [0]


def test_template_outliers_still_match_other_documents(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_LEAVES", 8)
    # With 80 shared shingles, two texts match if they have at most 20 unique words in total.
    template = prose(23, 84)
    texts = [fill_template(template, doc_id, doc_id % 40) for doc_id in range(160)]
    texts += [fill_template(template, doc_id, 44) for doc_id in (39, 79)]
    texts += [" ".join(texts[doc_id].split()[22:]) for doc_id in (37, 38, 77, 78)]
    records = [*enumerate(texts)]
    docs_df = documents(spark, records)
    expected = brute_force_jaccard_join(records)
    assert rows(jaccard_join(docs_df)) == expected
    assert {(20, 0, 4), (21, 21, 0), (38, 38, 1), (39, 39, 1)} <= set(expected)
    assert rows(drop_near_duplicates(docs_df).select("doc_id")) == sorted(
        {row[1:2] for row in expected}
    )


def test_prefix_depth_adapts_to_similarity_histogram():
    def get_depth(similarity_pct: int, n_matches: int) -> int:
        return LshForestConfig().depth_for(
            np.bincount([similarity_pct], [n_matches], 101)
        )

    assert [
        get_depth(similarity_pct, 10**6) for similarity_pct in (99, 85, 83, 80)
    ] == [8, 7, 6, 5]
    assert get_depth(99, 1) == LshForestConfig().least_depth == 5
    with pytest.raises(ValueError, match="cannot reach"):
        LshForestConfig(trees=2).depth_for(np.zeros(101))
