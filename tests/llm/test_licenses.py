"""Tests for license detection."""

from __future__ import annotations

import random
import re

from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    edited,
    fewest_edits,
    prose,
)
from tests.support import assert_rows_equal, run_duckdb_query, rows
from tidegauge.llm.licenses import (
    BASE_PHRASES_SQL,
    CHUNK_WORDS,
    find_notices,
    license_labels,
    summarise_notices,
)


def test_base_phrases_match_reference_sql_without_python_udfs(
    spark, sample_dir, capsys
):
    labels_df = license_labels(spark, sample_dir)
    labels_df.explain()
    plan = capsys.readouterr().out
    assert plan.count("FileScan") == 1
    assert not re.search("Python|Pandas|Arrow|ExistingRDD", plan)
    assert_rows_equal(
        labels_df.drop("labels", "score"),
        run_duckdb_query(sample_dir, BASE_PHRASES_SQL),
    )


def test_counts_every_occurrence_in_edge_case_rows(spark):
    extra_rows = [
        (1, "CC BY, cc_by\ncc cc-By-SA"),
        (2, f"All Rights Reserved. {LONG_TEXT} GENERAL public license"),
        (3, "w " * (CHUNK_WORDS - 1) + "all rights reserved"),
        (4, "all rights\xa0reserved, cc byé, general publİc license, all rights"),
        (5, "Licensed under the Apache Software License, Version 2.0"),
    ]
    no_match = (0, None, None, "", "", 0.0)
    assert_rows_equal(
        summarise_notices(
            find_notices(documents(spark, EDGE_CASE_ROWS + extra_rows + extra_rows[:1]))
        ),
        [
            *[
                (row[0], n_words, *no_match)
                for row, n_words in zip(
                    EDGE_CASE_ROWS, [0, 0, 0, 1, 150_000, 3, 3, 2, 3, 4, 0]
                )
            ],
            *[(1, 8, 3, 0, 5, "cc-by", "cc-by,cc-by-sa", 1.0)] * 2,
            (2, 150_006, 2, 0, 150_003, "gpl,reserved", "gpl,reserved", 1.0),
            (
                3,
                CHUNK_WORDS + 2,
                1,
                CHUNK_WORDS - 1,
                CHUNK_WORDS - 1,
                "reserved",
                "reserved",
                1.0,
            ),
            (4, 9, *no_match),
            (5, 9, 0, None, None, "", "apache-2.0", 0.875),
        ],
    )
    assert rows(find_notices(documents(spark, []))) == []


def test_matches_edited_notices_only_within_max_edit_distance(spark):
    rng, template = random.Random(1), prose(1, 30)
    texts = [
        " ".join(
            [
                prose(2, rng.choice([0, 2, 9])),
                edited(template, i % 7, rng),
                prose(3, rng.choice([0, 9])),
            ]
        )
        for i in range(300)
    ]
    actual = rows(
        find_notices(documents(spark, enumerate(texts)), [("made-up", template)])
    )
    for text, (_, _, notices) in zip(texts, actual, strict=True):
        edits = fewest_edits(template.split(), text.split())
        assert [notice["similarity"] for notice in notices] == [1 - edits / 30] * (
            edits <= 4
        )
        for notice in notices:
            span = text.split()[notice["first_word"] : notice["last_word"] + 1]
            assert fewest_edits(template.split(), span, anywhere=False) == edits
