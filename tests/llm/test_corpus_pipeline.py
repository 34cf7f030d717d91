"""Tests that each corpus pipeline stage removes exactly the bad documents seeded for it."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    prose,
    add_conflicting_columns,
    write_corpus,
)
from tests.support import make_df, rows
from tidegauge.llm.tables import SCHEMAS, read_table
from tidegauge.sinks.folders import materialize

CLEAN_TEXTS = [prose(doc_id, 100) for doc_id in range(60)]
BENCHMARK_ITEM = prose(500, 20)
# Deliberately corrupted, duplicated and contaminated texts, keyed by the stage that must remove them.
BAD_DOCS_BY_STAGE = {
    "quality": {100 + i: prose(100 + i, 100).replace(" ", "$$$ ") for i in range(30)},
    "exact_dedup": {200: CLEAN_TEXTS[0], 201: CLEAN_TEXTS[1].replace(" ", "", 3)},
    "near_dedup": {
        300: f"{CLEAN_TEXTS[2]} more",
        301: f"{CLEAN_TEXTS[2]} and more",
        302: CLEAN_TEXTS[3][20:],
    },
    "decontamination": {
        400: f"{prose(400, 90)} {BENCHMARK_ITEM}",
        401: f"{BENCHMARK_ITEM.replace(' ', ' so ', 2)} {prose(401, 90)}",
    },
}


def write_seeded_corpus(output_dir) -> str:
    texts = dict(enumerate(CLEAN_TEXTS)) | {
        doc_id: text
        for bad_docs in BAD_DOCS_BY_STAGE.values()
        for doc_id, text in bad_docs.items()
    }
    return write_corpus(
        output_dir,
        documents=[
            (doc_id, text, "xx", f"s{doc_id % 3}", len(text))
            for doc_id, text in texts.items()
        ],
        labels=[
            (doc_id, int(doc_id < 100), 0) for doc_id in [*range(40), *range(100, 125)]
        ],
        benchmark=[(1, BENCHMARK_ITEM)],
    )


def test_each_stage_removes_only_its_seeded_documents(spark, tmp_path):
    data_dir = write_seeded_corpus(tmp_path)
    docs = read_table(spark, data_dir, "documents")
    *filter_stages, (_, mix_stage) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        input_rows, docs = rows(docs), materialize(stage(spark, docs, data_dir))
        assert rows(docs) == [
            row for row in input_rows if row[0] not in BAD_DOCS_BY_STAGE[name]
        ]
    assert rows(mix_stage(spark, docs, data_dir).groupBy("source").count()) == [
        ("s0", 10),
        ("s1", 20),
        ("s2", 30),
    ]


def test_each_stage_handles_edge_case_rows_and_conflicting_columns(spark, tmp_path):
    data_dir = write_seeded_corpus(tmp_path)
    docs = add_conflicting_columns(
        make_df(
            spark,
            SCHEMAS["documents"],
            [(*row, None, None, None) for row in EDGE_CASE_ROWS],
        )
    )
    expected_ids = {
        "quality": [row[0] for row in EDGE_CASE_ROWS],
        "exact_dedup": [-3, -4, -5, -6, -7, -7, None],
        "near_dedup": [-3, -4, -5, -6, -7, -7, None, None],
        "decontamination": [row[0] for row in EDGE_CASE_ROWS],
        "mixing": [-4, -5, -6, -6, -7, -7, None],
    }
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, data_dir).toArrow()
        assert set(result.column_names) - set(CONFLICTING_COLUMNS) - {
            "position",
            "epoch",
        } == set(docs.columns[:5])
        assert rows(result.select(["doc_id", "key"])) == rows(
            (doc_id, "key") for doc_id in expected_ids[name]
        )


def test_empty_corpus_returns_empty_mix(spark, tmp_path):
    assert (
        rows(
            corpus_pipeline.run(
                spark, write_corpus(tmp_path, documents=[], labels=[], benchmark=[])
            )
        )
        == []
    )
