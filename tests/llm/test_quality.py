"""Tests for the quality classifier."""

from __future__ import annotations

import zlib

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    prose,
    add_conflicting_columns,
    write_corpus,
)
from tests.support import assert_rows_equal, run_duckdb_query, make_df, rows
from tidegauge.llm.quality import (
    fit_quality_model,
    latent_vectors,
    quality_scores,
    score_quality,
    fit_model_from_stored_labels,
)
from tidegauge.llm.tables import SCHEMAS

# Every third text is deliberately corrupted.
TEXTS = [
    prose(doc_id, 60).replace(" ", "$$$ " if doc_id % 3 == 0 else " ")
    for doc_id in range(120)
]
LABELS = [(doc_id, int(doc_id % 3 > 0), 0) for doc_id in range(90)]


def test_predicts_held_out_labels(spark, sample_dir):
    scores_pdf = quality_scores(spark, sample_dir).toPandas()
    held_out_pdf = scores_pdf[scores_pdf["held_out"]].merge(
        run_duckdb_query(sample_dir, "SELECT * FROM labels").to_pandas()
    )
    assert len(scores_pdf) == 1000
    assert (held_out_pdf["predicted"] == held_out_pdf["quality"]).mean() >= 0.97
    assert held_out_pdf.loc[held_out_pdf["quality"] == 1, "predicted"].all()


def test_scores_match_exact_weighted_knn(spark):
    records = [*enumerate(TEXTS), *EDGE_CASE_ROWS]
    edge_case_labels = [
        (1, 0, None),
        (None, 1, 0),
        (2, None, 0),
        (4, 7, 0),
        (999, 0, 0),
        (-1, 1, 0),
        (-6, 1, 0),
        (-7, 1, 0),
    ]
    docs_df = documents(spark, records)
    labels_df = add_conflicting_columns(
        make_df(spark, SCHEMAS["labels"], LABELS + edge_case_labels)
    )
    model = fit_quality_model(docs_df, labels_df, neighbours=7)
    assert sorted(model.labels) == [0] * 30 + [0.5] + [1] * 62

    def compute_knn_score(text: str | None) -> float:
        similarities = model.examples @ latent_vectors(model, [text or ""])[0]
        nearest = np.argsort(-similarities)[:7]
        return (
            np.average(model.labels[nearest], weights=similarities[nearest])
            if text
            else model.labels.mean()
        )

    scores = rows(score_quality(docs_df, model))
    assert_rows_equal(
        scores, [(doc_id, compute_knn_score(text)) for doc_id, text in records]
    )
    assert [score >= 0.3 for doc_id, score in scores if doc_id in range(90, 120)] == [
        False,
        True,
        True,
    ] * 10
    assert len(fit_quality_model(docs_df, labels_df, max_examples=20).labels) == 20


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    docs = [(doc_id, text, None, None, None) for doc_id, text in enumerate(TEXTS)]
    labels = [
        (doc_id, int(zlib.crc32(b"%d" % doc_id) % 5 > 0), 0) for doc_id in range(120)
    ]
    assert set(
        fit_model_from_stored_labels(
            spark, write_corpus(tmp_path, documents=docs, labels=labels)
        ).labels
    ) == {1}


@pytest.mark.parametrize(
    ("labels", "score"), [([], 1.0), ([(1, 0, 0), (2, 1, 0), (3, 1, 0)], 2 / 3)]
)
def test_score_defaults_to_one_without_labels_and_averages_tied_neighbours(
    spark, labels, score
):
    docs_df = documents(spark, [(doc_id, TEXTS[1]) for doc_id in (1, 2, 3)])
    model = fit_quality_model(
        docs_df, make_df(spark, SCHEMAS["labels"], labels), neighbours=1
    )
    assert_rows_equal(
        score_quality(docs_df, model), [(doc_id, score) for doc_id in (1, 2, 3)]
    )
