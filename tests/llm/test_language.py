"""Tests for language identification, validated against reference n-gram profiles built with ``Counter``."""

from __future__ import annotations

from collections import Counter
from itertools import groupby

from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose
from tests.support import assert_rows_equal, run_duckdb_query, rows
from tidegauge.llm.language import document_languages, fit_profiles, identify_language

ALPHABETS = {"aa": "abdeiklm", "bb": "abdeéñßz", "zz": "語言文字漢𠀀"}


def build_reference_profile(texts: list[str | None], size: int) -> list[str]:
    runs = (
        run
        for text in texts
        for is_word, run in groupby((text or "").lower(), str.isalpha)
        if is_word
    )
    words = [f" {''.join(run)} " for run in runs]
    counts = Counter(
        word[i : i + n]
        for word in words
        for n in (1, 2, 3)
        for i in range(len(word) - n + 1)
    )
    return sorted(counts.keys() - {" "}, key=lambda ngram: (-counts[ngram], ngram))[
        :size
    ]


def test_distances_match_reference_out_of_place_measure(spark):
    training_rows = [
        (n, prose(n, 80, alphabet).title(), lang)
        for lang, alphabet in ALPHABETS.items()
        for n in range(9)
    ]
    training_rows += [
        (1, None, "aa"),
        (2, prose(0, 500), None),
        (3, "123", "no letters"),
    ]
    reference_profiles = {
        lang: build_reference_profile(
            [text for _, text, label in training_rows if label == lang], 200
        )
        for lang in ALPHABETS
    }
    texts = [
        prose(size, size, alphabet)
        for alphabet in ALPHABETS.values()
        for size in (1, 5, 90)
    ]
    records = [*enumerate(texts), *EDGE_CASE_ROWS, (99, "ждь")]

    def predict_language(text: str | None) -> tuple:
        if not (ngrams := build_reference_profile([text], 50)):
            return "und", 0.0, None
        (best_distance, lang), (second_distance, _), _ = sorted(
            (
                sum(
                    abs(rank - profile.index(ngram)) if ngram in profile else 200
                    for rank, ngram in enumerate(ngrams)
                ),
                lang,
            )
            for lang, profile in reference_profiles.items()
        )
        return lang, 1 - best_distance / second_distance, best_distance

    profiles = fit_profiles(documents(spark, training_rows, ", lang STRING"), size=200)
    actual = rows(identify_language(documents(spark, records), profiles, size=50))
    assert_rows_equal(
        actual, [(doc_id, *predict_language(text)) for doc_id, text in records]
    )
    assert (99, "aa", 0.0, 2000) in actual


def test_language_is_undetermined_without_training_data(spark):
    profiles = fit_profiles(documents(spark, [], ", lang STRING"))
    assert rows(
        identify_language(documents(spark, [(1, "text")]), profiles).drop("distance")
    ) == [(1, "und", 0.0)]
    assert rows(identify_language(documents(spark, []), profiles)) == []


def test_held_out_accuracy_meets_threshold(spark, sample_dir):
    predictions = (
        document_languages(spark, sample_dir)
        .toPandas()
        .merge(run_duckdb_query(sample_dir, "FROM documents").to_pandas())
    )
    held_out = predictions[predictions["held_out"]]
    assert (held_out["lang_pred"] == held_out["lang"]).mean() >= 0.98
    assert predictions["score"].between(0, 1).all()
