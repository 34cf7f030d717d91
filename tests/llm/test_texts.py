"""Tests for the array representations of text."""

from __future__ import annotations

from unittest.mock import patch

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import reference_split_words
from tidegauge.llm import texts as tx
from tidegauge.llm.language import _count_ngrams
from tidegauge.llm.quality import term_vectors


@settings(deadline=None)
@given(st.lists(st.text("aAß İ.\n\0é́9語😀"), min_size=1))
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    words = tx.split_words(texts)
    expected = [reference_split_words(text) for text in texts]
    all_words = [word for text_words in expected for word in text_words]
    assert (words.bounds[1:] - words.bounds[:-1]).tolist() == [*map(len, expected)]
    assert not all_words or words.spelled(0, len(all_words)) == all_words
    assert words.hashes.tolist() == [
        tx.split_words([word]).hashes[0] for word in all_words
    ]
    assert len(set(words.hashes)) == len(set(all_words))


@settings(deadline=None)
@given(st.lists(st.text("aAb İ.\n9語😀"), min_size=1), st.integers(1, 9))
def test_results_are_independent_of_segment_boundaries(texts, segment_chars):
    def compute_results() -> list[list]:
        return [
            array.tolist()
            for array in (
                *tx.split_words(texts),
                *_count_ngrams(texts),
                term_vectors(texts),
            )
        ]

    expected = compute_results()
    with patch.object(tx, "STRETCH_CHARS", segment_chars):
        assert compute_results() == expected


def test_chunks_respect_size_limits_without_splitting_texts():
    texts = [None, *["x" * 1000] * 900, "y" * 10**6, *[""] * 5000]
    chunks = list(tx.iter_chunks(pa.array(texts)))
    assert [text for chunk in chunks for text in chunk.to_pylist()] == texts
    assert max(map(len, chunks)) <= tx.CHUNK_ROWS
    assert all(
        len("".join(tx.to_strings(chunk[1:]))) <= tx.CHUNK_BYTES for chunk in chunks
    )


def test_invalid_bytes_are_replaced():
    assert tx.to_strings(pa.array([b"a\xffb"]).view(pa.string())) == ["a\ufffdb"]
