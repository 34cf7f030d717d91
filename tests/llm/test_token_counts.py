"""Tests for token counts, checked against the reference tokenizer libraries."""

from __future__ import annotations

import os
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_ROWS, documents, write_corpus
from tests.support import rows
from tidegauge.llm.token_counts import (
    count_tokens,
    document_token_counts,
    read_tokenizer_spec,
    open_token_cache,
    make_token_counter,
)

BYTE_BPE_FILE = "byte_bpe_50k.json"
TEXT_FRAGMENTS = [
    *"ab' s1.é語😀\n\t\r\0\x1c\x7f\x85\xa0\u2003",
    "  ",
    " the",
    "<|endoftext|>",
    "'ll",
]


def get_tokenizer_path(name: str) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


@cache
def library_count(name: str):
    if name.endswith(".model"):
        model = SentencePieceProcessor(model_file=get_tokenizer_path(name))
        return lambda text: len(model.encode(text))
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


@cache
def own_count(name: str):
    return make_token_counter(read_tokenizer_spec(get_tokenizer_path(name)))


@pytest.mark.parametrize(
    "name", [BYTE_BPE_FILE, "word_bpe_49k.json", "piece_bpe_32k.model"]
)
@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join), min_size=1
    )
)
def test_counts_match_reference_library(name, texts):
    assert own_count(name)(pa.array(["skipped", *texts])[1:]).tolist() == [
        *map(library_count(name), texts)
    ]


def test_each_distinct_text_is_encoded_once_per_tokenizer(spark, out, stop_at_write):
    def verify_and_get_cache_size(
        records: list[tuple], name: str = BYTE_BPE_FILE
    ) -> int:
        spec = read_tokenizer_spec(get_tokenizer_path(name))
        expected = [
            (doc_id, len((text or "").encode()), library_count(name)(text or ""))
            for doc_id, text in records
        ]
        assert rows(count_tokens(documents(spark, records), spec, out)) == rows(
            expected
        )
        return open_token_cache(spark, out, spec).read().count()

    records = EDGE_CASE_ROWS + [
        (doc_id, "a hot <|endoftext|> text") for doc_id in range(600)
    ]
    assert verify_and_get_cache_size(records) == 9
    with stop_at_write(
        f"tokenizer={read_tokenizer_spec(get_tokenizer_path(BYTE_BPE_FILE)).digest}"
    ):
        verify_and_get_cache_size([(1, "new")])
    assert verify_and_get_cache_size([*records, (1, "new")]) == 10
    files_before = set(Path(out).rglob("*"))
    assert verify_and_get_cache_size(records) == 10
    assert set(Path(out).rglob("*")) == files_before
    assert verify_and_get_cache_size(records[-5:], "piece_bpe_32k.model") == 1


@pytest.mark.parametrize("sizes", [[], [512, 513]])
def test_flags_only_documents_over_token_limit(spark, tmp_path, sizes):
    data_dir = write_corpus(
        tmp_path, documents=[(size, " a" * size, None, None, None) for size in sizes]
    )
    assert rows(document_token_counts(spark, data_dir)) == [
        (size, 2 * size, size, size == 513) for size in sizes
    ]
