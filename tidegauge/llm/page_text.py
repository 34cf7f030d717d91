"""Main text extraction for web pages, using a linear-chain conditional random field (CRF) to label leaf blocks."""

from __future__ import annotations

from difflib import SequenceMatcher

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tidegauge.llm import texts as tx
from tidegauge.llm.crf import Crf, train, viterbi
from tidegauge.llm.page_blocks import N_TRANSITION_TYPES, parse_blocks

_CHAIN_TYPE = pa.list_(
    pa.struct({"features": pa.list_(pa.string()), "tie": pa.int8(), "label": pa.int8()})
)


def _build_labelled_chain(html: str, main_text: str) -> list[tuple]:
    texts, features, transition_types = parse_blocks(html)
    lines = [" ".join(line.split()) for line in main_text.split("\n")]
    labels = [0] * len(texts)
    for start, _, length in SequenceMatcher(
        None, texts, lines, autojunk=False
    ).get_matching_blocks():
        labels[start : start + length] = [1] * length
    return list(zip(features, transition_types, labels))


def _build_labelled_chains(pages, main_texts):
    return pa.array(
        map(_build_labelled_chain, tx.to_strings(pages), tx.to_strings(main_texts)),
        _CHAIN_TYPE,
    )


def fit_extractor(labelled_pages: DataFrame, max_pages: int = 2000) -> Crf:
    """Train a CRF on at most ``max_pages`` distinct pairs of ``html`` and ``main_text`` (one block per line).

    Pages are sampled by content hash and parsed on the executors; only the block features are collected to
    the driver. Rows with a null in either column are ignored. Raises an error if no blocks remain.
    """
    pages = (
        labelled_pages.select("html", "main_text")
        .dropna()
        .distinct()
        .withColumn("lot", F.xxhash64("html", "main_text"))
    )
    sample = (
        pages.orderBy("lot")
        .limit(max_pages)
        .repartition(labelled_pages.sparkSession.sparkContext.defaultParallelism)
    )
    chain = F.arrow_udf(_build_labelled_chains, from_arrow_type(_CHAIN_TYPE))(
        "html", "main_text"
    )
    return train(
        sample.select("lot", chain.alias("chain"))
        .toArrow()
        .sort_by("lot")["chain"]
        .combine_chunks(),
        N_TRANSITION_TYPES,
    )


def main_text(model: Crf, html: str) -> str:
    """Return the blocks of a page that Viterbi decoding labels as main text, one per line."""
    texts, features, transition_types = parse_blocks(html)
    return "\n".join(
        text
        for text, label in zip(texts, viterbi(model, features, transition_types))
        if label
    )


def extract_main_text(pages: DataFrame, model: Crf) -> DataFrame:
    """Replace the ``html`` column with the extracted ``text`` and its length in code points, ``n_chars``.

    Character references are decoded, whitespace within a block is collapsed, and ``<br>`` ends a block.
    Malformed HTML is parsed on a best-effort basis. A null or empty page, or one without an article, yields an
    empty string. Duplicate rows and other columns are preserved, but existing ``text`` and ``n_chars`` columns
    are overwritten. No shuffle is required.
    """
    model_bc = tx.broadcast_model(pages.sparkSession, model)
    text = tx.map_texts(
        lambda chunk: [main_text(model_bc.value, html) for html in chunk],
        pa.string(),
        F.col("html"),
    )
    return (
        pages.withColumn("text", text)
        .withColumn("n_chars", F.length("text").cast("bigint"))
        .drop("html")
    )
