"""Cached token counting. Each distinct text is encoded once per tokenizer, across duplicates and runs."""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable, Iterator
from functools import partial
from importlib import metadata
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegauge.llm import texts as tx
from tidegauge.llm.rows import apply_keep_flags, row_key, text_or_empty
from tidegauge.llm.tables import read_table
from tidegauge.operators.planning import find_hot_keys, salted_join
from tidegauge.sinks.folders import materialize, resolve_output_folder
from tidegauge.sinks.versioned import VersionedTable

TOKEN_LIMIT = 512
LIBRARY_BY_EXTENSION = {".json": "tokenizers", ".model": "sentencepiece"}
SPLIT_BYTES = 1 << 24


class TokenizerSpec(NamedTuple):
    """The contents of a tokenizer file and the name of the library that loads it."""

    library: str
    content: bytes

    @property
    def digest(self) -> str:
        """Cache key covering everything that can affect a count: the library, its version and the file contents."""
        return hashlib.sha256(
            f"{self.library} {metadata.version(self.library)}\n".encode() + self.content
        ).hexdigest()


def read_tokenizer_spec(path: str | Path) -> TokenizerSpec:
    """Read a ``.json`` or ``.model`` tokenizer file on the driver. Executors receive it by broadcast."""
    path = Path(path)
    if path.suffix not in LIBRARY_BY_EXTENSION:
        raise ValueError(
            f"a tokenizer's file must end in one of {', '.join(LIBRARY_BY_EXTENSION)}: {path}"
        )
    return TokenizerSpec(LIBRARY_BY_EXTENSION[path.suffix], path.read_bytes())


def _can_split_at_spaces(config: dict) -> bool:
    """Return whether text can be split before a space that follows a visible character without changing its tokens."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        config.get("normalizer") is None
        and [
            pre_tokenizer.get(name)
            for name in ("type", "use_regex", "add_prefix_space")
        ]
        == ["ByteLevel", True, False]
        and not any(
            " " in token["content"] or token["rstrip"]
            for token in config.get("added_tokens", ())
        )
    )


def _count_by_word(
    count: Callable[[pa.Array], np.ndarray], texts: pa.Array
) -> np.ndarray:
    """Count tokens per text, encoding each distinct word only once.

    Texts are split before each space that follows a visible ASCII character.
    """
    texts = pa.concat_arrays([texts.cast(pa.large_binary())])
    _, offsets_buffer, data_buffer = texts.buffers()
    text_offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1)
    raw_bytes = np.frombuffer(data_buffer, np.int8, text_offsets[-1])
    is_boundary = np.zeros(len(raw_bytes) + 1, bool)
    is_boundary[1:-1] = (raw_bytes[1:] == ord(" ")) & (raw_bytes[:-1] > ord(" "))
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    words = pc.dictionary_encode(
        pa.Array.from_buffers(
            texts.type,
            len(word_offsets) - 1,
            [None, pa.py_buffer(word_offsets), data_buffer],
        )
    )
    cumulative_counts = np.append(
        0, np.cumsum(count(words.dictionary)[words.indices.to_numpy()])
    )
    return np.diff(cumulative_counts[np.searchsorted(word_offsets, text_offsets)])


def make_token_counter(vocabulary: TokenizerSpec) -> Callable[[pa.Array], np.ndarray]:
    """Return a single-threaded token counter for non-null texts, with no added special tokens, truncation or padding."""

    def make_counter(
        encode: Callable[[list[str]], list],
    ) -> Callable[[pa.Array], np.ndarray]:
        return lambda texts: np.fromiter(
            (
                len(tokens)
                for chunk in tx.iter_chunks(texts)
                for tokens in encode(tx.to_strings(chunk))
            ),
            np.int64,
        )

    if vocabulary.library == "sentencepiece":
        return make_counter(
            sentencepiece.SentencePieceProcessor(
                model_proto=vocabulary.content, num_threads=1
            ).encode
        )
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = tokenizers.Tokenizer.from_buffer(vocabulary.content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    count = make_counter(partial(tokenizer.encode_batch_fast, add_special_tokens=False))
    return (
        partial(_count_by_word, count)
        if _can_split_at_spaces(json.loads(vocabulary.content))
        else count
    )


def _count_batch_tokens(
    vocabulary: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    count = make_token_counter(vocabulary.value)
    for batch in batches:
        counts = np.concatenate(
            [count(chunk) for chunk in tx.iter_chunks(batch["text"], SPLIT_BYTES)]
        )
        yield pa.record_batch([batch["digest"], counts], ["digest", "n_tokens"])


def open_token_cache(
    spark: SparkSession, cache_dir: str, vocabulary: TokenizerSpec
) -> VersionedTable:
    """Open the token count cache for a tokenizer version, keyed by the SHA-256 ``digest`` of each text."""
    return VersionedTable(
        spark,
        f"{cache_dir}/tokenizer={vocabulary.digest}",
        "digest BINARY, n_tokens BIGINT",
    )


def count_tokens(
    docs: DataFrame, vocabulary: TokenizerSpec, cache_dir: str | None = None
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for each document.

    Only distinct texts missing from the cache are encoded. Their counts are appended in a single commit, so an
    interrupted run leaves the cache unchanged. Without ``cache_dir``, the cache is scoped to this call. Null text
    is treated as empty (0 tokens). No other normalisation is applied before hashing, as it could change a count.
    """
    spark = docs.sparkSession
    digest = F.unhex(F.sha2(text_or_empty(), 256)).alias("digest")
    cache = open_token_cache(spark, resolve_output_folder(spark, cache_dir), vocabulary)
    n_bytes = F.octet_length(text_or_empty()).cast("bigint").alias("n_bytes")
    doc_digests = materialize(docs.select(row_key().alias("key"), digest, n_bytes))
    distinct_digests = doc_digests.groupBy("digest").agg(
        F.min("key").alias("chosen"), F.count("*").alias("count")
    )
    hot_keys = find_hot_keys(distinct_digests, ["digest"])
    cache_misses = materialize(distinct_digests.join(cache.read(), "digest", "anti"))
    if not cache_misses.isEmpty():
        joined = salted_join(
            doc_digests, cache_misses, ["digest"], hot_keys, "key", "left"
        )
        docs_to_encode = apply_keep_flags(
            docs.select("doc_id", "text"),
            joined.selectExpr("key", "key <=> chosen AS kept"),
        )
        texts = docs_to_encode.select(digest, text_or_empty().alias("text"))
        cache.append(
            texts.mapInArrow(
                partial(_count_batch_tokens, tx.broadcast_model(spark, vocabulary)),
                cache.schema,
            )
        )
        cache.compact_if_due()
    return salted_join(doc_digests, cache.read(), ["digest"], hot_keys, "key").select(
        "key.doc_id", "n_bytes", "n_tokens"
    )


def document_token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    cache_dir: str | None = None,
) -> DataFrame:
    """Return each document's byte-level BPE token count, with an ``over_limit`` flag for counts above 512."""
    vocabulary = read_tokenizer_spec(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    counts = count_tokens(
        read_table(spark, data_dir, "documents"), vocabulary, cache_dir
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
