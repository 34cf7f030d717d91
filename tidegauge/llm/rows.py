"""Helpers for filtering documents by decisions computed on narrow rows, to minimise shuffling of text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidegauge.operators.planning import is_small, prefilter_by_key
from tidegauge.sinks.folders import materialize

BROADCAST_KEYS = 250_000


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def row_key() -> Column:
    """Return a 16-byte join key that identifies a document even if its id is null or shared with another text."""
    return F.struct(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def filter_by_row_key(docs: DataFrame, keys: DataFrame, how: str = "semi") -> DataFrame:
    """Semi- or anti-join documents by ``row_key`` against the ``key`` column of a materialized table.

    If a count shows that the keys are few enough to broadcast, no text is shuffled. Otherwise a Bloom
    filter limits the shuffle to documents that may match.
    """
    key_col = unique_column_name(docs, "key")
    keyed_docs = docs.withColumn(key_col, row_key())
    join_keys = keys.select(F.col("key").alias(key_col))
    if is_small(join_keys, BROADCAST_KEYS):
        return keyed_docs.join(F.broadcast(join_keys), key_col, how).drop(key_col)
    joined = (
        prefilter_by_key(keyed_docs, join_keys, key_col)
        .join(join_keys, key_col, how)
        .drop(key_col)
    )
    return (
        joined
        if how == "semi"
        else joined.union(
            prefilter_by_key(keyed_docs, join_keys, key_col, "anti").drop(key_col)
        )
    )


def apply_keep_flags(docs: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Filter documents by one flag (``key``, ``kept``) per row, deduplicating rows with the same id and text."""
    flags_by_key = materialize(
        keep_flags.groupBy("key").agg(
            F.bool_or("kept").alias("kept"), F.count("*").alias("rows")
        )
    )
    is_kept_unique = F.expr("kept AND rows = 1")
    is_kept_duplicate = F.expr("kept AND rows > 1")
    n_unique, n_others, n_duplicate = flags_by_key.agg(
        *map(F.count_if, (is_kept_unique, ~is_kept_unique, is_kept_duplicate))
    ).first()
    # Use the smaller key set: semi-join on the unique kept keys, or anti-join on all the others.
    key_filter, how = (
        (is_kept_unique, "semi") if n_unique < n_others else (~is_kept_unique, "anti")
    )
    unique_docs = filter_by_row_key(docs, flags_by_key.filter(key_filter), how)
    if not n_duplicate:
        return unique_docs
    duplicates = filter_by_row_key(docs, flags_by_key.filter(is_kept_duplicate)).select(
        row_key().alias("key"), F.struct("*").alias("row")
    )
    return unique_docs.union(
        duplicates.groupBy("key")
        .agg(F.min_by("row", F.to_json("row")).alias("row"))
        .select("row.*")
    )
