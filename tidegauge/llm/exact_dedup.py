"""Exact deduplication by 128-bit content hash, with a byte comparison to resolve hash collisions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidegauge.llm.rows import (
    apply_keep_flags,
    row_key,
    filter_by_row_key,
    text_or_empty,
)
from tidegauge.llm.tables import read_table
from tidegauge.operators.planning import find_hot_keys, salted_join
from tidegauge.sinks.folders import materialize

EXACT_DUPLICATES_SQL = r"""
WITH contents AS (
    SELECT doc_id, length(coalesce(text, '')) AS size,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
SELECT doc_id, first_value(doc_id) OVER best AS keep_id, count(*) OVER (PARTITION BY content) AS group_size,
       row_number() OVER best = 1 AS kept, sha256(content) AS text_sha256
FROM contents WINDOW best AS (PARTITION BY content ORDER BY size DESC, doc_id NULLS LAST)
"""


def without_white_space(text: Column) -> Column:
    """Remove all ASCII whitespace from ``text``."""
    return F.regexp_replace(text, r"[\x20\x09-\x0D]+", "")


def _find_duplicate_groups(hashed_df: DataFrame) -> DataFrame:
    """Return the size and top-ranked row of each group with at least two rows."""
    groups_df = hashed_df.groupBy("hash", "variant").agg(
        F.count("*").alias("group_size"), F.min("rank").alias("best")
    )
    return materialize(groups_df.filter("group_size > 1"))


def _mark_duplicates(
    docs: DataFrame,
    normalise: Callable[[Column], Column],
    prefer_longest: bool,
    hash_bytes: int,
) -> DataFrame:
    def hash_contents(df: DataFrame) -> DataFrame:
        length_sort_key = -F.length(text_or_empty()) if prefer_longest else F.lit(0)
        return (
            df.select(
                row_key().alias("key"),
                length_sort_key.alias("shortness"),
                normalise(text_or_empty()).alias("content"),
            )
            .withColumn("sha256", F.unhex(F.sha2("content", 256)))
            .withColumn("hash", F.substring("sha256", 1, hash_bytes))
        )

    # The generated ID only breaks ties between identical rows. It is nondeterministic, so materialize it before use.
    rank = F.struct(
        "shortness",
        F.isnull("key.doc_id").alias("no_id"),
        "key",
        F.monotonically_increasing_id(),
    )
    hashed_df = materialize(
        hash_contents(docs).select("key", "hash", "sha256", rank.alias("rank"))
    )
    hashed_df = hashed_df.withColumn("variant", F.lit(1))
    groups_df = _find_duplicate_groups(hashed_df)
    hot_keys = find_hot_keys(groups_df, ["hash"], "group_size")

    candidates_df = materialize(
        salted_join(hashed_df, groups_df, ["hash"], hot_keys, "rank", "semi").select(
            "key"
        )
    )
    contents_df = hash_contents(filter_by_row_key(docs, candidates_df)).select(
        "key", "hash", F.col("content").cast("binary")
    )
    variant_number = F.row_number().over(Window.partitionBy("hash").orderBy("content"))
    variants_df = (
        contents_df.select("hash", "content")
        .distinct()
        .withColumn("variant", variant_number)
    )
    collisions_df = materialize(variants_df.filter("variant > 1"))
    if not collisions_df.isEmpty():
        reassigned_df = (
            salted_join(
                contents_df, collisions_df, ["hash", "content"], hot_keys, "key"
            )
            .select("key", "variant")
            .distinct()
        )
        hashed_df = materialize(
            hashed_df.drop("variant")
            .join(reassigned_df, "key", "left")
            .fillna({"variant": 1})
        )
        groups_df = _find_duplicate_groups(hashed_df)

    best_rank = F.coalesce("best", "rank")
    return salted_join(
        hashed_df, groups_df, ["hash", "variant"], hot_keys, "rank", "left"
    ).select(
        "key",
        "key.doc_id",
        best_rank["key"]["doc_id"].alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (best_rank == F.col("rank")).alias("kept"),
        F.lower(F.hex("sha256")).alias("text_sha256"),
    )


def find_exact_duplicates(
    docs: DataFrame,
    normalise: Callable[[Column], Column] = without_white_space,
    prefer_longest: bool = False,
    hash_bytes: int = 16,
) -> DataFrame:
    """Group documents by normalised text and select one canonical document per group.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` (of the normalised text).
    Keeps the smallest ID or, with ``prefer_longest``, the smallest ID among the longest original texts.
    Null IDs sort last. Null and empty texts form one group. Identical rows all count towards the group
    size, and exactly one row per group is ``kept``.

    Only hashes are shuffled for the full dataset. Documents that share a hash are then compared byte for
    byte and hash collisions are split into separate groups, so the result is correct even with a short hash.
    """
    return _mark_duplicates(docs, normalise, prefer_longest, hash_bytes).drop("key")


def drop_exact_duplicates(
    docs: DataFrame,
    normalise: Callable[[Column], Column] = without_white_space,
    prefer_longest: bool = False,
) -> DataFrame:
    """Deduplicate ``docs``, returning the rows that ``find_exact_duplicates`` marks as ``kept``."""
    return apply_keep_flags(docs, _mark_duplicates(docs, normalise, prefer_longest, 16))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to its canonical document: the longest one with the same text, ignoring whitespace."""
    return find_exact_duplicates(
        read_table(spark, data_dir, "documents"), prefer_longest=True
    )
