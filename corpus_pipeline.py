"""Pipeline that turns raw documents into a training mix.

Each stage takes a SparkSession, the output of the previous stage, and the input table directory.
All stages but the last are filters that return input rows unchanged. The last upsamples or downsamples rows
to match the source weights, and adds ``shard``, ``position`` and ``epoch`` columns. Every stage treats null
text as empty, never truncates text, passes extra columns through regardless of their names, and returns an
empty output for an empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidegauge.llm.decontamination import drop_contaminated
from tidegauge.llm.exact_dedup import drop_exact_duplicates
from tidegauge.llm.mixing import MixConfig, cycling_weights, mix_documents
from tidegauge.llm.near_dedup import drop_near_duplicates
from tidegauge.llm.quality import drop_low_quality, fit_model_from_stored_labels
from tidegauge.llm.tables import read_table
from tidegauge.sinks.folders import IterationMaterializer


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on the stored documents and labels.

    Scores depend only on the text, so duplicate rows are kept or dropped together. Empty text scores the mean label.
    """
    return drop_low_quality(docs, fit_model_from_stored_labels(spark, sf_dir))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on text, ignoring whitespace. Keep the longest text, breaking ties by smallest id.

    Null ids sort last. Identical rows collapse to one row, as do all empty texts.
    """
    return drop_exact_duplicates(docs, prefer_longest=True)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster, using a 0.8 similarity threshold on five-word shingles.

    One row with the smallest id is kept. Empty texts form a single cluster, and rows with a null id pass through.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, verbatim or lightly edited.

    Matching depends only on the text, so duplicate rows are kept or dropped together. Empty texts are kept.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the input's total word count into shuffled shards, with source weights cycling through 1, 2, 3.

    The null source sorts last. Duplicate rows are sampled together, and texts with no words are never sampled.
    """
    return mix_documents(docs, MixConfig(cycling_weights))


STAGES = [
    ("quality", filter_quality),
    ("exact_dedup", remove_copies),
    ("near_dedup", remove_near_copies),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the stored documents, materializing each result as Parquet on shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    materializer = IterationMaterializer()
    for _, stage in STAGES:
        docs = materializer.advance(stage(spark, docs, sf_dir))
    return docs
