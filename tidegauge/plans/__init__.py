"""Batch jobs and reports over the input tables.

Each job takes a SparkSession and the input directory, and returns its result as a DataFrame.
Jobs that write output also take ``out_dir``, which defaults to a temporary directory. Each ``*_sql``
module holds the equivalent DuckDB queries for its sibling module, used as a reference in tests.
"""
