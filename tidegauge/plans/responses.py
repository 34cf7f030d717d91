"""Validation, flattening and cleaning of raw provider responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegauge.operators import payloads
from tidegauge.operators.payloads import MISSING_VALUE_MARKER, RESPONSE_KEY
from tidegauge.sinks.folders import materialize, resolve_output_folder
from tidegauge.sinks.versioned import publish_table
from tidegauge.sources.tables import read_table


def load_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored responses, deduplicated to one per request."""
    return payloads.deduplicate_responses(read_table(spark, data_dir, "responses"))


def validate_responses(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Classify every response by the first check it fails, and write the failures to ``failed_responses``."""
    validated = materialize(
        payloads.validate_responses(load_responses(spark, data_dir)).selectExpr(
            *RESPONSE_KEY,
            "status",
            "n_records",
            "array_size(points) AS n_numbers",
            "http_status",
            "if(status = 'ok', NULL, body) AS body",
        )
    )
    publish_table(
        validated.filter("status != 'ok'"),
        f"{resolve_output_folder(spark, out_dir)}/failed_responses",
    )
    return validated.drop("http_status", "body")


def parse_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the raw records from every response with an observations array, regardless of HTTP status."""
    return payloads.parse_observations(
        load_responses(spark, data_dir).select(*RESPONSE_KEY, "body")
    )


def clean_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the data points used by snapshots from each response, skipping structurally invalid responses."""
    return payloads.clean_strict(load_responses(spark, data_dir)).select(
        *RESPONSE_KEY, "point_no", "d", "v"
    )


def clean_coerce(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract the typed observations used by the index from each response.

    Responses with an unparseable date are listed in ``rejected_responses`` instead.
    """
    coerced = materialize(
        payloads.coerce_responses(
            load_responses(spark, data_dir).select(*RESPONSE_KEY, "http_status", "body")
        )
    )
    rejected = coerced.filter("failure = 'invalid_date'").select(
        *RESPONSE_KEY, "invalid_date"
    )
    publish_table(
        rejected, f"{resolve_output_folder(spark, out_dir)}/rejected_responses"
    )
    return payloads.clean_coerce(coerced).drop("http_status")


def dropped_record_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count usable and dropped records per fetch date and series, broken down by drop reason."""
    record_status = (
        F.when(F.isnull("value_text"), "no_value")
        .when(F.col("value_text") == MISSING_VALUE_MARKER, "placeholder")
        .when(F.isnull("date_text"), "no_date")
        .when(F.isnull("obs_value"), "not_a_number")
        .when(F.isnull("obs_date"), "bad_date")
        .otherwise("usable")
    )
    return (
        payloads.parse_typed_records(load_responses(spark, data_dir))
        .groupBy(
            *RESPONSE_KEY,
            F.to_date("fetched_at").alias("fetch_date"),
            record_status.alias("kind"),
        )
        .count()
        .groupBy("fetch_date", "series", "kind")
        .agg(F.sum("count").alias("n_records"), F.count("*").alias("n_responses"))
    )
