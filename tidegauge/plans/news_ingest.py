"""The news job: ingest delivered CSV files into the daily economic tone table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegauge.operators.tone import (
    filter_themes,
    merged_tone_totals,
    partial_tone_totals,
)
from tidegauge.settings import MARKET_KEY
from tidegauge.sinks.folders import materialized, resolve_output_folder
from tidegauge.sinks.versioned import TOMBSTONE_COLUMN, VersionedTable
from tidegauge.sources.news_files import (
    DELIVERY_COLUMNS,
    get_receipts_table,
    land_deliveries,
    get_last_load_id,
    parse_news_lines,
)
from tidegauge.sources.tables import read_table

TONE_SCHEMA = "market_id BIGINT, news_date DATE, n_records BIGINT, total_volume BIGINT, tone DOUBLE"
CONTRIBUTIONS_SCHEMA = f"file_id BIGINT, file_date DATE, received_at TIMESTAMP_NTZ, {TONE_SCHEMA}, weight DOUBLE"
QUARANTINE_SCHEMA = "file_id BIGINT, market_id BIGINT, file_date DATE, line_no INT, reason STRING, line STRING"

DAILY_FILE_KEY = [*MARKET_KEY, "file_date"]
MARKET_DAY = [*MARKET_KEY, "news_date"]


def read_news_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write every delivery to the ``landing`` CSV folder, and return each parsed line with its validation status."""
    landing = land_deliveries(
        read_table(spark, data_dir, "news_files"),
        f"{resolve_output_folder(spark, out_dir)}/landing",
    )
    return parse_news_lines(landing.read()).select(
        "file_id", "line_no", "status", "news_date", "themes", "tone", "volume"
    )


def _recompute_affected_days(
    contributions: VersionedTable, receipts: VersionedTable, load_tag: str
) -> DataFrame:
    """Recompute the tone for days covered by the load's deliveries or by other versions of the same daily files.

    Only the load's markets are reaggregated, and older contributions are pruned from the scan. A day that
    no longer appears in any current delivery is returned as a tombstone.
    """
    new_receipts = receipts.read_tagged(load_tag)
    affected_contributions = contributions.lookup(
        contributions.lookup(new_receipts, MARKET_KEY, "file_date"),
        MARKET_KEY,
        "news_date",
    )
    market_receipts = receipts.read().join(new_receipts, list(MARKET_KEY), "left_semi")
    latest_deliveries = market_receipts.groupBy(*DAILY_FILE_KEY).agg(
        F.max(F.struct("received_at", "file_id")).alias("delivery")
    )
    measure_columns = ("n_records", "total_volume", "weight")
    return (
        affected_contributions.join(
            latest_deliveries.selectExpr("delivery.file_id", "true AS is_current"),
            "file_id",
            "left",
        )
        .withColumns(
            {name: F.expr(f"if(is_current, {name}, NULL)") for name in measure_columns}
        )
        .groupBy(*MARKET_DAY)
        .agg(*merged_tone_totals())
        .withColumn(TOMBSTONE_COLUMN, F.isnull("n_records"))
    )


def get_tone_table(spark: SparkSession, out_dir: str) -> VersionedTable:
    """Return the daily tone table that the news job maintains under ``out_dir``."""
    return VersionedTable(spark, f"{out_dir}/daily_tone", TONE_SCHEMA, MARKET_DAY)


def ingest_deliveries(deliveries: DataFrame, out_dir: str) -> VersionedTable:
    """Incrementally update the ``daily_tone`` table with unprocessed deliveries.

    Only the latest file per market and day is used, even if it is empty. Per-delivery aggregates are stored
    in ``contributions``, so a redelivery replaces them without rereading old files. Invalid lines go to
    ``quarantine``. Every commit is tagged with its load, so a restart skips completed steps.
    """
    spark = deliveries.sparkSession
    landing = land_deliveries(deliveries, f"{out_dir}/landing")
    quarantine = VersionedTable(spark, f"{out_dir}/quarantine", QUARANTINE_SCHEMA)
    contributions = VersionedTable(
        spark, f"{out_dir}/contributions", CONTRIBUTIONS_SCHEMA
    )
    receipts = get_receipts_table(spark, landing.path)
    tone_table = get_tone_table(spark, out_dir)

    for load_id in range(
        get_last_load_id(tone_table) + 1, get_last_load_id(landing) + 1
    ):
        load_tag = f"load{load_id}"
        lines = parse_news_lines(landing.read_tagged(load_tag))
        with materialized(
            lines.withColumn("line", F.expr("if(status = 'ok', NULL, line)"))
        ) as parsed_lines:
            quarantine.append(
                parsed_lines.filter("status != 'ok'").withColumnRenamed(
                    "status", "reason"
                ),
                load_tag,
            )
            records = filter_themes(parsed_lines.filter("status = 'ok'"))
            contributions.upsert(
                records.groupBy(*DELIVERY_COLUMNS, "news_date").agg(
                    *partial_tone_totals()
                ),
                load_tag,
            )
        tone_table.upsert(
            _recompute_affected_days(contributions, receipts, load_tag), load_tag
        )
    return tone_table


def news_tone_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the news job on the stored deliveries and return the daily tone table."""
    return ingest_deliveries(
        read_table(spark, data_dir, "news_files"), resolve_output_folder(spark, out_dir)
    ).read()
