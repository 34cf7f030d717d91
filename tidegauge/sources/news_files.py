"""Land, read and validate daily news files.

A *delivery* is a row representing one file: ``file_id``, ``market_id``, ``file_date``, ``received_at``
and ``csv_text``. The file's first line is the header ``date,themes,tone,volume``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegauge.functions.dates import EPOCH, parse_date
from tidegauge.functions.numbers import parse_integer, parse_number
from tidegauge.operators.planning import with_column_evaluated_once
from tidegauge.sinks.versioned import VersionedTable

DELIVERY_COLUMNS = ("file_id", "market_id", "file_date", "received_at")
RECEIPT_SCHEMA = (
    "file_id BIGINT, market_id BIGINT, file_date DATE, received_at TIMESTAMP_NTZ"
)
LANDED_SCHEMA = f"{RECEIPT_SCHEMA}, line_no INT, line STRING"

# These options ensure that each line round-trips through the landing folder unchanged.
_VERBATIM_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^,"]*+)'
_FOUR_FIELDS_PATTERN = (
    rf"\A{_FIELD_PATTERN},{_FIELD_PATTERN},{_FIELD_PATTERN},{_FIELD_PATTERN}\z"
)


def read_delivery_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read deliveries from raw files partitioned as ``market_id=<id>/file_date=<date>/<name>.csv``."""
    files_df = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.csv").load(path)
    )
    since_epoch = F.expr("unix_micros(modificationTime) * INTERVAL 1 MICROSECOND")
    return files_df.select(
        F.xxhash64("path", "modificationTime").alias("file_id"),
        files_df["market_id"].cast("bigint"),
        files_df["file_date"].cast("date"),
        (F.expr(EPOCH) + since_epoch).alias("received_at"),
        files_df["content"].cast("string").alias("csv_text"),
    )


def explode_delivery_lines(deliveries_df: DataFrame) -> DataFrame:
    """Return one row per line, numbered from 1. Null text still yields a row, as it supersedes earlier files."""
    lines = F.posexplode(F.split(F.coalesce("csv_text", F.lit("")), r"\r?\n")).alias(
        "line_no", "line"
    )
    return deliveries_df.select(*DELIVERY_COLUMNS, lines).withColumn(
        "line_no", F.col("line_no") + 1
    )


def get_receipts_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the table with one metadata row per delivery landed at ``path``. Commits are tagged by load."""
    return VersionedTable(spark, f"{path}_receipts", RECEIPT_SCHEMA)


def get_last_load_id(table: VersionedTable) -> int:
    """Return the ID of the last load committed to ``table``, or 0 if there is none."""
    return int((table.last_tag() or "load0").removeprefix("load"))


def land_deliveries(deliveries_df: DataFrame, path: str) -> VersionedTable:
    """Append deliveries that have no receipt yet to the CSV landing table at ``path``, as one tagged load.

    One file per market and day would create millions of small files, so lines are consolidated into
    large files. Each line is stored verbatim with its delivery metadata and line number.
    """
    landing_table = VersionedTable(
        deliveries_df.sparkSession,
        path,
        LANDED_SCHEMA,
        file_format="csv",
        options=_VERBATIM_CSV_OPTIONS,
    )
    receipts_table = get_receipts_table(deliveries_df.sparkSession, path)
    last_load_id = get_last_load_id(landing_table)

    def write_receipts(load_tag: str) -> None:
        receipts_table.append(
            landing_table.read_tagged(load_tag).filter("line_no = 1"), load_tag
        )

    if last_load_id:
        # The previous run may have stopped after committing its load but before writing the receipts.
        write_receipts(f"load{last_load_id}")
        deliveries_df = deliveries_df.join(
            receipts_table.lookup(deliveries_df, ["file_id"], "file_date"),
            "file_id",
            "left_anti",
        )
    if not last_load_id or not deliveries_df.isEmpty():
        load_tag = f"load{last_load_id + 1}"
        landing_table.append(explode_delivery_lines(deliveries_df), load_tag)
        write_receipts(load_tag)
        receipts_table.compact_if_due()
    return landing_table


def _fields(line: Column) -> Column:
    """Split a CSV line into unquoted fields. Return null if it has quotes but not four well-formed fields.

    Spark's CSV parser tolerates stray quotes, whereas such lines must be flagged as malformed here.
    """

    def extract_field(group_index: int) -> Column:
        unquoted = F.regexp_replace(
            F.regexp_extract(line, _FOUR_FIELDS_PATTERN, group_index), r'\A"|"\z', ""
        )
        return F.replace(unquoted, F.lit('""'), F.lit('"'))

    extracted_fields = F.array(
        *[extract_field(group_index) for group_index in range(1, 5)]
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_FOUR_FIELDS_PATTERN), extracted_fields
    )


def parse_news_lines(lines_df: DataFrame) -> DataFrame:
    """Drop headers and empty lines, add a validation ``status``, and parse ``ok`` lines into typed columns.

    Other statuses identify the first failed check: ``bad_shape``, ``bad_date``, ``bad_tone``, ``bad_volume``.
    """
    split_df = with_column_evaluated_once(
        lines_df.filter("line_no > 1 AND line != ''"),
        "fields",
        _fields(lines_df["line"]),
    )
    raw_date, themes, raw_tone, raw_volume = (
        F.expr(f"nullif(get(fields, {index}), '')") for index in range(4)
    )
    typed_columns = {
        "news_date": parse_date(raw_date),
        "themes": themes,
        "tone": parse_number(raw_tone),
        "volume": parse_integer(raw_volume),
    }
    parsed_df = split_df.select(
        "*",
        F.inline(
            F.array(
                F.struct(*[value.alias(name) for name, value in typed_columns.items()])
            )
        ),
    )
    status = (
        F.when(~F.array_size("fields").eqNullSafe(4), "bad_shape")
        .when(F.isnull("news_date"), "bad_date")
        .when(F.isnull("tone") & F.isnotnull(raw_tone), "bad_tone")
        .when(F.isnull("volume") & F.isnotnull(raw_volume), "bad_volume")
        .otherwise("ok")
    )
    validated_columns = {
        name: F.expr(f"if(status = 'ok', {name}, NULL)") for name in typed_columns
    }
    return (
        parsed_df.withColumn("status", status)
        .withColumns(validated_columns)
        .drop("fields")
    )


def read_tone_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder of raw daily news files, parsing and validating each line."""
    return parse_news_lines(explode_delivery_lines(read_delivery_folder(spark, path)))
