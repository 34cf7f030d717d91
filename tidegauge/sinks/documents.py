"""Build, publish and parse the JSON documents served to applications: snapshots and score histories."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import suppress
from functools import partial

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidegauge.functions.dates import epoch_millis, format_time
from tidegauge.functions.numbers import format_decimal
from tidegauge.settings import RUN_ORDER
from tidegauge.sinks.folders import make_folder, get_qualified_uri
from tidegauge.sinks.versioned import VersionedTable

SNAPSHOT_SCHEMA = "meta STRUCT<updated: STRING, source: STRING>, data MAP<STRING, ARRAY<STRUCT<d: STRING, v: DOUBLE>>>"
RECORDS_SCHEMA = "ARRAY<STRUCT<date: BIGINT, score: DOUBLE, pc1: DOUBLE, pc2: DOUBLE>>"
RECORD_DECIMALS = 10


def _write_if_changed(
    fs: FileSystem, folder: str, file_name: str, content: bytes
) -> None:
    """Write to a hidden temp file and rename it into place, unless the content is unchanged.

    Temp file names are the same across runs, so a restart overwrites partial files from an interrupted run.
    """
    with suppress(FileNotFoundError), fs.open_input_file(
        f"{folder}/{file_name}"
    ) as existing_file:
        if existing_file.size() == len(content) and existing_file.read() == content:
            return
    temp_path = f"{folder}/.{file_name}.draft{TaskContext.get().attemptNumber()}"
    with fs.open_output_stream(temp_path) as stream:
        stream.write(content)
    fs.move(temp_path, f"{folder}/{file_name}")


def _write_documents(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, folder = FileSystem.from_uri(uri)
    for batch in batches:
        for market_id, document in zip(
            batch["market_id"].to_pylist(), batch["document"]
        ):
            _write_if_changed(
                fs, folder, f"{market_id}.json", document.as_py().encode()
            )
        yield batch.drop_columns(["document"])


class DocumentStore:
    """Stores one JSON file per market at ``<out_dir>/<job>/<market_id>.json``, for any number of markets.

    Executors write the files and replace each one atomically, so applications never see a partial
    file. The ``listing`` table then records which run produced each file.
    """

    def __init__(
        self, spark: SparkSession, out_dir: str, job: str, metadata_schema: str
    ) -> None:
        """``metadata_schema`` is the DDL for additional per-document columns in the listing table."""
        self._spark = spark
        self._folder = f"{out_dir}/{job}"
        schema = f"market_id BIGINT, run_id BIGINT, started_at TIMESTAMP_NTZ, {metadata_schema}"
        self.listing = VersionedTable(
            spark, f"{out_dir}/{job}_listing", schema, ["market_id"], RUN_ORDER
        )

    def newer_than_published(
        self, runs_df: DataFrame, or_same: bool = False
    ) -> DataFrame:
        """Return rows whose run is newer than their market's published run, or whose market has none."""
        published_df = self.listing.read().select(
            "market_id", F.struct(*RUN_ORDER).alias("_published")
        )
        is_newer = f"_published IS NULL OR struct({', '.join(RUN_ORDER)}) {'>=' if or_same else '>'} _published"
        return (
            runs_df.join(published_df, "market_id", "left")
            .filter(is_newer)
            .drop("_published")
        )

    def publish(self, df: DataFrame) -> None:
        """Publish the ``document`` of each market's latest run in ``df``, unless a newer run is published."""
        row_num = F.row_number().over(
            Window.partitionBy("market_id").orderBy(*map(F.desc, RUN_ORDER))
        )
        pending_df = self.newer_than_published(
            df.withColumn("_age", row_num).filter("_age = 1").drop("_age"), or_same=True
        )
        make_folder(self._spark, self._folder)
        write_fn = partial(
            _write_documents, get_qualified_uri(self._spark, self._folder)
        )
        self.listing.upsert(
            pending_df.mapInArrow(write_fn, pending_df.drop("document").schema)
        )

    def read(self) -> DataFrame:
        """Read each JSON file into a ``document`` column, left-joined with its listing metadata."""
        make_folder(self._spark, self._folder)
        files_df = self._spark.read.text(
            self._folder, wholetext=True, pathGlobFilter="*.json"
        )
        market_id = (
            F.substring_index("_metadata.file_name", ".", 1)
            .try_cast("bigint")
            .alias("market_id")
        )
        return files_df.select(market_id, F.col("value").alias("document")).join(
            self.listing.read(), "market_id", "left"
        )


def build_snapshot_document(updated_at: Column, source: str) -> Column:
    """Aggregate rows of ``position``, ``series``, ``alias_name`` and ``points`` into ``{meta, data}`` JSON."""
    entry = F.struct("alias_name", "points").alias("entry")
    sorted_entries = F.sort_array(F.collect_list(F.struct("position", "series", entry)))
    meta = F.struct(
        format_time(updated_at, "timestamp").alias("updated"),
        F.lit(source).alias("source"),
    )
    return F.to_json(
        F.struct(
            meta.alias("meta"),
            F.map_from_entries(sorted_entries["entry"]).alias("data"),
        )
    )


def parse_snapshot_points(documents_df: DataFrame, *columns: str) -> DataFrame:
    """Flatten snapshots into rows of ``updated``, ``alias_name``, ``point_no``, ``d`` and ``v``."""
    snapshots_df = documents_df.select(
        *columns, F.inline(F.array(F.from_json("document", SNAPSHOT_SCHEMA)))
    )
    series_df = snapshots_df.select(
        *columns, "meta.updated", F.explode("data").alias("alias_name", "points")
    )
    points_df = series_df.select(
        *columns, "updated", "alias_name", F.posexplode("points")
    )
    return points_df.select(
        *columns,
        "updated",
        "alias_name",
        F.expr("pos + 1 AS point_no"),
        "col.d",
        "col.v",
    )


def build_records_document() -> Column:
    """Aggregate scored rows into a JSON array of ``{date, score, pc1, pc2}`` sorted by date.

    Dates are epoch milliseconds. The JSON is built manually because ``to_json`` cannot write a
    fixed number of decimal places.
    """
    parts = [F.lit('{"date":'), epoch_millis("obs_date")]
    for name in ("score", "pc1", "pc2"):
        parts += [
            F.lit(f',"{name}":'),
            F.coalesce(format_decimal(name, RECORD_DECIMALS), F.lit("null")),
        ]
    record = F.concat(*[part.cast("string") for part in parts], F.lit("}")).alias(
        "record"
    )
    sorted_records = F.sort_array(F.collect_list(F.struct("obs_date", record)))
    return F.concat(F.lit("["), F.array_join(sorted_records["record"], ","), F.lit("]"))


def parse_record_rows(documents_df: DataFrame, *columns: str) -> DataFrame:
    """Flatten score histories into rows of ``date_ms``, ``score``, ``pc1`` and ``pc2``."""
    records_df = documents_df.select(
        *columns, F.inline(F.from_json("document", RECORDS_SCHEMA))
    )
    return records_df.withColumnRenamed("date", "date_ms")
