"""Tests for news file ingestion and tone aggregation."""

from __future__ import annotations

import math
from pathlib import Path

from tests.awkward import DST_GAP_TIMESTAMP, EDGE_CASE_CSV_LINES
from tests.support import day, make_df, make_timestamp, rows, read_output_rows
from tidegauge.operators.tone import filter_themes, weighted_tone
from tidegauge.plans.news_ingest import ingest_deliveries
from tidegauge.sources.news_files import land_deliveries, read_tone_csv
from tidegauge.sources.tables import SCHEMAS

CSV_HEADER = "date,themes,tone,volume\n"
NEWS_SCHEMA = "news_date DATE, themes STRING, tone DOUBLE, volume BIGINT"


def test_weighted_tone_uses_only_finite_tones_with_positive_volume(spark):
    records = [
        (day(0), "TAX;ECON_A", 2.0, 1),
        (day(0), "ECON_A;ECON_B", -1.0, 3),
        (day(0), "SOCIOECON_X;ECONOMY", 9.0, 5),
        (day(0), "ECON_A", None, 8),
        (day(0), "ECON_A", math.nan, 8),
        (day(1), "ECON_A", 4.0, 0),
    ]
    assert rows(weighted_tone(filter_themes(make_df(spark, NEWS_SCHEMA, records)))) == [
        (day(0), 4, 4, -0.25),
        (day(1), 1, 0, None),
    ]


def test_weighted_tone_is_exact_for_identical_tones(spark):
    records = [
        (day(offset), "ECON_A", 0.1, volume)
        for offset in range(20)
        for volume in (3, offset + 1)
    ]
    assert {
        row[-1] for row in rows(weighted_tone(make_df(spark, NEWS_SCHEMA, records)))
    } == {0.1}


def test_lines_round_trip_through_landing_directory(spark, out):
    # Synthetic, deliberately corrupted lines.
    lines = [
        *EDGE_CASE_CSV_LINES,
        "lone\rreturn",
        '\\"',
        '"',
        '""',
        "#hash",
        "\0nul\0",
        "﻿mark",
        "\ttab ",
        "x" * 100_000,
    ]
    delivery = (1, 7, day(0), DST_GAP_TIMESTAMP)
    landing = land_deliveries(
        make_df(spark, SCHEMAS["news_files"], [(*delivery, "\r\n".join(lines))]), out
    )
    assert rows(landing.read().fillna("")) == [
        (*delivery, line_no, line) for line_no, line in enumerate(lines, 1)
    ]


def test_reads_raw_files_from_partition_directories(spark, tmp_path):
    partition_dir = tmp_path / "market_id=7" / "file_date=2024-01-01"
    partition_dir.mkdir(parents=True)
    themes = 'a, "b"' * 20_000
    (partition_dir / "news.csv").write_text(
        CSV_HEADER + '2024-01-01,"' + themes.replace('"', '""') + '",1.5,\n\noops'
    )
    lines_df = read_tone_csv(spark, str(tmp_path)).select(
        "market_id", "file_date", "line_no", "status", "themes", "tone", "volume"
    )
    assert rows(lines_df) == [
        (7, day(0), 2, "ok", themes, 1.5, None),
        (7, day(0), 4, "bad_shape", None, None, None),
    ]


def test_redelivery_replaces_rows_from_earlier_file(spark, out, stop_at_write):
    def ingest():
        return rows(
            ingest_deliveries(
                make_df(spark, SCHEMAS["news_files"], deliveries), out
            ).read()
        )

    deliveries = [
        (
            1,
            7,
            day(1),
            make_timestamp(5),
            f"{CSV_HEADER}2024-01-02,ECON_A,1,1\n2024-01-01,ECON_A,1,1\noops",
        ),
        (2, 7, day(2), make_timestamp(5), f"{CSV_HEADER}2024-01-02,ECON_A,3,1"),
        (3, 8, day(1), make_timestamp(5), f"{CSV_HEADER}2024-01-02,ECON_A,1,1"),
    ]
    assert ingest() == [
        (7, day(0), 1, 1, 1.0),
        (7, day(1), 2, 2, 2.0),
        (8, day(1), 1, 1, 1.0),
    ]

    deliveries += [
        (4, 7, day(1), make_timestamp(6), f"{CSV_HEADER}2024-01-02,ECON_A,7,3"),
        (5, 7, day(2), make_timestamp(4), f"{CSV_HEADER}2024-01-09,ECON_A,9,9"),
        (6, 8, day(1), make_timestamp(5), None),
    ]
    with stop_at_write("daily_tone"):
        ingest()
    assert ingest() == ingest() == [(7, day(1), 2, 4, 6.0)]
    quarantined = read_output_rows(
        spark,
        f"{out}/quarantine",
        "file_id BIGINT, line_no INT, reason STRING, line STRING",
    )
    assert quarantined == [(1, 4, "bad_shape", "oops")]


def test_tone_is_weighted_when_total_volume_overflows_bigint(spark, out):
    max_volume_line = f"2024-01-01,ECON_A,5,{2**63 - 1}\n"
    low_volume_line = "2024-01-01,ECON_A,-3,2"
    deliveries = [
        (1, 7, day(0), make_timestamp(5), CSV_HEADER + max_volume_line * 2),
        (2, 7, day(1), make_timestamp(5), CSV_HEADER + low_volume_line),
    ]
    tone_table = ingest_deliveries(
        make_df(spark, SCHEMAS["news_files"], deliveries), out
    )
    assert rows(tone_table.read()) == [(7, day(0), 3, None, 5.0)]


def test_incremental_load_does_not_reread_earlier_files(spark, out, stop_at_write):
    deliveries = [
        (i, 7, day(i), make_timestamp(5), f"{CSV_HEADER}2024-01-01,ECON_A,{i},1")
        for i in (1, 3)
    ]
    with stop_at_write("landing_receipts"):
        ingest_deliveries(make_df(spark, SCHEMAS["news_files"], deliveries[:1]), out)
    ingest_deliveries(make_df(spark, SCHEMAS["news_files"], deliveries[:1]), out)
    for file in Path(out, "landing").rglob("*.csv"):
        file.write_text(
            "made unreadable by the test, since its checksum no longer fits"
        )
    tone_table = ingest_deliveries(
        make_df(spark, SCHEMAS["news_files"], deliveries), out
    )
    assert rows(tone_table.read()) == [(7, day(0), 2, 2, 2.0)]
