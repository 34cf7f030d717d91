"""Tests for validating and cleaning provider responses. The corrupted bodies are synthetic."""

from __future__ import annotations

from tests.support import (
    body,
    day,
    make_df,
    make_timestamp,
    rows,
    read_output_rows,
    write_tables,
)
from tidegauge.operators import payloads
from tidegauge.plans import responses


def values(*raw_values: str | None) -> str:
    return body(
        *[(day(offset), raw_value) for offset, raw_value in enumerate(raw_values)]
    )


# (HTTP status, body, expected validation status, values retained by clean_coerce)
CASES = [
    (200, values("1.5", ".", "", "abc", "1e3", " -2 "), "ok", [1.5, 1000.0, -2.0]),
    (200, values("1", "NaN", "inf", "1d", "0x1p3", "1_000"), "ok", [1.0]),
    (200, body((day(0), "1"), (None, ".")), "ok", [1.0]),
    (200, body((day(0), "1"), ("pending", "2")), "ok", []),
    (200, body((day(0), "1"), ("pending", ".")), "ok", [1.0]),
    (200, values("1", None), "bad_record", [1.0]),
    (200, body((day(0), "1"), (None, "2")), "bad_record", [1.0]),
    (
        200,
        '{"observations": [7, null, {"date": "2024-01-01", "value": "1"}]}',
        "bad_record",
        [1.0],
    ),
    (200, values(".", "."), "empty", []),
    (200, values(), "empty", []),
    (200, '{"error_code": 400}', "no_observations", []),
    (200, '{"observations": "[]"}', "no_observations", []),
    (200, '{"Observations": []}', "no_observations", []),
    (200, "<html>", "malformed", []),
    (200, "", "malformed", []),
    (200, None, "malformed", []),
    (200, values("1")[:-1], "malformed", []),
    (200, values("1") + "}", "malformed", []),
    (200, values("1") + "," + values("1"), "malformed", []),
    (200, values("1") + '],"x":[1', "malformed", []),
    (200, values("1") + '],"closed":true}<html>', "malformed", []),
    (200, values("1") + ',{"seal":""}]}<html>', "malformed", []),
    (200, '1],"payload":[{"seal":""},' + values("1"), "malformed", []),
    (200, '{"seal":[7],' + values("1")[1:], "ok", [1.0]),
    (200, f"[{values('1')}]", "malformed", []),
    (200, values("1").replace('"', "'"), "malformed", []),
    (203, values("1"), "http_error", [1.0]),
    (429, values("1"), "http_error", []),
    (None, None, "network_error", []),
]


def make_responses_df(spark):
    records = [
        (run_id, "a", http_status, response_body)
        for run_id, (http_status, response_body, _, _) in enumerate(CASES)
    ]
    return make_df(
        spark, "run_id INT, series STRING, http_status INT, body STRING", records
    )


def test_first_failed_check_determines_status(spark):
    statuses = rows(
        payloads.validate_responses(make_responses_df(spark)).select("run_id", "status")
    )
    assert statuses == [(run_id, case[2]) for run_id, case in enumerate(CASES)]


def test_clean_coerce_drops_invalid_records_without_rejecting_response(spark):
    cleaned_df = payloads.clean_coerce(
        payloads.coerce_responses(make_responses_df(spark))
    ).select("run_id", "record_no", "obs_value")
    assert [(run_id, value) for run_id, _, value in rows(cleaned_df)] == [
        (run_id, value) for run_id, case in enumerate(CASES) for value in case[3]
    ]


def test_clean_strict_renumbers_points_and_does_not_validate_dates(spark):
    points = rows(
        payloads.clean_strict(make_responses_df(spark)).select(
            "run_id", "point_no", "d", "v"
        )
    )
    assert points[:3] == [
        (0, 1, "2024-01-01", 1.5),
        (0, 2, "2024-01-05", 1000.0),
        (0, 3, "2024-01-06", -2.0),
    ]
    assert (3, 2, "pending", 2.0) in points
    assert {point[0] for point in points} == {
        run_id for run_id, case in enumerate(CASES) if case[2] == "ok"
    }


def test_failed_and_rejected_responses_are_quarantined(spark, tmp_path, out):
    response_rows = [
        (1, "a", make_timestamp(0), 500, "oops", None),
        (1, "b", make_timestamp(0), 200, body(("soon", "1")), None),
    ]
    data_dir = write_tables(tmp_path, responses=response_rows * 2)
    responses.validate_responses(spark, data_dir, out)
    responses.clean_coerce(spark, data_dir, out)
    assert read_output_rows(
        spark, f"{out}/failed_responses", "status STRING, http_status INT, body STRING"
    ) == [("http_error", 500, "oops")]
    assert read_output_rows(
        spark, f"{out}/rejected_responses", "series STRING, invalid_date STRING"
    ) == [("b", "soon")]
