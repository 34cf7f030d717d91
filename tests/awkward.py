"""A small synthetic test dataset in which most rows are edge cases."""

from __future__ import annotations

import math
import random
from datetime import date, datetime
from pathlib import Path

from tests.support import body, day, make_timestamp, write_tables

SERIES_CATALOG = [
    ("SPREAD", "term_spread", "d", 5, None, 1),
    ("REPO", "reverse_repo", "d", 5, 2, 2),
    ("ASSETS", "bank_assets", "w", 3, 1, 3),
    ("CLAIMS", "jobless_claims", "w", 6, None, 4),
    ("TONE", "vendor_tone", "d", 7, None, None),
    ("TREASURY", 'treasury "account"', "w", 3, 2, None),
]
FEATURE_CODES = ["SPREAD", "REPO", "ASSETS", "CLAIMS", "TONE"]
NULL_OR_NON_FINITE = [None, math.nan, math.inf, -math.inf]

# This local time does not exist in New York: it falls in the daylight saving gap.
DST_GAP_TIMESTAMP = datetime(2024, 3, 10, 2, 30, 0, 250_000)

# Synthetic payloads and CSV lines, deliberately malformed for the tests.
EDGE_CASE_BODIES = [
    None,
    "",
    "<html>",
    "null",
    "[]",
    '{"error_code": 400}',
    '{"observations": null}',
    '{"observations": "none"}',
    '{"observations": {"date": "2024-01-01"}}',
    '{"observations": []}',
    '{"observations": [{"date": "2024-01-01", "value": "1"}',
    '{"observations": [{"date": "2024-01-01", "value": "1"}]} and more',
    '\n{"observations" :\n[{"value": "2", "x": [{}], "date": "2024-01-01"}, {"value": "."}]}\n',
    body((day(0), "1"), (day(1), None)),
    body((day(0), "1"), (None, "2")),
    body(
        (day(0), "1"), ("2024-02-30", "2"), ("2024-1-5", "3"), ('line\nbreak "é"', "4")
    ),
    body((day(0), "."), (day(1), "n/a")),
]
EDGE_CASE_VALUES = [
    ".",
    "",
    " . ",
    "NaN",
    "inf",
    "1d",
    "0x1p3",
    "1_000",
    "1e999",
    " -2 ",
    "+.5",
    "7.",
    "1E-3",
    "3\n",
]
EDGE_CASE_CSV_LINES = [
    "",
    "date,themes,tone,volume",
    " ",
    '"2024-06-24","ECON_A;""B"", C","1.5","3"',
    '2024-06-24,"",,',
    '2024-06-24,ECON_"A",1,1',
    '2024-06-24,"ECON_A"x,1,1',
    '2024-06-24,"ECON_A,1,1',
    "2024-06-24,ECON_A,1",
    "2024-06-24,ECON_A,1,1,",
    "2024-06-31,ECON_A,1,1",
    ",ECON_A,1,1",
    "2024-06-24,ECON_A, 1,1",
    "2024-06-24,ECON_A,1e999,1",
    "2024-06-24,ECON_A,1,1.0",
    "2024-06-24,ECON_A,1,9223372036854775808",
    "2024-06-23,ECON_A,2,-1",
    "2024-06-22, ECON_A;ECON_é\\ ,,4",
]


def _generate_observations(rng: random.Random) -> list[tuple]:
    records = []
    for market in (1, 2, 3, 4, 99):
        for code in [
            *FEATURE_CODES,
            "TREASURY",
            "GOVYIELD",
            "CORPYIELD",
            "spread",
            "TONE ",
        ]:
            is_weekly = code in ("ASSETS", "CLAIMS", "TREASURY")
            outage_start = rng.randrange(-150, 175)
            for offset in range(
                -300, 190, 7 if is_weekly else 1 if code in FEATURE_CODES else 23
            ):
                if rng.random() < 0.2 or outage_start <= offset < outage_start + 25:
                    continue
                value = round(
                    math.sin(offset / 30) * (3 if market < 3 else 0.3)
                    + rng.gauss(0, 0.5),
                    3,
                )
                value = {(2, "REPO"): 0.1, (3, "ASSETS"): 4e9 + value * 1000}.get(
                    (market, code), value
                )
                received_at = make_timestamp(
                    offset + rng.choice([0, 0, 0, 0, -1, 20]),
                    seconds=rng.uniform(0, 86_400),
                )
                records += [
                    (market, code, day(offset), value, received_at)
                ] * rng.choice([1, 1, 1, 2])
                if rng.random() < 0.1 and (market, code) != (2, "REPO"):
                    revised_value = rng.choice(
                        [*NULL_OR_NON_FINITE, value - 1, value + 1, value + 40]
                    )
                    records.append(
                        (
                            market,
                            code,
                            rng.choice([day(offset)] * 5 + [None]),
                            revised_value,
                            received_at,
                        )
                    )
    for feature_idx, code in enumerate(FEATURE_CODES):
        records += [
            (5, code, day(offset), 0.1, make_timestamp(offset))
            for offset in range(-40, 40)
        ]
        records.append(
            (6, code, day(feature_idx), 1.0 + feature_idx, DST_GAP_TIMESTAMP)
        )
        records += [
            (
                7,
                code,
                day(offset),
                (-1.0) ** feature_idx * offset,
                make_timestamp(offset),
            )
            for offset in (1, 2)
        ]
        records += [
            (
                8,
                code,
                day(offset),
                float(feature_idx * (offset > 40) * (offset % (feature_idx + 2))),
                make_timestamp(offset),
            )
            for offset in range(61)
        ]
    return records + [
        (9, "SPREAD", day(3), 1.0, make_timestamp(3)),
        (9, "REPO", date(2014, 6, 29), 1.0, make_timestamp(0)),
    ]


def _generate_news(rng: random.Random) -> list[tuple]:
    themes = [
        "ECON_A",
        "ECON_B",
        "ECON_",
        "ECON_é",
        "ECON_\U0001f4c8",
        "ECON_Ａ",
        "ECON_Z",
        "ECONOMY",
        " ECON_A",
        "econ_a",
        "",
    ]
    records = []
    for record_id in range(2500):
        published_at = make_timestamp(
            rng.randrange(-20, 190), hours=rng.choice([0, 6, 18, rng.uniform(0, 24)])
        )
        received_at = published_at + (
            make_timestamp(0, hours=rng.choice([-3, 1, 1, 48, 48.001, 900]))
            - make_timestamp(0)
        )
        row = (
            record_id,
            rng.choice([1, 1, 1, 2, 3, 4, 99, None]),
            rng.choice([published_at] * 30 + [None, DST_GAP_TIMESTAMP]),
            received_at,
            rng.choice(
                ["a.example"] * 9
                + ["A.EXAMPLE", "", None, f"{rng.randrange(60)}.example"]
            ),
            rng.choice([";".join(rng.choices(themes, k=3))] * 20 + [None]),
            rng.choice([round(rng.gauss(0, 2), 2)] * 30 + NULL_OR_NON_FINITE),
            rng.choice([1, 1, 2, 5, 40, 0, -1, None]),
        )
        records += [row] * rng.choice([1, 1, 1, 3])
    return records


def _generate_downloads(rng: random.Random) -> tuple[list[tuple], list[tuple]]:
    runs = []
    responses = []
    unused_bodies = list(EDGE_CASE_BODIES)
    for run_id in rng.sample(range(1000), 40):
        started_at = rng.choice(
            [
                DST_GAP_TIMESTAMP,
                make_timestamp(170),
                make_timestamp(170, microseconds=1),
                make_timestamp(175, hours=5),
            ]
        )
        runs.append(
            (
                run_id,
                rng.choice([1, 2, 3, 4, 5, 99]),
                rng.choice(["snapshot"] * 6 + ["index"] * 3 + ["audit"]),
                started_at,
            )
        )
    for run_id, _, _, started_at in [
        *runs[1:],
        (-1, 1, "unknown run", make_timestamp(170)),
    ]:
        for code in ["SPREAD", "REPO", "ASSETS", "CLAIMS", "TREASURY", "repo"]:
            dates = [day(rng.randrange(-220, 185)) for _ in range(40)]
            payload = body(
                *[
                    (d, rng.choice([str(rng.randrange(9))] * 30 + EDGE_CASE_VALUES))
                    for d in dates
                ]
            )
            status = 200
            error = None
            random_value = rng.random()
            if random_value < 0.09 and unused_bodies:
                payload = unused_bodies.pop()
            elif random_value > 0.96:
                # The API keys in this error message are fake.
                status = rng.choice([203, 429, None])
                error = "timed out: ?api_key=made-up&x=1 api_key= api_key=a/b"
            responses += [
                (
                    run_id,
                    code,
                    make_timestamp(170 + random_value),
                    status,
                    payload,
                    error,
                )
            ] * rng.choice([1] * 50 + [0, 2, 2, 3])
    return runs, responses


def _generate_news_files(rng: random.Random) -> list[tuple]:
    records = []
    for file_id in rng.sample(range(1000), 40):
        lines = rng.choices(EDGE_CASE_CSV_LINES, k=6) + [
            f"{day(rng.randrange(170, 180))},ECON_A,{rng.randrange(9)},2"
        ]
        csv_text = rng.choice(["\n", "\r\n"]).join(
            ["date,themes,tone,volume", *lines, *rng.choice([[], [""]])]
        )
        received_at = rng.choice(
            [
                DST_GAP_TIMESTAMP,
                make_timestamp(180),
                make_timestamp(180, microseconds=1),
            ]
        )
        records.append(
            (
                file_id,
                rng.choice([1, 2, 99]),
                day(rng.randrange(175, 180)),
                received_at,
                rng.choice([csv_text] * 6 + ["", None]),
            )
        )
    return records


def build_edge_case_tables() -> dict[str, list[tuple]]:
    """Generate deterministic rows for every input table, keyed by table name."""
    rng = random.Random(7)
    runs, responses = _generate_downloads(rng)

    def random_amount() -> float | None:
        return rng.choice([round(rng.uniform(0, 100), 2)] * 40 + NULL_OR_NON_FINITE)

    def random_sale_time() -> datetime | None:
        return rng.choice([make_timestamp(rng.uniform(-8600, -8200))] * 30 + [None])

    event_types = ["click", "error", "purchase", "signup", "view", "CLICK", None]
    return {
        "series_catalog": SERIES_CATALOG,
        "holidays": [("a", day(offset), None) for offset in (0, 0, 5, 44, 45, 100, -30)]
        + [("b", day(1), "Day")],
        "markets": [
            (1, "One", 1, "a", 2.0),
            (2, "Two", 1, "b", math.nan),
            (3, "Trois", 1, None, 5.0),
            (4, "One", None, "unknown", 1.0),
            *[
                (market, "Small", 2, "a", weight)
                for market, weight in zip(
                    range(5, 11), [1.0, 1.0, 0.0, None, -1.0, 1.0]
                )
            ],
        ],
        "fetch_runs": runs,
        "responses": responses,
        "observations": _generate_observations(rng),
        "news": _generate_news(rng),
        "news_files": _generate_news_files(rng),
        "stress_labels": [
            (
                rng.choice([1, 2, 3, 77]),
                day(rng.randrange(-170, 180)),
                rng.choice([0, 0, 1, 2, None]),
            )
            for _ in range(400)
        ],
        "lineitem": [
            (random_sale_time(), random_amount(), random_amount(), random_amount())
            for _ in range(900)
        ],
        "orders": [(random_sale_time(), random_amount()) for _ in range(400)],
        "events": [
            (
                rng.choice([1, 2, 3, None]),
                make_timestamp(rng.uniform(-5, 33)),
                rng.choice(event_types),
                random_amount(),
            )
            for _ in range(500)
        ],
    }


def write_edge_case_tables(output_dir: Path) -> str:
    """Write the edge-case tables to ``output_dir``."""
    return write_tables(output_dir, **build_edge_case_tables())
