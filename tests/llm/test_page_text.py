"""Tests for main-text extraction. All pages are synthetic."""

from __future__ import annotations

import random
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import LONG_TEXT, prose, add_conflicting_columns
from tests.support import make_df, rows
from tidegauge.llm.crf import Crf, pair_marginals, viterbi
from tidegauge.llm.page_blocks import parse_blocks
from tidegauge.llm.page_text import extract_main_text, fit_extractor, main_text

FRAGMENTS = [
    *"<>/!-[]&#;=\"' x9",
    "<p",
    "<h1>",
    "</div>",
    "<div class",
    "<svg>",
    "<a href>",
    "<![",
]
BOILERPLATE_TEMPLATES = [
    '<nav><a href="/">{}</a></nav>',
    '<div><a href="/">{}</a></div>',
    '<div class="cookieBanner">{}</div>',
    "<aside><p>{}.</p></aside>",
    '<section id="comments"><article><p>{}.</p></article></section>',
    "<footer>© {}</footer>",
]


def page(seed: int) -> tuple[str, str]:
    rng = random.Random(seed)

    def random_text() -> str:
        return prose(rng.randrange(10**9), rng.randint(1, 50))

    def random_boilerplate() -> str:
        return "".join(
            template.format(random_text())
            for template in rng.sample(BOILERPLATE_TEMPLATES, rng.randrange(4))
        )

    lines = [random_text() + "." for _ in range(rng.randint(2, 8))]
    body = "".join(
        f"<p>{line}" + f'<div class="ad">{random_text()}</div>' * (rng.random() < 0.2)
        for line in lines[1:]
    )
    tag = rng.choice(["article", "main", "div"])
    return (
        f"<body>{random_boilerplate()}<{tag}><h1>{lines[0]}</h1>{body}</{tag}>{random_boilerplate()}",
        "\n".join(lines),
    )


@pytest.fixture(scope="module")
def model(spark):
    labelled_pages = [
        *map(page, range(150)),
        page(0),
        (None, "x"),
        ("<p>x", None),
        ("", ""),
    ]
    return fit_extractor(
        add_conflicting_columns(
            make_df(spark, "html STRING, main_text STRING", labelled_pages)
        )
    )


def test_viterbi_and_marginals_match_brute_force():
    rng = np.random.default_rng(0)
    for length in range(1, 8):
        emissions, transitions, edge_types = (
            rng.normal(size=length),
            rng.normal(size=(3, 2, 2)),
            rng.integers(3, size=length),
        )
        potentials = transitions[edge_types] * (np.arange(length) > 0)[
            :, None, None
        ] + emissions[:, None, None] * [0, 1]
        paths = np.array(list(product((0, 1), repeat=length)))
        weights = np.exp(
            [
                potentials[np.arange(length), [0, *path[:-1]], path].sum()
                for path in paths
            ]
        )
        model = Crf(
            {str(i): emission for i, emission in enumerate(emissions)},
            transitions.tolist(),
        )
        features = [[str(i), "unseen"] for i in range(length)]
        assert viterbi(model, features, edge_types) == paths[weights.argmax()].tolist()
        log_partition, marginals = pair_marginals(
            np.vstack([potentials] * 2), np.array([length] * 2)
        )
        assert log_partition == pytest.approx(2 * np.log(weights.sum()))
        assert marginals[length:, :, 1].sum(axis=1) == pytest.approx(
            weights @ paths / weights.sum()
        )


def test_parse_blocks_decodes_entities_trims_whitespace_and_strips_code():
    html = """<title>t</title><script>a = "</p><p>code"</script><style>p {}</style><!-- <p>note -->
        <P> Fish &amp;amp;\n<b>chi</b>ps&nbsp;&#233;&#x1F600; <svg><text>icon</text></svg>1 < 2<br>next
        <ul><li>one<li>two</ul>tail</span></div><![weird]>end"""
    assert parse_blocks(html)[0] == [
        "Fish &amp; chips é😀 1 < 2",
        "next",
        "one",
        "two",
        "tail",
        "end",
    ]


@settings(deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_parse_blocks_tolerates_malformed_html(fragments):
    texts, features, edge_types = parse_blocks("".join(fragments))
    assert len(texts) == len(features) == len(edge_types)


def test_held_out_pages_are_extracted_exactly(model):
    assert (
        np.mean(
            [
                main_text(model, html) == text
                for html, text in map(page, range(1000, 1300))
            ]
        )
        >= 0.98
    )


def test_extract_main_text_handles_edge_cases(spark, model):
    nested_html = (
        "<article><h1>Deep.</h1>"
        + "<div>" * 20_000
        + f"<p>{LONG_TEXT}.&#"
        + "9" * 5000
        + ";"
    )
    cases = [
        (1, None, ""),
        (2, "", ""),
        (3, "<nav><a href=/>Home</a>", ""),
        *[(None, *page(2000))] * 2,
    ]
    cases += [(4, nested_html, f"Deep.\n{LONG_TEXT}.\ufffd")]
    records = [(page_id, html, "old") for page_id, html, _ in cases]
    pages_df = add_conflicting_columns(
        make_df(spark, "page_id BIGINT, html STRING, TEXT STRING", records)
    )
    result_df = extract_main_text(pages_df, model).select(
        "page_id", "text", "n_chars", "key"
    )
    assert rows(result_df) == rows(
        (page_id, text, len(text), "key") for page_id, _, text in cases
    )
    assert rows(extract_main_text(pages_df.limit(0), model)) == []
