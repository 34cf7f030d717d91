"""Tests for chat formatting. All conversations are synthetic."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import LONG_TEXT, add_conflicting_columns
from tests.support import make_df, rows
from tidegauge.llm.chats import (
    CHATML,
    ChatTemplate,
    format_chats,
    audit_formatted_chats,
    format_and_audit_chats,
)

EVENTS_SCHEMA = "conv_id BIGINT, seq BIGINT, turn BIGINT, message_id STRING, kind STRING, role STRING, text STRING"
FRAGMENTS = [*"\\#01n\n <", "###", "</turn>", "</turn", "<|im_end|>", "<|im_", "é"]
ADVERSARIAL_TEXT = st.lists(st.sampled_from(FRAGMENTS)).map("".join)


def make_events_df(spark, events: list[tuple]):
    return add_conflicting_columns(
        make_df(spark, EVENTS_SCHEMA, random.Random(1).sample(events, len(events)))
    )


@pytest.mark.parametrize("template", [ChatTemplate(), CHATML])
@settings(deadline=None)
@given(st.lists(st.tuples(ADVERSARIAL_TEXT, ADVERSARIAL_TEXT)))
def test_turns_round_trip_through_template(template, turns):
    formatted = "".join(
        template.heading(role) + template.escape(text) + template.closing
        for role, text in turns
    )
    assert template.parse(formatted) == turns
    assert not any(
        control in template.escape(text)
        for _, text in turns
        for control in template.controls
    )


def test_rejects_template_with_spoofable_delimiter():
    with pytest.raises(ValueError, match="control string"):
        ChatTemplate(closing="###\n")


def test_merges_deltas_edits_regenerations_and_deletions_into_final_messages(spark):
    event_log = [
        (0, "q", "message", "user", "Helo"),
        (1, "a", "message", "assistant", "Wro"),
        (0, "q", "edit", None, "Hello ###"),
        (1, "a", "delta", None, "ng"),
        (1, "a", "regenerate", None, None),
        (1, "a", "delta", None, "Hi"),
        (1, "a", "delta", None, "\\"),
        (1, "a", "delta", None, "\\"),
        (1, "a", "rating", "user", "good"),
        (0, "q", "delta", None, "straggler"),
        (2, "x", "message", "user", "oops"),
        (2, "x", "delete", None, None),
        (2, "x", "delta", None, "straggler"),
    ]
    events = [(1, seq, *event) for seq, event in enumerate(event_log)]
    expected_text = "### user\nHello \\0</turn>\n### assistant\nHi\\\\\\\\</turn>\n"
    assert rows(format_chats(make_events_df(spark, events * 2))) == [
        (1, 0, 0, 2, expected_text, [{"start": 39, "end": 45}])
    ]


def test_large_conversation_and_edge_case_rows_round_trip(spark):
    conversations = {
        1: [
            (("user", "assistant")[i % 2], LONG_TEXT if 4 < i < 9 else f"é</turn>\n{i}")
            for i in range(700)
        ],
        None: [("", "")],
        2: [("user", "tied"), ("assistant", "tied"), ("assistant", "last")],
    }
    events = [
        (1, turn, turn, "m", "message", *message)
        for turn, message in enumerate(conversations[1])
    ]
    events += [
        (None, None, None, None, "message", None, None),
        (3, 0, 0, "m", "delete", None, None),
        (None,) * 7,
    ]
    events += [
        (2, 0, turn, message_id, "delta", *message)
        for turn, message_id, message in zip([5, 5, None], "abc", conversations[2])
    ]

    def compute_expected_audit(turns: list[tuple]) -> tuple:
        assistant_text = "".join(text for role, text in turns if role == "assistant")
        full_text = "".join(f"{role}\n{text}\n" for role, text in turns)
        return (
            len(turns),
            sha256(full_text.encode()).hexdigest(),
            len(assistant_text),
            sha256(assistant_text.encode()).hexdigest(),
        )

    formatted_df = format_chats(make_events_df(spark, events))
    # Every second long text pushes the current piece past one million characters.
    expected_pieces = [
        (0, 0),
        (0, 1),
        (0, 2),
        *[(section, 0) for section in range(1, 6)],
    ]
    assert (
        rows(formatted_df.filter("conv_id = 1").select("section", "piece"))
        == expected_pieces
    )
    expected = rows(
        (conv_id, *compute_expected_audit(turns))
        for conv_id, turns in conversations.items()
    )
    assert rows(audit_formatted_chats(formatted_df).drop("formatted_chars")) == expected
    assert (
        rows(
            format_and_audit_chats(make_events_df(spark, events)).drop(
                "formatted_chars"
            )
        )
        == expected
    )
    assert rows(format_and_audit_chats(make_events_df(spark, []))) == []
