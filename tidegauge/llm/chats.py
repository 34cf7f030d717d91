"""Build training text from the event logs of a chat service.

Each event has a ``conv_id``, the ``turn`` and ``message_id`` it applies to, a sequence number ``seq``,
a ``role``, a ``text`` and one of the following values for ``kind``:

- ``message`` starts a message with its initial text;
- ``delta`` appends streamed text;
- ``regenerate`` discards the text and restarts streaming;
- ``edit`` replaces the text and ends streaming, so late deltas from the old stream are ignored;
- ``delete`` removes the message until a later ``message`` or ``regenerate`` event.
"""

from __future__ import annotations

import hashlib
import itertools
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tidegauge.operators.planning import find_hot_keys

TURNS_PER_SECTION = 128
CHARS_PER_PIECE = 1 << 20
LOSS_ROLE = "assistant"

_PIECE_TYPE = pa.struct(
    {
        "conv_id": pa.int64(),
        "section": pa.int64(),
        "piece": pa.int64(),
        "n_turns": pa.int64(),
        "text": pa.string(),
        "loss_spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
    }
)
_DIGEST_TYPE = pa.struct(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``opening``, the role, a newline, the text and ``closing``.

    Roles and texts are escaped: backslashes are doubled, and each token in ``controls`` becomes a backslash
    followed by its index. A newline in a role becomes ``\\n``. This prevents a message from injecting a fake turn.
    """

    opening: str = "### "
    closing: str = "</turn>\n"
    controls: tuple[str, ...] = ("###", "</turn>")

    def __post_init__(self) -> None:
        is_safe = 0 < len(self.controls) <= 10 and all(
            re.fullmatch(r"[^\\\dn][^\\]*", token) for token in self.controls
        )
        end_token = self.closing.rstrip("\n")
        if (
            not is_safe
            or end_token not in self.controls
            or any(
                end_token.startswith(end_token[i:]) for i in range(1, len(end_token))
            )
        ):
            raise ValueError(
                "the closing must be a control string that cannot overlap itself or an escape"
            )

    def escape(self, text: str) -> str:
        """The text without any control string."""
        text = text.replace("\\", "\\\\")
        for i, token in enumerate(self.controls):
            text = text.replace(token, f"\\{i}")
        return text

    def unescape(self, text: str) -> str:
        """Reverse ``escape``."""
        replacements = {"\\": "\\", "n": "\n"} | {
            str(i): token for i, token in enumerate(self.controls)
        }
        return re.sub(r"\\(.)", lambda match: replacements[match[1]], text)

    def heading(self, role: str) -> str:
        """Return the header that precedes a turn's text."""
        return self.opening + self.escape(role).replace("\n", "\\n") + "\n"

    def parse(self, formatted: str) -> list[tuple[str, str]]:
        """Parse a formatted piece into one (role, text) pair per turn."""
        turns = (
            turn.removeprefix(self.opening).partition("\n")
            for turn in formatted.split(self.closing)[:-1]
        )
        return [(self.unescape(role), self.unescape(text)) for role, _, text in turns]


CHATML = ChatTemplate(
    "<|im_start|>", "<|im_end|>\n", ("<|im_start|>", "<|im_end|>", "<|endoftext|>")
)


def _resolve_message(events: Iterable[tuple]) -> tuple[str, str] | None:
    """Return the final role and text of one message, or None if it was deleted or never started."""
    final_role, parts, state = "", [], "unborn"
    for (*_, kind, role, text), _ in itertools.groupby(events):
        if kind in ("message", "regenerate"):
            parts, state = [text], "streaming"
        elif kind == "delta" and state in ("unborn", "streaming"):
            parts.append(text)
            state = "streaming"
        elif kind == "edit" and state != "deleted":
            parts, state = [text], "edited"
        elif kind == "delete":
            state = "deleted"
        else:
            continue
        final_role = role or final_role
    return (final_role, "".join(parts)) if state in ("streaming", "edited") else None


def _render_pieces(
    template: ChatTemplate, messages: Iterable[tuple[str, str]]
) -> Iterator[tuple[int, str, list]]:
    """Render messages into pieces, yielding the turn count, text and loss spans of each."""
    turns, spans, n_chars = [], [], 0
    for role, text in messages:
        heading = template.heading(role)
        body = template.escape(text)
        if role == LOSS_ROLE:
            spans.append((n_chars + len(heading), n_chars + len(heading) + len(body)))
        turns.append(heading + body + template.closing)
        n_chars += len(turns[-1])
        if n_chars >= CHARS_PER_PIECE:
            yield len(turns), "".join(turns), spans
            turns, spans, n_chars = [], [], 0
    if turns:
        yield len(turns), "".join(turns), spans


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    return (row for batch in batches for row in zip(*batch.to_pydict().values()))


def _replay_events(
    template: ChatTemplate, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pieces, n_chars = [], 0
    for section_key, events in itertools.groupby(_iter_rows(batches), itemgetter(0, 1)):
        messages = filter(
            None,
            (
                _resolve_message(group)
                for _, group in itertools.groupby(events, itemgetter(2, 3))
            ),
        )
        for piece_index, (n_turns, text, spans) in enumerate(
            _render_pieces(template, messages)
        ):
            pieces.append((*section_key, piece_index, n_turns, text, spans))
            n_chars += len(text)
            if n_chars >= CHARS_PER_PIECE:
                yield pa.RecordBatch.from_struct_array(pa.array(pieces, _PIECE_TYPE))
                pieces, n_chars = [], 0
    yield pa.RecordBatch.from_struct_array(pa.array(pieces, _PIECE_TYPE))


def format_chats(
    events: DataFrame, template: ChatTemplate = ChatTemplate(), spread: bool = True
) -> DataFrame:
    """Replay the events and render the final messages. Return ``conv_id``, ``section``, ``piece``, ``n_turns``,
    ``text`` and ``loss_spans``, the half-open code point ranges of the assistant's text.

    A typical conversation produces one row. A long one is partitioned into sections of 128 turn numbers, which are
    replayed in parallel and split at a turn boundary after about a million characters. Concatenate its rows by
    section and piece to get the full text. With ``spread=False`` the rows are the same, but each conversation
    stays in one partition, in that order.

    Messages are ordered by turn and message id, and their events are applied in ``seq`` order; nulls sort last,
    and ties are broken by kind, role and text. Redelivered events are deduplicated. Unknown kinds and extra
    columns are ignored. A null text or role is treated as empty, and a null ``conv_id`` is a valid grouping key.
    A conversation with no remaining messages produces no rows.
    """
    turn = F.col("turn").cast("bigint")
    normalized = events.select(
        F.col("conv_id").cast("bigint"),
        F.floor(turn / TURNS_PER_SECTION).alias("section"),
        turn,
        "message_id",
        "seq",
        *[
            F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
            for name in ("kind", "role", "text")
        ],
    )
    partitioned = (
        normalized.repartition("conv_id", "section")
        if spread
        else normalized.repartition("conv_id")
    )
    ordered = partitioned.sortWithinPartitions(
        *map(F.asc_nulls_last, normalized.columns)
    )
    return ordered.mapInArrow(
        partial(_replay_events, template), from_arrow_type(_PIECE_TYPE)
    )


def _digest_conversation(
    template: ChatTemplate, conv_id: int | None, pieces: Iterable[tuple]
) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = 0
    loss_chars = 0
    formatted_chars = 0
    for _, formatted, spans in pieces:
        formatted_chars += len(formatted)
        for role, text in template.parse(formatted):
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        for span in spans:
            loss_text = template.unescape(formatted[span["start"] : span["end"]])
            loss_hash.update(loss_text.encode())
            loss_chars += len(loss_text)
    return (
        conv_id,
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )


def _digest_batches(
    template: ChatTemplate, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = itertools.starmap(
        partial(_digest_conversation, template),
        itertools.groupby(_iter_rows(batches), itemgetter(0)),
    )
    while chunk := list(itertools.islice(rows, 10_000)):
        yield pa.RecordBatch.from_struct_array(pa.array(chunk, _DIGEST_TYPE))


def _audit_sorted_pieces(formatted: DataFrame, template: ChatTemplate) -> DataFrame:
    pieces = formatted.select("conv_id", "text", "loss_spans")
    return pieces.mapInArrow(
        partial(_digest_batches, template), from_arrow_type(_DIGEST_TYPE)
    )


def audit_formatted_chats(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Audit the output of ``format_chats`` using only its text and spans, returning one row per conversation.

    ``turns_sha256`` hashes the role and text of all ``n_turns`` turns, each followed by a newline.
    ``loss_sha256`` hashes the unescaped text in the loss spans, and ``loss_chars`` is the length of that text.
    ``formatted_chars`` is the total formatted length. SHA-256 cannot be computed in parallel, so a
    conversation's pieces are streamed sequentially through a single task.
    """
    ordered = formatted.repartition("conv_id").sortWithinPartitions(
        "conv_id", F.asc_nulls_last("section"), "piece"
    )
    return _audit_sorted_pieces(ordered, template)


def format_and_audit_chats(
    events: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Run ``format_chats`` followed by ``audit_formatted_chats``.

    Only the few skewed conversations (hot keys) are split across partitions and shuffled a second time.
    """
    hot_keys = F.broadcast(
        find_hot_keys(events.select("conv_id").groupBy("conv_id").count(), ["conv_id"])
    )
    regular_events, skewed_events = (
        events.join(hot_keys, events["conv_id"].eqNullSafe(hot_keys["conv_id"]), how)
        for how in ("anti", "semi")
    )
    regular_audit = _audit_sorted_pieces(
        format_chats(regular_events, template, spread=False), template
    )
    return regular_audit.union(
        audit_formatted_chats(format_chats(skewed_events, template), template)
    )
