"""Conversations from logs of chat events, written in one template with a mask of what is learnt.

A log holds one event a row. Events of a conversation are folded in the order of their sequence:

- ``message`` begins a message with a role and a text, which may be the first piece of a streamed one;
- ``delta`` adds a piece to its message;
- ``edit`` replaces the text of its message;
- ``regenerate`` drops the text of its message and every message after it, and what follows builds the text anew.

Each message is written as ``<turn>role``, a line break, its text and ``</turn>``, and the next one follows on a
new line. Inside roles and texts a backslash goes before each backslash and each of these two marks, so a text
that holds them can't end its turn, and ``read_back`` restores every text exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEARNT = ("assistant",)
BEGIN, END = "<turn>", "</turn>\n"

_CONTROL = re.compile(r"\\|<(?=/?turn>)")
_CONTROL_IN_ROLE = re.compile(r"[\\\n]|<(?=/?turn>)")
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)
_TURN = re.compile(r"<turn>((?:[^\\\n<]++|\\.|<(?!/?turn>))*+)\n((?:[^\\<]++|\\.|<(?!/?turn>))*+)</turn>\n", re.DOTALL)


def escaped(text: str, control: re.Pattern = _CONTROL) -> str:
    return control.sub(r"\\\g<0>", text)


def unescaped(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


class Conversation:
    """The messages of one conversation so far, in the order in which they began."""

    def __init__(self):
        self.messages: dict[object, tuple[str, list[str]]] = {}

    def fold(self, kind: str, message: object, role: str | None, text: str | None) -> None:
        text = text or ""
        if kind == "message" or message not in self.messages:
            self.messages[message] = (role or "", [])
        role, pieces = self.messages[message]
        if kind == "regenerate":
            later = list(self.messages)
            for other in later[later.index(message) + 1 :]:
                del self.messages[other]
        if kind in ("edit", "regenerate"):
            pieces.clear()
        pieces.append(text)

    def written(self, learnt: tuple[str, ...]) -> tuple[str, list[dict[str, int]]]:
        """The conversation in the template, and the stretches of it that are learnt, in code points."""
        out, spans, length = [], [], 0
        for role, pieces in self.messages.values():
            head, text = f"{BEGIN}{escaped(role, _CONTROL_IN_ROLE)}\n", escaped("".join(pieces))
            if role in learnt:
                spans.append({"start": length + len(head), "end": length + len(head) + len(text)})
            out += (head, text, END)
            length += len(head) + len(text) + len(END)
        return "".join(out), spans


def format_conversations(
    events: DataFrame, conversation: str = "conv_id", sequence: str = "sequence", message: str = "message",
    kind: str = "kind", role: str = "role", text: str = "text", learnt: tuple[str, ...] = LEARNT,
) -> DataFrame:
    """``conv_id, formatted, learnt`` for every conversation of a log.

    ``learnt`` lists the stretches of ``formatted`` that hold texts of the learnt roles, as
    ``start`` and ``end`` in code points. ``sequence`` is of any type that sorts; events that tie in it come in any order.

    Null texts and roles are empty. An event whose message never began begins it. Events without a
    conversation form one of their own, and those of a conversation without a message id share one message.
    An empty log gives no rows.

    Events are dealt out by conversation and sorted by Spark, which spills to disk; a task
    folds them as they stream in and holds one conversation at a time. A conversation has to fit into one row, as it does in the result.
    """
    own = events.schema[conversation].dataType
    log = events.select(
        F.col(conversation).alias("conversation"), F.col(sequence).alias("sequence"), F.col(message).alias("message"),
        F.col(kind).alias("kind"), F.col(role).alias("role"), F.col(text).alias("text"),
    )
    log = log.repartition("conversation").sortWithinPartitions("conversation", "sequence").drop("sequence")

    def folded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state, at, done, size, kind_of_id = None, None, [], 0, None

        def finished() -> pa.RecordBatch:
            ids, texts, spans = zip(*done)
            span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            return pa.RecordBatch.from_arrays([pa.array(ids, kind_of_id), pa.array(texts, pa.string()), pa.array(spans, span)], names=["conv_id", "formatted", "learnt"])

        for batch in batches:
            kind_of_id = batch.schema.field("conversation").type
            for conv, *event in zip(*[batch[c].to_pylist() for c in ("conversation", "kind", "message", "role", "text")]):
                if state is None or conv != at:
                    if state is not None:
                        done.append((at, *state.written(learnt)))
                        size += len(done[-1][1])
                        if size > 1 << 24:
                            yield finished()
                            done, size = [], 0
                    state, at = Conversation(), conv
                state.fold(*event)
        if state is not None:
            done.append((at, *state.written(learnt)))
            yield finished()

    return log.mapInArrow(folded, f"conv_id {own.simpleString()}, formatted string, learnt array<struct<start: long, end: long>>")


def read_back(formatted: str) -> list[tuple[str, str]]:
    """Role and text of every message of a formatted conversation."""
    turns, at = [], 0
    while at < len(formatted):
        turn = _TURN.match(formatted, at)
        if turn is None:
            raise ValueError(f"no turn begins at character {at}")
        turns.append((unescaped(turn[1]), unescaped(turn[2])))
        at = turn.end()
    return turns


def digests(formatted: Column | str, learnt: Column | str) -> Column:
    """What a formatted conversation says when read back.

    ``n_turns``; ``turns_sha256`` over role, line break, text and line break of every turn;
    ``loss_chars`` and ``loss_sha256`` over the learnt texts, one after another.
    """

    @F.arrow_udf("n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string")
    def read(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for text, own in zip(texts.to_pylist(), spans.to_pylist()):
            turns = read_back(text)
            loss = "".join(unescaped(text[s["start"] : s["end"]]) for s in own)
            whole = "".join(f"{role}\n{said}\n" for role, said in turns)
            out.append((len(turns), hashlib.sha256(whole.encode()).hexdigest(), len(loss), hashlib.sha256(loss.encode()).hexdigest()))
        columns = list(zip(*out)) or [[]] * 4
        return pa.StructArray.from_arrays([pa.array(list(c), t) for c, t in zip(columns, (pa.int64(), pa.string(), pa.int64(), pa.string()))], ["n_turns", "turns_sha256", "loss_chars", "loss_sha256"])

    return read(formatted, learnt)


def conversation_digests(events: DataFrame) -> DataFrame:
    """``conv_id`` with the ``digests`` of every conversation of a log, and the length of its formatted text."""
    formatted = format_conversations(events)
    return formatted.select("conv_id", digests("formatted", "learnt").alias("read"), F.length("formatted").cast("long").alias("formatted_chars")).select("conv_id", "read.*", "formatted_chars")
