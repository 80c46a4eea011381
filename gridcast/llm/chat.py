"""Conversations as training text, with the place of every turn found by rendering prefixes.

A template is a black box: a function from turns to one string. Rendering each
prefix of a conversation and comparing it with the one before shows where a turn
lies, and whether the template changed what it had written for earlier turns.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from hashlib import sha256
from typing import NamedTuple
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Turn(NamedTuple):
    role: str
    text: str


class Span(NamedTuple):
    """A turn in the output: where it begins and ends, and where its text does."""

    role: str
    start: int
    end: int
    text_start: int
    text_end: int


Template = Callable[[Sequence[Turn]], str]

#: A control string of the template below, after any number of backslashes that part it.
_CONTROL = re.compile(r"([<\[])(\\*)(/?s>|/?INST\]|ROLE:|/ROLE\])")
_ESCAPED = re.compile(r"([<\[])\\(\\*)(/?s>|/?INST\]|ROLE:|/ROLE\])")
#: A turn as the template writes it: a user's, one of another role, or else an assistant's.
_TURN = re.compile(r"\[INST\] (.*?) \[/INST\]|\[ROLE:([^\]]*)\] (.*?) \[/ROLE\]| (.*?)</s>", re.DOTALL)


def escape(text: str) -> str:
    """The text with a backslash inside each control string, so that none is left; ``unescape`` undoes it."""
    return _CONTROL.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2\3", text)


def instruct_template(turns: Sequence[Turn]) -> str:
    """Instructions in ``[INST]`` marks and answers that end with ``</s>``; other roles are named."""
    out = ["<s>"]
    for role, text in turns:
        if role == "user":
            out.append(f"[INST] {escape(text)} [/INST]")
        elif role == "assistant":
            out.append(f" {escape(text)}</s>")
        else:
            out.append(f"[ROLE:{quote(role, safe=' ')}] {escape(text)} [/ROLE]")
    return "".join(out)


def read_turns(formatted: str) -> list[Turn]:
    """The turns that ``instruct_template`` wrote."""
    turns, at = [], len("<s>")
    while at < len(formatted):
        found = _TURN.match(formatted, at)
        if found is None:
            raise ValueError(f"no turn at character {at}")
        user, role, other, assistant = found.groups()
        if user is not None:
            turns.append(Turn("user", unescape(user)))
        elif role is not None:
            turns.append(Turn(unquote(role), unescape(other)))
        else:
            turns.append(Turn("assistant", unescape(assistant)))
        at = found.end()
    return turns


def common_prefix(a: str, b: str) -> int:
    """How many characters two strings have in common from the start."""
    low, high = 0, min(len(a), len(b))
    if a[:high] == b[:high]:
        return high
    while high - low > 1:
        middle = (low + high) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle
    return low


def _locate(turns: Sequence[Turn], template: Template, first: int = 0) -> tuple[str, list[Span], int]:
    """Output, spans of the turns from ``first`` on, and how many of these were rewritten, from every prefix.

    A turn begins where the output for the turns up to it departs from the one
    before. Two one-letter texts in its place show how much the template writes
    before and after a text. Where the outputs depart inside an earlier turn, the
    template has rewritten it; its span is dropped, as it no longer holds.
    """
    before, spans, rewritten = template(turns[:first]), [], 0
    for k, turn in enumerate(turns[first:], first):
        output = template(turns[:k + 1])
        start = common_prefix(before, output)
        kept = [span for span in spans if span.text_end <= start]
        rewritten += len(spans) - len(kept)
        x, y = (template([*turns[:k], Turn(turn.role, probe)]) for probe in "xy")
        head = common_prefix(x, y)
        tail = len(x) - head - 1
        if kept:  # What a template writes after its last turn only isn't part of that turn.
            kept[-1] = kept[-1]._replace(end=min(kept[-1].end, start))
        spans = [*kept, Span(turn.role, start, len(output), head, len(output) - tail)]
        before = output
    return before, spans, rewritten


def locate_turns(turns: Sequence[Turn], template: Template, block: int = 16) -> tuple[str, list[Span], int]:
    """Render a conversation: the output, its turns' spans, and how many turns were rewritten later.

    Long conversations are rendered in blocks of turns, each after two turns from
    the start and the two before it, so that time grows with their length. If
    the parts don't make up the whole output, or turns are rewritten, every
    prefix is rendered whole instead.
    """
    output, spans, rewritten = _locate(turns[:2 * block], template)
    if len(turns) <= 2 * block:
        return output, spans, rewritten
    parts, at = [output], len(output)
    for first in range(2 * block, len(turns), block):
        context = [*turns[:2], *turns[first - 2:first]]
        known = len(template(context))
        output, found, changed = _locate([*context, *turns[first:first + block]], template, len(context))
        rewritten += changed
        spans += [Span(s.role, *(place + at - known for place in s[1:])) for s in found]
        parts.append(output[known:])
        at += len(parts[-1])
    whole = template(turns)
    return _locate(turns, template) if rewritten or "".join(parts) != whole else (whole, spans, 0)


_SPAN = pa.struct([("role", pa.string()), ("start", pa.int64()), ("end", pa.int64()),
                   ("text_start", pa.int64()), ("text_end", pa.int64())])
_FORMATTED = pa.struct([("formatted", pa.string()), ("spans", pa.list_(_SPAN)), ("n_rewritten", pa.int64())])


def format_chats(conversations: DataFrame, template: Template = instruct_template) -> DataFrame:
    """One training text for each conversation: ``conv_id, n_turns, formatted, spans, n_rewritten``.

    ``spans`` tells for each turn where it and its text lie in ``formatted``, in
    characters; the texts of assistant turns make up the loss mask. Turns that
    the template rewrote when later ones came have no span and are counted in
    ``n_rewritten``.

    Rows are ordered by turn, null turns first; rows with the same turn follow by
    role and text, and repeated rows are turns of their own. Null roles and texts
    count as empty. Rows without a conversation id form one conversation. A
    conversation lies in one row, so it must fit in memory. Other columns are ignored.
    """
    turn = F.struct("turn", *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")))

    @F.arrow_udf("struct<formatted: string, spans: array<struct<role: string, start: long, end: long, "
                 "text_start: long, text_end: long>>, n_rewritten: long>")
    def render(column: pa.Array) -> pa.Array:
        out = []
        for rows in column:
            text, spans, rewritten = locate_turns([Turn(r["role"], r["text"]) for r in rows.as_py()], template)
            out.append({"formatted": text, "spans": [s._asdict() for s in spans], "n_rewritten": rewritten})
        return pa.array(out, _FORMATTED)

    grouped = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return grouped.select("conv_id", F.size("turns").cast("long").alias("n_turns"), render("turns").alias("r")).select(
        "conv_id", "n_turns", "r.*")


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations and read them back from the output, as digests.

    Returns ``conv_id, n_turns, turns_sha256`` (role, line break, text and line
    break of each turn), ``loss_chars, loss_sha256`` (all text under the loss
    mask) and ``formatted_chars``.
    """

    @F.arrow_udf("struct<n_turns: long, turns_sha256: string, loss_chars: long, loss_sha256: string, formatted_chars: long>")
    def digest(formatted: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for text, places in zip(formatted.to_pylist(), spans.to_pylist(), strict=True):
            turns = read_turns(text)
            loss = "".join(unescape(text[s["text_start"]:s["text_end"]]) for s in places if s["role"] == "assistant")
            whole = "".join(f"{t.role}\n{t.text}\n" for t in turns)
            out.append((len(turns), sha256(whole.encode()).hexdigest(), len(loss), sha256(loss.encode()).hexdigest(), len(text)))
        kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        names = ["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        columns = zip(*out, strict=True) if out else [()] * len(kinds)
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    return format_chats(conversations).select("conv_id", digest("formatted", "spans").alias("d")).select("conv_id", "d.*")
