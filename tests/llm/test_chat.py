"""Chat formatting: exact round trips, the loss mask and templates that rewrite history. All turns are made up."""

from __future__ import annotations

from hashlib import sha256

from hypothesis import given, settings
from hypothesis import strategies as st

from gridcast.llm.chat import Turn, chat_digests, escape, format_chats, instruct_template, locate_turns, read_turns, unescape

MARKS = st.lists(st.sampled_from(["<s>", "</s>", "[INST]", "[/INST]", "[ROLE:", "[/ROLE]", "\\", "<", "[", "/", " ", "x", "]", "\n", "é"]), max_size=8).map("".join)
TURNS = st.lists(st.builds(Turn, st.sampled_from(["user", "assistant", "system", "", "a]b", "ü %"]), MARKS), max_size=5)


@given(MARKS)
@settings(max_examples=500, deadline=None)
def test_escaping_leaves_no_control_string_and_is_undone(text):
    assert not any(mark in escape(text) for mark in ("<s>", "</s>", "[INST]", "[/INST]", "[ROLE:", "[/ROLE]"))
    assert unescape(escape(text)) == text


@given(TURNS)
@settings(max_examples=500, deadline=None)
def test_turns_are_read_back_and_located(turns):
    output, spans, rewritten = locate_turns(turns, instruct_template)
    assert read_turns(output) == turns
    assert rewritten == 0
    assert [unescape(output[s.text_start:s.text_end]) for s in spans] == [t.text for t in turns]
    assert [s.start for s in spans[1:]] == [s.end for s in spans[:-1]]


def test_rewritten_turns_lose_their_span():
    def shortened(turns):
        """Cuts all answers but the last turn."""
        return "".join(f"<{t.role}>{t.text if t is turns[-1] or t.role == 'user' else t.text[:2]}|" for t in turns) + "END"

    turns = [Turn("user", "one"), Turn("assistant", "long answer"), Turn("user", "two"), Turn("assistant", "last answer")]
    output, spans, rewritten = locate_turns(turns, shortened)
    assert rewritten == 1
    assert [output[s.text_start:s.text_end] for s in spans] == ["one", "two", "last answer"]


def test_long_conversations_equal_rendering_every_prefix():
    turns = [Turn(("user", "assistant", "tool")[k % 3], f"{k} </s>" * (k % 4)) for k in range(75)]
    numbered = lambda ts: "".join(f"{k}{t.role}:{t.text}|" for k, t in enumerate(ts))
    closed = lambda ts: instruct_template(ts) + "END"
    for template in (instruct_template, numbered, closed):
        assert locate_turns(turns, template, block=8) == locate_turns(turns, template, block=100)


def test_conversations_with_odd_rows(spark):
    long = "word </s> " * 30_000
    rows = [(1, 1, "assistant", "[INST] b", 0), (1, 0, "user", "a", 0), (2, None, None, None, 0), (2, 0, "assistant", long, 0),
            (3, 0, "assistant", "same", 0), (3, 0, "assistant", "same", 0), (None, 5, "user", "", 0)]
    chats = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, formatted int")
    got = {r.conv_id: r for r in chat_digests(chats).collect()}
    digest = lambda text: sha256(text.encode()).hexdigest()
    whole = {1: "user\na\nassistant\n[INST] b\n", 2: f"\n\nassistant\n{long}\n", 3: "assistant\nsame\n" * 2, None: "user\n\n"}
    loss = {1: "[INST] b", 2: long, 3: "samesame", None: ""}
    assert {k: (r.turns_sha256, r.loss_sha256, r.loss_chars) for k, r in got.items()} == {
        k: (digest(whole[k]), digest(loss[k]), len(loss[k])) for k in whole}
    assert format_chats(chats.limit(0)).collect() == chat_digests(chats.limit(0)).collect() == []
