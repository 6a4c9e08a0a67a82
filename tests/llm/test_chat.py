"""Formatted windows stay in their budget, read back exactly and train each answer once."""

import hashlib
import random
from collections import defaultdict

from hypothesis import given
from hypothesis import strategies as st

from tallyframe.llm.chat import conversation_report, escape, format_conversations, format_turn, read_turns, unescape
from tallyframe.llm.storage import corpus_table

SCHEMA = "conv_id long, turn long, role string, text string"
BITS = ["<", "[", "\\", "/", "s>", "</s>", "<s>", "[INST]", "[/INST]", "<|end|>", "INST]", "\n", "a"]


@given(st.lists(st.sampled_from(BITS)).map("".join), st.lists(st.sampled_from(BITS)).map("".join))
def test_texts_of_control_strings_read_back(role, text):
    assert unescape(escape(text)) == text
    assert not any(control in escape(text) for control in ("<s>", "</s>", "[INST]", "[/INST]", "<|end|>"))
    assert read_turns(format_turn(role, text) + format_turn("user", "x")) == [(role, text), ("user", "x")]


def by_conversation(rows):
    """Turns in order as (role, text) per conversation, null ones empty."""
    found = defaultdict(list)
    for row in rows:
        found[row.conv_id].append(row)
    null_first = lambda v, empty: (v is not None, empty if v is None else v)
    return {i: [(r.role or "", r.text or "") for r in sorted(turns, key=lambda r: (null_first(r.turn, 0), null_first(r.role, ""), r.text or ""))]
            for i, turns in found.items()}


def plain_report(rows):
    out = []
    for conv_id, turns in by_conversation(rows).items():
        told = "".join(f"{role}\n{text}\n" for role, text in turns)
        trained = "".join(text for role, text in turns if role == "assistant")
        out.append((conv_id, len(turns), hashlib.sha256(told.encode()).hexdigest(), len(trained), hashlib.sha256(trained.encode()).hexdigest()))
    return sorted(out, key=str)


def test_conversations(spark, folder):
    conversations = corpus_table(spark, folder, "conversations")
    for budget, history in ((1024, 256), (150, 60)):
        found = conversation_report(conversations, budget, history).collect()
        assert sorted((tuple(r)[:5] for r in found), key=str) == plain_report(conversations.collect())


def made_up_conversations():
    """Chat turns invented for the test: one conversation of thousands of turns, long turns, no ids, no texts."""
    draw = random.Random(5)
    rows = [(1, i, ("user", "assistant")[i % 2], "word " * draw.randint(0, 60)) for i in range(6000)]
    rows += [(2, 0, "system", "be brief"), *[(2, i, ("assistant", "user")[i % 2], f"turn {i} " * 9) for i in range(1, 400)]]
    rows += [(3, 0, "user", "long " * 5000), (3, 1, "assistant", "</s>[INST] ok [/INST]"), (3, 2, "user", None)]
    rows += [(4, 0, "system", "only this"), (None, 1, "assistant", "no id"), (None, None, None, None), (5, 1, "user", "a"), (5, 1, "user", "a")]
    return rows


def test_windows_of_long_conversations(spark):
    conversations = spark.createDataFrame(made_up_conversations(), SCHEMA)
    budget, history = 100, 40
    windows = sorted(format_conversations(conversations, budget, history).collect(), key=lambda w: (w.conv_id or 0, w.first_turn))
    turns = by_conversation(conversations.collect())
    seen = defaultdict(int)
    for window in windows:
        held = read_turns(window.text)
        new, at = len(held) - window.repeated, seen[window.conv_id]
        assert window.first_turn == at and new > 0
        assert window.tokens <= budget or new == 1
        has_system = turns[window.conv_id][0][0] == "system"
        assert not has_system or held[0] == turns[window.conv_id][0]
        assert held[has_system:] == turns[window.conv_id][at - window.repeated + (has_system and at > 0) or has_system:at + new]
        answers = [text for role, text in held[window.repeated:] if role == "assistant"]
        assert [unescape(window.text[p.start:p.stop]) for p in window.loss] == answers
        seen[window.conv_id] += new
    assert seen == {i: len(t) for i, t in turns.items()}
    assert any(w.repeated > 1 for w in windows)
    report = conversation_report(conversations, budget, history).collect()
    assert sorted((tuple(r)[:5] for r in report), key=str) == plain_report(conversations.collect())


def test_a_short_conversation_is_one_window(spark):
    rows = [(7, 0, "system", "s"), (7, 1, "user", "u"), (7, 2, "assistant", "a")]
    window, = format_conversations(spark.createDataFrame(rows, SCHEMA)).collect()
    assert window.text == "<s>system\ns</s><s>user\nu</s><s>assistant\na</s>" and window.repeated == 0


def test_no_conversations(spark):
    assert conversation_report(spark.createDataFrame([], SCHEMA)).collect() == []
