"""Formatting conversations as training texts within a token budget.

A turn is written ``<s>role``, a line feed, its text and ``</s>``. A conversation
over the budget is cut between turns into windows: running sums of turn tokens tell
which turns fit. Every window opens with the conversation's system turn and repeats
a limited number of tokens of history; only text that no earlier window has trained
counts for the loss.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.batches import parts
from tallyframe.llm.storage import limit_batches, stored
from tallyframe.operators.ordering import global_positions

BUDGET = 1024
HISTORY = 256
PIECE_FILE = "piece_bpe_32k.model"
TARGET_ROLE = "assistant"
SYSTEM_ROLE = "system"
_CHAPTER = 64  # budgets of turns that one group of rows holds at most, so that a long conversation spreads over tasks

# Control strings of tokenizers and chat templates. Inside a text, one more backslash follows the first character.
_CONTROL = r"(/?s>|unk>|/?INST\]|\|\w+\|>)"
_PLAIN = re.compile(rf"([<\[])(\\*){_CONTROL}")
_ESCAPED = re.compile(rf"([<\[])\\(\\*){_CONTROL}")
_TURN = re.compile(r"<s>(.*?)\n(.*?)</s>", re.DOTALL)


def escape(text: str) -> str:
    """The text without control strings, so that it can neither end its turn nor open another."""
    return _PLAIN.sub(r"\1\2\\\3", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2\3", text)


def format_turn(role: str | None, text: str | None) -> str:
    name = (role or "").replace("\\", r"\\").replace("\n", r"\n")
    return f"<s>{escape(name)}\n{escape(text or '')}</s>"


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Role and text of every turn of a formatted window; null ones come back empty."""
    name = lambda role: re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))
    return [(name(role), unescape(text)) for role, text in _TURN.findall(formatted)]


@lru_cache(maxsize=2)
def _model(content: bytes) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_proto=content)


def _formatted_turns(conversations: DataFrame, model: bytes) -> DataFrame:
    """Every turn with its formatted text and tokens, and what puts turns of one number in order."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts(batches, 3):
            written = [format_turn(role, text) for role, text in zip(part.column(2).to_pylist(), part.column(3).to_pylist())]
            # Between the two control tokens of a turn stands ordinary text.
            tokens = [len(ids) + 2 for ids in _model(model).encode([w[3:-4] for w in written], num_threads=1)]
            yield pa.RecordBatch.from_arrays([*part.columns[:3], pa.array(written, pa.string()), pa.array(tokens, pa.int64())],
                                             ["conv_id", "turn", "role", "written", "tokens"])

    limit_batches(conversations.sparkSession)
    turns = conversations.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", "text").mapInArrow(
        run, "conv_id long, turn long, role string, written string, tokens long")
    return stored(turns.withColumns({"row": F.monotonically_increasing_id(), "head": F.substring("written", 1, 80),
                                     "mark": F.xxhash64("written")}), "turns")


def _chapters(turns: DataFrame, size: int, history: int) -> DataFrame:
    """Turns by conversation and chapter, in order of ``place``; a chapter after the first repeats what its windows may need.

    ``kind`` is 0 for the system turn, 1 for history and 2 for the chapter's own turns.
    """
    order = [F.col(c) for c in ("conv_id", "turn", "role", "head", "mark", "row")]
    summed = stored(global_positions(turns.select("conv_id", "turn", "role", "head", "mark", "row", "tokens"), order,
                                     position_col="position", running={"upto": "tokens"}), "turn-sums")
    first = stored(summed.groupBy(F.col("conv_id").alias("of")).agg(
        F.min("position").alias("first"), F.min(F.col("upto") - F.col("tokens")).alias("before")), "conversation-starts")
    place, end = F.col("position") - F.col("first"), F.col("upto") - F.col("before")
    is_system = (place == 0) & (F.coalesce("role", F.lit("")) == SYSTEM_ROLE)
    placed = stored(summed.join(first, F.col("conv_id").eqNullSafe(F.col("of"))).select(
        "conv_id", "row", place.alias("place"), end.alias("end"), ((end - F.col("tokens")) / size).cast("long").alias("chapter"),
        F.when(is_system, 0).otherwise(2).alias("kind")), "placed-turns")
    late = placed.where("kind = 2").where(F.col("end") + history > (F.col("chapter") + 1) * size)
    later = placed.where("chapter > 0").select("conv_id", "chapter").distinct()
    system = placed.where("kind = 0").select(F.col("conv_id").alias("of"), "row", "place")
    columns = ["conv_id", "chapter", "row", "place", "kind"]
    dealt = placed.select(columns).union(
        late.withColumns({"chapter": F.col("chapter") + 1, "kind": F.lit(1)}).select(columns)).union(
        later.join(system, F.col("conv_id").eqNullSafe(F.col("of"))).withColumn("kind", F.lit(0)).select(columns))
    return dealt.join(turns.select("row", "role", "written", "tokens"), "row")


def _windows(turns: list[dict], budget: int, history: int) -> Iterator[dict]:
    """The windows of one chapter."""
    system = [t for t in turns if t["kind"] == 0]
    others = [t for t in turns if t["kind"] != 0]
    room = budget - sum(t["tokens"] for t in system)
    upto = np.cumsum([0, *(t["tokens"] for t in others)])
    at = sum(t["kind"] == 1 for t in others)
    fresh_system = bool(system) and turns[0]["chapter"] == 0
    while at < len(others) or fresh_system:
        start = int(np.searchsorted(upto, upto[at] - history))
        stop = int(np.searchsorted(upto, upto[start] + room, "right")) - 1
        if stop <= at:  # the next turn has no room for history, or even for itself
            start, stop = at, max(int(np.searchsorted(upto, upto[at] + room, "right")) - 1, min(at + 1, len(others)))
        text, loss = "".join(t["written"] for t in system), []
        for i, turn in enumerate(others[start:stop], start):
            if turn["role"] == TARGET_ROLE and i >= at:
                loss.append({"start": len(text) + turn["written"].index("\n") + 1, "stop": len(text) + len(turn["written"]) - 4})
            text += turn["written"]
        place = 0 if fresh_system else others[at]["place"]
        yield {"conv_id": turns[0]["conv_id"], "first_turn": place, "repeated": at - start + (len(system) if not fresh_system else 0),
               "text": text, "loss": loss, "tokens": int(upto[stop] - upto[start]) + budget - room}
        at, fresh_system = stop, False


def format_conversations(conversations: DataFrame, budget: int = BUDGET, history: int = HISTORY, tokenizers: str | None = None) -> DataFrame:
    """Training windows of every conversation, of at most ``budget`` tokens each.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``tokenizers`` is
    the folder of the vocabulary file, by default the one that TOKENIZER_DIR names.
    ``first_turn`` counts the conversation's turns before the window's first new one,
    and orders the windows. ``text`` holds whole turns, of which the first ``repeated``
    stand in an earlier window too. ``loss`` lists the parts of ``text``, in code
    points, to train on: the assistant's new texts. A turn that is over the budget by
    itself has a window of its own and is not cut.

    Turns go by number, null first; equal numbers by role and text. Null roles and
    texts count as empty, repeated rows as further turns, and rows without ``conv_id``
    form one conversation. An empty table has no windows.
    """
    with open(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], PIECE_FILE), "rb") as file:
        model = file.read()
    history = min(history, budget)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        found, size = [], 0
        for _, turns in groupby(rows, key=lambda r: (r["conv_id"], r["chapter"])):
            for window in _windows(list(turns), budget, history):
                found.append(window)
                size += len(window["text"])
                if size > 1 << 20:
                    yield pa.RecordBatch.from_pylist(found, schema=_WINDOW)
                    found, size = [], 0
        yield pa.RecordBatch.from_pylist(found, schema=_WINDOW)

    chapters = _chapters(_formatted_turns(conversations, model), _CHAPTER * budget, history)
    dealt = chapters.repartition("conv_id", "chapter").sortWithinPartitions("conv_id", "chapter", "place")
    return dealt.select("conv_id", "chapter", "place", "kind", "role", "written", "tokens").mapInArrow(
        run, "conv_id long, first_turn long, repeated int, text string, loss array<struct<start: int, stop: int>>, tokens long")


_WINDOW = pa.schema([("conv_id", pa.int64()), ("first_turn", pa.int64()), ("repeated", pa.int32()), ("text", pa.string()),
                     ("loss", pa.list_(pa.struct({"start": pa.int32(), "stop": pa.int32()}))), ("tokens", pa.int64())])


def conversation_report(conversations: DataFrame, budget: int = BUDGET, history: int = HISTORY) -> DataFrame:
    """Per conversation, what its formatted windows say when they are read back: turns, trained text and size.

    Digests run over a conversation's windows in order, one window in memory at a time.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = chain.from_iterable(batch.to_pylist() for batch in batches)
        found = []
        for conv_id, of_conversation in groupby(windows, key=lambda w: w["conv_id"]):
            turns, trained, n_turns, n_trained, size = hashlib.sha256(), hashlib.sha256(), 0, 0, 0
            for window in of_conversation:
                for role, text in read_turns(window["text"])[window["repeated"]:]:
                    turns.update(f"{role}\n{text}\n".encode())
                    n_turns += 1
                for part in window["loss"]:
                    text = unescape(window["text"][part["start"]:part["stop"]])
                    trained.update(text.encode())
                    n_trained += len(text)
                size += len(window["text"])
            found.append((conv_id, n_turns, turns.hexdigest(), n_trained, trained.hexdigest(), size))
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        yield pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], kind) for i, kind in enumerate(kinds)], names)

    windows = stored(format_conversations(conversations, budget, history), "chat-windows")
    return windows.repartition("conv_id").sortWithinPartitions("conv_id", "first_turn").mapInArrow(
        run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
