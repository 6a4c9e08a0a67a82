"""Aligning the tokens of two tokenizers over the same text.

Tokens of both vocabularies cover the same bytes. A group is the shortest run of
tokens of both that starts and ends together. Every token points to the token of
the other vocabulary that overlaps it and reaches furthest right; following the
pointers of pointers, which doubles the distance each time, all tokens arrive at
the last token of their group.

A blank between two characters that are no white space always starts a token in
both vocabularies. So texts are cut there, every different piece of a part of the
corpus is aligned once, and the documents take their numbers from the pieces.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain, count

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyframe.llm.batches import parts
from tallyframe.llm.storage import corpus_table, limit_batches, stored

BYTE_BPE_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"
_CUT = re.compile(r"(?<=\S) (?=\S)")
_LONG_BLANK = re.compile(r"\s{1000}")
_JOINED = 1 << 18  # characters encoded at once
PARTS_AT_ONCE = 2  # a part's row takes several megabytes
# How byte-level BPE splits text before merging.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_of_character() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as they are and number the others from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


class ByteTokens:
    """A byte-level BPE vocabulary; control tokens written in a text are plain text."""

    def __init__(self, model: bytes):
        self._slow = Tokenizer.from_str(model.decode())
        self._slow.encode_special_tokens = True
        byte_of = _byte_of_character()
        vocabulary = json.loads(model)["model"]["vocab"]
        self.pieces = [b""] * (max(vocabulary.values()) + 1)
        for piece, number in vocabulary.items():
            self.pieces[number] = bytes(byte_of[c] for c in piece) if all(c in byte_of for c in piece) else piece.encode()
        special = {token.content for token in self._slow.get_added_tokens_decoder().values()}
        ranks = {self.pieces[number]: number for piece, number in vocabulary.items() if piece not in special}
        self._fast = tiktoken.Encoding("text", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(self, chunks: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token numbers of all chunks, each after a blank, and how many each has."""
        ends = np.cumsum([len(c.encode()) + 1 for c in chunks])
        found, at, size = [], 0, 0
        for stop, chunk in enumerate(chunks, 1):
            size += len(chunk)
            if size >= _JOINED or stop == len(chunks):
                joined = " " + " ".join(chunks[at:stop])
                # The fast encoder's stack does not hold very long runs of white space.
                found.append(np.array(self._slow.encode(joined, add_special_tokens=False).ids if _LONG_BLANK.search(joined)
                                      else self._fast.encode_ordinary(joined), np.int64))
                at, size = stop, 0
        ids = np.concatenate(found)
        reached = np.cumsum(np.fromiter(map(len, map(self.pieces.__getitem__, ids.tolist())), np.int64, len(ids)))
        return ids, np.diff(np.searchsorted(reached, ends, "right"), prepend=0)


class PieceTokens:
    """A sentencepiece vocabulary, which puts a blank before each text itself."""

    def __init__(self, model: bytes):
        self._model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.pieces = [bytes([int(piece[3:5], 16)]) if self._model.is_byte(i) else piece.replace("▁", " ").encode()
                       for i, piece in ((i, self._model.id_to_piece(i)) for i in range(self._model.vocab_size()))]

    def encode(self, chunks: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        found = self._model.encode(list(chunks), num_threads=1)
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(chain.from_iterable(found), np.int64, int(sizes.sum())), sizes


@lru_cache(maxsize=2)
def _vocabularies(byte_model: bytes, piece_model: bytes) -> tuple[ByteTokens, PieceTokens]:
    return ByteTokens(byte_model), PieceTokens(piece_model)


def token_groups(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The group of every token, numbered from 0, given where the tokens of both vocabularies end."""
    over_a = len(ends_a) + np.searchsorted(ends_b, ends_a)
    over_b = np.searchsorted(ends_a, ends_b)
    last = np.arange(len(ends_a), len(ends_a) + len(ends_b))
    furthest = np.concatenate((over_a, np.where(ends_a[over_b] == ends_b, last, over_b)))
    while True:
        doubled = furthest[furthest]
        if np.array_equal(doubled, furthest):
            break
        furthest = doubled
    groups = np.unique(furthest, return_inverse=True)[1]
    return groups[:len(ends_a)], groups[len(ends_a):]


def _overlaps(ends_a: np.ndarray, sizes_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indices of all pairs of tokens that share a byte."""
    first = np.searchsorted(ends_b, ends_a - sizes_a, "right")
    n = np.searchsorted(ends_b, ends_a) - first + 1
    return np.repeat(np.arange(len(ends_a)), n), np.arange(n.sum()) + np.repeat(first - np.cumsum(n) + n, n)


@dataclass
class Pieces:
    """Aligned pieces of text; ``good`` ones are those whose tokens spell their text.

    ``n_a``, ``n_b``, ``n_groups`` and ``n_links`` count per piece, ``groups`` writes
    each piece's groups, and ``pairs`` are the linked token numbers of all pieces in turn.
    """
    good: np.ndarray
    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    n_links: np.ndarray
    groups: list[bytes]
    pairs: np.ndarray


def _spells(pieces: list[bytes], ids: np.ndarray, sizes: np.ndarray, texts: list[bytes]) -> np.ndarray:
    spelt = list(map(pieces.__getitem__, ids.tolist()))
    if b"".join(spelt) == b"".join(texts) and all(sizes):
        lengths = np.add.reduceat(np.fromiter(map(len, spelt), np.int64, len(spelt)), np.cumsum(sizes) - sizes)
        if np.array_equal(lengths, np.fromiter(map(len, texts), np.int64, len(texts))):
            return np.ones(len(texts), bool)
    stops = np.cumsum(sizes).tolist()
    return np.array([b"".join(spelt[stop - n:stop]) == text for stop, n, text in zip(stops, sizes.tolist(), texts)])


def align(chunks: Sequence[str], vocabulary_a: ByteTokens, vocabulary_b: PieceTokens) -> Pieces:
    """Align the tokens of every chunk, each read after a blank."""
    texts = [b" " + chunk.encode() for chunk in chunks]
    good = np.ones(len(chunks), bool)
    encoded = []
    for vocabulary in (vocabulary_a, vocabulary_b):
        ids, sizes = vocabulary.encode(chunks)
        good &= _spells(vocabulary.pieces, ids, sizes, texts)
        encoded.append((ids, sizes))
    ids, owners, lengths, ends = [], [], [], []
    for vocabulary, (found, sizes) in zip((vocabulary_a, vocabulary_b), encoded):
        kept = np.repeat(good, sizes)
        ids.append(found[kept])
        owners.append(np.repeat(np.arange(len(chunks)), sizes)[kept])
        lengths.append(np.fromiter(map(len, map(vocabulary.pieces.__getitem__, ids[-1].tolist())), np.int64, len(ids[-1])))
        ends.append(np.cumsum(lengths[-1]))
    in_group = token_groups(*ends)
    link_a, link_b = _overlaps(ends[0], lengths[0], ends[1])
    per_chunk = lambda owner: np.bincount(owner, minlength=len(chunks))
    group_owner = owners[1][np.flatnonzero(np.diff(in_group[1], append=-1))] if len(ids[1]) else owners[1]

    # Groups are written a1,a2|b1;a3|b2,b3; with a semicolon after each.
    key = np.concatenate((2 * in_group[0], 2 * in_group[1] + 1))
    order = np.argsort(key, kind="stable")
    last = np.diff(key[order], append=-1) != 0
    names = _names(len(vocabulary_a.pieces), len(vocabulary_b.pieces))
    numbers = np.concatenate((ids[0], ids[1] + len(vocabulary_a.pieces)))[order] + last * (len(names) // 2)
    written = list(map(names.__getitem__, numbers.tolist()))
    stops = np.cumsum(per_chunk(np.concatenate(owners))).tolist()
    groups = [b"".join(written[start:stop]) for start, stop in zip([0, *stops], stops)]
    return Pieces(good, per_chunk(owners[0]), per_chunk(owners[1]), per_chunk(group_owner), per_chunk(owners[0][link_a]), groups,
                  ids[0][link_a] << 32 | ids[1][link_b])


@lru_cache(maxsize=2)
def _names(n_a: int, n_b: int) -> list[bytes]:
    """Token numbers as written inside a side of a group, then as written at its end."""
    plain = [b"%d" % i for i in chain(range(n_a), range(n_b))]
    return [p + b"," for p in plain] + [p + (b"|" if i < n_a else b";") for i, p in enumerate(plain)]


_PART = pa.schema([("part", pa.int64()), ("pairs", pa.list_(pa.int64())), ("holders", pa.list_(pa.int32())),
                   ("documents", pa.list_(pa.struct({"doc_id": pa.int64(), "n_a": pa.int64(), "n_b": pa.int64(), "n_groups": pa.int64(),
                                                     "n_links": pa.int64(), "groups": pa.string(), "n_pairs": pa.int32()}))),
                   ("held", pa.list_(pa.int32())), ("times", pa.list_(pa.int32()))])
_PART_DDL = ("part long, pairs array<long>, holders array<int>, documents array<struct<doc_id: long, n_a: long, n_b: long, "
             "n_groups: long, n_links: long, groups: string, n_pairs: int>>, held array<int>, times array<int>")


def _aligned_part(part: int, ids: list[int | None], texts: list[str | None], vocabularies: tuple[ByteTokens, PieceTokens]) -> pa.RecordBatch:
    """One row for all documents of a part: their counts, and the different pairs that each holds, by place in ``pairs``."""
    numbers: dict[str, int] = defaultdict(count().__next__)
    codes = [[numbers[chunk] for chunk in _CUT.split(text)] if text else [] for text in texts]
    n_chunks = np.fromiter(map(len, codes), np.int64, len(codes))
    flat = np.fromiter(chain.from_iterable(codes), np.int64, int(n_chunks.sum()))
    owner = np.repeat(np.arange(len(codes)), n_chunks)
    if not len(flat):
        aligned = Pieces(*[np.zeros(0, np.int64)] * 5, [], np.zeros(0, np.int64))
    else:
        aligned = align(list(numbers), *vocabularies)
    bad = np.bincount(owner, ~aligned.good[flat] if len(flat) else None, minlength=len(codes)) > 0
    flat, owner = flat[~bad[owner]], owner[~bad[owner]]
    totals = [np.bincount(owner, of_piece[flat] if len(flat) else None, minlength=len(codes)).astype(np.int64)
              for of_piece in (aligned.n_a, aligned.n_b, aligned.n_groups, aligned.n_links)]
    digests = [hashlib.sha256(b"".join(map(aligned.groups.__getitem__, chunks))[:-1]).hexdigest() if chunks and not b else ""
               for chunks, b in zip(codes, bad.tolist())]

    pairs, places = np.unique(aligned.pairs, return_inverse=True)
    n = aligned.n_links[flat]
    starts = (np.cumsum(aligned.n_links) - aligned.n_links)[flat]
    held = places[np.arange(n.sum()) + np.repeat(starts - np.cumsum(n) + n, n)]
    different, times = np.unique(np.repeat(owner, n) * max(1, len(pairs)) + held, return_counts=True)
    of_document, held = np.divmod(different, max(1, len(pairs)))
    columns = [pa.array(ids, pa.int64()), *map(pa.array, totals), pa.array(digests, pa.string()),
               pa.array(np.bincount(of_document, minlength=len(codes)), pa.int32())]
    documents = pa.StructArray.from_arrays(columns, fields=list(_PART.field("documents").type.value_type))
    row = [np.bincount(held, minlength=len(pairs)), held, times]
    holders, held, times = (pa.array(values, pa.int32()) for values in row)
    whole = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
    return pa.RecordBatch.from_arrays([pa.array([part]), whole(pa.array(pairs)), whole(holders), whole(documents), whole(held), whole(times)],
                                      schema=_PART)


def _models(folder: str | None) -> tuple[bytes, bytes]:
    folder = folder or os.environ["TOKENIZER_DIR"]
    found = []
    for name in (BYTE_BPE_FILE, PIECE_FILE):
        with open(os.path.join(folder, name), "rb") as file:
            found.append(file.read())
    return found[0], found[1]


def align_documents(documents: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """Per document its tokens, groups and links in both vocabularies, and how common its links are.

    ``documents`` has ``doc_id`` and ``text``; ``tokenizers`` is the folder of the two
    vocabulary files, by default the one that TOKENIZER_DIR names. ``n_a`` and ``n_b``
    count tokens, ``n_groups`` groups and ``n_links`` pairs of overlapping tokens.
    The count of a pair of token numbers is the number of documents that hold it
    linked: ``count_sum`` adds it up over a document's links, and ``n_best`` counts
    the links whose count is the highest of their first token. ``groups_sha256`` is
    the digest of the groups, written ``a1,a2|b1;a3|b2,b3``.

    Null and empty texts, and texts that a vocabulary does not give back byte by
    byte, have no tokens: zeros and an empty digest. Repeated rows count and are
    returned each; an empty table gives an empty one. Memory grows with the longest text.
    """
    models = _models(tokenizers)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        for number, part in enumerate(parts(batches, 1)):
            yield _aligned_part(first + number, part.column(0).to_pylist(), part.column(1).to_pylist(), _vocabularies(*models))

    limit_batches(documents.sparkSession)
    aligned = stored(documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, _PART_DDL), "aligned", rows_at_once=PARTS_AT_ONCE)
    counts = stored(aligned.select(F.explode(F.arrays_zip("pairs", "holders")).alias("pair"))
                    .groupBy(F.col("pair.pairs").alias("pair")).agg(F.sum("pair.holders").alias("count")), "pair-counts")
    token = F.shiftright("pair", 32).alias("token")
    ranked = counts.select(token, "pair", "count").join(counts.groupBy(token).agg(F.max("count").alias("most")), "token")
    places = aligned.select("part", F.posexplode("pairs").alias("place", "pair"))
    known = places.join(ranked.select("pair", "count", (F.col("count") == F.col("most")).alias("best")), "pair")
    of_part = known.groupBy("part").agg(F.sort_array(F.collect_list(F.struct("place", "count", "best"))).alias("known"))
    return aligned.select("part", "documents", "held", "times").join(of_part, "part", "left").select(
        "documents", "held", "times", "known.count", "known.best").mapInArrow(
        _summed, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string")


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per document, its links weighed by what the corpus says of their pairs."""
    for batch in batches:
        for row in range(batch.num_rows):
            documents, held, times, counts, best = (column[row].values for column in batch.columns)
            of_document = np.repeat(np.arange(len(documents)), documents.field("n_pairs").to_numpy())
            sums = []
            for weight in (best, counts):
                total = np.zeros(len(documents), np.int64)
                if len(held):
                    np.add.at(total, of_document, times.to_numpy() * weight.to_numpy(zero_copy_only=False).astype(np.int64)[held.to_numpy()])
                sums.append(pa.array(total))
            yield pa.RecordBatch.from_arrays(
                [*(documents.field(c) for c in ("doc_id", "n_a", "n_b", "n_groups", "n_links")), *sums, documents.field("groups")],
                ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])


def document_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Token alignment of every document."""
    return align_documents(corpus_table(spark, folder, "documents"))
