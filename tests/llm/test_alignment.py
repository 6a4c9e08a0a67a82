"""Token groups, links and counts equal those of a plain walk over whole texts."""

import hashlib
import os
import random
from collections import Counter

import pyarrow.parquet as pq
import pytest
import sentencepiece
from tokenizers import Tokenizer

from tallyframe.llm import alignment
from tallyframe.llm.alignment import BYTE_BPE_FILE, PIECE_FILE, ByteTokens, PieceTokens, _models, align_documents, document_alignment
from tallyframe.llm.storage import corpus_table


@pytest.fixture(scope="module")
def vocabularies():
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, BYTE_BPE_FILE))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, PIECE_FILE))
    byte_model, piece_model = _models(folder)
    return a, b, ByteTokens(byte_model).pieces, PieceTokens(piece_model).pieces


def plain_rows(documents, vocabularies):
    """The expected row of each (doc_id, text), from whole texts and loops over bytes."""
    a, b, pieces_a, pieces_b = vocabularies
    found, holders = [], Counter()
    for doc_id, text in documents:
        tokens = (a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)) if text else ([], [])
        spelt = [b"".join(p[i] for i in t) for p, t in zip((pieces_a, pieces_b), tokens)]
        if not text or any(s != b" " + text.encode() for s in spelt):
            found.append((doc_id, [], [], [], []))
            continue
        owner = [[i for i, t in enumerate(ts) for _ in p[t]] for p, ts in zip((pieces_a, pieces_b), tokens)]
        links = [(tokens[0][i], tokens[1][j]) for i, j in sorted(set(zip(*owner)))]
        groups, done = [], [0, 0]
        for at in range(len(owner[0])):
            if at + 1 == len(owner[0]) or (owner[0][at] != owner[0][at + 1] and owner[1][at] != owner[1][at + 1]):
                upto = [owner[0][at] + 1, owner[1][at] + 1]
                groups.append("|".join(",".join(map(str, t[low:high])) for t, low, high in zip(tokens, done, upto)))
                done = upto
        found.append((doc_id, *tokens, links, groups))
        holders.update(set(links))
    most = Counter()
    for (x, _), n in holders.items():
        most[x] = max(most[x], n)
    return [(doc_id, len(x), len(y), len(groups), len(links), sum(holders[p] == most[p[0]] for p in links), sum(holders[p] for p in links),
             hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "") for doc_id, x, y, links, groups in found]


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_documents(spark, folder, vocabularies):
    texts = [tuple(r) for r in corpus_table(spark, folder, "documents").select("doc_id", "text").collect()]
    assert rows(document_alignment(spark, folder)) == sorted(plain_rows(texts, vocabularies), key=str)


def test_made_up_texts(spark, vocabularies):
    """Texts made up of blanks, control tokens, rare characters and words, in any order."""
    draw = random.Random(3)
    bits = [" ", "  ", "\n", " \t", " ", "▁", "</s>", "<|endoftext|>", "<0x41>", "café", "café", "한국어", "\U0001f600",
            "don't", "word", "12", "3.5", "...", "\x00", "\x1c", "​", "the", "of", "und"]
    texts = [(i, "".join(draw.choice(bits) for _ in range(draw.randint(0, 25)))) for i in range(800)]
    texts += [(9000, "x" + " " * 5000 + "y"), (9001, "ab" * 40_000), (9002, "one two " * 30_000)]
    found = align_documents(spark.createDataFrame(texts, "doc_id long, text string").repartition(3))
    assert rows(found) == sorted(plain_rows(texts, vocabularies), key=str)


def test_odd_rows(spark, odd_documents, no_documents, vocabularies):
    texts = [tuple(r) for r in odd_documents.select("doc_id", "text").collect()]
    assert rows(align_documents(odd_documents)) == sorted(plain_rows(texts, vocabularies), key=str)
    assert align_documents(no_documents).collect() == []


def test_few_parts_are_held_at_once(spark, monkeypatch):
    """A task reads a row group as a whole, so the large rows of aligned parts lie in groups of few rows."""
    written = {}

    def stored(df, label, **options):
        written[label] = store(df, label, **options)
        return written[label]

    store = alignment.stored
    monkeypatch.setattr(alignment, "stored", stored)
    texts = spark.range(5).coalesce(1).selectExpr("id AS doc_id", "repeat('one two ', 500000) AS text")
    assert align_documents(texts).count() == 5
    files = [pq.ParquetFile(path.removeprefix("file://")).metadata for path in written["aligned"].inputFiles()]
    assert sum(f.num_rows for f in files) == 5
    assert max(f.row_group(i).num_rows for f in files for i in range(f.num_row_groups)) <= alignment.PARTS_AT_ONCE
