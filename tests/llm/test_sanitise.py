"""Base spans equal a plain pattern search; disclosing words follow corpus counts."""

import hashlib
import random
import re
from collections import Counter, defaultdict
from math import log2

import pytest
from pyspark.sql import functions as F

from tallyframe.llm.sanitise import KINDS, PATTERNS, disclosing_words, document_personal_data, find_personal_data, sanitised_text
from tallyframe.llm.storage import corpus_table

PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def plain_spans(text):
    found = []
    for order, (kind, pattern) in enumerate(PLAIN.items()):
        for match in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", match[0])
            if {"email": True, "ip": all(int(p) <= 255 for p in match[0].split(".") if kind == "ip"),
                    "card": 12 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]:
                found.append((match.start(), order, match.end(), kind))
    return [f"{kind}:{start}:{end}" for start, _, end, kind in sorted(found)]


def check(rows, texts):
    for r in rows:
        want = plain_spans(texts[r.doc_id])
        assert r.base_sha256 == hashlib.sha256(",".join(want).encode()).hexdigest(), texts[r.doc_id]
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(s.startswith(k + ":") for s in want) for k in PLAIN]
        assert set(want) <= set(r.spans.split(",") if r.spans else [])


def test_documents(spark, folder):
    texts = {r.doc_id: r.text for r in corpus_table(spark, folder, "documents").collect()}
    rows = document_personal_data(spark, folder).collect()
    assert len(rows) == len(texts)
    check(rows, texts)


# Made-up addresses and numbers at the edges of the patterns.
EDGES = ["a@b.com_x@y.org a@b a@b. @c.d é@x.de 😀 q@w.e.r.t.", "1.2.3.4.5.6.7.8 256.1.1.1 001.02.3.255 1.2.3", "4111 1111-1111 1111 and 4111111111111112",
         "5500  0000 0000 0004, 12345678901234567890123, 30569309025904-", "+49 (30) 1234-567 +1 2 3 +12345678901234567 ++442071838750.", None, "",
         "+4111111111111111 4111111111111111@x.co", "10.0.0.1@mail.example.org 😀😀 +33.1.23.45.67.89", "a-b@c-d.e-f- 1-2-3 - 4"]


def test_edges_and_very_long_texts(spark, table_dir):
    long = "".join(f"u{i}@example.org 10.0.0.{i % 300}, " for i in range(9000)) + "9" * 50_000 + "a." * 2_000 + "@" * 5000 + "1.2" * 9000
    table_dir("documents", list(enumerate([*EDGES, long])), "doc_id long, text string")
    check(document_personal_data(spark, table_dir.folder).collect(), dict(enumerate([*EDGES, long])))


def test_disclosing_words(spark, odd_documents, no_documents):
    # A made-up person whose name stands near their address in different surroundings.
    hints = ["Letters for Marlowe reach {} on weekdays", "Please ask {} (Marlowe) about the boat", "Only Marlowe, at {}, has the key",
             "Yesterday Marlowe wrote from {} again"]
    plain = [f"On weekdays the boat number {i} goes about again, only the key has letters" for i in range(60)]
    texts = [h.format("quiet.harbour@example.org") for h in hints] + ["Nobody knows where marlowe went"] + plain
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r for r in find_personal_data(documents).withColumn("clean", sanitised_text()).collect()}
    assert rows[0].clean == "Letters for [GENERALISE] reach [EMAIL] on weekdays"
    assert rows[4].clean == "Nobody knows where [GENERALISE] went"
    assert all(rows[i].clean == texts[i] for i in range(5, 65))
    assert {s.kind for r in rows.values() for s in r.base} == {KINDS.index("email")} and len(PATTERNS) == 4
    odd = find_personal_data(odd_documents.withColumn("spans", F.lit(1)))
    assert odd.count() == odd_documents.count() and odd.where("size(spans) > 0").count() == 0
    assert find_personal_data(no_documents).collect() == []


def test_disclosing_words_in_one_footer_and_in_copies(spark):
    # Made-up people: one stands in the same footer of different texts, one in four texts that were copied.
    footer = [f"Report {name} on the harbour. Questions go to Okonjo, tidewater@example.org" for name in ("one", "two", "three", "four", "five")]
    copied = [f"{start} Marlowe quiet.harbour@example.org" for start in ("Letters reach", "Please ask", "Only", "Yesterday came")]
    plain = [f"Questions go to the harbour, letters reach it only on weekdays, please ask {'x' * i}" for i in range(1, 200)]
    texts = [*footer, *copied * 50, *plain]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r.clean for r in find_personal_data(documents).select("doc_id", sanitised_text().alias("clean")).collect()}
    assert len(rows) == len(texts)
    assert not any("Okonjo" in rows[i] for i in range(5)) and not any("Marlowe" in text for text in rows.values())
    assert all(rows[i] == texts[i] for i in range(len(texts) - len(plain), len(texts)))


def test_short_names_disclose(spark):
    # Made-up people with names of one to two letters; common short words stay.
    hints = ["Letters for {} go to {} on weekdays", "Please ask {} at {} about it", "Only {}, at {}, has it", "It is {} who wrote from {} again"]
    people = [("Ng", "quiet.harbour@example.org"), ("김", "tidewater@example.org"), ("李明", "+44 20 7183 8750")]
    plain = [f"It is on weekdays at {i} that letters go to us, please ask about it again" for i in range(200)]
    texts = [hint.format(*person) for person in people for hint in hints] + plain
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r.clean for r in find_personal_data(documents).select("doc_id", sanitised_text().alias("clean")).collect()}
    assert not any(name in text for name, _ in people for text in rows.values())
    assert rows[0] == "Letters for  go to [EMAIL] on weekdays"
    assert all(rows[i] == texts[i] for i in range(len(hints) * len(people), len(texts)))


def plain_disclosure(texts, min_texts, generalise):
    texts = set(texts)
    words = lambda text: {w.lower() for w in re.findall(r"[^\W\d_]+", text)}
    n_word, n_value, both = Counter(), Counter(), defaultdict(Counter)
    for text in texts:
        n_word.update(words(text))
        values = {m[0] for m in re.finditer(PLAIN["email"], text)}
        n_value.update(values)
        for value in values:
            both[value].update(words(re.sub(PLAIN["email"], " ", text)))
    found = {}
    for value, counts in both.items():
        for word, n in counts.items():
            score = 1 + log2(n / n_word[word]) / max(1.0, log2(len(texts) / n_value[value]))
            if n >= min_texts and score >= generalise:
                found[word] = max(score, found.get(word, 0.0))
    return found


@pytest.mark.parametrize("min_texts, generalise", [(3, 0.9), (2, 0.6)])
def test_disclosure_equals_plain_counts(spark, min_texts, generalise):
    # Made-up texts: each address has words of its own, which other texts hold now and then.
    rng, letters = random.Random(5), "abcdefghij"
    texts = []
    for i in range(400):
        who = rng.choice(letters)
        own = [f"{who}{rng.choice(letters)}" for _ in range(3)] + rng.choices(letters, k=6) + ["every"]
        texts.append(" ".join(own) + (f" {who}{who}.box@example.org" if rng.random() < 0.8 else "") + " 7" * rng.randrange(3))
    found = find_personal_data(spark.createDataFrame(list(enumerate(texts + texts[:50])), "doc_id long, text string"))
    got = {r.word: r.disclosure for r in disclosing_words(found.withColumn("row", F.col("doc_id")), min_texts, generalise).collect()}
    want = plain_disclosure(texts, min_texts, generalise)
    assert want and got == pytest.approx(want)


def test_name_far_from_its_value(spark):
    # A made-up letter head: hundreds of words part the name from the address.
    plain = " ".join(f"the harbour opens on day {i} of the week" for i in range(100))
    texts = [f"Marlowe {'x' * i} {plain} quiet.harbour@example.org" for i in range(1, 5)] + [f"{plain} {'y' * i}" for i in range(1, 60)]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r.clean for r in find_personal_data(documents).select("doc_id", sanitised_text().alias("clean")).collect()}
    assert all("Marlowe" not in rows[i] and plain in rows[i] for i in range(4))
    assert all(rows[i] == texts[i] for i in range(4, len(texts)))
