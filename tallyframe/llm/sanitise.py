"""Sanitising personal data, and the words that give it away.

Patterns find e-mail and IP addresses, card and phone numbers. Corpus counts then
tell how strongly a word that stands in the same texts as such a value reveals it: the
pointwise mutual information of both, as a share of the information in the value itself.
Words above the disclosure thresholds are generalised or removed wherever they occur.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.storage import corpus_table, stored

# Each kind with its pattern. Quantifiers are possessive and matches start only where
# a run of fitting characters does, so that no text takes quadratic time.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?<![0-9][0-9])(?<![0-9][ -][0-9])(?:[ -]?[0-9]){11,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
KINDS = (*PATTERNS, "generalise", "remove")
GENERALISE, REMOVE = 0.9, 0.97  # disclosure from 0 (none) to 1 (the word implies the value)
MIN_TEXTS = 3  # different texts that must hold both a word and a value
WORD = r"\p{L}+"
_BLOCK = 512


def _valid(kind: str, hit: Column) -> Column:
    digits = F.regexp_replace(hit, "[^0-9]", "")
    if kind == "card":
        return F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    if kind == "ip":
        part = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
        return hit.rlike(rf"^{part}(?:\.{part}){{3}}$")
    return F.lit(True)


def _running(sums: Column) -> Column:
    """Running sums of an array of integers, block by block to take near-linear time."""
    def within(part: Column) -> Column:
        return F.aggregate(part, F.array().cast("array<int>"), lambda done, x: F.concat(
            done, F.array(x + F.coalesce(F.get(done, F.size(done) - 1), F.lit(0)))))

    starts = F.sequence(F.lit(1), F.size(sums), F.lit(_BLOCK))
    blocks = F.transform(starts, lambda at: within(F.slice(sums, at, _BLOCK)))
    totals = within(F.transform(blocks, lambda block: F.element_at(block, -1)))
    return F.flatten(F.zip_with(blocks, totals, lambda block, total: F.transform(
        block, lambda x: x + total - F.element_at(block, -1))))


def _spans(rows: DataFrame, name: str, pattern: Column, kind: str) -> DataFrame:
    """Add ``name``, the spans of the pattern's matches in ``text``: leftmost, non-overlapping, in code points."""
    # What lies between the matches gives their places.
    steps = F.zip_with("_gaps", "_hits", lambda gap, hit: F.length(gap) + F.coalesce(F.length(hit), F.lit(0)))
    n = F.size("_hits")
    ended = F.zip_with(F.slice("_ends", 1, n), "_hits", lambda end, hit: F.struct(
        (end - F.length(hit)).alias("start"), F.lit(KINDS.index(kind)).alias("kind"),
        end.alias("end"), hit.alias("hit")))
    found = F.filter(ended, lambda s: _valid(kind, s["hit"])) if kind in PATTERNS else ended
    none = F.array().cast("array<struct<start:int,kind:int,end:int,hit:string>>")
    return (rows.withColumn("_hits", F.coalesce(F.regexp_extract_all("text", pattern, F.lit(0)), F.array().cast("array<string>")))
            .withColumn("_gaps", F.when(n > 0, F.split("text", pattern, -1)))
            .withColumn("_ends", F.when(n > 0, _running(steps)))
            .withColumn(name, F.when(n > 0, found).otherwise(none))
            .drop("_hits", "_gaps", "_ends"))


def _words(text: Column) -> Column:
    """The different words, runs of letters in lower case, of a text."""
    return F.array_distinct(F.transform(F.array_distinct(F.regexp_extract_all(text, F.lit(WORD), F.lit(0))), F.lower))


def _copies(found: DataFrame) -> DataFrame:
    """``row`` of every document whose text an earlier row holds, with ``copy`` true."""
    known = stored(found.select("row", F.sha2(F.coalesce("text", F.lit("")), 256).alias("digest")), "text-digests")
    # Written first: a sum beside the join would keep all copies of a text in one task.
    shared = stored(known.groupBy("digest").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1"), "shared-digests")
    return stored(known.join(shared, "digest").where("row != first").select("row", F.lit(True).alias("copy")), "text-copies")


def _alike(held: DataFrame, name: str, min_texts: int) -> tuple[DataFrame, DataFrame]:
    """Terms by the texts that hold them: ``term`` with ``name``, and ``row`` with each ``name`` it holds.

    ``name`` has the number ``n`` of texts, at least ``min_texts``, and two hashes of which they
    are. Terms of the same texts share it, so they are counted together, however many there are.
    """
    texts = F.struct(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("row")).alias("these"),
                     F.bit_xor(F.xxhash64(F.lit(name), "row")).alias("those"))
    terms = stored(held.groupBy("term").agg(texts.alias(name)).where(F.col(name)["n"] >= min_texts), f"{name}-terms")
    return terms, stored(held.join(terms, "term").select("row", name).distinct(), f"{name}-texts")


def disclosing_words(found: DataFrame, min_texts: int = MIN_TEXTS, generalise: float = GENERALISE) -> DataFrame:
    """``word`` and ``disclosure``, for words that give at least ``generalise`` of a protected value's information.

    ``found`` has ``row``, ``text`` and the spans ``base`` of values. A word may stand anywhere
    in the texts of a value, but for e-mail addresses. Pairs in fewer than ``min_texts`` texts say
    too little. All counts are of different texts, so copies of a document change nothing.
    """
    copies = _copies(found)
    once = lambda rows: rows.join(copies, "row", "left").where(F.col("copy").isNull()).drop("copy")
    n = F.lit(float(max(2, found.count() - copies.count())))
    information = lambda n_value: F.greatest(F.log2(n / n_value), F.lit(1.0))
    disclosure = lambda both, n_word, n_value: 1 + F.log2(both / n_word) / information(n_value)

    holders = found.where(F.size("base") > 0)
    values = F.array_distinct(F.transform("base", lambda s: F.lower(s["hit"])))
    _, value_texts = _alike(stored(once(holders.select("row", F.explode(values).alias("term"))), "values"), "value", min_texts)
    # Words are split before the join, so that it moves no whole text.
    around = holders.select("row", _words(F.regexp_replace("text", PATTERNS["email"], " ")).alias("words"))
    around = stored(around.join(stored(value_texts.select("row").distinct(), "value-rows"), "row").select("row", F.explode("words").alias("term")), "around")
    words, word_texts = _alike(around, "near", min_texts)
    # Texts that have a word and any value are some of those that have the word, so words
    # that disclose too little even by this count need no count over the corpus.
    enough = lambda both: disclosure(both, F.col("near.n"), F.col("value.n")) >= generalise
    pairs = (value_texts.join(word_texts, "row").where(enough(F.least("near.n", "value.n")))
             .groupBy("near", "value").agg(F.count(F.lit(1)).alias("both")).where((F.col("both") >= min_texts) & enough(F.col("both"))))
    pairs = stored(pairs.select("near", "both", F.col("value.n").alias("n_value")).distinct(), "pairs")
    candidates = stored(words.join(pairs, "near").select(F.col("term").alias("word"), "both", "n_value"), "candidates")
    held = found.select("row", F.explode(_words(F.col("text"))).alias("word")).join(stored(candidates.select("word").distinct(), "candidate-words"), "word")
    n_word = stored(once(held).groupBy("word").agg(F.count(F.lit(1)).alias("n_word")), "word-counts")
    return (candidates.join(n_word, "word").groupBy("word").agg(F.max(disclosure(F.col("both"), F.col("n_word"), F.col("n_value"))).alias("disclosure"))
            .where(F.col("disclosure") >= generalise))


def find_personal_data(documents: DataFrame, min_texts: int = MIN_TEXTS, generalise: float = GENERALISE,
                       remove: float = REMOVE) -> DataFrame:
    """``documents`` with ``base`` and ``spans``: the patterns' spans, and these with disclosing words.

    All columns stay, but for earlier ones of these names. A span has ``start``
    and ``end`` (exclusive) in code points, ``kind``, a place in ``KINDS``, and the
    text ``hit``; spans are ordered by start, then kind. Disclosing words within
    another span are left out. A word discloses if it gives the share ``generalise`` of a
    value's information, and goes from ``remove`` on; both must share ``min_texts`` different texts.
    Null and empty texts have no spans, very long ones are searched whole, copies of
    a text count once, and an empty table gives an empty result.
    """
    kept = F.struct(*[c for c in documents.columns if c not in ("base", "spans")]).alias("document")
    rows = documents.select(kept, F.col("text").alias("text"), F.monotonically_increasing_id().alias("row"))
    for kind, pattern in PATTERNS.items():
        rows = _spans(rows, f"_{kind}", F.lit(pattern), kind)
    base = F.array_sort(F.concat(*[F.col(f"_{kind}") for kind in PATTERNS]))
    found = stored(rows.select("row", "document", base.alias("base")), "patterns").withColumn("text", F.col("document.text"))

    words = stored(disclosing_words(found, min_texts, generalise), "disclosing")
    forms = F.array_distinct(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)))
    held = (found.select("row", F.explode(forms).alias("form")).withColumn("word", F.lower("form")).join(words, "word")
            .groupBy("row").agg(F.sort_array(F.collect_list("form")).alias("forms"),
                                F.collect_list(F.when(F.col("disclosure") >= remove, F.col("form"))).alias("removed")))
    rows = found.join(stored(held, "held-words"), "row", "left")
    pattern = F.when(F.col("forms").isNotNull(), F.concat(F.lit(r"(?<!\p{L})(?:"), F.array_join("forms", "|"), F.lit(r")(?!\p{L})")))
    rows = _spans(rows, "_words", pattern, "generalise").withColumn("_words", F.transform("_words", lambda s: F.when(
        F.array_contains("removed", s["hit"]), s.withField("kind", F.lit(KINDS.index("remove")))).otherwise(s)))
    apart = F.filter("_words", lambda w: ~F.exists("base", lambda b: (b["start"] < w["end"]) & (w["start"] < b["end"])))
    return rows.select("document.*", "base", F.array_sort(F.concat("base", apart)).alias("spans"))


def sanitised_text() -> Column:
    """The text with each span's kind in its place, or nothing for removed words; needs ``text`` and ``spans``."""
    label = lambda s: F.when(s["kind"] == KINDS.index("remove"), "").otherwise(
        F.concat(F.lit("["), F.upper(F.get(F.array(*map(F.lit, KINDS)), s["kind"])), F.lit("]")))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("done"))
    step = lambda done, s: F.when(s["start"] >= done["at"], F.struct(s["end"].alias("at"), F.concat(
        done["done"], F.substring("text", done["at"] + 1, s["start"] - done["at"]), label(s)).alias("done"))).otherwise(
            F.struct(F.greatest(done["at"], s["end"]).alias("at"), done["done"].alias("done")))
    return F.aggregate("spans", start, step, lambda done: F.concat(done["done"], F.substring("text", done["at"] + 1, F.length("text"))))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and spans of personal data in every document."""
    found = find_personal_data(corpus_table(spark, folder, "documents").select("doc_id", "text"))
    names = F.array(*map(F.lit, KINDS))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, PATTERNS), F.sha2(listed("base"), 256).alias("base_sha256"), listed("spans").alias("spans"))
