"""Held-out accuracy, and what happens without letters, texts or labels."""

from pyspark.sql import functions as F

from tallyframe.llm.language import LanguageModel, document_languages, identify_languages, trigram_profiles
from tallyframe.llm.storage import corpus_table


def test_held_out_accuracy(spark, folder):
    known = corpus_table(spark, folder, "documents").where("lang is not null and text is not null").select("doc_id", "lang")
    found = document_languages(spark, folder).join(known, "doc_id").where("held_out")
    right, n = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert n > 200 and right > 0.98
    assert document_languages(spark, folder).where("not score between 0 and 1").count() == 0


def test_odd_rows(spark, odd_documents, no_documents):
    model = LanguageModel(odd_documents)
    found = identify_languages(odd_documents.withColumn("score", F.lit("old")), model).collect()
    assert len(found) == odd_documents.count()
    by_id = {r.doc_id: r for r in found}
    assert all((by_id[i].lang_pred, by_id[i].score) == ("und", 0.0) for i in (2, 3, 7, None))
    assert by_id[1].lang_pred in {"en", "de", "es", "fr"} and by_id[1].print == "x"
    assert identify_languages(no_documents, model).collect() == []


def test_one_language_and_none(spark, odd_documents, no_documents):
    one = identify_languages(odd_documents, LanguageModel(odd_documents.where("lang = 'de'"))).collect()
    assert {r.lang_pred for r in one if r.doc_id in (1, 6, 8)} == {"de"}
    none = identify_languages(odd_documents, LanguageModel(no_documents)).collect()
    assert {(r.lang_pred, r.score) for r in none} == {("und", 0.0)}


def test_profiles_do_not_depend_on_neighbouring_texts():
    texts = ["Abc déf", None, "...", "x", "Abc déf"]
    together = trigram_profiles(texts)
    assert all((together[i] == trigram_profiles([text])[0]).all() for i, text in enumerate(texts))
    assert (together**2).sum(axis=1).round(9).tolist() == [1, 0, 0, 1, 1]
