import os

import pytest


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture()
def odd_documents(spark):
    """Documents made up for the tests: nulls, empty, blank, repeated and long texts, clashing column names."""
    long = " ".join(f"word{i % 977}" for i in range(60_000))
    rows = [(1, "One plain text about rivers and hills", "en", "b", 7, "x"),
            (1, "One plain text about rivers and hills", "en", "b", 7, "x"),
            (2, "", "en", "a", 0, "y"), (3, None, None, None, None, None), (None, " \t\n ", "fr", "a", 3, "z"),
            (5, "One plain text about rivers and hills", None, "c", 7, "x"), (6, long, "de", "a", len(long), "w"),
            (7, "!!! 12345 ???", "de", None, 13, "v"), (8, "ünïcödé wörds ñ", "es", "a", 15, "v")]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, size int, print string")


@pytest.fixture()
def no_documents(odd_documents):
    return odd_documents.where("false")
