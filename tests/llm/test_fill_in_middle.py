"""Fill-in-the-middle texts against plain slicing, and back to the documents."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from curvekeeper.llm import fill_in_middle, jobs
from tests.llm import plain


@pytest.mark.parametrize("name", ["small_folder", "odd_folder"])
def test_documents_are_cut_and_restored(spark, request, name):
    folder = request.getfixturevalue(name)
    expected = []
    for r in jobs.read(spark, folder, "documents").collect():
        *sizes, output = plain.middle_last(r["doc_id"], r["text"])
        expected.append((r["doc_id"], *sizes, plain.sha(output), plain.sha(r["text"] or "")))
    found = jobs.fill_in_middle_texts(spark, folder).collect()
    assert sorted(map(tuple, found), key=repr) == sorted(expected, key=repr)
    assert {r["form"] for r in found} == {"plain", "psm", "spm"}


def test_odd_texts(spark):
    texts = [None, "", "a", "\n\r\n\0", "<P>", "a<M>b", "<", "<P", "S>", "<<P>", "é🎈" * 900_001, "<S" * 40, "é x", "a", "a"]
    rows = [(i if i % 4 else None, text, "x", "y") for i, text in enumerate(texts * 8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string, cut string")
    made = fill_in_middle.fill_in_middle(docs)
    back = fill_in_middle.restored(F.col("output"), F.col("form"))
    found = made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256), F.sha2(back, 256)).collect()
    expected = []
    for doc_id, text, *_ in rows:
        *sizes, output = plain.middle_last(doc_id, text)
        expected.append((doc_id, *sizes, plain.sha(output), plain.sha(text or "")))
    assert sorted(map(tuple, found), key=repr) == sorted(expected, key=repr)
    assert fill_in_middle.fill_in_middle(docs.where("false")).collect() == []
