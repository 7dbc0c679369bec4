"""Operators on rows built here: NULLs, empty and very long texts, repeats, clashing names."""

from __future__ import annotations

import pytest

import corpus_pipeline
from curvekeeper.llm import (
    decontamination,
    language_id,
    license_scan,
    line_dedup,
    lm_scoring,
    mixing,
    quality_classifier,
    quality_rules,
    secret_scan,
    simhash,
)
from curvekeeper.llm.jobs import cycled_weights
from pyspark.sql import functions as F
from tests.llm import plain

COLUMNS = (
    "doc_id long, text string, lang string, source string, n_chars int, key string, row string, size int, "
    "copies int, lines string, found string, start int, root string"
)
PLAIN = "the river runs past the old mill and the people of the town walk there in the evening"
SHARED = "all rights reserved by the town"
ITEM = "seven green boats went up the river before the long winter came over the hills"


def rows_of(texts):
    return [(i, t, "en", f"s{(i or 0) % 3}", len(t or ""), "k", "r", 1, 2, "l", "f", 3, "x") for i, t in texts]


@pytest.fixture(scope="module")
def odd(spark):
    """NULL ids and texts, blank and very long texts, and rows repeated in full."""
    texts = [(i, f"{PLAIN} {'abcdefghijklmnop'[i] * 5}\n{SHARED}") for i in range(12)]
    texts += [(12, None), (13, ""), (14, " \n\t"), (None, PLAIN), (None, None), (15, "word " * 200_000), (16, "x" * 300_000)]
    texts += [(17, f"{PLAIN}. {ITEM}!"), (18, PLAIN), (18, PLAIN), (18, PLAIN), (19, "12 34 ... 56")]
    rows = rows_of(texts)
    rows.append((20, PLAIN, None, None, None, None, None, None, None, None, None, None, None))
    return spark.createDataFrame(rows, COLUMNS)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], COLUMNS)


@pytest.fixture(scope="module")
def items(spark):
    return spark.createDataFrame([(1, ITEM), (2, None), (3, ""), (None, ITEM)], "item_id long, text string")


@pytest.fixture(scope="module")
def labels(spark, odd):
    return odd.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality"))


def operators(items, labels):
    return {
        "secrets": secret_scan.scan_secrets,
        "rules": quality_rules.judge_quality,
        "lines": line_dedup.drop_common_lines,
        "quality": lambda d: d.select(
            quality_classifier.quality_score(d["text"], quality_classifier.train_quality_model(d, labels))
        ),
        "language": lambda d: d.select(language_id.language_of(d["text"], language_id.train_language_model(d))),
        "passages": lambda d: decontamination.find_passages(d, items),
        "scores": lambda d: lm_scoring.score_texts(d, F.col("doc_id") == 3),
        "mix": lambda d: mixing.mix(d, cycled_weights(d)),
        "licenses": license_scan.scan_licenses,
        "near": simhash.near_duplicates,
    }


NAMES = ["secrets", "rules", "lines", "quality", "language", "passages", "scores", "mix", "licenses", "near"]


@pytest.mark.parametrize("name", NAMES)
def test_one_row_for_every_input_row(odd, none, items, labels, name):
    operator = operators(items, labels)[name]
    assert len(operator(odd).collect()) == odd.count()
    assert operator(none).collect() == []


def test_every_stage_takes_odd_rows_and_empty_tables(spark, odd, none, items, tmp_path):
    items.write.parquet(str(tmp_path / "benchmark.parquet"))
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, odd, str(tmp_path))
        assert result.columns[: len(odd.columns)] == odd.columns
        kept[name] = [(r["doc_id"], r["text"]) for r in result.collect()]
        assert stage(spark, none, str(tmp_path)).collect() == []
    total = odd.count()
    assert {i for i, _ in kept["language"]}.isdisjoint({12, 13, 14, 19})
    assert len(kept["line_dedup"]) == total and not any(SHARED in (text or "") for _, text in kept["line_dedup"])
    assert [i for i, _ in kept["near_duplicates"]].count(18) <= 1
    assert len(kept["decontamination"]) == total - 1 and 17 not in {i for i, _ in kept["decontamination"]}


def test_one_of_many_copies_outlives_the_line_stage(spark, tmp_path):
    copied = [f"{PLAIN}\n\n{SHARED}", f"{ITEM}\nno boat came back before the spring"]
    texts = [copied[i % 2] for i in range(24)] + [f"{'abcdefghijkl'[i] * 9} was here\n{SHARED}" for i in range(12)]
    docs = spark.createDataFrame(rows_of(list(enumerate(texts))), COLUMNS)
    stages = dict(corpus_pipeline.STAGES)
    cut = stages["line_dedup"](spark, docs, str(tmp_path))
    found = {r["doc_id"]: (r["text"], r["n_chars"]) for r in cut.collect()}
    whole = [text if i < 24 else text.split("\n")[0] for i, text in enumerate(texts)]
    assert found == {i: (text, len(text)) for i, text in enumerate(whole)}
    left = [r["text"] for r in stages["near_duplicates"](spark, cut, str(tmp_path)).collect()]
    assert [left.count(text) for text in copied] == [1, 1] and "" not in left


# Keys made up for this test.
@pytest.mark.parametrize(
    ("before", "key", "kind"),
    [
        ("", "q7m2x9k4w1z8r5t3v6b0n", "entropy_lower"),
        ("", "K7QX2MZ4RW5TB3VN6JHD", "entropy_upper"),
        ("", "K7QX2MZ4RW5TB3VN6JHDPA====", "entropy_upper"),
        ("PRIVATE_KEY=", "9F3A7C1E5B8D2046AFC3E719", "entropy_hex"),
        ("signing_key=", "q7m2x9k4w1z8r5t3v6b0n", "entropy_lower"),
        ("SIGNING_KEY=", "K7QX2MZ4RW5TB3VN6JHD", "entropy_upper"),
        ("signing_key=", "q7Mx2Kz9Wr4Tb8Vn3Jh6Dp==", "entropy_base64"),
        ("", "Signing=q7Mx2Kz9Wr4Tb8V", "entropy_base64"),
    ],
)
def test_random_keys_of_every_character_class_are_found(before, key, kind):
    text = f"set {before}{key} first"
    start = 4 + len(before)
    assert secret_scan.find_secrets(text) == [(kind, start, start + len(key))]


def test_what_only_looks_like_a_key_is_no_secret():
    plain = "aaaaaaaaaabbbbbbbbbb1 AAAAAAAAAABBBBBBBBBB1 internationalisations KEY_Id=123e4567-e89b-12d3-a456-426614174000"
    assert secret_scan.find_secrets(plain) == []


GPL_NOTICES = [
    (
        """
# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version.
""",
        ["gpl-3.0"],
    ),
    (
        """
 * This program is free software; you can redistribute it and/or
 * modify it under the terms of the GNU General Public License
 * as published by the Free Software Foundation; either version 2
 * of the License, or (at your option) any later version.
""",
        ["gpl-2.0"],
    ),
    (
        """
 * This program is free software; you can redistribute it and/or modify it
 * under the terms and conditions of the GNU General Public License,
 * version 2, as published by the Free Software Foundation.
""",
        ["gpl-2.0"],
    ),
    (
        """
 * This program is free software; you can redistribute it and/or
 * modify it under the terms of version 2 of the GNU General Public
 * License as published by the Free Software Foundation.
""",
        ["gpl-2.0"],
    ),
    ("Licensed under the GNU General Public License version 3.", ["gpl-3.0"]),
    ("It is under the terms of the GNU Lesser General Public License, version 3 of the License.", []),
    ("You should have received a copy of the GNU General Public License along with this program.", []),
]


@pytest.mark.parametrize(("notice", "labels"), GPL_NOTICES)
def test_notices_of_the_gpl_name_its_version(notice, labels):
    _, _, templates = license_scan.find_licenses(notice)
    assert [label for label, _ in templates] == labels


def test_passages_are_cut_out(odd, items):
    cut = decontamination.remove_spans(decontamination.find_passages(odd, items))
    texts = {r["doc_id"]: r["text"] for r in cut.where("doc_id in (0, 17)").collect()}
    assert texts[17] == f"{PLAIN}. " and texts[0].startswith(PLAIN)


def test_short_benchmark_items_are_one_window(spark):
    docs = spark.createDataFrame([(1, "We saw Red-Kites, twice."), (2, "red, then kites")], "doc_id long, text string")
    items = spark.createDataFrame([(5, "red kites"), (6, "twice")], "item_id long, text string")
    found = {r["row"]["doc_id"]: (r["hit_words"], r["items"]) for r in decontamination.find_passages(docs, items).collect()}
    assert found == {1: ([2, 3, 4], ["5", "6"]), 2: ([], [])}


@pytest.mark.parametrize("limit", [decontamination.BROADCAST_BYTES, -1])
def test_items_of_many_lengths_are_found_in_one_scan(spark, monkeypatch, limit):
    """Both with a broadcast and with a shuffled set of windows."""
    monkeypatch.setattr(decontamination, "BROADCAST_BYTES", limit)
    letters = "a b c d e f g h i j k l m n o p".split()
    items = [(size, " ".join(letters[size : 2 * size])) for size in (1, 2, 4, 7)] + [(16, " ".join(letters))]
    texts = [" ".join(letters), "B, c? D", "c d e", "x " * 40 + "h i j k l m n", "e f g h", " ".join(letters[1:11]), "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = decontamination.find_passages(docs, spark.createDataFrame(items, "item_id long, text string"))
    results = {r["row"]["doc_id"]: (r["n_words"], len(r["hit_words"]), r["items"]) for r in found.collect()}
    assert results == dict(enumerate(plain.passages(texts, items)))
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Generate explode") == 1
