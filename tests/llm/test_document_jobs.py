"""The document jobs give the same rows as plain-Python loops over the same tables."""

from __future__ import annotations

from collections import defaultdict

import pytest

from curvekeeper.llm import jobs
from curvekeeper.llm.license_scan import PHRASES
from tests.llm import plain


@pytest.fixture(scope="module", params=["small_folder", "odd_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def documents(spark, folder):
    return [(r["doc_id"], r["text"], r["lang"], r["source"]) for r in jobs.read(spark, folder, "documents").collect()]


def ordered(rows):
    return sorted(map(tuple, rows), key=repr)


def test_secret_findings(spark, folder, documents):
    rows = jobs.secret_findings(spark, folder).collect()
    assert ordered(r[:5] for r in rows) == ordered((i, *plain.secrets(text)) for i, text, *_ in documents)
    assert all(len(r["spans"].split(",")) >= r["n_assign"] + r["n_access"] + r["n_hex"] for r in rows)


def test_quality_verdicts(spark, folder, documents):
    rows = jobs.quality_verdicts(spark, folder).collect()
    assert ordered(r[:7] for r in rows) == ordered((i, *plain.quality(text)) for i, text, *_ in documents)
    assert not any(r["kept"] and r["base_failed"] for r in rows)


def test_common_line_removal(spark, folder, documents):
    kept = plain.without_common_lines([text for _, text, *_ in documents], 10)
    expected = [(i, n, dropped, plain.sha(text)) for (i, *_), (n, dropped, text) in zip(documents, kept, strict=True)]
    assert ordered(jobs.common_line_removal(spark, folder).collect()) == ordered(expected)


def test_benchmark_leaks(spark, folder, documents):
    items = [(r["item_id"], r["text"]) for r in jobs.read(spark, folder, "benchmark").collect()]
    found = plain.passages([text for _, text, *_ in documents], items)
    expected = [
        (i, n, hit, len(ids), plain.sha(",".join(ids)), hit > 0)
        for (i, *_), (n, hit, ids) in zip(documents, found, strict=True)
    ]
    assert ordered(jobs.benchmark_leaks(spark, folder).collect()) == ordered(expected)


def test_language_model_scores(spark, folder, documents):
    def rounded(rows):
        return ordered((*row[:5], round(row[5], 6)) for row in rows)

    rows = jobs.language_model_scores(spark, folder).collect()
    base = plain.base_scores([(i, text) for i, text, *_ in documents], 7, 2)
    expected = [(i, plain.in_fold(i, 7, 2), *b) for (i, *_), b in zip(documents, base, strict=True)]
    assert rounded(rows) == rounded(expected)
    unseen = [r for r in rows if r["held_out"]]
    assert sum(r["score"] for r in unseen) > sum(r["base_score"] for r in unseen)


def test_license_findings(spark, folder, documents):
    rows = jobs.license_findings(spark, folder).collect()
    assert ordered(r[:6] for r in rows) == ordered((i, *plain.licenses(text, PHRASES)) for i, text, *_ in documents)
    assert all(set(filter(None, r["base_labels"].split(","))) <= set(r["labels"].split(",")) for r in rows)


def test_near_duplicate_groups(spark, folder, documents):
    marked = [(i, plain.fingerprint(text)) for i, text, *_ in documents]
    groups = plain.components(marked, 4)
    expected = [(i, f"{print_:016x}", group) for (i, print_), group in zip(marked, groups, strict=True)]
    assert ordered(jobs.near_duplicate_groups(spark, folder).collect()) == ordered(expected)


def test_source_mix_meets_its_targets(spark, folder, documents):
    rows = jobs.source_mix(spark, folder).collect()
    sizes = defaultdict(int)
    for _, text, _, source in documents:
        sizes[source] += len(plain.SPACED.findall(text or ""))
    sources = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = [(5, 2, 1)[i % 3] for i in range(len(sources))]
    targets = dict(zip(sources, plain.filled([sizes[s] for s in sources], weights, 3), strict=True))
    assert len(rows) == len(documents)
    taken, largest = defaultdict(int), defaultdict(int)
    for r in rows:
        assert r["source_size"] == sizes[r["source"]]
        assert r["target"] == pytest.approx(targets[r["source"]])
        assert 0 <= r["taken"] <= 3 * r["size"]
        taken[r["source"]] += r["taken"]
        largest[r["source"]] = max(largest[r["source"]], r["size"])
    assert all(abs(taken[s] - targets[s]) <= largest[s] for s in sources)
    assert ordered(jobs.source_mix(spark, folder).collect()) == ordered(rows)


def test_held_out_languages_are_found(spark, folder, documents):
    truth = {i: lang for i, _, lang, _ in documents}
    rows = [r for r in jobs.language_predictions(spark, folder).collect() if r["held_out"] and truth[r["doc_id"]]]
    right = sum(r["lang_pred"] == truth[r["doc_id"]] for r in rows)
    assert right >= 0.9 * len(rows)


def test_held_out_quality_is_found(spark, folder):
    labels = {r["doc_id"]: r["quality"] for r in jobs.read(spark, folder, "labels").collect() if r["quality"] is not None}
    rows = [r for r in jobs.quality_scores(spark, folder).collect() if r["held_out"] and r["doc_id"] in labels]
    right = sum(r["predicted"] == labels[r["doc_id"]] for r in rows)
    assert right >= 0.85 * len(rows)
