"""The dataset manifest against trees hashed by plain loops."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from curvekeeper.llm import jobs, manifest
from tests.llm import plain

# Group sizes on both sides of a full run, a full part and a full round of exchanges.
SIZES = [1, 2, 15, 16, 17, 255, 256, 257, 4095, 4097, 4353, 5000, 66_000]


def test_proofs_of_trees_of_every_depth(spark):
    sizes = F.array(*map(F.lit, SIZES))
    docs = spark.range(len(SIZES)).select(
        F.concat(F.lit("g"), F.col("id").cast("string")).alias("source"),
        F.explode(F.sequence(F.lit(1), F.get(sizes, F.col("id").cast("int")))).alias("doc_id"),
    )
    built = manifest.build_manifest(docs, columns=["source", "doc_id"])
    found = built.select(
        "group", "doc_id", "leaf", "subroot", "root", manifest.path_digest(F.col("path")).alias("proof"),
        (manifest.root_from(F.col("leaf"), F.col("path")) == F.col("root")).alias("leads_up"),
    ).collect()
    assert all(r["leads_up"] for r in found)
    rows = [(f"g{i}", k, plain.record((f"g{i}", k))) for i, size in enumerate(SIZES) for k in range(1, size + 1)]
    expected = {
        (group, doc_id): (leaf, subroot, root, plain.digest(h for left, right in path for h in left + right))
        for group, doc_id, leaf, path, subroot, root in plain.manifest(rows)
    }
    assert {(r["group"], r["doc_id"]): (r["leaf"], r["subroot"], r["root"], r["proof"]) for r in found} == expected


@pytest.mark.parametrize("name", ["small_folder", "odd_folder"])
def test_received_texts_are_checked_by_themselves(spark, request, name):
    docs = jobs.read(spark, request.getfixturevalue(name), "documents")
    changed = F.coalesce(F.col("doc_id") % 7 == 0, F.lit(False))
    docs = docs.withColumn("received_text", F.when(changed, F.concat("text", F.lit("."))).otherwise(F.col("text")))
    rows = docs.select("source", "doc_id", *jobs.MANIFEST_COLUMNS[2:], "received_text").collect()
    leaves = [(r["source"], r["doc_id"], plain.record([r[c] for c in jobs.MANIFEST_COLUMNS])) for r in rows]
    expected = sorted(
        ((leaf, subroot, root, plain.digest(h for left, right in path for h in left + right))
         for _, _, leaf, path, subroot, root in plain.manifest(leaves))
    )
    found = jobs.manifest_check(docs).collect()
    assert sorted((r["leaf"], r["subroot"], r["root"], r["proof_sha256"]) for r in found) == expected
    intact = {leaf for (_, _, leaf), r in zip(leaves, rows, strict=True) if r["text"] == r["received_text"]}
    assert all(r["verified"] == (r["leaf"] in intact) for r in found)
    assert 0 < sum(r["verified"] for r in found) < len(found)


def test_nulls_repeats_and_clashing_names(spark):
    rows = [(None, None, "a"), (None, None, "a"), (None, 3, None), ("x", None, ""), ("x", 1, "é" * 100_000), ("x", 1, "b")]
    schema = "source string, doc_id long, text string"
    docs = spark.createDataFrame(rows, schema)
    for name in ("tree", "item", "node", "leaf", "path", "root", "part", "group"):
        docs = docs.withColumn(name, F.lit(1))
    columns = ["source", "doc_id", "text"]
    found = manifest.build_manifest(docs, columns=columns).collect()
    expected = plain.manifest([(s, i, plain.record((s, i, t))) for s, i, t in rows])
    assert sorted((r["leaf"], r["subroot"], r["root"]) for r in found) == sorted((r[2], r[4], r[5]) for r in expected)
    assert manifest.build_manifest(docs.where("false"), columns=columns).collect() == []
