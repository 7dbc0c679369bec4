"""Shards from the ring: even, complete, repeatable, and mostly unmoved when one is added."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import pytest

from curvekeeper.llm import jobs, sharding


def slots(rows):
    taken = defaultdict(list)
    for r in rows:
        taken[r["shard"]].append(r["slot"])
    return taken


@pytest.mark.parametrize("name", ["small_folder", "odd_folder"])
def test_every_document_has_one_slot(spark, request, name):
    folder = request.getfixturevalue(name)
    texts = [(r["doc_id"], r["text"]) for r in jobs.read(spark, folder, "documents").collect()]
    rows = jobs.shard_assignment(spark, folder).collect()
    measured = [(i, len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for i, t in texts]
    assert sorted(((r["doc_id"], r["size"], r["text_crc32"]) for r in rows), key=repr) == sorted(measured, key=repr)
    taken = slots(rows)
    assert all(sorted(numbers) == list(range(len(numbers))) for numbers in taken.values())
    counts = [len(taken[shard]) for shard in range(24)]
    assert sum(counts) == len(texts) and max(counts) - min(counts) <= 1
    assert sorted(map(tuple, jobs.shard_assignment(spark, folder).collect()), key=repr) == sorted(map(tuple, rows), key=repr)


@pytest.mark.parametrize(("slack", "most_moved"), [(0.0, 0.1), (0.25, 0.06)])
def test_few_documents_move_when_a_shard_is_added(spark, slack, most_moved):
    docs = spark.range(40_000).selectExpr("id AS doc_id", "'t' AS text")

    def homes(shards):
        rows = sharding.assign_shards(docs, shards, slack=slack).select("row.doc_id", "shard").collect()
        return {r["doc_id"]: r["shard"] for r in rows}

    before, after = homes(24), homes(25)
    assert max(Counter(after.values()).values()) <= 40_000 / 25 * (1 + slack) + 1
    assert sum(before[i] != after[i] for i in before) <= most_moved * len(before)


def test_overflow_goes_on_clockwise():
    # Arcs 0 to 3 belong to shards 0, 1, 0 and 2; shard 0 has room for one document of arc 2 only.
    segments = sharding.fill_ring({0: 3, 1: 1, 2: 4, 3: 1}, [0, 1, 0, 2], [4, 3, 4])
    assert sorted(segments) == [(0, 0, 3, 0, 0), (1, 0, 1, 1, 0), (2, 0, 1, 0, 3), (2, 1, 4, 2, 1), (3, 0, 1, 2, 0)]


def test_odd_rows_and_written_shards(spark, tmp_path):
    rows = [(None, "a"), (None, None), (None, ""), (1, "a"), (1, "a"), (1, None), (2, "x" * 300_000)] * 30
    docs = spark.createDataFrame([(i, t, 1, 2, 3) for i, t in rows], "doc_id long, text string, shard int, slot int, place int")
    dealt = sharding.assign_shards(docs, 3)
    assert {shard: sorted(numbers) for shard, numbers in slots(dealt.collect()).items()} == {i: list(range(70)) for i in range(3)}
    sharding.write_shards(dealt, str(tmp_path / "shards"))
    written = spark.read.parquet(str(tmp_path / "shards"))
    assert Counter((r["row"]["doc_id"], r["row"]["text"]) for r in written.collect()) == Counter(rows)
    assert sharding.assign_shards(docs.where("false"), 3).collect() == []
