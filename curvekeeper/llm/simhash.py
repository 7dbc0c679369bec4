"""Find near-duplicate documents by SimHash fingerprints within a few bits of each other.

Fingerprints are searched with a Gray-order hierarchical index: they are sorted by Gray
rank, so that neighbours share most bits, and each node of the index keeps the bits that
everything below it has in common. A search adds up the differences from the top down and
leaves out a whole group as soon as they exceed the limit.

The top level of the index is spread over the cluster: two fingerprints that differ in at
most ``d`` bits are equal in at least one of ``d + 1`` blocks of bits, so Spark groups them by
the masked bits of each block and every group is searched by a task of its own.
"""

from __future__ import annotations

import math
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curvekeeper.llm.text import document_key, stored

SHINGLE_SEED = 42
# Fingerprints per group that the top level aims at, and the most that one task searches.
GROUP_SIZE = 2048
TASK_SIZE = 8192
FAN_OUT = 16


def fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of all word shingles of ``text``; 0 if it has no words."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    count = max(1, len(words) - shingle_words + 1)
    hashed = (xxhash.xxh64_intdigest(b" ".join(words[i : i + shingle_words]), SHINGLE_SEED) for i in range(count))
    hashes = np.fromiter(hashed, dtype="<u8", count=count)
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, count, 65536):
        part = hashes[start : start + 65536].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > count, bitorder="little").view("<u8")[0])


def fingerprints(texts: pd.Series, shingle_words: int) -> pd.Series:
    """Fingerprints as signed 64-bit numbers, the form in which Spark stores them."""
    values = np.fromiter((fingerprint(text, shingle_words) for text in texts), dtype=np.uint64, count=len(texts))
    return pd.Series(values.view(np.int64))


class GrayIndex:
    """Levels of nodes over fingerprints in Gray order; level 0 holds the fingerprints.

    Each node has a ``pattern`` and the ``mask`` of bits that all fingerprints below it share
    and that no node above it has factored out already.
    """

    def __init__(self, values: np.ndarray):
        rank = values.copy()
        for shift in (1, 2, 4, 8, 16, 32):
            rank ^= rank >> np.uint64(shift)
        self.values = values[np.argsort(rank)]
        ones, zeros = self.values, ~self.values
        levels = [(ones, zeros)]
        while len(ones) > FAN_OUT:
            starts = np.arange(0, len(ones), FAN_OUT)
            ones, zeros = np.bitwise_and.reduceat(ones, starts), np.bitwise_and.reduceat(zeros, starts)
            levels.append((ones, zeros))
        self.levels = []
        for depth, (ones, zeros) in enumerate(levels):
            mask = ones | zeros
            if depth + 1 < len(levels):
                above = levels[depth + 1][0] | levels[depth + 1][1]
                mask = mask & ~np.repeat(above, FAN_OUT)[: len(mask)]
            self.levels.append((ones, mask))

    def search(self, queries: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (position in ``queries``, position in ``values``) within ``distance`` bits."""
        top = len(self.levels[-1][0])
        query, node = np.repeat(np.arange(len(queries)), top), np.tile(np.arange(top), len(queries))
        differences = np.zeros(len(query), dtype=np.uint8)
        for depth in range(len(self.levels) - 1, -1, -1):
            pattern, mask = self.levels[depth]
            differences = differences + np.bitwise_count((queries[query] ^ pattern[node]) & mask[node])
            near = differences <= distance
            query, node, differences = query[near], node[near], differences[near]
            if depth:
                below = len(self.levels[depth - 1][0])
                node = (node[:, None] * FAN_OUT + np.arange(FAN_OUT)).ravel()
                inside = node < below
                query, differences = np.repeat(query, FAN_OUT)[inside], np.repeat(differences, FAN_OUT)[inside]
                node = node[inside]
        return query, node


def linked_groups(values: np.ndarray, distance: int, queries_at_once: int = 256) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints in Gray order, and for each the position of the first one it is linked to
    directly or through others."""
    index = GrayIndex(values)
    root = np.arange(len(values))
    for start in range(0, len(values), queries_at_once):
        query, match = index.search(index.values[start : start + queries_at_once], distance)
        query = query + start
        while True:
            a, b = root[query], root[match]
            apart = a != b
            if not apart.any():
                break
            np.minimum.at(root, np.maximum(a, b)[apart], np.minimum(a, b)[apart])
            while (root != root[root]).any():
                root = root[root]
    return index.values, root


def search_group(group: pd.DataFrame, distance: int) -> pd.DataFrame:
    """Links from each fingerprint of a group to the first one it hangs together with."""
    values, root = linked_groups(np.unique(group["fingerprint"].to_numpy().view(np.uint64)), distance)
    linked = root != np.arange(len(root))
    return pd.DataFrame({"a": values[linked].view(np.int64), "b": values[root[linked]].view(np.int64)})


def block_masks(count: int, distance: int) -> list[int]:
    """Masks such that fingerprints within ``distance`` bits are equal under at least one.

    The 64 bits are cut into blocks; any ``distance`` differing bits leave all other blocks
    equal. Masks keep about as many bits as it takes to split ``count`` fingerprints into groups
    of ``GROUP_SIZE``; more blocks, and combinations of them, give longer masks for more data.
    """
    needed = max(1, math.ceil(math.log2(max(2, count / GROUP_SIZE))))
    blocks = distance + 1
    while blocks < 12 and 64 // blocks * (blocks - distance) < needed:
        blocks += 1
    width = 64 // blocks
    masks = []
    for chosen in combinations(range(blocks), blocks - distance):
        bits = [block * width + bit for bit in range(width) for block in chosen][:needed]
        masks.append(sum(1 << bit for bit in bits))
    return masks


def link_fingerprints(distinct: DataFrame, distance: int) -> DataFrame:
    """Links (``a``, ``b``) that connect all ``fingerprint`` within ``distance`` bits of each other.

    A group above ``TASK_SIZE`` is dealt into parts, and every two parts are searched together.
    """
    masks = block_masks(distinct.count(), distance)
    signed = [mask - (1 << 64) if mask >> 63 else mask for mask in masks]
    keys = F.array(*[F.col("fingerprint").bitwiseAND(F.lit(mask)) for mask in signed])
    keyed = distinct.select("fingerprint", F.posexplode(keys).alias("table", "bits"))
    large = stored(
        keyed.groupBy("table", "bits").count().where(F.col("count") > TASK_SIZE)
        .select("table", "bits", F.ceil(F.col("count") * 2 / TASK_SIZE).cast("int").alias("parts")),
        "large-groups",
    )
    part = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    dealt = keyed.join(large, ["table", "bits"], "left").select(
        "fingerprint", "table", "bits", F.coalesce("parts", F.lit(1)).alias("parts"),
        F.coalesce(part, F.lit(0)).alias("part"),
    )
    others = F.when(F.col("parts") == 1, F.array(F.lit(0))).otherwise(
        F.array_remove(F.sequence(F.lit(0), F.col("parts") - 1), F.col("part"))
    )
    paired = dealt.select("fingerprint", "table", "bits", "part", F.explode(others).alias("other"))
    groups = paired.groupBy(
        "table", "bits", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high")
    )
    return groups.applyInPandas(lambda group: search_group(group, distance), "a long, b long").distinct()


def connected(links: DataFrame) -> DataFrame:
    """``member`` and ``root`` of every connected set of the undirected ``links`` (a, b).

    Each round first points the larger neighbours of every member to its smallest neighbour,
    then the member itself, which halves the distances to the root; it ends when nothing moves.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), "links")
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        edges = hook(both, larger_only=True)
        edges = stored(hook(edges, larger_only=False), "links")
        sums = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if sums == state:
            return edges.select(F.col("a").alias("member"), F.col("b").alias("root"))
        state = sums


def hook(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Point the neighbours ``b`` of each ``a`` to the smallest of them and ``a``."""
    least = edges.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    least = stored(least, "least-neighbours")
    moved = edges.join(least, "a")
    if larger_only:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = moved.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            least.select("a", F.col("least").alias("b"))
        )
    return moved.where("a <> b").distinct()


def near_duplicates(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 4,
    max_bits: int = 4,
) -> DataFrame:
    """Fingerprint and group of every document.

    Returns one row per input row: ``doc_id``, ``key`` (the document's key for joins),
    ``fingerprint`` (a signed 64-bit number), ``root`` (the fingerprint that names the group) and
    ``component_id``, the smallest ``doc_id`` that can be reached over links between fingerprints
    at most ``max_bits`` apart. Documents without words, NULL texts included, have fingerprint 0
    and are linked like any other. NULL ids never count as smallest; a group of them alone has a
    NULL ``component_id``. An empty input gives no rows.
    """
    sketch = F.pandas_udf(lambda texts: fingerprints(texts, shingle_words), "long")
    marked = stored(
        docs.select(
            docs[id_col].alias("doc_id"),
            document_key(docs[id_col], docs[text_col]).alias("key"),
            sketch(docs[text_col]).alias("fingerprint"),
        ),
        "fingerprints",
    )
    distinct = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    roots = connected(link_fingerprints(distinct.select("fingerprint"), max_bits))
    rooted = distinct.join(roots, distinct["fingerprint"] == roots["member"], "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")
    )
    groups = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    components = stored(rooted.join(groups, "root").select("fingerprint", "root", "component_id"), "components")
    return marked.join(components, "fingerprint").select("doc_id", "key", "fingerprint", "root", "component_id")


def first_of_each_group(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` without near-duplicates: of each group, the document with the smallest
    id stays, and if rows share that id or are equal altogether, still only one of them."""
    found = near_duplicates(docs, id_col=id_col, text_col=text_col, **options)
    first = (
        found.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).groupBy("root").agg(F.min("key").alias("key"))
    )
    rows = docs.select(
        F.struct(*[docs[name] for name in docs.columns]).alias("row"),
        document_key(docs[id_col], docs[text_col]).alias("key"),
    )
    copy = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    return rows.join(first.select("key"), "key").withColumn("copy", copy).where("copy = 1").select("row.*")
