"""A Merkle manifest of a dataset: one hash for all of it, and a proof for every document.

Documents are the leaves of one tree per group (such as a source), and the roots of the groups
are the leaves of a tree above them. A document's proof holds the hashes beside its path to the
root, so that anyone who trusts the root can check a single document without the others.

The leaves of a tree are dealt to aligned parts, and every part hashes its own subtree. The parts
then exchange roots as in a butterfly network: round by round, as many of them as the fanout,
each from another subtree, swap the roots of their subtrees, and all of them hash the node above.
The upper hashes are worked out many times over, but after the last round every part knows the
root and its own way up to it, and nothing has to be handed down the tree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curvekeeper.sources.tables import stored

FANOUT = 16
# A part holds the leaves below two levels of nodes.
PART_LEAVES = FANOUT * FANOUT

# One level of a proof: the hashes on the left and on the right of the path, each joined.
PATH = "array<struct<left: string, right: string>>"

# Spark numbers the rows of each partition from a multiple of this.
PARTITION_SHIFT = 33


def record_digest(fields: list[Column]) -> Column:
    """SHA-256 of a record; each field is told apart from its neighbours and NULL from any text."""

    def framed(field: Column) -> Column:
        value = field.cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*map(framed, fields)), 256)


def joined_digest(hashes: Column) -> Column:
    return F.sha2(F.array_join(hashes, ""), 256)


def in_places(leaves: DataFrame) -> DataFrame:
    """``leaves`` with their ``place`` in the tree, from 0, and the tree's number of ``leaves``.

    A tree's leaves are ordered by ``item`` and then by their hash, ``node``. They are sorted by
    ranges; the places of a range follow from the counts of the ranges before it, so that a tree
    of any size is spread over many tasks.
    """
    ranges = leaves.repartitionByRange("tree", "item", "node").sortWithinPartitions("tree", "item", "node")
    ranges = stored(ranges.withColumn("mark", F.monotonically_increasing_id()), "manifest-ranges")
    number = F.shiftright("mark", PARTITION_SHIFT).alias("range")
    counts = ranges.groupBy("tree", number).agg(F.min("mark").alias("first_mark"), F.count("*").alias("rows"))
    tree = Window.partitionBy("tree")
    starts = counts.select(
        "tree",
        "range",
        (F.sum("rows").over(tree.orderBy("range")) - F.col("rows") - F.col("first_mark")).alias("shift"),
        F.sum("rows").over(tree).alias("leaves"),
    )
    numbered = ranges.withColumn("range", number).join(starts, ["tree", "range"])
    return numbered.select("tree", "item", "node", (F.col("mark") + F.col("shift")).alias("place"), "leaves")


def beside(hashes: Column, place: Column) -> Column:
    """One level of a proof: the hashes in the same run as the one at ``place``, left and right."""
    start = place - place % FANOUT
    left = F.slice(hashes, start + 1, place - start)
    right = F.slice(hashes, place + 2, start + FANOUT - 1 - place)
    return F.struct(F.array_join(left, "").alias("left"), F.array_join(right, "").alias("right"))


def level_above(hashes: Column) -> Column:
    starts = F.sequence(F.lit(1), F.size(hashes), F.lit(FANOUT))
    return F.transform(starts, lambda start: joined_digest(F.slice(hashes, start, F.lit(FANOUT))))


def exchange_roots(parts: DataFrame, span: int) -> DataFrame:
    """One round: parts of ``FANOUT`` neighbouring subtrees, each of ``span`` parts, swap roots.

    A part meets those that have its own seat in the other subtrees. The last subtree of a tree may
    have too few parts for all seats; they then take several, in turn. Trees of no more than
    ``span`` parts are done and stay as they are.
    """
    subtree, seat = F.floor(F.col("part") / span), F.col("part") % span
    last = F.floor((F.col("parts") - 1) / span)
    in_last = F.col("parts") - last * span
    short = (F.col("parts") > span) & (subtree == last) & (last % FANOUT > 0) & (in_last < span)
    seats = F.when(short, F.sequence(seat, F.lit(span - 1).cast("long"), in_last)).otherwise(F.array(seat))
    seated = parts.select("*", subtree.alias("subtree"), seat.alias("own_seat"), F.explode(seats).alias("seat"))
    met = Window.partitionBy("tree", F.floor(F.col("subtree") / FANOUT), "seat")
    roots = F.array_sort(F.collect_list(F.struct("subtree", "node")).over(met))
    swapped = seated.withColumn("run", roots).where(F.col("seat") == F.col("own_seat"))

    def side(keep) -> Column:
        chosen = F.filter("run", lambda root: keep(root["subtree"]))
        return F.array_join(F.transform(chosen, lambda root: root["node"]), "")

    level = F.struct(
        side(lambda other: other < F.col("subtree")).alias("left"), side(lambda other: other > F.col("subtree")).alias("right")
    )
    going_on = F.col("parts") > span
    return swapped.select(
        "tree",
        "part",
        "parts",
        F.when(going_on, joined_digest(F.transform("run", lambda root: root["node"]))).otherwise(F.col("node")).alias("node"),
        F.when(going_on, F.concat("path", F.array(level))).otherwise(F.col("path")).alias("path"),
    )


def hash_trees(leaves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Hash every tree and prove each of its leaves.

    ``leaves`` has ``tree``, ``item`` (its order in the tree) and ``node`` (its hash). Returns the
    leaves with the ``path`` to their tree's root and that ``root``, and the ``root`` of each
    ``tree``. Nodes are joined in runs of ``FANOUT`` as long as a level has several; a lone leaf is
    its own root.
    """
    gathered = (
        in_places(leaves)
        .groupBy("tree", "leaves", F.floor(F.col("place") / PART_LEAVES).alias("part"))
        .agg(F.array_sort(F.collect_list(F.struct("place", "item", "node"))).alias("members"))
        .withColumn("level0", F.transform("members", lambda leaf: leaf["node"]))
    )
    level1 = F.when(F.col("leaves") > 1, level_above(F.col("level0"))).otherwise(F.col("level0"))
    parts = stored(gathered.withColumn("level1", level1), "manifest-parts")

    top = F.when(F.col("leaves") > FANOUT, joined_digest(F.col("level1"))).otherwise(F.get("level1", F.lit(0)))
    roots = parts.select(
        "tree",
        "part",
        F.ceil(F.col("leaves") / PART_LEAVES).alias("parts"),
        top.alias("node"),
        F.array().cast(PATH).alias("path"),
    )
    most = roots.agg(F.max("parts")).first()[0] or 0
    span = 1
    while span < most:
        roots = exchange_roots(roots, span)
        span *= FANOUT

    def proven(leaf: Column) -> Column:
        place = (leaf["place"] % PART_LEAVES).cast("int")
        levels = F.array(beside(F.col("level0"), place), beside(F.col("level1"), F.floor(place / FANOUT).cast("int")))
        depth = (F.col("leaves") > 1).cast("int") + (F.col("leaves") > FANOUT).cast("int")
        return F.struct(leaf["item"].alias("item"), leaf["node"].alias("node"), F.slice(levels, F.lit(1), depth).alias("lower"))

    ways_up = stored(
        roots.select("tree", "part", F.col("path").alias("upper"), F.col("node").alias("root")), "manifest-ways-up"
    )
    found = parts.join(ways_up, ["tree", "part"]).select(
        "tree", "upper", "root", F.inline(F.transform("members", proven))
    )
    proofs = found.select("tree", "item", "node", F.concat("lower", "upper").alias("path"), "root")
    return proofs, ways_up.where(F.col("part") == 0).select("tree", "root")


def build_manifest(
    docs: DataFrame,
    *,
    columns: list[str],
    id_col: str = "doc_id",
    group_col: str = "source",
    also: dict[str, Column] | None = None,
) -> DataFrame:
    """The manifest: a row per document with its hash, its proof and the roots.

    A document's hash covers its ``columns``. Groups are ordered by name, a NULL group first, and
    documents by id. Returns ``doc_id``, ``group``, ``leaf``, ``path``
    (see :func:`root_from`), ``subroot`` of the group and ``root`` of the dataset, and further
    small values of the documents given in ``also``. Repeated rows are leaves of their own, and an
    empty input gives no rows.
    """
    also = also or {}
    item = F.struct(docs[id_col].alias("doc_id"), *[value.alias(name) for name, value in also.items()])
    leaves = docs.select(
        F.struct(docs[group_col].alias("group")).alias("tree"),
        item.alias("item"),
        record_digest([docs[name] for name in columns]).alias("node"),
    )
    documents, groups = hash_trees(stored(leaves, "manifest-leaves"))
    above, _ = hash_trees(groups.select(F.lit("dataset").alias("tree"), F.col("tree").alias("item"), F.col("root").alias("node")))
    above = above.select(F.col("item").alias("tree"), F.col("path").alias("group_path"), F.col("root").alias("dataset_root"))
    return documents.join(above, "tree").select(
        "item.doc_id",
        "tree.group",
        F.col("node").alias("leaf"),
        F.concat("path", "group_path").alias("path"),
        F.col("root").alias("subroot"),
        F.col("dataset_root").alias("root"),
        *[f"item.{name}" for name in also],
    )


def root_from(leaf: Column, path: Column) -> Column:
    """The root that follows from a document's hash and its proof; the true one if both are."""
    return F.aggregate(path, leaf, lambda node, level: F.sha2(F.concat(level["left"], node, level["right"]), 256))


def path_digest(path: Column) -> Column:
    """SHA-256 of all hashes of a proof, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda level: F.concat(level["left"], level["right"])), ""), 256)
