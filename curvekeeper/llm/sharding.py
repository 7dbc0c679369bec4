"""Deal documents to shards by a consistent-hash ring with bounded loads.

Every shard owns many places on a ring, its virtual nodes, and a document belongs to the first
node at or after its own place. A shard that is full takes no more: the documents that overflow
go on clockwise to the next nodes until a shard has room. So all shards hold their fair share,
and when a shard is added, most documents stay where they are.

Documents of one arc of the ring, the stretch before a node, have the same nodes ahead of them.
The overflow is therefore worked out from the counts of the arcs alone, whose number depends on
the shards and not on the data; it gives each arc a few ranges of ranks with their shards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curvekeeper.sources.tables import stored

# Places on the ring. Documents are put in order within a place only, so that each task
# orders one part in 65,536 of them.
RING_BITS = 16

SEGMENTS = "arc int, first_rank long, end_rank long, shard int, first_slot long"


def ring_place(*key: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*key), 64 - RING_BITS).cast("int")


def ring_arcs(spark: SparkSession, shards: int, replicas: int) -> tuple[DataFrame, list[int]]:
    """The arc that each place of the ring belongs to, and the shard that owns each arc's node.

    Arcs are numbered clockwise; places after the last node belong to the first arc. Both have a
    size set by the parameters alone.
    """
    shard = F.floor(F.col("id") / replicas).cast("int")
    nodes = spark.range(shards * replicas).select(shard.alias("shard"), ring_place(F.lit("node"), F.col("id")).alias("place"))
    owners = [row["shard"] for row in nodes.orderBy("place", "shard").collect()]
    per_place = nodes.groupBy("place").agg(F.count("*").alias("nodes"))
    places = spark.range(1 << RING_BITS).select(F.col("id").cast("int").alias("place"))
    passed = F.sum(F.coalesce("nodes", F.lit(0))).over(Window.orderBy("place").rowsBetween(Window.unboundedPreceding, -1))
    arc = F.coalesce(passed, F.lit(0)) % len(owners)
    return places.join(per_place, "place", "left").select("place", arc.cast("int").alias("arc")), owners


def fair_shares(rows: int, shards: int, slack: float) -> list[int]:
    """How many rows each shard has room for: equal shares, ``slack`` times as much again on top."""
    return [(rows + shards - 1 - shard) // shards + int(slack * rows / shards) for shard in range(shards)]


def fill_ring(arcs: dict[int, int], owners: list[int], room: list[int]) -> list[tuple[int, int, int, int, int]]:
    """Which ranks of each arc go to which shard, as rows of ``SEGMENTS``.

    ``arcs`` has the documents of each arc. First every arc offers them to its own node, then what
    is left to the node after it, and so on clockwise; a full shard takes none.
    """
    room, used, placed, segments = list(room), [0] * len(room), dict.fromkeys(arcs, 0), []
    waiting, step = sorted(arcs), 0
    while waiting:
        for arc in waiting:
            shard = owners[(arc + step) % len(owners)]
            taken = min(arcs[arc] - placed[arc], room[shard] - used[shard])
            if taken:
                segments.append((arc, placed[arc], placed[arc] + taken, shard, used[shard]))
                placed[arc] += taken
                used[shard] += taken
        waiting = [arc for arc in waiting if placed[arc] < arcs[arc]]
        step += 1
    return segments


def assign_shards(
    docs: DataFrame,
    shards: int,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    keep: list[str] | None = None,
    slack: float = 0.0,
    replicas: int = 128,
) -> DataFrame:
    """The shard of every document and its place in it.

    Returns one row per input row: ``row`` (the input columns named in ``keep``, all by default, as
    a struct, so that names never clash), ``size`` (bytes of the text and 8 more), ``text_crc32``,
    ``shard`` from 0 and ``slot``, the document's number in its shard, from 0 without gaps.

    Without ``slack`` the shards' row counts differ by one at most; a slack of 0.1 lets a shard
    hold a tenth more than its share and moves fewer documents when a shard is added. A NULL text
    has no bytes. A document without an id takes its ring place from its text. Repeated rows get
    slots of their own, and an empty input gives no rows.
    """
    spark = docs.sparkSession
    text, doc_id = docs[text_col], docs[id_col].cast("string")
    key = F.when(doc_id.isNotNull(), F.xxhash64(doc_id)).otherwise(F.xxhash64(F.lit("text"), text))
    arcs, owners = ring_arcs(spark, shards, replicas)

    counts = docs.select(ring_place(key).alias("place")).groupBy("place").agg(F.count("*").alias("rows"))
    earlier = Window.partitionBy("arc").orderBy("place")
    places = stored(
        counts.join(F.broadcast(arcs), "place").select(
            "place", "arc", "rows", (F.sum("rows").over(earlier) - F.col("rows")).alias("before")
        ),
        "ring-places",
    )
    per_arc = {row["arc"]: row["rows"] for row in places.groupBy("arc").agg(F.sum("rows").alias("rows")).collect()}
    room = fair_shares(sum(per_arc.values()), shards, slack)
    segments = spark.createDataFrame(fill_ring(per_arc, owners, room), SEGMENTS)

    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 8
    measured = docs.select(
        F.struct(*[docs[name] for name in (docs.columns if keep is None else keep)]).alias("row"),
        size.alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"),
        key.alias("key"),
        ring_place(key).alias("place"),
    )
    in_place = Window.partitionBy("place").orderBy("key", "text_crc32", "size")
    ranked = measured.withColumn("in_place", F.row_number().over(in_place) - 1)
    # Both tables have a size set by the ring and the number of shards.
    ranked = ranked.join(F.broadcast(places), "place").withColumn("rank", F.col("before") + F.col("in_place"))
    inside = (F.col("rank") >= F.col("first_rank")) & (F.col("rank") < F.col("end_rank"))
    dealt = ranked.join(F.broadcast(segments.withColumnRenamed("arc", "of_arc")), (F.col("arc") == F.col("of_arc")) & inside)
    slot = F.col("first_slot") + F.col("rank") - F.col("first_rank")
    return dealt.select("row", "size", "text_crc32", "shard", slot.alias("slot"))


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write the documents to a new table with one folder per shard, each in order of its slots.

    Ranges of slots are dealt to tasks, so a large shard is written by many of them.
    """
    rows = assigned.select("shard", "slot", "row")
    ordered = rows.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
    ordered.write.partitionBy("shard").parquet(path)
