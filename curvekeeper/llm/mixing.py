"""Mix sources to target weights by capped water-filling.

Every source gets a share of the word budget in proportion to its weight, but never more
than ``max_epochs`` times its own size. What a capped source cannot take is shared out
again among the others by weight, until no source is above its cap. A source then meets
its target by whole repetitions of all its documents plus one more copy of a seeded
selection of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curvekeeper.llm.text import SPACED_WORD, stored

# Seeded positions are 63-bit numbers; their top bits name one of 1024 bins.
BIN_SHIFT = 53


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(SPACED_WORD)), F.lit(0)).cast("long")


def fill_level(sources: DataFrame, max_epochs: float, budget: float) -> float:
    """Words per unit of weight at which the targets of all sources add up to ``budget``.

    ``sources`` has ``source_size`` and ``weight``. Each round clamps the sources that the
    present level would overfill and raises the level for the rest; it reads one row of
    sums, whatever the number of sources.
    """
    cap = F.col("source_size") * max_epochs
    level, clamped = 0.0, -1
    while True:
        full = cap <= F.col("weight") * level
        sums = sources.agg(
            F.count(F.when(full, True)).alias("clamped"),
            F.coalesce(F.sum(F.when(full, cap)), F.lit(0.0)).alias("taken"),
            F.coalesce(F.sum(F.when(~full, F.col("weight"))), F.lit(0.0)).alias("open_weight"),
        ).first()
        if sums["clamped"] == clamped or not sums["open_weight"]:
            return level if sums["open_weight"] else float("inf")
        clamped = sums["clamped"]
        level = (budget - sums["taken"]) / sums["open_weight"]


def mix(
    docs: DataFrame,
    weights: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    max_epochs: float = 3.0,
    seed: int = 17,
) -> DataFrame:
    """How often the mix takes each document.

    ``weights`` holds one row per ``source`` with its ``weight``; sources that it does not
    list, or lists without a positive weight, are left out of the mix. Returns one row per
    input row: ``row`` (the whole input row as a struct, so that its column names never
    clash), ``size`` in words, ``source_size``, ``target`` and ``copies``.

    A NULL text has size 0, a NULL source is a source of its own, and an empty input gives
    no rows. Rows equal in id and text are taken equally often. The selection depends only
    on the seed and on the rows, so reruns agree, and a source's taken words differ from its
    target by at most about half the document at the cut.
    """
    text, source = docs[text_col], docs[source_col]
    mark = F.shiftrightunsigned(F.xxhash64(F.lit(seed), docs[id_col].cast("string"), text), 1)
    sizes = stored(
        docs.select(source.alias("source"), word_count(text).alias("size"), mark.alias("mark")), "mix-sizes"
    )
    plan = selection(sizes, weights, max_epochs)
    measured = docs.select(
        F.struct(*[docs[name] for name in docs.columns]).alias("row"),
        source.alias("source"),
        word_count(text).alias("size"),
        mark.alias("mark"),
    )
    joined = measured.join(plan, measured["source"].eqNullSafe(plan["of_source"]), "left")
    extra = (F.col("mark") <= F.col("last_mark")).cast("int")
    return joined.select(
        "row",
        "size",
        "source_size",
        "target",
        (F.coalesce("whole", F.lit(0)) + F.coalesce(extra, F.lit(0))).alias("copies"),
    )


def selection(sizes: DataFrame, weights: DataFrame, max_epochs: float) -> DataFrame:
    """Per source: its size, target, whole repetitions and the last mark that gets one copy more.

    Documents are taken in order of their marks until the part of the target that is left
    is met. Sums over 1024 bins of marks find the bin where that happens, and only the
    documents of that bin are put in order, so a source of any size is spread over tasks.
    """
    bins = stored(
        sizes.groupBy("source", F.shiftright("mark", BIN_SHIFT).alias("bin")).agg(F.sum("size").alias("bin_size")),
        "mix-bins",
    )
    totals = bins.groupBy("source").agg(F.sum("bin_size").alias("source_size"))
    listed = weights.select(F.col("source").alias("w_source"), F.col("weight").cast("double").alias("weight"))
    sources = stored(
        totals.join(listed, totals["source"].eqNullSafe(listed["w_source"]), "left").select(
            F.col("source").alias("of_source"),
            "source_size",
            F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(0.0)).alias("weight"),
        ),
        "mix-sources",
    )
    budget = sources.agg(F.coalesce(F.sum("source_size"), F.lit(0))).first()[0]
    level = fill_level(sources, max_epochs, float(budget))
    cap = F.col("source_size") * max_epochs
    target = F.when(F.col("weight") > 0, F.least(cap, F.col("weight") * level)).otherwise(0.0)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = sources.withColumn("target", target).withColumn("whole", F.floor(rate).cast("int"))
    targets = targets.withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size"))

    in_order = Window.partitionBy("source").orderBy("bin")
    reached = F.sum("bin_size").over(in_order)
    cut_bins = (
        bins.withColumn("before", reached - F.col("bin_size"))
        .join(targets, bins["source"].eqNullSafe(targets["of_source"]))
        .where((F.col("before") <= F.col("rest")) & (F.col("rest") < F.col("before") + F.col("bin_size")))
        .select(F.col("source").alias("cut_source"), "bin", "before", "rest")
    )
    cut_bins = stored(cut_bins, "mix-cuts")
    near = sizes.join(
        cut_bins,
        sizes["source"].eqNullSafe(cut_bins["cut_source"]) & (F.shiftright("mark", BIN_SHIFT) == F.col("bin")),
    )
    by_mark = Window.partitionBy("source").orderBy("mark").rowsBetween(Window.unboundedPreceding, 0)
    taken = F.col("before") + F.sum("size").over(by_mark) - F.col("size") / 2
    last = (
        near.withColumn("fits", taken <= F.col("rest"))
        .groupBy("cut_source", "bin")
        .agg(F.max(F.when(F.col("fits"), F.col("mark"))).alias("fitting"))
        .select("cut_source", F.coalesce("fitting", F.shiftleft("bin", BIN_SHIFT) - 1).alias("last_mark"))
    )
    return stored(
        targets.join(last, targets["of_source"].eqNullSafe(last["cut_source"]), "left").select(
            "of_source", "source_size", "target", "whole", "last_mark"
        ),
        "mix-plan",
    )
