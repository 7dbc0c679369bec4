"""Compare every row with all earlier ones, without listing pairs or ordering all rows at once."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows per range, and the most ranges either column is cut into; the grid that reaches the
# driver has at most (2 * MAX_RANGES) ** 2 cells.
RANGE_ROWS = 50_000
MAX_RANGES = 500


def count_overtaken(order: np.ndarray, value: np.ndarray) -> np.ndarray:
    """For each row, how many rows have a smaller ``order`` and a greater ``value``.

    All smaller orders are a union of blocks, one for each set bit of the row's own rank; in each
    block, sorted by value, two binary searches give the count.
    """
    rank = np.unique(order, return_inverse=True)[1]
    height = np.unique(value, return_inverse=True)[1]
    width = len(height) + 1
    counts = np.zeros(len(order), dtype=np.int64)
    while len(rank) and rank.max() > 0:
        in_order = np.sort(rank * width + height)
        odd = rank % 2 == 1
        before = rank[odd] - 1
        counts[odd] += np.searchsorted(in_order, (before + 1) * width)
        counts[odd] -= np.searchsorted(in_order, before * width + height[odd], side="right")
        rank = rank // 2
    return counts


def greatest_before(order: np.ndarray, value: np.ndarray) -> list[int | None]:
    """For each row, the greatest ``value`` of the rows with a smaller ``order``, if any."""
    distinct, rank = np.unique(order, return_inverse=True)
    greatest = np.full(len(distinct) + 1, np.iinfo(np.int64).min)
    np.maximum.at(greatest, rank + 1, value)
    found = np.maximum.accumulate(greatest)[rank]
    return [int(g) if r else None for g, r in zip(found, rank, strict=True)]


def range_of(value: Column, bounds: list[int]) -> Column:
    """Number of the range that ``value`` falls into: odd for values equal to a bound, even for
    those between bounds. Only the value itself decides, so every use of it agrees."""
    if not bounds:
        return F.lit(0)
    listed = F.lit(bounds)
    below = F.size(F.filter(listed, lambda bound: bound < value))
    return below * 2 + F.array_contains(listed, value).cast("int")


def overtaken(rows: DataFrame, key: str, order: str, value: str, range_rows: int = RANGE_ROWS) -> DataFrame:
    """``key``, ``newer_before`` and ``max_before`` of every row that some row overtakes.

    A row is overtaken by those with a smaller ``order`` and a greater ``value`` (both 64-bit
    numbers, never NULL). ``newer_before`` counts them; ``max_before`` is their greatest value.

    Both columns are cut into ranges of about ``range_rows`` rows. Rows of earlier ranges with
    values of higher ranges are counted on the grid of ranges; only rows of the same order range
    or the same value range are compared one by one, each range in a task of its own. A value that
    fills a whole range is a range by itself and needs no comparison, as equal rows never overtake
    each other. ``rows`` is read several times and should be a stored table.
    """
    parts = min(MAX_RANGES, math.ceil(rows.count() / range_rows))
    shares = [i / parts for i in range(1, parts)]
    cuts = {order: [], value: []}
    if shares:
        found = rows.agg(*[F.percentile_approx(name, shares, 20 * MAX_RANGES).alias(name) for name in cuts]).first()
        cuts = {name: sorted(set(found[name])) for name in cuts}
    placed = rows.select(
        F.col(key).alias("key"),
        F.col(order).alias("o"),
        F.col(value).alias("v"),
        range_of(F.col(order), cuts[order]).alias("o_range"),
        range_of(F.col(value), cuts[value]).alias("v_range"),
    )

    def within_order_range(group: pd.DataFrame) -> pd.DataFrame:
        o, v = group["o"].to_numpy(), group["v"].to_numpy()
        return pd.DataFrame({"key": group["key"], "newer": count_overtaken(o, v), "greatest": greatest_before(o, v)})

    def within_value_range(group: pd.DataFrame) -> pd.DataFrame:
        newer = count_overtaken(group["o_range"].to_numpy(), group["v"].to_numpy())
        return pd.DataFrame({"key": group["key"], "newer": newer, "greatest": None})

    kind = f"key {rows.schema[key].dataType.simpleString()}, newer long, greatest long"
    near = (
        placed.where("o_range % 2 = 0").groupBy("o_range").applyInPandas(within_order_range, kind)
        .unionByName(placed.where("v_range % 2 = 0").groupBy("v_range").applyInPandas(within_value_range, kind))
    )
    grid = placed.groupBy("o_range", "v_range").agg(F.count("*").alias("n"), F.max("v").alias("greatest")).toPandas()
    size = 2 * MAX_RANGES
    counts, greatest = np.zeros((size, size), dtype=np.int64), np.full(size + 1, np.iinfo(np.int64).min)
    counts[grid["o_range"], grid["v_range"]] = grid["n"]
    np.maximum.at(greatest, grid["o_range"].to_numpy() + 1, grid["greatest"].to_numpy())
    # Rows in all earlier order ranges and all higher value ranges of each cell.
    earlier = np.cumsum(counts, axis=0) - counts
    higher = np.cumsum(earlier[:, ::-1], axis=1)[:, ::-1] - earlier
    o, v = grid["o_range"].to_numpy(), grid["v_range"].to_numpy()
    cells = pd.DataFrame({"o_range": o, "v_range": v, "far": higher[o, v], "far_greatest": np.maximum.accumulate(greatest)[o]})
    cells = rows.sparkSession.createDataFrame(cells, "o_range int, v_range int, far long, far_greatest long")
    far = placed.join(F.broadcast(cells), ["o_range", "v_range"]).select(
        "key", F.col("far").alias("newer"), F.col("far_greatest").alias("greatest")
    )
    return (
        far.unionByName(near)
        .groupBy("key")
        .agg(F.sum("newer").alias("newer_before"), F.max("greatest").alias("max_before"))
        .where("newer_before > 0")
        .withColumnRenamed("key", key)
    )
