"""Past days whose curve looked most like a given one, found through an index of grid cells.

A day is a point whose coordinates are its key yields. Points are indexed by the cell of a grid that
they fall into, so whatever is closer to a curve than a cell is wide lies in its own cell or one next
to it. A search starts with narrow cells; curves that do not find enough neighbours there go on with
wider ones. What is found is exact, and no curve is compared with more than its surroundings.
"""

from __future__ import annotations

from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curvekeeper.operators.quality import YIELD_RANGE
from curvekeeper.sources.tables import stored

# Widths of the grids in percentage points; the next is wider by the factor.
FIRST_WIDTH, WIDER = 0.05, 4.0


def cell_of(coordinates: list[Column], width: float, step: Column | None = None) -> Column:
    """The grid cell of a point, or the one that is a ``step`` away from it."""
    numbers = [F.floor(value / width) for value in coordinates]
    if step is not None:
        numbers = [number + F.get(step, F.lit(i)) for i, number in enumerate(numbers)]
    return F.struct(*[number.alias(f"c{i}") for i, number in enumerate(numbers)])


def similar_past_days(daily: DataFrame, yields: list[str], k: int = 10, min_age_days: int = 30) -> DataFrame:
    """For each series' newest day, the ``k`` nearest days of any series at least ``min_age_days`` before.

    ``daily`` has ``series``, ``curve_date`` and the ``yields`` to compare; days that lack one are left
    out. ``distance`` is Euclidean. A series with fewer days to compare with gets fewer rows.
    """
    days = stored(daily.select("series", "curve_date", *yields).dropna(subset=["curve_date", *yields]), "complete-days")
    newest = days.groupBy("series").agg(F.max_by(F.struct("curve_date", *yields), "curve_date").alias("day"))
    open_curves = stored(newest.select(F.struct("series").alias("curve"), "day"), "newest-days")

    low, high = YIELD_RANGE
    farthest = (high - low) * len(yields) ** 0.5
    found, width = [], FIRST_WIDTH
    while not open_curves.isEmpty():
        matches = stored(nearest(days, open_curves, yields, k, min_age_days, width), "similar-days")
        if width >= farthest:
            found.append(matches)
            break
        settled = matches.groupBy("curve").agg(F.count("*").alias("n")).where(F.col("n") == k).select("curve")
        found.append(matches.join(settled, "curve", "left_semi"))
        open_curves = stored(open_curves.join(settled, "curve", "left_anti"), "newest-days")
        width *= WIDER
    if not found:
        return nearest(days, open_curves, yields, k, min_age_days, width).select("curve.series", *RESULT)
    return reduce(DataFrame.unionByName, found).select("curve.series", *RESULT)


RESULT = ["curve_date", "rank", "match_series", "match_date", "distance"]


def nearest(days: DataFrame, curves: DataFrame, yields: list[str], k: int, min_age_days: int, width: float) -> DataFrame:
    """The ``k`` nearest days no farther than ``width`` from each curve, with their rank."""
    around = F.array(*[F.array(*map(F.lit, step)) for step in product((-1, 0, 1), repeat=len(yields))])
    searched = cell_of([F.col("day")[name] for name in yields], width, F.col("step"))
    probes = curves.withColumn("step", F.explode(around)).select("curve", "day", searched.alias("cell"))
    indexed = days.withColumn("cell", cell_of([F.col(name) for name in yields], width))
    squares = [(F.col(name) - F.col("day")[name]) * (F.col(name) - F.col("day")[name]) for name in yields]
    near = indexed.join(probes, "cell").withColumn("distance", F.sqrt(reduce(Column.__add__, squares)))
    near = near.where((F.col("distance") <= width) & (F.col("curve_date") <= F.date_sub("day.curve_date", min_age_days)))
    closest = Window.partitionBy("curve").orderBy("distance", "curve_date", "series")
    ranked = near.withColumn("rank", F.row_number().over(closest)).where(F.col("rank") <= k)
    return ranked.select(
        "curve",
        F.col("day.curve_date").alias("curve_date"),
        "rank",
        F.col("series").alias("match_series"),
        F.col("curve_date").alias("match_date"),
        "distance",
    )
