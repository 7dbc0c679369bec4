"""How one yield moves over time: weighted volatility and lasting changes of level.

Both take daily rows of ``series``, ``curve_date`` and ``y_10y`` without NULL dates or yields.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SERIES = "series"


def weighted_volatility(daily: DataFrame, decay: float = 0.94) -> DataFrame:
    """Add the daily ``change`` and its exponentially weighted ``volatility``.

    The variance starts as the first squared change; each day keeps ``decay`` of it and adds the
    rest from the day's squared change. That is a chain over all days of a series, cut here into
    months: each month sums up its own changes, the short list of a series' months is chained, and
    every day then adds what its month began with. Both are NULL on a series' first date.
    """
    by_date = Window.partitionBy(SERIES).orderBy("curve_date")
    changes = daily.withColumn("change", F.round(F.col("y_10y") - F.lag("y_10y").over(by_date), 4))
    in_month = Window.partitionBy(SERIES, "month").orderBy("curve_date")
    is_first = F.lag("change").over(by_date).isNull()
    # The first change counts in full, since there is no variance yet that it could add to.
    added = F.when(F.col("change").isNull(), 0.0).otherwise(
        F.col("change") * F.col("change") * F.when(is_first, 1.0).otherwise(1 - decay)
    )
    days = changes.withColumns({"month": F.trunc("curve_date", "month"), "added": added})
    days = days.withColumn("day", F.row_number().over(in_month))
    faded = F.sum(F.col("added") * F.pow(F.lit(decay), -F.col("day"))).over(in_month)
    days = days.withColumn("own", faded * F.pow(F.lit(decay), F.col("day")))

    months = days.groupBy(SERIES, "month").agg(F.max("day").alias("days"), F.max_by("own", "day").alias("own"))
    chained = months.groupBy(SERIES).agg(F.array_sort(F.collect_list(F.struct("month", "days", "own"))).alias("months"))
    start = F.array().cast("array<struct<month: date, carried: double, left: double>>")

    def next_month(done, month):
        carried = F.coalesce(F.try_element_at(done, F.lit(-1))["left"], F.lit(0.0))
        left = carried * F.pow(F.lit(decay), month["days"]) + month["own"]
        return F.concat(done, F.array(F.struct(month["month"].alias("month"), carried.alias("carried"), left.alias("left"))))

    carried = chained.select(F.col(SERIES).alias("of_series"), F.inline(F.aggregate("months", start, next_month)))
    carried = carried.withColumnRenamed("month", "of_month")
    joined = days.join(carried, days[SERIES].eqNullSafe(carried["of_series"]) & (days["month"] == carried["of_month"]))
    variance = F.col("own") + F.col("carried") * F.pow(F.lit(decay), F.col("day"))
    return joined.select(
        SERIES, "curve_date", "y_10y", "change", F.when(F.col("change").isNotNull(), F.sqrt(variance)).alias("volatility")
    )


SHIFTS = "series string, shift_date date, level_before double, level_after double"


def best_stretches(values: np.ndarray, min_days: int, penalty: float) -> list[int]:
    """Where to cut ``values`` so that squared deviations plus ``penalty`` per stretch are least.

    The best division up to each day is built on those of earlier days. A start of the last stretch
    that is no better than a later one will never be again, and is not looked at from then on.
    """
    n = len(values)
    centred = values - values.mean()
    sums = np.concatenate([[0.0], np.cumsum(centred)])
    squares = np.concatenate([[0.0], np.cumsum(centred * centred)])
    best, start_of = np.full(n + 1, np.inf), np.zeros(n + 1, dtype=int)
    best[0] = 0.0
    starts, dropped = np.array([0]), {}
    for end in range(min_days, n + 1):
        if end - min_days >= min_days:
            starts = np.append(starts, end - min_days)
        starts = np.setdiff1d(starts, dropped.pop(end, []), assume_unique=True)
        length = end - starts
        costs = best[starts] + squares[end] - squares[starts] - (sums[end] - sums[starts]) ** 2 / length
        place = int(costs.argmin())
        best[end], start_of[end] = costs[place] + penalty, starts[place]
        # From here on a cut at this day is possible once a whole stretch fits behind it.
        dropped[end + min_days] = starts[costs >= best[end]]
    cuts, end = [], n
    while end > 0:
        end = int(start_of[end])
        cuts.append(end)
    return cuts[::-1]


def level_shifts(daily: DataFrame, min_days: int = 20, penalty: float = 10.0) -> DataFrame:
    """Days on which a series' 10-year yield moved to a new lasting level, with both levels.

    A series is divided into stretches of at least ``min_days`` yields around their own mean; each
    further stretch must lower the squared deviations by ``penalty``. One series is a row per
    calendar day at most, so it fits in a task.
    """

    def shifts(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("curve_date")
        values = days["y_10y"].to_numpy()
        cuts = best_stretches(values, min_days, penalty) if len(values) >= 2 * min_days else [0]
        levels = [values[a:b].mean() for a, b in zip(cuts, [*cuts[1:], len(values)], strict=True)]
        return pd.DataFrame({
            "series": days["series"].iloc[0],
            "shift_date": days["curve_date"].to_numpy()[cuts[1:]],
            "level_before": levels[:-1],
            "level_after": levels[1:],
        })

    return daily.select(SERIES, "curve_date", "y_10y").groupBy(SERIES).applyInPandas(shifts, SHIFTS)
