"""Discount factors, zero-coupon and forward yields from daily par yields."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bonds pay twice a year, so a curve is worked out in steps of half a year.
STEP_MONTHS = 6

VALUES = ["par_yield", "discount_factor", "zero_yield", "forward_yield"]
PRICED = "series string, curve_date date, " + ", ".join(f"{name} array<double>" for name in VALUES)


def price_curves(pars: np.ndarray) -> list[np.ndarray]:
    """Discount factors, zero and forward yields for half-yearly par yields, a row per curve.

    Each factor follows from those before it: a par bond's coupons and face value are together worth
    100. A factor that would not be positive is NaN, and so is all that follows.
    """
    factors, annuity = np.full_like(pars, np.nan), np.zeros(len(pars))
    for k in range(pars.shape[1]):
        coupon = pars[:, k] / 200
        factor = (1 - coupon * annuity) / (1 + coupon)
        factors[:, k] = np.where(factor > 0, factor, np.nan)
        annuity = annuity + factors[:, k]
    before = np.hstack([np.ones((len(pars), 1)), factors])[:, : pars.shape[1]]
    periods = np.arange(1, pars.shape[1] + 1)
    return [factors, 200 * (factors ** (-1 / periods) - 1), 200 * (before / factors - 1)]


def zero_curves(current: DataFrame) -> DataFrame:
    """One row per series, date and half-year up to the longest maturity, with its discount factor.

    The par yield between two maturities lies on the line between them, and below the shortest it is
    that one's. From the first factor that is not positive on, all but the par yield is NULL.
    ``current`` has series, curve_date, maturity_months and yield_pct.
    """
    curves = current.groupBy("series", "curve_date").agg(
        F.array_sort(F.collect_list(F.struct("maturity_months", "yield_pct"))).alias("points")
    )
    curves = curves.select("series", "curve_date", "points.maturity_months", "points.yield_pct")

    def price(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            steps = [int(months[-1] // STEP_MONTHS) for months in batch["maturity_months"]]
            pars = np.full((len(batch), max(steps, default=0)), np.nan)
            for i, (months, yields) in enumerate(zip(batch["maturity_months"], batch["yield_pct"], strict=True)):
                pars[i, : steps[i]] = np.interp(STEP_MONTHS * np.arange(1, steps[i] + 1), months, yields)
            priced = {
                name: [row[:n] for row, n in zip(values, steps, strict=True)]
                for name, values in zip(VALUES, [pars, *price_curves(pars)], strict=True)
            }
            yield batch[["series", "curve_date"]].assign(**priced)

    steps = curves.mapInPandas(price, PRICED).select("series", "curve_date", F.posexplode(F.arrays_zip(*VALUES)))
    known = [F.when(~F.isnan(f"col.{name}"), F.col(f"col.{name}")).alias(name) for name in VALUES]
    return steps.select("series", "curve_date", (STEP_MONTHS * (F.col("pos") + 1)).alias("months"), *known)
