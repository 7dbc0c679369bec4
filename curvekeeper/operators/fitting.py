"""Smooth curves fitted to the yields of a day, to fill maturities that were not quoted."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A curve has a level, a slope and a hump; with fewer yields than this the fit would say nothing.
LEAST_POINTS = 4

FITTED = "series string, curve_date date, maturities array<double>, yields array<double>, fitted array<boolean>"


def curve_shapes(months: np.ndarray, decay: float) -> np.ndarray:
    """Level, slope and hump of a curve at each maturity, in the last axis."""
    x = decay * months
    slope = -np.expm1(-x) / x
    return np.stack([np.ones_like(x), slope, slope - np.exp(-x)], axis=-1)


def fill_curves(quoted: np.ndarray, months: np.ndarray, decay: float) -> np.ndarray:
    """``quoted`` yields, a row per day with NaN where there is none, with the gaps filled.

    All days are solved at once by orthogonal decomposition; a missing yield is a row of zeros,
    which has no say. Days with too few yields keep their gaps.
    """
    known = ~np.isnan(quoted)
    shapes = curve_shapes(months, decay)
    enough = known.sum(axis=1) >= LEAST_POINTS
    filled = quoted.copy()
    if enough.any():
        q, r = np.linalg.qr(shapes * known[enough][:, :, None])
        weights = np.linalg.solve(r, np.einsum("dmk,dm->dk", q, np.nan_to_num(quoted[enough]))[:, :, None])
        filled[enough] = np.where(known[enough], quoted[enough], (shapes @ weights)[:, :, 0])
    return filled


def complete_curves(current: DataFrame, decay: float = 0.0609) -> DataFrame:
    """Every day of a series with all maturities that the series ever has.

    Current yields stay as they are (``fitted`` false). The others come from the least-squares fit of
    a level, a slope and a hump that fade with the maturity at the rate ``decay``; days with fewer
    than four yields get none. ``current`` has series, curve_date, maturity_months and yield_pct.
    """
    curves = current.groupBy("series", "curve_date").agg(
        F.map_from_entries(F.collect_list(F.struct("maturity_months", "yield_pct"))).alias("points")
    )
    # A series has a few dozen maturities at most.
    maturities = current.groupBy(F.col("series").alias("of_series")).agg(
        F.array_sort(F.collect_set("maturity_months")).alias("maturities")
    )
    wide = curves.join(maturities, curves["series"].eqNullSafe(maturities["of_series"])).select(
        "series", "curve_date", "maturities", F.transform("maturities", lambda m: F.try_element_at("points", m)).alias("yields")
    )

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            # Days with the same maturities are solved together.
            for months, days in batch.groupby(batch["maturities"].map(tuple), sort=False):
                quoted = np.stack(days["yields"].to_numpy()).astype(float)
                filled = fill_curves(quoted, np.array(months), decay)
                yield days.assign(yields=list(filled), fitted=list(np.isnan(quoted)))

    cells = wide.mapInPandas(fit, FITTED).select(
        "series", "curve_date", F.inline(F.arrays_zip("maturities", "yields", "fitted")).alias("maturity_months", "yield_pct", "fitted")
    )
    return cells.where(F.col("yield_pct").isNotNull() & ~F.isnan("yield_pct"))
