"""Studies of the curves over a folder of tables: volatility, level shifts, fitted curves, revisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curvekeeper.operators import curves, fitting, history, pricing, renames, revised_months, signals, similar, trends
from curvekeeper.sources.tables import read_bronze, read_table, stored

TEN_YEARS = ((120.0, "y_10y"),)


def _ten_year_yields(spark: SparkSession, folder: str) -> DataFrame:
    return curves.key_yields(read_bronze(spark, folder), tenors=TEN_YEARS).where(F.col("curve_date").isNotNull())


def yield_volatility(spark: SparkSession, folder: str, decay: float = 0.94) -> DataFrame:
    """Exponentially weighted volatility of every curve's 10-year yield, day by day."""
    return trends.weighted_volatility(stored(_ten_year_yields(spark, folder), "ten-year-yields"), decay)


def level_shifts(spark: SparkSession, folder: str, min_days: int = 20, penalty: float = 10.0) -> DataFrame:
    """The days on which a curve's 10-year yield moved to a new lasting level."""
    return trends.level_shifts(_ten_year_yields(spark, folder), min_days, penalty)


def _current(spark: SparkSession, folder: str) -> DataFrame:
    current = history.bronze_current(read_bronze(spark, folder))
    return current.where(F.col("curve_date").isNotNull()).select("series", "curve_date", "maturity_months", "yield_pct")


def complete_curves(spark: SparkSession, folder: str, decay: float = 0.0609) -> DataFrame:
    """Every day of every curve with all its maturities, the missing ones from a fitted curve."""
    return fitting.complete_curves(stored(_current(spark, folder), "current-yields"), decay)


def zero_curves(spark: SparkSession, folder: str) -> DataFrame:
    """Discount factors, zero-coupon yields and forward yields of every daily curve."""
    return pricing.zero_curves(_current(spark, folder))


def inversion_outcomes(spark: SparkSession, folder: str, horizons: tuple[int, ...] = (91, 182, 365)) -> DataFrame:
    """What the 10-year yield did after each inversion began, as it was first published."""
    legs = (signals.TWO_YEARS, signals.TEN_YEARS)
    versions = history.bronze_history(read_bronze(spark, folder), only_months=legs)
    return signals.inversion_outcomes(versions.where(F.col("curve_date").isNotNull()), horizons)


def months_revised_twice(spark: SparkSession, folder: str) -> DataFrame:
    """For every two months, about how many curve points were revised in both."""
    versions = history.bronze_history(read_bronze(spark, folder)).where(F.col("curve_date").isNotNull())
    return revised_months.months_revised_twice(stored(revised_months.monthly_sketches(versions), "revised-points"))


def similar_past_days(spark: SparkSession, folder: str, k: int = 10, min_age_days: int = 30) -> DataFrame:
    """The ``k`` past days, of any curve, that looked most like each curve's newest one."""
    names = [name for _, name in curves.KEY_TENORS]
    return similar.similar_past_days(curves.key_yields(read_bronze(spark, folder)), names, k, min_age_days)


def renamed_columns(spark: SparkSession, folder: str, least_agreement: float = 0.8) -> DataFrame:
    """Columns that an internal feed renamed from one delivery to the next."""
    return renames.renamed_columns(read_table(spark, folder, "desk_files"), least_agreement)
