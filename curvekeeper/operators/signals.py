"""Signals drawn from curves: inversions as first published, recession months, suspect yields."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curvekeeper.functions.joins import join_null_safe
from curvekeeper.operators.curves import shape_of
from curvekeeper.operators.history import START

TWO_YEARS, TEN_YEARS = 24.0, 120.0


def first_print_signals(versions: DataFrame) -> DataFrame:
    """Each curve day's 10y-2y signal as first published, beside today's.

    ``versions`` is the revision history. A day counts from ``known_at`` on, when both yields had
    been published; a backtest that uses ``first_shape`` never sees a later revision. Days that
    lack either yield have no row.
    """
    day = ["series", "curve_date"]

    def leg(months: float, value: Column) -> Column:
        return F.when(F.col("maturity_months") == months, value)

    first_seen = versions.groupBy(*day).agg(
        *[F.min(leg(m, F.col(START))).alias(f"seen_{m:.0f}") for m in (TWO_YEARS, TEN_YEARS)]
    )
    known = first_seen.dropna(subset=["seen_24", "seen_120"]).select(
        *day, F.greatest("seen_24", "seen_120").alias("known_at")
    )
    version = F.struct(START, "yield_pct")
    then = F.when(F.col(START) <= F.col("known_at"), version)

    def spread(value: Column) -> Column:
        ten, two = (F.max(leg(m, value))["yield_pct"] for m in (TEN_YEARS, TWO_YEARS))
        return F.round(ten - two, 4)

    return (
        join_null_safe(versions, known, day)
        .groupBy(*day, "known_at")
        .agg(spread(then).alias("first_spread"), spread(version).alias("current_spread"))
        .withColumn("first_shape", shape_of(F.col("first_spread")))
        .withColumn("current_shape", shape_of(F.col("current_spread")))
        .withColumn("flipped", F.col("first_shape") != F.col("current_shape"))
    )


def recession_months(daily: DataFrame) -> DataFrame:
    """Monthly mean 10y-3m spread per curve, and for how many months running it has been negative.

    ``daily`` has ``y_10y`` and ``y_3m``; days that lack one of them or a date do not count, and a
    month without such a day ends a run. Means are rounded to 6 decimals before they are judged.
    """
    monthly = (
        daily.dropna(subset=["curve_date", "y_10y", "y_3m"])
        .groupBy("series", F.trunc("curve_date", "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("days"), F.avg(F.col("y_10y") - F.col("y_3m")).alias("mean_spread"))
        .withColumn("inverted", F.round("mean_spread", 6) < 0)
    )
    # Months of one run are as far apart as their places among the inverted months.
    place = F.row_number().over(Window.partitionBy("series", "inverted").orderBy("month"))
    numbered = monthly.withColumn("run", F.year("month") * 12 + F.month("month") - place)
    length = F.row_number().over(Window.partitionBy("series", "inverted", "run").orderBy("month"))
    return numbered.select(
        "series", "month", "days", "mean_spread",
        F.when(F.col("inverted"), length).otherwise(0).cast("bigint").alias("months_inverted"),
    )


def suspect_spikes(current: DataFrame, min_jump: float = 1.0) -> DataFrame:
    """Current yields at least ``min_jump`` points above, or below, both neighbouring days.

    Neighbours are the series' previous and next values of the same maturity; first and last values
    and those without a date are never suspect.
    """
    by_date = Window.partitionBy("series", "maturity_months").orderBy("curve_date")
    beside = current.where(F.col("curve_date").isNotNull()).select(
        "series", "curve_date", "maturity_months", "yield_pct",
        F.lag("yield_pct").over(by_date).alias("previous_yield"),
        F.lead("yield_pct").over(by_date).alias("next_yield"),
        "_source_file",
    )
    jumps = [F.round(F.col("yield_pct") - F.col(name), 4) for name in ("previous_yield", "next_yield")]
    return beside.where((F.least(*jumps) >= min_jump) | (F.greatest(*jumps) <= -min_jump)).dropna(
        subset=["previous_yield", "next_yield"]
    )


def inversion_outcomes(versions: DataFrame, horizons: tuple[int, ...] = (91, 182, 365)) -> DataFrame:
    """What the 10-year yield did after each inversion began, by first published values alone.

    An inversion begins on a date with a 10-year minus 2-year spread below 0 whose previous date had
    one of 0 or more. For each of the ``horizons`` in days, the outcome is the first date with a
    10-year yield at least that much later. ``versions`` is the history of both maturities.
    """

    def first_print(months: float) -> Column:
        return F.min(F.when(F.col("maturity_months") == months, F.struct(START, "yield_pct")))["yield_pct"]

    daily = versions.groupBy("series", "curve_date").agg(first_print(TWO_YEARS).alias("y_2y"), first_print(TEN_YEARS).alias("y_10y"))
    days = daily.where(F.col("y_10y").isNotNull()).withColumn("spread", F.round(F.col("y_10y") - F.col("y_2y"), 4))
    # From the newest day back, all days at least a horizon later are already behind.
    backwards = Window.partitionBy("series").orderBy(-F.unix_date("curve_date"))
    later = [
        F.struct(
            F.lit(days_on).alias("horizon_days"),
            F.min(F.struct("curve_date", "y_10y")).over(backwards.rangeBetween(Window.unboundedPreceding, -days_on)).alias("outcome"),
        )
        for days_on in horizons
    ]
    both = Window.partitionBy("series", F.col("spread").isNotNull()).orderBy("curve_date")
    begins = (F.col("spread") < 0) & (F.col("spread_before") >= 0)
    started = days.withColumns({"later": F.array(*later), "spread_before": F.lag("spread").over(both)}).where(begins)
    return started.select("series", F.col("curve_date").alias("start_date"), "spread", "y_10y", F.inline("later")).select(
        "series",
        "start_date",
        "horizon_days",
        "spread",
        F.col("outcome.curve_date").alias("outcome_date"),
        F.round(F.col("outcome.y_10y") - F.col("y_10y"), 4).alias("change_10y"),
    )
