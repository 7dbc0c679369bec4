"""Daily refreshes over one store that publish what each changed in the daily curve table.

Readers of the daily curve table who keep a copy need not load it anew every day: each refresh
gives them the rows it added or changed, and applied in order these rows are the table.

A refresh closes one UTC day of loads. A run takes up the rows loaded since the last one and adds them
to the observation log. However many days it catches up on, their refreshes are worked out together:
the yields of each curve and day are followed from refresh to refresh, and so is the row before it,
which the daily change depends on. Yields that the new rows do not touch come from the changes
published before. Then the history, current and gold tables are written once. A run that stopped
halfway is simply run again: it replaces what it wrote.
"""

from __future__ import annotations

import logging
from bisect import bisect_left, bisect_right
from datetime import date, datetime, time, timedelta, timezone
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curvekeeper.functions.parsing import utc_date
from curvekeeper.functions.tenors import maturity_name
from curvekeeper.operators import curves, history, quality, reshape
from curvekeeper.plans.refresh import (
    PARTS,
    CurveStore,
    HealthGateFailed,
    in_parts,
    read_observations,
    rebuild_touched_history,
    touched_parts,
    with_parts,
    write_observations,
)
from curvekeeper.plans.runlog_writer import RunLog, flush_together
from curvekeeper.sources.sinks import balanced
from curvekeeper.sources.tables import read_if_exists
from curvekeeper.streaming.upkeep import newest_batch, note_batch, publish_available

LOG = logging.getLogger("curvekeeper")

YIELDS = [name for _, name in curves.KEY_TENORS]
FIGURES = [*YIELDS, "spread_10y_2y", "spread_10y_3m", "curve_shape", "change_1d_10y"]
CHANGE_SCHEMA = (
    "change string, series string, curve_date date, y_3m double, y_2y double, y_10y double, y_30y double, "
    "spread_10y_2y double, spread_10y_3m double, curve_shape string, change_1d_10y double, refresh_date date"
)
REFRESH = "refresh_date"
CURVE_DAY = ("series", "curve_date")

# Cells that become observations: those that the log keeps of a row with a valid date.
OBSERVATION = quality.Rule("observation", "curve_date IS NOT NULL AND yield_pct BETWEEN {} AND {}".format(*quality.YIELD_RANGE))


def loaded_after(bronze: DataFrame, done: date | None) -> DataFrame:
    """Rows loaded after the UTC day ``done``, each with the day of the refresh that takes it up."""
    if done:
        bronze = bronze.where(F.col("_ingested_at") >= F.lit(datetime.combine(done + timedelta(days=1), time(), timezone.utc)))
    return bronze.where("_ingested_at IS NOT NULL").withColumn(REFRESH, utc_date(F.col("_ingested_at")))


def yields_by_refresh(rows: DataFrame) -> DataFrame:
    """The key yields of each curve and day after every refresh that changed them.

    ``rows`` are :func:`history.curve_rows` with their refresh date. Of all rows up to a refresh the one
    from the newest file wins, as it does in the current table.
    """
    found = history.columns_by_maturity(rows)
    absent = {maturity_name(m): F.lit(None).cast("double") for m, _ in curves.KEY_TENORS if m not in found}
    rows = rows.withColumns(absent)
    columns = history.columns_by_maturity(rows)
    newest = [history.newest(columns[m]).alias(name) for m, name in curves.KEY_TENORS]
    by_refresh = history.by_curve_day(rows).groupBy(*CURVE_DAY, REFRESH).agg(*newest)
    in_order = Window.partitionBy(*CURVE_DAY).orderBy(REFRESH)
    so_far = by_refresh.select(*CURVE_DAY, REFRESH, *[F.max(name).over(in_order)["yield_pct"].alias(name) for name in YIELDS])
    compared = so_far.withColumn("before", F.lag(F.struct(*YIELDS)).over(in_order))
    return compared.where(~F.struct(*YIELDS).eqNullSafe(F.col("before"))).drop("before").dropna("all", subset=YIELDS)


def _with_previous(yields: pd.DataFrame) -> pd.DataFrame:
    """Of one series: after each refresh, the changed rows and those next after them, with the 10-year
    yield of the row before."""
    names, ten_year = list(yields.columns), list(yields.columns).index("y_10y") - 3
    known, days, found = {}, [], []
    ordered = yields.sort_values([REFRESH, "curve_date"]).itertuples(index=False, name=None)
    for refresh, rows in groupby(ordered, key=lambda row: row[1]):
        changed = {row[2]: row[3:] for row in rows}
        days = sorted(days + [day for day in changed if day not in known])
        known.update(changed)
        after = (bisect_right(days, day) for day in changed)
        for day in changed.keys() | {days[i] for i in after if i < len(days)}:
            i = bisect_left(days, day)
            found.append((refresh, day, *known[day], known[days[i - 1]][ten_year] if i else None))
    followed = pd.DataFrame(found, columns=[*names[1:], "previous"])
    followed.insert(0, "series", yields["series"].iloc[0])
    return followed


def changed_rows(yields: DataFrame) -> DataFrame:
    """Rows of the daily curve table that each refresh added or changed, from :func:`yields_by_refresh`.

    A series is followed by itself; a curve's day has a row for each refresh that changed it, no more.
    """
    numbered = yields.select("series", *[F.unix_date(name).alias(name) for name in (REFRESH, "curve_date")], *YIELDS)
    schema = f"series string, refresh_date int, curve_date int, {', '.join(f'{name} double' for name in [*YIELDS, 'previous'])}"
    followed = numbered.groupBy("series").applyInPandas(_with_previous, schema)
    daily = followed.withColumns({name: F.date_from_unix_date(name) for name in (REFRESH, "curve_date")})
    table = curves.curve_shape(curves.curve_spreads(daily)).withColumn("change_1d_10y", curves.spread("y_10y", "previous"))
    before = F.lag(F.struct(*FIGURES)).over(Window.partitionBy(*CURVE_DAY).orderBy(REFRESH))
    compared = table.withColumn("before", before).where(~F.struct(*FIGURES).eqNullSafe(F.col("before")))
    change = F.when(F.col("before").isNull(), "insert").otherwise("update").alias("change")
    return compared.select(change, *CURVE_DAY, *FIGURES, REFRESH)


def publish_changes(spark: SparkSession, store: CurveStore, rows: DataFrame, batch: int, done: date | None) -> None:
    """Store what the refreshes after ``done`` change, a folder for each; ``batch`` holds their observations."""
    months = tuple(m for m, _ in curves.KEY_TENORS)
    new = history.curve_rows(rows, months, keep=(REFRESH,)).where("curve_date IS NOT NULL")
    if done is None:
        yields = yields_by_refresh(new)
    else:
        obs = read_observations(spark, store.observations(0))
        touched = list(touched_parts(obs, batch))
        earlier = obs.where(in_parts(touched) & (F.col("batch") <= done.toordinal())).withColumn(REFRESH, F.lit(done))
        published = with_parts(read_if_exists(spark, store.changes, CHANGE_SCHEMA)).where(
            (F.col(REFRESH) <= F.lit(done)) & F.col("series_bucket").isin(list({bucket for _, bucket in touched}))
        )
        told = published.groupBy(*CURVE_DAY).agg(F.max(F.struct(REFRESH, *YIELDS)).alias("row"))
        known = told.select(*CURVE_DAY, F.lit(done).alias(REFRESH), *[f"row.{name}" for name in YIELDS])
        both = earlier.drop("batch", *PARTS).unionByName(new, allowMissingColumns=True)
        yields = yields_by_refresh(both).where(F.col(REFRESH) > F.lit(done)).unionByName(known)
    changes = changed_rows(yields)
    if done:
        changes = changes.where(F.col(REFRESH) > F.lit(done))
    writer = balanced(changes, [REFRESH], [REFRESH, *CURVE_DAY]).write.partitionBy(REFRESH)
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(store.changes)


def catch_up(spark: SparkSession, store: CurveStore, bronze: DataFrame, done: date | None) -> None:
    """One refresh for each UTC day of loads after ``done``; each is logged as an update of its own.

    Rows without a valid date are counted in the log and left out. The calendar bounds the days, so
    their counts are collected.
    """
    rows = loaded_after(bronze, done)
    rules = (*quality.LONG_RULES, OBSERVATION)
    days = sorted(r[0] for r in rows.select(REFRESH).distinct().collect())
    if not days:
        return
    logs = {day: RunLog(spark, store.run_log, "curves_daily") for day in days}
    for log in logs.values():
        log.start()
    try:
        counts = {day: [] for day in days}
        cells = reshape.typed_long(rows, keep=[REFRESH])
        for count in quality.collect_metrics(quality.rule_metrics(cells, rules, "quotes_long", by=(REFRESH,))):
            counts[count[REFRESH]].append(count)
        batch = days[-1].toordinal()
        write_observations(history.curve_rows(rows).where("curve_date IS NOT NULL"), store.observations(0), batch)
        publish_changes(spark, store, rows, batch, done)
        changed = read_if_exists(spark, store.changes, CHANGE_SCHEMA).groupBy(REFRESH).count().collect()
        written = {r[REFRESH]: r["count"] for r in changed}
        for day, log in logs.items():
            log.flow("quotes_long", expectations=[c for c in counts[day] if c["name"] != OBSERVATION.name])
            log.flow("observations", rows=sum(c["passed_records"] for c in counts[day] if c["name"] == OBSERVATION.name))
            log.flow("gold_changes", rows=written.get(day, 0))
            log.state("COMPLETED")
    except Exception:
        for log in logs.values():
            log.state("FAILED")
        raise
    finally:
        flush_together(list(logs.values()))
    note_batch(spark, store.refreshed, 0, batch)


def refresh_days(spark: SparkSession, store: CurveStore, bronze: DataFrame) -> DataFrame:
    """One refresh for each day of loads since the last; return the changes of all refreshes so far.

    Without new rows no table changes. A day is refreshed once, so run this after the day is over.
    """
    done = newest_batch(spark, store.refreshed)
    catch_up(spark, store, bronze, date.fromordinal(done) if done else None)
    newest, written = newest_batch(spark, store.refreshed), newest_batch(spark, store.published)
    if newest and newest != written:
        rebuild_touched_history(spark, store.observations(0), (written or 0) + 1, store.history)
        try:
            publish_available(spark, store, date.fromordinal(newest))
        except HealthGateFailed as gate:
            LOG.warning("stored gold table not replaced: %s", gate)
    return read_if_exists(spark, store.changes, CHANGE_SCHEMA).select("refresh_date", "change", "series", "curve_date", *FIGURES)
