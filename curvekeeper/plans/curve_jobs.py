"""Curve jobs over a folder of tables: each takes ``(spark, folder)`` and returns a DataFrame.

These are the entry points a scheduler or notebook calls. Each reads the bronze table
of ``folder`` (and any other table it needs), builds its plan from the operators and
returns it lazily, except where a step must happen before the result exists (a table
write, a rule gate); those steps run first and the result is read back.
"""

from __future__ import annotations

import logging
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curvekeeper.config import new_workspace, run_log_path
from curvekeeper.functions.parsing import strict_curve_date
from curvekeeper.functions.tenors import tenor_label_col
from curvekeeper.operators import curves, health, history, quality, reshape, signals
from curvekeeper.plans.runlog_writer import log_check
from curvekeeper.sources.sinks import replace_table
from curvekeeper.sources.tables import read_bronze, read_table, stored

UTC = timezone.utc
LOG = logging.getLogger("curvekeeper")

# Example instants used when a job is run without its parameters.
EXAMPLE_KNOWN_AT = datetime(2025, 6, 30, 12, 0, tzinfo=UTC)
EXAMPLE_CUTOFF = date(2025, 6, 30)
EXAMPLE_T1 = datetime(2025, 1, 1, tzinfo=UTC)
EXAMPLE_T2 = datetime(2026, 1, 1, tzinfo=UTC)


TEN_YEAR = (120.0,)


def _observations(spark: SparkSession, folder: str) -> DataFrame:
    return history.observations(read_bronze(spark, folder))


def _current(spark: SparkSession, folder: str, months: tuple[float, ...] | None = None) -> DataFrame:
    """Current values; with ``months`` only those maturities are read and computed."""
    return history.bronze_current(read_bronze(spark, folder), months)


def _history(spark: SparkSession, folder: str) -> DataFrame:
    return history.bronze_history(read_bronze(spark, folder))


def _quoted_days(spark: SparkSession, folder: str) -> DataFrame:
    """Series and curve date of every bronze row with a yield in range: the days that current has."""
    bronze = reshape.with_series(read_bronze(spark, folder))
    quoted = bronze.where(F.size(reshape.passing_yields(bronze)) > 0)
    return quoted.select("series", strict_curve_date(F.col("date")).alias("curve_date"))


# ---------------------------------------------------------------- reshaping


def unpivot_curve(spark: SparkSession, folder: str) -> DataFrame:
    """One row per bronze row and maturity column, blanks included."""
    cells = reshape.unpivot_curve(read_bronze(spark, folder), keep=["_source_file", "_file_modified_at"])
    return cells.select(
        "date", "series", "column_name", "yield_raw", "_source_file", "_file_modified_at"
    )


def drop_blank_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Unpivoted cells, trimmed, with NULL and empty cells removed."""
    cells = reshape.unpivot_curve(read_bronze(spark, folder), keep=["_source_file", "_file_modified_at"])
    return reshape.drop_blank_cells(cells).select(
        "date", "series", "column_name", "yield_raw", "_source_file", "_file_modified_at"
    )


def typed_long(spark: SparkSession, folder: str) -> DataFrame:
    """Typed long rows before any rule."""
    return reshape.typed_long(read_bronze(spark, folder))


def tenor_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Each maturity among the bronze columns with its label and how many columns map to it."""
    bronze = read_bronze(spark, folder)
    found = reshape.tenor_columns(bronze)
    rows = F.inline(
        F.array(*[F.struct(F.lit(c).alias("column"), F.lit(m).alias("months")) for c, m in found])
    )
    return (
        spark.range(1)
        .select(rows)
        .groupBy("months")
        .agg(F.count(F.lit(1)).cast("int").alias("columns"))
        .select("months", tenor_label_col(F.col("months")).alias("label"), "columns")
    )


# ---------------------------------------------------------------- quality


def expect_drop(spark: SparkSession, folder: str) -> DataFrame:
    """Long rows that pass the range rule; failing rows are removed and counted in the run log."""
    long_rows = reshape.typed_long(read_bronze(spark, folder))
    rules = tuple(r for r in quality.LONG_RULES if r.action == quality.DROP)
    counts = quality.collect_metrics(quality.rule_metrics(long_rows, rules, "quotes_long"))
    log_check(spark, run_log_path(spark), "quotes_long", counts)
    return quality.keep_passing(long_rows, rules).select(
        "series", "curve_date", "maturity_months", "yield_pct", "_source_file", "_file_modified_at"
    )


def expectation_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Passed and failed counts of every long-dataset rule on the same unfiltered rows."""
    long_rows = reshape.typed_long(read_bronze(spark, folder))
    return quality.rule_metrics(long_rows, quality.LONG_RULES, "quotes_long")


def expect_fail(spark: SparkSession, folder: str) -> DataFrame:
    """Fail-rule counts, also logged; raises :class:`RuleViolation` naming the rules that fired."""
    long_rows = reshape.typed_long(read_bronze(spark, folder))
    rules = tuple(r for r in quality.LONG_RULES if r.action == quality.FAIL)
    counts = quality.collect_metrics(quality.rule_metrics(long_rows, rules, "quotes_long"))
    log_check(spark, run_log_path(spark), "quotes_long", counts, passed=not quality.fired_rules(counts))
    quality.check_fail_rules(counts)
    return spark.createDataFrame(
        [(c["name"], c["passed_records"], c["failed_records"]) for c in counts],
        "name string, passed_records bigint, failed_records bigint",
    )


def expect_warn(spark: SparkSession, folder: str) -> DataFrame:
    """Daily curve rows lacking the 10y or 2y yield, counted; no row is removed."""
    daily = curves.key_yields(read_bronze(spark, folder))
    return quality.rule_metrics(daily, quality.GOLD_RULES, "curve_daily").select(
        "dataset", "name", "passed_records", "failed_records"
    )


def rejected_value_profile(spark: SparkSession, folder: str) -> DataFrame:
    """The raw cell texts the range rule rejects, grouped, with where they came from."""
    bronze = read_bronze(spark, folder)
    cells = reshape.drop_blank_cells(
        reshape.unpivot_curve(bronze, keep=["_source_file"])
    ).withColumn("yield_pct", F.col("yield_raw").try_cast("double"))
    in_range = F.coalesce(F.col("yield_pct").between(-2, 25), F.lit(False))
    kind = (
        F.when(F.col("yield_pct").isNull(), "unparseable")
        .when(F.isnan("yield_pct"), "nan")
        .otherwise("out_of_range")
    )
    return (
        cells.where(~in_range)
        .groupBy(F.col("yield_raw").alias("raw_value"))
        .agg(
            F.first(kind).alias("kind"),
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("_source_file").alias("files"),
            F.count_distinct("series").alias("series_count"),
            F.min("_source_file").alias("example_file"),
        )
    )


# ---------------------------------------------------------------- history


def scd2_history(spark: SparkSession, folder: str) -> DataFrame:
    """The full revision history, one row per version, written clustered by date and maturity."""
    # Clustering reads its input twice, so the versions are stored first.
    versions = stored(_history(spark, folder).drop("maturity_label"), "versions")
    path = new_workspace(spark, "history")
    replace_table(versions, path, cluster_by=["curve_date", "maturity_months", "series"])
    return spark.read.parquet(path)


def scd2_current(spark: SparkSession, folder: str) -> DataFrame:
    """Open versions of the history, written as the current table clustered by curve date."""
    current = stored(history.open_versions(_history(spark, folder)), "open-versions")
    path = new_workspace(spark, "current")
    replace_table(current, path, cluster_by=["curve_date", "series", "maturity_months"])
    return spark.read.parquet(path)


def latest_observation(spark: SparkSession, folder: str) -> DataFrame:
    """Per curve point, the winning observation with its file and observation counts."""
    return history.latest_observation(read_bronze(spark, folder))


def scd2_as_of(spark: SparkSession, folder: str, known_at: datetime = EXAMPLE_KNOWN_AT) -> DataFrame:
    """Every curve point as it was known at ``known_at``."""
    return history.as_of(_history(spark, folder), known_at).drop("maturity_label")


def history_diff(
    spark: SparkSession, folder: str, t1: datetime = EXAMPLE_T1, t2: datetime = EXAMPLE_T2
) -> DataFrame:
    """Curve points whose known value differs between ``t1`` and ``t2``."""
    return history.history_diff(_observations(spark, folder), t1, t2)


def revision_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Revised curve points: version count, first and current values and times."""
    return history.revision_summary(_history(spark, folder))


def revision_stats_by_series(spark: SparkSession, folder: str) -> DataFrame:
    """Per curve: points, revised points, versions, mean absolute net revision."""
    return history.revision_stats_by_series(_history(spark, folder))


def approx_revised_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Per curve: points and revised points, with aggregations only (no window)."""
    return history.revised_key_counts(read_bronze(spark, folder))


def idempotent_history(bronze: DataFrame) -> DataFrame:
    """History over bronze as given; redelivered identical rows open no version."""
    return history.bronze_history(bronze).drop("maturity_label")


def pit_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Answer every stored point-in-time request from the revision history.

    The history is written once and read back, as a refresh stores it, so the lookup's
    two uses of it (newest known dates and the point match) share one computation.
    """
    path = new_workspace(spark, "history")
    replace_table(stored(_history(spark, folder), "versions"), path, cluster_by=["series", "curve_date"])
    requests = read_table(spark, folder, "pit_requests")
    return history.point_in_time_lookup(spark.read.parquet(path), requests)


# ---------------------------------------------------------------- curves


def key_tenor_pivot(spark: SparkSession, folder: str) -> DataFrame:
    return curves.key_yields(read_bronze(spark, folder))


def curve_spreads(spark: SparkSession, folder: str) -> DataFrame:
    daily = curves.curve_spreads(curves.key_yields(read_bronze(spark, folder)))
    return daily.select("series", "curve_date", "spread_10y_2y", "spread_10y_3m")


def curve_shape(spark: SparkSession, folder: str) -> DataFrame:
    daily = curves.curve_shape(curves.key_yields(read_bronze(spark, folder)))
    return daily.select("series", "curve_date", "spread_10y_2y", "curve_shape")


def daily_change(spark: SparkSession, folder: str) -> DataFrame:
    daily = curves.daily_change(curves.key_yields(read_bronze(spark, folder)))
    return daily.select("series", "curve_date", "prev_curve_date", "y_10y", "change_1d_10y")


def inverted_days(spark: SparkSession, folder: str) -> DataFrame:
    """On which days was each curve inverted, using the latest revision of every yield."""
    return curves.inverted_days(curves.key_yields(read_bronze(spark, folder)))


def inversion_episodes(spark: SparkSession, folder: str) -> DataFrame:
    return curves.inversion_episodes(curves.key_yields(read_bronze(spark, folder)))


def curve_points(spark: SparkSession, folder: str) -> DataFrame:
    return curves.curve_points(_current(spark, folder))


def curve_snapshot(spark: SparkSession, folder: str, cutoff: date | None = None) -> DataFrame:
    return curves.curve_snapshot(_current(spark, folder), cutoff)


def curve_comparison(spark: SparkSession, folder: str, lookback_days: int = 30) -> DataFrame:
    return curves.curve_comparison(_current(spark, folder), lookback_days)


def as_of_curve_metrics(
    spark: SparkSession, folder: str, known_at: datetime = EXAMPLE_KNOWN_AT
) -> DataFrame:
    """Daily spreads and shapes as they would have been computed at ``known_at``."""
    daily = curves.curve_shape(curves.key_yields(read_bronze(spark, folder), known_at))
    return daily.select("series", "curve_date", "y_2y", "y_10y", "spread_10y_2y", "curve_shape")


def curve_daily_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """The flagship daily curve table, written clustered by date, with its warn rule counted.

    The warning count goes to the job's log; rows lacking a leg are kept.
    """
    gold = curves.curve_daily_metrics(curves.key_yields(read_bronze(spark, folder)))
    path = new_workspace(spark, "gold")
    replace_table(gold, path, cluster_by=["curve_date", "series"])
    stored = spark.read.parquet(path)
    warnings = quality.collect_metrics(quality.rule_metrics(stored, quality.GOLD_RULES, "curve_daily"))
    for w in warnings:
        LOG.warning("warn rule %s: %s of %s daily rows fail", w["name"], w["failed_records"],
                    w["passed_records"] + w["failed_records"])
    return stored


# ---------------------------------------------------------------- health


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    return health.duplicate_keys(_observations(spark, folder))


def table_stats(spark: SparkSession, folder: str) -> DataFrame:
    return health.table_stats(_current(spark, folder))


def data_age(spark: SparkSession, folder: str, today: date | None = None) -> DataFrame:
    return health.data_age(_quoted_days(spark, folder), today)


def table_health(spark: SparkSession, folder: str, today: date | None = None) -> DataFrame:
    return health.table_health(_current(spark, folder), today)


def health_by_series(spark: SparkSession, folder: str, today: date | None = None) -> DataFrame:
    return health.health_by_series(_current(spark, folder), today)


def stale_series(
    spark: SparkSession, folder: str, today: date | None = None, max_age_days: int = 7
) -> DataFrame:
    info = read_table(spark, folder, "curve_series")
    return health.stale_series(_quoted_days(spark, folder), info, today, max_age_days)


def maturity_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return health.maturity_coverage(_current(spark, folder))


def health_gate(
    spark: SparkSession, folder: str, today: date | None = None, max_age_days: int = 7
) -> DataFrame:
    """Check and log the table-level rules on current; raise if any fails, else one row per rule."""
    summary = health.table_health(_current(spark, folder), today)
    rules = quality.health_rules(max_age_days)
    row = summary.select(*[r.holds().alias(r.name) for r in rules]).collect()[0].asDict()
    failed = [name for name, ok in row.items() if not ok]
    outcomes = [
        {"name": name, "dataset": "current_health", "passed_records": int(ok), "failed_records": int(not ok)}
        for name, ok in row.items()
    ]
    log_check(spark, run_log_path(spark), "current_health", outcomes, passed=not failed)
    if failed:
        raise quality.RuleViolation(failed, [row])
    return spark.createDataFrame([(name, bool(ok)) for name, ok in row.items()], "name string, passed boolean")


def approx_change_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per series: number of absolute 10y daily changes and their p50, p90 and p99.

    The quantiles come from a mergeable sketch (``percentile_approx``) that every task
    fills for its share before one small merge per series, so a long history never has
    to be sorted or gathered in one place.
    """
    return curves.change_quantiles(_current(spark, folder, TEN_YEAR))


def curve_snapshot_cutoff(spark: SparkSession, folder: str, cutoff: date = EXAMPLE_CUTOFF) -> DataFrame:
    """The newest curve of each series on or before ``cutoff``."""
    return curves.curve_snapshot(_current(spark, folder), cutoff)


def revision_lag_by_series(spark: SparkSession, folder: str) -> DataFrame:
    """Per curve: revised points and the mean and greatest hours until they settled."""
    return history.revision_lag_by_series(_history(spark, folder))


# ---------------------------------------------------------------- signals


def first_print_signals(spark: SparkSession, folder: str) -> DataFrame:
    """Each curve day's inversion signal as first published, beside today's revised one."""
    legs = (signals.TWO_YEARS, signals.TEN_YEARS)
    versions = history.bronze_history(read_bronze(spark, folder), only_months=legs)
    return signals.first_print_signals(stored(versions, "two-and-ten-year-history"))


def recession_signal_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly mean 10y-3m spread per curve and the months running that it has been negative."""
    return signals.recession_months(curves.key_yields(read_bronze(spark, folder)))


def suspect_spikes(spark: SparkSession, folder: str, min_jump: float = 1.0) -> DataFrame:
    """Current yields that leap away from both neighbouring days, written to a quarantine table."""
    return stored(signals.suspect_spikes(_current(spark, folder), min_jump), "suspect-yields")
