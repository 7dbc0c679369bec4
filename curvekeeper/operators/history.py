"""Revision history of curve points (slowly changing dimension, type 2) and its views.

Every validated observation carries a key (series, curve date, maturity), a sequence
(the file modification time) and the tracked value (the yield). History is a pure
function of the observations, so it does not depend on arrival order or exact repeats:

1. one winner per (key, sequence): the greatest (source file, yield) at that time,
   found by an aggregation that combines repeats map-side before the shuffle;
2. a version opens where the winner's value differs from the previous winner's;
3. a version ends where the next one opens (half-open interval ``[start, end)``).

For long observations, steps 2 and 3 are window passes over (key, time segment), stitched across
segment borders by small per-segment tables (see :func:`stitched`). Wide rows are few enough for
plain windows over a curve and day: it has one for each delivery.
Views that only need "the value known at time t" skip the window altogether and take
the winning observation per key with an aggregation.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curvekeeper.functions.parsing import strict_curve_date, yield_value
from curvekeeper.functions.tenors import maturity_name, tenor_label_col
from curvekeeper.operators.quality import LONG_RULES, YIELD_RANGE, keep_passing
from curvekeeper.operators.reshape import CELLS, tenor_columns, typed_long, widened, with_series
from curvekeeper.sources.tables import stored

KEY = ("series", "curve_date", "maturity_months")
SEQUENCE = "_file_modified_at"
SOURCE = "_source_file"
TRACKED = ("yield_pct",)
START, END = "__START_AT", "__END_AT"


def curve_rows(bronze: DataFrame, months: tuple[float, ...] | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Wide bronze rows with their yields as numbers: the compact form of the observations.

    Has series, curve date, file time and source file, the ``keep`` columns, and under its own name every maturity column
    (of ``months`` only, if given), NULL where a cell breaks the range rule. Rows without any such yield
    are left out; they are told by their cells, as a condition on the yields would repeat the parsing of
    every column in one method, too long for the JVM to compile.
    """
    bronze = widened(bronze)
    names = [] if CELLS in bronze.columns else [name for name, _ in tenor_columns(bronze, months)]
    values = [yield_value(F.col(name)) for name in names]
    yields = [F.when(value.between(*YIELD_RANGE), value).alias(name) for name, value in zip(names, values)]
    # Without a wanted maturity there is still a column, with no rows.
    absent = [] if names else [F.lit(None).cast("double").alias(maturity_name(months[0] if months else 1.0))]
    filled = F.exists(F.array(*names), lambda cell: yield_value(cell).between(*YIELD_RANGE)) if names else F.lit(False)
    return with_series(bronze).where(filled).select(
        "series", strict_curve_date(F.col("date")).alias("curve_date"), SEQUENCE, SOURCE, *keep, *yields, *absent
    )


def by_curve_day(rows: DataFrame) -> DataFrame:
    """Bring the rows of each curve and day together.

    They are as many as its deliveries. All that is grouped by curve point afterwards stays in
    place, so wide rows cross the network once, and long ones never.
    """
    return rows.repartition("series", "curve_date")


def columns_by_maturity(rows: DataFrame) -> dict[float, list[str]]:
    """The columns of :func:`curve_rows` that hold each maturity, shortest first."""
    found = tenor_columns(rows)
    return {m: [name for name, months in found if months == m] for m in sorted({months for _, months in found})}


def observations(bronze: DataFrame, months: tuple[float, ...] | None = None) -> DataFrame:
    """Typed long rows that pass the drop rule.

    ``months`` limits the maturities (and so the columns read from bronze).
    """
    return keep_passing(typed_long(bronze, months=months), LONG_RULES)


def newest(columns: list[str]) -> Column:
    """Of a group of :func:`curve_rows`, the newest yield in ``columns``, which hold one maturity.

    A struct of file time, source file and yield, compared in this order. For a group of rows of one
    file time it is the winner at that time.
    """
    found = [
        F.max(F.when(F.col(name).isNotNull(), F.struct(SEQUENCE, SOURCE, F.col(name).alias("yield_pct")))) for name in columns
    ]
    return F.greatest(*found) if len(found) > 1 else found[0]


def _per_maturity(daily: DataFrame, figures: dict[float, str]) -> DataFrame:
    """One row per point of daily rows: of each maturity's column, the fields of its struct."""
    cells = [part for months, name in figures.items() for part in (F.lit(months), F.col(name))]
    points = daily.select("series", "curve_date", F.stack(F.lit(len(figures)), *cells).alias("maturity_months", "found"))
    return points.where(F.col("found").isNotNull()).select(*KEY, "found.*")


def bronze_current(bronze: DataFrame, months: tuple[float, ...] | None = None) -> DataFrame:
    """The same rows as :func:`current_values` of the observations, from rows that stay wide until the end."""
    rows = curve_rows(bronze, months)
    columns = columns_by_maturity(rows)
    figures = {m: f"_w{i}" for i, m in enumerate(columns)}
    daily = by_curve_day(rows).groupBy("series", "curve_date").agg(*[newest(columns[m]).alias(n) for m, n in figures.items()])
    label = tenor_label_col(F.col("maturity_months")).alias("maturity_label")
    return _per_maturity(daily, figures).select(*KEY, label, "yield_pct", SOURCE, SEQUENCE)


def _winner(columns: list[str]) -> Column:
    return F.max(F.struct(*columns))


def latest_observation(bronze: DataFrame) -> DataFrame:
    """Per curve point the winning observation: greatest sequence, then source file, then yield.

    Adds ``observations`` (its passing cells, repeats included) and ``files`` (distinct source files
    among them). The wide rows are first reduced to one per curve, day and file.
    """
    rows = curve_rows(bronze)
    columns = columns_by_maturity(rows)
    figures = {m: f"_w{i}" for i, m in enumerate(columns)}
    per_file = by_curve_day(rows).groupBy("series", "curve_date", SOURCE).agg(
        *[newest(columns[m]).alias(n) for m, n in figures.items()],
        *[sum(F.count(name) for name in columns[m]).alias(f"{n}_count") for m, n in figures.items()],
    )
    daily = per_file.groupBy("series", "curve_date").agg(
        *[
            F.struct(F.max(n).alias("w"), F.sum(f"{n}_count").alias("observations"), F.count(n).alias("files")).alias(n)
            for n in figures.values()
        ]
    )
    points = _per_maturity(daily, figures).where(F.col("w").isNotNull())
    return points.select(*KEY, "w.yield_pct", f"w.{SOURCE}", f"w.{SEQUENCE}", "observations", "files")


def current_values(obs: DataFrame, keys=KEY) -> DataFrame:
    """Current value of every key: the winning observation, with its label and lineage.

    Equal to the open versions of :func:`scd2_history`, but computed with a single
    partially-aggregated ``groupBy``; no window, no sort of all observations.
    """
    return (
        obs.groupBy(*keys)
        .agg(_winner([SEQUENCE, SOURCE, "yield_pct"]).alias("_w"))
        .select(
            *keys,
            tenor_label_col(F.col("maturity_months")).alias("maturity_label"),
            F.col("_w.yield_pct").alias("yield_pct"),
            F.col(f"_w.{SOURCE}").alias(SOURCE),
            F.col(f"_w.{SEQUENCE}").alias(SEQUENCE),
        )
    )


def values_known_at(obs: DataFrame, instant: datetime, keys=KEY) -> DataFrame:
    """Each key's value as it was known at ``instant``: the winner among earlier files.

    The time filter reaches the Parquet scan of bronze as a pushed filter.
    """
    return current_values(obs.where(F.col(SEQUENCE) <= F.lit(instant)), keys)


def sequence_winners(obs: DataFrame, keys=KEY, tracked=TRACKED) -> DataFrame:
    """One row per (key, sequence): the tracked values of the greatest (source, values)."""
    return (
        obs.groupBy(*keys, SEQUENCE)
        .agg(_winner([SOURCE, *tracked]).alias("_w"))
        .select(*keys, SEQUENCE, *[F.col(f"_w.{c}").alias(c) for c in tracked])
    )


# Time segments that split one key's timeline for the window passes of the history.
SEGMENT = "month"


def scd2_history(obs: DataFrame, keys=KEY, tracked=TRACKED, segment: str = SEGMENT) -> DataFrame:
    """Full revision history: one row per version with ``__START_AT`` and ``__END_AT``.

    Only the ``tracked`` columns open versions: A, A gives one version, A, B, A three.

    The window passes run per (key, time segment) rather than per key, so a curve point
    delivered an enormous number of times still spreads over many tasks. The first pass keeps
    each segment's first winner and those that differ from the winner before them;
    :func:`stitched` then looks across the segments.
    """
    winners = sequence_winners(obs, keys, tracked).select(
        *keys, SEQUENCE, F.date_trunc(segment, F.col(SEQUENCE)).alias("_seg"), F.struct(*tracked).alias("_state")
    )
    in_segment = Window.partitionBy(*keys, "_seg").orderBy(SEQUENCE)
    compared = winners.withColumn("_prev", F.lag("_state").over(in_segment))
    return stitched(compared.where(~F.col("_prev").eqNullSafe(F.col("_state"))), keys, tracked)


def bronze_history(bronze: DataFrame, only_months: tuple[float, ...] | None = None) -> DataFrame:
    """The same history as :func:`scd2_history` over the bronze table's observations.

    With ``only_months``, other maturities are not read.
    """
    return curve_rows_history(curve_rows(bronze, only_months))


def winners_by_time(rows: DataFrame) -> tuple[DataFrame, dict[float, str]]:
    """One wide row per curve, day and file time with the winning yields; and each maturity's column.

    ``rows`` have been brought together by curve and day.
    """
    columns = columns_by_maturity(rows)
    names = {months: f"_y{i}" for i, months in enumerate(columns)}
    winners = [newest(columns[months])["yield_pct"].alias(name) for months, name in names.items()]
    return rows.groupBy("series", "curve_date", SEQUENCE).agg(*winners), names


def without_repeats(rows: DataFrame) -> DataFrame:
    """:func:`curve_rows` but for deliveries that repeat the one before them, which open no version.

    Most files deliver a curve's past days again as they were. Rows that share their file time with
    another are all kept, as the winner among them is not known yet.
    """
    in_order = Window.partitionBy("series", "curve_date").orderBy(SEQUENCE)
    yields = F.struct(*[name for names in columns_by_maturity(rows).values() for name in names])
    time = F.col(SEQUENCE)
    times = {"_before": F.lag(SEQUENCE).over(in_order), "_earlier": F.lag(SEQUENCE, 2).over(in_order), "_next": F.lead(SEQUENCE).over(in_order)}
    compared = by_curve_day(rows).withColumns({**times, "_same": yields.eqNullSafe(F.lag(yields).over(in_order))})
    alone = (F.col("_before") < time) & (F.col("_next").isNull() | (time < F.col("_next")))
    alone_before = F.col("_earlier").isNull() | (F.col("_earlier") < F.col("_before"))
    repeats = F.coalesce(F.col("_same") & alone & alone_before, F.lit(False))
    return compared.where(~repeats).drop(*times, "_same")


def curve_rows_history(rows: DataFrame) -> DataFrame:
    """The same history from :func:`curve_rows`.

    A wide row holds all maturities of a curve and day, so each is compared with its last value
    while the rows are still wide; only yields that changed become rows of their own.
    """
    per_time, names = winners_by_time(without_repeats(rows))
    curve_day = Window.partitionBy("series", "curve_date").orderBy(SEQUENCE)
    earlier = curve_day.rowsBetween(Window.unboundedPreceding, -1)
    before = [F.last(name, ignorenulls=True).over(earlier).alias(f"{name}_before") for name in names.values()]
    cells = [part for m, n in names.items() for part in (F.lit(m), F.col(n), F.col(f"{n}_before"))]
    opened = (
        per_time.select("*", *before)
        .select("series", "curve_date", SEQUENCE, F.stack(F.lit(len(names)), *cells).alias("maturity_months", "yield_pct", "before"))
        .where(F.col("yield_pct").isNotNull() & ~F.col("yield_pct").eqNullSafe(F.col("before")))
    )
    point = Window.partitionBy(*KEY).orderBy(SEQUENCE)
    return opened.select(
        *KEY,
        tenor_label_col(F.col("maturity_months")).alias("maturity_label"),
        "yield_pct",
        F.col(SEQUENCE).alias(START),
        F.lead(SEQUENCE).over(point).alias(END),
    )


def stitched(steps: DataFrame, keys, tracked) -> DataFrame:
    """Versions from the steps of each (key, time segment).

    ``steps`` has the keys, the sequence, the segment ``_seg``, the tracked values ``_state`` and
    those before them in the segment, ``_prev`` (NULL for a segment's first). They are few beside
    the observations and are stored, so that the observations are read once. What a segment cannot
    see across its borders comes from a per-segment table (first, last and first changing step of
    each segment), whose rows per key the calendar bounds:

    * a segment's first step is compared with the last one of the key's previous segment;
    * a segment's last version ends where the first version of a later segment opens.
    """
    # Floating-point key columns travel as their exact text, so the key needs no NaN
    # normalisation and every step below shares one partitioning by (key, segment).
    double_keys = {f.name for f in steps.schema.fields if f.name in keys and f.dataType.typeName() == "double"}
    key_parts = [F.col(k).cast("string").alias(k) if k in double_keys else F.col(k) for k in keys]
    stepped = stored(
        steps.select(F.struct(*key_parts).alias("_key"), "_seg", SEQUENCE, "_state", "_prev"), "history-steps"
    )
    in_segment = Window.partitionBy("_key", "_seg").orderBy(SEQUENCE)
    segments = stepped.groupBy("_key", "_seg").agg(
        F.min(F.struct(SEQUENCE, "_state")).alias("_first"),
        F.max(F.struct(SEQUENCE, "_state")).alias("_last"),
        F.min(F.when(F.col("_prev").isNotNull(), F.col(SEQUENCE))).alias("_change"),
    )
    by_segment = Window.partitionBy("_key").orderBy("_seg")
    carried = segments.withColumn("_carry", F.lag("_last._state").over(by_segment))
    opens_at_first = F.col("_carry").isNull() | ~F.col("_carry").eqNullSafe(F.col("_first._state"))
    linked = carried.withColumn(
        "_opened_at", F.when(opens_at_first, F.col(f"_first.{SEQUENCE}")).otherwise(F.col("_change"))
    ).select(
        "_key",
        "_seg",
        "_carry",
        F.first("_opened_at", ignorenulls=True)
        .over(by_segment.rowsBetween(1, Window.unboundedFollowing))
        .alias("_next"),
    )
    previous = F.coalesce(F.col("_prev"), F.col("_carry"))
    # The per-segment table grows with the data, so it is never broadcast: a sort-merge
    # join leaves the large side where the window already put it.
    opened = stepped.join(linked.hint("merge"), ["_key", "_seg"]).where(
        previous.isNull() | ~previous.eqNullSafe(F.col("_state"))
    )
    closed = opened.withColumn(END, F.coalesce(F.lead(SEQUENCE).over(in_segment), F.col("_next")))
    restored = [
        F.col(f"_key.{k}").cast("double").alias(k) if k in double_keys else F.col(f"_key.{k}").alias(k)
        for k in keys
    ]
    return closed.select(
        *restored, *[F.col(f"_state.{c}").alias(c) for c in tracked], F.col(SEQUENCE).alias(START), END
    ).select(
        *keys,
        tenor_label_col(F.col("maturity_months")).alias("maturity_label"),
        *tracked,
        START,
        END,
    )


def open_versions(history: DataFrame) -> DataFrame:
    """Versions whose validity has not ended: the current values."""
    return history.where(F.col(END).isNull())


def known_at(instant: Column | datetime) -> Column:
    """True for versions valid at ``instant``: ``start <= t`` and (no end or ``end > t``)."""
    t = instant if isinstance(instant, Column) else F.lit(instant)
    return (F.col(START) <= t) & (F.col(END).isNull() | (F.col(END) > t))


def as_of(history: DataFrame, instant: datetime) -> DataFrame:
    """Every key exactly as known at ``instant``; keys first known later are absent."""
    return history.where(known_at(instant))


def history_diff(obs: DataFrame, t1: datetime, t2: datetime, keys=KEY) -> DataFrame:
    """Keys whose known value differs between two instants, with both values.

    Both values come from one aggregation over the observations up to the later
    instant: per key, the winner among files up to ``t1`` and among files up to ``t2``.
    """
    late = max(t1, t2)
    ranked = F.struct(SEQUENCE, SOURCE, "yield_pct")
    picked = (
        obs.where(F.col(SEQUENCE) <= F.lit(late))
        .groupBy(*keys)
        .agg(
            F.max(F.when(F.col(SEQUENCE) <= F.lit(t1), ranked)).alias("_v1"),
            F.max(F.when(F.col(SEQUENCE) <= F.lit(t2), ranked)).alias("_v2"),
        )
        .select(
            *keys,
            F.col("_v1.yield_pct").alias("value_t1"),
            F.col("_v2.yield_pct").alias("value_t2"),
        )
    )
    return picked.where(~F.col("value_t1").eqNullSafe(F.col("value_t2")))


def revision_summary(history: DataFrame, keys=KEY) -> DataFrame:
    """One row per key with two or more versions: count, first and current value and time."""
    first = F.min(F.struct(START, "yield_pct"))
    last = F.max(F.struct(START, "yield_pct"))
    per_key = history.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("versions"), first.alias("_first"), last.alias("_last")
    )
    return per_key.where(F.col("versions") >= 2).select(
        *keys,
        "versions",
        F.col("_first.yield_pct").alias("first_yield"),
        F.col(f"_first.{START}").alias("first_known_at"),
        F.col("_last.yield_pct").alias("current_yield"),
        F.col(f"_last.{START}").alias("last_revised_at"),
        F.round(F.col("_last.yield_pct") - F.col("_first.yield_pct"), 4).alias("net_revision"),
    )


def revision_stats_by_series(history: DataFrame, keys=KEY) -> DataFrame:
    """Per series: points, revised points, versions and mean absolute net revision."""
    per_key = history.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("versions"),
        F.min(F.struct(START, "yield_pct")).alias("_first"),
        F.max(F.struct(START, "yield_pct")).alias("_last"),
    )
    revised = F.col("versions") >= 2
    net = F.abs(F.col("_last.yield_pct") - F.col("_first.yield_pct"))
    return per_key.groupBy(keys[0]).agg(
        F.count(F.lit(1)).alias("points"),
        F.count_if(revised).alias("revised_points"),
        F.sum("versions").alias("versions"),
        F.avg(F.when(revised, net)).alias("mean_abs_revision"),
    )


def revised_key_counts(bronze: DataFrame) -> DataFrame:
    """Per series: distinct curve points and those with two or more versions, without a window.

    A point has two or more versions exactly when its per-time winners do not all carry the same
    yield, so the least and greatest of each maturity of a curve and day give the count.
    """
    per_time, names = winners_by_time(by_curve_day(curve_rows(bronze)))
    known = [F.max(name).isNotNull().cast("bigint") for name in names.values()]
    revised = [F.coalesce(F.min(name) != F.max(name), F.lit(False)).cast("bigint") for name in names.values()]
    per_day = per_time.groupBy("series", "curve_date").agg(sum(known).alias("points"), sum(revised).alias("revised_points"))
    counted = per_day.where(F.col("points") > 0).groupBy("series")
    return counted.agg(F.sum("points").alias("points"), F.sum("revised_points").alias("revised_points"))


def point_in_time_lookup(
    history: DataFrame, requests: DataFrame, salt_buckets: int = 16
) -> DataFrame:
    """Answer many point-in-time requests at once.

    ``requests`` has ``request_id, series, curve_date, maturity_months, known_at``; a NULL
    date asks for the series' newest date known at ``known_at``, a NULL maturity for all
    maturities. The output has one row per request and known point.

    The newest known date is an as-of lookup. A series' curve date is known from the
    first start of any of its versions on (versions of a key touch end to start), so the
    newest date known at ``t`` is a running maximum over dates ordered by first-known
    time. Requests meet that step function in one window per (series, salt): requests are
    spread over ``salt_buckets`` salts and the steps, bounded by the number of dates of a
    series, are copied to every salt, so a series with a very large share of requests
    still spreads over many tasks.
    """
    req = requests.select(
        "request_id",
        "series",
        F.col("curve_date").alias("_req_date"),
        F.col("maturity_months").alias("_req_months"),
        "known_at",
    )
    first_known = history.groupBy("series", "curve_date").agg(F.min(START).alias("_t"))
    steps = first_known.select(
        "series",
        F.col("_t"),
        F.max("curve_date")
        .over(Window.partitionBy("series").orderBy("_t").rowsBetween(Window.unboundedPreceding, 0))
        .alias("_best"),
        F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1))).alias("_salt"),
    )
    open_dates = req.where(F.col("_req_date").isNull()).select(
        "request_id",
        "series",
        F.col("known_at").alias("_t"),
        F.pmod(F.xxhash64("request_id"), F.lit(salt_buckets)).cast("int").alias("_salt"),
    )
    merged = steps.select(
        "series", "_salt", "_t", F.lit(0).alias("_kind"), "_best",
        F.lit(None).cast("bigint").alias("request_id"),
    ).unionByName(
        open_dates.select(
            "series", "_salt", "_t", F.lit(1).alias("_kind"),
            F.lit(None).cast("date").alias("_best"), "request_id",
        )
    )
    running = Window.partitionBy("series", "_salt").orderBy("_t", "_kind").rowsBetween(
        Window.unboundedPreceding, 0
    )
    resolved = (
        merged.withColumn("_date", F.max("_best").over(running))
        .where(F.col("_kind") == 1)
        .select("request_id", "_date")
    )
    dated = (
        req.join(resolved, "request_id", "left")
        .withColumn("_date", F.coalesce("_req_date", "_date"))
        .where(F.col("_date").isNotNull())
    )
    h = history.select(
        "series", F.col("curve_date").alias("_date"), "maturity_months", "yield_pct", START, END
    )
    matched = dated.join(h, ["series", "_date"]).where(
        (F.col("_req_months").isNull() | (F.col("_req_months") == F.col("maturity_months")))
        & known_at(F.col("known_at"))
    )
    return matched.select(
        "request_id",
        "series",
        F.col("_date").alias("curve_date"),
        "maturity_months",
        "yield_pct",
        START,
    )


def revision_lag_by_series(history: DataFrame, keys=KEY) -> DataFrame:
    """Per series: how long revised curve points take to settle.

    For every key with two or more versions, the lag is the time from its first
    publication to its last revision. Per series: revised points, and the mean and
    greatest lag in hours. Two aggregations, the first partially combined per key.
    """
    per_key = history.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_versions"),
        F.min(START).alias("_first"),
        F.max(START).alias("_last"),
    )
    lag_hours = (F.unix_micros("_last") - F.unix_micros("_first")) / F.lit(3_600_000_000)
    return (
        per_key.where(F.col("_versions") >= 2)
        .groupBy(keys[0])
        .agg(
            F.count(F.lit(1)).alias("revised_points"),
            F.avg(lag_hours).alias("mean_lag_hours"),
            F.max(lag_hours).alias("max_lag_hours"),
        )
    )
