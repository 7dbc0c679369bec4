"""Wide bronze rows to long curve rows.

Bronze keeps one string column per maturity. Downstream work wants one row per
(series, curve date, maturity), so that a new maturity is a new row rather than a new
column. The maturity columns are found from the schema, and each cell leaves the row with
its maturity beside it, so that nothing is looked up per cell; there is no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curvekeeper.functions.parsing import strict_curve_date
from curvekeeper.functions.tenors import MATURITY_NAME, maturity_columns, tenor_label_col, tenor_months_col
from curvekeeper.operators.quality import YIELD_RANGE

LINEAGE_COLUMNS = ["_source_file", "_file_modified_at", "_ingested_at"]
SERIES = "series"
CELLS = "cells"


class NoMaturityColumns(ValueError):
    """Raised when a wide table has no column that names a maturity."""


def tenor_columns(bronze: DataFrame, months: tuple[float, ...] | None = None) -> list[tuple[str, float]]:
    """The maturity columns of a wide table with their months; an error if there are none.

    With ``months``, only columns of those maturities are kept, so a job that needs a
    few maturities reads only their columns from the scan.
    """
    found = maturity_columns(bronze.columns)
    if not found:
        raise NoMaturityColumns(f"no maturity columns among {bronze.columns}")
    if months is not None:
        found = [(c, m) for c, m in found if m in months]
    return found


def with_series(bronze: DataFrame) -> DataFrame:
    if SERIES in bronze.columns:
        return bronze
    return bronze.withColumn(SERIES, F.lit(None).cast("string"))


def unpivot_curve(
    bronze: DataFrame, keep: list[str] | None = None, months: tuple[float, ...] | None = None
) -> DataFrame:
    """One row per wide row and maturity column, NULL cells included.

    Output columns: ``date, series``, the ``keep`` columns (lineage by default),
    ``column_name``, ``maturity_months`` and ``yield_raw`` (the cell unchanged).
    """
    tenors = tenor_columns(bronze, months)
    ids = ["date", SERIES, *_kept(bronze, keep)]
    # A table without a wanted maturity still gives the columns, with no rows.
    wanted = tenors or [(F.lit(None).cast("string"), 0.0)]
    cells = [part for name, found in wanted for part in (F.lit(name), F.lit(found), F.col(name) if tenors else name)]
    stacked = F.stack(F.lit(len(wanted)), *cells).alias("column_name", "maturity_months", "yield_raw")
    return with_series(bronze).where(F.lit(bool(tenors))).select(*ids, stacked)


def unpack_cells(bronze: DataFrame, keep: list[str] | None = None, months: tuple[float, ...] | None = None) -> DataFrame:
    """The rows of :func:`unpivot_curve` from bronze in map form: each entry whose name is a maturity."""
    ids = ["date", SERIES, *_kept(bronze, keep)]
    entries = with_series(bronze).select(*ids, F.explode(CELLS).alias("column_name", "yield_raw"))
    named = entries.withColumn("maturity_months", tenor_months_col(F.col("column_name")))
    return named.where(F.col("maturity_months").isNotNull() if months is None else F.col("maturity_months").isin(list(months)))


def widened(bronze: DataFrame) -> DataFrame:
    """Bronze in map form with a column for every maturity that its cells name.

    Their names are looked up first; whole lists of names are compared, as files share a few.
    """
    if CELLS not in bronze.columns:
        return bronze
    lists = bronze.select(F.map_keys(CELLS).alias("names")).distinct()
    names = lists.select(F.explode("names").alias("name")).distinct().where(F.col("name").rlike(MATURITY_NAME))
    cells = [F.col(CELLS)[row["name"]].alias(row["name"]) for row in names.orderBy("name").collect()]
    return bronze.select(*[c for c in bronze.columns if c != CELLS], *cells) if cells else bronze


def _kept(bronze: DataFrame, keep: list[str] | None) -> list[str]:
    return [c for c in (LINEAGE_COLUMNS if keep is None else keep) if c in bronze.columns]


def passing_yields(bronze: DataFrame) -> Column:
    """The yields of a bronze row that are in range, as an array of (months, yield_pct).

    For jobs that need a row's yields together; takes bronze in wide or in map form.
    """
    if CELLS in bronze.columns:
        cells = F.transform(
            F.map_entries(CELLS),
            lambda cell: F.struct(
                tenor_months_col(cell["key"]).alias("months"), F.trim(cell["value"]).try_cast("double").alias("yield_pct")
            ),
        )
    else:
        yields = [(F.lit(months), F.trim(name).try_cast("double")) for name, months in tenor_columns(bronze)]
        cells = F.array(*[F.struct(months.alias("months"), value.alias("yield_pct")) for months, value in yields])
    return F.filter(cells, lambda cell: cell["months"].isNotNull() & cell["yield_pct"].between(*YIELD_RANGE))


def drop_blank_cells(cells: DataFrame) -> DataFrame:
    """Trim cells and drop NULL or empty ones, before any rule can see them."""
    trimmed = cells.withColumn("yield_raw", F.trim("yield_raw"))
    return trimmed.where(F.col("yield_raw") != "")


def typed_long(
    bronze: DataFrame, keep: list[str] | None = None, months: tuple[float, ...] | None = None
) -> DataFrame:
    """Typed long rows: series, curve_date, maturity_months, maturity_label, yield_pct, lineage.

    Blank cells are dropped; a malformed date or number becomes NULL so that the rules,
    not a parse error, decide what happens to the row. The date is parsed once per wide
    row, before the unpivot multiplies the rows. Bronze in map form (a ``cells`` map of
    header name to cell, as the file ingest writes it) is accepted as well.
    """
    in_map_form = CELLS in bronze.columns and isinstance(bronze.schema[CELLS].dataType, T.MapType)
    dated = with_series(bronze).withColumn("date", strict_curve_date(F.col("date")))
    cells = (unpack_cells if in_map_form else unpivot_curve)(dated, keep, months)
    return drop_blank_cells(cells).select(
        SERIES,
        F.col("date").alias("curve_date"),
        "maturity_months",
        tenor_label_col(F.col("maturity_months")).alias("maturity_label"),
        F.col("yield_raw").try_cast("double").alias("yield_pct"),
        *_kept(bronze, keep),
    )
