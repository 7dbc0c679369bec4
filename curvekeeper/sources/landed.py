"""Landed CSV files: header gate, line splitting and header-bound cells.

A landed file arrives as one row of (path, modification_time, length, content): the
schema of Spark's ``binaryFile`` source, so the same code serves a batch listing and a
file stream. Spark's CSV reader binds cells by *position* against one schema, which
silently shifts values when files carry different headers. Here every line is bound to
its *own* file's header instead: lines are exploded with their position, the header
cells travel with them, and cells are paired up by position inside each row. Nothing
is collected; a file is one row, so the limit is that a single file fits in a task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curvekeeper.functions.parsing import csv_cells, strip_byte_order_marks, text_lines
from curvekeeper.functions.tenors import normalize_header_col, tenor_months_col

BOM_BYTES = "EFBBBF"
FIRST_LINE_LIMIT = 80
# Header names that are columns of bronze; all others are entries of its map.
ROW_NAMES = ("date", "series")
HEADER_FACTS = ("repeated", "value_names", "value_places")


def file_text(content: Column) -> Column:
    """File bytes read as UTF-8, leading byte-order marks removed.

    Bytes that are not UTF-8 become replacement characters, so one damaged file stops no load.
    """
    return strip_byte_order_marks(F.make_valid_utf8(content.cast("string")))


def _first_line(text: Column) -> Column:
    return F.regexp_extract(text, "^([^\r\n]*)", 1)


def header_verdicts(files: DataFrame) -> DataFrame:
    """One row per file: path, accepted, reason (``empty``/``bad_header``), first_line."""
    text = file_text(F.col("content"))
    first = _first_line(text)
    has_text = F.coalesce(text.rlike(r"\S"), F.lit(False))
    accepted = has_text & first.startswith("Date")
    return files.select(
        "path",
        accepted.alias("accepted"),
        F.when(~has_text, "empty").when(~accepted, "bad_header").alias("reason"),
        F.when(first != "", F.substring(first, 1, FIRST_LINE_LIMIT)).alias("first_line"),
    )


def accepted_files(files: DataFrame) -> DataFrame:
    """Files that pass the header gate, with their decoded text in ``_text``."""
    text = file_text(F.col("content"))
    accepted = F.coalesce(text.rlike(r"\S"), F.lit(False)) & _first_line(text).startswith("Date")
    return files.withColumn("_text", text).where(accepted)


def headers(files: DataFrame) -> DataFrame:
    """Accepted files with ``raw_headers`` (quotes removed), normalised ``columns`` and their
    ``months``, NULL where a column is not a maturity."""
    accepted = accepted_files(files)
    raw = csv_cells(_first_line(F.col("_text")))
    return accepted.select(
        "path",
        "modification_time",
        "_text",
        raw.alias("raw_headers"),
        F.transform(raw, normalize_header_col).alias("columns"),
    ).withColumn("months", F.transform("columns", tenor_months_col))


def header_cells(files: DataFrame) -> DataFrame:
    """One row per accepted file and header position (1-based)."""
    return headers(files).select(
        "path",
        "modification_time",
        F.posexplode("raw_headers").alias("_pos", "raw_header"),
        "columns",
    ).select(
        "path",
        "modification_time",
        (F.col("_pos") + 1).cast("int").alias("position"),
        "raw_header",
        F.col("columns")[F.col("_pos")].alias("column_name"),
    )


def data_lines(files: DataFrame) -> DataFrame:
    """One row per non-empty data line of every accepted file.

    Columns: path, modification_time, line_no (1-based, the header is line 1),
    columns (the file's normalised header) with their months, cells (the line's cells, quotes removed).
    What :func:`bronze_rows` needs to know of the header is worked out here, once for each file:
    whether names are ``repeated``, and the ``value_names`` besides date and series with their ``value_places``.
    """
    is_value = lambda name: ~name.isin(*ROW_NAMES)
    with_header = headers(files).withColumns(
        {
            "repeated": F.size(F.array_distinct("columns")) < F.size("columns"),
            "value_names": F.filter("columns", is_value),
            "value_places": F.filter(
                F.transform("columns", lambda name, i: F.when(is_value(name), i)), lambda place: place.isNotNull()
            ),
        }
    )
    lines = with_header.select(
        "path",
        "modification_time",
        "columns",
        "months",
        *HEADER_FACTS,
        F.posexplode(text_lines(F.col("_text"))).alias("_pos", "_line"),
    ).where((F.col("_pos") > 0) & (F.col("_line") != ""))
    return lines.select(
        "path",
        "modification_time",
        (F.col("_pos") + 1).cast("int").alias("line_no"),
        "columns",
        "months",
        *HEADER_FACTS,
        csv_cells(F.col("_line")).alias("cells"),
    )


def bound_cells(lines: DataFrame) -> Column:
    """Map of every header name to the line's cell below it, NULL where that is empty or absent.

    If several headers have the same normalised name, the first of their cells with text is taken.
    """
    names = F.array_distinct("columns")

    def first_with_text(name: Column) -> Column:
        return F.get(F.filter("cells", lambda cell, i: (F.get("columns", i) == name) & (cell != "")), F.lit(0))

    by_position = F.transform("columns", lambda name, i: F.nullif(F.get("cells", i), F.lit("")))
    return F.when(
        F.size(names) == F.size("columns"), F.map_from_arrays("columns", by_position)
    ).otherwise(F.map_from_arrays(names, F.transform(names, first_with_text)))


def unbound_cells() -> Column:
    """Cells that :func:`bound_cells` has no place for, in order: those beyond the header and those
    under a repeated header name."""

    def has_place(i: Column) -> Column:
        return F.coalesce(F.array_position("columns", F.get("columns", i)) == i + 1, F.lit(False))

    return F.filter("cells", lambda cell, i: ~has_place(i))


def cell_named(lines: DataFrame, name: str) -> Column:
    """The line's cell under header ``name`` of its own file, or NULL."""
    position = F.array_position("columns", name)
    return F.when(
        (position > 0) & (position <= F.size("cells")), F.element_at("cells", position.cast("int"))
    )


def surplus_cells(lines: DataFrame) -> Column:
    """Cells beyond the header width, in order; an empty array when there are none."""
    return F.when(
        F.size("cells") > F.size("columns"),
        F.slice("cells", F.size("columns") + 1, F.size("cells") - F.size("columns")),
    ).otherwise(F.array().cast("array<string>"))


def maturity_names(columns: Column) -> Column:
    """The names among ``columns`` that are maturities, in header order."""
    return F.filter(columns, lambda c: tenor_months_col(c).isNotNull())


def bronze_rows(lines: DataFrame) -> DataFrame:
    """Bronze rows in map form: lineage, date, series, cells map and what the map has no place for.

    ``surplus`` holds the cells beyond the header, NULL if there are none; ``rescued_cells`` has those
    under repeated header names as well. The map holds every normalised header except date and series; an empty cell is
    NULL, other text is kept verbatim. Because the map's schema never changes, a new
    header adds entries, not columns, and a stream over it never needs a restart.

    Few headers repeat a name. In all others a cell's place alone says where it belongs, so no names
    are compared for each line.
    """

    def text_at(place: Column) -> Column:
        return F.nullif(F.get("cells", place), F.lit(""))

    def row_value(name: str) -> Column:
        placed = text_at(F.array_position("columns", name).cast("int") - 1)
        return F.when(F.col("repeated"), bound_cells(lines)[name]).otherwise(placed).alias(name)

    surplus = F.transform(surplus_cells(lines), lambda cell: F.nullif(cell, F.lit("")))
    by_name = F.map_filter(bound_cells(lines), lambda name, cell: ~name.isin(*ROW_NAMES))
    by_place = F.map_from_arrays("value_names", F.transform("value_places", text_at))
    return lines.select(
        F.col("path").alias("_source_file"),
        F.col("modification_time").alias("_file_modified_at"),
        *[row_value(name) for name in ROW_NAMES],
        F.when(F.col("repeated"), by_name).otherwise(by_place).alias("cells"),
        (F.size("cells") > F.size("columns")).alias("has_rescued"),
        F.when(F.size(surplus) > 0, surplus).alias("surplus"),
        F.when(F.col("repeated"), unbound_cells()).otherwise(surplus_cells(lines)).alias("rescued_cells"),
    )
