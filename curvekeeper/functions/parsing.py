"""Typing raw text: strict dates, yields, CSV lines and run-log JSON paths.

Everything here is a Column expression, so it runs inside whole-stage code generation
and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from curvekeeper.functions.tenors import BYTE_ORDER_MARK

# Curve dates are delivered as month/day/year with two-digit month and day.
CURVE_DATE_FORMAT = "MM/dd/yyyy"
CURVE_DATE_SHAPE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"

# A comma outside double quotes: the number of quotes after it is even.
CSV_SEPARATOR = ',(?=(?:[^"]*"[^"]*")*[^"]*$)'

MICROS_PER_DAY = 86_400_000_000


def strict_curve_date(text: Column) -> Column:
    """``MM/dd/yyyy`` text as a date; anything else (``3/6/2025``, ``02/30/2025``) is NULL."""
    return F.when(text.rlike(CURVE_DATE_SHAPE), F.try_to_date(text, CURVE_DATE_FORMAT))


def yield_value(text: Column) -> Column:
    """Trimmed text as a double: ``1e1`` is 10.0, ``NaN`` is NaN, ``N/A`` or ``4.5.1`` NULL."""
    return F.trim(text).try_cast("double")


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def whole_seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in whole seconds, rounded down."""
    return F.floor((F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000)).cast("bigint")


# ---------------------------------------------------------------- landed file text


def strip_byte_order_marks(text: Column) -> Column:
    """Remove every leading byte-order mark."""
    return F.regexp_replace(text, f"^{BYTE_ORDER_MARK}+", "")


def text_lines(text: Column) -> Column:
    """Split text on CRLF or LF into an array of lines (empty lines kept)."""
    return F.split(text, "\r?\n")


def csv_cells(line: Column) -> Column:
    """Split one CSV line into cells, honouring double quotes.

    Quotes around a cell are removed and doubled quotes inside it become one; other
    text, spaces included, is kept verbatim. Most lines have no quote and are cut at every comma.
    """
    quoted = F.transform(
        F.split(line, CSV_SEPARATOR),
        lambda cell: F.when(
            cell.rlike('^".*"$') & (F.length(cell) >= 2),
            F.regexp_replace(F.substring(cell, 2, F.length(cell) - 2), '""', '"'),
        ).otherwise(cell),
    )
    return F.when(line.contains('"'), quoted).otherwise(F.split(line, ","))


# ---------------------------------------------------------------- run-log JSON


def valid_json_or_null(details: Column) -> Column:
    """The payload if it parses as JSON, else NULL, so every path of a broken payload is NULL.

    ``get_json_object`` alone can still pull a field out of the intact front part of a
    truncated document; guarding the text first rules that out.
    """
    return F.when(F.try_parse_json(details).isNotNull(), details)


def is_json_object(details: Column) -> Column:
    """True when the text is one complete, valid JSON object."""
    parsed = F.try_parse_json(details)
    return parsed.isNotNull() & (F.schema_of_variant(parsed).startswith("OBJECT"))
