"""Parsing of the sale date text that dealer feeds deliver in mixed formats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted sale date layouts, in the order they are tried; the first that
# gives a real calendar date wins.  Shapes are checked first so that Spark's
# lenient field widths (for example a three-digit day) are rejected.
ISO_SHAPE = r"^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?$"
SLASH_SHAPE = r"^\d{1,2}/\d{1,2}/\d{4}$"
DASH_SHAPE = r"^\d{1,2}-\d{1,2}-\d{4}$"
SALE_DATE_PATTERNS = ("yyyy-MM-dd", "yyyy-MM-dd HH:mm:ss", "d/M/yyyy", "d-M-yyyy", "M/d/yyyy")


def parse_sale_day(col: str | Column) -> Column:
    """Day of sale from mixed-format text; null when no pattern gives a real date.

    Outer spaces are removed first.  ISO dates (optionally with a time of day)
    are tried first, then day-first and finally month-first slash dates, so an
    ambiguous ``3/2/2022`` reads as 3 February.  The shapes are mutually
    exclusive, so each row runs only the checks up to its own shape.
    """
    text = F.trim(F.col(col) if isinstance(col, str) else col)
    iso = F.when(F.length(text) == 10, F.try_to_date(text, "yyyy-MM-dd")).otherwise(
        F.to_date(F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss"))))
    slash = F.coalesce(F.try_to_date(text, "d/M/yyyy"), F.try_to_date(text, "M/d/yyyy"))
    return (F.when(text.rlike(ISO_SHAPE), iso)
            .when(text.rlike(SLASH_SHAPE), slash)
            .when(text.rlike(DASH_SHAPE), F.try_to_date(text, "d-M-yyyy")))


def month_start(col: str | Column) -> Column:
    """First day of the month of a date column."""
    return F.trunc(F.col(col) if isinstance(col, str) else col, "month")
