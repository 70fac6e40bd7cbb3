"""From raw sales rows to dated, dimension-filled rows and leaf panels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandtree.functions.dates import month_start, parse_sale_day

# Raw sales column behind each hierarchy dimension.
SALES_DIMENSIONS = {
    "region": "dealer_region",
    "company": "company",
    "body_style": "body_style",
    "model": "model",
    "color": "color",
}

# Value that stands in for a missing dimension, so that no sale moves to
# another node or disappears when ids are built.
MISSING_MEMBER = "ALL"


def with_sale_day(sales: DataFrame, date_col: str = "sale_date", out: str = "sale_day") -> DataFrame:
    """Add the parsed sale day; every input row is kept."""
    return sales.withColumn(out, parse_sale_day(date_col))


def dimension_rows(sales: DataFrame, dims: Sequence[str], *more: Column | str) -> DataFrame:
    """The hierarchy dimensions of every sale (null read as ``ALL``) and the columns ``more``."""
    return sales.select(*[F.coalesce(F.col(SALES_DIMENSIONS[d]), F.lit(MISSING_MEMBER)).alias(d) for d in dims], *more)


def dated_units(sales: DataFrame, dims: Sequence[str], grain: str = "month",
                date_col: str = "sale_date") -> DataFrame:
    """One row per dated sale: the hierarchy dimensions (null read as ``ALL``) and ``ds``.

    Rows whose sale date does not parse are left out.  ``grain`` is ``month``
    (``ds`` is the month's first day) or ``day``.
    """
    day = parse_sale_day(date_col)
    ds = month_start(day) if grain == "month" else day
    return dimension_rows(sales, dims, ds.alias("ds")).where(F.col("ds").isNotNull())


def leaf_panel(sales: DataFrame, dims: Sequence[str], grain: str = "month",
               date_col: str = "sale_date") -> DataFrame:
    """Units per leaf (all ``dims``) and period: ``dims..., ds, y``.

    This is the pre-aggregation every hierarchy starts from; it shrinks the
    sales rows to at most leaves x periods before any level is expanded.
    Undated rows are counted into a null period first and that group is
    dropped after the count: a filter before the count would be evaluated
    as a second copy of the date parser, the costliest expression of the
    scan.
    """
    day = parse_sale_day(date_col)
    ds = month_start(day) if grain == "month" else day
    counted = (dimension_rows(sales, dims, ds.alias("ds")).groupBy(*dims, "ds")
               .agg(F.count(F.lit(1)).alias("y"), F.bool_or(F.col("ds").isNotNull()).alias("_dated")))
    return counted.where("_dated").drop("_dated")


def latest_sales(sales: DataFrame, values: Sequence[str]) -> DataFrame:
    """One row per ``sale_id`` with its ``values`` as last delivered.

    Of rows loaded at the same time, the first by ``values`` counts (nulls
    last), so the order of the input does not matter.
    """
    order = F.struct((-F.unix_micros("loaded_at")).alias("_age"),
                     *[c for v in values for c in (F.col(v).isNull().alias(f"_no_{v}"), F.col(v))])
    return sales.groupBy("sale_id").agg(F.min(order).alias("_row")).select("sale_id", *[f"_row.{v}" for v in values])


def common_spellings(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``name, spelling, common``: for values of ``columns`` that differ only in letter case and outer spaces.

    ``common`` is the spelling on most ``rows`` (the smallest if several);
    only spellings that differ from it are listed.
    """
    values = F.array(*[F.struct(F.lit(c).alias("name"), F.trim(c).alias("spelling")) for c in columns])
    counted = (rows.select(F.inline(values)).where(F.col("spelling").isNotNull())
               .groupBy("name", "spelling").agg(F.count(F.lit(1)).alias("n")))
    spellings = (counted.groupBy("name", F.lower("spelling").alias("_lower"))
                 .agg(F.min(F.struct(-F.col("n"), F.col("spelling"))).getField("spelling").alias("common"),
                      F.collect_list("spelling").alias("_all")))
    return spellings.select("name", F.explode("_all").alias("spelling"), "common").where("spelling != common")


def with_common_spellings(rows: DataFrame, spellings: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``rows`` with the outer spaces of ``columns`` removed and the :func:`common_spellings` in place."""
    for c in columns:
        other = spellings.where(F.col("name") == c).select(F.col("spelling").alias(c), F.col("common").alias("_common"))
        rows = (rows.withColumn(c, F.trim(c)).join(other, c, "left")
                .withColumn(c, F.coalesce("_common", c)).drop("_common"))
    return rows


def sort_panel(panel: DataFrame, keys=("level", "unique_id")) -> DataFrame:
    """A panel in series then period order, for output."""
    return panel.orderBy(*keys, "ds")
