"""Sales analytics behind the dashboard: KPIs, shares, top sellers, price
distributions, drill-down members and anomalies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandtree.functions.dates import month_start, parse_sale_day
from demandtree.operators.forecast import materialize
from demandtree.operators.quantiles import exact_quantiles


def sales_kpis(sales: DataFrame, member: str = "dealer_region") -> DataFrame:
    """``units, revenue, avg_price, top_member`` over all rows, from one pass.

    The average is over non-null prices, half-even to cents; ``top_member`` is
    the most frequent non-null value of ``member``, ties to the smallest.
    """
    by_member = sales.groupBy(member).agg(F.count(F.lit(1)).alias("units"), F.sum("price").alias("revenue"),
                                          F.count("price").alias("_priced"))
    most = F.min(F.when(F.col(member).isNotNull(), F.struct(-F.col("units"), F.col(member).alias("_member"))))
    revenue, priced = F.sum("revenue"), F.sum("_priced")
    return by_member.agg(F.coalesce(F.sum("units"), F.lit(0)).alias("units"), revenue.cast("decimal(22,2)").alias("revenue"),
                         F.bround(F.try_divide(revenue.cast("decimal(22,2)"), priced), 2).cast("decimal(22,2)").alias("avg_price"),
                         most.getField("_member").alias("top_member"))


def sales_share(sales: DataFrame, column: str = "dealer_region", out: str = "region") -> DataFrame:
    """Units and share of all units per non-null value, largest first."""
    counts = sales.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("units"))
    # The window runs over the aggregated members only (one row per member).
    share = F.col("units") / F.sum("units").over(Window.partitionBy())
    return (counts.select(F.col(column).alias(out), "units", share.alias("share"))
            .orderBy(F.desc("units"), F.asc(out)))


def top_by_revenue(sales: DataFrame, column: str = "company", k: int = 10) -> DataFrame:
    """``revenue_rank, column, revenue``: the ``k`` largest summed prices, ties by value."""
    revenue = (sales.where(F.col(column).isNotNull()).groupBy(column)
               .agg(F.coalesce(F.sum("price"), F.lit(0).cast("decimal(22,2)")).cast("decimal(22,2)").alias("revenue")))
    top = revenue.orderBy(F.desc("revenue"), F.asc(column)).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("revenue"), F.asc(column)))
    return top.select(rank.cast("int").alias("revenue_rank"), column, "revenue")


def keep_top_members(sales: DataFrame, column: str = "company", k: int = 10) -> DataFrame:
    """Rows of ``sales`` whose ``column`` is among the top ``k`` by revenue.

    The limit tells the planner the list's size, so a short one is broadcast.
    """
    top = top_by_revenue(sales, column, k).select(column)
    return sales.join(top, column, "left_semi").select(*sales.columns)


def revenue_rollup(sales: DataFrame, path: Sequence[str] = ("dealer_region", "company", "body_style"),
                   names: Sequence[str] = ("region", "company", "body_style")) -> DataFrame:
    """Revenue and price-weighted mean price at every node of a drill path (no grand total)."""
    path = list(path)
    rows = sales.where(F.col("price").isNotNull())
    for c in path:
        rows = rows.where(F.col(c).isNotNull())
    agg = rows.rollup(*path).agg(F.sum("price").alias("revenue"),
                                 F.sum(F.col("price") * F.col("price")).alias("_sq"),
                                 F.grouping_id().alias("_gid"))
    n = len(path)
    level = None
    for depth in range(1, n + 1):
        gid = (1 << (n - depth)) - 1
        name = "/".join(names[:depth])
        level = F.when(F.col("_gid") == gid, name) if level is None else level.when(F.col("_gid") == gid, name)
    weighted = F.try_divide(F.col("_sq").cast("double"), F.col("revenue").cast("double"))
    return (agg.where(F.col("_gid") < (1 << n) - 1)
            .select(level.alias("level"), *[F.col(c).alias(nm) for c, nm in zip(path, names)],
                    F.col("revenue").cast("decimal(22,2)").alias("revenue"), weighted.alias("weighted_price")))


def value_counts(sales: DataFrame, group: str = "company", value: str = "price") -> DataFrame:
    """``group, value, n``: how often each value occurs, computed once for all readers."""
    return materialize(sales.groupBy(group, value).agg(F.count(F.lit(1)).alias("n")))


def box_stats(counts: DataFrame, group: str = "company", value: str = "price") -> DataFrame:
    """Box-plot statistics per group of :func:`value_counts`: quartiles, whiskers and outlier count.

    Quartiles are exact (linear interpolation); whiskers are the most extreme
    values within 1.5 IQR of the box.
    """
    quart = exact_quantiles(counts, group, value, (0.25, 0.5, 0.75), ("q1", "median", "q3"), count="n")
    iqr = F.col("q3") - F.col("q1")
    fences = quart.select(group, "q1", "median", "q3", (F.col("q1") - 1.5 * iqr).alias("_lo"),
                          (F.col("q3") + 1.5 * iqr).alias("_hi"))
    v = F.col(value).cast("double")
    inside_lo, inside_hi = v >= F.col("_lo"), v <= F.col("_hi")
    return (counts.where(F.col(value).isNotNull()).join(fences, group)
            .groupBy(group, "q1", "median", "q3")
            .agg(F.min(F.when(inside_lo, F.col(value))).alias("lower_whisker"),
                 F.max(F.when(inside_hi, F.col(value))).alias("upper_whisker"),
                 F.sum(F.when(inside_lo & inside_hi, 0).otherwise(F.col("n"))).alias("n_outliers")))


def approx_quartiles(sales: DataFrame, group: str = "company", value: str = "price",
                     accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles per group from mergeable sketches (partial aggregation, no skew)."""
    rows = sales.where(F.col(group).isNotNull() & F.col(value).isNotNull())
    q = F.percentile_approx(value, [0.25, 0.5, 0.75], accuracy)
    return rows.groupBy(group).agg(F.count(F.lit(1)).alias("n_prices"), q.alias("_q")).select(
        group, "n_prices", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"))


def drilldown_members(sales: DataFrame, path: Sequence[str] = ("dealer_region", "company", "model", "color"),
                      names: Sequence[str] = ("region", "company", "model", "color")) -> DataFrame:
    """Distinct prefixes of a drill path, for the selectors: one row per level and member.

    A prefix is listed only where all of its values are non-null.  Rows come
    ordered by level depth, then by the values.
    """
    path, names = list(path), list(names)
    combos = sales.select(*[F.col(c).alias(nm) for c, nm in zip(path, names)]).distinct()
    structs = []
    for depth in range(1, len(names) + 1):
        used = names[:depth]
        cond = F.lit(True)
        for c in used:
            cond = cond & F.col(c).isNotNull()
        structs.append(F.when(cond, F.struct(F.lit(depth).alias("_depth"), F.lit("/".join(used)).alias("level"),
                                             *[(F.col(c) if c in used else F.lit(None).cast("string")).alias(c)
                                               for c in names])))
    members = (combos.select(F.explode(F.array(*structs)).alias("_m")).where(F.col("_m").isNotNull())
               .select("_m.*").distinct())
    return members.orderBy("_depth", *names).select("level", *names)


def monthly_units(sales: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Rows per sale month (dated rows only), optionally per ``by`` columns."""
    ds = month_start(parse_sale_day("sale_date"))
    # The undated group is dropped after counting, so the parser runs once per row.
    counted = (sales.select(*by, ds.alias("ds")).groupBy(*by, "ds")
               .agg(F.count(F.lit(1)).alias("y"), F.bool_or(F.col("ds").isNotNull()).alias("_dated")))
    return counted.where("_dated").drop("_dated")


def zscore_anomalies(panel: DataFrame, by: Sequence[str] = (), threshold: float = 1.8) -> DataFrame:
    """Months whose ``y`` lies more than ``threshold`` sample deviations from the mean.

    Scores are computed within each ``by`` group (or over all months); groups
    with fewer than two months or no spread give no rows.
    """
    w = Window.partitionBy(*by) if by else Window.partitionBy()
    z = F.try_divide(F.col("y") - F.avg("y").over(w), F.stddev_samp("y").over(w))
    scored = panel.withColumn("z_score", z)
    return (scored.where(F.abs(F.col("z_score")) > threshold)
            .withColumn("status", F.when(F.col("z_score") > 0, "Spike").otherwise("Dip"))
            .select(*by, "ds", "y", "z_score", "status"))
