"""Hierarchies of monthly series.

A hierarchy is a list of levels, each a tuple of dimensions.  The forecast
hierarchy crosses region with make (a grouped hierarchy: a region/make node
has two parents), so it cannot be one ``rollup``; every level is one grouping
set over the pre-aggregated leaf panel, which Spark plans as a single
``Expand`` + ``HashAggregate`` after one scan of the sales.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandtree.functions.ids import labelled_id, positional_id
from demandtree.operators.prepare import leaf_panel


@dataclass(frozen=True)
class Level:
    """One level of a hierarchy: its dimensions in id order."""

    dims: tuple[str, ...]

    @property
    def name(self) -> str:
        return "/".join(self.dims)


# Dimensions and levels of the forecast hierarchy (positional ids).
FORECAST_DIMS = ("region", "company", "model", "color")
FORECAST_LEVELS = (
    Level(("region",)),
    Level(("company",)),
    Level(("region", "company")),
    Level(("region", "company", "model")),
    Level(("region", "company", "model", "color")),
)

# Dimensions and levels of the nine-level monthly panel (labelled ids).
PANEL_DIMS = ("region", "company", "body_style", "model", "color")
PANEL_LEVELS = (
    Level(("region",)),
    Level(("company",)),
    Level(("body_style",)),
    Level(("model",)),
    Level(("color",)),
    Level(("region", "company")),
    Level(("region", "company", "body_style")),
    Level(("region", "company", "body_style", "model")),
    Level(("region", "company", "body_style", "model", "color")),
)

# Label written before each dimension value in a labelled id.
DIMENSION_LABELS = {
    "region": "Region",
    "company": "Company",
    "body_style": "BodyStyle",
    "model": "Model",
    "color": "Color",
}


def leaf_level(levels: Sequence[Level]) -> Level:
    """The longest level, whose nodes are the leaves."""
    return max(levels, key=lambda lv: len(lv.dims))


def _by_level(level_col: Column, levels: Sequence[Level], make) -> Column:
    expr = None
    for lv in levels:
        value = make(lv)
        expr = F.when(level_col == lv.name, value) if expr is None else expr.when(level_col == lv.name, value)
    return expr


def node_id(levels: Sequence[Level], labelled: bool = False, level_col: str = "level") -> Column:
    """Id of the node on each row, from its level and dimension columns."""
    if labelled:
        return _by_level(F.col(level_col), levels,
                         lambda lv: labelled_id([(DIMENSION_LABELS[d], F.col(d)) for d in lv.dims]))
    return _by_level(F.col(level_col), levels, lambda lv: positional_id([F.col(d) for d in lv.dims]))


def expand_levels(leaves: DataFrame, levels: Sequence[Level], dims: Sequence[str],
                  keys: Sequence[str] = ("ds",), measure: str = "y") -> DataFrame:
    """Sum a leaf panel into every level with one grouping-sets aggregate.

    Returns ``level, *dims, *keys, measure``; dimensions outside a row's level
    are null.  ``keys`` (such as the month) are grouped at every level.
    """
    keys = list(keys)
    cols = list(dims) + keys
    sets = [[*lv.dims, *keys] for lv in levels]
    agg = leaves.groupingSets(sets, *cols).agg(F.sum(measure).alias(measure), F.grouping_id().alias("_gid"))
    n = len(cols)
    level = None
    for lv in levels:
        gid = sum(1 << (n - 1 - i) for i, c in enumerate(cols) if c not in lv.dims and c not in keys)
        level = F.when(F.col("_gid") == gid, F.lit(lv.name)) if level is None else level.when(
            F.col("_gid") == gid, F.lit(lv.name))
    return agg.select(level.alias("level"), *dims, *keys, measure)


def hierarchy_panel(sales: DataFrame, levels: Sequence[Level] = FORECAST_LEVELS,
                    dims: Sequence[str] = FORECAST_DIMS, labelled: bool = False,
                    grain: str = "month") -> DataFrame:
    """Units for every node of every level and period, with node ids.

    ``level, unique_id, *dims, ds, y``: one row per level, node and period with
    units.  Sales are counted per leaf first, then summed up the levels.
    """
    return node_panel(leaf_panel(sales, dims, grain), levels, dims, labelled)


def node_panel(leaves: DataFrame, levels: Sequence[Level] = FORECAST_LEVELS, dims: Sequence[str] = FORECAST_DIMS,
               labelled: bool = False) -> DataFrame:
    """:func:`hierarchy_panel` of leaves already counted (``*dims, ds, y``)."""
    panel = expand_levels(leaves, levels, dims)
    return panel.select("level", node_id(levels, labelled).alias("unique_id"), *dims, "ds", "y")


def distinct_leaves(sales: DataFrame, dims: Sequence[str] = FORECAST_DIMS) -> DataFrame:
    """Distinct dated leaves of the sales (dimension values, null read as ``ALL``)."""
    return leaf_panel(sales, dims).select(*dims).distinct()


def ancestors(leaves: DataFrame, levels: Sequence[Level], dims: Sequence[str], labelled: bool = False,
              keep: Sequence[str] = ()) -> DataFrame:
    """One row per leaf row and level: the leaf's ancestor at that level.

    ``level, unique_id`` name the ancestor; the leaf's own columns in ``keep``
    are carried along.  This is the summing matrix as an edge list: nodes x
    leaves is never materialised, only leaves x levels.
    """
    def ident(lv: Level) -> Column:
        if labelled:
            return labelled_id([(DIMENSION_LABELS[d], F.col(d)) for d in lv.dims])
        return positional_id([F.col(d) for d in lv.dims])

    edges = F.explode(F.array(*[F.struct(F.lit(lv.name).alias("level"), ident(lv).alias("unique_id"))
                                for lv in levels]))
    return leaves.select(*keep, edges.alias("_e")).select(
        F.col("_e.level").alias("level"), F.col("_e.unique_id").alias("unique_id"), *keep)


def summing_edges(sales: DataFrame, levels: Sequence[Level] = FORECAST_LEVELS,
                  dims: Sequence[str] = FORECAST_DIMS) -> DataFrame:
    """Which leaf series add up into each node: ``level, unique_id, leaf_id``."""
    leaves = distinct_leaves(sales, dims).withColumn(
        "leaf_id", positional_id([F.col(d) for d in leaf_level(levels).dims]))
    return ancestors(leaves, levels, dims, keep=["leaf_id"]).select("level", "unique_id", "leaf_id")


def level_tags(sales: DataFrame, levels: Sequence[Level] = FORECAST_LEVELS,
               dims: Sequence[str] = FORECAST_DIMS) -> DataFrame:
    """Which series belong to which level: distinct ``level, unique_id``."""
    leaves = distinct_leaves(sales, dims)
    return ancestors(leaves, levels, dims).select("level", "unique_id").distinct()


def periods_per_series(panel: DataFrame) -> DataFrame:
    """Number of periods with units for each ``(level, unique_id)``.

    A hierarchy panel has one row per series and period, so counting rows
    counts distinct periods without a distinct aggregation.
    """
    return panel.groupBy("level", "unique_id").agg(F.count(F.lit(1)).alias("n_periods"))


def drop_sparse_series(panel: DataFrame, min_periods: int = 12) -> DataFrame:
    """Keep series with units in at least ``min_periods`` distinct periods.

    Each level is judged on its own; the count is a window over the series,
    so the panel is shuffled once by series and not joined back to itself.
    """
    w = Window.partitionBy("level", "unique_id")
    return (panel.withColumn("_n", F.count(F.lit(1)).over(w))
            .where(F.col("_n") >= min_periods).drop("_n"))


def has_all_labels(id_col: str | Column, labels: Sequence[str]) -> Column:
    """True when a labelled id names every one of ``labels`` as a label part."""
    parts = F.split(F.col(id_col) if isinstance(id_col, str) else id_col, "/", -1)
    label_parts = F.filter(parts, lambda _x, i: i % 2 == 0)
    return F.forall(F.array(*[F.lit(lb) for lb in labels]), lambda lb: F.array_contains(label_parts, lb))
