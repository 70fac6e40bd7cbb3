"""Bottom-up reconciliation: every node gets the sum of its leaves' base forecasts.

The summing matrix is never built.  Leaf forecast rows are expanded once per
ancestor key and summed, so the work is leaves x levels rather than nodes x
leaves, and the sums are joined back to the node rows on their key.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandtree.functions.ids import positional_id
from demandtree.operators.forecast import materialize
from demandtree.operators.hierarchy import FORECAST_DIMS, FORECAST_LEVELS, Level, ancestors, leaf_level

LEAF_LEVEL = leaf_level(FORECAST_LEVELS).name

_log = logging.getLogger(__name__)

def _mask(dims: Sequence[str]) -> Column:
    """Bit mask of a row's non-null dimensions (first dimension = highest bit)."""
    n = len(dims)
    return sum((F.when(F.col(d).isNotNull(), 1 << (n - 1 - i)).otherwise(0) for i, d in enumerate(dims)),
               F.lit(0))


def _mask_dims(mask: int, dims: Sequence[str]) -> list[str]:
    n = len(dims)
    return [d for i, d in enumerate(dims) if mask & (1 << (n - 1 - i))]


def node_masks(nodes: DataFrame, dims: Sequence[str] = FORECAST_DIMS) -> list[int]:
    """Distinct masks of non-null dimensions among ``nodes`` (at most ``2 ** len(dims)`` values)."""
    return sorted(r[0] for r in nodes.select(_mask(dims)).distinct().limit(2 ** len(dims)).collect())


def matching_sums(nodes: DataFrame, leaves: DataFrame, dims: Sequence[str] = FORECAST_DIMS,
                  on: Sequence[str] = (), by: Sequence[str] = (), value: str | Sequence[str] = "y",
                  out: str | Sequence[str] = "total", how: str = "left") -> DataFrame:
    """Attach to each node row the sum of ``value`` over leaf rows whose dimensions
    equal each of the node's non-null dimensions.

    Several ``value`` columns get as many ``out`` columns.  ``on`` columns must also be equal between node and leaf; ``by`` columns of
    the leaves are kept apart, giving one result row per node and ``by`` value
    (with ``how="inner"`` only combinations that have leaves appear).  Leaves
    are expanded once per mask present among the nodes and pre-aggregated, so
    the join sees one row per ancestor key rather than one per leaf.
    """
    on, by = list(on), list(by)
    values, outs = ([c] if isinstance(c, str) else list(c) for c in (value, out))
    masks = node_masks(nodes, dims)
    tagged = nodes.withColumn("_mask", _mask(dims))
    if not masks:
        return tagged.select(*nodes.columns, *[F.lit(None).cast("double").alias(o) for o in outs])
    branches = []
    for m in masks:
        used = _mask_dims(m, dims)
        cond = F.lit(True)
        for d in used:
            cond = cond & F.col(d).isNotNull()
        branches.append(F.when(cond, F.struct(F.lit(m).alias("_mask"),
                                              *[(F.col(d) if d in used else F.lit(None).cast("string")).alias(d)
                                                for d in dims])))
    expanded = (leaves.select(*on, *by, *values, F.explode(F.array(*branches)).alias("_k"))
                .where(F.col("_k").isNotNull())
                .select(*on, *by, *values, "_k.*"))
    keyed = [*on, "_mask", *dims]
    sums = (expanded.groupBy(*keyed, *by).agg(*[F.sum(v).alias(o) for v, o in zip(values, outs)])
            .select(*[F.col(c).alias(f"_s_{c}") for c in keyed], *by, *outs))
    cond = [F.col(k) == F.col(f"_s_{k}") for k in [*on, "_mask"]]
    cond += [F.col(d).eqNullSafe(F.col(f"_s_{d}")) for d in dims]
    joined = tagged.join(sums, cond, how)
    return joined.select(*nodes.columns, *by, *outs)


def leaf_sums_by_node(forecasts: DataFrame, dims: Sequence[str] = FORECAST_DIMS, leaf: str = LEAF_LEVEL,
                      keys: Sequence[str] = ("run_id", "ds"), value: str = "yhat",
                      out: str = "reconciled", rows: DataFrame | None = None) -> DataFrame:
    """Add ``out``: a leaf row's own ``value``; for any other row, the sum of the
    non-null ``value`` of leaf rows with the same ``keys`` whose dimensions equal
    each of the row's non-null dimensions (null when there are none).

    Rows are matched on their non-null dimensions, not on the level name, so a
    node with missing dimension values is still summed over exactly the leaves
    it names.  ``rows`` are the rows to add it to, by default ``forecasts``.
    """
    rows = forecasts if rows is None else rows
    is_leaf = F.col("level") == leaf
    leaves = forecasts.where(is_leaf & F.col(value).isNotNull()).select(*keys, *dims, value)
    nodes = rows.where(~is_leaf)
    summed = matching_sums(nodes, leaves, dims, on=keys, value=value, out=out)
    return summed.unionByName(rows.where(is_leaf).withColumn(out, F.col(value)))


def leaf_sums_on(forecasts: DataFrame, node_level: str, on: Sequence[str], leaf: str = LEAF_LEVEL,
                 keys: Sequence[str] = ("run_id", "ds"), value: str = "yhat",
                 out: str = "reconciled") -> DataFrame:
    """Rows of ``node_level`` with ``out``: the sum of the non-null ``value`` of
    leaf rows with the same ``keys`` and equal ``on`` dimensions (a null
    dimension matches nothing)."""
    keys = list(keys)
    sums = (forecasts.where((F.col("level") == leaf) & F.col(value).isNotNull())
            .groupBy(*keys, *on).agg(F.sum(value).alias(out)))
    nodes = forecasts.where(F.col("level") == node_level)
    return nodes.join(sums, [*keys, *on], "left")


def reconcile_bottom_up(forecasts: DataFrame, levels: Sequence[Level] = FORECAST_LEVELS,
                        dims: Sequence[str] = FORECAST_DIMS, keys: Sequence[str] = ("ds",),
                        value: str = "yhat", out: str = "yhat_reconciled") -> DataFrame:
    """Bottom-up reconciliation of a fresh forecast ``level, unique_id, *dims, *keys, value``.

    Each leaf forecast row is expanded to its ancestors (one row per level) and
    summed per node; the sums join back to the base rows by ``level, unique_id``.
    """
    keys = list(keys)
    leaf = leaf_level(levels).name
    leaves = forecasts.where(F.col("level") == leaf).select(*dims, *keys, value)
    sums = (ancestors(leaves, levels, dims, keep=[*keys, value])
            .groupBy("level", "unique_id", *keys).agg(F.sum(value).alias(out)))
    return forecasts.join(sums, ["level", "unique_id", *keys], "left")


def mintrace_wls(base: DataFrame, weights: DataFrame, levels: Sequence[Level] = FORECAST_LEVELS,
                 dims: Sequence[str] = FORECAST_DIMS, max_iter: int = 500, rel_tol: float = 1e-10,
                 zero_variance: float = 0.05, checkpoint_every: int = 1,
                 out: str = "yhat_mintrace") -> DataFrame:
    """Minimum-trace reconciliation with a diagonal error covariance (WLS form).

    ``base``: ``level, unique_id, *dims, ds, yhat``; ``weights``: ``level,
    unique_id, variance`` (in-sample error variance per node; ``zero_variance``
    stands in for zero).  The reconciled leaves solve
    ``(S' V^-1 S) b = S' V^-1 yhat`` for every month by conjugate gradients
    with a Jacobi preconditioner.  Each product with ``S' V^-1 S`` is two
    joins over the leaf-to-ancestor edges; the per-month scalars are partial
    aggregations broadcast back to the rows.  Every iteration is one Spark
    action, and the lineage is cut with a reliable checkpoint every
    ``checkpoint_every`` iterations (each iteration reads the previous state
    twice, so an uncut plan doubles in size per iteration).  Iteration stops when
    every month's squared residual has fallen by ``rel_tol``.  Nodes get the
    sum of their reconciled leaves.
    """
    leaf = leaf_level(levels).name
    leaves = base.where(F.col("level") == leaf).select(*dims).distinct()
    leaves = leaves.withColumn("leaf_id", positional_id([F.col(d) for d in dims]))
    edges = materialize(ancestors(leaves, levels, dims, keep=["leaf_id"]))
    # One weight per node, read by every iteration: computed once.
    lam = materialize(weights.select("level", "unique_id",
                                     (1.0 / F.when(F.col("variance") > 0, F.col("variance")).otherwise(zero_variance)).alias("lam")))
    node_y = base.select("level", "unique_id", "ds", F.coalesce(F.col("yhat"), F.lit(0.0)).alias("yhat"))
    # Jacobi preconditioner: the diagonal of S' V^-1 S, one value per leaf.
    diag = (edges.join(lam, ["level", "unique_id"]).groupBy("leaf_id").agg(F.sum("lam").alias("dinv"))
            .select("leaf_id", (1.0 / F.col("dinv")).alias("dinv")))

    def apply_a(x: DataFrame) -> DataFrame:
        sums = (edges.join(x, "leaf_id").groupBy("level", "unique_id", "ds").agg(F.sum("v").alias("s"))
                .join(lam, ["level", "unique_id"])
                .select("level", "unique_id", "ds", (F.col("s") * F.col("lam")).alias("w")))
        return edges.join(sums, ["level", "unique_id"]).groupBy("leaf_id", "ds").agg(F.sum("w").alias("ap"))

    rhs = (edges.join(node_y.join(lam, ["level", "unique_id"]), ["level", "unique_id"])
           .groupBy("leaf_id", "ds").agg(F.sum(F.col("yhat") * F.col("lam")).alias("r")))

    def per_month(df: DataFrame, **sums: Column) -> DataFrame:
        # Per-month scalars: a partial aggregation with one row per forecast
        # month, broadcast back to the leaf rows (bounded by the horizon).
        return F.broadcast(df.groupBy("ds").agg(*[F.sum(c).alias(n) for n, c in sums.items()]))

    start = rhs.join(diag, "leaf_id").select("leaf_id", "ds", "dinv", F.lit(0.0).alias("x"), "r",
                                             (F.col("r") * F.col("dinv")).alias("p"))
    start = start.join(per_month(start, rz=F.col("r") * F.col("p"), rr=F.col("r") * F.col("r")), "ds")
    state = materialize(start)
    start_rr = {r["ds"]: r["rr"] for r in state.groupBy("ds").agg(F.max("rr").alias("rr")).collect()}
    held = None
    for it in range(1, max_iter + 1):
        ap = apply_a(state.select("leaf_id", "ds", F.col("p").alias("v")))
        joined = state.join(ap, ["leaf_id", "ds"], "left").fillna(0.0, ["ap"])
        joined = joined.join(per_month(joined, pap=F.col("p") * F.col("ap")), "ds")
        alpha = F.when(F.col("pap") > 0, F.col("rz") / F.col("pap")).otherwise(0.0)
        moved = joined.select("leaf_id", "ds", "dinv", "p", "rz", (F.col("x") + alpha * F.col("p")).alias("x"),
                              (F.col("r") - alpha * F.col("ap")).alias("r"))
        moved = moved.join(per_month(moved, rz_new=F.col("r") * F.col("r") * F.col("dinv"),
                                     rr=F.col("r") * F.col("r")), "ds")
        beta = F.when(F.col("rz") > 0, F.col("rz_new") / F.col("rz")).otherwise(0.0)
        nxt = moved.select("leaf_id", "ds", "dinv", "x", "r", (F.col("r") * F.col("dinv") + beta * F.col("p")).alias("p"),
                           F.col("rz_new").alias("rz"), "rr")
        if it % checkpoint_every == 0:
            nxt = materialize(nxt)
        else:
            nxt = nxt.persist()
        residuals = nxt.groupBy("ds").agg(F.max("rr").alias("rr")).collect()
        if held is not None:
            held.unpersist()
        held = nxt if it % checkpoint_every else None
        state = nxt
        worst = max(((r["rr"] or 0.0) / max(start_rr.get(r["ds"]) or 0.0, 1e-300) for r in residuals), default=0.0)
        _log.info("minimum-trace iteration %d: worst relative squared residual %.3g", it, worst)
        if worst <= rel_tol:
            break
    else:
        raise RuntimeError(f"minimum trace did not converge in {max_iter} iterations")
    solved = materialize(state.select("leaf_id", "ds", F.col("x").alias("v")))
    if held is not None:
        held.unpersist()
    nodes = edges.join(solved, "leaf_id").groupBy("level", "unique_id", "ds").agg(F.sum("v").alias(out))
    return base.join(nodes, ["level", "unique_id", "ds"], "left")
