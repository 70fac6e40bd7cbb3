"""Per-series model code run inside grouped Spark tasks (NumPy only).

These functions see one short monthly series at a time; Spark partitions the
series and runs them in parallel (see :mod:`demandtree.operators.forecast`).
"""
