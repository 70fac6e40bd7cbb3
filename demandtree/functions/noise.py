"""Repeatable what-if noise.

A draw must not depend on how rows are partitioned, so it is derived from a
key rather than from a random generator: the MD5 of ``seed|key|yyyy-MM-dd``
gives two uniforms, and the Box-Muller transform turns them into one standard
normal value.  The whole computation is a built-in expression.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def keyed_standard_normal(seed: int | Column, key: str | Column, ds: str | Column) -> Column:
    """Standard normal draw keyed on (seed, key, month)."""
    seed_col = seed if isinstance(seed, Column) else F.lit(str(seed))
    h = F.md5(F.concat_ws("|", seed_col.cast("string"), _c(key), F.date_format(_c(ds), "yyyy-MM-dd")))
    scale = float(2 ** 32)
    u1 = (F.conv(F.substring(h, 1, 8), 16, 10).cast("double") + 0.5) / scale
    u2 = (F.conv(F.substring(h, 9, 8), 16, 10).cast("double") + 0.5) / scale
    return F.sqrt(-2.0 * F.log(u1)) * F.cos(2.0 * math.pi * u2)


def simulate(value: str | Column, growth_pct: int | Column, noise_pct: int | Column, draw: Column) -> Column:
    """``value * (1 + growth/100) * (1 + noise/100 * draw)``; null stays null."""
    g = growth_pct if isinstance(growth_pct, Column) else F.lit(growth_pct)
    n = noise_pct if isinstance(noise_pct, Column) else F.lit(noise_pct)
    return _c(value) * (1.0 + g / 100.0) * (1.0 + n / 100.0 * draw)
