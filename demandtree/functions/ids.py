"""Series identifiers.

Two id forms are used.  A *positional* id joins the node's dimension values in
level order (``East/Acme/A1/Red``); a *labelled* id joins label/value pairs
(``Region/East/Company/Acme``).  Values are escaped so that a ``/`` inside a
value can never be confused with the separator: ``%`` is written ``%25`` and
then ``/`` is written ``%2F``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def escape_part(col: str | Column) -> Column:
    """Escape one id part: ``%`` becomes ``%25``, then ``/`` becomes ``%2F``."""
    return F.replace(F.replace(_c(col), F.lit("%"), F.lit("%25")), F.lit("/"), F.lit("%2F"))


def unescape_part(col: str | Column) -> Column:
    """Undo :func:`escape_part`: ``%2F`` becomes ``/``, then ``%25`` becomes ``%``."""
    return F.replace(F.replace(_c(col), F.lit("%2F"), F.lit("/")), F.lit("%25"), F.lit("%"))


def positional_id(cols: Sequence[str | Column]) -> Column:
    """Join escaped values with ``/``; null values are skipped."""
    return F.concat_ws("/", *[escape_part(c) for c in cols])


def labelled_id(pairs: Sequence[tuple[str, str | Column]]) -> Column:
    """Join ``label/value`` pairs with ``/``; a pair with a null value is skipped."""
    parts = [F.when(_c(v).isNotNull(), F.concat(F.lit(label + "/"), escape_part(v))) for label, v in pairs]
    return F.concat_ws("/", *parts)


def split_positional(id_col: str | Column, level_col: str | Column, level_dims: dict[str, Sequence[str]],
                     all_dims: Sequence[str]) -> list[Column]:
    """Recover each dimension's value from a positional id and its level name.

    ``level_dims`` maps a level name to its dimensions in order.  The k-th id
    part is the value of the level's k-th dimension; dimensions outside the
    level, or without a part, are null.
    """
    parts = F.split(_c(id_col), "/", -1)
    out = []
    for dim in all_dims:
        value = None
        for level, dims in level_dims.items():
            if dim in dims:
                k = list(dims).index(dim)
                branch = F.when(_c(level_col) == F.lit(level), unescape_part(F.get(parts, k)))
                value = branch if value is None else value.when(_c(level_col) == F.lit(level),
                                                                 unescape_part(F.get(parts, k)))
        out.append((value if value is not None else F.lit(None).cast("string")).alias(dim))
    return out


def label_value(id_col: str | Column, label: str) -> Column:
    """Value that follows the first part equal to ``label`` in a labelled id.

    Null when the label is absent or is the last part.
    """
    parts = F.split(_c(id_col), "/", -1)
    pos = F.array_position(parts, F.lit(label))  # 1-based, 0 when absent
    return F.when(pos > 0, unescape_part(F.get(parts, pos.cast("int"))))
