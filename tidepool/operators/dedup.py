"""Picking one row per key by an explicit order, skew-safely.

``groupBy(key).agg(max_by(row, order))`` aggregates partially on the map
side, so a key holding a third of all rows reaches the shuffle as one row per
input partition instead of all of its rows. A window with ``row_number``
would send every row of the hot key to one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def order_key(order: Sequence[str | Column]) -> Column:
    """A struct comparing like ``ORDER BY order`` ascending with nulls first.

    Each part is preceded by a not-null flag so that nulls sort first
    whatever the engine's struct ordering does with them."""
    parts = []
    for i, o in enumerate(order):
        c = F.col(o) if isinstance(o, str) else o
        parts += [c.isNotNull().alias(f"_n{i}"), c.alias(f"_o{i}")]
    return F.struct(*parts)


def pick_per_key(df: DataFrame, key: str | Sequence[str], order: Sequence[str | Column],
                 last: bool = True, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the last (or first) by ``order``, with ``columns``."""
    keys = [key] if isinstance(key, str) else list(key)
    cols = [c for c in (columns or df.columns) if c not in keys]
    row = F.struct(*[F.col(c) for c in cols])
    pick = F.max_by if last else F.min_by
    out = df.groupBy(*keys).agg(pick(row, order_key(order)).alias("_row"))
    return out.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in cols])
