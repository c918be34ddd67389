"""Joins of the fact panel to its location dimension."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A dimension with at most this many rows is broadcast; above it the join
# falls back to a shuffle join.  At ~20 double columns per row this keeps the
# broadcast table under ~50 MB.
MAX_BROADCAST_ROWS = 250_000


def fits_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    """True when the frame has at most ``max_rows`` rows (stops counting early)."""
    return df.limit(max_rows + 1).count() <= max_rows


def join_dimension(facts: DataFrame, dim: DataFrame, on: Sequence[str] | str, how: str = "left",
                   max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Join facts to a dimension, broadcasting the dimension only when its size is checked small.

    ``how`` keeps the facts side ('left' or 'inner').  A dimension that grows
    beyond ``max_rows`` is joined with an ordinary shuffle join instead.
    """
    right = F.broadcast(dim) if fits_broadcast(dim, max_rows) else dim
    return facts.join(right, on=on, how=how)


def missing_keys(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Distinct non-null ``key`` values of ``left`` with no equal value in ``right``."""
    keys = right.select(key).where(F.col(key).isNotNull()).distinct()
    return left.where(F.col(key).isNotNull()).join(keys, on=key, how="left_anti")


def attach_row(df: DataFrame, row: DataFrame) -> DataFrame:
    """Add the columns of a one-row frame to every row of ``df``.

    The one-row side is broadcast and joined on a constant key, so the plan
    is a broadcast hash join rather than a cross join.
    """
    key = "_attach_key"
    one = F.broadcast(row.withColumn(key, F.lit(0)))
    return df.withColumn(key, F.lit(0)).join(one, on=key, how="inner").drop(key)
