"""Keep one version of each key from append-only tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the row that is greatest by ``order`` columns, then by
    every remaining column in table order (NULL lowest).

    Exact copies collapse to one row and ties on the ordering columns resolve
    deterministically.  The choice is a ``max`` over a struct, so Spark
    pre-aggregates map-side before the shuffle: a key with thousands of
    re-delivered copies costs one row per map task, never one huge group.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys and c not in order]
    fields = [F.col(c) for c in order] + [F.col(c) for c in rest]
    picked = df.groupBy(*keys).agg(F.max(F.struct(*fields)).alias("_v"))
    return picked.select(*[F.col(k) for k in keys], *[F.col(f"_v.{c}").alias(c) for c in df.columns if c not in keys])
