"""Running totals over sorted groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelflow.sources.tables import materialize


def running_totals(df: DataFrame, groups: Sequence[str], order: Sequence[Column], totals: Mapping[str, Column]) -> DataFrame:
    """Add to each row the sums of ``totals`` over its group's rows up to and including it.

    Rows are sorted by range over all tasks.  Each range is summed on its own,
    then raised by the totals of the ranges before it, so no task holds a
    whole group.  ``order`` should tell the rows of a group apart.
    """
    keys = [*groups, "_range"]
    cut = df.withColumns({f"_add_{name}": value for name, value in totals.items()})
    cut = cut.repartitionByRange(*[F.col(g) for g in groups], *order).withColumn("_range", F.spark_partition_id())
    # Written once: the range numbers must be the same in both uses.
    cut = materialize(cut, "running_totals")
    # A constant stands in where there are no groups; it holds one row per range.
    earlier = Window.partitionBy(*groups, F.lit(0)).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = cut.groupBy(*keys).agg(*[F.sum(f"_add_{name}").alias(f"_sum_{name}") for name in totals])
    before = sizes.select(*keys, *[F.coalesce(F.sum(f"_sum_{name}").over(earlier), F.lit(0)).alias(f"_before_{name}") for name in totals])
    upto = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    summed = cut.join(before, keys).withColumns(
        {name: F.sum(f"_add_{name}").over(upto) + F.col(f"_before_{name}") for name in totals})
    return summed.select(*df.columns, *totals)
