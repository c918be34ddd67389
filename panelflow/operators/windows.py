"""Per-entity row windows over a time-ordered panel.

All windows count rows, not calendar days, so they bridge reporting gaps.
Partitioning is by entity: after versions are collapsed an entity holds at
most one row per day, so a partition is bounded by the calendar span, not by
data volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelflow.operators.joins import join_dimension
from panelflow.sources.tables import materialize


def entity_window(entity: str = "location", order: str = "date"):
    """Rows of one entity by ascending ``order``; rows without a date sort last."""
    return Window.partitionBy(entity).orderBy(F.col(order).asc_nulls_last())


def trailing_mean(value: str, rows: int = 3, entity: str = "location", order: str = "date") -> Column:
    """Mean of the non-null values among this row and the ``rows - 1`` before it."""
    return F.avg(value).over(entity_window(entity, order).rowsBetween(-(rows - 1), 0))


def next_value(value: str, entity: str = "location", order: str = "date", offset: int = 1) -> Column:
    """Value of the row ``offset`` places later in the entity's series."""
    return F.lead(value, offset).over(entity_window(entity, order))


def previous_value(value: str, entity: str = "location", order: str = "date", offset: int = 1) -> Column:
    return F.lag(value, offset).over(entity_window(entity, order))


def range_with_lookback(df: DataFrame, start: str, end: str, lookback: int,
                        entity: str = "location", order: str = "date") -> DataFrame:
    """Rows in [start, end] and as many earlier ones as windows of ``lookback + 1`` dates need there.

    Each entity's first date needed is found from its dates alone.  The wide
    columns are then read from the earliest of them on.  Rows may still hold
    several versions of a date.  Entities without rows in the range, and rows
    without an entity or date, are left out.
    """
    days = df.where(F.col(order) <= end).select(entity, order).distinct()
    back = F.coalesce(*[F.lag(order, k).over(entity_window(entity, order)) for k in range(lookback, 0, -1)], F.col(order))
    firsts = days.withColumn("_first", back).where(F.col(order) >= start).groupBy(entity).agg(F.min("_first").alias("_first"))
    firsts = materialize(firsts, "lookback_dates")
    earliest = firsts.agg(F.min("_first")).first()[0]
    rows = df.where(F.col(order).between(F.lit(earliest), F.lit(end)))
    return join_dimension(rows, firsts, on=entity, how="inner").where(F.col(order) >= F.col("_first")).select(*df.columns)
