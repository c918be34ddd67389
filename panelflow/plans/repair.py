"""Repair of stored cumulative totals.

Corrections can make a running total fall, and the daily counts derived from
it are then negative.  The repaired series never falls and lies as close to
the stored one as such a series can.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelflow.functions.values import iso_date
from panelflow.plans.panel import compact_facts, read_facts

TOTALS = {"total_cases": "new_cases", "total_deaths": "new_deaths"}
REPAIRED = "location string, date date, total_cases double, new_cases double, total_deaths double, new_deaths double"


def never_falling(values: np.ndarray) -> np.ndarray:
    """The series that never falls, is never negative and has the least sum of squared differences from ``values``.

    A value below the ones before it is averaged with as many of them as it
    takes for the averages to rise; all other values stay exactly as they are.
    """
    totals, counts = [], []
    for value in values.tolist():
        total, count = value, 1
        while totals and totals[-1] / counts[-1] > total / count:
            total += totals.pop()
            count += counts.pop()
        totals.append(total)
        counts.append(count)
    means = np.divide(totals, counts) if totals else np.zeros(0)
    return np.maximum(np.repeat(means, counts), 0.0)


def repair_location(days: pd.DataFrame) -> pd.DataFrame:
    days = days.sort_values("date")
    for total, new in TOTALS.items():
        known = days[total].dropna()
        repaired = pd.Series(never_falling(known.to_numpy()), index=known.index, dtype="float64")
        days[total], days[new] = repaired.reindex(days.index), repaired.diff().reindex(days.index)
    return days[["location", "date", "total_cases", "new_cases", "total_deaths", "new_deaths"]]


def repair_cumulative_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Totals of cases and deaths that never fall, and the daily counts between them, per location and date.

    Missing totals stay missing and are passed over: a daily count spans the
    days since the location's last known total.  A location's days are
    repaired together; after compaction there is one row per calendar day.
    """
    facts = read_facts(spark, folder).where(F.col("location").isNotNull() & iso_date("date").isNotNull())
    panel = compact_facts(facts, list(TOTALS)).select("location", "date", *TOTALS)
    return panel.groupBy("location").applyInPandas(repair_location, REPAIRED)
