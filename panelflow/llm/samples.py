"""Bounded training samples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GRAIN = 1 << 30


def training_sample(labelled: DataFrame, key: str, rows: int) -> DataFrame:
    """About ``rows`` of the labelled rows, chosen by a hash of ``key``; all of them if there are fewer."""
    share = min(1.0, rows / max(1, labelled.count()))
    return labelled.where(F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(GRAIN)) < int(share * GRAIN))
