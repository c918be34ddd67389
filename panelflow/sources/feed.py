"""Landed feed snapshots: one JSON object per file, keyed by location code.

Each value is a location record with static attributes and ``data``, a list
of sparse daily objects.  Bodies are parsed once with a fixed schema: the
attributes and every daily value are read as text, so drifting keys and mixed number/text values
survive and are typed later by ``panelflow.functions.values``.

A single body cannot be split, so parallelism comes from the number of
files; everything after the record explode is ordinary distributed work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelflow import schema as S
from panelflow.functions.values import is_json_object, iso_date
from panelflow.operators.joins import join_dimension
from panelflow.sources.tables import materialize

RECORD_FIELDS = ["continent", "location", "population"] + S.STATIC_ATTRIBUTES
_ATTRIBUTES = ", ".join(f"`{f}`: string" for f in RECORD_FIELDS)
RECORD_SCHEMA = f"map<string, struct<{_ATTRIBUTES}, `data`: array<map<string, string>>>>"
# For jobs that need no daily values: histories are skipped, or counted without reading their objects.
ATTRIBUTE_SCHEMA = f"map<string, struct<{_ATTRIBUTES}>>"
COUNTED_SCHEMA = f"map<string, struct<{_ATTRIBUTES}, `data`: array<struct<`date`: string>>>>"


def with_validity(files: DataFrame, body: str = "body") -> DataFrame:
    """Flag files whose body is exactly one JSON object."""
    return files.withColumn("valid", is_json_object(body))


def invalid_files(files: DataFrame) -> DataFrame:
    """Files that cannot be parsed: truncated, empty or with trailing garbage."""
    return with_validity(files).where(~F.col("valid")).select(
        "file_id", "file_name", "landed_at", F.char_length("body").cast("bigint").alias("body_chars"))


def first_deliveries(files: DataFrame) -> DataFrame:
    """Valid files with exact re-deliveries removed (the earliest landing of each body is kept).

    One pass over the bodies checks and hashes them, and only (file id,
    landing time, hash) rows are shuffled to find the copies.  The ids of the
    kept files are written once, so callers read the bodies once more at most.
    """
    valid = with_validity(files).where(F.col("valid"))
    ids = valid.select("file_id", "landed_at", F.sha2("body", 256).alias("_h"))
    keep = ids.groupBy("_h").agg(F.min(F.struct("landed_at", "file_id")).alias("_k")).select(
        F.col("_k.file_id").alias("file_id"))
    return join_dimension(files, materialize(keep, "feed_files"), on="file_id", how="left_semi")


def records(files: DataFrame, schema: str = RECORD_SCHEMA) -> DataFrame:
    """One row per (file, top-level key): file_id, landed_at, code and the parsed record."""
    return files.select("file_id", "landed_at", F.explode(F.from_json("body", schema)).alias("code", "rec"))


def with_quoted_numbers(files: DataFrame, key: str) -> DataFrame:
    """Bodies with the numbers of one attribute in quotes, which makes Spark return their text as written."""
    number = rf'("{key}"\s*:\s*)(-?[0-9][0-9.eE+-]*)'
    return files.withColumn("body", F.regexp_replace("body", number, '$1"$2"'))


def daily_objects(recs: DataFrame) -> DataFrame:
    """One row per daily object: file_id, landed_at, location, pos (list order), obj (text map), date."""
    objs = recs.select("file_id", "landed_at", F.col("rec.location").alias("location"),
                       F.posexplode("rec.data").alias("pos", "obj"))
    return objs.withColumn("date", iso_date(F.col("obj")["date"]))


def measure_keys(objs: DataFrame) -> list[str]:
    """Distinct keys of the daily objects (one small action), in output order.

    Known measures come first in layout order, then new keys in
    sorted order, then ``tests_units``; ``date`` is the row key, not a column.
    """
    keys = {r[0] for r in objs.select(F.explode(F.map_keys("obj")).alias("k")).distinct().collect()}
    keys.discard("date")
    known = [k for k in S.MEASURES if k in keys]
    extra = sorted(k for k in keys if k not in S.MEASURES and k != S.UNITS)
    return known + extra + ([S.UNITS] if S.UNITS in keys else [])


def fact_columns(objs: DataFrame) -> list[str]:
    """Columns of a loaded fact table: every known measure (NULL where no
    snapshot carries it), then keys first seen in these objects (sorted), then
    ``tests_units``.  The table keeps a stable schema while new keys still
    get their own column."""
    known = S.MEASURES + S.LATER_FEED_MEASURES
    seen = measure_keys(objs)
    return known + [k for k in seen if k not in known and k != S.UNITS] + [S.UNITS]
