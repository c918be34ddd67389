"""A growing store of every version of the daily figures, fed by landed snapshots.

The store has two tables.  ``versions`` holds the figures, one folder per run
and file.  ``loads`` lists the files loaded and the run that did it; a file
counts as loaded once it is listed there, so what an interrupted run left
behind is never read.  Both only grow.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelflow import schema as S
from panelflow.functions.values import parse_number
from panelflow.operators.joins import join_dimension
from panelflow.plans.loads import read_feed
from panelflow.sources import feed
from panelflow.sources.tables import append, materialize, overwrite, read_if_exists, run_dir

VERSION_COLUMNS = ["location", "date", "version", "file_id", "landed_at", "measures", S.UNITS]
VERSIONS = ("location string, date date, version int, landed_at timestamp, measures map<string, double>, "
            f"{S.UNITS} string, run string, file_id bigint")


def snapshot_figures(files: DataFrame) -> DataFrame:
    """One row per (file, location, date): its numbers by name, in name order, and the unit of its tests.

    Numbers count as equal however they are written, and absent, NULL, blank
    and unreadable ones are all left out.  Of repeated daily objects the last counts.
    """
    objs = feed.daily_objects(feed.records(files)).where("location IS NOT NULL AND date IS NOT NULL")
    last = objs.groupBy("location", "date", "file_id", "landed_at").agg(F.max_by("obj", "pos").alias("obj"))
    names = F.array_sort(F.array_except(F.map_keys("obj"), F.array(F.lit("date"), F.lit(S.UNITS))))
    # Adding zero turns -0.0 into 0.0.
    numbers = F.transform(names, lambda k: F.struct(k, (parse_number(F.col("obj")[k]) + 0.0).alias("value")))
    return last.select("location", "date", "file_id", "landed_at",
                       F.map_from_entries(F.filter(numbers, lambda n: n["value"].isNotNull())).alias("measures"),
                       F.col("obj")[S.UNITS].alias(S.UNITS))


def read_versions(spark: SparkSession, store: str) -> DataFrame:
    """Every stored version of completed loads."""
    loads = read_if_exists(spark, f"{store}/loads")
    if loads is None:
        return spark.createDataFrame([], VERSIONS).select(VERSION_COLUMNS)
    stored = spark.read.schema(VERSIONS).parquet(f"{store}/versions")
    return join_dimension(stored, loads.select("run", "file_id"), on=["run", "file_id"], how="left_semi").select(VERSION_COLUMNS)


def append_changes(files: DataFrame, store: str) -> DataFrame:
    """Load the files that the store has not seen, by landing time, and return all stored versions.

    A figure is appended if the store lacks its (location, date) or holds other
    values as the latest version.  As the latest version always equals what the
    file before held, comparing neighbours in landing order gives the same
    versions as loading one file after another, in one pass over all new files.
    Files are expected in landing order between calls.
    """
    spark = files.sparkSession
    loads = read_if_exists(spark, f"{store}/loads")
    new = feed.first_deliveries(files)
    if loads is not None:
        new = join_dimension(new, loads.select("file_id"), on="file_id", how="left_anti")
    listed = materialize(new.select("file_id", "landed_at"), "new_snapshots")
    if listed.isEmpty():
        return read_versions(spark, store)

    pair = Window.partitionBy("location", "date")
    stored = read_versions(spark, store)
    latest = stored.withColumn("newest", F.max("version").over(pair)).where("version = newest").drop("newest")
    rows = latest.unionByName(snapshot_figures(new).withColumn("version", F.lit(None).cast("int")))
    order = pair.orderBy(F.col("version").isNull(), "landed_at", "file_id")
    # Maps can't be compared, their entries can; these stand in name order.
    figures = F.struct(F.map_entries("measures"), S.UNITS)
    rows = rows.withColumn("changed", F.col("version").isNull() & ~figures.eqNullSafe(F.lag(figures).over(order)))
    numbered = rows.withColumn("version", (F.coalesce(F.first("version").over(order), F.lit(0))
                                           + F.count_if("changed").over(order)).cast("int"))
    run = uuid.uuid4().hex
    changes = numbered.where("changed").drop("changed").withColumn("run", F.lit(run))
    append(changes.hint("rebalance", "file_id"), f"{store}/versions", partition_by=["run", "file_id"])
    append(listed.withColumn("run", F.lit(run)).coalesce(1), f"{store}/loads")
    return read_versions(spark, store)


def append_snapshot_changes(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Append the landed snapshots' new and revised figures to the store under ``output`` and list every version.

    Files that can't be parsed are written to the quarantine list beside it.
    """
    out = output or run_dir(spark, "snapshot_changes")
    files = read_feed(spark, folder)
    overwrite(feed.invalid_files(files), f"{out}/quarantine")
    return append_changes(files, f"{out}/store").select(
        "location", "date", "version", "file_id", "landed_at",
        F.col("measures")["new_cases"].alias("new_cases"), F.col("measures")["total_cases"].alias("total_cases"))
