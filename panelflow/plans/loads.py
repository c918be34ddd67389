"""Load jobs: landed feed snapshots into the daily fact and location tables.

The initial load flattens every snapshot and writes both tables in full; the
daily load takes one day from the snapshots and replaces only that day.
Invalid files are quarantined with their ids, exact re-deliveries count once,
and the latest-landed file wins per (location, date), so reruns over the same
files give the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelflow import schema as S
from panelflow.functions.values import parse_number, utc_date, whole_number
from panelflow.sources import feed
from panelflow.sources.tables import Workspace, materialize, overwrite, read_if_exists, read_table, replace_partitions, run_dir


def read_feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "feed_files")


def with_month(facts: DataFrame) -> DataFrame:
    return facts.withColumn("month", F.date_format("date", "yyyy-MM"))


def quarantine_bad_files(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Feed files whose body is not exactly one JSON object, written to a quarantine list."""
    out = output or run_dir(spark, "quarantine_bad_files")
    overwrite(feed.invalid_files(read_feed(spark, folder)), out)
    return spark.read.parquet(out)


def read_keyed_json(spark: SparkSession, folder: str) -> DataFrame:
    """One row per (valid file, top-level key) with its static attributes and history length."""
    files = feed.with_validity(read_feed(spark, folder)).where(F.col("valid"))
    recs = feed.records(feed.with_quoted_numbers(files, "population"), feed.COUNTED_SCHEMA)
    data = F.col("rec.data")
    return recs.select(
        "file_id", "code",
        F.col("rec.location").alias("location"), F.col("rec.continent").alias("continent"),
        F.col("rec.population").alias("population_text"),
        F.when(data.isNull(), F.lit(0)).otherwise(F.size(data)).cast("int").alias("n_days"),
    )


def discover_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Schema drift of the feed: each daily key, how many objects hold it, when it first appeared."""
    objs = feed.daily_objects(feed.records(feed.first_deliveries(read_feed(spark, folder))))
    keyed = objs.select("landed_at", "date", F.explode(F.map_keys("obj")).alias("key"))
    return keyed.groupBy("key").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_objects"),
        F.min("landed_at").alias("first_landed_at"),
        F.min("date").alias("first_date"),
    )


def feed_revision_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per (location, date): files carrying it, distinct new_cases values, first and last value."""
    objs = feed.daily_objects(feed.records(feed.first_deliveries(read_feed(spark, folder))))
    objs = objs.where(F.col("location").isNotNull() & F.col("date").isNotNull()).select(
        "location", "date", "file_id", "landed_at", "pos", parse_number(F.col("obj")["new_cases"]).alias("nc"))
    per_file = objs.groupBy("location", "date", "file_id", "landed_at").agg(
        F.max(F.struct("pos", "nc")).getField("nc").alias("nc"))
    return per_file.groupBy("location", "date").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_files"),
        F.countDistinct("nc").cast("bigint").alias("n_values"),
        F.min(F.struct("landed_at", "file_id", "nc")).getField("nc").alias("first_new_cases"),
        F.max(F.struct("landed_at", "file_id", "nc")).getField("nc").alias("last_new_cases"),
    )


def feed_snapshot_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Per valid landed file: its newest valid daily date and how many days it trails the landing day.

    A snapshot should hold each location's history up to a day or three
    before landing; a large lag flags a stale file.  Re-delivered files keep
    their own rows.
    """
    files = feed.with_validity(read_feed(spark, folder)).where(F.col("valid"))
    objs = feed.daily_objects(feed.records(files))
    per = objs.groupBy("file_id", "landed_at").agg(
        F.max("date").alias("newest_date"),
        F.countDistinct("location").cast("bigint").alias("n_locations"),
        F.count(F.lit(1)).cast("bigint").alias("n_objects"),
    )
    return per.select("file_id", "landed_at", "newest_date",
                      F.datediff(utc_date("landed_at"), F.col("newest_date")).alias("lag_days"),
                      "n_locations", "n_objects")


def flatten_facts(objs: DataFrame, keys: list[str]) -> DataFrame:
    """One typed row per (location, date) from the latest-landed file holding it.

    Within that file the last object in list order wins.  The choice is a
    struct ``max`` so repeated snapshots are reduced map-side.
    """
    valid = objs.where(F.col("date").isNotNull())
    values = [(F.col("obj")[k] if k == S.UNITS else parse_number(F.col("obj")[k])).alias(k) for k in keys]
    latest = valid.groupBy("location", "date").agg(
        F.max(F.struct("landed_at", "file_id", "pos", *values)).alias("_v"))
    return latest.select("location", "date", *[F.col("_v")[k].alias(k) for k in keys])


def entity_rows(recs: DataFrame) -> DataFrame:
    """Location dimension: one row per named location from the latest-landed file holding it."""
    named = recs.where(F.col("rec.location").isNotNull()).select(
        F.col("rec.location").alias("location"), "landed_at", "file_id", "code",
        F.col("rec.continent").alias("continent"),
        whole_number(F.col("rec.population")).alias("population"),
        *[parse_number(F.col("rec")[a]).alias(a) for a in S.STATIC_ATTRIBUTES],
    )
    cols = ["continent", "population"] + S.STATIC_ATTRIBUTES
    latest = named.groupBy("location").agg(F.max(F.struct("landed_at", "file_id", "code", *cols)).alias("_v"))
    return latest.select("location", *[F.col("_v")[c].alias(c) for c in cols])


def entity_table(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Build and write the location table from the feed (overwriting), returning it."""
    out = output or run_dir(spark, "entity_table")
    recs = feed.records(feed.first_deliveries(read_feed(spark, folder)), feed.ATTRIBUTE_SCHEMA)
    overwrite(entity_rows(recs), out)
    return spark.read.parquet(out)


def initial_load(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Flatten every landed snapshot into the fact and location tables, both written in full.

    The fact table has every known measure column, plus one column per new
    key found in the daily objects (see ``feed.fact_columns``).

    Writes ``facts`` (partitioned by month), ``locations`` and
    ``quarantine`` under ``output`` and returns the facts table as written.
    """
    out = output or run_dir(spark, "initial_load")
    files = read_feed(spark, folder)
    overwrite(feed.invalid_files(files), f"{out}/quarantine")
    # Parse every body once; key discovery, flattening and the location
    # table then read the parsed records as columnar Parquet.
    recs = materialize(feed.records(feed.first_deliveries(files)), "feed_records")
    objs = feed.daily_objects(recs)
    keys = feed.fact_columns(objs)
    overwrite(with_month(flatten_facts(objs, keys)), f"{out}/facts", partition_by=["month"])
    overwrite(entity_rows(recs), f"{out}/locations")
    return spark.read.parquet(f"{out}/facts").select("location", "date", *keys)


def load_day(spark: SparkSession, files: DataFrame, day: str, facts_path: str, quarantine_path: str) -> DataFrame:
    """Load one day's facts from the snapshots into the facts table, and return them.

    The table is partitioned by month.  The day's month is written anew, with
    its other days as they are, and takes the place of the old one when it is
    complete; no other month is touched.  The day's stored rows go even if the
    snapshots hold nothing for it.  The location table is not touched.
    """
    overwrite(feed.invalid_files(files), quarantine_path)
    objs = feed.daily_objects(feed.records(feed.first_deliveries(files)))
    objs = materialize(objs.where(F.col("date") == F.lit(day).cast("date")), "daily_objects")
    keys = feed.fact_columns(objs)
    loaded = materialize(flatten_facts(objs, keys), "daily_facts")
    stored = read_if_exists(spark, facts_path)
    with Workspace(spark, "load_day") as work:
        month = with_month(loaded)
        if stored is not None:
            others = stored.where((F.col("month") == day[:7]) & (F.col("date") != F.lit(day).cast("date")))
            month = month.unionByName(others, allowMissingColumns=True)
        month = work.write(month)
        if month.isEmpty():
            overwrite(month.drop("month"), f"{facts_path}/month={day[:7]}")
        else:
            replace_partitions(month, facts_path, ["month"])
    return loaded.select("location", "date", *keys)


def daily_load(spark: SparkSession, folder: str, day: str = "2021-05-03", output: str | None = None) -> DataFrame:
    """Load one day of the landed snapshots into the facts table under ``output`` and return that day."""
    out = output or run_dir(spark, "daily_load")
    return load_day(spark, read_feed(spark, folder), day, f"{out}/facts", f"{out}/quarantine")
