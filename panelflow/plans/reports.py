"""Batch jobs over the daily report stream: typing, merging into the store, delays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelflow import schema as S
from panelflow.functions.values import utc_midnight
from panelflow.operators.versions import latest_per_key
from panelflow.plans.store import compact_fact_store
from panelflow.sources.reports import extra_payload_keys, latest_per_pair, parse_reports
from panelflow.sources.tables import append, materialize, read_collection, read_if_exists, read_table, run_dir

MICROS_PER_HOUR = 3_600_000_000


def read_reports(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "daily_reports")


def infer_records(spark: SparkSession, folder: str) -> DataFrame:
    """The report stream as a table whose columns are the union of payload keys."""
    raw = read_reports(spark, folder)
    extra = extra_payload_keys(raw)
    parsed = parse_reports(raw, extra)
    keys = ["iso_code", "location", "date", *S.REPORT_MEASURES, S.UNITS, "note", *extra]
    return parsed.where(F.col("is_object")).select("report_id", "received_at", *keys)


def delay_hours(received_at: str = "received_at", date: str = "date"):
    """Hours from 00:00 UTC of the reported day to arrival."""
    return (F.unix_micros(F.col(received_at)) - F.unix_micros(utc_midnight(date))) / F.lit(float(MICROS_PER_HOUR))


def report_lateness(spark: SparkSession, folder: str, accuracy: int = 1_000) -> DataFrame:
    """Per location: deliveries, sketch median and 95th percentile delay, exact maximum delay."""
    valid = parse_reports(read_reports(spark, folder)).where("valid")
    d = valid.select("location", delay_hours().alias("h"))
    q = F.percentile_approx("h", [0.5, 0.95], accuracy)
    return d.groupBy("location").agg(F.count(F.lit(1)).cast("bigint").alias("n_reports"), q.alias("_q"),
                                     F.max("h").alias("max_delay_hours")).select(
        "location", "n_reports", F.col("_q")[0].alias("p50_delay_hours"), F.col("_q")[1].alias("p95_delay_hours"),
        "max_delay_hours")


def approx_distinct_locations_per_date(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Per reported date: HyperLogLog estimate of distinct locations and the exact delivery count."""
    valid = parse_reports(read_reports(spark, folder)).where("valid")
    return valid.groupBy("date").agg(F.approx_count_distinct("location", rsd).cast("bigint").alias("locations"),
                                     F.count(F.lit(1)).cast("bigint").alias("n_reports"))


COUNTS = ["new_cases", "total_cases", "new_deaths", "total_deaths"]


def current_facts(spark: SparkSession, facts_path: str) -> DataFrame:
    """The latest version of each (location, date) in a compacted store that reports have been merged into."""
    facts = read_collection(spark, facts_path)
    source = F.coalesce(F.col("source"), F.lit("store")) if "source" in facts.columns else F.lit("store")
    return latest_per_key(facts.withColumn("source", source), ["location", "date"], ["snapshot_at"])


def report_versions(stored: DataFrame, reports: DataFrame) -> DataFrame:
    """New versions of stored rows for the reports that are newer than them, or that the store lacks.

    Only the four counts come from the report; the other columns stay as stored.
    """
    new = reports.select("location", "date", "received_at", *[F.col(c).alias(f"new_{c}") for c in COUNTS])
    newer = new.join(stored, ["location", "date"], "left").where("snapshot_at IS NULL OR received_at > snapshot_at")
    kept = [F.col(f"new_{c}").alias(c) if c in COUNTS else F.col(c) for c in [*S.MEASURES, S.UNITS]]
    return newer.select("location", "date", *kept, F.col("received_at").alias("snapshot_at"), F.lit("report").alias("source"),
                        F.date_format("date", "yyyy-MM").alias("month"))


def upsert_reports_into_facts(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Merge the latest report figures into the compacted fact store under ``output``.

    The store is compacted first if ``output`` holds none.  Newer figures are
    appended as new versions of their rows to the months they belong to, and
    readers take the latest version, so no stored file is ever replaced and a
    merge that is stopped and repeated changes nothing.
    """
    out = output or run_dir(spark, "upsert_reports_into_facts")
    if read_if_exists(spark, f"{out}/facts") is None:
        compact_fact_store(spark, folder, output=out)
    latest = latest_per_pair(parse_reports(read_reports(spark, folder)).where("valid"), COUNTS)
    versions = materialize(report_versions(current_facts(spark, f"{out}/facts").drop("month", "source"), latest), "report_versions")
    append(versions, f"{out}/facts", partition_by=["month"])
    return current_facts(spark, f"{out}/facts").select("location", "date", *COUNTS, "source")
