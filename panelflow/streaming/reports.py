"""Structured Streaming jobs over the daily report stream.

Every job reads the stream in arrival order and keeps its progress in a
checkpoint folder.  A micro-batch is reduced on its own and stored as one
partition, named after its ``batch_id``; stored partitions are never merged or
rewritten by later batches.  The current table is resolved on read, where the
latest version of each key wins.  So a query that stops at any point and
restarts repeats at most its last batch, which replaces its own partition, and
a report counts however late it arrives.

Each ``run_*`` function starts one query over a source path and returns the
query handle.  The function beside it reads the table as it stands.  The job
functions run a query to the end of the available input (``availableNow``) and
return that table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelflow import schema as S
from panelflow.functions.values import utc_date, utc_midnight
from panelflow.operators.versions import latest_per_key
from panelflow.sources.reports import REPORT_SCHEMA, latest_per_pair, parse_reports
from panelflow.sources.tables import read_if_exists, replace_partitions, run_dir, stream_source_path, table_path

BATCH = "batch_id"


def read_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The report stream from a folder (or one file) of Parquet deliveries."""
    r = spark.readStream.schema(REPORT_SCHEMA)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.parquet(stream_source_path(source))


def _start(df: DataFrame, checkpoint: str, trigger: dict | None, **sink):
    w = df.writeStream.option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True}))
    if "foreach_batch" in sink:
        w = w.foreachBatch(sink["foreach_batch"])
    else:
        w = w.format("parquet").option("path", sink["path"])
    return w.outputMode("append").start()


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def store_batch(rows: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows as its own partition; a repeated batch replaces what it wrote before."""
    replace_partitions(rows.withColumn(BATCH, F.lit(batch_id)), path, [BATCH])


def stored(spark: SparkSession, path: str, empty: DataFrame) -> DataFrame:
    """All stored batches, or ``empty`` when no batch has stored a row yet."""
    found = read_if_exists(spark, path)
    return empty if found is None else found.drop(BATCH)


def _no_reports(spark: SparkSession) -> DataFrame:
    return parse_reports(spark.createDataFrame([], REPORT_SCHEMA))


# -- upsert of daily reports ------------------------------------------------

FACT_COLUMNS = [*S.REPORT_MEASURES, S.UNITS]


def run_daily_reports(spark: SparkSession, source: str, out: str, trigger: dict | None = None,
                      max_files_per_trigger: int | None = None):
    """Store each batch's latest valid report per (location, date) in ``out/facts``, invalid ones in ``out/quarantine``."""
    def keep(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_reports(batch).persist()
        store_batch(parsed.where(~F.col("valid")).select("report_id", "received_at", "payload"), f"{out}/quarantine", batch_id)
        store_batch(latest_per_pair(parsed.where("valid"), FACT_COLUMNS), f"{out}/facts", batch_id)
        parsed.unpersist()

    return _start(read_stream(spark, source, max_files_per_trigger), f"{out}/_checkpoint", trigger, foreach_batch=keep)


def daily_reports(spark: SparkSession, out: str) -> DataFrame:
    """One row per (location, date): the report with the latest received_at, ties to the greater report_id."""
    facts = latest_per_pair(stored(spark, f"{out}/facts", _no_reports(spark)), FACT_COLUMNS)
    return facts.select("location", "date", *FACT_COLUMNS, "received_at")


def stream_daily_reports(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Continuously upsert arriving reports into a facts table keyed by (location, date)."""
    out = output or run_dir(spark, "stream_daily_reports")
    _run(run_daily_reports(spark, table_path(folder, "daily_reports"), out))
    return daily_reports(spark, out)


# -- delivery counts per arrival day --------------------------------------

def run_report_counts(spark: SparkSession, source: str, out: str, trigger: dict | None = None,
                      max_files_per_trigger: int | None = None):
    """Store each batch's delivery counts per UTC arrival day and payload in ``out/counts``."""
    def keep(batch: DataFrame, batch_id: int) -> None:
        counts = parse_reports(batch).groupBy(utc_date("received_at").alias("arrival_day"), F.sha2("payload", 256).alias("payload_hash")).agg(
            F.count(F.lit(1)).alias("deliveries"), F.sum((~F.col("valid")).cast("long")).alias("invalid"))
        store_batch(counts, f"{out}/counts", batch_id)

    return _start(read_stream(spark, source, max_files_per_trigger), f"{out}/_checkpoint", trigger, foreach_batch=keep)


def report_counts(spark: SparkSession, out: str) -> DataFrame:
    """Deliveries, invalid payloads and distinct payloads per UTC arrival day so far."""
    none = spark.createDataFrame([], "arrival_day date, payload_hash string, deliveries bigint, invalid bigint")
    payloads = stored(spark, f"{out}/counts", none).groupBy("arrival_day", "payload_hash").agg(
        F.sum("deliveries").alias("deliveries"), F.sum("invalid").alias("invalid"))
    return payloads.groupBy("arrival_day").agg(
        F.sum("deliveries").cast("bigint").alias("deliveries"), F.sum("invalid").cast("bigint").alias("invalid"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_payloads"))


def stream_report_counts(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Deliveries, invalid payloads and distinct payloads per UTC arrival day."""
    out = output or run_dir(spark, "stream_report_counts")
    _run(run_report_counts(spark, table_path(folder, "daily_reports"), out))
    return report_counts(spark, out)


# -- live status per location ------------------------------------------------

STATUS_ORDER = ["latest_date", "received_at", "report_id"]


def run_latest_per_location(spark: SparkSession, source: str, out: str, trigger: dict | None = None,
                            max_files_per_trigger: int | None = None):
    """Store each batch's greatest reported date per location, with its latest figures, in ``out/status``."""
    def keep(batch: DataFrame, batch_id: int) -> None:
        valid = parse_reports(batch).where("valid").withColumnRenamed("date", "latest_date")
        valid = valid.select("location", *STATUS_ORDER, "new_cases", "total_cases")
        store_batch(latest_per_key(valid, ["location"], STATUS_ORDER), f"{out}/status", batch_id)

    return _start(read_stream(spark, source, max_files_per_trigger), f"{out}/_checkpoint", trigger, foreach_batch=keep)


def latest_per_location(spark: SparkSession, out: str) -> DataFrame:
    """Each location's most recent reported day and that day's latest figures."""
    none = _no_reports(spark).withColumnRenamed("date", "latest_date").select("location", *STATUS_ORDER, "new_cases", "total_cases")
    return latest_per_key(stored(spark, f"{out}/status", none), ["location"], STATUS_ORDER).select(
        "location", "latest_date", "new_cases", "total_cases", "received_at")


def stream_latest_per_location(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Live status table: each location's most recent reported day and its figures."""
    out = output or run_dir(spark, "stream_latest_per_location")
    _run(run_latest_per_location(spark, table_path(folder, "daily_reports"), out))
    return latest_per_location(spark, out)


# -- late reports ------------------------------------------------------------

def late_reports(parsed: DataFrame, days: int = 7) -> DataFrame:
    """Valid reports arriving at or after 00:00 UTC of date + days + 1."""
    days_late = F.datediff(utc_date("received_at"), F.col("date"))
    return parsed.where("valid").where(days_late >= days + 1).select(
        "report_id", "location", "date", "received_at", days_late.cast("int").alias("days_late"))


def run_late_reports(spark: SparkSession, source: str, out: str, trigger: dict | None = None,
                     max_files_per_trigger: int | None = None):
    """Route late reports to ``out/late`` with an exactly-once file sink."""
    late = late_reports(parse_reports(read_stream(spark, source, max_files_per_trigger)))
    return _start(late, f"{out}/_checkpoint", trigger, path=f"{out}/late")


def stream_late_reports(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Reports that arrive more than seven days after their date, as a table for review."""
    out = output or run_dir(spark, "stream_late_reports")
    _run(run_late_reports(spark, table_path(folder, "daily_reports"), out))
    late = read_if_exists(spark, f"{out}/late")
    if late is None:
        return late_reports(_no_reports(spark))
    return late.select("report_id", "location", "date", "received_at", "days_late")


# -- weekly totals with an allowance for late reports ---------------------

def week_start(date: str = "date"):
    """Monday of the date's Monday-to-Sunday week."""
    return F.date_sub(F.next_day(F.col(date), "Mon"), 7)


def deadline(allowance_days: int):
    """00:00 UTC of the Monday ``allowance_days`` after the week ends."""
    return utc_midnight(F.date_add("week_start", 7 + allowance_days))


def counted_reports(parsed: DataFrame, allowance_days: int = 14) -> DataFrame:
    """Valid reports received before their week's deadline."""
    return parsed.where("valid").withColumn("week_start", week_start()).where(F.col("received_at") < deadline(allowance_days))


def run_weekly_cases(spark: SparkSession, source: str, out: str, allowance_days: int = 14,
                     trigger: dict | None = None, max_files_per_trigger: int | None = None):
    """Store each batch's latest counted report per (location, date) in ``out/days``, and in ``out/closed`` the weeks it closes.

    A week closes with the first report that arrives at or after its deadline.
    ``out/progress`` holds the last closed week as of each batch, so a repeated
    batch closes the same weeks again and replaces what it wrote before.
    """
    def keep(batch: DataFrame, batch_id: int) -> None:
        counted = counted_reports(parse_reports(batch), allowance_days)
        store_batch(latest_per_pair(counted, ["new_cases", "week_start"]), f"{out}/days", batch_id)
        last_closed = F.date_sub(utc_date(F.max("received_at")), 7 + allowance_days)
        store_batch(batch.agg(last_closed.alias("last_closed")), f"{out}/progress", batch_id)
        progress = spark.read.parquet(f"{out}/progress").agg(
            F.max(F.when(F.col(BATCH) < batch_id, F.col("last_closed"))).alias("before"), F.max("last_closed").alias("now")).first()
        closing = F.col("week_start") <= F.lit(progress["now"])
        if progress["before"] is not None:
            closing &= F.col("week_start") > F.lit(progress["before"])
        store_batch(weekly_cases(spark, out, closing), f"{out}/closed", batch_id)

    return _start(read_stream(spark, source, max_files_per_trigger), f"{out}/_checkpoint", trigger, foreach_batch=keep)


def weekly_cases(spark: SparkSession, out: str, weeks=None) -> DataFrame:
    """New cases and reported days per location and week so far; ``weeks`` is a condition on ``week_start``."""
    days = stored(spark, f"{out}/days", counted_reports(_no_reports(spark)))
    if weeks is not None:
        days = days.where(weeks)
    return latest_per_pair(days, ["new_cases", "week_start"]).groupBy("location", F.col("week_start").cast("date").alias("week_start")).agg(
        F.sum("new_cases").alias("new_cases"), F.count(F.lit(1)).cast("int").alias("n_days"))


def closed_weeks(spark: SparkSession, out: str) -> DataFrame:
    """The totals written when each week closed.  They are final as long as reports are read in order of arrival."""
    return stored(spark, f"{out}/closed", weekly_cases(spark, out).limit(0))


def stream_weekly_cases(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Weekly new-case totals per location, counting reports within a 14-day allowance."""
    out = output or run_dir(spark, "stream_weekly_cases")
    _run(run_weekly_cases(spark, table_path(folder, "daily_reports"), out))
    return weekly_cases(spark, out)
