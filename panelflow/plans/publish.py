"""Publish the stored tables as nested records, in the form that the feed loads read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelflow import schema as S
from panelflow.functions.values import iso_date
from panelflow.plans.panel import compact_facts, entity_dimension, read_entities, read_facts
from panelflow.sources.tables import overwrite, run_dir, table_path

# A record with a long history takes a megabyte, and readers hold thousands of rows of a row group at once.
SMALL_ROW_GROUPS = {"parquet.block.row.count.limit": 32, "parquet.block.size": 16 << 20, "parquet.page.size.row.check.min": 1}


def finite(column: str) -> F.Column:
    """The number, or NULL where JSON has no form for it."""
    return F.when(~F.isnan(column) & (F.abs(column) != float("inf")), F.col(column)).alias(column)


def nested_records(facts: DataFrame, entities: DataFrame) -> DataFrame:
    """(location, n_days, n_values, record): one JSON object per location of either table.

    ``facts`` has one typed row per location and date, ``entities`` one row
    per location.  ``record`` holds the attributes and, under ``data``, one
    object per day in date order.  Keys without a value are left out.
    """
    facts = facts.select("location", F.date_format("date", "yyyy-MM-dd").alias("date"), *[finite(m) for m in S.MEASURES], S.UNITS)
    filled = F.expr(" + ".join(f"CAST({m} IS NOT NULL AS INT)" for m in S.MEASURES))
    histories = facts.groupBy("location").agg(
        F.count(F.lit(1)).alias("n_days"), F.sum(filled).alias("n_values"),
        F.array_sort(F.collect_list(F.struct("date", *S.FACT_LAYOUT[2:]))).alias("data"))
    attributes = entities.select("location", "continent", "population", *[finite(a) for a in S.STATIC_ATTRIBUTES])
    joined = attributes.join(histories, "location", "full_outer")
    data = F.coalesce("data", F.from_json(F.lit("[]"), histories.schema["data"].dataType))
    record = F.struct("location", "continent", "population", *S.STATIC_ATTRIBUTES, data.alias("data"))
    return joined.select(
        "location", F.coalesce("n_days", F.lit(0)).alias("n_days"), F.coalesce("n_values", F.lit(0)).alias("n_values"),
        F.to_json(record, {"ignoreNullFields": "true"}).alias("record"))


def publish_snapshot(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write the current store as feed files under ``output`` and return its records.

    The files form the table ``feed_files``, one file per location, keyed by
    the location's name, so a load can start from ``output`` as its folder.
    """
    out = output or run_dir(spark, "publish_snapshot")
    facts = read_facts(spark, folder).where(F.col("location").isNotNull() & iso_date("date").isNotNull())
    overwrite(nested_records(compact_facts(facts), entity_dimension(read_entities(spark, folder))), f"{out}/records",
              **SMALL_ROW_GROUPS)
    records = spark.read.parquet(f"{out}/records")
    key = F.regexp_extract(F.to_json(F.array("location")), r"(?s)^\[(.*)\]$", 1)
    number = F.monotonically_increasing_id()
    overwrite(records.select(
        number.alias("file_id"), F.format_string("published/%d.json", number).alias("file_name"),
        F.current_timestamp().alias("landed_at"), F.concat(F.lit("{"), key, F.lit(":"), "record", F.lit("}")).alias("body")),
        table_path(out, "feed_files"), **SMALL_ROW_GROUPS)
    return records
