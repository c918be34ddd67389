"""Refreshing the compacted table touches only the months of newer loads."""

import datetime as dt
import os

from pyspark.sql import functions as F

from panelflow.plans import refresh, store
from panelflow.plans.panel import read_facts


def files(table):
    return {f"{folder}/{name}" for folder, _, names in os.walk(f"{table}/facts") for name in names if name.endswith(".parquet")}


def test_refreshed_table_equals_full_compaction(spark, sf0001, scratch):
    table = f"{scratch}/refreshed"
    assert refresh.refresh_facts_store(spark, sf0001, output=table).count() > 0
    got = spark.read.parquet(f"{table}/facts").drop("month")
    want = store.compact_fact_store(spark, sf0001).select(got.columns)
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()

    before = files(table)
    assert refresh.refresh_facts_store(spark, sf0001, output=table).isEmpty()
    assert files(table) == before

    # One more load: a revised figure, a known day with equal figures, a new location and a row without a date.
    facts = read_facts(spark, sf0001)
    loaded = facts.agg(F.max("snapshot_at")).first()[0] + dt.timedelta(hours=1)
    place, day = got.where("date BETWEEN '2021-06-01' AND '2021-06-30' AND new_cases IS NOT NULL").select("location", "date").orderBy("location", "date").first()
    latest = facts.where((F.col("location") == place) & (F.col("date") == str(day))).orderBy(F.desc("snapshot_at")).limit(1)
    rows = (latest.withColumn("new_cases", F.lit("123456789"))
            .union(latest.withColumn("location", F.lit("Newland"))).union(latest.withColumn("date", F.lit(None).cast("string"))))
    changes = refresh.refresh_table(facts.union(rows.withColumn("snapshot_at", F.lit(loaded)).select(facts.columns)), table)
    assert {(r.location, r.change, r.new_cases_after == 123456789) for r in changes.collect()} == {(place, "revised", True), ("Newland", "new", False)}
    assert changes.where("change = 'revised'").first()["changed_columns"] == ["new_cases"]
    assert {name.split("month=")[1][:7] for name in before ^ files(table)} == {"2021-06"}
