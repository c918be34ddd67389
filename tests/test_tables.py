"""Stored collections: append, schema-merging scans, range reads and partition replacement."""

import datetime as dt

from pyspark.sql import functions as F

from panelflow.sources.tables import append, read_collection, replace_partitions


def test_append_and_read_collection(spark, scratch):
    path = f"{scratch}/collection-a"
    append(spark.createDataFrame([("x1", "A", "2022-01-01", 1.0)], "_id string, location string, date string, new_cases double"), path)
    # A later load brings a new key; the scan shows the union of fields, absent ones NULL.
    append(spark.createDataFrame([("x2", "A", "2022-01-02", 2.0, 5.0)],
                                 "_id string, location string, date string, new_cases double, excess_mortality double"), path)
    df = read_collection(spark, path)
    assert "_id" not in df.columns and "excess_mortality" in df.columns
    rows = {r["date"]: r for r in df.collect()}
    assert rows["2022-01-01"]["excess_mortality"] is None and rows["2022-01-02"]["excess_mortality"] == 5.0
    assert "_id" in read_collection(spark, path, drop_id=False).columns
    ranged = read_collection(spark, path, where=F.col("date").between("2022-01-02", "2022-01-02"))
    assert [r["date"] for r in ranged.collect()] == ["2022-01-02"]
    # Appending the same rows again keeps both copies: the store only grows.
    append(spark.createDataFrame([("x2", "A", "2022-01-02", 2.0, 5.0)],
                                 "_id string, location string, date string, new_cases double, excess_mortality double"), path)
    assert read_collection(spark, path).count() == 3


def test_replace_partitions_keeps_other_partitions(spark, scratch):
    path = f"{scratch}/partitioned"
    d1, d2 = dt.date(2022, 1, 1), dt.date(2022, 1, 2)
    replace_partitions(spark.createDataFrame([("A", d1, 1.0), ("A", d2, 2.0)], "location string, date date, v double"), path, ["date"])
    for _ in range(2):
        replace_partitions(spark.createDataFrame([("B", d2, 9.0)], "location string, date date, v double"), path, ["date"])
    got = sorted((r["location"], r["date"], r["v"]) for r in spark.read.parquet(path).collect())
    assert got == [("A", d1, 1.0), ("B", d2, 9.0)]
