"""Weekly report, feature drift and audit against SQL and hand-worked rows; the store of snapshot versions."""

import datetime as dt
import json

import pytest

import oracle
from panels import write_tables
from panelflow.plans import loads, monitoring, snapshots

DAY = dt.timedelta(days=1)
LANDED = dt.datetime(2022, 3, 10, 5)


def write_feed(spark, scratch, name, snapshots_by_day):
    """Made-up snapshots of one location, one per day; text stands for itself."""
    rows = []
    for i, data in enumerate(snapshots_by_day):
        body = data if isinstance(data, str) else json.dumps({"AAA": {"location": "A", "data": data}})
        rows.append((i + 1, f"f{i + 1}", LANDED + i * DAY, body))
    folder = f"{scratch}/{name}"
    spark.createDataFrame(rows, "file_id bigint, file_name string, landed_at timestamp, body string") \
        .write.parquet(f"{folder}/feed_files.parquet")
    return folder


SNAPSHOTS = [
    [{"date": "2022-03-08", "new_cases": 1.0}, {"date": "2022-03-09", "new_cases": 2.0, "tests_units": "people"}],
    # The first day is written differently, the second is revised.
    [{"date": "2022-03-08", "new_cases": "1.0E0", "new_deaths": "NaN"}, {"date": "2022-03-09", "new_cases": 3.0, "tests_units": "people"}],
    '{"AAA": {"location": "A", "da',
    # Back to an older figure; a date that is no ISO date; a repeated object.
    [{"date": "2022-03-09", "new_cases": 2.0, "tests_units": "people"}, {"date": "10.03.2022", "new_cases": 7.0},
     {"date": "2022-03-10", "new_cases": 4.0}, {"date": "2022-03-10", "total_cases": 5.0}],
]
VERSIONS = [("2022-03-08", 1, 1, 1.0, None), ("2022-03-09", 1, 1, 2.0, None), ("2022-03-09", 2, 2, 3.0, None),
            ("2022-03-09", 3, 4, 2.0, None), ("2022-03-10", 1, 4, None, 5.0)]


def listed(df):
    return sorted((str(r["date"]), r["version"], r["file_id"], r["new_cases"], r["total_cases"]) for r in df.collect())


def test_store_keeps_every_version_once(spark, scratch):
    folder = write_feed(spark, scratch, "versions-feed", SNAPSHOTS)
    out = f"{scratch}/versions-store"
    assert listed(snapshots.append_snapshot_changes(spark, folder, out)) == VERSIONS
    assert listed(snapshots.append_snapshot_changes(spark, folder, out)) == VERSIONS


def test_store_grows_file_by_file_to_the_same_versions(spark, scratch):
    files = loads.read_feed(spark, write_feed(spark, scratch, "stepwise-feed", SNAPSHOTS))
    store = f"{scratch}/stepwise-store"
    for last in (1, 2, 4):
        found = snapshots.append_changes(files.where(f"file_id <= {last}"), store)
    assert sorted((str(r["date"]), r["version"], r["file_id"]) for r in found.collect()) == [v[:3] for v in VERSIONS]


def test_store_ignores_what_an_interrupted_load_left(spark, scratch):
    files = loads.read_feed(spark, write_feed(spark, scratch, "broken-feed", SNAPSHOTS))
    store = f"{scratch}/broken-store"
    snapshots.append_changes(files.where("file_id = 1"), store)
    # Versions of a run that ended before it was listed, made up for this test.
    spark.read.parquet(f"{store}/versions").drop("run", "file_id").write.parquet(f"{store}/versions/run=lost/file_id=2")
    found = snapshots.append_changes(files, store)
    assert sorted((str(r["date"]), r["version"], r["file_id"]) for r in found.collect()) == [v[:3] for v in VERSIONS]


def test_audit_lists_missing_and_differing_days(spark, scratch):
    folder = write_tables(spark, scratch, [
        dict(location="A", date="2022-03-07", new_cases=9), dict(location="A", date="2022-03-08", new_cases=1),
        dict(location="A", date="2022-03-09", new_cases=8), dict(location="B", date="2022-03-09", new_cases=8)], [])
    data = [{"date": f"2022-03-{d:02}", "new_cases": d - 7} for d in (8, 9, 10)]
    body = json.dumps({"AAA": {"location": "A", "data": data}})
    spark.createDataFrame([(1, "f1", LANDED, body)], "file_id bigint, file_name string, landed_at timestamp, body string") \
        .write.parquet(f"{folder}/feed_files.parquet")
    out = f"{scratch}/reload"
    got = sorted(tuple(r) for r in monitoring.reconcile_store_with_feed(spark, folder, out).collect())
    assert got == [("A", 3, 3, 1, 1, 1, dt.date(2022, 3, 9)), ("B", 1, 0, 0, 1, 0, None)]
    assert sorted((str(r["date"]), r["reason"]) for r in spark.read.parquet(out).collect()) == [
        ("2022-03-09", "differs"), ("2022-03-10", "missing")]
