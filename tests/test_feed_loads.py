"""Feed snapshot parsing and loads against a brute-force reading with Python's json module."""

import datetime as dt
import json
import re

import pytest
from pyspark.sql import functions as F

from panelflow import schema as S
from panelflow.functions.values import is_json_object
from panelflow.plans import loads

ISO = re.compile(r"^\d{4}-\d{2}-\d{2}$")
NUM = re.compile(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$")
T0 = dt.datetime(2022, 3, 1, 5, 0, 0)

# A small made-up feed: a drifting key, a roll-up without continent, an empty
# history, a record without location, a truncated copy, trailing garbage, an
# exact re-delivery, a non-ISO date, a repeated object and a later revision.
SNAPSHOT_1 = {
    "AAA": {"continent": "Asia", "location": "Aland", "population": 1000.0,
            "data": [{"date": "2022-03-29", "new_cases": 1.0, "total_deaths": 999.0},
                     {"date": "2022-03-30", "new_cases": 3.0, "total_deaths": 10000.0, "tests_units": "people"}]},
    "ALL": {"location": "World", "data": [{"date": "2022-03-30", "new_cases": 3.0}]},
    "BBB": {"continent": "Europe", "location": "Bland", "data": []},
    "XXX": {"data": [{"date": "2022-03-30", "new_cases": 7.0}]},
}
SNAPSHOT_2 = {
    "AAA": {"continent": "Asia", "location": "Aland", "population": "1001",
            "data": [{"date": "2022-03-30", "new_cases": "4", "total_deaths": 10001.0},
                     {"date": "31.03.2022", "new_cases": 9.0},
                     {"date": "2022-03-31", "new_cases": 5.0, "excess_mortality": "1.2E1"},
                     {"date": "2022-03-31", "new_cases": 6.0}]},
}


def feed_table(spark, scratch, name):
    b1, b2 = json.dumps(SNAPSHOT_1), json.dumps(SNAPSHOT_2)
    rows = [
        (1, "f1.json", T0, b1),
        (2, "f2.json", T0 + dt.timedelta(days=1), b1[: len(b1) // 2]),
        (3, "f3.json", T0 + dt.timedelta(days=2), b2),
        (4, "f4.json", T0 + dt.timedelta(days=3), b1),
        (5, "f5.json", T0 + dt.timedelta(days=4), b2 + " trailing"),
        (6, "f6.json", T0 + dt.timedelta(days=5), ""),
    ]
    folder = f"{scratch}/feed-{name}"
    spark.createDataFrame(rows, "file_id bigint, file_name string, landed_at timestamp, body string") \
        .write.parquet(f"{folder}/feed_files.parquet")
    return folder


@pytest.fixture(scope="module")
def feed(spark, scratch):
    return feed_table(spark, scratch, "small")


def test_quarantine_lists_unparsable_files(spark, feed, scratch):
    got = sorted(r["file_id"] for r in loads.quarantine_bad_files(spark, feed, output=f"{scratch}/q1").collect())
    assert got == [2, 5, 6]


def test_only_one_whole_json_object_is_valid(spark):
    # Made-up bodies: cut off, followed by more text, or not an object.
    bad = ['{"a":1},{"b":2}]', '{"a":1},2] junk', "{'a':1}", '{"a":1}]', '{"a":1}] x', '{"a":1', '{"a":1}{"b":2}', '{"a":1},{"b":2}', "[1]", "1", "", "{", None]
    good = ['{"a":1}', ' {"a": {"b": [1, {"c": "]"}]}}\n', "{}", '{"a":"},{"}']
    df = spark.createDataFrame([(k, t) for k, t in enumerate(good + bad)], "k int, t string").select("k", is_json_object("t").alias("ok"))
    assert {r["k"] for r in df.where("ok").collect()} == set(range(len(good)))


def test_population_keeps_its_text(spark, scratch):
    # Made-up body with numbers that a double would print differently.
    body = '{"A": {"location": "A", "population": 31457210.0, "data": [{}]}, "B": {"population": "1.50"}, "C": {"population" : 1.2E7}}'
    folder = f"{scratch}/population"
    spark.createDataFrame([(1, "f", T0, body)], "file_id bigint, file_name string, landed_at timestamp, body string").write.parquet(f"{folder}/feed_files.parquet")
    got = {r["code"]: (r["population_text"], r["n_days"]) for r in loads.read_keyed_json(spark, folder).collect()}
    assert got == {"A": ("31457210.0", 1), "B": ("1.50", 0), "C": ("1.2E7", 0)}


def test_daily_load_of_a_day_without_rows_empties_it(spark, feed, scratch):
    out = f"{scratch}/daily-empty"
    loads.initial_load(spark, feed, output=out)
    cut = loads.read_feed(spark, feed).withColumn("body", F.regexp_replace("body", "2022-03-31", "2022-04-01"))
    assert loads.load_day(spark, cut, "2022-03-31", f"{out}/facts", f"{out}/quarantine").count() == 0
    dates = {r["date"] for r in spark.read.parquet(f"{out}/facts").collect()}
    assert dates == {dt.date(2022, 3, 29), dt.date(2022, 3, 30)}


def test_keyed_records(spark, feed):
    got = {(r["file_id"], r["code"]): r for r in loads.read_keyed_json(spark, feed).collect()}
    assert len(got) == 4 + 1 + 4
    assert got[(1, "AAA")]["population_text"] == "1000.0" and got[(1, "AAA")]["n_days"] == 2
    assert got[(3, "AAA")]["population_text"] == "1001"
    assert got[(1, "BBB")]["n_days"] == 0 and got[(1, "XXX")]["location"] is None
    assert got[(1, "ALL")]["continent"] is None


def test_initial_load(spark, feed, scratch):
    out = f"{scratch}/load1"
    facts = {(r["location"], r["date"]): r for r in loads.initial_load(spark, feed, output=out).collect()}
    # File 4 re-delivers file 1's body: it counts once, so file 3 stays the latest for Aland.
    assert facts[("Aland", dt.date(2022, 3, 30))]["new_cases"] == 4.0
    assert facts[("Aland", dt.date(2022, 3, 30))]["total_deaths"] == 10001.0
    assert facts[("Aland", dt.date(2022, 3, 29))]["total_deaths"] == 999.0
    assert facts[("Aland", dt.date(2022, 3, 31))]["new_cases"] == 6.0          # last in list order wins
    assert facts[("Aland", dt.date(2022, 3, 31))]["excess_mortality"] is None
    assert facts[(None, dt.date(2022, 3, 30))]["new_cases"] == 7.0
    assert len(facts) == 5
    cols = [c for c in spark.read.parquet(f"{out}/facts").columns if c not in ("location", "date", "month")]
    assert cols == S.MEASURES + S.LATER_FEED_MEASURES + [S.UNITS]
    assert facts[("Aland", dt.date(2022, 3, 29))]["stringency_index"] is None
    ents = {r["location"]: r for r in spark.read.parquet(f"{out}/locations").collect()}
    assert set(ents) == {"Aland", "World", "Bland"}
    assert ents["Aland"]["population"] == 1001 and ents["World"]["continent"] is None
    # A rerun over the same files gives the same table.
    again = loads.initial_load(spark, feed, output=f"{scratch}/load2").collect()
    assert sorted(map(tuple, again), key=str) == sorted(map(tuple, facts.values()), key=str)


def test_daily_load_replaces_only_its_day(spark, feed, scratch):
    out = f"{scratch}/daily"
    loads.initial_load(spark, feed, output=out)
    before = spark.read.parquet(f"{out}/facts").where(F.col("date") != dt.date(2022, 3, 30)).collect()
    files = loads.read_feed(spark, feed)
    for _ in range(2):
        loads.load_day(spark, files, "2022-03-30", f"{out}/facts", f"{out}/quarantine")
    table = spark.read.parquet(f"{out}/facts")
    day = {r["location"]: r["new_cases"] for r in table.where(F.col("date") == dt.date(2022, 3, 30)).collect()}
    assert day == {"Aland": 4.0, "World": 3.0, None: 7.0}
    after = table.where(F.col("date") != dt.date(2022, 3, 30)).select(*spark.read.parquet(f"{out}/facts").columns)
    key = lambda r: (r["location"] or "", r["date"])
    assert sorted([(key(r), r["new_cases"]) for r in after.collect()]) == sorted([(key(r), r["new_cases"]) for r in before])


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_feed_jobs_match_brute_force(spark, data_root, scale):
    sf0001 = f"{data_root}/{scale}"
    files = spark.read.parquet(f"{sf0001}/feed_files.parquet").orderBy("file_id").collect()
    parsed, seen = [], set()
    for f in sorted(files, key=lambda f: (f["landed_at"], f["file_id"])):
        try:
            obj = json.loads(f["body"])
        except ValueError:
            continue
        if not isinstance(obj, dict) or f["body"] in seen:
            continue
        seen.add(f["body"])
        parsed.append((f, obj))
    # discover_keys
    keys = {}
    for f, obj in parsed:
        for rec in obj.values():
            for o in rec.get("data") or []:
                d = o.get("date")
                day = dt.date.fromisoformat(d) if isinstance(d, str) and ISO.match(d) else None
                for k in o:
                    n, first, fd = keys.get(k, (0, f["landed_at"], None))
                    fd = min([x for x in (fd, day) if x is not None], default=None)
                    keys[k] = (n + 1, min(first, f["landed_at"]), fd)
    got = {r["key"]: (r["n_objects"], r["first_landed_at"], r["first_date"])
           for r in loads.discover_keys(spark, sf0001).collect()}
    assert got == keys
    # facts: latest-landed file per (location, date), last object in list order
    best = {}
    for f, obj in parsed:
        for rec in obj.values():
            for pos, o in enumerate(rec.get("data") or []):
                d = o.get("date")
                if not (isinstance(d, str) and ISO.match(d)):
                    continue
                k = (rec.get("location"), d)
                rank = (f["landed_at"], f["file_id"], pos)
                if k not in best or rank > best[k][0]:
                    best[k] = (rank, o)
    facts = loads.initial_load(spark, sf0001).collect()
    assert len(facts) == len(best)
    for r in facts:
        o = best[(r["location"], r["date"].isoformat())][1]
        v = o.get("new_cases")
        want = float(str(v).strip()) if v is not None and NUM.match(str(v)) else None
        assert r["new_cases"] == want
        if S.UNITS in r.asDict():
            assert r[S.UNITS] == o.get(S.UNITS)


def test_snapshot_lag(spark, feed):
    got = {r["file_id"]: (r["newest_date"], r["lag_days"], r["n_locations"], r["n_objects"])
           for r in loads.feed_snapshot_lag(spark, feed).collect()}
    # Files 1 and 4 carry the first snapshot, file 3 the second; the rest are unparsable.
    assert set(got) == {1, 3, 4}
    # Named locations only: Aland and World (Bland has no objects, XXX no location).
    assert got[1] == (dt.date(2022, 3, 30), (T0.date() - dt.date(2022, 3, 30)).days, 2, 4)
    assert got[3][0] == dt.date(2022, 3, 31) and got[3][2:] == (1, 4)
