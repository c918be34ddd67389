"""Report stream jobs, batch and streaming, against a brute-force reading in Python."""

import datetime as dt
import json
import math
import re
import uuid

import pytest
from pyspark.sql import functions as F

from panelflow import schema as S
from panelflow.plans import reports, store
from panelflow.streaming import reports as streams

ISO = re.compile(r"^\d{4}-\d{2}-\d{2}$")
NUM = re.compile(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$")
UTC = dt.timezone.utc


def num(v):
    if v is None:
        return None
    t = v if isinstance(v, str) else json.dumps(v)
    return float(t.strip()) if NUM.match(t) else None


def valid_reports(rows):
    out = []
    for r in rows:
        try:
            p = json.loads(r["payload"])
        except ValueError:
            continue
        if not isinstance(p, dict) or p.get("location") is None:
            continue
        d = p.get("date")
        if not (isinstance(d, str) and ISO.match(d)):
            continue
        try:
            day = dt.date.fromisoformat(d)
        except ValueError:
            continue
        out.append((r, p, day))
    return out


@pytest.fixture(scope="module")
def raw(spark, sf001):
    return spark.read.parquet(f"{sf001}/daily_reports.parquet").orderBy("report_id").collect()


@pytest.fixture(scope="module")
def odd(data_root):
    return f"{data_root}/odd"


@pytest.fixture(scope="module")
def odd_raw(spark, odd):
    return spark.read.parquet(f"{odd}/daily_reports.parquet").orderBy("report_id").collect()


def latest_by_pair(raw):
    best = {}
    for r, p, day in valid_reports(raw):
        k = (p["location"], day)
        if k not in best or (r["received_at"], r["report_id"]) > (best[k][0]["received_at"], best[k][0]["report_id"]):
            best[k] = (r, p)
    return best


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_infer_records(spark, sf001, raw, odd, odd_raw, which):
    if which == "odd":
        sf001, raw = odd, odd_raw
    got = {r["report_id"]: r for r in reports.infer_records(spark, sf001).collect()}
    objs = {}
    for r in raw:
        try:
            p = json.loads(r["payload"])
        except ValueError:
            continue
        if isinstance(p, dict):
            objs[r["report_id"]] = p
    assert set(got) == set(objs)
    for rid, p in objs.items():
        g = got[rid]
        assert g["location"] == p.get("location") and g["note"] == p.get("note")
        assert g["new_cases"] == num(p.get("new_cases"))
        d = p.get("date")
        assert g["date"] == (dt.date.fromisoformat(d) if isinstance(d, str) and ISO.match(d) else None)


def split_source(spark, sf001, scratch, parts=4):
    """The report table split into ``parts`` files by arrival order, in a new source folder."""
    src = f"{scratch}/stream-src-{uuid.uuid4().hex}"
    df = spark.read.parquet(f"{sf001}/daily_reports.parquet")
    bounds = df.agg(F.min("report_id"), F.max("report_id")).first()
    step = (bounds[1] - bounds[0]) // parts + 1
    files = []
    for i in range(parts):
        part = df.where((F.col("report_id") >= bounds[0] + i * step) & (F.col("report_id") < bounds[0] + (i + 1) * step))
        path = f"{scratch}/stream-parts-{uuid.uuid4().hex}"
        part.coalesce(1).write.parquet(path)
        files.append(path)
    return src, files


def feed(spark, files, src):
    """Deliver parts into the source folder (one Parquet file each)."""
    for path in files:
        spark.read.parquet(path).coalesce(1).write.mode("append").parquet(src)


def test_stream_upsert_survives_restart(spark, sf001, scratch, raw):
    src, files = split_source(spark, sf001, scratch)
    out = f"{scratch}/stream-out-{uuid.uuid4().hex}"
    feed(spark, files[:2], src)
    streams._run(streams.run_daily_reports(spark, src, out, max_files_per_trigger=1))
    feed(spark, files[2:], src)
    streams._run(streams.run_daily_reports(spark, src, out, max_files_per_trigger=1))
    # Running again with nothing new changes nothing.
    streams._run(streams.run_daily_reports(spark, src, out))
    table = streams.daily_reports(spark, out).collect()
    best = latest_by_pair(raw)
    assert len(table) == len(best)
    for r in table:
        rep, p = best[(r["location"], r["date"])]
        assert r["received_at"] == rep["received_at"]
        for m in S.REPORT_MEASURES:
            assert r[m] == num(p.get(m)), m
    n_invalid = len(raw) - len(valid_reports(raw))
    assert spark.read.parquet(f"{out}/quarantine").count() == n_invalid


def test_stream_counts_and_status_survive_restart(spark, sf001, scratch, raw):
    src, files = split_source(spark, sf001, scratch, parts=3)
    out_c, out_s, out_l = (f"{scratch}/{n}-{uuid.uuid4().hex}" for n in ("counts", "status", "late"))
    for chunk in (files[:1], files[1:]):
        feed(spark, chunk, src)
        streams._run(streams.run_report_counts(spark, src, out_c, max_files_per_trigger=1))
        streams._run(streams.run_latest_per_location(spark, src, out_s, max_files_per_trigger=1))
        streams._run(streams.run_late_reports(spark, src, out_l, max_files_per_trigger=1))
    # counts per UTC arrival day
    valid_ids = {r["report_id"] for r, _, _ in valid_reports(raw)}
    want = {}
    for r in raw:
        day = r["received_at"].astimezone(UTC).date() if r["received_at"].tzinfo else r["received_at"].date()
        d, bad, payloads = want.get(day, (0, 0, set()))
        want[day] = (d + 1, bad + (r["report_id"] not in valid_ids), payloads | {r["payload"]})
    c = streams.report_counts(spark, out_c).collect()
    assert {r["arrival_day"]: (r["deliveries"], r["invalid"], r["distinct_payloads"]) for r in c} == {k: (a, b, len(s)) for k, (a, b, s) in want.items()}
    # latest status per location
    status = {}
    for r, p, day in valid_reports(raw):
        k = (day, r["received_at"], r["report_id"])
        if p["location"] not in status or k > status[p["location"]][0]:
            status[p["location"]] = (k, num(p.get("new_cases")))
    got = {r["location"]: (r["latest_date"], r["new_cases"]) for r in streams.latest_per_location(spark, out_s).collect()}
    assert got == {loc: (k[0], v) for loc, (k, v) in status.items()}
    # late reports: each once
    late = {r["report_id"] for r, p, day in valid_reports(raw)
            if (r["received_at"].astimezone(UTC).date() - day).days >= 8}
    got_late = [r["report_id"] for r in spark.read.parquet(f"{out_l}/late").collect()]
    assert sorted(got_late) == sorted(late)


def test_weekly_cases_allowance(spark, sf001, raw):
    got = {(r["location"], r["week_start"]): (r["new_cases"], r["n_days"])
           for r in streams.stream_weekly_cases(spark, sf001).collect()}
    best = {}
    for r, p, day in valid_reports(raw):
        ws = day - dt.timedelta(days=day.weekday())
        deadline = dt.datetime.combine(ws + dt.timedelta(days=21), dt.time(), UTC)
        if r["received_at"].astimezone(UTC) >= deadline:
            continue
        k = (p["location"], day)
        if k not in best or (r["received_at"], r["report_id"]) > best[k][0]:
            best[k] = ((r["received_at"], r["report_id"]), num(p.get("new_cases")), ws)
    want = {}
    for (loc, day), (_, v, ws) in best.items():
        s, n = want.get((loc, ws), (None, 0))
        want[(loc, ws)] = (v if s is None else (s if v is None else s + v), n + 1)
    assert set(got) == set(want)
    for k, (s, n) in want.items():
        assert got[k][1] == n
        assert (got[k][0] is None and s is None) or math.isclose(got[k][0], s, rel_tol=1e-9)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_lateness_and_distinct_locations(spark, sf001, raw, odd, odd_raw, which):
    if which == "odd":
        sf001, raw = odd, odd_raw
    delays = {}
    for r, p, day in valid_reports(raw):
        h = (r["received_at"].astimezone(UTC) - dt.datetime.combine(day, dt.time(), UTC)).total_seconds() / 3600
        delays.setdefault(p["location"], []).append(h)
    for r in reports.report_lateness(spark, sf001).collect():
        d = sorted(delays[r["location"]])
        n = len(d)
        assert r["n_reports"] == n and math.isclose(r["max_delay_hours"], d[-1])
        for q, name in [(0.5, "p50_delay_hours"), (0.95, "p95_delay_hours")]:
            ranks = [i + 1 for i, v in enumerate(d) if math.isclose(v, r[name], rel_tol=1e-12)]
            assert ranks and min(abs(k - math.ceil(q * n)) for k in ranks) <= max(1, 0.01 * n)
    per_date = {}
    for r, p, day in valid_reports(raw):
        locs, n = per_date.get(day, (set(), 0))
        per_date[day] = (locs | {p["location"]}, n + 1)
    for r in reports.approx_distinct_locations_per_date(spark, sf001).collect():
        locs, n = per_date[r["date"]]
        assert r["n_reports"] == n and abs(r["locations"] - len(locs)) <= 0.05 * len(locs)


def test_upsert_prefers_newer_source(spark, sf001, raw, scratch):
    out = f"{scratch}/merged-{uuid.uuid4().hex}"
    store.compact_fact_store(spark, sf001, output=out)
    before = {(r["location"], r["date"]): r for r in spark.read.parquet(f"{out}/facts").collect()}
    got = {(r["location"], r["date"]): r for r in reports.upsert_reports_into_facts(spark, sf001, output=out).collect()}
    best = latest_by_pair(raw)
    assert set(got) == set(before) | set(best)
    for key, row in got.items():
        old, (rep, payload) = before.get(key), best.get(key, (None, None))
        newer = rep is not None and (old is None or rep["received_at"] > old["snapshot_at"])
        assert row["source"] == ("report" if newer else "store")
        for count in reports.COUNTS:
            assert row[count] == (num(payload.get(count)) if newer else old[count])
    assert {r["source"] for r in got.values()} == {"report", "store"}
    # The other measures stay, and merging the same reports again adds nothing.
    n_rows = spark.read.parquet(f"{out}/facts").count()
    after = {(r["location"], r["date"]): r for r in reports.current_facts(spark, f"{out}/facts").collect()}
    assert all(after[k]["stringency_index"] == r["stringency_index"] for k, r in before.items())
    reports.upsert_reports_into_facts(spark, sf001, output=out)
    assert spark.read.parquet(f"{out}/facts").count() == n_rows


def test_reports_far_out_of_order_all_count(spark, scratch):
    # Made-up deliveries, one file each: a later file can bring a much earlier arrival day.
    src, out, status = (f"{scratch}/{n}-{uuid.uuid4().hex}" for n in ("order-src", "order-counts", "order-status"))
    for k, day in enumerate([10, 12, 5, 13]):
        row = (k, dt.datetime(2022, 1, day, 6), f'{{"location": "A", "date": "2022-01-{day - 1:02d}", "new_cases": {day}}}')
        spark.createDataFrame([row], "report_id bigint, received_at timestamp, payload string").coalesce(1).write.mode("append").parquet(src)
        streams._run(streams.run_report_counts(spark, src, out))
        streams._run(streams.run_latest_per_location(spark, src, status))
    assert sorted((r["arrival_day"].day, r["deliveries"]) for r in streams.report_counts(spark, out).collect()) == [(5, 1), (10, 1), (12, 1), (13, 1)]
    assert [(r["latest_date"].day, r["new_cases"]) for r in streams.latest_per_location(spark, status).collect()] == [(12, 13.0)]


def test_a_batch_stopped_midway_is_repeated_without_loss(spark, scratch, monkeypatch):
    # Made-up deliveries; the second batch fails after its rows are stored and before its progress is.
    src, out = (f"{scratch}/{n}-{uuid.uuid4().hex}" for n in ("stop-src", "stop-out"))
    deliver = lambda k: spark.createDataFrame(
        [(k, dt.datetime(2022, 1, 3 + k, 6), f'{{"location": "L{k}", "date": "2022-01-02", "new_cases": {k}}}')],
        "report_id bigint, received_at timestamp, payload string").coalesce(1).write.mode("append").parquet(src)
    deliver(1)
    streams._run(streams.run_latest_per_location(spark, src, out))
    deliver(2)
    store_batch = streams.store_batch

    def stop(*args):
        store_batch(*args)
        raise RuntimeError("stopped")

    monkeypatch.setattr(streams, "store_batch", stop)
    with pytest.raises(Exception):
        streams._run(streams.run_latest_per_location(spark, src, out))
    monkeypatch.undo()
    streams._run(streams.run_latest_per_location(spark, src, out))
    assert {r["location"]: r["new_cases"] for r in streams.latest_per_location(spark, out).collect()} == {"L1": 1.0, "L2": 2.0}


def test_stream_jobs_on_a_stream_without_valid_reports(spark, scratch):
    # Made-up deliveries: one truncated payload and one without a date.
    folder = f"{scratch}/no-valid-{uuid.uuid4().hex}"
    rows = [(1, dt.datetime(2022, 1, 2, 6, 0), '{"location": "A", "date": "2022-01-0'),
            (2, dt.datetime(2022, 1, 2, 7, 0), '{"location": "A", "new_cases": 3}')]
    spark.createDataFrame(rows, "report_id bigint, received_at timestamp, payload string").write.parquet(
        f"{folder}/daily_reports.parquet")
    assert streams.stream_daily_reports(spark, folder).count() == 0
    assert streams.stream_latest_per_location(spark, folder).count() == 0
    assert streams.stream_late_reports(spark, folder).count() == 0
    assert streams.stream_weekly_cases(spark, folder).count() == 0
    counts = streams.stream_report_counts(spark, folder).collect()
    assert [(r["deliveries"], r["invalid"], r["distinct_payloads"]) for r in counts] == [(2, 2, 2)]


def test_closed_weeks_are_emitted_once_with_final_totals(spark, sf001, scratch):
    src, files = split_source(spark, sf001, scratch, parts=3)
    out = f"{scratch}/weeks-{uuid.uuid4().hex}"
    for chunk in (files[:1], files[1:2], files[2:]):
        feed(spark, chunk, src)
        streams._run(streams.run_weekly_cases(spark, src, out, max_files_per_trigger=1))
    emitted = streams.closed_weeks(spark, out).collect()
    keys = [(r["location"], r["week_start"]) for r in emitted]
    assert len(keys) == len(set(keys)) and keys
    final = {(r["location"], r["week_start"]): (r["new_cases"], r["n_days"])
             for r in streams.weekly_cases(spark, out).collect()}
    for r in emitted:
        assert final[(r["location"], r["week_start"])] == (r["new_cases"], r["n_days"])
    now = spark.read.parquet(f"{sf001}/daily_reports.parquet").agg(F.max("received_at")).first()[0]
    for (_, ws) in keys:
        deadline = dt.datetime.combine(ws + dt.timedelta(days=21), dt.time(), UTC)
        assert deadline <= now.astimezone(UTC)


def test_each_week_is_written_by_the_batch_that_closes_it(spark, scratch):
    def report(number, day, arrival, cases):
        return number, dt.datetime.fromisoformat(arrival).replace(tzinfo=UTC), json.dumps({"location": "A", "date": day, "new_cases": cases})

    # The week of Monday 3 January closes on the 24th at midnight.
    batches = [
        [report(1, "2022-01-03", "2022-01-04T08:00:00", 5), report(2, "2022-01-09", "2022-01-23T23:59:59", 2)],
        [report(3, "2022-01-10", "2022-01-24T00:00:00", 7), report(4, "2022-01-04", "2022-01-24T00:00:01", 100)],
        [report(5, "2022-01-24", "2022-01-25T09:00:00", 1)],
        [report(6, "2022-01-25", "2022-01-31T09:00:00", 1)],
    ]
    src, out = f"{scratch}/closing-{uuid.uuid4().hex}", f"{scratch}/weeks-{uuid.uuid4().hex}"
    for batch in batches:
        spark.createDataFrame(batch, streams.REPORT_SCHEMA).coalesce(1).write.mode("append").parquet(src)
        streams._run(streams.run_weekly_cases(spark, src, out))
    closed = spark.read.parquet(f"{out}/closed").orderBy("week_start").collect()
    assert [(r["week_start"].isoformat(), r["new_cases"], r["n_days"], r["batch_id"]) for r in closed] == [
        ("2022-01-03", 7.0, 2, 1), ("2022-01-10", 7.0, 1, 3)]
