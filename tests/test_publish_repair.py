"""Repaired totals against the definition, published records against a fresh load of them."""

import itertools
import json
import random

import numpy as np
import pytest
from pyarrow import dataset

from panels import write_tables

from panelflow import schema as S
from panelflow.plans import loads, publish, repair, store


def closest_series(values):
    """Each value lies between the means of all stretches around it."""
    n = len(values)
    mean = lambda a, b: sum(values[a:b + 1]) / (b - a + 1)
    return [max(0.0, max(min(mean(a, b) for b in range(i, n)) for a in range(i + 1))) for i in range(n)]


def test_series_equal_the_definition():
    rng = random.Random(4)
    for n in range(12):
        values = [float(rng.randint(-5, 20)) for _ in range(n)]
        got = repair.never_falling(np.array(values))
        assert got.tolist() == pytest.approx(closest_series(values))
        assert repair.never_falling(got).tolist() == got.tolist()


def test_repaired_totals(spark, scratch):
    days = {"A": [5, None, 9, 3, 12], "B": [1, 2, 2, 7, 8], "C": [None, None, None, None, None], "D": [-4, -1, 2, 1.5, 3]}
    facts = [dict(location=k, date=f"2022-04-{d + 1:02d}", total_cases=v, total_deaths=7) for k, vs in days.items() for d, v in enumerate(vs)]
    facts += [dict(location=None, date="2022-04-01", total_cases=1), dict(location="A", date="soon", total_cases=1)]
    folder = write_tables(spark, scratch, facts, [])
    rows = repair.repair_cumulative_totals(spark, folder).orderBy("location", "date").collect()
    got = {k: [(r.total_cases, r.new_cases) for r in group] for k, group in itertools.groupby(rows, lambda r: r.location)}
    assert got == {
        "A": [(5, None), (None, None), (6, 1), (6, 0), (12, 6)],
        "B": [(1, None), (2, 1), (2, 0), (7, 5), (8, 1)],
        "C": [(None, None)] * 5,
        "D": [(0, None), (0, 0), (1.75, 1.75), (1.75, 0), (3, 1.25)]}
    assert {(r.total_deaths, r.new_deaths) for r in rows} == {(7, None), (7, 0)}


def test_published_records_load_again(spark, scratch):
    name = 'São "T"\n\\[x]'
    facts = [dict(location=name, date=f"2022-04-{d:02d}", total_cases=d / 3, new_cases="1.2345678E7", tests_units='tests "done"\n') for d in (3, 1, 2)]
    facts += [dict(location="Plain", date="2022-04-01", new_cases="NaN"), dict(location=None, date="2022-04-01")]
    entities = [dict(location=name, continent="Europe", population="1000.0", median_age=float("nan"), gdp_per_capita=0.1),
                dict(location="No facts", continent="Asia", population=None)]
    folder = write_tables(spark, scratch, facts, entities)
    out = f"{folder}/published"
    got = {r.location: r for r in publish.publish_snapshot(spark, folder, out).collect()}
    assert {k: (r.n_days, r.n_values) for k, r in got.items()} == {name: (3, 6), "Plain": (1, 0), "No facts": (0, 0)}
    record = json.loads(got[name].record)
    assert [d["date"] for d in record.pop("data")] == ["2022-04-01", "2022-04-02", "2022-04-03"]
    assert record == {"location": name, "continent": "Europe", "population": 1000, "gdp_per_capita": 0.1}
    assert json.loads(got["No facts"].record) == {"location": "No facts", "continent": "Asia", "data": []}
    columns = ["location", "date", *S.MEASURES, S.UNITS]
    loaded = loads.initial_load(spark, out).select(columns)
    stored = store.compact_fact_store(spark, folder).select(columns)
    assert sorted(loaded.collect(), key=str) == sorted(stored.collect(), key=str)


def test_readers_hold_few_published_records_at_once(spark, scratch):
    facts = [dict(location=f"Place {k}", date="2022-04-01", new_cases=k) for k in range(100)]
    out = f"{scratch}/many_records"
    assert publish.publish_snapshot(spark, write_tables(spark, scratch, facts, []), out).count() == 100
    for table in ("records", "feed_files.parquet"):
        groups = [group.num_rows for file in dataset.dataset(f"{out}/{table}").get_fragments() for group in file.row_groups]
        assert sum(groups) == 100 and max(groups) <= 32
