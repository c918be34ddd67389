"""Worked edge cases of the panel, windows, ratios and version rules."""

import datetime as dt

import pytest

from panels import EDGE_ENTITIES, SNAP, edge_panel, write_tables
from panelflow.functions.values import ratio
from panelflow.plans import store
from panelflow.plans.panel import compact_facts, read_facts

D = dt.date


@pytest.fixture(scope="module")
def edge_folder(spark, scratch):
    return write_tables(spark, scratch, edge_panel(), EDGE_ENTITIES)


def by_key(df, col):
    return {(r["location"], r["date"]): r[col] for r in df.collect()}


def test_death_ratio_rules(spark):
    rows = [(0.0, 0.0), (1.0, 1.0), (1.0, 0.0), (1.0, 3.0), (None, 3.0), (2.0, 5.0), (-2.0, 0.0)]
    df = spark.createDataFrame(rows, "a double, b double").select(ratio("a", "b").alias("r"))
    assert [r["r"] for r in df.collect()] == [None, 1.0, 0.0, 0.33333, None, 0.4, 0.0]


def test_top_rows_compares_numbers(spark, scratch):
    # Text order would put "999.0" above "10000.0".
    folder = write_tables(spark, scratch, [dict(location="A", date="2022-01-01", total_deaths="999.0"),
                                           dict(location="B", date="2022-01-01", total_deaths="10000.0"),
                                           dict(location="C", date="2022-01-01")], EDGE_ENTITIES)
    got = [(r["rank"], r["location"]) for r in store.top_rows(spark, folder).collect()]
    assert got[:3] == [(1, "B"), (2, "A"), (3, "C")]


def test_latest_version_and_tie_rule(spark, scratch):
    later = SNAP + dt.timedelta(days=1)
    facts = [
        dict(location="A", date="2022-01-01", new_cases="1", snapshot_at=SNAP),
        dict(location="A", date="2022-01-01", new_cases="2", snapshot_at=later),
        dict(location="A", date="2022-01-01", new_cases="2", snapshot_at=later),   # exact copy
        dict(location="B", date="2022-01-01", new_cases="5", snapshot_at=SNAP),
        dict(location="B", date="2022-01-01", new_cases=None, total_cases="9", snapshot_at=SNAP),
        dict(location="C", date="2022-01-01", total_cases="1", new_cases="n/a", snapshot_at=SNAP),
        dict(location="C", date="2022-01-01", total_cases="1", new_cases="NaN", snapshot_at=SNAP),
    ]
    folder = write_tables(spark, scratch, facts, EDGE_ENTITIES)
    p = {r["location"]: r for r in compact_facts(read_facts(spark, folder)).collect()}
    assert p["A"]["new_cases"] == 2.0
    # Tie on snapshot_at: compare the rows column by column, NULL lowest: total_cases '9' beats NULL.
    assert p["B"]["total_cases"] == 9.0 and p["B"]["new_cases"] is None
    # 'n/a' > 'NaN' as text, and both parse to NULL.
    assert p["C"]["new_cases"] is None
    assert len(p) == 3


def test_number_parsing(spark):
    from panelflow.functions.values import is_bad_number_text, parse_number, whole_number
    vals = [" 1.5 ", "NaN", "nan", "1.2345678E7", "", "  ", "n/a", "1.5d", "0x10", "Infinity", "-3", "+.5", "7."]
    df = spark.createDataFrame([(v,) for v in vals], "v string").select(
        "v", parse_number("v").alias("d"), is_bad_number_text("v").alias("bad"), whole_number("v").alias("w"))
    got = {r["v"]: (r["d"], r["bad"], r["w"]) for r in df.collect()}
    assert got[" 1.5 "] == (1.5, False, 2)
    assert got["NaN"][:2] == (None, False) and got["nan"][:2] == (None, False)
    assert got["1.2345678E7"][0] == 12345678.0
    assert got[""][:2] == (None, False) and got["  "][:2] == (None, False)
    assert got["n/a"][:2] == (None, True)
    assert got["1.5d"][:2] == (None, True) and got["0x10"][:2] == (None, True)
    assert got["Infinity"][:2] == (None, True)
    assert got["-3"] == (-3.0, False, -3) and got["+.5"][0] == 0.5 and got["7."][0] == 7.0


def test_population_rounds_half_away_from_zero(spark, scratch):
    ents = [dict(location="A", continent="Europe", population="12.5"),
            dict(location="B", continent="Europe", population="123.0"),
            dict(location="C", continent="Europe", population="abc"),
            dict(location="D", continent=None, population=None)]
    folder = write_tables(spark, scratch, edge_panel(), ents)
    got = {r["location"]: r["population"] for r in store.cast_population(spark, folder).collect()}
    assert got == {"A": 13, "B": 123, "C": None, "D": None}


def test_quarantine_of_bad_cells(spark, scratch):
    # Made-up stored cells, some deliberately malformed.
    facts = [dict(location="A", date="2022-01-01", new_cases="n/a", total_cases=" 12 ", new_deaths="NaN",
                  icu_patients="", hosp_patients="1,5")]
    folder = write_tables(spark, scratch, facts, EDGE_ENTITIES)
    got = sorted((r["column"], r["value"]) for r in store.cast_measures_strict(spark, folder).collect())
    assert got == [("hosp_patients", "1,5"), ("new_cases", "n/a")]


def test_compaction_quarantines_rows_without_keys(spark, scratch):
    facts = edge_panel() + [dict(location=None, date="2022-01-01", new_cases=1),
                            dict(location="A", date="01.02.2022", new_cases=1)]
    folder = write_tables(spark, scratch, facts, EDGE_ENTITIES)
    out = f"{scratch}/compact-{id(facts)}"
    table = store.compact_fact_store(spark, folder, output=out)
    assert table.count() == 7
    assert spark.read.parquet(f"{out}/quarantine").count() == 2


def test_rows_with_an_impossible_day_are_quarantined(spark, scratch):
    folder = write_tables(spark, scratch, [dict(location="A", date="2021-02-28", new_cases="1"), dict(location="A", date="2021-02-30", new_cases="2")], EDGE_ENTITIES)
    out = f"{scratch}/impossible-day"
    assert store.compact_fact_store(spark, folder, output=out).count() == 1
    assert [r["date"] for r in spark.read.parquet(f"{out}/quarantine").collect()] == ["2021-02-30"]


def test_rows_with_bad_cells_are_quarantined_whole(spark, scratch):
    rows = [dict(location="A", date="2021-02-28", new_cases="n/a", total_cases="7"), dict(location="B", date="2021-02-28", new_cases="2")]
    out = f"{scratch}/bad-cells"
    cells = store.cast_measures_strict(spark, write_tables(spark, scratch, rows, EDGE_ENTITIES), output=out).collect()
    assert [(r["location"], r["column"], r["value"]) for r in cells] == [("A", "new_cases", "n/a")]
    assert [r["total_cases"] for r in spark.read.parquet(out).collect()] == ["7"]


def test_duplicate_count_tells_columns_and_missing_values_apart(spark, scratch):
    rows = [dict(location="A", total_cases="1"), dict(location="A", new_cases="1"), dict(location="A", total_cases="1", date="2022-01-02"),
            dict(location="A"), dict(location="A", total_cases=""), dict(location='A","total_cases":"1'), dict()]
    counted = store.duplicate_count(spark, write_tables(spark, scratch, rows, [])).first()
    assert (counted["n_rows"], counted["n_duplicates"]) == (7, 1)
    counted = store.duplicate_count(spark, write_tables(spark, scratch, [], [])).first()
    assert (counted["n_rows"], counted["n_duplicates"]) == (0, 0)
