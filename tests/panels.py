"""Small stored tables built by the tests, written as Parquet into a scratch folder."""

from __future__ import annotations

import datetime as dt
import uuid

from panelflow import schema as S

FACT_COLUMNS = ["location", "date"] + S.MEASURES_BEFORE_UNITS + [S.UNITS] + S.MEASURES_AFTER_UNITS + ["excess_mortality"]
ENTITY_COLUMNS = ["location", "continent", "population"] + S.STATIC_ATTRIBUTES
SNAP = dt.datetime(2022, 5, 1, 12, 0, 0)


def _text(v):
    if v is None:
        return None
    return v if isinstance(v, str) else repr(float(v))


def fact_rows(rows: list[dict]) -> list[tuple]:
    out = []
    for r in rows:
        vals = [r.get("location"), r.get("date")]
        vals += [_text(r.get(c)) for c in FACT_COLUMNS[2:]]
        vals.append(r.get("snapshot_at", SNAP))
        out.append(tuple(vals))
    return out


def write_tables(spark, scratch: str, facts: list[dict], entities: list[dict]) -> str:
    """Write daily_facts and entity_info tables with the stored (text) layout; returns the folder."""
    folder = f"{scratch}/tables-{uuid.uuid4().hex}"
    fschema = ", ".join(f"`{c}` string" for c in FACT_COLUMNS) + ", snapshot_at timestamp"
    spark.createDataFrame(fact_rows(facts), fschema).coalesce(1).write.parquet(f"{folder}/daily_facts.parquet")
    erows = []
    for e in entities:
        erows.append((e["location"], e.get("continent"), _text(e.get("population")),
                      *[e.get(a) for a in S.STATIC_ATTRIBUTES], e.get("snapshot_at", SNAP)))
    eschema = ("location string, continent string, population string, "
               + ", ".join(f"{a} double" for a in S.STATIC_ATTRIBUTES) + ", snapshot_at timestamp")
    spark.createDataFrame(erows, eschema).coalesce(1).write.parquet(f"{folder}/entity_info.parquet")
    return folder


def edge_panel() -> list[dict]:
    """Two locations with a missing new_cases, a calendar gap, x/0 and 0/0 ratios."""
    rows = [
        ("A", "2022-03-29", 1, 0, 0), ("A", "2022-03-30", 3, 1, 1), ("A", "2022-03-31", None, 1, 0),
        ("A", "2022-04-01", 8, 1, 3), ("A", "2022-04-03", 4, None, 3), ("A", "2022-04-04", 6, 2, 5),
        ("B", "2022-04-01", 5, 0, 2),
    ]
    return [dict(location=l, date=d, new_cases=n, new_deaths=nd, total_deaths=td) for l, d, n, nd, td in rows]


EDGE_ENTITIES = [dict(location="A", continent="Europe", population="1000.0"),
                 dict(location="B", continent="Asia", population="2000")]
