"""The cleaned panel and the modelling rows every analysis starts from.

Stored facts are append-only text: reruns append exact copies and later loads
append corrected versions.  ``compact_facts`` keeps the latest version of
each (location, date) and types it; ``latest_entities`` does the same for
location attributes; ``modelling_rows`` joins both and keeps usable rows;
``labelled_rows`` adds the next-day target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelflow import schema as S
from panelflow.functions.values import iso_date, parse_number, whole_number
from panelflow.operators.joins import join_dimension
from panelflow.operators.versions import latest_per_key
from panelflow.operators.windows import next_value, trailing_mean
from panelflow.sources.tables import read_table


def read_facts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "daily_facts")


def read_entities(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "entity_info")


def latest_fact_versions(facts: DataFrame) -> DataFrame:
    """One stored row per (location, date text): latest ``snapshot_at``, ties by
    the greatest row in column order (NULL lowest); exact copies count once."""
    return latest_per_key(facts, ["location", "date"], ["snapshot_at"])


def deciding_columns(facts: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The stored columns that settle the latest version's values of ``columns``.

    Ties on ``snapshot_at`` go to the greatest row in column order, and the
    start of the greatest row is the greatest start of any row.  So columns
    after the last one asked for need not be read.
    """
    last = max((facts.columns.index(c) for c in columns), default=-1)
    keys = ("location", "date", "snapshot_at")
    return facts.select(*[c for i, c in enumerate(facts.columns) if i <= last or c in keys])


def type_facts(facts: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse the date and the measures among ``columns``; keep ``tests_units`` text as stored."""
    values = [F.col(c) if c == S.UNITS else parse_number(c).alias(c) for c in S.FACT_LAYOUT[2:] if c in columns]
    return facts.select("location", iso_date("date").alias("date"), *values, "snapshot_at")


def compact_facts(facts: DataFrame, columns: Sequence[str] = S.FACT_LAYOUT[2:]) -> DataFrame:
    """The panel P: one typed row per (location, date), latest stored version.

    Jobs that need few measures name them in ``columns``; the others are then
    neither read (except those before them in column order) nor shuffled.
    """
    return type_facts(latest_fact_versions(deciding_columns(facts, columns)), columns)


def latest_entities(entities: DataFrame) -> DataFrame:
    """One row per location: the latest stored attribute row (ties: greatest row, NULL lowest).

    ``population`` is kept as stored text here; callers parse it as needed.
    """
    return latest_per_key(entities, ["location"], ["snapshot_at"])


def entity_attributes(entities: DataFrame) -> DataFrame:
    """Latest attributes with population parsed to double, as joined to the panel."""
    e = latest_entities(entities)
    return e.select(
        "location", "continent",
        parse_number("population").alias("population"),
        *[F.col(c) for c in S.MODELLED_ATTRIBUTES if c != "population"],
    )


def entity_dimension(entities: DataFrame) -> DataFrame:
    """Current location table: population as a whole number, other columns unchanged."""
    e = latest_entities(entities)
    return e.select("location", "continent", whole_number("population").alias("population"),
                    *S.STATIC_ATTRIBUTES, "snapshot_at")


def enrich(panel: DataFrame, attributes: DataFrame, how: str = "left") -> DataFrame:
    """The modelling frame: continent, the panel's facts in layout order, 12 attributes; 55 columns for a full panel."""
    j = join_dimension(panel, attributes, on="location", how=how)
    return j.select("continent", *[c for c in S.FACT_LAYOUT if c in panel.columns], *S.MODELLED_ATTRIBUTES)


def usable(df: DataFrame, before: str | None = S.FORECAST_START) -> DataFrame:
    """Rows with a non-blank continent (roll-ups and unmatched rows out), dated before ``before`` if given."""
    keep = F.col("continent").isNotNull() & (F.trim(F.col("continent")) != "")
    if before is not None:
        keep = keep & (F.col("date") < F.lit(before).cast("date"))
    return df.where(keep)


def modelling_rows(spark: SparkSession, folder: str, before: str = S.FORECAST_START,
                   columns: Sequence[str] = S.FACT_LAYOUT[2:]) -> DataFrame:
    """M: panel rows of known locations (inner join), dated before ``before``, continent present.

    ``columns`` names the daily values that the caller needs (see ``compact_facts``).
    """
    # ISO text orders like the date it encodes, so the cut-off is applied to
    # the stored text first and reaches the Parquet scan; non-ISO text parses
    # to NULL and is dropped by the typed filter after compaction.
    raw = read_facts(spark, folder).where(F.col("date") < F.lit(before))
    panel = compact_facts(raw, columns).where(F.col("date") < F.lit(before).cast("date"))
    attrs = usable_attributes(entity_attributes(read_entities(spark, folder)))
    return enrich(panel, attrs, how="inner")


def usable_attributes(attrs: DataFrame) -> DataFrame:
    """Attribute rows whose continent is present (filtering the small side before the join)."""
    return attrs.where(F.col("continent").isNotNull() & (F.trim(F.col("continent")) != ""))


def with_window_features(m: DataFrame) -> DataFrame:
    """Add the three-row mean and the next row's new cases (one shared window sort)."""
    return m.withColumns({
        S.ROLLING_FEATURE: trailing_mean("new_cases"),
        "_next_new_cases": next_value("new_cases"),
    })


def labelled_rows(m: DataFrame) -> DataFrame:
    """L: M rows with TARGET, the next row's new cases; rows without one are dropped."""
    w = with_window_features(m)
    return w.withColumnRenamed("_next_new_cases", S.TARGET).where(F.col(S.TARGET).isNotNull())


# -- DuckDB SQL for the same panel, used by the tests ---------------------------
# Views daily_facts and entity_info are the stored tables.  Numbers parse only
# when the trimmed text is a decimal; ties on snapshot_at keep the greatest row
# in column order with NULL lowest (DESC NULLS LAST).

def _sql_number(c: str) -> str:
    return (f"CASE WHEN regexp_full_match(\"{c}\", '\\s*[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?\\s*') "
            f"THEN TRY_CAST(trim(\"{c}\") AS DOUBLE) END")


_FACT_COLUMNS_AFTER_KEYS = S.MEASURES_BEFORE_UNITS + [S.UNITS] + S.MEASURES_AFTER_UNITS + ["excess_mortality"]

PANEL_SQL = (
    "panel AS (SELECT location, "
    "CASE WHEN regexp_full_match(date, '\\d{4}-\\d{2}-\\d{2}') THEN TRY_CAST(date AS DATE) END AS date, "
    + ", ".join(_sql_number(c) + f' AS "{c}"' for c in S.MEASURES_BEFORE_UNITS)
    + f', "{S.UNITS}", '
    + ", ".join(_sql_number(c) + f' AS "{c}"' for c in S.MEASURES_AFTER_UNITS)
    + ", snapshot_at FROM (SELECT *, row_number() OVER (PARTITION BY location, date ORDER BY snapshot_at DESC, "
    + ", ".join(f'"{c}" DESC NULLS LAST' for c in _FACT_COLUMNS_AFTER_KEYS)
    + ") AS rn FROM daily_facts) WHERE rn = 1)"
)

_ENTITY_ORDER = ["continent", "population"] + S.STATIC_ATTRIBUTES

ENTITIES_SQL = (
    "entities AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY location "
    "ORDER BY snapshot_at DESC, " + ", ".join(f'"{c}" DESC NULLS LAST' for c in _ENTITY_ORDER)
    + ") AS rn FROM entity_info) WHERE rn = 1)"
)

MODELLING_ROWS_SQL = (
    "m AS (SELECT p.*, e.* EXCLUDE (location, snapshot_at), " + _sql_number("population").replace('"population"', "e.population")
    + " AS population_num FROM panel p JOIN entities e ON p.location = e.location "
    "WHERE p.date < DATE '2022-11-01' AND e.continent IS NOT NULL AND trim(e.continent) <> '')"
)

LABELLED_ROWS_SQL = (
    "w AS (SELECT *, avg(new_cases) OVER (PARTITION BY location ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) "
    "AS new_cases_avg_3g, lead(new_cases) OVER (PARTITION BY location ORDER BY date) AS next_new_cases FROM m), "
    "l AS (SELECT *, next_new_cases AS \"TARGET\" FROM w WHERE next_new_cases IS NOT NULL)"
)


def panel_sql(select: str, *ctes: str) -> str:
    """A DuckDB query over the CTEs panel, entities, m (modelling rows), w/l (windows, labelled rows)."""
    parts = [PANEL_SQL, ENTITIES_SQL, MODELLING_ROWS_SQL, LABELLED_ROWS_SQL, *ctes]
    return "WITH " + ", ".join(parts) + " " + select
