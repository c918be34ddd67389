"""Jobs over the stored fact and location tables: compaction, typing, checks.

Each public function takes a SparkSession and the folder holding the tables
and returns a DataFrame; jobs that write also return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from panelflow import schema as S
from panelflow.functions.values import ISO_DATE_PATTERN, is_bad_number_text, iso_date, whole_number
from panelflow.operators.joins import missing_keys
from panelflow.operators.running import running_totals
from panelflow.operators.stats import long_format
from panelflow.plans.panel import (
    compact_facts, entity_attributes, entity_dimension, enrich, latest_entities, read_entities, read_facts,
)
from panelflow.sources.tables import overwrite, run_dir


def compact_fact_store(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Compact the append-only fact store into one typed row per (location, date).

    Rows without a location or with a date that is no ISO calendar day are
    written to a quarantine table; the rest keep their latest version (see
    ``latest_fact_versions``).  ``excess_mortality`` is outside the 42-column
    fact layout and dropped.  The compacted table replaces the previous one,
    partitioned by month so later jobs prune by date.
    """
    out = output or run_dir(spark, "compact_fact_store")
    facts = read_facts(spark, folder)
    good = F.col("location").isNotNull() & iso_date("date").isNotNull()
    bad = facts.where(~good)
    overwrite(bad, f"{out}/quarantine")
    compacted = compact_facts(facts.where(good))
    table = compacted.select("location", "date", *S.MEASURES, S.UNITS, "snapshot_at")
    overwrite(table.withColumn("month", F.date_format("date", "yyyy-MM")), f"{out}/facts", partition_by=["month"])
    return table.sparkSession.read.parquet(f"{out}/facts").select(
        "location", "date", *S.MEASURES, S.UNITS, "snapshot_at")


def entity_dimension_latest(spark: SparkSession, folder: str) -> DataFrame:
    """One current row per location from the appended location table."""
    return entity_dimension(read_entities(spark, folder))


def cast_population(spark: SparkSession, folder: str) -> DataFrame:
    """Population text of every stored location row as a whole number (repeats kept)."""
    e = read_entities(spark, folder)
    return e.select("location", "snapshot_at", F.col("population").alias("population_text"),
                    whole_number("population").alias("population"))


def cast_measures_strict(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Every stored measure cell that is not a number, 'NaN' or blank: one row per bad cell.

    The stored rows that hold such cells are written in full to ``output``, the quarantine.
    """
    out = output or run_dir(spark, "cast_measures_strict")
    facts = read_facts(spark, folder)
    overwrite(facts.where(F.exists(F.array(*S.MEASURES), is_bad_number_text)), out)
    facts = spark.read.parquet(out)
    cells = long_format(facts, ["location", "date", "snapshot_at"], S.MEASURES, "column", "value")
    return cells.where(is_bad_number_text("value")).select("location", "date", "snapshot_at", "column", "value")


def conform_columns(spark: SparkSession, folder: str, start: str = "2022-04-01", end: str = "2022-11-07") -> DataFrame:
    """Stored rows in a date range aligned to the 42-column fact layout, text kept as stored.

    Columns missing from the stored table come back as NULL, extras are
    dropped and the order is fixed.  The range compares ISO text, so it is
    pushed down to the scan.
    """
    facts = read_facts(spark, folder).where(F.col("date").between(start, end))
    present = set(facts.columns)
    cols = []
    for c in S.FACT_LAYOUT:
        if c == "date":
            cols.append(iso_date("date").alias("date"))
        elif c in present:
            cols.append(F.col(c))
        else:
            cols.append(F.lit(None).cast("string").alias(c))
    return facts.select(*cols)


def duplicate_count(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rows that repeat another row exactly (date and snapshot_at not compared).

    Rows are compared by SHA-256 digest, so the many text columns stay out of the shuffle.
    """
    facts = read_facts(spark, folder)
    compared = [c for c in facts.columns if c not in ("date", "snapshot_at")]
    # JSON names every value's column and escapes texts, so different rows never read the same.
    digest = F.unhex(F.sha2(F.to_json(F.struct(*compared)), 256))
    per = facts.groupBy(digest.alias("digest")).agg(F.count(F.lit(1)).alias("copies"))
    n_rows = F.coalesce(F.sum("copies"), F.lit(0))
    return per.agg(n_rows.alias("n_rows"), (n_rows - F.count(F.lit(1))).alias("n_duplicates"))


def fact_revision_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per location: rows, distinct dates, revised dates, exact copies, last load time."""
    facts = read_facts(spark, folder).where(F.col("location").isNotNull())
    exact = facts.groupBy(*facts.columns).count()
    per_date = exact.groupBy("location", "date").agg(
        F.sum("count").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.countDistinct("snapshot_at").alias("n_snap"),
        F.max("snapshot_at").alias("last"),
    )
    return per_date.groupBy("location").agg(
        F.sum("rows").cast("bigint").alias("n_rows"),
        F.count("date").cast("bigint").alias("n_pairs"),
        F.sum((F.col("date").isNotNull() & (F.col("n_snap") >= 2)).cast("long")).cast("bigint").alias("n_revised"),
        (F.sum("rows") - F.sum("distinct_rows")).cast("bigint").alias("n_exact_copies"),
        F.max("last").alias("last_snapshot_at"),
    )


def facts_without_entity(spark: SparkSession, folder: str) -> DataFrame:
    """Fact locations with no exactly equal location row: the join leaves them without attributes."""
    facts = read_facts(spark, folder).select("location", "date")
    ents = read_entities(spark, folder).select("location")
    iso = F.when(F.col("date").rlike(ISO_DATE_PATTERN), F.col("date"))
    per = facts.where(F.col("location").isNotNull()).groupBy("location").agg(
        F.count(F.lit(1)).alias("n_rows"), F.min(iso).alias("first_date"), F.max(iso).alias("last_date"))
    return missing_keys(per, ents, "location").select(
        "location", F.col("n_rows").cast("bigint"), "first_date", "last_date")


def entities_without_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Locations in the attribute table with no fact rows, with their latest continent."""
    facts = read_facts(spark, folder).select("location")
    latest = latest_entities(read_entities(spark, folder)).select("location", "continent")
    return missing_keys(latest, facts, "location")


def location_history(spark: SparkSession, folder: str, location: str = "Quenmark") -> DataFrame:
    """One location's cleaned daily series (the filter reaches the scan before compaction)."""
    facts = read_facts(spark, folder).where(F.col("location") == location)
    p = compact_facts(facts)
    return p.select("date", *S.MEASURES, S.UNITS)


def location_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Reporting span, distinct dates and calendar gaps per location."""
    facts = read_facts(spark, folder).select("location", iso_date("date").alias("date"))
    d = facts.where(F.col("location").isNotNull() & F.col("date").isNotNull()).distinct()
    w = Window.partitionBy("location").orderBy("date")
    gaps = d.withColumn("_gap", F.datediff(F.col("date"), F.lag("date").over(w)) - 1)
    return gaps.groupBy("location").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).cast("bigint").alias("n_dates"),
        (F.datediff(F.max("date"), F.min("date")) + 1 - F.count(F.lit(1))).cast("bigint").alias("missing_dates"),
        F.coalesce(F.max("_gap"), F.lit(0)).cast("int").alias("longest_gap"),
    )


def enriched_panel(spark: SparkSession, folder: str) -> DataFrame:
    """The 55-column modelling frame: latest facts left-joined to current attributes."""
    p = compact_facts(read_facts(spark, folder))
    attrs = entity_attributes(read_entities(spark, folder))
    return enrich(p, attrs, how="left")


def expand_entities(spark: SparkSession, folder: str) -> DataFrame:
    """Every known location with its daily facts; a location without any has one row with a NULL date and NULL figures.

    Facts meet the small side in a broadcast join and are not shuffled for it.
    Only the names of locations with facts are compared to find those without.
    """
    facts = read_facts(spark, folder).where(F.col("location").isNotNull() & iso_date("date").isNotNull())
    attrs = entity_attributes(read_entities(spark, folder))
    matched = enrich(compact_facts(facts), attrs, how="inner")
    return matched.unionByName(missing_keys(attrs, facts, "location"), allowMissingColumns=True)


def date_span(spark: SparkSession, folder: str) -> DataFrame:
    """Earliest and latest day, row count and location count of the panel."""
    p = compact_facts(read_facts(spark, folder).where(F.col("location").isNotNull()), [])
    return p.agg(F.min("date").alias("min_date"), F.max("date").alias("max_date"),
                 F.count(F.lit(1)).cast("bigint").alias("n_rows"),
                 F.countDistinct("location").cast("bigint").alias("n_locations"))


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Type and present-value count of each panel column, in panel order."""
    p = compact_facts(read_facts(spark, folder))
    cols = ["location", "date"] + S.MEASURES + [S.UNITS]
    types = {"location": "string", "date": "date", S.UNITS: "string"}
    counts = p.agg(*[F.count(F.col(c)).alias(f"c{i}") for i, c in enumerate(cols)])
    rows = [F.struct(F.lit(c).alias("column"), F.lit(i + 1).alias("position"),
                     F.lit(types.get(c, "double")).alias("type"), F.col(f"c{i}").cast("bigint").alias("non_null"))
            for i, c in enumerate(cols)]
    return counts.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def value_counts(spark: SparkSession, folder: str, column: str = S.UNITS) -> DataFrame:
    """Frequency of each distinct non-null value of a text column, most frequent first."""
    p = compact_facts(read_facts(spark, folder), [column])
    vc = p.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n"))
    ranked = running_totals(vc, [], [F.col("n").desc(), F.col("value")], {"rank": F.lit(1)})
    return ranked.withColumn("rank", F.col("rank").cast("int"))


def top_rows(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k panel rows with the most cumulative deaths, compared as numbers, NULLs last."""
    p = compact_facts(read_facts(spark, folder), ["total_deaths"])
    top = p.orderBy(F.col("total_deaths").desc_nulls_last(), "location", "date").limit(k)
    w = Window.orderBy(F.col("total_deaths").desc_nulls_last(), "location", "date")
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "location", "date", "total_deaths")


def latest_days_per_location(spark: SparkSession, folder: str, days: int = 7) -> DataFrame:
    """The last ``days`` panel rows of each location, 1 = latest."""
    p = compact_facts(read_facts(spark, folder), ["new_cases", "total_cases"])
    w = Window.partitionBy("location").orderBy(F.col("date").desc())
    return (p.withColumn("pos", F.row_number().over(w).cast("int")).where(F.col("pos") <= days)
            .select("location", "date", "pos", "new_cases", "total_cases"))


# -- DuckDB SQL of the same results, used by the tests ---------------------------
from panelflow.plans.panel import panel_sql as _panel_sql

DATE_SPAN_SQL = _panel_sql(
    "SELECT min(date) AS min_date, max(date) AS max_date, count(*) AS n_rows, count(DISTINCT location) AS n_locations "
    "FROM panel WHERE location IS NOT NULL")

VALUE_COUNTS_SQL = _panel_sql(
    "SELECT value, n, CAST(row_number() OVER (ORDER BY n DESC, value) AS INTEGER) AS rank FROM ("
    "SELECT tests_units AS value, count(*) AS n FROM panel WHERE tests_units IS NOT NULL GROUP BY 1)")

TOP_ROWS_SQL = _panel_sql(
    "SELECT CAST(row_number() OVER (ORDER BY total_deaths DESC NULLS LAST, location, date) AS INTEGER) AS rank, "
    "location, date, total_deaths FROM panel ORDER BY total_deaths DESC NULLS LAST, location, date LIMIT 10")

LATEST_DAYS_PER_LOCATION_SQL = _panel_sql(
    "SELECT location, date, CAST(pos AS INTEGER) AS pos, new_cases, total_cases FROM ("
    "SELECT *, row_number() OVER (PARTITION BY location ORDER BY date DESC) AS pos FROM panel) WHERE pos <= 7")

DUPLICATE_COUNT_SQL = (
    "SELECT count(*) AS n_rows, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (date, snapshot_at) "
    "FROM daily_facts)) AS n_duplicates FROM daily_facts")

CAST_POPULATION_SQL = (
    "SELECT location, snapshot_at, population AS population_text, CAST(round(CASE WHEN regexp_full_match(population, "
    "'\\s*[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?\\s*') THEN TRY_CAST(trim(population) AS DOUBLE) END) AS BIGINT) "
    "AS population FROM entity_info")

FACTS_WITHOUT_ENTITY_SQL = (
    "SELECT location, count(*) AS n_rows, min(date) AS first_date, max(date) AS last_date FROM daily_facts "
    "WHERE location IS NOT NULL AND location NOT IN (SELECT location FROM entity_info WHERE location IS NOT NULL) "
    "GROUP BY location")

ENTITIES_WITHOUT_FACTS_SQL = _panel_sql(
    "SELECT location, continent FROM entities WHERE location NOT IN "
    "(SELECT location FROM daily_facts WHERE location IS NOT NULL)")

LOCATION_COVERAGE_SQL = (
    "WITH d AS (SELECT DISTINCT location, CAST(date AS DATE) AS date FROM daily_facts WHERE location IS NOT NULL "
    "AND regexp_full_match(date, '\\d{4}-\\d{2}-\\d{2}') AND TRY_CAST(date AS DATE) IS NOT NULL), "
    "g AS (SELECT *, date_diff('day', lag(date) OVER (PARTITION BY location ORDER BY date), date) - 1 AS gap FROM d) "
    "SELECT location, min(date) AS first_date, max(date) AS last_date, count(*) AS n_dates, "
    "date_diff('day', min(date), max(date)) + 1 - count(*) AS missing_dates, "
    "CAST(coalesce(max(gap), 0) AS INTEGER) AS longest_gap FROM g GROUP BY location")

FACT_REVISION_SUMMARY_SQL = (
    "WITH f AS (SELECT * FROM daily_facts WHERE location IS NOT NULL), "
    "pd AS (SELECT location, date, count(DISTINCT snapshot_at) AS n_snap FROM f GROUP BY ALL), "
    "dr AS (SELECT location, count(*) AS n_distinct FROM (SELECT DISTINCT * FROM f) GROUP BY location) "
    "SELECT f.location, count(*) AS n_rows, count(DISTINCT f.date) AS n_pairs, "
    "(SELECT count(*) FROM pd WHERE pd.location = f.location AND pd.date IS NOT NULL AND n_snap >= 2) AS n_revised, "
    "count(*) - any_value(dr.n_distinct) AS n_exact_copies, max(snapshot_at) AS last_snapshot_at "
    "FROM f JOIN dr ON f.location = dr.location GROUP BY f.location")

COMPACT_FACT_STORE_SQL = _panel_sql(
    "SELECT location, date, " + ", ".join(f'"{c}"' for c in S.MEASURES) + f', "{S.UNITS}", snapshot_at '
    "FROM panel WHERE location IS NOT NULL AND date IS NOT NULL")

ENTITY_DIMENSION_LATEST_SQL = _panel_sql(
    "SELECT location, continent, CAST(round(CASE WHEN regexp_full_match(population, "
    "'\\s*[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?\\s*') THEN TRY_CAST(trim(population) AS DOUBLE) END) AS BIGINT) "
    "AS population, " + ", ".join(S.STATIC_ATTRIBUTES) + ", snapshot_at FROM entities")

ENRICHED_PANEL_SQL = _panel_sql(
    "SELECT e.continent, p.location, p.date, " + ", ".join(f'p."{c}"' for c in S.FACT_LAYOUT[2:])
    + ", CASE WHEN regexp_full_match(e.population, '\\s*[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?\\s*') "
    "THEN TRY_CAST(trim(e.population) AS DOUBLE) END AS population, "
    + ", ".join(f"e.{c}" for c in S.MODELLED_ATTRIBUTES[1:])
    + " FROM panel p LEFT JOIN entities e ON p.location = e.location")

EXPAND_ENTITIES_SQL = ENRICHED_PANEL_SQL.replace("p.location, p.date", "e.location, p.date").replace(
    "FROM panel p LEFT JOIN entities e ON", "FROM entities e LEFT JOIN (SELECT * FROM panel WHERE date IS NOT NULL) p ON")

LOCATION_HISTORY_SQL = _panel_sql(
    "SELECT date, " + ", ".join(f'"{c}"' for c in S.MEASURES) + f', "{S.UNITS}" FROM panel '
    "WHERE location = 'Quenmark'")

COLUMN_PROFILE_SQL = _panel_sql(" UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", {i + 1} AS position, "
    f"'{ {'location': 'string', 'date': 'date', S.UNITS: 'string'}.get(c, 'double') }' AS type, "
    f"count(\"{c}\") AS non_null FROM panel"
    for i, c in enumerate(["location", "date"] + S.MEASURES + [S.UNITS])))

CONFORM_COLUMNS_SQL = (
    "SELECT location, CASE WHEN regexp_full_match(date, '\\d{4}-\\d{2}-\\d{2}') THEN TRY_CAST(date AS DATE) END "
    "AS date, " + ", ".join(f'"{c}"' for c in S.FACT_LAYOUT[2:])
    + " FROM daily_facts WHERE date BETWEEN '2022-04-01' AND '2022-11-07'")

CAST_MEASURES_STRICT_SQL = (
    "SELECT location, date, snapshot_at, \"column\", value FROM (UNPIVOT (SELECT location, date, snapshot_at, "
    + ", ".join(f'"{c}"' for c in S.MEASURES) + " FROM daily_facts) ON "
    + ", ".join(f'"{c}"' for c in S.MEASURES) + " INTO NAME \"column\" VALUE value) "
    "WHERE NOT regexp_full_match(value, '\\s*[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?\\s*') "
    "AND lower(trim(value)) <> 'nan' AND regexp_replace(value, '\\s', '', 'g') <> ''")
