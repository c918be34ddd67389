"""Keep the compacted facts table up to date without compacting everything again.

The table remembers up to which load it was refreshed.  A refresh reads newer
rows only, merges them into the months they touch and leaves all other months
alone.  What changed is stored before the table is, so a refresh that was
stopped halfway ends with the same table and the same changes when run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelflow import schema as S
from panelflow.functions.values import iso_date
from panelflow.plans.panel import PANEL_SQL, compact_facts, read_facts
from panelflow.sources.tables import Workspace, append, overwrite, read_if_exists, replace_partitions, run_dir

VALUES = [*S.MEASURES, S.UNITS]
KEYS = ["location", "date"]
LAST_REFRESH = "2022-11-01 00:00:00"


def compacted(rows: DataFrame) -> DataFrame:
    """The latest version of each valid (location, date), with its month."""
    valid = rows.where(F.col("location").isNotNull() & iso_date("date").isNotNull())
    return compact_facts(valid).select(*KEYS, *VALUES, "snapshot_at", F.date_format("date", "yyyy-MM").alias("month"))


def refresh_table(facts: DataFrame, table: str) -> DataFrame:
    """Merge the rows of ``facts`` loaded since the last refresh of ``table`` and return what changed.

    ``table`` is a folder with ``facts`` (by month), ``changes``,
    ``quarantine`` and ``refreshes``.  Changes have location, date, change
    ('new' or 'revised'), changed_columns, new_cases_before and
    new_cases_after.  A newer version with the same values is stored, but is no
    change.  Rows without a location or a valid date go to the quarantine.
    """
    spark = facts.sparkSession
    done = read_if_exists(spark, f"{table}/refreshes")
    upto = done.agg(F.max("upto")).first()[0] if done is not None else None
    newer = facts if upto is None else facts.where(F.col("snapshot_at") > F.lit(upto))
    latest = newer.agg(F.max("snapshot_at")).first()[0]
    changes_path = f"{table}/changes/{latest:%Y%m%dT%H%M%S%f}" if latest else ""
    with Workspace(spark, "refresh") as work:
        rows = work.write(compacted(newer))
        months = [r["month"] for r in rows.select("month").distinct().collect()]
        stored = read_if_exists(spark, f"{table}/facts")
        stored = rows.limit(0) if stored is None else stored.select(rows.columns).where(F.col("month").cast("string").isin(months))

        before = stored.select(*KEYS, *[F.col(c).alias(f"before_{c}") for c in [*VALUES, "snapshot_at"]])
        both = rows.join(before, KEYS, "left")
        differing = F.array_compact(F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"before_{c}")), F.lit(c)) for c in VALUES]))
        is_new = F.col("before_snapshot_at").isNull()
        changes = both.select(
            *KEYS, F.when(is_new, "new").otherwise("revised").alias("change"), F.when(~is_new, differing).alias("changed_columns"),
            F.col("before_new_cases").alias("new_cases_before"), F.col("new_cases").alias("new_cases_after"))
        changes = changes.where("change = 'new' OR size(changed_columns) > 0")
        if latest is None:
            return spark.createDataFrame([], changes.schema)
        if read_if_exists(spark, changes_path) is None:
            changes.write.parquet(changes_path)
        invalid = newer.where(F.col("location").isNull() | iso_date("date").isNull())
        overwrite(invalid, f"{table}/quarantine/{latest:%Y%m%dT%H%M%S%f}")
        merged = work.write(stored.join(rows, KEYS, "left_anti").unionByName(rows))
        replace_partitions(merged, f"{table}/facts", ["month"])
        append(spark.createDataFrame([(latest,)], "upto timestamp"), f"{table}/refreshes")
    return spark.read.parquet(changes_path)


def refresh_facts_store(spark: SparkSession, folder: str, last_refresh: str = LAST_REFRESH, output: str | None = None) -> DataFrame:
    """Bring the compacted facts table up to date and return the changes.

    A table that does not exist yet is first built from the loads before ``last_refresh``.
    """
    table = output or run_dir(spark, "refresh_facts_store")
    facts = read_facts(spark, folder)
    if read_if_exists(spark, f"{table}/refreshes") is None:
        refresh_table(facts.where(F.col("snapshot_at") < F.lit(last_refresh).cast("timestamp")), table)
    return refresh_table(facts, table)


# -- DuckDB SQL of the same changes, used by the tests ---------------------------

_BEFORE = PANEL_SQL.replace("panel AS", "earlier AS", 1).replace(
    "FROM daily_facts", f"FROM daily_facts WHERE snapshot_at < TIMESTAMP '{LAST_REFRESH}'")
_DIFFERING = ", ".join(f"CASE WHEN a.\"{c}\" IS DISTINCT FROM b.\"{c}\" THEN '{c}' END" for c in VALUES)

REFRESH_FACTS_STORE_SQL = (
    f"WITH {PANEL_SQL}, {_BEFORE}, pairs AS (SELECT a.location, a.date, CASE WHEN b.location IS NULL THEN 'new' ELSE 'revised' END AS change, "
    f"CASE WHEN b.location IS NOT NULL THEN list_filter([{_DIFFERING}], lambda c: c IS NOT NULL) END AS changed_columns, "
    "b.new_cases AS new_cases_before, a.new_cases AS new_cases_after FROM panel a LEFT JOIN earlier b ON a.location = b.location AND a.date = b.date "
    "WHERE a.location IS NOT NULL AND a.date IS NOT NULL) SELECT * FROM pairs WHERE change = 'new' OR len(changed_columns) > 0")
