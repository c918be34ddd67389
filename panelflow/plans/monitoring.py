"""Regular reports and audits over the stored facts: weekly figures, feature drift, store against feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelflow import schema as S
from panelflow.functions.values import iso_date
from panelflow.operators.joins import join_dimension
from panelflow.operators.running import running_totals
from panelflow.operators.stats import long_format
from panelflow.operators.windows import trailing_mean
from panelflow.plans.loads import flatten_facts, read_feed
from panelflow.plans.panel import (
    compact_facts, entity_attributes, entity_dimension, panel_sql, read_entities, read_facts, usable_attributes,
)
from panelflow.sources import feed
from panelflow.sources.tables import materialize, overwrite, run_dir

COMPARED_MEASURES = ["new_cases", "total_cases", "new_deaths", "total_deaths"]
DRIFT_FEATURES = [*S.MEASURES, *S.MODELLED_ATTRIBUTES, S.ROLLING_FEATURE]


def dated_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rows with a location and a valid ISO date."""
    return read_facts(spark, folder).where(F.col("location").isNotNull() & iso_date("date").isNotNull())


def weekly_incidence_report(spark: SparkSession, folder: str) -> DataFrame:
    """New cases and deaths per week (Monday to Sunday) for every location, continent and the world.

    Only locations with a continent count, so stored roll-ups are not added to
    their own members.  An area's population is that of the locations which
    reported in the week.  Weekly sums per location are built first; the higher
    levels add those up.
    """
    facts = compact_facts(dated_facts(spark, folder), ["new_cases", "new_deaths"])
    places = usable_attributes(entity_dimension(read_entities(spark, folder))).select("location", "continent", "population")
    week = F.to_date(F.date_trunc("week", "date")).alias("week_start")
    weekly = facts.groupBy("location", week).agg(F.sum("new_cases").alias("new_cases"), F.sum("new_deaths").alias("new_deaths"))
    level = lambda name, area: F.struct(F.lit(name).alias("level"), area.alias("area"))
    levels = F.array(level("location", F.col("location")), level("continent", F.col("continent")), level("world", F.lit("World")))
    areas = join_dimension(weekly, places, on="location", how="inner").withColumn("in", F.explode(levels))
    sums = areas.groupBy("in.level", "in.area", "week_start").agg(
        F.count(F.lit(1)).alias("n_locations"), F.sum("new_cases").alias("new_cases"),
        F.sum("new_deaths").alias("new_deaths"), F.sum("population").alias("population"))
    weeks = Window.partitionBy("level", "area").orderBy("week_start")
    follows = F.lag("week_start").over(weeks) == F.date_sub("week_start", 7)
    return sums.select(
        "level", "area", "week_start", "n_locations", "new_cases", "new_deaths", "population",
        (F.col("new_cases") / F.nullif("population", F.lit(0)) * 1_000_000).alias("cases_per_million"),
        F.when(follows, F.lag("new_cases").over(weeks)).alias("prev_new_cases"))


def feature_drift(spark: SparkSession, folder: str, start: str = S.TEST_START, end: str = "2022-11-07") -> DataFrame:
    """Each model feature before ``start`` (training) against ``start`` to ``end`` (scoring).

    ``outside_share`` is the share of scoring values beyond the training
    extremes, where trees cannot extrapolate.  ``ks`` is the Kolmogorov–Smirnov
    distance of the two distributions, exact: equal values are counted first,
    then their running totals are taken over a distributed sort.
    """
    facts = compact_facts(read_facts(spark, folder).where(F.col("date") <= end))
    facts = facts.withColumn(S.ROLLING_FEATURE, trailing_mean("new_cases")).where(F.col("date") <= F.lit(end).cast("date"))
    places = usable_attributes(entity_attributes(read_entities(spark, folder)))
    rows = join_dimension(facts, places, on="location", how="inner")
    scored = (F.col("date") >= F.lit(start).cast("date")).alias("scored")
    long = long_format(rows.select(scored, *[F.col(c).cast("double") for c in DRIFT_FEATURES]), ["scored"], DRIFT_FEATURES,
                       "feature", keep_nulls=True)
    counts = materialize(long.groupBy("feature", "value").agg(
        F.count_if(~F.col("scored")).alias("train"), F.count_if("scored").alias("score")), "feature_values")

    known = F.col("value").isNotNull()
    totals = counts.groupBy("feature").agg(
        F.sum("train").alias("train_rows"), F.sum("score").alias("score_rows"),
        F.sum(F.when(known, F.col("train")).otherwise(0)).alias("train_n"),
        F.sum(F.when(known, F.col("score")).otherwise(0)).alias("score_n"),
        F.min(F.when(F.col("train") > 0, F.col("value"))).alias("low"),
        F.max(F.when(F.col("train") > 0, F.col("value"))).alias("high"))
    running = running_totals(counts.where(known), ["feature"], [F.col("value")],
                             {"train_upto": F.col("train"), "score_upto": F.col("score")})
    share = lambda part, whole: F.col(part) / F.nullif(whole, F.lit(0))
    distance = F.abs(share("train_upto", F.col("train_n")) - share("score_upto", F.col("score_n")))
    outside = F.when((F.col("value") < F.col("low")) | (F.col("value") > F.col("high")), F.col("score")).otherwise(0)
    compared = join_dimension(running, totals, on="feature", how="inner").groupBy("feature").agg(
        F.max(distance).alias("ks"), F.sum(outside).alias("outside"))

    features = spark.range(1).select(F.explode(F.array(*map(F.lit, DRIFT_FEATURES))).alias("feature"))
    both = (F.col("train_n") > 0) & (F.col("score_n") > 0)
    missing = lambda side: (1 - share(f"{side}_n", F.col(f"{side}_rows"))).alias(f"{side}_missing")
    return features.join(totals, "feature", "left").join(compared, "feature", "left").select(
        "feature", F.coalesce("train_n", F.lit(0)).alias("train_n"), F.coalesce("score_n", F.lit(0)).alias("score_n"),
        missing("train"), missing("score"),
        F.when(both, share("outside", F.col("score_n"))).alias("outside_share"), F.when(both, F.col("ks")).alias("ks"))


def reconcile_store_with_feed(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Per location: days that the stored facts or the landed feed lack, days that differ, and where to reload from.

    The locations and dates to reload are written under ``output``.  Neither
    the store nor the feed is changed.
    """
    out = output or run_dir(spark, "reload_days")
    columns = [c for c in S.MEASURES if c in COMPARED_MEASURES]
    stored = compact_facts(dated_facts(spark, folder), columns)
    objs = feed.daily_objects(feed.records(feed.first_deliveries(read_feed(spark, folder))))
    landed = flatten_facts(objs.where(F.col("location").isNotNull()), columns)
    figures = F.struct(*columns)
    days = materialize(
        stored.select("location", "date", figures.alias("stored")).join(
            landed.select("location", "date", figures.alias("landed")), ["location", "date"], "full"), "reconciled_days")
    in_store, in_feed = F.col("stored").isNotNull(), F.col("landed").isNotNull()
    differs = in_store & in_feed & ~F.col("stored").eqNullSafe(F.col("landed"))
    reload = in_feed & (~in_store | differs)
    overwrite(days.where(reload).select("location", "date", F.when(in_store, F.lit("differs")).otherwise("missing").alias("reason")), out)
    return days.groupBy("location").agg(
        F.count_if(in_store).alias("n_store"), F.count_if(in_feed).alias("n_feed"),
        F.count_if(in_feed & ~in_store).alias("missing_in_store"), F.count_if(in_store & ~in_feed).alias("missing_in_feed"),
        F.count_if(differs).alias("n_differ"), F.min(F.when(reload, F.col("date"))).alias("reload_from"))


# -- DuckDB SQL of the same results, used by the tests ---------------------------

WEEKLY_INCIDENCE_REPORT_SQL = panel_sql(
    "SELECT s.level, s.area, s.week_start, s.n_locations, s.new_cases, s.new_deaths, s.population, "
    "s.new_cases / nullif(s.population, 0) * 1000000 AS cases_per_million, b.new_cases AS prev_new_cases "
    "FROM sums s LEFT JOIN sums b ON s.level = b.level AND s.area = b.area AND b.week_start = s.week_start - 7",
    "located AS (SELECT p.location, e.continent, CAST(date_trunc('week', p.date) AS DATE) AS week_start, new_cases, new_deaths, "
    "CAST(round(TRY_CAST(e.population AS DOUBLE)) AS BIGINT) AS people FROM panel p JOIN entities e ON p.location = e.location "
    "WHERE p.date IS NOT NULL AND trim(e.continent) <> '')",
    "areas AS (SELECT 'location' AS level, location AS area, * FROM located UNION ALL "
    "SELECT 'continent', continent, * FROM located UNION ALL SELECT 'world', 'World', * FROM located)",
    "people AS (SELECT level, area, week_start, CAST(sum(people) AS BIGINT) AS population FROM "
    "(SELECT DISTINCT level, area, week_start, location, people FROM areas) GROUP BY ALL)",
    "sums AS (SELECT a.level, a.area, a.week_start, count(DISTINCT location) AS n_locations, sum(new_cases) AS new_cases, "
    "sum(new_deaths) AS new_deaths, any_value(p.population) AS population FROM areas a JOIN people p "
    "ON a.level = p.level AND a.area = p.area AND a.week_start = p.week_start GROUP BY a.level, a.area, a.week_start)")

_FEATURES = ", ".join(f'"{c}"' for c in DRIFT_FEATURES)

FEATURE_DRIFT_SQL = panel_sql(
    "SELECT n.feature, coalesce(train_n, 0) AS train_n, coalesce(score_n, 0) AS score_n, "
    "1 - coalesce(train_n, 0) / nullif(train_rows, 0) AS train_missing, 1 - coalesce(score_n, 0) / nullif(score_rows, 0) AS score_missing, "
    "CASE WHEN train_n > 0 AND score_n > 0 THEN outside / score_n END AS outside_share, CASE WHEN train_n > 0 AND score_n > 0 THEN ks END AS ks "
    f"FROM (SELECT unnest(['{"', '".join(DRIFT_FEATURES)}']) AS feature) n "
    "CROSS JOIN (SELECT count(*) FILTER (NOT scored) AS train_rows, count(*) FILTER (scored) AS score_rows FROM x) "
    "LEFT JOIN (SELECT feature, any_value(train_n) AS train_n, any_value(score_n) AS score_n, "
    "count(*) FILTER (scored AND (value < low OR value > high)) AS outside, "
    "max(abs(train_upto / nullif(train_n, 0) - score_upto / nullif(score_n, 0))) AS ks FROM ranked GROUP BY feature) r ON r.feature = n.feature",
    "means AS (SELECT *, avg(new_cases) OVER (PARTITION BY location ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) "
    "AS new_cases_avg_3g FROM panel)",
    f"x AS (SELECT date >= DATE '2022-04-01' AS scored, {_FEATURES.replace('"population"', 'TRY_CAST(population AS DOUBLE) AS population')} "
    "FROM means JOIN entities USING (location) WHERE date <= DATE '2022-11-07' AND trim(continent) <> '')",
    f"long AS (UNPIVOT x ON {_FEATURES} INTO NAME feature VALUE value)",
    "ranked AS (SELECT *, count(*) FILTER (NOT scored) OVER upto AS train_upto, count(*) FILTER (scored) OVER upto AS score_upto, "
    "count(*) FILTER (NOT scored) OVER f AS train_n, count(*) FILTER (scored) OVER f AS score_n, "
    "min(value) FILTER (NOT scored) OVER f AS low, max(value) FILTER (NOT scored) OVER f AS high FROM long "
    "WINDOW f AS (PARTITION BY feature), upto AS (PARTITION BY feature ORDER BY value RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))")
