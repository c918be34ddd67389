"""Profiles, rankings and chart data over the cleaned panel.

These are the numbers behind exploratory charts (daily spreads, continent
means, correlation tables, histograms, trend lines, box plots, rankings),
each computed as Spark aggregations rather than drawn from a local frame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelflow import schema as S
from panelflow.operators import stats
from panelflow.operators.joins import join_dimension
from panelflow.operators.running import running_totals
from panelflow.operators.windows import previous_value
from panelflow.plans.panel import (
    compact_facts, labelled_rows, latest_entities, modelling_rows, read_entities, read_facts,
)


def _panel(spark: SparkSession, folder: str) -> DataFrame:
    return compact_facts(read_facts(spark, folder))


def describe_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, sample std, min, interpolated quartiles and max of each measure."""
    p = _panel(spark, folder)
    long = stats.long_format(p, [], S.MEASURES)
    d = stats.describe(long)
    names = spark.createDataFrame([(m, i) for i, m in enumerate(S.MEASURES)], "measure string, _pos int")
    out = F.broadcast(names).join(d, on="measure", how="left")
    return out.orderBy("_pos").select(
        "measure", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
        "mean", "std", "min", "q1", "median", "q3", "max")


def approx_describe(spark: SparkSession, folder: str) -> DataFrame:
    """Per (location, measure): exact n, min, max and sketch quartiles."""
    p = _panel(spark, folder)
    long = stats.long_format(p, ["location"], S.MEASURES)
    return stats.approx_quartiles(long, ["location", "measure"]).select(
        "location", "measure", F.col("n").cast("bigint"), "min", "q1", "median", "q3", "max")


def entity_peaks(spark: SparkSession, folder: str) -> DataFrame:
    """Per location, each measure's maximum over its history (columns independent)."""
    p = _panel(spark, folder)
    return p.groupBy("location").agg(*[F.max(c).alias(c) for c in S.MEASURES])


def _daily_totals(m: DataFrame, year: int) -> DataFrame:
    y = m.where((F.col("date") >= F.lit(f"{year}-01-01").cast("date"))
                & (F.col("date") <= F.lit(f"{year}-12-31").cast("date")))
    return y.groupBy(F.month("date").alias("month"), F.dayofmonth("date").alias("day")).agg(
        F.coalesce(F.sum("new_deaths"), F.lit(0.0)).alias("new_deaths"))


def daily_totals(spark: SparkSession, folder: str, year: int = 2021) -> DataFrame:
    """For one year, total new deaths over all locations per calendar day."""
    t = _daily_totals(modelling_rows(spark, folder, columns=["new_deaths"]), year)
    return t.select(F.col("month").cast("int"), F.col("day").cast("int"), "new_deaths")


def monthly_mean_of_totals(spark: SparkSession, folder: str, year: int = 2021) -> DataFrame:
    """Mean of the daily death totals within each month of one year."""
    t = _daily_totals(modelling_rows(spark, folder, columns=["new_deaths"]), year)
    return t.groupBy(F.col("month").cast("int").alias("month")).agg(
        F.avg("new_deaths").alias("mean_new_deaths"), F.count(F.lit(1)).cast("bigint").alias("n_days"))


def group_mean_ci(spark: SparkSession, folder: str) -> DataFrame:
    """Per continent: mean cases and deaths per million with 95% normal intervals."""
    m = modelling_rows(spark, folder, columns=["total_cases_per_million", "total_deaths_per_million"])
    aggs = []
    for prefix, c in (("cases", "total_cases_per_million"), ("deaths", "total_deaths_per_million")):
        aggs += [F.count(c).alias(f"{prefix}_n"), F.avg(c).alias(f"{prefix}_mean"), F.stddev_samp(c).alias(f"_{prefix}_sd")]
    g = m.groupBy("continent").agg(*aggs)
    cols = ["continent"]
    for prefix in ("cases", "deaths"):
        n, mean, sd = F.col(f"{prefix}_n"), F.col(f"{prefix}_mean"), F.col(f"_{prefix}_sd")
        half = F.lit(1.96) * sd / F.sqrt(n.cast("double"))
        cols += [n.cast("bigint").alias(f"{prefix}_n"), mean.alias(f"{prefix}_mean"),
                 F.when(n >= 2, mean - half).alias(f"{prefix}_low"), F.when(n >= 2, mean + half).alias(f"{prefix}_high")]
    return g.select(*cols)


def target_correlations(spark: SparkSession, folder: str, cmin: float = 0.29, cmax: float = 1.0) -> DataFrame:
    """Measures ranked by Pearson r with next-day new cases, kept when cmin <= r <= cmax."""
    lab = labelled_rows(modelling_rows(spark, folder))
    r = stats.correlations(lab, S.TARGET, S.MEASURES)
    r = r.where((F.col("r") >= cmin) & (F.col("r") <= cmax))
    return r.withColumn("rank", F.row_number().over(Window.orderBy(F.col("r").desc(), "measure")).cast("int")).select(
        "measure", "r", F.col("n").cast("bigint"), "rank")


def date_series(spark: SparkSession, folder: str) -> DataFrame:
    """Mean new cases per location-day on each date."""
    m = modelling_rows(spark, folder, columns=["new_cases"])
    return m.groupBy("date").agg(F.avg("new_cases").alias("mean_new_cases"),
                                 F.count("new_cases").cast("bigint").alias("n"))


def histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Equal-width histogram of next-day new cases with the automatic bin rule."""
    lab = labelled_rows(modelling_rows(spark, folder, columns=["new_cases"]))
    return stats.histogram(lab, S.TARGET)


def linear_trend(spark: SparkSession, folder: str, x: str = "new_cases_smoothed") -> DataFrame:
    """Least-squares line of next-day new cases on one measure, with standard errors."""
    lab = labelled_rows(modelling_rows(spark, folder, columns=["new_cases", x]))
    return stats.least_squares(lab, S.TARGET, x)


def box_stats(spark: SparkSession, folder: str, location: str = "Quenmark") -> DataFrame:
    """Box-plot figures of every measure and the target for one location."""
    lab = labelled_rows(modelling_rows(spark, folder).where(F.col("location") == location))
    long = stats.long_format(lab, [], S.MEASURES + [S.TARGET])
    return stats.box_stats(long).select("measure", "q1", "median", "q3", "whisker_low", "whisker_high",
                                        F.col("n_outliers").cast("bigint"))


def _peaks(spark: SparkSession, folder: str, cols: list[str]) -> DataFrame:
    m = modelling_rows(spark, folder, columns=[c for c in cols if c in S.MEASURES])
    return m.groupBy("location").agg(*[F.max(c).alias(c) for c in cols])


def _top(df: DataFrame, by: str, k: int, cols: list[str]) -> DataFrame:
    order = [F.col(by).desc_nulls_last(), F.col("location")]
    df = df.where(F.col(by).isNotNull()).orderBy(*order).limit(k)
    return df.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "location", *cols)


def top_entities_gdp(spark: SparkSession, folder: str, k: int = 15) -> DataFrame:
    """The k locations with the highest GDP per capita over their joined history."""
    return _top(_peaks(spark, folder, ["gdp_per_capita"]), "gdp_per_capita", k, ["gdp_per_capita"])


def top_entities_cases(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k locations with the highest peak cases per million, with peak deaths per million."""
    cols = ["total_cases_per_million", "total_deaths_per_million"]
    return _top(_peaks(spark, folder, cols), "total_cases_per_million", k, cols)


def rank_locations_by_deaths(spark: SparkSession, folder: str) -> DataFrame:
    """Every location ranked by peak deaths per million, missing values last."""
    peaks = _peaks(spark, folder, ["total_deaths_per_million"])
    order = [F.col("total_deaths_per_million").desc_nulls_last(), F.col("location")]
    ranked = running_totals(peaks, [], order, {"rank": F.lit(1)})
    return ranked.select(F.col("rank").cast("int"), "location", "total_deaths_per_million")


def loglog_points(spark: SparkSession, folder: str) -> DataFrame:
    """Location-day counts on a log-log grid (tenths of a decade) of cases against deaths."""
    m = modelling_rows(spark, folder, columns=["total_cases", "total_deaths"]).where((F.col("total_cases") > 0) & (F.col("total_deaths") > 0))
    g = m.select(F.floor(F.lit(10.0) * F.log10("total_cases")).cast("int").alias("x_bin"),
                 F.floor(F.lit(10.0) * F.log10("total_deaths")).cast("int").alias("y_bin"))
    return g.groupBy("x_bin", "y_bin").agg(F.count(F.lit(1)).cast("bigint").alias("n"))


def cumulative_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Days where the cumulative total falls or disagrees with the previous total plus new cases."""
    p = compact_facts(read_facts(spark, folder), ["total_cases", "new_cases"])
    w = p.withColumn("prev_total", previous_value("total_cases"))
    bad = (
        F.col("prev_total").isNotNull() & F.col("total_cases").isNotNull()
        & ((F.col("total_cases") < F.col("prev_total"))
           | (F.col("new_cases").isNotNull()
              & (F.abs(F.col("total_cases") - (F.col("prev_total") + F.col("new_cases"))) > 0.5)))
    )
    return w.where(bad).select("location", "date", "prev_total", "total_cases", "new_cases",
                               (F.col("total_cases") < F.col("prev_total")).alias("decreased"))


def rollup_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Each continent roll-up's daily new cases against the sum over its member locations."""
    p = compact_facts(read_facts(spark, folder), ["new_cases"]).drop("snapshot_at")
    ents = latest_entities(read_entities(spark, folder)).select("location", "continent")
    members = ents.where(F.col("continent").isNotNull())
    rollups = ents.where(F.col("continent").isNull()).select(F.col("location").alias("continent"))
    # A roll-up is a location named like a continent of some member.
    rollups = rollups.join(members.select("continent").distinct(), on="continent", how="inner")
    member_days = join_dimension(p, members, on="location", how="inner").groupBy("continent", "date").agg(
        F.sum("new_cases").alias("member_new_cases"), F.count(F.lit(1)).cast("bigint").alias("n_members"))
    rollup_days = join_dimension(p.withColumnRenamed("location", "continent"), rollups, on="continent", how="inner")
    j = rollup_days.join(member_days, on=["continent", "date"], how="left")
    return j.select(
        "continent", "date", F.col("new_cases").alias("rollup_new_cases"), "member_new_cases",
        F.coalesce(F.col("n_members"), F.lit(0)).cast("bigint").alias("n_members"),
        (F.col("new_cases") - F.col("member_new_cases")).alias("difference"),
    )


# -- DuckDB SQL of the same results, used by the tests ---------------------------
from panelflow.plans.panel import panel_sql as _panel_sql

_YEAR_TOTALS = ("y AS (SELECT month(date) AS month, day(date) AS day, coalesce(sum(new_deaths), 0.0) AS new_deaths "
                "FROM m WHERE year(date) = 2021 GROUP BY 1, 2)")

DAILY_TOTALS_SQL = _panel_sql(
    "SELECT CAST(month AS INTEGER) AS month, CAST(day AS INTEGER) AS day, new_deaths FROM y", _YEAR_TOTALS)

MONTHLY_MEAN_OF_TOTALS_SQL = _panel_sql(
    "SELECT CAST(month AS INTEGER) AS month, avg(new_deaths) AS mean_new_deaths, count(*) AS n_days "
    "FROM y GROUP BY 1", _YEAR_TOTALS)

DATE_SERIES_SQL = _panel_sql("SELECT date, avg(new_cases) AS mean_new_cases, count(new_cases) AS n FROM m GROUP BY 1")

LOGLOG_POINTS_SQL = _panel_sql(
    "SELECT CAST(floor(10 * log10(total_cases)) AS INTEGER) AS x_bin, CAST(floor(10 * log10(total_deaths)) AS INTEGER) "
    "AS y_bin, count(*) AS n FROM m WHERE total_cases > 0 AND total_deaths > 0 GROUP BY 1, 2")

ENTITY_PEAKS_SQL = _panel_sql(
    "SELECT location, " + ", ".join(f'max("{c}") AS "{c}"' for c in S.MEASURES) + " FROM panel GROUP BY location")

GROUP_MEAN_CI_SQL = _panel_sql(
    "SELECT continent, " + ", ".join(
        f"count({c}) AS {p}_n, avg({c}) AS {p}_mean, "
        f"CASE WHEN count({c}) >= 2 THEN avg({c}) - 1.96 * stddev_samp({c}) / sqrt(count({c})) END AS {p}_low, "
        f"CASE WHEN count({c}) >= 2 THEN avg({c}) + 1.96 * stddev_samp({c}) / sqrt(count({c})) END AS {p}_high"
        for p, c in (("cases", "total_cases_per_million"), ("deaths", "total_deaths_per_million")))
    + " FROM m GROUP BY continent")

CUMULATIVE_CONSISTENCY_SQL = _panel_sql(
    "SELECT location, date, prev_total, total_cases, new_cases, total_cases < prev_total AS decreased FROM ("
    "SELECT location, date, total_cases, new_cases, lag(total_cases) OVER (PARTITION BY location ORDER BY date) "
    "AS prev_total FROM panel) WHERE prev_total IS NOT NULL AND total_cases IS NOT NULL AND (total_cases < prev_total "
    "OR (new_cases IS NOT NULL AND abs(total_cases - (prev_total + new_cases)) > 0.5))")

TOP_ENTITIES_GDP_SQL = _panel_sql(
    "SELECT CAST(row_number() OVER (ORDER BY g DESC, location) AS INTEGER) AS rank, location, g AS gdp_per_capita "
    "FROM (SELECT location, max(gdp_per_capita) AS g FROM m GROUP BY location) WHERE g IS NOT NULL "
    "ORDER BY g DESC, location LIMIT 15")

RANK_LOCATIONS_BY_DEATHS_SQL = _panel_sql(
    "SELECT CAST(row_number() OVER (ORDER BY d DESC NULLS LAST, location) AS INTEGER) AS rank, location, "
    "d AS total_deaths_per_million FROM (SELECT location, max(total_deaths_per_million) AS d FROM m GROUP BY location)")

DESCRIBE_NUMERIC_SQL = _panel_sql(
    "SELECT measure, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min, "
    "quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3, "
    "max(value) AS max FROM (UNPIVOT (SELECT " + ", ".join(f'"{c}"' for c in S.MEASURES)
    + " FROM panel) ON " + ", ".join(f'"{c}"' for c in S.MEASURES) + " INTO NAME measure VALUE value) GROUP BY measure")

LINEAR_TREND_SQL = _panel_sql(
    "SELECT n, CASE WHEN ok THEN sxy / sxx END AS slope, CASE WHEN ok THEN my - sxy / sxx * mx END AS intercept, "
    "CASE WHEN ok THEN sqrt(greatest(syy - sxy * sxy / sxx, 0) / (n - 2)) / sqrt(sxx) END AS slope_se, "
    "CASE WHEN ok THEN sqrt(greatest(syy - sxy * sxy / sxx, 0) / (n - 2)) * sqrt(1.0 / n + mx * mx / sxx) END "
    "AS intercept_se FROM (SELECT regr_count(\"TARGET\", new_cases_smoothed) AS n, regr_sxx(\"TARGET\", new_cases_smoothed) "
    "AS sxx, regr_syy(\"TARGET\", new_cases_smoothed) AS syy, regr_sxy(\"TARGET\", new_cases_smoothed) AS sxy, "
    "regr_avgx(\"TARGET\", new_cases_smoothed) AS mx, regr_avgy(\"TARGET\", new_cases_smoothed) AS my, "
    "regr_count(\"TARGET\", new_cases_smoothed) >= 3 AND regr_sxx(\"TARGET\", new_cases_smoothed) > 0 AS ok FROM l)")

ROLLUP_CONSISTENCY_SQL = _panel_sql(
    "SELECT r.location AS continent, r.date, r.new_cases AS rollup_new_cases, s.member_new_cases, "
    "coalesce(s.n_members, 0) AS n_members, r.new_cases - s.member_new_cases AS difference "
    "FROM panel r JOIN entities er ON r.location = er.location AND er.continent IS NULL "
    "AND r.location IN (SELECT continent FROM entities WHERE continent IS NOT NULL) "
    "LEFT JOIN (SELECT e.continent, p.date, sum(p.new_cases) AS member_new_cases, count(*) AS n_members "
    "FROM panel p JOIN entities e ON p.location = e.location WHERE e.continent IS NOT NULL GROUP BY 1, 2) s "
    "ON s.continent = r.location AND s.date = r.date")

TOP_ENTITIES_CASES_SQL = _panel_sql(
    "SELECT CAST(row_number() OVER (ORDER BY c DESC, location) AS INTEGER) AS rank, location, "
    "c AS total_cases_per_million, d AS total_deaths_per_million FROM (SELECT location, "
    "max(total_cases_per_million) AS c, max(total_deaths_per_million) AS d FROM m GROUP BY location) "
    "WHERE c IS NOT NULL ORDER BY c DESC, location LIMIT 10")

TARGET_CORRELATIONS_SQL = _panel_sql(
    "SELECT measure, r, n, CAST(row_number() OVER (ORDER BY r DESC, measure) AS INTEGER) AS rank FROM ("
    + " UNION ALL ".join(
        f"SELECT '{c}' AS measure, regr_sxy(\"TARGET\", \"{c}\") / sqrt(regr_sxx(\"TARGET\", \"{c}\") * "
        f"regr_syy(\"TARGET\", \"{c}\")) AS r, regr_count(\"TARGET\", \"{c}\") AS n, "
        f"regr_sxx(\"TARGET\", \"{c}\") AS sxx, regr_syy(\"TARGET\", \"{c}\") AS syy FROM l" for c in S.MEASURES)
    + ") WHERE n >= 2 AND sxx > 0 AND syy > 0 AND r >= 0.29 AND r <= 1")

BOX_STATS_SQL = _panel_sql(
    "SELECT v.measure, q1, median, q3, min(value) FILTER (WHERE value BETWEEN lo AND hi) AS whisker_low, "
    "max(value) FILTER (WHERE value BETWEEN lo AND hi) AS whisker_high, "
    "count(*) FILTER (WHERE value < lo OR value > hi) AS n_outliers FROM v JOIN (SELECT measure, "
    "quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3, "
    "quantile_cont(value, 0.25) - 1.5 * (quantile_cont(value, 0.75) - quantile_cont(value, 0.25)) AS lo, "
    "quantile_cont(value, 0.75) + 1.5 * (quantile_cont(value, 0.75) - quantile_cont(value, 0.25)) AS hi "
    "FROM v GROUP BY measure) q ON v.measure = q.measure GROUP BY v.measure, q1, median, q3",
    "v AS (UNPIVOT (SELECT " + ", ".join(f'"{c}"' for c in S.MEASURES + ["TARGET"])
    + " FROM l WHERE location = 'Quenmark') ON " + ", ".join(f'"{c}"' for c in S.MEASURES + ["TARGET"])
    + " INTO NAME measure VALUE value)")
