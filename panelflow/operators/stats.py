"""Distributed descriptive statistics.

Every statistic here is an aggregation that Spark can pre-aggregate map-side,
or a search in a distributed sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelflow.operators.joins import attach_row, fits_broadcast
from panelflow.sources.tables import materialize as write_once

DEFAULT_ACCURACY = 1_000


def long_format(df: DataFrame, ids: Sequence[str], columns: Sequence[str],
                name: str = "measure", value: str = "value", keep_nulls: bool = False) -> DataFrame:
    """Unpivot ``columns`` into (ids..., name, value) rows, dropping NULL values by default."""
    out = df.unpivot(list(ids), list(columns), name, value)
    return out if keep_nulls else out.where(F.col(value).isNotNull())


def _lerp(a: Column, b: Column, t: Column) -> Column:
    # Linear interpolation evaluated like NumPy: from the nearer end point.
    return F.when(t >= 0.5, b - (b - a) * (F.lit(1.0) - t)).otherwise(a + (b - a) * t)


def exact_quantiles(df: DataFrame, groups: Sequence[str], value: str, probs: Sequence[float],
                    names: Sequence[str] | None = None, extra: Sequence[Column] = ()) -> DataFrame:
    """Exact linearly interpolated quantiles per group.

    The quantile at p sits at 0-based position (n - 1) * p of the sorted
    non-null values, interpolating between neighbours (1, 2, 3, 10 gives
    1.75, 2.5, 4.75 for p = 0.25, 0.5, 0.75).  Returns groups, ``n``, one
    column per probability and the ``extra`` aggregates (over column ``_x``,
    the value as double).

    Equal values are counted first.  The distinct values are then sorted over
    all tasks by range, the ranges' totals tell which range holds a sought
    position, and only those ranges are searched.  No group's values ever meet
    in one task or array.
    """
    names = list(names) if names else [f"q{int(round(p * 100))}" for p in probs]
    vals = df.select(*groups, F.col(value).cast("double").alias("_x")).where(F.col("_x").isNotNull())
    # A group column of its own stands in when there are no groups.
    keys = list(groups) or ["_all"]
    vals = write_once(vals if groups else vals.withColumn("_all", F.lit(0)), "quantile_input")
    counts = vals.groupBy(*keys, "_x").agg(F.count(F.lit(1)).alias("_c"))
    ranges = write_once(counts.repartitionByRange(*keys, "_x").withColumn("_range", F.spark_partition_id()), "quantile_ranges")
    earlier = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = ranges.groupBy(*keys, "_range").agg(F.sum("_c").alias("_size"))
    sizes = sizes.withColumns({"_before": F.coalesce(F.sum("_size").over(earlier), F.lit(0)),
                               "n": F.sum("_size").over(Window.partitionBy(*keys))})
    place = [(F.col("n") - 1).cast("double") * F.lit(float(p)) for p in probs]
    ranks = [F.least(F.floor(pos).cast("long") + step, F.col("n")) for pos in place for step in (1, 2)]
    sought = write_once(sizes.select(*keys, "_range", "_before", "_size", F.posexplode(F.array(*ranks)).alias("_slot", "_rank"))
                        .where("_rank > _before AND _rank <= _before + _size").drop("_size"), "quantile_ranks")
    running = Window.partitionBy(*keys, "_range").orderBy("_x").rowsBetween(Window.unboundedPreceding, 0)
    searched = ranges.join(sought.select(*keys, "_range").distinct(), [*keys, "_range"]).withColumn("_upto", F.sum("_c").over(running))
    found = searched.join(sought, [*keys, "_range"]).where("_rank > _before + _upto - _c AND _rank <= _before + _upto")
    slots = found.groupBy(*keys).agg(*[F.max(F.when(F.col("_slot") == k, F.col("_x"))).alias(f"_v{k}") for k in range(len(ranks))])
    summary = vals.groupBy(*keys).agg(F.count("_x").alias("n"), *extra)
    quantiles = [_lerp(F.col(f"_v{2 * k}"), F.col(f"_v{2 * k + 1}"), pos - F.floor(pos)).alias(name)
                 for k, (pos, name) in enumerate(zip(place, names))]
    others = [c for c in summary.columns if c not in (*keys, "n")]
    return summary.join(slots, keys).select(*groups, "n", *quantiles, *others)


def describe(long_df: DataFrame, group: str = "measure", value: str = "value") -> DataFrame:
    """count, mean, sample std, min, q1, median, q3, max per group of a long frame."""
    x = F.col("_x")
    extra = [F.avg(x).alias("mean"), F.stddev_samp(x).alias("std"), F.min(x).alias("min"), F.max(x).alias("max")]
    qs = exact_quantiles(long_df, [group], value, [0.25, 0.5, 0.75], ["q1", "median", "q3"], extra)
    return qs.select(group, "n", "mean", "std", "min", "q1", "median", "q3", "max")


def approx_quartiles(long_df: DataFrame, groups: Sequence[str], value: str = "value",
                     accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Exact n/min/max and sketch-based quartiles (rank error <= n / accuracy) per group."""
    q = F.percentile_approx(value, [0.25, 0.5, 0.75], accuracy)
    return long_df.groupBy(*groups).agg(
        F.count(value).alias("n"), F.min(value).alias("min"), q.alias("_q"), F.max(value).alias("max")
    ).select(*groups, "n", "min", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
             F.col("_q")[2].alias("q3"), "max")


def correlations(df: DataFrame, target: str, columns: Sequence[str]) -> DataFrame:
    """Pearson r of each column with ``target`` over pairwise non-null rows.

    The columns are unpivoted and aggregated per column name, so Spark
    computes p coefficients (not a p x p matrix) with map-side partial
    aggregation.  Columns with fewer than two pairs or zero variance on either
    side are left out.
    """
    long = long_format(df.select(F.col(target).alias("_y"), *[F.col(f"`{c}`") for c in columns]),
                       ["_y"], columns).where(F.col("_y").isNotNull())
    y, x = F.col("_y"), F.col("value")
    g = long.groupBy("measure").agg(F.regr_count(y, x).alias("n"), F.regr_sxx(y, x).alias("sxx"),
                                    F.regr_syy(y, x).alias("syy"), F.regr_sxy(y, x).alias("sxy"))
    g = g.where((F.col("n") >= 2) & (F.col("sxx") > 0) & (F.col("syy") > 0))
    return g.select("measure", (F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy"))).alias("r"), "n")


def least_squares(df: DataFrame, y: str, x: str) -> DataFrame:
    """OLS line y = intercept + slope * x with standard errors, over pairwise non-null rows."""
    Y, X = F.col(y), F.col(x)
    s = df.agg(
        F.regr_count(Y, X).alias("n"),
        F.regr_sxx(Y, X).alias("sxx"),
        F.regr_syy(Y, X).alias("syy"),
        F.regr_sxy(Y, X).alias("sxy"),
        F.regr_avgx(Y, X).alias("mx"),
        F.regr_avgy(Y, X).alias("my"),
    )
    ok = (F.col("n") >= 3) & (F.col("sxx") > 0)
    slope = F.col("sxy") / F.col("sxx")
    sse = F.greatest(F.col("syy") - F.col("sxy") * F.col("sxy") / F.col("sxx"), F.lit(0.0))
    resid = F.sqrt(sse / (F.col("n") - 2))
    return s.select(
        F.col("n").cast("bigint").alias("n"),
        F.when(ok, slope).alias("slope"),
        F.when(ok, F.col("my") - slope * F.col("mx")).alias("intercept"),
        F.when(ok, resid / F.sqrt(F.col("sxx"))).alias("slope_se"),
        F.when(ok, resid * F.sqrt(F.lit(1.0) / F.col("n") + F.col("mx") * F.col("mx") / F.col("sxx"))).alias("intercept_se"),
    )


def histogram(df: DataFrame, value: str) -> DataFrame:
    """Equal-width histogram with the automatic bin rule, empty bins included.

    Width is the smaller of Sturges, R / (ceil(log2 n) + 1), and
    Freedman-Diaconis, 2 IQR n^(-1/3); Sturges alone when IQR is 0.  Bins
    split [min, max] evenly, each holding [lo, hi) and the last also max.
    The bin count and edges are computed as a one-row frame and joined back,
    so nothing passes through the driver.
    """
    vals = write_once(df.select(F.col(value).cast("double").alias("x")).where(F.col("x").isNotNull()), "histogram_input")
    st = exact_quantiles(vals, [], "x", [0.25, 0.75], ["q1", "q3"],
                         [F.min("_x").alias("mn"), F.max("_x").alias("mx")])
    r = F.col("mx") - F.col("mn")
    n = F.col("n").cast("double")
    sturges = r / (F.ceil(F.log2(n)) + 1)
    iqr = F.col("q3") - F.col("q1")
    fd = F.lit(2.0) * iqr * F.pow(n, F.lit(-1.0 / 3.0))
    width = F.when(iqr > 0, F.least(sturges, fd)).otherwise(sturges)
    bins = F.when(r == 0, F.lit(1)).otherwise(F.ceil(r / width)).cast("int")
    spec = st.where(F.col("n") > 0).select("mn", "mx", bins.alias("bins"))
    step = (F.col("mx") - F.col("mn")) / F.col("bins")

    def edge(i: Column) -> Column:
        return F.when(i == F.col("bins"), F.col("mx")).otherwise(i * step + F.col("mn"))

    # Bin of each value: NumPy's rule, an estimate from the scaled offset
    # corrected against the exact edges.
    est = F.least(F.floor((F.col("x") - F.col("mn")) / (F.col("mx") - F.col("mn")) * F.col("bins")),
                  F.col("bins") - 1).cast("int")
    est = F.when(F.col("bins") == 1, F.lit(0)).otherwise(est)
    dec = F.when(F.col("x") < edge(est), est - 1).otherwise(est)
    idx = F.when((F.col("x") >= edge(dec + 1)) & (dec != F.col("bins") - 1), dec + 1).otherwise(dec)
    counts = attach_row(vals, spec).select(idx.alias("bin")).groupBy("bin").count()
    all_bins = spec.select(F.explode(F.sequence(F.lit(0), F.col("bins") - 1)).alias("bin"), "mn", "mx", "bins")
    out = all_bins.select("bin", edge(F.col("bin")).alias("lo"), edge(F.col("bin") + 1).alias("hi"))
    return out.join(counts, on="bin", how="left").select(
        F.col("bin").cast("int"), "lo", "hi", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count")
    )


def box_stats(long_df: DataFrame, group: str = "measure", value: str = "value") -> DataFrame:
    """Quartiles, whiskers (furthest values within 1.5 IQR of the box) and outlier counts per group."""
    long_df = write_once(long_df.select(group, value), "box_input")
    qs = write_once(exact_quantiles(long_df, [group], value, [0.25, 0.5, 0.75], ["q1", "median", "q3"]), "box_quartiles")
    fences = qs.select(group, "q1", "median", "q3",
                       (F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).alias("_lo"),
                       (F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("_hi"))
    f = F.broadcast(fences) if fits_broadcast(fences) else fences
    x = F.col(value)
    inside = (x >= F.col("_lo")) & (x <= F.col("_hi"))
    return long_df.join(f, on=group).groupBy(group, "q1", "median", "q3").agg(
        F.min(F.when(inside, x)).alias("whisker_low"),
        F.max(F.when(inside, x)).alias("whisker_high"),
        F.sum((~inside).cast("long")).alias("n_outliers"),
    )

