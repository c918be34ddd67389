"""Distributed statistics against brute-force NumPy on rows built here."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelflow.operators import stats


def values_df(spark, groups):
    rows = [(g, float(v) if v is not None else None) for g, vals in groups.items() for v in vals]
    return spark.createDataFrame(rows, "g string, x double")


def test_quartiles_interpolate(spark):
    df = values_df(spark, {"a": [1, 2, 3, 10]})
    r = stats.exact_quantiles(df, ["g"], "x", [0.25, 0.5, 0.75], ["q1", "q2", "q3"]).first()
    assert (r["n"], r["q1"], r["q2"], r["q3"]) == (4, 1.75, 2.5, 4.75)


@pytest.mark.parametrize("seed", [0, 1, 2])
def test_exact_quantiles_match_numpy(spark, seed):
    rng = np.random.default_rng(seed)
    groups = {
        "ties": rng.integers(0, 5, 3000).tolist(),
        "wide": (rng.standard_cauchy(20000) * 100).tolist(),
        "one": [7.0],
        "two": [1.0, -1.0],
        "nulls": [None, 3.0, None, 1.0],
    }
    got = stats.exact_quantiles(values_df(spark, groups), ["g"], "x", [0.1, 0.25, 0.5, 0.75, 0.99]).collect()
    for r in got:
        vals = np.array([v for v in groups[r["g"]] if v is not None], dtype=float)
        want = np.quantile(vals, [0.1, 0.25, 0.5, 0.75, 0.99])
        assert r["n"] == len(vals)
        for name, w in zip(["q10", "q25", "q50", "q75", "q99"], want):
            assert math.isclose(r[name], w, rel_tol=1e-12, abs_tol=1e-12), (r["g"], name, r[name], w)


def test_histogram_matches_numpy(spark):
    rng = np.random.default_rng(5)
    x = np.concatenate([rng.normal(0, 1, 5000), rng.normal(20, 3, 500), [0.0, 0.0, 55.5]])
    df = spark.createDataFrame([(float(v),) for v in x], "x double")
    got = stats.histogram(df, "x").orderBy("bin").collect()
    n = len(x)
    r = x.max() - x.min()
    q1, q3 = np.quantile(x, [0.25, 0.75])
    w = min(r / (math.ceil(math.log2(n)) + 1), 2 * (q3 - q1) * n ** (-1 / 3))
    bins = math.ceil(r / w)
    counts, edges = np.histogram(x, bins=bins, range=(x.min(), x.max()))
    assert len(got) == bins
    assert [g["count"] for g in got] == counts.tolist()
    assert np.allclose([g["lo"] for g in got], edges[:-1])
    assert sum(g["count"] for g in got) == n


def test_histogram_of_constant_values(spark):
    df = spark.createDataFrame([(3.0,), (3.0,)], "x double")
    got = stats.histogram(df, "x").collect()
    assert [(g["bin"], g["lo"], g["hi"], g["count"]) for g in got] == [(0, 3.0, 3.0, 2)]


def test_approx_quartiles_rank_error_within_one_percent(spark):
    rng = np.random.default_rng(9)
    groups = {f"g{i}": rng.exponential(10, int(n)).tolist() for i, n in enumerate([1, 10, 500, 20000])}
    got = stats.approx_quartiles(values_df(spark, groups), ["g"], "x").collect()
    for r in got:
        vals = np.sort(groups[r["g"]])
        n = len(vals)
        for p, name in [(0.25, "q1"), (0.5, "median"), (0.75, "q3")]:
            exact_rank = math.ceil(p * n)
            ranks = np.nonzero(vals == r[name])[0] + 1
            assert len(ranks) and min(abs(ranks - exact_rank)) <= max(1, 0.01 * n)
        assert r["min"] == vals[0] and r["max"] == vals[-1] and r["n"] == n


def test_correlations_skip_constant_and_short_columns(spark):
    rows = [(1.0, 2.0, 5.0, None), (2.0, 4.1, 5.0, 1.0), (3.0, 5.9, 5.0, None), (4.0, 8.2, 5.0, None)]
    df = spark.createDataFrame(rows, "y double, a double, c double, s double")
    got = {r["measure"]: r for r in stats.correlations(df, "y", ["a", "c", "s"]).collect()}
    assert set(got) == {"a"}
    assert math.isclose(got["a"]["r"], np.corrcoef([1, 2, 3, 4], [2, 4.1, 5.9, 8.2])[0, 1])


def test_box_stats_match_brute_force(spark):
    rng = np.random.default_rng(3)
    v = np.concatenate([rng.normal(0, 1, 400), [15.0, -12.0, 30.0]])
    long = spark.createDataFrame([("m", float(x)) for x in v], "measure string, value double")
    r = stats.box_stats(long).first()
    q1, med, q3 = np.quantile(v, [0.25, 0.5, 0.75])
    lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
    inside = v[(v >= lo) & (v <= hi)]
    assert math.isclose(r["q1"], q1) and math.isclose(r["median"], med) and math.isclose(r["q3"], q3)
    assert r["whisker_low"] == inside.min() and r["whisker_high"] == inside.max()
    assert r["n_outliers"] == len(v) - len(inside)


def test_least_squares_matches_polyfit(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(0, 1, 300)
    y = 2 * x + 1 + rng.normal(0, 0.5, 300)
    df = spark.createDataFrame([(float(a), float(b)) for a, b in zip(x, y)] + [(None, 1.0)], "x double, y double")
    r = stats.least_squares(df, "y", "x").first()
    slope, intercept = np.polyfit(x, y, 1)
    assert r["n"] == 300 and math.isclose(r["slope"], slope) and math.isclose(r["intercept"], intercept)
    resid = y - (slope * x + intercept)
    s = math.sqrt((resid ** 2).sum() / 298)
    sxx = ((x - x.mean()) ** 2).sum()
    assert math.isclose(r["slope_se"], s / math.sqrt(sxx), rel_tol=1e-9)
    assert math.isclose(r["intercept_se"], s * math.sqrt(1 / 300 + x.mean() ** 2 / sxx), rel_tol=1e-9)


def test_distinct_estimate_within_five_percent(spark):
    rows = [(d, f"loc{i % (50 * (d + 1))}") for d in range(4) for i in range(3000)]
    df = spark.createDataFrame(rows, "d int, location string")
    got = df.groupBy("d").agg(F.approx_count_distinct("location", 0.01).alias("e")).collect()
    for r in got:
        exact = 50 * (r["d"] + 1)
        assert abs(r["e"] - exact) <= 0.05 * exact


def test_quartiles_of_a_column_that_is_mostly_zeros(spark):
    rows = [("a", 0.0)] * 700 + [("a", float(k)) for k in range(-50, 250)] + [("b", 2.5)] + [("b", None)] * 5
    got = {r["g"]: r for r in stats.exact_quantiles(spark.createDataFrame(rows, "g string, v double").repartition(7), ["g"], "v",
                                                    [0.0, 0.05, 0.25, 0.5, 0.9, 1.0], list("abcdef")).collect()}
    want = np.quantile([v for g, v in rows if g == "a"], [0.0, 0.05, 0.25, 0.5, 0.9, 1.0])
    assert [got["a"][c] for c in "abcdef"] == pytest.approx(list(want), rel=1e-12)
    assert got["b"]["n"] == 1 and {got["b"][c] for c in "abcdef"} == {2.5}
