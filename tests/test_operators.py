"""Ranking, statistics, ratio policies, isolation forest and the damped-trend forecast."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ledgerlens.functions.ratios import debt_to_equity, interest_coverage, percent_of
from ledgerlens.operators.forecast import forecast_series
from ledgerlens.operators.ranking import average_percent_rank, latest_per_key, top_k, top_k_per_group
from ledgerlens.operators.stats import correlation_matrix, profile, quantiles, standardize, winsorize_and_scale


def test_average_percent_rank_matches_pandas(spark):
    rng = np.random.default_rng(7)
    pdf = pd.DataFrame({"g": rng.integers(0, 4, 300), "x": rng.integers(0, 12, 300).astype(float)})
    pdf.loc[::17, "x"] = np.nan
    pdf["id"] = range(len(pdf))
    df = spark.createDataFrame(pdf).withColumn("x", F.when(~F.isnan("x"), F.col("x")))
    got = average_percent_rank(df, ["g"], {"x": "r"}).select("id", "r").toPandas().set_index("id")["r"]
    want = pdf.groupby("g")["x"].rank(method="average", pct=True)
    for i in pdf["id"]:
        w, g = want.iloc[i], got.loc[i]
        assert (math.isnan(w) and g is None or (g is not None and math.isnan(g))) or abs(w - g) < 1e-12


def test_ranks_need_one_pass_unless_a_group_is_too_large_for_a_task(spark):
    rows = [(i, [None, "a", "b", "b"][i % 4], None if i % 9 == 0 else float(i * 7 % 13) - 6.0) for i in range(400)]
    df = spark.createDataFrame(rows, "id int, g string, x double").withColumn("none", F.lit(None).cast("double"))
    cols = {"x": "r", "none": "rn"}
    whole = average_percent_rank(df, ["g"], cols)
    assert "Generate" not in whole._jdf.queryExecution().optimizedPlan().toString()  # no row per input row and column
    pdf = pd.DataFrame(rows, columns=["id", "g", "x"]).fillna({"g": "missing"})
    want = pdf.groupby("g")["x"].rank(method="average", pct=True)
    # group b is too large for 150 rows a task, and every group for 10
    for ranked in (whole, average_percent_rank(df, ["g"], cols, 150), average_percent_rank(df, ["g"], cols, 10)):
        got = ranked.toPandas().sort_values("id")
        assert got["rn"].isna().all() and np.allclose(got["r"].astype(float), want, equal_nan=True)


def test_ranks_and_quantiles_of_a_group_over_many_tasks(spark):
    rng = np.random.default_rng(5)
    pdf = pd.DataFrame({"g": np.where(rng.random(3000) < 0.9, "hot", "small"), "x": rng.normal(size=3000).round(2),
                        "y": rng.integers(0, 5, 3000).astype(float), "none": None})
    pdf.loc[::11, "g"] = None
    pdf.loc[::7, "x"] = None
    df = spark.createDataFrame(pdf.astype(object).where(pdf.notna(), None), "g string, x double, y double, none double")
    df = df.union(df.where("g = 'small'"))
    got = average_percent_rank(df, ["g"], {"x": "rx", "y": "ry", "none": "rn"}).toPandas()
    assert len(got) == df.count() and got["rn"].isna().all()
    for col in ("x", "y"):
        want = got.fillna({"g": "missing"}).groupby("g")[col].rank(method="average", pct=True)
        assert np.allclose(got[f"r{col}"], want, equal_nan=True)
    ps = [0.0, 0.01, 0.25, 0.5, 0.99, 1.0]
    cuts = quantiles(df, ["x", "y", "none"], ps)
    assert cuts["none"] == [None] * len(ps)
    assert all(np.allclose(cuts[c], got[c].quantile(ps)) for c in ("x", "y"))
    assert quantiles(df.limit(0), ["x"], [0.5]) == {"x": [None]}


def test_latest_and_top_k(spark):
    df = spark.createDataFrame([("a", 1, 10), ("a", 3, 30), ("a", 2, 20), ("b", 5, 1), ("b", 5, 1)],
                               "k string, t int, v int")
    got = {r["k"]: (r["t"], r["v"]) for r in latest_per_key(df, ["k"], [F.col("t")]).collect()}
    assert got == {"a": (3, 30), "b": (5, 1)}
    top = top_k(df, [F.col("v").desc(), F.col("t").asc()], 2).orderBy("rank").collect()
    assert [(r["rank"], r["v"]) for r in top] == [(1, 30), (2, 20)]
    per = top_k_per_group(df, ["k"], [F.col("v").desc()], 1).collect()
    assert sorted((r["k"], r["v"]) for r in per) == [("a", 30), ("b", 1)]


def test_profile_and_correlation_match_pandas(spark):
    rng = np.random.default_rng(3)
    pdf = pd.DataFrame({"a": rng.normal(size=200), "b": rng.normal(size=200)})
    pdf["c"] = pdf["a"] * 2 + rng.normal(scale=0.1, size=200)
    pdf.loc[::9, "b"] = np.nan
    df = spark.createDataFrame(pdf.astype(object).where(pdf.notna(), None), "a double, b double, c double")
    prof = {r["column_name"]: r for r in profile(df, ["a", "b"]).collect()}
    assert prof["b"]["nulls"] == int(pdf["b"].isna().sum())
    assert abs(prof["a"]["mean"] - pdf["a"].mean()) < 1e-12
    assert abs(prof["a"]["stddev"] - pdf["a"].std()) < 1e-12
    assert abs(prof["a"]["median"] - pdf["a"].quantile(0.5)) < 1e-12
    assert abs(prof["b"]["q3"] - pdf["b"].quantile(0.75)) < 1e-12
    corr = {(r["metric_a"], r["metric_b"]): r["corr"] for r in correlation_matrix(df, ["a", "b", "c"]).collect()}
    assert abs(corr[("a", "c")] - pdf["a"].corr(pdf["c"])) < 1e-12
    assert abs(corr[("b", "c")] - pdf["b"].corr(pdf["c"])) < 1e-12
    assert corr[("a", "a")] == 1.0


def test_standardize_and_scale(spark):
    pdf = pd.DataFrame({"x": [float(v) for v in range(1, 101)] + [1000.0]})
    df = spark.createDataFrame(pdf)
    z = standardize(df, {"x": "z"}).toPandas()
    want = (pdf["x"] - pdf["x"].mean()) / pdf["x"].std(ddof=0)
    assert np.allclose(z["z"], want)
    s = winsorize_and_scale(df, ["x"], 0.01, 0.99).toPandas()["x"]
    lo, hi = pdf["x"].quantile(0.01), pdf["x"].quantile(0.99)
    clipped = pdf["x"].clip(lo, hi)
    assert np.allclose(s, (clipped - clipped.min()) / (clipped.max() - clipped.min()))
    const = winsorize_and_scale(spark.createDataFrame([(5.0,), (5.0,)], "x double"), ["x"]).collect()
    assert [r["x"] for r in const] == [0.0, 0.0]


@pytest.mark.parametrize("policy,expected", [
    ("zero", [50.0, 0.0, 0.0, 0.0]),
    ("strict", [50.0, None, None, None]),
    ("lenient", [50.0, None, 0.0, None]),
])
def test_percent_of_policies(spark, policy, expected):
    df = spark.createDataFrame([(1, "5", "10"), (2, "5", "0"), (3, None, "10"), (4, "5", None)],
                               "i int, n string, d string").select(
        "i", F.col("n").cast("decimal(18,2)").alias("n"), F.col("d").cast("decimal(18,2)").alias("d"))
    got = [r[0] for r in df.orderBy("i").select(percent_of(F.col("n"), F.col("d"), policy)).collect()]
    assert got == expected


def test_debt_to_equity_and_coverage(spark):
    df = spark.createDataFrame([(1, 10.0, 4.0, 1.0, 20.0, 0.0), (2, None, 4.0, -4.0, None, 5.0)],
                               "i int, b double, e double, r double, op double, it double").select(
        "i", *[F.col(c).cast("decimal(18,2)").alias(c) for c in ("b", "e", "r", "op", "it")])
    rows = df.orderBy("i").select(
        debt_to_equity(F.col("b"), F.col("e"), F.col("r"), "zero").alias("z"),
        debt_to_equity(F.col("b"), F.col("e"), F.col("r"), "strict").alias("s"),
        interest_coverage(F.col("op"), F.col("it"), "zero").alias("cz"),
        interest_coverage(F.col("op"), F.col("it"), "lenient").alias("cl"),
    ).collect()
    assert rows[0]["z"] == 2.0 and rows[0]["s"] == 2.0 and rows[0]["cz"] == 20.0 and rows[0]["cl"] is None
    assert rows[1]["z"] == 0.0 and rows[1]["s"] is None and rows[1]["cz"] is None and rows[1]["cl"] == 0.0


def _scalar_fit(y, grid):
    best = None
    for a, b, p in zip(*grid):
        level, trend, sse = y[0], y[1] - y[0], 0.0
        for t in range(1, len(y)):
            fc = level + p * trend
            sse += (y[t] - fc) ** 2
            nl = a * y[t] + (1 - a) * fc
            trend = b * (nl - level) + (1 - b) * p * trend
            level = nl
        if best is None or sse < best[0]:
            best = (sse, a, b, p, level, trend)
    return best


def test_damped_trend_matches_scalar_recursion(spark):
    from ledgerlens.operators.forecast import fit_damped_trend, forecast_series, parameter_grid

    grid = parameter_grid(step=0.1, phi_lo=0.8, phi_hi=0.98)
    y = np.array([100.0, 112.0, 119.0, 135.0, 150.0, 149.0, 170.0])
    got = fit_damped_trend(y, 3, grid)
    sse, a, b, p, level, trend = _scalar_fit(y, grid)
    assert got["sse"] == pytest.approx(sse)
    assert (got["alpha"], got["beta"], got["phi"]) == pytest.approx((a, b, p))
    want = [level + sum(p ** k for k in range(1, h + 1)) * trend for h in (1, 2, 3)]
    assert got["forecasts"] == pytest.approx(want)

    df = spark.createDataFrame([("m", 2018 + i, float(v)) for i, v in enumerate(y)] + [("short", 2020, 1.0)],
                               "s string, fy int, v double")
    out = forecast_series(df, "s", "fy", "v").orderBy("horizon").collect()
    assert [r["fiscal_year"] for r in out] == [2025, 2026, 2027]
    assert all(r["series"] == "m" for r in out)


def test_dense_rank_matches_brute_force(spark):
    from ledgerlens.operators.ranking import dense_rank_desc

    rng = np.random.default_rng(11)
    rows = []
    for i in range(400):
        g = [None, "hot", "hot", "hot", "b", "c"][int(rng.integers(0, 6))]
        v = None if i % 23 == 0 else float(rng.integers(0, 40))
        rows.append((i, g, v))
    df = spark.createDataFrame(rows, "id int, g string, v double")
    got = {r["id"]: (r["ra"], r["rg"]) for r in
           dense_rank_desc(dense_rank_desc(df, [], "v", "ra"), ["g"], "v", "rg").collect()}
    assert len(got) == len(rows)
    for i, g, v in rows:
        if v is None:
            assert got[i] == (None, None)
            continue
        all_vals = {x[2] for x in rows if x[2] is not None}
        grp_vals = {x[2] for x in rows if x[2] is not None and x[1] == g}
        assert got[i] == (sum(1 for x in all_vals if x > v) + 1, sum(1 for x in grp_vals if x > v) + 1)


def test_forecast_search_finds_the_grid_minimum_of_every_series():
    from ledgerlens.operators.forecast import damped_trend_sse, least_sse, parameter_grid

    grid, rng = parameter_grid(0.05), np.random.default_rng(5)
    for n in (3, 4, 9):
        series = np.round(1000 * np.exp(np.cumsum(rng.normal(0.05, 0.3, (300, n)), axis=1)), 2)
        for y, best in zip(series, least_sse(series, grid, lanes=100), strict=True):
            sse, _, _ = damped_trend_sse(y, *grid)
            assert sse[best] <= sse.min() * (1 + 1e-9)


def test_series_of_one_length_are_fitted_in_all_tasks(spark):
    points = spark.range(400).selectExpr("cast(id as string) series", "explode(array(2021, 2022, 2023)) year").selectExpr(
        "*", "cast(year - 2000 + series as double) value")
    fitted = forecast_series(points, "series", "year", "value", horizons=1)
    tasks = [r["count"] for r in fitted.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(tasks) == 400 and max(tasks) <= 100
