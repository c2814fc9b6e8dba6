"""Health features, pillars, scores and insights on hand-built company-periods."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators.paging import page
from ledgerlens.plans import scoring

KEY = "symbol string, sector_name string, fiscal_year int, period_name string"
FEATURES = KEY + "".join(f", {c} double" for c in scoring.FEATURE_COLUMNS)


def features(spark, **by_symbol):
    """One company-period per keyword; features that are not given are 1."""
    return spark.createDataFrame(
        [(symbol, "Energy", 2022, "Mar 2022", *[float(given.get(c, 1)) for c in scoring.FEATURE_COLUMNS])
         for symbol, given in by_symbol.items()], FEATURES)


def test_features_of_a_company_with_zero_years(spark):
    panel = spark.createDataFrame(
        [("A", "Energy", 2019, "Mar 2019", 100.0, 10.0, 100.0, 50.0, 4.0, 20.0, 12.0, None, None, None),
         ("A", "Energy", 2020, "Mar 2020", 100.0, 0.0, 0.0, 50.0, None, 20.0, 12.0, None, None, None),
         ("A", "Energy", 2021, "Mar 2021", 0.0, 5.0, 100.0, None, None, 20.0, 12.0, None, None, None),
         ("A", "Energy", 2022, "Mar 2022", 50.0, 10.0, 100.0, 50.0, None, None, 12.0, None, None, None)],
        KEY + ", revenue double, net_profit double, total_equity double, borrowings double, interest_coverage double,"
        " operating_cash_flow double, roe_pct double, roce_pct double, dividend_payout_pct double, dividend_yield double")
    rows = scoring.health_features(panel).orderBy("fiscal_year").collect()

    def column(name):
        return [r[name] for r in rows]

    assert column("net_margin") == [0.1, 0, 0, 0.2]
    assert column("rev_growth") == [0, 0, -1, 0]
    assert column("profit_growth") == [0, -1, 0, 1]
    # growth from zero to five has no bound and stays out of the two-year mean
    assert column("trend_score_raw") == [0, -0.5, -1, 1]
    assert column("debt_to_equity") == [0.5, 0, 0, 0.5]
    assert column("cash_to_profit") == [2, 0, 4, 0]
    assert column("interest_coverage_ratio") == [4, 0, 0, 0]
    assert column("roe_pct") == [12] * 4 and column("dividend_yield") == [0] * 4


def test_pillars_rank_within_a_sector(spark):
    rows = features(spark, A={"roe_pct": 10, "trend_score_raw": 1.5}, B={"roe_pct": 20, "trend_score_raw": -1},
                    C={"roe_pct": 20, "trend_score_raw": 0.25}, D={"roe_pct": 30, "debt_to_equity": 3})
    alone = features(spark, E={"roe_pct": 1}).withColumn("sector_name", F.lit("Banks"))
    got = {r.symbol: r for r in scoring.pillar_scores(rows.union(alone)).collect()}
    # ranks of 10, 20, 20, 30 are 0.25, 0.625, 0.625 and 1; four equal values all get 0.625
    for symbol, rank in (("A", 0.25), ("B", 0.625), ("C", 0.625), ("D", 1)):
        assert got[symbol].profitability == pytest.approx((rank + 0.625 + 0.625) / 3)
        assert (got[symbol].growth, got[symbol].cash_flow, got[symbol].dividend) == (0.625, 0.625, 0.625)
    assert [got[s].trend for s in "ABC"] == [1, 0, 0.25]
    # three companies share the least debt (rank 0.5), D has the most (rank 1)
    assert [got[s].debt_stability for s in "AD"] == [(0.625 + 0.5) / 2, 0.625 / 2]
    assert (got["E"].profitability, got["E"].debt_stability) == (1, 0.5)


def test_scores_are_scaled_and_labelled(spark):
    names = list(scoring.PILLAR_WEIGHTS)
    pillars = spark.createDataFrame(
        [(s, "Energy", 2022, "Mar 2022", *[v] * len(names)) for s, v in (("A", 0.2), ("B", 0.45), ("C", 0.55), ("D", 0.7))],
        KEY + "".join(f", {n} double" for n in names))
    got = {r.symbol: r for r in scoring.health_scores(pillars).collect()}
    assert [got[s].raw_score for s in "ABCD"] == pytest.approx([0.2, 0.45, 0.55, 0.7])
    assert [got[s].score for s in "ABCD"] == pytest.approx([0, 0.5, 0.7, 1])
    assert [got[s].label for s in "ABCD"] == ["WEAK", "AVERAGE", "GOOD", "EXCELLENT"]
    one = scoring.health_scores(pillars.where("symbol = 'A'")).first()
    assert (one.score, one.label) == (0, "WEAK")


def test_raw_score_weighs_the_pillars(spark):
    weights = {"profitability": 0.25, "growth": 0.2, "debt_stability": 0.15, "cash_flow": 0.15, "dividend": 0.1, "trend": 0.15}
    rows = [(n, "Energy", 2022, "Mar 2022", *[float(m == n) for m in weights]) for n in weights]
    got = scoring.health_scores(spark.createDataFrame(rows, KEY + "".join(f", {n} double" for n in weights))).collect()
    assert {r.symbol: r.raw_score for r in got} == pytest.approx(weights)


def test_insights_need_more_than_the_limit(spark):
    at = {"roce_pct": 20, "debt_to_equity": 0.5, "cash_to_profit": 1, "dividend_yield": 3, "net_margin": 0.05,
          "interest_coverage_ratio": 2, "rev_growth": -0.1}
    good = at | {"roce_pct": 21, "debt_to_equity": 0.4, "cash_to_profit": 1.1, "dividend_yield": 3.1}
    bad = at | {"debt_to_equity": 2.1, "net_margin": 0.04, "interest_coverage_ratio": 1.9, "rev_growth": -0.2}
    got = {(r.symbol, r.type, r.rule) for r in scoring.health_insights(features(spark, At=at, Good=good, Bad=bad)).collect()}
    assert got == ({("Good", "PROS", r) for r in ("high_roce", "low_debt", "cash_conversion", "high_yield")}
                   | {("Bad", "CONS", r) for r in ("high_debt", "thin_margin", "weak_coverage", "revenue_decline")})


def test_pages_cover_all_rows_once(spark):
    rows = spark.range(5).withColumn("name", F.concat(F.lit("n"), 9 - F.col("id")))
    pages = [[(r.position, r.name) for r in page(rows, [F.col("name")], number, 2).collect()] for number in (1, 2, 3, 4)]
    assert pages == [[(1, "n5"), (2, "n6")], [(3, "n7"), (4, "n8")], [(5, "n9")], []]
