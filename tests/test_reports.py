"""Measures, reports and listings of five made-up companies over two years, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlens.jobs import load, market, measures, quartile, reports, scoring
from ledgerlens.sources.raw import RAW_SCHEMAS

# F has neither a sector nor statements
COMPANIES = [("A", "IT", "20", "10"), ("B", "IT", "30", "20"), ("C", "IT", "40", "30"), ("D", "IT", "10", "40"),
             ("E", "Banks", "12", "15"), ("F", None, None, None)]
# company, year, sales, expenses, operating profit, interest, net profit, earnings per share, payout
PROFIT = """
A 2022 100 90 10 5 10 1 0
B 2022 100 80 20 10 20 2 10
C 2022 100 70 30 10 30 3 20
D 2022 100 60 40 10 40 4 30
E 2022 50 60 -10 5 -10 -1 0
A 2023 200 180 20 5 20 2 10
B 2023 200 160 40 10 40 4 20
C 2023 200 160 40 10 40 4 40
D 2023 100 70 30 10 30 5 50
E 2023 100 105 -5 5 -5 -1 0
"""
# company, year, capital, reserves, borrowings, assets, operating and investing cash flow
BALANCE_AND_CASH = """
A 2022 10 90 50 200 10 -5
B 2022 10 90 50 200 10 -5
C 2022 10 90 50 200 10 -5
D 2022 10 90 50 200 10 -5
E 2022 10 90 50 200 10 -5
A 2023 10 90 50 200 30 -10
B 2023 10 90 100 400 30 -10
C 2023 10 90 100 400 20 -10
D 2023 10 90 200 500 10 -20
E 2023 0 0 10 100 5 0
"""
QUOTES = [("A", 20.0, 30), ("B", 40.0, 20), ("C", 40.0, 20), ("D", 50.0, 10), ("E", 10.0, 40)]  # price, market cap in crores


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("exports"))
    at = dt.datetime(2026, 3, 2, 10)

    def write(table, rows):
        spark.createDataFrame(rows, RAW_SCHEMAS[table]).coalesce(1).write.parquet(f"{folder}/{table}.parquet")

    def lines(text, table, columns):
        for i, line in enumerate(text.split("\n")[1:-1]):
            company, year, *values = line.split()
            yield company, f"Mar {year}", *columns(values), f"{table}/2024-01-01/a.csv", i

    write("companies", [(s, f"{s} Ltd", sector, "Any", "1", "100", roce, roe, "2000-01-01", "companies/2024-01-01/a.csv", i)
                        for i, (s, sector, roce, roe) in enumerate(COMPANIES)])
    write("profitandloss", list(lines(PROFIT, "profitandloss", lambda v: (v[0], None, *v[1:]))))
    write("balancesheet", list(lines(BALANCE_AND_CASH, "balancesheet",
                                     lambda v: (*v[:3], None, "0", v[3], "0", "0", "0", "0", v[3]))))
    write("cashflow", list(lines(BALANCE_AND_CASH, "cashflow", lambda v: (*v[4:], "0", "0"))))
    write("quotes", [(i, f"{s}.NS", price, 0.0, 0.0, cap * 10_000_000, "INR", at, at) for i, (s, price, cap) in enumerate(QUOTES)])
    write("prosandcons", [(2, "A", "Second", None, "p/2024-01-01/a.csv", 1), (1, "A", "First", "Slow", "p/2024-01-01/a.csv", 2),
                          (3, "GHOST", "Unknown", None, "p/2024-01-01/a.csv", 3)])
    return folder


def table(df, keys=1):
    """Rows by their first columns, with decimals as plain numbers."""
    rows = [tuple(float(v) if isinstance(v, Decimal) else v for v in r) for r in df.collect()]
    found = {r[:keys] if keys > 1 else r[0]: pytest.approx(r[keys:]) for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("job,expected", [
    (measures.core_kpis, {("IT", 2022): (400, 100, 800, None, None), ("IT", 2023): (700, 130, 1500, 80, 37.5),
                          ("Banks", 2022): (50, -10, 200, None, None), ("Banks", 2023): (100, -5, 100, 40, 10)}),
    # a loss that halves is a growth of a half
    (measures.yearly_growth_measures, {
        ("IT", 2022): (400, None, None, 100, None, None), ("IT", 2023): (700, 400, 0.75, 130, 100, 0.3),
        ("Banks", 2022): (50, None, None, -10, None, None), ("Banks", 2023): (100, 50, 1, -5, -10, 0.5)}),
    (measures.profitability_measures, {
        ("IT", 2022): (0.25, 0.25, 0.25, 0.25), ("IT", 2023): (13 / 70, 13 / 70, 0.25, 0.25),
        ("Banks", 2022): (-0.2, -0.2, 0.15, 0.12), ("Banks", 2023): (-0.05, -0.05, 0.15, 0.12)}),
    (measures.debt_measures, {("IT", 2022): (0.5, 2.75, 200, 0.25), ("IT", 2023): (1.125, 3.75, 450, 0.3),
                              ("Banks", 2022): (0.5, -2, 50, 0.25), ("Banks", 2023): (0, -1, 10, 0.1)}),
    (measures.cash_flow_measures, {("IT", 2022): (20, 40, 0.4, None), ("IT", 2023): (40, 90, 9 / 13, 0.5),
                                   ("Banks", 2022): (5, 10, -1, None), ("Banks", 2023): (5, 5, -1, 0.125)}),
    (measures.dividend_measures, {("IT", 2022): (None, 0.15), ("IT", 2023): (0.03, 0.3),
                                  ("Banks", 2022): (None, 0), ("Banks", 2023): (0, 0)}),
])
def test_measures_per_sector_and_year(spark, source, job, expected):
    assert table(job(spark, source), 2) == expected


def test_sector_reports(spark, source):
    assert table(measures.year_comparison(spark, source)) == {"IT": (2023, 700, 400), "Banks": (2023, 100, 50)}
    assert table(reports.sector_totals(spark, source)) == {"IT": (1100, 230, 80, 22.5, 8), "Banks": (150, -15, 40, -12.5, 2)}
    assert table(measures.sector_benchmarks(spark, source)) == {
        "A": ("IT", 10, 25, -15, 30, 2, 1), "B": ("IT", 20, 25, -5, 20, 3, 2), "C": ("IT", 30, 25, 5, 20, 3, 2),
        "D": ("IT", 40, 25, 15, 10, 4, 3), "E": ("Banks", 15, 15, 0, 40, 1, 1)}


def test_peers(spark, source):
    rows = reports.peer_comparison(spark, source).where("fiscal_year = 2023")
    ranks = table(rows.select("metric", "symbol", "value", "sector_avg", "rank", "percentile"), 2)
    assert [ranks["market_cap", s] for s in "ABCD"] == [(30, 20, 1, 75), (20, 20, 2, 25), (20, 20, 2, 25), (10, 20, 4, 0)]
    assert [ranks["debt_to_equity", s] for s in "ABCD"] == [(0.5, 1.125, 1, 0), (1, 1.125, 2, 25), (1, 1.125, 2, 25), (2, 1.125, 4, 75)]
    assert ranks["stock_pe", "E"] == (None, None, None, None) and len(ranks) == 25
    places = table(reports.peer_profile(spark, source).where("metric = 'market_cap'").select("symbol", "position", "sector_position"))
    assert places == {"A": (1, 0.5), "B": (0.5, 0.5), "C": (0.5, 0.5), "D": (0, 0.5), "E": (0.5, 0.5)}
    top = reports.top_peers_by_market_cap(spark, source, 3)
    assert {tuple(r) for r in top.select("sector_name", "rank", "symbol").collect()} == {
        ("IT", 1, "A"), ("IT", 2, "B"), ("IT", 3, "C"), ("Banks", 1, "E")}
    peers = {tuple(r) for r in reports.sector_peers(spark, source, 2).collect()}
    assert peers == {("A", 1, "B"), ("A", 2, "C"), ("B", 1, "A"), ("B", 2, "C"), ("C", 1, "A"), ("C", 2, "B"), ("D", 1, "A"), ("D", 2, "B")}


def test_company_metrics_stand_on_the_right_periods(spark, source):
    latest = table(load.latest_company_snapshot(spark, source))
    assert latest["A"] == (2023, "Mar 2023", 200, 20, 1, 100, 20, 10) and sorted(latest) == list("ABCDE")
    facts = table(load.analysis_facts(spark, source).drop("period_name"), 2)
    assert facts["C", 2022] == (1, 100, 40, 30, 3, None, None, None, None, None)
    assert facts["C", 2023] == (1, 100, 40, 30, 4, 20, 40, 10, 4, None) and len(facts) == 10
    row = market.statement_panel(spark, source).where("symbol = 'D' and fiscal_year = 2023").first().asDict()
    expected = {"sector_name": "IT", "revenue": 100, "net_profit_margin_pct": 30, "total_equity": 100, "debt_to_equity": 2,
                "free_cash_flow": -10, "interest_coverage": 3, "stock_pe": 10, "dividend_yield": 5, "market_cap": 10}
    assert {k: row[k] for k in expected} == expected
    assert table(load.warehouse_row_counts(spark, source)) == {
        "dim_sector": (2,), "dim_company": (6,), "dim_year": (2,), "fact_profit_loss": (10,), "fact_balance_sheet": (10,),
        "fact_cash_flow": (10,), "fact_analysis": (10,)}


def test_listings_and_exports(spark, source, tmp_path):
    assert [tuple(r)[:5] for r in reports.financial_history(spark, source, [" a "]).collect()] == [
        ("A", 2022, "Mar 2022", 100, 10), ("A", 2023, "Mar 2023", 200, 20)]
    assert [tuple(r) for r in reports.company_listing_page(spark, source, 3, 2).collect()] == [
        (5, "E", "E Ltd", "Banks", "Any"), (6, "F", "F Ltd", None, "Any")]
    assert {r.symbol for r in reports.company_search(spark, source, "LTD", sector_name="IT").collect()} == set("ABCD")
    assert [r.symbol for r in reports.company_search(spark, source, symbol=" b").collect()] == ["B"]
    reports.clean_statements_export(spark, source, f"{tmp_path}/csv")
    back = table(spark.read.csv(f"{tmp_path}/csv/run-*", header=True).select("symbol", "period_name", F.col("revenue").cast("double")), 2)
    assert len(back) == 10 and back["E", "Mar 2023"] == (100,)


def test_free_cash_flow_with_missing_parts(spark):
    from ledgerlens.functions.ratios import free_cash_flow

    df = spark.createDataFrame([(1, 5, -2), (2, 5, None), (3, None, None)], "i int, o int, v int").orderBy("i")
    for fill, expected in ((True, [3, 5, 0]), (False, [3, None, None])):
        assert [r[0] for r in df.select(free_cash_flow(F.col("o"), F.col("v"), fill)).collect()] == expected


def test_quartile_model(spark, source):
    ratios = table(quartile.quartile_ratio_features(spark, source).drop("period_name"), 2)
    assert ratios["A", 2023] == (0.1, 0.1, 1, 0.5, 0.5, 1.5)
    assert ratios["E", 2023] == (-0.05, -0.05, 1, 0, 0, -1)  # no equity
    assert ratios["A", 2022] == (0.1, 0.05, 0, 0.5, 0.5, 1)  # no year before
    # all six ratios alike, so the score is that value; its quartiles are 0.2, 0.4 and 0.6
    same = spark.createDataFrame([(s, 2023, "Mar 2023", *[v] * 6) for s, v in zip("ABCDE", (0.0, 0.2, 0.4, 0.6, 0.8))],
                                 "symbol string, fiscal_year int, period_name string, " + ", ".join(f"{r} double" for r in quartile.RATIOS))
    got = {r.symbol: (round(r.overall_score, 9), r.label) for r in quartile.score_and_label(same).collect()}
    assert got["A"] == (0, "WEAK") and got["E"] == (0.8, "EXCELLENT") and got["C"] == (0.4, "GOOD")


SCORES = [("A", "IT", 2022, 0.9, "EXCELLENT"), ("A", "IT", 2023, 0.7, "GOOD"), ("B", "IT", 2023, 0.7, "GOOD"), ("C", "IT", 2023, 0.1, "WEAK"),
          ("E", "Banks", 2022, 0.9, "EXCELLENT"), ("E", "Banks", 2023, 0.8, "EXCELLENT")]


@pytest.fixture
def scored(spark, monkeypatch):
    rows = spark.createDataFrame([(s, sector, year, f"Mar {year}", score, score, Decimal(str(score)), label)
                                  for s, sector, year, score, label in SCORES],
                                 "symbol string, sector_name string, fiscal_year int, period_name string, raw_score double, score double,"
                                 " score_4dp decimal(5,4), label string")
    monkeypatch.setattr(scoring, "health_score_labels", lambda *_: rows)
    monkeypatch.setattr(scoring, "scores_of", lambda _: rows)


def test_reports_of_scores(spark, scored):
    def rows(job, *args):
        return [tuple(r) for r in job(spark, "", *args).collect()]

    assert rows(scoring.health_distribution) == [(1, "EXCELLENT", 2023, 1), (2, "GOOD", 2023, 2), (4, "WEAK", 2023, 1)]
    best = [(rank, s, round(score, 9), n) for rank, s, score, n in rows(scoring.top_performers, 3)]
    assert sorted(best) == [(1, "E", 0.85, 2), (2, "A", 0.8, 2), (3, "B", 0.7, 1)]
    assert sorted(r[:2] for r in rows(scoring.health_leaderboard, 3)) == [(1, "E"), (2, "A"), (3, "B")]
    assert rows(scoring.score_history, ["e "]) == [("E", 2022, "Mar 2022", 2022, 0.9, "EXCELLENT"), ("E", 2023, "Mar 2023", 2023, 0.8, "EXCELLENT")]
    assert [r[:2] for r in rows(scoring.score_listing_page, 2, 4)] == [(5, "E"), (6, "E")]
    assert table(scoring.score_status(spark, "")) == {"IT": (0.6, "Unrated", "medium"), "Banks": (0.85, "EXCELLENT", "high")}


def test_company_cards_and_documents(spark, source, scored, tmp_path):
    cards = table(reports.company_cards(spark, source))
    assert cards["A"] == (0.7, "GOOD", 0.5, 10, 4, False) and cards["D"] == (0, "UNRATED", 2, 40, 3, True)
    assert cards["F"] == (0, "UNRATED", 0, 0, 0, False)
    docs = {r.symbol: r for r in reports.company_documents(spark, source, str(tmp_path)).collect()}
    assert [(s.fiscal_year, s.label) for s in docs["A"].scores] == [(2023, "GOOD"), (2022, "EXCELLENT")]
    assert [f.revenue for f in docs["A"].financials] == [200, 100]
    assert (docs["A"].pros, docs["A"].cons) == (["First", "Second"], ["Slow"])
    assert (docs["F"].scores, docs["F"].financials, docs["F"].pros, docs["F"].cons) == ([], [], [], [])
    texts = [json.loads(r.value) for r in spark.read.text(f"{tmp_path}/exports/company_documents/run-*").collect()]
    assert sorted(t["symbol"] for t in texts) == list("ABCDEF")
