"""Change sets, upserts and other jobs that alter stored tables, on small made-up tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import numpy as np
import pytest

from ledgerlens.jobs import audit, changes, common, ingest, market, scoring
from ledgerlens.operators.forecast import damped_trend_sse, fit_damped_trend, parameter_grid
from ledgerlens.sources.csv_export import file_fields
from ledgerlens.sources.raw import RAW_SCHEMAS
from ledgerlens.sources.store import TableStore


def warehouse(spark):
    facts = [(s, 2020, "Mar 2020", *[Decimal(100)] * 5, Decimal(1), Decimal(1), Decimal(100), Decimal(100)) for s in ("AA", "BB", "CC")]
    amounts = "revenue decimal(18,2), expenses decimal(18,2), operating_profit decimal(18,2), interest decimal(18,2), net_profit decimal(18,2), " \
              "eps decimal(18,2), dividend_payout_pct decimal(18,2), net_profit_margin_pct decimal(18,2), expense_ratio_pct decimal(18,2)"
    return {
        "dim_sector": spark.createDataFrame([(1, "Banks"), (2, "Steel"), (3, "Tea")], "sector_id int, sector_name string"),
        "dim_company": spark.createDataFrame([("AA", "A", "Banks", "x", 1), ("BB", "B", "Steel", "y", 2), ("CC", "C", "Tea", "z", 3)],
                                             "symbol string, company_name string, sector_name string, industry string, company_key long"),
        "fact_profit_loss": spark.createDataFrame(facts, f"symbol string, fiscal_year int, period_name string, {amounts}"),
        "fact_ml_scores": spark.createDataFrame([("AA", "GOOD", 1), ("BB", "WEAK", 2), ("CC", "WEAK", 2)], "symbol string, label string, health_id int"),
        "dim_health_label": spark.createDataFrame([(1, "GOOD"), (2, "WEAK")], "health_id int, label_name string"),
    }


def apply(spark, *requests):
    """Requests are (entity, op, key, name, sector_name, industry, year, revenue, net_profit), in order."""
    rows = [(i, *r, *[None] * (9 - len(r))) for i, r in enumerate(requests)]
    out = changes.apply_change_set(warehouse(spark), spark.createDataFrame(rows, RAW_SCHEMAS["change_requests"]))
    return {k: sorted(map(tuple, v.collect())) for k, v in out.items()}


def test_sector_changes_cascade(spark):
    out = apply(spark, ("sector", "update", "banks", "Finance"), ("sector", "delete", "Steel"), ("sector", "create", "PAPER", "Paper"),
                ("sector", "update", "Tea", "Banks"), ("sector", "update", "None such", "X"))
    assert out["dim_sector"] == [(1, "Finance"), (3, "Tea"), (4, "Paper")]
    assert [(r[0], r[2]) for r in out["dim_company"]] == [("AA", "Finance"), ("CC", "Tea")]
    assert [r[0] for r in out["fact_profit_loss"]] == [r[0] for r in out["fact_ml_scores"]] == ["AA", "CC"]


def test_company_changes_leave_one_row_per_key(spark):
    out = apply(spark, ("company", "update", "aa", "First", "Tea", "q"), ("company", "update", "AA", "Last", None, None),
                ("company", "create", "DD", "D", "Tea", "w"), ("company", "create", "EE", None, "Tea"), ("company", "update", "FF", "F"),
                ("company", "update", "CC", None, "Tea", "new"), ("company", "delete", "BB"))
    assert [r[:4] for r in out["dim_company"]] == [("AA", "Last", None, None), ("CC", "C", "Tea", "new"), ("DD", "D", "Tea", "w")]
    assert [r[0] for r in out["fact_profit_loss"]] == ["AA", "CC"]


def test_companies_move_only_into_sectors_that_exist(spark):
    out = apply(spark, ("sector", "update", "Banks", "Finance"), ("sector", "delete", "Steel"), ("company", "update", "AA", "A", "steel", "x"),
                ("company", "update", "CC", "C", " banks", "z"), ("company", "create", "DD", "D", "Nowhere", "w"))
    assert [(r[0], r[2]) for r in out["dim_company"]] == [("AA", None), ("CC", "Finance"), ("DD", None)]


def test_the_last_request_counts_however_its_period_is_written(spark):
    out = apply(spark, ("profitandloss", "update", "AA", None, None, None, "Mar 2020", Decimal(50), Decimal(5)),
                ("profitandloss", "update", "AA", None, None, None, "Mar-20", Decimal(70), Decimal(7)))
    assert [(r[0], r[3]) for r in out["fact_profit_loss"]] == [("AA", 70), ("BB", 100), ("CC", 100)]


def test_jobs_replace_their_stored_tables(spark, small_dir, tmp_path):
    store = TableStore(spark, str(tmp_path))
    for name in ("fact_insights", "fact_balance_sheet"):
        store.replace(spark.range(1), name)
    insights = scoring.health_insights(spark, small_dir, str(tmp_path)).count()
    sheets = ingest.workbook_balance_sheet_load(spark, small_dir, str(tmp_path)).count()
    store = TableStore(spark, str(tmp_path))
    assert (store.read("fact_insights").count(), store.read("fact_balance_sheet").count()) == (insights, sheets)
    assert {"rule"} <= set(store.read("fact_insights").columns) and "debt_to_equity" in store.read("fact_balance_sheet").columns


def test_fact_and_label_changes(spark):
    out = apply(spark, ("profitandloss", "update", "AA", None, None, None, "Mar-20", Decimal(50), Decimal(5)),
                ("profitandloss", "delete", "BB", None, None, None, "Mar 2020"), ("profitandloss", "update", "CC", None, None, None, "TTM", Decimal(1), Decimal(1)),
                ("profitandloss", "create", "CC", None, None, None, "Mar 2021", Decimal(10), None), ("health_label", "delete", "weak"))
    assert [(r[0], r[1], r[3], r[7], r[10]) for r in out["fact_profit_loss"]] == [
        ("AA", 2020, 50, 5, 10), ("CC", 2020, 100, 100, 100), ("CC", 2021, 10, 0, 0)]
    assert out["dim_health_label"] == [(1, "GOOD")]
    assert out["fact_ml_scores"] == [("AA", "GOOD", 1), ("BB", "WEAK", None), ("CC", "WEAK", None)]


def test_profit_loss_upsert_changes_the_stored_fact(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    fact = warehouse(spark)["fact_profit_loss"]
    store.replace(fact, "fact_profit_loss", partition_by=["fiscal_year"])
    new = fact.where("symbol = 'AA'").withColumn("revenue", (fact["revenue"] * 2).cast("decimal(18,2)"))
    assert {r.symbol: r.change for r in changes.upsert_profit_loss(store, new).collect()} == {"AA": "updated", "BB": "kept", "CC": "kept"}
    assert {r.symbol: r.revenue for r in store.read("fact_profit_loss").collect()} == {"AA": 200, "BB": 100, "CC": 100}
    assert {r.change for r in changes.upsert_profit_loss(store, new).collect()} == {"unchanged", "kept"}
    with pytest.raises(Exception, match="revenue"):
        changes.upsert_profit_loss(store, new.drop("revenue"))
    assert store.read("fact_profit_loss").count() == 3


def test_empty_partitioned_table_is_read_back(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    empty = store.replace(warehouse(spark)["fact_profit_loss"].where("false"), "fact", partition_by=["fiscal_year"])
    assert empty.count() == 0 and "fiscal_year" in empty.columns


def test_files_without_a_date_stop_a_split(spark, tmp_path, small_dir):
    raw = spark.createDataFrame([("AA", "Mar 2020", "undated.csv", 1)], "company_id string, year string, source_file string, source_row long")
    raw.write.parquet(f"{tmp_path}/profitandloss.parquet")
    early, late = common.split_by_arrival(spark, str(tmp_path), "2026-03-01", ("profitandloss",))
    for side in (early.raw["profitandloss"], late["profitandloss"]):
        with pytest.raises(Exception, match="no arrival date"):
            side.count()


def test_stored_scores_are_merged_and_history_covers_all(spark, small_dir, tmp_path):
    scored = scoring.health_scoring_run(spark, small_dir, str(tmp_path))
    store = TableStore(spark, str(tmp_path))
    stored = store.read("fact_ml_scores")
    old = stored.limit(1).withColumn("symbol", stored["symbol"].substr(1, 0))  # a key that no run scores
    store.replace(stored.unionByName(old), "fact_ml_scores")
    assert scoring.health_scoring_run(spark, small_dir, str(tmp_path)).count() == scored.count()
    assert TableStore(spark, str(tmp_path)).read("fact_ml_scores").count() == scored.count() + 1
    history = scoring.score_history(spark, small_dir)
    assert history.count() == scored.count()
    symbol = history.first().symbol
    assert {r.symbol for r in scoring.score_history(spark, small_dir, [f" {symbol.lower()} ", "none"]).collect()} == {symbol}
    found = audit.statement_search(spark, small_dir)
    labels = [audit.statement_search(spark, small_dir, label=x).count() for x in ("excellent", "Good ", "AVERAGE", "WEAK")]
    assert sum(labels) + found.where("label IS NULL").count() == found.count()


def test_two_warehouses_get_the_same_quote_board(spark, small_dir, tmp_path):
    at = dt.datetime(2026, 3, 31, 9)
    boards = [market.live_quote_snapshot(spark, small_dir, at, 86400, str(tmp_path / name)).orderBy("symbol").collect() for name in "ab"]
    assert boards[0] == boards[1] and any(r.source == "tick" for r in boards[0])


def test_forecast_of_a_nearly_flat_series_is_near_the_grid_minimum():
    y = 10_000_000 + np.array([0, 3, 1, 4, 2, 5, 3, 7, 4, 6], dtype=np.float64)
    a, b, p = parameter_grid()
    sse, _, _ = damped_trend_sse(y, a.astype(np.float64), b.astype(np.float64), p.astype(np.float64))
    assert fit_damped_trend(y)["sse"] <= 1.01 * sse.min()


def test_restated_amounts(spark):
    rows = [(1, "a", 10, None), (2, "a", 10, None), (1, "b", 12, 5), (1, "b", 12, 5), (1, "c", 10, 5)]
    lines = spark.createDataFrame(
        [("AA", 2020, "Mar 2020", f, n, [], Decimal(r), None if p is None else Decimal(p)) for n, f, r, p in rows],
        "symbol string, fiscal_year int, period_name string, source_file string, source_row long, reasons array<string>, "
        "operating_cash_flow decimal(18,2), investing_cash_flow decimal(18,2)")
    lines = lines.selectExpr("*", "operating_cash_flow AS financing_cash_flow", "CAST(0 AS decimal(18,2)) AS net_cash_flow")
    got = sorted((r.item, r.source_file, r.old_value, r.new_value) for r in audit.restated_amounts(lines, "cashflow").collect())
    assert got == [("financing_cash_flow", "b", 10, 12), ("financing_cash_flow", "c", 12, 10), ("investing_cash_flow", "b", None, 5),
                   ("operating_cash_flow", "b", 10, 12), ("operating_cash_flow", "c", 12, 10)]


def test_csv_exports_with_any_header():
    text = 'Turnover, Net Profit ,SYMBOL,,E.P.S,eps\r\n"1,000",5,AA,x,1,2\r\n\r\n,,,,,\r\n7,8,,,,\r\n"a\r\nb","say ""x""",BB\r\n'
    fields, error = file_fields(text)
    assert error is None
    assert sorted(fields) == [(1, "eps", "1"), (1, "net_profit", "5"), (1, "revenue", "1,000"), (1, "symbol", "AA"),
                              (5, "net_profit", 'say "x"'), (5, "revenue", "a\r\nb"), (5, "symbol", "BB")]
    assert file_fields("symbol,year\nAA,2020,extra\n")[0] == [] and file_fields("") == ([], None)
