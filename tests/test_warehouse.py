"""The full load on small hand-built exports: copies, restatements, rejects and the report."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlens.plans.warehouse import WarehouseLoad
from ledgerlens.sources.raw import RAW_SCHEMAS

COMPANIES = [
    # id, company_name, sector, industry, face_value, book_value, roce, roe, listing_date, file, row
    (" tcs ", "Tata Consultancy", "IT", "Software", "1", "100", "40", "45%", "2004-08-25",
     "companies/2024-01-01/a.csv", 1),
    ("INFY", "Infosys", " IT ", "Software", "5", "200", "30", "NULL", "1993-06-14", "companies/2024-01-01/a.csv", 2),
    ("RELI", "Reliance", None, "Energy", "10", "-", "9", "8", "bad-date", "companies/2024-01-01/a.csv", 3),
    ("NONAME", None, "Banks", None, None, None, None, None, None, "companies/2024-01-01/a.csv", 4),
    # a later file repeats INFY with a changed book value and fills RELI's sector
    ("infy\t", "Infosys", "IT", "Software", "5", "250", "31", "29", "1993-06-14", "companies/2024-02-01/b.csv", 1),
    ("RELI", "Reliance", "Energy", "Energy", "10", "300", "9", "8", None, "companies/2024-02-01/b.csv", 2),
    # a file loaded twice: an exact copy
    ("RELI", "Reliance", "Energy", "Energy", "10", "300", "9", "8", None, "companies/2024-02-01/b.csv", 2),
]

PL = [
    # company_id, year, sales, total_income, expenses, operating_profit, interest, net_profit, eps, payout, file, row
    ("TCS", "Mar 2023", "1,000", None, "800", "200", "0", "150", "5", "10", "profitandloss/2024-01-01/p.csv", 1),
    ("TCS", "Mar-24", "1,200", None, "900", "300", "10", "(20)", "6", "10", "profitandloss/2024-01-01/p.csv", 2),
    ("TCS", "TTM", "1,300", None, "900", "400", "10", "50", "6", "10", "profitandloss/2024-01-01/p.csv", 3),
    ("INFY", "2023", None, "500", "-", "100", "5", "50", "2", None, "profitandloss/2024-01-01/p.csv", 4),
    ("GHOST", "Mar 2023", "10", None, "5", "5", "0", "5", "1", "0", "profitandloss/2024-01-01/p.csv", 5),
    ("INFY", None, "10", None, "5", "5", "0", "5", "1", "0", "profitandloss/2024-01-01/p.csv", 6),
    # exact copy of line 1 (file loaded twice)
    ("TCS", "Mar 2023", "1,000", None, "800", "200", "0", "150", "5", "10", "profitandloss/2024-01-01/p.csv", 1),
    # restatement of INFY Mar 2023 in a later file, profit now missing
    ("INFY", "Mar-2023", "0", None, "100", "100", "5", "NULL", "2", "20", "profitandloss/2024-03-01/r.csv", 1),
]


def _raw(spark, table, rows):
    return spark.createDataFrame(rows, RAW_SCHEMAS[table])


@pytest.fixture(scope="module")
def small_load(spark):
    return WarehouseLoad({
        "companies": _raw(spark, "companies", COMPANIES),
        "profitandloss": _raw(spark, "profitandloss", PL),
    })


def test_company_dimension_keeps_latest_valid_rows(small_load):
    rows = {r["symbol"]: r for r in small_load.company_dimension.collect()}
    assert sorted(rows) == ["INFY", "RELI", "TCS"]
    assert rows["INFY"]["book_value"] == Decimal("250.00")
    assert rows["RELI"]["sector_name"] == "Energy"
    assert rows["TCS"]["roe_pct"] is None  # "45%" is not a plain number
    assert str(rows["TCS"]["listing_date"]) == "2004-08-25"
    assert len({r["company_key"] for r in rows.values()}) == 3


def test_sector_dimension_numbered_in_name_order(small_load):
    got = [(r["sector_id"], r["sector_name"]) for r in small_load.sector_dimension.orderBy("sector_id").collect()]
    assert got == [(1, "Energy"), (2, "IT")]


def test_profit_loss_fact_last_row_wins(small_load):
    rows = {(r["symbol"], r["period_name"]): r for r in small_load.profit_loss.collect()}
    assert sorted(rows) == [("INFY", "Mar 2023"), ("TCS", "Mar 2023"), ("TCS", "Mar 2024")]
    infy = rows[("INFY", "Mar 2023")]
    assert infy["revenue"] == Decimal("0.00") and infy["net_profit"] == Decimal("0.00")
    assert infy["net_profit_margin_pct"] == Decimal("0.00")
    tcs = rows[("TCS", "Mar 2024")]
    assert tcs["net_profit"] == Decimal("-20.00")
    assert tcs["net_profit_margin_pct"] == Decimal("-1.67")
    assert rows[("TCS", "Mar 2023")]["interest_coverage"] == Decimal("200.00")


def test_rejects_carry_every_reason(small_load):
    got = {(r["table_name"], r["symbol"]): sorted(r["reasons"]) for r in small_load.rejects.collect()}
    assert got[("companies", "NONAME")] == ["name_missing"]
    assert got[("profitandloss", "GHOST")] == ["unknown_symbol"]
    assert got[("profitandloss", "TCS")] == ["no_fiscal_year", "ttm"]
    assert got[("profitandloss", "INFY")] == ["no_fiscal_year", "no_period"]


def test_load_report_balances(small_load):
    r = small_load.report.collect()[0].asDict()
    assert r["table_name"] == "profitandloss"
    assert r["rows_read"] == 8
    assert r["exact_copies"] == 1
    assert r["rejected"] == 3
    assert r["loaded"] == 3
    assert r["superseded"] == 1
    assert r["rows_read"] == r["exact_copies"] + r["rejected"] + r["superseded"] + r["loaded"]


def test_period_dimension(small_load):
    got = [(r["year_id"], r["fiscal_year"], r["period_name"])
           for r in small_load.period_dimension.orderBy("year_id").collect()]
    assert got == [(1, 2023, "Mar 2023"), (2, 2024, "Mar 2024")]


def test_report_balances_on_odd_tables(spark, odd_dir):
    l_ = WarehouseLoad.from_dir(spark, odd_dir)
    for r in l_.report.collect():
        assert r["rows_read"] == r["exact_copies"] + r["rejected"] + r["superseded"] + r["loaded"]
    pl = l_.profit_loss
    assert pl.count() == pl.select("symbol", "fiscal_year", "period_name").distinct().count()


def test_a_filter_on_periods_parses_each_text_a_few_times_at_most(spark):
    from ledgerlens.plans.warehouse import SPECS, clean_statements
    from ledgerlens.sources.raw import RAW_SCHEMAS

    lines = clean_statements(spark.createDataFrame([], RAW_SCHEMAS["cashflow"]).repartition(2), SPECS["cashflow"])
    found = lines.where("period_name IS NOT NULL AND fiscal_year IS NOT NULL")
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert all(line.count("regexp_replace") <= 4 for line in plan.split("\n") if "Filter" in line)


def test_a_panel_stores_its_profit_and_loss_fact(spark, small_dir):
    from ledgerlens.jobs.common import panel

    assert panel(spark, small_dir).load.profit_loss.inputFiles() == []


def test_one_large_export_is_parsed_by_all_tasks(spark, small_dir):
    loaded = WarehouseLoad.from_dir(spark, small_dir)
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert loaded.raw["cashflow"].rdd.getNumPartitions() == 1
    used = loaded.clean("cashflow").select(F.spark_partition_id()).distinct().count()
    assert used == tasks
