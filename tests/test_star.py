"""Facts with keys, loaded from tables and from CSV exports made for the tests."""

from __future__ import annotations

import pytest
from ledgerlens.jobs.load import PinnedLoad
from ledgerlens.plans.star import keyed_fact
from ledgerlens.plans.warehouse import WarehouseLoad
from ledgerlens.sources.raw import RAW_SCHEMAS

COMPANIES = [(i, n, s, None, "1", "10", "10", "10", "2000-01-01", "companies/2024-01-01/c.csv", r)
             for r, (i, n, s) in enumerate([(" aa ", "Alpha", "Steel"), ("BB", "Beta", None), ("CC", "Gamma", "Banks"), ("DD", None, "Tea")])]
PROFITS = [("AA", "Mar-20", "100", None, "60", "40", "5", "20", "2", "10", "profitandloss/2024-01-01/a.csv", 1),
           ("bb", "Mar 2020", None, "50", "60", "40", "0", "-5", "x", "", "profitandloss/2024-01-01/a.csv", 2),
           ("BB", "2020", "55", None, "60", "40", "0", "-5", None, None, "profitandloss/2024-01-02/a.csv", 1),
           ("CC", "TTM", "1", None, "1", "1", "1", "1", "1", "1", "profitandloss/2024-01-01/a.csv", 3),
           ("DD", "Mar 2020", "1", None, "1", "1", "1", "1", "1", "1", "profitandloss/2024-01-01/a.csv", 4)]
SHEETS = [("CC", "Dec 2019", "10", "90", None, "20", "5", "120", "60", "0", "10", "5", "120", "balancesheet/2024-01-01/a.csv", 1)]
CASH = [("AA", "Mar 2020", "30", "-10", "-5", "15", "cashflow/2024-01-01/a.csv", 1)]


def tables(spark, **more):
    rows = {"companies": COMPANIES, "profitandloss": PROFITS, "balancesheet": SHEETS, "cashflow": CASH} | more
    return {t: spark.createDataFrame(r, RAW_SCHEMAS[t]) for t, r in rows.items()}


def test_a_key_without_a_dimension_row_stops_the_load(spark):
    load = WarehouseLoad(tables(spark))
    pinned = PinnedLoad(load, load.company_dimension)
    with pytest.raises(Exception, match="no company_key for AA"):
        keyed_fact(pinned.cash_flow, load.company_dimension.where("symbol <> 'AA'"), load.period_dimension).collect()
    with pytest.raises(Exception, match="no year_id for Mar 2020"):
        keyed_fact(pinned.cash_flow, load.company_dimension, load.period_dimension.where("year_id = 1")).collect()
