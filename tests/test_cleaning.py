"""Typing of raw export text: amounts, periods, fiscal years, symbols and growth strings."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from ledgerlens.functions.cleaning import (
    amount_parses, clean_symbol, clean_text, fiscal_year_first4, fiscal_year_trailing, growth_value,
    growth_years, is_bracketed, is_missing_token, parse_amount, period_order, standardize_period,
)


def _one_col(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


def test_amounts_in_every_exported_form(spark):
    raw = ["1234.50", "1,234.50", "1,23,456.70", "₹12,345", "1234", "(1,000.50)", "  42.1 ", "7\r", "8\t",
           None, "", "-", "NULL", "null", "None", "nan", "n/a", "#REF!", "12..5", "1d", "inf", "0", "-3.005"]
    got = _one_col(spark, raw, parse_amount)
    want = [Decimal("1234.50"), Decimal("1234.50"), Decimal("123456.70"), Decimal("12345.00"),
            Decimal("1234.00"), Decimal("-1000.50"), Decimal("42.10"), Decimal("7.00"), Decimal("8.00"),
            None, None, None, None, None, None, None, None, None, None, None, None, Decimal("0.00"),
            Decimal("-3.01")]
    assert got == want


def test_amount_flags(spark):
    raw = ["(5)", "5", "-", "NULL", None, "junk", " (1,000) "]
    assert _one_col(spark, raw, is_bracketed) == [True, False, False, False, None, False, True]
    assert _one_col(spark, raw, is_missing_token) == [False, False, True, True, False, False, False]
    assert _one_col(spark, raw, amount_parses) == [True, True, False, False, False, False, True]


def test_periods_standardize(spark):
    raw = ["Mar 2019", "Mar-19", "Mar-2019", " Mar 2019 ", "2019", "Mar 2023 15", "TTM", "ttm", "", None,
           "Dec-99", "Sep-2020"]
    got = _one_col(spark, raw, standardize_period)
    assert got == ["Mar 2019", "Mar 2019", "Mar 2019", "Mar 2019", "Mar 2019", "Mar 2023 15", "TTM", "TTM",
                   None, None, "Dec 1999", "Sep 2020"]


def test_fiscal_year_rules(spark):
    std = _one_col(spark, ["Mar 2019", "TTM", "Mar 2023 15", None], fiscal_year_first4)
    assert std == [2019, None, 2023, None]
    trailing = _one_col(spark, ["Mar 2019", "Mar-19", "TTM", "Mar 2023 15", "junk"], fiscal_year_trailing)
    assert trailing == [2019, 2019, 9999, 2015, None]


def test_symbols_and_text(spark):
    assert _one_col(spark, [" tcs ", "Infy\t", "abc\r\n", None], clean_symbol) == ["TCS", "INFY", "ABC", None]
    assert _one_col(spark, ["  a  b ", "", "NULL", "None", "x\n"], clean_text) == ["a  b", None, None, None, "x"]


def test_growth_strings(spark):
    raw = ["10 Years:   11%", "5 Years: -2.5%", "3 Years 7%", "TTM: 43%", "", None, "1 Year: -2%"]
    assert _one_col(spark, raw, growth_years) == [10, 5, None, None, None, None, 1]
    vals = _one_col(spark, raw, growth_value)
    assert vals[0] == 0.11 and vals[1] == -0.025 and vals[6] == -0.02
    assert vals[2] is None and vals[3] is None


def test_period_order_is_chronological(spark):
    df = spark.createDataFrame([("Dec 2019", 2019), ("Mar 2019", 2019), ("Jun 2018", 2018), ("Sep 2019", 2019)],
                               "period_name string, fiscal_year int")
    got = [r[0] for r in df.orderBy(*period_order()).select("period_name").collect()]
    assert got == ["Jun 2018", "Mar 2019", "Sep 2019", "Dec 2019"]
