"""Price bars from ticks in any order, and valuations by what was known on each day. All rows are made up."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from ledgerlens.jobs import audit, market
from ledgerlens.sources.raw import RAW_SCHEMAS
from ledgerlens.streaming.bars import price_bars

AT = dt.datetime(2026, 3, 2, 10)


def tick(i, price, seconds, symbol="AA.NS"):
    return i, symbol, price, 0.0, 0.0, None, "INR", AT + dt.timedelta(seconds=seconds), AT


TICKS = [tick(1, 10.0, 0), tick(2, 12.0, 30), tick(3, 9.0, 59.5), tick(4, 11.0, 60), tick(5, None, 61), tick(6, 0.0, 62), tick(7, float("nan"), 63),
         tick(8, 8.0, 59.5), tick(2, 12.0, 30), tick(9, 7.0, -86400), tick(10, 5.0, 0, "^X")]
BARS = [("AA.NS", AT - dt.timedelta(days=1), 7.0, 7.0, 7.0, 7.0, 1), ("AA.NS", AT, 10.0, 12.0, 8.0, 8.0, 4),
        ("AA.NS", AT + dt.timedelta(minutes=1), 11.0, 11.0, 11.0, 11.0, 1), ("^X", AT, 5.0, 5.0, 5.0, 5.0, 1)]


def test_bars_are_the_same_for_any_order_and_after_a_stop(spark, tmp_path):
    for name, order in (("a", TICKS), ("b", TICKS[::-1])):
        stream = spark.readStream.schema(RAW_SCHEMAS["quotes"]).option("maxFilesPerTrigger", 1).parquet(f"{tmp_path}/{name}/in*")
        for part in range(3):  # each run takes up the stream where the last one stopped
            spark.createDataFrame(order[part::3], RAW_SCHEMAS["quotes"]).coalesce(1).write.mode("append").parquet(f"{tmp_path}/{name}/in")
            bars = price_bars(stream, f"{tmp_path}/{name}/bars", f"{tmp_path}/{name}/checkpoint")
        assert sorted(map(tuple, bars.collect())) == BARS
    spark.createDataFrame(TICKS[:3], RAW_SCHEMAS["quotes"]).write.mode("append").parquet(f"{tmp_path}/b/in")  # delivered once more
    assert sorted(map(tuple, price_bars(stream, f"{tmp_path}/b/bars", f"{tmp_path}/b/checkpoint").collect())) == BARS


def line(year, eps, day, row=1, symbol="AA"):
    return symbol, year, "100", None, "50", "50", "1", "10", eps, "0", f"profitandloss/{day}/a.csv", row


def test_a_later_file_never_changes_an_earlier_day(spark, tmp_path):
    companies = [(s, s, None, None, None, None, None, None, None, "companies/2026-01-01/c.csv", i) for i, s in enumerate(("AA", "BB"))]
    early = [line("Mar 2024", "2", "2026-03-02"), line("Mar 2025", "4", "2026-03-03"), line("Mar 2025", "9", "someday")]
    late = [line("Mar 2024", "50", "2026-03-04"), line("Mar 2025", "5", "2026-03-05", 1), line("Mar-25", "-1", "2026-03-05", 2)]
    closes = [("AA.NS", dt.date(2026, 3, d), 20.0, None) for d in (1, 2, 3, 3, 4, 5)] + [
        ("BB.NS", dt.date(2026, 3, 1), 7.0, 1), ("BB.NS", dt.date(2026, 3, 2), None, 1), ("aa.NS", dt.date(2026, 3, 2), 1.0, 1)]
    known = []
    for name, lines in (("a", early), ("b", early + late)):
        for t, rows in (("companies", companies), ("profitandloss", lines), ("closes", closes)):
            spark.createDataFrame(rows, RAW_SCHEMAS[t]).write.parquet(f"{tmp_path}/{name}/{t}.parquet")
        rows = market.daily_valuation_history(spark, f"{tmp_path}/{name}", f"{tmp_path}/{name}/out").collect()
        known.append(sorted((r.symbol, r.trade_date.day, r.fiscal_year, r.eps, r.stock_pe) for r in rows))
    assert known[1] == [("AA", 1, None, None, None), ("AA", 2, 2024, 2, 10.0), ("AA", 3, 2025, 4, 5.0), ("AA", 4, 2025, 4, 5.0),
                        ("AA", 5, 2025, -1, None), ("BB", 1, None, None, None)]
    assert known[0][:4] == known[1][:4]


def test_changed_labels(spark):
    schema = "symbol string, fiscal_year int, period_name string, score_4dp decimal(5,4), label string"
    before = spark.createDataFrame([("A", 1, "p", Decimal("0.7"), "GOOD"), ("B", 1, "p", Decimal("0.7"), "GOOD"), ("C", 1, "p", Decimal("0.1"), "WEAK")], schema)
    after = spark.createDataFrame([("A", 1, "p", Decimal("0.5"), "AVERAGE"), ("B", 1, "p", Decimal("0.75"), "GOOD"), ("D", 1, "p", Decimal("0.9"), "EXCELLENT")], schema)
    got = sorted((r.symbol, r.label_before, r.label_after) for r in audit.changed_labels(before, after).collect())
    assert got == [("A", "GOOD", "AVERAGE"), ("C", "WEAK", None), ("D", None, "EXCELLENT")]


def test_no_new_files_change_no_label(spark, small_dir):
    assert audit.rescoring_impact(spark, small_dir, "2999-01-01").count() == 0


def test_differing_amounts(spark):
    schema = "symbol string, fiscal_year int, period_name string, x decimal(18,2), y decimal(18,2)"
    ours = spark.createDataFrame([("A", 1, "p", Decimal(1), None), ("B", 1, "p", Decimal(0), None), ("C", 1, "p", Decimal(3), None)], schema)
    exported = spark.createDataFrame([("A", 1, "p", Decimal(1), None), ("B", 1, "p", None, Decimal(2)), ("D", 1, "p", Decimal(3), None)], schema)
    got = sorted((r.symbol, r.item, r.source_value, r.exported_value) for r in audit.differing_amounts("dump", ours, exported, ["x", "y"]).collect())
    assert got == [("B", "x", 0, None), ("B", "y", None, 2), ("C", "x", 3, None)]
