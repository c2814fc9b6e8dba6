"""Incremental statement refresh: arriving files, restarts and replays end where a full load ends."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ledgerlens.plans.warehouse import PROFIT_LOSS_COLUMNS, WarehouseLoad
from ledgerlens.sources.raw import RAW_SCHEMAS
from ledgerlens.sources.store import TableStore
from ledgerlens.streaming.quotes import newest_tick_state, run_tick_stream

COMPANIES = [("AAA", "Alpha", "IT", None, "1", "10", "10", "10", "2000-01-01", "companies/2024-01-01/c.csv", 1),
             ("BBB", "Beta", "Energy", None, "1", "10", "10", "10", "2000-01-01", "companies/2024-01-01/c.csv", 2)]


def _pl(rows, file):
    return [(sym, yr, sales, None, "50", "30", "5", np, "1", "10", file, i + 1)
            for i, (sym, yr, sales, np) in enumerate(rows)]


def _bs(rows, file):
    return [(sym, yr, "10", "90", "20", None, "5", "120", "60", "0", "10", "5", "120", file, i + 1)
            for i, (sym, yr) in enumerate(rows)]


def _cf(rows, file):
    return [(sym, yr, "30", "-10", "-5", "15", file, i + 1) for i, (sym, yr) in enumerate(rows)]


FILES = {
    "profitandloss": [
        _pl([("AAA", "Mar 2022", "100", "20"), ("BBB", "Mar 2022", "200", "40"), ("GHOST", "Mar 2022", "1", "1")],
            "profitandloss/2024-01-01/a.csv"),
        _pl([("AAA", "Mar-23", "110", "22"), ("BBB", "TTM", "1", "1")], "profitandloss/2024-02-01/b.csv"),
        # a late restatement: AAA 2022 again, profit now missing
        _pl([("AAA", "Mar 2022", "105", None)], "profitandloss/2024-03-01/c.csv"),
    ],
    "balancesheet": [_bs([("AAA", "Mar 2022"), ("BBB", "Mar 2022"), ("AAA", "Mar 2023")],
                         "balancesheet/2024-01-01/a.csv")],
    "cashflow": [_cf([("AAA", "Mar 2022"), ("BBB", "Mar 2022"), ("AAA", "Mar 2023")], "cashflow/2024-01-01/a.csv")],
}


def _land(spark, landing, table, i, rows):
    spark.createDataFrame(rows, RAW_SCHEMAS[table]).coalesce(1).write.parquet(f"{landing}/{table}/{i:05d}")


def _batch_fact(spark, files):
    raw = {"companies": spark.createDataFrame(COMPANIES, RAW_SCHEMAS["companies"])}
    for t, fs in files.items():
        raw[t] = spark.createDataFrame([r for f in fs for r in f], RAW_SCHEMAS[t])
    return WarehouseLoad(raw).profit_loss.select(*PROFIT_LOSS_COLUMNS)


def _rows(df):
    return sorted(tuple(r) for r in df.select(*PROFIT_LOSS_COLUMNS).collect())


def test_tick_stream_keeps_newest_valid_tick(spark, tmp_path):
    t0 = dt.datetime(2026, 3, 2, 4, 0, 0)
    schema = RAW_SCHEMAS["quotes"]
    ticks = [
        (1, "AAA.NS", 10.0, 0.1, 1.0, 100, "INR", t0, t0),
        (2, "AAA.NS", 11.0, 1.1, 10.0, 110, "INR", t0 + dt.timedelta(seconds=60), t0 + dt.timedelta(seconds=61)),
        (2, "AAA.NS", 11.0, 1.1, 10.0, 110, "INR", t0 + dt.timedelta(seconds=60), t0 + dt.timedelta(seconds=61)),
        (3, "AAA.NS", None, None, None, None, None, t0 + dt.timedelta(seconds=90), t0 + dt.timedelta(seconds=90)),
        (4, "AAA.NS", 0.0, 0.0, 0.0, 1, "inr", t0 + dt.timedelta(seconds=100), t0 + dt.timedelta(seconds=100)),
        # arrives late: event before as_of but received after it
        (5, "AAA.NS", 99.0, 0.0, 0.0, 1, "INR", t0 + dt.timedelta(seconds=110), t0 + dt.timedelta(hours=2)),
        (6, "^MKT50", 500.0, 5.0, 1.0, None, "INR", t0 + dt.timedelta(seconds=30), t0 + dt.timedelta(seconds=30)),
    ]
    src = str(tmp_path / "ticks")
    spark.createDataFrame(ticks[:3], schema).write.parquet(f"{src}/part1")
    spark.createDataFrame(ticks[3:], schema).write.parquet(f"{src}/part2")
    stream = spark.readStream.schema(schema).parquet(f"{src}/*")
    store = TableStore(spark, str(tmp_path / "wh"))
    as_of = t0 + dt.timedelta(seconds=120)
    state = run_tick_stream(stream, store, str(tmp_path / "ck"), as_of, 300)
    got = {r["quote_symbol"]: r["price"] for r in state.collect()}
    assert got == {"AAA.NS": 11.0, "^MKT50": 500.0}
    batch = newest_tick_state(spark.createDataFrame(ticks[:3], schema).where(F.col("price") > 0))
    assert {r["quote_symbol"]: r["price"] for r in batch.collect()} == {"AAA.NS": 11.0}
