"""Market jobs: the market snapshot, the statement panel, quotes and price bars from the tick stream, and valuations."""

from __future__ import annotations

import datetime as _dt

import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans.panel import PANEL_COLUMNS
from ..plans.valuation import daily_valuations, known_earnings
from ..sources.raw import read_raw, table_path
from ..streaming.bars import price_bars
from ..streaming.quotes import BOARD_COLUMNS, quote_board, run_tick_stream
from ..sources.raw import RAW_SCHEMAS
from .common import file_date, load, panel
from .load import store_for

# The moment the quote board is computed for, inside the feed's trading window.
DEFAULT_AS_OF = _dt.datetime(2026, 3, 31, 9, 0, 0)


def market_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    return panel(spark, source_dir).market_snapshot


def statement_panel(spark: SparkSession, source_dir: str) -> DataFrame:
    return panel(spark, source_dir).panel.select(*PANEL_COLUMNS)


def live_quote_snapshot(spark: SparkSession, source_dir: str, as_of: _dt.datetime = DEFAULT_AS_OF,
                        ttl_seconds: int = 300, warehouse_dir: str | None = None,
                        checkpoint: str | None = None) -> DataFrame:
    """Quote board as of ``as_of``: ticks streamed into one state row per symbol, then fallbacks.

    The stream's checkpoint lies beside its state in the warehouse, so either both exist or neither.
    """
    store = store_for(spark, source_dir, warehouse_dir)
    tag = xxhash.xxh64_hexdigest(f"{source_dir}|{as_of.isoformat()}|{ttl_seconds}")
    ck = checkpoint or f"{store.root}/streams/quote-board-{tag}"
    ticks = spark.readStream.schema(RAW_SCHEMAS["quotes"]).parquet(table_path(source_dir, "quotes") + "*")
    state = run_tick_stream(ticks, store, ck, as_of, ttl_seconds, table=f"quote_state_{tag}")
    companies = load(spark, source_dir, ("companies",)).company_dimension
    board = quote_board(companies, read_raw(spark, source_dir, "market_indices"), state,
                        read_raw(spark, source_dir, "closes"), as_of)
    return board.select(*BOARD_COLUMNS)


def quote_ohlc_bars(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Open, high, low and close per symbol and minute; a late tick corrects the bar of its own minute.

    Bars and the stream's checkpoint lie side by side in the warehouse, and a later run goes on where this one ends.
    """
    root = f"{store_for(spark, source_dir, warehouse_dir).root}/streams/price-bars"
    ticks = spark.readStream.schema(RAW_SCHEMAS["quotes"]).parquet(table_path(source_dir, "quotes") + "*")
    return price_bars(ticks, f"{root}/bars", f"{root}/checkpoint")


def daily_valuation_history(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Price-earnings ratio per company and trading day, from the earnings published by then.

    Files that arrive later never change an earlier day. Lines of files without a date in
    their name can't be placed in time; they are stored in the table ``undated_lines``.
    """
    loaded = load(spark, source_dir, ("companies", "profitandloss"))
    lines = loaded.reasoned("profitandloss").withColumn("file_date", file_date())
    undated = lines.where("file_date IS NULL").select("table_name", "source_file", "source_row", "symbol", "period_name")
    store_for(spark, source_dir, warehouse_dir).replace(undated, "undated_lines")
    earnings = known_earnings(lines.where((F.size("reasons") == 0) & F.col("file_date").isNotNull()))
    return daily_valuations(loaded.company_dimension, read_raw(spark, source_dir, "closes"), earnings)
