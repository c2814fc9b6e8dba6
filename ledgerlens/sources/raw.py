"""Readers for the raw exports, with declared schemas.

Statement values arrive as text exactly as exported; typing them is the work
of the cleaning functions. Every export row carries its file name and line, so
"keep the last row" has an explicit order that survives any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType, DateType, DecimalType, DoubleType, IntegerType, LongType, StringType, StructField, StructType,
    TimestampNTZType,
)

LINEAGE = [StructField("source_file", StringType()), StructField("source_row", LongType())]


def _text(*names: str) -> list[StructField]:
    return [StructField(n, StringType()) for n in names]


RAW_SCHEMAS: dict[str, StructType] = {
    "companies": StructType(_text("id", "company_name", "sector", "industry", "face_value", "book_value",
                                  "roce_percentage", "roe_percentage", "listing_date") + LINEAGE),
    "profitandloss": StructType(_text("company_id", "year", "sales", "total_income", "expenses",
                                      "operating_profit", "interest", "net_profit", "eps",
                                      "dividend_payout") + LINEAGE),
    "balancesheet": StructType(_text("company_id", "year", "equity_capital", "reserves", "borrowings",
                                     "total_debt", "other_liabilities", "total_liabilities", "fixed_assets",
                                     "cwip", "investments", "other_asset", "total_assets") + LINEAGE),
    "cashflow": StructType(_text("company_id", "year", "operating_activity", "investing_activity",
                                 "financing_activity", "net_cash_flow") + LINEAGE),
    "quarterly_results": StructType(_text("company_id", "year", "sales", "expenses", "operating_profit", "net_profit") + LINEAGE),
    "export_files": StructType(_text("file_name", "content")),
    "change_requests": StructType([StructField("change_id", LongType())] + _text(
        "entity", "op", "key", "name", "sector_name", "industry", "year")
        + [StructField(c, DecimalType(18, 2)) for c in ("revenue", "net_profit")]),
    "analysis": StructType([StructField("id", LongType())] + _text(
        "company_id", "compounded_sales_growth", "compounded_profit_growth", "stock_price_cagr", "roe")
        + LINEAGE),
    "prosandcons": StructType([StructField("id", LongType())] + _text("company_id", "pros", "cons") + LINEAGE),
    "quotes": StructType([
        StructField("tick_id", LongType()), StructField("symbol", StringType()),
        StructField("price", DoubleType()), StructField("change", DoubleType()),
        StructField("change_pct", DoubleType()), StructField("market_cap", LongType()),
        StructField("currency", StringType()), StructField("event_ts", TimestampNTZType()),
        StructField("received_ts", TimestampNTZType()),
    ]),
    "closes": StructType([
        StructField("symbol", StringType()), StructField("trade_date", DateType()),
        StructField("close", DoubleType()), StructField("volume", LongType()),
    ]),
    "market_indices": StructType([
        StructField("index_symbol", StringType()), StructField("index_name", StringType()),
        StructField("fallback_price", DoubleType()), StructField("fallback_change", DoubleType()),
        StructField("fallback_change_pct", DoubleType()),
    ]),
    "dump_files": StructType(_text("file_name", "content")),
    "sheet_cells": StructType([
        StructField("file_name", StringType()), StructField("sheet_row", IntegerType()),
        StructField("sheet_col", IntegerType()), StructField("value", StringType()),
        StructField("is_text", BooleanType()),
    ]),
}

STATEMENT_TABLES = ("profitandloss", "balancesheet", "cashflow")


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One raw table, read with its declared schema."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(source_dir, name))
