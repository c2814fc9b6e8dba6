"""Ingest jobs for the other source formats: SQL dumps and spreadsheet workbooks."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.cleaning import AMOUNT_TYPE, clean_symbol, parse_amount, round_half_away, standardize_period, \
    fiscal_year_first4
from ..plans.warehouse import BALANCE_SHEET_COLUMNS, KEY, last_per_key, period_reasons
from ..sources import csv_export, sql_dump, workbook
from ..sources.raw import STATEMENT_TABLES, read_raw
from .common import load

log = logging.getLogger(__name__)

SQL_PL_COLUMNS = ["file_name", "id", "company_id", "year", "sales", "expenses", "operating_profit", "interest",
                  "net_profit", "eps", "dividend_payout"]


def sql_dump_tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """Profit-and-loss and company inserts of every dump, and the files that failed to parse."""
    tuples = sql_dump.insert_tuples(read_raw(spark, source_dir, "dump_files"), ["profitandloss", "companies"])
    tuples = tuples.checkpoint(eager=True)
    return {"profitandloss": sql_dump.profit_loss_inserts(tuples).select(*SQL_PL_COLUMNS),
            "companies": sql_dump.company_inserts(tuples),
            "errors": sql_dump.dump_errors(tuples)}


def sql_dump_ingest(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Profit-and-loss inserts of every dump; also stores the company inserts and the dumps that can't be parsed."""
    from .load import store_for

    out = sql_dump_tables(spark, source_dir)
    store = store_for(spark, source_dir, warehouse_dir)
    store.replace(out["companies"], "dump_companies")
    errors = store.replace(out["errors"], "dump_errors")
    if n := errors.count():
        log.warning("skipped %d unreadable dumps; table dump_errors names them", n)
    return out["profitandloss"]


def csv_export_ingest(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Fields of every readable CSV export; also stores one raw table per statement type and the unreadable files."""
    from .load import store_for

    store = store_for(spark, source_dir, warehouse_dir)
    fields = store.replace(csv_export.csv_fields(read_raw(spark, source_dir, "export_files")), "csv_fields")
    errors = store.replace(fields.where("error IS NOT NULL").select("file_name", "error"), "csv_errors")
    if n := errors.count():
        log.warning("skipped %d unreadable CSV exports; table csv_errors names them", n)
    fields = fields.where("error IS NULL").drop("error")
    for table in STATEMENT_TABLES:
        store.replace(csv_export.statement_records(fields, table), f"raw_{table}")
    return fields


def workbook_fields(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    cells = read_raw(spark, source_dir, "sheet_cells")
    return workbook.promote_header(cells)


def workbook_ingest(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Named fields of every workbook; also stores each workbook's header row."""
    from .load import store_for

    fields, heads = workbook_fields(spark, source_dir)
    store_for(spark, source_dir, warehouse_dir).replace(heads, "workbook_headers")
    return fields


BS_FIELDS = {"equity_capital": ["equity_capital"], "reserves": ["reserves"], "borrowings": ["borrowings"],
             "other_liabilities": ["other_liabilities"], "total_liabilities": ["total_liabilities"],
             "fixed_assets": ["fixed_assets"], "cwip": ["cwip"], "investments": ["investments"],
             "other_assets": ["other_asset", "other_assets"], "total_assets": ["total_assets"]}


def workbook_balance_sheets(fields: DataFrame, companies: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed balance-sheet records (first record per key) and the rejected records with reasons."""
    wanted = ["company_id", "year"] + sorted({f for v in BS_FIELDS.values() for f in v})
    rec = workbook.records(fields, wanted)
    typed = rec.select(
        "file_name", "sheet_row",
        clean_symbol(F.col("company_id")).alias("symbol"),
        standardize_period(F.col("year")).alias("period_name"),
        *[parse_amount(F.coalesce(*[F.col(f) for f in src])).alias(name) for name, src in BS_FIELDS.items()],
    ).withColumn("fiscal_year", fiscal_year_first4(F.col("period_name")))
    known = companies.select("symbol", F.lit(True).alias("_known"))
    reasoned = typed.join(known, "symbol", "left").withColumn("reasons", F.array_compact(F.array(
        *period_reasons(F.col("period_name"), F.col("fiscal_year")),
        F.when(F.col("_known").isNull(), F.lit("unknown_symbol"))))).drop("_known")
    ok = reasoned.where(F.size("reasons") == 0)
    first = last_per_key(ok, KEY, list(BS_FIELDS), order=["file_name", "sheet_row"], keep="first")
    z = F.lit(0).cast(AMOUNT_TYPE)
    e = F.coalesce("equity_capital", z) + F.coalesce("reserves", z)
    fact = first.withColumn("debt_to_equity", round_half_away(
        F.when(e == 0, F.lit(None)).otherwise(F.try_divide(F.coalesce("borrowings", z), e))))
    rejects = reasoned.where(F.size("reasons") > 0).select("file_name", "sheet_row", "symbol", "period_name",
                                                            "reasons")
    return fact.select(*BALANCE_SHEET_COLUMNS), rejects


def workbook_balance_sheet_load(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Workbooks to a fully replaced balance-sheet fact (first record per key, lenient leverage).

    The workbooks take the place of whatever balance sheets the warehouse held.
    """
    from ..sources.export import write_csv
    from .load import by_year, store_for

    fields, _ = workbook_fields(spark, source_dir)
    companies = load(spark, source_dir, ("companies",)).company_dimension
    fact, rejects = workbook_balance_sheets(fields, companies)
    store = store_for(spark, source_dir, warehouse_dir)
    stored = store.replace(by_year(fact), "fact_balance_sheet", partition_by=["fiscal_year"])
    store.replace(rejects, "workbook_rejects")
    write_csv(stored, f"{store.root}/exports/workbook_balance_sheets")
    return stored.select(*BALANCE_SHEET_COLUMNS)
