"""Audit and search jobs: restated amounts, changed labels, sources against each other, quarterly totals, statement search."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..plans.warehouse import (
    BALANCE_SHEET, KEY, LINEAGE_ORDER, PROFIT_LOSS, SPECS, WarehouseLoad, clean_statements, fill_amounts, last_per_key, winning_rows,
    with_reasons,
)
from ..sources.raw import read_raw
from .common import ALL_STATEMENTS, file_date, load, panel, panel_of
from .ingest import sql_dump_tables, workbook_balance_sheets, workbook_fields
from .scoring import features_of, scores_of

AUDIT_COLUMNS = ["table_name", *KEY, "item", "source_file", "source_row", "old_value", "new_value"]
#: Quarter of a fiscal year that ends in March, by the quarter's last month.
QUARTERS = {"jun": 1, "sep": 2, "dec": 3, "mar": 4}


def restated_amounts(lines: DataFrame, table: str) -> DataFrame:
    """Each amount that differs from the version of the company-period just before it.

    A company-period has a handful of versions, so the window sorts tiny groups.
    """
    amounts = list(SPECS[table].amounts)
    versions = lines.where(F.size("reasons") == 0).dropDuplicates(LINEAGE_ORDER)
    by_version = Window.partitionBy(*KEY).orderBy(*LINEAGE_ORDER)
    before = versions.withColumn("before", F.lag(F.struct(*amounts)).over(by_version)).where("before IS NOT NULL")
    items = F.explode(F.array(*[F.struct(F.lit(a).alias("item"), F.col("before")[a].alias("old_value"), F.col(a).alias("new_value"))
                                for a in amounts])).alias("changed")
    return (before.select(F.lit(table).alias("table_name"), *KEY, *LINEAGE_ORDER, items)
            .select("table_name", *KEY, *LINEAGE_ORDER, "changed.*")
            .where(~F.col("old_value").eqNullSafe(F.col("new_value"))).select(*AUDIT_COLUMNS))


def restatement_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every restated amount with the file that set it and the value it replaced."""
    loaded = load(spark, source_dir)
    return reduce(DataFrame.unionByName, [restated_amounts(loaded.reasoned(t), t) for t in SPECS])


def company_quarters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Amounts per company and fiscal quarter, with the company's sector; the last delivery of a quarter counts."""
    companies = load(spark, source_dir, ("companies",)).company_dimension
    lines = with_reasons(clean_statements(read_raw(spark, source_dir, "quarterly_results"), PROFIT_LOSS), companies)
    quarter = F.create_map(*[F.lit(x) for pair in QUARTERS.items() for x in pair])[F.lower(F.substring("period_name", 1, 3))]
    lines = lines.where(F.size("reasons") == 0).withColumn("quarter", quarter).where("quarter IS NOT NULL")
    lines = lines.withColumn("fiscal_year", (F.col("fiscal_year") + F.when(F.col("quarter") < 4, 1).otherwise(0)).cast("int"))
    winners = fill_amounts(last_per_key(lines, ["symbol", "fiscal_year", "quarter"], list(PROFIT_LOSS.amounts)), PROFIT_LOSS)
    return winners.join(companies.select("symbol", "sector_name"), "symbol")


def sector_quarter_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue and net profit per sector and fiscal quarter."""
    return (company_quarters(spark, source_dir)
            .groupBy(F.coalesce("sector_name", F.lit("Unknown")).alias("sector_name"), "fiscal_year", "quarter")
            .agg(F.sum("revenue").cast("decimal(38,2)").alias("revenue"), F.sum("net_profit").cast("decimal(38,2)").alias("net_profit")))


def statement_search(spark: SparkSession, source_dir: str, symbol: str | None = None, fiscal_year: int | None = None,
                     label: str | None = None) -> DataFrame:
    """Statements with their health scores, by company, fiscal year and label; a filter never changes a value."""
    whole = panel(spark, source_dir)
    facts, scores = whole.load.profit_loss, scores_of(features_of(whole)).select(*KEY, "score_4dp", "label")
    if symbol is not None:
        facts = facts.where(F.col("symbol") == symbol.strip().upper())
    if fiscal_year is not None:
        facts = facts.where(F.col("fiscal_year") == fiscal_year)
    found = facts.join(scores, KEY, "left").select(*KEY, "revenue", "net_profit", "net_profit_margin_pct", "score_4dp", "label")
    return found if label is None else found.where(F.upper("label") == label.strip().upper())


def changed_labels(before: DataFrame, after: DataFrame) -> DataFrame:
    """Company-periods whose label differs between two scorings, or that only one of them has."""
    def side(scores: DataFrame, name: str) -> DataFrame:
        return scores.select(*KEY, F.col("score_4dp").alias(f"score_{name}"), F.col("label").alias(f"label_{name}"))

    both = side(before, "before").join(side(after, "after"), KEY, "full")
    return both.where(~F.col("label_before").eqNullSafe(F.col("label_after"))).select(
        *KEY, "score_before", "label_before", "score_after", "label_after")


def rescoring_impact(spark: SparkSession, source_dir: str, cutoff: str = "2026-03-01") -> DataFrame:
    """Health labels that changed with the files of ``cutoff`` and later, including companies that only moved against others.

    Files without a date in their name count as new.
    """
    raw, quotes = {t: read_raw(spark, source_dir, t) for t in ALL_STATEMENTS}, read_raw(spark, source_dir, "quotes")
    early = {t: rows.where(file_date() < F.lit(cutoff).cast("date")) for t, rows in raw.items()}
    before, after = (scores_of(features_of(panel_of(WarehouseLoad(tables), quotes))) for tables in (early, raw))
    return changed_labels(before, after)


def differing_amounts(source: str, ours: DataFrame, exported: DataFrame, amounts: list[str]) -> DataFrame:
    """Each amount of ``ours`` that differs from the exported one of the same company-period; null differs from every number."""
    theirs = exported.select(*KEY, F.struct(*amounts).alias("exported"))
    items = F.explode(F.array(*[F.struct(F.lit(a).alias("item"), F.col(a).alias("source_value"), F.col("exported")[a].alias("exported_value"))
                                for a in amounts])).alias("found")
    return (ours.join(theirs, KEY, "left").select(F.lit(source).alias("source"), *KEY, items).select("source", *KEY, "found.*")
            .where(~F.col("source_value").eqNullSafe(F.col("exported_value"))))


def source_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every amount on which the SQL dumps or the workbooks disagree with the statement exports."""
    loaded = load(spark, source_dir, ("companies", "profitandloss", "balancesheet"))
    inserts = sql_dump_tables(spark, source_dir)["profitandloss"].withColumnsRenamed({"file_name": "source_file", "id": "source_row"})
    dump = winning_rows(with_reasons(clean_statements(inserts, PROFIT_LOSS), loaded.company_dimension), PROFIT_LOSS)
    workbook, _ = workbook_balance_sheets(workbook_fields(spark, source_dir)[0], loaded.company_dimension)
    return differing_amounts("dump", dump, loaded.winners("profitandloss"), list(PROFIT_LOSS.amounts)).unionByName(
        differing_amounts("workbook", workbook, loaded.winners("balancesheet"), list(BALANCE_SHEET.amounts)))
