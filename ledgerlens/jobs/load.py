"""Load jobs: the full warehouse load, its dimensions, facts, quarantine and report."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.cleaning import clean_symbol, clean_text
from ..plans.panel import Panel, latest_periods
from ..plans.warehouse import (
    BALANCE_SHEET_COLUMNS, CASH_FLOW_COLUMNS, COMPANY_COLUMNS, KEY, PROFIT_LOSS_COLUMNS, WarehouseLoad,
)
from ..session import warehouse_dir as resolve_warehouse
from ..sources.raw import read_raw
from ..sources.store import TableStore
from .common import load, quotes_or_none

log = logging.getLogger(__name__)

ANALYSIS_COLUMNS = ["symbol", "fiscal_year", "period_name", "face_value", "book_value", "roce_pct", "roe_pct",
                    "interest_coverage", "market_cap", "current_price", "stock_pe", "dividend_yield", "high_low"]


def analysis_fact(load_: WarehouseLoad, quotes: DataFrame | None) -> DataFrame:
    """Company metrics on every loaded period, coverage, and market figures on the latest period."""
    comp = load_.company_dimension.select("symbol", "face_value", "book_value", "roce_pct", "roe_pct")
    base = load_.profit_loss.select(*KEY, "interest_coverage").join(comp, "symbol")
    if quotes is not None:
        snap = Panel(load_, quotes).market_snapshot.select(
            *KEY, "market_cap", "current_price", "stock_pe", "dividend_yield")
        base = base.join(snap, KEY, "left")
    else:
        base = base.withColumns({c: F.lit(None).cast("double")
                                 for c in ("market_cap", "current_price", "stock_pe", "dividend_yield")})
    return base.withColumn("high_low", F.lit(None).cast("string")).select(*ANALYSIS_COLUMNS)


def by_year(fact: DataFrame) -> DataFrame:
    """Range partition a fact by (fiscal_year, symbol) before a write partitioned by year.

    Each task then holds a contiguous key range, so the write makes about one
    file per task plus one per year boundary instead of one per task and year,
    a large year spans several tasks instead of one, and files are sorted by
    symbol within a year for tight Parquet statistics.
    """
    n = int(fact.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return fact.repartitionByRange(n, "fiscal_year", "symbol").sortWithinPartitions("fiscal_year", "symbol")


def store_for(spark: SparkSession, source_dir: str, warehouse_dir: str | None) -> TableStore:
    return TableStore(spark, resolve_warehouse(spark, source_dir, warehouse_dir))


def write_warehouse(load_: WarehouseLoad, store: TableStore, quotes: DataFrame | None) -> dict[str, DataFrame]:
    """Write every table of a full load; later stages read the stored earlier ones.

    Reading back the stored company dimension cuts the lineage, so the facts do
    not recompute the company winners. A repeated load writes new versions with
    identical rows.
    """
    spark = store.spark
    stored: dict[str, DataFrame] = {}
    dim_company = store.replace(load_.company_dimension, "dim_company")
    dup = dim_company.groupBy("company_key").count().where("count > 1").limit(1).collect()
    if dup:
        raise RuntimeError(f"company key collision on {dup[0]['company_key']}; symbols must hash uniquely")
    pinned = PinnedLoad(load_, dim_company, checkpoint_lines=True)
    stored["dim_company"] = dim_company
    stored["dim_sector"] = store.replace(pinned.sector_dimension, "dim_sector")
    for t, name in (("profitandloss", "fact_profit_loss"), ("balancesheet", "fact_balance_sheet"),
                    ("cashflow", "fact_cash_flow")):
        stored[name] = store.replace(by_year(pinned.fact(t)), name, partition_by=["fiscal_year"])
    facts_only = StoredFacts(pinned, stored)
    stored["dim_year"] = store.replace(facts_only.period_dimension, "dim_year")
    stored["fact_analysis"] = store.replace(analysis_fact(facts_only, quotes), "fact_analysis")
    stored["load_rejects"] = store.replace(pinned.rejects, "load_rejects")
    stored["load_report"] = store.replace(pinned.report, "load_report")
    for name, df in stored.items():
        log.info("stored %s", name)
    del spark
    return stored


class PinnedLoad(WarehouseLoad):
    """A load whose company dimension is an already stored table.

    With ``checkpoint_lines`` each statement table's cleaned and reasoned lines
    are checkpointed the first time they are needed, so the fact, the
    quarantine and the load report read the raw text and parse it once.
    """

    def __init__(self, base: WarehouseLoad, company_dimension: DataFrame, checkpoint_lines: bool = False):
        super().__init__(base.raw)
        self.__dict__["company_dimension"] = company_dimension
        self._lines: dict[str, DataFrame] = getattr(base, "_lines", {})
        self._checkpoint_lines = checkpoint_lines or getattr(base, "_checkpoint_lines", False)

    def reasoned(self, table: str) -> DataFrame:
        if table not in self._lines:
            r = super().reasoned(table)
            self._lines[table] = r.checkpoint(eager=True) if self._checkpoint_lines else r
        return self._lines[table]


class StoredFacts(PinnedLoad):
    """A load whose facts are stored tables."""

    def __init__(self, base: PinnedLoad, stored: dict[str, DataFrame]):
        super().__init__(base, base.company_dimension)
        self.__dict__["profit_loss"] = stored["fact_profit_loss"]
        self.__dict__["balance_sheet"] = stored["fact_balance_sheet"]
        self.__dict__["cash_flow"] = stored["fact_cash_flow"]


# ---------------------------------------------------------------- jobs

def warehouse_load(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Scheduled full load into the star schema; returns the stored profit-and-loss fact."""
    stored = write_warehouse(load(spark, source_dir), store_for(spark, source_dir, warehouse_dir),
                             quotes_or_none(spark, source_dir))
    return stored["fact_profit_loss"].select(*PROFIT_LOSS_COLUMNS)


def company_dimension(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Current company rows with a stable 64-bit key; the dimension table is written."""
    l_ = load(spark, source_dir, ("companies",))
    stored = store_for(spark, source_dir, warehouse_dir).replace(l_.company_dimension, "dim_company")
    return stored.select(*COMPANY_COLUMNS)


def sector_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    return load(spark, source_dir, ("companies",)).sector_dimension


def period_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    return load(spark, source_dir).period_dimension


def load_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    return load(spark, source_dir).rejects


def load_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return load(spark, source_dir).report


def balance_sheet_facts(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    l_ = load(spark, source_dir, ("companies", "balancesheet"))
    stored = store_for(spark, source_dir, warehouse_dir).replace(
        by_year(l_.balance_sheet.select(*BALANCE_SHEET_COLUMNS)), "fact_balance_sheet", partition_by=["fiscal_year"])
    return stored.select(*BALANCE_SHEET_COLUMNS)


def cash_flow_facts(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    l_ = load(spark, source_dir, ("companies", "cashflow"))
    stored = store_for(spark, source_dir, warehouse_dir).replace(
        by_year(l_.cash_flow.select(*CASH_FLOW_COLUMNS)), "fact_cash_flow", partition_by=["fiscal_year"])
    return stored.select(*CASH_FLOW_COLUMNS)


def analysis_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    l_ = load(spark, source_dir, ("companies", "profitandloss"))
    return analysis_fact(l_, read_raw(spark, source_dir, "quotes"))


def warehouse_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row count of each warehouse table of a full load, as one small union of counts."""
    l_ = load(spark, source_dir)
    tables = {
        "dim_sector": l_.sector_dimension,
        "dim_company": l_.company_dimension,
        "dim_year": l_.period_dimension,
        "fact_profit_loss": l_.profit_loss,
        "fact_balance_sheet": l_.balance_sheet,
        "fact_cash_flow": l_.cash_flow,
        "fact_analysis": l_.profit_loss.join(l_.company_dimension.select("symbol"), "symbol"),
    }
    out = None
    for name, df in tables.items():
        c = df.agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count")
        out = c if out is None else out.unionByName(c)
    return out


def latest_company_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each company's latest loaded P&L period with company metrics on that period only."""
    l_ = load(spark, source_dir, ("companies", "profitandloss"))
    pl = l_.profit_loss
    latest = latest_periods(pl).join(pl.select(*KEY, "revenue", "net_profit"), KEY)
    comp = l_.company_dimension.select("symbol", "face_value", "book_value", "roce_pct", "roe_pct")
    return latest.join(comp, "symbol").select(*KEY, "revenue", "net_profit", "face_value", "book_value",
                                              "roce_pct", "roe_pct")


def pros_cons_load(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None,
                   store: bool = False) -> DataFrame:
    """Strengths and weaknesses as one typed point per row, for known companies."""
    l_ = load(spark, source_dir, ("companies",))
    return pros_cons_points(read_raw(spark, source_dir, "prosandcons"), l_.company_dimension)


def pros_cons_points(raw: DataFrame, companies: DataFrame) -> DataFrame:
    pts = raw.select(
        "id", clean_symbol(F.col("company_id")).alias("symbol"),
        F.explode(F.array(
            F.struct(F.lit("PROS").alias("type"), clean_text(F.col("pros")).alias("point")),
            F.struct(F.lit("CONS").alias("type"), clean_text(F.col("cons")).alias("point")),
        )).alias("_p"),
    ).select("id", "_p.type", "symbol", "_p.point").where(F.col("point").isNotNull())
    return pts.join(companies.select("symbol"), "symbol", "left_semi").select("id", "type", "symbol", "point")


GROWTH_METRICS = ["compounded_sales_growth", "compounded_profit_growth", "stock_price_cagr", "roe"]


def growth_metric_parse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compounded growth strings as long rows of (metric, years, value)."""
    from ..functions.cleaning import growth_value, growth_years

    raw = read_raw(spark, source_dir, "analysis")
    long = raw.select(
        "id", clean_symbol(F.col("company_id")).alias("symbol"),
        F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("v")) for m in GROWTH_METRICS]))
        .alias("_m"),
    )
    return long.select("id", "symbol", F.col("_m.metric").alias("metric"),
                       growth_years(F.col("_m.v")).alias("years"), growth_value(F.col("_m.v")).alias("value"))
