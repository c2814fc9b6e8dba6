"""Reporting measures per (sector, fiscal year).

Each fact is aggregated to the grain on its own; the partial results are
unioned and folded with one more aggregate, so a grain present in any fact
gives a row and a fact missing from a grain leaves its measures NULL. A NULL
sector is a group of its own, which a union-and-group keeps without null-safe
outer joins.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ..operators.ranking import dense_rank_desc
from ..plans.panel import Panel
from .common import load, panel

GRAIN = ["sector_name", "fiscal_year"]
SUM_TYPE = DecimalType(38, 2)


def _with_sector(l_, df: DataFrame) -> DataFrame:
    return df.join(l_.company_dimension.select("symbol", "sector_name"), "symbol")


def _combine(parts: list[DataFrame], measures: list[str]) -> DataFrame:
    """Union per-fact aggregates (each carrying NULLs for the others' measures) and fold by grain."""
    cols = GRAIN + measures
    aligned = [p.select(*[F.col(c) if c in p.columns else F.lit(None).alias(c) for c in cols]) for p in parts]
    types = {}
    for p in parts:
        for f in p.schema.fields:
            types.setdefault(f.name, f.dataType)
    aligned = [a.select(*[F.col(c).cast(types[c]).alias(c) for c in cols]) for a in aligned]
    u = reduce(lambda a, b: a.unionByName(b), aligned)
    return u.groupBy(*GRAIN).agg(*[F.first(m, ignorenulls=True).alias(m) for m in measures])


def _ratio(num: Column, den: Column) -> Column:
    n, d = num.cast("double"), den.cast("double")
    return F.when(d.isNotNull() & (d != 0), n / d)


def core_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    p = panel(spark, source_dir)
    l_ = p.load
    pl = _with_sector(l_, l_.profit_loss).groupBy(*GRAIN).agg(
        F.sum("revenue").cast(SUM_TYPE).alias("total_revenue"),
        F.sum("net_profit").cast(SUM_TYPE).alias("total_net_profit"))
    bs = _with_sector(l_, l_.balance_sheet).groupBy(*GRAIN).agg(
        F.sum("total_assets").cast(SUM_TYPE).alias("total_assets"))
    mk = _with_sector(l_, p.market_snapshot).groupBy(*GRAIN).agg(
        F.sum("market_cap").alias("total_market_cap"), F.avg("current_price").alias("avg_price"))
    return _combine([pl, bs, mk], ["total_revenue", "total_net_profit", "total_assets", "total_market_cap",
                                   "avg_price"])


def yearly_growth_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Growth against fiscal_year - 1 of the same sector (not the previous present year)."""
    l_ = load(spark, source_dir, ("companies", "profitandloss"))
    g = _with_sector(l_, l_.profit_loss).groupBy(*GRAIN).agg(
        F.sum("revenue").cast(SUM_TYPE).alias("revenue"), F.sum("net_profit").cast(SUM_TYPE).alias("net_profit"))
    prior = Window.partitionBy("sector_name").orderBy("fiscal_year").rangeBetween(-1, -1)
    staged = g.withColumns({
        "prior_revenue": F.first("revenue").over(prior).cast(SUM_TYPE),
        "prior_net_profit": F.first("net_profit").over(prior).cast(SUM_TYPE),
    })
    c = F.col
    return staged.select(
        "sector_name", F.col("fiscal_year").cast("int"), "revenue", "prior_revenue",
        _ratio(c("revenue") - c("prior_revenue"), c("prior_revenue")).alias("revenue_growth"),
        "net_profit", "prior_net_profit",
        _ratio(c("net_profit") - c("prior_net_profit"), F.abs(c("prior_net_profit"))).alias("profit_growth"),
    )


def profitability_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    l_ = load(spark, source_dir, ("companies", "profitandloss"))
    f = l_.profit_loss.join(l_.company_dimension.select("symbol", "sector_name", "roe_pct", "roce_pct"), "symbol")
    return f.groupBy(*GRAIN).agg(
        _ratio(F.sum("net_profit"), F.sum("revenue")).alias("net_margin"),
        _ratio(F.sum("operating_profit"), F.sum("revenue")).alias("operating_margin"),
        F.avg(F.col("roe_pct").cast("double") / 100).alias("avg_roe"),
        F.avg(F.col("roce_pct").cast("double") / 100).alias("avg_roce"),
    )


def debt_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    l_ = load(spark, source_dir)
    bs = _with_sector(l_, l_.balance_sheet).groupBy(*GRAIN).agg(
        F.avg(F.col("debt_to_equity").cast("double")).alias("avg_debt_to_equity"),
        F.sum("borrowings").cast(SUM_TYPE).alias("total_borrowings"),
        _ratio(F.sum("borrowings"), F.sum("total_assets")).alias("debt_to_assets"))
    pl = _with_sector(l_, l_.profit_loss).groupBy(*GRAIN).agg(
        F.avg(F.col("interest_coverage").cast("double")).alias("avg_interest_coverage"))
    return _combine([bs, pl], ["avg_debt_to_equity", "avg_interest_coverage", "total_borrowings",
                               "debt_to_assets"])


def cash_flow_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    p = panel(spark, source_dir)
    l_ = p.load
    cf = _with_sector(l_, l_.cash_flow).groupBy(*GRAIN).agg(
        F.sum("free_cash_flow").cast(SUM_TYPE).alias("total_fcf"),
        F.sum("operating_cash_flow").cast(SUM_TYPE).alias("total_ocf"))
    pl = _with_sector(l_, l_.profit_loss).groupBy(*GRAIN).agg(F.sum("net_profit").alias("_np"))
    mk = _with_sector(l_, p.market_snapshot).groupBy(*GRAIN).agg(F.sum("market_cap").alias("_mcap"))
    j = _combine([cf, pl, mk], ["total_fcf", "total_ocf", "_np", "_mcap"])
    return j.select(*GRAIN, "total_fcf", "total_ocf",
                    _ratio(F.col("total_ocf"), F.col("_np")).alias("cash_to_profit"),
                    _ratio(F.col("total_fcf"), F.col("_mcap")).alias("fcf_to_market_cap"))


def dividend_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    p = panel(spark, source_dir)
    l_ = p.load
    pl = _with_sector(l_, l_.profit_loss).groupBy(*GRAIN).agg(
        F.avg(F.col("dividend_payout_pct").cast("double") / 100).alias("avg_payout"))
    mk = _with_sector(l_, p.market_snapshot).groupBy(*GRAIN).agg(
        F.avg(F.col("dividend_yield") / 100).alias("avg_yield"))
    return _combine([mk, pl], ["avg_yield", "avg_payout"])


def sector_benchmarks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sector-relative ROE and dense market-cap ranks for each company's latest period."""
    p = Panel(load(spark, source_dir, ("companies", "profitandloss")), None)
    from ..sources.raw import read_raw

    p.quotes = read_raw(spark, source_dir, "quotes")
    l_ = p.load
    dim = l_.company_dimension
    sect = dim.groupBy("sector_name").agg(F.avg(F.col("roe_pct").cast("double")).alias("sector_avg_roe"))
    snap = p.market_snapshot.select("symbol", "market_cap").join(dim.select("symbol", "sector_name", "roe_pct"),
                                                                 "symbol")
    sect = sect.withColumnRenamed("sector_name", "_sector")
    j = snap.join(sect, snap["sector_name"].eqNullSafe(sect["_sector"]), "left").drop("_sector")
    j = dense_rank_desc(j, [], "market_cap", "mcap_rank_all")
    j = dense_rank_desc(j, ["sector_name"], "market_cap", "mcap_rank_sector")
    return j.select(
        "symbol", "sector_name", "roe_pct", "sector_avg_roe",
        (F.col("roe_pct").cast("double") - F.col("sector_avg_roe")).alias("roe_vs_sector"),
        "market_cap", "mcap_rank_all", "mcap_rank_sector",
    )


def year_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    l_ = load(spark, source_dir, ("companies", "profitandloss"))
    f = _with_sector(l_, l_.profit_loss)
    latest = f.select(F.max("fiscal_year")).scalar()
    recent = f.where((F.col("fiscal_year") == latest) | (F.col("fiscal_year") == latest - 1))
    return recent.groupBy("sector_name").agg(
        F.max("fiscal_year").alias("_seen"),
        F.sum(F.when(F.col("fiscal_year") == latest, F.col("revenue"))).cast(SUM_TYPE).alias("revenue_latest"),
        F.sum(F.when(F.col("fiscal_year") == latest - 1, F.col("revenue"))).cast(SUM_TYPE).alias("revenue_prior"),
    ).select("sector_name", latest.cast("int").alias("latest_year"), "revenue_latest", "revenue_prior")
