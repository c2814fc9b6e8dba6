"""Market snapshot and the company-period statement panel used for scoring and analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.cleaning import AMOUNT_TYPE, period_month
from ..operators.ranking import latest_per_key
from .warehouse import KEY, WarehouseLoad, stored_ratio

MARKET_COLUMNS = ["current_price", "market_cap", "stock_pe", "dividend_yield"]
PANEL_COLUMNS = [
    "symbol", "sector_name", "fiscal_year", "period_name", "revenue", "expenses", "operating_profit",
    "net_profit", "eps", "dividend_payout_pct", "net_profit_margin_pct", "equity_capital", "reserves",
    "total_equity", "borrowings", "total_assets", "debt_to_equity", "operating_cash_flow",
    "investing_cash_flow", "free_cash_flow", "interest_coverage", "roe_pct", "roce_pct", "book_value",
    "face_value", "current_price", "market_cap", "stock_pe", "dividend_yield",
]
COMPANY_TICK_SUFFIX = ".NS"


def period_rank_struct() -> F.Column:
    return F.struct(F.col("fiscal_year"), period_month(F.col("period_name")).alias("m"), F.col("period_name"))


def latest_periods(fact: DataFrame) -> DataFrame:
    """Each symbol's last period in period order (fiscal year, month, name)."""
    return (fact.groupBy("symbol")
            .agg(F.max_by(F.struct("fiscal_year", "period_name"), period_rank_struct()).alias("_p"))
            .select("symbol", "_p.fiscal_year", "_p.period_name"))


def last_company_quotes(quotes: DataFrame) -> DataFrame:
    """Per company quote symbol: last valid price and last known market cap.

    Ticks are ordered by (event_ts, tick_id); repeated deliveries are identical
    rows and leave the maxima unchanged. The aggregate combines map-side, so a
    symbol with a large share of ticks is reduced before the shuffle.
    """
    order = F.struct("event_ts", "tick_id")
    valid_price = F.col("price").isNotNull() & (F.col("price") != 0)
    return (
        quotes.where(F.col("symbol").endswith(COMPANY_TICK_SUFFIX))
        .groupBy(F.col("symbol").alias("quote_symbol"))
        .agg(
            F.max_by("price", F.when(valid_price, order)).alias("current_price"),
            F.max_by("market_cap", F.when(F.col("market_cap").isNotNull(), order)).alias("_cap"),
        )
        .select("quote_symbol", "current_price", (F.col("_cap") / F.lit(10_000_000.0)).alias("market_cap"))
    )


def market_snapshot(profit_loss: DataFrame, quotes: DataFrame) -> DataFrame:
    """Price, market cap, P/E and dividend yield on each company's latest loaded period."""
    last = F.max_by(F.struct("fiscal_year", "period_name", "eps", "dividend_payout_pct"), period_rank_struct())
    latest = profit_loss.groupBy("symbol").agg(last.alias("_p")).select("symbol", "_p.*")
    q = last_company_quotes(quotes)
    j = latest.withColumn("quote_symbol", F.concat("symbol", F.lit(COMPANY_TICK_SUFFIX))).join(
        q, "quote_symbol", "left")
    eps = F.col("eps").cast("double")
    price = F.col("current_price")
    return j.select(
        *KEY, "current_price", "market_cap",
        F.when((eps > 0) & price.isNotNull(), price / eps).alias("stock_pe"),
        F.when(price.isNotNull() & (price != 0),
               eps * F.col("dividend_payout_pct").cast("double") / price).alias("dividend_yield"),
    )


class Panel:
    """The star join of one load: facts, company data and market figures per company-period."""

    def __init__(self, load: WarehouseLoad, quotes: DataFrame | None):
        self.load = load
        self.quotes = quotes

    @property
    def market_snapshot(self) -> DataFrame:
        if self.quotes is None:
            raise ValueError("the market snapshot needs the quote feed")
        return market_snapshot(self.load.profit_loss, self.quotes)

    @property
    def panel(self) -> DataFrame:
        pl = self.load.profit_loss.select(
            *KEY, "revenue", "expenses", "operating_profit", "net_profit", "eps", "dividend_payout_pct",
            "net_profit_margin_pct", "interest_coverage")
        bs = self.load.balance_sheet.select(*KEY, "equity_capital", "reserves", "borrowings", "total_assets")
        cf = self.load.cash_flow.select(*KEY, "operating_cash_flow", "investing_cash_flow", "free_cash_flow")
        comp = self.load.company_dimension.select(
            "symbol", F.coalesce("sector_name", F.lit("Unknown")).alias("sector_name"),
            "roe_pct", "roce_pct", "book_value", "face_value")
        j = pl.join(bs, KEY).join(cf, KEY).join(comp, "symbol")
        if self.quotes is not None:
            j = j.join(self.market_snapshot, KEY, "left")
        else:
            j = j.withColumns({c: F.lit(None).cast("double") for c in MARKET_COLUMNS})
        te = (F.col("equity_capital") + F.col("reserves")).cast(AMOUNT_TYPE)
        j = j.withColumn("total_equity", te).withColumn(
            "debt_to_equity", stored_ratio(F.col("borrowings"), F.col("total_equity")))
        return j.select(*PANEL_COLUMNS)


def latest_rows(df: DataFrame) -> DataFrame:
    """Rows of the greatest fiscal year present in ``df`` (a scalar subquery, no window)."""
    top = df.select(F.max("fiscal_year")).scalar()
    return df.where(F.col("fiscal_year") == top)


__all__ = ["Panel", "market_snapshot", "latest_periods", "latest_rows", "latest_per_key", "PANEL_COLUMNS"]
