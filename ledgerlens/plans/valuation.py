"""What was known of each company on each day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .panel import COMPANY_TICK_SUFFIX, period_rank_struct


def known_earnings(lines: DataFrame) -> DataFrame:
    """Each company's latest period and its earnings per share, with the days on which that was the state of knowledge.

    ``lines`` are loadable profit-and-loss lines with their ``file_date``. The latest line
    is that of the last period and, within it, of the last file and row; so one running
    maximum over the days on which files arrived gives every state, restatements included.
    A state holds from ``valid_from`` until the day before ``valid_to``.
    """
    latest = F.struct(period_rank_struct().alias("period"), "source_file", "source_row", F.coalesce("eps", F.lit(0)).cast("decimal(18,2)").alias("eps"))
    arrived = Window.partitionBy("symbol").orderBy("file_date")
    return (lines.groupBy("symbol", "file_date").agg(F.max(latest).alias("latest"))
            .select("symbol", F.col("file_date").alias("valid_from"), F.lead("file_date").over(arrived).alias("valid_to"),
                    F.max("latest").over(arrived).alias("latest"))
            .select("symbol", "valid_from", "valid_to", "latest.period.fiscal_year", "latest.period.period_name", "latest.eps"))


def daily_valuations(companies: DataFrame, closes: DataFrame, earnings: DataFrame) -> DataFrame:
    """Close and price-earnings ratio per company and trading day, by what was known on that day."""
    quote = F.concat("symbol", F.lit(COMPANY_TICK_SUFFIX))
    days = closes.where("close IS NOT NULL").dropDuplicates(["symbol", "trade_date"]).withColumnRenamed("symbol", "quote_symbol")
    days = days.join(companies.select("symbol", quote.alias("quote_symbol")), "quote_symbol")
    known = earnings.withColumnRenamed("symbol", "of")
    as_of = (F.col("symbol") == F.col("of")) & (F.col("trade_date") >= F.col("valid_from")) & (
        F.col("valid_to").isNull() | (F.col("trade_date") < F.col("valid_to")))
    return days.join(known, as_of, "left").select(
        "symbol", "trade_date", "close", F.col("fiscal_year").cast("int").alias("fiscal_year"), "period_name", "eps",
        F.when(F.col("eps") > 0, F.col("close") / F.col("eps").cast("double")).alias("stock_pe"))
