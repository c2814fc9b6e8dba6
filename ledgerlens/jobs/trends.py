"""Statements that contradict themselves, label changes, trailing years, gaps in the tick feed and the stored report cube."""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.cleaning import period_rank_struct_cols
from ..operators.ranking import latest_per_key
from ..plans.panel import Panel
from ..plans.warehouse import KEY
from ..sources.raw import read_raw
from .audit import company_quarters
from .common import load
from .load import PinnedLoad, StoredFacts, store_for, write_warehouse
from .scoring import health_score_labels, run_scoring

SUM_TYPE = "decimal(38,2)"

#: Per statement table: name of the check, the stated amount, and the amounts that must add up to it with their signs.
STATEMENT_CHECKS = {
    "profitandloss": [("operating_profit", "operating_profit", {"revenue": 1, "expenses": -1})],
    "balancesheet": [
        ("total_liabilities", "total_liabilities", {"equity_capital": 1, "reserves": 1, "borrowings": 1, "other_liabilities": 1}),
        ("total_assets", "total_assets", {"fixed_assets": 1, "cwip": 1, "investments": 1, "other_assets": 1}),
        ("balance", "total_assets", {"total_liabilities": 1}),
    ],
    "cashflow": [("net_cash_flow", "net_cash_flow",
                  {"operating_cash_flow": 1, "investing_cash_flow": 1, "financing_cash_flow": 1})],
}


def contradictions(statements: DataFrame, checks: list[tuple[str, str, dict[str, int]]]) -> DataFrame:
    """Each check that a statement fails. One with a missing amount is left out.

    Exports may round every amount to whole units, so the sides may differ by a half for each amount.
    """
    def checked(name: str, stated: str, parts: dict[str, int]) -> Column:
        total = reduce(Column.__add__, [F.col(c).cast(SUM_TYPE) * F.lit(sign) for c, sign in parts.items()]).cast(SUM_TYPE)
        wrong = F.abs(F.col(stated) - total) > F.lit(0.5 * (len(parts) + 1)).cast("decimal(4,1)")
        return F.when(wrong, F.struct(F.lit(name).alias("check_name"), F.col(stated).alias("stated"), total.alias("computed")))

    failed = F.array_compact(F.array(*[checked(*c) for c in checks]))
    return statements.select(*KEY, F.explode(failed).alias("failed")).select(*KEY, "failed.*")


def statement_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Company-periods whose loaded amounts contradict each other, with the stated and the computed value."""
    loaded = load(spark, source_dir)
    return reduce(DataFrame.unionByName, [contradictions(loaded.winners(t), checks) for t, checks in STATEMENT_CHECKS.items()])


def label_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Companies that moved from one health label to another, per fiscal year.

    A year's label is that of its last period. It is compared with the last earlier year that has one.
    """
    scores = health_score_labels(spark, source_dir).select("symbol", "fiscal_year", "period_name", "label")
    yearly = latest_per_key(scores, ["symbol", "fiscal_year"], period_rank_struct_cols())
    before = F.lag("label").over(Window.partitionBy("symbol").orderBy("fiscal_year"))
    return (yearly.select("fiscal_year", before.alias("from_label"), F.col("label").alias("to_label"))
            .where("from_label <> to_label").groupBy("fiscal_year", "from_label", "to_label")
            .agg(F.count(F.lit(1)).alias("companies")))


def trailing_years(quarters: DataFrame) -> DataFrame:
    """Sums over each quarter and the three before it, where all four exist, with growth against a year before."""
    company = Window.partitionBy("symbol").orderBy("number")
    year, year_before = company.rangeBetween(-3, 0), company.rangeBetween(-4, -4)
    measures = ("revenue", "net_profit")
    sums = (quarters.withColumn("number", 4 * F.col("fiscal_year") + F.col("quarter"))
            .withColumns({"quarters": F.count(F.lit(1)).over(year), **{m: F.sum(m).over(year).cast(SUM_TYPE) for m in measures}})
            .where("quarters = 4"))
    prior = sums.withColumns({f"prior_{m}": F.first(m).over(year_before) for m in measures})

    now, then = ({m: F.col(f"{side}{m}").cast("double") for m in measures} for side in ("", "prior_"))
    change = {m: F.when(then[m] != 0, now[m] - then[m]) for m in measures}
    return prior.select("symbol", "fiscal_year", "quarter", *measures,
                        (change["revenue"] / then["revenue"]).alias("revenue_growth"),
                        # a smaller loss is growth
                        (change["net_profit"] / F.abs(then["net_profit"])).alias("profit_growth"))


def trailing_year_results(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue and net profit of the last twelve months per company and quarter."""
    return trailing_years(company_quarters(spark, source_dir))


#: The exchange's trading hours in the feed's time zone (UTC).
SESSION = ("03:45:00", "10:00:00")


def longest_gaps(ticks: DataFrame) -> DataFrame:
    """The longest time without a valid tick per symbol and trading day, which the session's start and end bound.

    Gaps are first measured within each minute, then between the minutes that have ticks, so
    no task sorts a day's ticks of a busy symbol.
    """
    def at(time: str) -> Column:
        return F.concat(F.col("trade_date").cast("string"), F.lit(f" {time}")).cast("timestamp_ntz")

    def gap(start: Column, end: Column) -> Column:
        """Orders by length, longest first, then by start; null without a start."""
        seconds = (end - start).cast("interval second").cast("decimal(18,6)").cast("double")
        return F.when(start.isNotNull(), F.struct((-seconds).alias("shortness"), start.alias("gap_start")))

    opening, closing = (at(t) for t in SESSION)
    price, ts = F.col("price"), F.col("event_ts")
    valid = (ticks.where(price.isNotNull() & ~F.isnan(price) & (price != 0))
             .select("symbol", "event_ts", ts.cast("date").alias("trade_date"), (60 * F.hour(ts) + F.minute(ts)).alias("minute"))
             .where(ts.between(opening, closing)))
    day = ["symbol", "trade_date"]
    previous = F.lag("event_ts").over(Window.partitionBy(*day, "minute").orderBy("event_ts"))
    minutes = valid.withColumn("previous", previous).groupBy(*day, "minute").agg(
        F.min(gap(F.col("previous"), ts)).alias("inside"), F.min(ts).alias("first"), F.max(ts).alias("last"))
    since = F.coalesce(F.lag("last").over(Window.partitionBy(*day).orderBy("minute")), opening)
    days = minutes.withColumn("since", since).groupBy(*day).agg(
        F.min(F.least("inside", gap(F.col("since"), F.col("first")))).alias("longest"), F.max("last").alias("last"))
    days = days.select(*day, F.least("longest", gap(F.col("last"), closing)).alias("longest"))
    # one date per trading day of the feed, however many ticks it has
    calendar = valid.agg(F.array_sort(F.collect_set("trade_date"))).scalar()
    board = ticks.select("symbol").distinct().withColumn("trade_date", F.explode(calendar))
    found = board.join(days, day, "left").withColumn("longest", F.coalesce("longest", gap(opening, closing)))
    return found.select(*day, "longest.gap_start", (-F.col("longest.shortness")).alias("gap_seconds"))


def quote_gap_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per symbol and trading day, when the feed was silent for longest."""
    return longest_gaps(read_raw(spark, source_dir, "quotes"))


def cube_of(facts: DataFrame) -> DataFrame:
    """Report measures for every selection of sector, year and label; null in one of these covers all its values."""
    revenue = F.sum("revenue")

    def margin(measure: str) -> Column:
        return F.when(revenue != 0, F.sum(measure).cast("double") / revenue.cast("double"))

    return facts.cube("sector_name", "fiscal_year", "label").agg(
        F.count_distinct("symbol").alias("companies"), revenue.cast(SUM_TYPE).alias("revenue"),
        F.sum("net_profit").cast(SUM_TYPE).alias("net_profit"), margin("net_profit").alias("net_margin"),
        margin("operating_profit").alias("operating_margin"), F.avg(F.col("score_4dp").cast("double")).alias("avg_score"))


def report_cube(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None,
                as_of: _dt.datetime = _dt.datetime(2026, 4, 1)) -> DataFrame:
    """Loads and scores the warehouse, then stores the measures of every selection, so that a report is a lookup."""
    store, quotes, base = store_for(spark, source_dir, warehouse_dir), read_raw(spark, source_dir, "quotes"), load(spark, source_dir)
    stored = write_warehouse(base, store, quotes)
    scores = run_scoring(Panel(StoredFacts(PinnedLoad(base, stored["dim_company"]), stored), quotes), store, as_of)
    facts = (stored["fact_profit_loss"].join(stored["dim_company"].select("symbol", "sector_name"), "symbol", "left")
             .join(scores.select(*KEY, "label", "score_4dp"), KEY, "left")
             .fillna({"sector_name": "Unknown", "label": "Unrated"}))
    return store.replace(cube_of(facts), "report_cube")
