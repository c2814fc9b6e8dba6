"""The star-schema load: raw exports to cleaned dimensions and facts.

The load is expressed as lazy DataFrames over the raw tables. Shuffles happen
only where the semantics need them: once per statement table to pick the
winning row of each company-period (an aggregate, so duplicates collapse
map-side before the exchange) and once for the company winners. The company
dimension joins the statements as a small side that adaptive execution
broadcasts when its runtime size is under the broadcast threshold.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from typing import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ..functions.cleaning import (
    AMOUNT_TYPE, clean_symbol, clean_text, fiscal_year_first4, once, round_half_away, squeeze,
    standardize_period, with_amounts,
)
from ..sources.raw import STATEMENT_TABLES, read_raw

KEY = ["symbol", "fiscal_year", "period_name"]
LINEAGE_ORDER = ["source_file", "source_row"]


@dataclass(frozen=True)
class StatementSpec:
    """How one raw statement table maps onto its fact: stored name -> raw fields, first present wins."""

    table: str
    fact: str
    amounts: Mapping[str, tuple[str, ...]]


PROFIT_LOSS = StatementSpec("profitandloss", "fact_profit_loss", {
    "revenue": ("sales", "total_income"),
    "expenses": ("expenses",),
    "operating_profit": ("operating_profit",),
    "interest": ("interest",),
    "net_profit": ("net_profit",),
    "eps": ("eps",),
    "dividend_payout_pct": ("dividend_payout",),
})
BALANCE_SHEET = StatementSpec("balancesheet", "fact_balance_sheet", {
    "equity_capital": ("equity_capital",),
    "reserves": ("reserves",),
    "borrowings": ("borrowings", "total_debt"),
    "other_liabilities": ("other_liabilities",),
    "total_liabilities": ("total_liabilities",),
    "fixed_assets": ("fixed_assets",),
    "cwip": ("cwip",),
    "investments": ("investments",),
    "other_assets": ("other_asset",),
    "total_assets": ("total_assets",),
})
CASH_FLOW = StatementSpec("cashflow", "fact_cash_flow", {
    "operating_cash_flow": ("operating_activity",),
    "investing_cash_flow": ("investing_activity",),
    "financing_cash_flow": ("financing_activity",),
    "net_cash_flow": ("net_cash_flow",),
})
SPECS = {s.table: s for s in (PROFIT_LOSS, BALANCE_SHEET, CASH_FLOW)}

PERIOD_REASONS = ("no_period", "ttm", "no_fiscal_year")
COMPANY_REASONS = ("name_missing", "name_too_long", "symbol_too_long")

PROFIT_LOSS_COLUMNS = ["symbol", "fiscal_year", "period_name", "revenue", "expenses", "operating_profit",
                       "net_profit", "eps", "dividend_payout_pct", "net_profit_margin_pct", "expense_ratio_pct"]
BALANCE_SHEET_COLUMNS = KEY + list(BALANCE_SHEET.amounts) + ["debt_to_equity"]
CASH_FLOW_COLUMNS = KEY + list(CASH_FLOW.amounts) + ["free_cash_flow"]
COMPANY_COLUMNS = ["symbol", "company_name", "sector_name", "industry", "listing_date", "face_value",
                   "book_value", "roce_pct", "roe_pct"]


def spread(raw: DataFrame) -> DataFrame:
    """``raw`` dealt evenly over all tasks.

    Parsing is most of a load's work, but exports compress so well that even a large table
    is read in a few tasks.
    """
    return raw.repartition(int(raw.sparkSession.conf.get("spark.sql.shuffle.partitions")), *LINEAGE_ORDER)


# ---------------------------------------------------------------- statements

def clean_statements(raw: DataFrame, spec: StatementSpec) -> DataFrame:
    """Typed statement lines: symbol, period, fiscal year and parsed (nullable) amounts.

    Every raw line is kept, copies included; nothing is rejected here.
    """
    sources = {}
    for name, fields in spec.amounts.items():
        present = [F.col(f) for f in fields if f in raw.columns]
        sources[name] = (F.coalesce(*present) if len(present) > 1
                         else (present[0] if present else F.lit(None).cast("string")))
    base = raw.select(
        F.lit(spec.table).alias("table_name"),
        clean_symbol(F.col("company_id")).alias("symbol"),
        F.col("year").alias("raw_year"),
        squeeze(F.col("year")).alias("_year"),
        *[c.alias(f"_raw_{n}") for n, c in sources.items()],
        "source_file", "source_row",
    )
    keep = ["table_name", "symbol", "raw_year", "_year", "source_file", "source_row"]
    typed = with_amounts(base, {n: F.col(f"_raw_{n}") for n in sources}, keep)
    return (
        typed.select(
            "table_name", "symbol", "raw_year",
            once(F.col("_year"), lambda year: standardize_period(year, year)).alias("period_name"),
            *spec.amounts, "source_file", "source_row",
        )
        .withColumn("fiscal_year", once(F.col("period_name"), fiscal_year_first4))
    )


def period_reasons(period_name: Column, fiscal_year: Column) -> list[Column]:
    return [
        F.when(period_name.isNull(), F.lit("no_period")),
        F.when(period_name == "TTM", F.lit("ttm")),
        F.when(fiscal_year.isNull(), F.lit("no_fiscal_year")),
    ]


def with_reasons(clean: DataFrame, companies: DataFrame) -> DataFrame:
    """Attach the list of reasons a line is refused; an empty list means it loads."""
    known = companies.select("symbol", F.lit(True).alias("_known"))
    return (
        clean.join(known, "symbol", "left")
        .withColumn("reasons", F.array_compact(F.array(
            *period_reasons(F.col("period_name"), F.col("fiscal_year")),
            F.when(F.col("_known").isNull(), F.lit("unknown_symbol")),
        )))
        .drop("_known")
    )


def last_per_key(df: DataFrame, key: list[str], value_cols: list[str],
                 order: list[str] = LINEAGE_ORDER, keep: str = "last") -> DataFrame:
    """One row per key: the row with the greatest (or least) ``order`` tuple.

    An aggregate rather than a window, so each partition combines its own rows
    before the shuffle and a hot key never has to be sorted in one task.
    Exact copies share the order tuple and therefore collapse to one row.
    """
    pick = F.max_by if keep == "last" else F.min_by
    payload = F.struct(*[F.col(c) for c in value_cols + [o for o in order if o not in value_cols]])
    return (
        df.groupBy(*key)
        .agg(pick(payload, F.struct(*[F.col(o) for o in order])).alias("_w"))
        .select(*key, "_w.*")
    )


def winning_rows(reasoned: DataFrame, spec: StatementSpec) -> DataFrame:
    """Loadable lines, last row per company-period by (source_file, source_row)."""
    ok = reasoned.where(F.size("reasons") == 0)
    return last_per_key(ok, KEY, list(spec.amounts))


def fill_amounts(df: DataFrame, spec: StatementSpec) -> DataFrame:
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(0).cast(AMOUNT_TYPE)) for c in spec.amounts})


def margin_pct(num: Column, den: Column) -> Column:
    """100 x num / den in exact decimals, 0 when den is 0, stored at 2 places."""
    return round_half_away(F.when(den == 0, F.lit(0)).otherwise(F.try_divide(num * F.lit(100), den)))


def stored_ratio(num: Column, den: Column) -> Column:
    """num / den stored at 2 places, 0 when den is 0."""
    return round_half_away(F.when(den == 0, F.lit(0)).otherwise(F.try_divide(num, den)))


def coverage_stored(operating_profit: Column, interest: Column) -> Column:
    """Interest coverage as stored: NULL if an input was missing, operating profit at zero interest."""
    return round_half_away(
        F.when(operating_profit.isNull() | interest.isNull(), F.lit(None))
        .when(interest == 0, operating_profit)
        .otherwise(F.try_divide(operating_profit, interest))
    )


def profit_loss_fact(winners: DataFrame) -> DataFrame:
    """Stored profit-and-loss fact: missing amounts 0, margins and coverage derived."""
    filled = fill_amounts(winners.withColumn("interest_coverage",
                                             coverage_stored(F.col("operating_profit"), F.col("interest"))),
                          PROFIT_LOSS)
    return filled.withColumns({
        "net_profit_margin_pct": margin_pct(F.col("net_profit"), F.col("revenue")),
        "expense_ratio_pct": margin_pct(F.col("expenses"), F.col("revenue")),
    })


def equity(df_equity_capital: Column, reserves: Column) -> Column:
    return (df_equity_capital + reserves).cast(AMOUNT_TYPE)


def balance_sheet_fact(winners: DataFrame) -> DataFrame:
    filled = fill_amounts(winners, BALANCE_SHEET)
    e = F.col("equity_capital") + F.col("reserves")
    return filled.withColumn("debt_to_equity", stored_ratio(F.col("borrowings"), e))


def cash_flow_fact(winners: DataFrame) -> DataFrame:
    filled = fill_amounts(winners, CASH_FLOW)
    return filled.withColumn(
        "free_cash_flow", (F.col("operating_cash_flow") + F.col("investing_cash_flow")).cast(AMOUNT_TYPE))


# ---------------------------------------------------------------- companies

def parse_iso_date(c: Column) -> Column:
    t = clean_text(c)
    return F.when(t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(t, "yyyy-MM-dd"))


def clean_companies(raw: DataFrame) -> DataFrame:
    base = raw.select(
        clean_symbol(F.col("id")).alias("symbol"),
        clean_text(F.col("company_name")).alias("company_name"),
        clean_text(F.col("sector")).alias("sector_name"),
        clean_text(F.col("industry")).alias("industry"),
        parse_iso_date(F.col("listing_date")).alias("listing_date"),
        "face_value", "book_value", "roce_percentage", "roe_percentage",
        "source_file", "source_row",
    )
    keep = ["symbol", "company_name", "sector_name", "industry", "listing_date", "source_file", "source_row"]
    typed = with_amounts(base, {"face_value": F.col("face_value"), "book_value": F.col("book_value"),
                                "roce_pct": F.col("roce_percentage"), "roe_pct": F.col("roe_percentage")}, keep)
    return typed.select("symbol", "company_name", "sector_name", "industry", "listing_date", "face_value",
                        "book_value", "roce_pct", "roe_pct", "source_file", "source_row")


def company_winners(clean: DataFrame) -> DataFrame:
    """Latest company master row per symbol, with the reasons it cannot load."""
    w = last_per_key(clean, ["symbol"], COMPANY_COLUMNS[1:])
    return w.withColumn("reasons", F.array_compact(F.array(
        F.when(F.col("company_name").isNull(), F.lit("name_missing")),
        F.when(F.length("company_name") > 255, F.lit("name_too_long")),
        F.when(F.length("symbol") > 20, F.lit("symbol_too_long")),
    )))


def company_key(symbol: Column) -> Column:
    """Stable 64-bit company key: a hash of the symbol, identical in every load."""
    return F.xxhash64(symbol)


# ---------------------------------------------------------------- the load

class WarehouseLoad:
    """Lazy plans of one full load over a set of raw tables.

    ``raw`` maps table names to raw DataFrames, so callers can load a subset
    of files (for example, those that arrived before a date) by filtering.
    """

    def __init__(self, raw: Mapping[str, DataFrame]):
        self.raw = dict(raw)

    @classmethod
    def from_dir(cls, spark: SparkSession, source_dir: str,
                 tables: tuple[str, ...] = ("companies",) + STATEMENT_TABLES) -> "WarehouseLoad":
        return cls({t: read_raw(spark, source_dir, t) for t in tables})

    # companies -------------------------------------------------------
    @cached_property
    def company_winners(self) -> DataFrame:
        return company_winners(clean_companies(spread(self.raw["companies"])))

    @cached_property
    def company_dimension(self) -> DataFrame:
        """Current company rows that pass the checks, with their stable key."""
        return (self.company_winners.where(F.size("reasons") == 0)
                .select(*COMPANY_COLUMNS, company_key(F.col("symbol")).alias("company_key")))

    @cached_property
    def sector_dimension(self) -> DataFrame:
        """Distinct sectors numbered in code-point order.

        The distinct set is tiny (tens of names), so numbering it in one
        ordered window is cheap; the distinct runs as a partial aggregate.
        """
        s = self.company_dimension.where(F.col("sector_name").isNotNull()).select("sector_name").distinct()
        return s.select(F.row_number().over(Window.orderBy("sector_name")).cast("int").alias("sector_id"),
                        "sector_name")

    # statements ------------------------------------------------------
    def clean(self, table: str) -> DataFrame:
        return clean_statements(spread(self.raw[table]), SPECS[table])

    def reasoned(self, table: str) -> DataFrame:
        return with_reasons(self.clean(table), self.company_dimension)

    def winners(self, table: str) -> DataFrame:
        """Winning parsed lines per company-period, amounts still nullable."""
        return winning_rows(self.reasoned(table), SPECS[table])

    @cached_property
    def profit_loss(self) -> DataFrame:
        return profit_loss_fact(self.winners("profitandloss"))

    @cached_property
    def balance_sheet(self) -> DataFrame:
        return balance_sheet_fact(self.winners("balancesheet"))

    @cached_property
    def cash_flow(self) -> DataFrame:
        return cash_flow_fact(self.winners("cashflow"))

    def fact(self, table: str) -> DataFrame:
        attr = {"profitandloss": "profit_loss", "balancesheet": "balance_sheet", "cashflow": "cash_flow"}[table]
        return getattr(self, attr)

    @cached_property
    def period_dimension(self) -> DataFrame:
        """Distinct loaded (fiscal_year, period_name) pairs over all facts, numbered."""
        pairs = None
        for t in STATEMENT_TABLES:
            if t not in self.raw:
                continue
            p = self.fact(t).select("fiscal_year", "period_name")
            pairs = p if pairs is None else pairs.unionByName(p)
        return number_periods(pairs.distinct())

    # quarantine ------------------------------------------------------
    @cached_property
    def rejects(self) -> DataFrame:
        cols = ["table_name", "source_file", "source_row", "symbol", "period_name", "reasons"]
        parts = [self.reasoned(t).where(F.size("reasons") > 0).select(*cols)
                 for t in STATEMENT_TABLES if t in self.raw]
        comp = (self.company_winners.where(F.size("reasons") > 0)
                .select(F.lit("companies").alias("table_name"), "source_file", "source_row", "symbol",
                        F.lit(None).cast("string").alias("period_name"), "reasons"))
        out = comp
        for p in parts:
            out = out.unionByName(p)
        return out.dropDuplicates(["table_name", "source_file", "source_row"])

    @cached_property
    def report(self) -> DataFrame:
        """Per statement table: read = copies + rejected + superseded + loaded."""
        out = None
        for t in STATEMENT_TABLES:
            if t not in self.raw:
                continue
            r = self.reasoned(t)
            per_line = r.groupBy("source_file", "source_row").agg(
                F.count(F.lit(1)).alias("n"),
                F.first("reasons").alias("reasons"),
                F.first(F.struct(*KEY)).alias("k"),
            )
            s = per_line.agg(
                F.sum("n").alias("rows_read"),
                F.count(F.lit(1)).alias("distinct_rows"),
                F.sum(F.when(F.size("reasons") > 0, 1).otherwise(0)).alias("rejected"),
                F.count_distinct(F.when(F.size("reasons") == 0, F.col("k"))).alias("loaded"),
            ).select(
                F.lit(t).alias("table_name"),
                F.col("rows_read").cast("long"),
                (F.col("rows_read") - F.col("distinct_rows")).cast("long").alias("exact_copies"),
                F.col("rejected").cast("long"),
                (F.col("distinct_rows") - F.col("rejected") - F.col("loaded")).cast("long").alias("superseded"),
                F.col("loaded").cast("long"),
                F.col("loaded").cast("long").alias("inserted"),
                F.lit(0).cast("long").alias("updated"),
            )
            out = s if out is None else out.unionByName(s)
        return out


def number_periods(pairs: DataFrame, start: Column | int = 0) -> DataFrame:
    """Number distinct periods by fiscal year, then name; ``sort_order`` is the fiscal year.

    The period set is bounded by years x year-end variants (hundreds of rows),
    so one ordered window over it is cheap.
    """
    w = Window.orderBy("fiscal_year", "period_name")
    return pairs.select(
        (F.row_number().over(w) + (start if isinstance(start, Column) else F.lit(start))).cast("int").alias("year_id"),
        F.col("fiscal_year").cast("int").alias("fiscal_year"),
        "period_name",
        F.col("fiscal_year").cast("int").alias("sort_order"),
    )


def profit_loss_output(fact: DataFrame) -> DataFrame:
    return fact.select(*PROFIT_LOSS_COLUMNS)


def amount_decimal(precision: int = 18, scale: int = 2) -> DecimalType:
    return DecimalType(precision, scale)


__all__ = [
    "KEY", "SPECS", "PROFIT_LOSS", "BALANCE_SHEET", "CASH_FLOW", "WarehouseLoad", "clean_statements",
    "with_reasons", "last_per_key", "winning_rows", "profit_loss_fact", "balance_sheet_fact", "cash_flow_fact",
    "clean_companies", "company_winners", "number_periods", "profit_loss_output", "squeeze",
]
