"""Reporting jobs: ratios by policy, profiles, sector reports, listings and peer analysis."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ..functions import ratios as R
from ..functions.cleaning import clean_symbol, period_order, period_rank_struct_cols
from ..operators.paging import page
from ..operators.ranking import join_groups, top_k, top_k_per_group, value_positions
from ..operators.stats import correlation_matrix, profile
from ..plans.panel import latest_rows
from ..plans.warehouse import KEY
from ..sources.raw import read_raw
from .common import load, panel

SUM_TYPE = DecimalType(38, 2)


def _sum(c: str) -> Column:
    return F.sum(c).cast(SUM_TYPE)


# ---------------------------------------------------------------- ratios by policy

def profit_ratios(spark: SparkSession, source_dir: str) -> DataFrame:
    w = load(spark, source_dir, ("companies", "profitandloss")).winners("profitandloss")
    cols = {}
    for p in R.POLICIES:
        cols[f"margin_{p}"] = R.percent_of(F.col("net_profit"), F.col("revenue"), p)
    for p in R.POLICIES:
        cols[f"expense_ratio_{p}"] = R.percent_of(F.col("expenses"), F.col("revenue"), p)
    return w.select(*KEY, *[v.alias(k) for k, v in cols.items()])


def debt_to_equity_ratio(spark: SparkSession, source_dir: str) -> DataFrame:
    w = load(spark, source_dir, ("companies", "balancesheet")).winners("balancesheet")
    return w.select(*KEY, *[R.debt_to_equity(F.col("borrowings"), F.col("equity_capital"), F.col("reserves"), p)
                            .alias(f"de_{p}") for p in R.POLICIES])


def free_cash_flow_calc(spark: SparkSession, source_dir: str) -> DataFrame:
    w = load(spark, source_dir, ("companies", "cashflow")).winners("cashflow")
    op, inv = F.col("operating_cash_flow"), F.col("investing_cash_flow")
    return w.select(*KEY, R.free_cash_flow(op, inv, True).cast(DecimalType(19, 2)).alias("fcf_filled"),
                    R.free_cash_flow(op, inv, False).cast(DecimalType(19, 2)).alias("fcf_strict"))


def interest_coverage_calc(spark: SparkSession, source_dir: str) -> DataFrame:
    w = load(spark, source_dir, ("companies", "profitandloss")).winners("profitandloss")
    return w.select(*KEY, *[R.interest_coverage(F.col("operating_profit"), F.col("interest"), p)
                            .alias(f"coverage_{p}") for p in R.POLICIES])


# ---------------------------------------------------------------- panel statistics

PROFILE_COLUMNS = ["revenue", "net_profit", "total_assets", "borrowings", "operating_cash_flow",
                   "net_profit_margin_pct", "market_cap"]
CORRELATION_COLUMNS = ["revenue", "net_profit", "total_assets", "market_cap", "debt_to_equity"]


def column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return profile(panel(spark, source_dir).panel, PROFILE_COLUMNS, exact=True)


def approx_column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return profile(panel(spark, source_dir).panel, PROFILE_COLUMNS, exact=False)


def metric_correlations(spark: SparkSession, source_dir: str) -> DataFrame:
    return correlation_matrix(panel(spark, source_dir).panel, CORRELATION_COLUMNS)


# ---------------------------------------------------------------- sector reports

def market_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    pl = load(spark, source_dir, ("companies", "profitandloss")).profit_loss
    return pl.groupBy("fiscal_year").agg(_sum("revenue").alias("total_revenue"),
                                         _sum("net_profit").alias("total_net_profit"),
                                         F.count(F.lit(1)).cast("long").alias("facts"))


def facts_with_sector(l_, fact: DataFrame) -> DataFrame:
    """A fact with its company's sector (NULL when the company has none)."""
    return fact.join(l_.company_dimension.select("symbol", "sector_name"), "symbol")


def sector_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    l_ = load(spark, source_dir, ("companies", "profitandloss"))
    f = facts_with_sector(l_, l_.profit_loss)
    g = f.groupBy("sector_name").agg(
        F.avg(F.col("revenue").cast("double")).alias("avg_revenue"),
        _sum("net_profit").alias("total_net_profit"),
        F.avg(F.col("net_profit_margin_pct").cast("double")).alias("avg_margin_pct"),
        F.count_distinct("symbol").cast("long").alias("companies"),
    )
    return g.orderBy(F.col("total_net_profit").desc(), F.col("sector_name").asc_nulls_last())


def sector_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    p = panel(spark, source_dir).panel
    return p.groupBy("sector_name").agg(
        _sum("revenue").alias("total_revenue"),
        _sum("net_profit").alias("total_net_profit"),
        F.coalesce(F.sum("market_cap"), F.lit(0.0)).alias("total_market_cap"),
        F.avg(F.col("net_profit_margin_pct").cast("double")).alias("avg_margin_pct"),
        F.count(F.lit(1)).cast("long").alias("rows"),
    )


def companies_per_sector(spark: SparkSession, source_dir: str) -> DataFrame:
    l_ = load(spark, source_dir, ("companies",))
    counts = l_.company_dimension.groupBy("sector_name").agg(F.count(F.lit(1)).alias("n"))
    return (l_.sector_dimension.join(counts, "sector_name", "left")
            .select("sector_id", "sector_name", F.coalesce("n", F.lit(0)).cast("long").alias("companies")))


def margin_bands(spark: SparkSession, source_dir: str) -> DataFrame:
    pl = load(spark, source_dir, ("companies", "profitandloss")).profit_loss
    rev, np_ = F.col("revenue").cast("double"), F.col("net_profit").cast("double")
    m = F.when(rev != 0, np_ / rev)
    band = (F.when(F.col("net_margin") > 0.2, F.lit("high")).when(F.col("net_margin") > 0.1, F.lit("good"))
            .when(F.col("net_margin") > 0, F.lit("thin")).otherwise(F.lit("loss")))
    return pl.select(*KEY, m.alias("net_margin")).withColumn("band", band)


def top_revenue_latest_year(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    pl = load(spark, source_dir, ("companies", "profitandloss")).profit_loss
    cur = latest_rows(pl)
    return top_k(cur, [F.col("revenue").desc(), F.col("symbol").asc(), F.col("period_name").asc()], k).select(
        "rank", "symbol", "period_name", "revenue", "net_profit")


# ---------------------------------------------------------------- company documents and cards

def _latest_first(items: Column) -> Column:
    """Sort an array of structs whose first fields are the period-order key, newest first."""
    return F.sort_array(items, asc=False)


def company_documents(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """One nested document per company; each is also written as one JSON line."""
    from .load import pros_cons_points, store_for
    from .scoring import features_of, scores_of

    p = panel(spark, source_dir)
    l_ = p.load
    comp = l_.company_dimension.select("symbol", "company_name", "sector_name", "industry")
    sc = scores_of(features_of(p))
    key = period_rank_struct_cols()
    scores = sc.groupBy("symbol").agg(_latest_first(F.collect_list(F.struct(
        *key, F.struct(F.col("fiscal_year").cast("int").alias("fiscal_year"), "period_name", "score", "label")
        .alias("v")))).alias("_s")).select("symbol", F.transform("_s", lambda x: x["v"]).alias("scores"))
    fin = l_.profit_loss.groupBy("symbol").agg(_latest_first(F.collect_list(F.struct(
        *key, F.struct(F.col("fiscal_year").cast("int").alias("fiscal_year"), "period_name", "revenue",
                       "net_profit", "net_profit_margin_pct").alias("v")))).alias("_f")).select(
        "symbol", F.transform("_f", lambda x: x["v"]).alias("financials"))
    pts = pros_cons_points(read_raw(spark, source_dir, "prosandcons"), l_.company_dimension)

    def points(kind: str, name: str) -> DataFrame:
        return (pts.where(F.col("type") == kind).groupBy("symbol")
                .agg(F.sort_array(F.collect_list(F.struct("id", "point"))).alias("_p"))
                .select("symbol", F.transform("_p", lambda x: x["point"]).alias(name)))

    docs = (comp.join(scores, "symbol", "left").join(fin, "symbol", "left")
            .join(points("PROS", "pros"), "symbol", "left").join(points("CONS", "cons"), "symbol", "left"))
    empty = {"scores": "array<struct<fiscal_year:int,period_name:string,score:double,label:string>>",
             "financials": "array<struct<fiscal_year:int,period_name:string,revenue:decimal(18,2),"
                           "net_profit:decimal(18,2),net_profit_margin_pct:decimal(18,2)>>",
             "pros": "array<string>", "cons": "array<string>"}
    docs = docs.withColumns({c: F.coalesce(F.col(c), F.array().cast(t)) for c, t in empty.items()})
    docs = docs.select("symbol", "company_name", "sector_name", "industry", "scores", "financials", "pros", "cons")
    from ..sources.export import write_json_lines

    store = store_for(spark, source_dir, warehouse_dir)
    stored = store.replace(docs, "company_documents")
    write_json_lines(stored, f"{store.root}/exports/company_documents")
    return stored


def company_cards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest score and label, leverage, ROE and coverage per company, each from its own latest fact."""
    from ..operators.ranking import latest_per_key
    from .scoring import features_of, scores_of

    p = panel(spark, source_dir)
    l_ = p.load
    sc = latest_per_key(scores_of(features_of(p)).select("symbol", "fiscal_year", "period_name", "score", "label"),
                        ["symbol"], period_rank_struct_cols())
    bs = latest_per_key(l_.balance_sheet.select(*KEY, "debt_to_equity"), ["symbol"], period_rank_struct_cols())
    pl = latest_per_key(l_.profit_loss.select(*KEY, "interest_coverage"), ["symbol"], period_rank_struct_cols())
    zero = F.lit(0).cast(DecimalType(18, 2))
    cards = (l_.company_dimension.select("symbol", "roe_pct")
             .join(sc.select("symbol", "score", "label"), "symbol", "left")
             .join(bs.select("symbol", "debt_to_equity"), "symbol", "left")
             .join(pl.select("symbol", "interest_coverage"), "symbol", "left"))
    return cards.select(
        "symbol",
        F.coalesce("score", F.lit(0.0)).alias("score"),
        F.coalesce("label", F.lit("UNRATED")).alias("label"),
        F.coalesce("debt_to_equity", zero).alias("debt_to_equity"),
        F.coalesce("roe_pct", zero).alias("roe_pct"),
        F.coalesce("interest_coverage", zero).alias("interest_coverage"),
        (F.coalesce("debt_to_equity", zero) > 1).alias("high_leverage"),
    )


# ---------------------------------------------------------------- listings

def financial_history(spark: SparkSession, source_dir: str, symbols: list[str] | None = None) -> DataFrame:
    """Revenue, net profit and margin by period of the requested companies, or of all."""
    from .scoring import requested

    pl = load(spark, source_dir, ("companies", "profitandloss")).profit_loss
    return (requested(pl, symbols)
            .select(*KEY, "revenue", "net_profit", "net_profit_margin_pct")
            .orderBy(F.col("symbol"), *period_order()))


def company_listing_page(spark: SparkSession, source_dir: str, number: int = 1, size: int = 20) -> DataFrame:
    dim = load(spark, source_dir, ("companies",)).company_dimension
    return page(dim, [F.col("symbol")], number, size).select(
        "position", "symbol", "company_name", "sector_name", "industry")


def company_search(spark: SparkSession, source_dir: str, q: str = "", sector_name: str | None = None,
                   industry: str | None = None, symbol: str | None = None) -> DataFrame:
    """Companies whose symbol or name contains ``q`` (case-insensitive), with exact filters."""
    dim = load(spark, source_dir, ("companies",)).company_dimension
    needle = q.strip().lower()
    cond = F.lit(True)
    if needle:
        cond = F.lower("symbol").contains(needle) | F.lower("company_name").contains(needle)
    if sector_name is not None:
        cond = cond & (F.col("sector_name") == sector_name)
    if industry is not None:
        cond = cond & (F.col("industry") == industry)
    if symbol is not None:
        cond = cond & (F.col("symbol") == clean_symbol(F.lit(symbol)))
    return dim.where(cond).select("symbol", "company_name", "sector_name", "industry")


# ---------------------------------------------------------------- peers

def sector_peers(spark: SparkSession, source_dir: str, n: int = 5) -> DataFrame:
    """Up to ``n`` other companies of the same sector per company, in symbol order.

    Only the first n + 1 symbols of a sector can be anyone's peers, so each
    sector keeps n + 1 candidates (a per-group limit applied before the
    shuffle) and every company joins that short list: linear, never all pairs.
    """
    dim = load(spark, source_dir, ("companies",)).company_dimension.select("symbol", "sector_name")
    cand = top_k_per_group(dim, ["sector_name"], [F.col("symbol")], n + 1, "_r")
    lists = cand.groupBy("sector_name").agg(F.sort_array(F.collect_list("symbol")).alias("_c"))
    j = dim.join(lists, dim["sector_name"].eqNullSafe(lists["sector_name"])).select(
        dim["symbol"], F.slice(F.filter("_c", lambda x: x != dim["symbol"]), 1, n).alias("_p"))
    return j.select("symbol", F.posexplode("_p").alias("_i", "peer_symbol")).select(
        "symbol", (F.col("_i") + 1).cast("int").alias("peer_rank"), "peer_symbol")


PEER_METRICS = ["net_profit_margin_pct", "debt_to_equity", "stock_pe", "roce_pct", "market_cap"]
ASCENDING_METRICS = {"debt_to_equity", "stock_pe"}


def latest_panel(spark: SparkSession, source_dir: str) -> DataFrame:
    return latest_rows(panel(spark, source_dir).panel)


def _long(df: DataFrame, metrics: list[str], extra: list[str]) -> DataFrame:
    return df.select(*KEY, *extra, F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics
    ])).alias("_m")).select(*KEY, *extra, "_m.metric", "_m.value")


def peer_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """Value, sector mean, average rank and percentile per company and metric in the latest year."""
    lng = _long(latest_panel(spark, source_dir), PEER_METRICS, ["sector_name"]).checkpoint(eager=True)
    g = ["sector_name", "metric"]
    sectors = lng.groupBy(*g).agg(F.avg("value").alias("sector_avg"), F.count(F.lit(1)).alias("rows"))
    ranked = join_groups(join_groups(lng, sectors, g), value_positions(lng, g, "value"), [*g, "value"])
    c = F.col
    ahead = F.when(c("metric").isin(*ASCENDING_METRICS), c("below")).otherwise(c("total") - c("below") - c("equal"))
    return ranked.select(*KEY, "sector_name", "metric", "value", "sector_avg",
                         (ahead + (c("equal") + 1) / 2).cast("int").alias("rank"),
                         (F.lit(100.0) * c("below") / c("rows")).alias("percentile"))


def peer_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where a company and its sector's mean stand between the sector's least and greatest value."""
    metrics = ["net_profit_margin_pct", "roce_pct", "market_cap"]
    lng = _long(latest_panel(spark, source_dir), metrics, ["sector_name"]).checkpoint(eager=True)
    g = ["sector_name", "metric"]
    staged = join_groups(lng, lng.groupBy(*g).agg(F.min("value").alias("lo"), F.max("value").alias("hi"),
                                                  F.avg("value").alias("avg")), g)
    c = F.col

    def position(x: Column) -> Column:
        return F.when(x.isNull(), F.lit(None).cast("double")).when(c("hi") == c("lo"), F.lit(0.5)).otherwise(
            (x - c("lo")) / (c("hi") - c("lo")))

    return staged.select(*KEY, "metric", position(c("value")).alias("position"), position(c("avg")).alias("sector_position"))


def top_peers_by_market_cap(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    cur = latest_panel(spark, source_dir)
    top = top_k_per_group(cur, ["sector_name"], [F.col("market_cap").desc_nulls_last(), F.col("symbol"),
                                                 F.col("period_name")], k)
    return top.select("sector_name", "rank", "symbol", "period_name", "market_cap", "roce_pct",
                      "net_profit_margin_pct")


# ---------------------------------------------------------------- export

EXPORT_COLUMNS = ["source_file", "source_row", "symbol", "period_name", "fiscal_year", "revenue", "expenses",
                  "operating_profit", "interest", "net_profit", "eps", "dividend_payout_pct",
                  "net_profit_margin_pct"]


def clean_statements_export(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every distinct raw P&L line cleaned under the strict policy, written as headed CSV."""
    from ..sources.export import write_csv
    from .load import store_for

    c = load(spark, source_dir, ("profitandloss",)).clean("profitandloss")
    rows = c.dropDuplicates(["source_file", "source_row"]).select(
        *EXPORT_COLUMNS[:-1], R.percent_of(F.col("net_profit"), F.col("revenue"), "strict")
        .alias("net_profit_margin_pct"))
    target = out_dir or f"{store_for(spark, source_dir, None).root}/exports/clean_profitandloss"
    write_csv(rows, target)
    return rows
