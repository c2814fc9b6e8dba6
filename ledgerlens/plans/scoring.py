"""Sector-relative health scoring: features, pillar ranks, scaled score, labels and insights.

The growth windows shuffle by symbol. All ten percentile ranks are found in one
pass, and a one-row aggregate gives the global min and max of
the weighted sum rather than an unpartitioned window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ..functions.cleaning import period_order
from ..operators.ranking import average_percent_rank
from ..operators.stats import fit_stats, scaled

FEATURE_COLUMNS = ["net_margin", "rev_growth", "profit_growth", "debt_to_equity", "interest_coverage_ratio",
                   "cash_to_profit", "trend_score_raw", "roe_pct", "roce_pct", "dividend_payout_pct",
                   "dividend_yield"]
SCORE_GROUP = ["sector_name", "fiscal_year", "period_name"]

# Pillar weights of the health score; they sum to 1.
PILLAR_WEIGHTS = {
    "profitability": 0.25,
    "growth": 0.20,
    "debt_stability": 0.15,
    "cash_flow": 0.15,
    "dividend": 0.10,
    "trend": 0.15,
}

# Label cut-offs on the scaled score, highest first.
LABEL_CUTS = [(0.8, "EXCELLENT"), (0.6, "GOOD"), (0.4, "AVERAGE")]
LOWEST_LABEL = "WEAK"
LABEL_ORDER = {"EXCELLENT": 1, "GOOD": 2, "AVERAGE": 3, "WEAK": 4}


def _dbl(c: str) -> Column:
    return F.col(c).cast("double")


def period_growth(cur: Column, prev: Column) -> Column:
    """cur / prev - 1 against the previous row; 0 on the first row, a NULL side or a zero base."""
    return F.when(prev.isNull() | cur.isNull() | (prev == 0), F.lit(0.0)).otherwise(cur / prev - 1)


def health_features(panel: DataFrame) -> DataFrame:
    """Seven features per company-period, NULLs zero-filled afterwards."""
    w = Window.partitionBy("symbol").orderBy(*period_order())
    rev, np_ = _dbl("revenue"), _dbl("net_profit")
    prev_rev, prev_np = F.lag(rev).over(w), F.lag(np_).over(w)
    te = _dbl("total_equity")
    staged = panel.select(
        "symbol", "sector_name", "fiscal_year", "period_name",
        F.when(rev == 0, F.lit(0.0)).otherwise(np_ / rev).alias("net_margin"),
        period_growth(rev, prev_rev).alias("rev_growth"),
        period_growth(np_, prev_np).alias("profit_growth"),
        # growth from a zero profit to a non-zero one is infinite; it is left out of the trend
        (prev_np.isNotNull() & (prev_np == 0) & (np_ != 0)).alias("_unbounded"),
        F.when(te == 0, F.lit(0.0)).otherwise(_dbl("borrowings") / te).alias("debt_to_equity"),
        F.coalesce(_dbl("interest_coverage"), F.lit(0.0)).alias("interest_coverage_ratio"),
        F.when(np_ <= 0, F.lit(0.0)).otherwise(_dbl("operating_cash_flow") / np_).alias("cash_to_profit"),
        *[F.coalesce(_dbl(c), F.lit(0.0)).alias(c)
          for c in ("roe_pct", "roce_pct", "dividend_payout_pct", "dividend_yield")],
    )
    w2 = Window.partitionBy("symbol").orderBy(*period_order()).rowsBetween(-1, 0)
    trend = F.avg(F.when(~F.col("_unbounded"), F.col("profit_growth"))).over(w2)
    out = staged.withColumn("trend_score_raw", F.coalesce(trend, F.lit(0.0))).drop("_unbounded")
    return out.select("symbol", "sector_name", "fiscal_year", "period_name",
                      *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in FEATURE_COLUMNS])


RANKED = {
    "roe_pct": "r_roe", "roce_pct": "r_roce", "net_margin": "r_margin",
    "rev_growth": "r_rev_growth", "profit_growth": "r_profit_growth",
    "interest_coverage_ratio": "r_coverage", "debt_to_equity": "r_leverage",
    "cash_to_profit": "r_cash", "dividend_payout_pct": "r_payout", "dividend_yield": "r_yield",
}


def pillar_scores(features: DataFrame, group: list[str] = SCORE_GROUP) -> DataFrame:
    """Six pillars from percentile ranks within (sector, period)."""
    r = average_percent_rank(features, group, RANKED)
    c = F.col
    return r.select(
        "symbol", "sector_name", "fiscal_year", "period_name",
        ((c("r_roe") + c("r_roce") + c("r_margin")) / 3).alias("profitability"),
        ((c("r_rev_growth") + c("r_profit_growth")) / 2).alias("growth"),
        ((c("r_coverage") + (F.lit(1.0) - c("r_leverage"))) / 2).alias("debt_stability"),
        c("r_cash").alias("cash_flow"),
        ((c("r_payout") + c("r_yield")) / 2).alias("dividend"),
        F.least(F.greatest(c("trend_score_raw"), F.lit(0.0)), F.lit(1.0)).alias("trend"),
    )


def label_for(score: Column) -> Column:
    expr = None
    for cut, name in LABEL_CUTS:
        expr = F.when(score >= cut, F.lit(name)) if expr is None else expr.when(score >= cut, F.lit(name))
    return expr.otherwise(F.lit(LOWEST_LABEL))


def health_scores(pillars: DataFrame, weights: dict[str, float] = PILLAR_WEIGHTS) -> DataFrame:
    """Weighted pillar sum scaled over every company-period, with its label.

    The weighted sums are checkpointed once: the global minimum and maximum are
    fitted from the stored rows in one aggregate and applied as literals, so the
    panel and the rank windows are computed once however the scores are used.
    """
    raw = None
    for name, wgt in weights.items():
        term = F.lit(wgt) * F.col(name)
        raw = term if raw is None else raw + term
    staged = pillars.withColumn("raw_score", raw).checkpoint(eager=True)
    st = fit_stats(staged, {"lo": F.min("raw_score"), "hi": F.max("raw_score")})
    scored = staged.withColumn("score", scaled(F.col("raw_score"), st["lo"], st["hi"]))
    return scored.select(
        "symbol", "sector_name", "fiscal_year", "period_name", "raw_score", "score",
        F.round(F.col("score"), 4).cast(DecimalType(5, 4)).alias("score_4dp"),
        label_for(F.col("score")).alias("label"),
    )


# Insight rules: (type, rule code, condition). Comparisons are strict.
def insight_rules() -> list[tuple[str, str, Column]]:
    c = F.col
    return [
        ("PROS", "high_roce", c("roce_pct") > 20),
        ("PROS", "low_debt", c("debt_to_equity") < 0.5),
        ("PROS", "cash_conversion", c("cash_to_profit") > 1),
        ("PROS", "high_yield", c("dividend_yield") > 3),
        ("CONS", "high_debt", c("debt_to_equity") > 2),
        ("CONS", "thin_margin", c("net_margin") < 0.05),
        ("CONS", "weak_coverage", c("interest_coverage_ratio") < 2),
        ("CONS", "revenue_decline", c("rev_growth") < -0.1),
    ]


def health_insights(features: DataFrame) -> DataFrame:
    """One row per company-period and rule that holds (a generator, no join)."""
    hits = F.array_compact(F.array(*[
        F.when(cond, F.struct(F.lit(t).alias("type"), F.lit(r).alias("rule")))
        for t, r, cond in insight_rules()
    ]))
    return (features.select("symbol", "fiscal_year", "period_name", F.explode(hits).alias("_i"))
            .select("symbol", "fiscal_year", "period_name", "_i.type", "_i.rule"))


def label_order(label: Column) -> Column:
    m = F.create_map(*[x for k, v in LABEL_ORDER.items() for x in (F.lit(k), F.lit(v))])
    return F.try_element_at(m, label).cast("int")
