"""The global quartile health model: six ratios, winsorized, scaled, weighted and cut at quartiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.cleaning import period_order
from ..functions.ratios import safe_ratio
from ..operators.stats import quantiles, winsorize_and_scale
from ..plans.warehouse import KEY
from .common import load

RATIOS = ["net_profit_margin", "return_on_assets", "revenue_growth", "debt_to_equity", "equity_ratio",
          "cash_conversion_ratio"]

# Weights of the quartile model's overall score.
SCORE_WEIGHTS = {"profitability": 0.40, "growth": 0.25, "leverage": 0.15, "cash": 0.20}


def ratio_features(l_) -> DataFrame:
    pl = l_.profit_loss.select(*KEY, "revenue", "net_profit")
    bs = l_.balance_sheet.select(*KEY, "equity_capital", "reserves", "borrowings", "total_assets")
    cf = l_.cash_flow.select(*KEY, "operating_cash_flow")
    j = pl.join(bs, KEY).join(cf, KEY)
    eq = F.col("equity_capital") + F.col("reserves")
    w = Window.partitionBy("symbol").orderBy(*period_order())
    rev = F.col("revenue").cast("double")
    prev = F.lag(rev).over(w)
    return j.select(
        *KEY,
        safe_ratio(F.col("net_profit"), F.col("revenue")).alias("net_profit_margin"),
        safe_ratio(F.col("net_profit"), F.col("total_assets")).alias("return_on_assets"),
        F.when(prev.isNull() | (prev == 0), F.lit(0.0)).otherwise(rev / prev - 1).alias("revenue_growth"),
        safe_ratio(F.col("borrowings"), eq).alias("debt_to_equity"),
        safe_ratio(eq, F.col("total_assets")).alias("equity_ratio"),
        safe_ratio(F.col("operating_cash_flow"), F.col("net_profit")).alias("cash_conversion_ratio"),
    )


def scale_ratios(features: DataFrame) -> DataFrame:
    """Winsorize at the 1st and 99th percentiles, min-max scale, invert leverage."""
    scaled = winsorize_and_scale(features.select(*KEY, *RATIOS), RATIOS, 0.01, 0.99)
    return scaled.withColumn("debt_to_equity", F.lit(1.0) - F.col("debt_to_equity"))


def score_and_label(scaled: DataFrame) -> DataFrame:
    c = F.col
    wgt = SCORE_WEIGHTS
    overall = (F.lit(wgt["profitability"]) * (c("net_profit_margin") + c("return_on_assets")) / 2
               + F.lit(wgt["growth"]) * c("revenue_growth")
               + F.lit(wgt["leverage"]) * (c("debt_to_equity") + c("equity_ratio")) / 2
               + F.lit(wgt["cash"]) * c("cash_conversion_ratio"))
    s = scaled.select(*KEY, overall.alias("overall_score")).checkpoint(eager=True)
    q1, q2, q3 = (F.lit(q).cast("double") for q in quantiles(s, ["overall_score"], [0.25, 0.5, 0.75])["overall_score"])
    o = c("overall_score")
    label = (F.when(o >= q3, F.lit("EXCELLENT")).when(o >= q2, F.lit("GOOD")).when(o >= q1, F.lit("AVERAGE"))
             .otherwise(F.lit("WEAK")))
    return s.withColumn("label", label)


def quartile_ratio_features(spark: SparkSession, source_dir: str) -> DataFrame:
    return ratio_features(load(spark, source_dir))


def scaled_ratio_features(spark: SparkSession, source_dir: str) -> DataFrame:
    return scale_ratios(ratio_features(load(spark, source_dir)))


def quartile_health_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    return score_and_label(scale_ratios(ratio_features(load(spark, source_dir))))


def quartile_health_model(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Ratios, overall score and label per company-period, written as the scored table."""
    from .load import store_for

    feats = ratio_features(load(spark, source_dir)).checkpoint(eager=True)
    scored = score_and_label(scale_ratios(feats))
    out = feats.join(scored, KEY).select(*KEY, *RATIOS, "overall_score", "label")
    return store_for(spark, source_dir, warehouse_dir).replace(out, "quartile_health_scores")
