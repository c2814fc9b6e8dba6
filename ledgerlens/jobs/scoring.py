"""Health-scoring jobs: features, pillars, scores, insights and the stored scoring run."""

from __future__ import annotations

import datetime as _dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.cleaning import period_order
from ..operators.paging import page
from ..plans import scoring as S
from ..plans.panel import Panel
from ..plans.warehouse import KEY
from ..sources.store import TableStore
from .common import panel

log = logging.getLogger(__name__)

SCORE_COLUMNS = ["symbol", "sector_name", "fiscal_year", "period_name", "raw_score", "score", "score_4dp", "label"]


def features_of(p: Panel) -> DataFrame:
    return S.health_features(p.panel)


def scores_of(features: DataFrame) -> DataFrame:
    return S.health_scores(S.pillar_scores(features))


def health_features(spark: SparkSession, source_dir: str) -> DataFrame:
    return features_of(panel(spark, source_dir))


def pillar_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    return S.pillar_scores(health_features(spark, source_dir))


def health_score_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weighted, globally scaled health score and label of every company-period."""
    return scores_of(health_features(spark, source_dir))


def health_insights(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Pros and cons of every company-period; they replace the stored insights."""
    from .load import store_for

    return store_for(spark, source_dir, warehouse_dir).replace(S.health_insights(health_features(spark, source_dir)), "fact_insights")


def run_scoring(p: Panel, store: TableStore, as_of: _dt.datetime) -> DataFrame:
    """Score every company-period, store scores and insights, and return the scores of this run.

    Scores are merged into the stored ones by company and period: what this run
    doesn't score stays as it was.

    The features are checkpointed into the shared folder once so the score and
    the insights do not each recompute the panel. Any failure propagates: the
    stored tables are only switched after each write commits.
    """
    feats = features_of(p).checkpoint(eager=True)
    scores = scores_of(feats)
    labels = store.spark.createDataFrame(
        [(i, name) for name, i in S.LABEL_ORDER.items()], "health_id int, label_name string")
    if store.exists("dim_health_label"):
        have = store.read("dim_health_label")
        missing = labels.join(have.select("label_name"), "label_name", "left_anti")
        labels = have.unionByName(missing.select("health_id", "label_name"))
    stored_labels = store.replace(labels, "dim_health_label")
    stored = scores.join(stored_labels.withColumnRenamed("label_name", "label"), "label", "left").withColumn(
        "prediction_date", F.lit(as_of).cast("timestamp_ntz"))
    merged = stored.select(*SCORE_COLUMNS, "health_id", "prediction_date")
    if store.exists("fact_ml_scores"):
        merged = merged.unionByName(store.read("fact_ml_scores").join(feats.select(*KEY), KEY, "left_anti"))
    out = store.replace(merged, "fact_ml_scores").join(feats.select(*KEY), KEY, "left_semi")
    store.replace(S.health_insights(feats), "fact_insights")
    log.info("stored scores and insights")
    return out


def health_scoring_run(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None,
                       as_of: _dt.datetime = _dt.datetime(2026, 4, 1)) -> DataFrame:
    """Scheduled scoring: stores scores (prediction_date = as_of) and insights; returns the scores."""
    from .load import store_for

    out = run_scoring(panel(spark, source_dir), store_for(spark, source_dir, warehouse_dir), as_of)
    return out.select(*SCORE_COLUMNS)


def health_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Company-periods per label in the latest scored fiscal year, in label order."""
    sc = health_score_labels(spark, source_dir)
    latest = sc.select(F.max("fiscal_year")).scalar()
    return (sc.where(F.col("fiscal_year") == latest).groupBy("label", "fiscal_year")
            .agg(F.count(F.lit(1)).cast("long").alias("rows"))
            .select(S.label_order(F.col("label")).alias("label_order"), "label",
                    F.col("fiscal_year").cast("int"), "rows")
            .orderBy("label_order"))


def top_performers(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    from ..operators.ranking import top_k

    sc = health_score_labels(spark, source_dir)
    means = sc.groupBy("symbol").agg(F.avg("score").alias("avg_score"),
                                     F.count(F.lit(1)).cast("long").alias("periods"))
    return top_k(means, [F.col("avg_score").desc(), F.col("symbol").asc()], k).select(
        "rank", "symbol", "avg_score", "periods")


def health_leaderboard(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    from ..operators.ranking import top_k

    sc = health_score_labels(spark, source_dir)
    latest = sc.select(F.max("fiscal_year")).scalar()
    cur = sc.where(F.col("fiscal_year") == latest)
    return top_k(cur, [F.col("score").desc(), F.col("symbol").asc(), F.col("period_name").asc()], k).select(
        "rank", "symbol", "fiscal_year", "period_name", "score", "label")


def score_history(spark: SparkSession, source_dir: str, symbols: list[str] | None = None) -> DataFrame:
    """Score and label history of the requested companies, or of all; scores are computed over everything first."""
    sc = requested(health_score_labels(spark, source_dir), symbols)
    return (sc.select("symbol", "fiscal_year", "period_name", F.col("fiscal_year").alias("sort_order"),
                      "score", "label")
            .orderBy(F.col("symbol"), *period_order()))


def requested(rows: DataFrame, symbols: list[str] | None) -> DataFrame:
    """The rows of the given companies, whatever the case and outer spaces of the symbols; None means all."""
    return rows if symbols is None else rows.where(F.col("symbol").isin([s.strip().upper() for s in symbols]))


def score_listing_page(spark: SparkSession, source_dir: str, number: int = 1, size: int = 20) -> DataFrame:
    sc = health_score_labels(spark, source_dir)
    return page(sc, [F.col("symbol"), *period_order()], number, size).select(
        "position", "symbol", "sector_name", "fiscal_year", "period_name", "score_4dp", "label")


def score_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per sector: mean score at the newest prediction, common label or Unrated, confidence band."""
    sc = health_score_labels(spark, source_dir)
    g = sc.groupBy("sector_name").agg(
        F.avg("score").alias("avg_score"), F.min("label").alias("_lo"), F.max("label").alias("_hi"))
    return g.select(
        "sector_name", "avg_score",
        F.when(F.col("_lo") == F.col("_hi"), F.col("_lo")).otherwise(F.lit("Unrated")).alias("status_label"),
        F.when(F.col("avg_score") >= 0.8, F.lit("high")).when(F.col("avg_score") >= 0.6, F.lit("medium"))
        .otherwise(F.lit("low")).alias("confidence"),
    )
