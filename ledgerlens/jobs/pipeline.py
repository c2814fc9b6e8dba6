"""The nightly chain in one application: full load, pros and cons, scoring, margin anomalies.

Each stage reads the tables the previous stage stored, so a failed stage stops
the chain with every earlier stage committed. The same raw input and ``as_of``
reproduce the same stored rows.
"""

from __future__ import annotations

import datetime as _dt
import logging

from pyspark.sql import DataFrame, SparkSession

from ..plans.panel import Panel
from ..sources.raw import read_raw
from .common import load
from .load import PinnedLoad, StoredFacts, pros_cons_points, store_for, write_warehouse
from .models import margin_anomalies
from .scoring import SCORE_COLUMNS, run_scoring

log = logging.getLogger(__name__)


def nightly_maintenance(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None,
                        as_of: _dt.datetime = _dt.datetime(2026, 4, 1)) -> DataFrame:
    store = store_for(spark, source_dir, warehouse_dir)
    quotes = read_raw(spark, source_dir, "quotes")
    base = load(spark, source_dir)
    stored = write_warehouse(base, store, quotes)
    log.info("load: %d profit-and-loss facts", stored["fact_profit_loss"].count())

    facts = StoredFacts(PinnedLoad(base, stored["dim_company"]), stored)
    points = store.replace(pros_cons_points(read_raw(spark, source_dir, "prosandcons"), stored["dim_company"]),
                           "fact_pros_cons")
    log.info("pros and cons: %d points", points.count())

    scores = run_scoring(Panel(facts, quotes), store, as_of)
    log.info("scoring: %d company-periods", scores.count())

    flagged = store.replace(margin_anomalies(stored["fact_profit_loss"]), "margin_anomalies")
    log.info("margin anomalies: %d flagged", flagged.count())
    return scores.select(*SCORE_COLUMNS)
