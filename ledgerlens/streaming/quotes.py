"""Quote board: the freshest valid price per company and index, as a stream.

The tick stream is reduced to one state row per quote symbol (the newest valid
tick inside the freshness window) by a streaming aggregate in complete mode.
Each micro-batch writes the whole state as a new version of a stored table,
so a restart from the checkpoint neither loses nor double-counts ticks, and a
repeated tick cannot change a maximum. Fallbacks (last close, then a default)
are a batch join against that small state table.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.store import TableStore

COMPANY_SUFFIX = ".NS"
BOARD_COLUMNS = ["symbol", "quote_symbol", "price", "change", "change_pct", "market_cap", "currency", "source",
                 "is_fallback"]


def fresh_ticks(ticks: DataFrame, as_of: _dt.datetime, ttl_seconds: int = 300) -> DataFrame:
    """Ticks usable at ``as_of``: received and stamped by then, inside the TTL, with a real price."""
    t = F.lit(as_of).cast("timestamp_ntz")
    start = F.lit(as_of - _dt.timedelta(seconds=ttl_seconds)).cast("timestamp_ntz")
    return ticks.where(
        (F.col("received_ts") <= t) & (F.col("event_ts") <= t) & (F.col("event_ts") > start)
        & F.col("price").isNotNull() & (F.col("price") != 0))


def newest_tick_state(ticks: DataFrame) -> DataFrame:
    """One row per quote symbol: the newest tick by (event_ts, tick_id)."""
    return ticks.groupBy("symbol").agg(F.max_by(
        F.struct("price", "change", "change_pct", "market_cap", "tick_id"),
        F.struct("event_ts", "tick_id")).alias("t")).select(
        F.col("symbol").alias("quote_symbol"), "t.price", "t.change", "t.change_pct", "t.market_cap")


def run_tick_stream(ticks_stream: DataFrame, store: TableStore, checkpoint: str, as_of: _dt.datetime,
                    ttl_seconds: int = 300, table: str = "quote_state") -> DataFrame:
    """Drive the stream to the end of the available input; returns the stored state."""
    state = newest_tick_state(fresh_ticks(ticks_stream, as_of, ttl_seconds))

    def commit(batch: DataFrame, epoch: int) -> None:
        store.write(batch, table)

    q = (state.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
         .foreachBatch(commit).trigger(availableNow=True).start())
    q.awaitTermination()
    if store.exists(table):
        return store.read(table)
    return store.spark.createDataFrame([], "quote_symbol string, price double, change double, "
                                           "change_pct double, market_cap bigint")


def last_closes(closes: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """Latest non-null close per symbol strictly before the day of ``as_of``."""
    day = F.lit(as_of.date()).cast("date")
    return (closes.where(F.col("close").isNotNull() & (F.col("trade_date") < day))
            .groupBy("symbol").agg(F.max_by("close", "trade_date").alias("close"))
            .withColumnRenamed("symbol", "quote_symbol"))


def quote_board(companies: DataFrame, indices: DataFrame, state: DataFrame, closes: DataFrame,
                as_of: _dt.datetime) -> DataFrame:
    """Tick price, else last close, else the index's fallback or zeros, per company and index."""
    wanted = companies.select("symbol", F.concat("symbol", F.lit(COMPANY_SUFFIX)).alias("quote_symbol"),
                              F.lit(False).alias("_index"), *[F.lit(None).cast("double").alias(c) for c in
                                                             ("fallback_price", "fallback_change",
                                                              "fallback_change_pct")]).unionByName(
        indices.select(F.col("index_symbol").alias("symbol"), F.col("index_symbol").alias("quote_symbol"),
                       F.lit(True).alias("_index"), "fallback_price", "fallback_change", "fallback_change_pct"))
    j = wanted.join(state, "quote_symbol", "left").join(last_closes(closes, as_of), "quote_symbol", "left")
    has_tick = F.col("price").isNotNull()
    has_close = F.col("close").isNotNull()
    source = F.when(has_tick, F.lit("tick")).when(has_close, F.lit("close")).otherwise(F.lit("default"))

    def pick(tick_col, close_val, index_default):
        return (F.when(has_tick, F.col(tick_col)).when(has_close, close_val)
                .when(F.col("_index"), index_default).otherwise(F.lit(0.0)))

    return j.select(
        "symbol", "quote_symbol",
        pick("price", F.col("close"), F.col("fallback_price")).alias("price"),
        pick("change", F.lit(0.0), F.col("fallback_change")).alias("change"),
        pick("change_pct", F.lit(0.0), F.col("fallback_change_pct")).alias("change_pct"),
        F.when(has_tick, F.col("market_cap")).cast("long").alias("market_cap"),
        F.lit("INR").alias("currency"),
        source.alias("source"),
        (~has_tick).alias("is_fallback"),
    )
