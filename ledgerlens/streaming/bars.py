"""Price bars per symbol and minute from the tick stream, corrected whenever a tick comes late.

A bar keeps what later ticks need to correct it: its first and last tick and the ids of
all its ticks. Merging is the same for any order of ticks and any number of copies, so a
micro-batch that is run again after a stop changes nothing. Bars lie in one folder per
day, and a batch rewrites only the days that it has ticks of.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TICK = "struct<event_ts: timestamp_ntz, tick_id: bigint, price: double>"
STORED = f"symbol string, bar_start timestamp_ntz, first {TICK}, last {TICK}, low double, high double, tick_ids array<bigint>, day date"
BAR_COLUMNS = ["symbol", "bar_start", "open", "high", "low", "close", "ticks"]


def partial_bars(ticks: DataFrame) -> DataFrame:
    """The bars of some ticks. A tick counts if it has a price that is a number other than 0."""
    tick = F.struct("event_ts", "tick_id", "price")
    valid = ticks.where(F.col("price").isNotNull() & ~F.isnan("price") & (F.col("price") != 0))
    return (valid.groupBy("symbol", F.window("event_ts", "1 minute").alias("minute"))
            .agg(F.min(tick).alias("first"), F.max(tick).alias("last"), F.min("price").alias("low"), F.max("price").alias("high"),
                 F.collect_set("tick_id").alias("tick_ids"))
            .withColumn("bar_start", F.col("minute.start")).withColumn("day", F.to_date("bar_start")).drop("minute"))


def stored_bars(spark: SparkSession, path: str) -> DataFrame:
    try:
        return spark.read.schema(STORED).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], STORED)


def merge_ticks(ticks: DataFrame, path: str) -> None:
    """Adds ticks to the bars stored under ``path``."""
    new = partial_bars(ticks).checkpoint(eager=True)
    days = [r["day"] for r in new.select("day").distinct().collect()]
    if not days:
        return
    both = stored_bars(ticks.sparkSession, path).where(F.col("day").isin(days)).unionByName(new)
    merged = both.groupBy("symbol", "bar_start", "day").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.min("low").alias("low"), F.max("high").alias("high"),
        F.array_distinct(F.flatten(F.collect_list("tick_ids"))).alias("tick_ids"))
    merged = merged.checkpoint(eager=True)  # the days it reads are the ones replaced
    (merged.repartitionByRange("day", "symbol", "bar_start").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(path))


def price_bars(ticks: DataFrame, path: str, checkpoint: str) -> DataFrame:
    """Reads a stream of ticks to its end, from where it stopped last time, and returns all bars."""
    query = (ticks.writeStream.option("checkpointLocation", checkpoint)
             .foreachBatch(lambda batch, _: merge_ticks(batch, path)).trigger(availableNow=True).start())
    query.awaitTermination()
    return stored_bars(ticks.sparkSession, path).select(
        "symbol", "bar_start", F.col("first.price").alias("open"), "high", "low", F.col("last.price").alias("close"),
        F.size("tick_ids").cast("long").alias("ticks")).select(*BAR_COLUMNS)
