"""Shared building blocks of the jobs: loading raw tables and the optional quote feed."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans.panel import Panel
from ..plans.warehouse import WarehouseLoad
from ..sources.raw import STATEMENT_TABLES, read_raw

ALL_STATEMENTS = ("companies",) + STATEMENT_TABLES


def load(spark: SparkSession, source_dir: str, tables: tuple[str, ...] = ALL_STATEMENTS) -> WarehouseLoad:
    return WarehouseLoad.from_dir(spark, source_dir, tables)


def quotes_or_none(spark: SparkSession, source_dir: str) -> DataFrame | None:
    """The quote feed, or None if the folder holds none; any other problem with it is an error."""
    try:
        return read_raw(spark, source_dir, "quotes")
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def panel_of(loaded: WarehouseLoad, quotes: DataFrame) -> Panel:
    """The panel of one load.

    What it uses more than once is stored first: the companies, which every statement is
    checked against, and the profit-and-loss fact, which the market snapshot needs too.
    """
    loaded.company_dimension = loaded.company_dimension.checkpoint(eager=True)
    loaded.profit_loss = loaded.profit_loss.checkpoint(eager=True)
    return Panel(loaded, quotes)


def panel(spark: SparkSession, source_dir: str) -> Panel:
    return panel_of(load(spark, source_dir), read_raw(spark, source_dir, "quotes"))


def file_date(col: str = "source_file"):
    """The arrival date in an export's file name (``table/YYYY-MM-DD/name.csv``)."""
    return F.try_to_date(F.regexp_extract(F.col(col), r"/([0-9]{4}-[0-9]{2}-[0-9]{2})/", 1), "yyyy-MM-dd")


def split_by_arrival(spark: SparkSession, source_dir: str, cutoff: str,
                     tables: tuple[str, ...] = ALL_STATEMENTS) -> tuple[WarehouseLoad, dict[str, DataFrame]]:
    """A load of the files that arrived before ``cutoff`` and the raw rows of later files.

    Company master rows are taken whole on both sides; only statements split. A file
    without a date in its name belongs to neither side, so it stops the job.
    """
    undated = F.raise_error(F.concat(F.lit("no arrival date in the file name "), F.coalesce("source_file", F.lit("NULL"))))
    early, late = {}, {}
    for t in tables:
        raw = read_raw(spark, source_dir, t)
        if t == "companies":
            early[t] = late[t] = raw
            continue
        d = F.coalesce(file_date(), undated.cast("date"))
        early[t] = raw.where(d < F.lit(cutoff).cast("date"))
        late[t] = raw.where(d >= F.lit(cutoff).cast("date"))
    return WarehouseLoad(early), late
