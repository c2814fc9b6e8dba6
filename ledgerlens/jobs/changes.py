"""Change jobs: restatement merges, extending the period dimension, bulk change sets."""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.cleaning import fiscal_year_first4, standardize_period
from ..plans.panel import Panel
from ..plans.warehouse import (
    KEY, PROFIT_LOSS_COLUMNS, SPECS, WarehouseLoad, company_key, margin_pct, number_periods, profit_loss_fact,
)
from ..sources.raw import read_raw
from ..sources.store import TableStore
from .common import load, split_by_arrival
from .load import PinnedLoad, StoredFacts, by_year, store_for, write_warehouse
from .scoring import run_scoring

SCORED_AT = _dt.datetime(2026, 4, 1)
# Files that arrive on or after this day are the late deliveries.
LATE_FILES_FROM = "2026-03-01"
STORED_PL = [c for c in PROFIT_LOSS_COLUMNS if c not in KEY]


def _same(a: Column, b: Column) -> Column:
    return a.eqNullSafe(b)


def merge_restatements(target: DataFrame, source: DataFrame, columns: list[str],
                       compared: list[str] | None = None) -> DataFrame:
    """Full merge on the key: source values win; each key reports how it changed in the ``compared`` columns.

    Not a ``coalesce``: a value that became missing in the source overwrites
    the stored one. One full outer join on the key; both sides are already
    hash-partitioned by it, so the join adds no shuffle beyond the two facts.
    """
    t = target.select(*KEY, *[F.col(c).alias(f"t_{c}") for c in columns], F.lit(True).alias("_t"))
    s = source.select(*KEY, *[F.col(c).alias(f"s_{c}") for c in columns], F.lit(True).alias("_s"))
    j = t.join(s, KEY, "full")
    in_t, in_s = F.col("_t").isNotNull(), F.col("_s").isNotNull()
    equal = reduce(lambda a, b: a & b, [_same(F.col(f"t_{c}"), F.col(f"s_{c}")) for c in compared or columns])
    change = (F.when(in_t & ~in_s, F.lit("kept")).when(~in_t & in_s, F.lit("inserted"))
              .when(equal, F.lit("unchanged")).otherwise(F.lit("updated")))
    return j.select(*KEY, *[F.when(in_s, F.col(f"s_{c}")).otherwise(F.col(f"t_{c}")).alias(c) for c in columns],
                    change.alias("change"))


def upsert_profit_loss(store: TableStore, source: DataFrame) -> DataFrame:
    """Merge ``source`` into the stored profit-and-loss fact, which becomes its next version.

    The merge is written before the fact is switched to it, so a failure leaves
    the fact as it was. Returns all rows with how they changed.
    """
    target = store.read("fact_profit_loss")
    columns = [c for c in target.columns if c not in KEY]
    merged = store.replace(merge_restatements(target, source, columns, STORED_PL), "profit_loss_changes")
    store.replace(by_year(merged.select(*target.columns)), "fact_profit_loss", partition_by=["fiscal_year"])
    return merged


def restatement_upsert(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None,
                       cutoff: str = LATE_FILES_FROM) -> DataFrame:
    """Load the fact from the files before ``cutoff``, then merge the late files into the stored fact.

    The job has a warehouse of its own unless one is named.
    """
    early, late_raw = split_by_arrival(spark, source_dir, cutoff, ("companies", "profitandloss"))
    late = WarehouseLoad(late_raw)
    late.__dict__["company_dimension"] = early.company_dimension
    source = profit_loss_fact(late.winners("profitandloss"))
    store = store_for(spark, source_dir, warehouse_dir or f"{store_for(spark, source_dir, None).root}/restatements")
    store.replace(by_year(early.profit_loss), "fact_profit_loss", partition_by=["fiscal_year"])
    return upsert_profit_loss(store, source).select(*PROFIT_LOSS_COLUMNS, "change")


def period_dimension_extend(spark: SparkSession, source_dir: str, cutoff: str = LATE_FILES_FROM) -> DataFrame:
    """Existing periods keep their ids; periods first seen in late files are numbered after them."""
    early, late_raw = split_by_arrival(spark, source_dir, cutoff)
    existing = early.period_dimension
    late = WarehouseLoad(late_raw)
    late.__dict__["company_dimension"] = early.company_dimension
    pairs = reduce(lambda a, b: a.unionByName(b), [
        late.reasoned(t).where(F.size("reasons") == 0).select("fiscal_year", "period_name") for t in SPECS])
    new = pairs.distinct().join(existing.select("fiscal_year", "period_name"), ["fiscal_year", "period_name"],
                                "left_anti")
    top = existing.select(F.coalesce(F.max("year_id"), F.lit(0))).scalar()
    added = number_periods(new, top).withColumn("is_new", F.lit(True))
    return existing.withColumn("is_new", F.lit(False)).unionByName(added)


def last_requests(requests: DataFrame, entity: str, *more: str) -> DataFrame:
    """The newest change request for each thing of one kind; ``created`` tells whether any request creates it.

    Names, symbols and labels match whatever their case and outer spaces, and periods however they are written.
    """
    requests = requests.withColumn("period_name", standardize_period(F.col("year")))
    own = requests.where(F.lower("entity") == entity).select(
        F.upper(F.trim("key")).alias("id"), *more, F.lower("op").alias("op"), "change_id",
        *[c for c in ("name", "sector_name", "industry", "revenue", "net_profit")])
    fields = F.struct("op", "name", "sector_name", "industry", "revenue", "net_profit")
    return (own.where("id <> ''").groupBy("id", *more)
            .agg(F.max_by(fields, "change_id").alias("last"), F.bool_or(F.col("op") == "create").alias("created"))
            .select("id", *more, "last.*", "created"))


def changed_sectors(sectors: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The new sector dimension, and the old names with the new ones (null for deleted sectors).

    A rename to a name in use, or to none, is refused. New sectors are numbered after the old.
    """
    used = sectors.select(F.upper("sector_name").alias("wanted")).withColumn("used", F.lit(True))
    old = (sectors.withColumn("id", F.upper("sector_name")).join(changes.select("id", "op", "name"), "id", "left")
           .withColumn("wanted", F.when(F.col("op") == "update", F.upper(F.trim("name")))).join(used, "wanted", "left"))
    first = F.min("sector_id").over(Window.partitionBy("wanted"))  # two renames to one name: the older sector gets it
    renamed = F.col("wanted").isNotNull() & (F.col("wanted") != "") & F.col("used").isNull() & (F.col("sector_id") == first)
    names = old.select("sector_id", F.col("sector_name").alias("old_name"), F.when(F.col("op") == "delete", F.lit(None)).otherwise(
        F.when(renamed, F.trim("name")).otherwise(F.col("sector_name"))).alias("new_name"))
    fresh = (changes.where("created AND op <> 'delete'").select("id", F.coalesce("name", F.initcap("id")).alias("sector_name"))
             .join(names.select(F.upper("old_name").alias("id")), "id", "left_anti")
             .join(names.select(F.upper("new_name").alias("id")), "id", "left_anti"))
    top = sectors.select(F.coalesce(F.max("sector_id"), F.lit(0))).scalar()
    fresh = fresh.select((F.row_number().over(Window.orderBy("id")) + top).cast("int").alias("sector_id"), "sector_name")
    kept = names.where("new_name IS NOT NULL").select("sector_id", F.col("new_name").alias("sector_name"))
    return kept.unionByName(fresh), names.select("old_name", "new_name")


def changed_companies(companies: DataFrame, changes: DataFrame, renamed: DataFrame, sectors: DataFrame) -> DataFrame:
    """The new company dimension. Companies of a deleted sector go; a null field clears the old value.

    A company must have a name: an update without one keeps the old name, a create without one is refused.
    A request may name a sector by its old name. A company whose request names a sector that
    ``sectors``, the new dimension, lacks has none.
    """
    named = (renamed.where("new_name IS NOT NULL").select(F.upper("old_name").alias("wanted"), "new_name", F.lit(1).alias("place"))
             .unionByName(sectors.select(F.upper("sector_name").alias("wanted"), F.col("sector_name").alias("new_name"), F.lit(0).alias("place")))
             .groupBy("wanted").agg(F.min_by("new_name", "place").alias("known_sector")))
    changes = (changes.withColumn("wanted", F.upper(F.trim("sector_name"))).join(named, "wanted", "left")
               .withColumn("sector_name", F.col("known_sector")))
    old = (companies.join(renamed, companies["sector_name"] == renamed["old_name"], "left")
           .where("old_name IS NULL OR new_name IS NOT NULL")
           .select(*[F.coalesce("new_name", "sector_name").alias(c) if c == "sector_name" else F.col(c) for c in companies.columns]))
    new = changes.select(F.col("id").alias("symbol"), "op", "created", F.col("name").alias("new_company_name"),
                         F.col("sector_name").alias("new_sector_name"), F.col("industry").alias("new_industry"))
    both = old.withColumn("known", F.lit(True)).join(new, "symbol", "full").where("op IS NULL OR op <> 'delete'").where(
        "known OR (created AND new_company_name IS NOT NULL)")

    def value(c: str) -> Column:
        if c == "company_name":
            return F.coalesce("new_company_name", c)
        if c == "company_key":
            return company_key(F.col("symbol"))
        return F.when(F.col("op").isNull(), F.col(c)).otherwise(F.col(f"new_{c}")) if c in ("sector_name", "industry") else F.col(c)

    return both.select(*[value(c).alias(c) for c in companies.columns])


def changed_profit_loss(fact: DataFrame, changes: DataFrame) -> DataFrame:
    """The fact with revenue and net profit set, lines deleted or created; derived margins follow, null amounts are 0."""
    periods = changes.withColumn("fiscal_year", fiscal_year_first4(F.col("period_name")).cast(fact.schema["fiscal_year"].dataType))
    new = periods.where("fiscal_year IS NOT NULL").select(
        F.col("id").alias("symbol"), "fiscal_year", "period_name", "op", "created",
        *[F.coalesce(c, F.lit(0)).alias(f"new_{c}") for c in ("revenue", "net_profit")])
    both = fact.withColumn("known", F.lit(True)).join(new, KEY, "full").where("(op IS NULL OR op <> 'delete') AND (known OR created)")
    set_ = both.withColumns({c: F.coalesce(f"new_{c}", c).cast(fact.schema[c].dataType) for c in ("revenue", "net_profit")})
    filled = set_.withColumns({c: F.when(F.col("known").isNull() & F.col(c).isNull(), F.lit(0)).otherwise(F.col(c)).cast(fact.schema[c].dataType)
                               for c in ("expenses", "operating_profit", "eps", "dividend_payout_pct", "interest")})
    margins = {"net_profit_margin_pct": "net_profit", "expense_ratio_pct": "expenses"}
    return filled.withColumns({m: F.when(F.col("op").isNull(), F.col(m)).otherwise(margin_pct(F.col(c), F.col("revenue")))
                               for m, c in margins.items()}).select(*fact.columns)


def apply_change_set(tables: dict[str, DataFrame], requests: DataFrame) -> dict[str, DataFrame]:
    """Apply a bulk set of change requests to warehouse tables and return the new tables.

    Of several requests for one thing the last counts. What doesn't exist is changed
    only if the set also creates it. A deleted sector takes its companies along, and a
    deleted company its facts and scores; scores of a deleted label lose their label id.
    Every step is a join against the requests, never a call per row.
    """
    out = dict(tables)
    out["dim_sector"], renamed = changed_sectors(tables["dim_sector"], last_requests(requests, "sector"))
    out["dim_company"] = changed_companies(tables["dim_company"], last_requests(requests, "company"), renamed, out["dim_sector"])
    out["fact_profit_loss"] = changed_profit_loss(tables["fact_profit_loss"], last_requests(requests, "profitandloss", "period_name"))
    for name in [n for n in tables if n.startswith("fact_")]:
        out[name] = out[name].join(out["dim_company"].select("symbol"), "symbol", "left_semi").select(*tables[name].columns)
    gone = last_requests(requests, "health_label").where("op = 'delete'").select(F.col("id").alias("gone"))
    out["dim_health_label"] = tables["dim_health_label"].join(gone, F.upper("label_name") == F.col("gone"), "left_anti")
    scores = out["fact_ml_scores"]
    out["fact_ml_scores"] = scores.join(gone, F.upper("label") == F.col("gone"), "left").withColumn(
        "health_id", F.when(F.col("gone").isNull(), F.col("health_id"))).select(*scores.columns)
    return out


def apply_change_requests(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Load and score a warehouse, apply all change requests to its stored tables, and count rows before and after.

    The job has a warehouse of its own unless one is named.
    """
    store = store_for(spark, source_dir, warehouse_dir or f"{store_for(spark, source_dir, None).root}/changed")
    quotes, base = read_raw(spark, source_dir, "quotes"), load(spark, source_dir)
    stored = write_warehouse(base, store, quotes)
    run_scoring(Panel(StoredFacts(PinnedLoad(base, stored["dim_company"]), stored), quotes), store, SCORED_AT)
    names = ("dim_sector", "dim_company", "fact_profit_loss", "fact_balance_sheet", "fact_cash_flow", "fact_ml_scores", "dim_health_label")
    before = {n: store.read(n) for n in names}
    after = apply_change_set(before, read_raw(spark, source_dir, "change_requests"))
    return change_summary(before, {n: store.replace(df, n) for n, df in after.items()})


def change_summary(before: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame:
    """Rows per table before and after a change set, as one union of per-table counts."""
    parts = []
    for side, tables in (("before", before), ("after", after)):
        for name, df in tables.items():
            parts.append(df.agg(F.count(F.lit(1)).cast("long").alias("n"))
                         .select(F.lit(name).alias("table_name"), F.lit(side).alias("side"), "n"))
    counts = reduce(lambda a, b: a.unionByName(b), parts)
    return counts.groupBy("table_name").agg(
        F.sum(F.when(F.col("side") == "before", F.col("n"))).cast("long").alias("rows_before"),
        F.sum(F.when(F.col("side") == "after", F.col("n"))).cast("long").alias("rows_after"),
    )
