"""Merkle manifests: one digest vouches for a whole table, and each row can be checked alone.

The rows of a group are leaves in a fixed order. Every few consecutive nodes become their
digest until one is left, and the groups' digests do the same among themselves. A row's
path holds the siblings that it was hashed with on the way up, so whoever has the root can
check a row without the others.

Each level is a table. The first node of each run finds its siblings by joins on computed
positions and emits the parent, so no task ever holds a group. Paths are put together from
the top down, where there are few nodes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import stored

STEP = "struct<before: string, after: string>"


def row_digest(*columns: Column) -> Column:
    """The leaf of a row: SHA-256 in lower-case hex over its fields.

    A field is the count of its UTF-8 bytes, a colon and the bytes, or ``-`` for null, so
    no two different rows give the same input.
    """
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf leads to along a path; it differs from the manifest's if the row was changed."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step.before, node, step.after), 256))


def siblings_digest(path: Column) -> Column:
    """One digest over all siblings on a path, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step.before, step.after)), ""), 256)


def numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows``, stored, with their ``position`` (from 0) in their ``tree`` and the tree's ``size``.

    Rows are dealt by range of tree and order, so a large tree spans many tasks. Each
    task's share of a tree is then moved up by the shares before it.
    """
    dealt = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    dealt = stored(dealt.withColumn("row", F.monotonically_increasing_id()).withColumn("task", F.shiftright("row", 33)), "leaves")
    tree = Window.partitionBy("tree")
    shares = dealt.groupBy("tree", "task").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    before = F.sum("n").over(tree.orderBy("task")) - F.col("n")
    shares = stored(shares.select("tree", "task", (before - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("size")), "shares")
    return dealt.join(shares, ["tree", "task"]).withColumn("position", F.col("row") + F.col("shift")).drop("row", "task", "shift")


def joined_runs(nodes: DataFrame, arity: int) -> DataFrame:
    """The runs of ``arity`` consecutive nodes of each tree: the first node of a run joins its siblings by their slots."""
    def at(slot: int) -> DataFrame:
        return nodes.where(F.col("position") % arity == slot)

    run = F.expr(f"position div {arity}").alias("run")
    out = at(0).select("tree", run, "size", F.col("node").alias("node_0"))
    for slot in range(1, arity):
        out = out.join(at(slot).select("tree", run, F.col("node").alias(f"node_{slot}")), ["tree", "run"], "left")
    return out.select("tree", "run", "size", F.array_compact(F.array(*[f"node_{slot}" for slot in range(arity)])).alias("nodes"))


def grow(leaves: DataFrame, arity: int) -> tuple[DataFrame, list[DataFrame]]:
    """The root of each tree (``tree``, ``node``) and the runs of each level, the leaves' first."""
    nodes, levels = leaves.select("tree", "position", "size", "node"), []
    roots = nodes.where("size = 1").select("tree", "node")
    largest = leaves.agg(F.max("size")).first()[0] or 0
    while largest > 1:
        levels.append(stored(joined_runs(nodes.where("size > 1"), arity), "level"))
        largest = -(-largest // arity)
        nodes = levels[-1].select("tree", F.col("run").alias("position"), F.expr(f"(size + {arity - 1}) div {arity}").alias("size"),
                                  F.sha2(F.array_join("nodes", ""), 256).alias("node"))
        roots = roots.unionByName(nodes.where("size = 1").select("tree", "node"))
    return roots, levels


def descend(nodes: DataFrame, runs: DataFrame, arity: int) -> DataFrame:
    """Gives ``nodes`` (``tree``, ``position``) the path of their run, with their own siblings in front."""
    slot = (F.col("position") % arity).cast("int")
    step = F.struct(F.array_join(F.slice("nodes", F.lit(1), slot), "").alias("before"),
                    F.array_join(F.slice("nodes", slot + 2, F.lit(arity)), "").alias("after"))
    found = nodes.withColumn("run", F.expr(f"position div {arity}")).join(runs, ["tree", "run"])
    return found.withColumn("path", F.concat(F.array(step), "path")).drop("run", "nodes")


def with_paths(leaves: DataFrame, levels: list[DataFrame], tops: DataFrame, arity: int) -> DataFrame:
    """``leaves`` with the columns of ``tops`` (one row per ``tree``) and the whole ``path``, which ends with that of ``tops``.

    Each level's paths are stored, so no plan spans more than two levels.
    """
    above = None
    for level in reversed(levels):
        last = level.where(F.col("size") <= arity).select("tree", "run", "nodes").join(tops, "tree")
        if above is not None:
            inner = level.where(F.col("size") > arity).select("tree", F.col("run").alias("position"), F.col("nodes").alias("own"))
            inner = descend(inner, above, arity).withColumnsRenamed({"position": "run", "own": "nodes"})
            last = last.unionByName(inner)
        above = stored(last, "paths")
    lone = leaves.where("size = 1").join(tops, "tree")
    return lone if above is None else lone.unionByName(descend(leaves.where("size > 1"), above, arity))


def manifest(rows: DataFrame, leaf_col: str, group_col: str, order_col: str, arity: int = 3) -> DataFrame:
    """``rows``, all columns kept, with the ``subroot`` of their group, the ``root`` and their ``path`` to it.

    ``leaf_col`` is the rows' digest. Groups are ordered by name, null first, and their rows
    by ``order_col``, null first; rows equal in it follow their digests, so repeated rows
    have a place too. An empty table gives no rows.
    """
    kept = F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("kept")
    name = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit("-"))
    leaves = numbered(rows.select(name.alias("tree"), F.col(order_col).alias("place"), F.col(leaf_col).alias("node"), kept), ["place", "node"])
    subroots, levels = grow(leaves, arity)
    groups = numbered(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("group"), "node"), ["group"])
    roots, top_levels = grow(groups, arity)
    whole = roots.select("tree", F.col("node").alias("root"), F.array().cast(f"array<{STEP}>").alias("path"))
    tops = with_paths(groups, top_levels, stored(whole, "root"), arity)
    tops = stored(tops.select(F.col("group").alias("tree"), F.col("node").alias("subroot"), "root", "path"), "subroots")
    return with_paths(leaves, levels, tops, arity).select("kept.*", "subroot", "root", "path")
