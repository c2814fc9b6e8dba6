"""Manifests against a plain tree over the same rows."""

from __future__ import annotations

import collections
import hashlib

import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import merkle


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def field(value) -> str:
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def plain_tree(nodes: list[str], arity: int) -> tuple[str, list[list[tuple[str, str]]]]:
    paths: list[list[tuple[str, str]]] = [[] for _ in nodes]
    at = list(range(len(nodes)))
    while len(nodes) > 1:
        for i, p in enumerate(at):
            run = nodes[p - p % arity:p - p % arity + arity]
            paths[i].append(("".join(run[:p % arity]), "".join(run[p % arity + 1:])))
            at[i] = p // arity
        nodes = [sha(*nodes[i:i + arity]) for i in range(0, len(nodes), arity)]
    return nodes[0], paths


SCHEMA = "id long, source string, path string, size long, text string"


@pytest.mark.parametrize("arity", [2, 3])
def test_manifest_equals_a_plain_tree(spark, arity):
    rows = [(i, "s" * (i % 3 + 1), "x", 0, f"text {i}") for i in range(100)]
    rows += [(1, None, None, None, None), (None, None, "x", 1, ""), (None, None, "x", 1, ""), (5, "", "x", 1, "é"), (6, "Ω", "x", 1, "a\nb"), (7, "Z", "x", 1, "")]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5, "text")
    leaves = docs.select("id", "source", merkle.row_digest(F.col("id"), F.col("source"), F.col("text")).alias("leaf"), F.col("size").alias("root_size"))
    got = merkle.manifest(leaves, "leaf", "source", "id", arity).withColumn("back", merkle.folded(F.col("leaf"), F.col("path"))).withColumn(
        "proof", merkle.siblings_digest(F.col("path"))).collect()
    groups = collections.defaultdict(list)
    for i, source, _, _, text in rows:
        groups[source].append((i is not None, i or 0, sha(field(i), field(source), field(text))))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = [plain_tree([leaf for *_, leaf in sorted(groups[s])], arity) for s in names]
    root, tops = plain_tree([r for r, _ in trees], arity)
    want = collections.Counter()
    for name, (subroot, paths), top in zip(names, trees, tops, strict=True):
        for (known, i, leaf), path in zip(sorted(groups[name]), paths, strict=True):
            want[i if known else None, name, leaf, subroot, root, root, sha(*[a + b for a, b in path + top])] += 1
    assert collections.Counter((r.id, r.source, r.leaf, r.subroot, r.root, r.back, r.proof) for r in got) == want


def test_a_changed_row_leads_elsewhere(spark):
    leaves = spark.createDataFrame([(i, "a", sha(str(i)), sha(str(i + (i == 4)))) for i in range(9)], "id long, source string, leaf string, received string")
    got = merkle.manifest(leaves, "leaf", "source", "id").where(merkle.folded(F.col("received"), F.col("path")) != F.col("root"))
    assert [r.id for r in got.collect()] == [4]


def test_single_row_and_empty_table(spark):
    one = spark.createDataFrame([(1, None, "ab")], "id long, source string, leaf string")
    assert [(r.subroot, r.root, r.path) for r in merkle.manifest(one, "leaf", "source", "id").collect()] == [("ab", "ab", [])]
    assert merkle.manifest(one.where("id > 1"), "leaf", "source", "id").count() == 0
