"""Column statistics: profiles, correlations, standardisation, clipping and scaling.

Global statistics are fitted with aggregates that give a few numbers per column:
every executor combines its partitions into partial buffers, only those numbers
reach the driver, and they are then applied as literals. This
keeps a chain of fitted steps (clip, then scale, then cut) from nesting each
earlier step's subqueries inside the later ones' plans.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .ranking import value_positions

QUARTILES = [0.25, 0.5, 0.75]
APPROX_ACCURACY = 10_000


def profile(df: DataFrame, cols: list[str], exact: bool = True) -> DataFrame:
    """Count, NULLs, mean, sample deviation, min, quartiles and max per column.

    Exact quartiles interpolate linearly at p x (n - 1), see ``quantiles``. The
    approximate form uses ``percentile_approx`` with a rank error below 1 / 10,000
    of n, which reads the rows once and shuffles only a sketch per partition.
    """
    if exact:
        df = df.select(*cols).checkpoint(eager=True)
        found = quantiles(df, cols, QUARTILES)
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        q = (F.array(*[_lit(v) for v in found[c]]) if exact
             else F.percentile_approx(x, QUARTILES, APPROX_ACCURACY))
        aggs += [
            F.count(x).alias(f"{c}__count"),
            F.sum(F.when(x.isNull(), 1).otherwise(0)).alias(f"{c}__nulls"),
            F.avg(x).alias(f"{c}__mean"),
            F.stddev_samp(x).alias(f"{c}__stddev"),
            F.min(x).alias(f"{c}__min"),
            q.alias(f"{c}__q"),
            F.max(x).alias(f"{c}__max"),
        ]
    wide = df.agg(*aggs)
    rows = [F.struct(
        F.lit(c).alias("column_name"),
        F.col(f"{c}__count").cast("long").alias("count"),
        F.coalesce(F.col(f"{c}__nulls"), F.lit(0)).cast("long").alias("nulls"),
        F.col(f"{c}__mean").alias("mean"),
        F.col(f"{c}__stddev").alias("stddev"),
        F.col(f"{c}__min").alias("min"),
        F.try_element_at(f"{c}__q", F.lit(1)).cast("double").alias("q1"),
        F.try_element_at(f"{c}__q", F.lit(2)).cast("double").alias("median"),
        F.try_element_at(f"{c}__q", F.lit(3)).cast("double").alias("q3"),
        F.col(f"{c}__max").alias("max"),
    ) for c in cols]
    return wide.select(F.explode(F.array(*rows)).alias("_r")).select("_r.*")


def correlation_matrix(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pairwise-complete sample Pearson correlation of every ordered pair of columns.

    Each unordered pair is aggregated once over the rows where both sides are
    present; NULL when fewer than two such rows or a side is constant there.
    A column with itself is exactly 1 unless constant.
    """
    aggs = []
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i:]]
    for a, b in pairs:
        both = F.col(a).isNotNull() & F.col(b).isNotNull()
        xa = F.when(both, F.col(a).cast("double"))
        xb = F.when(both, F.col(b).cast("double"))
        sa, sb = F.stddev_samp(xa), F.stddev_samp(xb)
        n = F.count(xa)
        r = F.when((n >= 2) & (sa > 0) & (sb > 0),
                   F.lit(1.0) if a == b else F.try_divide(F.covar_samp(xa, xb), sa * sb))
        aggs += [n.alias(f"{a}__{b}__n"), r.alias(f"{a}__{b}__r")]
    wide = df.agg(*aggs)
    rows = []
    for a in cols:
        for b in cols:
            x, y = (a, b) if cols.index(a) <= cols.index(b) else (b, a)
            rows.append(F.struct(F.lit(a).alias("metric_a"), F.lit(b).alias("metric_b"),
                                 F.col(f"{x}__{y}__n").cast("long").alias("pairs"),
                                 F.col(f"{x}__{y}__r").alias("corr")))
    return wide.select(F.explode(F.array(*rows)).alias("_r")).select("_r.*")


def fit_stats(df: DataFrame, aggs: dict[str, Column]) -> dict:
    """Evaluate named aggregate expressions over all of ``df`` in one job; a dict of values."""
    row = df.agg(*[a.alias(n) for n, a in aggs.items()]).first()
    return row.asDict() if row is not None else {n: None for n in aggs}


def _lit(v) -> Column:
    return F.lit(v).cast("double")


def standardize(df: DataFrame, cols: dict[str, str]) -> DataFrame:
    """Add a z-score column per input column (``cols`` maps input to output name).

    (x - mean) / population deviation over all rows of ``df``; 0 when the deviation is 0.
    """
    aggs = {}
    for i, src in enumerate(cols):
        x = F.col(src).cast("double")
        aggs[f"m{i}"], aggs[f"s{i}"] = F.avg(x), F.stddev_pop(x)
    st = fit_stats(df, aggs)
    out = {}
    for i, (src, dst) in enumerate(cols.items()):
        x = F.col(src).cast("double")
        mu, sd = st[f"m{i}"], st[f"s{i}"]
        out[dst] = (F.lit(None).cast("double") if sd is None
                    else F.lit(0.0) if sd == 0 else (x - _lit(mu)) / _lit(sd))
    return df.withColumns(out)


def scaled(x: Column, lo: float | None, hi: float | None) -> Column:
    """(x - lo) / (hi - lo); 0 when hi equals lo."""
    if lo is None or hi is None:
        return F.lit(None).cast("double")
    return F.lit(0.0) if hi == lo else (x - _lit(lo)) / _lit(hi - lo)


def minmax_scale(df: DataFrame, cols: list[str]) -> DataFrame:
    """Replace each column by (x - min) / (max - min) over all of ``df``; 0 when max equals min."""
    st = fit_stats(df, {f"{k}{i}": f(F.col(c).cast("double")) for i, c in enumerate(cols)
                        for k, f in (("lo", F.min), ("hi", F.max))})
    return df.withColumns({c: scaled(F.col(c).cast("double"), st[f"lo{i}"], st[f"hi{i}"])
                           for i, c in enumerate(cols)})


def quantiles(df: DataFrame, cols: list[str], ps: list[float]) -> dict[str, list[float | None]]:
    """The exact ``ps`` quantiles of each column, interpolated linearly at p x (n - 1); None without values.

    The values on either side of each position are looked up among counted, range
    partitioned values, so no task holds all distinct values of a column.
    """
    cells = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("name"), F.col(c).cast("double").alias("value")) for c in cols])).alias("_c")).select("_c.*")
    first, last = F.col("below"), F.col("below") + F.col("equal") - 1
    sides = []
    for i, p in enumerate(ps):
        at = F.lit(float(p)) * (F.col("total") - 1)
        sides += [F.max(F.when(side(at).between(first, last), F.col("value"))).alias(f"{name}{i}")
                  for name, side in (("lo", F.floor), ("hi", F.ceil))]
    found = {r["name"]: r for r in
             value_positions(cells, ["name"], "value").groupBy("name").agg(F.max("total").alias("n"), *sides).collect()}

    def between(r, i: int, p: float) -> float:
        at, lo, hi = p * (r["n"] - 1), r[f"lo{i}"], r[f"hi{i}"]
        return lo if lo == hi else (math.ceil(at) - at) * lo + (at - math.floor(at)) * hi

    return {c: [between(found[c], i, p) if c in found else None for i, p in enumerate(ps)] for c in cols}


def clip(x: Column, lo: float | None, hi: float | None) -> Column:
    if lo is None or hi is None:
        return x
    return F.when(x.isNull(), x).when(x < _lit(lo), _lit(lo)).when(x > _lit(hi), _lit(hi)).otherwise(x)


def winsorize_and_scale(df: DataFrame, cols: list[str], lower: float = 0.01, upper: float = 0.99
                        ) -> DataFrame:
    """Clip each column to its own ``lower``/``upper`` quantiles, then min-max scale the clipped values.

    Clipping is monotone, so the clipped minimum and maximum are the clipped raw
    minimum and maximum, which are the quantiles at 0 and 1.
    """
    out = {}
    for c, (least, qlo, qhi, most) in quantiles(df, cols, [0.0, lower, upper, 1.0]).items():
        lo, hi = (None, None) if least is None else (min(max(v, qlo), qhi) for v in (least, most))
        out[c] = scaled(clip(F.col(c).cast("double"), qlo, qhi), lo, hi)
    return df.withColumns(out)


def winsorize(df: DataFrame, cols: list[str], lower: float = 0.01, upper: float = 0.99) -> DataFrame:
    """Clip each column to its own global ``lower`` and ``upper`` quantiles; NULLs stay NULL."""
    return df.withColumns({c: clip(F.col(c).cast("double"), *q) for c, q in quantiles(df, cols, [lower, upper]).items()})
