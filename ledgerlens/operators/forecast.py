"""Damped additive trend forecasting (Gardner and McKenzie, 1985), one fit per series.

Each series (a company's or the market's yearly revenue) has at most a few dozen
points and becomes one row. Every fit searches the whole parameter grid. The
recursion is linear in the series, so the squared error of a grid point is a
quadratic form whose coefficients depend only on the number of points. They are
found once for all series of a length in an Arrow batch, whose errors are then
one matrix product.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType

FORECAST_SCHEMA = StructType([
    StructField("series", StringType()),
    StructField("horizon", IntegerType()),
    StructField("fiscal_year", IntegerType()),
    StructField("forecast", DoubleType()),
    StructField("alpha", DoubleType()),
    StructField("beta", DoubleType()),
    StructField("phi", DoubleType()),
    StructField("sse", DoubleType()),
])


def parameter_grid(step: float = 0.01, phi_lo: float = 0.8, phi_hi: float = 0.98) -> tuple[np.ndarray, ...]:
    ab = np.round(np.arange(0.0, 1.0 + step / 2, step), 10)
    ph = np.round(np.arange(phi_lo, phi_hi + step / 2, step), 10)
    a, b, p = np.meshgrid(ab, ab, ph, indexing="ij")
    return a.ravel(), b.ravel(), p.ravel()


def damped_trend_sse(y: np.ndarray, alpha: np.ndarray, beta: np.ndarray, phi: np.ndarray):
    """Run the recursion for every parameter lane; returns (sse, last level, last trend).

    The lanes are updated in place with preallocated buffers: the grid has
    about 190,000 lanes, so per-step temporaries would dominate the cost. The
    lanes keep the dtype of ``alpha``.
    """
    dt = alpha.dtype
    level = np.full(alpha.shape, y[0], dtype=dt)
    trend = np.full(alpha.shape, y[1] - y[0], dtype=dt)
    sse = np.zeros(alpha.shape, dtype=dt)
    keep_fc = 1.0 - alpha
    keep_trend = (1.0 - beta) * phi
    fc = np.empty_like(level)
    tmp = np.empty_like(level)
    new_level = np.empty_like(level)
    for t in range(1, len(y)):
        np.multiply(phi, trend, out=fc)
        fc += level                                   # forecast = level + phi * trend
        np.subtract(y[t], fc, out=tmp)
        tmp *= tmp
        sse += tmp                                    # squared one-step error
        np.multiply(alpha, y[t], out=new_level)
        np.multiply(keep_fc, fc, out=tmp)
        new_level += tmp                              # alpha * y + (1 - alpha) * forecast
        np.subtract(new_level, level, out=tmp)
        tmp *= beta
        trend *= keep_trend
        trend += tmp                                  # beta * (new - old level) + (1 - beta) * phi * trend
        level, new_level = new_level, level
    return sse, level, trend


def error_products(n: int, alpha: np.ndarray, beta: np.ndarray, phi: np.ndarray) -> np.ndarray:
    """For each grid point, the sums over time of products of one-step errors, for series of ``n`` points.

    Entry (i, j) belongs to the rises of points i + 1 and j + 1 over the first point.
    """
    steps = n - 1
    errors = np.zeros((len(alpha), steps, steps))
    for rise in range(min(steps, 2)):  # later rises give the second one's errors, moved in time
        level, trend = np.zeros(len(alpha)), np.full(len(alpha), 1.0 - rise)
        for t in range(steps):
            forecast = level + phi * trend
            error = (t == rise) - forecast
            errors[:, t, rise] = error
            level, trend = forecast + alpha * error, phi * trend + alpha * beta * error
    for rise in range(2, steps):
        errors[:, rise:, rise] = errors[:, 1:steps - rise + 1, 1]
    return errors.transpose(0, 2, 1) @ errors


def least_sse(series: np.ndarray, grid: tuple[np.ndarray, ...], lanes: int = 2048, rows: int = 256) -> np.ndarray:
    """The grid point with the least squared error for each row of ``series``, all of one length.

    It searches the rise over the first value, scaled to 1: the recursion doesn't depend on
    where a series starts, and a nearly flat one keeps all its digits.
    """
    rise = series[:, 1:] - series[:, :1]
    most = np.abs(rise).max(axis=1, keepdims=True)
    rise = rise / np.where(most == 0, 1.0, most)
    i, j = np.triu_indices(rise.shape[1])
    pairs = rise[:, i] * rise[:, j] * np.where(i == j, 1.0, 2.0)
    least, best = np.full(len(series), np.inf), np.zeros(len(series), dtype=np.int64)
    for lane in range(0, len(grid[0]), lanes):
        products = np.ascontiguousarray(error_products(series.shape[1], *(g[lane:lane + lanes] for g in grid))[:, i, j].T)
        for row in range(0, len(series), rows):
            sse = pairs[row:row + rows] @ products
            at = sse.argmin(axis=1)
            found = sse[np.arange(len(at)), at]
            better = np.flatnonzero(found < least[row:row + rows])
            least[row + better], best[row + better] = found[better], lane + at[better]
    return best


def fit_damped_trend(y: np.ndarray, horizons: int = 3, grid=None, best: int | None = None) -> dict:
    """Least-SSE grid point and its forecasts; ``best`` may pass the point that ``least_sse`` found.

    The recursion is run with the chosen parameters, so the reported SSE and forecasts satisfy it exactly.
    """
    a, b, p = grid if grid is not None else parameter_grid()
    y = np.asarray(y, dtype=np.float64)
    i = int(least_sse(y[None, :], (a, b, p))[0]) if best is None else best
    sse, level, trend = damped_trend_sse(y, *[np.array([v], dtype=np.float64) for v in (a[i], b[i], p[i])])
    phi = float(p[i])
    damp = np.cumsum(phi ** np.arange(1, horizons + 1))
    return {"alpha": float(a[i]), "beta": float(b[i]), "phi": phi, "sse": float(sse[0]),
            "forecasts": (level[0] + damp * trend[0]).tolist()}


def forecast_series(df: DataFrame, series: str, year: str, value: str, horizons: int = 3,
                    min_points: int = 3) -> DataFrame:
    """Forecast ``horizons`` years ahead for every series with at least ``min_points`` years."""
    grid = parameter_grid()

    def fit(batches):
        for pdf in batches:
            for n, same in pdf.groupby(pdf["values"].map(len)):
                values = np.array(same["values"].tolist(), dtype=np.float64)
                found = [fit_damped_trend(y, horizons, grid, int(i)) for y, i in zip(values, least_sse(values, grid), strict=True)]
                out = pd.DataFrame({"series": same["series"].to_numpy(), "last": same["last"].to_numpy(),
                                    "horizon": [list(range(1, horizons + 1))] * len(same),
                                    "forecast": [r["forecasts"] for r in found],
                                    **{k: [r[k] for r in found] for k in ("alpha", "beta", "phi", "sse")}})
                out = out.explode(["horizon", "forecast"], ignore_index=True)
                out["fiscal_year"] = out["last"] + out["horizon"]
                yield out[FORECAST_SCHEMA.fieldNames()].astype({"horizon": "int32", "fiscal_year": "int32", "forecast": "float64"})

    # Each fit costs much CPU on a few bytes of input, so adaptive execution
    # would coalesce the shuffle into very few tasks by size. An explicit
    # partition count keeps the fits spread over every core. Ranges of lengths give
    # all tasks as many series, also if most have the same length, and each task
    # only the few lengths that it has to prepare.
    spark = df.sparkSession
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism * 2)
    points = F.array_sort(F.collect_list(F.struct(F.col(year).alias("year"), F.col(value).cast("double").alias("value"))))
    return (df.groupBy(F.col(series).alias("series")).agg(points.alias("points")).where(F.size("points") >= min_points)
            .select("series", F.element_at("points", -1)["year"].cast("int").alias("last"), F.col("points.value").alias("values"))
            .repartitionByRange(parts, F.size("values"), F.xxhash64("series"))
            .mapInPandas(fit, FORECAST_SCHEMA))
