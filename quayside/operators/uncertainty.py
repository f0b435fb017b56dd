"""Minimum-volume uncertainty sets of delays, as aggregates.

With the 2-norm and power 2, the smallest set that holds the data on average has a
closed form in means and covariances: an interval mean +/- population std in one
dimension, and {z : |Q z - q|^2 <= L} with Q = Sigma^(-1/2), q = Q m in L dimensions.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.operators.common import join_keys
from quayside.session import ship_package, written


def interval(df: DataFrame, keys: list[str], value: str, min_radius: float = 0.0) -> DataFrame:
    """Centre = mean, radius = population std (at least ``min_radius``), n values used."""
    d = df.where(F.col(value).isNotNull())
    return d.groupBy(*keys).agg(
        F.avg(value).alias("centre"),
        F.greatest(F.coalesce(F.stddev_pop(value), F.lit(0.0)), F.lit(float(min_radius))).alias("radius"),
        F.count(F.lit(1)).cast("long").alias("n"),
    )


def ellipse(df: DataFrame, keys: list[str], x: str, y: str, singular_tol: float = 1e-12) -> DataFrame:
    """Per group, Q = Sigma^(-1/2) (symmetric positive definite) and q = Q m for points (x, y).

    The 2 x 2 root has a closed form: for S = Sigma^-1 with root determinant s,
    S^(1/2) = (S + s I) / sqrt(trace S + 2 s).  A singular Sigma (fewer than 3 points,
    collinear points) gives nulls.
    """
    d = df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    a = d.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("long").alias("n"), F.avg(x).alias("_m1"), F.avg(y).alias("_m2"),
        F.var_pop(x).alias("_s11"), F.var_pop(y).alias("_s22"), F.covar_pop(x, y).alias("_s12"),
    )
    det = F.col("_s11") * F.col("_s22") - F.col("_s12") * F.col("_s12")
    ok = (F.col("n") >= 3) & (det > F.lit(singular_tol) * F.col("_s11") * F.col("_s22")) & (det > 0)
    a = a.withColumn("_det", det).withColumn("_ok", ok)
    ia, ib, ic = F.col("_s22") / F.col("_det"), -F.col("_s12") / F.col("_det"), F.col("_s11") / F.col("_det")
    s = F.lit(1.0) / F.sqrt(F.col("_det"))
    t = F.sqrt(ia + ic + 2 * s)
    q11, q12, q22 = (ia + s) / t, ib / t, (ic + s) / t
    out = a.select(
        *keys, "n", "_m1", "_m2", "_ok",
        F.when(F.col("_ok"), q11).alias("Q11"), F.when(F.col("_ok"), q12).alias("Q12"), F.when(F.col("_ok"), q22).alias("Q22"),
    )
    return out.select(
        *keys, "n", "Q11", "Q12", "Q22",
        (F.col("Q11") * F.col("_m1") + F.col("Q12") * F.col("_m2")).alias("q1"),
        (F.col("Q12") * F.col("_m1") + F.col("Q22") * F.col("_m2")).alias("q2"),
    )


def ellipse_scores(df: DataFrame, sets: DataFrame, keys: list[str], x: str, y: str, dims: int = 2) -> DataFrame:
    """Residual r = Q z - q of each row against its group's set and score |r|^2 / L."""
    d = df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    s = sets.where(F.col("Q11").isNotNull()).select(*keys, "Q11", "Q12", "Q22", "q1", "q2")
    t = d.join(s, keys, "inner")
    r1 = F.col("Q11") * F.col(x) + F.col("Q12") * F.col(y) - F.col("q1")
    r2 = F.col("Q12") * F.col(x) + F.col("Q22") * F.col(y) - F.col("q2")
    t = t.withColumn("r1", r1).withColumn("r2", r2)
    score = (F.col("r1") * F.col("r1") + F.col("r2") * F.col("r2")) / F.lit(float(dims))
    return t.withColumn("score", score).withColumn("inside", F.col("score") <= 1.0)


def conditional_interval(df: DataFrame, keys: list[str], y: str, x: str) -> DataFrame:
    """Interval of ``y`` whose centre moves linearly with ``x``: least-squares intercept and
    slope (slope 0 and the mean when x is constant), radius = population std of residuals."""
    d = df.where(F.col(y).isNotNull() & F.col(x).isNotNull())
    a = d.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("long").alias("n"), F.avg(y).alias("_my"), F.avg(x).alias("_mx"),
        F.var_pop(x).alias("_vx"), F.covar_pop(x, y).alias("_cxy"),
    )
    slope = F.when(F.col("_vx") > 0, F.col("_cxy") / F.col("_vx")).otherwise(F.lit(0.0))
    a = a.withColumn("slope", slope).withColumn("intercept", F.col("_my") - F.col("slope") * F.col("_mx"))
    coef = a.select(*keys, "n", "intercept", "slope")
    t = join_keys(d.select(*keys, F.col(y).alias("_y"), F.col(x).alias("_x")), coef.drop("n"), keys)
    res = t.groupBy(*keys).agg(
        F.coalesce(F.stddev_pop(F.col("_y") - F.col("intercept") - F.col("slope") * F.col("_x")), F.lit(0.0)).alias("radius")
    )
    return join_keys(coef, res, keys)


def power_interval(df: DataFrame, keys: list[str], value: str, power: float, parts: int = 16, rounds: int = 11) -> DataFrame:
    """Smallest interval for any ``power`` of at least 1: the centre c has the least mean of
    |value - c|^power, and the radius is that mean's root.  Power 1 gives the median.

    The slope of that mean falls as c grows.  Each round cuts every group's range into
    ``parts``, sums the slope at all cuts in one aggregation and keeps the part where its
    sign turns.  Equal values are counted first, so a round reads distinct values only.
    """
    if power < 1:
        raise ValueError("below power 1 the centre is not unique")
    counted = df.where(F.col(value).isNotNull()).groupBy(*keys, F.col(value).cast("double").alias("_v"))
    rows = written(counted.agg(F.count(F.lit(1)).alias("_copies")))
    if power == 1:
        found = rows.groupBy(*keys).agg(F.percentile("_v", F.lit(0.5), F.col("_copies")).alias("centre"))
    else:
        found = rows.groupBy(*keys).agg(F.min("_v").alias("_low"), F.max("_v").alias("_high"))
        cut = lambda i: F.col("_low") + (F.col("_high") - F.col("_low")) * (i / parts)
        for _ in range(rounds):
            slope = lambda i: F.sum(F.col("_copies") * F.signum(F.col("_v") - cut(i)) * F.pow(F.abs(F.col("_v") - cut(i)), power - 1))
            turns = join_keys(rows, found, keys).groupBy(*keys, "_low", "_high").agg(
                sum((F.when(slope(i) > 0, 1).otherwise(0) for i in range(1, parts)), F.lit(0)).alias("_part"))
            found = written(turns.select(*keys, cut(F.col("_part")).alias("_low"), cut(F.col("_part") + 1).alias("_high")))
        found = found.select(*keys, ((F.col("_low") + F.col("_high")) / 2).alias("centre"))
    spread = F.sum(F.col("_copies") * F.pow(F.abs(F.col("_v") - F.col("centre")), power)) / F.sum("_copies")
    return join_keys(rows, found, keys).groupBy(*keys, "centre").agg(
        F.pow(spread, 1 / power).alias("radius"), F.sum("_copies").cast("long").alias("n"))


def _roots(size: int, tolerance: float):
    """Turns the means and covariances of ``size`` values and their covariates, a row per
    group, into intercepts, slopes and the inverse root of the residual covariance."""

    def solve(mean: pd.Series, cov: pd.Series, n: pd.Series) -> pd.DataFrame:
        m = np.array(mean.tolist(), float)
        width = m.shape[1]
        c = np.array(cov.tolist(), float).reshape(-1, width, width)
        zz, zx, xx = c[:, :size, :size], c[:, :size, size:], c[:, size:, size:]
        diagonal = lambda a: np.diagonal(a, axis1=1, axis2=2)

        def correlation(a):
            scale = np.sqrt(np.clip(diagonal(a), 0, None))
            scale = np.where(scale > 0, scale, 1.0)
            r = a / scale[:, :, None] / scale[:, None, :]
            return r, scale, np.linalg.det(r) > tolerance

        r, scale, regular = correlation(xx)
        regular &= n.to_numpy() > width
        r[~regular] = np.eye(width - size)
        slopes = np.linalg.solve(r, np.swapaxes(zx / scale[:, None, :], 1, 2))
        slopes = np.swapaxes(slopes, 1, 2) / scale[:, None, :]
        rest = zz - slopes @ np.swapaxes(zx, 1, 2)
        rest = (rest + np.swapaxes(rest, 1, 2)) / 2
        regular &= (diagonal(rest) > tolerance * diagonal(zz)).all(axis=1) & correlation(rest)[2]
        rest[~regular] = np.eye(size)
        values, vectors = np.linalg.eigh(rest)
        root = (vectors / np.sqrt(values)[:, None, :]) @ np.swapaxes(vectors, 1, 2)
        centre = m[:, :size] - (slopes @ m[:, size:, None])[:, :, 0]
        keep = lambda a: [x.tolist() if ok else None for x, ok in zip(a, regular)]
        return pd.DataFrame({"intercept": keep(centre), "slopes": keep(slopes), "root": keep(root)})

    return solve


def ellipsoid(df: DataFrame, keys: list[str], values: list[str], given: list[str] | None = None,
              tolerance: float = 1e-12) -> DataFrame:
    """Per group, the minimum-volume ellipsoid of any number of ``values``, whose centre may
    move linearly with the covariates ``given``.

    Returns ``n``, ``intercept`` (one per value), ``slopes`` (per value, one per covariate) and
    ``root``, the inverse square root of the covariance of the residuals.  The three are null
    if the covariates or the residuals are linearly dependent.  Rows with a null in any of
    the columns do not count.  Spark reduces each group to its means and covariances; only
    those reach Python.
    """
    ship_package(df.sparkSession)
    columns = [*values, *(given or [])]
    full = df.dropna(subset=columns)
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i:]]
    moments = full.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("long").alias("n"), F.array(*[F.avg(c) for c in columns]).alias("_mean"),
        *[F.covar_pop(a, b).alias(f"_c{columns.index(a)}_{columns.index(b)}") for a, b in pairs])
    cell = lambda i, j: F.col(f"_c{min(i, j)}_{max(i, j)}")
    cov = F.array(*[cell(i, j) for i in range(len(columns)) for j in range(len(columns))])
    solved = F.pandas_udf(_roots(len(values), tolerance),
                          "intercept array<double>, slopes array<array<double>>, root array<array<double>>")
    return moments.select(*keys, "n", solved("_mean", cov, "n").alias("_s")).select(*keys, "n", "_s.*")


def ellipsoid_scores(df: DataFrame, sets: DataFrame, keys: list[str], values: list[str],
                     given: list[str] | None = None) -> DataFrame:
    """Rows of groups that have a set, with ``score`` = |root x residual|^2 / number of values and
    ``inside`` (score <= 1); both null where the set or a value is null."""
    rows = join_keys(df, sets.select(*keys, "intercept", "slopes", "root"), keys)
    total = lambda terms: reduce(lambda a, b: a + b, terms)
    centre = lambda i: total([F.col("intercept")[i], *[F.col("slopes")[i][j] * F.col(x) for j, x in enumerate(given or [])]])
    rows = rows.withColumn("_rest", F.array(*[F.col(v) - centre(i) for i, v in enumerate(values)]))
    size = range(len(values))
    turned = [total([F.col("root")[i][j] * F.col("_rest")[j] for j in size]) for i in size]
    rows = rows.withColumn("score", total([t * t for t in turned]) / len(values))
    return rows.withColumn("inside", F.col("score") <= 1).drop("_rest", "intercept", "slopes", "root")
