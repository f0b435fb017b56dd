"""Ellipsoidal (WGS-84) distances as native column expressions.

Vincenty's inverse formula iterates on the longitude difference on the auxiliary
sphere.  The first steps are unrolled as plain projections; the few rows still moving
after them (nearly antipodal points) continue in a fixed-length ``aggregate`` over an
array.  No Python runs.  A pair that has not converged after the last step gives null.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# WGS-84 semi-major axis (m) and flattening
WGS84_A = 6378137.0
WGS84_F = 1 / 298.257223563
NAUTICAL_MILE_M = 1852.0


def _terms(lam: Column, su1, cu1, su2, cu2):
    sl, cl = F.sin(lam), F.cos(lam)
    sin_sigma = F.sqrt((cu2 * sl) ** 2 + (cu1 * su2 - su1 * cu2 * cl) ** 2)
    cos_sigma = su1 * su2 + cu1 * cu2 * cl
    sigma = F.atan2(sin_sigma, cos_sigma)
    sin_alpha = F.coalesce(F.try_divide(cu1 * cu2 * sl, sin_sigma), F.lit(0.0))
    cos2_alpha = 1 - sin_alpha * sin_alpha
    cos_2sm = F.when(cos2_alpha == 0, F.lit(0.0)).otherwise(
        cos_sigma - F.coalesce(F.try_divide(2 * su1 * su2, cos2_alpha), F.lit(0.0)))
    return sin_sigma, cos_sigma, sigma, sin_alpha, cos2_alpha, cos_2sm


def with_vincenty_metres(df: DataFrame, lat1: Column, lon1: Column, lat2: Column, lon2: Column, name: str,
                         iterations: int = 200, tol: float = 1e-12, unrolled: int = 12) -> DataFrame:
    """Add the geodesic distance in metres as ``name`` (null when not converged).

    Intermediate values are materialised as columns so that the iteration result is
    computed once and referenced by name.
    """
    a, f = WGS84_A, WGS84_F
    b = (1 - f) * a
    rad = math.pi / 180
    u1 = F.atan((1 - f) * F.tan(lat1 * rad))
    u2 = F.atan((1 - f) * F.tan(lat2 * rad))
    t = df.select("*", ((lon2 - lon1) * rad).alias("_gL"), F.sin(u1).alias("_gsu1"), F.cos(u1).alias("_gcu1"),
                  F.sin(u2).alias("_gsu2"), F.cos(u2).alias("_gcu2"))
    big_l, su1, cu1, su2, cu2 = (F.col(c) for c in ("_gL", "_gsu1", "_gcu1", "_gsu2", "_gcu2"))

    def advance(lam: Column) -> tuple[Column, Column]:
        sin_s, cos_s, sig, sin_a, c2a, c2sm = _terms(lam, su1, cu1, su2, cu2)
        c = f / 16 * c2a * (4 + f * (4 - 3 * c2a))
        new = big_l + (1 - c) * f * sin_a * (sig + c * sin_s * (c2sm + c * cos_s * (-1 + 2 * c2sm * c2sm)))
        return new, (F.abs(new - lam) < tol) | (sin_s == 0)

    def step(acc, _):
        new, step_done = advance(acc["lam"])
        # once converged the state passes through untouched, so later steps cost nothing
        return F.when(acc["done"], acc).otherwise(F.struct(new.alias("lam"), step_done.alias("done")))

    # The first ``unrolled`` steps are plain projections (generated code); the rare rows
    # still moving after them continue in the array loop, from the start, with the same
    # steps and stopping rule, so every row gets the same value either way.
    unrolled = min(unrolled, iterations)
    t = t.withColumn("_glam", big_l).withColumn("_gdone", F.lit(False))
    for _ in range(unrolled):
        new, step_done = advance(F.col("_glam"))
        t = t.select(*[c for c in t.columns if c not in ("_glam", "_gdone")],
                     F.when(F.col("_gdone"), F.col("_glam")).otherwise(new).alias("_glam"),
                     (F.col("_gdone") | step_done).alias("_gdone"))
    init = F.struct(big_l.alias("lam"), F.lit(False).alias("done"))
    slow = F.aggregate(F.sequence(F.lit(1), F.lit(iterations)), init, step)
    t = t.withColumn("_gfin", F.when(F.col("_gdone"), F.struct(F.col("_glam").alias("lam"), F.lit(True).alias("done")))
                     .otherwise(slow))
    t = t.withColumn("_glam", F.col("_gfin.lam")).withColumn("_gdone", F.col("_gfin.done"))
    sin_s, cos_s, sig, sin_a, c2a, c2sm = _terms(F.col("_glam"), su1, cu1, su2, cu2)
    t = t.select("*", sin_s.alias("_gss"), cos_s.alias("_gcs"), sig.alias("_gsig"), c2a.alias("_gc2a"),
                 c2sm.alias("_gc2sm"))
    sin_s, cos_s, sig, c2a, c2sm = (F.col(c) for c in ("_gss", "_gcs", "_gsig", "_gc2a", "_gc2sm"))
    u_sq = c2a * (a * a - b * b) / (b * b)
    big_a = 1 + u_sq / 16384 * (4096 + u_sq * (-768 + u_sq * (320 - 175 * u_sq)))
    big_b = u_sq / 1024 * (256 + u_sq * (-128 + u_sq * (74 - 47 * u_sq)))
    t = t.withColumn("_gA", big_a).withColumn("_gB", big_b)
    big_a, big_b = F.col("_gA"), F.col("_gB")
    d_sig = big_b * sin_s * (c2sm + big_b / 4 * (cos_s * (-1 + 2 * c2sm * c2sm)
                                                 - big_b / 6 * c2sm * (-3 + 4 * sin_s * sin_s) * (-3 + 4 * c2sm * c2sm)))
    dist = F.when(sin_s == 0, F.lit(0.0)).otherwise(b * big_a * (sig - d_sig))
    t = t.withColumn(name, F.when(F.col("_gdone"), dist))
    return t.drop("_gL", "_gsu1", "_gcu1", "_gsu2", "_gcu2", "_gfin", "_glam", "_gdone", "_gss", "_gcs", "_gsig",
                  "_gc2a", "_gc2sm", "_gA", "_gB")
