"""Histograms, box-plot statistics and kernel densities, computed as aggregations.

Each one reduces rows to per-group or per-bin sums first, so the work spreads over the
cluster even when one group holds most rows.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.operators.common import join_keys
from quayside.operators.quantiles import group_quantiles


def fixed_histogram(df: DataFrame, value: str, lower: float = -24.0, upper: float = 24.0, bins: int = 48) -> DataFrame:
    """Equal-width bins over [lower, upper]; the last bin includes ``upper``; values outside
    are not counted.  ``share_nonneg`` is the percentage of all non-null values >= 0.

    One global aggregation (partial on every task) produces every bin count at once.
    """
    width = (upper - lower) / bins
    v = F.col(value)
    inside = v.between(lower, upper)
    raw = F.floor((v - F.lit(lower)) / F.lit(width)).cast("int")
    b = F.when(inside, F.least(raw, F.lit(bins - 1)))
    agg = df.select(b.alias("_b"), v.alias("_v")).agg(
        F.array(*[F.count_if(F.col("_b") == k) for k in range(bins)]).alias("_counts"),
        (F.lit(100.0) * F.try_divide(F.count_if(F.col("_v") >= 0), F.count("_v"))).alias("share_nonneg"),
    )
    return agg.select(F.posexplode("_counts").alias("bin", "count"), "share_nonneg").select(
        F.col("bin").cast("int").alias("bin"),
        (F.lit(lower) + F.col("bin") * F.lit(width)).alias("lower"),
        (F.lit(lower) + (F.col("bin") + 1) * F.lit(width)).alias("upper"),
        F.col("count").cast("long").alias("count"),
        F.col("share_nonneg"),
    )


def grouped_histogram(df: DataFrame, keys: list[str], value: str, bins: int = 30) -> DataFrame:
    """Per group: ``bins`` equal-width bins over the group's own [min, max] (a single value
    spans [v - 0.5, v + 0.5]); bin k covers [lower, upper), the last also its upper edge.
    Empty bins are included, with the group's size and median beside each bin.
    """
    vals = df.where(F.col(value).isNotNull())
    stats = group_quantiles(vals, keys, value, [0.5], ["group_median"]).withColumnRenamed("n", "group_n")
    rng = vals.groupBy(*keys).agg(F.min(value).alias("_mn"), F.max(value).alias("_mx"))
    rng = rng.select(
        *keys,
        F.when(F.col("_mn") == F.col("_mx"), F.col("_mn") - 0.5).otherwise(F.col("_mn")).alias("_lo"),
        F.when(F.col("_mn") == F.col("_mx"), F.col("_mx") + 0.5).otherwise(F.col("_mx")).alias("_hi"),
    ).withColumn("_w", (F.col("_hi") - F.col("_lo")) / F.lit(float(bins)))

    def edge(k):
        return F.col("_lo") + k * F.col("_w")

    tagged = join_keys(vals.select(*keys, F.col(value).alias("_v")), rng, keys)
    guess = F.least(F.greatest(F.floor((F.col("_v") - F.col("_lo")) / F.col("_w")).cast("int"), F.lit(0)), F.lit(bins - 1))
    tagged = tagged.withColumn("_g", guess)
    fixed = (
        F.when((F.col("_g") > 0) & (F.col("_v") < edge(F.col("_g"))), F.col("_g") - 1)
        .when((F.col("_g") < bins - 1) & (F.col("_v") >= edge(F.col("_g") + 1)), F.col("_g") + 1)
        .otherwise(F.col("_g"))
    )
    counts = tagged.groupBy(*keys, fixed.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = rng.select(*keys, "_lo", "_w", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    out = join_keys(grid, counts, keys + ["bin"], "left")
    out = join_keys(out, stats, keys, "left")
    return out.select(
        *keys,
        F.col("bin").cast("int").alias("bin"),
        (F.col("_lo") + F.col("bin") * F.col("_w")).alias("lower"),
        (F.col("_lo") + (F.col("bin") + 1) * F.col("_w")).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
        F.col("group_n").cast("long").alias("group_n"),
        F.col("group_median"),
    )


def box_statistics(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Quartiles, whiskers at the furthest values within 1.5 IQR, and the outlier count."""
    vals = df.where(F.col(value).isNotNull())
    q = group_quantiles(vals, keys, value, [0.25, 0.5, 0.75], ["q1", "median", "q3"])
    q = q.withColumn("iqr", F.col("q3") - F.col("q1"))
    fence = q.select(*keys, (F.col("q1") - 1.5 * F.col("iqr")).alias("_fl"), (F.col("q3") + 1.5 * F.col("iqr")).alias("_fh"))
    t = join_keys(vals.select(*keys, F.col(value).alias("_v")), fence, keys)
    # no value lies between a fence and its whisker, so outside the whiskers = outside the fences
    wh = t.groupBy(*keys).agg(
        F.min(F.when(F.col("_v") >= F.col("_fl"), F.col("_v"))).alias("whisker_low"),
        F.max(F.when(F.col("_v") <= F.col("_fh"), F.col("_v"))).alias("whisker_high"),
        F.count_if((F.col("_v") < F.col("_fl")) | (F.col("_v") > F.col("_fh"))).alias("n_outliers"),
    )
    out = join_keys(q, wh, keys)
    return out.select(*keys, "n", "q1", "median", "q3", "whisker_low", "whisker_high",
                      F.col("n_outliers").cast("long").alias("n_outliers"))


# Beyond this many bandwidths a Gaussian kernel term underflows to exactly 0.0 in double
# precision (exp(-z*z/2) == 0 for |z| > 38.6), so skipping those pairs changes nothing.
_KERNEL_REACH = 38.7


def kernel_density(df: DataFrame, keys: list[str], value: str, points: int = 200, cut: float = 3.0) -> DataFrame:
    """Gaussian kernel density per group on a grid of ``points`` from min - cut*h to max + cut*h.

    h = sample std * n^(-1/5).  Values are reduced to distinct values with counts, and each
    distinct value only visits the grid points its kernel reaches, so no pair of rows
    is ever formed.  Groups with n < 2 or zero spread are absent.
    """
    vals = df.where(F.col(value).isNotNull()).select(*keys, F.col(value).cast("double").alias("_v"))
    st = vals.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"), F.stddev_samp("_v").alias("_sd"), F.min("_v").alias("_mn"), F.max("_v").alias("_mx")
    ).where((F.col("_n") >= 2) & (F.col("_sd") > 0))
    st = st.withColumn("_h", F.col("_sd") * F.pow(F.col("_n").cast("double"), F.lit(-0.2)))
    st = st.withColumn("_x0", F.col("_mn") - cut * F.col("_h")).withColumn(
        "_step", ((F.col("_mx") + cut * F.col("_h")) - F.col("_x0")) / F.lit(float(points - 1))
    )
    dv = vals.groupBy(*keys, "_v").agg(F.count(F.lit(1)).alias("_c"))
    t = join_keys(dv, st.select(*keys, "_n", "_h", "_x0", "_step"), keys)
    jlo = F.greatest(F.ceil((F.col("_v") - _KERNEL_REACH * F.col("_h") - F.col("_x0")) / F.col("_step")), F.lit(0)).cast("int")
    jhi = F.least(F.floor((F.col("_v") + _KERNEL_REACH * F.col("_h") - F.col("_x0")) / F.col("_step")), F.lit(points - 1)).cast("int")
    t = t.where(jlo <= jhi).select("*", F.explode(F.sequence(jlo, jhi)).alias("point"))
    x = F.col("_x0") + F.col("point") * F.col("_step")
    z = (x - F.col("_v")) / F.col("_h")
    contrib = t.groupBy(*keys, "point").agg(F.sum(F.col("_c") * F.exp(-0.5 * z * z)).alias("_s"))
    grid = st.select(*keys, "_n", "_h", "_x0", "_step", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
    out = join_keys(grid, contrib, keys + ["point"], "left")
    norm = F.col("_n") * F.col("_h") * F.lit(math.sqrt(2 * math.pi))
    return out.select(
        *keys, F.col("point").cast("int").alias("point"),
        (F.col("_x0") + F.col("point") * F.col("_step")).alias("x"),
        (F.coalesce(F.col("_s"), F.lit(0.0)) / norm).alias("density"),
    )
