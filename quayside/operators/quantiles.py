"""Exact group quantiles that never gather a whole group into one task.

Spark's exact ``percentile`` merges a group's values in one reducer, so a group holding
a third of the data would land in a single task.  Here a quantile sketch first brackets
each wanted order statistic within a narrow band of ranks; the group's values are then
reduced to distinct values with counts, and only the values inside the bracket are
ranked exactly.  A bracket the sketch got wrong is detected from exact counts and
widened to the whole group, so the answer is always exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.operators.common import join_keys


def group_quantiles(
    df: DataFrame,
    keys: list[str],
    value: str,
    probs: list[float],
    names: list[str] | None = None,
    accuracy: int = 10000,
) -> DataFrame:
    """Per group of ``keys``: n and the quantiles ``probs`` of ``value`` (nulls ignored).

    Linear interpolation between order statistics: with h = (n - 1) p, the result is
    x[floor h] + (h - floor h) (x[ceil h] - x[floor h]) (see ``lerp``).  Null keys form their own group.
    Groups without a non-null value are absent.
    """
    names = names or [f"q{int(round(p * 100))}" for p in probs]
    eps = 4.0 / accuracy
    base = df.where(F.col(value).isNotNull()).select(*keys, F.col(value).cast("double").alias("_v"))
    lows = [max(p - eps, 0.0) for p in probs]
    highs = [min(p + eps, 1.0) for p in probs]
    levels = sorted(set(lows + highs))

    sketch = base.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"),
        F.percentile_approx("_v", levels, accuracy).alias("_a"),
        F.min("_v").alias("_mn"),
        F.max("_v").alias("_mx"),
    )
    cols = []
    for i, p in enumerate(probs):
        lo = F.col("_mn") if lows[i] == 0.0 else F.col("_a")[levels.index(lows[i])]
        hi = F.col("_mx") if highs[i] == 1.0 else F.col("_a")[levels.index(highs[i])]
        h = (F.col("_n") - 1).cast("double") * F.lit(float(p))
        cols += [
            lo.alias(f"_lo{i}"), hi.alias(f"_hi{i}"), F.floor(h).alias(f"_rl{i}"),
            F.ceil(h).alias(f"_rh{i}"), (h - F.floor(h)).alias(f"_fr{i}"),
        ]
    sketch = sketch.select(*keys, "_n", *cols)

    distinct = base.groupBy(*keys, "_v").agg(F.count(F.lit(1)).alias("_c"))
    with_sk = join_keys(distinct, sketch, keys)
    checks = with_sk.groupBy(*keys).agg(
        *[
            agg
            for i in range(len(probs))
            for agg in (
                F.sum(F.when(F.col("_v") < F.col(f"_lo{i}"), F.col("_c")).otherwise(0)).alias(f"_b{i}"),
                F.sum(
                    F.when(F.col("_v").between(F.col(f"_lo{i}"), F.col(f"_hi{i}")), F.col("_c")).otherwise(0)
                ).alias(f"_in{i}"),
            )
        ]
    )
    bounds = join_keys(sketch, checks, keys)
    bcols = []
    for i in range(len(probs)):
        ok = (F.col(f"_b{i}") <= F.col(f"_rl{i}")) & (F.col(f"_b{i}") + F.col(f"_in{i}") > F.col(f"_rh{i}"))
        bcols += [
            F.when(ok, F.col(f"_lo{i}")).otherwise(F.lit(float("-inf"))).alias(f"_L{i}"),
            F.when(ok, F.col(f"_hi{i}")).otherwise(F.lit(float("inf"))).alias(f"_H{i}"),
            F.when(ok, F.col(f"_b{i}")).otherwise(F.lit(0)).alias(f"_B{i}"),
            F.col(f"_rl{i}"), F.col(f"_rh{i}"), F.col(f"_fr{i}"),
        ]
    bounds = bounds.select(*keys, "_n", *bcols)

    tagged = join_keys(distinct, bounds, keys)
    picks = F.array(
        *[
            F.when(
                F.col("_v").between(F.col(f"_L{i}"), F.col(f"_H{i}")),
                F.struct(
                    F.lit(i).alias("i"), F.col(f"_B{i}").alias("b"), F.col(f"_rl{i}").alias("rl"),
                    F.col(f"_rh{i}").alias("rh"), F.col(f"_fr{i}").alias("fr"),
                ),
            )
            for i in range(len(probs))
        ]
    )
    inside = (
        tagged.select(*keys, "_n", "_v", "_c", F.explode(picks).alias("_p"))
        .where(F.col("_p").isNotNull())
        .select(*keys, "_n", "_v", "_c", "_p.*")
    )
    w = Window.partitionBy(*keys, "i").orderBy("_v").rowsBetween(Window.unboundedPreceding, -1)
    ranked = inside.withColumn("_before", F.col("b") + F.coalesce(F.sum("_c").over(w), F.lit(0)))
    per_prob = ranked.groupBy(*keys, "i").agg(
        F.first("_n").alias("_n"),
        F.max(F.when(F.col("_before") <= F.col("rl"), F.col("_v"))).alias("xl"),
        F.max(F.when(F.col("_before") <= F.col("rh"), F.col("_v"))).alias("xh"),
        F.first("fr").alias("fr"),
    ).withColumn("q", lerp(F.col("xl"), F.col("xh"), F.col("fr")))
    return per_prob.groupBy(*keys).agg(
        F.first("_n").cast("long").alias("n"),
        *[F.max(F.when(F.col("i") == i, F.col("q"))).alias(names[i]) for i in range(len(probs))],
    )


def lerp(a: F.Column, b: F.Column, t: F.Column) -> F.Column:
    """a + t (b - a), computed from the nearer end (b - (1 - t)(b - a) when t >= 0.5),
    the usual linear-interpolation rule for quantiles."""
    d = b - a
    return F.when(t >= 0.5, b - d * (F.lit(1.0) - t)).otherwise(a + d * t)


def sorted_values(value: str) -> F.Column:
    """The group's non-null values in ascending order, for groups bounded by construction
    (one plan, one day's vessels); use with ``quantile_of``."""
    return F.array_sort(F.collect_list(F.col(value)))


def quantile_of(values: F.Column, p: float) -> F.Column:
    """Linear interpolation x[lo] + (h - lo)(x[hi] - x[lo]) with h = (n - 1) p on a sorted array."""
    n = F.size(values)
    h = (n - 1).cast("double") * F.lit(float(p))
    lo, hi = F.floor(h).cast("int"), F.ceil(h).cast("int")
    a, b = F.element_at(values, lo + 1), F.element_at(values, hi + 1)
    return F.when(n > 0, lerp(a, b, h - lo))
