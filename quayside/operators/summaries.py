"""Group summaries of delays, forecast errors and waits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.scalars import round_half_even
from quayside.operators.common import join_keys
from quayside.operators.quantiles import group_quantiles, quantile_of, sorted_values


def delay_statistics(df: DataFrame, keys: list[str], value: str, prefix: str) -> DataFrame:
    """Mean, sample std, median and count of ``value`` per group; undefined statistics are 0.

    Groups whose values are all null keep count 0 and statistics 0.
    """
    base = df.groupBy(*keys).agg(
        F.avg(value).alias("_mean"), F.stddev_samp(value).alias("_std"), F.count(value).alias("_cnt")
    )
    med = group_quantiles(df, keys, value, [0.5], ["_med"]).drop("n")
    out = join_keys(base, med, keys, "left")
    return out.select(
        *keys,
        F.coalesce(F.col("_mean"), F.lit(0.0)).alias(f"{prefix}_mean"),
        F.coalesce(F.col("_std"), F.lit(0.0)).alias(f"{prefix}_std"),
        F.coalesce(F.col("_med"), F.lit(0.0)).alias(f"{prefix}_median"),
        F.col("_cnt").cast("long").alias(f"{prefix}_count"),
    )


def group_counts(df: DataFrame, dimensions: dict[str, str]) -> DataFrame:
    """Rows per non-null value of each column, largest first, ties by value (binary order)."""
    parts = [
        df.where(F.col(c).isNotNull()).groupBy(F.col(c).alias("value")).agg(F.count(F.lit(1)).alias("calls"))
        .withColumn("dimension", F.lit(d))
        for d, c in dimensions.items()
    ]
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    w = Window.partitionBy("dimension").orderBy(F.col("calls").desc(), F.col("value").asc())
    return u.select("dimension", "value", F.col("calls").cast("long"), F.row_number().over(w).cast("int").alias("rank"))


def residual_metrics(df: DataFrame, keys: list[str], err: str) -> DataFrame:
    """n, bias, median and 90th-percentile absolute error, RMSE, early share and 1.4826 x MAD."""
    e = df.where(F.col(err).isNotNull()).select(*keys, F.col(err).alias("_e"), F.abs(F.col(err)).alias("_ae"))
    base = e.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("long").alias("n"), F.avg("_e").alias("bias"),
        F.sqrt(F.avg(F.col("_e") * F.col("_e"))).alias("rmse"),
        (F.count_if(F.col("_e") < 0) / F.count(F.lit(1))).alias("early_rate"),
    )
    aq = group_quantiles(e, keys, "_ae", [0.5, 0.9], ["medae", "p90ae"]).drop("n")
    med = group_quantiles(e, keys, "_e", [0.5], ["_med"]).drop("n")
    dev = join_keys(e, med, keys).select(*keys, F.abs(F.col("_e") - F.col("_med")).alias("_d"))
    mad = group_quantiles(dev, keys, "_d", [0.5], ["_mad"]).drop("n")
    out = join_keys(join_keys(base, aq, keys), mad, keys)
    return out.select(*keys, "n", "bias", "medae", "rmse", "p90ae", "early_rate",
                      (F.lit(1.4826) * F.col("_mad")).alias("mad_scaled"))


def residual_profile(df: DataFrame, keys: list[str], err: str) -> DataFrame:
    """Thirteen statistics of an error per group, with bias-corrected skew and excess kurtosis."""
    e = df.where(F.col(err).isNotNull()).select(*keys, F.col(err).alias("_e"), F.abs(F.col(err)).alias("_ae"))
    base = e.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.sqrt(F.avg(F.col("_e") * F.col("_e"))).alias("rmse"),
        (F.count_if(F.col("_e") < 0) / F.count(F.lit(1))).alias("early_rate"),
        (F.count_if(F.col("_e") > 0) / F.count(F.lit(1))).alias("late_rate"),
        F.avg("_e").alias("mean"), F.stddev_samp("_e").alias("_std"),
        F.skewness("_e").alias("_g1"), F.kurtosis("_e").alias("_g2"),
    )
    q = group_quantiles(e, keys, "_e", [0.25, 0.5, 0.75], ["q25", "q50", "q75"]).drop("n")
    aq = group_quantiles(e, keys, "_ae", [0.5, 0.9], ["medae", "p90ae"]).drop("n")
    out = join_keys(join_keys(base, q, keys), aq, keys)
    n = F.col("n").cast("double")
    g1 = F.coalesce(F.col("_g1"), F.lit(0.0))
    g2 = F.coalesce(F.col("_g2"), F.lit(0.0))
    skew = F.when(F.col("n") > 2, g1 * F.sqrt(n * (n - 1)) / (n - 2)).otherwise(g1)
    kurt = F.when(F.col("n") > 3, ((n + 1) * g2 + 6) * (n - 1) / ((n - 2) * (n - 3))).otherwise(g2)
    return out.select(
        *keys, "n", F.col("q50").alias("mede"), "medae", "rmse", "p90ae", "early_rate", "late_rate", "mean",
        F.coalesce(F.col("_std"), F.lit(0.0)).alias("std"),
        F.coalesce(F.when(F.col("_g1").isNotNull(), skew), F.lit(0.0)).alias("skew"),
        F.coalesce(F.when(F.col("_g2").isNotNull(), kurt), F.lit(0.0)).alias("kurtosis"),
        "q25", "q50", "q75",
    )


def regression_metrics(df: DataFrame, keys: list[str], y: str, pred: str) -> DataFrame:
    """n, MAE, RMSE and R^2 = 1 - SSE/SST per group; R^2 may be negative, null when y is constant."""
    d = df.where(F.col(y).isNotNull() & F.col(pred).isNotNull())
    r = F.col(y) - F.col(pred)
    agg = d.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("long").alias("n"), F.avg(F.abs(r)).alias("mae"),
        F.avg(r * r).alias("_mse"), F.var_pop(y).alias("_vy"),
    )
    return agg.select(
        *keys, "n", "mae", F.sqrt("_mse").alias("rmse"),
        F.when(F.col("_vy") > 0, F.lit(1.0) - F.col("_mse") / F.col("_vy")).alias("r2"),
    )


def _rounded(c: str, digits: int | None) -> F.Column:
    return F.col(c) if digits is None else round_half_even(F.col(c), digits)


def wait_summary(df: DataFrame, keys: list[str], wait: str, digits: int | None = 2, with_n: bool = True) -> DataFrame:
    """Mean, max, p75, population std and shares waiting > 0 h and > 1 h per plan
    (unrounded without ``digits``).

    Plans are small (one day's vessels), so the quantile is read from the sorted group.
    """
    w = df.where(F.col(wait).isNotNull())
    agg = w.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.avg(wait).alias("mean_wait"), F.max(wait).alias("max_wait"),
        quantile_of(sorted_values(wait), 0.75).alias("p75_wait"), F.stddev_pop(wait).alias("std_wait"),
        (F.count_if(F.col(wait) > 0) / F.count(F.lit(1))).alias("share_wait"),
        (F.count_if(F.col(wait) > 1) / F.count(F.lit(1))).alias("share_wait_1h"),
    )
    cols = ["mean_wait", "max_wait", "p75_wait", "std_wait", "share_wait", "share_wait_1h"]
    return agg.select(*keys, *(["n"] if with_n else []), *[_rounded(c, digits).alias(c) for c in cols])


TAIL_LEVELS = (0.25, 0.5, 0.75, 0.95)


def wait_tail_risk(df: DataFrame, keys: list[str], wait: str, levels=TAIL_LEVELS, digits: int | None = 2) -> DataFrame:
    """VaR at level c is the (1 - c) quantile of waits; CVaR is the mean of waits at or below it.

    Both describe the shortest waits, as the planning experiment defines them.
    """
    w = df.where(F.col(wait).isNotNull())
    names = [f"{int(round(c * 100))}" for c in levels]
    q = w.groupBy(*keys).agg(sorted_values(wait).alias("_s")).select(
        *keys, *[quantile_of(F.col("_s"), 1.0 - c).alias(f"var_{n}") for c, n in zip(levels, names)])
    t = join_keys(w.select(*keys, F.col(wait).alias("_w")), q, keys)
    cv = t.groupBy(*keys).agg(
        *[F.first(f"var_{n}").alias(f"var_{n}") for n in names],
        *[F.avg(F.when(F.col("_w") <= F.col(f"var_{n}"), F.col("_w"))).alias(f"cvar_{n}") for n in names],
    )
    out = []
    for n in names:
        out += [_rounded(f"var_{n}", digits).alias(f"var_{n}"),
                _rounded(f"cvar_{n}", digits).alias(f"cvar_{n}")]
    return cv.select(*keys, *out)
