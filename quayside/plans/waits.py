"""Jobs over per-vessel experiment detail: waiting summaries, tail risk, distributions
and waiting along increasing port unreliability."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators import distributions, sequences, summaries
from quayside.operators.common import join_keys
from quayside.operators.quantiles import group_quantiles
from quayside.sources.tables import read_table

WAIT_ORDER = ["delta", "wait", "pta", "instance", "vessel"]


def _waits(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "vessel_waits")


def wait_summary(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.wait_summary(_waits(spark, folder), ["Model", "instance"], "wait")


def wait_tail_risk(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.wait_tail_risk(_waits(spark, folder), ["Model", "instance"], "wait")


def wait_box_statistics(spark: SparkSession, folder: str) -> DataFrame:
    return distributions.box_statistics(_waits(spark, folder), ["Model"], "wait")


def wait_density(spark: SparkSession, folder: str, points: int = 200) -> DataFrame:
    return distributions.kernel_density(_waits(spark, folder), ["Model"], "wait", points)


def positioned_waits(waits: DataFrame) -> DataFrame:
    """Rows with a wait, numbered 0 ... n-1 within each planner by increasing unreliability."""
    kept = waits.where(F.col("wait").isNotNull())
    return sequences.ordered_index(kept, [F.col(c).asc() for c in WAIT_ORDER], ["Model"])


def _bin_stats(df: DataFrame, keys: list[str]) -> DataFrame:
    agg = df.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("long").alias("n"), F.min("delta").alias("delta_min"), F.max("delta").alias("delta_max"),
        F.avg("delta").alias("delta_mean"), F.avg("wait").alias("wait_mean"), F.avg("pta").alias("pta_mean"),
    )
    med = group_quantiles(df, keys, "wait", [0.5], ["wait_median"]).drop("n")
    return join_keys(agg, med, keys)


def delta_bin_summary(spark: SparkSession, folder: str, q: int = 10) -> DataFrame:
    """Waiting per equal-count bin of unreliability (equal deltas may straddle bins)."""
    binned = sequences.equal_count_bins(positioned_waits(_waits(spark, folder)), ["Model"], "position", q)
    s = _bin_stats(binned, ["Model", "bin"])
    label = F.concat(F.lit("["), F.format_string("%.4f", F.col("delta_min")), F.lit(", "),
                     F.format_string("%.4f", F.col("delta_max")), F.lit("]"))
    return s.select("Model", "bin", "n", "delta_min", "delta_max", "delta_mean", "wait_mean", "wait_median",
                    "pta_mean", label.alias("label"))


def delta_level_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Waiting per Low / Mid / High tercile of unreliability; equal deltas share a level."""
    w = _waits(spark, folder).where(F.col("wait").isNotNull())
    t = group_quantiles(w, ["Model"], "delta", [1 / 3, 2 / 3], ["_t1", "_t2"]).drop("n")
    lv = join_keys(w, t, ["Model"]).withColumn(
        "level",
        F.when(F.col("delta") <= F.col("_t1"), "Low").when(F.col("delta") <= F.col("_t2"), "Mid").otherwise("High"),
    )
    s = _bin_stats(lv, ["Model", "level"])
    return s.select("Model", "level", "n", "delta_min", "delta_max", "delta_mean", "wait_mean", "wait_median", "pta_mean")


def rolling_wait_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Centred rolling mean and median over 50 rows, mean over 200, and EWMA (span 50)
    of waiting along increasing unreliability, per planner."""
    p = positioned_waits(_waits(spark, folder)).select("Model", "position", "delta", "wait")
    r = sequences.centred_rolling(
        p, ["Model"], "position", "wait",
        {"roll_mean_50": (50, "mean"), "roll_median_50": (50, "median"), "roll_mean_200": (200, "mean")},
    )
    e = sequences.ewma(r, ["Model"], "position", "wait", span=50, name="ewma_50")
    return e.select("Model", "position", "delta", "wait", "roll_mean_50", "roll_median_50", "roll_mean_200", "ewma_50")
