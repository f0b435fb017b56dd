"""Jobs over berth-planning experiment results: planner summaries relative to the
declared-time baseline, budget tables, indicator series and best planners."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.columns import BASELINE_MODEL, INDICATORS
from quayside.functions.scalars import normalize_model_label, round_half_even
from quayside.session import run_folder
from quayside.sources.sinks import write_csv_table
from quayside.sources.tables import read_table


def normalized_results(results: DataFrame) -> DataFrame:
    """Experiment rows with planner labels normalised (run suffix dropped, RS(PTA) -> RS)."""
    return results.withColumn("Model", normalize_model_label(F.col("Model")))


def _results(spark: SparkSession, folder: str) -> DataFrame:
    return normalized_results(read_table(spark, folder, "experiment_results"))


def model_summary(spark: SparkSession, folder: str) -> DataFrame:
    r = _results(spark, folder)
    return r.groupBy("Model").agg(F.count(F.lit(1)).cast("long").alias("rows"), *[F.avg(c).alias(c) for c in INDICATORS])


def _with_baseline(means: DataFrame, keys: list[str]) -> DataFrame:
    base = means.where(F.col("Model") == BASELINE_MODEL).select(
        *keys, F.lit(True).alias("_has_base"), *[F.col(c).alias(f"_b_{c}") for c in INDICATORS]
    )
    return means.join(base, keys, "left")


def _ratio(c: str) -> F.Column:
    b = F.col(f"_b_{c}")
    return F.when(b.isNotNull() & (b != 0), F.col(c) / b)


def normalize_to_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Per stage and planner, indicator means over the DM(ETA) means of the same stage
    (3 decimals); a stage without DM(ETA) keeps plain means."""
    means = _results(spark, folder).groupBy("Stage", "Model").agg(*[F.avg(c).alias(c) for c in INDICATORS])
    t = _with_baseline(means, ["Stage"])
    has = F.col("_has_base").isNotNull()
    return t.select("Stage", "Model", *[F.when(has, round_half_even(_ratio(c), 3)).otherwise(F.col(c)).alias(c)
                                        for c in INDICATORS])


def stage_summary_table(results: DataFrame, stages: list[int]) -> DataFrame:
    """Mean per (planner, stage), the unweighted mean over the chosen stages, then the
    ratio to the DM(ETA) planner's value (null for a zero or missing baseline)."""
    per_stage = results.where(F.col("Stage").isin(stages)).groupBy("Model", "Stage").agg(
        *[F.avg(c).alias(c) for c in INDICATORS]
    )
    per_model = per_stage.groupBy("Model").agg(*[F.avg(c).alias(c) for c in INDICATORS])
    base = per_model.where(F.col("Model") == BASELINE_MODEL).select(*[F.col(c).alias(f"_b_{c}") for c in INDICATORS])
    # the baseline is a single row
    t = per_model.join(base, F.lit(True), "left")
    return t.select("Model", *[_ratio(c).alias(c) for c in INDICATORS])


def stage_summary(spark: SparkSession, folder: str, stages: list[int] | None = None, out: str | None = None) -> DataFrame:
    """The normalised planner summary for a stage selection, also written as a CSV file."""
    stages = stages or [1]
    table = stage_summary_table(_results(spark, folder), stages)
    path = out or f"{run_folder(spark, 'stage-summary')}/stage-{'-'.join(map(str, stages))}.csv"
    write_csv_table(table, path, single_file=True)
    return table


def budget_table(spark: SparkSession, folder: str, metric: str = "WT_R1p0_T0", stages: list[int] | None = None) -> DataFrame:
    """For one indicator: the robust planner's normalised value at each budget beside the baseline."""
    s = stage_summary_table(_results(spark, folder), stages or [1])
    rs = s.where(F.col("Model").rlike(r"^RS-[0-9]+(\.[0-9]+)?$")).select(
        F.regexp_extract("Model", r"^RS-(.*)$", 1).cast("double").alias("alpha"), F.col(metric).alias("value")
    )
    base = s.where(F.col("Model") == BASELINE_MODEL).select(F.col(metric).alias("baseline"))
    t = rs.join(base, F.lit(True), "left")
    # one row per budget label: a handful of rows
    return t.select("alpha", "value", "baseline", F.row_number().over(Window.orderBy("alpha")).cast("int").alias("rank"))


_NAME = re.compile(r"^(TP|TE|WT|Var|Cvar)_R([0-9p]+)_([TE])([0-9p]+)$")


def _indicator_entry(c: str) -> F.Column:
    m = _NAME.match(c)
    metric, ratio, kind, level = m.group(1), m.group(2), m.group(3), m.group(4)
    return F.struct(
        F.lit(metric).alias("metric"), F.lit(float(ratio.replace("p", "."))).alias("ratio"),
        F.lit(kind).alias("kind"), F.lit(float(level.replace("p", "."))).alias("level"), F.col(c).alias("value"),
    )


def indicator_trends(spark: SparkSession, folder: str, stages: list[int] | None = None) -> DataFrame:
    """Packed indicator names turned into long series (metric, ratio, kind, level, value)."""
    s = stage_summary_table(_results(spark, folder), stages or [1])
    return s.select("Model", F.explode(F.array(*[_indicator_entry(c) for c in INDICATORS])).alias("_e")).select(
        "Model", "_e.*"
    )


def best_model(spark: SparkSession, folder: str) -> DataFrame:
    """Per stage and indicator, the planner with the lowest mean (ties: first label)."""
    means = _results(spark, folder).groupBy("Stage", "Model").agg(*[F.avg(c).alias(c) for c in INDICATORS])
    long = means.select(
        "Stage", "Model",
        F.explode(F.array(*[F.struct(F.lit(c).alias("indicator"), F.col(c).alias("v")) for c in INDICATORS])).alias("_e"),
    ).select("Stage", "Model", "_e.*").where(F.col("v").isNotNull())
    best = long.groupBy("Stage", "indicator").agg(F.min(F.struct("v", "Model")).alias("_b"))
    return best.select("Stage", "indicator", F.col("_b.Model").alias("best_model"), F.col("_b.v").alias("best_value"))


def compare_models_table(results: DataFrame, models: list[str] | None = None, keys: tuple[str, ...] = ("instance",)) -> DataFrame:
    """Per instance, one row per indicator and one column per planner label.

    ``models`` lists the planner columns (the labels found are used when omitted; they
    are a handful of values, read from a distinct aggregate)."""
    r = normalized_results(results)
    means = r.groupBy(*keys, "Model").agg(*[F.avg(c).alias(c) for c in INDICATORS])
    long = means.select(*keys, "Model", F.explode(F.array(*[
        F.struct(F.lit(c).alias("indicator"), F.col(c).alias("value")) for c in INDICATORS])).alias("_e")).select(
        *keys, "Model", "_e.*")
    if models is None:
        models = sorted(row[0] for row in r.select("Model").distinct().collect())
    return long.groupBy(*keys, "indicator").pivot("Model", models).agg(F.first("value"))


def compare_models(spark: SparkSession, folder: str) -> DataFrame:
    """Per instance and indicator, the mean of every planner side by side."""
    return compare_models_table(read_table(spark, folder, "experiment_results"))
