"""Jobs over the reconciled call history: cleaning, cohorts, delay statistics and sets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.columns import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from quayside.functions.scalars import composite_key, imo_text
from quayside.operators import distributions, sequences, summaries, uncertainty
from quayside.sources.tables import read_table


def clean_calls(calls: DataFrame) -> DataFrame:
    """Keep trustworthy calls and add calendar fields and the ship-type/agent key.

    A call is kept when its declared ETA is on the hour or half hour, its IMO is known
    and not a temporary 'TEMP' number, and its declaration status is exactly RCVD.  The
    declared ship type and agent replace the arrival's values.
    """
    ata = F.col("ARRIVED_ARRIVAL_TIME")
    kept = calls.where(
        F.minute("DUE_ETA").isin(0, 30)
        & F.col("IN_PORT_IMO_NO").isNotNull()
        & ~F.col("IN_PORT_IMO_NO").startswith("TEMP")
        & (F.col("DUE_PASI") == "RCVD")
    )
    return kept.select(
        "call_id",
        F.col("DUE_SHIP_TYPE").alias("ship_type"),
        F.col("DUE_AGENT_NAME").alias("agent_name"),
        F.month(ata).cast("int").alias("arrival_month"),
        F.to_date(ata).alias("arrival_day"),
        F.hour(ata).cast("int").alias("arrival_hour"),
        F.date_format(ata, "EEEE").alias("arrival_weekday"),
        F.trunc(F.to_date(ata), "month").alias("year_month"),
        composite_key(F.col("DUE_SHIP_TYPE"), F.col("DUE_AGENT_NAME")).alias("SHIPTYPE_AGENTNAME"),
    )


def clean_port_calls(spark: SparkSession, folder: str) -> DataFrame:
    return clean_calls(read_table(spark, folder, "port_calls"))


def add_vessel_attributes(calls: DataFrame, vessels: DataFrame) -> DataFrame:
    """Left join on IMO; the dimension key is a float written as a whole number.

    Repeated dimension rows fan out.  The dimension is small; adaptive execution turns
    the join into a broadcast once its measured size allows.
    """
    dims = vessels.select(imo_text(F.col("IMO")).alias("_imo"), "Length", "Beam", "GT", "Year")
    return calls.join(dims, calls["IN_PORT_IMO_NO"] == dims["_imo"], "left").drop("_imo")


def cohort(calls: DataFrame, vessels: DataFrame, ship_type: str = "CONTAINER") -> DataFrame:
    """One ship type's calls with vessel dimensions, all model features present and a
    service time between 1 and 36 hours inclusive."""
    typed = calls.where(F.col("ARRIVED_SHIP_TYPE") == ship_type)
    joined = add_vessel_attributes(typed, vessels)
    need = NUMERIC_FEATURES + CATEGORICAL_FEATURES
    return joined.dropna(subset=need).where(F.col("DEPARTED_SERVICE_TIME").between(1.0, 36.0))


def select_cohort(spark: SparkSession, folder: str, ship_type: str = "CONTAINER") -> DataFrame:
    c = cohort(read_table(spark, folder, "port_calls"), read_table(spark, folder, "vessel_dims"), ship_type)
    return c.select("call_id", "IN_PORT_IMO_NO", "Length", "Beam", "GT", "Year", "ARRIVED_AGENT_NAME",
                    "DUE_LAST_PORT", "DUE_ETA", "ARRIVAL_DELAY", "DEPARTED_SERVICE_TIME")


def active_features(spark: SparkSession, folder: str, ship_type: str = "CONTAINER") -> DataFrame:
    """Per origin port: which features vary in its calls and so can enter a fit.

    Numeric features always can; a categorical one can when it takes more than one
    value, null counting as a value.
    """
    c = cohort(read_table(spark, folder, "port_calls"), read_table(spark, folder, "vessel_dims"), ship_type)
    levels = c.groupBy("DUE_LAST_PORT").agg(
        *[(F.count_distinct(f) + F.max(F.col(f).isNull().cast("int"))).alias(f"_lv_{f}") for f in CATEGORICAL_FEATURES]
    )
    entries = [F.struct(F.lit(f).alias("feature"), F.lit(None).cast("long").alias("levels")) for f in NUMERIC_FEATURES]
    entries += [F.struct(F.lit(f).alias("feature"), F.col(f"_lv_{f}").cast("long").alias("levels")) for f in CATEGORICAL_FEATURES]
    rows = levels.select("DUE_LAST_PORT", F.explode(F.array(*entries)).alias("_e")).select("DUE_LAST_PORT", "_e.*")
    return rows.select("DUE_LAST_PORT", "feature",
                       (F.col("levels").isNull() | (F.col("levels") > 1)).alias("active"), "levels")


def delay_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly histogram of arrival delay over [-24, 24] with the share of non-negative delays."""
    return distributions.fixed_histogram(read_table(spark, folder, "port_calls"), "ARRIVAL_DELAY")


def port_delay_histograms(spark: SparkSession, folder: str, bins: int = 30) -> DataFrame:
    calls = read_table(spark, folder, "port_calls").where(F.col("DUE_LAST_PORT").isNotNull())
    return distributions.grouped_histogram(calls, ["DUE_LAST_PORT"], "ARRIVAL_DELAY", bins)


def port_delay_statistics(spark: SparkSession, folder: str) -> DataFrame:
    calls = read_table(spark, folder, "port_calls").where(F.col("DUE_LAST_PORT").isNotNull())
    return summaries.delay_statistics(calls, ["DUE_LAST_PORT"], "ARRIVAL_DELAY", "arrival_delay")


def group_call_counts(spark: SparkSession, folder: str) -> DataFrame:
    calls = read_table(spark, folder, "port_calls")
    return summaries.group_counts(
        calls, {"agent": "ARRIVED_AGENT_NAME", "port": "DUE_LAST_PORT", "ship_type": "ARRIVED_SHIP_TYPE"}
    )


def approx_port_delay_quantiles(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Sketch-based 10th, 50th and 90th percentiles per port (rank error about 1/accuracy)."""
    calls = read_table(spark, folder, "port_calls").where(
        F.col("DUE_LAST_PORT").isNotNull() & F.col("ARRIVAL_DELAY").isNotNull()
    )
    q = calls.groupBy("DUE_LAST_PORT").agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.percentile_approx("ARRIVAL_DELAY", [0.1, 0.5, 0.9], accuracy).alias("_q"),
    )
    return q.select("DUE_LAST_PORT", "n", F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"),
                    F.col("_q")[2].alias("p90"))


def port_delay_interval(spark: SparkSession, folder: str, min_radius: float = 0.0, power: float = 2.0) -> DataFrame:
    """Smallest interval of each origin port's delays; lower powers heed outliers less."""
    calls = read_table(spark, folder, "port_calls").where(F.col("DUE_LAST_PORT").isNotNull())
    if power != 2:
        found = uncertainty.power_interval(calls, ["DUE_LAST_PORT"], "ARRIVAL_DELAY", power)
        return found.select("DUE_LAST_PORT", "centre", F.greatest("radius", F.lit(float(min_radius))).alias("radius"), "n")
    return uncertainty.interval(calls, ["DUE_LAST_PORT"], "ARRIVAL_DELAY", min_radius).select(
        "DUE_LAST_PORT", "centre", "radius", "n"
    )


def delay_service_ellipsoid(spark: SparkSession, folder: str) -> DataFrame:
    calls = read_table(spark, folder, "port_calls").where(F.col("DUE_LAST_PORT").isNotNull())
    return uncertainty.ellipse(calls, ["DUE_LAST_PORT"], "ARRIVAL_DELAY", "DEPARTED_SERVICE_TIME")


def ellipsoid_scores(spark: SparkSession, folder: str) -> DataFrame:
    calls = read_table(spark, folder, "port_calls").where(F.col("DUE_LAST_PORT").isNotNull())
    sets = uncertainty.ellipse(calls, ["DUE_LAST_PORT"], "ARRIVAL_DELAY", "DEPARTED_SERVICE_TIME")
    scored = uncertainty.ellipse_scores(calls, sets, ["DUE_LAST_PORT"], "ARRIVAL_DELAY", "DEPARTED_SERVICE_TIME")
    return scored.select("call_id", "r1", "r2", "score", "inside")


def eta_order_index(spark: SparkSession, folder: str) -> DataFrame:
    """Global 0-based position of each call by declared ETA (nulls last), then call id."""
    calls = read_table(spark, folder, "port_calls").select("call_id", "DUE_ETA")
    idx = sequences.ordered_index(calls, [F.col("DUE_ETA").asc_nulls_last(), F.col("call_id").asc()])
    return idx.select("call_id", "position")


def month_table(calls: DataFrame, ts: str = "DUE_ETA") -> DataFrame:
    """Observed months numbered 1, 2, ... in time order.

    The table has one row per calendar month of history, so numbering it with an
    unpartitioned window is bounded by the calendar, not by the data.
    """
    months = calls.where(F.col(ts).isNotNull()).select(F.trunc(F.to_date(ts), "month").alias("month")).distinct()
    return months.withColumn("number", F.row_number().over(Window.orderBy("month")))


def month_fold_table(calls: DataFrame, width: int = 24, ts: str = "DUE_ETA") -> DataFrame:
    """(test_month, train_month, train_rank): each observed month numbered m > width is a
    test month trained on the observed months m - width ... m - 1, calendar gaps ignored."""
    m = month_table(calls, ts)
    tests = m.where(F.col("number") > width).select(
        F.col("month").alias("test_month"), F.col("number").alias("_tn"),
        F.explode(F.sequence(F.lit(1), F.lit(width))).alias("train_rank"),
    )
    trains = m.select(F.col("month").alias("train_month"), F.col("number").alias("_n"))
    pairs = tests.join(trains, tests["_tn"] - width - 1 + tests["train_rank"] == trains["_n"], "inner")
    return pairs.select("test_month", "train_month", F.col("train_rank").cast("int"))


def month_folds(spark: SparkSession, folder: str, width: int = 24) -> DataFrame:
    return month_fold_table(read_table(spark, folder, "port_calls"), width)


def day_fold_table(calls: DataFrame, train_days: int = 728, test_days: int = 7, ts: str = "ARRIVED_ARRIVAL_TIME") -> DataFrame:
    """Daily folds: an observed day d starts a fold when every one of the ``train_days``
    days before it is observed and at least ``test_days`` of d ... d + test_days are.

    Works on one row per observed day (bounded by the calendar)."""
    days = calls.where(F.col(ts).isNotNull()).groupBy(F.to_date(ts).alias("day")).agg(F.count(F.lit(1)).alias("_c"))
    days = days.withColumn("_i", F.datediff("day", F.lit("1970-01-01").cast("date")))
    w_train = Window.orderBy("_i").rangeBetween(-train_days, -1)
    w_test = Window.orderBy("_i").rangeBetween(0, test_days)
    d = days.select(
        "day",
        F.count(F.lit(1)).over(w_train).alias("_tr_days"), F.sum("_c").over(w_train).alias("train_calls"),
        F.count(F.lit(1)).over(w_test).alias("test_days_present"), F.sum("_c").over(w_test).alias("test_calls"),
    )
    return d.where((F.col("_tr_days") == train_days) & (F.col("test_days_present") >= test_days)).select(
        F.col("day").alias("test_start"), F.lit(train_days).cast("int").alias("train_days"),
        F.col("test_days_present").cast("int"), F.col("train_calls").cast("long"), F.col("test_calls").cast("long"),
    )


def day_folds(spark: SparkSession, folder: str, train_days: int = 728, test_days: int = 7) -> DataFrame:
    return day_fold_table(read_table(spark, folder, "port_calls"), train_days, test_days)


def port_target_encoding(spark: SparkSession, folder: str, width: int = 12) -> DataFrame:
    """Per monthly fold, origin-port delay statistics from the training months only.

    Each call is copied once to every fold it trains (at most ``width`` copies), so the
    statistics of a fold never see its own test month.
    """
    calls = read_table(spark, folder, "port_calls").select("call_id", "DUE_ETA", "DUE_LAST_PORT", "ARRIVAL_DELAY")
    calls = calls.withColumn("_month", F.trunc(F.to_date("DUE_ETA"), "month"))
    folds = month_fold_table(calls, width)
    train = calls.where(F.col("DUE_LAST_PORT").isNotNull()).join(
        folds.select("test_month", F.col("train_month").alias("_month")), "_month"
    )
    stats = summaries.delay_statistics(train, ["test_month", "DUE_LAST_PORT"], "ARRIVAL_DELAY", "arrival_delay")
    tests = calls.join(folds.select(F.col("test_month").alias("_month")).distinct(), "_month").withColumn(
        "test_month", F.col("_month")
    )
    out = tests.join(stats, ["test_month", "DUE_LAST_PORT"], "left")
    return out.select("test_month", "call_id", "arrival_delay_mean", "arrival_delay_std", "arrival_delay_median",
                      "arrival_delay_count")


def delay_history_features(spark: SparkSession, folder: str) -> DataFrame:
    from quayside.operators.history import delay_history
    calls = read_table(spark, folder, "port_calls")
    return delay_history(calls, "call_id", "ARRIVED_ARRIVAL_TIME", "ARRIVAL_DELAY")


def lagged_day_features(spark: SparkSession, folder: str) -> DataFrame:
    from quayside.operators.history import lagged_days
    calls = read_table(spark, folder, "port_calls")
    return lagged_days(calls, "call_id", "ARRIVED_ARRIVAL_TIME", "ARRIVAL_DELAY")
