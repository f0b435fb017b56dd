"""Jobs on how the port itself fares: how busy its berths are and which days stand out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.operators import uncertainty
from quayside.session import written
from quayside.sources.tables import read_table

MEASURES = ["calls", "mean_delay", "mean_service"]
BEFORE = ["calls_before", "mean_delay_before"]


def unusual_port_days(spark: SparkSession, folder: str, months: int = 12, least_days: int = 30) -> DataFrame:
    """How far each day's calls, mean delay and mean service time together stray from what
    the previous ``months`` calendar months and the day before suggest.

    A month's history gives a three-dimensional ellipsoid whose centre moves with the calls
    and the mean delay of the day before; a score above 1 lies outside it.  Calls are
    reduced to one row a day first, and only those rows are copied to the months they serve.
    Days without a known service time or without calls on the day before are left out, as
    are months with fewer than ``least_days`` days of history.
    """
    calls = read_table(spark, folder, "port_calls").where("ARRIVED_ARRIVAL_TIME is not null")
    daily = written(calls.groupBy(F.to_date("ARRIVED_ARRIVAL_TIME").alias("day")).agg(
        F.count(F.lit(1)).alias("calls"), F.avg("ARRIVAL_DELAY").alias("mean_delay"),
        F.avg("DEPARTED_SERVICE_TIME").alias("mean_service")))
    before = daily.select(F.date_add("day", 1).alias("day"), F.col("calls").alias(BEFORE[0]), F.col("mean_delay").alias(BEFORE[1]))
    used = daily.where("mean_service is not null").join(before, "day").withColumn("month", F.trunc("day", "month"))
    later = F.explode(F.sequence(F.lit(1), F.lit(months))).alias("later")
    history = used.select("*", later).withColumn("month", F.add_months("month", F.col("later")))
    sets = uncertainty.ellipsoid(history, ["month"], MEASURES, BEFORE).where(F.col("n") >= least_days)
    return uncertainty.ellipsoid_scores(used, sets, ["month"], MEASURES, BEFORE).select("day", *MEASURES, "score", "inside")


def berth_utilisation(spark: SparkSession, folder: str) -> DataFrame:
    """Busy hours, their share and the longest idle time of each berth in each month, from
    its first arrival to its last departure.

    Stays are cut at the ends of months.  Of those that begin at the same moment only the
    longest counts, so repeated calls do not matter and a busy berth's month stays small.
    Idle time is what lies between the latest end so far and the next start.
    """
    begin, end = F.col("begin"), F.col("end")
    stays = read_table(spark, folder, "port_calls").select(
        F.col("DEPARTED_LAST_BERTH").alias("berth"), F.col("ARRIVED_ARRIVAL_TIME").alias("begin"), F.col("DEPARTED_ATD_TIME").alias("end")
    ).where("berth is not null and end > begin").groupBy("berth", "begin").agg(F.max("end").alias("end"))
    month = lambda at: F.trunc(F.to_date(at), "month")
    each_month = lambda first, last: F.explode(F.sequence(month(first), month(last), F.expr("interval 1 month"))).alias("month")
    opens, closes = F.col("month").cast("timestamp_ntz"), F.add_months("month", 1).cast("timestamp_ntz")
    parts = stays.select("berth", "begin", "end", each_month(begin, end)).select(
        "berth", "month", F.greatest(begin, opens).alias("begin"), F.least(end, closes).alias("end")
    ).groupBy("berth", "month", "begin").agg(F.max("end").alias("end"))

    length = lambda a, b: F.timestamp_diff("MICROSECOND", a, b)
    so_far = Window.partitionBy("berth", "month").orderBy("begin").rowsBetween(Window.unboundedPreceding, -1)
    idle = F.greatest(length(F.coalesce(F.max("end").over(so_far), opens), begin), F.lit(0))
    used = parts.withColumn("idle", idle).groupBy("berth", "month").agg(
        F.sum("idle").alias("idle"), F.max("idle").alias("longest"), F.max("end").alias("end"))
    used = used.withColumn("last", length(end, closes))

    open_months = stays.groupBy("berth").agg(F.min("begin").alias("begin"), F.max("end").alias("end")).select("berth", each_month(begin, end))
    whole = length(opens, closes)
    busy = whole - F.coalesce(F.col("idle") + F.col("last"), whole)
    return open_months.join(used, ["berth", "month"], "left").select(
        "berth", "month", (busy / 3.6e9).alias("busy_hours"), (busy / whole).alias("utilisation"),
        (F.coalesce(F.greatest("longest", "last"), whole) / 3.6e9).alias("longest_idle_hours"))
