"""A live board of every ship: in port or not, last arrival and departure, next due.

The stream keeps four values per call sign in Spark's state store: the latest arrival, the
latest departure and the last declaration in source order.  All are maxima, so repeated
records and the order in which files come do not change the board.  Each micro-batch upserts
the ships it changed; a restart resumes from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.scalars import feed_of
from quayside.session import run_folder
from quayside.sources.feeds import event_time
from quayside.sources.tables import table_path
from quayside.streaming.feed_snapshots import run_update_stream

CHANGES = (
    "CALL_SIGN string, last_arrival timestamp_ntz, last_departure timestamp_ntz, "
    "due struct<source_file: string, record_pos: int, at: timestamp_ntz, LAST_PORT: string>, batch_id int"
)


def ship_states(records: DataFrame) -> DataFrame:
    """Latest arrival, departure and declaration per call sign, of a stream or a batch of
    feed records.  Records without a readable time or a call sign are ignored."""
    timed = records.withColumn("feed", feed_of(F.col("source_file"))).withColumn("at", event_time(F.col("feed")))
    latest = lambda feeds, value: F.max(F.when(F.col("feed").isin(feeds), value))
    return timed.where("at is not null and CALL_SIGN is not null").groupBy("CALL_SIGN").agg(
        latest(["ARRIVED", "IN_PORT"], F.col("at")).alias("last_arrival"),
        latest(["DEPARTED"], F.col("at")).alias("last_departure"),
        latest(["DUE"], F.struct("source_file", "record_pos", "at", "LAST_PORT")).alias("due"))


def board(states: DataFrame) -> DataFrame:
    """One line per ship; a declaration counts while it lies after the ship's last moves."""
    later = lambda a, b: F.coalesce(F.col(a) > F.col(b), F.lit(True))
    ahead = later("due.at", "last_arrival") & later("due.at", "last_departure")
    gone = F.coalesce(F.col("last_departure") > F.col("last_arrival"), F.lit(False))
    return states.select(
        "CALL_SIGN", (F.col("last_arrival").isNotNull() & ~gone).alias("in_port"), "last_arrival", "last_departure",
        F.when(ahead, F.col("due.at")).alias("next_eta"), F.when(ahead, F.col("due.LAST_PORT")).alias("next_from"))


def current_board(spark: SparkSession, changes_path: str) -> DataFrame:
    """The board after the latest change of each ship."""
    changes = spark.read.schema(CHANGES).parquet(changes_path)
    state = F.max_by(F.struct("last_arrival", "last_departure", "due"), "batch_id").alias("state")
    return board(changes.groupBy("CALL_SIGN").agg(state).select("CALL_SIGN", "state.*"))


def vessel_status_board(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Stream the feed record table into the board and return it."""
    if work is None:
        work = run_folder(spark, "status-board")
    return current_board(spark, run_update_stream(spark, table_path(folder, "feed_records"), work, ship_states, CHANGES))
