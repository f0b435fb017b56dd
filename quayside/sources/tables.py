"""Declared schemas of the port-call tables and a reader that applies them.

Reading with a declared schema keeps column types stable across files and lets the
parquet scan prune columns and push filters down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DateType, DoubleType, IntegerType, LongType, StringType, StructField, StructType,
    TimestampNTZType,
)

from quayside.columns import FEED_FIELDS, INDICATORS


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


S, D, L, I, T, DT = StringType(), DoubleType(), LongType(), IntegerType(), TimestampNTZType(), DateType()

SCHEMAS: dict[str, StructType] = {
    "feed_records": _schema(("source_file", S), ("record_pos", I), *[(f, S) for f in FEED_FIELDS]),
    "feed_files": _schema(("archive", S), ("member", S), ("content", S)),
    "port_calls": _schema(
        ("call_id", L), ("ARRIVED_VESSEL_NAME", S), ("ARRIVED_CALL_SIGN", S), ("ARRIVED_SHIP_TYPE", S),
        ("ARRIVED_AGENT_NAME", S), ("ARRIVED_ARRIVAL_TIME", T), ("ARRIVED_CURRENT_LOCATION", S),
        ("DUE_SHIP_TYPE", S), ("DUE_AGENT_NAME", S), ("DUE_ETA", T), ("DUE_LAST_PORT", S), ("DUE_PASI", S),
        ("IN_PORT_ARRIVAL_TIME", T), ("IN_PORT_IMO_NO", S), ("IN_PORT_FLAG", S), ("DEPARTED_ATD_TIME", T),
        ("DEPARTED_LAST_BERTH", S), ("ARRIVAL_DELAY", D), ("DEPARTED_SERVICE_TIME", D),
    ),
    "vessel_dims": _schema(("IMO", D), ("Length", D), ("Beam", D), ("GT", D), ("Year", D)),
    "vessel_pages": _schema(("page_id", L), ("imo", S), ("html", S)),
    "day_instances": _schema(
        ("instance_day", DT), ("seq", L), ("ARRIVED_CALL_SIGN", S), ("ARRIVED_SHIP_TYPE", S),
        ("ARRIVED_AGENT_NAME", S), ("DUE_LAST_PORT", S), ("ARRIVED_ARRIVAL_TIME", T), ("DUE_ETA", T),
        ("ARRIVAL_DELAY", D), ("DEPARTED_SERVICE_TIME", D), ("sigma", D), ("pred_delay", D),
        ("ATA", D), ("ETA", D), ("PTA", D), ("s", D),
    ),
    "experiment_results": _schema(("Model", S), ("Stage", I), ("instance", S), *[(c, D) for c in INDICATORS]),
    "vessel_waits": _schema(("Model", S), ("instance", S), ("vessel", L), ("delta", D), ("wait", D), ("pta", D)),
    "track_points": _schema(("MMSI", L), ("LON", D), ("LAT", D), ("speed", D), ("report_time", T)),
    "terminal_calls": _schema(
        ("call_id", L), ("ARRIVED_SHIP_TYPE", S), ("ARRIVED_AGENT_NAME", S), ("DUE_LAST_PORT", S), ("IN_PORT_IMO_NO", S),
        ("Length", D), ("Beam", D), ("GT", D), ("ARRIVED_ARRIVAL_TIME", T), ("DUE_ETA", T), ("ARRIVAL_DELAY", D),
        ("DEPARTED_SERVICE_TIME", D),
    ),
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of ``folder`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(folder, name))
