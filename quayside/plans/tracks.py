"""Jobs over vessel position reports and stored vessel pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.geo import NAUTICAL_MILE_M, with_vincenty_metres
from quayside.functions.scalars import add_hours
from quayside.sources.pages import vessel_attributes
from quayside.sources.tables import read_table

# Default port centre (degrees): the anchorage the position reports converge on.
PORT_LAT, PORT_LON = 22.30, 114.17


def estimate_position_eta(track: DataFrame, lat0: float = PORT_LAT, lon0: float = PORT_LON) -> DataFrame:
    """Distance to the port centre in nautical miles, hours to go at the reported speed
    and the implied arrival time; any invalid input gives null for all three."""
    lat, lon, spd = F.col("LAT"), F.col("LON"), F.col("speed")
    valid = (lat.between(-90, 90) & lon.between(-180, 180) & (spd > 0) & F.col("report_time").isNotNull())
    t = with_vincenty_metres(track, lat, lon, F.lit(float(lat0)), F.lit(float(lon0)), "_m")
    t = t.withColumn("distance_nm", F.when(valid, F.col("_m") / NAUTICAL_MILE_M))
    t = t.withColumn("eta_hours", F.when(F.col("distance_nm").isNotNull(), F.col("distance_nm") / spd))
    t = t.withColumn("eta", add_hours(F.col("report_time"), F.col("eta_hours")))
    return t.select("MMSI", "report_time", "distance_nm", "eta_hours", "eta")


def position_eta(spark: SparkSession, folder: str, lat0: float = PORT_LAT, lon0: float = PORT_LON) -> DataFrame:
    return estimate_position_eta(read_table(spark, folder, "track_points"), lat0, lon0)


def vessel_attributes_from_pages(spark: SparkSession, folder: str) -> DataFrame:
    return vessel_attributes(read_table(spark, folder, "vessel_pages"))
