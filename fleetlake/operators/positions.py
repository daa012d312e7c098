"""Where vehicles stand still: recurring stop locations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.geo import position_class
from fleetlake.functions.time import utc_date

# Grid step of stop locations in degrees (about 110 m of latitude).
STOP_CELL_DEG = 0.001


def stop_location_clusters(
    silver: DataFrame, cell_deg: float = STOP_CELL_DEG, min_vehicles: int = 2, min_days: int = 2
) -> DataFrame:
    """Recurring stop locations: grid cells where stationary reports gather.

    Stationary reports (velocity 0, valid position) are snapped to a grid of
    ``cell_deg`` degrees. A cell is a recurring stop when at least
    ``min_vehicles`` vehicles stood there, or one vehicle did on at least
    ``min_days`` days. Per cell: centroid, stops, vehicles, days and the
    first and last stop time. A grouped aggregate, so no pairwise distance
    between reports is ever computed.
    """
    stops = silver.where(
        (F.col("velocity") == 0) & F.col("timestamp").isNotNull() & (position_class() == "valid")
    ).select(
        "vin",
        "timestamp",
        "latitude",
        "longitude",
        F.floor(F.col("latitude") / cell_deg).cast("long").alias("cell_lat"),
        F.floor(F.col("longitude") / cell_deg).cast("long").alias("cell_lon"),
    )
    cells = stops.groupBy("cell_lat", "cell_lon").agg(
        F.avg("latitude").alias("center_latitude"),
        F.avg("longitude").alias("center_longitude"),
        F.count("*").alias("stops"),
        F.count_distinct("vin").alias("vehicles"),
        F.count_distinct(utc_date("timestamp")).alias("days"),
        F.min("timestamp").alias("first_stop"),
        F.max("timestamp").alias("last_stop"),
    )
    return cells.where((F.col("vehicles") >= min_vehicles) | (F.col("days") >= min_days))
