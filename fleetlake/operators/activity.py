"""Fleet activity and speed statistics: plain grouped aggregates with map-side partial phases."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.geo import position_class
from fleetlake.operators.silver import has_vin


def hourly_fleet_activity(silver: DataFrame) -> DataFrame:
    """Per UTC (date, hour): messages, vehicles, missing speeds, peak and mean speed."""
    return silver.groupBy("date", "hour").agg(
        F.count("*").alias("messages"),
        F.count_distinct("vin").alias("vehicles"),
        F.count_if(F.col("velocity").isNull()).alias("null_velocity"),
        F.max("velocity").alias("peak_velocity"),
        F.avg("velocity").alias("mean_velocity"),
    )


def daily_vehicle_summary(silver: DataFrame) -> DataFrame:
    """Per (vin, UTC date): messages, first and last report, peak and mean speed, moving reports."""
    return (
        silver.where(F.col("date").isNotNull())
        .groupBy("vin", "date")
        .agg(
            F.count("*").alias("messages"),
            F.min("timestamp").alias("first_timestamp"),
            F.max("timestamp").alias("last_timestamp"),
            F.max("velocity").alias("peak_velocity"),
            F.avg("velocity").alias("mean_velocity"),
            F.count_if(F.col("velocity") > 0).alias("moving"),
        )
    )


def manufacturer_velocity_stats(silver: DataFrame) -> DataFrame:
    """Per manufacturer: vehicles, messages and the exact continuous p50 and p95 of speed."""
    pct = F.percentile(F.col("velocity"), F.array(F.lit(0.5), F.lit(0.95)))
    return (
        silver.groupBy("manufacturer")
        .agg(F.count_distinct("vin").alias("vehicles"), F.count("*").alias("messages"), pct.alias("p"))
        .select("manufacturer", "vehicles", "messages", F.col("p")[0].alias("p50"), F.col("p")[1].alias("p95"))
    )


def hourly_velocity_percentiles(silver: DataFrame) -> DataFrame:
    """Per UTC hour: exact continuous p50, p95 and p99 of speed, and how many speeds."""
    pct = F.percentile(F.col("velocity"), F.array(F.lit(0.5), F.lit(0.95), F.lit(0.99)))
    return (
        silver.where(F.col("date").isNotNull() & F.col("velocity").isNotNull())
        .groupBy("date", "hour")
        .agg(F.count("*").alias("velocities"), pct.alias("p"))
        .select(
            "date", "hour", "velocities", F.col("p")[0].alias("p50"), F.col("p")[1].alias("p95"), F.col("p")[2].alias("p99")
        )
    )


def velocity_histogram(silver: DataFrame, width: int = 10) -> DataFrame:
    """Speeds in ``width``-unit buckets (floor, so -1 falls in -10): messages and vehicles."""
    bucket = (F.floor(F.col("velocity") / width) * width).cast("long")
    return (
        silver.where(F.col("velocity").isNotNull())
        .groupBy(bucket.alias("bucket"))
        .agg(F.count("*").alias("messages"), F.count_distinct("vin").alias("vehicles"))
    )


def vehicle_profile(silver: DataFrame) -> DataFrame:
    """One row per vehicle: representative make, model, year; peak speed; reporting span."""
    return silver.groupBy("vin").agg(
        F.min("manufacturer").alias("manufacturer"),
        F.min("model").alias("model"),
        F.min("year").alias("year"),
        F.count_distinct("year").alias("distinct_years"),
        F.max("velocity").alias("peak_velocity"),
        F.count("*").alias("messages"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
    )


def late_arrivals(bronze: DataFrame) -> DataFrame:
    """Per event hour: messages, arrivals over an hour and a day late, and the largest lag."""
    lag = F.unix_millis("received_at") - F.col("timestamp")
    return (
        bronze.where(F.col("timestamp").isNotNull())
        .withColumn("lag", lag)
        .groupBy("date", "hour")
        .agg(
            F.count("*").alias("messages"),
            F.count_if(F.col("lag") > 3_600_000).alias("late_1h"),
            F.count_if(F.col("lag") > 86_400_000).alias("late_1d"),
            F.max("lag").alias("max_lag_ms"),
        )
    )


def partition_counts(bronze: DataFrame) -> DataFrame:
    """Per bronze (date, hour): bronze rows, silver rows and silver vehicles, in one aggregate."""
    kept = has_vin()
    return bronze.groupBy("date", "hour").agg(
        F.count("*").alias("bronze_rows"),
        F.count_if(kept).alias("silver_rows"),
        F.count_distinct(F.when(kept, F.col("vin"))).alias("vehicles"),
    )


def coordinate_quality(silver: DataFrame) -> DataFrame:
    """Per vehicle: reports, and how many have a missing, invalid, zero or valid position."""
    cls = position_class()
    return silver.groupBy("vin").agg(
        F.count("*").alias("messages"),
        F.count_if(cls == "missing").alias("missing"),
        F.count_if(cls == "invalid").alias("invalid"),
        F.count_if(cls == "zero").alias("zero"),
        F.count_if(cls == "valid").alias("valid"),
    )


def geo_grid_activity(silver: DataFrame) -> DataFrame:
    """Daily messages and vehicles per tenth-of-a-degree cell, over valid positions."""
    return (
        silver.where(F.col("date").isNotNull() & (position_class() == "valid"))
        .groupBy(
            "date",
            F.floor(F.col("latitude") * 10).cast("int").alias("cell_lat"),
            F.floor(F.col("longitude") * 10).cast("int").alias("cell_lon"),
        )
        .agg(F.count("*").alias("messages"), F.count_distinct("vin").alias("vehicles"))
    )


def last_known_position(silver: DataFrame) -> DataFrame:
    """Each vehicle's most recent valid position; ties to the larger latitude, then longitude."""
    best = (
        silver.where(F.col("timestamp").isNotNull() & (position_class() == "valid"))
        .groupBy("vin")
        .agg(F.max(F.struct("timestamp", "latitude", "longitude")).alias("p"))
    )
    return best.select("vin", "p.timestamp", "p.latitude", "p.longitude")
