"""Silver layer: cleaned and standardised messages."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.gear import decode_gear
from fleetlake.functions.text import unicode_trim
from fleetlake.schema import BRONZE_COLUMNS, MESSAGE_COLUMNS, SILVER_COLUMNS


def has_vin(vin="vin") -> Column:
    """True when the vin is present and not blank after trimming space separators."""
    v = F.col(vin)
    return v.isNotNull() & (unicode_trim(v) != "")


def cleanse(bronze: DataFrame, keep=()) -> DataFrame:
    """Bronze rows to silver rows: one narrow filter and projection, no shuffle.

    Drops rows whose vin is NULL or blank (the vin itself stays untrimmed),
    trims space separators from manufacturer, decodes the gear and renames
    the camel-case columns. Repeats are kept. ``keep`` names bronze columns
    (such as ``received_at``) to carry after the silver columns.
    """
    return bronze.where(has_vin()).select(
        "vin",
        unicode_trim("manufacturer").alias("manufacturer"),
        "year",
        "model",
        "latitude",
        "longitude",
        "timestamp",
        "velocity",
        F.col("frontLeftDoorState").alias("front_left_door_state"),
        F.col("wipersState").alias("wipers_state"),
        decode_gear("gearPosition").alias("gear_position"),
        F.col("driverSeatbeltState").alias("driver_seatbelt_state"),
        "date",
        "hour",
        *keep,
    )


def rejects(bronze: DataFrame) -> DataFrame:
    """Bronze rows that :func:`cleanse` drops, with reason 'null_vin' or 'blank_vin'."""
    return bronze.where(~has_vin()).select(
        *BRONZE_COLUMNS,
        F.when(F.col("vin").isNull(), F.lit("null_vin")).otherwise(F.lit("blank_vin")).alias("reason"),
    )


def validate_scope(date: str | None, hour: int | None) -> None:
    """Reject an hour without a date, an hour outside 0-23 or a malformed date."""
    if hour is not None:
        if date is None:
            raise ValueError("an hour scope requires a date")
        if isinstance(hour, bool) or not isinstance(hour, int) or not 0 <= hour <= 23:
            raise ValueError(f"hour must be an integer in 0-23, got {hour!r}")
    if date is not None:
        _dt.date.fromisoformat(date)


def in_scope(df: DataFrame, date: str | None, hour: int | None = None) -> DataFrame:
    """Rows of one date, or one date and hour, as a filter on the partition columns.

    On a table partitioned by (date, hour) this becomes a partition filter,
    so only the folders in scope are listed and read.
    """
    validate_scope(date, hour)
    if date is None:
        return df
    cond = F.col("date") == F.lit(date).cast("date")
    if hour is not None:
        cond = cond & (F.col("hour") == F.lit(hour))
    return df.where(cond)


def dedup(silver: DataFrame) -> DataFrame:
    """Distinct silver rows over all columns (NULL equals NULL, NaN equals NaN)."""
    return silver.select(*SILVER_COLUMNS).distinct()


def silver_with_raw(bronze: DataFrame) -> DataFrame:
    """Silver rows that keep the raw gear and manufacturer text beside the cleaned values."""
    return bronze.where(has_vin()).select(
        "vin",
        F.col("gearPosition").alias("raw_gear"),
        decode_gear("gearPosition").alias("gear_position"),
        F.col("manufacturer").alias("raw_manufacturer"),
        unicode_trim("manufacturer").alias("manufacturer"),
    )


__all__ = [
    "MESSAGE_COLUMNS",
    "cleanse",
    "dedup",
    "has_vin",
    "in_scope",
    "rejects",
    "silver_with_raw",
    "validate_scope",
]
