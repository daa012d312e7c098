"""Integrity audits: repeated and conflicting messages, vehicle-id and attribute conflicts, decodes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.functions.gear import decode_gear
from fleetlake.functions.text import canonical_vin, unicode_trim
from fleetlake.schema import MESSAGE_COLUMNS


def duplicate_messages(messages: DataFrame) -> DataFrame:
    """Groups of equal messages (all 12 fields, NULL equal to NULL) delivered more than once."""
    return (
        messages.groupBy(*MESSAGE_COLUMNS)
        .agg(
            F.count("*").alias("copies"),
            F.count_distinct("fetch_id").alias("fetches"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
        )
        .where(F.col("copies") > 1)
        .select("vin", "timestamp", "velocity", "copies", "fetches", "first_received_at", "last_received_at")
    )


def conflicting_messages(messages: DataFrame) -> DataFrame:
    """(vin, timestamp) pairs reported with more than one distinct message.

    Distinct messages are counted after a first aggregate over all 12
    fields, so repeats collapse map-side before the pair-level shuffle.
    """
    versions = (
        messages.where(F.col("vin").isNotNull() & F.col("timestamp").isNotNull())
        .groupBy(*MESSAGE_COLUMNS)
        .agg(F.count("*").alias("n"))
    )
    return (
        versions.groupBy("vin", "timestamp")
        .agg(F.count("*").alias("versions"), F.sum("n").cast("long").alias("rows"))
        .where(F.col("versions") > 1)
    )


def vin_spelling_conflicts(silver: DataFrame) -> DataFrame:
    """Raw vins that differ only by case or surrounding spaces from another raw vin."""
    per_vin = silver.groupBy("vin").agg(F.count("*").alias("messages")).withColumn("canonical", canonical_vin("vin"))
    spellings = F.count("*").over(Window.partitionBy("canonical"))
    return (
        per_vin.withColumn("spellings", spellings)
        .where(F.col("spellings") > 1)
        .select("canonical", "vin", "messages", "spellings")
    )


def attribute_conflicts(silver: DataFrame) -> DataFrame:
    """Vehicles reporting more than one model year, manufacturer or model."""
    combos = silver.select("vin", "year", "manufacturer", "model").distinct()
    per_vin = combos.groupBy("vin").agg(
        F.count_distinct("year").alias("years"),
        F.count_distinct("manufacturer").alias("manufacturers"),
        F.count_distinct("model").alias("models"),
        F.min("year").alias("min_year"),
        F.max("year").alias("max_year"),
    )
    return per_vin.where((F.col("years") > 1) | (F.col("manufacturers") > 1) | (F.col("models") > 1))


def gear_decode_audit(silver_raw: DataFrame) -> DataFrame:
    """Each distinct raw gear text (NULL once), its decoded gear and its silver row count.

    Counting first and decoding after means the decode runs once per distinct text.
    """
    counts = silver_raw.groupBy("raw_gear").agg(F.count("*").alias("messages"))
    return counts.select("raw_gear", decode_gear("raw_gear").alias("gear_position"), "messages")


def manufacturer_variants(silver_raw: DataFrame) -> DataFrame:
    """Each raw manufacturer spelling with its trimmed value, messages and vehicles."""
    counts = silver_raw.groupBy("raw_manufacturer").agg(
        F.count("*").alias("messages"), F.count_distinct("vin").alias("vehicles")
    )
    return counts.select("raw_manufacturer", unicode_trim("raw_manufacturer").alias("trimmed"), "messages", "vehicles")
