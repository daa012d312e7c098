"""Audits of the message API requests and of what they delivered.

Messages are aggregated per fetch before they meet the request log, so the
join moves one row per fetch (or per fetch and partition), not per message.
The join strategy is left to the optimizer: the request log grows with the
data (one row per thousand messages) and is not assumed small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.time import utc_date, utc_hour, utc_hour_start_ms


def _failed():
    return F.col("status_code").isNull() | (F.col("status_code") != 200)


def fetch_audit(fetch_log: DataFrame, messages: DataFrame) -> DataFrame:
    """Each request with the messages it delivered and its outcome: failed, short or complete."""
    delivered = messages.groupBy("fetch_id").agg(F.count("*").alias("messages"))
    joined = fetch_log.join(delivered, "fetch_id", "left").withColumn("messages", F.coalesce("messages", F.lit(0)))
    outcome = (
        F.when(_failed(), F.lit("failed"))
        .when(F.col("messages") < F.col("amount_requested"), F.lit("short"))
        .otherwise(F.lit("complete"))
    )
    return joined.select(
        "fetch_id", "run_id", "status_code", "amount_requested", F.col("messages").cast("long"), outcome.alias("outcome")
    )


def _per_fetch_partition(messages: DataFrame) -> DataFrame:
    final_ms = utc_hour_start_ms("timestamp").cast("decimal(38,0)") + 2 * 3_600_000
    late = F.unix_micros("received_at") > final_ms * 1000
    return messages.groupBy(
        "fetch_id", utc_date("timestamp").alias("date"), utc_hour("timestamp").alias("hour")
    ).agg(F.count("*").alias("messages"), F.count_if(utc_date("timestamp").isNotNull() & late).alias("late_messages"))


def partitions_touched(fetch_log: DataFrame, messages: DataFrame) -> DataFrame:
    """Per run and bronze (date, hour): messages landed there and how many came in late."""
    per = _per_fetch_partition(messages).join(fetch_log.select("fetch_id", "run_id"), "fetch_id")
    return per.groupBy("run_id", "date", "hour").agg(
        F.sum("messages").cast("long").alias("messages"), F.sum("late_messages").cast("long").alias("late_messages")
    )


def ingest_run_summary(fetch_log: DataFrame, messages: DataFrame) -> DataFrame:
    """Per run: requests, failures, messages delivered and distinct bronze partitions reached."""
    runs = fetch_log.groupBy("run_id").agg(
        F.count("*").alias("fetches"),
        F.count_if(_failed()).alias("failed"),
        F.min("requested_at").alias("first_requested_at"),
        F.max("requested_at").alias("last_requested_at"),
    )
    touched = partitions_touched(fetch_log, messages).groupBy("run_id").agg(
        F.sum("messages").cast("long").alias("messages"), F.count("*").alias("partitions")
    )
    return runs.join(touched, "run_id", "left").select(
        "run_id",
        "fetches",
        "failed",
        F.coalesce("messages", F.lit(0)).cast("long").alias("messages"),
        F.coalesce("partitions", F.lit(0)).cast("long").alias("partitions"),
        "first_requested_at",
        "last_requested_at",
    )
