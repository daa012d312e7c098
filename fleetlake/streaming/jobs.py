"""Streaming ingest, last state, fastest vehicles, hourly activity and injection alerts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.functions.time import utc_hour_start_ms
from fleetlake.operators import bronze as bronze_ops
from fleetlake.operators import fastest, injection
from fleetlake.operators import silver as silver_ops
from fleetlake.plans import incremental
from fleetlake.schema import DELIVERED, RAW_RESPONSES
from fleetlake.session import hadoop_fs
from fleetlake.sources import responses

# Rows are too late for their event hour once received this long after the hour starts.
ACCEPT_WITHIN_MS = 3 * 3_600_000


def message_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Delivered messages landing as Parquet files, read in landing order with the declared schema."""
    reader = spark.readStream.schema(DELIVERED)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def response_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed reply bodies (response_id, landed_at, source_file, body) as a stream."""
    reader = spark.readStream.schema(RAW_RESPONSES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def _run(writer, checkpoint: str, available_now: bool = True):
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def _file_sink(df: DataFrame, path: str, partitioned: bool = True):
    writer = df.writeStream.format("parquet").outputMode("append").option("path", path)
    if partitioned:
        writer = writer.partitionBy("date", "hour")
    return writer


def _refuse_batch_table(spark: SparkSession, path: str) -> None:
    """Readers of a folder that a stream writes see the stream's files alone, so it must be the first to write."""
    fs, folder = hadoop_fs(spark, path)
    if fs.exists(folder) and len(fs.listStatus(folder)) and not bronze_ops.written_by_stream(spark, path):
        raise ValueError(f"{path} holds batches already; a stream needs a folder of its own")


def ingest_messages(spark, landing: str, bronze_path: str, checkpoint: str, max_files_per_trigger=None, available_now=True):
    """Append landed messages to bronze exactly once, resuming from the checkpoint."""
    _refuse_batch_table(spark, bronze_path)
    stream = bronze_ops.to_bronze(message_stream(spark, landing, max_files_per_trigger))
    return _run(_file_sink(stream, bronze_path), checkpoint, available_now)


def ingest_responses(
    spark, landing: str, bronze_path: str, quarantine_path: str, checkpoint: str, max_files_per_trigger=None
):
    """Parse landed reply bodies into bronze, bad bodies into quarantine; two exactly-once sinks."""
    _refuse_batch_table(spark, bronze_path)
    stream = response_stream(spark, landing, max_files_per_trigger)
    parsed = bronze_ops.with_utc_partitions(responses.parse_messages(stream))
    bad = responses.quarantined(stream)
    q1 = _run(_file_sink(parsed, bronze_path), f"{checkpoint}/bronze")
    q2 = _run(_file_sink(bad, quarantine_path, partitioned=False), f"{checkpoint}/quarantine")
    return q1, q2


def injection_alerts(spark, landing: str, patterns: Sequence[str], alerts_path: str, checkpoint: str, max_files_per_trigger=None):
    """Scan arriving messages; each hit is appended to the alert table exactly once."""
    stream = bronze_ops.to_bronze(message_stream(spark, landing, max_files_per_trigger))
    hits = injection.injection_hits(stream, patterns)
    return _run(_file_sink(hits, alerts_path), checkpoint)


PEAKS = "hour int, vin string, messages long, peak long, batch_id int, date date"


def last_state_stream(spark, landing: str, state_path: str, checkpoint: str, max_files_per_trigger=None):
    """Keep a keyed last-state table current: each micro-batch is merged into it by vin.

    The merge is a maximum, so replaying a batch after a failure changes nothing.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        cleaned = silver_ops.cleanse(bronze_ops.to_bronze(batch))
        incremental.upsert_state(spark, state_path, cleaned)

    stream = message_stream(spark, landing, max_files_per_trigger)
    return _run(stream.writeStream.foreachBatch(merge), checkpoint)


def _accepted(rows: DataFrame) -> DataFrame:
    return rows.withColumn(
        "accepted",
        F.unix_micros("received_at")
        < (utc_hour_start_ms("timestamp").cast("decimal(38,0)") + ACCEPT_WITHIN_MS) * 1000,
    )


def _batch_path(path: str, batch_id: int) -> str:
    return f"{path}/batch_id={batch_id}"


def _stored_peaks(spark: SparkSession, out: str) -> DataFrame:
    """The partial peaks, read with their declared schema: a batch of late rows only leaves no file to infer it from."""
    return spark.read.schema(PEAKS).parquet(f"{out}/peaks")


def _hour_end_ms() -> F.Column:
    hour_start = (F.unix_date("date").cast("long") * 24 + F.col("hour")) * F.lit(3_600_000)
    return hour_start + F.lit(ACCEPT_WITHIN_MS)


def hourly_partials_stream(spark, landing: str, out: str, checkpoint: str, max_files_per_trigger=None, k: int = 10):
    """Per micro-batch: accepted rows aggregated per (date, hour, vin), too-late rows, and
    the fastest ``k`` of every hour that became final with this batch.

    Outputs, each written under its batch id (a replay overwrites it):
    ``peaks`` (date, hour, vin, messages, peak), ``late`` (the too-late
    rows), ``watermark`` (the batch's latest arrival time) and ``emitted``
    (vin, date_hour, top_velocity of the hours whose acceptance window
    closed between the previous batches' latest arrival and this one's).
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        cleaned = silver_ops.cleanse(bronze_ops.to_bronze(batch), keep=["received_at"])
        rows = _accepted(cleaned.where(F.col("timestamp").isNotNull()))
        rows.persist()
        try:
            (
                rows.where("accepted")
                .groupBy("date", "hour", "vin")
                .agg(F.count("*").alias("messages"), F.max("velocity").alias("peak"))
                .write.mode("overwrite")
                .partitionBy("date")
                .parquet(_batch_path(f"{out}/peaks", batch_id))
            )
            rows.where(~F.col("accepted")).drop("accepted").write.mode("overwrite").parquet(
                _batch_path(f"{out}/late", batch_id)
            )
        finally:
            rows.unpersist()
        batch.agg(F.max("received_at").alias("latest")).write.mode("overwrite").parquet(
            _batch_path(f"{out}/watermark", batch_id)
        )
        marks = spark.read.parquet(f"{out}/watermark")
        bounds = marks.agg(
            F.max(F.when(F.col("batch_id") < batch_id, F.col("latest"))).alias("before"),
            F.max(F.when(F.col("batch_id") <= batch_id, F.col("latest"))).alias("now"),
        ).first()
        if bounds["now"] is None:
            return
        end = F.timestamp_millis(_hour_end_ms())
        closing = end <= F.lit(bounds["now"])
        if bounds["before"] is not None:
            closing = closing & (end > F.lit(bounds["before"]))
        # Hours closing now end in (before, now], so they start at most a day before
        # ``before``: after the first batch only those dates' peak partitions are read.
        # One more day on either side makes up for session time zones.
        dates = F.col("date") <= F.date_add(F.to_date(F.lit(bounds["now"])), 1)
        if bounds["before"] is not None:
            dates = dates & (F.col("date") >= F.date_sub(F.to_date(F.lit(bounds["before"])), 2))
        closed = (
            _stored_peaks(spark, out)
            .where((F.col("batch_id") <= batch_id) & dates)
            .groupBy("date", "hour", "vin")
            .agg(F.max("peak").alias("velocity"))
            .where(closing)
        )
        fastest.top_fastest(closed, k).write.mode("overwrite").parquet(_batch_path(f"{out}/emitted", batch_id))

    stream = message_stream(spark, landing, max_files_per_trigger)
    return _run(stream.writeStream.foreachBatch(write), checkpoint)


def hour_peaks(spark: SparkSession, out: str) -> DataFrame:
    """Accepted (date, hour, vin) aggregates merged over all batches so far."""
    return (
        _stored_peaks(spark, out)
        .groupBy("date", "hour", "vin")
        .agg(F.sum("messages").alias("messages"), F.max("peak").alias("peak"))
    )


def streaming_top_fastest(spark: SparkSession, out: str, only_final: bool = False) -> DataFrame:
    """Top ten per event hour over the accepted rows seen so far.

    With ``only_final`` only hours that can no longer change are returned:
    those whose acceptance window closed before the latest arrival seen.
    """
    peaks = hour_peaks(spark, out)
    if only_final:
        latest = spark.read.parquet(f"{out}/watermark").agg(F.max("latest").alias("t")).select("t").scalar()
        peaks = peaks.where(F.timestamp_millis(_hour_end_ms()) <= latest)
    rows = peaks.select("vin", "date", "hour", F.col("peak").alias("velocity"))
    return fastest.top_fastest(rows)


def emitted_top_fastest(spark: SparkSession, out: str) -> DataFrame:
    """The hours emitted so far as final, each once."""
    return spark.read.parquet(f"{out}/emitted").select("vin", "date_hour", "top_velocity")


def streaming_hourly_activity(spark: SparkSession, out: str) -> DataFrame:
    """Per event hour: accepted messages, distinct vehicles and peak speed."""
    return (
        hour_peaks(spark, out)
        .groupBy("date", "hour")
        .agg(
            F.sum("messages").cast("long").alias("messages"),
            F.count_distinct("vin").alias("vehicles"),
            F.max("peak").alias("peak_velocity"),
        )
    )


def late_rows(spark: SparkSession, out: str) -> DataFrame:
    """The too-late rows written to the side table."""
    return spark.read.parquet(f"{out}/late")


def late_counts(spark: SparkSession, out: str) -> DataFrame:
    """Too-late rows per event hour (the side output of the hourly activity)."""
    return late_rows(spark, out).groupBy("date", "hour").agg(F.count("*").alias("late_rows"))
