"""Alerts for moving vehicles that suddenly stop reporting, as after a breakdown, theft or jamming.

A vehicle's reports are kept as *stretches*: reports that follow one another
within SILENCE_MS. Only the end of a stretch can be the start of a silence, so
a stretch needs no more than its first and last time and the last speed, and
a vehicle has a few of them a day however often it reports. Two lists of
stretches merge into one, in any order; each task therefore reduces its own
reports before the shuffle, and a late report simply joins the stretches that
it lies between.

The stretches live in Spark's state store. A timer at the end of each silence
raises the alert even if the vehicle never reports again.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import zip_longest

import pandas as pd
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from fleetlake.functions.text import canonical_vin
from fleetlake.operators.silver import has_vin
from fleetlake.streaming.jobs import message_stream

#: A vehicle is lost when it is silent for longer than this after it moved.
SILENCE_MS = 1_800_000

#: Older reports are ignored when they arrive. Stretches are kept for a day longer, since arrivals may be out of order.
DAY_MS = 86_400_000
LATEST_DAYS = 30

STRETCH = "first long, last long, velocity long"
ALERTS = "vin string, lost_at long, velocity long, back_at long, withdrawn boolean, version long"

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
PROVIDER = "spark.sql.streaming.stateStore.providerClass"
PARTITIONS = "spark.sql.shuffle.partitions"

#: Parts of the stored state. Each is opened and saved again in every batch, which takes about a second.
STATE_PARTS = 48

Stretch = tuple[int, int, int]


def merged(stretches: list[Stretch]) -> list[Stretch]:
    """Stretches no more than SILENCE_MS apart joined, in order; of equal last times the greater speed counts."""
    joined: list[Stretch] = []
    for first, last, velocity in sorted(stretches):
        if joined and first - joined[-1][1] <= SILENCE_MS:
            first, *end = joined.pop()
            last, velocity = max(tuple(end), (last, velocity))
        joined.append((first, last, velocity))
    return joined


def silences(stretches: list[Stretch], now: int) -> dict[int, tuple[int, int | None]]:
    """The alerts that hold at ``now``: the last time before each silence -> (speed, time of return)."""
    return {
        last: (velocity, after[0] if after else None)
        for (_, last, velocity), after in zip_longest(stretches, stretches[1:])
        if velocity > 0 and last + SILENCE_MS <= now
    }


def _stretches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The stretches of each batch of (vin, timestamp, velocity)."""
    for reports in batches:
        reports = reports.dropna(subset=["vin"]).fillna({"velocity": 0}).astype({"timestamp": "int64", "velocity": "int64"})
        times = reports.groupby(["vin", "timestamp"], as_index=False)["velocity"].max()
        same = times["vin"].eq(times["vin"].shift()) & (times["timestamp"].diff() <= SILENCE_MS)
        grouped = times.groupby((~same).cumsum())
        yield grouped.agg(vin=("vin", "first"), first=("timestamp", "first"), last=("timestamp", "last"), velocity=("velocity", "last"))


def next_silence(stretches: list[Stretch], now: int) -> int | None:
    """When the first silence after ``now`` will have lasted long enough for an alert."""
    return min((last + SILENCE_MS for _, last, velocity in stretches if velocity > 0 and last + SILENCE_MS > now), default=None)


class LostVehicles(StatefulProcessor):
    """Keeps each vehicle's stretches; puts out every alert that is raised, changed or withdrawn.

    A vehicle waits for its next silence only: one timer, however many silences
    an arrival brings. When it ends, all alerts due by then are raised together.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.vehicle = handle.getValueState("vehicle", f"version long, stretches array<struct<{STRETCH}>>")

    def _stored(self) -> tuple[int, list[Stretch]]:
        version, stretches = self.vehicle.get() or (0, [])
        return version, [tuple(stretch) for stretch in stretches]

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        now = timerValues.getCurrentWatermarkInMs()
        version, old = self._stored()
        new = merged(old + [(row["first"], row["last"], row["velocity"]) for row in rows])
        awaited, due = next_silence(old, now), next_silence(new, now)
        if due is not None and (awaited is None or due < awaited):
            self.handle.registerTimer(due)
        settled = now - (LATEST_DAYS + 1) * DAY_MS
        # A stretch can't change any more once the next one began that long ago.
        kept = [stretch for stretch, after in zip_longest(new, new[1:]) if after is None or after[0] >= settled]
        self.vehicle.update((version + 1, kept))
        before, after = silences(old, now), silences(new, now)
        changed = {last: alert for last, alert in after.items() if before.get(last) != alert}
        yield from _alerts(key, changed, version + 1)
        yield from _alerts(key, {last: before[last] for last in before.keys() - after.keys()}, version + 1, withdrawn=True)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        since, now = expiredTimerInfo.getExpiryTimeInMs(), timerValues.getCurrentWatermarkInMs()
        version, stretches = self._stored()
        due = next_silence(stretches, now)
        if due is not None:
            self.handle.registerTimer(due)
        self.vehicle.update((version + 1, stretches))
        raised = {last: alert for last, alert in silences(stretches, now).items() if last + SILENCE_MS >= since}
        yield from _alerts(key, raised, version + 1)


def _alerts(key, alerts: dict[int, tuple[int, int | None]], version: int, withdrawn: bool = False) -> Iterator[Row]:
    for last, (velocity, back) in alerts.items():
        yield Row(vin=key[0], lost_at=last, velocity=velocity, back_at=back, withdrawn=withdrawn, version=version)


def _reports(stream: DataFrame) -> DataFrame:
    """(vin, timestamp, velocity) of the reports that count; the others keep a NULL vin.

    They are dropped only later, since their arrival too moves the clock: a
    filter here would run before the watermark.
    """
    newest = F.unix_millis("received_at")
    oldest = F.ceil(F.unix_micros("received_at") / 1000) - LATEST_DAYS * DAY_MS
    counts = has_vin() & F.col("timestamp").between(oldest, newest)
    return stream.select(F.when(counts, canonical_vin()).alias("vin"), "timestamp", "velocity")


def lost_vehicles_stream(spark: SparkSession, landing: str, alerts_path: str, checkpoint: str, max_files_per_trigger=None, available_now=True, state_parts: int = STATE_PARTS):
    """Append to ``alerts_path`` whenever an alert is raised, changed or withdrawn; resumes from the checkpoint.

    At most ``state_parts`` tasks keep the vehicles' state. The number holds for the life of a checkpoint;
    a session with fewer shuffle partitions keeps to its own.

    The clock is the latest arrival (``received_at``) seen. Every landed row
    counts, also one that arrived before rows of an earlier batch.
    """
    stream = message_stream(spark, landing, max_files_per_trigger).withWatermark("received_at", "0 seconds")
    stretches = _reports(stream).mapInPandas(_stretches, f"vin string, {STRETCH}")
    alerts = stretches.groupBy("vin").transformWithState(LostVehicles(), ALERTS, "Append", "EventTime")
    writer = alerts.writeStream.format("parquet").outputMode("append").option("path", alerts_path).option("checkpointLocation", checkpoint)
    before, partitions = spark.conf.get(PROVIDER, None), spark.conf.get(PARTITIONS)
    spark.conf.set(PROVIDER, ROCKSDB)  # timers need it; a started query keeps its own copy of the settings
    spark.conf.set(PARTITIONS, min(state_parts, int(partitions)))
    try:
        query = (writer.trigger(availableNow=True) if available_now else writer).start()
    finally:
        spark.conf.set(PROVIDER, before) if before else spark.conf.unset(PROVIDER)
        spark.conf.set(PARTITIONS, partitions)
    if available_now:
        query.awaitTermination()
    return query


def lost_vehicles(spark: SparkSession, alerts_path: str) -> DataFrame:
    """The alerts that stand: vin, lost_at, velocity and back_at (NULL while the vehicle is silent)."""
    newest = F.max_by(F.struct("velocity", "back_at", "withdrawn"), "version").alias("alert")
    alerts = spark.read.schema(ALERTS).parquet(alerts_path).groupBy("vin", "lost_at").agg(newest)
    return alerts.where(~F.col("alert.withdrawn")).select("vin", "lost_at", "alert.velocity", "alert.back_at")
