"""The lake's layer jobs: bronze append, silver cleanse, gold reports.

Layers share data only through stored tables: bronze and silver are Parquet
tables partitioned by UTC (date, hour); gold reports are headed CSV
reports, each replaced on every run. Every layer gates its output with
quality checks after writing and stops at the first failure with one
error naming the failed checks.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.operators import anomalies, bronze as bronze_ops, fastest, injection, last_state, quality, silver as silver_ops
from fleetlake.schema import ANOMALIES, BRONZE, FASTEST, INJECTION_HITS, LAST_STATE, RISK_SUMMARY, SILVER
from fleetlake.session import hadoop_fs
from fleetlake.sources.reports import read_report, write_report

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LakePaths:
    """Folders of one lake under ``root``."""

    root: str

    @property
    def bronze(self) -> str:
        return f"{self.root}/bronze"

    @property
    def silver(self) -> str:
        return f"{self.root}/silver"

    @property
    def gold(self) -> str:
        return f"{self.root}/gold"

    @property
    def reports(self) -> str:
        return f"{self.root}/reports"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    def report(self, name: str) -> str:
        return f"{self.gold}/{name}"


#: Every gold report: its columns, and the function that puts its rows in order.
REPORTS = {
    "vin_last_state": (LAST_STATE, lambda rows: rows.orderBy("vin")),
    "top_fastest": (
        FASTEST,
        lambda rows: rows.orderBy(F.asc_nulls_last("date_hour"), F.desc_nulls_last("top_velocity"), "vin"),
    ),
    "anomaly_detection": (ANOMALIES, lambda rows: rows.orderBy(F.asc_nulls_last("anomaly_type"), "vin")),
    "sql_injection": (INJECTION_HITS, injection.sort_hits),
    "vehicle_risk": (RISK_SUMMARY, lambda rows: rows.orderBy("vin")),
}


def read_bronze(spark: SparkSession, lake: LakePaths) -> DataFrame:
    return spark.read.schema(BRONZE).parquet(lake.bronze)


def read_silver(spark: SparkSession, lake: LakePaths) -> DataFrame:
    return spark.read.schema(SILVER).parquet(lake.silver)


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = hadoop_fs(spark, path)
    return fs.exists(p)


# ---------------------------------------------------------------- bronze

#: Tasks that fetch a batch which cannot be read twice; several per core even out slow replies.
TASKS_PER_CORE = 8


def bronze_ingest(messages: DataFrame, lake: LakePaths, replayable: bool = True) -> bronze_ops.IngestSummary:
    """Append delivered messages to bronze unchanged, with their UTC partitions.

    Returns the rows and (date, hour) partitions of the batch; nothing is
    dropped or deduplicated. A batch that cannot be read twice with the same
    result (``replayable=False``, e.g. straight from the message API) is
    first checkpointed to the shared folder, so the append and the counts
    come from the same single fetch. Each task then stores many small replies
    in one file; a file and three tasks for every reply would take longer
    than the replies themselves.
    """
    rows = bronze_ops.to_bronze(messages)
    if not replayable:
        from fleetlake.session import shared_folder

        shared_folder(rows.sparkSession)
        rows = rows.coalesce(TASKS_PER_CORE * rows.sparkSession.sparkContext.defaultParallelism).checkpoint()
    bronze_ops.append_bronze(rows, lake.bronze)
    summary = bronze_ops.summarize_batch(rows)
    log.info("bronze: %d rows across %d partitions", summary.rows, summary.partitions)
    return summary


# ---------------------------------------------------------------- silver


def silver_cleanse(spark: SparkSession, lake: LakePaths, date: str | None = None, hour: int | None = None) -> int:
    """Clean bronze (all of it, or one date or date-and-hour) into silver.

    Only the silver partitions the run produces are replaced. The silver
    checks then cover the whole silver table. Returns the rows written.
    """
    silver_ops.validate_scope(date, hour)
    scoped = silver_ops.in_scope(read_bronze(spark, lake), date, hour)
    cleaned = silver_ops.cleanse(scoped)
    bronze_ops.write_partitioned(cleaned, lake.silver, "overwrite")
    stored = read_silver(spark, lake) if exists(spark, lake.silver) else None
    written = silver_ops.in_scope(stored, date, hour).count() if stored is not None else 0
    if stored is not None:
        quality.run_checks(stored, quality.silver_checks())
    log.info("silver: %d rows written", written)
    return written


# ---------------------------------------------------------------- gold


def _write_and_check(spark, df, folder, schema, checks) -> int:
    write_report(df, folder)
    written = read_report(spark, folder, schema)
    if checks:
        quality.run_checks(written, checks)
    return written.count()


def vin_last_state_report(spark: SparkSession, lake: LakePaths) -> int:
    """Write the last-state report from all silver history, then check it as written."""
    report = last_state.vin_last_state(read_silver(spark, lake))
    return _write_and_check(spark, report, lake.report("vin_last_state"), LAST_STATE, quality.last_state_checks())


def top_fastest_report(spark: SparkSession, lake: LakePaths, date: str | None = None) -> int:
    """Write the fastest-vehicles report (all dates, or one date), then check it as written."""
    silver = silver_ops.in_scope(read_silver(spark, lake), date)
    report = fastest.top_fastest(silver)
    return _write_and_check(spark, report, lake.report("top_fastest"), FASTEST, quality.fastest_checks())


def anomaly_report(spark: SparkSession, lake: LakePaths, rules=None) -> int:
    """Write the anomaly report from all silver history; returns its row count."""
    silver = read_silver(spark, lake)
    report = anomalies.detect(silver, rules if rules is not None else anomalies.default_rules(silver))
    return _write_and_check(spark, report, lake.report("anomaly_detection"), ANOMALIES, None)


#: Quoted text, statement ends and statement words.
INJECTION_PATTERNS = (r"('[^']*')|(;)|(\b(ALTER|CREATE|DELETE|DROP|SELECT)\b)",)


def injection_report(
    spark: SparkSession,
    lake: LakePaths,
    patterns=INJECTION_PATTERNS,
    columns=injection.DEFAULT_COLUMNS,
    date: str | None = None,
    hour: int | None = None,
    token_filter: bool = True,
) -> int:
    """Scan stored bronze for injected SQL, replace the report and return the number of hits.

    Only the partitions of ``date`` (and ``hour``) are read, if given. Raises
    ValueError for no columns, an unknown column, no patterns or a bad scope.
    """
    silver_ops.validate_scope(date, hour)
    unknown = set(columns) - set(BRONZE.names)
    if unknown or not patterns:
        raise ValueError(f"unknown columns {sorted(unknown)}" if unknown else "no patterns given")
    rows = silver_ops.in_scope(read_bronze(spark, lake), date, hour)
    hits = injection.injection_hits(rows, patterns, columns, token_filter)
    write_report(injection.sort_hits(hits), lake.report("sql_injection"))
    return read_report(spark, lake.report("sql_injection"), INJECTION_HITS).count()


def gold_refresh(spark: SparkSession, lake: LakePaths, date: str | None = None) -> list[tuple[str, int]]:
    """Last state, fastest per hour (``date`` only reaches this one), then anomalies.

    Each report's checks run right after its write; a failure stops the
    refresh, leaving earlier reports written and later ones untouched.
    """
    silver_ops.validate_scope(date, None)
    return [
        ("vin_last_state", vin_last_state_report(spark, lake)),
        ("top_fastest", top_fastest_report(spark, lake, date)),
        ("anomalies", anomaly_report(spark, lake)),
    ]


def lake_refresh(
    spark: SparkSession,
    messages: DataFrame | None,
    lake: LakePaths,
    date: str | None = None,
    hour: int | None = None,
    skip_bronze: bool = False,
    skip_silver: bool = False,
    skip_gold: bool = False,
    replayable: bool = True,
) -> list[tuple[str, int]]:
    """Bronze append (never scoped), silver cleanse (scoped), gold refresh (date only).

    A skipped layer leaves its stored data as it stands for the next layer.
    Scope arguments are validated before any layer runs.
    """
    silver_ops.validate_scope(date, hour)
    steps: list[tuple[str, int]] = []
    if not skip_bronze:
        if messages is None:
            raise ValueError("bronze needs a batch of messages")
        steps.append(("bronze", bronze_ingest(messages, lake, replayable).rows))
    if not skip_silver:
        steps.append(("silver", silver_cleanse(spark, lake, date, hour)))
    if not skip_gold:
        steps.extend(gold_refresh(spark, lake, date))
    return steps


def steps_frame(spark: SparkSession, steps: list[tuple[str, int]], name: str = "step") -> DataFrame:
    return spark.createDataFrame(steps, f"{name} string, rows long")


__all__ = [
    "LakePaths",
    "anomaly_report",
    "bronze_ingest",
    "gold_refresh",
    "lake_refresh",
    "read_bronze",
    "read_silver",
    "silver_cleanse",
    "steps_frame",
    "top_fastest_report",
    "vin_last_state_report",
]
