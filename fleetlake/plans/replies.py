"""From landed API replies to silver, each reply once however often it lands."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.operators import bronze as bronze_ops
from fleetlake.operators import quality
from fleetlake.plans.incremental import rebuild_silver_partitions
from fleetlake.plans.lake import LakePaths, exists, read_bronze, read_silver
from fleetlake.session import shared_folder
from fleetlake.sources import responses as responses_mod

LEDGER = "digest string, n int, response_id long"


def _not_stored(spark: SparkSession, lake: LakePaths, rows: DataFrame) -> DataFrame:
    """Rows of replies that bronze does not hold yet; only a run that was stopped leaves others."""
    since = rows.agg(F.min("received_at")).first()[0]
    if since is None or not exists(spark, lake.bronze):
        return rows
    reply = ["fetch_id", "received_at"]
    stored = read_bronze(spark, lake).where(F.col("received_at") >= F.lit(since)).select(*reply).distinct()
    return rows.join(stored, reply, "left_anti").select(*rows.columns)


def land_replies(spark: SparkSession, responses: DataFrame, lake: LakePaths) -> int:
    """Take landed replies (response_id unique) to bronze and silver; returns how many were new.

    Bodies that are no array of messages go to the quarantine table. Of equal
    bodies only the first to land counts, also across runs: a ledger keeps the
    digest of every body taken in. Bronze rows carry the reply's response_id
    as fetch_id and its landed_at as received_at. Only the silver partitions
    that the new messages fall in are rebuilt, then silver is checked.

    The ledger is written last. A run that was stopped, or whose checks
    failed, is repeated as a whole, and appends only what bronze lacks.
    """
    shared_folder(spark)
    quarantine, ledger = f"{lake.quarantine}/responses", f"{lake.root}/landed_replies"
    bad = responses_mod.quarantined(responses)
    if exists(spark, quarantine):
        known = spark.read.schema(bad.schema).parquet(quarantine).select("response_id")
        bad = bad.join(known, "response_id", "left_anti").select(*bad.columns)
    bad.write.mode("append").parquet(quarantine)

    first = responses_mod.first_copies(responses)
    if exists(spark, ledger):
        first = first.join(spark.read.schema(LEDGER).parquet(ledger), ["digest", "n"], "left_anti")
    first = first.select("digest", "n", "response_id").checkpoint()
    parsed = responses_mod.parse_messages(responses.join(first.select("response_id"), "response_id", "left_semi"))
    rows = bronze_ops.to_bronze(
        parsed.withColumnsRenamed({"response_id": "fetch_id", "landed_at": "received_at"})
    ).checkpoint()

    bronze_ops.append_bronze(_not_stored(spark, lake, rows), lake.bronze)
    rebuild_silver_partitions(spark, lake, rows)
    quality.run_checks(read_silver(spark, lake), quality.silver_checks())
    first.write.mode("append").parquet(ledger)
    return first.count()
