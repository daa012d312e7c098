"""Named jobs over a folder of landed tables.

Each job takes a session and the folder holding the landed tables
(``vehicle_messages``, ``fetch_log``, ``raw_responses``, ``scan_patterns``,
``anomaly_reviews``, one Parquet table each) and returns a DataFrame.
Analytics read silver as a lazy transformation of the landed messages, so
Catalyst prunes columns and pushes filters into the scan; jobs whose
purpose is to store data (layers, reports, quarantine) write into a new
lake under the session's shared folder and return what they stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.operators import (
    activity,
    anomalies,
    approx,
    classifier,
    drift,
    fastest,
    history,
    ingest_audit,
    injection,
    integrity,
    last_state,
    positions,
    quality,
    timeseries,
    triage,
)
from fleetlake.operators import bronze as bronze_ops
from fleetlake.operators import silver as silver_ops
from fleetlake.plans import erasure, incremental, replies, summaries
from fleetlake.plans import lake as lake_jobs
from fleetlake.plans.lake import LakePaths
from fleetlake.schema import ANOMALIES, BRONZE, CHECK_RESULTS, FASTEST, INJECTION_HITS, LAST_STATE, RISK_SUMMARY
from fleetlake.session import new_run_folder, shared_folder
from fleetlake.sources import responses as responses_mod
from fleetlake.sources.reports import read_report, write_report
from fleetlake.sources.tables import read_table

DEFAULT_DATE = "2026-03-16"
DEFAULT_HOUR = 17


# ---------------------------------------------------------------- inputs


def messages(spark: SparkSession, base: str) -> DataFrame:
    """The delivered messages (the bronze input)."""
    return read_table(spark, base, "vehicle_messages")


def bronze(spark: SparkSession, base: str) -> DataFrame:
    """Bronze rows of the landed messages: unchanged, with UTC date and hour."""
    return bronze_ops.to_bronze(messages(spark, base))


def silver(spark: SparkSession, base: str) -> DataFrame:
    """Silver rows of the landed messages, as a lazy transformation."""
    return silver_ops.cleanse(bronze(spark, base))


def enabled_patterns(spark: SparkSession, base: str) -> list[str]:
    """Enabled scan patterns, in pattern_id order (a small configuration table)."""
    rows = read_table(spark, base, "scan_patterns").where("enabled").orderBy("pattern_id").select("pattern")
    return [r["pattern"] for r in rows.collect()]


def all_patterns(spark: SparkSession, base: str) -> list[tuple[int, str, bool]]:
    rows = read_table(spark, base, "scan_patterns").orderBy("pattern_id")
    return [(r["pattern_id"], r["pattern"], r["enabled"]) for r in rows.collect()]


def new_lake(spark: SparkSession, name: str) -> LakePaths:
    return LakePaths(new_run_folder(spark, name))


def landed_lake(spark: SparkSession, base: str, name: str, with_silver: bool = True) -> LakePaths:
    """A new lake with bronze (and silver) built from the landed messages."""
    lake = new_lake(spark, name)
    lake_jobs.bronze_ingest(messages(spark, base), lake)
    if with_silver:
        lake_jobs.silver_cleanse(spark, lake)
    return lake


# ---------------------------------------------------------------- layers


def bronze_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Append the landed batch to a new bronze table; returns the appended rows."""
    lake = new_lake(spark, "bronze-ingest")
    lake_jobs.bronze_ingest(messages(spark, base), lake)
    return lake_jobs.read_bronze(spark, lake)


def silver_cleanse(spark: SparkSession, base: str) -> DataFrame:
    """Bronze then silver for the whole batch; returns the stored silver table."""
    lake = landed_lake(spark, base, "silver-cleanse")
    return lake_jobs.read_silver(spark, lake)


def silver_cleanse_scoped(spark: SparkSession, base: str, date: str = DEFAULT_DATE, hour: int | None = None):
    """Re-clean one date (or date and hour) of bronze into silver; returns the rows in scope."""
    silver_ops.validate_scope(date, hour)
    lake = landed_lake(spark, base, "silver-scoped", with_silver=False)
    lake_jobs.silver_cleanse(spark, lake, date, hour)
    return silver_ops.in_scope(lake_jobs.read_silver(spark, lake), date, hour)


def silver_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Bronze rows silver drops (NULL or blank vin), stored in a quarantine table like bronze."""
    lake = new_lake(spark, "silver-rejects")
    rejected = silver_ops.rejects(bronze(spark, base))
    bronze_ops.write_partitioned(rejected, f"{lake.quarantine}/silver_rejects", "append")
    return spark.read.schema(rejected.schema).parquet(f"{lake.quarantine}/silver_rejects").select(*rejected.columns)


def dedup_silver(spark: SparkSession, base: str) -> DataFrame:
    """Silver without exact repeats, written partitioned by date and hour."""
    lake = new_lake(spark, "dedup-silver")
    bronze_ops.write_partitioned(silver_ops.dedup(silver(spark, base)), lake.silver, "overwrite")
    return lake_jobs.read_silver(spark, lake)


ERASED_VINS = ("ZZ1TB7K40RX000001",)


def vehicle_erasure(spark: SparkSession, base: str, vins=ERASED_VINS) -> DataFrame:
    """Erase vehicles from a lake with bronze, silver and an anomaly report; returns bronze afterwards."""
    lake = landed_lake(spark, base, "vehicle-erasure")
    lake_jobs.anomaly_report(spark, lake)
    erasure.erase_vehicles(spark, lake, vins)
    return lake_jobs.read_bronze(spark, lake)


# ---------------------------------------------------------------- quality gates


def silver_quality_gate(spark: SparkSession, base: str) -> DataFrame:
    """The three silver checks on the stored table, in one aggregate; raises naming failed checks."""
    stored = lake_jobs.read_silver(spark, landed_lake(spark, base, "silver-gate"))
    return quality.run_checks(stored, quality.silver_checks())


def silver_checks_on_bronze(spark: SparkSession, base: str) -> DataFrame:
    """The silver checks applied to raw bronze columns; reports, never raises."""
    return quality.evaluate(bronze(spark, base), quality.bronze_checks())


def gold_quality_gate(spark: SparkSession, base: str) -> DataFrame:
    """Write the last-state and fastest reports, then check them as written."""
    lake = new_lake(spark, "gold-gate")
    sv = silver(spark, base)
    write_report(last_state.vin_last_state(sv), lake.report("vin_last_state"))
    write_report(fastest.top_fastest(sv), lake.report("top_fastest"))
    results = quality.evaluate(
        read_report(spark, lake.report("vin_last_state"), LAST_STATE), quality.last_state_checks()
    ).unionByName(quality.evaluate(read_report(spark, lake.report("top_fastest"), FASTEST), quality.fastest_checks()))
    rows = results.collect()
    local = spark.createDataFrame(rows, CHECK_RESULTS)
    return quality.enforce(local)


# ---------------------------------------------------------------- gold reports


def vin_last_state(spark: SparkSession, base: str) -> DataFrame:
    """Write the last-state report from all history and gate it; returns the report as written."""
    lake = new_lake(spark, "vin-last-state")
    folder = lake.report("vin_last_state")
    write_report(last_state.vin_last_state(silver(spark, base)), folder)
    written = read_report(spark, folder, LAST_STATE)
    quality.run_checks(written, quality.last_state_checks())
    return written


def _gated_fastest(spark: SparkSession, rows: DataFrame, lake: LakePaths) -> DataFrame:
    folder = lake.report("top_fastest")
    write_report(fastest.top_fastest(rows), folder)
    written = read_report(spark, folder, FASTEST)
    quality.run_checks(written, quality.fastest_checks())
    return written.orderBy(F.asc_nulls_last("date_hour"), F.desc_nulls_last("top_velocity"), "vin")


def top_fastest(spark: SparkSession, base: str) -> DataFrame:
    """Write the fastest-vehicles-per-hour report and gate it; returns it as written."""
    return _gated_fastest(spark, silver(spark, base), new_lake(spark, "top-fastest"))


def top_fastest_for_date(spark: SparkSession, base: str, date: str = DEFAULT_DATE) -> DataFrame:
    """The fastest report rebuilt from one date's stored silver partitions only."""
    silver_ops.validate_scope(date, None)
    lake = landed_lake(spark, base, "top-fastest-date")
    return _gated_fastest(spark, silver_ops.in_scope(lake_jobs.read_silver(spark, lake), date), lake)


def top_fastest_rows(spark: SparkSession, base: str) -> DataFrame:
    """The ranked fastest-per-hour rows, without writing or gating the report."""
    return fastest.top_fastest(silver(spark, base))


def anomaly_report(spark: SparkSession, base: str) -> DataFrame:
    """Write the anomaly report (velocity outliers, implausible years); returns it as written."""
    lake = new_lake(spark, "anomalies")
    folder = lake.report("anomaly_detection")
    write_report(anomalies.anomaly_report(silver(spark, base)), folder)
    report = read_report(spark, folder, ANOMALIES)
    return report.orderBy(F.asc_nulls_last("anomaly_type"), F.asc_nulls_last("vin"))


def custom_anomaly_rules(spark: SparkSession, base: str) -> DataFrame:
    """Caller rules through the same detector: the built-in rules plus unbelted driving."""
    sv = silver(spark, base)
    rules = {
        **anomalies.default_rules(sv),
        "unbelted_driving": anomalies.unbelted_rule,
        "speed_jump": lambda sv: timeseries.speed_jumps(sv).select(
            "vin",
            F.lit("speed_jump").alias("anomaly_type"),
            F.concat(F.col("jumps").cast("string"), F.lit(" implausible speed changes")).alias("detail"),
        ),
        "stuck_speed_sensor": (
            "SELECT vin, min(manufacturer) AS manufacturer, min(model) AS model, min(year) AS year, "
            "'negative_velocity' AS anomaly_type, "
            "concat(cast(count(*) AS string), ' reports with a negative velocity') AS detail "
            "FROM {silver} WHERE velocity < 0 GROUP BY vin"
        ),
    }
    lake = new_lake(spark, "custom-rules")
    write_report(anomalies.detect(sv, rules), lake.report("anomaly_detection"))
    report = read_report(spark, lake.report("anomaly_detection"), ANOMALIES)
    return report.orderBy(F.asc_nulls_last("anomaly_type"), F.asc_nulls_last("vin"))


def custom_quality_checks(spark: SparkSession, base: str) -> DataFrame:
    """Caller checks against the stored silver table: predicates, grouped counts and SQL; raises naming failed ones."""
    lake = landed_lake(spark, base, "custom-checks")
    stored = lake_jobs.read_silver(spark, lake)
    checks = {
        "velocity not negative": F.col("velocity") < 0,
        "latitude within range": ~F.col("latitude").between(-90, 90),
        "one model year per vehicle": lambda df: df.groupBy("vin")
        .agg(F.count_distinct("year").alias("n"))
        .where("n > 1")
        .agg(F.count("*")),
        "no future timestamps": "SELECT count(*) FROM {table} WHERE timestamp > 1893456000000",
    }
    return quality.run_checks(stored, checks)


CHANGES_CUTOFF = "2026-03-20 00:00:00+00:00"


def anomaly_changes(spark: SparkSession, base: str, cutoff: str = CHANGES_CUTOFF) -> DataFrame:
    """What the anomaly report flags anew, or no longer flags, since the messages received before ``cutoff``."""
    rows = silver_ops.cleanse(bronze(spark, base), keep=["received_at"])
    earlier = rows.where(F.col("received_at") < F.lit(cutoff).cast("timestamp"))
    return anomalies.changes(anomalies.builtin_anomalies(earlier), anomalies.builtin_anomalies(rows))


def vehicle_risk_summary(spark: SparkSession, base: str) -> DataFrame:
    """Write one report with all findings about each vehicle; returns it as written."""
    sv = silver(spark, base)
    summary = triage.risk_summary(
        sv,
        anomalies.builtin_anomalies(sv),
        injection.injection_hits(bronze(spark, base), enabled_patterns(spark, base)),
        integrity.conflicting_messages(messages(spark, base)),
        read_table(spark, base, "anomaly_reviews"),
    )
    folder = new_lake(spark, "vehicle-risk").report("vehicle_risk")
    write_report(summary, folder)
    return read_report(spark, folder, RISK_SUMMARY)


def velocity_threshold(spark: SparkSession, base: str) -> DataFrame:
    return anomalies.velocity_threshold(silver(spark, base))


def velocity_outliers(spark: SparkSession, base: str) -> DataFrame:
    return anomalies.velocity_outliers(silver(spark, base))


def implausible_years(spark: SparkSession, base: str) -> DataFrame:
    return anomalies.implausible_years(silver(spark, base))


def vehicle_hour_peaks(spark: SparkSession, base: str) -> DataFrame:
    return fastest.vehicle_hour_peaks(silver(spark, base))


def unbelted_driving(spark: SparkSession, base: str) -> DataFrame:
    return anomalies.unbelted_driving(silver(spark, base))


def top_fastest_all_time(spark: SparkSession, base: str) -> DataFrame:
    return fastest.top_fastest_all_time(silver(spark, base))


def top10_hours_per_vehicle(spark: SparkSession, base: str) -> DataFrame:
    return fastest.top10_hours_per_vehicle(fastest.top_fastest(silver(spark, base)))


def gold_refresh(spark: SparkSession, base: str, date: str | None = None) -> DataFrame:
    """Rebuild the three gold reports from a freshly built silver; one row per report."""
    lake = landed_lake(spark, base, "gold-refresh")
    return lake_jobs.steps_frame(spark, lake_jobs.gold_refresh(spark, lake, date), "report")


def lake_refresh(spark: SparkSession, base: str) -> DataFrame:
    """Bronze, silver and gold on an empty lake; one row per step."""
    lake = new_lake(spark, "lake-refresh")
    return lake_jobs.steps_frame(spark, lake_jobs.lake_refresh(spark, messages(spark, base), lake))


def lake_refresh_scoped(spark: SparkSession, base: str, date: str = DEFAULT_DATE, hour: int | None = None):
    """The lake for one date (or date and hour); bronze is never scoped."""
    silver_ops.validate_scope(date, hour)
    lake = new_lake(spark, "lake-refresh-scoped")
    steps = lake_jobs.lake_refresh(spark, messages(spark, base), lake, date=date, hour=hour)
    return lake_jobs.steps_frame(spark, steps)


# ---------------------------------------------------------------- injection scan


def _scan(spark, base, token_filter=True, date=None, hour=None) -> DataFrame:
    silver_ops.validate_scope(date, hour)
    lake = landed_lake(spark, base, "injection-scan", with_silver=False)
    patterns = enabled_patterns(spark, base)
    lake_jobs.injection_report(spark, lake, patterns, date=date, hour=hour, token_filter=token_filter)
    return injection.sort_hits(read_report(spark, lake.report("sql_injection"), INJECTION_HITS))


def injection_report(spark: SparkSession, base: str) -> DataFrame:
    """The injection report with the built-in patterns over all of stored bronze."""
    lake = landed_lake(spark, base, "injection-report", with_silver=False)
    lake_jobs.injection_report(spark, lake)
    return injection.sort_hits(read_report(spark, lake.report("sql_injection"), INJECTION_HITS))


def injection_scan(spark: SparkSession, base: str) -> DataFrame:
    """Scan bronze vin, manufacturer and model; write the report and return it as written."""
    return _scan(spark, base)


def injection_scan_scoped(spark: SparkSession, base: str, date: str = DEFAULT_DATE, hour: int | None = DEFAULT_HOUR):
    """The injection scan over one date (and hour) of bronze."""
    return _scan(spark, base, date=date, hour=hour)


def injection_scan_regex_only(spark: SparkSession, base: str) -> DataFrame:
    """The injection scan without the token pre-filter."""
    return _scan(spark, base, token_filter=False)


def scan_report_round_trip(spark: SparkSession, base: str) -> DataFrame:
    """The injection report written as CSV and read back with its declared schema."""
    return _scan(spark, base)


def injection_pattern_hits(spark: SparkSession, base: str) -> DataFrame:
    return injection.pattern_hits(bronze(spark, base), all_patterns(spark, base))


def injection_token_suspects(spark: SparkSession, base: str) -> DataFrame:
    return injection.token_suspects(bronze(spark, base))


# ---------------------------------------------------------------- fleet analytics


def hourly_fleet_activity(spark: SparkSession, base: str) -> DataFrame:
    return activity.hourly_fleet_activity(silver(spark, base))


def daily_vehicle_summary(spark: SparkSession, base: str) -> DataFrame:
    return activity.daily_vehicle_summary(silver(spark, base))


def manufacturer_velocity_stats(spark: SparkSession, base: str) -> DataFrame:
    return activity.manufacturer_velocity_stats(silver(spark, base))


def hourly_velocity_percentiles(spark: SparkSession, base: str) -> DataFrame:
    return activity.hourly_velocity_percentiles(silver(spark, base))


def velocity_histogram(spark: SparkSession, base: str) -> DataFrame:
    return activity.velocity_histogram(silver(spark, base))


def vehicle_profile(spark: SparkSession, base: str) -> DataFrame:
    return activity.vehicle_profile(silver(spark, base))


def late_arrivals(spark: SparkSession, base: str) -> DataFrame:
    return activity.late_arrivals(bronze(spark, base))


def partition_counts(spark: SparkSession, base: str) -> DataFrame:
    return activity.partition_counts(bronze(spark, base))


def coordinate_quality(spark: SparkSession, base: str) -> DataFrame:
    return activity.coordinate_quality(silver(spark, base))


def geo_grid_activity(spark: SparkSession, base: str) -> DataFrame:
    return activity.geo_grid_activity(silver(spark, base))


def last_known_position(spark: SparkSession, base: str) -> DataFrame:
    return activity.last_known_position(silver(spark, base))


def stop_location_clusters(spark: SparkSession, base: str) -> DataFrame:
    return positions.stop_location_clusters(silver(spark, base))


# ---------------------------------------------------------------- integrity audits


def duplicate_messages(spark: SparkSession, base: str) -> DataFrame:
    return integrity.duplicate_messages(messages(spark, base))


def conflicting_messages(spark: SparkSession, base: str) -> DataFrame:
    return integrity.conflicting_messages(messages(spark, base))


def vin_spelling_conflicts(spark: SparkSession, base: str) -> DataFrame:
    return integrity.vin_spelling_conflicts(silver(spark, base))


def attribute_conflicts(spark: SparkSession, base: str) -> DataFrame:
    return integrity.attribute_conflicts(silver(spark, base))


def gear_decode_audit(spark: SparkSession, base: str) -> DataFrame:
    return integrity.gear_decode_audit(silver_ops.silver_with_raw(bronze(spark, base)))


def manufacturer_variants(spark: SparkSession, base: str) -> DataFrame:
    return integrity.manufacturer_variants(silver_ops.silver_with_raw(bronze(spark, base)))


# ---------------------------------------------------------------- ingest audits


def fetch_audit(spark: SparkSession, base: str) -> DataFrame:
    return ingest_audit.fetch_audit(read_table(spark, base, "fetch_log"), messages(spark, base))


def ingest_run_summary(spark: SparkSession, base: str) -> DataFrame:
    return ingest_audit.ingest_run_summary(read_table(spark, base, "fetch_log"), messages(spark, base))


def partitions_touched(spark: SparkSession, base: str) -> DataFrame:
    return ingest_audit.partitions_touched(read_table(spark, base, "fetch_log"), messages(spark, base))


# ---------------------------------------------------------------- time series


def door_state_changes(spark: SparkSession, base: str) -> DataFrame:
    return timeseries.door_state_changes(silver(spark, base))


def reporting_gaps(spark: SparkSession, base: str) -> DataFrame:
    return timeseries.reporting_gaps(silver(spark, base))


def burst_senders(spark: SparkSession, base: str) -> DataFrame:
    return timeseries.burst_senders(silver(spark, base))


def state_forward_fill(spark: SparkSession, base: str) -> DataFrame:
    return timeseries.state_forward_fill(silver(spark, base))


def vehicle_trips(spark: SparkSession, base: str) -> DataFrame:
    return timeseries.vehicle_trips(silver(spark, base))


def vehicle_trip_legs(spark: SparkSession, base: str) -> DataFrame:
    """The legs of every trip with the speed they imply, to find jumps of the position."""
    return timeseries.vehicle_trip_legs(silver(spark, base))


def daily_distance(spark: SparkSession, base: str) -> DataFrame:
    return timeseries.daily_distance(silver(spark, base))


STALE_AS_OF_MS = 1_774_915_200_000  # 2026-03-31T00:00Z


def stale_vehicles(spark: SparkSession, base: str, as_of_ms: int = STALE_AS_OF_MS) -> DataFrame:
    return timeseries.stale_vehicles(silver(spark, base), as_of_ms)


# ---------------------------------------------------------------- estimates


def approx_velocity_threshold(spark: SparkSession, base: str) -> DataFrame:
    return approx.approx_velocity_threshold(silver(spark, base))


def approx_distinct_vehicles_per_hour(spark: SparkSession, base: str) -> DataFrame:
    return approx.approx_distinct_vehicles_per_hour(silver(spark, base))


def approx_heavy_hitters(spark: SparkSession, base: str) -> DataFrame:
    return approx.heavy_hitters(bronze(spark, base))


def approx_manufacturer_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return approx.approx_manufacturer_quantiles(silver(spark, base))


def robust_velocity_threshold(spark: SparkSession, base: str) -> DataFrame:
    shared_folder(spark)
    return approx.robust_velocity_threshold(spark, silver(spark, base))


# ---------------------------------------------------------------- landed replies


def _responses(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "raw_responses")


def json_response_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Parse landed bodies; quarantine the bad ones; append parsed messages to bronze.

    The bronze rows keep the reply's response_id, position and landed_at
    beside the message fields, so the parsed messages are written once.
    """
    responses = _responses(spark, base)
    lake = new_lake(spark, "json-ingest")
    responses_mod.quarantined(responses).write.mode("append").parquet(f"{lake.quarantine}/responses")
    parsed = responses_mod.parse_messages(responses)
    rows = bronze_ops.with_utc_partitions(parsed)
    bronze_ops.write_partitioned(rows, lake.bronze, "append")
    return spark.read.schema(rows.schema).parquet(lake.bronze).select(*parsed.columns)


def reply_lake_refresh(spark: SparkSession, base: str) -> DataFrame:
    """Landed replies taken to bronze and silver, each distinct reply once; returns silver."""
    lake = new_lake(spark, "reply-lake")
    replies.land_replies(spark, _responses(spark, base), lake)
    return lake_jobs.read_silver(spark, lake)


def response_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Bad replies (NULL, invalid JSON, not an array); the side table also keeps their bodies, for repair."""
    lake = new_lake(spark, "response-quarantine")
    out = f"{lake.quarantine}/responses"
    responses_mod.quarantined(_responses(spark, base)).write.mode("append").parquet(out)
    return spark.read.parquet(out).drop("body")


def schema_drift_report(spark: SparkSession, base: str) -> DataFrame:
    return responses_mod.schema_drift(_responses(spark, base))


def relanded_responses(spark: SparkSession, base: str) -> DataFrame:
    return responses_mod.relanded(_responses(spark, base))


# ---------------------------------------------------------------- analyst reviews


REVIEW_CUTOFF = "2026-03-25 00:00:00+00:00"


def review_rule_precision(spark: SparkSession, base: str) -> DataFrame:
    """Per anomaly rule: flagged vehicles, reviewed ones, confirmed ones and the precision."""
    report = anomalies.anomaly_report(silver(spark, base))
    verdicts = classifier.latest_verdicts(read_table(spark, base, "anomaly_reviews"))
    joined = report.join(verdicts, report["vin"] == verdicts["key"], "left")
    out = joined.groupBy("anomaly_type").agg(
        F.count("*").alias("flagged"),
        F.count_if(F.col("label").isNotNull()).alias("reviewed"),
        F.count_if(F.col("label") == 1.0).alias("confirmed"),
    )
    return out.withColumn(
        "precision", F.when(F.col("reviewed") > 0, F.col("confirmed") / F.col("reviewed")).cast("double")
    )


def anomaly_classifier(spark: SparkSession, base: str) -> DataFrame:
    """Fit on verdicts given before the cutoff, keep the model, score every vehicle."""
    lake = new_lake(spark, "anomaly-classifier")
    features = classifier.vehicle_features(silver(spark, base)).checkpoint()
    labels = classifier.latest_verdicts(read_table(spark, base, "anomaly_reviews"), before=REVIEW_CUTOFF)
    model = classifier.fit(features, labels)
    model.write().overwrite().save(f"{lake.root}/model")
    return classifier.score(model, features)


# ---------------------------------------------------------------- incremental maintenance


UPSERT_CUTOFF = "2026-03-20 00:00:00+00:00"


def vin_last_state_upsert(spark: SparkSession, base: str, cutoff: str = UPSERT_CUTOFF) -> DataFrame:
    """Last state of messages received before the cutoff, then merged with those after it."""
    received_before = F.col("received_at") < F.lit(cutoff).cast("timestamp")
    msgs = messages(spark, base)
    old = silver_ops.cleanse(bronze_ops.to_bronze(msgs.where(received_before)))
    new = silver_ops.cleanse(bronze_ops.to_bronze(msgs.where(~received_before)))
    lake = new_lake(spark, "last-state-upsert")
    path = f"{lake.root}/vin_last_state"
    incremental.write_state(last_state.partial_state(old), path)
    incremental.upsert_state(spark, path, new)
    return incremental.final_state(spark, path)


REFRESH_CUTOFF = "2026-03-20 00:00:00+00:00"


def incremental_silver_refresh(spark: SparkSession, base: str, cutoff: str = REFRESH_CUTOFF) -> DataFrame:
    """Bronze and silver from old runs, then new runs appended and only their partitions rebuilt."""
    runs = read_table(spark, base, "fetch_log").groupBy("run_id").agg(F.min("requested_at").alias("first"))
    old_fetches = (
        read_table(spark, base, "fetch_log")
        .join(runs.where(F.col("first") < F.lit(cutoff).cast("timestamp")), "run_id", "left_semi")
        .select("fetch_id")
    )
    msgs = messages(spark, base)
    old = msgs.join(old_fetches, "fetch_id", "left_semi").select(*msgs.columns)
    new = msgs.join(old_fetches, "fetch_id", "left_anti").select(*msgs.columns)
    lake = new_lake(spark, "incremental-silver")
    lake_jobs.bronze_ingest(old, lake)
    lake_jobs.silver_cleanse(spark, lake)
    new_bronze = bronze_ops.to_bronze(new)
    bronze_ops.append_bronze(new_bronze, lake.bronze)
    incremental.rebuild_silver_partitions(spark, lake, lake_jobs.read_bronze(spark, lake).join(
        new_bronze.select("fetch_id").distinct(), "fetch_id", "left_semi"))
    stored = lake_jobs.read_silver(spark, lake)
    quality.run_checks(stored, quality.silver_checks())
    return stored


def speed_jumps(spark: SparkSession, base: str) -> DataFrame:
    """Vehicles with physically implausible speed changes between consecutive readings."""
    return timeseries.speed_jumps(silver(spark, base))


# ---------------------------------------------------------------- history and stored summaries


def vehicle_attribute_history(spark: SparkSession, base: str) -> DataFrame:
    """Store silver with the attributes valid at each message's time; returns their dated versions."""
    lake = new_lake(spark, "attribute-history")
    valid = history.with_valid_attributes(silver(spark, base))
    path = f"{lake.root}/silver_with_attributes"
    bronze_ops.write_partitioned(valid, path, "overwrite")
    return history.attribute_versions(spark.read.schema(valid.schema).parquet(path))


SUMMARY_CUTOFF = "2026-03-20 00:00:00+00:00"


def incremental_velocity_threshold(spark: SparkSession, base: str, cutoff: str = SUMMARY_CUTOFF) -> DataFrame:
    """The velocity threshold day by day, from speed summaries of the silver partitions.

    Summaries are stored for what was received before ``cutoff``. Of the
    messages after it, only the partitions that they reach are summarised anew.
    """
    rows = silver_ops.cleanse(bronze(spark, base), keep=["received_at"])
    newer = F.col("received_at") >= F.lit(cutoff).cast("timestamp")
    path = f"{new_lake(spark, 'speed-summaries').root}/speeds"
    summaries.store_speed_summaries(rows.where(~newer), path)
    reached = rows.where(newer).select(bronze_ops.partition_key().alias("key")).distinct()
    rebuilt = rows.withColumn("key", bronze_ops.partition_key()).join(reached, "key", "left_semi")
    summaries.store_speed_summaries(rebuilt, path)
    return summaries.velocity_thresholds(spark, path)


def fleet_turnover(spark: SparkSession, base: str) -> DataFrame:
    """Active, new, returning and lost vehicles of every date, from a stored list of each date's vehicles."""
    path = f"{new_lake(spark, 'fleet-turnover').root}/daily_vehicles"
    summaries.store_daily_vehicles(silver_ops.cleanse(bronze(spark, base), keep=["received_at"]), path)
    return summaries.fleet_turnover(spark, path)


def speed_drift_gate(spark: SparkSession, base: str) -> DataFrame:
    """Compare each date's speeds with the week before; raises one error naming the dates that drifted."""
    return drift.enforce(drift.speed_drift(silver(spark, base)))
