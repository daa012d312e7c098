"""The physical plans have the shape the jobs are designed for."""

import os
import re

import pytest

from fleetlake.operators import injection, silver as silver_ops
from fleetlake.plans import jobs
from tests.conftest import data_dir

ANALYTICS = [
    "vehicle_hour_peaks", "top10_hours_per_vehicle", "velocity_threshold", "velocity_outliers", "implausible_years",
    "hourly_fleet_activity", "daily_vehicle_summary", "manufacturer_velocity_stats", "hourly_velocity_percentiles",
    "velocity_histogram", "vehicle_profile", "late_arrivals", "partition_counts", "coordinate_quality",
    "geo_grid_activity", "last_known_position", "stop_location_clusters", "duplicate_messages", "conflicting_messages",
    "vin_spelling_conflicts", "attribute_conflicts", "gear_decode_audit", "manufacturer_variants", "fetch_audit",
    "ingest_run_summary", "partitions_touched", "door_state_changes", "reporting_gaps", "burst_senders",
    "state_forward_fill", "vehicle_trips", "daily_distance", "stale_vehicles", "approx_distinct_vehicles_per_hour",
    "approx_heavy_hitters", "approx_manufacturer_quantiles", "injection_pattern_hits", "injection_token_suspects",
    "schema_drift_report", "relanded_responses", "review_rule_precision", "unbelted_driving", "speed_jumps",
    "top_fastest_all_time",
]


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_dir(), "sf0.01")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ANALYTICS)
def test_no_python_udf_cartesian_or_nested_loop(spark, folder, name):
    p = plan(getattr(jobs, name)(spark, folder))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in p, bad


@pytest.mark.parametrize("name", ["door_state_changes", "reporting_gaps", "state_forward_fill", "vehicle_trips",
                                  "daily_distance", "speed_jumps"])
def test_vehicle_windows_are_split_by_time(spark, folder, name):
    p = plan(getattr(jobs, name)(spark, folder))
    specs = re.findall(r"Window \[.*?\], \[([^\]]*)\], \[([^\]]*)\]", p)
    assert specs, "expected window operators"
    assert re.search(r"FLOOR\(\(cast\(timestamp#\d+L? as double\) / 600000", p)
    row_windows = 0
    for partition, order in specs:
        keys = [k.strip().split("#")[0] for k in partition.split(",")]
        if keys == ["vin"]:
            # Only the one-row-per-bucket edge table may be windowed by vehicle alone.
            assert order.strip().startswith("__"), (partition, order)
        else:
            assert "vin" in keys and any(k.startswith("__") for k in keys), (partition, order)
            row_windows += 1
    assert row_windows > 0


def test_silver_scan_reads_only_needed_columns(spark, folder):
    p = plan(jobs.vehicle_hour_peaks(spark, folder))
    read_schema = re.search(r"ReadSchema: struct<([^>]*)>", p).group(1)
    assert sorted(c.split(":")[0] for c in read_schema.split(",")) == ["timestamp", "velocity", "vin"]
    assert "PushedFilters: [IsNotNull(vin)]" in p


def test_scoped_read_prunes_partitions(spark, folder):
    lake = jobs.landed_lake(spark, folder, "plan-scope", with_silver=False)
    scoped = silver_ops.in_scope(jobs.lake_jobs.read_bronze(spark, lake), "2026-03-16", 17)
    p = plan(scoped)
    assert re.search(r"PartitionFilters: \[[^\]]*\(date#\d+ = 2026-03-16\)[^\]]*\(hour#\d+ = 17\)", p)


def test_top_ten_is_limited_before_the_shuffle(spark, folder):
    df = jobs.top_fastest_rows(spark, folder)
    df.collect()
    p = plan(df)
    assert p.count("WindowGroupLimit") >= 2


def test_injection_scan_is_one_scan_without_shuffle(spark, folder):
    hits = injection.injection_hits(jobs.bronze(spark, folder), jobs.enabled_patterns(spark, folder))
    p = plan(hits)
    assert "Exchange" not in p and p.count("FileScan") == 1


@pytest.mark.parametrize("name", ["daily_distance", "state_forward_fill", "vehicle_trip_legs", "speed_jumps", "reporting_gaps"])
def test_repeats_are_removed_without_a_hash_table_of_all_reports(spark, folder, name):
    keys = re.findall(r"HashAggregate\(keys=\[([^\]]*)\]", plan(getattr(jobs, name)(spark, folder)))
    assert not [k for k in keys if re.search(r"\btimestamp#", k)]


@pytest.mark.parametrize("name", ["vehicle_trip_legs", "speed_jumps", "reporting_gaps"])
def test_reports_are_sorted_in_as_many_tasks_as_the_session_sets(spark, folder, name):
    assert re.search(r"hashpartitioning\(vin#\d+, __bucket#\d+L?, 8\), REPARTITION_BY_NUM", plan(getattr(jobs, name)(spark, folder)))
