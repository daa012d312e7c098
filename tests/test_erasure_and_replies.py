"""Erased vehicles leave every layer; landed replies count once however they land."""

import datetime
import json

import pytest

from fleetlake.plans import erasure, lake, replies
from fleetlake.schema import DELIVERED, RAW_RESPONSES
from fleetlake.session import hadoop_fs, shared_folder

HOUR = 3_600_000


def _files(folder):
    return {p: p.stat().st_mtime_ns for p in folder.rglob("*.parquet")}


def test_erasure_touches_only_the_listed_vehicle(spark, tmp_path):
    rows = [("A", 0, 2000), (" a ", HOUR, 2000), ("B", HOUR, 1980), ("B", 2 * HOUR, 1980), ("A", 3 * HOUR, 1970),
            (None, None, None), (" ", None, None), ("A", None, 2000)]
    messages = spark.createDataFrame(rows, "vin string, timestamp long, year long")
    paths = lake.LakePaths(str(tmp_path))
    lake.bronze_ingest(messages, paths)
    lake.silver_cleanse(spark, paths)
    assert lake.anomaly_report(spark, paths) == 2
    untouched = {p: t for p, t in _files(tmp_path).items() if "hour=2" in str(p)}
    with pytest.raises(ValueError):
        erasure.erase_vehicles(spark, paths, [])
    for _ in range(2):
        erasure.erase_vehicles(spark, paths, ["a ", "not stored", " "])
        kept = sorted((r.vin, r.timestamp) for r in lake.read_bronze(spark, paths).collect() if r.vin == "B")
        assert kept == [("B", HOUR), ("B", 2 * HOUR)]
        assert lake.read_bronze(spark, paths).count() == 4
        assert {r.vin for r in lake.read_silver(spark, paths).collect()} == {"B"}
        schema, _ = lake.REPORTS["anomaly_detection"]
        report = lake.read_report(spark, paths.report("anomaly_detection"), schema)
        assert [r.vin for r in report.collect()] == ["B"]
    after = _files(tmp_path)
    assert untouched and all(after.get(p) == t for p, t in untouched.items())


def test_erasure_keeps_no_copy_of_other_vehicles(spark, tmp_path):
    paths = lake.LakePaths(f"{tmp_path}/lake")
    rows = [(vin, hour * HOUR) for vin in "ABC" for hour in range(3)] * 2
    lake.bronze_ingest(spark.createDataFrame(rows, "vin string, timestamp long"), paths)
    lake.silver_cleanse(spark, paths)
    fs, shared = hadoop_fs(spark, shared_folder(spark))
    before = fs.getContentSummary(shared).getLength()
    erasure.erase_vehicles(spark, paths, ["A"])
    assert sorted((r.vin, r.timestamp) for r in lake.read_bronze(spark, paths).collect()) == sorted(r for r in rows if r[0] != "A")
    assert fs.getContentSummary(shared).getLength() <= before


def _replies(spark, bodies):
    """Made-up replies, landed a minute apart from the given number on."""
    day = datetime.datetime(2026, 3, 1, tzinfo=datetime.timezone.utc)
    return spark.createDataFrame(
        [(i, day + datetime.timedelta(minutes=i), f"{i}.json", b) for i, b in bodies], RAW_RESPONSES
    )


def _silver(spark, paths):
    return sorted((r.vin, r.timestamp, r.hour) for r in lake.read_silver(spark, paths).collect())


def test_replies_land_once_in_one_run_or_several(spark, tmp_path, monkeypatch):
    one = json.dumps([{"vin": "A", "timestamp": 5}, {"vin": "A", "timestamp": 5}, {"vin": " "}])
    two = '[{"vin": "X", "vin": "B", "timestamp": 3600000}]'  # a repeated key: the last value counts
    bodies = [(1, one), (2, "busy"), (3, one), (4, two), (5, None), (6, "[]"), (7, one)]
    whole, parts = lake.LakePaths(str(tmp_path / "whole")), lake.LakePaths(str(tmp_path / "parts"))
    assert replies.land_replies(spark, _replies(spark, bodies), whole) == 4
    expected = [("A", 5, 0), ("A", 5, 0), ("B", 3600000, 1)]
    assert _silver(spark, whole) == expected
    replies.land_replies(spark, _replies(spark, bodies[:1]), parts)

    def stopped(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as stop:  # a run that ends after bronze was written
        stop.setattr(replies, "rebuild_silver_partitions", stopped)
        with pytest.raises(RuntimeError, match="stopped"):
            replies.land_replies(spark, _replies(spark, bodies[1:5]), parts)
    for _ in range(2):
        replies.land_replies(spark, _replies(spark, bodies[1:5]), parts)
        replies.land_replies(spark, _replies(spark, bodies), parts)
        assert _silver(spark, parts) == expected
        assert lake.read_bronze(spark, parts).count() == 4
        assert spark.read.parquet(f"{parts.quarantine}/responses").count() == 2


def test_timestamps_beyond_the_calendar_keep_their_rows(spark, tmp_path):
    paths = lake.LakePaths(str(tmp_path))
    nanoseconds = 1_773_680_400_000_000_000
    lake.bronze_ingest(spark.createDataFrame([("A", nanoseconds), ("A", -(2**63))], "vin string, timestamp long"), paths)
    stored = lake.read_bronze(spark, paths).collect()
    assert len(stored) == 2 and {(r.date, r.hour) for r in stored} == {(None, None)}


def test_streams_and_batches_keep_apart(spark, tmp_path):
    from fleetlake.streaming import jobs

    rows = spark.createDataFrame([("A", 1)], "vin string, timestamp long")
    landing, streamed, batched = (str(tmp_path / n) for n in ("landing", "streamed", "batched"))
    spark.createDataFrame([], DELIVERED).write.parquet(landing)
    jobs.ingest_messages(spark, landing, f"{streamed}/bronze", str(tmp_path / "check1"))
    with pytest.raises(ValueError, match="stream"):
        lake.bronze_ingest(rows, lake.LakePaths(streamed))
    lake.bronze_ingest(rows, lake.LakePaths(batched))
    with pytest.raises(ValueError, match="batches"):
        jobs.ingest_messages(spark, landing, f"{batched}/bronze", str(tmp_path / "check2"))
