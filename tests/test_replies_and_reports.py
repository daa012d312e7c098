"""Strict reply parsing, empty results and the injection report over stored bronze."""

import datetime

import pytest

from fleetlake.plans import incremental, lake as lake_jobs
from fleetlake.schema import BRONZE, SILVER
from fleetlake.session import new_run_folder
from fleetlake.sources import responses


def test_text_after_a_reply_is_invalid(spark):
    bodies = ['[{"vin":"a"}]', '[{"vin":"a"}] oops', '[{"vin":"a"}][{"vin":"b"}]', '[{"vin":"a"}],[]', "", "[]", "{}", None]
    now = datetime.datetime(2026, 3, 1)
    rows = [(i, now, f"f{i}", body) for i, body in enumerate(bodies)]
    landed = spark.createDataFrame(rows, "response_id long, landed_at timestamp, source_file string, body string")
    bad = {r["response_id"]: (r["reason"], r["body"]) for r in responses.quarantined(landed).collect()}
    assert {i: reason for i, (reason, _) in bad.items()} == {
        **dict.fromkeys((1, 2, 3, 4), "invalid_json"), 6: "not_array", 7: "null_body"
    }
    assert bad[1][1] == bodies[1]
    assert [r["vin"] for r in responses.parse_messages(landed).collect()] == ["a"]


def test_state_without_rows_can_be_read(spark):
    path = f"{new_run_folder(spark, 'empty-state')}/state"
    spark.createDataFrame([], SILVER).write.parquet(path)
    assert incremental.read_state(spark, path).count() == 0


def test_injection_report_is_replaced_and_counted(spark):
    lake = lake_jobs.LakePaths(new_run_folder(spark, "injection"))
    day = datetime.date(2026, 3, 1)
    values = ["x'; DROP TABLE a", "'" + "a" * 100_000, "plain", "say 'hi'", None]
    rows = [{"vin": f"v{i}", "model": value, "date": day, "hour": i % 2} for i, value in enumerate(values)]
    frame = spark.createDataFrame([tuple(row.get(name) for name in BRONZE.names) for row in rows], BRONZE)
    frame.write.partitionBy("date", "hour").parquet(lake.bronze)
    assert lake_jobs.injection_report(spark, lake) == 2
    assert lake_jobs.injection_report(spark, lake, date="2026-03-01", hour=0) == 1
    assert lake_jobs.injection_report(spark, lake, date="2026-03-02") == 0
    for wrong in ({"columns": []}, {"columns": ["nothing"]}, {"patterns": []}, {"hour": 3}):
        with pytest.raises(ValueError):
            lake_jobs.injection_report(spark, lake, **wrong)
