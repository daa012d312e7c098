"""Streams whose first batch has nothing to keep."""

import datetime

from fleetlake.schema import TABLE_SCHEMAS
from fleetlake.session import new_run_folder
from fleetlake.streaming import jobs


def landed(spark, folder, vin, received):
    row = {"vin": vin, "timestamp": 1_772_323_200_000, "velocity": 50, "fetch_id": 1, "received_at": received}
    schema = TABLE_SCHEMAS["vehicle_messages"]
    spark.createDataFrame([tuple(row.get(name) for name in schema.names)], schema).write.mode("append").parquet(folder)


def test_late_and_blank_first_batches_do_not_stop_a_stream(spark):
    root = new_run_folder(spark, "edges")
    landed(spark, f"{root}/late", "a", datetime.datetime(2026, 3, 9))
    jobs.hourly_partials_stream(spark, f"{root}/late", f"{root}/out", f"{root}/check1")
    assert jobs.streaming_hourly_activity(spark, f"{root}/out").count() == 0
    for vin in (" ", "a"):
        landed(spark, f"{root}/blank", vin, datetime.datetime(2026, 3, 1))
        jobs.last_state_stream(spark, f"{root}/blank", f"{root}/state", f"{root}/check2")
    assert jobs.incremental.final_state(spark, f"{root}/state").count() == 1
