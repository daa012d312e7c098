"""Dated attributes, speed drift and the stored summaries, compared with SQL and brute force."""

import datetime
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetlake.operators import drift, history
from fleetlake.plans import jobs, summaries
from fleetlake.plans.expected_sql import SPEED_DRIFT
from tests.compare import assert_same, duckdb_result
from tests.conftest import data_dir

SCALES = ["sf0.001", *(["odd"] if os.path.isdir(f"{data_dir()}/odd") else [])]
DAY = 86_400_000


def test_messages_carry_the_attributes_of_their_time(spark):
    rows = [
        ("A", 10, None, None, None),
        (" a\t", 20, "Seat ", "x", 1999),
        ("A", 20, "seat", "X", 2001),  # the greater year of one timestamp counts
        ("A", DAY + 5, None, None, None),  # carried over midnight
        ("A", 3 * DAY, "Opel", None, None),
        ("A", None, "Fiat", None, None),
        ("B", 5, None, None, None),
    ]
    silver = spark.createDataFrame(rows, "vin string, timestamp long, manufacturer string, model string, year long")
    valid = history.with_valid_attributes(silver)
    read = {(r["vehicle"], r["timestamp"]): (r["valid_manufacturer"], r["valid_model"], r["valid_year"]) for r in valid.collect()}
    seat = ("SEAT", "X", 2001)
    assert read == {
        ("A", 10): (None, None, None),
        ("A", 20): seat,
        ("A", DAY + 5): seat,
        ("A", 3 * DAY): ("OPEL", "X", 2001),
        ("B", 5): (None, None, None),
    }
    versions = sorted(map(tuple, history.attribute_versions(valid).collect()), key=str)
    assert versions == [
        ("A", 10, 20, None, None, None, 1),
        ("A", 20, 3 * DAY, *seat, 3),
        ("A", 3 * DAY, None, "OPEL", "X", 2001, 1),
        ("B", 5, None, None, None, None, 1),
    ]


@pytest.mark.parametrize("scale", SCALES)
def test_speed_drift_matches_sql(spark, scale):
    folder = f"{data_dir()}/{scale}"
    assert_same(drift.speed_drift(jobs.silver(spark, folder)), duckdb_result(folder, SPEED_DRIFT))


def test_a_shifted_speed_sensor_fails_and_ordinary_days_pass(spark):
    random = np.random.default_rng(3)
    days = [datetime.date(2026, 3, 1) + datetime.timedelta(i) for i in range(12)]
    rows = [(f"v{v}", day, int(random.normal(90, 20)) + (40 if day == days[9] else 0)) for day in days for v in range(300)]
    silver = spark.createDataFrame(rows, "vin string, date date, velocity long")
    with pytest.raises(drift.SpeedDriftError) as error:
        drift.enforce(drift.speed_drift(silver))
    assert error.value.dates == [str(days[9])]
    assert drift.enforce(drift.speed_drift(silver.where(F.col("date") < str(days[9])))).count() == 8


@pytest.mark.parametrize("scale", SCALES)
def test_incremental_threshold_stays_within_one_percent(spark, scale):
    folder = f"{data_dir()}/{scale}"
    speeds = jobs.silver(spark, folder).select("date", "velocity").toPandas()
    result = jobs.incremental_velocity_threshold(spark, folder).toPandas()
    assert len(result) == speeds["date"].nunique(dropna=False)
    for row in result.itertuples():
        known = speeds if row.date is None else speeds[speeds["date"].map(lambda d, until=row.date: d is not None and d <= until)]
        velocities = known["velocity"].dropna()
        assert row.velocities == len(velocities)
        if len(velocities):
            low, high = np.percentile(velocities, [94, 96])
            assert low - 1e-9 <= row.threshold / 2 <= high + 1e-9


def test_a_rebuilt_hour_replaces_its_summary(spark, tmp_path):
    path = f"file://{tmp_path}/speeds"
    day = datetime.date(2026, 3, 1)
    schema = "date date, hour int, velocity long"
    summaries.store_speed_summaries(spark.createDataFrame([(day, 1, 10), (day, 2, 10), (None, None, None)], schema), path)
    summaries.store_speed_summaries(spark.createDataFrame([(day, 2, 30), (day, 2, 30), (day, 2, 30)], schema), path)
    rows = [tuple(r) for r in summaries.velocity_thresholds(spark, path).collect()]
    assert rows == [(day, 4, 60.0), (None, 4, 60.0)]
