"""Alerts for vehicles that fall silent, compared with a plain calculation after every arrival."""

import datetime
import random
from types import SimpleNamespace

from fleetlake.schema import DELIVERED
from fleetlake.streaming.lost_vehicles import LostVehicles, lost_vehicles, lost_vehicles_stream

START = 1_772_000_000_000
MINUTE = 60_000


def expected(rows):
    """vin, timestamp, velocity, arrival -> alerts, by looking at every pair of reports."""
    latest = max(arrival for *_, arrival in rows)
    counted = [
        (vin.strip(" 　").upper(), t, v or 0)
        for vin, t, v, arrival in rows
        if vin and vin.strip(" 　") and t is not None and arrival - 30 * 1440 * MINUTE <= t <= arrival
    ]
    alerts = set()
    for vin, t, _ in counted:
        later = [other for name, other, _ in counted if name == vin and other > t]
        speed = max(v for name, other, v in counted if (name, other) == (vin, t))
        if speed > 0 and t + 30 * MINUTE <= latest and not any(other <= t + 30 * MINUTE for other in later):
            alerts.add((vin, t, speed, min(later, default=None)))
    return alerts


def test_alerts_are_raised_changed_and_withdrawn(spark, tmp_path):
    """The stream stops after every arrival and resumes from its checkpoint."""
    choose = random.Random(4)
    rows = []
    for number in range(600):
        arrival = START + number * 4 * MINUTE
        late = choose.choice([0, 0, 1, 5, 40, 200, 900]) * MINUTE
        rows.append((choose.choice(["A", "a ", "B", "C", "D　"]), arrival - late, choose.choice([None, -1, 0, 30, 80, 80]), arrival))
    rows.insert(200, ("E", START + 100 * MINUTE, 50, START + 800 * MINUTE))  # never reports again
    rows += [
        ("F", START - 31 * 1440 * MINUTE, 9, START),  # too old
        ("F", START + 5000 * MINUTE, 9, START),  # later than its arrival
        ("G", 1_772_000_000_000_000_000, 9, START),  # nanoseconds
        (" ", None, 9, START + 2430 * MINUTE),  # only moves the clock
        ("A", START + 2400 * MINUTE, 70, START + 2401 * MINUTE),  # silent for 30 minutes exactly
    ]
    landing, alerts, checkpoint = (f"file://{tmp_path}/{name}" for name in ("landing", "alerts", "checkpoint"))
    names = [field.name for field in DELIVERED]
    bounds = [0, 150, 151, 400, len(rows)]
    for begin, end in zip(bounds, bounds[1:]):
        landed = [
            {"vin": vin, "timestamp": t, "velocity": v, "received_at": datetime.datetime.fromtimestamp(arrival / 1000), "fetch_id": 1}
            for vin, t, v, arrival in rows[begin:end]
        ]
        frame = spark.createDataFrame([tuple(row.get(name) for name in names) for row in landed], DELIVERED)
        frame.repartition(2).write.mode("append").parquet(landing)
        lost_vehicles_stream(spark, landing, alerts, checkpoint)
        found = [tuple(row) for row in lost_vehicles(spark, alerts).collect()]
        assert len(found) == len(set(found)) and set(found) == expected(rows[:end])
    assert any(vin == "E" and back is None for vin, _, _, back in found)
    assert spark.read.parquet(alerts).where("withdrawn").count() > 0


def test_a_vehicle_waits_with_one_timer_for_many_silences():
    """Made-up stretches of three moves, all of them over before the clock reaches them."""
    timers, stored = [], []
    state = SimpleNamespace(get=lambda: stored[-1] if stored else None, update=stored.append)
    vehicles = LostVehicles()
    vehicles.init(SimpleNamespace(getValueState=lambda *_: state, registerTimer=timers.append))
    rows = [{"first": hour * 60 * MINUTE, "last": hour * 60 * MINUTE + 1, "velocity": 50} for hour in (1, 2, 3)]

    def at(minute):
        return SimpleNamespace(getCurrentWatermarkInMs=lambda: minute * MINUTE)

    assert list(vehicles.handleInputRows(("A",), iter(rows), at(0))) == []
    assert timers == [90 * MINUTE + 1]
    expired = SimpleNamespace(getExpiryTimeInMs=lambda: timers[0])
    raised = list(vehicles.handleExpiredTimer(("A",), at(160), expired))
    assert [(row.lost_at, row.back_at) for row in raised] == [(60 * MINUTE + 1, 120 * MINUTE), (120 * MINUTE + 1, 180 * MINUTE)]
    assert timers[1:] == [210 * MINUTE + 1]
