"""Bucket-stitched per-vehicle sequences equal a plain per-vehicle computation,
including a hot vehicle spread over many days and repeated timestamps."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from fleetlake.operators import timeseries
from fleetlake.operators.sequences import running_max_struct, with_previous

DAY = 86_400_000


def _rows():
    rnd = random.Random(7)
    rows = []
    for vin, n in (("HOT", 600), ("B", 40), ("C", 1)):
        for _ in range(n):
            ts = rnd.randrange(0, 20) * DAY + rnd.randrange(0, 6) * 3_600_000
            rows.append((vin, ts, rnd.choice([None, "L", "U"]), rnd.random() < 0.3))
    rows.append(("B", -5, "L", True))  # made-up reading before 1970
    return rows


def test_with_previous_matches_window(spark):
    df = spark.createDataFrame(_rows(), "vin string, ts long, s string, f boolean").select("vin", "ts").distinct()
    got = with_previous(df, "vin", ["ts"], ["ts"]).select("vin", "ts", "prev_ts")
    want = df.withColumn("prev_ts", F.lag("ts").over(Window.partitionBy("vin").orderBy("ts")))
    assert sorted(got.collect()) == sorted(want.collect())


def test_running_max_matches_window(spark):
    df = spark.createDataFrame(_rows(), "vin string, ts long, s string, f boolean")
    v = F.when(F.col("s").isNotNull(), F.struct("ts", "s"))
    got = running_max_struct(df, "vin", "ts", v, "m").select("vin", "ts", "s", "f", F.col("m.s").alias("m"))
    w = Window.partitionBy("vin").orderBy("ts").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    want = df.withColumn("m", F.max(v).over(w)["s"])
    assert sorted(got.collect(), key=str) == sorted(want.collect(), key=str)


def _trips_brute_force(rows, gap=600_000):
    """Direct per-vehicle computation of trips over distinct rows."""
    import math

    out = {}
    by_vin = {}
    for r in set(rows):
        by_vin.setdefault(r[0], []).append(r)
    for vin, rs in by_vin.items():
        rs.sort(key=lambda r: (r[1], r[2] if r[2] is not None else -1e9, r[3] if r[3] is not None else -1e9))
        trip, prev_ts, prev_valid = 0, None, None
        for _, ts, la, lo, v in rs:
            if prev_ts is None or ts - prev_ts > gap:
                trip += 1
            prev_ts = ts
            s = out.setdefault((vin, trip), [ts, ts, 0, None, 0.0])
            s[0], s[1], s[2] = min(s[0], ts), max(s[1], ts), s[2] + 1
            s[3] = v if s[3] is None else (max(s[3], v) if v is not None else s[3])
            valid = la is not None and lo is not None and -90 <= la <= 90 and -180 <= lo <= 180 and not (la == 0 and lo == 0)
            if valid:
                if prev_valid is not None and prev_valid[2] == trip:
                    p1, p2 = math.radians(prev_valid[0]), math.radians(la)
                    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(
                        (math.radians(lo) - math.radians(prev_valid[1])) / 2) ** 2
                    s[4] += 2 * 6371.0 * math.asin(math.sqrt(min(1.0, h)))
                prev_valid = (la, lo, trip)
    return out


def test_trips_across_midnight_match_brute_force(spark):
    from fleetlake.operators.timeseries import vehicle_trips

    rnd = random.Random(11)
    rows = []
    for vin, n in (("HOT", 500), ("B", 60)):
        t = 3 * DAY - 2 * 3_600_000  # made-up start two hours before a midnight
        for _ in range(n):
            t += rnd.choice([30_000, 60_000, 300_000, 900_000, 0])
            la = rnd.choice([None, 0.0, 95.0, round(rnd.uniform(40, 41), 4)])
            lo = 0.0 if la == 0.0 else round(rnd.uniform(10, 11), 4)
            rows.append((vin, t, la, lo, rnd.choice([None, 10, 50])))
    rows += rows[:5]  # exact repeats collapse
    cols = "vin string, timestamp long, latitude double, longitude double, velocity long"
    df = spark.createDataFrame(rows, cols)
    got = {(r.vin, r.trip_no): (r.start_ts, r.end_ts, r.messages, r.peak_velocity, round(r.distance_km, 6))
           for r in vehicle_trips(df).collect()}
    want = {k: (a, b, c, d, round(e, 6)) for k, (a, b, c, d, e) in _trips_brute_force(rows).items()}
    assert got == want


def test_trip_legs_add_up_and_flag_jumps(spark):
    """A made-up trip with a repeat, a report without position and two places at one time."""
    rows = [("A", 0, 1.0, 10.0), ("A", 0, 1.0, 10.0), ("A", 300_000, None, None), ("A", 550_000, 1.001, 10.0),
            ("A", 1_140_000, 5.0, 10.0), ("A", 1_140_000, 5.5, 10.0), ("A", 9_000_000, 6.0, 10.0)]
    silver = spark.createDataFrame(rows, "vin string, timestamp long, latitude double, longitude double").withColumn(
        "velocity", F.lit(1).cast("long"))
    legs = timeseries.vehicle_trip_legs(silver).orderBy("trip_no", "leg_no").collect()
    assert [(r.trip_no, r.leg_no, r.start_ts, r.end_ts, r.jump) for r in legs] == [
        (1, 1, 0, 550_000, False), (1, 2, 550_000, 1_140_000, True), (1, 3, 1_140_000, 1_140_000, True)]
    assert legs[2].speed_kmh is None and abs(legs[0].distance_km - 0.1112) < 1e-3
    trips = {r.trip_no: r.distance_km for r in timeseries.vehicle_trips(silver).collect()}
    assert abs(trips[1] - sum(r.distance_km for r in legs)) < 1e-9 and trips[2] == 0
