"""Per-vehicle time series: state changes, silences, bursts, trips, distances, as-of states."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.functions.geo import great_circle_km, position_class
from fleetlake.functions.time import utc_date
from fleetlake.operators.sequences import time_bucket, running_max_struct, with_previous

GAP_MS = 3_600_000
TRIP_GAP_MS = 600_000


def _distinct_in_buckets(rows: DataFrame) -> DataFrame:
    """Distinct rows with their time bucket ``__bucket``, hash-partitioned by (vin, time bucket).

    Equal rows share (vin, time bucket), so this one exchange serves both the
    removal of repeats and the per-bucket windows that follow. Repeats are
    found as neighbours in a sort by all columns, in their order in ``rows``.
    Windows ordered by the first of them use the same sort, so a task holds its
    rows once; a hash aggregate would hold them two more times.

    The exchange has as many partitions as ``spark.sql.shuffle.partitions``
    says. Without a number, Spark would join them into one large task per core,
    which sorts many more rows at a time.
    """
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    columns = [c for c in rows.columns if c != "vin"]
    row = F.struct(*columns)
    w = Window.partitionBy("vin", "__bucket").orderBy(*columns)
    return (
        rows.withColumn("__bucket", time_bucket())
        .repartition(tasks, "vin", "__bucket")
        .withColumn("__before", F.lag(row).over(w))
        .where(~row.eqNullSafe(F.col("__before")))
        .drop("__before")
    )


def _ordered(silver: DataFrame, *first: str) -> DataFrame:
    """Reports with a timestamp, with the columns ``first`` before the others."""
    return silver.where(F.col("timestamp").isNotNull()).select(*first, *[c for c in silver.columns if c not in first])


def door_state_changes(silver: DataFrame) -> DataFrame:
    """Each change of a vehicle's front-left door state, over distinct (vin, timestamp, state)."""
    triples = _distinct_in_buckets(
        silver.where(F.col("timestamp").isNotNull() & F.col("front_left_door_state").isNotNull()).select(
            "vin", "timestamp", F.col("front_left_door_state").alias("state")
        )
    )
    d = with_previous(triples, "vin", ["timestamp", "state"], ["state"], bucket=F.col("__bucket"))
    return d.where(F.col("prev_state").isNotNull() & (F.col("prev_state") != F.col("state"))).select(
        "vin", "timestamp", F.col("prev_state").alias("previous_state"), F.col("state").alias("new_state")
    )


def reporting_gaps(silver: DataFrame, gap_ms: int = GAP_MS) -> DataFrame:
    """Every silence longer than ``gap_ms`` between a vehicle's consecutive distinct timestamps."""
    stamps = _distinct_in_buckets(silver.where(F.col("timestamp").isNotNull()).select("vin", "timestamp"))
    d = with_previous(stamps, "vin", ["timestamp"], ["timestamp"], bucket=F.col("__bucket"))
    gap = F.col("timestamp") - F.col("prev_timestamp")
    return d.where(gap > gap_ms).select(
        "vin", F.col("prev_timestamp").alias("gap_start"), F.col("timestamp").alias("gap_end"), gap.alias("gap_ms")
    )


def burst_senders(silver: DataFrame) -> DataFrame:
    """Per vehicle: its busiest UTC minute (ties to the earliest), the count then, and its total."""
    per_minute = (
        silver.where(F.col("timestamp").isNotNull())
        .groupBy("vin", (F.floor(F.col("timestamp") / 60_000) * 60_000).cast("long").alias("minute"))
        .agg(F.count("*").alias("n"))
    )
    best = per_minute.groupBy("vin").agg(
        F.max(F.struct("n", (-F.col("minute")).alias("neg_minute"))).alias("best"), F.sum("n").alias("total")
    )
    return best.select(
        "vin",
        (-F.col("best.neg_minute")).alias("busiest_minute"),
        F.col("best.n").alias("messages"),
        F.col("total").cast("long").alias("total"),
    )


def state_forward_fill(silver: DataFrame) -> DataFrame:
    """Every distinct report with the door and wiper states known at its time.

    The state known at time t is the one at the greatest timestamp <= t,
    ties to the larger value; rows sharing a timestamp share the result.
    """
    rows = _distinct_in_buckets(_ordered(silver, "timestamp"))
    door = F.when(F.col("front_left_door_state").isNotNull(), F.struct("timestamp", "front_left_door_state"))
    wipers = F.when(F.col("wipers_state").isNotNull(), F.struct("timestamp", "wipers_state"))
    d = running_max_struct(rows, "vin", "timestamp", {"__door": door, "__wipers": wipers}, bucket=F.col("__bucket"))
    return d.select(
        "vin",
        "timestamp",
        "velocity",
        F.col("__door.front_left_door_state").alias("door_asof"),
        F.col("__wipers.wipers_state").alias("wipers_asof"),
    )


def _valid(df: DataFrame) -> DataFrame:
    return df.where(position_class() == "valid")


def _reports_in_trips(silver: DataFrame, gap_ms: int) -> DataFrame:
    """Distinct reports with their ``trip_no`` and, where the trip has one, the last valid position
    before them (``leg_start``: timestamp, latitude, longitude) and the distance from there (``leg_km``).

    One window pass per (vin, time bucket), ordered by timestamp, latitude,
    longitude, finds the gaps inside the bucket, counts trip starts and keeps
    the last valid position before each row. An edge table of one row per bucket
    then carries across buckets what one needs from earlier ones: the last
    timestamp (is the bucket's first row a start?), the trip starts so far and
    the last valid position with its trip.
    """
    ts, lat, lon = F.col("timestamp"), F.col("latitude"), F.col("longitude")
    rows = (
        _distinct_in_buckets(_ordered(silver, "timestamp", "latitude", "longitude"))
        .withColumnRenamed("__bucket", "__b")
        .withColumn("__valid", position_class() == "valid")
    )
    w = Window.partitionBy("vin", "__b").orderBy("timestamp", "latitude", "longitude")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prev_ts = F.lag("timestamp").over(w)
    d = rows.withColumn("__inner_start", (prev_ts.isNotNull() & ((ts - prev_ts) > gap_ms)).cast("long"))
    d = d.withColumn("__inner_cum", F.sum("__inner_start").over(upto))
    position = F.when(F.col("__valid"), F.struct(ts.alias("ts"), lat.alias("lat"), lon.alias("lon"), F.col("__inner_cum").alias("cum")))
    d = d.withColumn("__prev_valid", F.last(position, ignorenulls=True).over(before))

    edges = d.groupBy("vin", "__b").agg(
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
        F.max("__inner_cum").alias("inner_starts"),
        F.max(
            F.when(
                F.col("__valid"),
                F.struct(ts.alias("ts"), lat.alias("lat"), lon.alias("lon"), F.col("__inner_cum").alias("cum")),
            )
        ).alias("last_valid"),
    )
    days = Window.partitionBy("vin").orderBy("__b")
    earlier = days.rowsBetween(Window.unboundedPreceding, -1)
    prev_last = F.lag("last_ts").over(days)
    e = edges.withColumn(
        "__first_start", (prev_last.isNull() | ((F.col("first_ts") - prev_last) > gap_ms)).cast("long")
    )
    e = e.withColumn(
        "__carry", F.coalesce(F.sum(F.col("__first_start") + F.col("inner_starts")).over(earlier), F.lit(0)).cast("long")
    )
    last_valid_abs = F.when(
        F.col("last_valid").isNotNull(),
        F.struct(
            F.col("last_valid.ts").alias("ts"),
            F.col("last_valid.lat").alias("lat"),
            F.col("last_valid.lon").alias("lon"),
            (F.col("__carry") + F.col("__first_start") + F.col("last_valid.cum")).alias("trip"),
        ),
    )
    e = e.withColumn("__carry_valid", F.last(last_valid_abs, ignorenulls=True).over(earlier)).select(
        "vin", "__b", "__carry", "__first_start", "__carry_valid"
    )

    base = F.col("__carry") + F.col("__first_start")
    start = F.when(
        F.col("__prev_valid").isNotNull(),
        F.struct("__prev_valid.ts", "__prev_valid.lat", "__prev_valid.lon", (base + F.col("__prev_valid.cum")).alias("trip")),
    ).otherwise(F.col("__carry_valid"))
    t = d.join(e, ["vin", "__b"]).withColumns({"trip_no": base + F.col("__inner_cum"), "__start": start})
    t = t.withColumn("leg_start", F.when(F.col("__valid") & (F.col("__start.trip") == F.col("trip_no")), F.col("__start")))
    km = great_circle_km(F.col("leg_start.lat"), F.col("leg_start.lon"), lat, lon)
    return t.withColumn("leg_km", F.when(F.col("leg_start").isNotNull(), km))


def vehicle_trips(silver: DataFrame, gap_ms: int = TRIP_GAP_MS) -> DataFrame:
    """Trips: a vehicle's distinct reports split where the silence exceeds ``gap_ms``.

    Per trip: start and end time, reports, peak speed and the great-circle
    distance over consecutive reports with a valid position.
    """
    return (
        _reports_in_trips(silver, gap_ms)
        .groupBy("vin", "trip_no")
        .agg(
            F.min("timestamp").alias("start_ts"),
            F.max("timestamp").alias("end_ts"),
            F.count("*").alias("messages"),
            F.max("velocity").alias("peak_velocity"),
            F.coalesce(F.sum("leg_km"), F.lit(0.0)).alias("distance_km"),
        )
        .select("vin", F.col("trip_no").cast("int"), "start_ts", "end_ts", "messages", "peak_velocity", "distance_km")
    )


# Speed in km/h that a leg between two positions cannot imply unless the receiver jumped.
MAX_LEG_KMH = 300.0


def vehicle_trip_legs(silver: DataFrame, max_kmh: float = MAX_LEG_KMH, gap_ms: int = TRIP_GAP_MS) -> DataFrame:
    """The legs of every trip between consecutive distinct valid positions, with the speed they imply.

    ``leg_no`` counts from 1 in each trip. ``jump`` marks legs faster than
    ``max_kmh`` and legs between two places at the same time, whose speed is
    NULL. The legs of a trip add up to its distance in :func:`vehicle_trips`.
    Legs are numbered per time bucket and the counts of earlier buckets added,
    so a long trip is never ordered in one task.
    """
    positions = silver.select("vin", "timestamp", "latitude", "longitude")
    legs = _reports_in_trips(positions, gap_ms).where(F.col("leg_start").isNotNull())
    trip = ["vin", "trip_no"]
    in_bucket = Window.partitionBy(*trip, "__b").orderBy("timestamp", "latitude", "longitude")
    legs = legs.withColumn("__n", F.row_number().over(in_bucket))
    earlier = Window.partitionBy(*trip).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    before = (
        legs.groupBy(*trip, "__b")
        .agg(F.count("*").alias("__legs"))
        .select(*trip, "__b", F.coalesce(F.sum("__legs").over(earlier), F.lit(0)).alias("__before"))
    )
    elapsed = F.col("end_ts") - F.col("start_ts")
    return (
        legs.join(before, [*trip, "__b"])
        .select(
            "vin",
            F.col("trip_no").cast("int"),
            (F.col("__before") + F.col("__n")).cast("int").alias("leg_no"),
            F.col("leg_start.ts").alias("start_ts"),
            F.col("timestamp").alias("end_ts"),
            F.col("leg_km").alias("distance_km"),
        )
        .withColumn("speed_kmh", F.when(elapsed > 0, F.col("distance_km") / (elapsed / F.lit(3_600_000.0))))
        .withColumn("jump", F.coalesce(F.col("speed_kmh") > max_kmh, F.lit(True)))
    )


def daily_distance(silver: DataFrame, gap_ms: int = TRIP_GAP_MS) -> DataFrame:
    """Distance per vehicle and UTC day, adding each within-trip leg to the later row's day."""
    valid = _distinct_in_buckets(
        _valid(silver.where(F.col("timestamp").isNotNull())).select("vin", "timestamp", "latitude", "longitude")
    )
    legs = with_previous(
        valid, "vin", ["timestamp", "latitude", "longitude"], ["timestamp", "latitude", "longitude"],
        bucket=F.col("__bucket"),
    )
    leg_km = F.when(
        F.col("prev_timestamp").isNotNull() & ((F.col("timestamp") - F.col("prev_timestamp")) <= gap_ms),
        great_circle_km("prev_latitude", "prev_longitude", "latitude", "longitude"),
    ).otherwise(F.lit(0.0))
    return legs.groupBy("vin", utc_date("timestamp").alias("date")).agg(F.sum(leg_km).alias("distance_km"))


def stale_vehicles(silver: DataFrame, as_of_ms: int) -> DataFrame:
    """Vehicles whose last report at or before ``as_of_ms`` is more than a day earlier."""
    last = (
        silver.where(F.col("timestamp").isNotNull() & (F.col("timestamp") <= as_of_ms))
        .groupBy("vin")
        .agg(F.max("timestamp").alias("last_timestamp"))
    )
    silent = F.lit(as_of_ms) - F.col("last_timestamp")
    return last.where(silent > 86_400_000).select(
        "vin", "last_timestamp", F.floor(silent / 3_600_000).cast("long").alias("hours_silent")
    )


# Speed change per second no road vehicle reaches (30 units/s, about 8 m/s² in km/h).
MAX_SPEED_CHANGE_PER_S = 30.0


def speed_jumps(silver: DataFrame, max_rate: float = MAX_SPEED_CHANGE_PER_S, gap_ms: int = TRIP_GAP_MS) -> DataFrame:
    """Vehicles whose speed changes implausibly fast between consecutive readings.

    Over the distinct (vin, timestamp, velocity) readings, ordered by time
    then speed, each consecutive pair less than ``gap_ms`` apart (same trip)
    and with a positive time step has a rate |dv| / dt (units per second). A
    pair above ``max_rate`` is a jump, typical of a faulty speed sensor. One
    row per vin with at least one jump: pairs, jumps, the largest rate and
    the time of the first jump.
    """
    readings = _distinct_in_buckets(
        silver.where(F.col("timestamp").isNotNull() & F.col("velocity").isNotNull()).select(
            "vin", "timestamp", "velocity"
        )
    )
    d = with_previous(readings, "vin", ["timestamp", "velocity"], ["timestamp", "velocity"], bucket=F.col("__bucket"))
    dt = F.col("timestamp") - F.col("prev_timestamp")
    pair = F.col("prev_timestamp").isNotNull() & (dt > 0) & (dt <= gap_ms)
    rate = F.when(pair, F.abs(F.col("velocity") - F.col("prev_velocity")) / (dt / F.lit(1000.0)))
    jump = rate > max_rate
    return (
        d.withColumn("rate", rate)
        .groupBy("vin")
        .agg(
            F.count_if(pair).alias("pairs"),
            F.count_if(jump).alias("jumps"),
            F.max("rate").alias("max_rate"),
            F.min(F.when(jump, F.col("timestamp"))).alias("first_jump"),
        )
        .where(F.col("jumps") > 0)
    )
