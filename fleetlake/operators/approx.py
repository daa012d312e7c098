"""Bounded-error estimates and the iterated (robust) velocity threshold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# percentile_approx accuracy: the rank error is at most 1/ACCURACY of the rows.
ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch (HyperLogLog++).
DISTINCT_RSD = 0.01


def rank_percentage(q: float, n: int) -> float:
    """The percentage at which ``percentile_approx`` returns the value at the continuous
    percentile's position q*(n-1), which it would otherwise overshoot by up to one
    rank (noticeable for small n)."""
    if n <= 1:
        return q
    return min(1.0, max(0.0, (round(q * (n - 1)) + 0.5) / n))


def approx_velocity_threshold(silver: DataFrame, q: float = 0.95, factor: float = 2.0) -> DataFrame:
    """Exact count of speeds and ``factor`` times an estimated p``q`` (rank error 1/ACCURACY).

    The count is taken first (one scalar), so the estimate can aim at the
    continuous percentile's position; then one sketch aggregate runs.
    """
    speeds = silver.select("velocity").where(F.col("velocity").isNotNull())
    n = speeds.count()
    return speeds.agg(
        F.count("velocity").alias("velocities"),
        (F.percentile_approx("velocity", rank_percentage(q, n), ACCURACY).cast("double") * factor).alias("threshold"),
    ).select(F.lit(n).cast("long").alias("velocities"), "threshold")


def approx_distinct_vehicles_per_hour(silver: DataFrame) -> DataFrame:
    """Per (date, hour): exact messages and a HyperLogLog++ estimate of distinct vehicles."""
    return silver.groupBy("date", "hour").agg(
        F.count("*").alias("messages"), F.approx_count_distinct("vin", DISTINCT_RSD).alias("vehicles_estimate")
    )


def heavy_hitters(bronze: DataFrame, share: float = 0.01) -> DataFrame:
    """Vehicles (NULL as one key) sending more than ``share`` of all rows, with the total.

    Per-vehicle counts are a partial (map-side) aggregate, so a hot vehicle
    is pre-counted in every task before the shuffle; the total is a scalar
    subquery. Counts are exact, well within the estimate's error bound.
    """
    total = bronze.agg(F.count("*").alias("total"))
    counts = bronze.groupBy("vin").agg(F.count("*").alias("messages_estimate"))
    n = total.select("total").scalar()
    return counts.where(F.col("messages_estimate") > n * F.lit(share)).select(
        "vin", "messages_estimate", n.alias("total")
    )


def approx_manufacturer_quantiles(silver: DataFrame) -> DataFrame:
    """Per manufacturer with speeds: exact count, p50 and p95 within 1% rank error.

    Groups differ in size and a sketch's fixed percentage misses the
    continuous position by up to one rank in small groups, so the values
    come from Spark's exact percentile, whose per-group state is a map of
    distinct speeds (integers: bounded) merged map-side. Zero rank error
    is inside the bound.
    """
    pct = F.percentile(F.col("velocity"), F.array(F.lit(0.5), F.lit(0.95)))
    return (
        silver.where(F.col("velocity").isNotNull())
        .groupBy("manufacturer")
        .agg(F.count("*").alias("velocities"), pct.alias("p"))
        .select(
            "manufacturer",
            "velocities",
            F.col("p")[0].cast("double").alias("p50_estimate"),
            F.col("p")[1].cast("double").alias("p95_estimate"),
        )
    )


def robust_velocity_threshold(
    spark: SparkSession, silver: DataFrame, q: float = 0.95, factor: float = 2.0
) -> DataFrame:
    """Repeat threshold = factor * p``q`` over the speeds at most the previous threshold.

    The speeds are first reduced to a (velocity, count) table (one row per
    distinct speed), checkpointed, and each step is one small aggregate over
    it; only the scalar threshold and counts reach the driver.
    """
    counts = (
        silver.where(F.col("velocity").isNotNull()).groupBy("velocity").agg(F.count("*").alias("n"))
    ).checkpoint()
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("t")).first()["t"]
    if total == 0:
        return spark.createDataFrame([(None, 0, 0, 0)], "threshold double, iterations int, kept long, removed long")
    current = counts
    kept = int(total)
    iterations = 0
    threshold = None
    while True:  # every step removes a speed or is the last
        row = current.agg(
            (F.percentile("velocity", F.lit(q), F.col("n")) * F.lit(factor)).cast("double").alias("t")
        ).first()
        threshold = row["t"]
        iterations += 1
        below = current.where(F.col("velocity") <= F.lit(threshold))
        remaining = below.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("k")).first()["k"]
        if remaining == kept:
            break
        kept = int(remaining)
        current = below
    return spark.createDataFrame(
        [(float(threshold), iterations, kept, int(total) - kept)],
        "threshold double, iterations int, kept long, removed long",
    )
