"""Do a day's speeds follow the pattern of the week before?"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

#: Drift that is taken as ordinary, and the factor of the two-sample Kolmogorov-Smirnov bound at 0.1 %.
ORDINARY_DRIFT = 0.1
KS_FACTOR = 1.949

#: Days that a day is compared with.
DAYS_BEFORE = 7


def speed_drift(silver: DataFrame, ordinary: float = ORDINARY_DRIFT, days_before: int = DAYS_BEFORE) -> DataFrame:
    """Compare each date's peak speeds per vehicle with those of the dates before it.

    ``distance`` is the greatest difference between the two shares of vehicles
    that stay at or under a speed, over all speeds. ``passed`` tells whether it
    is within ``limit``, the ordinary drift plus what chance allows for the
    numbers of vehicles. Dates without speeds on either side are left out.

    Only the numbers of vehicles per date and speed are compared, a small
    table whatever the number of messages.
    """
    peaks = silver.where(F.col("date").isNotNull() & F.col("velocity").isNotNull()).groupBy("vin", "date")
    speeds = peaks.agg(F.max("velocity").alias("speed")).groupBy("date", "speed").agg(F.count("*").alias("vehicles"))
    ahead = F.explode(F.sequence(F.lit(0), F.lit(days_before))).alias("ahead")
    shifted = speeds.select("date", "speed", "vehicles", ahead)
    own = F.when(F.col("ahead") == 0, F.col("vehicles")).otherwise(0)
    sides = shifted.groupBy(F.date_add("date", F.col("ahead")).alias("date"), "speed").agg(
        F.sum(own).alias("own"), F.sum(F.col("vehicles") - own).alias("earlier")
    )
    up_to, all_speeds = Window.partitionBy("date").orderBy("speed"), Window.partitionBy("date")
    n, m = F.sum("own").over(all_speeds), F.sum("earlier").over(all_speeds)
    shares = sides.select(
        "date",
        n.alias("n"),
        m.alias("m"),
        F.abs(F.try_divide(F.sum("own").over(up_to), n) - F.try_divide(F.sum("earlier").over(up_to), m)).alias("difference"),
    )
    found = shares.where("n > 0 AND m > 0").groupBy("date", "n", "m").agg(F.max("difference").alias("distance"))
    limit = ordinary + KS_FACTOR * F.sqrt((F.col("n") + F.col("m")) / (F.col("n") * F.col("m")))
    return found.select(
        "date", F.col("n").alias("vehicles"), F.col("m").alias("vehicles_before"), "distance", limit.alias("limit")
    ).withColumn("passed", F.col("distance") <= F.col("limit"))


class SpeedDriftError(ValueError):
    """Raised when the speeds of one or more dates no longer follow the days before."""

    def __init__(self, dates: list[str]):
        super().__init__("speeds differ from the days before on " + ", ".join(dates))
        self.dates = dates


def enforce(result: DataFrame) -> DataFrame:
    """Log the outcome of each date, then raise one error naming every date that failed; else return the rows."""
    rows = result.orderBy("date").collect()
    for r in rows:
        log.log(logging.INFO if r["passed"] else logging.ERROR, "%s  %s", "PASS" if r["passed"] else "FAIL", r["date"])
    failed = [str(r["date"]) for r in rows if not r["passed"]]
    if failed:
        raise SpeedDriftError(failed)
    return result.sparkSession.createDataFrame(rows, result.schema)
