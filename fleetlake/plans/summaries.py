"""Small stored summaries of silver partitions, which answer questions about all history.

Each summary table has the partitions of the messages it is made from. A new
hour or day adds its own partition and a rebuilt one replaces it; messages of
other partitions are not read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlake.functions.text import canonical_vin
from fleetlake.functions.time import MS_PER_DAY
from fleetlake.operators.bronze import write_partitioned

#: Size of the quantile sketches: their rank error stays under half a percent.
SKETCH_K = 800

#: Quantiles read from a sketch; each lies just under its rank, so that rounding never reaches the next value.
RANKS = [rank / 1000 - 1e-9 for rank in range(1, 1001)]

SPEED_SUMMARY = "velocities long, sketch binary, date date, hour int"
DAILY_VEHICLES = "vin string, date date"


def store_speed_summaries(silver: DataFrame, path: str) -> None:
    """Store a count and a quantile sketch of the speeds of each (date, hour) in ``silver``, replacing older ones."""
    speeds = silver.groupBy("date", "hour").agg(
        F.count("velocity").alias("velocities"), F.kll_sketch_agg_bigint("velocity", F.lit(SKETCH_K)).alias("sketch")
    )
    write_partitioned(speeds, path, "overwrite")


def velocity_thresholds(spark: SparkSession, path: str, q: float = 0.95, factor: float = 2.0) -> DataFrame:
    """Per date, the number of speeds up to then and ``factor`` times their estimated ``q`` quantile.

    Sketches are merged per date and then from date to date. The quantile is
    interpolated between its two neighbours, which sketches of few speeds hold
    exactly. The NULL date comes last. Without speeds the threshold is NULL.
    """
    stored = spark.read.schema(SPEED_SUMMARY).parquet(path)
    merged = F.kll_merge_agg_bigint("sketch", F.lit(SKETCH_K))
    daily = stored.groupBy("date").agg(F.sum("velocities").alias("velocities"), merged.alias("sketch"))
    so_far = Window.orderBy(F.asc_nulls_last("date")).rowsBetween(Window.unboundedPreceding, 0)
    total = daily.select("date", F.sum("velocities").over(so_far).alias("velocities"), merged.over(so_far).alias("sketch"))
    place = F.lit(q) * (F.col("velocities") - 1)
    below, above = (
        F.element_at("quantiles", F.greatest(F.lit(1), F.floor((at + 1) * len(RANKS) / F.col("velocities")).cast("int")))
        for at in (F.floor(place), F.ceil(place))
    )
    quantiles = F.when(F.col("velocities") > 0, F.kll_sketch_get_quantile_bigint("sketch", F.lit(RANKS)))
    total = total.withColumn("quantiles", quantiles)
    quantile = F.when(F.col("velocities") > 0, below + (above - below) * (place - F.floor(place)))
    return total.select("date", "velocities", (quantile * factor).alias("threshold"))


def store_daily_vehicles(silver: DataFrame, path: str, max_age_days: int = 30) -> None:
    """Store which vehicles reported on each date in ``silver``, which must hold whole dates and ``received_at``.

    Messages from the future, or received over ``max_age_days`` late, come
    from a wrong clock and are left out.
    """
    age = F.unix_micros("received_at") - F.col("timestamp").cast("decimal(38,0)") * 1000
    timely = silver.where(age.between(0, max_age_days * MS_PER_DAY * 1000))
    vehicles = timely.select(canonical_vin().alias("vin"), "date").distinct()
    vehicles.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("date").parquet(path)


def fleet_turnover(spark: SparkSession, path: str) -> DataFrame:
    """Per date, how many vehicles reported (``active``), and which of them were new, came back or were last seen.

    ``returning`` vehicles were seen before, but not on the day before;
    ``lost`` ones have not been seen since. Counts are exact.
    """
    seen = spark.read.schema(DAILY_VEHICLES).parquet(path)
    days = Window.partitionBy("vin").orderBy("date")
    dated = seen.select("date", F.lag("date").over(days).alias("last"), F.lead("date").over(days).alias("next"))
    return dated.groupBy("date").agg(
        F.count("*").alias("active"),
        F.count_if(F.col("last").isNull()).alias("new"),
        F.count_if(F.col("last") < F.date_sub("date", 1)).alias("returning"),
        F.count_if(F.col("next").isNull()).alias("lost"),
    )
