"""What was known about a vehicle at each time: its make, model and year as dated versions.

A busy vehicle can hold a tenth of all messages, so nothing is ordered per
vehicle over all time. Values are carried forward within each day first, and
then from day to day over one row per vehicle and day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.functions.text import UNICODE_SPACES
from fleetlake.functions.time import MS_PER_DAY

ATTRIBUTES = ("manufacturer", "model", "year")


def _plain(name: str) -> Column:
    """Text without surrounding space separators and tabs, in capitals."""
    return F.upper(F.btrim(F.col(name), F.lit(UNICODE_SPACES + "\t")))


def with_valid_attributes(silver: DataFrame) -> DataFrame:
    """Timed silver rows with the make, model and year valid at their time.

    Adds ``vehicle`` (the vin in capitals without padding) and
    ``valid_manufacturer``, ``valid_model`` and ``valid_year``: each the last
    value reported at or before the row's timestamp, the greater one of
    several at one timestamp, and NULL until the first. Rows without a
    timestamp are left out.
    """
    rows = silver.where(F.col("timestamp").isNotNull()).withColumns(
        {"vehicle": _plain("vin"), "_day": F.floor(F.col("timestamp") / F.lit(MS_PER_DAY))}
    )
    values = {"manufacturer": _plain("manufacturer"), "model": _plain("model"), "year": F.col("year")}
    dated = {
        name: F.when(value.isNotNull(), F.struct(F.col("timestamp").alias("at"), value.alias("value")))
        for name, value in values.items()
    }
    days = rows.groupBy("vehicle", "_day").agg(*(F.max(value).alias(name) for name, value in dated.items()))
    before = Window.partitionBy("vehicle").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select("vehicle", "_day", *(F.max(name).over(before).alias(f"_carried_{name}") for name in dated))
    so_far = Window.partitionBy("vehicle", "_day").orderBy("timestamp").rangeBetween(Window.unboundedPreceding, 0)
    known = rows.withColumns({f"_known_{name}": F.max(value).over(so_far) for name, value in dated.items()})
    joined = known.join(carried, ["vehicle", "_day"])
    valid = [F.coalesce(f"_known_{name}", f"_carried_{name}")["value"].alias(f"valid_{name}") for name in dated]
    return joined.select(*silver.columns, "vehicle", *valid)


def _runs(rows: DataFrame, within: list[str]) -> DataFrame:
    """Merge neighbouring rows (by ``valid_from``) with equal attributes."""
    order = Window.partitionBy(*within).orderBy("valid_from")
    state = F.struct(*ATTRIBUTES)
    changed = F.coalesce(~state.eqNullSafe(F.lag(state).over(order)), F.lit(True))
    numbered = rows.withColumn("_changed", changed.cast("int")).withColumn("_run", F.sum("_changed").over(order))
    return numbered.groupBy(*within, "_run", *ATTRIBUTES).agg(
        F.min("valid_from").alias("valid_from"), F.sum("messages").alias("messages")
    )


def attribute_versions(valid: DataFrame) -> DataFrame:
    """Dated versions of each vehicle's attributes, from the rows of :func:`with_valid_attributes`.

    A version holds from ``valid_from`` to before ``valid_to`` (NULL for the
    latest) and counts the ``messages`` of that time. Versions leave no gap,
    and neighbouring ones differ.
    """
    named = [F.col(f"valid_{name}").alias(name) for name in ATTRIBUTES]
    moments = valid.groupBy(F.col("vehicle").alias("vin"), F.col("timestamp").alias("valid_from"), *named)
    moments = moments.agg(F.count("*").alias("messages"))
    daily = _runs(moments.withColumn("_day", F.floor(F.col("valid_from") / F.lit(MS_PER_DAY))), ["vin", "_day"])
    versions = _runs(daily.drop("_day", "_run"), ["vin"])
    after = F.lead("valid_from").over(Window.partitionBy("vin").orderBy("valid_from"))
    return versions.select("vin", "valid_from", after.alias("valid_to"), *ATTRIBUTES, "messages")
