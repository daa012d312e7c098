"""Time-ordered operations per vehicle without gathering a vehicle in one task.

A window partitioned by vin alone would send all of a vehicle's history to
one task, and one vehicle may hold a large share of all rows. These helpers
partition by (key, time bucket) instead, ten minutes by default, and stitch
buckets together exactly through a small per-bucket edge table (one row per
key and bucket), so the work per task is bounded by a vehicle's reports in
one bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Time span of one vehicle's reports that a single task orders.
BUCKET_MS = 600_000


def time_bucket(ts: str = "timestamp") -> Column:
    return F.floor(F.col(ts) / F.lit(BUCKET_MS))


def with_previous(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    cols: Sequence[str],
    bucket: Column | None = None,
    prefix: str = "prev_",
) -> DataFrame:
    """Add ``prev_<c>``: the value of ``c`` in the preceding row of the same key.

    Rows are ordered by ``order`` (which should be a total order for the
    rows, e.g. over distinct rows); the first row of a key gets NULLs.
    """
    bucket = time_bucket(order[0]) if bucket is None else bucket
    d = df.withColumn("__b", bucket)
    w = Window.partitionBy(key, "__b").orderBy(*order)
    d = d.withColumns({f"{prefix}{c}": F.lag(c).over(w) for c in cols}).withColumn(
        "__first", F.row_number().over(w) == 1
    )
    last_row = F.struct(
        *[F.col(c).alias(f"o{i}") for i, c in enumerate(order)], *[F.col(c).alias(f"c_{c}") for c in cols]
    )
    last = d.groupBy(key, "__b").agg(F.max(last_row).alias("__last"))
    carry = last.withColumn("__carry", F.lag("__last").over(Window.partitionBy(key).orderBy("__b"))).select(
        key, "__b", "__carry"
    )
    d = d.join(carry, [key, "__b"], "left")
    return d.withColumns(
        {f"{prefix}{c}": F.when(F.col("__first"), F.col(f"__carry.c_{c}")).otherwise(F.col(f"{prefix}{c}")) for c in cols}
    ).drop("__b", "__first", "__carry")


def running_max_struct(
    df: DataFrame, key: str, ts: str, value: Column | dict[str, Column], out: str | None = None,
    bucket: Column | None = None,
) -> DataFrame:
    """Add the maximum of each value over the key's rows with timestamp <= this row's.

    ``value`` is one Column (written to ``out``) or a mapping of output names
    to Columns, all computed in the same window pass, edge table and join.
    Rows sharing a timestamp see each other (a range frame), so they get the
    same result. A value is typically a struct whose first field orders it.
    """
    values = value if isinstance(value, dict) else {out: value}
    bucket = time_bucket(ts) if bucket is None else bucket
    d = df.withColumn("__b", bucket)
    for i, (name, v) in enumerate(values.items()):
        d = d.withColumn(f"__v{i}", v)
    w = Window.partitionBy(key, "__b").orderBy(ts).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    d = d.withColumns({f"__w{i}": F.max(f"__v{i}").over(w) for i in range(len(values))})
    per_bucket = d.groupBy(key, "__b").agg(*[F.max(f"__v{i}").alias(f"__m{i}") for i in range(len(values))])
    earlier = Window.partitionBy(key).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    before = per_bucket.select(
        key, "__b", *[F.max(f"__m{i}").over(earlier).alias(f"__c{i}") for i in range(len(values))]
    )
    d = d.join(before, [key, "__b"], "left")
    d = d.withColumns({name: F.greatest(f"__w{i}", f"__c{i}") for i, name in enumerate(values)})
    drop = ["__b"] + [f"__{p}{i}" for i in range(len(values)) for p in ("v", "w", "c")]
    return d.drop(*drop)
