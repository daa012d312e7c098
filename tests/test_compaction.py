"""Compaction rewrites only fragmented partitions and keeps every row in its partition."""

from pyspark.sql import functions as F

from fleetlake.operators import bronze as bronze_ops
from fleetlake.plans import incremental
from fleetlake.plans.lake import LakePaths, read_bronze
from fleetlake.schema import BRONZE, DELIVERED

DAY = 86_400_000


def test_compaction_keeps_rows_and_partitions(spark, tmp_path):
    names = DELIVERED.fieldNames()
    rows = [dict(vin=f"V{i % 7}", timestamp=i * 600_000, velocity=i % 90, fetch_id=i // 50) for i in range(600)]
    rows += [dict(vin="N", fetch_id=99), dict(vin="N", fetch_id=99)]  # made-up rows without a timestamp
    df = spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], DELIVERED)
    lake = LakePaths(str(tmp_path))
    bronze = bronze_ops.to_bronze(df)
    bronze.repartition(6).write.mode("append").partitionBy("date", "hour").parquet(lake.bronze)
    # One more hour that is already a single file.
    extra = bronze_ops.to_bronze(df.limit(0).unionByName(
        spark.createDataFrame([("S", 40 * DAY, 1)], "vin string, timestamp long, fetch_id long"),
        allowMissingColumns=True))
    extra.coalesce(1).write.mode("append").partitionBy("date", "hour").parquet(lake.bronze)
    before = sorted(map(tuple, read_bronze(spark, lake).collect()), key=repr)
    moved = incremental.compact_partitions(spark, lake.bronze, BRONZE)
    after = read_bronze(spark, lake)
    assert sorted(map(tuple, after.collect()), key=repr) == before
    files = after.select(F.input_file_name().alias("f"), "date", "hour").distinct()
    assert files.groupBy("date", "hour").count().where("count > 1").count() == 0
    assert 0 < moved < files.select("date", "hour").distinct().count()
