"""Layer jobs on small made-up batches: appends, scoped rewrites, gates that stop a refresh."""

import pytest

from fleetlake.operators.quality import QualityCheckError
from fleetlake.plans import lake
from fleetlake.schema import DELIVERED
from fleetlake.session import hadoop_fs, shared_folder

T = 1773680400000  # 2026-03-16 17:00:00 UTC
DAY = 86_400_000


def batch(spark, rows):
    names = DELIVERED.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], DELIVERED)


def good_rows():
    return [
        dict(vin="A", manufacturer="Acme", year=2020, timestamp=T + 1000, velocity=50, fetch_id=1),
        dict(vin="B", manufacturer="Dune ", year=1985, timestamp=T + DAY, velocity=70, fetch_id=1),
        dict(vin="", manufacturer="Acme", year=2020, timestamp=T, velocity=10, fetch_id=1),
    ]


def test_bronze_appends_and_doubles(spark, tmp_path):
    paths = lake.LakePaths(str(tmp_path))
    first = lake.bronze_ingest(batch(spark, good_rows()), paths)
    assert (first.rows, first.partitions) == (3, 2)
    lake.bronze_ingest(batch(spark, good_rows()), paths)
    assert lake.read_bronze(spark, paths).count() == 6


def test_lake_refresh_and_scoped_silver(spark, tmp_path):
    paths = lake.LakePaths(str(tmp_path))
    steps = dict(lake.lake_refresh(spark, batch(spark, good_rows()), paths))
    assert steps == {"bronze": 3, "silver": 2, "vin_last_state": 2, "top_fastest": 2, "anomalies": 1}
    # New bronze rows on both days; a scoped rerun rewrites only the scoped day.
    lake.bronze_ingest(batch(spark, [dict(vin="C", timestamp=T + 5, velocity=1, fetch_id=2),
                                     dict(vin="D", timestamp=T + DAY + 5, velocity=1, fetch_id=2)]), paths)
    written = lake.silver_cleanse(spark, paths, date="2026-03-16")
    assert written == 2
    vins = sorted(r.vin for r in lake.read_silver(spark, paths).collect())
    assert vins == ["A", "B", "C"]
    with pytest.raises(ValueError):
        lake.lake_refresh(spark, None, paths, hour=3, skip_bronze=True)


def test_gold_refresh_stops_at_first_failed_check(spark, tmp_path):
    paths = lake.LakePaths(str(tmp_path))
    rows = good_rows() + [dict(vin="N", fetch_id=1)]  # a vehicle with no timestamp at all
    lake.bronze_ingest(batch(spark, rows), paths)
    lake.silver_cleanse(spark, paths)
    with pytest.raises(QualityCheckError) as err:
        lake.gold_refresh(spark, paths)
    assert err.value.failed == ["no null last_reported_timestamp"]
    from fleetlake.sources.reports import read_report
    from fleetlake.schema import LAST_STATE

    assert read_report(spark, paths.report("vin_last_state"), LAST_STATE).count() == 3
    from fleetlake.session import hadoop_fs

    fs, p = hadoop_fs(spark, paths.report("top_fastest"))
    assert not fs.exists(p)


def test_fastest_report_for_one_date_replaces_report(spark, tmp_path):
    paths = lake.LakePaths(str(tmp_path))
    lake.bronze_ingest(batch(spark, good_rows()), paths)
    lake.silver_cleanse(spark, paths)
    assert lake.top_fastest_report(spark, paths) == 2
    assert lake.top_fastest_report(spark, paths, date="2026-03-17") == 1
    assert lake.top_fastest_report(spark, paths, date="2026-01-01") == 0


def test_many_small_replies_are_stored_in_few_files(spark, tmp_path):
    replies = 40 * spark.sparkContext.defaultParallelism
    messages = spark.range(0, 2 * replies, 1, replies).selectExpr("concat('V', id) AS vin", "id AS timestamp")
    fs, checkpoints = hadoop_fs(spark, shared_folder(spark))

    def files():
        return sum(fs.getContentSummary(f.getPath()).getFileCount() for f in fs.listStatus(checkpoints) if f.getPath().getName().startswith("rdd-"))

    before = files()
    summary = lake.bronze_ingest(messages, lake.LakePaths(f"{tmp_path}/lake"), replayable=False)
    assert summary.rows == lake.read_bronze(spark, lake.LakePaths(f"{tmp_path}/lake")).distinct().count() == 2 * replies
    assert 0 < files() - before < replies
