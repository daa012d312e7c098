"""Golden and edge cases on small rows built here (all values are made up for the tests)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fleetlake.functions.gear import decode_gear, reads_as_number
from fleetlake.functions.text import unicode_trim
from fleetlake.functions.time import utc_date, utc_hour
from fleetlake.operators import  injection, quality
from fleetlake.operators import bronze as bronze_ops
from fleetlake.operators import silver as silver_ops
from fleetlake.schema import DELIVERED, INJECTION_HITS
from fleetlake.sources.reports import read_report, write_report

T = 1773680400000  # 2026-03-16 17:00:00 UTC


def messages(spark, rows):
    """Delivered messages from dicts; missing fields are NULL."""
    names = DELIVERED.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], DELIVERED)


GOLDEN = [
    dict(vin="A", manufacturer="Acme ", year=2020, model="M1", timestamp=T + 1000, velocity=50,
         frontLeftDoorState="LOCKED", wipersState=True, gearPosition="REVERSE", fetch_id=1),
    dict(vin="A", manufacturer=" Acme", year=2020, model="M1", timestamp=T + 2000, velocity=80,
         wipersState=False, gearPosition=" neutral ", fetch_id=1),
    dict(vin="A", manufacturer="Acme", year=2020, model="M1", timestamp=T + 3600000, velocity=60,
         gearPosition="3", fetch_id=1),
    dict(vin="B", manufacturer="Dune", year=1985, model="x'; DROP TABLE t; --", timestamp=T + 3000, velocity=80,
         frontLeftDoorState="UNLOCKED", gearPosition="PARK", fetch_id=1),
    dict(vin="C", manufacturer="Corvus", year=2015, model="DROP TABLE t", timestamp=T + 4000, velocity=40,
         gearPosition="2.5", fetch_id=1),
    dict(vin=None, manufacturer="Acme;", year=2020, model="M1;", timestamp=T + 5000, velocity=70,
         frontLeftDoorState="LOCKED", wipersState=True, gearPosition="1", fetch_id=1),
    dict(vin="  ", manufacturer="Acme", year=2020, model="M1 (sport)", timestamp=T + 6000, velocity=70,
         frontLeftDoorState="LOCKED", wipersState=True, fetch_id=1),
]


@pytest.fixture
def golden_silver(spark):
    return silver_ops.cleanse(bronze_ops.to_bronze(messages(spark, GOLDEN)))


def test_golden_silver(golden_silver):
    rows = sorted(golden_silver.collect(), key=lambda r: r.timestamp)
    assert [r.vin for r in rows] == ["A", "A", "B", "C", "A"]
    assert [r.gear_position for r in rows] == [-1, 0, None, 3, 3]
    assert {r.manufacturer for r in rows if r.vin == "A"} == {"Acme"}
    assert rows[0].date == dt.date(2026, 3, 16) and rows[0].hour == 17
    assert rows[-1].hour == 18


def test_golden_injection(spark):
    bronze = bronze_ops.to_bronze(messages(spark, GOLDEN))
    pattern = r"'[^']*'|;|\b(?:ALTER|CREATE|DELETE|DROP|SELECT)\b"
    hits = injection.injection_hits(bronze, [pattern]).select("model", "manufacturer", "violating_column").collect()
    assert sorted((r.violating_column, r.model) for r in hits) == [
        ("manufacturer", "M1;"), ("model", "M1;"), ("model", "x'; DROP TABLE t; --")]
    regex_only = injection.injection_hits(bronze, [pattern], token_filter=False)
    assert regex_only.where(F.col("model") == "DROP TABLE t").count() == 1


def test_unicode_trim_keeps_tabs(spark):
    df = spark.createDataFrame([(" a　",), ("\ta\n",), (None,)], "s string")
    assert [r[0] for r in df.select(unicode_trim("s")).collect()] == ["a", "\ta\n", None]


def test_gear_decoding(spark):
    cases = {" 3 ": 3, "+2": 2, "03": 3, "3.4": 3, "-2.5": -3, "1e1": 10, "2.5": 3, "0x1F": 31, "Reverse": -1,
             "　NEUTRAL ": 0, "": None, "PARK": None, "NaN": None, "99999999999": None, "1_0": 10, "0b101": 5,
             "\u00a03": None, "-0x1F": None, "D": None, "2.4999999999999999999": 2, " 4\t": 4, None: None}
    df = spark.createDataFrame([(k,) for k in cases], "g string")
    got = {r.g: r.d for r in df.select("g", decode_gear("g").alias("d")).collect()}
    assert got == cases
    assert df.where(reads_as_number("g")).count() == 13


def test_utc_partitions_any_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        df = spark.createDataFrame([(1773619200000,), (-1,), (None,)], "ts long")
        got = df.select(utc_date("ts").alias("d"), utc_hour("ts").alias("h")).collect()
        assert [tuple(r) for r in got] == [(dt.date(2026, 3, 16), 0), (dt.date(1969, 12, 31), 23), (None, None)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")


def test_ascii_word_boundary_and_long_values(spark):
    df = spark.createDataFrame([("éDROP x;",), ("'" + "x" * 100_000,), ("(select 1)",)], "model string")
    pattern = r"'[^']*'|\b(?:DROP|SELECT)\b"
    hit = injection.column_hit(F.col("model"), injection.merged_pattern([pattern]), token_filter=False)
    assert [r[0] for r in df.select(hit).collect()] == [True, False, False]
    with pytest.raises(ValueError):
        injection.merged_pattern([r"(a)\1"])
    with pytest.raises(ValueError):
        injection.merged_pattern([])


def test_inline_flags_stay_scoped(spark):
    rx = injection.merged_pattern(["(?i)union", "DROP"])
    df = spark.createDataFrame([("UNION",), ("drop",), ("DROP",)], "s string")
    assert [r[0] for r in df.select(F.col("s").rlike(rx)).collect()] == [True, False, True]


def test_report_round_trip(spark, tmp_path):
    # Made-up values chosen to break naive CSV handling.
    vals = ["  pad  ", 'a "q" ; b', "multi\nline\r\nx", "", None, "\ttab　", "'" + "y" * 100_000, "#x", "\\b\\"]
    df = spark.createDataFrame([(v, i) for i, v in enumerate(vals)], "s string, i int")
    write_report(df, str(tmp_path / "r"))
    back = read_report(spark, str(tmp_path / "r"), df.schema)
    assert sorted(back.collect(), key=lambda r: r.i) == sorted(df.collect(), key=lambda r: r.i)
    write_report(df.where("false"), str(tmp_path / "e"))
    assert read_report(spark, str(tmp_path / "e"), df.schema).count() == 0


def test_scan_report_schema_round_trip(spark, tmp_path):
    bronze = bronze_ops.to_bronze(messages(spark, GOLDEN)).withColumn(
        "received_at", F.lit(dt.datetime(2026, 3, 16, 17, 0, 0, 123456)))
    hits = injection.injection_hits(bronze, [";"])
    write_report(hits, str(tmp_path / "h"))
    back = read_report(spark, str(tmp_path / "h"), INJECTION_HITS)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, hits.collect()), key=str)


def test_quality_gate_names_every_failure(spark):
    df = spark.createDataFrame([("A", None), ("A", 5)], "vin string, last_reported_timestamp long")
    results = quality.evaluate(df, quality.last_state_checks()).collect()
    assert [(r.check, r.violations, r.passed) for r in results] == [
        ("no duplicate vins", 1, False), ("no null last_reported_timestamp", 1, False)]
    with pytest.raises(quality.QualityCheckError) as err:
        quality.run_checks(df, quality.last_state_checks())
    assert err.value.failed == ["no duplicate vins", "no null last_reported_timestamp"]


def test_scope_validation(spark):
    with pytest.raises(ValueError):
        silver_ops.validate_scope(None, 3)
    with pytest.raises(ValueError):
        silver_ops.validate_scope("2026-03-16", 24)
    silver_ops.validate_scope("2026-03-16", 0)
