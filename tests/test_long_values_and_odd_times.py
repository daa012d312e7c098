"""Values and timestamps that once ended a job."""

import datetime

import pytest
from pyspark.sql import functions as F

from fleetlake.operators import ingest_audit, injection
from fleetlake.streaming import jobs as streaming


def test_long_values_do_not_exhaust_the_stack(spark):
    """The values are made up: quotes and letters as an attacker might send them."""
    quoted = r"('(''|[^'])*')|(;)|(\b(DROP|SELECT)\b)"
    values = [("'" + "a" * 100_000,), ("'" + "a" * 100_000 + "'",), ("'it''s'",), ("'",), ("(DROP",), ("ab" * 60_000 + "(",)]
    rows = spark.createDataFrame(values, "model string")

    def hits(pattern: str) -> list[bool]:
        hit = injection.column_hit(F.col("model"), injection.merged_pattern([pattern]))
        return [r[0] for r in rows.coalesce(1).select(hit).collect()]

    assert hits(quoted) == [False, True, True, False, True, False]
    assert hits(r"^(?:a|b)*+\(") == [False] * 4 + [True, True]


@pytest.mark.parametrize("pattern", ["(a|b)*", r"x(?:\d?b)+", "((a|b)c){2,}", "(?:[^)]|y)*"])
def test_patterns_that_could_exhaust_the_stack_are_refused(pattern):
    with pytest.raises(ValueError, match="possessively"):
        injection.merged_pattern([pattern])


@pytest.mark.parametrize("pattern", ["(a|b)", r"(ab)+", r"[(|]*\(", r"(?i)\bor\s+'?1'?\s*=\s*'?1", "(a|b){1,3}", r"\(a|b\)*"])
def test_other_patterns_stay_as_they_are(pattern):
    assert injection.stack_safe_pattern(pattern) == pattern


def test_timestamps_in_nanoseconds_are_never_late(spark):
    at = datetime.datetime(2026, 3, 2, 12, tzinfo=datetime.UTC)
    hour = int(at.timestamp() * 1000) - 3 * 3_600_000
    messages = spark.createDataFrame(
        [(1, hour, at), (1, hour * 1_000_000, at), (1, None, at)], "fetch_id long, timestamp long, received_at timestamp"
    )
    log = spark.createDataFrame([(1, "run")], "fetch_id long, run_id string")
    rows = {(r["date"], r["messages"], r["late_messages"]) for r in ingest_audit.partitions_touched(log, messages).collect()}
    assert rows == {(datetime.date(2026, 3, 2), 1, 1), (None, 2, 0)}
    assert [r["accepted"] for r in streaming._accepted(messages.coalesce(1)).collect()] == [False, True, None]


def test_the_end_of_an_hour_is_the_same_in_every_time_zone(spark):
    row = spark.createDataFrame([(datetime.date(2026, 3, 2), 5)], "date date, hour int")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        ends = set()
        for name in ("UTC", "Asia/Tokyo", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", name)
            ends.add(row.select(streaming._hour_end_ms()).first()[0])
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    start = int(datetime.datetime(2026, 3, 2, 5, tzinfo=datetime.UTC).timestamp() * 1000)
    assert ends == {start + streaming.ACCEPT_WITHIN_MS}
