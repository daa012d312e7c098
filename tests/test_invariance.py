"""Results do not depend on how the input is partitioned or ordered."""

import os

import pytest

from fleetlake.operators import  injection
from fleetlake.operators import bronze as bronze_ops
from fleetlake.sources.tables import read_table
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def bronze(spark):
    msgs = read_table(spark, os.path.join(data_dir(), "odd"), "vehicle_messages")
    return bronze_ops.to_bronze(msgs).cache()


def _rows(df):
    # Sums of doubles may differ in the last digit with the summation order.
    def norm(v):
        return round(v, 9) if isinstance(v, float) else v

    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=repr)


def test_scan_does_not_depend_on_partitioning(spark, bronze):
    patterns = [r"'[^']*'", ";", r"\b(?:DROP|SELECT)\b"]
    base = _rows(injection.injection_hits(bronze, patterns))
    assert _rows(injection.injection_hits(bronze.repartition(7), patterns)) == base
