"""Erasing vehicles from a whole lake, as a privacy request demands."""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from fleetlake.functions.text import canonical_vin
from fleetlake.operators.bronze import in_partitions, partition_key, write_partitioned
from fleetlake.plans.lake import REPORTS, LakePaths, exists
from fleetlake.schema import BRONZE, PARTITION_COLUMNS, SILVER
from fleetlake.session import shared_folder
from fleetlake.sources.reports import read_report, write_report


#: Partitions emptied at the same time.
WRITES_AT_ONCE = 16


class ErasureError(RuntimeError):
    """Rows of an erased vehicle are still stored."""


def belongs_to(vins: Sequence[str]) -> Column:
    """True for rows whose vin equals a listed one but for case and surrounding spaces; never for a blank vin."""
    vin = canonical_vin("vin")
    return vin.isNotNull() & (vin != "") & vin.isin([canonical_vin(F.lit(v)) for v in vins])


def _erase_from_table(spark: SparkSession, path: str, schema, listed: Column) -> None:
    table = spark.read.schema(schema).parquet(path)
    partitions = table.groupBy(*PARTITION_COLUMNS, partition_key().alias("key")).agg(
        F.bool_or(listed).alias("held"), F.bool_or(~listed).alias("filled")
    )
    held = partitions.where("held").collect()
    if not held:
        return
    # Partitions are replaced only when all new files are written, so the table can be read meanwhile. Rows stay
    # in their partitions, so each task writes back the files that it reads, without a shuffle or a copy aside.
    kept = in_partitions(table, [p["key"] for p in held]).where(~listed)
    write_partitioned(kept, path, "overwrite", gather=False)
    nothing = spark.createDataFrame([], schema).drop(*PARTITION_COLUMNS)

    def empty(partition: Row) -> None:
        names = ["__HIVE_DEFAULT_PARTITION__" if partition[c] is None else str(partition[c]) for c in PARTITION_COLUMNS]
        folder = "/".join(f"{c}={name}" for c, name in zip(PARTITION_COLUMNS, names))
        nothing.write.mode("overwrite").parquet(f"{path}/{folder}")

    # The overwrite leaves alone those partitions for which it has no rows: at most one small write per hour of history.
    with ThreadPoolExecutor(WRITES_AT_ONCE) as pool:
        list(pool.map(empty, [p for p in held if not p["filled"]]))


def _stored(spark: SparkSession, lake: LakePaths) -> list[DataFrame]:
    tables = [(lake.bronze, BRONZE), (lake.silver, SILVER)]
    reports = [(lake.report(name), schema) for name, (schema, _) in REPORTS.items()]
    return [spark.read.schema(schema).parquet(path) for path, schema in tables if exists(spark, path)] + [
        read_report(spark, path, schema) for path, schema in reports if exists(spark, path)
    ]


def erase_vehicles(spark: SparkSession, lake: LakePaths, vins: Sequence[str]) -> None:
    """Remove the listed vehicles from bronze, silver and every gold report that exists.

    Vins are compared without case and surrounding spaces. Only partitions
    that hold a listed vehicle are rewritten; a partition left without rows
    reads as empty. Reports only lose rows, the next gold refresh ranks the
    rest anew. Afterwards everything stored is searched again, and
    ErasureError is raised if a listed vehicle is left. Running it twice does
    no harm, so a run that was stopped is simply repeated. Copies that
    compaction has set aside and quarantined texts are not searched.
    """
    if not vins:
        raise ValueError("no vehicles to erase given")
    shared_folder(spark)
    listed = belongs_to(vins)
    for path, schema in ((lake.bronze, BRONZE), (lake.silver, SILVER)):
        if exists(spark, path):
            _erase_from_table(spark, path, schema, listed)
    for name, (schema, in_order) in REPORTS.items():
        if exists(spark, lake.report(name)):
            report = read_report(spark, lake.report(name), schema)
            if not report.where(listed).isEmpty():
                write_report(in_order(report.where(~listed).checkpoint()), lake.report(name))
    left = sum(rows.where(listed).count() for rows in _stored(spark, lake))
    if left:
        raise ErasureError(f"{left} rows of erased vehicles are still stored")
