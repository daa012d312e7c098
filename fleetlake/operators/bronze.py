"""Bronze layer: delivered messages stored unchanged, partitioned by UTC date and hour."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.time import utc_date, utc_hour
from fleetlake.schema import BRONZE, PARTITION_COLUMNS
from fleetlake.session import hadoop_fs

# Rows per Parquet file when writing partitioned tables; keeps files near
# 100 MB for telemetry rows while letting a hot hour spread over many files.
MAX_RECORDS_PER_FILE = 1_000_000


def with_utc_partitions(messages: DataFrame, ts: str = "timestamp") -> DataFrame:
    """Add ``date`` and ``hour``: the UTC date and hour of the epoch-ms ``ts``.

    A NULL timestamp gives NULL date and hour (the NULL partition).
    """
    return messages.withColumns({"date": utc_date(ts), "hour": utc_hour(ts)})


def to_bronze(messages: DataFrame) -> DataFrame:
    """Delivered messages as bronze rows: every column unchanged, plus the partitions.

    Delivery columns a source does not provide (the message API itself
    sends only the twelve message fields) are NULL of their declared type.
    """
    present = set(messages.columns)
    cols = [
        F.col(f.name) if f.name in present or f.name in PARTITION_COLUMNS else F.lit(None).cast(f.dataType).alias(f.name)
        for f in BRONZE.fields
    ]
    return with_utc_partitions(messages).select(*cols)


#: Number that stands for the NULL partition; every hour of the calendar has a greater one.
NULL_PARTITION = -(10**9)


def partition_key() -> Column:
    """The (date, hour) partition of a row as one number: hours since 1970."""
    return F.coalesce(F.unix_date("date") * 24 + F.col("hour"), F.lit(NULL_PARTITION))


def in_partitions(table: DataFrame, keys: Sequence[int]) -> DataFrame:
    """Rows of the partitions with the given keys.

    One set lookup on the partition columns alone, so only these partitions
    are read, and the plan stays small for years of hours.
    """
    return table.where(partition_key().isin(list(keys)))


def written_by_stream(spark, path: str) -> bool:
    """Whether a stream keeps the list of the files at ``path``; readers then see no others."""
    fs, log = hadoop_fs(spark, f"{path}/_spark_metadata")
    return fs.exists(log)


def write_partitioned(
    df: DataFrame, path: str, mode: str, max_records_per_file: int = MAX_RECORDS_PER_FILE, gather: bool = True
) -> None:
    """Write ``df`` partitioned by (date, hour).

    The ``rebalance`` hint groups each hour's rows into few tasks, and AQE
    splits the tasks of a hot hour, so neither tiny files nor one huge task
    result; rows read from such a table lie together already and can do without
    (``gather=False``). ``mode`` is ``append`` for bronze; ``overwrite`` replaces only the
    partitions present in ``df`` (dynamic partition overwrite). A folder that
    a stream writes is refused: readers would not see these rows.
    """
    if written_by_stream(df.sparkSession, path):
        raise ValueError(f"{path} is written by a stream; batches need a folder of their own")
    rows = df.hint("rebalance", *PARTITION_COLUMNS) if gather else df
    (
        rows.write.mode(mode)
        .option("partitionOverwriteMode", "dynamic")
        .option("maxRecordsPerFile", max_records_per_file)
        .partitionBy(*PARTITION_COLUMNS)
        .parquet(path)
    )


def append_bronze(bronze_rows: DataFrame, bronze_path: str) -> None:
    """Append bronze rows; existing partitions and files are kept as they are."""
    write_partitioned(bronze_rows, bronze_path, "append")


@dataclass(frozen=True)
class IngestSummary:
    rows: int
    partitions: int


def summarize_batch(bronze_rows: DataFrame) -> IngestSummary:
    """Rows and distinct (date, hour) partitions of an ingested batch (NULL partition counted once)."""
    per_partition = bronze_rows.groupBy(*PARTITION_COLUMNS).count()
    row = per_partition.agg(F.coalesce(F.sum("count"), F.lit(0)).alias("rows"), F.count("*").alias("partitions")).first()
    return IngestSummary(int(row["rows"]), int(row["partitions"]))
