"""Incremental maintenance: keyed state upserts, partial silver rebuilds, compaction.

Tables here are plain Parquet folders. State is only appended to and merged
when read; silver is rewritten with Spark's dynamic partition overwrite, so
only the partitions a job produces are replaced.
"""

from __future__ import annotations

import datetime
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.operators import last_state
from fleetlake.operators import silver as silver_ops
from fleetlake.operators.bronze import NULL_PARTITION, in_partitions, partition_key, write_partitioned
from fleetlake.plans.lake import LakePaths, read_bronze, read_silver
from fleetlake.schema import SILVER
from fleetlake.session import hadoop_fs


def write_state(partial: DataFrame, path: str) -> None:
    """Store a partial last-state table, replacing any table at ``path``."""
    partial.write.mode("overwrite").parquet(path)


def read_state(spark: SparkSession, path: str) -> DataFrame:
    """The stored state, one row per vin.

    It is read with its declared schema: a table without rows has no file to infer it from.
    """
    empty = last_state.partial_state(spark.createDataFrame([], SILVER))
    return last_state.merge_states(spark.read.schema(empty.schema).parquet(path))


def upsert_state(spark: SparkSession, path: str, new_silver: DataFrame) -> None:
    """Merge new silver rows into the stored state: insert new vins, update existing ones.

    The table keeps each state's winning (untimed, timestamp, value) position,
    so its merge is an associative maximum. The new rows' own partial state
    is therefore appended, and reading merges the parts of a vin. Nothing
    stored is ever rewritten: a run stopped in mid-write loses nothing, and
    one that is repeated changes nothing. :func:`fold_state` shortens a table
    of many parts.
    """
    last_state.partial_state(new_silver).write.mode("append").parquet(path)


def fold_state(spark: SparkSession, path: str, target: str) -> None:
    """Write the state at ``path`` to the new folder ``target`` with one row per vin, to switch to when complete."""
    read_state(spark, path).write.parquet(target)


def final_state(spark: SparkSession, path: str) -> DataFrame:
    return last_state.finish_state(read_state(spark, path))


def rebuild_silver_partitions(spark: SparkSession, lake: LakePaths, new_bronze_rows: DataFrame) -> int:
    """Rebuild every silver (date, hour) partition that holds a new bronze row.

    The touched partitions are read from all of bronze (old and new rows),
    cleaned and written with dynamic overwrite; the other silver partitions
    are not rewritten. Returns how many partitions were rebuilt. The list
    of touched partitions is metadata (at most one entry per hour).
    """
    touched = [r["key"] for r in new_bronze_rows.select(partition_key().alias("key")).distinct().collect()]
    write_partitioned(silver_ops.cleanse(in_partitions(read_bronze(spark, lake), touched)), lake.silver, "overwrite")
    return len(touched)


_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _key_of_folders(date_folder: str, hour_folder: str) -> int:
    """The partition key of folders such as date=2026-03-16 and hour=17."""
    date, hour = (name.split("=", 1)[1] for name in (date_folder, hour_folder))
    if _DEFAULT_PARTITION in (date, hour):
        return NULL_PARTITION
    return (datetime.date.fromisoformat(date) - datetime.date(1970, 1, 1)).days * 24 + int(hour)


def _data_files(fs, folder):
    files = [f for f in fs.listStatus(folder) if f.isFile() and not f.getPath().getName().startswith((".", "_"))]
    return len(files), sum(f.getLen() for f in files)


def compact_partitions(
    spark: SparkSession, table_path: str, schema, target_bytes: int = 128 * 1024 * 1024, min_files: int = 2
) -> int:
    """Rewrite the fragmented (date, hour) partitions of a table into files of about ``target_bytes``.

    A partition is fragmented when it holds at least ``min_files`` data
    files averaging under ``target_bytes``; only those partitions are read
    and rewritten. Each is written into
    a staging folder under the table root (hidden from readers by its ``_``
    prefix), then swapped in by two directory renames: the old folder out
    to ``_replaced-<run>`` (kept for a retention job to clear), the new one
    in. Rows and their partitions are unchanged. Returns the number of
    partitions rewritten.
    """
    fs, root = hadoop_fs(spark, table_path)
    jvm = spark.sparkContext._jvm
    run = uuid.uuid4().hex[:12]
    staging = f"{table_path}/_compaction-{run}"
    candidates = {}
    for date_dir in fs.listStatus(root):
        name = date_dir.getPath().getName()
        if not date_dir.isDirectory() or not name.startswith("date="):
            continue
        for hour_dir in fs.listStatus(date_dir.getPath()):
            if hour_dir.isDirectory() and hour_dir.getPath().getName().startswith("hour="):
                files, size = _data_files(fs, hour_dir.getPath())
                if files >= min_files and size / files < target_bytes:
                    candidates[(name, hour_dir.getPath().getName())] = size
    if not candidates:
        return 0
    table = spark.read.schema(schema).parquet(table_path)
    fragmented = in_partitions(table, [_key_of_folders(*folders) for folders in candidates])
    rows = fragmented.count()
    rows_per_file = max(1, int(target_bytes * rows / max(sum(candidates.values()), 1)))
    (
        fragmented.hint("rebalance", "date", "hour")
        .write.mode("overwrite")
        .option("maxRecordsPerFile", rows_per_file)
        .partitionBy("date", "hour")
        .parquet(staging)
    )
    moved = 0
    for date_name, hour_name in candidates:
        src = jvm.org.apache.hadoop.fs.Path(f"{staging}/{date_name}/{hour_name}")
        dst = jvm.org.apache.hadoop.fs.Path(f"{table_path}/{date_name}/{hour_name}")
        old_parent = jvm.org.apache.hadoop.fs.Path(f"{table_path}/_replaced-{run}/{date_name}")
        if not fs.exists(src):
            continue
        fs.mkdirs(old_parent)
        old = jvm.org.apache.hadoop.fs.Path(old_parent, hour_name)
        if not fs.rename(dst, old):
            raise OSError(f"cannot set {dst} aside; the compacted files are in {staging}")
        if not fs.rename(src, dst):
            fs.rename(old, dst)
            raise OSError(f"cannot replace {dst}; the compacted files are in {staging}")
        moved += 1
    fs.delete(jvm.org.apache.hadoop.fs.Path(staging), True)
    return moved


__all__ = [
    "compact_partitions",
    "final_state",
    "fold_state",
    "read_silver",
    "rebuild_silver_partitions",
    "upsert_state",
    "write_state",
]
