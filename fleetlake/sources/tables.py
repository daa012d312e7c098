"""Reading the landed tables with their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from fleetlake.schema import TABLE_SCHEMAS


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` stored as ``<base>/<name>.parquet``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read a landed table with its declared schema (never inferred)."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(base, name))
