"""Headed CSV reports that survive a round trip.

Spark's CSV defaults trim white space, escape quotes with a backslash and
split values on embedded newlines when reading. Reports are written with
RFC 4180 quoting (a quote is doubled), no trimming, ISO timestamps with their offset, and read back with ``multiLine`` and the
report's declared schema, so padded, quoted, multi-line and very long
values come back unchanged and NULL stays distinct from the empty string.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "encoding": "UTF-8",
}

# The writer puts NULL as an unquoted empty field and "" as a quoted one. The
# reader hands an unquoted empty field over as ``nullValue`` and a quoted one
# as ``emptyValue``; a marker no report value holds keeps the two apart.
_READ_NULL_MARKER = "\u0000null\u0000"


def write_report(df: DataFrame, folder: str) -> None:
    """Write ``df`` as a headed CSV report, replacing any previous report.

    The report is a folder of part files written in the DataFrame's order;
    an empty DataFrame gives a header-only report.
    """
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(folder)


def read_report(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read a report written by :func:`write_report` with its declared schema."""
    return (
        spark.read.schema(schema)
        .options(**CSV_OPTIONS)
        .option("nullValue", _READ_NULL_MARKER)
        .option("emptyValue", "")
        .option("multiLine", "true")
        .option("mode", "FAILFAST")
        .csv(folder)
    )
