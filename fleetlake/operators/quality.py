"""Data-quality checks: each check counts violating rows; zero means pass.

Row checks are violation predicates fused into one aggregate, so any number
of them costs one scan. Grouped checks (such as duplicated keys) are
functions of the table returning a one-row count. All results land in one
small ``(check, violations, passed)`` DataFrame; :func:`enforce` logs every
result and raises one error naming all failed checks.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.functions.gear import reads_as_number
from fleetlake.functions.text import unicode_trim
from fleetlake.schema import CHECK_RESULTS

log = logging.getLogger(__name__)

Check = Column | Callable[[DataFrame], DataFrame] | str


class QualityCheckError(ValueError):
    """Raised when one or more quality checks find violations."""

    def __init__(self, failed: list[str]):
        super().__init__("stored rows break these checks: " + "; ".join(failed))
        self.failed = failed


def _blank(c: str) -> Column:
    return F.col(c).isNull() | (unicode_trim(c) == "")


def _padded(c: str) -> Column:
    return F.col(c) != unicode_trim(c)


def silver_checks() -> dict[str, Check]:
    """The silver table's checks: vins present, manufacturer trimmed, gear an integer."""
    return {
        "no null or empty vins": _blank("vin"),
        "no trailing spaces in manufacturer": _padded("manufacturer"),
        "gear_position is integer": F.col("gear_position").isNotNull()
        & F.col("gear_position").cast("string").try_cast("int").isNull(),
    }


def bronze_checks() -> dict[str, Check]:
    """The silver checks applied to raw bronze columns, to measure how dirty input is."""
    return {
        "no null or empty vins": _blank("vin"),
        "no trailing spaces in manufacturer": _padded("manufacturer"),
        "gear_position is integer": F.col("gearPosition").isNotNull() & ~reads_as_number("gearPosition"),
    }


def _duplicate_keys(key: str) -> Callable[[DataFrame], DataFrame]:
    def count(df: DataFrame) -> DataFrame:
        return df.groupBy(key).count().where(F.col("count") > 1).agg(F.count("*").alias("violations"))

    return count


def _oversized_groups(key: str, limit: int) -> Callable[[DataFrame], DataFrame]:
    def count(df: DataFrame) -> DataFrame:
        return df.groupBy(key).count().where(F.col("count") > limit).agg(F.count("*").alias("violations"))

    return count


def last_state_checks() -> dict[str, Check]:
    return {
        "no duplicate vins": _duplicate_keys("vin"),
        "no null last_reported_timestamp": F.col("last_reported_timestamp").isNull(),
    }


def fastest_checks(k: int = 10) -> dict[str, Check]:
    return {
        f"at most {k} rows per date_hour": _oversized_groups("date_hour", k),
        "no null top_velocity": F.col("top_velocity").isNull(),
    }


def evaluate(df: DataFrame, checks: Mapping[str, Check], spark: SparkSession | None = None) -> DataFrame:
    """Evaluate checks against ``df``; one row per check, in the given order.

    A check is a violation predicate (Column), a function of ``df`` returning
    a one-row, one-column count, or Spark SQL text that reads the table as
    ``{table}`` and returns the count in its first column.
    """
    if not checks:
        raise ValueError("no checks given")
    spark = spark or df.sparkSession
    names = list(checks)
    row_checks = {n: c for n, c in checks.items() if isinstance(c, Column)}
    parts: list[DataFrame] = []
    if row_checks:
        counts = df.agg(*[F.count_if(c).alias(f"c{i}") for i, c in enumerate(row_checks.values())])
        stacked = ", ".join(f"{_sql_str(n)}, c{i}" for i, n in enumerate(row_checks))
        parts.append(counts.selectExpr(f"stack({len(row_checks)}, {stacked}) as (check, violations)"))
    for name, check in checks.items():
        if isinstance(check, Column):
            continue
        if isinstance(check, str):
            result = spark.sql(check, table=df)
        else:
            result = check(df)
        first = result.columns[0]
        parts.append(result.select(F.lit(name).alias("check"), F.col(first).cast("long").alias("violations")))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    order = F.array_position(F.array(*[F.lit(n) for n in names]), F.col("check"))
    return union.select(
        F.col("check"),
        F.coalesce(F.col("violations").cast("long"), F.lit(0).cast("long")).alias("violations"),
    ).withColumn("passed", F.col("violations") == 0).orderBy(order)


def _sql_str(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def enforce(results: DataFrame) -> DataFrame:
    """Log each check's outcome, then raise one error naming every failed check.

    Returns the (small) results as a local DataFrame when all checks pass.
    """
    rows = results.collect()
    failed = []
    for r in rows:
        if r["passed"]:
            log.info("PASS  %s", r["check"])
        else:
            log.error("FAIL  %s (%d violating rows)", r["check"], r["violations"])
            failed.append(r["check"])
    if failed:
        raise QualityCheckError(failed)
    return results.sparkSession.createDataFrame(rows, CHECK_RESULTS)


def run_checks(df: DataFrame, checks: Mapping[str, Check]) -> DataFrame:
    """Evaluate then enforce; returns the results when every check passes."""
    return enforce(evaluate(df, checks))
