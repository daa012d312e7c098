"""One row per vehicle with everything found about it, for analysts to triage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.text import canonical_vin, unicode_trim


def latest_reviews(reviews: DataFrame) -> DataFrame:
    """Per reviewed vehicle (vin trimmed and upper-cased): the verdict and time of its latest review.

    The verdict is trimmed and lower-cased, and NULL if the latest review has
    none. Equal times are decided by the greater review_id.
    """
    verdict = F.lower(unicode_trim("verdict")).alias("verdict")
    latest = F.max(F.struct("reviewed_at", "review_id", verdict)).alias("latest")
    return reviews.groupBy(canonical_vin("vin").alias("vin")).agg(latest).select("vin", "latest.verdict", "latest.reviewed_at")


def risk_summary(
    silver: DataFrame, anomalies: DataFrame, injection_hits: DataFrame, conflicts: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Every vehicle of silver with its anomalies, injection hits, contradictory messages and latest verdict.

    Each kind of finding is reduced to one row per vehicle before it is
    joined, so findings never multiply each other.
    """
    flags = anomalies.groupBy("vin").agg(
        *[
            F.bool_or(F.col("anomaly_type") == kind).alias(kind)
            for kind in ("velocity_outlier", "implausible_year")
        ]
    )
    hits = injection_hits.groupBy("vin").agg(F.count("*").alias("injection_hits"))
    clashes = conflicts.groupBy("vin").agg(F.count("*").alias("conflicts"))
    return (
        silver.groupBy("vin")
        .agg(F.max("timestamp").alias("last_reported_timestamp"))
        .join(flags, "vin", "left")
        .join(hits, "vin", "left")
        .join(clashes, "vin", "left")
        .join(latest_reviews(reviews), "vin", "left")
        .select(
            "vin",
            "last_reported_timestamp",
            F.coalesce("velocity_outlier", F.lit(False)).alias("velocity_outlier"),
            F.coalesce("implausible_year", F.lit(False)).alias("implausible_year"),
            F.coalesce("injection_hits", F.lit(0)).cast("long").alias("injection_hits"),
            F.coalesce("conflicts", F.lit(0)).cast("long").alias("conflicts"),
            "verdict",
            "reviewed_at",
        )
    )
