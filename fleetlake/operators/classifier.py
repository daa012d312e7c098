"""Learning from analyst verdicts which flagged vehicles are true anomalies.

Labels come from the latest review of each vehicle key (vin trimmed and
upper-cased): 'confirmed' is 1, 'dismissed' 0, anything else unlabelled.
Features are per-vehicle aggregates of silver (speed spikes, model years,
reporting habits). A Spark ML pipeline (scaling and logistic regression)
is fitted on the labelled vehicles and scores every vehicle.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.functions.text import canonical_vin, unicode_trim

FEATURES = [
    "log_messages",
    "peak_velocity",
    "spike_share",
    "spikes",
    "negative_share",
    "null_velocity_share",
    "mean_velocity",
    "min_year",
    "old_year",
    "bad_year",
    "distinct_years",
]


def vehicle_features(silver: DataFrame) -> DataFrame:
    """Per vin: numeric features describing speed readings and reported model years."""
    v = F.col("velocity")
    agg = silver.groupBy("vin").agg(
        F.count("*").alias("messages"),
        F.max(v).alias("peak_velocity"),
        F.count_if(v >= 250).alias("spikes"),
        F.count_if(v < 0).alias("negatives"),
        F.count_if(v.isNull()).alias("null_velocities"),
        F.avg(v).alias("mean_velocity"),
        F.min("year").alias("min_year"),
        F.count_distinct("year").alias("distinct_years"),
        F.count_if((F.col("year") < 1991) | (F.col("year") > 2030)).alias("bad_years"),
    )
    return agg.select(
        "vin",
        F.log1p("messages").alias("log_messages"),
        F.coalesce(F.col("peak_velocity").cast("double"), F.lit(0.0)).alias("peak_velocity"),
        (F.col("spikes") / F.col("messages")).alias("spike_share"),
        F.log1p("spikes").alias("spikes"),
        (F.col("negatives") / F.col("messages")).alias("negative_share"),
        (F.col("null_velocities") / F.col("messages")).alias("null_velocity_share"),
        F.coalesce(F.col("mean_velocity"), F.lit(0.0)).alias("mean_velocity"),
        F.coalesce(F.least(F.greatest(F.col("min_year"), F.lit(1900)), F.lit(2100)), F.lit(2015)).cast("double").alias("min_year"),
        (F.coalesce(F.col("min_year"), F.lit(2015)) < 1991).cast("double").alias("old_year"),
        (F.col("bad_years") / F.col("messages")).alias("bad_year"),
        F.col("distinct_years").cast("double").alias("distinct_years"),
    )


def latest_verdicts(reviews: DataFrame, before=None) -> DataFrame:
    """Per review key: the latest review's label (1, 0 or NULL) and the key's first review time.

    ``before`` (a timestamp) keeps only reviews made before it. Reviews per
    key are few, so the window over a key stays small.
    """
    r = reviews if before is None else reviews.where(F.col("reviewed_at") < F.lit(before).cast("timestamp"))
    r = r.withColumn("key", canonical_vin("vin"))
    w = Window.partitionBy("key")
    latest = F.max(F.struct("reviewed_at", "review_id", F.lower(unicode_trim(F.trim(F.col("verdict")))).alias("v"))).over(w)
    verdict = latest["v"]
    label = F.when(verdict == "confirmed", F.lit(1.0)).when(verdict == "dismissed", F.lit(0.0))
    return (
        r.withColumn("label", label)
        .withColumn("first_reviewed_at", F.min("reviewed_at").over(w))
        .select("key", "label", "first_reviewed_at")
        .distinct()
    )


def fit(features: DataFrame, labels: DataFrame) -> PipelineModel:
    """Fit scaling and logistic regression on vehicles with a label (vin equal to the key)."""
    train = features.join(labels.where(F.col("label").isNotNull()), features["vin"] == labels["key"]).select(
        *FEATURES, "label"
    )
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="raw", handleInvalid="keep"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=100),
        ]
    )
    return pipeline.fit(train)


def score(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Probability of a confirmed anomaly for every vehicle."""
    return model.transform(features).select("vin", vector_to_array("probability")[1].alias("score"))
