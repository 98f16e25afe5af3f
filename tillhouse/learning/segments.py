"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.sources.scratch import ScratchDir

_FEATURES = ("recency_days", "orders", "revenue")
_CUSTOMERS_PER_TASK = 250_000
_MIN_TASKS = 8


def cluster_by_behaviour(
    activity_df: DataFrame, num_clusters: int = 5, seed: int = 1
) -> DataFrame:
    """Cluster customers with k-means and return (customer_id, recency_days, orders, revenue, cluster).

    ``activity_df`` is the output of ``customer_activity``. The three features are heavily skewed,
    so they are log-transformed and standardized before clustering.
    """
    activity_df = ScratchDir(activity_df.sparkSession).keep(activity_df)
    num_customers, max_order_date = activity_df.agg(
        F.count("*"), F.max("last_order_date")
    ).first()
    recency = F.datediff(F.lit(max_order_date), "last_order_date").alias("recency_days")
    rfm_df = activity_df.select("customer_id", recency, "orders", "revenue")
    if not num_customers:
        return rfm_df.withColumn("cluster", F.lit(0))

    features_df = _with_features(rfm_df)
    # Seeded initialization depends on partitioning and row order, so derive both from the data.
    num_partitions = max(math.ceil(num_customers / _CUSTOMERS_PER_TASK), _MIN_TASKS)
    training_df = features_df.repartition(
        num_partitions, "customer_id"
    ).sortWithinPartitions("customer_id")
    model = KMeans(k=num_clusters, seed=seed, predictionCol="cluster").fit(training_df)
    return model.transform(features_df).select(*rfm_df.columns, "cluster")


def _with_features(rfm_df: DataFrame) -> DataFrame:
    # Round the mean and standard deviation to remove floating-point noise from summation order.
    stats = rfm_df.agg(
        *[
            F.array(
                F.round(F.avg(_log_transform(f)), 9),
                F.round(F.stddev_pop(_log_transform(f)), 9),
            )
            for f in _FEATURES
        ]
    ).first()
    standardized = {
        f"_{feature}": (
            (_log_transform(feature) - mean) / stddev if stddev else F.lit(0.0)
        )
        for feature, (mean, stddev) in zip(_FEATURES, stats, strict=True)
    }
    assembler = VectorAssembler(inputCols=list(standardized), outputCol="features")
    return assembler.transform(rfm_df.withColumns(standardized))


def _log_transform(feature: str) -> Column:
    return F.log1p(F.greatest(F.col(feature).cast("double"), F.lit(0.0)))
