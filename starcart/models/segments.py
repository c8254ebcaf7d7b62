"""Buyer segmentation: k-means on recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcart.analytics.periods import DAY, with_period
from starcart.functions.aggregates import sum_or_zero
from starcart.models.holdout import latest_date
from starcart.session import run_concurrently
from starcart.sources.datasets import Warehouse
from starcart.sources.scratch import materialize


def build_buyer_profiles(warehouse: Warehouse) -> DataFrame:
    """Compute each buyer's days since last purchase, order count and total spend."""
    return (
        with_period(warehouse.ventas.filter("usuario_id IS NOT NULL"), warehouse, DAY)
        .groupBy("usuario_id")
        .agg(
            F.date_diff(latest_date(warehouse), F.max("fecha")).alias("recency_days"),
            F.count_distinct("orden_id").alias("order_count"),
            sum_or_zero("monto").alias("spend"),
        )
    )


def segment_buyers(
    warehouse: Warehouse, num_segments: int = 5, num_runs: int = 3
) -> DataFrame:
    """Cluster the buyer profiles and return them with a `segment` column.

    Features are log-transformed and standardised. K-means can converge to a poor local optimum,
    so it is run with `num_runs` different seeds and the model with the lowest training cost is kept.
    """
    profiles = materialize(build_buyer_profiles(warehouse))
    log_cols = [
        F.log1p(F.greatest(F.col(name).cast("double"), F.lit(0.0)))
        for name in profiles.columns[1:]
    ]
    stats = profiles.agg(
        *(F.struct(F.avg(col), F.stddev_pop(col)) for col in log_cols)
    ).first()
    if not any(stddev for _, stddev in stats):
        return profiles.withColumn("segment", F.lit(0))

    scaled_cols = [
        (col - mean) / stddev
        for col, (mean, stddev) in zip(log_cols, stats, strict=True)
        if stddev
    ]
    features_df = profiles.withColumn(
        "features", array_to_vector(F.array(*scaled_cols))
    )

    def fit(seed: int) -> KMeansModel:
        return KMeans(
            k=num_segments, seed=seed, maxIter=40, tol=0.01, predictionCol="segment"
        ).fit(features_df)

    models = run_concurrently(
        profiles.sparkSession, *(partial(fit, seed) for seed in range(num_runs))
    )
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(features_df)
        .drop("features")
    )
