"""Entry points that train and apply each model on the warehouse in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starcart.models import checkout, demand, recommendations, segments
from starcart.sources.datasets import open_warehouse


def checkout_abandonment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last eight weeks of checkouts with their predicted abandonment probability."""
    return checkout.score_checkouts(open_warehouse(spark, data_dir))


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten SKUs per buyer, based on sales before the last eight weeks."""
    return recommendations.recommend(open_warehouse(spark, data_dir))


def buyer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's recency, frequency and monetary value (RFM), with one of five segments."""
    return segments.segment_buyers(open_warehouse(spark, data_dir))


def category_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and forecast units per category for each day of the last four weeks."""
    return demand.forecast_demand(open_warehouse(spark, data_dir))
