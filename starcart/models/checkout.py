"""Checkout abandonment prediction: logistic regression on device, country, cart and user history features."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starcart.analytics.abandonment import checkouts
from starcart.analytics.periods import DAY, with_period
from starcart.analytics.revenue import device_types
from starcart.models.holdout import holdout_start
from starcart.operators.joins import lookup_join
from starcart.sources.datasets import Warehouse
from starcart.sources.scratch import materialize

# Target encoding smoothing: the number of pseudo-observations at the base rate added to each group.
_PRIOR_COUNTS = {"dispositivo": 20, "pais": 20, "usuario_id": 3}


def build_checkout_examples(warehouse: Warehouse) -> DataFrame:
    """Build one example per known user and checkout date, marked `abandoned` if none of its items sold."""
    return (
        with_period(checkouts(warehouse), warehouse, DAY)
        .join(
            warehouse.producto.selectExpr("id AS producto_id", "precio"),
            "producto_id",
            "left",
        )
        .join(device_types(warehouse), "dispositivo_id", "left")
        .groupBy("usuario_id", "fecha")
        .agg(
            (F.count("venta_id") == 0).alias("abandoned"),
            F.count("*").alias("cart_items"),
            F.sum("precio").cast("double").alias("cart_value"),
            F.min("dispositivo").alias("dispositivo"),
        )
        .join(warehouse.usuario.selectExpr("id AS usuario_id", "pais"), "usuario_id")
    )


def score_checkouts(warehouse: Warehouse, test_days: int = 56) -> DataFrame:
    """Predict the abandonment `probability` of each example in the last `test_days`, training on earlier ones.

    To prevent target leakage, features use outcomes only through `label`, which is null in the test period.
    """
    label = F.when(
        F.col("fecha") < holdout_start(warehouse, test_days),
        F.col("abandoned").cast("double"),
    )
    examples = materialize(
        build_checkout_examples(warehouse).withColumn("label", label)
    )
    labeled_count, abandoned_count = examples.agg(
        F.count("label"), F.count_if(F.col("label") == 1)
    ).first()
    base_rate = (abandoned_count + 1) / (labeled_count + 2)

    if 0 < abandoned_count < labeled_count:
        examples = _with_features(examples, base_rate)
        model = LogisticRegression(regParam=1e-3, maxIter=25, tol=1e-4).fit(
            examples.filter("label IS NOT NULL")
        )
        scored = model.transform(examples).withColumn(
            "probability", vector_to_array("probability")[1]
        )
    else:
        scored = examples.withColumn("probability", F.lit(base_rate))
    return scored.filter("label IS NULL").select(
        "usuario_id", "fecha", "abandoned", "probability"
    )


def _with_features(examples: DataFrame, base_rate: float) -> DataFrame:
    def log_odds(key: str, abandoned_count: Column, labeled_count: Column) -> Column:
        prior_count = _PRIOR_COUNTS[key]
        rate = (F.coalesce(abandoned_count, F.lit(0)) + prior_count * base_rate) / (
            labeled_count + prior_count
        )
        return F.log(rate / (1 - rate))

    encoded = examples
    for key in ("dispositivo", "pais"):
        encodings = examples.groupBy(key).agg(
            log_odds(key, F.sum("label"), F.count("label")).alias(f"{key}_odds")
        )
        encoded = lookup_join(encoded, encodings, [key], nulls_match=True)

    # A user has at most one example per day, so window partition size is bounded by the number of dates.
    history_window = (
        Window.partitionBy("usuario_id")
        .orderBy("fecha")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    features = F.array(
        "dispositivo_odds",
        "pais_odds",
        log_odds(
            "usuario_id",
            F.sum("label").over(history_window),
            F.count("label").over(history_window),
        ),
        F.log("cart_items"),
        F.log1p(F.greatest("cart_value", F.lit(0.0))),
    )
    return materialize(encoded.withColumn("features", features)).withColumn(
        "features", array_to_vector("features")
    )
