"""SKU recommendations based on a user's category affinity and SKU popularity within each category.

A SKU's score is the estimated probability that it is the user's next new purchase:

    (user's SKU count in the category * SKU's category share + prior * SKU's global share)
    / (user's total SKU count + prior)

where shares are based on buyer counts. The more a user has bought, the more category affinity outweighs
global popularity. The ranking within a category is the same for all users, so a user's exact top-k SKUs
are near the top of a few shared rankings, which avoids a cross join of users with the whole catalogue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starcart.analytics.periods import DAY, with_period
from starcart.models.holdout import holdout_start
from starcart.operators.joins import lookup_join
from starcart.operators.numbering import with_row_numbers
from starcart.sources.datasets import Warehouse
from starcart.sources.scratch import materialize

# Each SKU is ranked in two scopes (the `shelf` column): within its category and globally.
_GLOBAL_SCOPE = "shop"
_NO_CATEGORY = "none"


def recommend(
    warehouse: Warehouse, top_k: int = 10, holdout_days: int = 56, prior: float = 3.0
) -> DataFrame:
    """Recommend the `top_k` unpurchased SKUs per buyer, using only sales before the last `holdout_days`."""
    products = warehouse.producto.filter("sku IS NOT NULL").selectExpr(
        "id AS producto_id", "sku", "categoria_id"
    )
    purchases = materialize(
        with_period(warehouse.ventas.filter("usuario_id IS NOT NULL"), warehouse, DAY)
        .filter(F.col("fecha") < holdout_start(warehouse, holdout_days))
        .join(products, "producto_id")
        .groupBy("usuario_id", "sku")
        .agg(F.min("categoria_id").alias("categoria_id"))
    )
    rankings = _rank_skus_by_scope(purchases)
    purchases = materialize(
        lookup_join(purchases, rankings, ["sku"], "inner").select(
            "usuario_id", "shelf", "place"
        )
    )

    # Global candidates omit the category term. Those in one of the user's categories are also
    # candidates in that category's scope, where they get their full score.
    category_count = F.when(F.col("shelf") == _GLOBAL_SCOPE, 0).otherwise(
        F.col("on_shelf")
    )
    score = (category_count * F.col("category_share") + prior * F.col("shop_share")) / (
        F.col("in_total") + prior
    )
    rank = F.row_number().over(
        Window.partitionBy("usuario_id").orderBy(F.desc("score"), "sku")
    )
    return (
        lookup_join(
            _get_unpurchased_ranks(purchases, top_k),
            rankings,
            ["shelf", "place"],
            "inner",
        )
        .groupBy("usuario_id", "sku")
        .agg(F.max(score).alias("score"))
        .select("usuario_id", rank.alias("rank_num"), "sku", "score")
        .filter(F.col("rank_num") <= top_k)
    )


def _rank_skus_by_scope(purchases: DataFrame) -> DataFrame:
    """Return one row per SKU and scope, with its 1-based popularity rank (`place`) and buyer shares."""
    category = F.coalesce(F.min("categoria_id").cast("string"), F.lit(_NO_CATEGORY))
    skus = purchases.groupBy("sku").agg(
        category.alias("category"), F.count("*").alias("buyers")
    )
    skus = skus.withColumn(
        "shelf", F.explode(F.array("category", F.lit(_GLOBAL_SCOPE)))
    )
    numbered = with_row_numbers(skus.orderBy("shelf", F.desc("buyers"), "sku"), "line")
    scope_stats = numbered.groupBy("shelf").agg(
        F.min("line").alias("first_line"), F.sum("buyers").alias("total")
    )
    joined = lookup_join(numbered, scope_stats.drop("total"), ["shelf"])
    joined = lookup_join(
        joined, scope_stats.selectExpr("shelf AS category", "total"), ["category"]
    )
    return materialize(
        joined.select(
            "sku",
            "category",
            "shelf",
            (F.col("line") - F.col("first_line") + 1).alias("place"),
            (F.col("buyers") / F.col("total")).alias("category_share"),
            (F.col("buyers") / purchases.select(F.count("*")).scalar()).alias(
                "shop_share"
            ),
        )
    )


def _get_unpurchased_ranks(purchases: DataFrame, top_k: int) -> DataFrame:
    """Return unpurchased candidate ranks, including the first `top_k`, for each scope a user bought from.

    Rows also carry the user's SKU counts in the scope (`on_shelf`) and overall (`in_total`). Each of the first
    unpurchased ranks is at most `top_k` after the start of the ranking or a purchased rank, so candidates
    are generated in small ranges spread across tasks, even for users with very many purchases.
    """
    keys = ["usuario_id", "shelf"]
    counts = purchases.groupBy(*keys).agg(F.count("*").alias("on_shelf"))
    counts = counts.withColumn(
        "in_total", F.max("on_shelf").over(Window.partitionBy("usuario_id"))
    )
    max_rank = F.col("on_shelf") + top_k
    anchors = lookup_join(purchases, counts, keys).unionByName(
        counts.withColumn("place", F.lit(0))
    )
    candidate_ranks = F.sequence(
        F.greatest("anchor", F.lit(1)), F.least(F.col("anchor") + top_k, max_rank)
    )
    return (
        anchors.withColumnRenamed("place", "anchor")
        .filter(F.col("anchor") <= max_rank)
        .withColumn("place", F.explode(candidate_ranks))
        .groupBy(*counts.columns, "place")
        .agg(F.bool_and(F.col("place") != F.col("anchor")).alias("free"))
        .filter("free")
    )
