"""Market basket analysis. All counts are exact, regardless of order size."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starcart.operators.frames import union_all
from starcart.operators.graphs import connected_components
from starcart.operators.itemsets import frequent_itemsets
from starcart.operators.joins import lookup_join
from starcart.sources.datasets import Warehouse
from starcart.sources.scratch import materialize


def sku_baskets(warehouse: Warehouse) -> DataFrame:
    """Return one row per distinct order (`basket`) and SKU (`item`)."""
    skus = warehouse.producto.filter("sku IS NOT NULL").selectExpr(
        "id AS producto_id", "sku AS item"
    )
    order_lines = warehouse.ventas.join(skus, "producto_id")
    return materialize(order_lines.selectExpr("orden_id AS basket", "item").distinct())


def bought_together(warehouse: Warehouse, top: int = 20) -> DataFrame:
    """Return the product name pairs that co-occur in the most orders, breaking ties by name ascending.

    Two product versions with the same name count as a self-pair. A product with a null name takes
    the name of the other product in the pair.
    """
    product_names = warehouse.producto.selectExpr("id AS producto_id", "nombre AS item")
    basket_items = materialize(
        warehouse.ventas.join(product_names, "producto_id")
        .groupBy(F.col("orden_id").alias("basket"), "item")
        .agg((F.min("producto_id") < F.max("producto_id")).alias("several"))
    )
    null_name_baskets = basket_items.filter("item IS NULL").select(
        "basket", F.lit(True).alias("has_nameless")
    )
    self_pairs = (
        lookup_join(basket_items, null_name_baskets, ["basket"])
        .filter("several OR (has_nameless AND item IS NOT NULL)")
        .groupBy(F.array("item", "item").alias("items"))
        .agg(F.count("*").alias("baskets"))
    )
    candidate_pairs = _find_top_pair_candidates(
        basket_items.filter("item IS NOT NULL").select("basket", "item"), top
    )
    return (
        union_all([candidate_pairs, self_pairs])
        .selectExpr(
            "items[0] AS producto_a",
            "items[1] AS producto_b",
            "baskets AS veces_comprados_juntos",
        )
        .orderBy(
            F.desc("veces_comprados_juntos"),
            F.asc_nulls_last("producto_a"),
            "producto_b",
        )
        .limit(top)
    )


def association_rules(warehouse: Warehouse, min_baskets: int = 3) -> DataFrame:
    """Compute support, confidence and lift for pairwise SKU association rules, in both directions."""
    baskets = sku_baskets(warehouse)
    basket_count = _count_baskets(baskets)
    rules = [
        F.struct(
            F.col(antecedent).alias("antecedent"),
            F.col(consequent).alias("consequent"),
            F.col("together"),
            (F.col("together") / basket_count).alias("support"),
            (F.col("together") / F.col(f"{antecedent}_baskets")).alias("confidence"),
            (
                F.col("together")
                / F.col("a_baskets")
                / F.col("b_baskets")
                * basket_count
            ).alias("lift"),
        )
        for antecedent, consequent in ("ab", "ba")
    ]
    return _find_frequent_pairs(baskets, min_baskets).select(F.inline(F.array(*rules)))


def frequent_baskets(
    warehouse: Warehouse,
    max_size: int = 4,
    min_baskets: int = 3,
    support_divisor: int = 5_000,
) -> DataFrame:
    """Find SKU itemsets that occur in at least `min_baskets` orders and at least 1 / `support_divisor` of all orders."""
    baskets = sku_baskets(warehouse)
    min_support_count = max(
        min_baskets, math.ceil(_count_baskets(baskets) / support_divisor)
    )
    return frequent_itemsets(baskets, min_support_count, max_size).select(
        F.array_join("items", ",").alias("skus"),
        F.size("items").alias("set_size"),
        F.col("baskets").alias("order_count"),
    )


def copurchase_groups(
    warehouse: Warehouse, min_baskets: int = 2, min_jaccard_pct: int = 2
) -> DataFrame:
    """Group SKUs into connected components of the co-purchase graph, each labelled with its lowest SKU.

    Two SKUs share an edge if they co-occur in at least `min_baskets` orders and in at least
    `min_jaccard_pct` percent of the orders that contain either one.
    """
    baskets = sku_baskets(warehouse)
    union_count = F.col("a_baskets") + F.col("b_baskets") - F.col("together")
    edges = _find_frequent_pairs(baskets, min_baskets).filter(
        F.col("together") * 100 >= union_count * min_jaccard_pct
    )
    components = connected_components(edges).toDF("sku", "group_sku")
    group_sizes = components.groupBy("group_sku").agg(
        (F.count("*") + 1).alias("group_size")
    )
    skus = baskets.selectExpr("item AS sku").distinct().join(components, "sku", "left")
    skus = skus.withColumn("group_sku", F.coalesce("group_sku", "sku"))
    return lookup_join(skus, group_sizes, ["group_sku"]).fillna(1, ["group_size"])


def _count_baskets(baskets: DataFrame) -> int:
    return baskets.select("basket").distinct().count()


def _find_frequent_pairs(baskets: DataFrame, min_baskets: int) -> DataFrame:
    """Return frequent pairs (`a` < `b`) with their co-occurrence count (`together`) and each item's basket count."""
    item_counts = baskets.groupBy("item").count()
    pairs = frequent_itemsets(baskets, min_baskets)
    pairs = pairs.selectExpr("items[0] AS a", "items[1] AS b", "baskets AS together")
    for item_col in "ab":
        pairs = lookup_join(
            pairs,
            item_counts.toDF(item_col, f"{item_col}_baskets"),
            [item_col],
            "inner",
        )
    return pairs


def _find_top_pair_candidates(basket_items: DataFrame, top: int) -> DataFrame:
    """Return a superset of the `top` most frequent pairs of distinct items, with their counts.

    Pair counts among a few of the most frequent items give a lower bound on the support of the top
    pairs. Items and pairs below that bound are pruned.
    """
    top_items = (
        basket_items.groupBy("item")
        .count()
        .orderBy(F.desc("count"), "item")
        .limit(2 * top + 2)
    )
    top_item_pairs = _count_pairs(
        lookup_join(basket_items, top_items, ["item"], "left_semi")
    )
    top_counts = [
        row.baskets for row in top_item_pairs.orderBy(F.desc("baskets")).take(top)
    ]
    if top_counts and len(top_counts) == top and top_counts[-1] > 1:
        return frequent_itemsets(basket_items, top_counts[-1])

    # Pairs that occur only once may be needed to reach `top` results. Ties are broken by name, so
    # only pairs among the first `top + 1` names in each basket can qualify.
    frequent_pairs = materialize(frequent_itemsets(basket_items, 2))
    name_rank = F.row_number().over(Window.partitionBy("basket").orderBy("item"))
    first_items = (
        basket_items.withColumn("place", name_rank)
        .filter(F.col("place") <= top + 1)
        .drop("place")
    )
    return union_all(
        [
            frequent_pairs,
            _count_pairs(first_items).join(frequent_pairs, "items", "left_anti"),
        ]
    )


def _count_pairs(basket_items: DataFrame) -> DataFrame:
    """Count item pairs with a self-join. Baskets must already be capped at a small, fixed number of items."""
    pairs = basket_items.join(
        basket_items.withColumnRenamed("item", "other"), "basket"
    ).filter("item < other")
    return pairs.groupBy(F.array("item", "other").alias("items")).agg(
        F.count("*").alias("baskets")
    )
