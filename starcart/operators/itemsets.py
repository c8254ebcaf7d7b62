"""Exact frequent itemset mining without enumerating every item combination in each basket.

Three optimizations keep the cost far below that of generating all pairs per basket:

* Apriori pruning: only frequent itemsets are extended, so rare items and pairs are dropped early.
* Giant baskets, such as a placeholder order id shared by a third of all sales, are never expanded. Each
  item has a list of the giant baskets containing it, and an itemset's support in regular baskets is
  increased by the size of the intersection of its items' lists.
* For itemsets that are frequent in giant baskets alone, items with identical lists are grouped, and only
  groups that share enough giant baskets are joined. Every pair generated this way is part of the result.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcart.operators.frames import union_all
from starcart.operators.joins import ROWS_PER_SALT, join_many_to_many, lookup_join
from starcart.sources.scratch import materialize

# Caps each item's giant basket list. Any further large baskets are expanded with a salted join across many tasks.
MAX_GIANT_BASKETS = 1_000


def frequent_itemsets(
    df: DataFrame,
    min_support: int,
    max_size: int = 2,
    giant_size: int = ROWS_PER_SALT,
    max_giants: int = MAX_GIANT_BASKETS,
) -> DataFrame:
    """Find all itemsets of two to `max_size` items that occur in at least `min_support` baskets.

    Returns the sorted `items` and their support count, `baskets`.

    `df` must have one row per distinct `basket` and `item`, without nulls, and is scanned several times. The
    `max_giants` largest baskets with more than `giant_size` items are treated as giant baskets; neither
    setting affects the result.
    """
    basket_sizes = df.groupBy("basket").count().filter(F.col("count") > giant_size)
    large_ids = [
        row.basket
        for row in basket_sizes.orderBy(F.desc("count"), "basket").take(max_giants + 1)
    ]
    is_giant = F.col("basket").isin(large_ids[:max_giants])
    rows_per_salt = giant_size if len(large_ids) > max_giants else None

    giant_ids = F.sort_array(F.collect_list(F.when(is_giant, F.col("basket")))).alias(
        "giants"
    )
    items = (
        df.groupBy("item")
        .agg(F.count("*").alias("baskets"), giant_ids)
        .filter(F.col("baskets") >= min_support)
    )
    items = materialize(items) if large_ids else items
    empty_prefix = F.array().cast(f"array<{dict(df.dtypes)['item']}>").alias("prefix")
    itemsets = lookup_join(
        df.filter(~is_giant), items.select("item"), ["item"], "left_semi"
    ).select("*", empty_prefix)
    giant_itemsets = items.filter(F.size("giants") >= min_support).select(
        empty_prefix, "item", "giants"
    )

    results = []
    for size in range(2, max_size + 1):
        itemsets = _extend_itemsets(itemsets, rows_per_salt)
        if large_ids:
            giant_itemsets = materialize(
                _extend_giant_basket_itemsets(giant_itemsets, min_support)
            )
            counts = _add_giant_basket_counts(
                _count(union_all([itemsets, giant_itemsets.drop("giants")])),
                items,
                size,
            )
        else:
            counts = _count(itemsets)
        frequent = counts.filter(F.col("baskets") >= min_support)
        if size < max_size:
            frequent = materialize(frequent)
            itemsets = materialize(
                lookup_join(itemsets, frequent, ["prefix", "item"], "left_semi")
            )
        results.append(
            frequent.select(
                F.array_append("prefix", F.col("item")).alias("items"), "baskets"
            )
        )
    return union_all(results)


def _count(itemsets: DataFrame) -> DataFrame:
    return itemsets.groupBy("prefix", "item").agg(F.count("basket").alias("baskets"))


def _extend_itemsets(df: DataFrame, rows_per_salt: int | None) -> DataFrame:
    """Self-join k-itemsets on basket and prefix to generate candidate (k+1)-itemsets."""
    keys = ["basket", "prefix"]
    right = df.select(*keys, F.col("item").alias("last"))
    pairs = (
        join_many_to_many(df, right, keys, lane_rows=rows_per_salt)
        if rows_per_salt
        else df.join(right, keys)
    )
    return _merge_itemset_pairs(pairs, "basket")


def _extend_giant_basket_itemsets(df: DataFrame, min_support: int) -> DataFrame:
    """Extend itemsets like `_extend_itemsets`, keeping pairs that share at least `min_support` of their `giants`."""
    groups = df.select("prefix", "giants").distinct()
    # Prefix filtering: sorted lists sharing `min_support` baskets must share one before their last `min_support - 1`.
    groups = groups.withColumn(
        "basket", F.explode(F.slice("giants", 1, F.size("giants") - min_support + 1))
    )
    group_pairs = join_many_to_many(
        groups, groups.withColumnRenamed("giants", "last_giants"), ["prefix", "basket"]
    )
    shared_baskets = F.array_intersect("giants", "last_giants")
    group_pairs = materialize(
        group_pairs.filter(F.size(shared_baskets) >= min_support)
        .drop("basket")
        .distinct()
    )

    right = df.withColumnsRenamed({"item": "last", "giants": "last_giants"})
    pairs = join_many_to_many(
        join_many_to_many(df, group_pairs, ["prefix", "giants"]),
        right,
        ["prefix", "last_giants"],
    )
    return _merge_itemset_pairs(pairs.withColumn("giants", shared_baskets), "giants")


def _merge_itemset_pairs(pairs: DataFrame, passthrough_col: str) -> DataFrame:
    prefix = F.array_append("prefix", F.col("item")).alias("prefix")
    return pairs.filter(F.col("item") < F.col("last")).select(
        prefix, F.col("last").alias("item"), passthrough_col
    )


def _add_giant_basket_counts(
    counts: DataFrame, items: DataFrame, size: int
) -> DataFrame:
    """Increase each itemset's support by the number of giant baskets that contain all `size` of its items."""
    giant_cols = [f"giants_{i}" for i in range(size)]
    for i, col_name in enumerate(giant_cols):
        lookup = items.filter(F.size("giants") > 0).selectExpr(
            "item AS member", f"giants AS {col_name}"
        )
        counts = lookup_join(
            counts.withColumn("member", F.array_append("prefix", F.col("item"))[i]),
            lookup,
            ["member"],
        )
    giant_support = F.coalesce(
        F.array_size(functools.reduce(F.array_intersect, giant_cols)), F.lit(0)
    )
    return counts.select(
        "prefix", "item", (F.col("baskets") + giant_support).alias("baskets")
    )
