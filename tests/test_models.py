"""Tests for model accuracy on the holdout period, data leakage and output validity on edge-case inputs."""

import datetime
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from starcart.models import checkout, demand, recommendations, segments
from starcart.sources.datasets import Warehouse, open_warehouse
from tests.support import assert_same_rows, connect_duckdb

PURCHASES = """
    SELECT usuario_id, sku, categoria_id, fecha > (SELECT max(fecha) FROM dw_fecha) - 56 AS held_out
    FROM dw_ventas JOIN dw_producto p ON p.id = producto_id JOIN dw_fecha f ON f.id = fecha_id
    WHERE usuario_id IS NOT NULL AND sku IS NOT NULL
"""


def overwrite_recent_values(warehouse, table, days, column, value):
    """Return a warehouse with one fact table column set to `value` for the last `days` days."""
    start_date = warehouse.fecha.agg(F.max("fecha")).first()[0] - datetime.timedelta(
        days - 1
    )
    updated_col = F.when(
        F.col("fecha_id") >= int(start_date.strftime("%Y%m%d")), value
    ).otherwise(F.col(column))
    return Warehouse(
        lambda name: (
            warehouse[name].withColumn(column, updated_col)
            if name == table
            else warehouse[name]
        )
    )


def test_checkout_model_auc_and_calibration(spark, large_shop_dir):
    scored_pdf = checkout.score_checkouts(
        open_warehouse(spark, large_shop_dir)
    ).toPandas()
    abandoned, completed = (
        scored_pdf.probability[scored_pdf.abandoned == flag].to_numpy()
        for flag in (True, False)
    )
    assert (abandoned[:, None] > completed).mean() >= 0.68
    assert scored_pdf.probability.mean() == pytest.approx(
        scored_pdf.abandoned.mean(), abs=0.03
    )


@pytest.mark.parametrize("folder", ["awkward_dir", "empty_dir"])
def test_every_holdout_checkout_is_scored(spark, request, folder):
    folder = request.getfixturevalue(folder)
    expected_sql = """
        SELECT usuario_id, fecha, count(venta_id) = 0, true
        FROM dw_eventos e JOIN dw_fecha f ON f.id = fecha_id JOIN dw_usuario u ON u.id = usuario_id
        WHERE e.tipo = 'begin_checkout' AND fecha > (SELECT max(fecha) FROM dw_fecha) - 56 GROUP BY 1, 2
    """
    scored_df = checkout.score_checkouts(open_warehouse(spark, folder))
    range_check_df = scored_df.withColumn(
        "probability", F.col("probability").between(0, 1)
    )
    assert_same_rows(
        range_check_df, connect_duckdb(folder).sql(expected_sql).fetchall()
    )


def test_holdout_labels_do_not_leak_into_checkout_model(spark, shop_dir):
    warehouse = open_warehouse(spark, shop_dir)
    scores = [
        checkout.score_checkouts(variant)
        .orderBy("usuario_id", "fecha")
        .toPandas()
        .probability.to_numpy()
        for variant in (
            warehouse,
            overwrite_recent_values(warehouse, "fact_eventos", 56, "venta_id", None),
        )
    ]
    assert scores[0] == pytest.approx(scores[1])


def test_recommendations_approach_popularity_hit_rate_with_higher_coverage(
    spark, large_shop_dir
):
    train_skus = defaultdict(set)
    holdout_skus = defaultdict(set)
    for user, sku, _, is_holdout in (
        connect_duckdb(large_shop_dir).sql(PURCHASES).fetchall()
    ):
        (holdout_skus if is_holdout else train_skus)[user].add(sku)
    ranking = [
        sku
        for sku, _ in Counter(
            sku for skus in train_skus.values() for sku in skus
        ).most_common()
    ]
    baseline_recs = {
        user: set([sku for sku in ranking if sku not in skus][:10])
        for user, skus in train_skus.items()
    }
    model_recs = defaultdict(set)
    for row in recommendations.recommend(
        open_warehouse(spark, large_shop_dir)
    ).collect():
        model_recs[row.usuario_id].add(row.sku)

    def count_hits(recs_by_user):
        return sum(
            bool(skus & holdout_skus[user]) for user, skus in recs_by_user.items()
        )

    assert {
        user: len(skus - train_skus[user]) for user, skus in model_recs.items()
    } == dict.fromkeys(train_skus, 10)
    assert count_hits(model_recs) >= 0.75 * count_hits(baseline_recs)
    assert len(set().union(*model_recs.values())) >= 3 * len(
        set().union(*baseline_recs.values())
    )


@pytest.mark.parametrize("folder", ["shop_dir", "awkward_dir", "empty_dir"])
def test_recommendations_match_brute_force_scoring_on_training_sales(
    spark, request, folder
):
    folder = request.getfixturevalue(folder)
    train_sales = connect_duckdb(folder).sql(PURCHASES).filter("NOT held_out")
    sku_category = dict(train_sales.aggregate("sku, min(categoria_id)").fetchall())
    train_skus = dict(
        train_sales.aggregate("usuario_id, list(DISTINCT sku)").fetchall()
    )
    sku_buyers = Counter(sku for skus in train_skus.values() for sku in skus)
    category_buyers = Counter(sku_category[sku] for sku in sku_buyers.elements())

    recs = defaultdict(list)
    for row in (
        recommendations.recommend(open_warehouse(spark, folder), prior=3)
        .orderBy("rank_num")
        .collect()
    ):
        recs[row.usuario_id].append(row)
    assert set(recs) <= set(train_skus)
    for user, skus in train_skus.items():
        affinity = Counter(sku_category[sku] for sku in skus)
        scores = {
            sku: count
            * (
                affinity[sku_category[sku]] / category_buyers[sku_category[sku]]
                + 3 / sku_buyers.total()
            )
            / (len(skus) + 3)
            for sku, count in sku_buyers.items()
            if sku not in skus
        }
        expected = pytest.approx(sorted(scores.values(), reverse=True)[:10])
        assert [row.score for row in recs[user]] == expected and [
            scores[row.sku] for row in recs[user]
        ] == expected
        assert [row.rank_num for row in recs[user]] == list(
            range(1, len(recs[user]) + 1)
        )


@pytest.mark.parametrize("folder", ["shop_dir", "large_shop_dir"])
def test_segmentation_converges_to_compact_clusters(spark, request, folder):
    buyers_pdf = segments.segment_buyers(
        open_warehouse(spark, request.getfixturevalue(folder))
    ).toPandas()
    features = np.log1p(
        buyers_pdf[["recency_days", "order_count", "spend"]].to_numpy(float).clip(0)
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(buyers_pdf.segment) == set(range(5))
    centroids = np.array(
        [features[buyers_pdf.segment == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == buyers_pdf.segment).mean() >= 0.97
    assert ((features - centroids[buyers_pdf.segment]) ** 2).sum() <= 0.42 * (
        features**2
    ).sum()


@pytest.mark.parametrize("folder", ["awkward_dir", "empty_dir"])
def test_every_buyer_gets_a_segment(spark, request, folder):
    folder = request.getfixturevalue(folder)
    expected_sql = """
        SELECT usuario_id, (SELECT max(fecha) FROM dw_fecha) - max(fecha), count(DISTINCT orden_id),
               coalesce(sum(monto), 0), true
        FROM dw_ventas JOIN dw_fecha ON id = fecha_id WHERE usuario_id IS NOT NULL GROUP BY 1
    """
    buyers_df = segments.segment_buyers(open_warehouse(spark, folder))
    range_check_df = buyers_df.withColumn("segment", F.col("segment").between(0, 4))
    assert_same_rows(
        range_check_df, connect_duckdb(folder).sql(expected_sql).fetchall()
    )


def query_daily_demand(folder, min_age_days, max_age_days):
    return connect_duckdb(folder).sql(
        f"""SELECT c.id AS categoria_id, (SELECT max(fecha) FROM dw_fecha) - age::INT AS day,
                   (SELECT coalesce(sum(cantidad), 0)::BIGINT FROM dw_ventas
                    JOIN dw_producto p ON p.id = producto_id JOIN dw_fecha f ON f.id = fecha_id
                    WHERE p.categoria_id = c.id AND f.fecha = (SELECT max(fecha) FROM dw_fecha) - age::INT) AS units
            FROM dw_categoria c, range({min_age_days}, {max_age_days} + 1) ages (age)"""
    )


@pytest.mark.parametrize("pack", [1, 24])
def test_forecast_beats_recent_mean_baseline_for_any_pack_size(
    spark, large_shop_dir, pack
):
    tables = open_warehouse(spark, large_shop_dir).tables()
    tables["fact_ventas"] = tables["fact_ventas"].withColumn(
        "cantidad", F.col("cantidad") * pack
    )
    forecast_pdf = demand.forecast_demand(Warehouse(tables.get)).toPandas()
    baseline_means = dict(
        query_daily_demand(large_shop_dir, 28, 55)
        .aggregate("categoria_id, avg(units)")
        .fetchall()
    )
    error = (forecast_pdf.forecast_units - forecast_pdf.actual_units).abs().sum()
    assert (
        error
        <= (
            forecast_pdf.categoria_id.map(baseline_means) * pack
            - forecast_pdf.actual_units
        )
        .abs()
        .sum()
    )


@pytest.mark.parametrize("folder", ["awkward_dir", "empty_dir"])
def test_every_category_and_day_is_forecast(spark, request, folder):
    folder = request.getfixturevalue(folder)
    forecast_df = demand.forecast_demand(open_warehouse(spark, folder))
    assert_same_rows(
        forecast_df.drop("forecast_units"), query_daily_demand(folder, 0, 27).fetchall()
    )
    assert all(0 <= row.forecast_units < float("inf") for row in forecast_df.collect())


def test_holdout_sales_do_not_leak_into_forecast(spark, shop_dir):
    warehouse = open_warehouse(spark, shop_dir)
    modified = overwrite_recent_values(warehouse, "fact_ventas", 28, "cantidad", 9)
    assert_same_rows(
        *(
            demand.forecast_demand(variant).drop("actual_units")
            for variant in (warehouse, modified)
        )
    )
