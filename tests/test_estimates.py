"""Tests that compare approximate and iterative queries with exact results."""

import itertools
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from starcart.analytics import baskets, estimates, queries
from starcart.definitions import load_definition
from tests.support import assert_same_rows, connect_duckdb, make_warehouse


@pytest.fixture(params=["large_shop_dir", "awkward_dir", "empty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def exact(folder, sql):
    return connect_duckdb(folder).sql(sql).fetchall()


def assert_close_counts(rows, expected, key_length):
    """Assert that the first `key_length` columns (keys and exact counts) match and estimates are within 5% or 2."""
    expected_by_key = {row[:key_length]: row[key_length:] for row in expected}
    assert len(rows) == len(expected_by_key)
    for row in rows:
        assert row[key_length:] == pytest.approx(
            expected_by_key[row[:key_length]], rel=0.05, abs=2
        )


def test_weekly_country_conversion(spark, folder):
    rows = queries.approx_weekly_country_conversion(spark, folder).collect()
    expected_sql = """
        SELECT date_trunc('week', fecha)::DATE, pais, count(*), count(DISTINCT u.id),
               count(DISTINCT u.id) FILTER (e.tipo = 'purchase')
        FROM dw_eventos e JOIN dw_fecha f ON f.id = fecha_id JOIN dw_usuario u ON u.id = usuario_id
        WHERE pais IS NOT NULL GROUP BY ALL
    """
    assert_close_counts(
        [row[:-1] for row in rows], exact(folder, expected_sql), key_length=3
    )
    assert all(
        row.conversion_rate_pct == pytest.approx(100 * row.buyers / row.visitors)
        for row in rows
    )


def test_rolling_active_users(spark, folder):
    expected_sql = """
        SELECT d.fecha, count(*) FILTER (f.fecha = d.fecha), count(DISTINCT usuario_id) FILTER (f.fecha = d.fecha),
               count(DISTINCT usuario_id) FILTER (d.fecha - f.fecha < 7), count(DISTINCT usuario_id)
        FROM dw_fecha d
        LEFT JOIN (dw_eventos JOIN dw_fecha f ON f.id = fecha_id) ON f.fecha BETWEEN d.fecha - 27 AND d.fecha
        GROUP BY ALL
    """
    rows = queries.approx_rolling_active_users(spark, folder).collect()
    assert_close_counts(rows, exact(folder, expected_sql), key_length=2)


def test_ticket_quantiles(spark, folder):
    expected_sql = """
        SELECT (anio, mes), list(ticket ORDER BY ticket)
        FROM (SELECT fecha_id, sum(monto) AS ticket FROM dw_ventas GROUP BY orden_id, fecha_id)
        JOIN dw_fecha ON id = fecha_id WHERE ticket IS NOT NULL GROUP BY ALL
    """
    tickets_by_month = dict(exact(folder, expected_sql))
    rows = queries.approx_ticket_quantiles(spark, folder).collect()
    assert len(rows) == len(tickets_by_month)
    for row in rows:
        tickets = tickets_by_month[row.anio, row.mes]
        assert (row.ticket_count, row.min_ticket, row.max_ticket) == (
            len(tickets),
            tickets[0],
            tickets[-1],
        )
        for name, quantile in estimates.QUANTILES.items():
            ranks = [
                rank
                for rank, ticket in enumerate(tickets, start=1)
                if ticket == row[name]
            ]
            assert (
                min(abs(rank - quantile * len(tickets)) for rank in ranks)
                <= 0.005 * len(tickets) + 1
            )


def assert_heavy_hitter_pages(rows, counts):
    total = sum(counts.values())
    assert {row.url for row in rows} >= {
        url for url, count in counts.items() if count >= 0.005 * total
    }
    for url, estimate, total_events in rows:
        assert (
            counts[url] >= 0.004 * total
            and abs(estimate - counts[url]) <= 0.001 * total
        )
        assert total_events == total


def test_heavy_pages(spark, folder):
    counts = dict(
        exact(
            folder, f"SELECT url, event_count FROM ({load_definition('page_titles')})"
        )
    )
    assert_heavy_hitter_pages(
        queries.approx_heavy_pages(spark, folder).collect(), counts
    )


def test_heavy_pages_when_cardinality_exceeds_sketch_capacity(spark):
    page_expr = "CASE WHEN id % 200 = 0 THEN -1 WHEN id % 251 = 0 THEN -2 WHEN id % 3 = 0 THEN -3 ELSE id END"
    flat_df = spark.range(400_000).select(
        F.expr(page_expr).cast("string").alias("page_location")
    )
    counts = Counter(flat_df.toArrow()[0].to_pylist())
    assert_heavy_hitter_pages(estimates.heavy_pages(flat_df).collect(), counts)


def test_page_importance(spark, folder):
    edges = exact(
        folder,
        f"""WITH urls AS ({load_definition("canonical_urls")})
            SELECT a.url, b.url, count(*) FROM events_flat
            JOIN urls a ON a.address = page_referrer JOIN urls b ON b.address = page_location
            WHERE a.url <> b.url GROUP BY ALL""",
    )
    url_index = {
        url: index
        for index, url in enumerate({url for edge in edges for url in edge[:2]})
    }
    weights = np.zeros((len(url_index), len(url_index)))
    for source, target, count in edges:
        weights[url_index[source], url_index[target]] = count
    transitions = np.where(weights.any(axis=1, keepdims=True), weights, 1)
    transitions /= transitions.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(len(url_index)) - 0.85 * transitions.T, np.full(len(url_index), 0.15)
    ) / max(len(url_index), 1)

    rows = queries.page_importance(spark, folder).collect()
    assert sorted(row.url for row in rows) == sorted(url_index)
    assert sum(abs(row.score - scores[url_index[row.url]]) for row in rows) <= 1e-9
    for url, in_weight, out_weight, _ in rows:
        assert (in_weight, out_weight) == (
            weights[:, url_index[url]].sum(),
            weights[url_index[url]].sum(),
        )


def test_removal_effects(spark, folder):
    paths = exact(
        folder,
        """SELECT list(source ORDER BY event_timestamp, source), bought IS NOT NULL
           FROM (SELECT DISTINCT user_pseudo_id, event_timestamp, source, event_name,
                        min(event_timestamp) FILTER (event_name = 'purchase')
                            OVER (PARTITION BY user_pseudo_id) AS bought
                 FROM events_flat WHERE user_pseudo_id IS NOT NULL)
           WHERE event_name = 'session_start' AND source <> '' AND coalesce(event_timestamp <= bought, true)
           GROUP BY user_pseudo_id, bought""",
    )
    transitions = Counter(
        pair
        for sources, converted in paths
        for pair in itertools.pairwise([None, *sources, converted])
    )
    visits = Counter(state for state, _ in transitions.elements())

    def conversion_prob(removed_source):
        probs = Counter()
        for _ in range(20_000):
            prev_probs, probs = probs, Counter({True: 1.0})
            for (state, next_state), count in transitions.items():
                probs[state] += (
                    0
                    if state == removed_source
                    else prev_probs[next_state] * count / visits[state]
                )
            if probs == prev_probs:
                break
        return probs[None]

    effects = {
        source: 1 - conversion_prob(source) / conversion_prob("no source")
        for source in visits
        if source
    }
    rows = queries.source_removal_effects(spark, folder).collect()
    assert sorted(row.source for row in rows) == sorted(effects)
    for source, *metrics in rows:
        assert metrics == pytest.approx(
            [visits[source], effects[source], effects[source] / sum(effects.values())]
        )


def test_bought_together_breaks_ties_by_name_for_large_order(spark):
    products = [
        {"id": product_id, "nombre": f"p{product_id:05d}"}
        for product_id in range(20_000)
    ]
    sales = [
        {"orden_id": "(not set)", "producto_id": product["id"]} for product in products
    ]
    sales += [
        {"orden_id": "1", "producto_id": product_id} for product_id in (7_000, 9_000)
    ]
    pairs_df = baskets.bought_together(
        make_warehouse(spark, dim_producto=products, fact_ventas=sales), top=3
    )
    assert_same_rows(
        pairs_df,
        [("p07000", "p09000", 2), ("p00000", "p00001", 1), ("p00000", "p00002", 1)],
    )
