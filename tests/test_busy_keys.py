"""Test full queries against hand-computed rows, treating every key as a hot key split into time buckets."""

import json

import pytest

from starcart.analytics.queries import last_touch_attribution
from starcart.functions.clock import MICROS_PER_MINUTE
from starcart.warehouse.queries import dim_producto, fact_eventos, next_purchase_link
from tests.support import assert_same_rows, write_tables

pytestmark = pytest.mark.usefixtures("every_key_busy")

WEEK = 7 * 24 * 60

# (minute, event name, user ID, SKU price, order ID or source). Time buckets end every ten minutes.
SAMPLE_EVENTS = [
    (1, "view_item", "ana", None, None),
    (2, "session_start", "ana", None, "mail"),
    (5, "view_item", "bo", 5, None),
    (9, "session_start", "ana", None, "search"),
    (10, "add_to_cart", "ana", 5, None),
    (12, "view_item", "bo", 7, None),
    (30, "session_start", "ana", None, "(direct)"),
    (45, "purchase", "ana", 7, "o1"),
    (46, "session_start", "ana", None, "mail"),
    (47, "begin_checkout", "ana", 5, "o1"),
    (48, "purchase", "ana", 5, "o2"),
    (12 + WEEK, "purchase", "bo", 5, "o3"),
]


@pytest.fixture(scope="module")
def story_dir(tmp_path_factory):
    def make_event(event_minute, event_name, user_id, price, order_or_source):
        base_fields = {
            "event_date": "19700101",
            "event_timestamp": event_minute * MICROS_PER_MINUTE,
            "event_name": event_name,
        }
        item_fields = {
            "items": json.dumps([{"item_id": "A", "price": price}]),
            "ecommerce_purchase_revenue": price,
        }
        details = (
            {"source": order_or_source}
            if event_name == "session_start"
            else item_fields | {"transaction_id": order_or_source}
        )
        return base_fields | details | {"user_pseudo_id": user_id}

    return write_tables(
        tmp_path_factory.mktemp("story"),
        {"events_flat": [make_event(*event) for event in SAMPLE_EVENTS]},
    )


def minute(timestamp_col):
    return f"unix_seconds({timestamp_col}) DIV 60"


def test_price_history(spark, story_dir):
    history_df = dim_producto(spark, story_dir)
    actual_df = history_df.selectExpr(
        "int(precio)", minute("producto_activo_desde"), minute("producto_activo_hasta")
    )
    assert_same_rows(actual_df, [(5, 5, 11), (7, 12, 46), (5, 47, None)])


def test_next_purchase_link(spark, story_dir):
    links_df = next_purchase_link(spark, story_dir).selectExpr(
        f"event_timestamp DIV {MICROS_PER_MINUTE}", "orden_id"
    )
    expected = {
        1: "o1",
        5: None,
        10: "o1",
        12: "o3",
        45: "o1",
        47: "o2",
        48: "o2",
        12 + WEEK: "o3",
    }
    assert_same_rows(links_df, expected.items())


def test_event_fact(spark, story_dir):
    fact_df = fact_eventos(spark, story_dir)
    actual_df = fact_df.selectExpr(
        f"event_timestamp DIV {MICROS_PER_MINUTE}",
        minute("producto_activo_desde"),
        "link_kind",
        "orden_id",
    )
    expected = [
        (1, None, "next", "o1"),
        (5, 5, None, None),
        (10, 5, "next", "o1"),
        (12, 12, "next", "o3"),
        (45, 12, "exact", "o1"),
        (47, 47, "exact", "o1"),
        (48, 47, "exact", "o2"),
        (12 + WEEK, 47, "exact", "o3"),
    ]
    assert_same_rows(actual_df, expected)


def test_last_touch_attribution(spark, story_dir):
    expected = [("search", 1, 1, 7.0), ("mail", 1, 1, 5.0), ("(direct)", 1, 1, 5.0)]
    assert_same_rows(last_touch_attribution(spark, story_dir), expected)
