"""Track each cart addition until it is purchased, or abandoned after a week without a purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from starcart.functions.clock import MICROS_PER_WEEK
from starcart.operators.frames import union_all
from starcart.operators.joins import lookup_join, drop_nulls
from starcart.operators.timeline import nearest
from starcart.schemas import LONG, STRING, make_struct
from starcart.session import run_concurrently
from starcart.sources.scratch import materialize
from starcart.sources.store import TableStore
from starcart.streaming.changes import upsert, week_partition
from starcart.streaming.runner import create_store_writer
from starcart.warehouse.facts import INTERACTION_KEY, USER_AND_SKU

ADDITIONS = "cart_additions"
SCHEMA = make_struct(
    user_pseudo_id=STRING,
    item_id=STRING,
    cart_timestamp=LONG,
    purchase_timestamp=LONG,
    status=STRING,
)

_PURCHASES = "purchased_items"
_LATEST_EVENT_KEY = "latest_event"


def carts_writer(raw: DataFrame, root: str) -> DataStreamWriter:
    """Create a writer that maintains each cart addition's status: `bought`, `abandoned` or `open`.

    Expiry is based on the latest event time seen. A late-arriving purchase still changes an addition
    from `abandoned` to `bought`.
    """
    skus = F.when(
        F.col("event_name").isin("add_to_cart", "purchase"), F.col("items.item_id")
    )
    touches = raw.select(
        "user_pseudo_id",
        "event_timestamp",
        "event_name",
        F.explode_outer(skus).alias("item_id"),
    )
    return create_store_writer(touches, root, _update_cart_statuses)


def _update_cart_statuses(store: TableStore, touches: DataFrame) -> None:
    touches = materialize(touches)
    weeks = _advance_event_time(store, touches)
    if not weeks:
        return

    def select_interactions(event_name: str) -> DataFrame:
        return (
            drop_nulls(touches, INTERACTION_KEY)
            .filter(F.col("event_name") == event_name)
            .select(*INTERACTION_KEY)
        )

    new_purchases = select_interactions("purchase")
    is_expired = (
        F.col("event_timestamp") < store.notes[_LATEST_EVENT_KEY] - MICROS_PER_WEEK
    )
    stored = store.read(ADDITIONS, weeks, default=SCHEMA).withColumnRenamed(
        "cart_timestamp", "event_timestamp"
    )
    affected = [
        select_interactions("add_to_cart"),
        lookup_join(
            stored,
            new_purchases.select(*USER_AND_SKU).distinct(),
            USER_AND_SKU,
            "left_semi",
        ),
        stored.filter((F.col("status") == "open") & is_expired),
    ]
    additions = materialize(union_all(affected).select(*INTERACTION_KEY).distinct())

    stored_purchases = store.read(
        _PURCHASES, weeks | {week + 1 for week in weeks}, default=new_purchases.schema
    )
    matched_purchases = nearest(
        additions,
        new_purchases.unionByName(stored_purchases),
        USER_AND_SKU,
        "event_timestamp",
        forward=True,
        within=MICROS_PER_WEEK,
    )
    status = (
        F.when(F.isnotnull("match"), "bought")
        .when(is_expired, "abandoned")
        .otherwise("open")
    )
    updates = (
        lookup_join(additions, matched_purchases, INTERACTION_KEY)
        .select(*INTERACTION_KEY, "match.event_timestamp", status)
        .toDF(*SCHEMA.names)
    )
    run_concurrently(
        store.spark,
        lambda: upsert(
            store,
            ADDITIONS,
            [*USER_AND_SKU, "cart_timestamp"],
            updates,
            week_partition("cart_timestamp"),
        ),
        lambda: store.append(
            _PURCHASES, new_purchases.distinct(), week_partition("event_timestamp")
        ),
    )


def _advance_event_time(store: TableStore, touches: DataFrame) -> set[int]:
    """Record the latest event time and return the week partitions whose additions the micro-batch can affect."""
    item_event_name = F.when(F.isnotnull("item_id"), F.col("event_name"))
    summary = (
        touches.groupBy(week_partition("event_timestamp"), item_event_name)
        .agg(F.max("event_timestamp"))
        .collect()
    )
    weeks = {week for week, event_name, _ in summary if event_name}
    weeks |= {week - 1 for week, event_name, _ in summary if event_name == "purchase"}
    timestamps = [max_timestamp for _, _, max_timestamp in summary]
    if _LATEST_EVENT_KEY in store.notes:
        last_open_week = store.notes[_LATEST_EVENT_KEY] // MICROS_PER_WEEK
        weeks |= {last_open_week - 1, last_open_week}
        timestamps.append(store.notes[_LATEST_EVENT_KEY])
    if timestamps:
        store.notes[_LATEST_EVENT_KEY] = max(timestamps)
    return weeks
