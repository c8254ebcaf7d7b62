"""Full builds and incremental loads of the star schema.

Both jobs validate their tables and then publish all eight in one atomic commit, so readers see either
the previous version of the warehouse or the complete new one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcart.operators.frames import fingerprint, count_rows_by_table
from starcart.operators.joins import lookup_join
from starcart.quality.checks import validate, validate_keys, validate_dimensions
from starcart.schemas import DIMENSIONS, FACTS, STAR_SCHEMA, primary_key
from starcart.session import run_concurrently
from starcart.sources.datasets import Warehouse
from starcart.sources.scratch import scratch_scope
from starcart.sources.store import TableStore
from starcart.warehouse import loading, price_history
from starcart.warehouse.facts import DEFAULT_MATCH_CONFIG, MatchConfig


def build(
    flat: DataFrame,
    store: TableStore,
    batch_id: str | None = None,
    matching: MatchConfig = DEFAULT_MATCH_CONFIG,
) -> None:
    """Build the star schema from flat events, replacing any existing one in the store."""
    spark = store.spark
    warehouse = Warehouse.in_store(store)
    loading.reset_warehouse(store)

    def load_facts(events: DataFrame) -> None:
        new_sales = loading.build_new_sales(store, events, matching)
        _add_facts(
            store,
            events,
            new_sales,
            price_history.get_validity_periods(warehouse.producto, "id"),
            matching,
        )

    with scratch_scope(spark):
        staged_events, batch_id = run_concurrently(
            spark,
            lambda: loading.materialize_staged_events(flat),
            lambda: batch_id or fingerprint(flat),
        )
        loading.load_dimensions(store, staged_events)
        run_concurrently(
            spark,
            lambda: validate_dimensions(warehouse),
            lambda: load_facts(staged_events),
        )
        validate_keys(warehouse)
    store.notes[loading.LOADED_BATCHES] = [batch_id]
    store.commit()


def load_batch(
    flat: DataFrame,
    store: TableStore,
    batch_id: str | None = None,
    matching: MatchConfig = DEFAULT_MATCH_CONFIG,
) -> bool:
    """Merge a batch of flat events into the store's warehouse, or return False if it is already loaded.

    A batch is identified by `batch_id`, which defaults to a content hash. Existing ids and facts are
    immutable: new facts are appended, and the batch's events reference only sales from the same batch.
    """
    batch_id = batch_id or fingerprint(flat)
    loaded_batches = store.notes.get(loading.LOADED_BATCHES, [])
    if batch_id in loaded_batches:
        return False

    spark = store.spark
    warehouse = Warehouse.in_store(store)
    dimensions_before = {table: warehouse[table] for table in DIMENSIONS}
    first_fact_ids = {table: loading.next_free_id(store, table) for table in FACTS}
    with scratch_scope(spark):
        events = loading.materialize_staged_events(flat)
        loading.load_dimensions(store, events)
        skus = events.select(F.explode("j_items.item_id").alias("sku")).distinct()
        new_sales, validity_periods = run_concurrently(
            spark,
            lambda: loading.build_new_sales(store, events, matching),
            lambda: price_history.get_disjoint_periods(
                lookup_join(warehouse.producto, skus, ["sku"], "left_semi")
            ),
        )
        _add_facts(store, events, new_sales, validity_periods, matching)
        _validate_additions(warehouse, dimensions_before, first_fact_ids)
    store.notes[loading.LOADED_BATCHES] = [*loaded_batches, batch_id]
    store.commit()
    return True


def count_table_rows(store: TableStore) -> DataFrame:
    """Return row counts for the current snapshot of the eight tables; later commits do not affect the result."""
    warehouse = Warehouse.in_store(store)
    return count_rows_by_table({table: warehouse[table] for table in STAR_SCHEMA})


def _add_facts(
    store: TableStore,
    events: DataFrame,
    new_sales: DataFrame,
    validity_periods: DataFrame,
    matching: MatchConfig,
) -> None:
    run_concurrently(
        store.spark,
        lambda: loading.add_sales(store, new_sales),
        lambda: loading.add_events(
            store, events, new_sales, validity_periods, matching=matching
        ),
    )


def _validate_additions(
    warehouse: Warehouse, before: dict[str, DataFrame], first_fact_ids: dict[str, int]
) -> None:
    """Validate the rows written by a load. Predicate pushdown on the ids lets Parquet skip previously loaded facts."""
    new_facts = {
        table: warehouse[table].filter(
            F.col(primary_key(table)) >= first_fact_ids[table]
        )
        for table in FACTS
    }
    dimensions = {table: warehouse[table] for table in DIMENSIONS}
    new_members = {
        table: df.join(before[table], "id", "left_anti")
        for table, df in dimensions.items()
    }
    validate(
        Warehouse((dimensions | new_facts).get),
        added=Warehouse((new_members | new_facts).get),
    )
