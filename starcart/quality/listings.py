"""Sorted listings of the warehouse tables, for manually inspecting a load."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcart.operators.numbering import with_file_order_row_numbers
from starcart.session import run_concurrently
from starcart.sources.datasets import Warehouse
from starcart.sources.store import TableStore

DEFAULT_USER = 502


def sort_events_by_user(events: DataFrame) -> DataFrame:
    """Sort the event fact table by user id descending, with anonymous rows first.

    Including the event id in the sort key lets range partitioning split a skewed user across tasks.
    """
    df = events.select("evento_id", "venta_id", "usuario_id", "tipo")
    return df.orderBy(F.desc_nulls_first("usuario_id"), "evento_id")


def read_listing(store: TableStore, name: str) -> DataFrame:
    """Read a stored listing and add a `line_number` column in file order."""
    return with_file_order_row_numbers(store.read(name), "line_number")


def filter_events_by_user(
    events: DataFrame, usuario_id: int = DEFAULT_USER
) -> DataFrame:
    """Filter the event fact table or its listing to a single user."""
    return events.filter(F.col("usuario_id") == usuario_id)


def write_listings(
    warehouse: Warehouse, store: TableStore, usuario_id: int = DEFAULT_USER
) -> None:
    """Write and commit the listings: events, pages, products, sales, devices, dates, one user's events."""
    listings = {
        "events": sort_events_by_user(warehouse.eventos),
        "pages": warehouse.pagina.orderBy(F.desc_nulls_first("nombre"), "id"),
        "products": warehouse.producto,
        "sales": warehouse.ventas,
        "devices": warehouse.dispositivo,
        "dates": warehouse.fecha,
        "user_events": filter_events_by_user(warehouse.eventos, usuario_id),
    }
    run_concurrently(
        store.spark,
        *(partial(store.replace, name, df) for name, df in listings.items()),
    )
    store.commit()
