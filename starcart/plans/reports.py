"""Publish the standard business reports in a single run, one table per report."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from starcart.analytics import (
    abandonment,
    baskets,
    conversion,
    periods,
    products,
    revenue,
)
from starcart.operators.frames import count_rows_by_table
from starcart.session import run_concurrently
from starcart.sources.datasets import Warehouse
from starcart.sources.store import TableStore

WEEK_CALENDAR = "calendar_weeks"

WAREHOUSE_REPORTS: dict[str, Callable[[Warehouse], DataFrame]] = {
    "bought_together": baskets.bought_together,
    "most_abandoned_month": partial(products.most_abandoned, period=periods.MONTH),
    "most_abandoned_week": partial(products.most_abandoned, period=periods.WEEK),
    "best_sellers": products.best_sellers,
    "worst_sellers": products.worst_sellers,
    "sales_by_category": products.sales_by_category,
    "top_categories_month": products.top_categories_month,
    "abandoned_carts": products.abandoned_carts,
    "avg_ticket": revenue.avg_ticket,
    "ticket_trend_week": revenue.ticket_trend_week,
    "revenue_by_device": revenue.revenue_by_device,
    "conversion_by_week": conversion.by_week,
    "conversion_by_country": conversion.by_country,
    "abandonment_total": abandonment.total,
    "abandonment_by_device": abandonment.by_device,
    "abandonment_by_week": abandonment.by_week,
    "abandonment_by_device_week": abandonment.by_device_and_week,
    "abandonment_wow": abandonment.week_on_week,
}

# The star schema has no traffic sources, so these reports read the flat events.
FLAT_REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "conversion_by_source": conversion.by_source,
    "ticket_by_source": revenue.ticket_by_source,
}

COUNTRY_TABLE_REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "country_month_conversion": lambda df: df,
    "country_month_low": conversion.low_conversion,
}

REPORTS = [*WAREHOUSE_REPORTS, *FLAT_REPORTS, *COUNTRY_TABLE_REPORTS]


def publish(warehouse: Warehouse, flat_df: DataFrame, store: TableStore) -> DataFrame:
    """Write all reports, replacing previous versions in one commit, and return their row counts.

    The week calendar is also stored and registered as a temp view for ad hoc SQL queries.
    """

    def write_report(
        name: str, report_fn: Callable, source: Warehouse | DataFrame
    ) -> None:
        store.replace(name, report_fn(source))

    def write_country_reports() -> None:
        write_report(
            conversion.COUNTRY_TABLE, conversion.by_country_and_month, warehouse
        )
        for name, report_fn in COUNTRY_TABLE_REPORTS.items():
            write_report(name, report_fn, store.read(conversion.COUNTRY_TABLE))

    run_concurrently(
        store.spark,
        write_country_reports,
        *(
            partial(write_report, name, report_fn, warehouse)
            for name, report_fn in WAREHOUSE_REPORTS.items()
        ),
        *(
            partial(write_report, name, report_fn, flat_df)
            for name, report_fn in FLAT_REPORTS.items()
        ),
        partial(write_report, WEEK_CALENDAR, periods.calendar_weeks, warehouse),
    )
    store.commit()
    store.read(WEEK_CALENDAR).createOrReplaceTempView(WEEK_CALENDAR)
    return count_rows_by_table(
        {name: store.read(name) for name in REPORTS}, label="report"
    )
