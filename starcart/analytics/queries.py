"""Entry points that run the analytics queries against a data directory with default parameters.

For queries that only read the star schema, `data_dir` may also point to a warehouse built by a job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starcart.analytics import (
    abandonment,
    attribution,
    baskets,
    conversion,
    delays,
    estimates,
    periods,
    prices,
    products,
    revenue,
    visits,
)
from starcart.sources.datasets import read_flat_events, open_warehouse
from starcart.sources.scratch import new_output_path
from starcart.sources.store import TableStore


def calendar_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each date in the date dimension to the year and week number of its Monday."""
    return periods.calendar_weeks(open_warehouse(spark, data_dir))


def best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 product versions with the most units sold."""
    return products.best_sellers(open_warehouse(spark, data_dir))


def worst_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 product versions with the fewest units sold, excluding those with no sales."""
    return products.worst_sellers(open_warehouse(spark, data_dir))


def sales_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units sold and revenue per category."""
    return products.sales_by_category(open_warehouse(spark, data_dir))


def top_categories_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five categories by revenue for each calendar month."""
    return products.top_categories_month(open_warehouse(spark, data_dir))


def abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product versions with more units added to carts than purchased."""
    return products.abandoned_carts(open_warehouse(spark, data_dir))


def most_abandoned_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most abandoned product versions per month."""
    return products.most_abandoned(open_warehouse(spark, data_dir), periods.MONTH)


def most_abandoned_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most abandoned product versions per week."""
    return products.most_abandoned(open_warehouse(spark, data_dir), periods.WEEK)


def price_change_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare views and purchases before and after each price change."""
    return prices.price_change_effect(open_warehouse(spark, data_dir))


def avg_ticket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average order value."""
    return revenue.avg_ticket(open_warehouse(spark, data_dir))


def ticket_trend_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekly average order value and its trend."""
    return revenue.ticket_trend_week(open_warehouse(spark, data_dir))


def ticket_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average order value per traffic source."""
    return revenue.ticket_by_source(read_flat_events(spark, data_dir))


def revenue_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return buyers and revenue per device type."""
    return revenue.revenue_by_device(open_warehouse(spark, data_dir))


def sales_cube(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the sales totals by month, category, country and device type, and return the stored table."""
    store = TableStore(spark, output or new_output_path(spark, "sales-cube"))
    store.replace("sales_cube", revenue.sales_cube(open_warehouse(spark, data_dir)))
    store.commit()
    return store.read("sales_cube")


def conversion_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return visitors, buyers and conversion rate per traffic source."""
    return conversion.by_source(read_flat_events(spark, data_dir))


def conversion_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return visitors, buyers and conversion rate per week."""
    return conversion.by_week(open_warehouse(spark, data_dir))


def conversion_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return visitors, buyers and conversion rate per country."""
    return conversion.by_country(open_warehouse(spark, data_dir))


def country_month_conversion(
    spark: SparkSession, data_dir: str, output: str | None = None, refresh: bool = False
) -> DataFrame:
    """Read the country-by-month conversion table from `output`, building it if it is missing or `refresh` is set."""
    store = TableStore(spark, output or new_output_path(spark, "country-conversion"))
    return conversion.load_or_build_country_table(
        open_warehouse(spark, data_dir), store, refresh
    )


def country_month_low(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return rows of the stored country table with a conversion rate of at most 30%."""
    return conversion.low_conversion(country_month_conversion(spark, data_dir, output))


def active_country_month_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute conversion per country among each month's active users."""
    return conversion.by_active_country_and_month(open_warehouse(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly buyer retention by first-purchase cohort."""
    return conversion.cohort_retention(open_warehouse(spark, data_dir))


def abandonment_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute overall checkout abandonment."""
    return abandonment.total(open_warehouse(spark, data_dir))


def abandonment_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute checkout abandonment per device type."""
    return abandonment.by_device(open_warehouse(spark, data_dir))


def abandonment_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute checkout abandonment per week."""
    return abandonment.by_week(open_warehouse(spark, data_dir))


def abandonment_by_device_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute checkout abandonment per week and device type."""
    return abandonment.by_device_and_week(open_warehouse(spark, data_dir))


def abandonment_wow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the week-on-week change in checkout abandonment."""
    return abandonment.week_on_week(open_warehouse(spark, data_dir))


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one summary row per session."""
    return visits.session_summary(read_flat_events(spark, data_dir))


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sessions that reach each funnel stage: product view, cart, checkout and purchase."""
    return visits.purchase_funnel(read_flat_events(spark, data_dir))


def time_to_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of viewed, added and checked-out items bought within an hour, a day and longer windows."""
    return delays.time_to_purchase(read_flat_events(spark, data_dir))


def page_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score pages by their importance in the navigation graph."""
    return visits.page_importance(read_flat_events(spark, data_dir))


def last_touch_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute purchases and revenue to the buyer's last non-direct traffic source."""
    return attribution.last_touch(read_flat_events(spark, data_dir))


def source_removal_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of conversions that would be lost by removing each traffic source."""
    return attribution.removal_effects(read_flat_events(spark, data_dir))


def bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 product name pairs that co-occur in the most orders."""
    return baskets.bought_together(open_warehouse(spark, data_dir))


def basket_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute SKU association rules for cross-selling."""
    return baskets.association_rules(open_warehouse(spark, data_dir))


def frequent_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two to four SKUs."""
    return baskets.frequent_baskets(open_warehouse(spark, data_dir))


def copurchase_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group SKUs that are frequently bought together."""
    return baskets.copurchase_groups(open_warehouse(spark, data_dir))


def approx_weekly_country_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate visitors and buyers per week and country."""
    return estimates.weekly_country_conversion(open_warehouse(spark, data_dir))


def approx_rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, 7-day and 28-day active users."""
    return estimates.rolling_active_users(open_warehouse(spark, data_dir))


def approx_ticket_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate order value quantiles per month."""
    return estimates.ticket_quantiles(open_warehouse(spark, data_dir))


def approx_heavy_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which pages account for at least 0.5% of all events."""
    return estimates.heavy_pages(read_flat_events(spark, data_dir))
