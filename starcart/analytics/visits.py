"""Session and navigation metrics. A session (visit) is a user's events that share a `ga_session_id`."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcart.functions.aggregates import sum_or_zero
from starcart.functions.numbers import percent, to_long
from starcart.functions.text import canonical_url
from starcart.operators.frames import union_all
from starcart.operators.graphs import page_rank
from starcart.operators.joins import lookup_join
from starcart.sources.scratch import materialize

SESSION_KEY = ["user_pseudo_id", "ga_session_id"]
FUNNEL_STEPS = ("view_item", "add_to_cart", "begin_checkout", "purchase")


def session_summary(flat: DataFrame) -> DataFrame:
    """Return one row per session with its time range, landing page, traffic source, engagement and outcome."""

    def earliest_non_empty(col_name: str) -> Column:
        return F.min(
            F.when(F.col(col_name) != "", F.struct("event_timestamp", col_name))
        )[col_name]

    event_name = F.col("event_name")
    return (
        _filter_session_events(flat)
        .groupBy(*SESSION_KEY)
        .agg(
            F.min("event_timestamp").alias("first_timestamp"),
            F.max("event_timestamp").alias("last_timestamp"),
            F.count("*").alias("event_count"),
            earliest_non_empty("page_location").alias("landing_page"),
            earliest_non_empty("source").alias("source"),
            sum_or_zero(to_long(F.col("engagement_time_msec"))).alias(
                "engagement_msec"
            ),
            F.count_if(event_name == "view_item").alias("views"),
            F.count_if(event_name == "add_to_cart").alias("carts"),
            F.bool_or(event_name == "begin_checkout").alias("checked_out"),
            F.bool_or(event_name == "purchase").alias("purchased"),
        )
    )


def purchase_funnel(flat: DataFrame) -> DataFrame:
    """Count the sessions that reach each of the four funnel steps in order, with conversion rates.

    Steps are matched from both ends: a session converts if its first add-to-cart after its first view
    is no later than its last checkout before its last purchase. This takes two aggregations and one
    join, and never collects or sorts a session's events, regardless of session size.
    """
    view, cart, checkout, purchase = FUNNEL_STEPS
    name = F.col("event_name")
    ts = F.col("event_timestamp")
    events = _filter_session_events(flat).select(*SESSION_KEY, name, ts)
    funnel_bounds = materialize(
        events.filter(name.isin(view, purchase))
        .groupBy(*SESSION_KEY)
        .agg(
            F.min(F.when(name == view, ts)).alias("viewed"),
            F.max(F.when(name == purchase, ts)).alias("bought"),
        )
        .filter("viewed IS NOT NULL")
    )
    intermediate_steps = (
        lookup_join(
            events.filter(name.isin(cart, checkout)),
            funnel_bounds,
            SESSION_KEY,
            "inner",
        )
        .groupBy(*SESSION_KEY)
        .agg(
            F.min(F.when((name == cart) & (ts >= F.col("viewed")), ts)).alias("carted"),
            F.max(F.when(name == checkout, ts)).alias("last_checkout"),
            F.max(F.when((name == checkout) & (ts <= F.col("bought")), ts)).alias(
                "paid_checkout"
            ),
        )
    )
    step_conditions = [
        "viewed IS NOT NULL",
        "carted IS NOT NULL",
        "carted <= last_checkout",
        "carted <= paid_checkout",
    ]
    counts = union_all([funnel_bounds, intermediate_steps]).agg(
        F.array(*(F.count_if(F.expr(cond)) for cond in step_conditions)).alias("counts")
    )

    index = F.col("index")
    sessions = F.col("sessions")
    return counts.select(
        "counts", F.posexplode("counts").alias("index", "sessions")
    ).select(
        (index + 1).alias("step"),
        F.get(F.lit(list(FUNNEL_STEPS)), index).alias("event_name"),
        sessions,
        percent(sessions, F.get("counts", 0)).alias("pct_of_first"),
        percent(sessions, F.get("counts", index - 1)).alias("pct_of_previous"),
    )


def page_importance(flat: DataFrame) -> DataFrame:
    """Return each page's inbound and outbound transition counts and its PageRank in the referrer-to-page graph."""
    edge_cols = {"source": "page_referrer", "target": "page_location"}
    edges = (
        flat.select(
            *(
                canonical_url(F.col(column)).alias(alias)
                for alias, column in edge_cols.items()
            )
        )
        .groupBy(*edge_cols)
        .agg(F.count_if(F.col("source") != F.col("target")).alias("weight"))
        .filter(F.col("weight") > 0)
    )
    return page_rank(edges).toDF("url", "moves_in", "moves_out", "score")


def _filter_session_events(flat: DataFrame) -> DataFrame:
    return flat.filter((F.col("user_pseudo_id") != "") & (F.col("ga_session_id") != ""))
