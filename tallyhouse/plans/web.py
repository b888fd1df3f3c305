"""Web-site activity from the event export.

The event feed delivers some events twice (exact copies with the same id) and
some days late. Distinct counts are unaffected by copies, so the daily counts
need no separate deduplication pass; each count is a distinct aggregate that
Spark pre-aggregates on the map side before shuffling.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EVENT_COLUMNS = [
    "id", "user_id", "sequence_number", "session_id", "created_at", "ip_address",
    "city", "state", "postal_code", "browser", "traffic_source", "uri", "event_type",
]


def distinct_events(events: DataFrame) -> DataFrame:
    """One row per event id; repeated deliveries are exact copies, so any copy serves."""
    return events.select(*EVENT_COLUMNS).dropDuplicates(["id"])


def daily_event_counts(events: DataFrame) -> DataFrame:
    """Per calendar day and event type: distinct events, sessions and signed-in users."""
    return (
        events.withColumn("event_date", F.col("created_at").cast("date"))
        .groupBy("event_date", "event_type")
        .agg(
            F.count_distinct("id").alias("events"),
            F.count_distinct("session_id").alias("sessions"),
            F.count_distinct("user_id").alias("users"),
        )
    )


# Funnel steps, in the order a visitor reaches them.
FUNNEL_STEPS = ["product", "cart", "purchase"]


def daily_conversion_funnel(events: DataFrame) -> DataFrame:
    """Per calendar day: sessions seen, and sessions that reached a product page, the cart and a purchase.

    A session counts on each day it has events; a step counts when the session
    has an event of that type on that day. Repeated deliveries change nothing.
    ``purchase_rate`` is purchasing sessions over all sessions of the day.
    """
    per_session = (
        events.withColumn("event_date", F.col("created_at").cast("date"))
        .groupBy("event_date", "session_id")
        .agg(*[F.max((F.col("event_type") == step).cast("int")).alias(step) for step in FUNNEL_STEPS])
    )
    return per_session.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("product").cast("bigint").alias("product_sessions"),
        F.sum("cart").cast("bigint").alias("cart_sessions"),
        F.sum("purchase").cast("bigint").alias("purchase_sessions"),
        (F.sum("purchase") / F.count(F.lit(1))).cast("double").alias("purchase_rate"),
    )


def product_page(whole: bool = False) -> Column:
    """The digits that name a product in the address of its page; NULL for other addresses.

    With ``whole``, nothing but a query may follow them.
    """
    digits = F.regexp_extract("uri", r"^/product/([0-9]+)" + (r"(?:\?|\z)" if whole else ""), 1)
    return F.nullif(digits, F.lit(""))


def fact_web_sessions(events: DataFrame) -> DataFrame:
    """One row per visit: who came, from where, where they landed, what they saw and whether they bought.

    The first event is the one with the smallest sequence number, then the earliest, then the smallest
    id. It gives the landing page, without its query, and the traffic source.
    """
    landing = F.struct(F.substring_index("uri", "?", 1).alias("landing_page"), "traffic_source")
    return (
        distinct_events(events)
        .groupBy("session_id")
        .agg(
            F.min("user_id").alias("user_id"),
            F.min("created_at").alias("started_at"),
            F.max("created_at").alias("ended_at"),
            F.count("*").alias("events"),
            F.min_by(landing, F.struct("sequence_number", "created_at", "id")).alias("first"),
            F.count_distinct(F.when(F.col("event_type") == "product", product_page())).alias("products_viewed"),
            F.count_if(F.col("event_type") == "purchase").alias("purchases"),
        )
        .select(
            "session_id", "user_id", "started_at", "ended_at", "events", "first.landing_page", "first.traffic_source",
            "products_viewed", "purchases",
        )
    )
