"""Delivery-status order and counter helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Delivery status only moves up this order; a value outside it ranks lowest.
DELIVERY_ORDER = ("unknown", "delivered", "bounced", "complained")


def delivery_rank(status: Column) -> Column:
    """0..3 along unknown < delivered < bounced < complained; -1 for other values."""
    return (
        F.when(status == "unknown", 0)
        .when(status == "delivered", 1)
        .when(status == "bounced", 2)
        .when(status == "complained", 3)
        .otherwise(-1)
    )


def event_rank(event_type: Column) -> Column:
    """Rank of the delivery status a feedback event type proves, NULL for others."""
    return (
        F.when(event_type == "delivered", 1)
        .when(event_type == "bounce", 2)
        .when(event_type == "complaint", 3)
    )


def rank_status(rank: Column) -> Column:
    """Delivery status name of a rank 0..3."""
    return F.element_at(F.array(*[F.lit(s) for s in DELIVERY_ORDER]), rank + 1)


def count_where(cond: Column, name: str) -> Column:
    """Number of rows where ``cond`` holds, as a non-NULL bigint."""
    return F.count_if(cond).cast("long").alias(name)
