"""Monitoring jobs over a folder of campaign tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sendwave.operators import monitoring
from sendwave.sources.tables import read_table


def throughput_eta(spark: SparkSession, root: str) -> DataFrame:
    """Per-second send throughput and time to finish from progress snapshots."""
    return monitoring.throughput_eta(monitoring.dedupe_snapshots(read_table(spark, root, "snapshots")))


def snapshot_breach_scan(spark: SparkSession, root: str) -> DataFrame:
    """First snapshot at which each campaign breaches the reputation thresholds."""
    return monitoring.snapshot_breach_scan(read_table(spark, root, "snapshots"))


def reputation_breaker(spark: SparkSession, root: str) -> DataFrame:
    """Transitions and advised actions of the reputation breaker over snapshots."""
    return monitoring.reputation_breaker(read_table(spark, root, "snapshots"))


def throttle_ticks(spark: SparkSession, root: str) -> DataFrame:
    """Batches, messages and throttles per account and 2-second tick."""
    return monitoring.throttle_ticks(read_table(spark, root, "batch_log"))


def send_rate_recommendation(spark: SparkSession, root: str) -> DataFrame:
    """Recommended send rate per account after each tick with sends."""
    return monitoring.send_rate_recommendation(read_table(spark, root, "batch_log"))


def rate_limit_audit(spark: SparkSession, root: str) -> DataFrame:
    """Logged batches that exceeded a 400/s token bucket and the wait they needed."""
    return monitoring.rate_limit_audit(read_table(spark, root, "batch_log"), rate=400)
