"""Report jobs over a folder of campaign tables.

Each job takes a session and the folder holding the tables, and returns the
report as a DataFrame. Jobs that also produce a next-state table write it
under the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sendwave import params
from sendwave.operators import reporting
from sendwave.sources.tables import new_run_dir, read_table, write_table


def campaign_stats_recount(spark: SparkSession, root: str) -> DataFrame:
    """Recount the ten authoritative counters of every campaign."""
    return reporting.campaign_stats_recount(
        read_table(spark, root, "campaigns"), read_table(spark, root, "recipients")
    )


def campaign_progress(spark: SparkSession, root: str) -> DataFrame:
    """Each campaign with its stored counters, processed count and progress."""
    return reporting.campaign_progress(
        read_table(spark, root, "campaigns"), read_table(spark, root, "campaign_stats")
    )


def reputation_check(spark: SparkSession, root: str) -> DataFrame:
    """Bounce and complaint rates of the stored counters and breach flags."""
    return reporting.reputation_check(read_table(spark, root, "campaign_stats"))


def campaign_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """How far along each campaign is and which harm sender reputation."""
    return reporting.campaign_dashboard(
        read_table(spark, root, "campaigns"), read_table(spark, root, "recipients")
    )


def stats_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Replace stored counters of active campaigns by a recount; report the drift.

    The next campaign_stats table is written under the shared folder.
    """
    next_stats, drift = reporting.stats_reconcile(
        read_table(spark, root, "campaign_stats"),
        read_table(spark, root, "recipients"),
        read_table(spark, root, "campaigns"),
        as_of=params.AS_OF,
    )
    write_table(next_stats, f"{new_run_dir(spark, 'stats_reconcile')}/campaign_stats")
    return drift


def list_campaigns(spark: SparkSession, root: str) -> DataFrame:
    """Campaigns in creation order with percent done and action flags."""
    return reporting.list_campaigns(
        read_table(spark, root, "campaigns"), read_table(spark, root, "campaign_stats")
    )


def find_campaigns(spark: SparkSession, root: str) -> DataFrame:
    """Running or paused campaigns whose name contains 'sale'."""
    return reporting.find_campaigns(
        read_table(spark, root, "campaigns"), statuses=["running", "paused"], text="  Sale "
    )


def recent_events(spark: SparkSession, root: str) -> DataFrame:
    """The newest 100 audit events of each campaign with their reason."""
    return reporting.recent_events(read_table(spark, root, "audit_events"), k=100)


def recipient_state_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Recipients per campaign, send status and delivery status with subtotals."""
    return reporting.recipient_state_matrix(read_table(spark, root, "recipients"))


def failure_reasons_summary(spark: SparkSession, root: str) -> DataFrame:
    """Failure events per campaign and reason."""
    return reporting.failure_reasons_summary(read_table(spark, root, "audit_events"))


def dead_letter_report(spark: SparkSession, root: str) -> DataFrame:
    """Dead-lettered recipients with their latest logged failure reason."""
    return reporting.dead_letter_report(
        read_table(spark, root, "recipients"), read_table(spark, root, "audit_events")
    )


def approx_distinct_addresses(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct addresses per campaign and overall."""
    return reporting.approx_distinct_addresses(read_table(spark, root, "recipients"))


def domain_deliverability(spark: SparkSession, root: str) -> DataFrame:
    """Delivery, bounce and complaint rates per receiving domain."""
    return reporting.domain_deliverability(read_table(spark, root, "recipients"))


def provider_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Send and delivery counters per provider across all campaigns."""
    return reporting.provider_outcomes(read_table(spark, root, "campaigns"), read_table(spark, root, "recipients"))


def suppression_growth(spark: SparkSession, root: str) -> DataFrame:
    """New suppression entries per day and reason with running totals."""
    return reporting.suppression_growth(read_table(spark, root, "suppression"))
