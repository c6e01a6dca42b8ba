"""Streaming jobs over a folder of campaign tables.

Each job reads one stored table as a stream, runs until the available input
is drained (``availableNow``) with its checkpoint under the shared folder,
and returns its final result. Deployed with a processing-time trigger, the
same functions keep running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sendwave import schemas
from sendwave.plans.send import send_counter_deltas
from sendwave.sources.tables import new_run_dir, read_table
from sendwave.streaming import feedback_stream as fs
from sendwave.streaming import monitor_stream as ms
from sendwave.streaming import progress_stream as ps
from sendwave.streaming import unsubscribe_stream as us
from sendwave.streaming.common import table_stream


def _ingest(spark: SparkSession, root: str, run: str) -> fs.FeedbackFolders:
    """Read the stored webhook bodies as a stream until they are drained."""
    recipients, audit = read_table(spark, root, "recipients"), read_table(spark, root, "audit_events")
    folders = fs.FeedbackFolders(run)
    fs.run_feedback_stream(spark, table_stream(spark, root, "raw_webhooks", schemas.RAW_WEBHOOKS), recipients, audit, folders)
    return folders


def feedback_ingest_stream(spark: SparkSession, root: str) -> DataFrame:
    """Webhook bodies ingested as a stream; recipients whose delivery status changed."""
    return fs.delivery_changes(spark, _ingest(spark, root, new_run_dir(spark, "feedback_ingest_stream")))


def live_counters_stream(spark: SparkSession, root: str) -> DataFrame:
    """Live delivery counters and progress per campaign as feedback streams in.

    The ingest stream writes each micro-batch's counter increments; a second
    stream adds them up per campaign and emits progress frames.
    """
    campaigns, stats = read_table(spark, root, "campaigns"), read_table(spark, root, "campaign_stats")
    folders = _ingest(spark, root, new_run_dir(spark, "live_counters_stream"))
    progress = f"{folders.folder}/progress"
    ps.run_progress_stream(spark, folders.increments, campaigns, stats, progress)
    live = ps.live_progress(spark, campaigns, stats, progress)
    return live.select("campaign_id", "delivered", "bounced", "complained", "progress")


def live_progress_stream(spark: SparkSession, root: str) -> DataFrame:
    """Live counters and progress per campaign from send waves and feedback together.

    The recorded wave in flight and each micro-batch of feedback write their
    increments to one folder, which the progress stream reads.
    """
    campaigns, stats = read_table(spark, root, "campaigns"), read_table(spark, root, "campaign_stats")
    folders = _ingest(spark, root, new_run_dir(spark, "live_progress_stream"))
    ps.write_increments(send_counter_deltas(spark, root), folders.increments, "send", 0)
    progress = f"{folders.folder}/progress"
    ps.run_progress_stream(spark, folders.increments, campaigns, stats, progress)
    return ps.live_progress(spark, campaigns, stats, progress)


def early_feedback_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream feedback that never found its send record, with its expiry time."""
    return fs.never_matched(spark, _ingest(spark, root, new_run_dir(spark, "early_feedback_stream")))


def unsubscribe_stream(spark: SparkSession, root: str) -> DataFrame:
    """Unsubscribe requests applied as a stream; the new suppression rows."""
    suppression = read_table(spark, root, "suppression")
    folder = new_run_dir(spark, "unsubscribe_stream")
    stream = table_stream(spark, root, "unsubscribe_requests", schemas.UNSUBSCRIBE_REQUESTS)
    us.run_unsubscribe_stream(stream, suppression, folder)
    return us.new_suppression(spark, folder)


def reputation_breaker_stream(spark: SparkSession, root: str) -> DataFrame:
    """Breaker transitions over snapshot frames read as a stream."""
    folder = new_run_dir(spark, "reputation_breaker_stream")
    ms.run_breaker_stream(table_stream(spark, root, "snapshots", schemas.SNAPSHOTS), folder)
    return spark.read.schema(ms.BREAKER_SCHEMA).parquet(f"{folder}/transitions")


def throughput_stream(spark: SparkSession, root: str) -> DataFrame:
    """Recipients reaching a final send status per campaign and second, from a stream."""
    folder = new_run_dir(spark, "throughput_stream")
    ms.run_throughput_stream(table_stream(spark, root, "recipients", schemas.RECIPIENTS), folder)
    return ms.throughput_totals(spark, folder)
