"""Feedback and unsubscribe jobs over a folder of campaign tables.

:func:`ingest_batch` is the whole webhook path: parse, resolve, de-duplicate
against the audit log, then delivery state, live counter deltas and
suppression.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sendwave.operators import feedback as fb
from sendwave.operators.outcomes import with_fresh_ids
from sendwave.sources.tables import RECIPIENT_ORDER, materialize, new_run_dir, read_table, write_table


def _read(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, n) for n in names]


def _parsed(spark: SparkSession, root: str, job: str) -> DataFrame:
    """Parse every body once and write the result; later steps read it back."""
    parsed = fb.parse_webhooks(read_table(spark, root, "raw_webhooks"))
    return materialize(spark, parsed, f"{new_run_dir(spark, job)}/parsed")


def _parse_provider(spark: SparkSession, root: str, provider: str, causes: tuple[str, ...]) -> DataFrame:
    raw = read_table(spark, root, "raw_webhooks").filter(F.col("provider") == provider)
    run = new_run_dir(spark, f"parse_{provider}_feedback")
    parsed = materialize(spark, fb.parse_webhooks(raw), f"{run}/parsed")
    write_table(parsed.filter(F.col("cause").isin(*causes)).select("seq", "provider", "cause"), f"{run}/rejects")
    return parsed.filter(F.col("cause").isNull()).select(*fb.FEEDBACK_COLUMNS)


def parse_ses_feedback(spark: SparkSession, root: str) -> DataFrame:
    """SES webhook bodies as feedback rows; writes the rejected bodies."""
    return _parse_provider(spark, root, "ses", ("not_json", "bad_message"))


def parse_resend_feedback(spark: SparkSession, root: str) -> DataFrame:
    """Resend webhook bodies as feedback rows; writes the rejected bodies."""
    return _parse_provider(spark, root, "resend", ("not_json",))


def _resolved(spark: SparkSession, root: str, job: str = "resolve_feedback"):
    """(resolved, orphans), both read from the matched feedback, which is written once."""
    matched = fb.match_feedback(fb.feedback_rows(_parsed(spark, root, job)), read_table(spark, root, "recipients"))
    return fb.split_matched(materialize(spark, matched, f"{new_run_dir(spark, job)}/matched"))


def resolve_feedback(spark: SparkSession, root: str) -> DataFrame:
    """Feedback with its recipient, campaign and address; writes the orphans."""
    resolved, orphans = _resolved(spark, root)
    write_table(orphans, f"{new_run_dir(spark, 'resolve_feedback')}/orphans")
    return resolved.select("seq", "recipient_id", "campaign_id", "email", "type", "provider_event_id", "received_at")


def _new_events(spark: SparkSession, root: str, job: str = "append_feedback_events") -> DataFrame:
    """New feedback events, written once for all that follows from them."""
    resolved, _ = _resolved(spark, root, job)
    events = fb.append_feedback_events(read_table(spark, root, "audit_events"), resolved)
    return materialize(spark, events, f"{new_run_dir(spark, job)}/new_events")


def append_feedback_events(spark: SparkSession, root: str) -> DataFrame:
    """Feedback events not yet in the audit log; appended with fresh ids."""
    events = _new_events(spark, root)
    write_table(
        with_fresh_ids(fb.as_audit_rows(events), read_table(spark, root, "audit_events")),
        f"{new_run_dir(spark, 'append_feedback_events')}/audit_events_appended",
    )
    return events.select("provider_event_id", "seq", "campaign_id", "recipient_id", "type", "email", "created_at")


def apply_delivery_feedback(spark: SparkSession, root: str) -> DataFrame:
    """Delivery status raised by new feedback; writes the next recipients table."""
    recipients = read_table(spark, root, "recipients")
    nxt, changes = fb.apply_delivery_feedback(recipients, _new_events(spark, root))
    write_table(nxt, f"{new_run_dir(spark, 'apply_delivery_feedback')}/recipients", sort_by=RECIPIENT_ORDER)
    return changes


def feedback_counter_deltas(spark: SparkSession, root: str) -> DataFrame:
    """Live counter increments the new feedback adds per campaign."""
    return fb.feedback_counter_deltas(_new_events(spark, root), read_table(spark, root, "recipients"))


def _unsubscribes(spark: SparkSession, root: str) -> DataFrame:
    return fb.decode_unsubscribe_tokens(read_table(spark, root, "unsubscribe_requests"))


def update_suppression(spark: SparkSession, root: str) -> DataFrame:
    """New suppression rows from bounces, complaints and unsubscribes; writes the next list."""
    suppression = read_table(spark, root, "suppression")
    new_rows = fb.update_suppression(
        suppression,
        fb.suppression_candidates(_new_events(spark, root)),
        fb.unsubscribe_candidates(_unsubscribes(spark, root)),
    )
    run = new_run_dir(spark, "update_suppression")
    added = materialize(spark, new_rows, f"{run}/new_suppression")
    write_table(suppression.unionByName(added), f"{run}/suppression")
    return added


def decode_unsubscribe_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Campaign and address of every unsubscribe token, or a rejection."""
    return _unsubscribes(spark, root)


def unsubscribe_ingest(spark: SparkSession, root: str) -> DataFrame:
    """New 'unsubscribe' suppression rows; writes the next list and rejected tokens."""
    suppression = read_table(spark, root, "suppression")
    run = new_run_dir(spark, "unsubscribe_ingest")
    decoded = materialize(spark, _unsubscribes(spark, root), f"{run}/decoded")
    write_table(decoded.filter(~F.col("accepted")), f"{run}/rejected_tokens")
    added = materialize(
        spark, fb.update_suppression(suppression, fb.unsubscribe_candidates(decoded)), f"{run}/new_suppression"
    )
    write_table(suppression.unionByName(added), f"{run}/suppression")
    return added


def delivery_state_from_log(spark: SparkSession, root: str) -> DataFrame:
    """Recipients whose stored delivery status disagrees with the audit log."""
    audit, recipients = _read(spark, root, "audit_events", "recipients")
    return fb.delivery_state_from_log(audit, recipients)


def feedback_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Feedback matching no recipient, per provider and type."""
    return fb.feedback_orphans(_resolved(spark, root)[1])


def webhook_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Every webhook body that yields no feedback, with its cause."""
    return fb.webhook_rejects(_parsed(spark, root, "webhook_rejects"))


def webhook_replays(spark: SparkSession, root: str) -> DataFrame:
    """Feedback event ids received more than once."""
    return fb.webhook_replays(fb.feedback_rows(_parsed(spark, root, "webhook_replays")))


def webhook_latency_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate delay percentiles from send to webhook receipt."""
    return fb.webhook_latency_quantiles(fb.feedback_rows(_parsed(spark, root, "webhook_latency_quantiles")))


def ingest_batch(
    spark: SparkSession,
    raw_webhooks: DataFrame,
    recipients: DataFrame,
    audit_events: DataFrame,
    suppression: DataFrame,
    run: str,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Run the whole webhook path once, writing its side effects under ``run``.

    Bodies are parsed once and new events are written before anything reads
    them, so each later step starts from a written table. Returns the next
    recipients (not written yet), the new audit events without ids, and the
    new suppression rows.
    """
    parsed = materialize(spark, fb.parse_webhooks(raw_webhooks), f"{run}/parsed")
    write_table(fb.webhook_rejects(parsed), f"{run}/rejects")
    matched = materialize(spark, fb.match_feedback(fb.feedback_rows(parsed), recipients), f"{run}/matched")
    resolved, orphans = fb.split_matched(matched)
    write_table(orphans, f"{run}/orphans")
    events = materialize(spark, fb.append_feedback_events(audit_events, resolved), f"{run}/new_events")
    nxt, changes = fb.apply_delivery_feedback(recipients, events)
    write_table(changes, f"{run}/delivery_changes")
    write_table(fb.feedback_counter_deltas(events, recipients), f"{run}/counter_deltas")
    added = materialize(
        spark, fb.update_suppression(suppression, fb.suppression_candidates(events)), f"{run}/new_suppression"
    )
    return nxt, fb.as_audit_rows(events), added


def feedback_ingest_batch(spark: SparkSession, root: str) -> DataFrame:
    """Ingest all webhooks end to end; return recipients whose delivery status changed.

    Writes the next recipients table and suppression list, the appended audit
    events, per-campaign counter deltas, orphans and rejected bodies. Running
    it again on its own outputs adds nothing.
    """
    raw, recipients, audit, suppression = _read(spark, root, "raw_webhooks", "recipients", "audit_events", "suppression")
    run = new_run_dir(spark, "feedback_ingest_batch")
    nxt, events, added = ingest_batch(spark, raw, recipients, audit, suppression, run)
    write_table(nxt, f"{run}/recipients", sort_by=RECIPIENT_ORDER)
    write_table(with_fresh_ids(events, audit), f"{run}/audit_events_appended")
    write_table(suppression.unionByName(added), f"{run}/suppression")
    changes = spark.read.parquet(f"{run}/delivery_changes")
    return changes.filter(F.col("old_status") != F.col("new_status")).select(
        "recipient_id", "campaign_id", F.col("new_status").alias("delivery_status")
    )
