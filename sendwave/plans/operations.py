"""One run that brings the stored state up to date and claims the next wave.

A run folder holds every stored table under its own name, as a tables folder
does. Each job reads the tables as the job before it left them, and the next
run starts from the folder that this one wrote.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sendwave import params
from sendwave.operators import feedback as fb
from sendwave.operators import lifecycle, outcomes, reporting, wave
from sendwave.plans.feedback import ingest_batch
from sendwave.plans.send import in_flight, wave_outcomes, write_wave
from sendwave.schemas import COUNTERS
from sendwave.sources.tables import RECIPIENT_ORDER, materialize, new_run_dir, read_table, table_path, write_table

STATE = ("recipients", "campaigns", "suppression", "audit_events", "campaign_stats")
LOGS = ("ses_responses", "resend_responses", "raw_webhooks", "unsubscribe_requests")


def run_operations(
    spark: SparkSession, state: str, logs: str, run: str, as_of: datetime = params.AS_OF
) -> DataFrame:
    """Record, reap, ingest, complete, claim and reconcile; return one row per campaign.

    ``state`` holds the five stored tables, ``logs`` what has come in since:
    provider responses, webhooks and unsubscribes. In turn:

    1. the wave in flight is recorded and stale claims are reaped;
    2. webhook feedback moves delivery state, the audit log and suppression,
       also for message ids recorded in step 1;
    3. unsubscribes join the suppression list;
    4. running campaigns with nothing left to send complete;
    5. the next wave is claimed, screened against the new list and written
       with its outbox;
    6. stored counters of active campaigns are recounted.

    ``run`` receives the next tables under their own names and the side
    outputs of the jobs in ``record``, ``feedback``, ``unsubscribes`` and
    ``prepare``. The returned rows hold each campaign's status, its recounted
    counters and the verdicts of the new wave.
    """
    recipients, campaigns, suppression, audit, stats = (read_table(spark, state, n) for n in STATE)
    ses, resend, webhooks, requests = (read_table(spark, logs, n) for n in LOGS)

    record = f"{run}/record"
    oc = wave_outcomes(spark, in_flight(recipients, campaigns, suppression), ses, resend, record)
    write_table(outcomes.send_counter_deltas(oc), f"{record}/counter_deltas")
    recorded, _ = outcomes.apply_outcomes(recipients, oc, as_of)
    reaped_state, reaped = lifecycle.reap_stale_claims(recorded, as_of)
    write_table(outcomes.retry_ranges(oc, reaped), f"{record}/retry_ranges")
    recipients = materialize(spark, reaped_state, f"{record}/recipients", sort_by=RECIPIENT_ORDER)

    recipients, events, added = ingest_batch(spark, webhooks, recipients, audit, suppression, f"{run}/feedback")
    fails = outcomes.failure_events(oc, as_of).select(*events.columns)
    new_events = outcomes.with_fresh_ids(fails.unionByName(events), audit).select(*audit.columns)
    write_table(audit.unionByName(new_events), table_path(run, "audit_events"))

    decoded = materialize(spark, fb.decode_unsubscribe_tokens(requests), f"{run}/unsubscribes/decoded")
    write_table(decoded.filter(~F.col("accepted")), f"{run}/unsubscribes/rejected_tokens")
    listed = suppression.unionByName(added)
    unsubscribed = fb.update_suppression(listed, fb.unsubscribe_candidates(decoded))
    suppression = materialize(spark, listed.unionByName(unsubscribed), table_path(run, "suppression"))

    done = lifecycle.detect_completion(campaigns, recipients, as_of)
    campaigns = materialize(spark, lifecycle.set_campaign_status(campaigns, done), table_path(run, "campaigns"))

    nxt, claimed = wave.claim_pending(recipients, campaigns, as_of)
    recipients = materialize(spark, nxt, table_path(run, "recipients"), sort_by=RECIPIENT_ORDER)
    prepared = write_wave(spark, wave.prepare_wave(claimed, campaigns, suppression), f"{run}/prepare")

    next_stats, drift = reporting.stats_reconcile(stats, recipients, campaigns, as_of)
    write_table(next_stats, table_path(run, "campaign_stats"))
    write_table(drift, f"{run}/drift")

    verdicts = prepared.groupBy("campaign_id").agg(
        *[F.count_if(F.col("verdict") == v).alias(f"next_{v}") for v in ("sendable", "suppressed", "invalid")]
    )
    counts = reporting.campaign_stats_recount(campaigns, recipients, keep=("status",))
    return counts.join(verdicts, "campaign_id", "left").select(
        "campaign_id",
        "status",
        *COUNTERS,
        *[F.coalesce(F.col(f"next_{v}"), F.lit(0)).cast("long").alias(f"next_{v}") for v in ("sendable", "suppressed", "invalid")],
    )


def operations_cycle(spark: SparkSession, root: str) -> DataFrame:
    """One operations run over a folder that holds both the stored tables and the logs."""
    return run_operations(spark, root, root, new_run_dir(spark, "operations_cycle"))
