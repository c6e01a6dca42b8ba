"""Send-wave jobs over a folder of campaign tables.

A wave is two jobs. ``send_wave_prepare`` claims pending recipients of
running campaigns, screens, batches and renders them, and writes the next
recipients table and the outbox. ``send_wave_record`` turns the provider
responses of the rows in flight ('sending') into outcomes and writes the next
recipients table, failure events, counter deltas, retry ranges and completed
campaigns. The other jobs here are the steps of those two, each runnable on
its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sendwave import params
from sendwave.operators import lifecycle, outcomes, planning, wave
from sendwave.sources.tables import RECIPIENT_ORDER, materialize, new_run_dir, read_table, write_table


def _tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, n) for n in names]


def _claimed(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    recipients, campaigns, suppression = _tables(spark, root, "recipients", "campaigns", "suppression")
    nxt, claimed = wave.claim_pending(recipients, campaigns, as_of=params.AS_OF)
    return nxt, claimed, campaigns, suppression


def claim_pending(spark: SparkSession, root: str) -> DataFrame:
    """Claim pending recipients of running campaigns; write the next recipients table."""
    nxt, claimed, _, _ = _claimed(spark, root)
    write_table(nxt, f"{new_run_dir(spark, 'claim_pending')}/recipients", sort_by=RECIPIENT_ORDER)
    return claimed.select("id", "campaign_id", "send_status", "attempts", "claimed_at", "updated_at")


def screen_recipients(spark: SparkSession, root: str) -> DataFrame:
    """Verdict of every claimed recipient: invalid, suppressed or sendable."""
    _, claimed, _, suppression = _claimed(spark, root)
    return wave.screen_recipients(claimed, suppression).select("id", "campaign_id", "email", "verdict")


def assign_batches(spark: SparkSession, root: str) -> DataFrame:
    """Chunks and provider batches of the claimed sendable recipients."""
    _, claimed, campaigns, suppression = _claimed(spark, root)
    placed = wave.assign_batches(wave.screen_recipients(claimed, suppression), campaigns)
    return placed.filter(F.col("verdict") == "sendable").select("id", "campaign_id", "chunk", "batch", "pos")


def send_schedule(spark: SparkSession, root: str) -> DataFrame:
    """When each batch of the next wave may leave; writes when each campaign is through."""
    _, claimed, campaigns, suppression = _claimed(spark, root)
    placed = wave.assign_batches(wave.screen_recipients(claimed, suppression), campaigns)
    run = new_run_dir(spark, "send_schedule")
    schedule = materialize(spark, planning.send_schedule(placed, campaigns), f"{run}/schedule")
    write_table(planning.campaign_ends(schedule), f"{run}/campaign_ends")
    return schedule


def audience_risk(spark: SparkSession, root: str) -> DataFrame:
    """Bounce and complaint rates to expect of each draft campaign's audience."""
    recipients, campaigns, suppression = _tables(spark, root, "recipients", "campaigns", "suppression")
    return planning.audience_risk(campaigns, recipients, suppression)


def unsubscribe_links(spark: SparkSession, root: str) -> DataFrame:
    """Every recipient's one-click unsubscribe link."""
    return wave.unsubscribe_links(read_table(spark, root, "recipients"), params.DEFAULT_BASE_URL)


def render_messages(spark: SparkSession, root: str) -> DataFrame:
    """Rendered subject and body of every sendable claimed recipient."""
    _, claimed, campaigns, suppression = _claimed(spark, root)
    sendable = wave.screen_recipients(claimed, suppression).filter(F.col("verdict") == "sendable")
    rendered = wave.render_messages(
        sendable.select("id", "campaign_id", "email", "name"), wave.compile_templates(campaigns)
    )
    return rendered.select("id", "campaign_id", "subject", "html")


def _prepared(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    nxt, claimed, campaigns, suppression = _claimed(spark, root)
    return nxt, wave.prepare_wave(claimed, campaigns, suppression), suppression


PREPARE_COLUMNS = [
    "campaign_id",
    "recipient_id",
    "attempt",
    "verdict",
    "chunk",
    "batch",
    "pos",
    "to_email",
    "subject",
    "html",
    "unsubscribe_url",
]


def send_wave_prepare(spark: SparkSession, root: str) -> DataFrame:
    """Claim, screen, batch and render the next wave.

    Writes the next recipients table, the prepared wave, the outbox
    partitioned by provider, and the invalid and suppressed verdicts as
    outcomes. Returns the prepared wave.
    """
    nxt, prepared, _ = _prepared(spark, root)
    run = new_run_dir(spark, "send_wave_prepare")
    write_table(nxt, f"{run}/recipients", sort_by=RECIPIENT_ORDER)
    return write_wave(spark, prepared, run).select(*PREPARE_COLUMNS)


def write_wave(spark: SparkSession, prepared: DataFrame, run: str) -> DataFrame:
    """Write a prepared wave, its outbox by provider, and its invalid and suppressed verdicts as outcomes."""
    wave_rows = materialize(spark, prepared, f"{run}/wave")
    write_table(wave.export_outbox(wave_rows), f"{run}/outbox", partition_by="provider")
    screened_out = wave_rows.filter(F.col("verdict").isin("invalid", "suppressed")).select(
        "recipient_id",
        "campaign_id",
        "chunk",
        "attempt",
        F.col("verdict").alias("outcome"),
        F.lit(None).cast("string").alias("provider_message_id"),
        F.lit(None).cast("string").alias("error"),
    )
    write_table(screened_out, f"{run}/outcomes")
    return wave_rows


def suppression_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Open recipients per campaign that would be dropped as invalid or suppressed."""
    recipients, suppression = _tables(spark, root, "recipients", "suppression")
    return wave.suppression_coverage(recipients, suppression)


def outbox_safety_check(spark: SparkSession, root: str) -> DataFrame:
    """Sendable rows of the next wave whose address is invalid or suppressed (none expected)."""
    _, prepared, suppression = _prepared(spark, root)
    return wave.outbox_safety_check(prepared, suppression)


def outbox_export(spark: SparkSession, root: str) -> DataFrame:
    """Provider-ready request JSON of the next wave, written partitioned by provider."""
    _, prepared, _ = _prepared(spark, root)
    run = new_run_dir(spark, "outbox_export")
    out = f"{run}/outbox"
    requests = wave.export_outbox(prepared)
    write_table(requests, out, partition_by="provider")
    # An empty wave leaves no file to infer the columns from.
    written = requests.select(*[c for c in requests.columns if c != "provider"], "provider")
    return spark.read.schema(written.schema).parquet(out)


# --- recording the wave in flight -------------------------------------------------


def in_flight(recipients: DataFrame, campaigns: DataFrame, suppression: DataFrame) -> DataFrame:
    """The wave in flight: 'sending' rows, screened and placed as when claimed."""
    sending = recipients.filter(F.col("send_status") == "sending")
    placed = wave.assign_batches(wave.screen_recipients(sending, suppression), campaigns)
    providers = campaigns.select(F.col("id").alias("campaign_id"), "provider")
    return placed.join(providers, "campaign_id", "left").select(
        F.col("id").alias("recipient_id"),
        "campaign_id",
        "chunk",
        "batch",
        "pos",
        F.col("attempts").alias("attempt"),
        "verdict",
        "idempotency_key",
        "provider",
    )


def _resend_results(rows: DataFrame, responses: DataFrame) -> DataFrame:
    batched = rows.filter((F.col("verdict") == "sendable") & (F.col("provider") == "resend"))
    return outcomes.normalize_resend_responses(batched, responses)


def send_results(rows: DataFrame, ses_responses: DataFrame, resend_responses: DataFrame) -> DataFrame:
    """Send results of the wave in flight, with throttling carried through each chunk."""
    ses = outcomes.normalize_ses_responses(ses_responses)
    return outcomes.propagate_throttle(ses.unionByName(_resend_results(rows, resend_responses)))


def wave_outcomes(
    spark: SparkSession, rows: DataFrame, ses_responses: DataFrame, resend_responses: DataFrame, run: str
) -> DataFrame:
    """Outcomes of the wave in flight, written under ``run``."""
    # Written once, the placed wave feeds both the Resend join and the
    # classification without being recomputed.
    rows = materialize(spark, rows, f"{run}/wave")
    results = send_results(rows, ses_responses, resend_responses)
    return materialize(spark, outcomes.classify_outcomes(rows, results, params.MAX_ATTEMPTS), f"{run}/outcomes")


def _stored_wave(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    recipients, campaigns, suppression = _tables(spark, root, "recipients", "campaigns", "suppression")
    return recipients, campaigns, in_flight(recipients, campaigns, suppression)


def _outcomes(spark: SparkSession, root: str, run: str | None = None):
    recipients, campaigns, rows = _stored_wave(spark, root)
    responses = _tables(spark, root, "ses_responses", "resend_responses")
    oc = wave_outcomes(spark, rows, *responses, run or new_run_dir(spark, "classify_outcomes"))
    return recipients, campaigns, oc


def normalize_ses_responses(spark: SparkSession, root: str) -> DataFrame:
    """Per-message SES responses as send results, with whole-batch throttling."""
    return outcomes.normalize_ses_responses(read_table(spark, root, "ses_responses"))


def normalize_resend_responses(spark: SparkSession, root: str) -> DataFrame:
    """Per-batch Resend responses as per-message send results."""
    _, _, rows = _stored_wave(spark, root)
    return _resend_results(rows, read_table(spark, root, "resend_responses"))


def propagate_throttle(spark: SparkSession, root: str) -> DataFrame:
    """Send results with throttling carried to every later batch of the chunk."""
    _, _, rows = _stored_wave(spark, root)
    return send_results(rows, *_tables(spark, root, "ses_responses", "resend_responses"))


def classify_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """One of seven outcomes for every wave row that has one."""
    return _outcomes(spark, root)[2]


def apply_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Next state of the rows the outcomes change; writes the next recipients table."""
    run = new_run_dir(spark, "apply_outcomes")
    recipients, _, oc = _outcomes(spark, root, run)
    nxt, _ = outcomes.apply_outcomes(recipients, oc, params.AS_OF)
    state = materialize(spark, nxt, f"{run}/recipients", sort_by=RECIPIENT_ORDER)
    return state.join(oc.select(F.col("recipient_id").alias("id")), "id", "left_semi").filter(
        F.col("updated_at") == F.lit(params.AS_OF)
    ).select("id", "send_status", "attempts", "last_error", "provider_message_id", "claimed_at", "updated_at")


def failure_events(spark: SparkSession, root: str) -> DataFrame:
    """Fail events of the wave's invalid, permanent and exhausted outcomes; appended with fresh ids."""
    run = new_run_dir(spark, "failure_events")
    _, _, oc = _outcomes(spark, root, run)
    events = outcomes.failure_events(oc, params.AS_OF)
    written = materialize(spark, events, f"{run}/fail_events")
    audit = read_table(spark, root, "audit_events")
    write_table(
        outcomes.with_fresh_ids(written, audit).select(*audit.columns),
        f"{run}/audit_events_appended",
    )
    return written.select("recipient_id", "campaign_id", "type", "provider_event_id", "reason", "created_at")


def send_counter_deltas(spark: SparkSession, root: str) -> DataFrame:
    """Live counter increments of the wave per campaign."""
    return outcomes.send_counter_deltas(_outcomes(spark, root)[2])


def retry_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Id ranges going round again after the wave and after reaping stale claims."""
    recipients, _, oc = _outcomes(spark, root)
    _, reaped = lifecycle.reap_stale_claims(recipients, params.AS_OF, params.CLAIM_TIMEOUT_S, params.MAX_ATTEMPTS)
    return outcomes.retry_ranges(oc, reaped)


def send_wave_record(spark: SparkSession, root: str) -> DataFrame:
    """Record the wave in flight: outcomes and next state, with every side table.

    Writes the next recipients table, the fail events appended with fresh
    ids, per-campaign counter deltas, retry ranges, and the next campaigns
    table with finished campaigns marked send_complete.
    """
    run = new_run_dir(spark, "send_wave_record")
    recipients, campaigns, oc = _outcomes(spark, root, run)
    nxt, changed = outcomes.apply_outcomes(recipients, oc, params.AS_OF)
    state = materialize(spark, nxt, f"{run}/recipients", sort_by=RECIPIENT_ORDER)
    audit = read_table(spark, root, "audit_events")
    fails = outcomes.failure_events(oc, params.AS_OF)
    write_table(outcomes.with_fresh_ids(fails, audit).select(*audit.columns), f"{run}/audit_events_appended")
    write_table(outcomes.send_counter_deltas(oc), f"{run}/counter_deltas")
    _, reaped = lifecycle.reap_stale_claims(recipients, params.AS_OF, params.CLAIM_TIMEOUT_S, params.MAX_ATTEMPTS)
    write_table(outcomes.retry_ranges(oc, reaped), f"{run}/retry_ranges")
    done = lifecycle.detect_completion(campaigns, state, params.AS_OF)
    write_table(lifecycle.set_campaign_status(campaigns, done), f"{run}/campaigns")
    return (
        state.join(oc.select(F.col("recipient_id").alias("id"), "outcome", "attempt"), "id")
        .filter(F.col("updated_at") == F.lit(params.AS_OF))
        .select("id", "campaign_id", "outcome", "send_status", "attempts", "last_error", "provider_message_id", "claimed_at")
    )
