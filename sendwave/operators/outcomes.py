"""Provider responses to send results, outcomes and the next recipient state.

Batch-level rules (whole-batch throttling, throttle propagation within a
chunk) are windows over a batch or a chunk, both bounded in size.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sendwave import params
from sendwave.functions.address import VALID_EMAIL_DUCKDB
from sendwave.operators.wave import NEXT_STATE_COLUMNS

BATCH_KEY = ["campaign_id", "chunk", "batch"]

# SES error names that mean the account is being throttled.
SES_THROTTLE_ERRORS = ("ThrottlingException", "TooManyRequestsException")
# SES error names that are never worth retrying.
SES_PERMANENT_ERRORS = ("MessageRejected", "MailFromDomainNotVerifiedException", "AccountSuspendedException")


def normalize_ses_responses(ses_responses: DataFrame) -> DataFrame:
    """Per-message SES responses to send results.

    Exact repeats count once. A batch with no success and any throttle error
    is throttled whole. Otherwise a success is 'sent' (message id, or
    'ses-{key}' when missing), a permanent error name 'failed' and permanent,
    anything else 'failed' and transient with the error name, or
    'UnknownError' when it is missing.
    """
    rows = ses_responses.distinct()
    w = Window.partitionBy(*BATCH_KEY)
    any_ok = F.max(F.col("ok").cast("int")).over(w) == 1
    any_throttle = F.max(F.coalesce(F.col("error_name").isin(*SES_THROTTLE_ERRORS), F.lit(False)).cast("int")).over(w) == 1
    whole = ~any_ok & any_throttle
    status = F.when(whole, "throttled").when(F.col("ok"), "sent").otherwise("failed")
    permanent = ~whole & ~F.col("ok") & F.coalesce(F.col("error_name").isin(*SES_PERMANENT_ERRORS), F.lit(False))
    return rows.select(
        "campaign_id",
        "chunk",
        "batch",
        "recipient_id",
        "attempt",
        status.alias("status"),
        permanent.alias("permanent"),
        F.when(~whole & F.col("ok"), F.coalesce(F.col("message_id"), F.concat(F.lit("ses-"), F.col("idempotency_key")))).alias(
            "provider_message_id"
        ),
        F.when(~whole & ~F.col("ok"), F.coalesce(F.col("error_name"), F.lit("UnknownError"))).alias("error"),
    )


def normalize_resend_responses(wave: DataFrame, resend_responses: DataFrame) -> DataFrame:
    """Per-batch Resend responses to per-message send results by position.

    ``wave`` holds the batched sendable rows (batch key, pos, recipient_id,
    attempt, idempotency_key) of Resend campaigns. An error name containing
    'rate_limit' or '429' throttles the batch; any other failure fails every
    message transiently ('resend batch error' when the name is empty);
    success takes ``ids[pos]``, or 'resend-{key}' when the list is short.
    """
    resp = resend_responses.dropDuplicates(BATCH_KEY)
    joined = wave.join(resp, BATCH_KEY)
    name = F.col("error_name")
    throttled = F.coalesce(name.contains("rate_limit") | name.contains("429"), F.lit(False))
    status = F.when(throttled, "throttled").when(~F.col("ok"), "failed").otherwise("sent")
    msg_id = F.coalesce(F.try_element_at(F.col("ids"), F.col("pos") + 1), F.concat(F.lit("resend-"), F.col("idempotency_key")))
    return joined.select(
        "campaign_id",
        "chunk",
        "batch",
        "recipient_id",
        "attempt",
        status.alias("status"),
        F.lit(False).alias("permanent"),
        F.when(~throttled & F.col("ok"), msg_id).alias("provider_message_id"),
        F.when(~throttled & ~F.col("ok"), F.when((name.isNull()) | (name == ""), "resend batch error").otherwise(name)).alias("error"),
    )


def propagate_throttle(results: DataFrame) -> DataFrame:
    """Within each chunk, the first throttled batch and all later ones are throttled.

    Earlier batches keep their results. The window spans one chunk.
    """
    w = Window.partitionBy("campaign_id", "chunk")
    b0 = F.min(F.when(F.col("status") == "throttled", F.col("batch"))).over(w)
    hit = F.coalesce(F.col("batch") >= b0, F.lit(False))
    return results.select(
        "campaign_id",
        "chunk",
        "batch",
        "recipient_id",
        "attempt",
        F.when(hit, "throttled").otherwise(F.col("status")).alias("status"),
        F.when(hit, F.lit(False)).otherwise(F.col("permanent")).alias("permanent"),
        F.when(hit, F.lit(None).cast("string")).otherwise(F.col("provider_message_id")).alias("provider_message_id"),
        F.when(hit, F.lit(None).cast("string")).otherwise(F.col("error")).alias("error"),
    )


def classify_outcomes(
    wave: DataFrame, results: DataFrame, max_attempts: int = params.MAX_ATTEMPTS
) -> DataFrame:
    """Give each wave row one of seven outcomes.

    ``wave`` has recipient_id, campaign_id, chunk, attempt, verdict;
    ``results`` the send results matched on (recipient_id, attempt).
    invalid and suppressed come from the verdict; a sendable row with a result
    is sent, throttled, permanent, or (transient) exhausted once
    ``attempt >= max_attempts``, else retry. Sendable rows without a result
    get no outcome.
    """
    # Conflicting results for one message keep the strongest: a success, then
    # a permanent failure, a transient one, a throttle.
    prio = (
        F.when(F.col("status") == "sent", 0)
        .when((F.col("status") == "failed") & F.col("permanent"), 1)
        .when(F.col("status") == "failed", 2)
        .otherwise(3)
    )
    r = (
        results.groupBy("recipient_id", "attempt")
        .agg(F.min(F.struct(prio.alias("p"), "status", "permanent", "provider_message_id", "error")).alias("_r"))
        .select(
            "recipient_id",
            "attempt",
            F.col("_r.status").alias("_status"),
            F.col("_r.permanent").alias("_permanent"),
            F.col("_r.provider_message_id").alias("_pmid"),
            F.col("_r.error").alias("_error"),
        )
    )
    joined = wave.select("recipient_id", "campaign_id", "chunk", "attempt", "verdict").join(
        r, ["recipient_id", "attempt"], "left"
    )
    outcome = (
        F.when(F.col("verdict") == "invalid", "invalid")
        .when(F.col("verdict") == "suppressed", "suppressed")
        .when(F.col("_status") == "sent", "sent")
        .when(F.col("_status") == "throttled", "throttled")
        .when((F.col("_status") == "failed") & F.col("_permanent"), "permanent")
        .when((F.col("_status") == "failed") & (F.col("attempt") >= max_attempts), "exhausted")
        .when(F.col("_status") == "failed", "retry")
    )
    error = (
        F.when(F.col("_status") == "failed", F.coalesce(F.col("_error"), F.when(F.col("_permanent"), "permanent_failure").otherwise("transient")))
    )
    return (
        joined.withColumn("outcome", outcome)
        .filter(F.col("outcome").isNotNull())
        .select(
            "recipient_id",
            "campaign_id",
            "chunk",
            "attempt",
            "outcome",
            F.when(F.col("outcome") == "sent", F.col("_pmid")).alias("provider_message_id"),
            F.when(F.col("outcome").isin("permanent", "exhausted", "retry"), error).alias("error"),
        )
    )


def apply_outcomes(
    recipients: DataFrame, outcomes: DataFrame, as_of: datetime = params.AS_OF
) -> tuple[DataFrame, DataFrame]:
    """Merge outcomes into recipient state; return (next recipients, changed rows).

    An outcome applies only to a row still 'sending' with ``attempts`` equal
    to the outcome's attempt, so replaying a wave changes nothing. Every
    applied outcome clears the claim and stamps ``updated_at``.
    """
    o = outcomes.select(
        F.col("recipient_id").alias("id"),
        F.col("attempt").alias("_attempt"),
        F.col("outcome").alias("_outcome"),
        F.col("provider_message_id").alias("_pmid"),
    )
    joined = recipients.join(o, "id", "left")
    hit = F.coalesce(
        (F.col("send_status") == "sending") & (F.col("attempts") == F.col("_attempt")) & F.col("_outcome").isNotNull(),
        F.lit(False),
    )
    oc = F.col("_outcome")
    send_status = (
        F.when(oc.isin("invalid", "permanent", "exhausted"), "failed")
        .when(oc == "suppressed", "suppressed")
        .when(oc == "sent", "sent")
        .when(oc.isin("retry", "throttled"), "pending")
    )
    last_error = (
        F.when(oc == "invalid", F.lit("invalid_email"))
        .when(oc == "sent", F.lit(None).cast("string"))
        .when(oc == "permanent", F.lit("permanent_failure"))
        .when(oc == "exhausted", F.lit("retries_exhausted"))
        .otherwise(F.col("last_error"))
    )
    changes = {
        "send_status": F.when(hit, send_status).otherwise(F.col("send_status")),
        "attempts": F.when(hit & (oc == "throttled"), F.greatest(F.col("attempts") - 1, F.lit(0))).otherwise(F.col("attempts")),
        "last_error": F.when(hit, last_error).otherwise(F.col("last_error")),
        "provider_message_id": F.when(hit & (oc == "sent"), F.col("_pmid")).otherwise(F.col("provider_message_id")),
        "claimed_at": F.when(hit, F.lit(None).cast("timestamp")).otherwise(F.col("claimed_at")),
        "updated_at": F.when(hit, F.lit(as_of).cast("timestamp")).otherwise(F.col("updated_at")),
    }
    nxt = joined.select(*[changes.get(c, F.col(c)).alias(c) for c in NEXT_STATE_COLUMNS], hit.alias("_hit"), oc.alias("outcome"))
    changed = nxt.filter("_hit").drop("_hit")
    return nxt.drop("_hit", "outcome"), changed


def failure_events(outcomes: DataFrame, as_of: datetime = params.AS_OF) -> DataFrame:
    """One 'fail' audit event per invalid, permanent or exhausted outcome.

    The payload is {"reason": ...}: 'invalid_email', the provider's error
    text, or 'retries_exhausted'. provider_event_id is NULL, and NULL ids
    never collide.
    """
    reason = (
        F.when(F.col("outcome") == "invalid", "invalid_email")
        .when(F.col("outcome") == "permanent", F.col("error"))
        .when(F.col("outcome") == "exhausted", "retries_exhausted")
    )
    return (
        outcomes.filter(F.col("outcome").isin("invalid", "permanent", "exhausted"))
        .select(
            "recipient_id",
            "campaign_id",
            F.lit("fail").alias("type"),
            F.lit(None).cast("string").alias("provider_event_id"),
            reason.alias("reason"),
            F.lit(as_of).cast("timestamp").alias("created_at"),
        )
        .withColumn("payload", F.to_json(F.struct("reason")))
    )


def with_fresh_ids(events: DataFrame, audit_events: DataFrame) -> DataFrame:
    """Give new audit rows ids above every existing id, ready to append.

    Ids are unique but not consecutive: each partition numbers its own rows.
    """
    top = audit_events.agg(F.max("id")).first()[0] or 0
    return events.withColumn("id", F.lit(top + 1) + F.monotonically_increasing_id())


def send_counter_deltas(outcomes: DataFrame) -> DataFrame:
    """Live counter increments of one wave per campaign; throttling adds nothing."""
    oc = F.col("outcome")
    return outcomes.groupBy("campaign_id").agg(
        F.count_if(oc == "sent").cast("long").alias("sent"),
        F.count_if(oc == "suppressed").cast("long").alias("suppressed"),
        F.count_if(oc.isin("invalid", "permanent", "exhausted")).cast("long").alias("failed"),
        F.count_if(oc == "retry").cast("long").alias("retried"),
        F.count_if(oc == "exhausted").cast("long").alias("dlq"),
    )


def retry_ranges(outcomes: DataFrame, reaped: DataFrame | None = None) -> DataFrame:
    """Id ranges that go round again, with their delay.

    'retry' per (campaign, chunk) with retry or throttled outcomes: due after
    1500 ms if any was throttled, else 500 ms. 'reaped' per campaign with
    rows the reaper returned to pending, due at once.
    """
    again = (
        outcomes.filter(F.col("outcome").isin("retry", "throttled"))
        .groupBy("campaign_id", "chunk")
        .agg(
            F.min("recipient_id").alias("lo"),
            F.max("recipient_id").alias("hi"),
            F.max((F.col("outcome") == "throttled").cast("int")).alias("_t"),
        )
        .select(
            F.lit("retry").alias("kind"),
            "campaign_id",
            F.col("chunk").cast("long").alias("chunk"),
            "lo",
            "hi",
            F.when(F.col("_t") == 1, 1500).otherwise(500).cast("long").alias("delay_ms"),
        )
    )
    if reaped is None:
        return again
    back = (
        reaped.filter(F.col("send_status") == "pending")
        .groupBy("campaign_id")
        .agg(F.min("id").alias("lo"), F.max("id").alias("hi"))
        .select(
            F.lit("reaped").alias("kind"),
            "campaign_id",
            F.lit(None).cast("long").alias("chunk"),
            "lo",
            "hi",
            F.lit(0).cast("long").alias("delay_ms"),
        )
    )
    return again.unionByName(back)


# DuckDB statement of the wave in flight: 'sending' rows with verdict, chunk,
# batch and position. Building block of the statements below.
WAVE_IN_FLIGHT_SQL = f"""
WITH s AS (
  SELECT r.id AS recipient_id, r.campaign_id, r.attempts AS attempt, r.idempotency_key, c.provider,
         CASE WHEN NOT {VALID_EMAIL_DUCKDB.replace("email", "r.email")} THEN 'invalid'
              WHEN r.email IN (SELECT email FROM suppression) THEN 'suppressed' ELSE 'sendable' END AS verdict
  FROM recipients r LEFT JOIN campaigns c ON c.id = r.campaign_id
  WHERE r.send_status = 'sending'
), k AS (
  SELECT *, (recipient_id - min(recipient_id) OVER (PARTITION BY campaign_id)) // 500 AS chunk,
         CASE WHEN provider = 'ses' THEN 50 ELSE 100 END AS size
  FROM s
), n AS (
  SELECT *, row_number() OVER (PARTITION BY campaign_id, chunk, verdict ORDER BY recipient_id) - 1 AS n FROM k
)
SELECT recipient_id, campaign_id, attempt, idempotency_key, provider, verdict, CAST(chunk AS BIGINT) AS chunk,
       CASE WHEN verdict = 'sendable' THEN CAST(n // size AS INTEGER) END AS batch,
       CASE WHEN verdict = 'sendable' THEN CAST(n % size AS INTEGER) END AS pos
FROM n
"""

# DuckDB statement of SES send results.
NORMALIZE_SES_RESPONSES_SQL = """
WITH d AS (SELECT DISTINCT * FROM ses_responses),
b AS (
  SELECT *, bool_or(ok) OVER w AS any_ok,
         bool_or(coalesce(error_name IN ('ThrottlingException', 'TooManyRequestsException'), false)) OVER w AS any_thr
  FROM d WINDOW w AS (PARTITION BY campaign_id, chunk, batch)
)
SELECT campaign_id, chunk, batch, recipient_id, attempt,
       CASE WHEN NOT any_ok AND any_thr THEN 'throttled' WHEN ok THEN 'sent' ELSE 'failed' END AS status,
       NOT (NOT any_ok AND any_thr) AND NOT ok
         AND coalesce(error_name IN ('MessageRejected', 'MailFromDomainNotVerifiedException', 'AccountSuspendedException'), false) AS permanent,
       CASE WHEN NOT (NOT any_ok AND any_thr) AND ok THEN coalesce(message_id, 'ses-' || idempotency_key) END AS provider_message_id,
       CASE WHEN NOT (NOT any_ok AND any_thr) AND NOT ok THEN coalesce(error_name, 'UnknownError') END AS error
FROM b
"""

# DuckDB statement of Resend send results by position.
NORMALIZE_RESEND_RESPONSES_SQL = f"""
WITH w AS (SELECT * FROM ({WAVE_IN_FLIGHT_SQL}) WHERE verdict = 'sendable' AND provider = 'resend'),
r AS (SELECT DISTINCT ON (campaign_id, chunk, batch) * FROM resend_responses),
j AS (
  SELECT w.*, r.ok, r.ids, r.error_name,
         coalesce(contains(r.error_name, 'rate_limit') OR contains(r.error_name, '429'), false) AS thr
  FROM w JOIN r ON r.campaign_id = w.campaign_id AND r.chunk = w.chunk AND r.batch = w.batch
)
SELECT campaign_id, chunk, batch, recipient_id, attempt,
       CASE WHEN thr THEN 'throttled' WHEN NOT ok THEN 'failed' ELSE 'sent' END AS status,
       false AS permanent,
       CASE WHEN NOT thr AND ok THEN coalesce(ids[pos + 1], 'resend-' || idempotency_key) END AS provider_message_id,
       CASE WHEN NOT thr AND NOT ok THEN CASE WHEN coalesce(error_name, '') = '' THEN 'resend batch error' ELSE error_name END END AS error
FROM j
"""

# DuckDB statement of send results with throttling carried through each chunk.
PROPAGATE_THROTTLE_SQL = f"""
WITH u AS (SELECT * FROM ({NORMALIZE_SES_RESPONSES_SQL}) UNION ALL SELECT * FROM ({NORMALIZE_RESEND_RESPONSES_SQL})),
m AS (SELECT *, min(CASE WHEN status = 'throttled' THEN batch END) OVER (PARTITION BY campaign_id, chunk) AS b0 FROM u)
SELECT campaign_id, chunk, batch, recipient_id, attempt,
       CASE WHEN batch >= b0 THEN 'throttled' ELSE status END AS status,
       CASE WHEN batch >= b0 THEN false ELSE permanent END AS permanent,
       CASE WHEN batch >= b0 THEN NULL ELSE provider_message_id END AS provider_message_id,
       CASE WHEN batch >= b0 THEN NULL ELSE error END AS error
FROM m
"""

# DuckDB statement of the seven outcomes of the wave in flight.
CLASSIFY_OUTCOMES_SQL = f"""
WITH r AS (
  SELECT recipient_id, attempt,
         arg_min(status, (CASE WHEN status = 'sent' THEN 0 WHEN status = 'failed' AND permanent THEN 1
                               WHEN status = 'failed' THEN 2 ELSE 3 END, status, permanent, provider_message_id, error)) AS status,
         arg_min(permanent, (CASE WHEN status = 'sent' THEN 0 WHEN status = 'failed' AND permanent THEN 1
                                  WHEN status = 'failed' THEN 2 ELSE 3 END, status, permanent, provider_message_id, error)) AS permanent,
         arg_min(provider_message_id, (CASE WHEN status = 'sent' THEN 0 WHEN status = 'failed' AND permanent THEN 1
                                  WHEN status = 'failed' THEN 2 ELSE 3 END, status, permanent, provider_message_id, error)) AS pmid,
         arg_min(error, (CASE WHEN status = 'sent' THEN 0 WHEN status = 'failed' AND permanent THEN 1
                                  WHEN status = 'failed' THEN 2 ELSE 3 END, status, permanent, provider_message_id, error)) AS error
  FROM ({PROPAGATE_THROTTLE_SQL}) GROUP BY recipient_id, attempt
), j AS (
  SELECT w.recipient_id, w.campaign_id, w.chunk, w.attempt, w.verdict, r.status, r.permanent, r.pmid, r.error
  FROM ({WAVE_IN_FLIGHT_SQL}) w LEFT JOIN r ON r.recipient_id = w.recipient_id AND r.attempt = w.attempt
), o AS (
  SELECT *, CASE WHEN verdict = 'invalid' THEN 'invalid' WHEN verdict = 'suppressed' THEN 'suppressed'
                 WHEN status = 'sent' THEN 'sent' WHEN status = 'throttled' THEN 'throttled'
                 WHEN status = 'failed' AND permanent THEN 'permanent'
                 WHEN status = 'failed' AND attempt >= 3 THEN 'exhausted'
                 WHEN status = 'failed' THEN 'retry' END AS outcome
  FROM j
)
SELECT recipient_id, campaign_id, chunk, attempt, outcome,
       CASE WHEN outcome = 'sent' THEN pmid END AS provider_message_id,
       CASE WHEN outcome IN ('permanent', 'exhausted', 'retry')
            THEN coalesce(error, CASE WHEN permanent THEN 'permanent_failure' ELSE 'transient' END) END AS error
FROM o WHERE outcome IS NOT NULL
"""

# DuckDB statement of the rows the outcomes change, at the default as_of.
APPLY_OUTCOMES_SQL = f"""
SELECT x.id,
       CASE WHEN o.outcome IN ('invalid', 'permanent', 'exhausted') THEN 'failed'
            WHEN o.outcome = 'suppressed' THEN 'suppressed' WHEN o.outcome = 'sent' THEN 'sent' ELSE 'pending' END AS send_status,
       CASE WHEN o.outcome = 'throttled' THEN greatest(x.attempts - 1, 0) ELSE x.attempts END AS attempts,
       CASE o.outcome WHEN 'invalid' THEN 'invalid_email' WHEN 'sent' THEN NULL WHEN 'permanent' THEN 'permanent_failure'
                      WHEN 'exhausted' THEN 'retries_exhausted' ELSE x.last_error END AS last_error,
       CASE WHEN o.outcome = 'sent' THEN o.provider_message_id ELSE x.provider_message_id END AS provider_message_id,
       CAST(NULL AS TIMESTAMPTZ) AS claimed_at, TIMESTAMPTZ '2026-03-30 00:00:00+00' AS updated_at
FROM recipients x JOIN ({CLASSIFY_OUTCOMES_SQL}) o ON o.recipient_id = x.id AND o.attempt = x.attempts
WHERE x.send_status = 'sending'
"""

# DuckDB statement of the wave's fail events.
FAILURE_EVENTS_SQL = f"""
SELECT recipient_id, campaign_id, 'fail' AS type, CAST(NULL AS VARCHAR) AS provider_event_id,
       CASE outcome WHEN 'invalid' THEN 'invalid_email' WHEN 'permanent' THEN error ELSE 'retries_exhausted' END AS reason,
       TIMESTAMPTZ '2026-03-30 00:00:00+00' AS created_at
FROM ({CLASSIFY_OUTCOMES_SQL}) WHERE outcome IN ('invalid', 'permanent', 'exhausted')
"""

# DuckDB statement of the wave's live counter increments.
SEND_COUNTER_DELTAS_SQL = f"""
SELECT campaign_id,
       CAST(count(*) FILTER (WHERE outcome = 'sent') AS BIGINT) AS sent,
       CAST(count(*) FILTER (WHERE outcome = 'suppressed') AS BIGINT) AS suppressed,
       CAST(count(*) FILTER (WHERE outcome IN ('invalid', 'permanent', 'exhausted')) AS BIGINT) AS failed,
       CAST(count(*) FILTER (WHERE outcome = 'retry') AS BIGINT) AS retried,
       CAST(count(*) FILTER (WHERE outcome = 'exhausted') AS BIGINT) AS dlq
FROM ({CLASSIFY_OUTCOMES_SQL}) GROUP BY campaign_id
"""

# DuckDB statement of the ranges going round again after the wave and reaping.
RETRY_RANGES_SQL = f"""
SELECT 'retry' AS kind, campaign_id, chunk, min(recipient_id) AS lo, max(recipient_id) AS hi,
       CAST(CASE WHEN bool_or(outcome = 'throttled') THEN 1500 ELSE 500 END AS BIGINT) AS delay_ms
FROM ({CLASSIFY_OUTCOMES_SQL}) WHERE outcome IN ('retry', 'throttled') GROUP BY campaign_id, chunk
UNION ALL
SELECT 'reaped', campaign_id, CAST(NULL AS BIGINT), min(id), max(id), CAST(0 AS BIGINT)
FROM recipients
WHERE send_status = 'sending' AND claimed_at IS NOT NULL AND attempts < 3
  AND claimed_at < TIMESTAMPTZ '2026-03-30 00:00:00+00' - INTERVAL 120 SECOND
GROUP BY campaign_id
"""

# DuckDB statement of the recorded wave: outcome and new state per changed row.
SEND_WAVE_RECORD_SQL = f"""
SELECT a.id, o.campaign_id, o.outcome, a.send_status, a.attempts, a.last_error, a.provider_message_id, a.claimed_at
FROM ({APPLY_OUTCOMES_SQL}) a JOIN ({CLASSIFY_OUTCOMES_SQL}) o ON o.recipient_id = a.id
"""
