"""Provider feedback: parse webhooks, resolve, de-duplicate, apply delivery
state, count, suppress; and one-click unsubscribes.

Bodies are parsed once into a VARIANT and read with typed path lookups, so
the difference between a JSON string and an embedded object (SES envelopes)
is visible without a Python parser. Every step is a join or an aggregation
keyed by message id, event id, recipient or address; none of them collects a
campaign into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sendwave.functions.address import decode_token
from sendwave.functions.status import delivery_rank, event_rank, rank_status
from sendwave.functions.text import is_json_string, parse_json
from sendwave.sources.tables import spread

FEEDBACK_COLUMNS = ["seq", "provider_message_id", "type", "provider_event_id", "received_at"]

# Lower-cased SES event kinds and the feedback type they give.
SES_KINDS = {"delivery": "delivered", "bounce": "bounce", "complaint": "complaint"}
# Resend event types (case-sensitive) and the feedback type they give.
RESEND_TYPES = {"email.delivered": "delivered", "email.bounced": "bounce", "email.complained": "complaint"}


def _map(col: Column, mapping: dict[str, str]) -> Column:
    out = F.lit(None).cast("string")
    for k, v in mapping.items():
        out = F.when(col == k, v).otherwise(out)
    return out


def _string_at(v: Column, path: str) -> tuple[Column, Column]:
    """(is a JSON string, its value) at ``path`` of a variant."""
    x = F.try_variant_get(v, path, "variant")
    return is_json_string(x), F.try_variant_get(x, "$", "string")


def parse_webhooks(raw_webhooks: DataFrame) -> DataFrame:
    """Parse every webhook body; feedback rows have a NULL ``cause``.

    Columns: seq, provider, provider_message_id, type, provider_event_id,
    received_at, sent_at (the provider's send time, when readable) and cause,
    the first of: 'provider' (neither ses nor resend), 'not_json' (not a JSON
    object), 'bad_message' (SES Message string that is not JSON), 'handshake'
    (SES subscription confirmation), 'no_id' (missing or empty message id),
    'other_kind' (unmapped kind or type).
    """
    ses = F.col("provider") == "ses"
    resend = F.col("provider") == "resend"
    body = parse_json(F.col("body"))
    staged = spread(raw_webhooks).select(
        "seq", "provider", "received_at", F.col("body").alias("_body"), body.alias("_v")
    )
    v = F.col("_v")

    # SES: a Message member holding a JSON string is the real event.
    msg_is_str, msg_text = _string_at(v, "$.Message")
    parsed_msg = parse_json(msg_text)
    staged = staged.withColumn("_msg_is_str", msg_is_str).withColumn("_parsed", parsed_msg)
    msg = F.when(F.col("_msg_is_str"), F.col("_parsed")).otherwise(v)
    handshake = F.coalesce(F.try_variant_get(v, "$.Type", "string") == "SubscriptionConfirmation", F.lit(False))
    et_is_str, et = _string_at(msg, "$.eventType")
    kind = F.when(et_is_str & (et != ""), et).otherwise(F.try_variant_get(msg, "$.notificationType", "string"))
    ses_id = F.try_variant_get(msg, "$.mail.messageId", "string")
    ses_type = _map(F.lower(kind), SES_KINDS)
    ses_sent = F.try_variant_get(msg, "$.mail.timestamp", "string")

    # Resend: flat events keyed by data.email_id.
    rid_is_str, rid = _string_at(v, "$.data.email_id")
    resend_type = _map(F.try_variant_get(v, "$.type", "string"), RESEND_TYPES)
    created = F.coalesce(F.try_variant_get(v, "$.created_at", "string"), F.lit(""))
    resend_sent = F.try_variant_get(v, "$.data.created_at", "string")

    msg_id = F.when(ses, ses_id).when(resend, F.when(rid_is_str, rid))
    ftype = F.when(ses, ses_type).when(resend, resend_type)
    staged = staged.select(
        "seq",
        "provider",
        "received_at",
        # A body that parses is an object exactly when it opens with '{'; this
        # avoids deriving the schema of every body.
        (v.isNotNull() & F.col("_body").rlike(r"\A[ \t\n\r]*\{")).alias("_obj"),
        (F.col("_msg_is_str") & F.col("_parsed").isNull()).alias("_bad_msg"),
        handshake.alias("_handshake"),
        msg_id.alias("provider_message_id"),
        ftype.alias("type"),
        F.when(resend, created).alias("_created"),
        F.when(ses, ses_sent).otherwise(resend_sent).alias("_sent_text"),
    )
    cause = (
        F.when(~(ses | resend), "provider")
        .when(~F.col("_obj"), "not_json")
        .when(ses & F.col("_bad_msg"), "bad_message")
        .when(ses & F.col("_handshake"), "handshake")
        .when(F.coalesce(F.col("provider_message_id"), F.lit("")) == "", "no_id")
        .when(F.col("type").isNull(), "other_kind")
    )
    event_id = F.when(
        ses, F.concat_ws(":", F.col("provider_message_id"), F.col("type"))
    ).otherwise(F.concat_ws(":", F.col("provider_message_id"), F.col("type"), F.col("_created")))
    # The one-row inline is a barrier: filters on these columns stay above it
    # instead of being rewritten into the parse expressions, which would
    # parse every body once per use.
    return staged.select(
        F.inline(
            F.array(
                F.struct(
                    "seq",
                    "provider",
                    "provider_message_id",
                    "type",
                    event_id.alias("provider_event_id"),
                    "received_at",
                    F.try_to_timestamp(F.col("_sent_text")).alias("sent_at"),
                    cause.alias("cause"),
                )
            )
        )
    )


def parse_ses_feedback(raw_webhooks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """SES bodies to (feedback rows, rejected rows); replays included."""
    parsed = parse_webhooks(raw_webhooks.filter(F.col("provider") == "ses"))
    return (
        parsed.filter(F.col("cause").isNull()).select(*FEEDBACK_COLUMNS),
        parsed.filter(F.col("cause").isin("not_json", "bad_message")).select("seq", "provider", "cause"),
    )


def parse_resend_feedback(raw_webhooks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Resend bodies to (feedback rows, rejected rows); replays included."""
    parsed = parse_webhooks(raw_webhooks.filter(F.col("provider") == "resend"))
    return (
        parsed.filter(F.col("cause").isNull()).select(*FEEDBACK_COLUMNS),
        parsed.filter(F.col("cause") == "not_json").select("seq", "provider", "cause"),
    )


def feedback_rows(parsed: DataFrame) -> DataFrame:
    """Feedback rows of :func:`parse_webhooks` output, with provider and send time."""
    return parsed.filter(F.col("cause").isNull()).drop("cause")


def webhook_rejects(parsed: DataFrame) -> DataFrame:
    """Every body that yields no feedback, with its cause."""
    return parsed.filter(F.col("cause").isNotNull()).select("seq", "provider", "cause")


def match_feedback(feedback: DataFrame, recipients: DataFrame) -> DataFrame:
    """Feedback rows with ``_r``, the owning recipient (id, campaign_id, email) or NULL.

    When several recipients carry the id, the lowest recipient id wins. Only
    recipients whose message id occurs in the feedback are aggregated.
    """
    ids = feedback.select("provider_message_id").distinct()
    owners = (
        recipients.filter(F.col("provider_message_id").isNotNull())
        .select("provider_message_id", "id", "campaign_id", "email")
        .join(ids, "provider_message_id", "left_semi")
        .groupBy("provider_message_id")
        .agg(F.min(F.struct("id", "campaign_id", "email")).alias("_r"))
    )
    return feedback.join(owners, "provider_message_id", "left")


def split_matched(joined: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(resolved, orphans) of :func:`match_feedback` output."""
    feedback_cols = [c for c in joined.columns if c != "_r"]
    resolved = joined.filter(F.col("_r").isNotNull()).select(
        *[c for c in feedback_cols if c != "provider_message_id"],
        "provider_message_id",
        F.col("_r.id").alias("recipient_id"),
        F.col("_r.campaign_id").alias("campaign_id"),
        F.col("_r.email").alias("email"),
    )
    return resolved, joined.filter(F.col("_r").isNull()).drop("_r")


def resolve_feedback(feedback: DataFrame, recipients: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Attach recipient id, campaign and address by provider message id.

    Returns (resolved, orphans); see :func:`match_feedback`.
    """
    joined = match_feedback(feedback, recipients)
    resolved = joined.filter(F.col("_r").isNotNull()).select(
        *[c for c in feedback.columns if c != "provider_message_id"],
        "provider_message_id",
        F.col("_r.id").alias("recipient_id"),
        F.col("_r.campaign_id").alias("campaign_id"),
        F.col("_r.email").alias("email"),
    )
    orphans = joined.filter(F.col("_r").isNull()).drop("_r")
    return resolved, orphans


def append_feedback_events(audit_events: DataFrame, resolved: DataFrame) -> DataFrame:
    """New feedback events: the lowest-seq row per provider event id, not yet logged.

    Audit rows with a NULL event id never count as duplicates. Columns:
    provider_event_id, seq, campaign_id, recipient_id, type, email,
    created_at (the receipt time) and payload ({"email": ...}).
    """
    first = resolved.groupBy("provider_event_id").agg(
        F.min(F.struct("seq", "campaign_id", "recipient_id", "type", "email", "received_at")).alias("_e")
    )
    logged = audit_events.filter(F.col("provider_event_id").isNotNull()).select("provider_event_id")
    return first.join(logged, "provider_event_id", "left_anti").select(
        "provider_event_id",
        F.col("_e.seq").alias("seq"),
        F.col("_e.campaign_id").alias("campaign_id"),
        F.col("_e.recipient_id").alias("recipient_id"),
        F.col("_e.type").alias("type"),
        F.col("_e.email").alias("email"),
        F.col("_e.received_at").alias("created_at"),
        F.to_json(F.struct(F.col("_e.email").alias("email"))).alias("payload"),
    )


def as_audit_rows(new_events: DataFrame) -> DataFrame:
    """New events in the audit_events layout, without ids."""
    return new_events.select("campaign_id", "recipient_id", "type", "provider_event_id", "payload", "created_at")


def apply_delivery_feedback(recipients: DataFrame, new_events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Raise delivery status to the highest of the current one and the new events.

    Returns (next recipients, changes) where changes has one row per
    recipient with new events: recipient_id, campaign_id, old_status,
    new_status. Send status is never touched; event order does not matter.
    """
    top = new_events.groupBy("recipient_id").agg(F.max(event_rank(F.col("type"))).alias("_r"))
    joined = recipients.join(top, recipients["id"] == top["recipient_id"], "left")
    new_rank = F.greatest(delivery_rank(F.col("delivery_status")), F.col("_r"))
    nxt = joined.withColumn(
        "delivery_status",
        F.when(F.col("_r").isNotNull(), rank_status(new_rank)).otherwise(F.col("delivery_status")),
    )
    changes = (
        recipients.select(F.col("id").alias("recipient_id"), "campaign_id", F.col("delivery_status").alias("old_status"))
        .join(top, "recipient_id")
        .select(
            "recipient_id",
            "campaign_id",
            "old_status",
            rank_status(F.greatest(delivery_rank(F.col("old_status")), F.col("_r"))).alias("new_status"),
        )
    )
    return nxt.drop("recipient_id", "_r"), changes


def feedback_counter_deltas(new_events: DataFrame, recipients: DataFrame) -> DataFrame:
    """Live counter increments of new feedback per campaign, as the live path counts.

    Per recipient in seq order, the prior status is the highest of the stored
    status and earlier new events: delivered counts only from unknown, a
    bounce unless already complained, a complaint always.
    """
    # Only the recipients the events touch are read into the join; the small
    # id set is what gets broadcast, not the recipients table.
    touched = new_events.select("recipient_id").distinct()
    stored = recipients.select(F.col("id").alias("recipient_id"), F.col("delivery_status").alias("_stored")).join(
        touched, "recipient_id", "left_semi"
    )
    ev = new_events.join(stored, "recipient_id", "left")
    w = Window.partitionBy("recipient_id").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    prior = F.greatest(
        F.coalesce(delivery_rank(F.col("_stored")), F.lit(-1)),
        F.coalesce(F.max(event_rank(F.col("type"))).over(w), F.lit(-1)),
    )
    staged = ev.withColumn("_prior", prior)
    t = F.col("type")
    return staged.groupBy("campaign_id").agg(
        F.count_if((t == "delivered") & (F.col("_prior") == 0)).cast("long").alias("delivered"),
        F.count_if((t == "bounce") & (F.col("_prior") != 3)).cast("long").alias("bounced"),
        F.count_if(t == "complaint").cast("long").alias("complained"),
    )


def suppression_candidates(new_events: DataFrame) -> DataFrame:
    """Bounce and complaint events as (email, reason, created_at) candidates."""
    return new_events.filter(F.col("type").isin("bounce", "complaint")).select(
        "email", F.col("type").alias("reason"), "created_at"
    )


def update_suppression(suppression: DataFrame, *candidates: DataFrame) -> DataFrame:
    """New suppression rows: one per address not yet listed.

    Per address the earliest candidate wins, then the smallest reason.
    Addresses compare exactly.
    """
    cands = candidates[0]
    for c in candidates[1:]:
        cands = cands.unionByName(c)
    fresh = cands.filter(F.col("email").isNotNull()).join(
        suppression.select("email"), "email", "left_anti"
    )
    return (
        fresh.groupBy("email")
        .agg(F.min(F.struct("created_at", "reason")).alias("_w"))
        .select("email", F.col("_w.reason").alias("reason"), F.col("_w.created_at").alias("created_at"))
    )


def decode_unsubscribe_tokens(requests: DataFrame) -> DataFrame:
    """Decode each token into campaign and address (split at the first colon).

    Rejected rows (NULL, empty, malformed, no colon or an empty part) have
    ``accepted`` false and NULL parts. Tokens are unsigned, so anyone can
    forge one; the campaign is not checked.
    """
    text = decode_token(F.col("token"))
    staged = requests.withColumn("_t", text).withColumn("_p", F.instr(F.col("_t"), ":"))
    camp = F.substring(F.col("_t"), F.lit(1), F.col("_p") - 1)
    email = F.expr("substring(_t, _p + 1)")
    ok = F.coalesce((F.col("_p") > 1) & (F.length(F.col("_t")) > F.col("_p")), F.lit(False))
    return staged.select(
        "token",
        "received_at",
        ok.alias("accepted"),
        F.when(ok, camp).alias("campaign_id"),
        F.when(ok, email).alias("email"),
    )


def unsubscribe_candidates(decoded: DataFrame) -> DataFrame:
    return decoded.filter("accepted").select(
        "email", F.lit("unsubscribe").alias("reason"), F.col("received_at").alias("created_at")
    )


def delivery_state_from_log(audit_events: DataFrame, recipients: DataFrame) -> DataFrame:
    """Recipients whose stored delivery status differs from the one the log proves."""
    proven = (
        audit_events.filter(F.col("recipient_id").isNotNull() & F.col("type").isin("delivered", "bounce", "complaint"))
        .groupBy("recipient_id")
        .agg(F.max(event_rank(F.col("type"))).alias("_r"))
    )
    return (
        recipients.select(F.col("id").alias("recipient_id"), "campaign_id", F.col("delivery_status").alias("stored_status"))
        .join(proven, "recipient_id", "left")
        .withColumn("rebuilt_status", rank_status(F.coalesce(F.col("_r"), F.lit(0))))
        .filter(~F.col("stored_status").eqNullSafe(F.col("rebuilt_status")))
        .select("recipient_id", "campaign_id", "stored_status", "rebuilt_status")
    )


def feedback_orphans(orphans: DataFrame) -> DataFrame:
    """Unmatched feedback per provider and type: rows and distinct message ids."""
    return orphans.groupBy("provider", "type").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("provider_message_id").cast("long").alias("distinct_ids")
    )


def webhook_replays(feedback: DataFrame) -> DataFrame:
    """Event ids received more than once: copies, first seq, span in seconds."""
    return (
        feedback.groupBy("provider_event_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("seq").alias("first_seq"),
            ((F.unix_micros(F.max("received_at")) - F.unix_micros(F.min("received_at"))) / 1e6).alias("span_s"),
        )
        .filter(F.col("copies") >= 2)
    )


def webhook_latency_quantiles(feedback: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90, p99 of the delay from send to webhook receipt.

    Percentile sketches merge across partitions; with ``accuracy`` 10000 the
    rank error is at most 0.01% of the rows.
    """
    delay = (F.unix_micros(F.col("received_at")) - F.unix_micros(F.col("sent_at"))) / 1e6
    return (
        feedback.filter(F.col("sent_at").isNotNull())
        .withColumn("_d", delay)
        .groupBy("provider", "type")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.percentile_approx("_d", [0.5, 0.9, 0.99], accuracy).alias("_q"),
        )
        .select("provider", "type", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))
    )


# DuckDB statement of recipients whose stored delivery status the audit log contradicts.
DELIVERY_STATE_FROM_LOG_SQL = """
WITH p AS (
  SELECT recipient_id, max(CASE type WHEN 'delivered' THEN 1 WHEN 'bounce' THEN 2 WHEN 'complaint' THEN 3 END) AS r
  FROM audit_events WHERE recipient_id IS NOT NULL AND type IN ('delivered', 'bounce', 'complaint')
  GROUP BY recipient_id
)
SELECT x.id AS recipient_id, x.campaign_id, x.delivery_status AS stored_status,
       ['unknown', 'delivered', 'bounced', 'complained'][coalesce(p.r, 0) + 1] AS rebuilt_status
FROM recipients x LEFT JOIN p ON p.recipient_id = x.id
WHERE x.delivery_status IS DISTINCT FROM ['unknown', 'delivered', 'bounced', 'complained'][coalesce(p.r, 0) + 1]
"""


# DuckDB statement of the webhook parse: every raw row with its feedback
# fields or the cause it yields none. Building block of the statements below.
PARSED_WEBHOOKS_SQL = """
WITH b AS (
  SELECT seq, provider, received_at,
         CASE WHEN json_valid(body) AND regexp_matches(body, '^[ \\t\\n\\r]*[{]') THEN body END AS jbody
  FROM raw_webhooks
), m AS (
  SELECT *, jbody IS NOT NULL AS obj,
         CASE WHEN json_type(jbody, '$.Message') = 'VARCHAR' THEN json_extract_string(jbody, '$.Message') END AS msg_text
  FROM b
), s AS (
  SELECT *,
         msg_text IS NOT NULL AND NOT coalesce(json_valid(msg_text), false) AS bad_msg,
         CASE WHEN msg_text IS NULL THEN jbody WHEN json_valid(msg_text) THEN msg_text END AS msg
  FROM m
), f AS (
  SELECT seq, provider, received_at, obj, bad_msg,
         coalesce(json_extract_string(jbody, '$.Type') = 'SubscriptionConfirmation', false) AS handshake,
         CASE WHEN provider = 'ses' THEN json_extract_string(msg, '$.mail.messageId')
              WHEN provider = 'resend' AND json_type(jbody, '$.data.email_id') = 'VARCHAR'
                   THEN json_extract_string(jbody, '$.data.email_id') END AS provider_message_id,
         CASE WHEN provider = 'ses' THEN
                CASE lower(CASE WHEN json_type(msg, '$.eventType') = 'VARCHAR' AND json_extract_string(msg, '$.eventType') <> ''
                                THEN json_extract_string(msg, '$.eventType')
                                ELSE json_extract_string(msg, '$.notificationType') END)
                  WHEN 'delivery' THEN 'delivered' WHEN 'bounce' THEN 'bounce' WHEN 'complaint' THEN 'complaint' END
              WHEN provider = 'resend' THEN
                CASE json_extract_string(jbody, '$.type')
                  WHEN 'email.delivered' THEN 'delivered' WHEN 'email.bounced' THEN 'bounce'
                  WHEN 'email.complained' THEN 'complaint' END END AS type,
         CASE WHEN provider = 'resend' AND obj THEN coalesce(json_extract_string(jbody, '$.created_at'), '') END AS created
  FROM s
)
SELECT seq, provider, provider_message_id, type,
       CASE WHEN provider = 'ses' THEN provider_message_id || ':' || type
            ELSE provider_message_id || ':' || type || ':' || created END AS provider_event_id,
       received_at,
       CASE WHEN provider NOT IN ('ses', 'resend') THEN 'provider'
            WHEN NOT obj THEN 'not_json'
            WHEN provider = 'ses' AND bad_msg THEN 'bad_message'
            WHEN provider = 'ses' AND handshake THEN 'handshake'
            WHEN coalesce(provider_message_id, '') = '' THEN 'no_id'
            WHEN type IS NULL THEN 'other_kind' END AS cause
FROM f
"""

# DuckDB statement of the SES feedback rows.
PARSE_SES_FEEDBACK_SQL = f"""
SELECT seq, provider_message_id, type, provider_event_id, received_at
FROM ({PARSED_WEBHOOKS_SQL}) WHERE provider = 'ses' AND cause IS NULL
"""

# DuckDB statement of the Resend feedback rows.
PARSE_RESEND_FEEDBACK_SQL = f"""
SELECT seq, provider_message_id, type, provider_event_id, received_at
FROM ({PARSED_WEBHOOKS_SQL}) WHERE provider = 'resend' AND cause IS NULL
"""

# DuckDB statement of the bodies that yield no feedback.
WEBHOOK_REJECTS_SQL = f"""
SELECT seq, provider, cause FROM ({PARSED_WEBHOOKS_SQL}) WHERE cause IS NOT NULL
"""

# DuckDB statement of replayed event ids.
WEBHOOK_REPLAYS_SQL = f"""
SELECT provider_event_id, CAST(count(*) AS BIGINT) AS copies, min(seq) AS first_seq,
       (epoch_us(max(received_at)) - epoch_us(min(received_at))) / 1e6 AS span_s
FROM ({PARSED_WEBHOOKS_SQL}) WHERE cause IS NULL
GROUP BY provider_event_id HAVING count(*) >= 2
"""

_OWNERS_SQL = """
SELECT provider_message_id, min(id) AS rid FROM recipients WHERE provider_message_id IS NOT NULL GROUP BY provider_message_id
"""

# DuckDB statement of feedback resolved to its recipient.
RESOLVE_FEEDBACK_SQL = f"""
SELECT f.seq, r.id AS recipient_id, r.campaign_id, r.email, f.type, f.provider_event_id, f.received_at
FROM ({PARSED_WEBHOOKS_SQL}) f
JOIN ({_OWNERS_SQL}) o ON o.provider_message_id = f.provider_message_id
JOIN recipients r ON r.id = o.rid
WHERE f.cause IS NULL
"""

# DuckDB statement of orphan feedback per provider and type.
FEEDBACK_ORPHANS_SQL = f"""
SELECT f.provider, f.type, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT f.provider_message_id) AS BIGINT) AS distinct_ids
FROM ({PARSED_WEBHOOKS_SQL}) f
WHERE f.cause IS NULL AND f.provider_message_id NOT IN (SELECT provider_message_id FROM recipients WHERE provider_message_id IS NOT NULL)
GROUP BY 1, 2
"""

# DuckDB statement of the new feedback events.
APPEND_FEEDBACK_EVENTS_SQL = f"""
SELECT provider_event_id, min(seq) AS seq, arg_min(campaign_id, seq) AS campaign_id,
       arg_min(recipient_id, seq) AS recipient_id, arg_min(type, seq) AS type, arg_min(email, seq) AS email,
       arg_min(received_at, seq) AS created_at
FROM ({RESOLVE_FEEDBACK_SQL})
WHERE provider_event_id NOT IN (SELECT provider_event_id FROM audit_events WHERE provider_event_id IS NOT NULL)
GROUP BY provider_event_id
"""

_RANK = "CASE {0} WHEN 'unknown' THEN 0 WHEN 'delivered' THEN 1 WHEN 'bounced' THEN 2 WHEN 'complained' THEN 3 ELSE -1 END"
_EVENT_RANK = "CASE {0} WHEN 'delivered' THEN 1 WHEN 'bounce' THEN 2 WHEN 'complaint' THEN 3 END"
_STATUS = "['unknown', 'delivered', 'bounced', 'complained'][{0} + 1]"

# DuckDB statement of the delivery status raised by new events.
APPLY_DELIVERY_FEEDBACK_SQL = f"""
WITH e AS (
  SELECT recipient_id, max({_EVENT_RANK.format('type')}) AS r FROM ({APPEND_FEEDBACK_EVENTS_SQL}) GROUP BY recipient_id
)
SELECT x.id AS recipient_id, x.campaign_id, x.delivery_status AS old_status,
       {_STATUS.format("greatest(" + _RANK.format("x.delivery_status") + ", e.r)")} AS new_status
FROM recipients x JOIN e ON e.recipient_id = x.id
"""

# DuckDB statement of the live counter increments of new events.
FEEDBACK_COUNTER_DELTAS_SQL = f"""
WITH e AS (
  SELECT n.*, greatest({_RANK.format("x.delivery_status")},
                       coalesce(max({_EVENT_RANK.format("n.type")}) OVER (PARTITION BY n.recipient_id ORDER BY n.seq
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), -1)) AS prior
  FROM ({APPEND_FEEDBACK_EVENTS_SQL}) n JOIN recipients x ON x.id = n.recipient_id
)
SELECT campaign_id,
       CAST(count(*) FILTER (WHERE type = 'delivered' AND prior = 0) AS BIGINT) AS delivered,
       CAST(count(*) FILTER (WHERE type = 'bounce' AND prior <> 3) AS BIGINT) AS bounced,
       CAST(count(*) FILTER (WHERE type = 'complaint') AS BIGINT) AS complained
FROM e GROUP BY campaign_id
"""

# DuckDB statement of the whole ingest: recipients whose delivery status changes.
FEEDBACK_INGEST_BATCH_SQL = f"""
SELECT recipient_id, campaign_id, new_status AS delivery_status
FROM ({APPLY_DELIVERY_FEEDBACK_SQL}) WHERE new_status <> old_status
"""

# DuckDB statement of stream feedback that never finds its recipient.
EARLY_FEEDBACK_SQL = f"""
SELECT seq, provider_message_id, type, received_at + INTERVAL 30 SECOND AS expires_at
FROM ({PARSED_WEBHOOKS_SQL})
WHERE cause IS NULL
  AND provider_message_id NOT IN (SELECT provider_message_id FROM recipients WHERE provider_message_id IS NOT NULL)
"""

# DuckDB statement of live delivery counters after all feedback, with progress.
LIVE_COUNTERS_SQL = f"""
SELECT c.id AS campaign_id,
       coalesce(s.delivered, 0) + coalesce(d.delivered, 0) AS delivered,
       coalesce(s.bounced, 0) + coalesce(d.bounced, 0) AS bounced,
       coalesce(s.complained, 0) + coalesce(d.complained, 0) AS complained,
       CASE WHEN c.total_recipients = 0 THEN 0.0
            ELSE (coalesce(s.sent, 0) + coalesce(s.failed, 0) + coalesce(s.suppressed, 0))::DOUBLE / c.total_recipients END
         AS progress
FROM campaigns c
LEFT JOIN campaign_stats s ON s.campaign_id = c.id
LEFT JOIN ({FEEDBACK_COUNTER_DELTAS_SQL}) d ON d.campaign_id = c.id
"""

# DuckDB statement of token decoding. Acceptance is decided on the bytes (the
# first ':' byte splits them; replacement of invalid UTF-8 never moves a
# colon); texts are the UTF-8 of each part.
DECODE_UNSUBSCRIBE_TOKENS_SQL = """
WITH t AS (
  SELECT token, received_at, regexp_replace(coalesce(token, ''), '=+$', '') AS body,
         length(coalesce(token, '')) - length(regexp_replace(coalesce(token, ''), '=+$', '')) AS pad
  FROM unsubscribe_requests
), v AS (
  SELECT *, token IS NOT NULL AND regexp_full_match(body, '[A-Za-z0-9+/_-]+') AND length(body) % 4 <> 1
            AND (pad = 0 OR ((length(body) + pad) % 4 = 0 AND pad <= 2)) AS ok
  FROM t
), h AS (
  SELECT *, CASE WHEN ok THEN hex(from_base64(replace(replace(body, '-', '+'), '_', '/')
                                   || repeat('=', CAST((4 - length(body) % 4) % 4 AS INTEGER)))) END AS hx
  FROM v
), p AS (
  SELECT *, regexp_extract(hx, '^((?:..)*?)3A', 1) AS c_hex, regexp_extract(hx, '^(?:..)*?3A(.*)$', 1) AS e_hex,
         regexp_matches(hx, '^(?:..)*?3A') AS has_colon
  FROM h
)
SELECT token, received_at,
       coalesce(has_colon AND c_hex <> '' AND e_hex <> '', false) AS accepted,
       CASE WHEN has_colon AND c_hex <> '' AND e_hex <> '' THEN try(decode(unhex(c_hex))) END AS campaign_id,
       CASE WHEN has_colon AND c_hex <> '' AND e_hex <> '' THEN try(decode(unhex(e_hex))) END AS email
FROM p
"""

# DuckDB statement of the new 'unsubscribe' suppression rows.
UNSUBSCRIBE_INGEST_SQL = f"""
SELECT email, 'unsubscribe' AS reason, min(received_at) AS created_at
FROM ({DECODE_UNSUBSCRIBE_TOKENS_SQL})
WHERE accepted AND email NOT IN (SELECT email FROM suppression)
GROUP BY email
"""

# DuckDB statement of all new suppression rows: bounces, complaints and unsubscribes.
UPDATE_SUPPRESSION_SQL = f"""
WITH c AS (
  SELECT email, type AS reason, created_at FROM ({APPEND_FEEDBACK_EVENTS_SQL}) WHERE type IN ('bounce', 'complaint')
  UNION ALL
  SELECT email, 'unsubscribe', received_at FROM ({DECODE_UNSUBSCRIBE_TOKENS_SQL}) WHERE accepted
)
SELECT email, arg_min(reason, (created_at, reason)) AS reason, min(created_at) AS created_at
FROM c WHERE email IS NOT NULL AND email NOT IN (SELECT email FROM suppression)
GROUP BY email
"""
