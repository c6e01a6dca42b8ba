"""Explicit schemas of the stored tables, logs and streams.

Reading with a declared schema avoids inference passes over large inputs and
keeps a stream's schema fixed across restarts.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)


def _struct(*fields: tuple[str, object, bool]) -> StructType:
    return StructType([StructField(n, t, nullable) for n, t, nullable in fields])


S, L, I, B, T = StringType(), LongType(), IntegerType(), BooleanType(), TimestampType()

COUNTERS = (
    "pending",
    "sending",
    "sent",
    "failed",
    "suppressed",
    "delivered",
    "bounced",
    "complained",
    "retried",
    "dlq",
)
SEND_COUNTERS = COUNTERS[:5]
DELIVERY_COUNTERS = COUNTERS[5:8]

CAMPAIGNS = _struct(
    ("id", S, False),
    ("name", S, False),
    ("subject", S, False),
    ("body_template", S, False),
    ("from_email", S, False),
    ("provider", S, False),
    ("status", S, False),
    ("total_recipients", L, False),
    ("created_at", T, False),
    ("started_at", T, True),
    ("completed_at", T, True),
)

RECIPIENTS = _struct(
    ("id", L, False),
    ("campaign_id", S, False),
    ("email", S, False),
    ("name", S, False),
    ("send_status", S, False),
    ("delivery_status", S, False),
    ("attempts", I, False),
    ("last_error", S, True),
    ("idempotency_key", S, False),
    ("provider_message_id", S, True),
    ("claimed_at", T, True),
    ("updated_at", T, False),
)

AUDIENCE_UPLOADS = _struct(
    ("campaign_id", S, False),
    ("idempotency_key", S, False),
    ("email", S, True),
    ("name", S, True),
    ("uploaded_at", T, False),
)

SUPPRESSION = _struct(("email", S, False), ("reason", S, False), ("created_at", T, False))

AUDIT_EVENTS = _struct(
    ("id", L, False),
    ("campaign_id", S, False),
    ("recipient_id", L, True),
    ("type", S, False),
    ("provider_event_id", S, True),
    ("payload", S, True),
    ("created_at", T, False),
)

CAMPAIGN_STATS = _struct(
    ("campaign_id", S, False), *[(c, L, False) for c in COUNTERS], ("updated_at", T, False)
)

RAW_WEBHOOKS = _struct(
    ("seq", L, False), ("provider", S, False), ("body", S, False), ("received_at", T, False)
)

UNSUBSCRIBE_REQUESTS = _struct(("token", S, True), ("received_at", T, False))

BATCH_LOG = _struct(
    ("seq", L, False),
    ("account", S, False),
    ("ts", T, False),
    ("size", L, False),
    ("throttled", B, False),
)

SNAPSHOTS = _struct(
    ("campaign_id", S, False),
    ("ts", T, False),
    ("status", S, False),
    ("total", L, False),
    *[(c, L, False) for c in COUNTERS],
)

SES_RESPONSES = _struct(
    ("campaign_id", S, False),
    ("chunk", L, False),
    ("batch", I, False),
    ("recipient_id", L, False),
    ("attempt", I, False),
    ("idempotency_key", S, False),
    ("ok", B, False),
    ("message_id", S, True),
    ("error_name", S, True),
)

RESEND_RESPONSES = _struct(
    ("campaign_id", S, False),
    ("chunk", L, False),
    ("batch", I, False),
    ("ok", B, False),
    ("ids", ArrayType(S, True), True),
    ("error_name", S, True),
)

# The shared click-stream table; campaign commands are derived from it.
EVENTS = _struct(
    ("event_id", L, False),
    ("ts", TimestampNTZType(), True),
    ("user_id", L, True),
    ("event_type", S, True),
)

SEND_RESULTS = _struct(
    ("campaign_id", S, False),
    ("chunk", L, False),
    ("batch", I, False),
    ("recipient_id", L, False),
    ("attempt", I, False),
    ("status", S, False),
    ("permanent", B, False),
    ("provider_message_id", S, True),
    ("error", S, True),
)

TABLES: dict[str, StructType] = {
    "campaigns": CAMPAIGNS,
    "recipients": RECIPIENTS,
    "audience_uploads": AUDIENCE_UPLOADS,
    "suppression": SUPPRESSION,
    "audit_events": AUDIT_EVENTS,
    "campaign_stats": CAMPAIGN_STATS,
    "raw_webhooks": RAW_WEBHOOKS,
    "unsubscribe_requests": UNSUBSCRIBE_REQUESTS,
    "batch_log": BATCH_LOG,
    "snapshots": SNAPSHOTS,
    "ses_responses": SES_RESPONSES,
    "resend_responses": RESEND_RESPONSES,
    "events": EVENTS,
}
