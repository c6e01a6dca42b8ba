"""Webhook parsing and delivery-state rules."""

import json
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from sendwave.operators import feedback as fb

T0 = datetime(2026, 3, 1, tzinfo=timezone.utc)


def _raw(spark, rows):
    data = [(i + 1, p, b, T0 + timedelta(seconds=i)) for i, (p, b) in enumerate(rows)]
    return spark.createDataFrame(data, "seq long, provider string, body string, received_at timestamp")


def test_parse_shapes(spark):
    # Webhook bodies below are made up for the test.
    rows = [
        ("ses", '{"eventType":"Delivery","mail":{"messageId":"m1"}}'),
        ("ses", json.dumps({"Message": json.dumps({"notificationType": "Bounce", "mail": {"messageId": "m2"}})})),
        ("ses", '{"eventType":"","notificationType":"COMPLAINT","mail":{"messageId":"m3"}}'),
        ("ses", '{"Message":{"eventType":"Bounce","mail":{"messageId":"m4"}}}'),
        ("ses", '{"Type":"SubscriptionConfirmation"}'),
        ("ses", '{"eventType":"Open","mail":{"messageId":"m9"}}'),
        ("ses", '{"eventType":"Bounce","mail":{}}'),
        ("resend", '{"type":"email.bounced","created_at":"t1","data":{"email_id":"m5"}}'),
        ("resend", '{"type":"email.delivered","data":{"email_id":"m6"}}'),
        ("resend", '{"type":"Email.Delivered","data":{"email_id":"m7"}}'),
        ("resend", '{"type":"email.opened","data":{"email_id":"m8"}}'),
        ("resend", "not json"),
        ("ses", '{"Message":"{broken"}'),
        ("sns", "{}"),
        ("resend", "[1, 2]"),
    ]
    parsed = {r.seq: (r.provider_event_id, r.cause) for r in fb.parse_webhooks(_raw(spark, rows)).collect()}
    assert parsed[1] == ("m1:delivered", None)
    assert parsed[2] == ("m2:bounce", None)
    assert parsed[3] == ("m3:complaint", None)
    assert parsed[4][1] == "no_id"
    assert parsed[5][1] == "handshake"
    assert parsed[6][1] == "other_kind"
    assert parsed[7][1] == "no_id"
    assert parsed[8] == ("m5:bounce:t1", None)
    assert parsed[9] == ("m6:delivered:", None)
    assert parsed[10][1] == "other_kind" and parsed[11][1] == "other_kind"
    assert parsed[12][1] == "not_json" and parsed[15][1] == "not_json"
    assert parsed[13][1] == "bad_message"
    assert parsed[14][1] == "provider"


def _delivery_case(spark, types):
    recipients = spark.createDataFrame(
        [(1, "c1", "a@b.co", "sent", "unknown", "m1")],
        "id long, campaign_id string, email string, send_status string, delivery_status string, provider_message_id string",
    )
    events = spark.createDataFrame(
        [(f"m1:{t}:{i}", i, "c1", 1, t, "a@b.co", T0 + timedelta(seconds=i)) for i, t in enumerate(types)],
        "provider_event_id string, seq long, campaign_id string, recipient_id long, type string, email string, created_at timestamp",
    )
    _, changes = fb.apply_delivery_feedback(recipients, events)
    status = changes.collect()[0].new_status
    d = fb.feedback_counter_deltas(events, recipients).collect()[0]
    sup = fb.update_suppression(
        spark.createDataFrame([], "email string, reason string, created_at timestamp"), fb.suppression_candidates(events)
    ).collect()
    return status, (d.delivered, d.bounced, d.complained), (sup[0].reason if sup else None)


def test_delivery_state_rules(spark):
    assert _delivery_case(spark, ["delivered", "bounce"]) == ("bounced", (1, 1, 0), "bounce")
    assert _delivery_case(spark, ["bounce", "delivered"]) == ("bounced", (0, 1, 0), "bounce")
    assert _delivery_case(spark, ["bounce", "bounce"]) == ("bounced", (0, 2, 0), "bounce")
    assert _delivery_case(spark, ["bounce", "complaint"]) == ("complained", (0, 1, 1), "bounce")
    assert _delivery_case(spark, ["complaint", "bounce"]) == ("complained", (0, 0, 1), "complaint")


def test_append_is_idempotent_and_keeps_null_ids(spark):
    audit = spark.createDataFrame(
        [(1, "c1", 5, "fail", None, '{"reason": "x"}', T0), (2, "c1", 5, "fail", None, '{"reason": "x"}', T0)],
        "id long, campaign_id string, recipient_id long, type string, provider_event_id string, payload string, created_at timestamp",
    )
    resolved = spark.createDataFrame(
        [(10, "m1", "bounce", "m1:bounce", T0, 1, "c1", "a@b.co"), (11, "m1", "bounce", "m1:bounce", T0, 1, "c1", "a@b.co")],
        "seq long, provider_message_id string, type string, provider_event_id string, received_at timestamp, "
        "recipient_id long, campaign_id string, email string",
    )
    new = fb.append_feedback_events(audit, resolved).collect()
    assert [(r.provider_event_id, r.seq) for r in new] == [("m1:bounce", 10)]
    assert json.loads(new[0].payload) == {"email": "a@b.co"}
    logged = audit.unionByName(
        fb.as_audit_rows(fb.append_feedback_events(audit, resolved)).withColumn("id", F.lit(3).cast("long")),
        allowMissingColumns=True,
    )
    assert fb.append_feedback_events(logged, resolved).count() == 0


def test_resolve_picks_lowest_recipient(spark):
    recipients = spark.createDataFrame(
        [(7, "c1", "x@y.z", "m1"), (3, "c2", "p@q.r", "m1"), (4, "c1", "s@t.u", None)],
        "id long, campaign_id string, email string, provider_message_id string",
    )
    feedback = spark.createDataFrame([(1, "m1"), (2, "m2")], "seq long, provider_message_id string")
    resolved, orphans = fb.resolve_feedback(feedback, recipients)
    assert [(r.seq, r.recipient_id, r.campaign_id) for r in resolved.collect()] == [(1, 3, "c2")]
    assert [r.seq for r in orphans.collect()] == [2]


def test_unknown_stored_status_ranks_lowest(spark):
    recipients = spark.createDataFrame(
        [(1, "c1", "a@b.co", "sent", "weird", "m1"), (2, "c1", "b@b.co", "sent", "complained", "m2")],
        "id long, campaign_id string, email string, send_status string, delivery_status string, provider_message_id string",
    )
    events = spark.createDataFrame(
        [("m1:delivered", 1, "c1", 1, "delivered", "a@b.co", T0), ("m2:bounce", 2, "c1", 2, "bounce", "b@b.co", T0)],
        "provider_event_id string, seq long, campaign_id string, recipient_id long, type string, email string, created_at timestamp",
    )
    _, changes = fb.apply_delivery_feedback(recipients, events)
    assert {r.recipient_id: (r.old_status, r.new_status) for r in changes.collect()} == {
        1: ("weird", "delivered"), 2: ("complained", "complained")}
    d = fb.feedback_counter_deltas(events, recipients).collect()[0]
    assert (d.delivered, d.bounced, d.complained) == (0, 0, 0)


def test_bodies_must_be_one_json_object(spark):
    """Made-up bodies: junk after the value or brackets closed early are rejected, a repeated key keeps its last value."""
    good = '{"type":"email.delivered","data":{"email_id":"m"}}'
    bodies = {
        good: None, f" {good} ": None, f"{good}] junk": "not_json", f"{good}}} junk": "not_json", f"{good}, {good}": "not_json",
        f"{good}]": "not_json", f'{good},"v":{good}': "not_json", f"[{good}]": "not_json", "": "not_json",
        '{"type":"x",' + good[1:]: None, '{"data":{"email_id":"m"},"type":"email.bounced","type":"open"}': "other_kind",
    }
    raw = _raw(spark, [("resend", b) for b in bodies])
    got = {r.seq: r.cause for r in fb.parse_webhooks(raw).select("seq", "cause").collect()}
    assert got == dict(enumerate(bodies.values(), 1))
