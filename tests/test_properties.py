"""Laws of the jobs, checked on generated and sample inputs."""

import base64
import html
import random
import re

import pytest
from pyspark.sql import functions as F

from sendwave.functions.address import decode_token, is_valid_email
from sendwave.operators import audience, feedback, reporting, wave
from sendwave.plans import send
from sendwave.schemas import SEND_COUNTERS
from sendwave.sources.tables import read_table

JS_SPACE = "\t\n\x0b\f\r \xa0 " + "".join(chr(c) for c in range(0x2000, 0x200B)) + "    　﻿"


def js_valid(s):
    """Plain-Python statement of the address rule, for comparison."""
    if s is None:
        return False
    units = sum(2 if ord(ch) > 0xFFFF else 1 for ch in s)
    if units > 254:
        return False
    part = "[^@" + re.escape(JS_SPACE) + "]+"
    return re.fullmatch(part + "@" + part + r"\." + part, s) is not None


def js_render(template, values):
    """Plain-Python mail merge, for comparison."""
    ws = "[" + re.escape(JS_SPACE) + "]*"
    pat = re.compile(r"\{\{" + ws + r"([A-Za-z0-9_]+)" + ws + r"\}\}")
    return pat.sub(lambda m: html.escape(values.get(m.group(1), ""), quote=True).replace("&#x27;", "&#39;"), template)


def test_address_rule_agrees_with_plain_python(spark):
    rnd = random.Random(11)
    alphabet = ["a", "b", ".", "@", " ", "\xa0", "\n", "é", "\U0001F600", ":", " ", "-"]
    cases = ["".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 9))) for _ in range(400)]
    cases += ["x" * n + "@b.co" for n in (246, 247, 248, 249, 250)]
    df = spark.createDataFrame([(c,) for c in cases], "email string")
    got = [(r.email, r.v) for r in df.select("email", is_valid_email(F.col("email")).alias("v")).collect()]
    assert all(v == js_valid(e) for e, v in got)


def test_render_agrees_with_plain_python(spark):
    rnd = random.Random(5)
    pieces = ["{{name}}", "{{ email }}", "{{unsubscribeUrl}}", "{{Name}}", "{{x_1}}", "{{", "}}", "{{{name}}}",
              "{{a-b}}", "{{}}", "<p>", "&", "'", " ", "text", "{{　name　}}", "$1", "\\"]
    names = ["O'Neil & <Co>", "$1", "{{email}}", "", "Zoë \"Z\"", "a\\b"]
    rows, camps, want = [], [], {}
    for i in range(60):
        tpl = "".join(rnd.choice(pieces) for _ in range(rnd.randint(0, 8)))
        name = rnd.choice(names)
        cid, email = f"c{i}", f"u{i}@x.io"
        camps.append((cid, tpl, tpl, "ses", "f@x.io"))
        rows.append((i, cid, email, name))
        token = base64.urlsafe_b64encode(f"{cid}:{email}".encode()).decode().rstrip("=")
        want[i] = js_render(tpl, {"name": name, "email": email, "unsubscribeUrl": f"https://u.example/unsub?t={token}"})
    c = spark.createDataFrame(camps, "id string, subject string, body_template string, provider string, from_email string")
    r = spark.createDataFrame(rows, "id long, campaign_id string, email string, name string")
    got = {x.id: (x.subject, x.html) for x in wave.render_messages(r, wave.compile_templates(c), "https://u.example/unsub").collect()}
    assert all(got[i] == (want[i], want[i]) for i in want)


def test_token_decoding_agrees_with_plain_python(spark):
    rnd = random.Random(3)
    chars = "ABCxyz019+/-_="
    tokens = ["".join(rnd.choice(chars) for _ in range(rnd.randint(0, 10))) for _ in range(300)]

    def py_decode(t):
        body = t.rstrip("=")
        pad = len(t) - len(body)
        if not body or not re.fullmatch(r"[A-Za-z0-9+/_-]+", body) or len(body) % 4 == 1:
            return None
        if pad and ((len(body) + pad) % 4 or pad > 2):
            return None
        raw = base64.b64decode(body.replace("-", "+").replace("_", "/") + "=" * (-len(body) % 4))
        return raw.decode("utf-8", errors="replace")

    df = spark.createDataFrame([(t,) for t in tokens], "t string")
    got = {r.t: r.d for r in df.select("t", decode_token(F.col("t")).alias("d")).collect()}
    for t in tokens:
        want = py_decode(t)
        assert (got[t] is None) == (want is None), t
        if want is not None and "�" not in want:
            assert got[t] == want, t


def test_send_counters_sum_to_known_rows(spark, root):
    rec = read_table(spark, root, "recipients")
    counts = reporting.campaign_stats_recount(read_table(spark, root, "campaigns"), rec)
    known = rec.filter(F.col("send_status").isin(*SEND_COUNTERS)).groupBy("campaign_id").count()
    joined = counts.join(known, "campaign_id", "left").fillna(0, ["count"])
    assert joined.filter(sum(F.col(c) for c in SEND_COUNTERS) != F.col("count")).count() == 0


def test_delivery_state_ignores_event_order(spark, root):
    raw, rec = read_table(spark, root, "raw_webhooks"), read_table(spark, root, "recipients")
    events = feedback.append_feedback_events(
        read_table(spark, root, "audit_events"),
        feedback.resolve_feedback(feedback.feedback_rows(feedback.parse_webhooks(raw)), rec)[0],
    )
    a = {tuple(r) for r in feedback.apply_delivery_feedback(rec, events)[1].collect()}
    shuffled = events.withColumn("seq", -F.col("seq")).repartition(7)
    b = {tuple(r) for r in feedback.apply_delivery_feedback(rec, shuffled)[1].collect()}
    assert a == b


def test_second_load_adds_nothing(spark, root):
    rec, up, camps = (read_table(spark, root, n) for n in ("recipients", "audience_uploads", "campaigns"))
    first, _, _ = audience.load_recipients(rec, up, camps)
    after = rec.unionByName(first.select(*[F.col(c) if c in first.columns else F.lit(None).cast(rec.schema[c].dataType).alias(c)
                                           for c in rec.columns]))
    second, _, _ = audience.load_recipients(after, up, camps)
    assert first.count() > 0 and second.count() == 0
    assert first.select("id").distinct().count() == first.count()
    assert first.join(rec.select("id"), "id", "left_semi").count() == 0


def test_suppression_update_is_idempotent(spark, root):
    sup = read_table(spark, root, "suppression")
    cands = feedback.unsubscribe_candidates(feedback.decode_unsubscribe_tokens(read_table(spark, root, "unsubscribe_requests")))
    added = feedback.update_suppression(sup, cands)
    assert added.count() > 0
    assert feedback.update_suppression(sup.unionByName(added), cands).count() == 0


def test_no_invalid_or_suppressed_address_reaches_the_outbox(spark, root):
    assert send.outbox_safety_check(spark, root).count() == 0


def test_partition_count_changes_nothing(spark, root):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for n in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(sorted(tuple(r) for r in send.assign_batches(spark, root).collect()))
        assert results[0] == results[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_distinct_estimate_within_five_percent(spark, root):
    rec = read_table(spark, root, "recipients")
    est = {r.campaign_id: r.distinct_est for r in reporting.approx_distinct_addresses(rec).collect()}
    exact = {r.campaign_id: r.n for r in rec.groupBy("campaign_id").agg(F.countDistinct("email").alias("n")).collect()}
    exact[None] = rec.select("email").distinct().count()
    assert set(est) == set(exact)
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_latency_percentiles_within_one_percent_of_rank(spark, root):
    fb_rows = feedback.feedback_rows(feedback.parse_webhooks(read_table(spark, root, "raw_webhooks")))
    got = {(r.provider, r.type): r for r in feedback.webhook_latency_quantiles(fb_rows).collect()}
    delays = (
        fb_rows.filter(F.col("sent_at").isNotNull())
        .select("provider", "type", ((F.unix_micros("received_at") - F.unix_micros("sent_at")) / 1e6).alias("d"))
        .collect()
    )
    groups = {}
    for r in delays:
        groups.setdefault((r.provider, r.type), []).append(r.d)
    assert set(groups) == set(got)
    for key, values in groups.items():
        values.sort()
        n = len(values)
        assert got[key].n == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = getattr(got[key], name)
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            target = q * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n + 1, (key, name)


def test_global_position_is_the_sorted_rank(spark):
    from sendwave.functions.ordering import global_position

    rnd = random.Random(21)
    rows = [(i, rnd.randint(0, 30), rnd.choice("abc")) for i in range(500)]
    df = spark.createDataFrame(rows, "id long, score int, tag string")
    got = {r.id: r.position for r in global_position(df, [F.col("score").desc(), F.col("tag").asc(), F.col("id").asc()], parts=13).collect()}
    order = sorted(rows, key=lambda r: (-r[1], r[2], r[0]))
    assert got == {r[0]: pos + 1 for pos, r in enumerate(order)}


def test_generated_audience_share_and_shape(spark):
    from datetime import datetime, timezone

    t = datetime(2026, 3, 1, tzinfo=timezone.utc)
    camps = spark.createDataFrame(
        [("big", "draft", 20000, t), ("small", "draft", 3, t), ("zero", "draft", 0, t), ("run", "running", 50, t)],
        "id string, status string, total_recipients long, created_at timestamp",
    )
    out = audience.generate_recipients(camps, 0.01, seed="7", block=4096)
    counts = {r.campaign_id: r.n for r in out.groupBy("campaign_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert counts == {"big": 20000, "small": 3}
    share = out.filter((F.col("campaign_id") == "big") & F.col("email").startswith("invalid-address-")).count() / 20000
    assert 0.005 <= share <= 0.015
    assert out.select("id").distinct().count() == out.count()
    assert out.select("campaign_id", "idempotency_key").distinct().count() == out.count()
    again = audience.generate_recipients(camps, 0.01, seed="7", block=1000)
    assert sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in out.collect())


def test_rejects_text_after_a_json_value(spark):
    from sendwave.functions.text import json_string_member

    texts = ['{"reason":"r"}', '{"reason":"r"} junk', '{"reason":"a"}{"reason":"b"}', '{"reason":"a"},{"reason":"b"}', "junk", None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").select("i", json_string_member(F.col("t"), "reason"))
    assert dict(map(tuple, rows.collect())) == {0: "r", 1: None, 2: None, 3: None, 4: None, 5: None}


@pytest.mark.parametrize("broadcast", ["-1", "10m"])
def test_a_large_campaign_is_batched_in_several_tasks(spark, broadcast):
    from sendwave.operators.wave import assign_batches

    # Without this, adaptive execution puts the test's few rows back into one task.
    settings = {"spark.sql.autoBroadcastJoinThreshold": broadcast, "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        rows = spark.range(20_000).selectExpr("id", "'c' as campaign_id", "'sendable' as verdict")
        campaigns = spark.createDataFrame([("c", "ses")], "id string, provider string")
        placed = assign_batches(rows, campaigns).select("chunk", "batch", "pos", F.spark_partition_id().alias("task"))
        found = placed.groupBy("task").agg(F.max("batch").alias("b"), F.max("pos").alias("p")).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert len(found) > 1 and max(r.b for r in found) == 9 and max(r.p for r in found) == 49
