"""Streams equal their batch jobs across several micro-batches and a restart."""

import json
import os
import tempfile
from datetime import datetime, timedelta, timezone

from pyspark.sql import Window
from pyspark.sql import functions as F

from sendwave import schemas
from sendwave.operators import feedback as fb
from sendwave.operators import monitoring
from sendwave.plans import feedback as feedback_jobs
from sendwave.plans import streams
from sendwave.sources.tables import read_table
from sendwave.streaming import feedback_stream as fs
from sendwave.streaming import monitor_stream as ms
from sendwave.streaming import progress_stream as ps
from sendwave.streaming import unsubscribe_stream as us
from sendwave.streaming.common import read_stream
from tests.conftest import assert_matches_sql, ts


def _split(df, order_col, parts, folder):
    """Write ``df`` as ``parts`` files in ``order_col`` order, one per arrival."""
    os.makedirs(folder, exist_ok=True)
    ordered = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col)))
    for p in range(1, parts + 1):
        ordered.filter(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(f"{folder}/in/part{p:03d}")
    return [f"{folder}/in/part{p:03d}" for p in range(1, parts + 1)]


def _arrive(spark, chunks, landing, upto):
    for c in chunks[:upto]:
        name = os.path.basename(c)
        for f in os.listdir(c):
            if f.endswith(".parquet"):
                target = f"{landing}/{name}.parquet"
                if not os.path.exists(target):
                    os.link(f"{c}/{f}", target)


def _drain(spark, landing, recipients, audit, folders, **kw):
    """Run the feedback stream over the files that have landed, one per micro-batch."""
    stream = read_stream(spark, landing, schemas.RAW_WEBHOOKS, max_files_per_trigger=1)
    fs.run_feedback_stream(spark, stream, recipients, audit, folders, **kw)


def test_feedback_stream_equals_batch_across_restart(spark, root):
    raw, recipients, audit, suppression = (read_table(spark, root, n) for n in ("raw_webhooks", "recipients", "audit_events", "suppression"))
    folder = tempfile.mkdtemp(prefix="sendwave-stream-")
    chunks = _split(raw, "seq", 3, folder)
    landing = f"{folder}/landing"
    os.makedirs(landing)
    folders = fs.FeedbackFolders(f"{folder}/state")
    # Two files, a stop, then the third.
    for upto in (2, 3):
        _arrive(spark, chunks, landing, upto)
        _drain(spark, landing, recipients, audit, folders)
    got = {(r.recipient_id, r.delivery_status) for r in fs.delivery_changes(spark, folders).collect()}
    want = {(r.recipient_id, r.delivery_status) for r in feedback_jobs.feedback_ingest_batch(spark, root).collect()}
    assert got == want and len(got) > 0

    resolved, unmatched = fb.resolve_feedback(fb.feedback_rows(fb.parse_webhooks(raw)), recipients)
    expected = fb.append_feedback_events(audit, resolved)
    columns = ["provider_event_id", "seq", "campaign_id", "recipient_id", "type", "email", "created_at", "payload"]
    events = fs.read_batches(spark, folders.events, fs.EVENTS)
    assert sorted(map(tuple, events.select(*columns).collect())) == sorted(map(tuple, expected.select(*columns).collect()))
    ids = [r.id for r in events.collect()]
    assert len(ids) == len(set(ids)) and min(ids) > audit.agg(F.max("id")).first()[0]

    listed = fb.update_suppression(suppression, fb.suppression_candidates(expected))
    got = sorted(map(tuple, fs.new_suppression(spark, suppression, folders).collect()))
    assert got == sorted(map(tuple, listed.collect()))

    # Each row that never found its send record comes out once.
    got = sorted((r.seq, r.expires_at) for r in fs.never_matched(spark, folders).collect())
    assert got == sorted((r.seq, r.received_at + timedelta(seconds=30)) for r in unmatched.collect()) and len(got) > 0


def _webhook(seq, message, kind, at):
    """A made-up Resend webhook."""
    body = json.dumps({"type": kind, "created_at": str(seq), "data": {"email_id": message}})
    return (seq, "resend", body, at)


def _recipient(i, message):
    """A made-up sent recipient of campaign c."""
    at = ts("2026-03-01 00:00:00")
    return (i, "c", f"r{i}@x.example", "", "sent", "unknown", 1, None, f"k{i}", message, None, at)


def test_feedback_state_has_few_keys(spark):
    recipients = spark.createDataFrame([_recipient(i, f"m{i}") for i in range(1000)], schemas.RECIPIENTS)
    audit = spark.createDataFrame([], schemas.AUDIT_EVENTS)
    folders = fs.FeedbackFolders(tempfile.mkdtemp(prefix="sendwave-keys-"))
    assert fs._started(spark, recipients, audit, folders) == (1, 2)


def test_early_feedback_waits_for_its_send_record(spark):
    folder = tempfile.mkdtemp(prefix="sendwave-early-")
    recipients = spark.createDataFrame([_recipient(1, "m1")], schemas.RECIPIENTS)
    audit = spark.createDataFrame([], schemas.AUDIT_EVENTS)
    now = datetime.now(timezone.utc)
    old, ahead = now - timedelta(hours=1), now + timedelta(hours=1)
    batches = [
        # m2 is sent later, m3 never; m3's first feedback has waited long enough when it arrives.
        [_webhook(1, "m1", "email.delivered", old), _webhook(2, "m2", "email.bounced", ahead),
         _webhook(3, "m3", "email.delivered", old), _webhook(4, "m3", "email.delivered", ahead)],
        [_webhook(5, "m1", "email.complained", old)],
    ]
    sends = [[], [_recipient(2, "m2")]]
    folders = fs.FeedbackFolders(f"{folder}/state")
    for i, (hooks, sent) in enumerate(zip(batches, sends)):
        spark.createDataFrame(hooks, schemas.RAW_WEBHOOKS).coalesce(1).write.mode("append").parquet(f"{folder}/hooks")
        spark.createDataFrame(sent, schemas.RECIPIENTS).coalesce(1).write.mode("append").parquet(f"{folder}/sends")
        _drain(spark, f"{folder}/hooks", recipients, audit, folders, sends=read_stream(spark, f"{folder}/sends", schemas.RECIPIENTS))
        # What waits after the first run is matched in the second.
        assert sorted(r.seq for r in fs.never_matched(spark, folders).collect()) == [[2, 3, 4], [3, 4]][i]
    events = {(r.seq, r.recipient_id) for r in fs.read_batches(spark, folders.events, fs.EVENTS).collect()}
    assert events == {(1, 1), (2, 2), (5, 1)}


def test_unsubscribe_stream_equals_batch(spark, root):
    req, suppression = read_table(spark, root, "unsubscribe_requests"), read_table(spark, root, "suppression")
    folder = tempfile.mkdtemp(prefix="sendwave-unsub-")
    chunks = _split(req, "received_at", 3, folder)
    landing = f"{folder}/landing"
    os.makedirs(landing)
    _arrive(spark, chunks, landing, 1)
    us.run_unsubscribe_stream(read_stream(spark, landing, schemas.UNSUBSCRIBE_REQUESTS, max_files_per_trigger=1), suppression, folder)
    _arrive(spark, chunks, landing, 3)
    us.run_unsubscribe_stream(read_stream(spark, landing, schemas.UNSUBSCRIBE_REQUESTS, max_files_per_trigger=1), suppression, folder)
    got = {tuple(r) for r in us.new_suppression(spark, folder).collect()}
    want = {tuple(r) for r in fb.update_suppression(suppression, fb.unsubscribe_candidates(fb.decode_unsubscribe_tokens(req))).collect()}
    assert got == want


def test_breaker_stream_equals_batch(spark, root):
    snaps = read_table(spark, root, "snapshots")
    folder = tempfile.mkdtemp(prefix="sendwave-breaker-")
    chunks = _split(snaps, "ts", 3, folder)
    landing = f"{folder}/landing"
    os.makedirs(landing)
    _arrive(spark, chunks, landing, 2)
    ms.run_breaker_stream(read_stream(spark, landing, schemas.SNAPSHOTS, max_files_per_trigger=1), folder)
    _arrive(spark, chunks, landing, 3)
    ms.run_breaker_stream(read_stream(spark, landing, schemas.SNAPSHOTS, max_files_per_trigger=1), folder)
    got = {tuple(r) for r in spark.read.parquet(f"{folder}/transitions").select(*monitoring.BREAKER_SCHEMA_COLUMNS).collect()}
    want = {tuple(r) for r in monitoring.reputation_breaker(snaps).select(*monitoring.BREAKER_SCHEMA_COLUMNS).collect()}
    assert got == want and len(want) > 0


def _increments(spark, rows, folder, source, batch):
    ps.write_increments(spark.createDataFrame(rows, "campaign_id string, sent long, bounced long"), folder, source, batch)


def test_progress_counts_each_batch_of_each_source_once(spark):
    camps = spark.createDataFrame([("a", "running", 10), ("b", "running", 4), ("c", "paused", 0)], "id string, status string, total_recipients long")
    stats = spark.createDataFrame([("a", *([1] * 10), ts("2026-03-01 00:00:00"))], schemas.CAMPAIGN_STATS)
    send = [[("a", 2, 0), ("b", 1, 0), ("unknown", 9, 9)], [("a", 3, 0), ("a", 1, None)]]
    feedback = [[("a", 0, 1)], [("b", 0, 2)]]
    orders = [
        [("send", 0), ("send", 1), ("feedback", 0), ("feedback", 1)],
        [("feedback", 0), ("send", 0), ("feedback", 1), ("send", 1)],
    ]
    for order in orders:
        folder = tempfile.mkdtemp(prefix="sendwave-progress-")
        for source, batch in order:
            rows = (send if source == "send" else feedback)[batch]
            _increments(spark, rows, f"{folder}/in", source, batch)
            ps.run_progress_stream(spark, f"{folder}/in", camps, stats, f"{folder}/p")
            # The same batch once more, in files of another name.
            _increments(spark, rows, f"{folder}/in", source, batch)
        ps.run_progress_stream(spark, f"{folder}/in", camps, stats, f"{folder}/p")
        got = {r.campaign_id: (r.sent, r.bounced, r.processed, r.progress) for r in ps.live_progress(spark, camps, stats, f"{folder}/p").collect()}
        assert got == {"a": (7, 2, 9, 0.9), "b": (1, 2, 1, 0.25), "c": (0, 0, 0, 0.0)}


def test_progress_adds_up_a_batch_in_one_pass(spark):
    camps = spark.createDataFrame([("a", "running", 10), ("b", "running", 4)], "id string, status string, total_recipients long")
    folder = tempfile.mkdtemp(prefix="sendwave-progress-")
    _increments(spark, [("a", 2, 0), ("b", 1, 0)], f"{folder}/in", "send", 0)
    done = ps.run_progress_stream(spark, f"{folder}/in", camps, spark.createDataFrame([], schemas.CAMPAIGN_STATS), f"{folder}/p")
    assert [p.stateOperators[0].numRowsUpdated for p in done.recentProgress] == [2]


def test_live_progress_matches_sql(spark, root):
    assert_matches_sql(streams.live_progress_stream(spark, root), ps.LIVE_PROGRESS_SQL, root)
