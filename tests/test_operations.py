"""Jobs that build on each other's tables: commands, settling and the operations run."""

import random
from datetime import timedelta

from pyspark.sql import functions as F

from sendwave import params, schemas
from sendwave.operators import commands, monitoring
from sendwave.plans import operations
from sendwave.sources.tables import read_table, table_path, write_table
from tests.conftest import  ts


def _replay(status, started_at, completed_at, open_rows, dead, asked):
    """One campaign's commands, one after another."""
    requeued = 0
    for at, _, command in sorted(asked):
        if command == "pause":
            status = "paused"
        elif command == "cancel":
            status = "cancelled"
        elif command != "retry" or dead:
            if command == "retry":
                requeued, open_rows, dead = requeued + dead, open_rows + dead, 0
            status, started_at = "running", at
            if not open_rows:
                status, completed_at = "send_complete", at
    return status, started_at, completed_at, requeued


def _recipient(i, campaign, status, error=None):
    at = ts("2026-03-01 00:00:00")
    return (i, campaign, f"r{i}@x.example", "", status, "unknown", 3, error, f"k{i}", None, None, at)


def _campaign(name, status, completed_at=None):
    at = ts("2026-03-01 00:00:00")
    return (name, name, "s", "b", "f@x.example", "ses", status, 1, at, None, completed_at)


def test_commands_agree_with_a_loop(spark):
    rng = random.Random(7)
    camps, rows, asked, want = [], [], [], {}
    for n in range(60):
        name, status = f"c{n:02d}", rng.choice(["draft", "running", "paused", "settled"])
        open_rows, dead = rng.choice([0, 0, 2]), rng.choice([0, 1, 3])
        camps.append(_campaign(name, status))
        states = [("pending", None)] * open_rows + [("failed", "retries_exhausted")] * dead + [("failed", "invalid_email")]
        rows += [_recipient(100 * n + i, name, *s) for i, s in enumerate(states)]
        # Few times and numbers, so that many commands tie.
        mine = [
            (ts("2026-03-02 00:00:00") + timedelta(seconds=rng.randrange(4)), rng.randrange(3), rng.choice(["start", "pause", "resume", "cancel", "retry"]))
            for _ in range(rng.randrange(6))
        ]
        asked += [(name, command, at, seq) for at, seq, command in mine]
        want[name] = _replay(status, None, None, open_rows, dead, mine)
    campaigns = spark.createDataFrame(camps, schemas.CAMPAIGNS)
    recipients = spark.createDataFrame(rows, schemas.RECIPIENTS)
    stream = spark.createDataFrame(asked, "campaign_id string, command string, ts timestamp, seq long")
    applied = commands.apply_campaign_commands(campaigns, recipients, stream)
    utc = [F.col(c).cast("long").alias(c) for c in ("started_at", "completed_at")]
    got = {r[0]: tuple(r[1:]) for r in applied.select("id", "status", *utc, "requeued").collect()}
    assert got == {k: (s, a and a.timestamp(), c and c.timestamp(), n) for k, (s, a, c, n) in want.items()}
    nxt = commands.recipients_after_commands(recipients, applied)
    back = {r.campaign_id: r["count"] for r in nxt.filter("attempts = 0").groupBy("campaign_id").count().collect()}
    assert back == {k: w[3] for k, w in want.items() if w[3]}


def _made_up_tables(spark, folder):
    """Two running campaigns: one about to finish, one with a stale claim, a bounce and an unsubscribe."""
    def sent(i, campaign, status, attempts=1, claimed=None, email=None):
        r = list(_recipient(i, campaign, status))
        r[2], r[6], r[10] = email or r[2], attempts, claimed
        return tuple(r)

    recent, old = params.AS_OF - timedelta(seconds=60), params.AS_OF - timedelta(hours=1)
    tables = {
        "campaigns": [_campaign("a", "running"), _campaign("b", "running")],
        "recipients": [
            sent(1, "a", "sending", claimed=recent),
            sent(2, "b", "sending", claimed=old),
            sent(3, "b", "pending", attempts=0, email="r1@x.example"),
            sent(4, "b", "pending", attempts=0, email="gone@x.example"),
            sent(5, "b", "pending", attempts=0, email="no address"),
        ],
        "suppression": [], "audit_events": [], "campaign_stats": [], "resend_responses": [],
        "ses_responses": [("a", 0, 0, 1, 1, "k1", True, "m1", None)],
        # The bounce belongs to the message that the wave in flight has just sent.
        "raw_webhooks": [(1, "ses", '{"eventType":"Bounce","mail":{"messageId":"m1"}}', recent)],
        # base64url of b:gone@x.example
        "unsubscribe_requests": [("Yjpnb25lQHguZXhhbXBsZQ", recent)],
    }
    for name, rows in tables.items():
        write_table(spark.createDataFrame(rows, schemas.TABLES[name]), table_path(folder, name))


def test_operations_run_continues_from_each_job(spark, tmp_path):
    root, first, second = (str(tmp_path / n) for n in ("tables", "first", "second"))
    _made_up_tables(spark, root)
    out = {r.campaign_id: r for r in operations.run_operations(spark, root, root, first).collect()}
    assert (out["a"].status, out["a"].sent, out["a"].bounced) == ("send_complete", 1, 1)
    # The reaped row goes out again; the bounced and the unsubscribed address are held back.
    assert (out["b"].status, out["b"].sending, out["b"].next_sendable, out["b"].next_suppressed, out["b"].next_invalid) == ("running", 4, 1, 2, 1)
    assert {r.email: r.reason for r in read_table(spark, first, "suppression").collect()} == {"r1@x.example": "bounce", "gone@x.example": "unsubscribe"}
    assert {r.id: r.attempts for r in read_table(spark, first, "recipients").collect()} == {1: 1, 2: 2, 3: 1, 4: 1, 5: 1}

    # A further run starts from the written tables; the same logs add nothing.
    out = {r.campaign_id: r for r in operations.run_operations(spark, first, root, second).collect()}
    assert (out["b"].sending, out["b"].suppressed, out["b"].failed, out["b"].next_sendable) == (1, 2, 1, 0)
    assert read_table(spark, second, "suppression").count() == 2
    assert [r.type for r in read_table(spark, second, "audit_events").orderBy("id").collect()] == ["bounce", "fail"]
    assert read_table(spark, root, "recipients").filter("send_status = 'pending'").count() == 3


def test_operations_cycle_keeps_every_row(spark, root, tmp_path):
    out = operations.run_operations(spark, root, root, str(tmp_path / "run"))
    recipients = read_table(spark, root, "recipients")
    known = recipients.join(read_table(spark, root, "campaigns").select(F.col("id").alias("campaign_id")), "campaign_id", "left_semi")
    total = out.selectExpr("sum(pending + sending + sent + failed + suppressed)").first()[0]
    assert total == known.count()
    new = out.selectExpr("sum(next_sendable + next_suppressed + next_invalid)", "count_if(status = 'running' and pending > 0)").first()
    assert new[0] > 0 and new[1] == 0


def test_rate_rule_days_are_worked_on_apart(spark):
    rng = random.Random(3)
    start = ts("2026-03-02 00:00:00")
    rows = []
    for i in range(3000):
        at = start + timedelta(seconds=rng.randrange(5 * 86_400))
        rows.append((i, rng.choice(["dryrun:local", "ses:eu-west"]), at, 10, rng.random() < 0.2))
    log = spark.createDataFrame(rows, schemas.BATCH_LOG)
    got = {(r.account, r.tick): r.rate for r in monitoring.send_rate_recommendation(log).collect()}
    want = {}
    for account, ceiling in (("dryrun:local", 2000), ("ses:eu-west", 14)):
        ticks = {}
        for _, a, at, _, throttled in rows:
            if a == account:
                tick = start + timedelta(seconds=int((at - start).total_seconds()) // 2 * 2)
                ticks[tick] = ticks.get(tick, False) or throttled
        rate = min(200, ceiling)
        for tick in sorted(ticks):
            rate = max(min(50, ceiling), rate // 2) if ticks[tick] else min(ceiling, rate + 200)
            want[account, tick.replace(tzinfo=None)] = rate
    assert got == want
