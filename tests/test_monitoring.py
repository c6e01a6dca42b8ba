"""Breaker, send-rate, token-bucket and throughput rules."""

from datetime import datetime, timedelta, timezone

from sendwave.operators import monitoring
from sendwave.schemas import SNAPSHOTS

T0 = datetime(2026, 3, 10, tzinfo=timezone.utc)


def _frames(spark, rows):
    out = []
    for sec, status, d, b, c in rows:
        out.append(("c1", T0 + timedelta(seconds=sec), status, 10000, 0, 0, d + b + c, 0, 0, d, b, c, 0, 0))
    return spark.createDataFrame(out, SNAPSHOTS)


def test_breaker_cycle(spark):
    snaps = _frames(spark, [(0, "running", 400, 100, 0), (28, "paused", 400, 100, 0), (30, "paused", 400, 100, 0),
                            (32, "running", 900, 100, 0), (34, "running", 900, 100, 0)])
    got = [(int((r.ts - T0.replace(tzinfo=None)).total_seconds()) if r.ts.tzinfo is None else int((r.ts - T0).total_seconds()),
            r.to_state, r.pause, r.resume)
           for r in monitoring.reputation_breaker(snaps).orderBy("ts").collect()]
    assert got == [(0, "OPEN", True, False), (30, "HALF_OPEN", False, True), (32, "CLOSED", False, False), (34, "OPEN", True, False)]


def _log(spark, rows):
    data = [(i, acct, T0 + timedelta(milliseconds=ms), size, thr) for i, (acct, ms, size, thr) in enumerate(rows)]
    return spark.createDataFrame(data, "seq long, account string, ts timestamp, size long, throttled boolean")


def test_rate_rule(spark):
    ticks = [False, False, True, True, True, True, None, False]
    rows = [("dryrun:local", i * 2000, 10, t) for i, t in enumerate(ticks) if t is not None]
    got = [r.rate for r in monitoring.send_rate_recommendation(_log(spark, rows)).orderBy("tick").collect()]
    assert got == [400, 600, 300, 150, 75, 50, 250]
    ses = [("ses:eu-west", 0, 5, True), ("ses:eu-west", 2000, 5, False)]
    assert [r.rate for r in monitoring.send_rate_recommendation(_log(spark, ses)).orderBy("tick").collect()] == [14, 14]


def test_token_bucket_audit(spark):
    rows = [("a", 0, 100, False), ("a", 500, 50, False), ("a", 600, 50, False)]
    got = [(r.over, r.wait_ms, r.deficit) for r in monitoring.rate_limit_audit(_log(spark, rows), rate=100).orderBy("seq").collect()]
    assert got == [(False, 0, 100.0), (False, 0, 100.0), (True, 400, 140.0)]


def test_token_bucket_blocks_agree_with_a_loop(spark):
    import random

    rnd = random.Random(7)
    rows, t = [], 0
    for _ in range(400):
        t += rnd.choice([0, 10, 50, 300, 2500, 900_000])
        rows.append((rnd.choice(["a", "b"]), t, rnd.randint(0, 100), False))
    got = {r.seq: (r.deficit, r.over, r.wait_ms) for r in monitoring.rate_limit_audit(_log(spark, rows), rate=400, block_s=60).collect()}
    state = {}
    for seq, (acct, ms, size, _) in enumerate(rows):
        d, last = state.get(acct, (0.0, None))
        from fractions import Fraction
        d = Fraction(d)
        if last is not None:
            d = max(Fraction(0), d - Fraction(400 * (ms - last), 1000))
        d += size
        cap = max(400, size)
        over = d > cap
        wait = -((-(d - cap) * 1000) // 400) if over else 0
        state[acct] = (d, ms)
        assert got[seq] == (float(d), over, int(wait)), seq


def test_throughput_eta(spark):
    rows = []
    for sec, processed in [(0, 0), (1, 100), (2, 90)]:
        rows.append(("c1", T0 + timedelta(seconds=sec), "running", 1000, 0, 0, processed, 0, 0, 0, 0, 0, 0, 0))
    got = [(r.throughput, r.eta_s) for r in monitoring.throughput_eta(spark.createDataFrame(rows, SNAPSHOTS)).orderBy("second").collect()]
    assert got == [(0, None), (100, 9.0), (0, None)]


def test_rate_rule_slow_down_and_fixed_mode(spark):
    rows = [("dryrun:local", i * 2000, 10, False) for i in range(3)]
    alerts = spark.createDataFrame([("dryrun:local", T0 + timedelta(seconds=2)), ("dryrun:local", T0 + timedelta(seconds=10))],
                                   "account string, tick timestamp")
    got = [r.rate for r in monitoring.send_rate_recommendation(_log(spark, rows), alerts=alerts).orderBy("tick").collect()]
    assert got == [400, 50, 250]
    fixed = [r.rate for r in monitoring.send_rate_recommendation(_log(spark, rows), fixed=True).orderBy("tick").collect()]
    assert fixed == [2000, 2000, 2000]


def test_throughput_eta_across_midnight(spark):
    rows = []
    base = datetime(2026, 3, 10, 23, 59, 59, tzinfo=timezone.utc)
    for sec, processed in [(0, 10), (1, 30), (3, 70)]:
        rows.append(("c1", base + timedelta(seconds=sec), "running", 1000, 0, 0, processed, 0, 0, 0, 0, 0, 0, 0))
    got = [r.throughput for r in monitoring.throughput_eta(spark.createDataFrame(rows, SNAPSHOTS)).orderBy("second").collect()]
    assert got == [0, 20, 20]
