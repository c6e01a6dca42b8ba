"""Send outcomes, recovery and lifecycle rules."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from sendwave.operators import outcomes
from sendwave.schemas import RECIPIENTS, TABLES

AS_OF = datetime(2026, 3, 30, tzinfo=timezone.utc)


def _recipients(spark, rows):
    """rows: (id, campaign_id, send_status, attempts, last_error, claimed_at)"""
    full = [
        (i, c, f"u{i}@x.io", "", s, "unknown", a, e, f"k{i}", None, cl, AS_OF - timedelta(days=1))
        for i, c, s, a, e, cl in rows
    ]
    return spark.createDataFrame(full, RECIPIENTS)


def _wave(spark, rows):
    return spark.createDataFrame(rows, "recipient_id long, campaign_id string, chunk long, attempt int, verdict string")


def _results(spark, rows):
    return spark.createDataFrame(
        [(c, 0, b, r, a, s, p, m, e) for c, b, r, a, s, p, m, e in rows],
        "campaign_id string, chunk long, batch int, recipient_id long, attempt int, status string, "
        "permanent boolean, provider_message_id string, error string",
    )


def test_transient_failure_retries_then_exhausts(spark):
    wave = _wave(spark, [(1, "c", 0, 2, "sendable"), (2, "c", 0, 3, "sendable"), (3, "c", 0, 1, "invalid")])
    res = _results(spark, [("c", 0, 1, 2, "failed", False, None, "Boom"), ("c", 0, 2, 3, "failed", False, None, None)])
    got = {r.recipient_id: (r.outcome, r.error) for r in outcomes.classify_outcomes(wave, res).collect()}
    assert got == {1: ("retry", "Boom"), 2: ("exhausted", "transient"), 3: ("invalid", None)}


def test_throttle_gives_back_the_attempt(spark):
    rec = _recipients(spark, [(1, "c", "sending", 3, "old", AS_OF)])
    oc = spark.createDataFrame([(1, "c", 0, 3, "throttled", None, None)],
                               "recipient_id long, campaign_id string, chunk long, attempt int, outcome string, provider_message_id string, error string")
    nxt, changed = outcomes.apply_outcomes(rec, oc, AS_OF)
    r = changed.collect()[0]
    assert (r.send_status, r.attempts, r.last_error, r.claimed_at) == ("pending", 2, "old", None)
    # A replay of the same outcome changes nothing.
    again = outcomes.apply_outcomes(nxt, oc, AS_OF)[1]
    assert again.count() == 0


def test_throttle_propagates_to_later_batches(spark):
    res = _results(spark, [
        ("c", 0, 1, 1, "sent", False, "m1", None),
        ("c", 1, 2, 1, "throttled", False, None, None),
        ("c", 2, 3, 1, "sent", False, "m3", None),
    ])
    got = {r.recipient_id: r.status for r in outcomes.propagate_throttle(res).collect()}
    assert got == {1: "sent", 2: "throttled", 3: "throttled"}


def test_ses_whole_batch_rule(spark):
    rows = [
        ("c", 0, 0, 1, 1, "k1", True, "m1", None), ("c", 0, 0, 2, 1, "k2", False, None, "ThrottlingException"),
        ("c", 0, 1, 3, 1, "k3", False, None, "MessageRejected"), ("c", 0, 1, 4, 1, "k4", False, None, "TooManyRequestsException"),
        ("c", 0, 2, 5, 1, "k5", True, None, None), ("c", 0, 2, 5, 1, "k5", True, None, None),
        ("c", 0, 2, 6, 1, "k6", False, None, None),
    ]
    df = spark.createDataFrame(rows, "campaign_id string, chunk long, batch int, recipient_id long, attempt int, "
                                     "idempotency_key string, ok boolean, message_id string, error_name string")
    got = {r.recipient_id: (r.status, r.permanent, r.provider_message_id, r.error)
           for r in outcomes.normalize_ses_responses(df).collect()}
    assert got == {
        1: ("sent", False, "m1", None), 2: ("failed", False, None, "ThrottlingException"),
        3: ("throttled", False, None, None), 4: ("throttled", False, None, None),
        5: ("sent", False, "ses-k5", None), 6: ("failed", False, None, "UnknownError"),
    }


def test_resend_batches_by_position(spark):
    wave = spark.createDataFrame(
        [("c", 0, 0, 0, 1, 1, "k1"), ("c", 0, 0, 1, 2, 1, "k2"), ("c", 0, 1, 0, 3, 1, "k3"), ("c", 0, 2, 0, 4, 1, "k4")],
        "campaign_id string, chunk long, batch int, pos int, recipient_id long, attempt int, idempotency_key string",
    )
    resp = spark.createDataFrame(
        [("c", 0, 0, True, ["r1"], None), ("c", 0, 1, False, None, "HTTP 429 Too Many Requests"), ("c", 0, 2, False, None, "")],
        "campaign_id string, chunk long, batch int, ok boolean, ids array<string>, error_name string",
    )
    got = {r.recipient_id: (r.status, r.provider_message_id, r.error) for r in outcomes.normalize_resend_responses(wave, resp).collect()}
    assert got == {1: ("sent", "r1", None), 2: ("sent", "resend-k2", None), 3: ("throttled", None, None),
                   4: ("failed", None, "resend batch error")}


def test_wave_record_writes_its_side_tables(spark, root):
    import glob
    import os

    from sendwave.plans import send
    from sendwave.sources.tables import read_table, shared_dir

    send.send_wave_record(spark, root).count()
    base = shared_dir(spark).replace("file:", "")
    run = max(glob.glob(f"{base}/sendwave/send_wave_record/*"), key=os.path.getmtime)
    for name in ("outcomes", "recipients", "audit_events_appended", "counter_deltas", "retry_ranges", "campaigns"):
        assert os.path.exists(f"{run}/{name}/_SUCCESS"), name
    appended = spark.read.parquet(f"{run}/audit_events_appended")
    top = read_table(spark, root, "audit_events").agg(F.max("id")).first()[0]
    assert appended.count() > 0
    assert appended.filter(F.col("id") <= top).count() == 0
    assert appended.select("id").distinct().count() == appended.count()
    state = spark.read.parquet(f"{run}/recipients")
    assert state.count() == read_table(spark, root, "recipients").count()
    assert state.select("id").distinct().count() == state.count()


def _latest_run(spark, job):
    import glob
    import os

    from sendwave.sources.tables import shared_dir

    base = shared_dir(spark).replace("file:", "")
    return max(glob.glob(f"{base}/sendwave/{job}/*"), key=os.path.getmtime)


def test_wave_prepare_writes_outbox_by_provider(spark, root):
    import os

    from sendwave.plans import send

    prepared = send.send_wave_prepare(spark, root)
    run = _latest_run(spark, "send_wave_prepare")
    providers = sorted(d.split("=", 1)[1] for d in os.listdir(f"{run}/outbox") if d.startswith("provider="))
    assert providers and set(providers) <= {"ses", "resend", "dryrun"}
    outbox = spark.read.parquet(f"{run}/outbox")
    sendable = prepared.filter("verdict = 'sendable'").count()
    assert outbox.agg(F.sum("messages")).first()[0] == sendable
    screened = spark.read.parquet(f"{run}/outcomes")
    assert screened.count() == prepared.filter("verdict <> 'sendable'").count()


def test_feedback_ingest_writes_its_side_tables(spark, root):
    import os

    from sendwave.plans import feedback as feedback_jobs

    feedback_jobs.feedback_ingest_batch(spark, root).count()
    run = _latest_run(spark, "feedback_ingest_batch")
    for name in ("parsed", "rejects", "orphans", "new_events", "audit_events_appended", "delivery_changes",
                 "counter_deltas", "new_suppression", "suppression"):
        assert os.path.exists(f"{run}/{name}/_SUCCESS"), name


def test_registration_checks_in_order(spark):
    from sendwave.operators import audience

    reqs = spark.createDataFrame(
        [("1", "", "", "", None, "ses"), ("2", " ", "s", "b", "f@x.io", "SES"), ("3", "n", "s", "", None, "ses"),
         ("4", "n", "s", "b", None, "resend"), ("5", "n", "", "b", None, "")],
        "id string, name string, subject string, body_template string, from_email string, provider string",
    )
    got = {r.id: (r.accepted, r.reject_reason, r.status, r.from_email) for r in audience.register_campaigns(reqs).collect()}
    assert got == {
        "1": (False, "name", None, "news@mail.example"),
        "2": (False, "provider", None, "f@x.io"),
        "3": (False, "body_template", None, "news@mail.example"),
        "4": (True, None, "draft", "news@mail.example"),
        "5": (False, "subject", None, "news@mail.example"),
    }
