"""Addresses, templates and unsubscribe tokens."""

from pyspark.sql import functions as F

from sendwave.functions.address import is_valid_email
from sendwave.operators import feedback as fb
from sendwave.operators import wave


def test_address_rules(spark):
    valid = ["a@b.co", "a@b..c", "a:b@c.de", "é@ü.de", "x" * 247 + "@b.co" + "m" * 2, "\U0001F600" * 124 + "@b.co"]
    invalid = [None, "", "a@b", "a@@b.c", "@b.c", "a@.c", "a@b.", "a@b.co\n", "a b@c.de", "a b@c.de",
               "x" * 248 + "@b.co" + "m" * 2, "\U0001F600" * 125 + "@b.co"]
    rows = [(v, True) for v in valid] + [(v, False) for v in invalid]
    df = spark.createDataFrame(rows, "email string, want boolean")
    got = df.select("email", "want", is_valid_email(F.col("email")).alias("got")).collect()
    assert [(r.email, r.got) for r in got] == [(r.email, r.want) for r in got]


def _render(spark, template, name, email="a@b.co"):
    camps = spark.createDataFrame(
        [("c1", template, template, "ses", "x@y.z")], "id string, subject string, body_template string, provider string, from_email string"
    )
    rows = spark.createDataFrame([(1, "c1", email, name)], "id long, campaign_id string, email string, name string")
    out = wave.render_messages(rows, wave.compile_templates(camps), "https://u.example/unsub").collect()[0]
    return out.subject, out.html


def test_templates(spark):
    cases = [
        ("Hi {{ name }}!", "O'Neil & <Co>", "Hi O&#39;Neil &amp; &lt;Co&gt;!"),
        ("{{name}}{{name}}", "$1", "$1$1"),
        ("<b>{{name}}</b>", "{{email}}", "<b>{{email}}</b>"),
        ("[{{Name}}{{nope}}]", "Al", "[]"),
        ("{{a-b}} {{}}", "Al", "{{a-b}} {{}}"),
        ("{{{name}}}", "Al", "{Al}"),
        ("{{constructor}}|{{email}}", "Al", "|a@b.co"),
    ]
    for template, name, want in cases:
        subject, html = _render(spark, template, name)
        assert html == want and subject == want, (template, html)


def test_unsubscribe_url_in_body(spark):
    _, html = _render(spark, '<a href="{{unsubscribeUrl}}">x</a>', "Al")
    assert html == '<a href="https://u.example/unsub?t=YzE6YUBiLmNv">x</a>'


def test_tokens_decode_and_reject(spark):
    # Tokens below are made up for the test.
    rows = [("YzE6YUBiLmNv",), ("YzE6",), ("OmFAYi5jbw",), ("!!!",), ("",), (None,), ("YzE6YTpiQGMuZGU",), ("YzE6YUBiLmNv",)]
    df = spark.createDataFrame(rows, "token string").withColumn("received_at", F.current_timestamp())
    got = [(r.accepted, r.campaign_id, r.email) for r in fb.decode_unsubscribe_tokens(df).collect()]
    assert got == [
        (True, "c1", "a@b.co"), (False, None, None), (False, None, None), (False, None, None),
        (False, None, None), (False, None, None), (True, "c1", "a:b@c.de"), (True, "c1", "a@b.co"),
    ]


def test_link_then_decode_round_trip(spark):
    emails = ["a@b.co", "ü" * 40 + "@example.com", "x" * 200 + "@y.z", "q+1@d.e"]
    recips = spark.createDataFrame([(i, "6ecd18ad-a2ee-40ef-bbeb-000000000000", e) for i, e in enumerate(emails)],
                                   "id long, campaign_id string, email string")
    links = wave.unsubscribe_links(recips, "https://u.example/unsub")
    toks = links.select(F.substring_index("unsubscribe_url", "?t=", -1).alias("token"), F.current_timestamp().alias("received_at"))
    assert all("=" not in r.token and "\n" not in r.token for r in toks.collect())
    decoded = fb.decode_unsubscribe_tokens(toks).collect()
    assert sorted(r.email for r in decoded) == sorted(emails)
    assert all(r.accepted and r.campaign_id == "6ecd18ad-a2ee-40ef-bbeb-000000000000" for r in decoded)


def test_outbox_requests(spark):
    import json

    rows = [
        ("c1", 0, 0, 1, 10, 1, "sendable", "x@y.io", "S", "<p>1</p>", "https://u/1", "n", "k10", "ses", "f@x.io"),
        ("c2", 0, 0, 1, 21, 1, "sendable", "b@y.io", "S2", "<p>b</p>", "https://u/b", "n", "k21", "resend", "g@x.io"),
        ("c2", 0, 0, 0, 20, 1, "sendable", "a@y.io", "S2", "<p>a</p>", "https://u/a", "n", "k20", "resend", "g@x.io"),
        ("c3", 0, 0, 0, 30, 1, "sendable", "z@y.io", "S3", "<p>z</p>", "https://u/z", "n", "k30", "SES", "h@x.io"),
        ("c3", 0, None, None, 31, 1, "invalid", "bad", None, None, None, "n", "k31", "SES", "h@x.io"),
    ]
    cols = ("campaign_id string, chunk long, batch int, pos int, recipient_id long, attempt int, verdict string, "
            "to_email string, subject string, html string, unsubscribe_url string, name string, idempotency_key string, "
            "provider string, from_email string")
    out = {(r.provider, r.campaign_id): r for r in wave.export_outbox(spark.createDataFrame(rows, cols)).collect()}
    assert set(out) == {("ses", "c1"), ("resend", "c2"), ("dryrun", "c3")}
    ses = json.loads(out[("ses", "c1")].request)
    assert ses["Destination"]["ToAddresses"] == ["x@y.io"]
    assert ses["Content"]["Simple"]["Body"]["Html"] == {"Data": "<p>1</p>", "Charset": "UTF-8"}
    batch = json.loads(out[("resend", "c2")].request)
    assert [m["to"] for m in batch] == [["a@y.io"], ["b@y.io"]]
    assert batch[0]["headers"] == {"List-Unsubscribe": "<https://u/a>", "List-Unsubscribe-Post": "List-Unsubscribe=One-Click"}
    assert out[("resend", "c2")].messages == 2
