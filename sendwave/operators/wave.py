"""One send wave: claim, screen, batch, link and render.

A wave is expressed as joins and windows over the recipients table. Windows
are partitioned by (campaign, chunk) where a chunk holds at most
``chunk_size`` ids, so a campaign holding most of the rows is spread over as
many tasks as it has chunks. Rendering happens after batching, so message
bodies are never shuffled.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sendwave import params
from sendwave.functions.address import JS_WHITESPACE, VALID_EMAIL_DUCKDB, is_valid_email, unsubscribe_url
from sendwave.functions.text import html_escape

NEXT_STATE_COLUMNS = (
    "id",
    "campaign_id",
    "email",
    "name",
    "send_status",
    "delivery_status",
    "attempts",
    "last_error",
    "idempotency_key",
    "provider_message_id",
    "claimed_at",
    "updated_at",
)


def _ts(value: datetime) -> Column:
    return F.lit(value).cast("timestamp")


def claim_pending(
    recipients: DataFrame,
    campaigns: DataFrame,
    as_of: datetime = params.AS_OF,
    id_range: tuple[int, int] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Select the next wave and return (next recipients, claimed rows).

    Pending rows of campaigns whose status is exactly 'running' (optionally
    only ids in an inclusive range) become 'sending' with one more attempt and
    ``claimed_at = updated_at = as_of``. Every other row is unchanged.
    """
    running = campaigns.filter(F.col("status") == "running").select(
        F.col("id").alias("campaign_id"), F.lit(True).alias("_running")
    )
    cond = (F.col("send_status") == "pending") & F.coalesce(F.col("_running"), F.lit(False))
    if id_range is not None:
        cond = cond & F.col("id").between(id_range[0], id_range[1])
    marked = recipients.join(running, "campaign_id", "left").withColumn("_claim", cond)
    now = _ts(as_of)
    nxt = marked.select(
        *[
            {
                "send_status": F.when(F.col("_claim"), F.lit("sending")).otherwise(F.col("send_status")),
                "attempts": F.when(F.col("_claim"), F.col("attempts") + 1).otherwise(F.col("attempts")),
                "claimed_at": F.when(F.col("_claim"), now).otherwise(F.col("claimed_at")),
                "updated_at": F.when(F.col("_claim"), now).otherwise(F.col("updated_at")),
            }.get(c, F.col(c)).alias(c)
            for c in NEXT_STATE_COLUMNS
        ],
        "_claim",
    )
    claimed = nxt.filter("_claim").drop("_claim")
    return nxt.drop("_claim"), claimed


def screen_recipients(claimed: DataFrame, suppression: DataFrame) -> DataFrame:
    """Add ``verdict``: 'invalid', else 'suppressed' (exact address match), else 'sendable'."""
    listed = suppression.select("email").distinct().withColumn("_suppressed", F.lit(True))
    verdict = (
        F.when(~is_valid_email(F.col("email")), "invalid")
        .when(F.col("_suppressed"), "suppressed")
        .otherwise("sendable")
    )
    joined = claimed.join(listed, "email", "left").withColumn("verdict", verdict)
    return joined.select(*claimed.columns, "verdict")


def batch_size_of(provider: Column) -> Column:
    """Messages per provider call: 50 for exactly 'ses', otherwise 100."""
    return F.when(provider == "ses", params.SES_BATCH_SIZE).otherwise(params.DEFAULT_BATCH_SIZE)


def assign_batches(
    screened: DataFrame, campaigns: DataFrame, chunk_size: int = params.CHUNK_SIZE
) -> DataFrame:
    """Add chunk to every screened row and batch, pos to sendable ones.

    ``chunk = (id - lowest screened id of the campaign) div chunk_size``.
    Sendable rows are numbered from 0 by id within (campaign, chunk);
    ``batch = n div size`` and ``pos = n mod size`` with the provider's batch
    size. Rows are dealt out by campaign and chunk, so a large campaign spreads
    over many tasks and no window holds more than a chunk.
    """
    lows = screened.groupBy("campaign_id").agg(F.min("id").alias("_lo"))
    sizes = campaigns.select(
        F.col("id").alias("campaign_id"), batch_size_of(F.col("provider")).alias("_size")
    )
    with_chunk = (
        screened.join(lows, "campaign_id")
        .join(sizes, "campaign_id", "left")
        .withColumn("_size", F.coalesce(F.col("_size"), F.lit(params.DEFAULT_BATCH_SIZE)))
        .withColumn("chunk", F.floor((F.col("id") - F.col("_lo")) / chunk_size).cast("long"))
        .repartition("campaign_id", "chunk")
    )
    sendable = F.col("verdict") == "sendable"
    w = Window.partitionBy("campaign_id", "chunk").orderBy("id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    n = F.count_if(sendable).over(w) - 1
    return (
        with_chunk.withColumn("_n", n)
        .withColumn("batch", F.when(sendable, (F.col("_n") / F.col("_size")).cast("int")))
        .withColumn("pos", F.when(sendable, (F.col("_n") % F.col("_size")).cast("int")))
        .drop("_lo", "_size", "_n")
    )


def unsubscribe_links(recipients: DataFrame, base_url: str = params.DEFAULT_BASE_URL) -> DataFrame:
    """Each recipient's one-click unsubscribe link."""
    return recipients.select(
        "id", "campaign_id", unsubscribe_url(base_url, F.col("campaign_id"), F.col("email")).alias("unsubscribe_url")
    )


# A placeholder: '{{', optional whitespace, a key of word characters, optional
# whitespace, '}}'.
_WS = f"[{JS_WHITESPACE}]*"
PLACEHOLDER = r"\{\{" + _WS + r"[A-Za-z0-9_]+" + _WS + r"\}\}"
PLACEHOLDER_KEY = r"\{\{" + _WS + r"([A-Za-z0-9_]+)" + _WS + r"\}\}"


def compile_templates(campaigns: DataFrame) -> DataFrame:
    """Split each campaign's subject and body into literal parts and keys.

    Done once per campaign, so per-message rendering is an array zip with no
    regular expression work.
    """
    def parts(col: str) -> list[Column]:
        return [
            F.split(F.col(col), PLACEHOLDER, -1).alias(f"{col}_lits"),
            F.regexp_extract_all(F.col(col), F.lit(PLACEHOLDER_KEY), 1).alias(f"{col}_keys"),
        ]

    return campaigns.select(
        F.col("id").alias("campaign_id"),
        "provider",
        "from_email",
        *parts("subject"),
        *parts("body_template"),
    )


def _merge(lits: Column, keys: Column, values: dict[str, Column]) -> Column:
    def value_of(k: Column) -> Column:
        out = F.lit("")
        for name, v in reversed(list(values.items())):
            out = F.when(k == name, v).otherwise(out)
        return out

    pieces = F.transform(keys, lambda k, i: F.concat(F.get(lits, i), value_of(k)))
    return F.concat(F.array_join(pieces, ""), F.element_at(lits, -1))


def render_messages(
    rows: DataFrame,
    templates: DataFrame,
    base_url: str = params.DEFAULT_BASE_URL,
    escape_subject: bool = True,
) -> DataFrame:
    """Mail-merge subject and HTML body for each row (id, campaign_id, email, name).

    Keys are case-sensitive: ``name``, ``email`` and ``unsubscribeUrl``;
    any other key renders empty. Values are HTML-escaped, template text is
    not, and output is never rescanned. ``templates`` comes from
    :func:`compile_templates`. Adds subject, html and unsubscribe_url.
    """
    url = unsubscribe_url(base_url, F.col("campaign_id"), F.col("email"))
    raw = {
        "name": F.coalesce(F.col("name"), F.lit("")),
        "email": F.coalesce(F.col("email"), F.lit("")),
        "unsubscribeUrl": F.col("unsubscribe_url"),
    }
    escaped = {k: html_escape(v) for k, v in raw.items()}
    t = templates.select("campaign_id", "subject_lits", "subject_keys", "body_template_lits", "body_template_keys")
    return (
        rows.withColumn("unsubscribe_url", url)
        .join(t, "campaign_id", "left")
        .withColumn(
            "subject",
            _merge(F.col("subject_lits"), F.col("subject_keys"), escaped if escape_subject else raw),
        )
        .withColumn("html", _merge(F.col("body_template_lits"), F.col("body_template_keys"), escaped))
        .drop("subject_lits", "subject_keys", "body_template_lits", "body_template_keys")
    )


def prepare_wave(
    claimed: DataFrame,
    campaigns: DataFrame,
    suppression: DataFrame,
    chunk_size: int = params.CHUNK_SIZE,
    base_url: str = params.DEFAULT_BASE_URL,
    attempt: Column | None = None,
    escape_subject: bool = True,
) -> DataFrame:
    """Screen, batch and render claimed rows.

    One row per claimed row: campaign_id, recipient_id, attempt, verdict,
    chunk, batch, pos, to_email, subject, html, unsubscribe_url, plus the
    provider, sender and idempotency key the outbox needs. Batch places and
    messages are NULL unless the verdict is 'sendable'. The compiled
    templates join once per row (one row per campaign, so the planner can
    broadcast them) and only sendable rows are merged.
    """
    batched = assign_batches(screen_recipients(claimed, suppression), campaigns, chunk_size)
    sendable = F.col("verdict") == "sendable"
    url = unsubscribe_url(base_url, F.col("campaign_id"), F.col("email"))
    raw = {
        "name": F.coalesce(F.col("name"), F.lit("")),
        "email": F.coalesce(F.col("email"), F.lit("")),
        "unsubscribeUrl": F.col("_url"),
    }
    escaped = {k: html_escape(v) for k, v in raw.items()}
    return (
        batched.join(compile_templates(campaigns), "campaign_id", "left")
        .withColumn("_url", F.when(sendable, url))
        .select(
            "campaign_id",
            F.col("id").alias("recipient_id"),
            (attempt if attempt is not None else F.col("attempts")).cast("int").alias("attempt"),
            "verdict",
            "chunk",
            "batch",
            "pos",
            F.col("email").alias("to_email"),
            F.when(sendable, _merge(F.col("subject_lits"), F.col("subject_keys"), escaped if escape_subject else raw)).alias("subject"),
            F.when(sendable, _merge(F.col("body_template_lits"), F.col("body_template_keys"), escaped)).alias("html"),
            F.col("_url").alias("unsubscribe_url"),
            "name",
            "idempotency_key",
            "provider",
            "from_email",
        )
    )


def suppression_coverage(recipients: DataFrame, suppression: DataFrame) -> DataFrame:
    """Per campaign with open rows: how many would be dropped as invalid or suppressed."""
    open_rows = recipients.filter(F.col("send_status").isin("pending", "sending")).select(
        "id", "campaign_id", "email"
    )
    screened = screen_recipients(open_rows, suppression)
    return screened.groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("open_rows"),
        F.count_if(F.col("verdict") == "invalid").cast("long").alias("invalid"),
        F.count_if(F.col("verdict") == "suppressed").cast("long").alias("suppressed"),
        F.count_if(F.col("verdict") == "sendable").cast("long").alias("sendable"),
    )


def outbox_safety_check(prepared: DataFrame, suppression: DataFrame) -> DataFrame:
    """Sendable rows whose address is invalid or suppressed; empty when all is well."""
    sendable = prepared.filter(F.col("verdict") == "sendable")
    sup = suppression.select(F.col("email").alias("to_email")).distinct().withColumn("_hit", F.lit(True))
    return (
        sendable.join(sup, "to_email", "left")
        .filter(~is_valid_email(F.col("to_email")) | F.coalesce(F.col("_hit"), F.lit(False)))
        .select("recipient_id", "campaign_id", "to_email")
    )


def export_outbox(prepared: DataFrame, ses_configuration_set: str | None = None) -> DataFrame:
    """Provider-ready request JSON for every sendable message.

    SES: one request per message with UTF-8 subject and HTML body. Resend: one
    JSON array per batch, ordered by position, each item carrying the RFC 8058
    one-click unsubscribe headers. Any other provider name routes to dryrun,
    one request per message. Columns: provider, campaign_id, chunk, batch,
    recipient_id (NULL for a Resend batch), messages, request.
    """
    sendable = prepared.filter(F.col("verdict") == "sendable").withColumn(
        "route", F.when(F.col("provider").isin("ses", "resend"), F.col("provider")).otherwise("dryrun")
    )
    ses_fields = [
        F.col("from_email").alias("FromEmailAddress"),
        F.struct(F.array(F.col("to_email")).alias("ToAddresses")).alias("Destination"),
        F.struct(
            F.struct(
                F.struct(F.col("subject").alias("Data"), F.lit("UTF-8").alias("Charset")).alias("Subject"),
                F.struct(
                    F.struct(F.col("html").alias("Data"), F.lit("UTF-8").alias("Charset")).alias("Html")
                ).alias("Body"),
            ).alias("Simple")
        ).alias("Content"),
    ]
    if ses_configuration_set:
        ses_fields.append(F.lit(ses_configuration_set).alias("ConfigurationSetName"))
    per_message = sendable.filter(F.col("route") != "resend").select(
        F.col("route").alias("provider"),
        "campaign_id",
        "chunk",
        "batch",
        "recipient_id",
        F.lit(1).cast("long").alias("messages"),
        F.when(F.col("route") == "ses", F.to_json(F.struct(*ses_fields)))
        .otherwise(
            F.to_json(
                F.struct(
                    F.col("from_email").alias("from"),
                    F.col("to_email").alias("to"),
                    "subject",
                    "html",
                    F.col("idempotency_key").alias("idempotencyKey"),
                )
            )
        )
        .alias("request"),
    )
    item = F.struct(
        F.col("from_email").alias("from"),
        F.array(F.col("to_email")).alias("to"),
        "subject",
        "html",
        F.struct(
            F.concat(F.lit("<"), F.col("unsubscribe_url"), F.lit(">")).alias("List-Unsubscribe"),
            F.lit("List-Unsubscribe=One-Click").alias("List-Unsubscribe-Post"),
        ).alias("headers"),
    )
    # A batch holds at most 100 messages, so collecting one is bounded.
    per_batch = (
        sendable.filter(F.col("route") == "resend")
        .groupBy("campaign_id", "chunk", "batch")
        .agg(F.sort_array(F.collect_list(F.struct(F.col("pos"), item.alias("item")))).alias("_items"))
        .select(
            F.lit("resend").alias("provider"),
            "campaign_id",
            "chunk",
            "batch",
            F.lit(None).cast("long").alias("recipient_id"),
            F.size("_items").cast("long").alias("messages"),
            F.to_json(F.transform("_items", lambda x: x["item"])).alias("request"),
        )
    )
    return per_message.unionByName(per_batch)


# DuckDB statement of the claimed rows of the next wave at the default as_of.
CLAIM_PENDING_SQL = """
SELECT r.id, r.campaign_id, 'sending' AS send_status, r.attempts + 1 AS attempts,
       TIMESTAMPTZ '2026-03-30 00:00:00+00' AS claimed_at, TIMESTAMPTZ '2026-03-30 00:00:00+00' AS updated_at
FROM recipients r JOIN campaigns c ON c.id = r.campaign_id
WHERE r.send_status = 'pending' AND c.status = 'running'
"""

_VALID = VALID_EMAIL_DUCKDB.replace("email", "r.email")

# DuckDB statement of the verdicts of the next wave's claimed rows.
SCREEN_RECIPIENTS_SQL = f"""
SELECT r.id, r.campaign_id, r.email,
       CASE WHEN NOT {_VALID} THEN 'invalid'
            WHEN r.email IN (SELECT email FROM suppression) THEN 'suppressed' ELSE 'sendable' END AS verdict
FROM recipients r JOIN campaigns c ON c.id = r.campaign_id
WHERE r.send_status = 'pending' AND c.status = 'running'
"""

# DuckDB statement of chunk, batch and position of the next wave's sendable rows.
ASSIGN_BATCHES_SQL = f"""
WITH s AS ({SCREEN_RECIPIENTS_SQL}),
k AS (
  SELECT s.id, s.campaign_id, s.verdict,
         (s.id - min(s.id) OVER (PARTITION BY s.campaign_id)) // 500 AS chunk,
         CASE WHEN c.provider = 'ses' THEN 50 ELSE 100 END AS size
  FROM s LEFT JOIN campaigns c ON c.id = s.campaign_id
),
n AS (SELECT *, row_number() OVER (PARTITION BY campaign_id, chunk ORDER BY id) - 1 AS n FROM k WHERE verdict = 'sendable')
SELECT id, campaign_id, CAST(chunk AS BIGINT) AS chunk, CAST(n // size AS INTEGER) AS batch, CAST(n % size AS INTEGER) AS pos FROM n
"""

# DuckDB statement of open rows per campaign that screening would drop.
SUPPRESSION_COVERAGE_SQL = f"""
WITH v AS (
  SELECT r.campaign_id,
         CASE WHEN NOT {_VALID} THEN 'invalid'
              WHEN r.email IN (SELECT email FROM suppression) THEN 'suppressed' ELSE 'sendable' END AS verdict
  FROM recipients r WHERE r.send_status IN ('pending', 'sending')
)
SELECT campaign_id, CAST(count(*) AS BIGINT) AS open_rows,
       CAST(count(*) FILTER (WHERE verdict = 'invalid') AS BIGINT) AS invalid,
       CAST(count(*) FILTER (WHERE verdict = 'suppressed') AS BIGINT) AS suppressed,
       CAST(count(*) FILTER (WHERE verdict = 'sendable') AS BIGINT) AS sendable
FROM v GROUP BY campaign_id
"""

# DuckDB statement of every recipient's unsubscribe link.
UNSUBSCRIBE_LINKS_SQL = """
SELECT id, campaign_id,
       'https://u.example/unsub?t=' || replace(replace(replace(to_base64(encode(campaign_id || ':' || email)), '+', '-'), '/', '_'), '=', '')
         AS unsubscribe_url
FROM recipients
"""

# DuckDB statement of the outbox safety law: sendable rows of the next wave
# whose address is invalid or suppressed. It states that none exist.
OUTBOX_SAFETY_CHECK_SQL = f"""
SELECT id AS recipient_id, campaign_id, email AS to_email
FROM ({SCREEN_RECIPIENTS_SQL})
WHERE verdict = 'sendable' AND (NOT {VALID_EMAIL_DUCKDB} OR email IN (SELECT email FROM suppression))
"""

_WS_SQL = "[\\t\\n\\x0B\\f\\r \\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}\\x{FEFF}]*"
_PH_SQL = "\\{\\{" + _WS_SQL + "[A-Za-z0-9_]+" + _WS_SQL + "\\}\\}"
_PHK_SQL = "\\{\\{" + _WS_SQL + "([A-Za-z0-9_]+)" + _WS_SQL + "\\}\\}"


def _esc_sql(x: str) -> str:
    return (
        f"replace(replace(replace(replace(replace({x}, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), "
        f"'\"', '&quot;'), '''', '&#39;')"
    )


def _merge_sql(lits: str, keys: str) -> str:
    return (
        f"array_to_string(list_transform({keys}, lambda k, i: {lits}[i] || CASE k WHEN 'name' THEN vn "
        f"WHEN 'email' THEN ve WHEN 'unsubscribeUrl' THEN vu ELSE '' END), '') || {lits}[len({lits})]"
    )


_URL_SQL = (
    "'https://u.example/unsub?t=' || replace(replace(replace(to_base64(encode(campaign_id || ':' || email)), "
    "'+', '-'), '/', '_'), '=', '')"
)

# DuckDB statement of the next wave's rendered messages.
RENDER_MESSAGES_SQL = f"""
WITH t AS (
  SELECT id AS campaign_id,
         string_split_regex(subject, '{_PH_SQL}') AS sl, regexp_extract_all(subject, '{_PHK_SQL}', 1) AS sk,
         string_split_regex(body_template, '{_PH_SQL}') AS bl, regexp_extract_all(body_template, '{_PHK_SQL}', 1) AS bk
  FROM campaigns
), v AS (
  SELECT s.id, s.campaign_id, {_esc_sql("coalesce(r.name, '')")} AS vn, {_esc_sql("s.email")} AS ve,
         {_esc_sql(_URL_SQL.replace("campaign_id", "s.campaign_id").replace("email)", "s.email)"))} AS vu, t.sl, t.sk, t.bl, t.bk
  FROM ({SCREEN_RECIPIENTS_SQL}) s JOIN recipients r ON r.id = s.id JOIN t ON t.campaign_id = s.campaign_id
  WHERE s.verdict = 'sendable'
)
SELECT id, campaign_id, {_merge_sql("sl", "sk")} AS subject, {_merge_sql("bl", "bk")} AS html FROM v
"""

# DuckDB statement of the prepared wave: placement and messages of every claimed row.
SEND_WAVE_PREPARE_SQL = f"""
SELECT s.campaign_id, s.id AS recipient_id, r.attempts + 1 AS attempt, s.verdict,
       CAST((s.id - min(s.id) OVER (PARTITION BY s.campaign_id)) // 500 AS BIGINT) AS chunk,
       a.batch, a.pos, s.email AS to_email, m.subject, m.html,
       CASE WHEN s.verdict = 'sendable' THEN {_URL_SQL.replace("campaign_id", "s.campaign_id").replace("email)", "s.email)")} END
         AS unsubscribe_url
FROM ({SCREEN_RECIPIENTS_SQL}) s
JOIN recipients r ON r.id = s.id
LEFT JOIN ({ASSIGN_BATCHES_SQL}) a ON a.id = s.id
LEFT JOIN ({RENDER_MESSAGES_SQL}) m ON m.id = s.id
"""
