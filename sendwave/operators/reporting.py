"""Counters, progress, reputation and campaign reports.

All reports are computed for every campaign in one pass over the recipients
table: one ``groupBy('campaign_id')`` whose partial aggregation runs before the
shuffle, so a campaign holding a large share of the rows costs no more than
any other.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sendwave import params
from sendwave.functions.ordering import global_position
from sendwave.functions.status import count_where
from sendwave.functions.text import json_string_member
from sendwave.schemas import COUNTERS, DELIVERY_COUNTERS, SEND_COUNTERS


def _counter_aggs() -> list[Column]:
    send = [count_where(F.col("send_status") == s, s) for s in SEND_COUNTERS]
    delivery = [
        count_where(F.col("delivery_status") == s, s) for s in DELIVERY_COUNTERS
    ]
    retried = count_where(F.col("attempts") > 1, "retried")
    dlq = count_where(
        (F.col("send_status") == "failed") & F.col("last_error").isin(*params.DEAD_LETTER_ERRORS),
        "dlq",
    )
    return [*send, *delivery, retried, dlq]


def campaign_stats_recount(
    campaigns: DataFrame, recipients: DataFrame, with_rows: bool = False, keep: tuple[str, ...] = ()
) -> DataFrame:
    """The ten authoritative counters of every campaign, recounted from recipients.

    One row per campaign id, zero-filled; recipients of unknown campaigns are
    ignored. ``with_rows`` adds ``rows``, the campaign's recipient count;
    ``keep`` carries campaign columns along, so the campaigns table is read once.
    """
    aggs = _counter_aggs()
    if with_rows:
        aggs.append(F.count(F.lit(1)).alias("rows"))
    counts = recipients.groupBy("campaign_id").agg(*aggs)
    cols = list(COUNTERS) + (["rows"] if with_rows else [])
    return (
        campaigns.select(F.col("id").alias("campaign_id"), *keep)
        .join(counts, "campaign_id", "left")
        .select("campaign_id", *keep, *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in cols])
    )


def _progress(processed: Column, total: Column) -> Column:
    return F.when(total == 0, F.lit(0.0)).otherwise(F.try_divide(processed, total).cast("double"))


def provider_ceiling(provider: Column) -> Column:
    """Default send rate (messages per second) of a campaign's provider."""
    return (
        F.when(provider == "ses", params.SES_CEILING)
        .when(provider == "resend", params.RESEND_CEILING)
        .otherwise(params.DRYRUN_CEILING)
    )


def campaign_progress(campaigns: DataFrame, stats: DataFrame, rates: DataFrame | None = None) -> DataFrame:
    """Each campaign with its stored counters, processed count and progress.

    Missing counters are 0; ``progress = (sent + failed + suppressed) /
    total_recipients`` and is not clamped, so a shrunken audience can exceed 1.
    With ``rates`` (provider, rate_per_sec), a ``rate`` column is added: the
    provider's current rate, or its ceiling when missing or not positive.
    """
    s = stats.select("campaign_id", *COUNTERS)
    extra = ["provider"] if rates is not None else []
    joined = campaigns.select(
        F.col("id").alias("campaign_id"), "status", F.col("total_recipients").alias("total"), *extra
    ).join(s, "campaign_id", "left")
    counters = [F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in COUNTERS]
    processed = F.col("sent") + F.col("failed") + F.col("suppressed")
    out = (
        joined.select("campaign_id", "status", "total", *extra, *counters)
        .withColumn("processed", processed)
        .withColumn("progress", _progress(F.col("processed"), F.col("total")))
    )
    cols = ["campaign_id", "status", "total", "processed", "progress", *COUNTERS]
    if rates is None:
        return out.select(*cols)
    r = rates.select("provider", F.col("rate_per_sec").alias("_rate"))
    rate = F.when(F.col("_rate") > 0, F.col("_rate")).otherwise(provider_ceiling(F.col("provider")))
    return out.join(r, "provider", "left").select(*cols, rate.cast("long").alias("rate"))


def breach_columns(
    delivered: Column,
    bounced: Column,
    complained: Column,
    bounce_threshold: float = params.BOUNCE_THRESHOLD,
    complaint_threshold: float = params.COMPLAINT_THRESHOLD,
    min_sample: int = params.MIN_SAMPLE,
) -> dict[str, Column]:
    """Sample, rates, breach flag and reason over three delivery counters.

    Both rate tests are strict and a sample below ``min_sample`` never breaches.
    """
    sample = delivered + bounced + complained
    bounce_rate = F.try_divide(bounced.cast("double"), sample)
    complaint_rate = F.try_divide(complained.cast("double"), sample)
    big = sample >= min_sample
    bounce_hit = F.coalesce(big & (bounce_rate > bounce_threshold), F.lit(False))
    complaint_hit = F.coalesce(big & (complaint_rate > complaint_threshold), F.lit(False))
    return {
        "sample": sample.cast("long"),
        "bounce_rate": bounce_rate,
        "complaint_rate": complaint_rate,
        "breach": bounce_hit | complaint_hit,
        "reason": F.when(bounce_hit, "bounce").when(complaint_hit, "complaint"),
    }


def reputation_check(stats: DataFrame, **thresholds) -> DataFrame:
    """Bounce and complaint rates per campaign and whether they breach."""
    cols = breach_columns(F.col("delivered"), F.col("bounced"), F.col("complained"), **thresholds)
    return stats.select("campaign_id", *[v.alias(k) for k, v in cols.items()])


def campaign_dashboard(campaigns: DataFrame, recipients: DataFrame, **thresholds) -> DataFrame:
    """Recount, progress and reputation breach of every campaign in one report."""
    counts = campaign_stats_recount(campaigns, recipients, with_rows=True, keep=("name", "status"))
    rep = breach_columns(F.col("delivered"), F.col("bounced"), F.col("complained"), **thresholds)
    processed = F.col("sent") + F.col("failed") + F.col("suppressed")
    return (
        counts.withColumn("total", F.col("rows"))
        .withColumn("processed", processed)
        .select(
            "campaign_id",
            "name",
            "status",
            "total",
            "processed",
            _progress(F.col("processed"), F.col("total")).alias("progress"),
            rep["sample"].alias("sample"),
            rep["breach"].alias("breach"),
            rep["reason"].alias("reason"),
            F.col("status").isin("draft", "send_complete").alias("can_start"),
            (F.col("dlq") > 0).alias("has_dlq"),
            *COUNTERS,
        )
    )


def stats_reconcile(
    stats: DataFrame, recipients: DataFrame, campaigns: DataFrame, as_of: datetime = params.AS_OF
) -> tuple[DataFrame, DataFrame]:
    """Replace stored counters with a recount for active campaigns.

    Active means running, paused or send_complete. Returns the next
    campaign_stats table (replaced rows stamped ``as_of``) and the drift
    report: one row per active campaign and counter whose stored value
    (zero when the row is missing) differs from the recount.
    """
    active = campaigns.filter(F.col("status").isin("running", "paused", "send_complete"))
    recount = campaign_stats_recount(active, recipients)
    stored = stats.select("campaign_id", *[F.col(c).alias(f"s_{c}") for c in COUNTERS])
    both = recount.join(stored, "campaign_id", "left")
    pairs = ", ".join(
        f"'{c}', coalesce(s_{c}, 0L), {c}" for c in COUNTERS
    )
    drift = (
        both.select("campaign_id", F.expr(f"stack({len(COUNTERS)}, {pairs}) as (counter, stored, recount)"))
        .filter(F.col("stored") != F.col("recount"))
        .withColumn("drift", F.col("recount") - F.col("stored"))
        .select("campaign_id", "counter", "stored", "recount", "drift")
    )
    kept = stats.join(active.select(F.col("id").alias("campaign_id")), "campaign_id", "left_anti")
    replaced = recount.withColumn("updated_at", F.lit(as_of).cast("timestamp"))
    next_stats = kept.unionByName(replaced)
    return next_stats, drift


def list_campaigns(campaigns: DataFrame, stats: DataFrame, newest_first: bool = False) -> DataFrame:
    """Campaigns in creation order (ties by id) with percent done and action flags.

    ``position`` counts from the oldest campaign, or from the newest with
    ``newest_first`` (the dashboard's order).
    """
    prog = campaign_progress(campaigns, stats)
    base = campaigns.select(F.col("id").alias("campaign_id"), "name", "created_at").join(
        prog, "campaign_id"
    )
    if newest_first:
        order = [F.col("created_at").desc(), F.col("campaign_id").desc()]
    else:
        order = [F.col("created_at").asc(), F.col("campaign_id").asc()]
    ranked = global_position(base, order)
    return ranked.select(
        "campaign_id",
        F.col("position").cast("int").alias("position"),
        "name",
        "status",
        F.floor(F.col("progress") * 100).cast("int").alias("percent"),
        F.col("status").isin("draft", "send_complete").alias("can_start"),
        (F.col("dlq") > 0).alias("has_dlq"),
    )


def find_campaigns(
    campaigns: DataFrame,
    ids: list[str] | None = None,
    statuses: list[str] | None = None,
    text: str | None = None,
) -> DataFrame:
    """Campaigns by id, status set and a literal case-insensitive name substring.

    The query text is trimmed and lower-cased; it is matched literally (no
    wildcards) and an empty query matches every name.
    """
    out = campaigns
    if ids is not None:
        out = out.filter(F.col("id").isin(*ids))
    if statuses is not None:
        out = out.filter(F.col("status").isin(*statuses))
    if text is not None:
        needle = text.strip().lower()
        if needle:
            out = out.filter(F.lower(F.col("name")).contains(F.lit(needle)))
    return out.select("id", "name", "status")


def payload_reason(payload: Column) -> Column:
    """The string ``reason`` member of an event payload, else NULL."""
    return json_string_member(payload, "reason")


def recent_events(audit_events: DataFrame, k: int = 100) -> DataFrame:
    """The newest ``k`` events of each campaign (ties by id, newest first).

    ``row_number() <= k`` is planned as a per-partition group limit before the
    shuffle, so a campaign with millions of events ships only k of them.
    """
    w = Window.partitionBy("campaign_id").orderBy(F.col("created_at").desc(), F.col("id").desc())
    return (
        audit_events.select("campaign_id", "id", "type", "recipient_id", "payload", "created_at")
        .withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select(
            "campaign_id",
            F.col("rank").cast("int").alias("rank"),
            "id",
            "type",
            "recipient_id",
            payload_reason(F.col("payload")).alias("reason"),
            "created_at",
        )
    )


def recipient_state_matrix(recipients: DataFrame) -> DataFrame:
    """Recipients per campaign by send and delivery status, with subtotals.

    A NULL delivery_status marks the per-(campaign, send_status) subtotal and
    NULL in both marks the campaign total.
    """
    return (
        recipients.rollup("campaign_id", "send_status", "delivery_status")
        .agg(F.count(F.lit(1)).alias("rows"), F.grouping_id().alias("_g"))
        .filter(F.col("_g") < 4)
        .select("campaign_id", "send_status", "delivery_status", "rows")
    )


def failure_reasons_summary(audit_events: DataFrame) -> DataFrame:
    """Failure events per campaign and reason, with distinct recipients."""
    return (
        audit_events.filter(F.col("type") == "fail")
        .select(
            "campaign_id",
            F.coalesce(payload_reason(F.col("payload")), F.lit("(none)")).alias("reason"),
            "recipient_id",
        )
        .groupBy("campaign_id", "reason")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.countDistinct("recipient_id").cast("long").alias("recipients"),
        )
    )


def dead_letter_report(recipients: DataFrame, audit_events: DataFrame) -> DataFrame:
    """Dead-lettered recipients with their latest logged failure reason."""
    dead = recipients.filter(
        (F.col("send_status") == "failed") & F.col("last_error").isin(*params.DEAD_LETTER_ERRORS)
    ).select("id", "campaign_id", "email", "last_error", "attempts")
    fails = (
        audit_events.filter((F.col("type") == "fail") & F.col("recipient_id").isNotNull())
        .join(dead.select(F.col("id").alias("recipient_id")), "recipient_id", "left_semi")
        .groupBy("recipient_id")
        .agg(
            F.max_by(payload_reason(F.col("payload")), F.struct("created_at", "id")).alias("last_reason"),
            F.count(F.lit(1)).alias("fail_events"),
        )
    )
    return dead.join(fails, dead["id"] == fails["recipient_id"], "left").select(
        "id",
        "campaign_id",
        "email",
        "last_error",
        "attempts",
        "last_reason",
        F.coalesce(F.col("fail_events"), F.lit(0)).cast("long").alias("fail_events"),
    )


def approx_distinct_addresses(recipients: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Row count and estimated distinct addresses per campaign, plus an overall row.

    HyperLogLog++ sketches merge across partitions, so no address list is
    ever shuffled; the overall row has campaign_id NULL.
    """
    return (
        recipients.rollup("campaign_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.approx_count_distinct("email", rsd).cast("long").alias("distinct_est"),
        )
        .select("campaign_id", "rows", "distinct_est")
    )


# DuckDB statement of the recount, for testing against the same tables.
CAMPAIGN_STATS_RECOUNT_SQL = """
SELECT c.id AS campaign_id,
       CAST(coalesce(count(r.id) FILTER (WHERE r.send_status = 'pending'), 0) AS BIGINT) AS pending,
       CAST(coalesce(count(r.id) FILTER (WHERE r.send_status = 'sending'), 0) AS BIGINT) AS sending,
       CAST(coalesce(count(r.id) FILTER (WHERE r.send_status = 'sent'), 0) AS BIGINT) AS sent,
       CAST(coalesce(count(r.id) FILTER (WHERE r.send_status = 'failed'), 0) AS BIGINT) AS failed,
       CAST(coalesce(count(r.id) FILTER (WHERE r.send_status = 'suppressed'), 0) AS BIGINT) AS suppressed,
       CAST(coalesce(count(r.id) FILTER (WHERE r.delivery_status = 'delivered'), 0) AS BIGINT) AS delivered,
       CAST(coalesce(count(r.id) FILTER (WHERE r.delivery_status = 'bounced'), 0) AS BIGINT) AS bounced,
       CAST(coalesce(count(r.id) FILTER (WHERE r.delivery_status = 'complained'), 0) AS BIGINT) AS complained,
       CAST(coalesce(count(r.id) FILTER (WHERE r.attempts > 1), 0) AS BIGINT) AS retried,
       CAST(coalesce(count(r.id) FILTER (WHERE r.send_status = 'failed'
            AND r.last_error IN ('retries_exhausted', 'reaped_after_max_attempts')), 0) AS BIGINT) AS dlq
FROM campaigns c LEFT JOIN recipients r ON r.campaign_id = c.id
GROUP BY c.id
"""

# DuckDB statement of campaign progress over the stored counters.
CAMPAIGN_PROGRESS_SQL = """
SELECT c.id AS campaign_id, c.status, c.total_recipients AS total,
       coalesce(s.sent, 0) + coalesce(s.failed, 0) + coalesce(s.suppressed, 0) AS processed,
       CASE WHEN c.total_recipients = 0 THEN 0.0
            ELSE (coalesce(s.sent, 0) + coalesce(s.failed, 0) + coalesce(s.suppressed, 0))::DOUBLE
                 / c.total_recipients END AS progress,
       coalesce(s.pending, 0) AS pending, coalesce(s.sending, 0) AS sending, coalesce(s.sent, 0) AS sent,
       coalesce(s.failed, 0) AS failed, coalesce(s.suppressed, 0) AS suppressed,
       coalesce(s.delivered, 0) AS delivered, coalesce(s.bounced, 0) AS bounced,
       coalesce(s.complained, 0) AS complained, coalesce(s.retried, 0) AS retried, coalesce(s.dlq, 0) AS dlq
FROM campaigns c LEFT JOIN campaign_stats s ON s.campaign_id = c.id
"""

# DuckDB statement of the reputation check over stored counters.
REPUTATION_CHECK_SQL = """
SELECT campaign_id, delivered + bounced + complained AS sample,
       CASE WHEN delivered + bounced + complained > 0 THEN bounced::DOUBLE / (delivered + bounced + complained) END AS bounce_rate,
       CASE WHEN delivered + bounced + complained > 0 THEN complained::DOUBLE / (delivered + bounced + complained) END AS complaint_rate,
       (delivered + bounced + complained >= 500 AND
        (bounced::DOUBLE / (delivered + bounced + complained) > 0.05
         OR complained::DOUBLE / (delivered + bounced + complained) > 0.001)) IS TRUE AS breach,
       CASE WHEN delivered + bounced + complained >= 500
                 AND bounced::DOUBLE / (delivered + bounced + complained) > 0.05 THEN 'bounce'
            WHEN delivered + bounced + complained >= 500
                 AND complained::DOUBLE / (delivered + bounced + complained) > 0.001 THEN 'complaint' END AS reason
FROM campaign_stats
"""

# DuckDB statement of the dashboard: recount, progress over the row count, breach.
CAMPAIGN_DASHBOARD_SQL = """
WITH k AS (
  SELECT c.id AS campaign_id, c.name, c.status,
         CAST(count(r.id) AS BIGINT) AS total,
         CAST(count(r.id) FILTER (WHERE r.send_status = 'pending') AS BIGINT) AS pending,
         CAST(count(r.id) FILTER (WHERE r.send_status = 'sending') AS BIGINT) AS sending,
         CAST(count(r.id) FILTER (WHERE r.send_status = 'sent') AS BIGINT) AS sent,
         CAST(count(r.id) FILTER (WHERE r.send_status = 'failed') AS BIGINT) AS failed,
         CAST(count(r.id) FILTER (WHERE r.send_status = 'suppressed') AS BIGINT) AS suppressed,
         CAST(count(r.id) FILTER (WHERE r.delivery_status = 'delivered') AS BIGINT) AS delivered,
         CAST(count(r.id) FILTER (WHERE r.delivery_status = 'bounced') AS BIGINT) AS bounced,
         CAST(count(r.id) FILTER (WHERE r.delivery_status = 'complained') AS BIGINT) AS complained,
         CAST(count(r.id) FILTER (WHERE r.attempts > 1) AS BIGINT) AS retried,
         CAST(count(r.id) FILTER (WHERE r.send_status = 'failed'
              AND r.last_error IN ('retries_exhausted', 'reaped_after_max_attempts')) AS BIGINT) AS dlq
  FROM campaigns c LEFT JOIN recipients r ON r.campaign_id = c.id
  GROUP BY c.id, c.name, c.status
), m AS (
  SELECT *, sent + failed + suppressed AS processed, delivered + bounced + complained AS sample FROM k
)
SELECT campaign_id, name, status, total, processed,
       CASE WHEN total = 0 THEN 0.0 ELSE processed::DOUBLE / total END AS progress,
       sample,
       (sample >= 500 AND (bounced::DOUBLE / sample > 0.05 OR complained::DOUBLE / sample > 0.001)) IS TRUE AS breach,
       CASE WHEN sample >= 500 AND bounced::DOUBLE / sample > 0.05 THEN 'bounce'
            WHEN sample >= 500 AND complained::DOUBLE / sample > 0.001 THEN 'complaint' END AS reason,
       status IN ('draft', 'send_complete') AS can_start, dlq > 0 AS has_dlq,
       pending, sending, sent, failed, suppressed, delivered, bounced, complained, retried, dlq
FROM m
"""

# DuckDB statement of the per-campaign status matrix with subtotals.
RECIPIENT_STATE_MATRIX_SQL = """
SELECT campaign_id, send_status, delivery_status, CAST(count(*) AS BIGINT) AS rows
FROM recipients
GROUP BY ROLLUP (campaign_id, send_status, delivery_status)
HAVING campaign_id IS NOT NULL
"""

# DuckDB statement of the newest events per campaign.
RECENT_EVENTS_SQL = """
SELECT campaign_id, rank, id, type, recipient_id, reason, created_at FROM (
  SELECT campaign_id, CAST(row_number() OVER (PARTITION BY campaign_id ORDER BY created_at DESC, id DESC) AS INTEGER) AS rank,
         id, type, recipient_id,
         CASE WHEN json_valid(payload) AND json_type(payload, '$.reason') = 'VARCHAR'
              THEN json_extract_string(payload, '$.reason') END AS reason,
         created_at
  FROM audit_events
) WHERE rank <= 100
"""

# DuckDB statement of failure reasons per campaign.
FAILURE_REASONS_SUMMARY_SQL = """
SELECT campaign_id, reason, CAST(count(*) AS BIGINT) AS events, CAST(count(DISTINCT recipient_id) AS BIGINT) AS recipients
FROM (
  SELECT campaign_id, recipient_id,
         coalesce(CASE WHEN json_valid(payload) AND json_type(payload, '$.reason') = 'VARCHAR'
                       THEN json_extract_string(payload, '$.reason') END, '(none)') AS reason
  FROM audit_events WHERE type = 'fail'
) GROUP BY campaign_id, reason
"""

# DuckDB statement of the campaign search with the default parameters.
FIND_CAMPAIGNS_SQL = """
SELECT id, name, status FROM campaigns
WHERE status IN ('running', 'paused') AND contains(lower(name), 'sale')
"""

_REASON_SQL = (
    "CASE WHEN json_valid(payload) AND json_type(payload, '$.reason') = 'VARCHAR' "
    "THEN json_extract_string(payload, '$.reason') END"
)

# DuckDB statement of dead letters with their latest logged reason.
DEAD_LETTER_REPORT_SQL = f"""
WITH d AS (
  SELECT id, campaign_id, email, last_error, attempts FROM recipients
  WHERE send_status = 'failed' AND last_error IN ('retries_exhausted', 'reaped_after_max_attempts')
), f AS (
  SELECT recipient_id, arg_max_null({_REASON_SQL}, (created_at, id)) AS last_reason, count(*) AS n
  FROM audit_events WHERE type = 'fail' AND recipient_id IS NOT NULL GROUP BY recipient_id
)
SELECT d.id, d.campaign_id, d.email, d.last_error, d.attempts, f.last_reason,
       CAST(coalesce(f.n, 0) AS BIGINT) AS fail_events
FROM d LEFT JOIN f ON f.recipient_id = d.id
"""

# DuckDB statement of the campaign list in creation order.
LIST_CAMPAIGNS_SQL = """
SELECT c.id AS campaign_id, CAST(row_number() OVER (ORDER BY c.created_at, c.id) AS INTEGER) AS position,
       c.name, c.status,
       CAST(floor(CASE WHEN c.total_recipients = 0 THEN 0.0
                       ELSE (coalesce(s.sent, 0) + coalesce(s.failed, 0) + coalesce(s.suppressed, 0))::DOUBLE
                            / c.total_recipients END * 100) AS INTEGER) AS percent,
       c.status IN ('draft', 'send_complete') AS can_start, coalesce(s.dlq, 0) > 0 AS has_dlq
FROM campaigns c LEFT JOIN campaign_stats s ON s.campaign_id = c.id
"""


def _stats_reconcile_sql() -> str:
    recount = ",\n".join(
        f"CAST(count(r.id) FILTER (WHERE {cond}) AS BIGINT) AS {name}"
        for name, cond in [
            *[(c, f"r.send_status = '{c}'") for c in SEND_COUNTERS],
            *[(c, f"r.delivery_status = '{c}'") for c in DELIVERY_COUNTERS],
            ("retried", "r.attempts > 1"),
            ("dlq", "r.send_status = 'failed' AND r.last_error IN ('retries_exhausted', 'reaped_after_max_attempts')"),
        ]
    )
    parts = " UNION ALL ".join(
        f"SELECT campaign_id, '{c}' AS counter, coalesce(s_{c}, 0) AS stored, {c} AS recount, "
        f"{c} - coalesce(s_{c}, 0) AS drift FROM j WHERE {c} <> coalesce(s_{c}, 0)"
        for c in COUNTERS
    )
    stored = ", ".join(f"s.{c} AS s_{c}" for c in COUNTERS)
    return f"""
WITH k AS (
  SELECT a.id AS campaign_id, {recount}
  FROM campaigns a LEFT JOIN recipients r ON r.campaign_id = a.id
  WHERE a.status IN ('running', 'paused', 'send_complete')
  GROUP BY a.id
), j AS (SELECT k.*, {stored} FROM k LEFT JOIN campaign_stats s ON s.campaign_id = k.campaign_id)
{parts}
"""


# DuckDB statement of the per-counter drift of active campaigns.
STATS_RECONCILE_SQL = _stats_reconcile_sql()


def _domain(email: Column) -> Column:
    """Lower-cased text after the last '@' of an address, or NULL without one."""
    return F.when(email.contains("@"), F.lower(F.substring_index(email, "@", -1)))


def domain_deliverability(recipients: DataFrame, min_sent: int = 1) -> DataFrame:
    """Delivery, bounce and complaint rates per receiving domain.

    Mailbox providers judge a sender per domain, so this is where a
    reputation problem shows first. Counts sent rows per lower-cased domain;
    rates are over sent rows. A dominant domain is just another group:
    partial aggregation runs before the shuffle.
    """
    sent = recipients.filter(F.col("send_status") == "sent").select(
        _domain(F.col("email")).alias("domain"), "delivery_status"
    )
    return (
        sent.groupBy("domain")
        .agg(
            F.count(F.lit(1)).alias("sent"),
            F.count_if(F.col("delivery_status") == "delivered").cast("long").alias("delivered"),
            F.count_if(F.col("delivery_status") == "bounced").cast("long").alias("bounced"),
            F.count_if(F.col("delivery_status") == "complained").cast("long").alias("complained"),
        )
        .filter(F.col("sent") >= min_sent)
        .withColumn("bounce_rate", F.col("bounced") / F.col("sent"))
        .withColumn("complaint_rate", F.col("complained") / F.col("sent"))
    )


def provider_outcomes(campaigns: DataFrame, recipients: DataFrame) -> DataFrame:
    """Send and delivery counters per provider across all campaigns.

    Provider names outside dryrun, ses and resend route to dryrun, as sending does.
    """
    route = F.when(F.col("provider").isin("ses", "resend"), F.col("provider")).otherwise("dryrun")
    per_campaign = recipients.groupBy("campaign_id").agg(*_counter_aggs())
    routed = campaigns.select(F.col("id").alias("campaign_id"), route.alias("provider")).join(per_campaign, "campaign_id")
    return routed.groupBy("provider").agg(*[F.sum(c).cast("long").alias(c) for c in COUNTERS])


def suppression_growth(suppression: DataFrame) -> DataFrame:
    """New suppression entries per UTC day and reason, with the running total per reason."""
    day = F.to_date(F.timestamp_seconds(F.floor(F.unix_seconds("created_at") / 86400) * 86400), "yyyy-MM-dd")
    daily = suppression.groupBy(day.alias("day"), "reason").agg(F.count(F.lit(1)).alias("added"))
    w = Window.partitionBy("reason").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("total", F.sum("added").over(w).cast("long"))


# DuckDB statement of deliverability per receiving domain.
DOMAIN_DELIVERABILITY_SQL = """
SELECT domain, CAST(count(*) AS BIGINT) AS sent,
       CAST(count(*) FILTER (WHERE delivery_status = 'delivered') AS BIGINT) AS delivered,
       CAST(count(*) FILTER (WHERE delivery_status = 'bounced') AS BIGINT) AS bounced,
       CAST(count(*) FILTER (WHERE delivery_status = 'complained') AS BIGINT) AS complained,
       count(*) FILTER (WHERE delivery_status = 'bounced')::DOUBLE / count(*) AS bounce_rate,
       count(*) FILTER (WHERE delivery_status = 'complained')::DOUBLE / count(*) AS complaint_rate
FROM (SELECT CASE WHEN contains(email, '@') THEN lower(split_part(email, '@', -1)) END AS domain, delivery_status
      FROM recipients WHERE send_status = 'sent')
GROUP BY domain
"""

# DuckDB statement of counters per provider.
PROVIDER_OUTCOMES_SQL = """
SELECT CASE WHEN c.provider IN ('ses', 'resend') THEN c.provider ELSE 'dryrun' END AS provider,
       CAST(count(*) FILTER (WHERE r.send_status = 'pending') AS BIGINT) AS pending,
       CAST(count(*) FILTER (WHERE r.send_status = 'sending') AS BIGINT) AS sending,
       CAST(count(*) FILTER (WHERE r.send_status = 'sent') AS BIGINT) AS sent,
       CAST(count(*) FILTER (WHERE r.send_status = 'failed') AS BIGINT) AS failed,
       CAST(count(*) FILTER (WHERE r.send_status = 'suppressed') AS BIGINT) AS suppressed,
       CAST(count(*) FILTER (WHERE r.delivery_status = 'delivered') AS BIGINT) AS delivered,
       CAST(count(*) FILTER (WHERE r.delivery_status = 'bounced') AS BIGINT) AS bounced,
       CAST(count(*) FILTER (WHERE r.delivery_status = 'complained') AS BIGINT) AS complained,
       CAST(count(*) FILTER (WHERE r.attempts > 1) AS BIGINT) AS retried,
       CAST(count(*) FILTER (WHERE r.send_status = 'failed'
            AND r.last_error IN ('retries_exhausted', 'reaped_after_max_attempts')) AS BIGINT) AS dlq
FROM recipients r JOIN campaigns c ON c.id = r.campaign_id
GROUP BY 1
"""

# DuckDB statement of daily suppression growth per reason.
SUPPRESSION_GROWTH_SQL = """
SELECT day, reason, added, CAST(sum(added) OVER (PARTITION BY reason ORDER BY day) AS BIGINT) AS total
FROM (SELECT CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day, reason, CAST(count(*) AS BIGINT) AS added
      FROM suppression GROUP BY 1, 2)
"""
