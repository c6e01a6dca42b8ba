"""Audience hygiene, generation, loading and campaign registration."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sendwave import params
from sendwave.functions.address import VALID_EMAIL_DUCKDB, is_valid_email
from sendwave.functions.ordering import dense_numbers, global_position


def validate_addresses(recipients: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Flag invalid addresses; return (flagged rows, counts per campaign).

    Flagged rows are (id, campaign_id, email, valid); counts are
    (campaign_id, rows, invalid).
    """
    flagged = recipients.select("id", "campaign_id", "email", is_valid_email(F.col("email")).alias("valid"))
    counts = flagged.groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(~F.col("valid")).cast("long").alias("invalid")
    )
    return flagged, counts


def audience_duplicates(recipients: DataFrame) -> DataFrame:
    """Addresses held by two or more rows of one campaign (exact comparison)."""
    return (
        recipients.groupBy("campaign_id", "email")
        .agg(F.count(F.lit(1)).alias("copies"), F.min("id").alias("first_id"))
        .filter(F.col("copies") >= 2)
    )


def _draw(seed: str, *parts) -> F.Column:
    """A repeatable uniform draw in [0, 1) from the first 8 hex digits of md5."""
    text = F.concat_ws(":", F.lit(seed), *parts)
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("double") / 4294967296.0


def generate_recipients(
    campaigns: DataFrame,
    invalid_rate: float = params.INVALID_RATE,
    seed: str = "0",
    block: int = 100_000,
    max_count: int = params.MAX_GENERATED,
) -> DataFrame:
    """Synthetic audience for each draft campaign of 1 to ``max_count`` recipients.

    Row g (1-based) has key 'r{g}', name 'User {g}' and address
    'user{g}@example.com', or 'invalid-address-{g}' for a repeatable random
    share ``invalid_rate``. Campaigns are first cut into blocks of ``block``
    numbers, which are spread over tasks before rows are generated, so one
    five-million-row campaign is produced in parallel. Ids are the campaign's
    position times ``max_count`` plus g.
    """
    drafts = campaigns.filter(
        (F.col("status") == "draft") & F.col("total_recipients").between(1, max_count)
    ).select(F.col("id").alias("campaign_id"), F.col("total_recipients").alias("n"))
    ordered = global_position(drafts, [F.col("campaign_id").asc()], name="ordinal")
    blocks = ordered.select(
        "campaign_id",
        "n",
        "ordinal",
        F.explode(F.sequence(F.lit(0), F.floor((F.col("n") - 1) / block).cast("long"))).alias("b"),
    ).repartition("campaign_id", "b")
    rows = blocks.select(
        "campaign_id",
        "ordinal",
        F.explode(
            F.sequence(F.col("b") * block + 1, F.least(F.col("n"), (F.col("b") + 1) * block))
        ).alias("g"),
    )
    g = F.col("g").cast("string")
    bad = _draw(seed, F.col("campaign_id"), g) < invalid_rate
    return rows.select(
        (F.col("ordinal").cast("long") * max_count + F.col("g")).alias("id"),
        "campaign_id",
        F.concat(F.lit("r"), g).alias("idempotency_key"),
        F.concat(F.lit("User "), g).alias("name"),
        F.when(bad, F.concat(F.lit("invalid-address-"), g))
        .otherwise(F.concat(F.lit("user"), g, F.lit("@example.com")))
        .alias("email"),
        F.lit("pending").alias("send_status"),
        F.lit("unknown").alias("delivery_status"),
        F.lit(0).cast("int").alias("attempts"),
    )


def load_recipients(
    recipients: DataFrame,
    uploads: DataFrame,
    campaigns: DataFrame,
    as_of: datetime = params.AS_OF,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Idempotently append uploaded rows; return (new rows, rejects, totals).

    Uploads with a NULL email or an unknown campaign are rejected with a
    reason. Per (campaign_id, idempotency_key) the earliest upload wins, then
    the smallest email, then the smallest name (NULL first). Keys already held
    in recipients are dropped, whatever their address, so a second load adds
    nothing. New rows get fresh ids above the current maximum. ``totals`` is
    the recipient row count per campaign after the load.
    """
    known = campaigns.select(F.col("id").alias("campaign_id"), F.lit(True).alias("_known"))
    staged = uploads.join(known, "campaign_id", "left")
    reason = F.when(F.col("email").isNull(), "null_email").when(
        F.col("_known").isNull(), "unknown_campaign"
    )
    staged = staged.withColumn("reason", reason)
    rejects = staged.filter(F.col("reason").isNotNull()).drop("_known")
    accepted = staged.filter(F.col("reason").isNull())
    best = accepted.groupBy("campaign_id", "idempotency_key").agg(
        F.min(F.struct("uploaded_at", "email", F.col("name").isNotNull().alias("_has"), "name")).alias("_w")
    )
    fresh = best.join(
        recipients.select("campaign_id", "idempotency_key"), ["campaign_id", "idempotency_key"], "left_anti"
    )
    top = recipients.agg(F.max("id")).first()[0] or 0
    numbered = dense_numbers(fresh, "_n")
    new_rows = numbered.select(
        (F.lit(top) + F.col("_n")).cast("long").alias("id"),
        "campaign_id",
        "idempotency_key",
        F.col("_w.email").alias("email"),
        F.coalesce(F.col("_w.name"), F.lit("")).alias("name"),
        F.lit("pending").alias("send_status"),
        F.lit("unknown").alias("delivery_status"),
        F.lit(0).cast("int").alias("attempts"),
        F.lit(as_of).cast("timestamp").alias("updated_at"),
    )
    held = recipients.select("campaign_id").unionByName(new_rows.select("campaign_id"))
    totals = held.groupBy("campaign_id").agg(F.count(F.lit(1)).alias("total_recipients"))
    return new_rows, rejects, totals


def register_campaigns(
    requests: DataFrame, default_from: str = params.DEFAULT_FROM_EMAIL
) -> DataFrame:
    """Validate create requests; add accepted, reject_reason, status, from_email.

    The first failing check names the reason: empty name, subject or body,
    then a provider other than exactly dryrun, ses or resend. Accepted rows
    become drafts with no recipients; whitespace-only text is not empty.
    """
    def empty(c: str) -> F.Column:
        return F.coalesce(F.col(c) == "", F.lit(True))

    reason = (
        F.when(empty("name"), "name")
        .when(empty("subject"), "subject")
        .when(empty("body_template"), "body_template")
        .when(~F.coalesce(F.col("provider").isin(*params.PROVIDERS), F.lit(False)), "provider")
    )
    return (
        requests.withColumn("reject_reason", reason)
        .withColumn("accepted", F.col("reject_reason").isNull())
        .withColumn("status", F.when(F.col("accepted"), F.lit("draft")))
        .withColumn("total_recipients", F.when(F.col("accepted"), F.lit(0).cast("long")))
        .withColumn("from_email", F.coalesce(F.col("from_email"), F.lit(default_from)))
    )


# DuckDB statement of addresses repeated within a campaign.
AUDIENCE_DUPLICATES_SQL = """
SELECT campaign_id, email, CAST(count(*) AS BIGINT) AS copies, min(id) AS first_id
FROM recipients GROUP BY campaign_id, email HAVING count(*) >= 2
"""

# DuckDB statement of invalid addresses per campaign.
VALIDATE_ADDRESSES_SQL = f"""
SELECT campaign_id, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE NOT {VALID_EMAIL_DUCKDB}) AS BIGINT) AS invalid
FROM recipients GROUP BY campaign_id
"""

# DuckDB statement of create-request validation over the campaigns table.
CAMPAIGN_REGISTRATION_SQL = """
SELECT id, reject_reason IS NULL AS accepted, reject_reason,
       CASE WHEN reject_reason IS NULL THEN 'draft' END AS status,
       coalesce(from_email, 'news@mail.example') AS from_email
FROM (
  SELECT *, CASE WHEN coalesce(name, '') = '' THEN 'name'
                 WHEN coalesce(subject, '') = '' THEN 'subject'
                 WHEN coalesce(body_template, '') = '' THEN 'body_template'
                 WHEN provider IS NULL OR provider NOT IN ('dryrun', 'ses', 'resend') THEN 'provider' END AS reject_reason
  FROM campaigns
)
"""

# DuckDB statement of the rows an audience load adds, ids aside.
AUDIENCE_LOAD_SQL = """
WITH a AS (
  SELECT u.* FROM audience_uploads u
  WHERE u.email IS NOT NULL AND u.campaign_id IN (SELECT id FROM campaigns)
), w AS (
  SELECT campaign_id, idempotency_key,
         arg_min(email, (uploaded_at, email, name IS NOT NULL, name)) AS email,
         arg_min_null(name, (uploaded_at, email, name IS NOT NULL, name)) AS name
  FROM a GROUP BY campaign_id, idempotency_key
)
SELECT campaign_id, idempotency_key, email, coalesce(name, '') AS name, 'pending' AS send_status,
       'unknown' AS delivery_status, 0 AS attempts, TIMESTAMPTZ '2026-03-30 00:00:00+00' AS updated_at
FROM w
WHERE NOT EXISTS (SELECT 1 FROM recipients r WHERE r.campaign_id = w.campaign_id AND r.idempotency_key = w.idempotency_key)
"""

# DuckDB statement of the generated audience with the default seed '0'.
AUDIENCE_GENERATE_SQL = """
WITH d AS (
  SELECT id AS campaign_id, total_recipients AS n, row_number() OVER (ORDER BY id) AS ordinal
  FROM campaigns WHERE status = 'draft' AND total_recipients BETWEEN 1 AND 5000000
), g AS (SELECT campaign_id, ordinal, unnest(generate_series(1, n)) AS g FROM d)
SELECT ordinal * 5000000 + g AS id, campaign_id, 'r' || g AS idempotency_key, 'User ' || g AS name,
       CASE WHEN ('0x' || substr(md5('0:' || campaign_id || ':' || g), 1, 8))::UBIGINT / 4294967296.0 < 0.01
            THEN 'invalid-address-' || g ELSE 'user' || g || '@example.com' END AS email,
       'pending' AS send_status, 'unknown' AS delivery_status, 0 AS attempts
FROM g
"""
