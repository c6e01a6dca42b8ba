"""What the next sends would bring: when batches may leave, and how draft audiences would be received."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sendwave import params
from sendwave.operators.reporting import provider_ceiling
from sendwave.operators.wave import ASSIGN_BATCHES_SQL, SCREEN_RECIPIENTS_SQL, screen_recipients


def send_schedule(placed: DataFrame, campaigns: DataFrame, chunks_per_block: int = 1024) -> DataFrame:
    """When each batch may leave so that the campaigns of a provider account keep its rate.

    ``placed`` are the wave's rows with chunk and batch. An account's batches
    leave by start of the campaign (none last), campaign, chunk and batch. With
    a bucket that starts full, a batch needs the account's messages up to it,
    less what the bucket holds, at the account's rate; it waits for the largest
    need up to it. Running sum and running maximum are taken within blocks of
    chunks and then over one row per block, so that neither an account nor a
    campaign has to fit one task.
    """
    account = F.when(F.col("provider").isin("ses", "resend"), F.col("provider")).otherwise("dryrun")
    facts = campaigns.select(F.col("id").alias("campaign_id"), account.alias("account"), "started_at")
    sizes = placed.filter(F.col("batch").isNotNull()).groupBy("campaign_id", "chunk", "batch").agg(F.count(F.lit(1)).alias("size"))
    batches = sizes.join(facts, "campaign_id").withColumn("_block", F.floor(F.col("chunk") / chunks_per_block))

    up_to = Window.partitionBy("campaign_id", "_block").orderBy("chunk", "batch").rowsBetween(Window.unboundedPreceding, 0)
    held = F.greatest(provider_ceiling(F.col("account")), F.col("size"))
    within = batches.withColumn("_sum", F.sum("size").over(up_to)).withColumn("_need", F.max(F.col("_sum") - held).over(up_to))

    blocks = within.groupBy("account", "started_at", "campaign_id", "_block").agg(F.sum("size").alias("_all"), F.max("_need").alias("_top"))
    order = [F.col("started_at").asc_nulls_last(), F.col("campaign_id"), F.col("_block")]
    before = Window.partitionBy("account").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    blocks = (
        blocks.withColumn("_before", F.coalesce(F.sum("_all").over(before), F.lit(0)))
        .withColumn("_earlier", F.max(F.col("_before") + F.col("_top")).over(before))
        .select("campaign_id", "_block", "_before", "_earlier")
    )
    wait = F.greatest(F.lit(0), F.col("_before") + F.col("_need"), F.col("_earlier")) / provider_ceiling(F.col("account"))
    return within.join(blocks, ["campaign_id", "_block"]).select(
        "account", "campaign_id", "chunk", "batch", "size", wait.cast("double").alias("wait_s")
    )


def campaign_ends(schedule: DataFrame) -> DataFrame:
    """Seconds until each campaign's last batch leaves."""
    return schedule.groupBy("account", "campaign_id").agg(F.max("wait_s").alias("last_leaves_s"), F.sum("size").alias("messages"))


def receiving_domain(email: Column) -> Column:
    """The text after the last '@', with A-Z in lower case."""
    return F.translate(F.substring_index(email, "@", -1), string.ascii_uppercase, string.ascii_lowercase)


def audience_risk(
    campaigns: DataFrame, recipients: DataFrame, suppression: DataFrame, min_history: int = params.MIN_SAMPLE
) -> DataFrame:
    """Bounce and complaint rates that each draft campaign's audience would meet, from past feedback per domain.

    A domain with at least ``min_history`` messages with feedback has rates of
    its own; the others take those of the whole history. Rates are NULL without
    messages or history.
    """
    heard = recipients.filter(F.col("delivery_status").isin("delivered", "bounced", "complained"))
    history = heard.groupBy(receiving_domain(F.col("email")).alias("domain")).agg(
        F.count(F.lit(1)).alias("heard"),
        *[F.count_if(F.col("delivery_status") == s).alias(s) for s in ("bounced", "complained")],
    )
    overall = history.agg(*[(F.sum(s) / F.sum("heard")).alias(s) for s in ("bounced", "complained")]).first()
    known = history.filter(F.col("heard") >= min_history)

    drafts = campaigns.filter(F.col("status") == "draft").select(F.col("id").alias("campaign_id"))
    waiting = recipients.filter(F.col("send_status") == "pending").join(drafts, "campaign_id", "left_semi")
    messages = (
        screen_recipients(waiting.select("campaign_id", "email"), suppression).filter(F.col("verdict") == "sendable")
        .groupBy("campaign_id", receiving_domain(F.col("email")).alias("domain")).agg(F.count(F.lit(1)).alias("n"))
    )
    rated = messages.join(known, "domain", "left")
    expected = [
        (F.sum(F.col("n") * F.coalesce(F.col(s) / F.col("heard"), F.lit(overall[s]).cast("double"))) / F.sum("n")).alias(name)
        for s, name in (("bounced", "bounce_rate"), ("complained", "complaint_rate"))
    ]
    risk = rated.groupBy("campaign_id").agg(F.sum("n").alias("messages"), *expected)
    breach = (F.col("bounce_rate") > params.BOUNCE_THRESHOLD) | (F.col("complaint_rate") > params.COMPLAINT_THRESHOLD)
    return drafts.join(risk, "campaign_id", "left").select(
        "campaign_id",
        F.coalesce("messages", F.lit(0)).alias("messages"),
        "bounce_rate",
        "complaint_rate",
        F.coalesce(breach, F.lit(False)).alias("breach"),
    )


# DuckDB statement of the send schedule of the next wave.
SEND_SCHEDULE_SQL = f"""
WITH b AS (
  SELECT CASE WHEN c.provider IN ('ses', 'resend') THEN c.provider ELSE 'dryrun' END AS account,
         a.campaign_id, a.chunk, a.batch, count(*) AS size, any_value(c.started_at) AS started_at
  FROM ({ASSIGN_BATCHES_SQL}) a JOIN campaigns c ON c.id = a.campaign_id
  GROUP BY 1, 2, 3, 4
), r AS (SELECT *, CASE account WHEN 'ses' THEN 14 WHEN 'resend' THEN 10 ELSE 2000 END AS rate FROM b
), n AS (
  SELECT *, (sum(size) OVER w - greatest(rate, size)) / rate AS need FROM r
  WINDOW w AS (PARTITION BY account ORDER BY started_at NULLS LAST, campaign_id, chunk, batch)
)
SELECT account, campaign_id, chunk, batch, size,
       greatest(0, max(need) OVER (PARTITION BY account ORDER BY started_at NULLS LAST, campaign_id, chunk, batch)) AS wait_s
FROM n
"""

# DuckDB statement of the expected reception of draft audiences.
_DOMAIN_SQL = f"translate(regexp_extract({{}}, '[^@]*$'), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
AUDIENCE_RISK_SQL = f"""
WITH h AS (
  SELECT {_DOMAIN_SQL.format("email")} AS domain, delivery_status = 'bounced' AS b, delivery_status = 'complained' AS c
  FROM recipients WHERE delivery_status IN ('delivered', 'bounced', 'complained')
), d AS (SELECT domain, avg(b::INT) AS b, avg(c::INT) AS c FROM h GROUP BY domain HAVING count(*) >= 500
), m AS (
  SELECT p.campaign_id, coalesce(d.b, (SELECT avg(b::INT) FROM h)) AS b, coalesce(d.c, (SELECT avg(c::INT) FROM h)) AS c
  FROM ({SCREEN_RECIPIENTS_SQL.replace("'running'", "'draft'")}) p LEFT JOIN d ON d.domain = {_DOMAIN_SQL.format("p.email")}
  WHERE p.verdict = 'sendable'
)
SELECT k.id AS campaign_id, count(m.campaign_id) AS messages, avg(m.b) AS bounce_rate, avg(m.c) AS complaint_rate,
       coalesce(avg(m.b) > 0.05 OR avg(m.c) > 0.001, false) AS breach
FROM campaigns k LEFT JOIN m ON m.campaign_id = k.id WHERE k.status = 'draft' GROUP BY k.id
"""
