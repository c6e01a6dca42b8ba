"""Campaign commands applied to the stored campaigns and their dead letters.

A command's effect depends on the state it meets: a retry works only while the
campaign has dead letters, and a start completes a campaign at once when
nothing is left to send. Both can change only once per campaign, at its first
retry, so the ordered fold comes down to two aggregations and no campaign's
commands have to be walked in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sendwave.functions.ordering import global_position
from sendwave.operators.lifecycle import is_dead_letter, requeued_rows


def commands_for_campaigns(events: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Commands (campaign_id, command, ts, seq) built from the shared click-stream table.

    signup starts, error pauses, click resumes, purchase retries and any other
    type (NULL included) cancels. User n addresses the campaign with the nth
    id in byte order, from 0. Rows without a user, a time or such a campaign
    are dropped.
    """
    command = (
        F.when(F.col("event_type") == "signup", "start")
        .when(F.col("event_type") == "error", "pause")
        .when(F.col("event_type") == "click", "resume")
        .when(F.col("event_type") == "purchase", "retry")
        .otherwise("cancel")
    )
    numbered = global_position(campaigns.select(F.col("id").alias("campaign_id")), [F.col("campaign_id")], "_n")
    return (
        events.filter(F.col("ts").isNotNull())
        .select((F.col("user_id") + 1).alias("_n"), command.alias("command"), "ts", F.col("event_id").alias("seq"))
        .join(numbered, "_n")
        .select("campaign_id", "command", "ts", "seq")
    )


def apply_campaign_commands(
    campaigns: DataFrame, recipients: DataFrame, commands: DataFrame
) -> DataFrame:
    """Final state of every campaign after its commands in order of (ts, seq, command).

    pause and cancel set the status; start and resume make the campaign
    running and set ``started_at``. retry puts the dead letters back in the
    queue and then acts as start; without dead letters it does nothing. A
    campaign made running with nothing pending or sending becomes
    send_complete at once, and ``completed_at`` is set. Nothing clears either
    time. ``requeued`` counts the dead letters put back and ``requeued_at`` is
    the time of the retry that did so.
    """
    work = recipients.groupBy("campaign_id").agg(
        F.count_if(F.col("send_status").isin("pending", "sending")).alias("_open"),
        F.count_if(is_dead_letter()).alias("_dead"),
    )
    order = F.struct("ts", "seq", "command")
    # Partial aggregation keeps one row per campaign and task, so a busy campaign costs no more than others.
    first_retry = commands.filter("command = 'retry'").groupBy("campaign_id").agg(F.min(order).alias("_retry"))
    facts = (
        campaigns.select(F.col("id").alias("campaign_id"))
        .join(work, "campaign_id", "left")
        .join(first_retry, "campaign_id", "left")
        .select(
            "campaign_id",
            (F.coalesce("_open", F.lit(0)) > 0).alias("_busy"),
            # The retry that takes the dead letters back; later ones find none.
            F.when(F.col("_dead") > 0, F.col("_retry")).alias("_retry"),
            F.when(F.col("_retry").isNotNull(), F.col("_dead")).alias("_requeued"),
        )
    )
    runs = F.col("command").isin("start", "resume", "retry")
    idle = ~F.col("_busy") & (F.col("_retry").isNull() | (order < F.col("_retry")))
    status = (
        F.when(F.col("command") == "pause", "paused")
        .when(F.col("command") == "cancel", "cancelled")
        .when(idle, "send_complete")
        .otherwise("running")
    )
    final = (
        commands.join(facts, "campaign_id")
        .filter((F.col("command") != "retry") | F.coalesce(order == F.col("_retry"), F.lit(False)))
        .groupBy("campaign_id")
        .agg(
            F.max_by(status, order).alias("_status"),
            F.max(F.when(runs, F.col("ts"))).alias("_started"),
            F.max(F.when(runs & idle, F.col("ts"))).alias("_completed"),
        )
    )
    return (
        campaigns.select(F.col("id").alias("campaign_id"), "status", "started_at", "completed_at")
        .join(final, "campaign_id", "left")
        .join(facts.select("campaign_id", "_retry", "_requeued"), "campaign_id", "left")
        .select(
            F.col("campaign_id").alias("id"),
            F.coalesce("_status", "status").alias("status"),
            F.coalesce("_started", "started_at").alias("started_at"),
            F.coalesce("_completed", "completed_at").alias("completed_at"),
            F.coalesce("_requeued", F.lit(0)).cast("long").alias("requeued"),
            F.col("_retry.ts").alias("requeued_at"),
        )
    )


def recipients_after_commands(recipients: DataFrame, applied: DataFrame) -> DataFrame:
    """Next recipients: the dead letters of retried campaigns are pending again from the time of the retry."""
    retried = applied.filter("requeued > 0").select(F.col("id").alias("campaign_id"), F.col("requeued_at").alias("_at"))
    marked = recipients.join(retried, "campaign_id", "left")
    return requeued_rows(marked, F.col("_at").isNotNull() & is_dead_letter(), F.col("_at"))
