"""Send waves repeated until every running campaign is finished."""

from __future__ import annotations

import itertools
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sendwave import params
from sendwave.operators import lifecycle, outcomes, wave
from sendwave.operators.dispatch import SendBatch, dispatch_batches
from sendwave.sources.tables import RECIPIENT_ORDER, materialize, write_table


def _open_work(recipients: DataFrame, campaigns: DataFrame) -> tuple[int, int]:
    """(open rows, claimable rows) of running campaigns, in one aggregation."""
    running = campaigns.filter(F.col("status") == "running").select(F.col("id").alias("campaign_id"))
    row = (
        recipients.filter(F.col("send_status").isin("pending", "sending"))
        .join(running, "campaign_id", "left_semi")
        .agg(F.count(F.lit(1)).alias("open"), F.count_if(F.col("send_status") == "pending").alias("claimable"))
        .first()
    )
    return int(row["open"]), int(row["claimable"])


def run_waves(
    spark: SparkSession,
    recipients: DataFrame,
    campaigns: DataFrame,
    suppression: DataFrame,
    send_batch: SendBatch,
    run: str,
    as_of: datetime = params.AS_OF,
    max_attempts: int = params.MAX_ATTEMPTS,
    timeout_s: int = params.CLAIM_TIMEOUT_S,
    patience: int = 20,
) -> tuple[DataFrame, DataFrame]:
    """Claim, send and record waves until no running campaign has open rows.

    Each wave is reaping stale claims, claiming, screening, batching,
    rendering, dispatching through ``send_batch`` and applying the outcomes;
    its recipients table is written before the next wave reads it, so the
    lineage never grows. The clock advances past the claim timeout between
    waves, so claims left in flight (or in flight with no claim time) are
    reaped. Every row ends sent, failed,
    suppressed or dead-lettered. If ``patience`` waves in a row leave as many
    open rows as before, the run ends with an error that names their number.
    Returns (final recipients, per-wave outcome counts).
    """
    clock = as_of
    # A row in flight without a claim time cannot age out; treat its claim as
    # already stale so the first reaping pass returns it to the queue.
    lost = (F.col("send_status") == "sending") & F.col("claimed_at").isNull()
    expired = F.lit(clock - timedelta(seconds=timeout_s + 1)).cast("timestamp")
    state = recipients.withColumn("claimed_at", F.when(lost, expired).otherwise(F.col("claimed_at")))
    counts = []
    fewest, idle = None, 0
    for n in itertools.count():
        state, _ = lifecycle.reap_stale_claims(state, clock, timeout_s, max_attempts)
        open_rows, claimable = _open_work(state, campaigns)
        if open_rows == 0:
            break
        idle = 0 if fewest is None or open_rows < fewest else idle + 1
        fewest = open_rows if fewest is None else min(fewest, open_rows)
        if idle > patience:
            raise RuntimeError(f"{open_rows} recipients are still open after {idle} waves without progress")
        if claimable == 0:
            # Only claims still in flight remain; let the clock reach their timeout.
            clock = clock + timedelta(seconds=timeout_s + 1)
            continue
        nxt, claimed = wave.claim_pending(state, campaigns, clock)
        prepared = materialize(spark, wave.prepare_wave(claimed, campaigns, suppression), f"{run}/wave={n}/prepared")
        results = materialize(spark, dispatch_batches(prepared, send_batch), f"{run}/wave={n}/results")
        oc = outcomes.classify_outcomes(prepared, outcomes.propagate_throttle(results), max_attempts)
        oc = materialize(spark, oc, f"{run}/wave={n}/outcomes")
        state, _ = outcomes.apply_outcomes(nxt, oc, clock)
        state = materialize(spark, state, f"{run}/wave={n}/recipients", sort_by=RECIPIENT_ORDER)
        counts.append(oc.groupBy("campaign_id", "outcome").count().withColumn("wave", F.lit(n)))
        clock = clock + timedelta(seconds=timeout_s + 1)
    done = lifecycle.detect_completion(campaigns, state, clock)
    write_table(lifecycle.set_campaign_status(campaigns, done), f"{run}/campaigns")
    summary = spark.createDataFrame([], "campaign_id string, outcome string, count long, wave int")
    for c in counts:
        summary = summary.unionByName(c.withColumn("wave", F.col("wave").cast("int")))
    return state, summary
