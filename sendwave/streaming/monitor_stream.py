"""Reputation breaker and throughput over streams."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from sendwave import params
from sendwave.operators.monitoring import BREAKER_SCHEMA, CLOSED_BREAKER, breaker_transitions
from sendwave.streaming.common import read_batches, run_available, write_batch

BREAKER_STATE = "state string, opened_at long, bd long, bb long, bc long, last_ts long"


def _stream_breaker(bounce: float, complaint: float, min_sample: int, cooldown_s: int):
    def step(key, frames: Iterator[pd.DataFrame], gs: GroupState) -> Iterator[pd.DataFrame]:
        stands, last = CLOSED_BREAKER, -1
        if gs.exists:
            state, opened_at, *base, last = gs.get
            stands = (state, opened_at, tuple(base))
        new = pd.concat(list(frames), ignore_index=True).drop_duplicates("ts_us").sort_values("ts_us", kind="stable")
        new = new[new["ts_us"] > last]
        rows, (state, opened_at, base) = breaker_transitions(new, stands, bounce, complaint, min_sample, cooldown_s)
        gs.update((state, opened_at, *base, int(new["ts_us"].max()) if len(new) else last))
        yield rows

    return step


def breaker_transitions_stream(
    frames: DataFrame,
    bounce: float = params.BOUNCE_THRESHOLD,
    complaint: float = params.COMPLAINT_THRESHOLD,
    min_sample: int = params.MIN_SAMPLE,
    cooldown_s: int = params.BREAKER_COOLDOWN_S,
) -> DataFrame:
    """Breaker transitions of a stream of frames, state kept per campaign.

    Frames must arrive in time order per campaign; a frame not newer than the
    last one seen (a replay or copy) is skipped.
    """
    staged = frames.select(
        "campaign_id", "ts", F.unix_micros("ts").alias("ts_us"), "status", "delivered", "bounced", "complained"
    )
    return staged.groupBy("campaign_id").applyInPandasWithState(
        _stream_breaker(bounce, complaint, min_sample, cooldown_s),
        BREAKER_SCHEMA,
        BREAKER_STATE,
        "append",
        GroupStateTimeout.NoTimeout,
    )


def run_breaker_stream(frames: DataFrame, folder: str, trigger: dict | None = None) -> None:
    """Append transitions to a Parquet table (exactly once through the file sink)."""
    q = (
        breaker_transitions_stream(frames)
        .writeStream.format("parquet")
        .option("path", f"{folder}/transitions")
        .option("checkpointLocation", f"{folder}/_checkpoint")
        .outputMode("append")
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
    if trigger is None:
        q.awaitTermination()


PARTIAL = StructType(
    [StructField("campaign_id", StringType()), StructField("window_start", TimestampType()), StructField("finished", LongType())]
)


def throughput_batch(batch: DataFrame, batch_id: int, folder: str, width: str = "1 second") -> None:
    """Per-batch counts of rows reaching a final send status, per campaign and second.

    Counts are partial and stateless, so rows arriving late are counted in
    whichever micro-batch brings them, with no state kept per window.
    """
    done = batch.filter(F.col("send_status").isin("sent", "failed", "suppressed"))
    partial = done.groupBy("campaign_id", F.window("updated_at", width).start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("finished")
    )
    write_batch(partial, f"{folder}/partials", batch_id)


def run_throughput_stream(stream: DataFrame, folder: str, trigger: dict | None = None) -> None:
    run_available(stream, lambda b, i: throughput_batch(b, i, folder), f"{folder}/_checkpoint", trigger)


def throughput_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Finished rows per campaign and second over all micro-batches."""
    return (
        read_batches(spark, f"{folder}/partials", PARTIAL)
        .groupBy("campaign_id", "window_start")
        .agg(F.sum("finished").cast("long").alias("finished"))
    )
