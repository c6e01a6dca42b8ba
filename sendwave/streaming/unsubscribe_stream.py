"""One-click unsubscribes as a stream into the suppression list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sendwave.operators import feedback as fb
from sendwave.streaming.common import read_batches, run_available, write_batch
from sendwave.streaming.feedback_stream import SUPPRESSION


def unsubscribe_batch(batch: DataFrame, batch_id: int, suppression: DataFrame, folder: str) -> None:
    """Decode one micro-batch; write its rejected tokens and unsubscribe candidates.

    Candidates already on the base list are skipped; each address keeps its
    earliest request of the batch.
    """
    decoded = fb.decode_unsubscribe_tokens(batch)
    write_batch(decoded.filter(~F.col("accepted")), f"{folder}/rejected_tokens", batch_id)
    write_batch(
        fb.update_suppression(suppression, fb.unsubscribe_candidates(decoded)), f"{folder}/candidates", batch_id
    )


def run_unsubscribe_stream(
    stream: DataFrame, suppression: DataFrame, folder: str, trigger: dict | None = None
) -> None:
    run_available(
        stream,
        lambda b, i: unsubscribe_batch(b, i, suppression, folder),
        f"{folder}/_checkpoint",
        trigger,
    )


def new_suppression(spark: SparkSession, folder: str) -> DataFrame:
    """One row per newly suppressed address with its earliest request time.

    Taking the minimum over all micro-batches makes the result independent of
    how requests were split across them.
    """
    cands = read_batches(spark, f"{folder}/candidates", SUPPRESSION)
    return (
        cands.groupBy("email")
        .agg(F.min(F.struct("created_at", "reason")).alias("_w"))
        .select("email", F.col("_w.reason").alias("reason"), F.col("_w.created_at").alias("created_at"))
    )
