"""Live campaign progress from a stream of counter increments.

Increments come from several sources, such as send waves and feedback. Each
source writes one numbered batch of increments after another, one row per
campaign. A campaign's keyed state holds its sums and the last batch applied
from each source, so a batch that is written or read again counts once, and
the sources may interleave in any way. Each micro-batch emits a progress frame
for the campaigns that it changed; with a one-second trigger that is a frame
per campaign each second.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StreamingQuery
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType, TimestampType

from sendwave.operators.feedback import FEEDBACK_COUNTER_DELTAS_SQL
from sendwave.operators.outcomes import SEND_COUNTER_DELTAS_SQL
from sendwave.operators.reporting import campaign_progress
from sendwave.schemas import COUNTERS
from sendwave.streaming.common import keyed_state, read_batch, read_batches, read_stream, run_available, write_batch

SUMS = StructType([StructField("campaign_id", StringType())] + [StructField(c, LongType()) for c in COUNTERS])
INCREMENTS = StructType([*SUMS.fields, StructField("source", StringType()), StructField("batch", LongType())])
FRAME_SCHEMA = StructType(
    [StructField("campaign_id", StringType()), StructField("status", StringType())]
    + [StructField(c, LongType()) for c in ("total", "processed")]
    + [StructField("progress", DoubleType())]
    + [StructField(c, LongType()) for c in COUNTERS]
    + [StructField("ts", TimestampType())]
)


def write_increments(deltas: DataFrame, folder: str, source: str, batch: int) -> None:
    """Write one batch of counter increments of ``source``; batches of a source must have rising numbers.

    Counters that ``deltas`` lacks count as 0; rows of the same campaign are added up.
    """
    sums = [F.coalesce(F.sum(c), F.lit(0)) if c in deltas.columns else F.lit(0) for c in COUNTERS]
    rows = deltas.groupBy("campaign_id").agg(*[s.cast("long").alias(c) for s, c in zip(sums, COUNTERS)])
    write_batch(rows, f"{folder}/source={source}", batch)


class RunningCounters(StatefulProcessor):
    """Adds up a campaign's increments, each batch of each source once."""

    def init(self, handle) -> None:
        sums = ", ".join(f"{c} long" for c in COUNTERS)
        self.state = handle.getValueState("counters", f"{sums}, applied map<string,long>")

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        *sums, applied = self.state.get() or ([0] * len(COUNTERS) + [{}])
        applied = dict(applied)
        for r in sorted(rows, key=lambda r: (r["source"], r["batch"])):
            if r["batch"] > applied.get(r["source"], -1):
                applied[r["source"]] = r["batch"]
                sums = [s + (r[c] or 0) for s, c in zip(sums, COUNTERS)]
        self.state.update((*sums, applied))
        yield Row(*SUMS.fieldNames())(key[0], *sums)

    def close(self) -> None:
        pass


def progress_frames(campaigns: DataFrame, stats: DataFrame, sums: DataFrame) -> DataFrame:
    """Progress of the campaigns in ``sums``: stored counters plus running sums."""
    stored = stats.select("campaign_id", *COUNTERS)
    live = stored.unionByName(sums.select("campaign_id", *COUNTERS)).groupBy("campaign_id").agg(
        *[F.sum(c).cast("long").alias(c) for c in COUNTERS]
    )
    changed = sums.select(F.col("campaign_id").alias("id"))
    return campaign_progress(campaigns.join(changed, "id", "left_semi"), live)


def run_progress_stream(
    spark: SparkSession,
    increments: str,
    campaigns: DataFrame,
    stats: DataFrame,
    folder: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Add up the increments written under ``increments`` and write a progress frame per micro-batch."""
    rows = read_stream(spark, increments, INCREMENTS, max_files_per_trigger=max_files_per_trigger)
    sums = rows.groupBy("campaign_id").transformWithState(RunningCounters(), SUMS, "Update", "None")

    def emit(changed: DataFrame, batch_id: int) -> None:
        # The frames use the sums twice; unwritten, they would be added up twice.
        write_batch(changed, f"{folder}/sums", batch_id)
        sums = read_batch(changed.sparkSession, f"{folder}/sums", SUMS, batch_id)
        frames = progress_frames(campaigns, stats, sums).withColumn("ts", F.current_timestamp())
        write_batch(frames, f"{folder}/snapshots", batch_id)

    with keyed_state(spark, drain=trigger is None):
        return run_available(sums, emit, f"{folder}/_checkpoint", trigger, mode="update")


def latest_frames(spark: SparkSession, folder: str) -> DataFrame:
    """The newest progress frame of each campaign that has one."""
    frames = read_batches(spark, f"{folder}/snapshots", FRAME_SCHEMA)
    return (
        frames.groupBy("campaign_id")
        .agg(F.max_by(F.struct(*[c for c in frames.columns if c not in ("campaign_id", "batch")]), "batch").alias("_f"))
        .select("campaign_id", "_f.*")
    )


def live_progress(spark: SparkSession, campaigns: DataFrame, stats: DataFrame, folder: str) -> DataFrame:
    """Every campaign's live counters and progress: its newest frame, else its stored counters."""
    stored = campaign_progress(campaigns, stats)
    frames = latest_frames(spark, folder).select("campaign_id", F.struct(*stored.columns).alias("_frame"))
    chosen = F.coalesce(F.col("_frame"), F.struct(*stored.columns))
    return stored.join(frames, "campaign_id", "left").select(chosen.alias("_row")).select("_row.*")


def _live_progress_sql() -> str:
    zero = dict.fromkeys(COUNTERS, "0")
    send = zero | {c: f"w.{c}" for c in ("sent", "suppressed", "failed", "retried", "dlq")}
    feedback = zero | {c: f"f.{c}" for c in ("delivered", "bounced", "complained")}
    live = ", ".join(
        f"CAST(coalesce(s.{c}, 0) + coalesce({send[c]}, 0) + coalesce({feedback[c]}, 0) AS BIGINT) AS {c}" for c in COUNTERS
    )
    return f"""
WITH live AS (
  SELECT c.id AS campaign_id, c.status, c.total_recipients AS total, {live}
  FROM campaigns c
  LEFT JOIN campaign_stats s ON s.campaign_id = c.id
  LEFT JOIN ({SEND_COUNTER_DELTAS_SQL}) w ON w.campaign_id = c.id
  LEFT JOIN ({FEEDBACK_COUNTER_DELTAS_SQL}) f ON f.campaign_id = c.id
)
SELECT *, sent + failed + suppressed AS processed,
       CASE WHEN total = 0 THEN 0.0 ELSE (sent + failed + suppressed)::DOUBLE / total END AS progress
FROM live
"""


# DuckDB statement of live progress after the wave in flight and all feedback.
LIVE_PROGRESS_SQL = _live_progress_sql()
