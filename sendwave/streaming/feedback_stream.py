"""Webhook feedback as a stream: events, delivery state, suppression and counters, once each.

What the stream must remember about a message (its recipient, the delivery
status reached, the event ids already logged, feedback that came before the
send record) is Spark keyed state, seeded from the stored tables when the
stream first starts. A micro-batch therefore touches the messages it brings
feedback for and never reads ``recipients`` or ``audit_events``.

Messages are spread over a fixed number of state keys by the hash of their id,
about ``MESSAGES_PER_KEY`` to a key, because every key costs several round trips
between Spark and Python, which take longer than reading that many messages.
Every column of a row and every field of nested state adds to the cost as well;
feedback, send records and state therefore go to Python and back as JSON texts.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StreamingQuery
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType, TimestampType

from sendwave import params
from sendwave.functions.status import delivery_rank, rank_status
from sendwave.operators import feedback as fb
from sendwave.streaming.common import keyed_state, path_exists, read_batch, read_batches, run_available, write_batch
from sendwave.streaming.progress_stream import write_increments

MESSAGES_PER_KEY = 512

SUPPRESSION = StructType(
    [StructField("email", StringType()), StructField("reason", StringType()), StructField("created_at", TimestampType())]
)
# audit_events rows, with the webhook's seq and the address.
EVENTS = StructType(
    [
        StructField("id", LongType()),
        StructField("campaign_id", StringType()),
        StructField("recipient_id", LongType()),
        StructField("type", StringType()),
        StructField("provider_event_id", StringType()),
        StructField("payload", StringType()),
        StructField("created_at", TimestampType()),
        StructField("seq", LongType()),
        StructField("email", StringType()),
    ]
)
DELIVERY = StructType(
    [StructField("recipient_id", LongType()), StructField("campaign_id", StringType()),
     StructField("old_rank", IntegerType()), StructField("rank", IntegerType())]
)
# One feedback row: what comes in, what waits for its send record, what never finds it.
HELD = StructType(
    [
        StructField("seq", LongType()),
        StructField("provider", StringType()),
        StructField("provider_message_id", StringType()),
        StructField("type", StringType()),
        StructField("provider_event_id", StringType()),
        StructField("received_at", TimestampType()),
    ]
)
OUTPUT = StructType(
    [
        StructField("kind", StringType()),
        *HELD.fields,
        StructField("cause", StringType()),
        StructField("recipient_id", LongType()),
        StructField("campaign_id", StringType()),
        StructField("email", StringType()),
        StructField("old_rank", IntegerType()),
        StructField("rank", IntegerType()),
    ]
)
# What goes into the state's Python code and comes out: a kind and a JSON text.
MESSAGE = StructType([StructField("kind", StringType()), StructField("row", StringType())])
# A key's send records and logged event ids, each one JSON list, and the feedback that waits.
STATE = StructType(
    [StructField("owners", StringType()), StructField("seen", StringType()), StructField("held", ArrayType(StringType()))]
)

_RANKS = {"delivered": 1, "bounce": 2, "complaint": 3}
_OWNER = ("id", "campaign_id", "email")


def _feedback_json() -> Column:
    """A feedback row as JSON text, with its time in microseconds."""
    columns = [F.unix_micros(c).alias(c) if c == "received_at" else c for c in HELD.fieldNames()]
    return F.to_json(F.struct(*columns, "cause"))


def _from_json(rows: DataFrame, schema: StructType, *own: str) -> DataFrame:
    """The columns ``own`` and those of ``schema``, read from the JSON texts in ``row``."""
    written = StructType([StructField(f.name, LongType() if f.name == "received_at" else f.dataType) for f in schema])
    read = rows.select(*own, F.from_json("row", written).alias("_r")).select(*own, "_r.*")
    return read.withColumn("received_at", F.timestamp_micros("received_at"))


class FeedbackFolders:
    """Where a feedback stream keeps its outputs and its checkpoint."""

    def __init__(self, folder: str):
        self.folder = folder.rstrip("/")
        self.start = f"{self.folder}/start"
        self.outcomes = f"{self.folder}/outcomes"
        self.events = f"{self.folder}/events"
        self.delivery = f"{self.folder}/delivery"
        self.suppression = f"{self.folder}/suppression"
        self.increments = f"{self.folder}/increments"
        self.orphans = f"{self.folder}/orphans"
        self.rejects = f"{self.folder}/rejects"
        self.checkpoint = f"{self.folder}/_checkpoint"


def _state_key(event_id: Column, keys: int) -> Column:
    """State key of a provider event id: its message's part, up to the first event type, hashed.

    ``<message id>:<type>`` gives the same key as every event id of that message.
    """
    message = F.regexp_extract(event_id, r"(?s)\A(.*?):(?:delivered|bounce|complaint)", 1)
    return F.pmod(F.xxhash64(message), F.lit(keys)).cast("long")


def _known_messages(recipients: DataFrame, audit_events: DataFrame, keys: int) -> DataFrame:
    """Per state key, the messages sent so far and the event ids logged so far.

    When several recipients carry one message id, the lowest recipient id owns it.
    """
    message = F.col("provider_message_id")
    owner = F.struct(*_OWNER, delivery_rank(F.col("delivery_status")).alias("rank"))
    owners = (
        recipients.filter(message.isNotNull()).groupBy("provider_message_id").agg(F.min(owner).alias("o"))
        .select(
            _state_key(F.concat(message, F.lit(":delivered")), keys).alias("key"),
            F.struct("provider_message_id", "o.*").alias("owner"),
            F.lit(None).cast("string").alias("event_id"),
        )
    )
    logged = audit_events.filter(F.col("provider_event_id").isNotNull()).select(
        _state_key(F.col("provider_event_id"), keys).alias("key"),
        F.lit(None).cast(owners.schema["owner"].dataType).alias("owner"),
        F.col("provider_event_id").alias("event_id"),
    )
    return owners.unionByName(logged).groupBy("key").agg(
        F.to_json(F.collect_list("owner")).alias("owners"), F.to_json(F.collect_set("event_id")).alias("seen")
    )


class MessageFeedback(StatefulProcessor):
    """Matches feedback to sent messages and lets each provider event count once.

    Feedback without a send record waits ``grace_s`` from its receipt and then
    comes out as an orphan. ``sends`` tells that send records arrive in the
    same stream; rows then wait for the end of their micro-batch, so one
    micro-batch's unmatched rows of a key are held in memory.
    """

    def __init__(self, grace_s: int, sends: bool):
        self.grace = grace_s * 1_000_000
        self.sends = sends

    def init(self, handle) -> None:
        self.handle = handle
        self.state = handle.getValueState("messages", STATE)

    def handleInitialState(self, key, initialState, timerValues) -> None:
        self.state.update((initialState["owners"], initialState["seen"], []))

    def _load(self) -> tuple[dict, set, list]:
        owners, seen, held = self.state.get() or ("[]", "[]", [])
        return {o["provider_message_id"]: o for o in json.loads(owners)}, set(json.loads(seen)), [json.loads(h) for h in held]

    def _save(self, owners: dict, seen: set, held: list) -> None:
        self.state.update((json.dumps(list(owners.values())), json.dumps(sorted(seen)), [json.dumps(h) for h in held]))

    def _over(self, row: dict, timerValues) -> bool:
        at = row.get("received_at")
        return at is None or at + self.grace <= timerValues.getCurrentProcessingTimeInMs() * 1000

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        loaded = None
        first: dict[str, dict] = {}

        def note(row: dict) -> None:
            event = row["provider_event_id"]
            if event not in seen and (event not in first or row["seq"] < first[event]["seq"]):
                first[event] = row

        for r in rows:
            if r["kind"] == "reject":  # bodies without feedback pass through
                yield _out("reject", r["row"])
                continue
            if loaded is None:
                loaded = owners, seen, waiting = self._load()
            row = json.loads(r["row"])
            message = row["provider_message_id"]
            if r["kind"] == "send":
                if message not in owners or row["id"] < owners[message]["id"]:
                    owners[message] = row
            elif message in owners:
                note(row)
            elif not self.sends and self._over(row, timerValues):
                yield _out("orphan", r["row"])
            else:
                waiting.append(row)
        if loaded is None:
            return
        held = []
        for row in waiting:
            if row["provider_message_id"] in owners:
                note(row)
            elif self._over(row, timerValues):
                yield _out("orphan", json.dumps(row))
            else:
                held.append(row)
        for row in sorted(first.values(), key=lambda r: r["seq"]):
            owner = owners[row["provider_message_id"]]
            old, new = owner["rank"], max(owner["rank"], _RANKS[row["type"]])
            owner["rank"] = new
            seen.add(row["provider_event_id"])
            to = {"recipient_id": owner["id"], "campaign_id": owner.get("campaign_id"), "email": owner.get("email")}
            yield _out("event", json.dumps({**row, **to, "old_rank": old, "rank": new}))
        for at in {row["received_at"] for row in held}:
            self.handle.registerTimer((at + self.grace) // 1000 + 1)
        self._save(owners, seen, held)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        owners, seen, held = self._load()
        over = [self._over(row, timerValues) for row in held]
        for row, late in zip(held, over):
            if late:
                yield _out("orphan", json.dumps(row))
        self._save(owners, seen, [row for row, late in zip(held, over) if not late])

    def close(self) -> None:
        pass


_out = Row(*MESSAGE.fieldNames())


def _started(spark: SparkSession, recipients: DataFrame, audit_events: DataFrame, folders: FeedbackFolders) -> tuple[int, int]:
    """(first free audit id, number of state keys), fixed when the stream first starts."""
    if not path_exists(spark, f"{folders.start}/_SUCCESS"):
        top = audit_events.agg(F.max("id").alias("top"))
        sent = recipients.agg(F.count("provider_message_id").alias("sent"))
        top.join(sent).select(
            (F.coalesce(F.col("top"), F.lit(0)) + 1).alias("first_id"),
            F.greatest(F.ceil(F.col("sent") / MESSAGES_PER_KEY), F.lit(1)).cast("long").alias("keys"),
        ).write.mode("overwrite").parquet(folders.start)
    row = spark.read.parquet(folders.start).first()
    return row["first_id"], row["keys"]


def _write_effects(spark: SparkSession, batch: DataFrame, batch_id: int, first_id: int, folders: FeedbackFolders) -> None:
    """Write one micro-batch's outcomes, then each effect they have, under the micro-batch's id."""
    write_batch(batch, folders.outcomes, batch_id)
    rows = read_batch(spark, folders.outcomes, OUTPUT, batch_id)
    write_batch(rows.filter("kind = 'reject'").select("seq", "provider", "cause"), folders.rejects, batch_id)
    write_batch(rows.filter("kind = 'orphan'").select(*HELD.fieldNames()), folders.orphans, batch_id)
    events = rows.filter("kind = 'event'")
    write_batch(
        events.select(
            (F.lit(first_id) + F.col("seq")).alias("id"),
            "campaign_id",
            "recipient_id",
            "type",
            "provider_event_id",
            F.to_json(F.struct("email")).alias("payload"),
            F.col("received_at").alias("created_at"),
            "seq",
            "email",
        ),
        folders.events,
        batch_id,
    )
    moved = events.filter("rank > old_rank").groupBy("recipient_id", "campaign_id")
    write_batch(moved.agg(F.min("old_rank").alias("old_rank"), F.max("rank").alias("rank")), folders.delivery, batch_id)
    candidates = fb.suppression_candidates(events.withColumn("created_at", F.col("received_at")))
    write_batch(_earliest(candidates), folders.suppression, batch_id)
    counted = events.select(
        "campaign_id",
        ((F.col("type") == "delivered") & (F.col("old_rank") == 0)).cast("long").alias("delivered"),
        ((F.col("type") == "bounce") & (F.col("old_rank") != 3)).cast("long").alias("bounced"),
        (F.col("type") == "complaint").cast("long").alias("complained"),
    )
    write_increments(counted, folders.increments, "feedback", batch_id)


def _earliest(candidates: DataFrame) -> DataFrame:
    return candidates.groupBy("email").agg(F.min(F.struct("created_at", "reason")).alias("_w")).select(
        "email", "_w.reason", "_w.created_at"
    )


def run_feedback_stream(
    spark: SparkSession,
    raw_stream: DataFrame,
    recipients: DataFrame,
    audit_events: DataFrame,
    folders: FeedbackFolders,
    sends: DataFrame | None = None,
    grace_s: int = params.FEEDBACK_GRACE_S,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Ingest webhook bodies continuously; restartable.

    ``recipients`` and ``audit_events`` are read when the stream first starts.
    ``sends``, an optional second stream of recipients rows, adds the send
    records of later waves; feedback that came before them is then matched.
    New events get ids above the stored ones: the first free id plus the
    webhook's seq, so a replay gives the same ids. No feedback is dropped for
    being late.
    """
    first_id, keys = _started(spark, recipients, audit_events, folders)
    parsed = fb.parse_webhooks(raw_stream)
    # Bodies without feedback need no state; they are spread over the keys.
    fed = F.col("cause").isNull()
    rows = parsed.select(
        F.when(fed, _state_key(F.col("provider_event_id"), keys)).otherwise(F.pmod(F.xxhash64("seq"), F.lit(keys))).alias("key"),
        F.when(fed, "feedback").otherwise("reject").alias("kind"),
        _feedback_json().alias("row"),
    )
    if sends is not None:
        message = F.col("provider_message_id")
        rows = rows.unionByName(
            sends.filter(message.isNotNull()).select(
                _state_key(F.concat(message, F.lit(":delivered")), keys).alias("key"),
                F.lit("send").alias("kind"),
                F.to_json(F.struct(message, *_OWNER, delivery_rank(F.col("delivery_status")).alias("rank"))).alias("row"),
            )
        )
    outcomes = rows.groupBy("key").transformWithState(
        MessageFeedback(grace_s, sends is not None),
        MESSAGE,
        "Append",
        "ProcessingTime",
        initialState=_known_messages(recipients, audit_events, keys).groupBy("key"),
    )
    with keyed_state(spark, drain=trigger is None):
        return run_available(
            _from_json(outcomes, StructType(OUTPUT.fields[1:]), "kind"),
            lambda batch, i: _write_effects(batch.sparkSession, batch, i, first_id, folders),
            folders.checkpoint,
            trigger,
        )


def delivery_changes(spark: SparkSession, folders: FeedbackFolders) -> DataFrame:
    """Recipients whose delivery status the stream changed, with the final status."""
    return (
        read_batches(spark, folders.delivery, DELIVERY)
        .groupBy("recipient_id", "campaign_id")
        .agg(F.max("rank").alias("rank"))
        .select("recipient_id", "campaign_id", rank_status(F.col("rank")).alias("delivery_status"))
    )


def new_suppression(spark: SparkSession, suppression: DataFrame, folders: FeedbackFolders) -> DataFrame:
    """One row per address that the stream's bounces and complaints add to the list."""
    return fb.update_suppression(suppression, read_batches(spark, folders.suppression, SUPPRESSION).drop("batch"))


def never_matched(spark: SparkSession, folders: FeedbackFolders, grace_s: int = params.FEEDBACK_GRACE_S) -> DataFrame:
    """Feedback that found no send record: what expired, and what still waits when the stream has stopped."""
    expired = read_batches(spark, folders.orphans, HELD).drop("batch")
    state = (
        spark.read.format("statestore").option("path", folders.checkpoint).option("operatorId", 0)
        .option("stateVarName", "messages").load()
    )
    waiting = _from_json(state.select(F.explode("value.held").alias("row")), HELD)
    return expired.unionByName(waiting).select(
        "seq",
        "provider_message_id",
        "type",
        (F.col("received_at") + F.expr(f"INTERVAL {grace_s} SECONDS")).alias("expires_at"),
    )
