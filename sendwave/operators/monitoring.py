"""Throughput, send-rate and reputation monitoring.

Sequential rules are reduced in Spark first, so that any Python step sees one
row per key and tick: the breaker folds one campaign's progress frames and
the rate rule one account's 2-second ticks, both bounded by elapsed time, not
by how many messages were sent.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sendwave import params
from sendwave.operators.reporting import breach_columns


def _processed() -> Column:
    return F.col("sent") + F.col("failed") + F.col("suppressed")


def dedupe_snapshots(snapshots: DataFrame) -> DataFrame:
    """One frame per (campaign, ts): repeated frames are copies."""
    return snapshots.dropDuplicates(["campaign_id", "ts"])


def throughput_eta(snapshots: DataFrame) -> DataFrame:
    """Per-second throughput and time to finish from progress frames.

    The last frame of each whole UTC second is kept and stamped with that
    second; throughput = max(0, round(Δprocessed / Δseconds)) against the
    previous kept second (0 first), eta_s = (total - processed) / throughput
    when both are positive.
    """
    sec = F.timestamp_seconds(F.floor(F.unix_micros(F.col("ts")) / 1_000_000))
    kept = (
        snapshots.withColumn("second", sec)
        .groupBy("campaign_id", "second")
        .agg(F.max_by(F.struct(_processed().alias("processed"), F.col("total")), F.col("ts")).alias("_f"))
        .select("campaign_id", "second", F.col("_f.processed").alias("processed"), F.col("_f.total").alias("total"))
    )
    # The previous kept second comes from the same (campaign, day) window, or
    # for a day's first second from the last second of the campaign's
    # previous day with frames; that second pass sees one row per day.
    kept = kept.withColumn("_day", F.floor(F.unix_seconds("second") / 86400))
    w = Window.partitionBy("campaign_id", "_day").orderBy("second")
    days = kept.groupBy("campaign_id", "_day").agg(
        F.max_by(F.struct("second", "processed"), "second").alias("_last")
    )
    wd = Window.partitionBy("campaign_id").orderBy("_day")
    days = days.select("campaign_id", "_day", F.lag("_last").over(wd).alias("_before"))
    staged = (
        kept.withColumn("_ps", F.lag("second").over(w))
        .withColumn("_pp", F.lag("processed").over(w))
        .join(days, ["campaign_id", "_day"], "left")
        .withColumn("_ps", F.coalesce(F.col("_ps"), F.col("_before.second")))
        .withColumn("_pp", F.coalesce(F.col("_pp"), F.col("_before.processed")))
    )
    dp = F.col("processed") - F.col("_pp")
    ds = F.unix_seconds(F.col("second")) - F.unix_seconds(F.col("_ps"))
    rate = F.coalesce(F.greatest(F.lit(0), F.round(F.try_divide(dp.cast("double"), ds))).cast("long"), F.lit(0).cast("long"))
    out = staged.withColumn("throughput", rate)
    remaining = F.col("total") - F.col("processed")
    eta = F.when((remaining > 0) & (F.col("throughput") > 0), remaining / F.col("throughput"))
    return out.select("campaign_id", "second", "processed", "throughput", eta.cast("double").alias("eta_s"))


def snapshot_breach_scan(snapshots: DataFrame, **thresholds) -> DataFrame:
    """The first frame at which each campaign's cumulative counters breach."""
    b = breach_columns(F.col("delivered"), F.col("bounced"), F.col("complained"), **thresholds)
    return (
        snapshots.select("campaign_id", "ts", b["sample"].alias("sample"), b["breach"].alias("breach"), b["reason"].alias("reason"))
        .filter("breach")
        .groupBy("campaign_id")
        .agg(F.min(F.struct("ts", "sample", "reason")).alias("_f"))
        .select("campaign_id", F.col("_f.ts").alias("first_ts"), F.col("_f.sample").alias("sample"), F.col("_f.reason").alias("reason"))
    )


def tick_of(ts: Column, width_s: int = params.RATE_TICK_S) -> Column:
    """Start of the epoch-aligned tick holding ``ts``."""
    width = width_s * 1_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / width) * width)


def throttle_ticks(batch_log: DataFrame, width_s: int = params.RATE_TICK_S) -> DataFrame:
    """Batches, messages and throttles per account and tick (by ts, late rows included)."""
    return (
        batch_log.withColumn("tick", tick_of(F.col("ts"), width_s))
        .groupBy("account", "tick")
        .agg(
            F.count(F.lit(1)).alias("batches"),
            F.sum("size").cast("long").alias("messages"),
            F.count_if(F.col("throttled")).cast("long").alias("throttled"),
        )
    )


def account_ceiling(account: Column) -> Column:
    """Messages per second an account may send: SES 14, Resend 10, others 2000."""
    return (
        F.when(account.startswith("ses:"), params.SES_CEILING)
        .when(account == "resend:main", params.RESEND_CEILING)
        .otherwise(params.DRYRUN_CEILING)
    )


def _next_rates(rates: np.ndarray, tick, floor: int, ceiling: int, step: int, factor: float) -> np.ndarray:
    """What one tick makes of each given rate."""
    if tick.slow_down:
        return np.full_like(rates, floor)
    if tick.throttled:
        return np.maximum(floor, np.floor(rates * factor).astype(np.int64))
    return np.minimum(ceiling, rates + step) if tick.active else rates


def send_rate_recommendation(
    batch_log: DataFrame,
    start: int = params.RATE_START,
    floor: int = params.RATE_FLOOR,
    step: int = params.RATE_STEP,
    factor: float = params.RATE_FACTOR,
    width_s: int = params.RATE_TICK_S,
    alerts: DataFrame | None = None,
    fixed: bool = False,
) -> DataFrame:
    """Replay the additive-increase, multiplicative-decrease rule per account.

    Any throttle in a tick multiplies the rate by ``factor`` (not below
    ``min(floor, ceiling)``); a clean tick with sends adds ``step`` (not above
    the ceiling); idle ticks leave it unchanged, so only ticks with batches
    are folded. ``alerts`` (account, tick) rows are breaker slow-downs that
    reset the rate to the floor in that tick; ``fixed`` pins every account
    to its ceiling.

    The log is first reduced to one row per account and tick. Days are then
    worked on apart: each is summed up as a table from starting to final rate,
    the tables of an account are followed from day to day, and every day is
    replayed from its true start.
    """
    ticks = throttle_ticks(batch_log, width_s).select(
        "account", "tick", "throttled", account_ceiling(F.col("account")).alias("ceiling"), F.lit(True).alias("active")
    )
    if alerts is not None:
        slow = alerts.select("account", tick_of(F.col("tick"), width_s).alias("tick")).distinct().withColumn("slow_down", F.lit(True))
        ticks = (
            ticks.join(slow, ["account", "tick"], "full")
            .withColumn("throttled", F.coalesce(F.col("throttled"), F.lit(0)))
            .withColumn("ceiling", account_ceiling(F.col("account")))
            .withColumn("active", F.coalesce(F.col("active"), F.lit(False)))
        )
    else:
        ticks = ticks.withColumn("slow_down", F.lit(False))
    ticks = ticks.withColumn("slow_down", F.coalesce(F.col("slow_down"), F.lit(False)))
    if fixed:
        return ticks.filter("active").select("account", "tick", F.col("ceiling").cast("long").alias("rate"))
    ticks = ticks.withColumn("day", F.date_trunc("day", "tick"))

    def bounds(pdf: pd.DataFrame) -> tuple[int, int]:
        ceiling = int(pdf["ceiling"].iloc[0])
        return min(floor, ceiling), ceiling

    def effect_of_day(pdf: pd.DataFrame) -> pd.DataFrame:
        """The day as a table: the rate it ends with for every rate from 0 to the ceiling that it may start with."""
        low, ceiling = bounds(pdf)
        rates = np.arange(ceiling + 1)
        for tick in pdf.sort_values("tick").itertuples():
            rates = _next_rates(rates, tick, low, ceiling, step, factor)
        return pd.DataFrame({"account": [pdf["account"].iloc[0]], "day": [pdf["day"].iloc[0]], "ends": [rates]})

    def starts_of_days(pdf: pd.DataFrame) -> pd.DataFrame:
        """Follow one account's tables from day to day."""
        pdf = pdf.sort_values("day")
        rate, starts = min(start, len(pdf["ends"].iloc[0]) - 1), []
        for ends in pdf["ends"]:
            starts.append(rate)
            rate = int(ends[rate])
        return pd.DataFrame({"account": pdf["account"], "day": pdf["day"], "start": starts})

    def rates_in_day(key: tuple, ticks: pd.DataFrame, begin: pd.DataFrame) -> pd.DataFrame:
        low, ceiling = bounds(ticks)
        ticks = ticks.sort_values("tick")
        rate, rates = begin["start"].to_numpy()[:1], []
        for tick in ticks.itertuples():
            rate = _next_rates(rate, tick, low, ceiling, step, factor)
            rates.append(int(rate[0]))
        return ticks[["account", "tick", "active"]].assign(rate=rates)

    daily = ticks.groupBy("account", "day")
    begins = (
        daily.applyInPandas(effect_of_day, "account string, day timestamp, ends array<long>")
        .groupBy("account").applyInPandas(starts_of_days, "account string, day timestamp, start long")
    )
    out = daily.cogroup(begins.groupBy("account", "day")).applyInPandas(
        rates_in_day, "account string, tick timestamp, active boolean, rate long"
    )
    return out.filter("active").select("account", "tick", "rate")


def rate_limit_audit(batch_log: DataFrame, rate: int = 400, block_s: int = 3600) -> DataFrame:
    """Logged batches that overdrew an account's token bucket, and the wait they needed.

    The bucket starts full, refills at ``rate`` messages per second and holds
    ``max(rate, size)``. With S the running sum of sizes and t the time, the
    deficit is ``D_i = (S_i - rate t_i) - min_{j<=i}(S_{j-1} - rate t_j)``,
    a running sum and a running minimum. Both are computed as a two-level
    scan: within (account, hour) blocks, then across the per-block
    summaries, so no account's whole log is sorted in one task. Arithmetic is
    exact in micro-message units.
    """
    scale = 1_000_000
    rows = batch_log.select(
        "seq",
        "account",
        "size",
        F.unix_micros(F.col("ts")).alias("_t"),
        F.floor(F.unix_micros(F.col("ts")) / (block_s * 1_000_000)).alias("_b"),
    )
    order = [F.col("_t"), F.col("seq")]
    wl = Window.partitionBy("account", "_b").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    dec = "decimal(38,0)"
    local = (
        rows.withColumn("_s", F.sum("size").over(wl))
        .withColumn("_v", ((F.col("_s") - F.col("size")).cast(dec) * scale - F.col("_t").cast(dec) * rate))
        .withColumn("_m", F.min("_v").over(wl))
    )
    blocks = local.groupBy("account", "_b").agg(F.sum("size").alias("_bs"), F.min("_v").alias("_bm"))
    wb = Window.partitionBy("account").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (
        blocks.withColumn("_off", F.coalesce(F.sum("_bs").over(wb), F.lit(0)))
        .withColumn("_g", F.col("_off").cast(dec) * scale + F.col("_bm"))
        .withColumn("_prev", F.min("_g").over(wb))
        .select("account", "_b", "_off", "_prev")
    )
    j = local.join(blocks, ["account", "_b"])
    s_i = (F.col("_off") + F.col("_s")).cast(dec) * scale
    best = F.least(F.col("_off").cast(dec) * scale + F.col("_m"), F.coalesce(F.col("_prev"), F.col("_off").cast(dec) * scale + F.col("_m")))
    deficit = s_i - F.col("_t").cast(dec) * rate - best
    cap = F.greatest(F.lit(rate), F.col("size")).cast(dec) * scale
    over = deficit > cap
    per_ms = rate * 1000
    wait = F.when(over, F.expr(f"(_d - _c + {per_ms - 1}) div {per_ms}")).otherwise(F.lit(0))
    return (
        j.withColumn("_d", deficit)
        .withColumn("_c", cap)
        .select(
            "seq",
            "account",
            (F.col("_d") / scale).cast("double").alias("deficit"),
            (F.col("_d") > F.col("_c")).alias("over"),
            wait.cast("long").alias("wait_ms"),
        )
    )


BREAKER_SCHEMA_COLUMNS = ["campaign_id", "ts", "from_state", "to_state", "pause", "resume", "slow_down"]
BREAKER_SCHEMA = (
    "campaign_id string, ts timestamp, from_state string, to_state string, "
    "pause boolean, resume boolean, slow_down boolean"
)


CLOSED_BREAKER = ("CLOSED", 0, (0, 0, 0))


def breaker_transitions(
    frames: pd.DataFrame,
    start: tuple[str, int, tuple[int, int, int]] = CLOSED_BREAKER,
    bounce: float = params.BOUNCE_THRESHOLD,
    complaint: float = params.COMPLAINT_THRESHOLD,
    min_sample: int = params.MIN_SAMPLE,
    cooldown_s: int = params.BREAKER_COOLDOWN_S,
) -> tuple[pd.DataFrame, tuple[str, int, tuple[int, int, int]]]:
    """Transitions over one campaign's frames in time order, and where the breaker then stands.

    ``start`` is (state, time it opened, counters when it half-opened), so that
    frames can be given in parts. What ends each state is a condition over all
    frames at once; the walk goes from one transition to the next.
    """
    live = frames[frames["status"].isin(["running", "paused"])]
    when, running = live["ts_us"].to_numpy(np.int64), (live["status"] == "running").to_numpy()
    counters = live[["delivered", "bounced", "complained"]].to_numpy(np.int64)

    def sampled(since: tuple[int, int, int]) -> tuple[np.ndarray, np.ndarray]:
        grown = counters - np.array(since)
        sample = grown.sum(axis=1)
        shares = grown[:, 1:] / np.maximum(sample, 1)[:, None]
        return sample >= min_sample, (shares > (bounce, complaint)).any(axis=1)

    state, opened_at, base = start
    enough, breaching = sampled((0, 0, 0))
    trips = running & enough & breaching
    at, found = 0, []
    while at < len(when):
        if state == "HALF_OPEN":
            ends, breaching = sampled(base)
        else:
            ends = trips if state == "CLOSED" else when >= opened_at + cooldown_s * 1_000_000
        if not ends[at:].any():
            break
        at += int(ends[at:].argmax())
        before = state
        if before == "OPEN":
            state, base = "HALF_OPEN", tuple(counters[at].tolist())
        elif before == "CLOSED" or breaching[at]:
            state, opened_at = "OPEN", int(when[at])
        else:
            state = "CLOSED"
        found.append((at, before, state))
        at += 1
    rows = live.iloc[[i for i, _, _ in found]][["campaign_id", "ts"]].reset_index(drop=True)
    rows["from_state"], rows["to_state"] = [f for _, f, _ in found], [t for _, _, t in found]
    was_running = running[[i for i, _, _ in found]] if found else np.zeros(0, dtype=bool)
    rows["pause"] = (rows["to_state"] == "OPEN").to_numpy() & was_running
    rows["resume"] = (rows["to_state"] == "HALF_OPEN").to_numpy() & ~was_running
    rows["slow_down"] = rows["to_state"] != "CLOSED"
    names = {c: object for c in ("campaign_id", "from_state", "to_state")}
    return rows[BREAKER_SCHEMA_COLUMNS].astype(names), (state, opened_at, base)


def breaker_frames(snapshots: DataFrame) -> DataFrame:
    """The columns the breaker reads, one frame per (campaign, ts)."""
    return dedupe_snapshots(snapshots).select(
        "campaign_id", "ts", F.unix_micros("ts").alias("ts_us"), "status", "delivered", "bounced", "complained"
    )


def reputation_breaker(snapshots: DataFrame, **limits) -> DataFrame:
    """Transitions of the three-state reputation breaker over progress frames.

    Each campaign's frames pass in time order and in batches; only where its
    breaker stands is carried from one batch to the next.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, stands = None, CLOSED_BREAKER
        for batch in batches:
            for campaign, frames in batch.groupby("campaign_id", sort=False, dropna=False):
                rows, stands = breaker_transitions(frames, stands if campaign == last else CLOSED_BREAKER, **limits)
                last = campaign
                yield rows

    in_order = breaker_frames(snapshots).repartition("campaign_id").sortWithinPartitions("campaign_id", "ts_us")
    return in_order.mapInPandas(run, BREAKER_SCHEMA)


# DuckDB statement of the per-account 2-second tick summary.
THROTTLE_TICKS_SQL = """
SELECT account, to_timestamp(floor(epoch_us(ts) / 2000000) * 2) AS tick,
       CAST(count(*) AS BIGINT) AS batches, CAST(sum(size) AS BIGINT) AS messages,
       CAST(count(*) FILTER (WHERE throttled) AS BIGINT) AS throttled
FROM batch_log GROUP BY ALL
"""

# DuckDB statement of the first breaching snapshot per campaign.
SNAPSHOT_BREACH_SCAN_SQL = """
WITH f AS (
  SELECT campaign_id, ts, delivered + bounced + complained AS sample,
         CASE WHEN bounced::DOUBLE / (delivered + bounced + complained) > 0.05 THEN 'bounce' ELSE 'complaint' END AS reason
  FROM snapshots
  WHERE delivered + bounced + complained >= 500
    AND (bounced::DOUBLE / (delivered + bounced + complained) > 0.05
         OR complained::DOUBLE / (delivered + bounced + complained) > 0.001)
)
SELECT campaign_id, min(ts) AS first_ts, arg_min(sample, ts) AS sample, arg_min(reason, ts) AS reason
FROM f GROUP BY campaign_id
"""

# DuckDB statement of per-second throughput and time to finish.
THROUGHPUT_ETA_SQL = """
WITH k AS (
  SELECT campaign_id, to_timestamp(floor(epoch_us(ts) / 1000000)) AS second,
         arg_max(sent + failed + suppressed, ts) AS processed, arg_max(total, ts) AS total
  FROM snapshots GROUP BY 1, 2
), l AS (
  SELECT *, processed - lag(processed) OVER w AS dp, epoch(second) - epoch(lag(second) OVER w) AS ds
  FROM k WINDOW w AS (PARTITION BY campaign_id ORDER BY second)
), m AS (
  SELECT *, CAST(CASE WHEN dp IS NULL THEN 0 ELSE greatest(0, round(dp::DOUBLE / ds)) END AS BIGINT) AS throughput FROM l
)
SELECT campaign_id, second, processed, throughput,
       CASE WHEN total - processed > 0 AND throughput > 0 THEN (total - processed)::DOUBLE / throughput END AS eta_s
FROM m
"""

# DuckDB statement of finished recipients per campaign and second.
THROUGHPUT_STREAM_SQL = """
SELECT campaign_id, to_timestamp(floor(epoch_us(updated_at) / 1000000)) AS window_start, CAST(count(*) AS BIGINT) AS finished
FROM recipients WHERE send_status IN ('sent', 'failed', 'suppressed') GROUP BY 1, 2
"""

_BREACH_SQL = (
    "({d} + {b} + {c} >= 500 AND ({b}::DOUBLE / ({d} + {b} + {c}) > 0.05 OR {c}::DOUBLE / ({d} + {b} + {c}) > 0.001))"
)

# DuckDB statement of the breaker as a recursive fold over each campaign's frames.
REPUTATION_BREAKER_SQL = f"""
WITH RECURSIVE f AS (
  SELECT campaign_id, ts, status, delivered AS d, bounced AS b, complained AS c,
         row_number() OVER (PARTITION BY campaign_id ORDER BY ts) AS n
  FROM (SELECT DISTINCT campaign_id, ts, status, delivered, bounced, complained FROM snapshots)
), r AS (
  SELECT campaign_id, 0::BIGINT AS n, 'CLOSED' AS state, CAST(NULL AS TIMESTAMPTZ) AS opened_at,
         0::BIGINT AS bd, 0::BIGINT AS bb, 0::BIGINT AS bc, CAST(NULL AS VARCHAR) AS step,
         CAST(NULL AS TIMESTAMPTZ) AS ts, CAST(NULL AS VARCHAR) AS status
  FROM (SELECT DISTINCT campaign_id FROM f)
  UNION ALL
  SELECT x.campaign_id, x.n,
         CASE x.step WHEN 'trip' THEN 'OPEN' WHEN 'probe' THEN 'HALF_OPEN' WHEN 'retrip' THEN 'OPEN'
                     WHEN 'close' THEN 'CLOSED' ELSE x.state END,
         CASE WHEN x.step IN ('trip', 'retrip') THEN x.ts ELSE x.opened_at END,
         CASE WHEN x.step = 'probe' THEN x.d ELSE x.bd END,
         CASE WHEN x.step = 'probe' THEN x.b ELSE x.bb END,
         CASE WHEN x.step = 'probe' THEN x.c ELSE x.bc END,
         x.step, x.ts, x.status
  FROM (
    SELECT r.state, r.opened_at, r.bd, r.bb, r.bc, f.*,
           CASE WHEN f.status NOT IN ('running', 'paused') THEN NULL
                WHEN r.state = 'CLOSED' AND f.status = 'running'
                     AND {_BREACH_SQL.format(d="f.d", b="f.b", c="f.c")} THEN 'trip'
                WHEN r.state = 'OPEN' AND epoch_us(f.ts) - epoch_us(r.opened_at) >= 30000000 THEN 'probe'
                WHEN r.state = 'HALF_OPEN' AND (f.d - r.bd) + (f.b - r.bb) + (f.c - r.bc) >= 500 THEN
                  CASE WHEN {_BREACH_SQL.format(d="(f.d - r.bd)", b="(f.b - r.bb)", c="(f.c - r.bc)")} THEN 'retrip' ELSE 'close' END
           END AS step
    FROM r JOIN f ON f.campaign_id = r.campaign_id AND f.n = r.n + 1
  ) x
)
SELECT campaign_id, ts,
       CASE step WHEN 'trip' THEN 'CLOSED' WHEN 'probe' THEN 'OPEN' ELSE 'HALF_OPEN' END AS from_state,
       CASE step WHEN 'probe' THEN 'HALF_OPEN' WHEN 'close' THEN 'CLOSED' ELSE 'OPEN' END AS to_state,
       step = 'trip' OR (step = 'retrip' AND status = 'running') AS pause,
       step = 'probe' AND status = 'paused' AS resume,
       step <> 'close' AS slow_down
FROM r WHERE step IS NOT NULL
"""

# DuckDB statement of the rate rule as a recursive fold over each account's ticks.
SEND_RATE_RECOMMENDATION_SQL = """
WITH RECURSIVE t AS (
  SELECT account, to_timestamp(floor(epoch_us(ts) / 2000000) * 2) AS tick, count(*) FILTER (WHERE throttled) AS thr
  FROM batch_log GROUP BY 1, 2
), n AS (
  SELECT *, row_number() OVER (PARTITION BY account ORDER BY tick) AS k,
         CASE WHEN starts_with(account, 'ses:') THEN 14 WHEN account = 'resend:main' THEN 10 ELSE 2000 END AS ceiling
  FROM t
), r AS (
  SELECT account, 0::BIGINT AS k, least(200, max(ceiling))::BIGINT AS rate, CAST(NULL AS TIMESTAMPTZ) AS tick
  FROM n GROUP BY account
  UNION ALL
  SELECT n.account, n.k,
         CASE WHEN n.thr > 0 THEN greatest(least(50, n.ceiling), floor(r.rate * 0.5))
              ELSE least(n.ceiling, r.rate + 200) END::BIGINT,
         n.tick
  FROM r JOIN n ON n.account = r.account AND n.k = r.k + 1
)
SELECT account, tick, rate FROM r WHERE k > 0
"""

# DuckDB statement of the token-bucket audit as the per-batch recursion at 400/s,
# in micro-message units.
RATE_LIMIT_AUDIT_SQL = """
WITH RECURSIVE n AS (
  SELECT seq, account, epoch_us(ts) AS t, size, row_number() OVER (PARTITION BY account ORDER BY ts, seq) AS k
  FROM batch_log
), r AS (
  SELECT account, seq, k, t, size, size * 1000000 AS d FROM n WHERE k = 1
  UNION ALL
  SELECT n.account, n.seq, n.k, n.t, n.size, greatest(0, r.d - 400 * (n.t - r.t)) + n.size * 1000000
  FROM r JOIN n ON n.account = r.account AND n.k = r.k + 1
)
SELECT seq, account, d / 1e6 AS deficit, d > greatest(400, size) * 1000000 AS over,
       CAST(CASE WHEN d > greatest(400, size) * 1000000
                 THEN (d - greatest(400, size) * 1000000 + 399999) // 400000 ELSE 0 END AS BIGINT) AS wait_ms
FROM r
"""
