"""Send schedules and the expected reception of draft audiences."""

import math
from datetime import timedelta

import pytest

from sendwave import schemas
from sendwave.operators import monitoring, planning
from sendwave.plans import send
from tests.conftest import assert_matches_sql, data_dir, ts


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "job, sql",
    [(send.send_schedule, planning.SEND_SCHEDULE_SQL), (send.audience_risk, planning.AUDIENCE_RISK_SQL)],
    ids=["send_schedule", "audience_risk"],
)
def test_job_matches_sql(spark, job, sql, scale):
    assert_matches_sql(job(spark, data_dir(scale)), sql, data_dir(scale))


def test_schedule_keeps_the_rate(spark):
    start = ts("2026-03-01 00:00:00")
    campaigns = spark.createDataFrame(
        [(c, c, "s", "b", "f@x.example", "ses", "running", 1, start, begun, None) for c, begun in (("a", None), ("b", start))],
        schemas.CAMPAIGNS,
    )
    # Campaign b has begun, so it leaves first; blocks of one chunk make every batch depend on other blocks.
    sizes = [("b", 0, 0, 50), ("b", 1, 0, 50), ("b", 2, 0, 10), ("a", 0, 0, 5), ("a", 7, 0, 50)]
    placed = spark.createDataFrame([r[:3] for r in sizes for _ in range(r[3])], "campaign_id string, chunk long, batch int")
    plan = planning.send_schedule(placed, campaigns, chunks_per_block=1)
    waits = {(r.campaign_id, r.chunk): r.wait_s for r in plan.collect()}
    assert [round(waits[r[:2]], 3) for r in sizes] == [0, 3.571, 6.857, 7.214, 8.214]
    ends = {r.campaign_id: (round(r.last_leaves_s, 3), r.messages) for r in planning.campaign_ends(plan).collect()}
    assert ends == {"a": (8.214, 55), "b": (6.857, 110)}
    log = [(i, "ses", start + timedelta(microseconds=math.ceil(waits[r[:2]] * 1e6)), r[3], False) for i, r in enumerate(sizes)]
    audit = monitoring.rate_limit_audit(spark.createDataFrame(log, schemas.BATCH_LOG), rate=14)
    # Times are whole microseconds, so a batch may seem to be early by less than one.
    assert all(r.wait_ms <= 1 for r in audit.collect())
