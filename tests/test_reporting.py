from pyspark.sql import functions as F

from sendwave.operators import reporting
from sendwave.plans import reports
from tests.conftest import assert_matches_sql


def test_recount_matches_sql(spark, root):
    assert_matches_sql(reports.campaign_stats_recount(spark, root), reporting.CAMPAIGN_STATS_RECOUNT_SQL, root)


def test_progress_matches_sql(spark, root):
    assert_matches_sql(reports.campaign_progress(spark, root), reporting.CAMPAIGN_PROGRESS_SQL, root)


def test_reputation_matches_sql(spark, root):
    assert_matches_sql(reports.reputation_check(spark, root), reporting.REPUTATION_CHECK_SQL, root)


def test_dashboard_matches_sql(spark, root):
    assert_matches_sql(reports.campaign_dashboard(spark, root), reporting.CAMPAIGN_DASHBOARD_SQL, root)


def test_matrix_matches_sql(spark, root):
    assert_matches_sql(reports.recipient_state_matrix(spark, root), reporting.RECIPIENT_STATE_MATRIX_SQL, root)


def test_recent_events_matches_sql(spark, root):
    assert_matches_sql(reports.recent_events(spark, root), reporting.RECENT_EVENTS_SQL, root)


def test_failure_reasons_matches_sql(spark, root):
    assert_matches_sql(reports.failure_reasons_summary(spark, root), reporting.FAILURE_REASONS_SUMMARY_SQL, root)


def test_find_campaigns_matches_sql(spark, root):
    assert_matches_sql(reports.find_campaigns(spark, root), reporting.FIND_CAMPAIGNS_SQL, root)


def test_reputation_thresholds_are_strict(spark):
    rows = [("a", 475, 25, 0), ("b", 999, 0, 1), ("c", 0, 499, 0), ("d", 474, 26, 0), ("e", 499, 0, 1), ("f", 0, 0, 0)]
    stats = spark.createDataFrame(rows, "campaign_id string, delivered long, bounced long, complained long")
    got = {r.campaign_id: (r.breach, r.reason) for r in reporting.reputation_check(stats).collect()}
    assert got == {
        "a": (False, None), "b": (False, None), "c": (False, None),
        "d": (True, "bounce"), "e": (True, "complaint"), "f": (False, None),
    }


def test_list_positions_are_a_total_order(spark):
    camps = spark.createDataFrame(
        [(f"c{i:03d}", f"n{i}", "draft", 10, i % 7) for i in range(60)],
        "id string, name string, status string, total_recipients long, h int",
    ).withColumn("created_at", F.timestamp_seconds(F.col("h") * 3600)).drop("h")
    stats = spark.createDataFrame([("c001", 3, 2, 1)], "campaign_id string, sent long, failed long, suppressed long")
    for c in ["pending", "sending", "delivered", "bounced", "complained", "retried", "dlq"]:
        stats = stats.withColumn(c, F.lit(0).cast("long"))
    out = reporting.list_campaigns(camps, stats).collect()
    order = sorted(range(60), key=lambda i: (i % 7, f"c{i:03d}"))
    want = {f"c{i:03d}": pos + 1 for pos, i in enumerate(order)}
    assert {r.campaign_id: r.position for r in out} == want
    assert {r.campaign_id: r.percent for r in out}["c001"] == 60


def test_progress_rate_falls_back_to_ceiling(spark):
    camps = spark.createDataFrame([("a", "running", 10, "ses"), ("b", "running", 0, "resend"), ("c", "draft", 5, "dryrun")],
                                  "id string, status string, total_recipients long, provider string")
    stats = spark.createDataFrame([("a", 3, 1, 1)], "campaign_id string, sent long, failed long, suppressed long")
    for c in ["pending", "sending", "delivered", "bounced", "complained", "retried", "dlq"]:
        stats = stats.withColumn(c, F.lit(0).cast("long"))
    rates = spark.createDataFrame([("ses", 7), ("resend", 0)], "provider string, rate_per_sec long")
    got = {r.campaign_id: (r.progress, r.rate) for r in reporting.campaign_progress(camps, stats, rates).collect()}
    assert got == {"a": (0.5, 7), "b": (0.0, 10), "c": (0.0, 2000)}


def test_list_newest_first(spark):
    camps = spark.createDataFrame([(f"c{i}", "n", "draft", 1, i) for i in range(5)],
                                  "id string, name string, status string, total_recipients long, h int"
                                  ).withColumn("created_at", F.timestamp_seconds(F.col("h"))).drop("h")
    stats = spark.createDataFrame([], "campaign_id string, " + ", ".join(f"{c} long" for c in
                                  ["pending", "sending", "sent", "failed", "suppressed", "delivered", "bounced", "complained", "retried", "dlq"]))
    got = {r.campaign_id: r.position for r in reporting.list_campaigns(camps, stats, newest_first=True).collect()}
    assert got == {"c4": 1, "c3": 2, "c2": 3, "c1": 4, "c0": 5}


def test_find_is_literal_and_case_insensitive(spark):
    camps = spark.createDataFrame(
        [("a", "50% SALE", "running"), ("b", "Sale_x", "paused"), ("c", "sales", "draft"), ("d", " Summer ", "running")],
        "id string, name string, status string",
    )

    def ids(**kw):
        return sorted(r.id for r in reporting.find_campaigns(camps, **kw).collect())

    assert ids(statuses=["running", "paused"], text="  Sale ") == ["a", "b"]
    assert ids(text="%") == ["a"]
    assert ids(text="_") == ["b"]
    assert ids(text="   ") == ["a", "b", "c", "d"]
    assert ids(ids=["c", "d"], text="SUM") == ["d"]
