"""Jobs agree with DuckDB statements of the same result over the sample tables."""

import pytest

from sendwave.operators import feedback, monitoring, outcomes, reporting, wave
from sendwave.plans import feedback as feedback_jobs
from sendwave.plans import monitor, reports, send, streams
from tests.conftest import assert_matches_sql, data_dir


FEEDBACK_CASES = [
    (feedback_jobs.parse_ses_feedback, feedback.PARSE_SES_FEEDBACK_SQL),
    (feedback_jobs.parse_resend_feedback, feedback.PARSE_RESEND_FEEDBACK_SQL),
    (feedback_jobs.webhook_rejects, feedback.WEBHOOK_REJECTS_SQL),
    (feedback_jobs.webhook_replays, feedback.WEBHOOK_REPLAYS_SQL),
    (feedback_jobs.resolve_feedback, feedback.RESOLVE_FEEDBACK_SQL),
    (feedback_jobs.feedback_orphans, feedback.FEEDBACK_ORPHANS_SQL),
    (feedback_jobs.append_feedback_events, feedback.APPEND_FEEDBACK_EVENTS_SQL),
    (feedback_jobs.apply_delivery_feedback, feedback.APPLY_DELIVERY_FEEDBACK_SQL),
    (feedback_jobs.feedback_counter_deltas, feedback.FEEDBACK_COUNTER_DELTAS_SQL),
    (feedback_jobs.feedback_ingest_batch, feedback.FEEDBACK_INGEST_BATCH_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", FEEDBACK_CASES, ids=[c[0].__name__ for c in FEEDBACK_CASES])
def test_feedback_job_matches_sql(spark, job, sql, scale):
    folder = data_dir(scale)
    assert_matches_sql(job(spark, folder), sql, folder)


SEND_CASES = [
    (send.normalize_ses_responses, outcomes.NORMALIZE_SES_RESPONSES_SQL),
    (send.normalize_resend_responses, outcomes.NORMALIZE_RESEND_RESPONSES_SQL),
    (send.propagate_throttle, outcomes.PROPAGATE_THROTTLE_SQL),
    (send.classify_outcomes, outcomes.CLASSIFY_OUTCOMES_SQL),
    (send.apply_outcomes, outcomes.APPLY_OUTCOMES_SQL),
    (send.failure_events, outcomes.FAILURE_EVENTS_SQL),
    (send.send_counter_deltas, outcomes.SEND_COUNTER_DELTAS_SQL),
    (send.retry_ranges, outcomes.RETRY_RANGES_SQL),
    (send.send_wave_record, outcomes.SEND_WAVE_RECORD_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
@pytest.mark.parametrize("job, sql", SEND_CASES, ids=[c[0].__name__ for c in SEND_CASES])
def test_send_job_matches_sql(spark, job, sql, scale):
    folder = data_dir(scale)
    assert_matches_sql(job(spark, folder), sql, folder)


ADDED_CASES = [
    (reports.domain_deliverability, reporting.DOMAIN_DELIVERABILITY_SQL),
    (reports.provider_outcomes, reporting.PROVIDER_OUTCOMES_SQL),
    (reports.suppression_growth, reporting.SUPPRESSION_GROWTH_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", ADDED_CASES, ids=[c[0].__name__ for c in ADDED_CASES])
def test_added_reports_match_sql(spark, job, sql, scale):
    folder = data_dir(scale)
    assert_matches_sql(job(spark, folder), sql, folder)


FOLD_CASES = [
    (monitor.reputation_breaker, monitoring.REPUTATION_BREAKER_SQL),
    (streams.reputation_breaker_stream, monitoring.REPUTATION_BREAKER_SQL),
    (monitor.send_rate_recommendation, monitoring.SEND_RATE_RECOMMENDATION_SQL),
    (monitor.rate_limit_audit, monitoring.RATE_LIMIT_AUDIT_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", FOLD_CASES, ids=[c[0].__name__ for c in FOLD_CASES])
def test_folds_match_recursive_sql(spark, job, sql, scale):
    folder = data_dir(scale)
    assert_matches_sql(job(spark, folder), sql, folder)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "job, sql",
    [(send.render_messages, wave.RENDER_MESSAGES_SQL), (send.send_wave_prepare, wave.SEND_WAVE_PREPARE_SQL)],
    ids=["render_messages", "send_wave_prepare"],
)
def test_rendering_matches_sql(spark, job, sql, scale):
    folder = data_dir(scale)
    assert_matches_sql(job(spark, folder), sql, folder)


TOKEN_CASES = [
    (feedback_jobs.decode_unsubscribe_tokens, feedback.DECODE_UNSUBSCRIBE_TOKENS_SQL),
    (feedback_jobs.unsubscribe_ingest, feedback.UNSUBSCRIBE_INGEST_SQL),
    (streams.unsubscribe_stream, feedback.UNSUBSCRIBE_INGEST_SQL),
    (feedback_jobs.update_suppression, feedback.UPDATE_SUPPRESSION_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
@pytest.mark.parametrize("job, sql", TOKEN_CASES, ids=[c[0].__name__ for c in TOKEN_CASES])
def test_token_jobs_match_sql(spark, job, sql, scale):
    folder = data_dir(scale)
    assert_matches_sql(job(spark, folder), sql, folder)
