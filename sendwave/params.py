"""Default parameters of the send, feedback and monitoring rules.

Every job takes these as keyword arguments; the values here are the defaults a
deployment starts from.
"""

from __future__ import annotations

from datetime import datetime, timezone

# Send waves: ids per chunk, attempts before dead-lettering, claim timeout.
CHUNK_SIZE = 500
MAX_ATTEMPTS = 3
CLAIM_TIMEOUT_S = 120

# Messages per provider call; 'ses' sends 50 at a time, every other provider 100.
SES_BATCH_SIZE = 50
DEFAULT_BATCH_SIZE = 100

# Reputation breaker: bounce and complaint ceilings (strict), minimum sample, cooldown.
BOUNCE_THRESHOLD = 0.05
COMPLAINT_THRESHOLD = 0.001
MIN_SAMPLE = 500
BREAKER_COOLDOWN_S = 30

# Additive-increase, multiplicative-decrease send-rate rule (per 2 s tick).
RATE_TICK_S = 2
RATE_START = 200
RATE_FLOOR = 50
RATE_STEP = 200
RATE_FACTOR = 0.5
# Messages per second each provider account may send.
SES_CEILING = 14
RESEND_CEILING = 10
DRYRUN_CEILING = 2000

# Share of malformed addresses in a generated audience.
INVALID_RATE = 0.01
MAX_GENERATED = 5_000_000

# Early feedback is held this long for its send record to appear.
FEEDBACK_GRACE_S = 30

# A finished campaign settles after this long without feedback.
QUIET_S = 24 * 3600

DEFAULT_FROM_EMAIL = "news@mail.example"
DEFAULT_BASE_URL = "https://u.example/unsub"

# Valid values of the three status columns.
CAMPAIGN_STATUSES = ("draft", "running", "paused", "send_complete", "settled", "cancelled")
SEND_STATUSES = ("pending", "sending", "sent", "failed", "suppressed")
DELIVERY_STATUSES = ("unknown", "delivered", "bounced", "complained")
PROVIDERS = ("dryrun", "ses", "resend")

# Failures that a requeue puts back to pending.
DEAD_LETTER_ERRORS = ("retries_exhausted", "reaped_after_max_attempts")

# Point in time the sample tables are evaluated at.
AS_OF = datetime(2026, 3, 30, tzinfo=timezone.utc)
