"""Business constants of the kiosk feed, kept together.

Every operator takes these as parameters; the values below are the defaults.
"""

from datetime import datetime, time, timedelta, timezone

# Museum opening hours on the kiosk's written clock, both ends inclusive.
OPENS = time(8, 45, 0)
CLOSES = time(18, 15, 0)

# How far ahead of the reference time an event may lie and still be accepted.
FUTURE_TOLERANCE = timedelta(minutes=5)

# Reference time for validating the landed feed and the stored facts.
DEFAULT_AS_OF = datetime(2026, 6, 1, 0, 0, 0, tzinfo=timezone.utc)

# Button values: 0 to 4 are ratings, -1 is a help request carrying a type.
RATING_MIN = 0
RATING_MAX = 4
REQUEST_VAL = -1
# Request types: 0 is a help request, 1 is an urgent one.
REQUEST_TYPES = (0, 1)
# Exhibition sites that kiosks may report.
SITE_MIN = 0
SITE_MAX = 5

# Reject reasons in the order the rules are applied; the first failure wins.
REJECT_REASONS = (
    "null_payload",
    "undecodable",
    "not_object",
    "missing_field",
    "bad_timestamp",
    "future",
    "outside_hours",
    "bad_val",
    "bad_type",
    "site_boolean",
    "site_not_digits",
    "site_wrong_type",
    "site_out_of_range",
)

# Loss grades: lost share above one half, above one fifth, above zero, none.
SEVERITY_CRITICAL = "CRITICAL"
SEVERITY_ERROR = "ERROR"
SEVERITY_WARNING = "WARNING"
SEVERITY_INFO = "INFO"

# Streaming defaults: records per micro-batch and the trigger interval.
STREAM_BATCH_RECORDS = 100
STREAM_TRIGGER = "5 seconds"

FACT_KINDS = ("rating", "request")
