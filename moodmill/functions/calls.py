"""Status codes and retry rules for model calls, shared by live scoring and call log analysis."""

from pyspark.sql import Column
from pyspark.sql import functions as F

OK = 200
TOO_MANY_REQUESTS = 429
SERVER_ERRORS = range(500, 600)

# SQL predicates on `status_code`. For a call with no response they all evaluate to null, so none matches.
SUCCEEDED = f"status_code = {OK}"
RATE_LIMITED = f"status_code = {TOO_MANY_REQUESTS}"
SERVER_ERROR = f"status_code BETWEEN {SERVER_ERRORS[0]} AND {SERVER_ERRORS[-1]}"
RETRYABLE = f"({RATE_LIMITED} OR {SERVER_ERROR})"

# A request that succeeds on the first attempt makes one classify call and one extract call.
CALLS_PER_REQUEST = 2
MAX_RETRIES = 5
FIRST_BACKOFF_SECS = 5
THROTTLE_DELAY_SECS = 5
# Clients start throttling when the ratio of sent to accepted calls exceeds this value.
OVERLOAD_RATIO = 2


def is_retryable(status_code: int | None) -> bool:
    """Return whether the status indicates an overloaded or unavailable service, so a retry may succeed."""
    return status_code == TOO_MANY_REQUESTS or status_code in SERVER_ERRORS


def hold_back_probability(calls_col: str, accepted_col: str) -> Column:
    """Return the probability that adaptive throttling delays the next call, given recent sent and accepted counts."""
    return F.expr(
        f"greatest(0D, ({calls_col} - {OVERLOAD_RATIO} * {accepted_col}) / ({calls_col} + 1))"
    )
