"""Predicates on builds, fetches and job settings, and accessors for build parameters."""

from buildtally.functions.clock import FIRST_SECOND, LAST_SECOND
from buildtally.functions.literals import text

# The three results that reports recognize. Matching is case- and whitespace-sensitive.
SUCCEEDED = "result = 'SUCCESS'"
FAILED = "result = 'FAILURE'"
ABORTED = "result = 'ABORTED'"
KNOWN_RESULT = "result IN ('SUCCESS', 'FAILURE', 'ABORTED')"
UNKNOWN_RESULT = f"({KNOWN_RESULT}) IS NOT TRUE"

# The build ran to completion, so its result reflects the code under test.
SUCCEEDED_OR_FAILED = "result IN ('SUCCESS', 'FAILURE')"

HAS_CHANGE = "change_id <> ''"
HAS_QUEUE = "queue <> ''"
HAS_AGENT = "agent IS NOT NULL"

# Each word in a job's build bitmap covers 64 consecutive build numbers.
BITMAP_WORD_INDEX = "shiftright(number, 6)"
BITMAP_BIT_MASK = "shiftleft(1L, int(number & 63))"

HAS_SERVER = "coalesce(server_url, '') <> ''"
RUNNABLE = f"(job <> '' AND {HAS_SERVER})"

FINISHED = "(result IS NOT NULL AND duration_ms IS NOT NULL AND duration_ms <> 0)"
HAS_TIMESTAMP = "timestamp_ms IS NOT NULL"

_IN_TIMESTAMP_RANGE = f"BETWEEN {FIRST_SECOND * 1000} AND {LAST_SECOND * 1000 + 999}"
TIMESTAMPS_IN_RANGE = f"(timestamp_ms {_IN_TIMESTAMP_RANGE} AND try_add(timestamp_ms, duration_ms) {_IN_TIMESTAMP_RANGE})"
TIMESTAMPS_OUT_OF_RANGE = f"({HAS_TIMESTAMP} AND {TIMESTAMPS_IN_RANGE} IS NOT TRUE)"


def parameter_list(action_index: int | None) -> str:
    """Return the name/value parameters of one action, or of all actions in order if `action_index` is None."""
    if action_index is None:
        return "flatten(array_compact(actions.parameters))"
    return f"get(actions, {action_index:d}).parameters"


def parameter_value(parameters: str, name: str) -> str:
    """Return the value (even if null) of the last parameter named exactly `name`, or null if none matches."""
    reverse_position = (
        f"CAST(array_position(reverse({parameters}.name), {text(name)}) AS INT)"
    )
    return f"get({parameters}, array_size({parameters}) - {reverse_position}).value"
