"""Convert Python values to SQL literals."""

import re
from datetime import date, datetime

_NEEDS_NO_ESCAPING = re.compile(r"[\w ./:+-]*", re.ASCII)


def text(value: str) -> str:
    """Return a string literal. Values with special characters are hex-encoded so parser settings cannot alter them."""
    if _NEEDS_NO_ESCAPING.fullmatch(value):
        return f"'{value}'"
    return f"CAST(X'{value.encode().hex()}' AS STRING)"


def timestamp_literal(value: date) -> str:
    """Convert a naive datetime, or a date at midnight, to a literal that is independent of the session time zone."""
    if isinstance(value, datetime) and value.tzinfo is not None:
        raise ValueError(f"expected a wall-clock time without a zone, got {value}")
    return f"TIMESTAMP_NTZ '{value}'"
