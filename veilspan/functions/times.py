"""Conversions between Unix seconds, UTC strings and minute offsets in the time domain.

All expressions are independent of the session time zone and locale.
"""

from veilspan.domain import TimeDomain

UTC_TEXT_LENGTH = 19
_UTC_TEXT_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def format_utc_text(seconds: str) -> str:
    """Format Unix seconds as ``yyyy-MM-dd HH:mm:ss``."""
    return f"string(TIMESTAMP_NTZ '1970-01-01 00:00:00' + CAST({seconds} AS INTERVAL SECOND))"


def parse_utc_text(text: str) -> str:
    """Strictly parse a ``yyyy-MM-dd HH:mm:ss`` timestamp to Unix seconds, or null if invalid."""
    parsed = f"unix_timestamp(try_cast({text} AS TIMESTAMP_NTZ))"
    return f"IF({text} RLIKE r'{_UTC_TEXT_PATTERN}', {parsed}, NULL)"


def to_minute_offset(seconds: str, domain: TimeDomain) -> str:
    """Convert Unix seconds to a minute offset, which is negative before the domain epoch."""
    return f"floor(({seconds} - {domain.epoch_s}L) / 60)"


def minute_start(minute: str, domain: TimeDomain) -> str:
    """Return the start timestamp for a minute offset from the domain epoch."""
    return f"timestamp_seconds({domain.epoch_s}L + 60L * ({minute}))"


def hour_start(hour: str, domain: TimeDomain) -> str:
    """Return the start timestamp for an hour offset from the domain epoch."""
    return minute_start(f"60L * ({hour})", domain)


def day_date(day: str, domain: TimeDomain) -> str:
    """Return the date for a day offset from the domain epoch."""
    return f"date_add(DATE '{domain.first_day.isoformat()}', int({day}))"
