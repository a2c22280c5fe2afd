"""Parsers for the controller's CSV export.

Spark's CSV parser silently repairs malformed quoting and cannot distinguish a missing field from
an empty one. Malformed lines must be reported, so lines are split by the export's strict rules.
"""

from veilspan.functions.times import parse_utc_text

# English names, as they appear in the export.
WEEKDAYS = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")
MONTHS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)

# Seconds per duration unit, in the order the units appear in the export.
DURATION_UNITS = {"days": 86400, "hrs": 3600, "min": 60, "sec": 1}

# The legacy producer's format: valid day-of-month and time-of-day fields, from seconds upwards.
_LEGACY_DURATION = r"\A((((0?[1-9]|[12]\d|3[01]) days )?([01]?\d|2[0-3]) hrs )?[0-5]?\d min )?[0-5]?\d sec\z"

# Matches a field and its trailing comma. \G anchors each match to the end of the previous one, so
# matching stops at malformed quoting. Possessive quantifiers keep it linear in the line length.
_FIELD = r'\G("(?:[^"]++|"")*+"|(?!")[^,]*+),'
_LOG_TIME = (
    rf"\A({'|'.join(WEEKDAYS)}) ({'|'.join(MONTHS)}) \d\d \d\d:\d\d:\d\d UTC \d{{4}}\z"
)


def split_raw_fields(line: str) -> str:
    """Split a line into fields, preserving quotes and stopping at the first malformed field."""
    raw_fields = f"regexp_extract_all(concat({line}, ','), r'{_FIELD}', 1)"
    return f"""IF(contains({line}, '"'), {raw_fields}, split({line}, ',', -1))"""


def unquote(field: str) -> str:
    """Strip a raw field's enclosing quotes, if any, and unescape the doubled quotes inside."""
    content = f"substr({field}, 2, length({field}) - 2)"
    return f"""IF(startswith({field}, '"'), replace({content}, '""', '"'), {field})"""


def parse_log_time(text: str) -> str:
    """Unix seconds of a time like ``Thu Oct 15 01:00:00 UTC 2015``, else null.

    The weekday must be a weekday's name but is not checked against the date.
    """
    month_entries = ", ".join(
        f"'{name}', '{number:02}'" for number, name in enumerate(MONTHS, 1)
    )
    month = f"map({month_entries})[substr({text}, 5, 3)]"
    utc_text = f"concat(right({text}, 4), '-', {month}, '-', substr({text}, 9, 11))"
    return f"IF({text} RLIKE r'{_LOG_TIME}', {parse_utc_text(utc_text)}, NULL)"


def parse_log_duration(text: str) -> str:
    """Parse a duration like ``2 hrs 5 min 3 sec`` to seconds, else null. Each unit is optional."""
    pattern = "".join(rf"(\d{{1,9}} {unit} )?" for unit in DURATION_UNITS)
    total_seconds = " + ".join(
        rf"{seconds} * bigint(concat('0', regexp_extract({text}, r'(\d{{1,9}}) {unit}')))"
        for unit, seconds in DURATION_UNITS.items()
    )
    return rf"IF(concat({text}, ' ') RLIKE r'\A{pattern}\z', {total_seconds}, NULL)"


def parse_legacy_duration(text: str) -> str:
    """Parse a duration to seconds as the legacy producer did, or return null if invalid.

    It parsed the text as a date with the day defaulting to 1, so durations under a day gain a day.
    """
    extra_seconds = f"IF(contains({text}, 'days'), 0, {DURATION_UNITS['days']})"
    return f"IF({text} RLIKE r'{_LEGACY_DURATION}', {parse_log_duration(text)} + {extra_seconds}, NULL)"
