"""A three-day site dataset for fast tests, with synthetic devices and access points."""

from tests.brute_force.terms import KEY, TOKEN_KEY, minute_to_seconds
from tests.odd_rows import message_value
from veilspan import TimeDomain
from veilspan.operators.encryption import EncryptionScheme
from veilspan.operators.sessions import valid_sessions
from veilspan.operators.token_map import TokenMap
from veilspan.sources import schemas

DOMAIN = TimeDomain(days=3)

SESSION_COLUMNS = {
    name: schemas.SESSION_SCHEMA[name]
    for name in (
        "record_id",
        "mac_address",
        "access_point",
        "association_time",
        "duration_s",
    )
}

SESSIONS = [
    (1, "device-a", "lobby", minute_to_seconds(10), 600),
    (2, "device-a", "library", minute_to_seconds(64), 63 * 60),
    (3, "device-b", "lobby", minute_to_seconds(15), 2 * 86400),
    (4, "device-c", "lobby", minute_to_seconds(3000), 0),
]
INVALID_SESSION = (5, "device-d", "lobby", minute_to_seconds(10), -1)


def scheme(spark):
    return EncryptionScheme(KEY, TokenMap.keyed(spark, TOKEN_KEY, DOMAIN))


def make_valid_sessions(frame, sessions=SESSIONS):
    return valid_sessions(frame(sessions, SESSION_COLUMNS), DOMAIN)


def messages(frame, sessions):
    rows = [
        (session[0], session[3], session[1], message_value(*session[1:], session[0]))
        for session in sessions
    ]
    return frame(rows, schemas.MESSAGE_SCHEMA)
