"""Scalar reference implementations of the system's formats and rules. Times are Unix seconds."""

import base64
import hmac
import math
import re
from collections import namedtuple
from datetime import date, datetime, timedelta
from functools import cache

from tests.brute_force import aes

EPOCH = 1_444_867_200
MINUTES = 144_000
KEY = bytes(range(16))
NEW_KEY = bytes(range(16, 32))
TOKEN_KEY = bytes(range(32))

_UNIX_EPOCH = datetime(1970, 1, 1)


class Session(namedtuple("Session", "mac ap start end")):
    @property
    def minutes(self):
        return range(to_minute_offset(self.start), to_minute_offset(self.end) + 1)


def to_minute_offset(seconds):
    return (seconds - EPOCH) // 60


def minute_to_seconds(minute_offset):
    return EPOCH + 60 * minute_offset


def day_to_date(day_offset):
    return date(2015, 10, 15) + timedelta(days=day_offset)


def format_time(seconds):
    return (_UNIX_EPOCH + timedelta(seconds=seconds)).isoformat(" ")


def _parse_time_strict(text, pattern, fmt):
    try:
        parsed = (
            datetime.strptime(text, fmt)
            if re.fullmatch(pattern, text, re.ASCII)
            else None
        )
    except ValueError:
        return None
    return parsed and (parsed - _UNIX_EPOCH) // timedelta(seconds=1)


def message_time(text):
    return _parse_time_strict(
        text, r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", "%Y-%m-%d %H:%M:%S"
    )


def parse_log_time(text):
    pattern = r"[A-Z][a-z]{2} [A-Z][a-z]{2} \d\d \d\d:\d\d:\d\d UTC \d{4}"
    return _parse_time_strict(text, pattern, "%a %b %d %H:%M:%S UTC %Y")


def parse_log_duration(text):
    words = text.split(" ")
    units = iter({"days": 86400, "hrs": 3600, "min": 60, "sec": 1}.items())
    total = 0
    for number, unit in zip(words[::2], [*words[1::2], None]):
        seconds = next((multiplier for name, multiplier in units if name == unit), None)
        if seconds is None or not re.fullmatch("[0-9]{1,9}", number):
            return None
        total += int(number) * seconds
    return total


def parse_legacy_duration(text):
    words = text.split(" ")
    numbers, units = words[::2], words[1::2]
    limits = [range(1, 32), range(24), range(60), range(60)][-len(units) :]
    if units != ["days", "hrs", "min", "sec"][-len(units) :]:
        return None
    if any(
        len(number) > 2 or int(number) not in limit
        for number, limit in zip(numbers, limits)
    ):
        return None
    return parse_log_duration(text) + 86400 * ("days" not in units)


def parse_log_fields(line):
    """Parse the first 14 fields of a CSV log line, or return None if it is malformed."""
    fields, rest = [], line + ","
    while rest and len(fields) < 14:
        if not rest.startswith('"'):
            field, rest = rest.split(",", 1)
        else:
            field, rest = "", rest[1:]
            while rest and (rest[0] != '"' or rest.startswith('""')):
                field = field + rest[0]
                rest = rest[2 if rest[0] == '"' else 1 :]
            if not rest.startswith('",'):
                return None
            rest = rest[2:]
        fields.append(field)
    return fields if len(fields) == 14 else None


def parse_message_fields(value):
    """Parse a message into 15 typed fields, or return None if it is malformed."""
    fields = (value or "").split("\t")[:15]
    if len(fields) < 15 or message_time(fields[2]) is None:
        return None
    if not all(re.fullmatch("-?[0-9]{1,18}", fields[i]) for i in (11, 14)):
        return None
    fields[2], fields[11], fields[14] = (
        message_time(fields[2]),
        int(fields[11]),
        int(fields[14]),
    )
    return fields


def get_rejection_reason(mac, ap, start, duration, minutes=MINUTES):
    if not mac or not ap or start is None or duration is None:
        return "missing_field"
    if "{" in mac + ap:
        return "pad_character"
    if duration < 0:
        return "negative_duration"
    if start < EPOCH:
        return "before_epoch"
    return "past_horizon" if to_minute_offset(start + duration) >= minutes else None


def valid_session(mac, ap, start, duration, minutes=MINUTES):
    reason = get_rejection_reason(mac, ap, start, duration, minutes)
    return None if reason else Session(mac, ap, start, start + duration)


def pieces(first, last, chunk=64):
    a = first // chunk + 1
    b = math.ceil(last / chunk) - 1
    if a > b:
        return [(first, last)]
    middle = [(chunk * i + 1, chunk * i + chunk) for i in range(a, b)]
    return [(first, chunk * a), *middle, (chunk * b, last)]


def aligned_pieces(first, last, chunk=64):
    starts = range(first - first % chunk, last + 1, chunk)
    return [(max(first, start), min(last, start + chunk - 1)) for start in starts]


def _child_nodes(node):
    lo, depth = node
    return [(lo, depth - 1), (lo + 2 ** (depth - 1), depth - 1)]


def dyadic_cover(first, last):
    nodes = []
    while first <= last:
        depth = max(
            d for d in range(12) if first % 2**d == 0 and first + 2**d <= last + 1
        )
        nodes.append((first, depth))
        first += 2**depth
    return _child_nodes(nodes[0]) if len(nodes) == 1 and nodes[0][1] else nodes


@cache
def uniform_cover(first, last):
    nodes = dyadic_cover(first, last)
    required_depths = set(range((last - first).bit_length() - 1))
    while missing_depths := required_depths - {depth for _, depth in nodes}:
        node_to_split = max(
            node for node in nodes if node[1] == max(missing_depths) + 1
        )
        nodes = [node for node in nodes if node != node_to_split] + _child_nodes(
            node_to_split
        )
    return sorted(nodes)


def node_number(lo, depth, height=18):
    return 2 ** (height - depth) - 2 + lo // 2**depth


def get_overlapping_nodes(minutes, depths=range(6)):
    return [
        (lo, d) for d in depths for lo in {minute - minute % 2**d for minute in minutes}
    ]


def keyed_token(node):
    return hmac.new(TOKEN_KEY, str(node_number(*node)).encode(), "sha256").hexdigest()


def sealed_tokens(session):
    intervals = aligned_pieces(session.minutes[0], session.minutes[-1])
    return sorted(
        keyed_token(node) for interval in intervals for node in uniform_cover(*interval)
    )


def encrypt_bytes(data, key=KEY):
    blocks = (aes.encrypt_block(data[i : i + 16], key) for i in range(0, len(data), 16))
    return base64.b64encode(b"".join(blocks)).decode()


@cache
def ciphertext(text, key=KEY):
    if text is None:
        return None
    data = text.encode()
    return encrypt_bytes(data + b"{" * (16 - len(data) % 16), key)


@cache
def plaintext(value):
    try:
        data = base64.b64decode(value or "")
        blocks = (
            aes.decrypt_block(data[i : i + 16], KEY)
            for i in range(0, len(data) - 15, 16)
        )
        text = b"".join(blocks).decode().split("{")[0]
    except ValueError:
        return None
    return text if ciphertext(text) == value else None


def decrypt_sealed_value(value, record_id, column):
    """Decrypt a base64-encoded AES-GCM value, or return None if it is invalid or empty."""
    try:
        data = base64.b64decode(value or "")
    except ValueError:
        return None
    text = aes.gcm_decrypt(data, bytes(range(32, 48)), f"{record_id}:{column}".encode())
    return text.decode() if text and base64.b64encode(data).decode() == value else None


def encrypt_fields(session):
    time_range = f"{format_time(session.start)} {format_time(session.end)}"
    return ciphertext(session.mac), ciphertext(session.ap), ciphertext(time_range)


def decrypt_session(c1, c2, c4):
    time_range = plaintext(c4) or ""
    start = message_time(time_range[:19])
    end = message_time(time_range[20:])
    if start is None or end is None:
        return None
    session = valid_session(plaintext(c1), plaintext(c2), start, end - start)
    return session if session and encrypt_fields(session) == (c1, c2, c4) else None


def nulls_last(row):
    """Return a nulls-last sort key. Python's code point order matches UTF-8 byte order."""
    return [(value is None, 0 if value is None else value) for value in row]


def components(vertices, edges):
    """Return each vertex with the minimum vertex and the size of its connected component."""
    component = {vertex: [vertex] for vertex in vertices}
    for a, b in edges:
        if component[a] is not component[b]:
            smaller, larger = sorted((component[a], component[b]), key=len)
            larger += smaller
            component.update(dict.fromkeys(smaller, larger))
    distinct = {id(members): members for members in component.values()}.values()
    labeled = ((min(members), members) for members in distinct)
    return [
        (vertex, label, len(members))
        for label, members in labeled
        for vertex in members
    ]
