"""Load a directory of Parquet tables and parse them row by row in plain Python."""

from collections import defaultdict, namedtuple
from functools import cached_property
from itertools import pairwise

import pyarrow as pa
import pyarrow.parquet as pq

from tests.brute_force import terms

Line = namedtuple("Line", "row fields start duration reason")
Message = namedtuple("Message", "row fields record_id session")
Stored = namedtuple(
    "Stored", "row record_id c1 c2 entries tokens nodes minutes place session"
)
Question = namedtuple("Question", "query_id usable start end minutes ap mac")


def as_tuples(table):
    """Convert an Arrow table to named tuples, with timestamps as whole Unix seconds."""

    def column_values(column):
        if not pa.types.is_timestamp(column.type):
            return column.to_pylist()
        micros = (
            column.cast(pa.timestamp("us", column.type.tz)).cast(pa.int64()).to_pylist()
        )
        return [None if value is None else value // 1_000_000 for value in micros]

    row_type = namedtuple("Row", table.column_names)
    return [row_type(*values) for values in zip(*map(column_values, table.columns))]


def group_by_key(pairs, aggregate=list):
    """Group ``(key, value)`` pairs by key and apply ``aggregate`` to each group's values."""
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return {key: aggregate(values) for key, values in groups.items()}


def overlaps(minutes, query):
    return any(minute in query.minutes for minute in minutes)


class Site:
    def __init__(self, data_dir):
        self.data_dir = str(data_dir)

    def table(self, name):
        return as_tuples(pq.read_table(f"{self.data_dir}/{name}.parquet"))

    @cached_property
    def tokens(self):
        token_by_number = dict(self.table("token_map"))
        nodes = terms.get_overlapping_nodes(range(terms.MINUTES))
        node_tokens = (
            (node, token_by_number.get(terms.node_number(*node))) for node in nodes
        )
        return {node: token for node, token in node_tokens if token}

    def token_list(self, first, last):
        nodes = [
            n
            for piece in terms.pieces(first, last)
            for n in terms.uniform_cover(*piece)
        ]
        return ";".join(
            sorted(f"{self.tokens.get(node, '')},{node[1]}" for node in nodes)
        )

    def stored_form(self, record_id, session):
        c1, c2, c4 = terms.encrypt_fields(session)
        return (
            record_id,
            c1,
            c2,
            self.token_list(session.minutes[0], session.minutes[-1]),
            c4,
        )

    def interpret(self, rows):
        node_by_token = {token: node for node, token in self.tokens.items()}
        for row in rows:
            record_id, c1, c2, c3, c4 = row
            entries = c3.split(";") if c3 else []
            tokens = [token for entry in entries if (token := entry.split(",")[0])]
            nodes = [node_by_token[token] for token in tokens if token in node_by_token]
            minutes = {lo + n for lo, depth in nodes for n in range(2**depth)}
            access_point = None if c1 is None else terms.plaintext(c2)
            session = terms.decrypt_session(c1, c2, c4)
            yield Stored(
                row,
                record_id,
                c1,
                c2,
                entries,
                tokens,
                nodes,
                minutes,
                access_point,
                session,
            )

    @cached_property
    def store(self):
        return list(self.interpret(self.table("encrypted_sessions")))

    @cached_property
    def countable(self):
        return [row for row in self.store if row.place is not None]

    @cached_property
    def lines(self):
        return [
            self._line(row)
            for row in sorted(self.table("wifi_log"))
            if row.line_no != 1
        ]

    @staticmethod
    def _line(row):
        fields = terms.parse_log_fields(row.line_text)
        if fields is None:
            return Line(row, None, None, None, "malformed")
        start = terms.parse_log_time(fields[2])
        duration = terms.parse_log_duration(fields[11])
        checks = {
            "tab_in_field": "\t" in "".join(fields),
            "bad_time": start is None,
            "bad_duration": duration is None,
        }
        reason = next((name for name, failed in checks.items() if failed), None)
        return Line(row, fields, start, duration, reason)

    @cached_property
    def good_lines(self):
        return [line for line in self.lines if not line.reason]

    @cached_property
    def messages(self):
        parsed = [
            (r, terms.parse_message_fields(r.msg_value))
            for r in self.table("session_messages")
        ]
        return [
            Message(
                row, f, f and f[14], f and terms.valid_session(f[1], f[4], f[2], f[11])
            )
            for row, f in parsed
        ]

    @cached_property
    def valid_messages(self):
        return [message for message in self.messages if message.session]

    @cached_property
    def session_rows(self):
        return [
            (
                row,
                (
                    row.mac_address,
                    row.access_point,
                    row.association_time,
                    row.duration_s,
                ),
            )
            for row in self.table("wifi_sessions")
        ]

    @cached_property
    def valid(self):
        """Return a ``(row, session)`` pair for each valid row of ``wifi_sessions``."""
        validated = (
            (row, terms.valid_session(*values)) for row, values in self.session_rows
        )
        return [(row, session) for row, session in validated if session]

    @cached_property
    def stays(self):
        return {session for _, session in self.valid}

    @cached_property
    def timelines(self):
        ordered = sorted(
            self.stays, key=lambda session: (session.start, session.end, session.ap)
        )
        return list(
            group_by_key((session.mac, session) for session in ordered).values()
        )

    @cached_property
    def moves(self):
        pairs = (pair for timeline in self.timelines for pair in pairwise(timeline))
        return [(a, b) for a, b in pairs if a.ap != b.ap and b.start <= a.end + 600]

    @cached_property
    def buildings(self):
        ap_rows = self.table("access_points")
        return {
            row.access_point: row.building
            for row in ap_rows
            if row.building is not None
        }

    @cached_property
    def floors(self):
        ap_rows = self.table("access_points")
        floors = {row.access_point: (row.building, row.floor_no) for row in ap_rows}
        return {name: floor for name, floor in floors.items() if None not in floor}

    @cached_property
    def building_hours(self):
        observations = (
            ((self.buildings[session.ap], hour), session.mac)
            for session in self.stays
            if session.ap in self.buildings
            for hour in {minute // 60 for minute in session.minutes}
        )
        return group_by_key(observations, lambda macs: len(set(macs)))

    def questions(self, table_name):
        for row in self.table(table_name):
            start = row.range_start
            end = row.range_end
            mac = getattr(row, "mac_address", "")
            is_valid = None not in (start, end, mac) and start <= end
            minutes = range(0)
            if is_valid:
                first = terms.to_minute_offset(start)
                last = terms.to_minute_offset(end)
                minutes = range(max(first, 0), min(last + 1, terms.MINUTES))
            yield Question(
                row.query_id, is_valid, start, end, minutes, row.access_point, mac
            )

    def matches(self, table_name, rows):
        """Yield each query in the given table along with its matching stored rows."""
        by_device = group_by_key((row.c1, row) for row in rows)
        for query in self.questions(table_name):
            encrypted_mac, encrypted_ap = terms.ciphertext(query.mac), terms.ciphertext(
                query.ap
            )
            candidates = (
                by_device.get(encrypted_mac, [])
                if table_name == "presence_queries"
                else rows
            )
            ap_matches = (
                row
                for row in candidates
                if encrypted_ap is None or row.c2 == encrypted_ap
            )
            yield query, [row for row in ap_matches if overlaps(row.minutes, query)]
