"""Edge-case rows to append to the sample tables.

All addresses, names and corrupt ciphertexts here are synthetic test data.
"""

import pyarrow as pa
import pyarrow.parquet as pq

from tests.brute_force import terms
from tests.brute_force.exact import RESULTS
from tests.brute_force.site import Site
from tests.brute_force.terms import EPOCH, Session, minute_to_seconds, ciphertext

HORIZON = minute_to_seconds(terms.MINUTES)
FIRST_ID = 10**9

# Nodes removed from the token map: a whole chunk, one interior segment and one boundary segment.
MISSING_NODES = [
    *terms.get_overlapping_nodes(range(6400, 6464)),
    (2080, 5),
    (704, 0),
    (60, 1),
]

PLACES = [
    ("odd-hall", "controller", "Odd Hall", 1),
    ("odd-hall{", "controller", "Brace Hall", 1),
    ("odd-attic", "controller", "Odd Hall", None),
    ("odd-yard", "controller", None, 3),
    ("\U0001f600", None, 'Ünï, "Hall"', -1),
    ("\uff5e", None, 'Ünï, "Hall"', -1),
    ("", None, "", 0),
]

# (MAC address, access point, start, duration)
SESSIONS = [
    ("edge", "odd-hall", EPOCH, 0),
    ("edge", "odd-hall", EPOCH - 1, 90),
    ("edge", "odd-hall", EPOCH, 64 * 60),
    ("edge", "odd-attic", minute_to_seconds(60), 70 * 60),
    ("edge", "odd-yard", minute_to_seconds(64), 0),
    ("edge", "odd-yard", minute_to_seconds(64), 64 * 60 + 59),
    ("edge", "odd-hall", HORIZON - 1, 0),
    ("edge", "odd-hall", HORIZON - 1, 1),
    ("edge", "odd-hall", HORIZON - 9000, 8999),
    ("edge", "odd-hall", HORIZON - 600, 1200),
    ("edge", "odd-hall", EPOCH + 10 * 60 * terms.MINUTES - 30, 29),
    ("edge", "odd-hall", EPOCH + 10 * 60 * terms.MINUTES - 30, 30),
    ("edge", "odd-hall", EPOCH, 10**18 - 1),
    ("edge", "odd-hall", EPOCH, -1),
    ("long", "odd-attic", minute_to_seconds(1000), 17 * 64 * 60),
    ("long", "odd-attic", minute_to_seconds(1000), 18 * 64 * 60),
    ("long", "odd-yard", minute_to_seconds(16380), 300 * 64 * 60),
    ("tie", "\U0001f600", minute_to_seconds(700), 600),
    ("tie", "\uff5e", minute_to_seconds(700), 600),
    ("tie", "\uff5e", minute_to_seconds(700), 600),
    ("gaps", "odd-hall", minute_to_seconds(3000), 60),
    ("gaps", "odd-attic", minute_to_seconds(3011), 60),
    ("gaps", "odd-hall", minute_to_seconds(3022) + 1, 59),
    ("gaps", "odd-hall", minute_to_seconds(3038), 60),
    ("gaps", "odd-hall", minute_to_seconds(3054) + 1, 59),
    ("gaps", "odd-hall", minute_to_seconds(3085), 60),
    ("gaps", "odd-hall", minute_to_seconds(3116) + 1, 60),
    # US daylight saving transitions: the repeated hour and the skipped hour.
    ("clock", "odd-hall", terms.message_time("2015-11-01 08:30:00"), 3600),
    ("clock", "odd-hall", terms.message_time("2016-03-13 02:30:00"), 60),
    ("exactly 16 bytes", "é" * 8, minute_to_seconds(705), 1200),
    (" spaced out ", "x" * 200, minute_to_seconds(705), 1200),
    ("{braced}", "odd-hall", minute_to_seconds(705), 60),
    ("edge", "odd-hall{", minute_to_seconds(705), 60),
    ("", "odd-hall", minute_to_seconds(705), 60),
    ("edge", "", minute_to_seconds(705), 60),
]

_TIME = "Thu Oct 15 01:00:00 UTC 2015"


def log_line(
    mac="device", time=_TIME, duration="5 min 3 sec", vendor="Acme", last="1.5"
):
    return f"192.0.2.1,{mac},{time},{vendor},odd-hall,c,m,s,staff,1,n,{duration},WPA2,{last}"


def message_value(mac, ap, start, duration, record_id):
    time = start if isinstance(start, str) else terms.format_time(start)
    fields = [
        "192.0.2.1",
        mac,
        time,
        '"Acme',
        ap,
        "c",
        "",
        "s",
        "staff",
        "1",
        "n",
        duration,
    ]
    return "\t".join(map(str, [*fields, "WPA2", "1.5", record_id]))


_TIMES = [
    "Mon Oct 15 01:00:00 UTC 2015",
    "Thu Oct  5 01:00:00 UTC 2015",
    "thu oct 15 01:00:00 UTC 2015",
    "Thu Oct 15 24:00:00 UTC 2015",
    "Thu Oct 15 23:59:60 UTC 2015",
    "Sun Feb 29 01:00:00 UTC 2015",
    "Mon Feb 29 01:00:00 UTC 2016",
    "Sun Mar 13 02:30:00 UTC 2016",
    "Thu Oct 10 01:00:00 UTC 1582",
    "Thu Jan 01 00:00:00 UTC 0001",
    "Thu Jan 01 00:00:00 UTC 0000",
    "Thu Oct 15 01:00:00 GMT 2015",
    "Thu Oct \u0661\u0665 01:00:00 UTC 2015",
    f"{_TIME}\u2028",
    f'"{_TIME}"',
    "",
]
_DURATIONS = [
    "0 days 1 hrs 0 min 0 sec",
    "2 hrs 3 sec",
    "090 min",
    "999999999 days 999999999 sec",
    "1234567890 sec",
    "3 sec 5 min",
    "5 min 5 min",
    "5  min",
    "5 min ",
    "5 min3 sec",
    "-5 sec",
    "1 day",
    "5",
    "",
]
_VENDORS = [
    '""',
    '"a,b"',
    '"a""b"""',
    '"a"b',
    '"a" ',
    ' "a',
    'a"b',
    '"open',
    '"""',
    "a\\",
    "a\tb",
]
LINES = [
    *(log_line(time=time) for time in _TIMES),
    *(log_line(duration=duration) for duration in _DURATIONS),
    *(log_line(vendor=vendor) for vendor in _VENDORS),
    *(
        log_line(last=last)
        for last in ["", '"1,5"', '"1.5', '1.5,"open', "1.5,a\tb", '"",']
    ),
    log_line(vendor='"' + 'a""' * 5000 + '"'),
    log_line(mac=""),
    log_line(mac="{braced}"),
    log_line(time="soon", duration="long", vendor="a\tb"),
    log_line().rsplit(",", 1)[0],
    "#" + log_line(),
    "," * 13,
    "",
]

_VALID_SESSION = ("edge", "odd-hall", minute_to_seconds(90), 30)
MESSAGES = [
    *(message_value(*session, 7) for session in SESSIONS),
    *(
        message_value(*_VALID_SESSION, i)
        for i in ["-5", "007", "+5", "5 ", "", "9" * 18, "1" * 19, "8\tx"]
    ),
    *(
        message_value(*_VALID_SESSION[:3], duration, 9)
        for duration in ["-0", "1.5", "\u0665", "1e3"]
    ),
    *(
        message_value("edge", "odd-hall", time, 30, 9)
        for time in [
            "2015-10-15T01:00:00",
            "2015-10-15 01:00:00.5",
            "2015-11-31 01:00:00",
        ]
    ),
    message_value(*_VALID_SESSION, FIRST_ID + 1),
    message_value(*_VALID_SESSION, "9\n"),
    "\t" * 14,
    "",
    None,
]

# (start, end) in Unix seconds, possibly fractional.
RANGES = [
    (EPOCH - 60, EPOCH - 0.5),
    (EPOCH - 60, EPOCH),
    (minute_to_seconds(64) + 0.9, minute_to_seconds(64) + 0.1),
    (minute_to_seconds(710), minute_to_seconds(710)),
    (minute_to_seconds(710) + 1, minute_to_seconds(725)),
    (minute_to_seconds(711), minute_to_seconds(9000)),
    (minute_to_seconds(6390), minute_to_seconds(6470)),
    (HORIZON - 1, HORIZON + 86400),
    (HORIZON, HORIZON + 1),
    (minute_to_seconds(705) + 1, minute_to_seconds(705)),
    (None, minute_to_seconds(720)),
    (minute_to_seconds(720), None),
]


def stored_rows(site):
    sessions = filter(None, (terms.valid_session(*values) for values in SESSIONS))
    yield from (site.stored_form(7, session) for session in sessions)

    _, c1, c2, c3, c4 = site.stored_form(
        0, Session("edge", "odd-hall", EPOCH + 100, EPOCH + 3000)
    )
    entries = c3.split(";")
    token_lists = [
        None,
        "",
        ";",
        ",0",
        f"{c3};",
        f"{c3};{c3}",
        f"{c3};foreign,2",
        "lonely",
        c3[:20],
    ]
    token_lists += [
        ";".join(reversed(entries)),
        c3.replace(",", ",9,"),
        f"{c3};{site.tokens[9000, 3]}",
    ]
    token_lists += ["too-deep,6;beyond,0"]
    yield from ((-40, c1, c2, token_list, c4) for token_list in token_lists)

    ciphertexts = [
        None,
        "",
        "!",
        c2[:-2],
        c2[:8],
        f"{c2}\n",
        c2[:-3] + chr(ord(c2[-3]) + 1) + "==",
    ]
    ciphertexts += [ciphertext(text) for text in ("", "{braced}", "odd-hall" + "{" * 8)]
    ciphertexts += [
        ciphertext("odd-hall", terms.NEW_KEY),
        terms.encrypt_bytes(b"\xff" + b"{" * 15),
    ]
    ciphertexts += [terms.encrypt_bytes(b"no padding here.")]
    for value in ciphertexts:
        yield from [
            (-1, value, c2, c3, c4),
            (0, c1, value, c3, c4),
            (FIRST_ID, c1, c2, c3, value),
        ]

    start = terms.format_time(EPOCH + 100)
    end = terms.format_time(EPOCH + 3000)
    intervals = [
        f"{end} {start}",
        f"{start}_{end}",
        f"{start} {end} ",
        f"{start} 2016-01-23 00:00:00",
    ]
    yield from (
        (FIRST_ID + 1, c1, c2, c3, ciphertext(interval)) for interval in intervals
    )


def _sealed_rows(site):
    """Derive test rows with corrupt or swapped ciphertexts, tags and tokens from two valid rows."""
    invalid_ids = {record_id for record_id, *_ in RESULTS["audit_sealed_store"](site)}
    row, *_, other = (
        r for r in site.table("sealed_sessions") if r.record_id not in invalid_ids
    )
    noncanonical_base64 = row.stay_enc[:-3] + chr(ord(row.stay_enc[-3]) + 1) + "=="
    mutations = {
        "record_id": [-1, other.record_id],
        "mac_enc": [
            None,
            "",
            "!",
            "AAAA",
            row.mac_enc[:-4],
            f"{row.mac_enc}\n",
            row.ap_enc,
        ],
        "ap_enc": [other.ap_enc, row.ap_enc.swapcase()],
        "stay_enc": [None, other.stay_enc, noncanonical_base64],
        "mac_tag": [None, "", row.mac_tag.upper(), row.ap_tag],
        "ap_tag": [row.mac_tag],
        "tokens": [None, [], [*row.tokens, None], row.tokens[::-1] * 2, other.tokens],
    }
    return [
        row._replace(**{column: value})
        for column, values in mutations.items()
        for value in values
    ]


def _session_rows():
    null_cases = [
        (None, "odd-hall", EPOCH, 1),
        ("edge", "odd-hall", None, 1),
        ("a", "b", EPOCH, None),
    ]
    extreme_cases = [
        ("edge", "odd-hall", EPOCH, 2**63 - 1),
        ("tab\t", "odd-hall", EPOCH, 1),
    ]
    for mac, ap, start, duration in [*SESSIONS, *null_cases, *extreme_cases]:
        yield 7, None, mac, start, None, ap, *[
            None
        ] * 3, "staff", None, None, duration, None, None


def to_arrow(rows, schema):
    """Convert rows with timestamps in Unix seconds to an Arrow table."""

    def convert(value, field):
        is_timestamp = value is not None and pa.types.is_timestamp(field.type)
        return int(value * 1_000_000) if is_timestamp else value

    records = [
        {f.name: convert(v, f) for v, f in zip(row, schema, strict=True)}
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def write_edge_case_site(sample_dir, output_dir):
    """Copy the sample tables to ``output_dir``, adding edge-case rows and removing some tokens."""
    site = Site(sample_dir)
    access_points = [None, "odd-hall", "odd-hall{", ""]
    devices = ["edge", "tie", "long", "", "{braced}", None]
    missing_node_numbers = {terms.node_number(*node) for node in MISSING_NODES}
    extra_rows = {
        "access_points": PLACES,
        "wifi_sessions": _session_rows(),
        "encrypted_sessions": stored_rows(site),
        "sealed_sessions": _sealed_rows(site),
        "token_map": [
            (4094, "too-deep"),
            (262142 + terms.MINUTES, "beyond"),
            (2**63 - 1, "last"),
        ],
    }
    rows_without_ids = {
        "wifi_log": [
            ("odd.csv", line_no, text)
            for line_no, text in enumerate([log_line(), *LINES], 1)
        ],
        "session_messages": [
            (minute_to_seconds(800) + 0.7, None, value) for value in MESSAGES
        ],
        "range_queries": [(*bounds, ap) for bounds in RANGES for ap in access_points],
        "presence_queries": [
            (*bounds, mac, ap)
            for bounds in RANGES
            for mac in devices
            for ap in access_points
        ],
        "device_optouts": [
            (mac, EPOCH) for mac in ["tie", "tie", "EDGE", "{braced}", "", None]
        ],
    }
    for name, rows in rows_without_ids.items():
        extra_rows[name] = [(row_id, *row) for row_id, row in enumerate(rows, FIRST_ID)]
    for name, rows in extra_rows.items():
        table = pq.read_table(f"{sample_dir}/{name}.parquet")
        if name == "token_map":
            table = table.filter(
                [
                    node_no not in missing_node_numbers
                    for node_no in table["node_no"].to_pylist()
                ]
            )
        combined = pa.concat_tables([table, to_arrow(rows, table.schema)])
        pq.write_table(combined, f"{output_dir}/{name}.parquet")
