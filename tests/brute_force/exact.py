"""Reference implementations that compute the expected rows, one per deterministic plan."""

import hmac
import math
from collections import Counter
from itertools import combinations, pairwise

import numpy as np

from tests.brute_force import terms
from tests.brute_force.site import group_by_key, overlaps
from tests.brute_force.terms import (
    minute_to_seconds,
    ciphertext,
    nulls_last,
    day_to_date,
    plaintext,
)

RESULTS = {}


def result(function):
    RESULTS[function.__name__] = function
    return function


def n_distinct(values):
    return len(set(values) - {None})


def message_body(line):
    fields = list(line.fields)
    fields[2], fields[11] = terms.format_time(line.start), str(line.duration)
    return "\t".join(fields)


def sessionize_visits(sessions, max_gap):
    visits, max_end = [], None
    for session in sorted(sessions, key=lambda s: s.start):
        if max_end is None or session.start > max_end + max_gap:
            visits.append([])
        visits[-1].append(session)
        max_end = max(max_end or 0, session.end)
    return [
        (v[0].start, max(s.end for s in v), len(v), len({s.ap for s in v}))
        for v in visits
    ]


@result
def scan_wifi_csv(site):
    for line in site.lines:
        yield line.row.line_id, not line.fields, *(line.fields or [None] * 14)


@result
def normalize_wifi_log(site):
    return [
        (line.row.line_id, line.start, line.duration)
        for line in site.lines
        if line.fields
    ]


@result
def quarantine_bad_rows(site):
    return [(*line.row, line.reason) for line in site.lines if line.reason]


@result
def publish_wifi_log(site):
    for record_id, line in enumerate(site.good_lines, 1):
        yield record_id, line.fields[1], f"{message_body(line)}\t{record_id}"


@result
def encode_messages(site):
    for row, _ in site.session_rows:
        if row.association_time is not None and row.duration_s is not None:
            formatted = row._replace(
                association_time=terms.format_time(row.association_time)
            )
            fields = [
                "" if value is None else str(value)
                for value in (*formatted[1:], formatted[0])
            ]
            if "\t" not in "".join(fields):
                yield row.record_id, row.mac_address or "", "\t".join(fields)


@result
def assign_record_ids(site):
    rows = [
        (r.record_id, start, mac, ap, duration)
        for r, (mac, ap, start, duration) in site.session_rows
    ]
    next_id = max((row.record_id for row in site.store), default=0) + 1
    return [
        (new_id, *row)
        for new_id, row in enumerate(sorted(rows, key=nulls_last), next_id)
    ]


@result
def time_shift_expand(site):
    copies = ((copy, line) for copy in range(9) for line in site.good_lines)
    for record_id, (copy, line) in enumerate(copies, 1):
        start = line.start + copy * 11 * 86400
        yield record_id, copy, line.row.line_id, line.fields[1], line.fields[
            4
        ], start, line.duration


@result
def replay_wifi_log(site):
    copies = ((copy, line) for copy in range(9) for line in site.good_lines)
    for record_id, (copy, line) in enumerate(copies, 1):
        shifted = line._replace(start=line.start + copy * 11 * 86400)
        yield record_id, line.fields[1], f"{message_body(shifted)}\t{record_id}"


@result
def session_intervals(site):
    for row, values in site.session_rows:
        session = terms.valid_session(*values)
        bounds = (
            (session.end, session.minutes[0], session.minutes[-1])
            if session
            else [None] * 3
        )
        yield row.record_id, *values[:2], *bounds, terms.get_rejection_reason(*values)


@result
def split_intervals(site):
    for row, session in site.valid:
        for chunk_no, chunk in enumerate(
            terms.pieces(session.minutes[0], session.minutes[-1]), 1
        ):
            yield row.record_id, chunk_no, *chunk


@result
def dyadic_cover(site):
    return [
        (*c[:2], *node)
        for c in split_intervals(site)
        for node in terms.dyadic_cover(*c[2:])
    ]


@result
def uniform_cover(site):
    for chunk in split_intervals(site):
        for node in terms.uniform_cover(*chunk[2:]):
            yield *chunk[:2], *node, terms.node_number(*node), site.tokens.get(node)


@result
def index_cost_by_chunk(site):
    for chunk_size in (16, 32, 64, 128, 256, 1024):
        splits = [
            terms.aligned_pieces(s.minutes[0], s.minutes[-1], chunk_size)
            for _, s in site.valid
        ]
        node_counts = [
            sum(len(terms.uniform_cover(*chunk)) for chunk in chunks)
            for chunks in splits
        ]
        depths = range(int(math.log2(chunk_size)))
        queries = site.questions("range_queries")
        n_query_nodes = sum(
            len(terms.get_overlapping_nodes(q.minutes, depths)) for q in queries
        )
        yield chunk_size, sum(map(len, splits)), sum(node_counts), max(
            node_counts, default=0
        ), n_query_nodes


@result
def roll_time_domain(site):
    for row, values in site.session_rows:
        if session := terms.valid_session(*values, minutes=10 * terms.MINUTES):
            periods = group_by_key(divmod(m, terms.MINUTES) for m in session.minutes)
            for period, offsets in periods.items():
                bounds = offsets[0], offsets[-1]
                yield row.record_id, period, *bounds, site.token_list(*bounds)


@result
def build_token_index(site):
    counts = Counter(
        (token, row.record_id) for row in site.store for token in row.tokens
    )
    return [(*key, n) for key, n in counts.items()]


@result
def encrypt_identifiers(site):
    for row, (mac, ap, start, duration) in site.session_rows:
        encrypted = (
            None if "{" in (text or "") else ciphertext(text) for text in (mac, ap)
        )
        yield row.record_id, *encrypted, start, duration


@result
def encrypt_sessions(site):
    return [site.stored_form(row.record_id, session) for row, session in site.valid]


@result
def stream_encrypt_ingest(site):
    return [site.stored_form(msg.record_id, msg.session) for msg in site.valid_messages]


@result
def stream_dedup_ingest(site):
    return set(stream_encrypt_ingest(site))


@result
def stream_index_ingest(site):
    counts = Counter(
        (entry.partition(",")[0], record_id)
        for record_id, _, _, token_list, _ in stream_encrypt_ingest(site)
        for entry in token_list.split(";")
    )
    return [(token, record_id, n) for (token, record_id), n in counts.items() if token]


@result
def append_encrypted(site):
    return [row.row for row in site.store] + stream_encrypt_ingest(site)


@result
def overwrite_encrypted(site):
    for record_id, line in enumerate(site.good_lines, 1):
        session = terms.valid_session(
            line.fields[1], line.fields[4], line.start, line.duration
        )
        if session:
            yield site.stored_form(record_id, session)


@result
def merge_encrypted_records(site):
    merged = {}
    sources = {
        "incoming": encrypt_sessions(site),
        "stored": [row.row for row in site.store],
    }
    for origin, source_rows in sources.items():
        for record_id, rows in group_by_key(
            (row[0], row) for row in source_rows
        ).items():
            merged[record_id] = (*min(rows, key=nulls_last), origin)
    return merged.values()


@result
def log_to_people_count(site):
    store = list(site.interpret(overwrite_encrypted(site)))
    for query, rows in site.matches("range_queries", store):
        for ap, devices in group_by_key((row.place, row.c1) for row in rows).items():
            yield query.query_id, ap, n_distinct(devices), len(devices)


@result
def preview_encrypted(site, n=2):
    return sorted((row.row for row in site.store), key=nulls_last)[:n]


@result
def preview_decrypted(site):
    for rows in group_by_key(
        (row[0], row) for row in preview_encrypted(site, 20)
    ).values():
        record_id, c1, c2, c3, c4 = rows[0]
        yield record_id, plaintext(c1), plaintext(c2), c3, plaintext(c4)


@result
def decrypt_sessions(site):
    for row in site.store:
        times = row.session[2:] if row.session else (None, None)
        yield row.record_id, plaintext(row.c1), plaintext(row.c2), *times, bool(
            row.session
        )


@result
def encrypt_queries(site):
    for query in site.questions("range_queries"):
        for node in terms.get_overlapping_nodes(query.minutes):
            if node in site.tokens:
                yield query.query_id, site.tokens[node], ciphertext(query.ap)


@result
def encrypted_range_search(site):
    for query, rows in site.matches("range_queries", site.store):
        for id_and_count in Counter(row.record_id for row in rows).items():
            yield query.query_id, *id_and_count


@result
def exact_range_search(site):
    return {
        (query.query_id, row.record_id, *row.session)
        for query, rows in site.matches("range_queries", site.store)
        for row in rows
        if row.session
        and row.session.start <= query.end
        and row.session.end >= query.start
    }


@result
def people_count(site):
    for query, rows in site.matches("range_queries", site.countable):
        for ap_and_count in group_by_key(
            ((row.place, row.c1) for row in rows), n_distinct
        ).items():
            yield query.query_id, *ap_and_count


@result
def building_people_count(site):
    def get_rollup_keys(ap):
        yield "site", None, None
        if ap in site.buildings:
            yield "building", site.buildings[ap], None
        if ap in site.floors:
            yield "floor", *site.floors[ap]

    for query, rows in site.matches("range_queries", site.countable):
        keyed_devices = (
            (key, row.c1) for row in rows for key in get_rollup_keys(row.place)
        )
        for key, n_people in group_by_key(keyed_devices, n_distinct).items():
            yield query.query_id, *key, n_people


def get_opted_out_devices(site):
    return {ciphertext(row.mac_address) for row in site.table("device_optouts")} - {
        None
    }


@result
def filter_encrypted_equals(site):
    devices = get_opted_out_devices(site)
    aps = {ciphertext(row.access_point) for row in site.table("range_queries")} - {None}
    flagged_rows = ((*row.row, row.c1 in devices, row.c2 in aps) for row in site.store)
    return [row for row in flagged_rows if row[-1] or row[-2]]


@result
def stream_answer_questions(site):
    for query, rows in site.matches("range_queries", site.store):
        counts = [n_distinct(row.row[column] for row in rows) for column in range(3)]
        response = (
            ("answered", *counts) if query.usable else ("rejected", None, None, None)
        )
        yield query.query_id, *response


@result
def user_presence(site):
    for query, rows in site.matches("presence_queries", site.store):
        n = n_distinct(row.record_id for row in rows)
        yield query.query_id, *((n > 0, n) if query.usable else (None, None))


@result
def presence_minutes(site):
    for query, rows in site.matches("presence_queries", site.countable):
        sightings = (
            (row.place, m) for row in rows for m in row.minutes if m in query.minutes
        )
        for ap, minutes in group_by_key(sightings, set).items():
            yield query.query_id, ap, len(minutes), minute_to_seconds(
                min(minutes)
            ), minute_to_seconds(max(minutes))


@result
def last_seen_location(site):
    by_device = group_by_key((row.c1, row) for row in site.countable)
    for query in site.questions("presence_queries"):
        as_of = -1 if query.end is None else terms.to_minute_offset(query.end)
        rows = by_device.get(ciphertext(query.mac), [])
        sightings = [
            (as_of - m, row.place) for row in rows for m in row.minutes if m <= as_of
        ]
        minutes_ago, ap = min(sightings, default=(None, None))
        yield query.query_id, ap, (
            minute_to_seconds(as_of - minutes_ago) if sightings else None
        ), minutes_ago


@result
def co_present_devices(site):
    devices_by_cell = group_by_key(
        (((row.c2, m), row.c1) for row in site.countable for m in row.minutes), set
    )
    for query, rows in site.matches("presence_queries", site.countable):
        trajectory = {
            (row.c2, m) for row in rows for m in row.minutes if m in query.minutes
        }
        contacts = {
            (device, cell[1]) for cell in trajectory for device in devices_by_cell[cell]
        }
        shared_minutes = Counter(
            device for device, _ in contacts if device != ciphertext(query.mac)
        )
        if query.usable:
            yield query.query_id, len(shared_minutes), sum(
                n >= 15 for n in shared_minutes.values()
            )


def matches_query(session, query):
    return query.ap in (None, session.ap) and overlaps(session.minutes, query)


@result
def migrate_to_sealed(site):
    records = {(row.record_id, row.session) for row in site.store if row.session}
    return [
        (record_id, *session, len(terms.sealed_tokens(session)))
        for record_id, session in records
    ]


@result
def stream_seal_ingest(site):
    for message in site.valid_messages:
        yield message.record_id, *message.session, len(
            terms.sealed_tokens(message.session)
        )


@result
def sealed_store_upkeep(site):
    opted_out = {row.mac_address for row in site.table("device_optouts")}
    for row, session in site.valid:
        if session.mac not in opted_out and max(session.minutes) >= 7200:
            yield row.record_id, *session, len(terms.sealed_tokens(session))


@result
def sealed_people_count(site):
    for query in site.questions("range_queries"):
        matches = (
            (s.ap, (s.mac, row.record_id))
            for row, s in site.valid
            if matches_query(s, query)
        )
        for ap, pairs in group_by_key(matches).items():
            yield query.query_id, ap, *map(n_distinct, zip(*pairs))


@result
def sealed_user_presence(site):
    by_device = group_by_key(
        (session.mac, (row.record_id, session)) for row, session in site.valid
    )
    for query in site.questions("presence_queries"):
        n = n_distinct(
            i for i, s in by_device.get(query.mac, []) if matches_query(s, query)
        )
        yield query.query_id, *((n > 0, n) if query.usable else (None, None))


@result
def dedup_records(site):
    for rows in group_by_key((row.record_id, row.row) for row in site.store).values():
        yield *min(rows, key=nulls_last), len(rows), len(set(rows))


@result
def erase_devices(site):
    opted_out = get_opted_out_devices(site)
    return [row.row for row in site.store if row.c1 not in opted_out]


@result
def expire_old_records(site):
    return [
        (*r.row, not r.minutes)
        for r in site.store
        if max(r.minutes, default=7200) >= 7200
    ]


@result
def repair_time_index(site):
    for row in site.store:
        if row.session and row.minutes != set(row.session.minutes):
            yield *site.stored_form(row.record_id, row.session), True
        else:
            yield *row.row, False


@result
def sort_token_lists(site):
    for row in site.store:
        c3 = ";".join(sorted(row.entries)) or row.row.c3
        yield *row.row._replace(c3=c3), c3 != row.row.c3


@result
def rotate_encryption_key(site):
    for record_id, c1, c2, c3, c4 in (row.row for row in site.store):
        reencrypted = [
            ciphertext(plaintext(value), terms.NEW_KEY) for value in (c1, c2, c4)
        ]
        if None not in reencrypted:
            yield record_id, reencrypted[0], reencrypted[1], c3, reencrypted[2]


@result
def rotate_token_map(site):
    for row in site.store:
        entries = sorted(f"{terms.keyed_token(node)},{node[1]}" for node in row.nodes)
        yield row.record_id, ";".join(entries), len(row.entries) - len(entries)


@result
def audit_store_integrity(site):
    for row in site.store:
        if not row.session:
            yield row.record_id, "unreadable", None, None
        elif (expected := set(row.session.minutes)) != row.minutes:
            finding = "wrong_minutes" if row.minutes else "no_index"
            yield row.record_id, finding, len(expected - row.minutes), len(
                row.minutes - expected
            )


@result
def record_id_gaps(site):
    adjacent_ids = pairwise(sorted({row.record_id for row in site.store}))
    return [(a + 1, b - 1, b - a - 1) for a, b in adjacent_ids if b - a > 1]


@result
def reconcile_topic_with_store(site):
    store_sessions = group_by_key(
        ((row.record_id, row.session) for row in site.store), set
    )
    for message in site.valid_messages:
        sessions = store_sessions.get(message.record_id, set())
        status = "unreadable" if sessions else "missing"
        if any(sessions):
            status = "stored" if message.session in sessions else "id_taken"
        yield message.row.message_id, message.record_id, status


@result
def record_id_conflicts(site):
    topic_sessions = group_by_key(
        ((msg.record_id, msg.session) for msg in site.valid_messages), set
    )
    store_sessions = group_by_key(
        ((row.record_id, row.session) for row in site.store if row.session), set
    )
    for record_id in topic_sessions.keys() | store_sessions.keys():
        in_topic = topic_sessions.get(record_id, set())
        in_store = store_sessions.get(record_id, set())
        if len(in_topic | in_store) > 1:
            yield record_id, len(in_topic | in_store), len(in_topic), len(in_store)


def aggregate_hourly_cells(site):
    cells = (((r.place, m // 60), (r.c1, m)) for r in site.countable for m in r.minutes)
    for (ap, hour), sightings in group_by_key(cells, set).items():
        yield ap, minute_to_seconds(60 * hour), {
            device for device, _ in sightings
        }, len(sightings)


def get_building_sightings(site):
    mapped_rows = (row for row in site.countable if row.place in site.buildings)
    return {
        (site.buildings[row.place], m, row.c1)
        for row in mapped_rows
        for m in row.minutes
    }


@result
def hourly_occupancy(site):
    return [
        (ap, hour, len(devices), n)
        for ap, hour, devices, n in aggregate_hourly_cells(site)
    ]


@result
def peak_occupancy(site):
    occupancy = Counter(
        (building, m) for building, m, _ in get_building_sightings(site)
    )
    counts_by_day = group_by_key(
        ((b, day_to_date(m // 1440)), (n, m)) for (b, m), n in occupancy.items()
    )
    for key, counts in counts_by_day.items():
        peak = max(counts)[0]
        peak_minutes = [m for n, m in counts if n == peak]
        yield *key, peak, minute_to_seconds(min(peak_minutes)), len(peak_minutes)


@result
def busiest_access_points(site):
    sightings = (
        ((m // 1440, row.place), row.c1) for row in site.countable for m in row.minutes
    )
    counts = group_by_key(sightings, n_distinct).items()
    for day, ap_counts in group_by_key(
        (day, (-n, ap)) for (day, ap), n in counts
    ).items():
        for rank, (n, ap) in enumerate(sorted(ap_counts)[:10], 1):
            yield day_to_date(day), rank, ap, -n


@result
def vacant_periods(site):
    mapped_rows = (row for row in site.countable if row.place in site.floors)
    occupied = group_by_key(
        ((site.floors[row.place], m) for row in mapped_rows for m in row.minutes),
        sorted,
    )
    for floor, minutes in occupied.items():
        for a, b in pairwise(minutes):
            if b - a > 60:
                yield *floor, minute_to_seconds(a + 1), minute_to_seconds(b), b - a - 1


@result
def suppressed_occupancy_release(site):
    suppressed = []
    for ap, hour, devices, _ in aggregate_hourly_cells(site):
        if len(devices) >= 5:
            yield "access_point", ap, hour, len(devices)
        elif ap in site.buildings:
            suppressed += [((site.buildings[ap], hour), device) for device in devices]
    for building_hour, n_people in group_by_key(suppressed, n_distinct).items():
        if n_people >= 5:
            yield "building_rest", *building_hour, n_people


@result
def building_visits(site):
    mapped_sessions = (s for s in site.stays if s.ap in site.buildings)
    groups = group_by_key(((s.mac, site.buildings[s.ap]), s) for s in mapped_sessions)
    return [
        (*key, *visit)
        for key, sessions in groups.items()
        for visit in sessionize_visits(sessions, 900)
    ]


@result
def daily_attendance(site):
    for sessions in site.timelines:
        by_day = group_by_key(
            ((m // 1440, m) for s in sessions for m in s.minutes), set
        )
        for prev_day, day in pairwise([None, *sorted(by_day)]):
            stats = (
                minute_to_seconds(min(by_day[day])),
                minute_to_seconds(max(by_day[day])),
                len(by_day[day]),
            )
            yield sessions[0].mac, day_to_date(day), *stats, (
                None if prev_day is None else day - prev_day
            )


@result
def resolve_overlapping_sessions(site):
    for sessions in site.timelines:
        for session, next_session in pairwise([*sessions, None]):
            end = min(session.end, next_session.start) if next_session else session.end
            yield *session, end, session.end - end


@result
def roaming_flows(site):
    outgoing_counts = Counter(a.ap for a, _ in site.moves)
    for flow, macs in group_by_key(
        ((a.ap, b.ap), a.mac) for a, b in site.moves
    ).items():
        yield *flow, len(macs), len(set(macs)), len(macs) / outgoing_counts[flow[0]]


@result
def roaming_zones(site):
    degrees = Counter(session.ap for transition in site.moves for session in transition)
    edge_weights = Counter(frozenset((a.ap, b.ap)) for a, b in site.moves)
    edges = [
        pair
        for pair, n in edge_weights.items()
        if all(10 * n >= degrees[ap] for ap in pair)
    ]
    return terms.components({session.ap for session in site.stays}, edges)


def solve_stationary_distribution(vertices, edges):
    """Solve for the stationary distribution of a damped random walk (PageRank)."""
    index = {vertex: i for i, vertex in enumerate(vertices)}
    size = len(index)
    transitions = np.zeros((size, size))
    for src, dst in edges:
        transitions[index[src], index[dst]] += 1
    transitions[transitions.sum(axis=1) == 0] = 1
    transitions /= transitions.sum(axis=1, keepdims=True)
    ranks = np.linalg.solve(
        np.eye(size) - 0.85 * transitions.T, np.full(size, 0.15) / size
    )
    return list(zip(index, ranks))


@result
def access_point_rank(site):
    return solve_stationary_distribution(
        {s.ap for s in site.stays}, [(a.ap, b.ap) for a, b in site.moves]
    )


def resolve_identities(sightings):
    """Group devices into people by Jaccard similarity, given a set of sightings per MAC address."""
    edges = (
        (a, b)
        for (a, sightings_a), (b, sightings_b) in combinations(sightings.items(), 2)
        if (n_shared := len(sightings_a & sightings_b)) >= 5
        and 5 * n_shared >= 2 * len(sightings_a | sightings_b)
    )
    return terms.components(sightings, edges)


@result
def group_devices_into_people(site):
    return resolve_identities(
        group_by_key(((s.mac, (s.ap, s.minutes[0])) for s in site.stays), set)
    )


@result
def ciphertext_frequency_leakage(site):
    rows = [row.row for row in site.store]
    fields = {name: [getattr(row, name) for row in rows] for name in ("c1", "c2", "c4")}
    fields["c4_start"] = [value and value[:21] for value in fields["c4"]]
    fields["token"] = [token for row in site.store for token in row.tokens]
    for name, values in fields.items():
        counts = list(Counter(value for value in values if value is not None).values())
        total = sum(counts)
        entropy = math.fsum(-n / total * math.log2(n / total) for n in counts)
        yield name, total, len(counts), counts.count(1), max(counts, default=0), entropy


@result
def frequency_attack_audit(site):
    def rank_by_frequency(values):
        return sorted(Counter(values).items(), key=lambda item: (-item[1], item[0]))

    ranked_aps = (
        ap for ap, _ in rank_by_frequency(session.ap for _, session in site.valid)
    )
    for rank, (c2, n) in enumerate(
        rank_by_frequency(r.c2 for r in site.store if r.c2 is not None), 1
    ):
        guess = next(ranked_aps, None)
        yield c2, n, rank, guess, guess is not None and guess == plaintext(c2)


@result
def depth_profile_leakage(site):
    def get_depth_profile(row):
        return "-".join(
            str(sum(e.endswith(f",{d}") for e in row.entries)) for d in range(6)
        )

    profile_lengths = (
        (get_depth_profile(row), len(row.session.minutes))
        for row in site.store
        if row.session
    )
    for profile, lengths in group_by_key(profile_lengths).items():
        yield profile, len(lengths), min(lengths), max(lengths), len(set(lengths))


@result
def linkable_token_groups(site):
    tokens = {token for row in site.store for token in row.tokens}
    return terms.components(
        tokens, (pair for row in site.store for pair in pairwise(row.tokens))
    )


@result
def trajectory_uniqueness(site):
    top_aps = {}
    for sessions in site.timelines:
        dwell_times = group_by_key(((s.ap, s.end - s.start) for s in sessions), sum)
        ranked = [
            ap
            for _, ap in sorted((-seconds, ap) for ap, seconds in dwell_times.items())
        ]
        top_aps[sessions[0].mac] = (*ranked, None)[:2]
    top1_counts = Counter(pair[0] for pair in top_aps.values())
    top2_counts = Counter(top_aps.values())
    return [
        (mac, *pair, top1_counts[pair[0]], top2_counts[pair])
        for mac, pair in top_aps.items()
    ]


@result
def occupancy_anomalies(site):
    for (building, hour), n_people in site.building_hours.items():
        baseline = max(
            site.building_hours.get((building, hour - 24 * d), 0) for d in range(1, 8)
        )
        if hour >= 168 and n_people >= 5 and n_people > 2 * baseline:
            yield building, minute_to_seconds(60 * hour), n_people, baseline


@result
def decode_messages(site):
    return [(msg.row.message_id, *msg.fields) for msg in site.messages if msg.fields]


@result
def stream_people_count(site):
    sessions = {message.session for message in site.valid_messages}
    sightings = (
        ((s.ap, minute_to_seconds(m - m % 60)), s.mac)
        for s in sessions
        for m in s.minutes
    )
    return [
        (*cell, n_people)
        for cell, n_people in group_by_key(sightings, n_distinct).items()
    ]


@result
def stream_sliding_arrivals(site):
    arrivals = (
        (
            (site.buildings[session.ap], session.start - session.start % 300 - offset),
            session.mac,
        )
        for session in (message.session for message in site.valid_messages)
        if session.ap in site.buildings
        for offset in (0, 300, 600)
    )
    return [
        (*window, len(macs), len(set(macs)))
        for window, macs in group_by_key(arrivals).items()
    ]


@result
def stream_device_last_seen(site):
    for messages in group_by_key(
        (msg.session.mac, msg) for msg in site.valid_messages
    ).values():
        latest = max(messages, key=lambda msg: (msg.session.end, msg.row.message_id))
        yield *terms.encrypt_fields(
            latest.session
        ), latest.record_id, latest.row.message_id


@result
def stream_ingest_health(site):
    by_hour = group_by_key(
        (m.row.sent_at - m.row.sent_at % 3600, m) for m in site.messages
    )
    for hour, messages in by_hour.items():
        n_malformed = sum(not msg.fields for msg in messages)
        delays = [msg.row.sent_at - msg.session.end for msg in messages if msg.session]
        counts = (
            len(messages),
            n_malformed,
            len(messages) - n_malformed - len(delays),
            len(delays),
        )
        yield hour, *counts, sum(delay > 3600 for delay in delays), max(
            delays, default=None
        )


@result
def stream_device_visits(site):
    by_device = group_by_key(
        ((msg.session.mac, msg.session) for msg in site.valid_messages), set
    )
    return [
        (mac, *visit[:3])
        for mac, sessions in by_device.items()
        for visit in sessionize_visits(sessions, 1800)
    ]


@result
def stream_presence_alerts(site):
    by_device = group_by_key((msg.session.mac, msg) for msg in site.valid_messages)
    return {
        (query.query_id, message.record_id, *message.session[1:])
        for query in site.questions("presence_queries")
        for message in by_device.get(query.mac, [])
        if matches_query(message.session, query)
    }


@result
def indexed_range_search(site):
    for query, rows in site.matches("range_queries", site.store):
        nodes = {(row.record_id, node) for row in rows for node in row.nodes}
        matched_ids = (
            i for i, (lo, depth) in nodes if overlaps(range(lo, lo + 2**depth), query)
        )
        yield from (
            (query.query_id, *id_and_count)
            for id_and_count in Counter(matched_ids).items()
        )


@result
def store_side_search(site):
    for source in ("range", "presence"):
        for query, rows in site.matches(f"{source}_queries", site.store):
            yield from ((source, query.query_id, *r.row[:3], r.row.c4) for r in rows)


@result
def search_across_periods(site):
    segments = []
    for row, values in site.session_rows:
        if session := terms.valid_session(*values, minutes=10 * terms.MINUTES):
            periods = group_by_key(divmod(m, terms.MINUTES) for m in session.minutes)
            for period, offsets in periods.items():
                chunks = terms.pieces(offsets[0], offsets[-1])
                nodes = {
                    node for chunk in chunks for node in terms.uniform_cover(*chunk)
                }
                mapped_nodes = (node for node in nodes if node in site.tokens)
                extents = (
                    (period * terms.MINUTES + lo, 2**depth)
                    for lo, depth in mapped_nodes
                )
                segments.append(
                    (row.record_id, session, period, [(s, s + n) for s, n in extents])
                )
    for query in site.questions("range_queries"):
        if query.usable:
            first, last = terms.to_minute_offset(query.start), terms.to_minute_offset(
                query.end
            )
            matches_by_id = group_by_key(
                (record_id, (session, period))
                for record_id, session, period, intervals in segments
                if query.ap in (None, session.ap)
                if any(start <= last and stop > first for start, stop in intervals)
            )
            for record_id, matches in matches_by_id.items():
                sessions, periods = zip(*matches)
                yield query.query_id, record_id, len(set(sessions)), min(periods), max(
                    periods
                )


@result
def access_pattern_leakage(site):
    matches = site.matches("range_queries", site.store)
    queries_by_row = group_by_key(
        ((id(row), q.query_id) for q, rows in matches for row in rows), sorted
    )
    patterns = (
        (",".join(map(str, queries_by_row.get(id(row), []))), row) for row in site.store
    )
    for pattern, rows in group_by_key(patterns).items():
        minutes = set().union(*(row.minutes for row in rows))
        bounds = min(minutes, default=None), max(minutes, default=None)
        yield pattern, len(rows), n_distinct(row.c1 for row in rows), *bounds


@result
def store_upkeep_cycle(site):
    """Compute the final store state in a single pass.

    The later retention cutoff and the persisted opt-out requests also apply to rows retained by
    the first run, so that run does not need to be modeled.
    """
    rows = site.interpret(append_encrypted(site))
    opted_out = get_opted_out_devices(site)
    retained = (
        r
        for r in rows
        if r.c1 not in opted_out and max(r.minutes, default=7200) >= 7200
    )
    for record_id, token_lists in group_by_key(
        (row.record_id, row.tokens) for row in retained
    ).items():
        yield record_id, len(token_lists), len(set().union(*token_lists)), sum(
            map(len, token_lists)
        )


@result
def legacy_duration_impact(site):
    sightings = set()
    for line in site.good_lines:
        for is_legacy, seconds in enumerate(
            (line.duration, terms.parse_legacy_duration(line.fields[11]))
        ):
            if session := terms.valid_session(
                line.fields[1], line.fields[4], line.start, seconds
            ):
                days = range(
                    session.minutes[0] // 1440, session.minutes[-1] // 1440 + 1
                )
                sightings |= {
                    ((session.ap, day_to_date(day)), is_legacy, session.mac)
                    for day in days
                }
    for cell, counts in group_by_key(
        (sighting[:2] for sighting in sightings), Counter
    ).items():
        yield *cell, counts[0], counts[1]


@result
def audit_sealed_store(site):
    for row in site.table("sealed_sessions"):
        decrypted = {}
        for column in ("mac_enc", "ap_enc", "stay_enc"):
            value = getattr(row, column)
            decrypted[column] = terms.decrypt_sealed_value(value, row.record_id, column)
            if decrypted[column] is None:
                yield row.record_id, column, (
                    "missing" if value is None else "not_authentic"
                )
        for name, key_start in (("mac", 64), ("ap", 96)):
            if text := decrypted[f"{name}_enc"]:
                tag = hmac.digest(
                    bytes(range(key_start, key_start + 32)), text.encode(), "sha256"
                ).hex()
                if getattr(row, f"{name}_tag") != tag:
                    yield row.record_id, f"{name}_tag", "wrong_tag"
        if interval := decrypted["stay_enc"]:
            session = terms.Session(
                "", "", *map(terms.message_time, (interval[:19], interval[20:]))
            )
            if set(row.tokens or []) != set(terms.sealed_tokens(session)):
                yield row.record_id, "tokens", "wrong_tokens"


@result
def repair_sealed_store(site):
    for row in site.table("sealed_sessions"):
        repairs = {}
        for name, key_start in (("mac", 64), ("ap", 96)):
            if text := terms.decrypt_sealed_value(
                getattr(row, f"{name}_enc"), row.record_id, f"{name}_enc"
            ):
                tag = hmac.digest(
                    bytes(range(key_start, key_start + 32)), text.encode(), "sha256"
                ).hex()
                if getattr(row, f"{name}_tag") != tag:
                    repairs[f"{name}_tag"] = tag
        if interval := terms.decrypt_sealed_value(
            row.stay_enc, row.record_id, "stay_enc"
        ):
            session = terms.Session(
                "", "", *map(terms.message_time, (interval[:19], interval[20:]))
            )
            if set(row.tokens or []) != set(terms.sealed_tokens(session)):
                repairs["tokens"] = sorted(terms.sealed_tokens(session))
        row = row._replace(**repairs)
        tokens = (
            None
            if row.tokens is None
            else ";".join(t for t in row.tokens if t is not None)
        )
        values = row.mac_enc, row.ap_enc, row.stay_enc
        yield row.record_id, *values, row.mac_tag, row.ap_tag, ",".join(repairs), tokens
