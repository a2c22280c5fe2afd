"""All addresses and numbers in these tests are synthetic."""

import hashlib
import re
from collections import Counter

import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import collect_multiset
from veilspan.llm import queries
from veilspan.llm.deobfuscation import telltale_pattern
from veilspan.llm.personal_data import find_spans, redact


def extract_digits(text):
    return [int(c) for c in text if c in "0123456789"]


def is_luhn_valid(digits):
    doubled = (d * 2 if n % 2 else d for n, d in enumerate(reversed(digits)))
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


PLAIN_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda m: all(int(octet) <= 255 for octet in m.split(".")),
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda m: 13 <= len(extract_digits(m)) <= 19
        and is_luhn_valid(extract_digits(m)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda m: 9 <= len(extract_digits(m)) <= 15,
    ),
}

OBFUSCATED_CASES = [
    ("email", "jane [at] example [dot] com"),
    ("email", "jane(AT)mail.example{.}org"),
    ("email", "jane dot doe at example dot co dot uk"),
    ("email", "jane_at_example_dot_com"),
    ("email", "jane.doe at gmail.com"),
    ("email", "jane at example[.]com"),
    ("email", "jane at gmail[.]com"),
    ("email", "jane at example (.) org"),
    ("email", "juan arroba ejemplo punto es"),
    ("email", "ｊａｎｅ＠ｅｘａｍｐｌｅ．ｃｏｍ"),
    ("email", "jane@\N{CYRILLIC SMALL LETTER IE}xample.\N{CYRILLIC SMALL LETTER ES}om"),
    ("email", "jane\N{ZERO WIDTH SPACE}@example.com"),
    ("ip", "192[.]0[.]2[.]17"),
    ("ip", "one nine two dot zero dot two dot seven"),
    ("ip", "١٩٢.٠.٢.١"),
    ("card", "four" + " one" * 15),
    ("card", "4111 1111 one one 11 𝟏𝟏𝟏𝟏"),
    ("phone", "plus four nine three zero one two three four five six"),
    ("phone", "+1 five five five dash 010 dash 9999"),
]


def find_plain_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PLAIN_PII_RULES.items()
        if kind != "email" or re.search("@.", text)
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@pytest.mark.parametrize(("kind", "written"), OBFUSCATED_CASES)
def test_obfuscated_spans_use_original_text_offsets(kind, written):
    prefix = "😀 Two\N{SOFT HYPHEN}fold, seven ways (dot) to write: "
    spans = find_spans(f"{prefix}{written}; so it goes")
    assert spans == [(kind, len(prefix), len(prefix) + len(written), True)]
    assert pc.match_substring_regex([written], telltale_pattern()).to_pylist() == [True]


@pytest.mark.parametrize(
    "text",
    [
        "Meet me at noon. Look at example.com, at the dot, one or two at a time.",
        "The dot product at step three is zero point five.",
        "Это обычный текст без адресов.",
    ],
)
def test_ordinary_prose_has_no_false_positives(text):
    assert find_spans(text) == []


def test_valid_phone_span_excludes_following_word():
    assert find_spans("+1 555 010 9999 un jour") == [("phone", 0, 15, False)]


FRAGMENTS = [
    *"a@.-+( )_1é",
    "255",
    "4111",
    " at ",
    " dot ",
    "[at]",
    " one",
    "x.y",
    "０",
    "1.2",
]
FRAGMENTS += ["[.]", " (.) "]


@given(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join))
@settings(deadline=None, database=None, max_examples=1000)
def test_unobfuscated_spans_match_plain_patterns(text):
    spans = find_spans(text)
    assert [span[:3] for span in spans if not span.disguised] == find_plain_spans(text)
    assert all(0 <= span.start < span.end <= len(text) for span in spans)
    assert not spans or pc.match_substring_regex([text], telltale_pattern())[0].as_py()


def test_report_matches_brute_force(spark, corpus_dir, texts):
    expected, spans_by_doc = Counter(), {}
    for doc_id, text in texts:
        spans = find_plain_spans(text)
        spans_by_doc[doc_id] = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        counts = [sum(span[0] == kind for span in spans) for kind in PLAIN_PII_RULES]
        digest = hashlib.sha256(",".join(spans_by_doc[doc_id]).encode()).hexdigest()
        expected[doc_id, *counts, digest] += 1
    rows = queries.personal_data_spans(spark, corpus_dir).collect()
    assert Counter(row[:6] for row in rows) == expected
    assert all(
        set(spans_by_doc[row.doc_id]) <= set(row.spans.split(",")) for row in rows
    )


def test_redaction_changes_only_pii_spans(frame):
    rows = [
        (1, "Write to a [at] b [dot] org or +1 555 010 9999.", "kept"),
        (2, "root@192.0.2.1", None),
        (3, "Nothing 2 hide", "kept"),
        (None, None, "kept"),
    ]
    assert collect_multiset(
        redact(frame(rows, "doc_id bigint, text string, spans string"))
    ) == Counter(
        [(1, "Write to [EMAIL] or [PHONE].", "kept"), (2, "[EMAIL]", None), *rows[2:]]
    )


def test_redacts_email_when_bracketed_dot_is_only_pii_indicator_on_line(frame):
    dots = ["[.]", "(.)", "{.}", "<.>", " [.] ", "[ . ]"]
    rows = [
        (doc_id, f"Room 12\nWrite to jane at example{dot}com today")
        for doc_id, dot in enumerate(dots)
    ]
    assert collect_multiset(
        redact(frame(rows, "doc_id bigint, text string"))
    ) == Counter((doc_id, "Room 12\nWrite to [EMAIL] today") for doc_id, _ in rows)
