import re
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import lower
from veilspan.llm import queries
from veilspan.llm.licenses import Scanner, default_rules, parse_rules

PHRASES = {
    "gpl": ["gnu", "general", "public", "license"],
    "apache": ["apache", "license"],
    "cc-by": ["cc", "by"],
    "mit": ["mit", "license"],
}


@pytest.fixture(scope="module")
def scanner():
    return Scanner(default_rules())


def get_unsuppressed_detections(scanner, text):
    (detections,) = scanner.scan(pa.array([text]))["detections"]
    return [
        (match.label, text[match.start : match.end])
        for match in detections
        if not match[-1]
    ]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (
            "Œuvre — licensed under CC BY-NC-SA 4.0.",
            [("cc-by-nc-sa", "CC BY-NC-SA 4.0")],
        ),
        (
            "Licensed under the Apache License, V2.0.",
            [("apache-2.0", "Apache License, V2.0")],
        ),
        (
            "Released under the\nMIT License.",
            [("mit", "Released under the\nMIT License")],
        ),
        ("GPLv2 or MPL 2.0", [("gpl-2.0", "GPLv2"), ("mpl-2.0", "MPL 2.0")]),
        (
            "https://creativecommons.org/licenses/by-nd/4.0/ Tous droits réservés",
            [
                ("cc-by-nd", "creativecommons.org/licenses/by-nd"),
                ("all-rights-reserved", "Tous droits réservés"),
            ],
        ),
        (
            "Er kam mit Lizenzen; an Apache helicopter; permit license plates; cc bye",
            [],
        ),
    ],
)
def test_keeps_most_specific_license_match(scanner, text, expected):
    assert get_unsuppressed_detections(scanner, text) == expected


def test_resolves_overlaps_by_priority_containment_and_order():
    rules = """
[first]\nname a a b\n[tied]\nname a a b\n[inside]\nname b b\n[beside]\nname c b c
[long]\nname x x y z\n[urgent]\ntext y y"""
    detections = get_unsuppressed_detections(
        Scanner(parse_rules(rules)), "a b c, x y z"
    )
    assert detections == [("first", "a b"), ("beside", "b c"), ("urgent", "y")]


def test_keyword_prefilter_has_no_false_negatives():
    rules = default_rules()
    assert len(rules) > 200
    for rule in rules:

        @given(st.from_regex(rule.pattern.replace("[^ ]", "x"), fullmatch=True))
        @settings(deadline=None, database=None, max_examples=12, derandomize=True)
        def assert_contains_keyword(match):
            assert set(match.split()) & set(rule.keywords), rule

        assert_contains_keyword()


def test_base_columns_match_brute_force(spark, corpus_dir, texts):
    expected = Counter()
    for doc_id, text in texts:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
        matches = [
            (pos, label)
            for label, phrase in PHRASES.items()
            for pos in range(len(words))
            if words[pos : pos + len(phrase)] == phrase
        ]
        positions = [pos for pos, _ in matches]
        labels = sorted({label for _, label in matches})
        bounds = min(positions, default=None), max(positions, default=None)
        expected[doc_id, len(words), len(matches), *bounds, ",".join(labels)] += 1
    rows = queries.license_labels(spark, corpus_dir).collect()
    assert Counter(row[:6] for row in rows) == expected
    for row in rows:
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert 0 < row.score <= 1 if row.labels else row.score == 0
