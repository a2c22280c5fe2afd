"""Detect license notices with an ordered list of signature rules.

One vectorized pass over a text's words finds rule keywords, and only the rules they trigger are
evaluated. Notices can overlap, as "CC BY" does with "CC BY-NC 4.0", so overlaps are then resolved:
a detection is marked as suppressed if it overlaps one of higher priority or is contained in one of
equal priority. The rules are defined in ``license_rules.txt``.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence
from importlib import resources
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from veilspan.llm.arrays import HashIndex, run_offsets
from veilspan.llm.tasks import Columns, with_computed_columns
from veilspan.llm.words import PUNCTUATION_TABLE, Words
from veilspan.operators.frames import with_columns

# Rule kinds in ascending priority, each with the confidence that a matched license applies.
CONFIDENCE = {
    "phrase": 0.5,
    "name": 0.6,
    "notice": 0.8,
    "version": 0.85,
    "link": 0.9,
    "text": 0.99,
}

_SHORTHANDS = {
    "<license>": "licen[cs]e",
    "<under>": (
        "(?:licen[cs]ed|released|distributed|published|available|provided) under"
        "(?: the terms(?: and conditions)? of)?(?: the| an?)?"
    ),
    "<v>": "(?:version |ver |v ?)?",
    "<gap>": "(?: [^ ]+){0,12}?",
}


class Rule(NamedTuple):
    """A pattern over normalized words. Every match must contain one of the keywords."""

    label: str
    kind: str
    keywords: tuple[str, ...]
    pattern: str


class Detection(NamedTuple):
    """A match spanning words [``first_word``, ``end_word``) and code points [``start``, ``end``)."""

    label: str
    kind: str
    confidence: float
    first_word: int
    end_word: int
    start: int
    end: int
    suppressed: bool


def parse_rules(rules_text: str) -> list[Rule]:
    """Parse rules in the format of ``license_rules.txt``."""
    rules, label = [], None
    for line in rules_text.splitlines():
        if line.startswith("["):
            label = line.strip("[]")
        elif line and not line.startswith("#"):
            kind, keywords, pattern = line.split(maxsplit=2)
            if kind not in CONFIDENCE or label is None:
                raise ValueError(
                    f"a rule needs a heading above it and a known kind: {line}"
                )
            for shorthand, expansion in _SHORTHANDS.items():
                pattern = pattern.replace(shorthand, expansion)
            rules.append(Rule(label, kind, tuple(keywords.split(",")), pattern))
    return rules


def default_rules() -> list[Rule]:
    """Load the rules bundled with the library."""
    return parse_rules(
        (resources.files(__package__) / "license_rules.txt").read_text("utf-8")
    )


def scan_licenses(docs: DataFrame, rules: Sequence[Rule] | None = None) -> DataFrame:
    """Add ``n_words`` and all ``detections`` in text order, plus the distinct ``licenses`` and the
    highest confidence (``license_score``) among the unsuppressed detections.

    Words are split on non-alphanumeric ASCII characters. A null or empty text has no words or
    detections and scores 0. Ties between equal-priority detections on the same words go to the
    earlier rule. Long texts are not truncated. Each row produces one output row, including
    duplicates and rows without an id, so empty input gives empty output. Existing columns with the
    same names are replaced.
    """
    rules = default_rules() if rules is None else rules
    scanner = docs.sparkSession.sparkContext.broadcast(Scanner(rules))
    schema = """n_words bigint, detections array<struct<label: string, kind: string,
        confidence: double, first_word: bigint, end_word: bigint, start: bigint, end: bigint,
        suppressed: boolean>>"""
    unsuppressed_sql = "filter(detections, found -> NOT found.suppressed)"
    return with_columns(
        with_computed_columns(docs, schema, lambda texts: scanner.value.scan(texts)),
        licenses=f"sort_array(array_distinct({unsuppressed_sql}.label))",
        license_score=f"coalesce(array_max({unsuppressed_sql}.confidence), 0D)",
    )


class Scanner:
    """Matches license rules against texts, using a keyword index as a prefilter."""

    def __init__(self, rules: Sequence[Rule]) -> None:
        self._rules = rules
        self._patterns = [regex.compile(f" (?:{rule.pattern})(?= )") for rule in rules]
        keywords = [keyword for rule in rules for keyword in rule.keywords]
        words = Words.of(pa.array(keywords, pa.string()), PUNCTUATION_TABLE)
        if (words.counts != 1).any():
            raise ValueError("each keyword must be one word")
        self._keywords = HashIndex(words.hashes)
        self._gated = np.repeat(
            np.arange(len(rules)), [len(rule.keywords) for rule in rules]
        )

    def scan(self, texts: pa.Array) -> Columns:
        """Return ``n_words`` and ``detections`` for each text."""
        words = Words.of(texts, PUNCTUATION_TABLE)
        positions, keyword_indices = self._keywords.find(words.hashes)
        rules_by_text = defaultdict(set)
        for text_idx, rule_idx in zip(
            words.text_of(positions).tolist(), self._gated[keyword_indices].tolist()
        ):
            rules_by_text[text_idx].add(rule_idx)
        detections = [[]] * len(texts)
        for text_idx, rule_indices in rules_by_text.items():
            detections[text_idx] = self._detect(words, text_idx, rule_indices)
        return {"n_words": words.counts, "detections": detections}

    def _detect(
        self, words: Words, text_idx: int, rule_indices: Iterable[int]
    ) -> list[Detection]:
        text_start = words.origins[text_idx]
        text_bytes = words.data[text_start : words.origins[text_idx + 1]]
        normalized = b" ".join(
            [b"", *text_bytes.translate(PUNCTUATION_TABLE).split(), b""]
        ).decode()
        matches = [
            (i, *match.span())
            for i in rule_indices
            for match in self._patterns[i].finditer(normalized)
        ]
        if not matches:
            return []

        # A match runs from the space before its first word to the space after its last.
        space_offsets = np.flatnonzero(
            np.frombuffer(normalized.encode("utf-32-le"), "<u4") == ord(" ")
        )
        char_offsets = run_offsets(np.frombuffer(text_bytes, np.uint8) & 0xC0 != 0x80)
        detections = []
        for rule_idx, *span in sorted(matches):
            label, kind, *_ = self._rules[rule_idx]
            first, end = np.searchsorted(space_offsets, span).tolist()
            first_idx = words.offsets[text_idx] + first
            last_idx = words.offsets[text_idx] + end - 1
            char_span = char_offsets[
                [
                    words.starts[first_idx] - text_start,
                    words.ends[last_idx] - text_start,
                ]
            ]
            detections.append(
                Detection(
                    label,
                    kind,
                    CONFIDENCE[kind],
                    first,
                    end,
                    *char_span.tolist(),
                    False,
                )
            )
        return resolve_overlaps(detections)


def resolve_overlaps(detections: Sequence[Detection]) -> list[Detection]:
    """Set the ``suppressed`` flag on each detection. The input must be in rule order.

    Detections are processed by descending priority and then length, so each is visited after any
    that could suppress it.
    """
    n_words = max(detection.end_word for detection in detections)
    priority_at = np.zeros(n_words)
    end_at = np.zeros(n_words, np.int64)
    resolved = []
    for detection in sorted(
        detections, key=lambda d: (-d.confidence, d.first_word - d.end_word)
    ):
        span = slice(detection.first_word, detection.end_word)
        outranked = priority_at[span].max() > detection.confidence
        contained = end_at[detection.first_word] >= detection.end_word
        if not (outranked or contained):
            priority_at[span] = detection.confidence
            end_at[span] = np.maximum(end_at[span], detection.end_word)
        resolved.append(detection._replace(suppressed=bool(outranked or contained)))
    return sorted(resolved, key=lambda detection: detection.first_word)
