"""Detect and redact PII: email addresses, IP addresses, payment cards and phone numbers.

The detectors run on both the original and the deobfuscated text. Matches in the deobfuscated text
are mapped back to offsets in the original.
"""

from __future__ import annotations

import re
import string
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Callable, Iterator
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veilspan.llm.arrays import run_offsets
from veilspan.llm.deobfuscation import deobfuscate, telltale_pattern
from veilspan.llm.tasks import Columns, with_computed_columns
from veilspan.operators.frames import with_columns

_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_MAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP_ADDRESS = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


class Span(NamedTuple):
    """A PII match from code point ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int
    disguised: bool


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add ``spans``, sorted by kind and offset, and ``redacted``, with placeholders like ``[IP]``.

    Plain spans, which need no deobfuscation, are always reported with ``disguised`` set to false.
    An obfuscated span is added unless a plain span takes precedence. Overlapping spans share one
    placeholder. Null or empty texts have no spans and are unchanged, and long texts are scanned in
    full in linear time. Each input row produces one output row, including duplicates and rows with
    a null ID, so empty input produces empty output. Existing ``spans`` and ``redacted`` columns
    are overwritten.
    """
    prefilter_pattern = telltale_pattern()

    def detect_and_mask(texts: pa.Array) -> Columns:
        spans = [[]] * len(texts)
        redacted = [None] * len(texts)
        for row, row_spans in _find_spans_by_row(texts, prefilter_pattern).items():
            spans[row], redacted[row] = row_spans, mask(texts[row].as_py(), row_spans)
        return {"spans": spans, "redacted": redacted}

    span_ddl = "struct<kind: string, start: bigint, end: bigint, disguised: boolean>"
    annotated = with_computed_columns(
        docs, f"spans array<{span_ddl}>, redacted string", detect_and_mask
    )
    return with_columns(annotated, redacted="coalesce(redacted, text)")


def redact(docs: DataFrame, length_column: str = "n_chars") -> DataFrame:
    """Mask the PII in ``text``, preserving all rows and columns of ``docs``.

    If ``length_column`` exists, it is recomputed for rows whose text changes.
    """
    annotated = find_personal_data(docs.selectExpr("text", "struct(*) AS doc"))
    masked_doc = annotated["doc"].withField("text", annotated["redacted"])
    if length_column in docs.columns:
        length = F.length("redacted").cast(docs.schema[length_column].dataType)
        masked_doc = masked_doc.withField(length_column, length)
    output_doc = F.when(F.size("spans") > 0, masked_doc).otherwise(annotated["doc"])
    return annotated.select(output_doc.alias("doc")).select("doc.*")


def find_spans(text: str) -> list[Span]:
    """Return the PII spans in a single text."""
    deobfuscated = deobfuscate(text)
    spans = []
    for kind, detect in DETECTORS.items():
        plain_ranges = list(detect(text))
        kind_spans = [Span(kind, start, end, False) for start, end in plain_ranges]
        for span in detect(deobfuscated.text) if deobfuscated.source else ():
            obfuscated = Span(kind, *deobfuscated.source_span(*span), True)
            plain_index = bisect_right(
                plain_ranges, obfuscated.start, key=itemgetter(1)
            )
            if plain_index == len(plain_ranges) or not _plain_span_takes_precedence(
                kind_spans[plain_index], obfuscated
            ):
                kind_spans.append(obfuscated)
        spans += sorted(kind_spans)
    return spans


def mask(text: str, spans: list[Span]) -> str:
    """Replace each span in ``text`` with a placeholder, merging overlapping spans."""
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += text[cursor : span.start], f"[{span.kind.upper()}]"
        cursor = max(cursor, span.end)
    return "".join(parts) + text[cursor:]


def _find_spans_by_row(
    texts: pa.Array, prefilter_pattern: str
) -> dict[int, list[Span]]:
    """Return the PII spans keyed by row index.

    Identifiers and obfuscations never span lines, so only lines matching the prefilter are scanned.
    """
    lines_by_text = pc.split_pattern(texts, "\n")
    lines = lines_by_text.flatten()
    row_indices = pc.list_parent_indices(lines_by_text)
    line_offsets = run_offsets(pc.utf8_length(lines).to_numpy() + 1)
    text_offsets = line_offsets[lines_by_text.offsets.to_numpy()]
    spans_by_row = defaultdict(list)
    for line_index in pc.indices_nonzero(
        pc.match_substring_regex(lines, prefilter_pattern)
    ).to_pylist():
        row = row_indices[line_index].as_py()
        offset = int(line_offsets[line_index] - text_offsets[row])
        for span in find_spans(lines[line_index].as_py()):
            spans_by_row[row].append(
                span._replace(start=span.start + offset, end=span.end + offset)
            )
    kinds = list(DETECTORS)
    return {
        row: sorted(spans, key=lambda s: kinds.index(s.kind))
        for row, spans in spans_by_row.items()
    }


def _plain_span_takes_precedence(plain: Span, obfuscated: Span) -> bool:
    """Return whether the obfuscated span should be dropped in favour of the plain span.

    A number that is already valid must not be extended by an adjacent word like "one" or "un".
    """
    if plain.start <= obfuscated.start and obfuscated.end <= plain.end:
        return True
    return (
        plain.kind != "email"
        and obfuscated.start <= plain.start
        and plain.end <= obfuscated.end
    )


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Yield email address ranges.

    Scans the local part backwards from each ``@`` to avoid retrying a long word at every letter.
    """
    min_start = 0
    for domain in _MAIL_DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_MAILBOX_CHARACTERS)
        )
        if start < domain.start():
            yield start, domain.end()
            min_start = domain.end()
        else:
            min_start = domain.start()


def _find_ip_addresses(text: str) -> Iterator[tuple[int, int]]:
    for match in _IP_ADDRESS.finditer(text):
        octets = [octet.lstrip("0") for octet in match[0].split(".")]
        if all((len(octet), octet) <= (3, "255") for octet in octets):
            yield match.span()


def _find_card_numbers(text: str) -> Iterator[tuple[int, int]]:
    for match in _CARD.finditer(text):
        digits = _extract_digits(match[0])
        if 13 <= len(digits) <= 19 and _passes_luhn(digits):
            yield match.span()


def _find_phone_numbers(text: str) -> Iterator[tuple[int, int]]:
    return (
        match.span()
        for match in _PHONE.finditer(text)
        if 9 <= len(_extract_digits(match[0])) <= 15
    )


def _extract_digits(number: str) -> list[int]:
    return [int(character) for character in number if character.isdigit()]


def _passes_luhn(digits: list[int]) -> bool:
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return (sum(digits[::-2]) + sum(doubled)) % 10 == 0


DETECTORS: dict[str, Callable[[str], Iterator[tuple[int, int]]]] = {
    "email": _find_emails,
    "ip": _find_ip_addresses,
    "card": _find_card_numbers,
    "phone": _find_phone_numbers,
}
