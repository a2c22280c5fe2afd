"""Deobfuscate identifiers while preserving the offset mapping to the source text.

A cascade of transducers rewrites homoglyphs, spelled-out digits, and words that stand for ``@``
and ``.``. Each transducer records its length-changing edits, so a span of the rewritten text can be
mapped back to the original.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_left, bisect_right
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache
from operator import attrgetter
from typing import NamedTuple

# Cyrillic and Greek letters, dashes and full stops, mapped to the ASCII characters they resemble.
_CONFUSABLES = {
    "асԁеһіјорԛѕԝху": "acdehijopqswxy",
    "АВСЕНІЈКМОРЅТХУ": "ABCEHIJKMOPSTXY",
    "αικνορυ": "aikvopu",
    "ΑΒΕΖΗΙΚΜΝΟΡΤΥΧ": "ABEZHIKMNOPTYX",
    "‐‑‒–—−": "------",
    "。｡": "..",
}
# The soft hyphen and zero-width characters.
_INVISIBLE = "\u00ad\u200b\u200c\u200d\u2060\ufeff"

# The digits 0 to 9 in English, German, French and Spanish.
_DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
_DIGITS = {
    name: str(n) for names in _DIGIT_NAMES for n, name in enumerate(names.split())
}
_DIGIT = f"(?:{'|'.join(_DIGITS)})"
_AT = "(?:at|arroba|arobase)"
_DOT = "(?:dot|punkt|punto)"
_MAIL_HOST = r"(?:gmail|googlemail|hotmail|outlook|yahoo|icloud|protonmail|gmx|aol)\."
_OPEN, _CLOSE = r"[\[({<] ?", r" ?[\])}>]"
_OBFUSCATED_DOT = rf"(?: ?{_OPEN}(?:{_DOT}|point|\.){_CLOSE} ?| {_DOT} |_{_DOT}_)"


class _Edit(NamedTuple):
    start: int
    end: int
    source_start: int
    source_end: int


@dataclass(frozen=True)
class RewrittenText:
    """A rewritten text, its source, and the edits that shifted offsets between the two."""

    text: str
    source: RewrittenText | None = None
    edits: tuple[_Edit, ...] = ()

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map [``start``, ``end``) to the smallest span of the original text that produced it."""
        if self.source is None:
            return start, end
        if idx := bisect_right(self.edits, start, key=attrgetter("start")):
            edit = self.edits[idx - 1]
            start = (
                edit.source_start
                if start < edit.end
                else edit.source_end + start - edit.end
            )
        if idx := bisect_left(self.edits, end, key=attrgetter("start")):
            edit = self.edits[idx - 1]
            end = edit.source_end + max(end - edit.end, 0)
        return self.source.source_span(start, end)


@dataclass(frozen=True)
class Transducer:
    """A regex substitution that tracks offset changes."""

    pattern: re.Pattern
    replace: Callable[[re.Match], str]

    def apply(self, source: RewrittenText) -> RewrittenText:
        """Return the rewritten text, or ``source`` itself if nothing matches."""
        parts, edits, cursor, shift = [], [], 0, 0
        for match in self.pattern.finditer(source.text):
            (start, end), replacement = match.span(), self.replace(match)
            parts += source.text[cursor:start], replacement
            if len(replacement) != end - start:
                edits.append(
                    _Edit(start + shift, start + shift + len(replacement), start, end)
                )
                shift += len(replacement) - (end - start)
            cursor = end
        if not parts:
            return source
        return RewrittenText(
            "".join(parts) + source.text[cursor:], source, tuple(edits)
        )


def deobfuscate(text: str) -> RewrittenText:
    """Run ``text`` through all transducers."""
    rewritten = RewrittenText(text)
    for transducer in _build_transducers():
        rewritten = transducer.apply(rewritten)
    return rewritten


@cache
def telltale_pattern() -> str:
    """Return an RE2 prefilter matching every text that could contain an ``@`` or two nearby digits
    after deobfuscation. It lets most prose skip the transducers."""
    word_patterns = [
        rf"{_DIGIT}\W+{_DIGIT}",
        rf"{_OPEN}{_AT}{_CLOSE}",
        rf"_{_AT}_",
        _OBFUSCATED_DOT,
        r" (?:point|dash) ",
        _MAIL_HOST,
    ]
    return f"[0-9@İı{_INVISIBLE}{_character_ranges(_homoglyphs())}]|(?i:{'|'.join(word_patterns)})"


@cache
def _build_transducers() -> tuple[Transducer, ...]:
    def make_substitution(pattern: str, replacement: str) -> Transducer:
        return Transducer(re.compile(pattern, re.IGNORECASE), lambda _: replacement)

    def replace_digit(match: re.Match) -> str:
        return _DIGITS.get(match[1].lower(), match[0])

    ascii_map = _homoglyphs()
    # A bare "at" is an ordinary word unless followed by an obfuscated domain or a mail host.
    bare_at = rf" {_AT} (?=(?:[a-z0-9-]{{1,63}}\.){{0,8}}[a-z0-9-]{{1,63}}{_OBFUSCATED_DOT}[a-z0-9])"
    return (
        make_substitution(f"[{_INVISIBLE}]+", ""),
        Transducer(
            re.compile(f"[{_character_ranges(ascii_map)}]+"),
            lambda m: m[0].translate(ascii_map),
        ),
        Transducer(
            re.compile(rf"\b({_DIGIT})\b(?:,? (?={_DIGIT}\b))?", re.IGNORECASE),
            replace_digit,
        ),
        make_substitution(r"\bplus ?(?=[0-9])", "+"),
        make_substitution(r"(?<=[0-9]) dash (?=[0-9])", "-"),
        make_substitution(
            rf" ?{_OPEN}(?:{_AT}|@){_CLOSE} ?|_{_AT}_| @ (?=[a-z])|{bare_at}"
            rf"| {_AT} (?={_MAIL_HOST})",
            "@",
        ),
        make_substitution(rf"{_OBFUSCATED_DOT}|(?<=[0-9]) point (?=[0-9])", "."),
    )


@cache
def _homoglyphs() -> dict[int, str]:
    """Map homoglyph code points (width, font, script and space variants) to an ASCII character."""
    ascii_map = {}
    for cp in range(0x80, 0x20000):
        digit = unicodedata.decimal(chr(cp), None)
        normalized = (
            unicodedata.normalize("NFKC", chr(cp)) if digit is None else str(digit)
        )
        if len(normalized) == 1 and normalized.isascii():
            ascii_map[cp] = normalized
    for confusables, ascii_chars in _CONFUSABLES.items():
        ascii_map.update(zip(map(ord, confusables), ascii_chars, strict=True))
    return ascii_map


def _character_ranges(code_points: dict[int, str]) -> str:
    range_starts = sorted(cp for cp in code_points if cp - 1 not in code_points)
    range_ends = sorted(cp for cp in code_points if cp + 1 not in code_points)
    return "".join(
        f"{chr(first)}-{chr(last)}"
        for first, last in zip(range_starts, range_ends, strict=True)
    )
