"""Split texts into pre-tokens, whose boundaries byte-pair merges never cross.

``mark_pretoken_starts`` is a vectorized equivalent of ``SPLIT_PATTERN``, based on the classes of
adjacent characters. ``merge_chunks`` combines the results for overlapping chunks of one text.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken

from veilspan.llm.arrays import changes, run_offsets

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Whether a pre-token starts at a character depends on at most four characters on either side.
CONTEXT_BYTES = 16

_SIGN, _LETTER, _NUMBER, _BLANK = range(4)
_SURROGATES = slice(0xD800, 0xE000)
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


class PretokenizedBatch(NamedTuple):
    """The concatenated bytes of several texts, with the start offset of each text and pre-token.

    Both offset arrays end with the total byte length.
    """

    data: bytes
    text_offsets: np.ndarray
    piece_offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> PretokenizedBatch:
        """Pre-tokenize texts, which must be non-null and valid UTF-8."""
        encoded = texts.cast(pa.large_binary()).to_pylist()
        data = b"".join(encoded)
        text_offsets = run_offsets(np.array([len(text) for text in encoded], np.int64))
        # UTF-8 continuation bytes are those below -64 when read as signed integers.
        char_offsets = np.flatnonzero(np.frombuffer(data + b"\0", np.int8) >= -64)
        code_points = np.frombuffer(
            (data.decode() + "\0\0\0").encode("utf-32-le"), "<u4"
        )
        is_start = mark_pretoken_starts(
            code_points, np.searchsorted(char_offsets, text_offsets)
        )
        return cls(
            data,
            text_offsets,
            char_offsets[np.flatnonzero(is_start[: len(char_offsets)])],
        )


class Chunk(NamedTuple):
    """A slice of a text starting at byte offset ``start``.

    ``cuts`` holds provisional pre-token boundaries, as offsets into the full text.
    """

    start: int
    data: bytes
    cuts: np.ndarray


def mark_pretoken_starts(
    code_points: np.ndarray, text_boundaries: np.ndarray
) -> np.ndarray:
    """Return a boolean mask of the code points that start a pre-token.

    ``text_boundaries`` holds the indices at which texts start or end.
    """
    char_classes = _get_code_point_classes().take(code_points)
    is_boundary = np.zeros(len(code_points), bool)
    is_boundary[text_boundaries] = True
    is_start = changes(char_classes)

    # The last whitespace character before non-whitespace is split from its run. If it is a space,
    # it becomes part of the next pre-token.
    is_whitespace = char_classes == _BLANK
    is_last_whitespace = is_whitespace[:-1] & ~is_whitespace[1:] & ~is_boundary[1:]
    is_start[:-1] |= is_last_whitespace
    is_start[1:] &= ~(is_last_whitespace & (code_points[:-1] == ord(" ")))
    is_start |= is_boundary

    apostrophes = np.flatnonzero(is_start & (code_points == ord("'")))
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[
                (code_points[matches + offset] == ord(letter))
                & ~is_boundary[matches + offset]
            ]
        is_start[matches + 1] = False
        is_start[matches + 1 + len(suffix)] = True
    return is_start


def chunk_ranges(
    data: bytes, chunk_bytes: int, overlap_bytes: int
) -> list[tuple[int, int]]:
    """Return overlapping byte ranges that cover a text, aligned to UTF-8 character boundaries."""

    def align_to_char(offset: int) -> int:
        while offset < len(data) and data[offset] & 0xC0 == 0x80:
            offset += 1
        return min(offset, len(data))

    starts = range(0, max(len(data) - overlap_bytes, 1), chunk_bytes)
    return [
        (align_to_char(start), align_to_char(start + chunk_bytes + overlap_bytes))
        for start in starts
    ]


def merge_chunks(chunks: Sequence[Chunk]) -> PretokenizedBatch:
    """Merge the ordered, overlapping chunks of one text into a single sequence of pre-tokens.

    Boundaries near the ends of a chunk are unreliable because context is missing. Adjacent chunks
    agree from their first shared boundary outside those margins, so they are spliced there. If they
    share none, one pre-token spans the entire overlap and they are spliced inside it.
    """
    parts, boundaries, cursor = [], [], 0
    for chunk, next_chunk in zip(chunks, [*chunks[1:], None], strict=True):
        splice_offset = end = chunk.start + len(chunk.data)
        if next_chunk:
            safe_start = next_chunk.start + CONTEXT_BYTES
            safe_end = end - CONTEXT_BYTES
            candidates = chunk.cuts[
                (chunk.cuts >= safe_start) & (chunk.cuts <= safe_end)
            ]
            splice_offset = int(
                candidates[np.isin(candidates, next_chunk.cuts)].min(initial=safe_end)
            )
        parts.append(chunk.data[cursor - chunk.start : splice_offset - chunk.start])
        boundaries.append(
            chunk.cuts[(chunk.cuts >= cursor) & (chunk.cuts < splice_offset)]
        )
        cursor = splice_offset
    return PretokenizedBatch(
        b"".join(parts), np.array([0, cursor]), np.concatenate([*boundaries, [cursor]])
    )


@cache
def _get_code_point_classes() -> np.ndarray:
    """Build a lookup table from code point to character class.

    Regex engines differ in Unicode version, so this uses tiktoken's own engine: given a pattern
    and no merges, it encodes only the matching characters.
    """
    code_points = np.delete(np.arange(sys.maxunicode + 1, dtype="<u4"), _SURROGATES)
    all_chars = code_points.tobytes().decode("utf-32-le")
    ranks = {bytes([byte]): byte for byte in range(256)}
    char_classes = np.full(sys.maxunicode + 1, _SIGN, np.uint8)
    for char_class, pattern in (
        (_LETTER, r"\p{L}"),
        (_NUMBER, r"\p{N}"),
        (_BLANK, r"\s"),
    ):
        encoding = tiktoken.Encoding(
            "sieve",
            pat_str=pattern + "{1,16}",
            mergeable_ranks=ranks,
            special_tokens={},
        )
        matched_chars = bytes(encoding.encode_ordinary(all_chars)).decode()
        char_classes[np.frombuffer(matched_chars.encode("utf-32-le"), "<u4")] = (
            char_class
        )
    return char_classes
