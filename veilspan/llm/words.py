"""Vectorized word tokenization and hashing over UTF-8 bytes."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from veilspan.llm.arrays import (
    combine_hashes,
    mix_bits,
    run_offsets,
    run_positions,
    run_sums,
)

_SPACE = 0x20
_LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)


def _build_translation_table(separators: bytes) -> bytes:
    return bytes(_SPACE if byte in separators else byte for byte in range(256)).lower()


# Byte translation tables that lowercase A-Z and map word separators to spaces.
WHITESPACE_TABLE = _build_translation_table(b" \t\n\v\f\r")
PUNCTUATION_TABLE = _build_translation_table(
    bytes(byte for byte in range(128) if not chr(byte).isalnum())
)


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, stored in flat arrays.

    Text ``i`` contains words ``offsets[i]`` up to ``offsets[i + 1]`` and starts at byte
    ``origins[i]`` of ``data``. ``starts`` and ``ends`` are the words' byte offsets in ``data``,
    which holds the original, unnormalized text.
    """

    data: bytes
    origins: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, translation_table: bytes = WHITESPACE_TABLE) -> Words:
        """Tokenize ``texts``, which must not contain nulls."""
        encoded = texts.cast(pa.large_binary()).to_pylist()
        data = b" ".join([b"", *encoded, b" " * 8])
        normalized = np.frombuffer(data.translate(translation_table), np.uint8)
        in_word = normalized != _SPACE
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
        starts = boundaries[0::2] + 1
        ends = boundaries[1::2] + 1
        text_starts = (
            run_offsets(np.array([len(text) + 1 for text in encoded], np.int64)) + 1
        )
        hashes = _hash_words(normalized, starts, ends - starts)
        return cls(
            data,
            text_starts,
            np.searchsorted(starts, text_starts),
            starts,
            ends,
            hashes,
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each given word."""
        return np.searchsorted(self.offsets, word_indices, "right") - 1


def _hash_words(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash words by summing hashes of their 8-byte chunks and offsets, avoiding a per-word loop."""
    chunks = np.ndarray(len(data) - 7, "<u8", data, strides=1)
    sums = mix_bits(chunks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    long_words = np.flatnonzero(lengths > 8)
    n_tail_chunks = (lengths[long_words] - 1) // 8
    word_idx = np.repeat(long_words, n_tail_chunks)
    offsets = 8 * (run_positions(n_tail_chunks) + 1)
    tail_chunks = (
        chunks[starts[word_idx] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - offsets, 8)]
    )
    sums[long_words] += run_sums(
        combine_hashes(mix_bits(tail_chunks), offsets), run_offsets(n_tail_chunks)
    )
    return combine_hashes(sums, lengths)
