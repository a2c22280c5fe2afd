"""Detect benchmark contamination in documents with approximate string matching.

An item of m words may differ from a passage by k = floor(error_rate * m) word insertions, deletions
or substitutions. If the item is split into k + 1 pieces, at least one is unchanged (the pigeonhole
principle), so an exact search for the pieces misses no match. The window around each candidate is
verified with the bit-parallel edit distance of Myers (1999), unless fewer than m - k of its words
occur in the item. This count filter prunes most candidates caused by a phrase that many items
share, such as their instructions. Documents are never shuffled.

Items with a few long words, or in a script without spaces, use the same steps at character level.
"""

from __future__ import annotations

import logging
import math
import sys
import unicodedata
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import cache
from itertools import chain
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from veilspan.llm.arrays import (
    STRIDE,
    HashIndex,
    batch_by_size,
    combine_hashes,
    mix_bits,
    run_offsets,
    run_ids,
    run_positions,
    run_sums,
)
from veilspan.llm.tasks import SANITIZED_TEXT_SQL, with_computed_columns
from veilspan.llm.words import PUNCTUATION_TABLE, Words
from veilspan.operators.frames import with_columns

log = logging.getLogger(__name__)

LEAK_TYPE = (
    "struct<item_id: bigint, distance: int, first_word: bigint, end_word: bigint>"
)

# Number of candidates, or words in candidate windows, processed per batch.
_BATCH_SIZE = 2**16

# Non-ASCII spaces, quotation marks, dashes and other punctuation.
_WIDE_PUNCTUATION = (
    "[\u0085\u00a0\u00a1\u00ab\u00bb\u00bf\u2000-\u206f\u3000-\u3002\ufeff\uff0c]"
)

# Scripts with one syllable per character, and scripts without spaces between words.
_SYLLABIC = r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Hangul}]"
_UNSPACED = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}\p{Tibetan}]"
)


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    error_rate: float = 0.2,
    min_words: int = 5,
    block_bytes: int = 16 * 2**20,
    min_characters: int = 20,
) -> DataFrame:
    """Add a ``leaks`` column with the best match for each of the ``items`` (``item_id``, ``text``)
    found in a text: ``item_id``, ``distance`` and the word span [``first_word``, ``end_word``).

    Case, punctuation and spacing are ignored. Ties in distance go to the passage that ends first,
    then to the shortest. Items are deduplicated. A null or empty text has no leaks, and long texts
    are not truncated. Each row of ``docs`` produces one output row, including duplicates and rows
    without an id, so empty input gives empty output. An existing ``leaks`` column is replaced.

    Items with at least ``min_words`` words are matched at word level. Items with fewer, or in a
    script without spaces, are matched at character level if they have at least ``min_characters``,
    with Chinese, Japanese and Korean characters counting double. For these matches ``distance`` is
    in characters, and the span covers the overlapped words. Items that are null or too short for
    either search are not evidence of a leak and are skipped; a warning reports their count.

    The items' total size is computed, and they are broadcast in blocks of about ``block_bytes``.
    """
    if not 0 <= error_rate < 1:
        raise ValueError("error_rate must be at least 0 and below 1")
    items = items.selectExpr(
        "bigint(item_id) AS item_id", f"{SANITIZED_TEXT_SQL} AS text"
    ).distinct()
    n_bytes = items.selectExpr("coalesce(sum(octet_length(text) + 8), 0)").first()[0]
    n_blocks = max(1, math.ceil(n_bytes / block_bytes))
    temp_column = f"leaks_{uuid4().hex}"
    result_df = with_columns(docs, leaks=f"CAST(array() AS array<{LEAK_TYPE}>)")
    n_items = n_skipped = 0
    for block_id in range(n_blocks):
        block = items.filter(
            f"pmod(xxhash64(item_id, text), {n_blocks}) = {block_id}"
        ).toArrow()
        index = ItemIndex(block, error_rate, min_words, min_characters)
        n_items = n_items + len(block)
        n_skipped = n_skipped + index.n_skipped
        result_df = _search(result_df, index, temp_column)
        result_df = with_columns(
            result_df, leaks=f"sort_array(leaks || {temp_column})"
        ).drop(temp_column)
    if n_skipped:
        log.warning(
            "%d of %d benchmark items are too short to be searched", n_skipped, n_items
        )
    return result_df


def drop_contaminated(docs: DataFrame, items: DataFrame, **options: float) -> DataFrame:
    """Return the rows of ``docs``, unchanged, for which ``find_leaks`` reports no leaks."""
    scanned_df = find_leaks(
        docs.selectExpr("text", "struct(*) AS doc"), items, **options
    )
    return scanned_df.filter("size(leaks) = 0").select("doc.*")


class ItemIndex:
    """Word and character indexes for a block of items; ``n_skipped`` counts items in neither."""

    def __init__(
        self, items: pa.Table, error_rate: float, min_words: int, min_characters: int
    ) -> None:
        texts = items["text"].combine_chunks()
        words = _tokenize_words(texts)
        too_few_words = words.counts < max(min_words, 1)
        is_unspaced = pc.match_substring_regex(texts, _UNSPACED).to_numpy(
            zero_copy_only=False
        )
        lengths = (
            _tokenize_characters(words).counts
            + pc.count_substring_regex(texts, _SYLLABIC).to_numpy()
        )
        use_characters = (too_few_words | is_unspaced) & (
            lengths >= max(min_characters, 1)
        )
        self.n_skipped = int(np.sum(too_few_words & ~use_characters))

        # Ids may be null or duplicated, so both indexes identify an item by its row number.
        self._ids = items["item_id"].to_pylist()
        numbered_items = pa.table({"item_id": np.arange(len(texts)), "text": texts})
        self._indexes = [PieceIndex(numbered_items, error_rate, min_words)]
        if use_characters.any():
            self._indexes.append(
                CharacterIndex(numbered_items.filter(use_characters), error_rate, 1)
            )

    def search(self, texts: pa.Array) -> list[list[tuple]]:
        """Return the leaks in each text, keeping the best match per item."""
        leaks = []
        for index_matches in zip(*(index.search(texts) for index in self._indexes)):
            best_matches = {}
            for row, *match in sorted(
                chain(*index_matches), key=lambda m: (m[1], m[3], -m[2])
            ):
                best_matches.setdefault(row, (self._ids[row], *match))
            leaks.append(list(best_matches.values()))
        return leaks


class PieceIndex:
    """An index of the pieces of a block of items, grouped by piece length in words."""

    # N-gram lengths used by the count filter.
    _COUNTED_RUNS = (1,)

    def __init__(self, items: pa.Table, error_rate: float, min_words: int) -> None:
        words = self._symbols(_tokenize_words(items["text"].combine_chunks()))
        self._ids = items["item_id"].to_pylist()
        self._hashes = words.hashes
        self._offsets = words.offsets
        self._sizes = words.counts
        self._budgets = np.floor(self._sizes * error_rate + 1e-9).astype(np.int64)
        self._item_runs = {
            length: HashIndex(
                combine_hashes(run_ids(self._sizes)[: len(ngrams)], ngrams)
            )
            for length, ngrams in _ngram_hashes(self._hashes, self._COUNTED_RUNS)
        }

        n_pieces = np.where(self._sizes >= max(min_words, 1), self._budgets + 1, 0)
        item_idx = run_ids(n_pieces)
        piece_idx = run_positions(n_pieces)
        start, end = (
            (piece_idx + k) * self._sizes[item_idx] // n_pieces[item_idx]
            for k in (0, 1)
        )
        self._pieces = {}
        for length, ngrams in _ngram_hashes(words.hashes, set((end - start).tolist())):
            mask = end - start == length
            index = HashIndex(ngrams[self._offsets[item_idx[mask]] + start[mask]])
            self._pieces[length] = index, item_idx[mask], start[mask]

    def search(self, texts: pa.Array) -> list[list[tuple]]:
        """Return the leaks in each text."""
        words = _tokenize_words(texts)
        symbols = self._symbols(words)
        leaks = [[] for _ in range(len(texts))]
        for (text_idx, item_idx), anchors in self._hits(symbols).items():
            pattern = self._hashes[
                self._offsets[item_idx] : self._offsets[item_idx + 1]
            ].tolist()
            text_slice = slice(symbols.offsets[text_idx], symbols.offsets[text_idx + 1])
            if match := _closest(
                pattern,
                symbols.hashes[text_slice],
                anchors,
                int(self._budgets[item_idx]),
            ):
                distance, first, end = match
                byte_offsets = symbols.starts[text_slice][[first, end - 1]]
                word_bounds = (
                    np.searchsorted(words.starts, byte_offsets, "right")
                    - words.offsets[text_idx]
                )
                leaks[text_idx].append(
                    (self._ids[item_idx], distance, *(word_bounds - [1, 0]).tolist())
                )
        return leaks

    def _symbols(self, words: Words) -> Words:
        """Return the tokens over which edit distance is computed."""
        return words

    def _hits(self, words: Words) -> dict[tuple[int, int], set[int]]:
        """Map each (text, item) to the item starts implied by piece matches, assuming no edits."""
        hits = defaultdict(set)
        for length, ngrams in _ngram_hashes(words.hashes, self._pieces.keys()):
            index, item_indices, starts = self._pieces[length]
            for positions, piece_indices in index.find_in_batches(ngrams, _BATCH_SIZE):
                text_indices = words.text_of(positions)
                anchors = (
                    positions - words.offsets[text_indices] - starts[piece_indices]
                )
                candidates = np.unique(
                    np.column_stack(
                        [text_indices, item_indices[piece_indices], anchors]
                    ),
                    axis=0,
                )
                for text_idx, item_idx, anchor in candidates[
                    self._plausible(words, *candidates.T)
                ].tolist():
                    hits[text_idx, item_idx].add(anchor)
        return hits

    def _plausible(
        self,
        words: Words,
        text_indices: np.ndarray,
        item_indices: np.ndarray,
        anchors: np.ndarray,
    ) -> np.ndarray:
        """Return a mask of the candidates whose window shares enough n-grams with the item.

        Each edit changes at most n of an item's n-grams, so a match must contain all the others.
        """
        sizes = self._sizes[item_indices]
        budgets = self._budgets[item_indices]
        starts = np.maximum(anchors - budgets, 0)
        widths = (
            np.minimum(anchors + sizes + budgets, words.counts[text_indices]) - starts
        )
        starts = starts + words.offsets[text_indices]
        mask = np.ones(len(item_indices), bool)
        for batch in batch_by_size(widths, _BATCH_SIZE):
            hit_idx = np.repeat(batch, widths[batch])
            offsets = run_offsets(widths[batch])
            window_hashes = words.hashes[starts[hit_idx] + run_positions(widths[batch])]
            for length, ngrams in _ngram_hashes(window_hashes, self._COUNTED_RUNS):
                shared = self._item_runs[length].may_hold(
                    combine_hashes(item_indices[hit_idx[: len(ngrams)]], ngrams)
                )
                n_shared = run_sums(
                    shared.astype(np.int64), np.minimum(offsets, len(ngrams))
                )
                mask[batch] &= (
                    n_shared >= sizes[batch] - length + 1 - length * budgets[batch]
                )
        return mask


class CharacterIndex(PieceIndex):
    """A ``PieceIndex`` that matches on characters instead of words."""

    # Unigrams are not selective: any passage shares most of its letters with any item.
    _COUNTED_RUNS = (2, 3, 4)

    def _symbols(self, words: Words) -> Words:
        return _tokenize_characters(words)


def edit_distances(pattern: Sequence, symbols: Iterable) -> Iterator[int]:
    """Yield the minimum edit distance from ``pattern`` to a substring ending at each symbol.

    Each column of the dynamic programming matrix is encoded as two bit masks, its positive and
    negative vertical deltas, and a single addition advances it to the next column.
    """
    symbol_masks = defaultdict(int)
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << position
    distance = len(pattern)
    last_bit = len(pattern) - 1
    vert_pos = all_ones = (1 << len(pattern)) - 1
    vert_neg = 0
    for symbol in symbols:
        match_mask = symbol_masks.get(symbol, 0)
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += (horiz_pos >> last_bit & 1) - (horiz_neg >> last_bit & 1)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & all_ones
        vert_neg = horiz_pos << 1 & diag_zero & all_ones
        yield distance


def _search(docs: DataFrame, index: ItemIndex, column: str) -> DataFrame:
    broadcast_index = docs.sparkSession.sparkContext.broadcast(index)
    schema = f"{column} array<{LEAK_TYPE}>"
    return with_computed_columns(
        docs, schema, lambda texts: {column: broadcast_index.value.search(texts)}
    )


def _closest(
    pattern: list[int], symbols: np.ndarray, anchors: set[int], budget: int
) -> tuple[int, int, int] | None:
    """Return (distance, start, end) of the best match near the anchors, or None if over budget."""
    windows = []
    for anchor in sorted(anchors):
        start, stop = max(anchor - budget, 0), anchor + len(pattern) + budget
        if windows and start <= windows[-1][1]:
            start = windows.pop()[0]
        windows.append((start, stop))
    distance, end = min(
        (distance, end)
        for start, stop in windows
        for end, distance in enumerate(
            edit_distances(pattern, symbols[start:stop].tolist()), start + 1
        )
    )
    if distance > budget:
        return None
    reversed_window = symbols[max(end - len(pattern) - budget, 0) : end][::-1].tolist()
    return (
        distance,
        end - 1 - list(edit_distances(pattern[::-1], reversed_window)).index(distance),
        end,
    )


def _tokenize_words(texts: pa.Array) -> Words:
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), _WIDE_PUNCTUATION, " "
    )
    return Words.of(normalized, PUNCTUATION_TABLE)


def _tokenize_characters(words: Words) -> Words:
    """Split the texts into single-character tokens, dropping spaces and punctuation."""
    normalized = words.data.translate(PUNCTUATION_TABLE)
    code_points = np.frombuffer(normalized.decode().encode("utf-32-le"), "<u4")
    byte_offsets = np.flatnonzero((np.frombuffer(normalized, np.uint8) & 0xC0) != 0x80)
    token_indices = np.flatnonzero(~_separator_mask()[code_points])
    starts = byte_offsets[token_indices]
    ends = byte_offsets[token_indices + 1]
    offsets = np.searchsorted(starts, words.origins)
    return Words(
        words.data,
        words.origins,
        offsets,
        starts,
        ends,
        mix_bits(code_points[token_indices]),
    )


@cache
def _separator_mask() -> np.ndarray:
    """Return a mask, indexed by code point, that is true for spaces and punctuation."""
    code_points = range(sys.maxunicode + 1)
    return np.fromiter(
        (unicodedata.category(chr(cp))[0] in "PZ" for cp in code_points), bool
    )


def _ngram_hashes(
    hashes: np.ndarray, lengths: Iterable[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each length n with the hashes of the n-grams starting at every position."""
    ngrams, current_length = hashes, 1
    for length in sorted(lengths):
        for offset in range(current_length, length):
            ngrams = ngrams[:-1] * STRIDE + hashes[offset:]
        current_length = length
        yield length, ngrams
