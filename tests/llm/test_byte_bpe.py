import random
import struct
import sys
from collections import Counter
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import DOCS_SCHEMA, collect_multiset
from veilspan.llm import queries
from veilspan.llm.byte_bpe import decode_tokens, encode_texts
from veilspan.llm.pretokens import (
    SPLIT_PATTERN,
    Chunk,
    PretokenizedBatch,
    chunk_ranges,
    merge_chunks,
)

FRAGMENTS = [
    *"'stredvml  \n\t1½!é東😀𝐀\0\x1c\x85\xa0",
    "'ll",
    "a" * 70,
    " " * 70,
    "'" * 9,
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=150).map("".join)


@pytest.fixture(scope="module")
def vocabulary(spark):
    return queries.read_vocabulary(spark)


@pytest.fixture(scope="module")
def library_ids(vocabulary):
    """Return a reference encoder that uses tiktoken's own pre-tokenization on the full text."""
    encoding = tiktoken.Encoding(
        "whole",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    return lambda text: np.array(encoding.encode_ordinary(text), "<u4").tobytes()


def decode_pieces(batch):
    return [
        batch.data[start:end].decode() for start, end in pairwise(batch.piece_offsets)
    ]


@given(st.lists(TEXTS, min_size=1, max_size=4))
@settings(deadline=None, database=None, max_examples=500)
def test_pretokenization_matches_split_pattern(texts):
    expected = [piece for text in texts for piece in regex.findall(SPLIT_PATTERN, text)]
    assert decode_pieces(PretokenizedBatch.of(pa.array(texts))) == expected


def test_merged_chunks_match_full_text_pretokenization():
    rng = random.Random(0)
    for _ in range(300):
        text = "".join(rng.choices(rng.sample(FRAGMENTS, 4), k=rng.randrange(200)))
        data, chunks = text.encode(), []
        for start, stop in chunk_ranges(data, rng.randrange(48, 100), 48):
            offsets = PretokenizedBatch.of(pa.array([data[start:stop]])).piece_offsets[
                :-1
            ]
            chunks.append(Chunk(start, data[start:stop], start + offsets))
        assert decode_pieces(merge_chunks(chunks)) == regex.findall(SPLIT_PATTERN, text)


def test_unicode_splitting_matches_tiktoken(vocabulary, library_ids):
    code_points = [
        n for n in range(sys.maxunicode + 1) if not 0xD800 <= n < 0xE000 and n < 0x34000
    ]
    texts = [
        "".join(f"{chr(n)}'s" for n in code_points[i : i + 64])
        for i in range(0, len(code_points), 64)
    ]
    encoded = vocabulary.encode([PretokenizedBatch.of(pa.array(texts))]).to_pylist()
    assert [
        hex(ord(t[0])) for t, ids in zip(texts, encoded) if ids != library_ids(t)
    ] == []


def test_report_matches_tiktoken_and_round_trips(spark, corpus_dir, texts, library_ids):
    expected = Counter(
        (
            doc_id,
            len(ids) // 4,
            sha256(ids).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )
        for doc_id, text in texts
        for ids in [library_ids(text)]
    )
    assert collect_multiset(queries.token_round_trip(spark, corpus_dir)) == expected


def test_token_ids_are_independent_of_chunking(frame, texts, vocabulary, library_ids):
    docs = [
        *texts[:60],
        texts[0],
        (0, texts[1][1]),
        (None, texts[2][1]),
        (7, "é" * 999),
    ]
    encoded_df = encode_texts(
        frame(docs, DOCS_SCHEMA), vocabulary, chunk_bytes=101, overlap_bytes=48
    )
    expected = Counter(
        (doc_id, library_ids(text), text.encode()) for doc_id, text in docs
    )
    decoded_df = decode_tokens(encoded_df, vocabulary)
    assert collect_multiset(decoded_df, "doc_id", "token_ids", "decoded") == expected


def test_token_ids_align_with_documents_across_batches(spark, vocabulary, library_ids):
    range_df = spark.range(1200, numPartitions=1)
    docs_df = range_df.selectExpr(
        "nullif(id, 0) AS doc_id", "repeat(' text ' || id, 600) AS text"
    )
    expected = Counter(
        (n or None, library_ids(f" text {n}" * 600)) for n in range(1200)
    )
    assert (
        collect_multiset(encode_texts(docs_df, vocabulary), "doc_id", "token_ids")
        == expected
    )


def test_decode_preserves_partial_characters_and_rejects_invalid_ids(vocabulary):
    lead_byte_id = struct.pack("<I", vocabulary.ranks[b"\xc3"])
    assert vocabulary.decode(pa.array([lead_byte_id, b""])).to_pylist() == [
        b"\xc3",
        b"",
    ]
    for invalid_id in (struct.pack("<I", 2**32 - 1), b"\0"):
        with pytest.raises(ValueError):
            vocabulary.decode(pa.array([invalid_id]))
