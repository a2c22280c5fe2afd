"""Byte-level BPE encoding and decoding using a table of merge ranks.

Long texts are split into overlapping chunks, which are distributed across the cluster,
pre-tokenized independently, and reassembled where their pre-token boundaries align. Short texts
are processed as a single chunk and are never shuffled. BPE merges run once per distinct pre-token
in a batch. Token ids are stored in the format training jobs read: little-endian unsigned 32-bit
integers, packed into one binary value per text.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import batched, chain, groupby, repeat
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from veilspan.llm.arrays import run_offsets
from veilspan.llm.pretokens import (
    CONTEXT_BYTES,
    Chunk,
    PretokenizedBatch,
    chunk_ranges,
    merge_chunks,
)
from veilspan.llm.tasks import (
    SLICE_BYTES,
    SANITIZED_TEXT_SQL,
    Columns,
    as_columns,
    map_partitions,
    map_slices,
    iter_rows,
    batch_by_size,
    iter_slices,
    with_computed_columns,
)
from veilspan.operators.frames import aggregate
from veilspan.sources.files import Folder

ID_TYPE = np.dtype("<u4")

# Larger batches have a higher share of duplicate pre-tokens, which are only merged once.
_MERGE_BYTES = 4 * 2**20


class Vocabulary:
    """A tokenizer's byte strings and their merge ranks, which also serve as token ids."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each single byte"
            )
        self.ranks = ranks

    def __reduce__(self) -> tuple:
        return Vocabulary, (self.ranks,)

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> Vocabulary:
        """Load a ``.tiktoken`` file, which has one base64-encoded token and its rank per line."""
        lines = map(bytes.split, Folder(spark, path).read_bytes().splitlines())
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}
        )

    def encode(self, batches: Sequence[PretokenizedBatch]) -> pa.Array:
        """Return the packed token ids of each pre-tokenized text."""
        pieces = pa.chunked_array(
            [_to_binary_array(batch.data, batch.piece_offsets) for batch in batches],
            pa.large_binary(),
        )
        dict_encoded = pieces.combine_chunks().dictionary_encode()
        distinct_pieces = dict_encoded.dictionary.cast(pa.large_string()).to_pylist()
        encoded_pieces = pa.array(
            map(self._merge, distinct_pieces),
            pa.large_binary(),
            size=len(distinct_pieces),
        )
        n_pieces = [
            np.diff(np.searchsorted(batch.piece_offsets, batch.text_offsets))
            for batch in batches
        ]
        return _concatenate(
            encoded_pieces.take(dict_encoded.indices),
            run_offsets(np.concatenate(n_pieces)),
        )

    def decode(self, token_ids: pa.Array) -> pa.Array:
        """Decode each packed sequence of token ids to bytes."""
        values = token_ids.to_pylist()
        sizes = np.array([len(value) for value in values], np.int64)
        if (sizes % ID_TYPE.itemsize).any():
            raise ValueError("token ids must be whole 32-bit integers")
        ids = np.frombuffer(b"".join(values), ID_TYPE)
        tokens = self._tokens.take(np.minimum(ids, len(self._tokens) - 1))
        if tokens.null_count:
            raise ValueError("a token id is not in the vocabulary")
        return _concatenate(tokens, run_offsets(sizes // ID_TYPE.itemsize))

    def _merge(self, piece: str) -> bytes:
        return np.array(self._merger.encode_ordinary(piece), ID_TYPE).tobytes()

    @cached_property
    def _merger(self) -> tiktoken.Encoding:
        """An encoding that merges by rank without splitting, since each input is one pre-token."""
        return tiktoken.Encoding(
            "pieces", pat_str="(?s).+", mergeable_ranks=self.ranks, special_tokens={}
        )

    @cached_property
    def _tokens(self) -> pa.Array:
        """Tokens indexed by id. Unused ids and the trailing out-of-range sentinel are null."""
        tokens_by_id = {rank: token for token, rank in self.ranks.items()}
        return pa.array(
            [tokens_by_id.get(rank) for rank in range(max(tokens_by_id) + 2)],
            pa.large_binary(),
        )


def encode_texts(
    docs: DataFrame,
    vocabulary: Vocabulary,
    round_trip: bool = False,
    chunk_bytes: int = 2**14,
    overlap_bytes: int = 256,
) -> DataFrame:
    """Tokenize each row into ``doc_id``, ``n_tokens`` and ``token_ids``, without special tokens.

    Token ids don't depend on the chunk sizes. Null or empty text produces no tokens, and invalid
    UTF-8 is replaced with U+FFFD. Each input row produces one output row, including duplicates and
    rows with a null id. Other columns are ignored, and empty input returns an empty DataFrame.

    ``round_trip`` adds the same ``decoded`` column as ``decode_tokens``, without starting a second
    Python worker per task.
    """
    if not 3 * CONTEXT_BYTES <= overlap_bytes <= chunk_bytes:
        raise ValueError(
            f"the overlap must be between {3 * CONTEXT_BYTES} bytes and a chunk"
        )
    encoder = _Encoder(docs.sparkSession.sparkContext.broadcast(vocabulary), round_trip)
    texts_df = docs.selectExpr("bigint(doc_id) AS doc_id", "text")
    is_long = f"coalesce(octet_length(text), 0) > {chunk_bytes + overlap_bytes}"
    short_df, long_df = (
        texts_df.filter(condition).selectExpr(
            "doc_id", f"binary({SANITIZED_TEXT_SQL}) AS text"
        )
        for condition in (f"NOT {is_long}", is_long)
    )
    chunks_df = _pretokenize(_split_into_chunks(long_df, chunk_bytes, overlap_bytes))
    return _encode_whole(short_df, encoder).unionByName(
        _encode_stitched(chunks_df, encoder)
    )


def decode_tokens(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add a ``decoded`` column with the concatenated bytes of the tokens in ``token_ids``.

    The column is binary because a token sequence may end partway through a character. Null
    ``token_ids`` are treated as empty; an out-of-vocabulary id fails the job.
    """
    broadcast_vocabulary = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    def decode(token_ids: pa.Array) -> Columns:
        return {"decoded": broadcast_vocabulary.value.decode(token_ids)}

    return with_computed_columns(
        encoded, "decoded binary", decode, "coalesce(token_ids, X'')"
    )


@dataclass(frozen=True)
class _Encoder:
    """Encodes pre-tokenized texts into output rows."""

    vocabulary: Broadcast
    round_trip: bool

    @property
    def ddl(self) -> str:
        base_ddl = "doc_id bigint, n_tokens bigint, token_ids binary"
        return f"{base_ddl}, decoded binary" if self.round_trip else base_ddl

    def rows(self, doc_ids: Sequence, batches: Sequence[PretokenizedBatch]) -> Columns:
        token_ids = self.vocabulary.value.encode(batches)
        return {
            "doc_id": doc_ids,
            "n_tokens": pc.binary_length(token_ids).to_numpy() // ID_TYPE.itemsize,
            "token_ids": token_ids,
            "decoded": (
                self.vocabulary.value.decode(token_ids) if self.round_trip else None
            ),
        }


def _encode_whole(texts: DataFrame, encoder: _Encoder) -> DataFrame:
    def pretokenize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[list, PretokenizedBatch]]:
        for batch in batches:
            for row_slice in iter_slices(batch["text"]):
                yield batch["doc_id"][row_slice].to_pylist(), PretokenizedBatch.of(
                    batch["text"][row_slice]
                )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for merge_batch in batched(
            pretokenize_batches(batches), _MERGE_BYTES // SLICE_BYTES
        ):
            doc_ids, pretokenized = zip(*merge_batch, strict=True)
            yield encoder.rows(list(chain(*doc_ids)), pretokenized)

    return map_partitions(texts, encoder.ddl, encode_partition)


def _split_into_chunks(
    texts: DataFrame, chunk_bytes: int, overlap_bytes: int
) -> DataFrame:
    """Split texts into deduplicated chunks, distributed evenly across partitions.

    ``copies`` is the number of times the chunk's source row appears in the input.
    """

    def split_batch(batch: pa.RecordBatch) -> Columns:
        return as_columns(
            [
                {**row, "start": start, "text": row["text"][start:stop]}
                for row in batch.to_pylist()
                for start, stop in chunk_ranges(row["text"], chunk_bytes, overlap_bytes)
            ]
        )

    hashed_df = texts.selectExpr("*", "sha2(text, 256) AS digest")
    chunks_df = map_slices(
        hashed_df,
        "doc_id bigint, digest string, start bigint, text binary",
        split_batch,
    )
    return aggregate(chunks_df, chunks_df.columns, copies="count(*)")


def _pretokenize(chunks: DataFrame) -> DataFrame:
    """Add ``cuts``, a bitmap of the byte offsets at which the chunk's pre-tokens start."""

    def pretokenize(texts: pa.Array) -> Columns:
        pretokenized = PretokenizedBatch.of(texts)
        is_piece_start = np.zeros(len(pretokenized.data), bool)
        is_piece_start[pretokenized.piece_offsets[:-1]] = True
        bitmaps = map(
            np.packbits, np.split(is_piece_start, pretokenized.text_offsets[1:-1])
        )
        return {"cuts": [bitmap.tobytes() for bitmap in bitmaps]}

    return with_computed_columns(chunks, "cuts binary", pretokenize, "text")


def _encode_stitched(chunks: DataFrame, encoder: _Encoder) -> DataFrame:
    def reassemble_texts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, PretokenizedBatch]]:
        rows = iter_rows(batches, "text")
        for (doc_id, _, copies), chunk_rows in groupby(
            rows, itemgetter("doc_id", "digest", "copies")
        ):
            yield from repeat(
                (doc_id, merge_chunks([_row_to_chunk(row) for row in chunk_rows])),
                copies,
            )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for merge_batch in batch_by_size(
            reassemble_texts(batches), lambda doc: len(doc[1].data), _MERGE_BYTES
        ):
            yield encoder.rows(*zip(*merge_batch, strict=True))

    partitioned_df = chunks.repartition("doc_id", "digest")
    partitioned_df = partitioned_df.sortWithinPartitions("doc_id", "digest", "start")
    return map_partitions(partitioned_df, encoder.ddl, encode_partition)


def _row_to_chunk(row: dict) -> Chunk:
    is_piece_start = np.unpackbits(np.frombuffer(row["cuts"], np.uint8)).view(bool)
    return Chunk(
        row["start"], row["text"], row["start"] + np.flatnonzero(is_piece_start)
    )


def _to_binary_array(data: bytes | pa.Buffer, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy Arrow binary array of ``data`` split at ``offsets``."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _concatenate(values: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Concatenate each run of binary values. Expects the contiguous output of a fresh ``take``."""
    _, offsets_buffer, data = values.buffers()
    return _to_binary_array(
        data, np.frombuffer(offsets_buffer, np.int64, len(values) + 1)[offsets]
    )
