from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given
from hypothesis import strategies as st

from veilspan.llm.arrays import mix_bits
from veilspan.llm.packing import pack_sorted, unpack_sorted
from veilspan.llm.tallies import (
    REQUEST_SCHEMA,
    ShardTopology,
    Tally,
    concat_response_counts,
)
from veilspan.llm.tasks import OutputSchema


def random_tallies(n_blocks):
    """Yield unseen, retained and deleted blocks in turn, each with the min and max uint64 hash."""
    rng = np.random.default_rng(n_blocks)
    shared_hashes = np.array([0, 2**64 - 1], np.uint64)
    for block_index in range(n_blocks):
        ngrams = np.union1d(
            mix_bits(rng.integers(1, 2000, block_index * 7 % 300)), shared_hashes
        )
        counts = {block_index % 3: rng.integers(1, 2**33, len(ngrams))}
        yield block_index << 32, Tally(ngrams, counts.get(1), counts.get(2))


def build_count_requests(spark, shards, tallies):
    output_schema = OutputSchema(spark, REQUEST_SCHEMA)
    tables = [
        output_schema.table(shards.ask(block_id, tally)) for block_id, tally in tallies
    ]
    return spark.createDataFrame(pa.concat_tables(tables).combine_chunks())


@pytest.mark.parametrize(
    "shards",
    [
        ShardTopology(1, 1),
        ShardTopology(5, 1),
        ShardTopology(3, 2),
        ShardTopology(2, 3),
    ],
)
def test_each_block_receives_global_counts_for_its_ngrams(spark, shards):
    tallies = list(random_tallies(30))
    retained = Counter()
    deleted = Counter()
    for _, tally in tallies:
        for totals, counts in ((retained, tally.retained), (deleted, tally.deleted)):
            if counts is not None:
                totals.update(dict(zip(tally.ngrams.tolist(), counts.tolist())))
    response_dfs = shards.answers(build_count_requests(spark, shards, tallies))
    responses = pa.concat_tables(df.toArrow() for df in response_dfs)

    assert pc.sum(responses["n_seen"]).as_py() == len(retained + deleted)
    for block_id, tally in tallies:
        block_responses, ngrams = (
            responses.filter(pc.field("sender") == block_id),
            tally.ngrams.tolist(),
        )
        assert concat_response_counts(block_responses, "counts").tolist() == [
            retained[g] + deleted[g] for g in ngrams
        ]
        if tally.deleted is None:
            assert block_responses["retained_counts"].null_count == len(block_responses)
        else:
            assert concat_response_counts(
                block_responses, "retained_counts"
            ).tolist() == [retained[g] for g in ngrams]


def test_fan_in_and_fan_out_stay_bounded_when_all_blocks_share_an_ngram(spark):
    shards = ShardTopology.at_least(144, max_fan_out=16)
    block_requests = build_count_requests(spark, shards, random_tallies(144))
    merged_requests = shards.merge(block_requests, level=1).filter("ngrams IS NOT NULL")
    for requests in (block_requests, merged_requests):
        rows = requests.select("shard", "sender").collect()
        assert max(Counter(row.sender for row in rows).values()) <= shards.fan_out
        assert max(Counter(row.shard for row in rows).values()) <= 2 * shards.fan_out


@pytest.mark.parametrize(
    ("n_shards", "fan_out", "n_levels"),
    [(1, 1, 1), (512, 512, 1), (513, 23, 2), (512**2, 512, 2), (16_000_000, 252, 3)],
)
def test_levels_grow_logarithmically_with_shard_count(n_shards, fan_out, n_levels):
    assert ShardTopology.at_least(n_shards) == ShardTopology(fan_out, n_levels)


def test_rejects_max_fan_out_of_one():
    with pytest.raises(ValueError, match="max_fan_out"):
        ShardTopology.at_least(8, max_fan_out=1)


@given(st.lists(st.integers(0, 2**64 - 1), min_size=1).map(sorted))
def test_pack_sorted_round_trip(values):
    assert unpack_sorted(pack_sorted(np.array(values, np.uint64))).tolist() == values
