"""All texts in these tests are synthetic."""

import os
import subprocess

import pyarrow as pa
import pytest

from veilspan.llm.tasks import map_partitions, with_computed_columns

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
N_TEXTS = 3000
MIB = 2**20


@pytest.fixture
def session(spark):
    """Return a fresh Spark session whose config has not been modified by any operator."""
    return spark.newSession()


@pytest.fixture
def docs(session):
    """Return a single-partition DataFrame with 24 MB of text."""
    return session.range(N_TEXTS, numPartitions=1).selectExpr(
        "repeat('made up ', 1000) AS text"
    )


def batch_sizes(docs):
    def measure_batches(batches):
        return (
            {"n_rows": [len(batch)], "n_bytes": [batch.nbytes]} for batch in batches
        )

    return map_partitions(
        docs, "n_rows bigint, n_bytes bigint", measure_batches
    ).collect()


def test_partition_is_split_into_small_arrow_batches(docs):
    sizes = batch_sizes(docs)
    assert sum(size.n_rows for size in sizes) == N_TEXTS
    assert max(size.n_bytes for size in sizes) < 3 * MIB


def test_slice_buffer_size_is_bounded(docs):
    def measure_buffer_size(texts):
        return {"held": pa.repeat(texts.get_total_buffer_size(), len(texts))}

    buffer_sizes = [
        row.held
        for row in with_computed_columns(docs, "held bigint", measure_buffer_size)
        .drop("text")
        .collect()
    ]
    assert len(buffer_sizes) == N_TEXTS
    assert max(buffer_sizes) < 3 * MIB


def test_text_exceeding_batch_limit_is_not_truncated(session):
    def measure_lengths(texts):
        return {"size": [len(text) for text in texts.to_pylist()]}

    docs = session.range(3, numPartitions=1).selectExpr(
        f"repeat('a', id % 2 * {5 * MIB}) AS text"
    )
    lengths_df = with_computed_columns(docs, "size bigint", measure_lengths).drop(
        "text"
    )
    assert [row["size"] for row in lengths_df.collect()] == [0, 5 * MIB, 0]


def test_explicit_session_batch_limit_is_preserved(session, docs):
    session.conf.set(BATCH_SETTING, "32m")
    assert [size.n_rows for size in batch_sizes(docs)] == [N_TEXTS]
    assert session.conf.get(BATCH_SETTING) == "32m"


def test_worker_releases_freed_memory_after_task(session):
    def get_rss_bytes(pid):
        return 1024 * int(subprocess.check_output(["ps", "-o", "rss=", "-p", str(pid)]))

    def allocate_arrays(batches):
        list(batches)
        arrays = [pa.repeat(1, MIB // 8) for _ in range(200)]
        yield {
            "pid": [os.getpid()],
            "busy": [get_rss_bytes(os.getpid())],
            "n": [len(arrays)],
        }

    df = session.range(1, numPartitions=1)
    (task_stats,) = map_partitions(
        df, "pid bigint, busy bigint, n bigint", allocate_arrays
    ).collect()
    assert task_stats.busy - get_rss_bytes(task_stats.pid) > 0.75 * task_stats.n * MIB
