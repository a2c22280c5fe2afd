"""Intermediate tables materialized in the cluster's shared checkpoint directory.

A materialized table survives executor loss, truncates the lineage of iterative jobs and gives the
planner accurate size statistics. It may contain plaintext, so it must be on trusted storage.
"""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cache, wraps
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from veilspan.sources.files import ManagedFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scoped_folders: ContextVar[list[ManagedFolder] | None] = ContextVar(
    "saved", default=None
)


def get_scratch_root(spark: SparkSession) -> str:
    """Return the shared checkpoint directory. Only local mode falls back to a temp directory."""
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get(CHECKPOINT_SETTING, None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    return _get_local_scratch_root()


@cache
def _get_local_scratch_root() -> str:
    return f"file:{tempfile.mkdtemp(prefix='veilspan-')}"


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the scratch root."""
    return f"{get_scratch_root(spark).rstrip('/')}/veilspan-{label}-{uuid4().hex}"


def create_scratch_folder(spark: SparkSession) -> ManagedFolder:
    """Create an empty directory that is deleted when the scope ends or Spark exits."""
    folder = ManagedFolder(spark, new_scratch_path(spark, "scratch"))
    if (tracked_folders := _scoped_folders.get()) is not None:
        tracked_folders.append(folder)
    return folder


def save(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` and read them back. Valid until the scope ends or Spark exits."""
    return save_in(create_scratch_folder(rows.sparkSession), rows)


def save_concurrently(dfs: Sequence[DataFrame]) -> list[DataFrame]:
    """Materialize small DataFrames concurrently, as serial writes would underuse the cluster."""
    spark = dfs[0].sparkSession
    folders = [create_scratch_folder(spark) for _ in dfs]
    with ThreadPoolExecutor(len(dfs)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(save_in), *args)
            for args in zip(folders, dfs)
        ]
    return [future.result() for future in futures]


def save_in(folder: ManagedFolder, rows: DataFrame) -> DataFrame:
    """Like ``save``, but into a ``create_scratch_folder`` directory the caller can delete early."""
    rows.write.mode("append").parquet(folder.path)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.path)


def save_with_metrics(rows: DataFrame, **aggregates: str) -> tuple[DataFrame, dict]:
    """Like ``save``, but also return aggregate metrics observed during the write."""
    observation = Observation()
    metric_exprs = [F.expr(f"{sql} AS {name}") for name, sql in aggregates.items()]
    return save(rows.observe(observation, *metric_exprs)), observation.get


@contextmanager
def scope() -> Iterator[None]:
    """Track the scratch tables created inside the block and delete them on exit."""
    tracked_folders: list[ManagedFolder] = []
    reset_token = _scoped_folders.set(tracked_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(reset_token)
        for folder in tracked_folders:
            folder.discard()


def result_only[**P](job: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Decorate a job to materialize its result and delete its intermediate tables."""

    @wraps(job)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        outer_context = copy_context()
        with scope():
            return outer_context.run(save, job(*args, **kwargs))

    return wrapper
