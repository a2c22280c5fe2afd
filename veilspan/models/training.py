"""Prepare feature tables for reproducible MLlib training."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

SEED = 7
ROWS_PER_TASK = 200_000
MIN_TASKS = 4


def with_feature_vector(rows: DataFrame, array_column: str) -> DataFrame:
    """Add the ``features`` vector column that MLlib expects."""
    return rows.withColumn("features", array_to_vector(rows[array_column]))


@contextmanager
def training_set(rows: DataFrame, key: str, n_rows: int) -> Iterator[DataFrame]:
    """Partition and sort ``rows`` deterministically, and cache them until the context exits.

    MLlib generates random numbers per partition, so a seeded fit is reproducible only if the
    partitioning and row order are independent of the cluster and the input order.
    """
    n_partitions = max(MIN_TASKS, n_rows // ROWS_PER_TASK)
    partitioned = (
        rows.repartition(n_partitions, key).sortWithinPartitions(key).persist()
    )
    try:
        yield partitioned
    finally:
        partitioned.unpersist()
