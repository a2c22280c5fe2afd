"""Test helpers for measuring how much data Spark shuffles, scans and writes."""

from dataclasses import dataclass, field

from veilspan.operators import frames, skew
from veilspan.sources import scratch
from veilspan.sources.tables import ParquetTable


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffled_rows(df, column):
    """Run the query and count the rows written by shuffles that include ``column``."""
    return _sum_plan_metric(df, "Exchange", "shuffleRecordsWritten", column)


def count_scanned_rows(df, column):
    """Run the query and count the rows read by Parquet scans that include ``column``."""
    return _sum_plan_metric(df, "Scan parquet", "numOutputRows", column)


def _sum_plan_metric(df, node_prefix, metric, column):
    def sum_subtree(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_subtree(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_subtree(node.plan())
        children_total = sum(
            sum_subtree(node.children().apply(i)) for i in range(node.children().size())
        )
        if node.nodeName().startswith(node_prefix) and column in list(
            node.schema().names()
        ):
            return children_total + node.metrics().apply(metric).value()
        return children_total

    df.collect()
    return sum_subtree(df._jdf.queryExecution().executedPlan())


@dataclass
class Workload:
    """Records table writes and scratch saves, and lowers thresholds to simulate large inputs."""

    patch: object
    written: list = field(default_factory=list)
    saved: list = field(default_factory=list)

    def __post_init__(self):
        original_write = ParquetTable._write
        original_save = scratch.save

        def write_spy(table, df, path, **options):
            self.written.append(df)
            original_write(table, df, path, **options)

        def save_spy(df):
            self.saved.append(saved_df := original_save(df))
            return saved_df

        self.patch.setattr(ParquetTable, "_write", write_spy)
        self.patch.setattr(scratch, "save", save_spy)

    def limit_tasks_to(self, n_rows):
        self.patch.setitem(vars(frames), "ROWS_PER_TASK", n_rows)

    def limit_broadcasts_to(self, n_bytes):
        self.patch.setattr(skew, "broadcast_limit", lambda spark: n_bytes)
