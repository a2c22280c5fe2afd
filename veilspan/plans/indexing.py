"""Indexing stages that convert session intervals to tokens, and index cost analysis."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from veilspan.jobs import encryptor
from veilspan.operators import covers, store_side, time_index
from veilspan.operators.questions import select_in_domain_queries
from veilspan.operators.sessions import place_sessions, valid_sessions
from veilspan.plans.workspace import ENV_SETTINGS, Settings, Workspace


def _load_session_intervals(workspace: Workspace) -> DataFrame:
    sessions_df = valid_sessions(workspace.spread("wifi_sessions"), workspace.domain)
    return sessions_df.selectExpr("record_id", "first_minute", "last_minute")


def session_intervals(
    spark: SparkSession, data_dir: str, settings: Settings = ENV_SETTINGS
) -> DataFrame:
    """Return each session's minute interval, or a reject reason if it can't be indexed."""
    workspace = Workspace(spark, data_dir, settings)
    return place_sessions(
        workspace.table("wifi_sessions"), workspace.domain
    ).selectExpr(
        "record_id",
        "mac_address",
        "access_point",
        "timestamp_seconds(end_s) AS end_time",
        "first_minute AS start_minute",
        "last_minute AS end_minute",
        "reason AS reject_reason",
    )


def split_intervals(
    spark: SparkSession, data_dir: str, settings: Settings = ENV_SETTINGS
) -> DataFrame:
    """Split each session at chunk boundaries to limit the depth of its nodes."""
    workspace = Workspace(spark, data_dir, settings)
    intervals_df = workspace.valid_sessions().selectExpr(
        "record_id", "first_minute", "last_minute"
    )
    return covers.split_intervals(
        intervals_df, covers.IntervalSplitter(workspace.domain)
    )


def dyadic_cover(
    spark: SparkSession, data_dir: str, settings: Settings = ENV_SETTINGS
) -> DataFrame:
    """Decompose each session segment into aligned power-of-two blocks of minutes."""
    workspace = Workspace(spark, data_dir, settings)
    return covers.cover_intervals(
        _load_session_intervals(workspace),
        covers.IntervalSplitter(workspace.domain),
        uniform=False,
    )


def uniform_cover(
    spark: SparkSession, data_dir: str, settings: Settings = ENV_SETTINGS
) -> DataFrame:
    """Cover each segment so that depths reveal its length but not its position, and add tokens."""
    workspace = Workspace(spark, data_dir, settings)
    token_map = workspace.scheme.token_map
    encryptor.report_missing_nodes(token_map, workspace.reports)
    return token_map.label(
        covers.cover_intervals(
            _load_session_intervals(workspace),
            covers.IntervalSplitter(workspace.domain),
        )
    )


def index_cost_by_chunk(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = ENV_SETTINGS,
    chunk_lengths: Sequence[int] = (16, 32, 64, 128, 256, 1024),
) -> DataFrame:
    """Compare index size and query size across chunk lengths."""
    workspace = Workspace(spark, data_dir, settings)
    queries_df = select_in_domain_queries(
        workspace.table("range_queries"), workspace.domain
    )
    return time_index.compute_index_cost(
        _load_session_intervals(workspace), queries_df, chunk_lengths
    )


def roll_time_domain(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = ENV_SETTINGS,
    periods: int = 10,
) -> DataFrame:
    """Extend indexing past the domain's last day, in ``periods`` that can be dropped independently."""
    workspace = Workspace(spark, data_dir, settings)
    sessions_df = workspace.spread("wifi_sessions")
    output_path = workspace.output("periods")
    return encryptor.index_periods(
        sessions_df, output_path, workspace.scheme, workspace.reports, periods
    )


def build_token_index(
    spark: SparkSession, data_dir: str, settings: Settings = ENV_SETTINGS
) -> DataFrame:
    """Explode the stored token lists into an inverted ``token_index``. Requires no secret key."""
    workspace = Workspace(spark, data_dir, settings)
    postings_df = workspace.token_index().read()
    return store_side.count_entries_per_record(
        postings_df, workspace.table("encrypted_sessions")
    )
