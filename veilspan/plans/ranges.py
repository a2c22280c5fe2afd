"""Time-range queries by location against the encrypted store."""

from pyspark.sql import DataFrame, SparkSession

from veilspan.jobs import answering, asking
from veilspan.jobs.encryptor import load_periods, report_missing_nodes
from veilspan.operators import search
from veilspan.operators.questions import encrypt_range_queries
from veilspan.plans.workspace import ENV_SETTINGS, Settings, Workspace
from veilspan.sources.stores import PeriodStore


def encrypt_queries(
    spark: SparkSession, data_dir: str, settings: Settings = ENV_SETTINGS
) -> DataFrame:
    """Rewrite plaintext queries as tokens and ciphertexts for the untrusted store."""
    workspace = Workspace(spark, data_dir, settings)
    with workspace.questions("range_queries") as queries_df:
        report_missing_nodes(workspace.scheme.token_map, workspace.reports)
        encrypted_queries = encrypt_range_queries(queries_df, workspace.scheme)
    return encrypted_queries.table.selectExpr("query_id", "token", "ap_enc")


def encrypted_range_search(
    spark: SparkSession, data_dir: str, settings: Settings = ENV_SETTINGS
) -> DataFrame:
    """Find the records that overlap each range at minute granularity, without decrypting."""
    workspace = Workspace(spark, data_dir, settings)
    with workspace.questions("range_queries") as queries_df:
        return search.search_ranges(workspace.stored(), queries_df, workspace.scheme)


def indexed_range_search(
    spark: SparkSession, data_dir: str, settings: Settings = ENV_SETTINGS
) -> DataFrame:
    """Write the ``token_index`` and run range queries against it instead of scanning token lists."""
    workspace = Workspace(spark, data_dir, settings)
    with workspace.questions("range_queries") as queries_df:
        return search.search_index(
            workspace.token_index(), queries_df, workspace.scheme
        )


def store_side_search(
    spark: SparkSession, data_dir: str, settings: Settings = ENV_SETTINGS
) -> DataFrame:
    """Write queries to ``encrypted_questions`` and run them on the store side without secrets."""
    workspace = Workspace(spark, data_dir, settings)
    queries_by_source = {
        source: workspace.table(f"{source}_queries") for source in ("range", "presence")
    }
    encrypted_queries = answering.EncryptedQueries(
        spark, workspace.output("encrypted_questions")
    )
    asking.send_questions(
        queries_by_source, workspace.scheme, encrypted_queries, workspace.reports
    )
    return answering.execute_queries(
        workspace.stored(), encrypted_queries, workspace.token_index()
    )


def search_across_periods(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = ENV_SETTINGS,
    periods: int = 10,
) -> DataFrame:
    """Encrypt sessions into consecutive ``periods`` and search them beyond the domain's last day."""
    workspace = Workspace(spark, data_dir, settings)
    store = PeriodStore(spark, workspace.output("periods"))
    sessions_df = workspace.spread("wifi_sessions")
    load_periods(
        sessions_df,
        store,
        workspace.scheme,
        workspace.reports,
        "wifi_sessions",
        periods,
    )
    with workspace.questions("range_queries") as queries_df:
        return search.search_periods(store, queries_df, workspace.scheme, periods)


def exact_range_search(
    spark: SparkSession, data_dir: str, settings: Settings = ENV_SETTINGS
) -> DataFrame:
    """Find candidate sessions by token, then decrypt and filter for overlap at second precision."""
    workspace = Workspace(spark, data_dir, settings)
    with workspace.questions("range_queries") as queries_df:
        return search.search_exactly(workspace.stored(), queries_df, workspace.scheme)


def people_count(
    spark: SparkSession, data_dir: str, settings: Settings = ENV_SETTINGS
) -> DataFrame:
    """Count the distinct devices at each access point in each range."""
    workspace = Workspace(spark, data_dir, settings)
    with workspace.questions("range_queries") as queries_df:
        return search.count_people(workspace.stored(), queries_df, workspace.scheme)


def building_people_count(
    spark: SparkSession, data_dir: str, settings: Settings = ENV_SETTINGS
) -> DataFrame:
    """Count people per floor, building and site, deduplicating roaming devices at each level."""
    workspace = Workspace(spark, data_dir, settings)
    access_points_df = workspace.table("access_points")
    with workspace.questions("range_queries") as queries_df:
        return search.count_people_by_level(
            workspace.stored(), queries_df, access_points_df, workspace.scheme
        )


def filter_encrypted_equals(
    spark: SparkSession, data_dir: str, settings: Settings = ENV_SETTINGS
) -> DataFrame:
    """Select the rows of opted-out devices and queried access points, without decrypting."""
    workspace = Workspace(spark, data_dir, settings)
    optouts_df = workspace.table("device_optouts")
    queries_df = workspace.table("range_queries")
    return search.select_by_identifiers(
        workspace.table("encrypted_sessions"),
        optouts_df,
        queries_df,
        workspace.keys.store,
    )
