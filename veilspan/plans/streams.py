"""Plans that run a streaming job over all available input and return its output.

With a fixed output directory, the next run resumes from the checkpoint and processes only
new files.
"""

from pyspark.sql import DataFrame, SparkSession

from veilspan.operators.frames import spans_files
from veilspan.operators.store_side import count_entries_per_record
from veilspan.plans.workspace import ENV_SETTINGS, Settings, Workspace
from veilspan.sources.schemas import STORE_SCHEMA
from veilspan.sources.tables import ParquetTable
from veilspan.sources.token_index import TokenIndex
from veilspan.sources.topics import ParquetTopic
from veilspan.streaming import ingest, monitors, questions, visits
from veilspan.streaming.runner import MicroBatch


def stream_publish_wifi_log(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = ENV_SETTINGS,
    first_id: int = 1,
) -> DataFrame:
    """Publish log files as they arrive, with sequential ids across micro-batches and restarts."""
    workspace = Workspace(spark, data_dir, settings)
    topic = ParquetTopic(
        spark, workspace.output("topic"), headers={"line_id": "bigint"}
    )
    topic.table.create()
    # Micro-batches split at data file boundaries; a log must stay in one batch to preserve line order.
    no_split_logs = not spans_files(workspace.table("wifi_log"), "file_name")
    lines_df = workspace.stream("wifi_log", limit_batches=no_split_logs)
    streaming_query = ingest.publish_lines(
        lines_df, topic, workspace.reports, workspace.until_caught_up(), first_id
    )
    streaming_query.awaitTermination()
    body_sql = "left(msg_value, length(msg_value) - length(string(message_id)) - 1) AS msg_body"
    return topic.read().selectExpr(
        "line_id", "message_id AS record_id", "msg_key", body_sql
    )


def decode_messages(
    spark: SparkSession, data_dir: str, settings: Settings = ENV_SETTINGS
) -> DataFrame:
    """Decode the message stream into a typed ``sessions`` table on the trusted side."""
    workspace = Workspace(spark, data_dir, settings)
    table = ParquetTable(
        spark, workspace.output("sessions"), ingest.LANDED_SESSION_SCHEMA
    )
    messages_df = workspace.stream("session_messages")
    ingest.land_sessions(
        messages_df, table, workspace.reports, workspace.until_caught_up()
    ).awaitTermination()
    return table.read()


def _run_encryption_stream(workspace: Workspace, **options: object) -> DataFrame:
    store = workspace.new_store()
    messages_df = workspace.stream("session_messages")
    schedule = workspace.until_caught_up()
    ingest.encrypt_messages(
        messages_df, workspace.encryptor(store), schedule, **options
    ).awaitTermination()
    return store.read()


def stream_encrypt_ingest(
    spark: SparkSession, data_dir: str, settings: Settings = ENV_SETTINGS
) -> DataFrame:
    """Decode, encrypt, index and store session messages as they arrive."""
    return _run_encryption_stream(Workspace(spark, data_dir, settings))


def stream_dedup_ingest(
    spark: SparkSession, data_dir: str, settings: Settings = ENV_SETTINGS
) -> DataFrame:
    """Encrypt and store an at-least-once stream, deduplicating redelivered records."""
    return _run_encryption_stream(
        Workspace(spark, data_dir, settings), deduplicate=True
    )


def stream_index_ingest(
    spark: SparkSession, data_dir: str, settings: Settings = ENV_SETTINGS
) -> DataFrame:
    """Run the encryptor and add each micro-batch to the ``token_index`` to make it searchable."""
    workspace = Workspace(spark, data_dir, settings)
    index = TokenIndex(spark, workspace.output("token_index"))
    index.create()
    stored_df = _run_encryption_stream(workspace, index=index)
    return count_entries_per_record(index.read(), stored_df)


def sample_micro_batches(
    spark: SparkSession, data_dir: str, settings: Settings = ENV_SETTINGS
) -> DataFrame:
    """Run the encryptor and append the first ten stored rows of each micro-batch to ``samples``."""
    workspace = Workspace(spark, data_dir, settings)
    samples_table = ParquetTable(
        spark, workspace.output("samples"), {"batch_no": "bigint", **STORE_SCHEMA}
    )
    samples_table.create()

    def append_sample(batch: MicroBatch) -> None:
        samples_table.append(
            batch.rows.selectExpr(f"{batch.number}L AS batch_no", "*"), batch.load_id
        )

    _run_encryption_stream(workspace, on_sample=append_sample)
    return samples_table.read()


def _run_monitor(workspace: Workspace, monitor: monitors.Monitor) -> DataFrame:
    output_path = workspace.output("table")
    monitor.start(output_path, workspace.until_caught_up()).awaitTermination()
    table = monitor.table_at(output_path)
    table.compact()
    return table.read()


def stream_people_count(
    spark: SparkSession, data_dir: str, settings: Settings = ENV_SETTINGS
) -> DataFrame:
    """Maintain live hourly people counts per access point."""
    workspace = Workspace(spark, data_dir, settings)
    return _run_monitor(
        workspace,
        monitors.monitor_hourly_people_count(
            workspace.stream("session_messages"), workspace.domain
        ),
    )


def stream_sliding_arrivals(
    spark: SparkSession, data_dir: str, settings: Settings = ENV_SETTINGS
) -> DataFrame:
    """Count arrivals per building over a 15-minute sliding window to detect spikes."""
    workspace = Workspace(spark, data_dir, settings)
    messages_df = workspace.stream("session_messages")
    access_points_df = workspace.table("access_points")
    return _run_monitor(
        workspace,
        monitors.monitor_sliding_arrivals(
            messages_df, access_points_df, workspace.domain
        ),
    )


def stream_device_last_seen(
    spark: SparkSession, data_dir: str, settings: Settings = ENV_SETTINGS
) -> DataFrame:
    """Maintain an encrypted table of each device's latest session."""
    workspace = Workspace(spark, data_dir, settings)
    messages_df = workspace.stream("session_messages")
    return _run_monitor(
        workspace,
        monitors.monitor_latest_sessions(
            messages_df, workspace.keys.store, workspace.domain
        ),
    )


def stream_ingest_health(
    spark: SparkSession, data_dir: str, settings: Settings = ENV_SETTINGS
) -> DataFrame:
    """Monitor hourly volume, rejects and lateness to detect a broken producer or exhausted domain."""
    workspace = Workspace(spark, data_dir, settings)
    return _run_monitor(
        workspace,
        monitors.monitor_ingest_health(
            workspace.stream("session_messages"), workspace.domain
        ),
    )


def stream_device_visits(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = ENV_SETTINGS,
    max_gap_s: int = 1800,
) -> DataFrame:
    """Merge each device's sessions into site visits, using ``max_gap_s`` as the inactivity gap."""
    workspace = Workspace(spark, data_dir, settings)
    table = visits.open_visit_table(spark, workspace.output("table"))
    messages_df = workspace.stream("session_messages")
    schedule = workspace.until_caught_up()
    visits.track_visits(
        messages_df, table, workspace.domain, schedule, max_gap_s
    ).awaitTermination()
    table.compact()
    return table.read().select("mac_address", "visit_start", "visit_end", "n_sessions")


def stream_presence_alerts(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = ENV_SETTINGS,
    salts: int = 4,
) -> DataFrame:
    """Emit ``alerts`` when a session matches a standing presence query, regardless of arrival order."""
    workspace = Workspace(spark, data_dir, settings)
    alerts_table = ParquetTable(
        spark, workspace.output("alerts"), questions.ALERT_SCHEMA
    )
    messages_df = workspace.stream("session_messages")
    queries_df = workspace.stream("presence_queries")
    schedule = workspace.until_caught_up()
    questions.emit_presence_alerts(
        messages_df, queries_df, alerts_table, workspace.domain, schedule, salts
    ).awaitTermination()
    return alerts_table.read()


def stream_answer_questions(
    spark: SparkSession, data_dir: str, settings: Settings = ENV_SETTINGS
) -> DataFrame:
    """Run incoming range queries against the store's token index and write results to ``answers``."""
    workspace = Workspace(spark, data_dir, settings)
    answers_table = ParquetTable(
        spark, workspace.output("answers"), questions.ANSWER_SCHEMA
    )
    queries_df = workspace.stream("range_queries")
    schedule = workspace.until_caught_up()
    streaming_query = questions.answer_range_queries(
        queries_df, workspace.token_index(), workspace.scheme, answers_table, schedule
    )
    streaming_query.awaitTermination()
    return answers_table.read()
