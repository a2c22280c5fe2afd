"""Parse the raw CSV log and publish it as messages."""

from pyspark.sql import DataFrame, SparkSession

from veilspan.jobs import producer
from veilspan.operators import legacy_durations, logs, numbering
from veilspan.plans.workspace import ENV_SETTINGS, Settings, Workspace
from veilspan.sources import scratch
from veilspan.sources.schemas import LOG_FIELDS
from veilspan.sources.tables import write_table
from veilspan.sources.topics import ParquetTopic


def _read_published_messages(topic: ParquetTopic) -> DataFrame:
    return topic.read().selectExpr("message_id AS record_id", "msg_key", "msg_value")


def scan_wifi_csv(
    spark: SparkSession, data_dir: str, settings: Settings = ENV_SETTINGS
) -> DataFrame:
    """Split each log line into its 14 string fields and flag malformed lines."""
    lines_df = Workspace(spark, data_dir, settings).spread("wifi_log")
    return logs.split_lines(lines_df).selectExpr("line_id", "malformed", *LOG_FIELDS)


def normalize_wifi_log(
    spark: SparkSession, data_dir: str, settings: Settings = ENV_SETTINGS
) -> DataFrame:
    """Parse the log's time strings into timestamps and its duration strings into seconds."""
    parsed_df = logs.parse_lines(
        Workspace(spark, data_dir, settings).spread("wifi_log")
    )
    well_formed_df = parsed_df.filter("reason IS DISTINCT FROM 'malformed'")
    return well_formed_df.selectExpr("line_id", "association_time", "duration_s")


@scratch.scope()
def quarantine_bad_rows(
    spark: SparkSession, data_dir: str, settings: Settings = ENV_SETTINGS
) -> DataFrame:
    """Return invalid lines with their reject reasons so that they can be fixed at the source.

    Writes the ``good_lines`` and ``bad_lines`` tables.
    """
    workspace = Workspace(spark, data_dir, settings)
    parsed_df = scratch.save(logs.parse_lines(workspace.spread("wifi_log")))
    write_table(logs.good_lines(parsed_df), workspace.output("good_lines"))
    return write_table(
        logs.select_invalid_lines(parsed_df), workspace.output("bad_lines")
    )


def publish_wifi_log(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = ENV_SETTINGS,
    first_id: int = 1,
) -> DataFrame:
    """Publish valid log lines with sequential ids and read them back from the ``topic``."""
    workspace = Workspace(spark, data_dir, settings)
    topic = ParquetTopic(spark, workspace.output("topic"))
    producer.publish_log(
        workspace.spread("wifi_log"), topic, workspace.reports, "wifi_log", first_id
    )
    return _read_published_messages(topic)


def encode_messages(
    spark: SparkSession, data_dir: str, settings: Settings = ENV_SETTINGS
) -> DataFrame:
    """Publish parsed sessions to a ``topic`` for replay, preserving their record ids."""
    workspace = Workspace(spark, data_dir, settings)
    topic = ParquetTopic(spark, workspace.output("topic"))
    producer.publish_sessions(
        workspace.spread("wifi_sessions"), topic, workspace.reports, "wifi_sessions"
    )
    return _read_published_messages(topic)


def assign_record_ids(
    spark: SparkSession, data_dir: str, settings: Settings = ENV_SETTINGS
) -> DataFrame:
    """Assign new consecutive record ids to sessions, starting after the store's maximum id."""
    workspace = Workspace(spark, data_dir, settings)
    first_id = numbering.next_record_id(workspace.table("encrypted_sessions"))
    return numbering.assign_record_ids(workspace.table("wifi_sessions"), first_id)


def time_shift_expand(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = ENV_SETTINGS,
    copies: int = 9,
    days_apart: int = 11,
) -> DataFrame:
    """Replicate a short trace across the time domain as time-shifted copies with new ids."""
    parsed_df = logs.parse_lines(
        Workspace(spark, data_dir, settings).spread("wifi_log")
    )
    session_columns = (
        "line_id",
        "mac_address",
        "access_point",
        "association_time",
        "duration_s",
    )
    valid_df = scratch.save(logs.good_lines(parsed_df).selectExpr(*session_columns))
    numbered_df, n_sessions = numbering.add_row_numbers(
        valid_df, ["line_id"], "record_id"
    )
    expanded_df = logs.replicate_with_time_shift(
        numbered_df, n_sessions, copies, days_apart
    )
    return expanded_df.selectExpr("record_id", "copy_no", *session_columns)


def replay_wifi_log(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = ENV_SETTINGS,
    copies: int = 9,
    days_apart: int = 11,
) -> DataFrame:
    """Publish time-shifted copies of a short trace to load-test the encryptor."""
    workspace = Workspace(spark, data_dir, settings)
    topic = ParquetTopic(spark, workspace.output("topic"))
    lines_df = workspace.spread("wifi_log")
    producer.replay_log(
        lines_df, topic, workspace.reports, "wifi_log", copies, days_apart
    )
    return _read_published_messages(topic)


def legacy_duration_impact(
    spark: SparkSession, data_dir: str, settings: Settings = ENV_SETTINGS
) -> DataFrame:
    """Compare daily device counts with the legacy producer's, which added a day to durations."""
    workspace = Workspace(spark, data_dir, settings)
    lines_df = workspace.spread("wifi_log")
    with workspace.reports.adding(
        "legacy_rejects", legacy_durations.find_legacy_rejected_lines(lines_df)
    ):
        return legacy_durations.compare_daily_device_counts(lines_df, workspace.domain)
