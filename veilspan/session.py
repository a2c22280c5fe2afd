"""SparkSession factory with the recommended configuration for veilspan jobs."""

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    # Keys appear as binary literals in query plans, so redact them and disable the Spark UI.
    "spark.sql.redaction.string.regex": "(?i)(0x|X')[0-9a-f]{32,}",
    "spark.ui.enabled": "false",
    # Streams accept arbitrarily late records, so keep their state on disk.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Micro-batches and iterations repeat plans, so cache generated code and skip call-site capture.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Results are independent of the time zone; this only affects how timestamps are displayed.
    "spark.sql.session.timeZone": "UTC",
}


def get_or_create_session(app_name: str = "veilspan") -> SparkSession:
    """Return the active session or create one. Set master and resources via ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(map=RECOMMENDED_SETTINGS)
    return SparkSession.getActiveSession() or builder.getOrCreate()
