"""SparkSession factory with sensible defaults. The jobs also run on any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Capturing the Python call site of every column slows down query plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Let multi-pass jobs reuse generated code instead of recompiling it for each pass and session.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}


def get_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession. Master, memory and partition settings are left to ``spark-submit``."""
    return (
        SparkSession.builder.appName("panelprep")
        .config(map={**DEFAULTS, **(settings or {})})
        .getOrCreate()
    )
