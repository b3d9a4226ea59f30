"""Spark session defaults. These settings affect performance only, not results."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.autoBroadcastJoinThreshold": "32m",
    # Optimize skewed joins even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site costs several JVM calls per expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A daily run compiles several hundred classes; the default cache holds only 100.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # With isolation, each streaming query gets its own class loader and recompiles generated code.
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName("tradekeel")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()
