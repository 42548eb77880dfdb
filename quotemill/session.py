"""Spark session setup for the CLI. Library functions accept any session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULTS = {
    # Partitioned writes rely on adaptive execution to split large partitions and merge small ones.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A low minimum lets small loads that span many date partitions still write on all cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    # Batches and catch-up steps repeat the same plans, so cache their generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Long-running streams checkpoint every batch; let Spark delete unreferenced checkpoint files.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of every column expression makes large plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(name: str, settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Master, memory and shuffle partitions come from ``spark-submit``."""
    builder = SparkSession.builder.appName(name)
    return builder.config(map={**DEFAULTS, **(settings or {})}).getOrCreate()
