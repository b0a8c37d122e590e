"""Recommended Spark session settings for the jobs."""

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    # Split skewed join partitions even if that adds a shuffle for the next operator.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # With over 2000 shuffle partitions Spark reports only their average size, which would hide skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Keep one sketch per month in memory instead of falling back to sorting the ledger after 128 months in a task.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "1024",
    # The JVM does not JIT-compile larger methods, and the snapshot's generated code would exceed this limit.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # A study has more distinct stages than fit in the default codegen cache of 100 entries.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site costs several JVM calls per column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Per-loan and per-application streaming state grows too large for the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Let Spark clean up checkpoint files once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # List a catalog table's files on every read, so rows appended by another session are visible.
    "spark.sql.filesourceTableRelationCacheSize": "0",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def session_builder(app_name: str = "tallyworks") -> SparkSession.Builder:
    """Return a session builder with the recommended settings. Later `config` calls override them."""
    return SparkSession.builder.appName(app_name).config(map=RECOMMENDED_SETTINGS)
