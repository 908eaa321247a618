"""Spark session set-up."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

from corpledger.runtime import get_shared_folder

# Maximum IN-filter keys pushed down to Parquet individually. Each adds a nested predicate.
MAX_IN_FILTER_KEYS = 256
# A cluster reports only the cores of the executors that have registered so far.
_MIN_CLUSTER_CORES = 32

# Required for correctness: dates are in UTC, and a duplicate JSON key keeps its last value.
REQUIRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Applied only where the cluster or the caller has not set a value.
TUNING_DEFAULTS = {
    # Split skewed join partitions even if that adds a downstream shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike INT96, this type has the statistics that let time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Above this threshold, an IN filter skips only the row groups outside its min/max range.
    "spark.sql.parquet.pushdown.inFilterThreshold": str(MAX_IN_FILTER_KEYS),
    # Late events are never dropped, so streaming state outgrows the heap and must be kept on disk.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Let a resumed stream reuse the code generated for its last run.
    "spark.sql.artifact.isolation.enabled": "false",
}

# These can only be set before the session starts.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One ingestion or micro-batch generates more classes than the 100 cached by default, so the
    # next would recompile them all.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # JSON is parsed recursively, so valid but deeply nested input can overflow the default stack
    # and crash the JVM. Cluster executors need this option too.
    "spark.driver.defaultJavaOptions": "-Xss16m",
}


def configure(spark: SparkSession) -> SparkSession:
    """Configure an existing session for this library and return it."""
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    defaults = dict(TUNING_DEFAULTS)
    cores = spark.sparkContext.defaultParallelism
    if spark.sparkContext.master.startswith("local"):
        defaults["spark.sql.shuffle.partitions"] = str(cores)
    else:
        cores = max(cores, _MIN_CLUSTER_CORES)
    # By default, partition discovery starts one task per folder, up to 10,000 at a time.
    defaults["spark.sql.sources.parallelPartitionDiscovery.parallelism"] = str(cores)
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    get_shared_folder(spark)
    return spark


def get_spark(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a configured session. Omit ``master`` when using ``spark-submit``."""
    builder = SparkSession.builder.appName("corpledger")
    if master is not None:
        builder = builder.master(master)
    return configure(
        builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    )
