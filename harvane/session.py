"""SparkSession configuration that the jobs rely on."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

REQUIRED_SETTINGS = {
    # Duplicate keys in a JSON object are not a syntax error; the last value is used.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# These affect only performance and memory use, so they are safe to set on a shared session.
PREFERRED_SETTINGS = {
    # Split skewed join partitions even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # HAR captures compress about 15:1, so even a small file has enough parsing work for several tasks.
    "spark.sql.files.openCostInBytes": "512k",
    # A HAR capture can exceed a megabyte, and the reader holds a full batch of them in memory.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    # Python workers need many times the batch size in memory while processing its text.
    "spark.sql.execution.arrow.maxBytesPerBatch": "2m",
}

# With about one task per core, a few leftover tasks would run as a second wave and double scan time.
SCAN_TASKS_PER_CORE = 4

SINGLE_MACHINE_SETTINGS = {
    # Parallel partition discovery runs a Spark job, which is only worthwhile on a cluster.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
}

# These affect what other code writes or prints, so only `build_session` applies them.
NEW_SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Unlike INT96, this encoding has column statistics, so time filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Streaming and iterative jobs reuse more generated code than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def is_single_machine(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def configure(spark: SparkSession) -> SparkSession:
    """Apply the required settings, plus any preferred settings that are not already set."""
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    min_scan_partitions = SCAN_TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    preferred = PREFERRED_SETTINGS | {
        "spark.sql.files.minPartitionNum": str(min_scan_partitions)
    }
    if is_single_machine(spark):
        preferred |= SINGLE_MACHINE_SETTINGS
    for key, value in preferred.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a configured session. If `master` is omitted, spark-submit supplies it."""
    builder = SparkSession.builder.appName("harvane").config(
        map={**NEW_SESSION_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return configure(builder.getOrCreate())
