"""SparkSession builder with tuned defaults for this library. None of these settings affect results."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One ingest cycle generates more classes than the default cache size of 100, forcing recompilation every cycle.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Local mode: use a throughput-oriented garbage collector and skip the checksum file for each data file.
LOCAL_SETTINGS = {
    "spark.driver.defaultJavaOptions": "-XX:+UseParallelGC",
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
}


def build_session(
    cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, in local mode if ``cores`` is given and on the ``spark-submit`` master otherwise."""
    builder = SparkSession.builder.appName("tallylake").config(map=SETTINGS)
    if cores is not None:
        builder = (
            builder.master(f"local[{cores}]")
            .config(map=LOCAL_SETTINGS)
            .config("spark.sql.shuffle.partitions", cores)
            .config("spark.sql.sources.parallelPartitionDiscovery.parallelism", cores)
        )
    return builder.config(map=dict(settings or {})).getOrCreate()
