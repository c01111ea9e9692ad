"""Spark session configuration for the CLI."""

from pyspark.sql import SparkSession

# Concurrent file writers let a task avoid sorting its rows by partition, and the resulting spill.
MAX_FILE_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
MAX_FILE_WRITERS = "32"

# Transparent huge pages are Linux-only; the first option lets other platforms ignore that flag.
_JVM_THROUGHPUT_OPTIONS = (
    "-XX:+IgnoreUnrecognizedVMOptions",
    "-XX:+UseTransparentHugePages",
    "-XX:+UseParallelGC",
    "-Xms2g",
)


def build_session(
    app_name: str = "watchlake", settings: dict[str, str] | None = None
) -> SparkSession:
    """Return a UTC session with adaptive execution; cluster sizing is left to ``spark-submit``."""
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        # Split skewed join partitions even if that adds a shuffle before the next aggregation.
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        # Recording the Python call site of every column makes building a plan several times slower.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.ui.enabled": "false",
        MAX_FILE_WRITERS_SETTING: MAX_FILE_WRITERS,
    }
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map=defaults | (settings or {})).getOrCreate()


def get_local_settings(cores: int) -> dict[str, str]:
    """Return settings for small local datasets, where Spark's cluster defaults add overhead."""
    return {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": "8g",
        "spark.driver.extraJavaOptions": " ".join(_JVM_THROUGHPUT_OPTIONS),
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
        # Parquet has its own checksums, and Hadoop's .crc files would double the file count.
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
