"""SparkSession setup for the CLI and local development. The library runs on any session."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_COMMON_SETTINGS = {
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The default, INT96, has no column statistics, so time filters could not skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.session.timeZone": "UTC",
    # Recording each column's Python call site takes as long as building a wide projection does.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_JVM_OPTIONS = (
    "-XX:+UseParallelGC -XX:+IgnoreUnrecognizedVMOptions -XX:+UseTransparentHugePages"
)


def build_session(
    local_cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, in local mode if `local_cores` is set, otherwise using the spark-submit master."""
    local_settings = _local_settings(local_cores) if local_cores else {}
    builder = SparkSession.builder.appName("tillflow")
    return builder.config(
        map={**_COMMON_SETTINGS, **local_settings, **(settings or {})}
    ).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override Spark SQL settings, restoring the original values on exit."""
    original_settings = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def _local_settings(cores: int) -> dict[str, str]:
    return {
        "spark.master": f"local[{cores}]",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": str(cores),
        # Allow an input file of a few megabytes to be split across several cores.
        "spark.sql.files.openCostInBytes": "512k",
        # In local mode, a partition discovery job takes far longer than listing date partitions on the driver.
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
        # JSON parsing allocates many short-lived objects, which Parallel GC collects fastest.
        "spark.driver.extraJavaOptions": _JVM_OPTIONS,
    }
