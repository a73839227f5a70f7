"""Recommended SparkSession configuration and helpers for running jobs in any session."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8

# These settings do not affect results; they only improve performance or keep state off-heap.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # Above 2,000 partitions Spark reports only average block sizes, which would hide skew.
    "spark.shuffle.accurateBlockSkewedFactor": "3",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Loads and micro-batches rerun the same plans; these two settings enable codegen cache reuse.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName("parcelstar")
    if master:
        builder = builder.master(master)
    return builder.config(map=RECOMMENDED_SETTINGS | (settings or {})).getOrCreate()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether all tasks run in the driver process, as with ``local[8]``."""
    return spark.sparkContext.master.split("[")[0] == "local"


def is_skew_join_enabled(spark: SparkSession) -> bool:
    """Return whether AQE is configured to detect and split skewed join partitions."""
    get_conf = spark.conf.get
    aqe_flags = ("spark.sql.adaptive.enabled", "spark.sql.adaptive.skewJoin.enabled")
    has_accurate_block_sizes = (
        int(get_conf("spark.sql.shuffle.partitions")) <= 2000
        or float(get_conf("spark.shuffle.accurateBlockSkewedFactor", "-1")) > 0
    )
    return has_accurate_block_sizes and all(
        get_conf(name).lower() == "true" for name in aqe_flags
    )


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``job`` on each item concurrently so straggler tasks do not leave the cluster idle.

    Results preserve the order of ``items``. The first failure is raised after all jobs finish.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return [future.result() for future in futures]


def describe_failure(error: Exception) -> str:
    """Return a one-line error summary.

    JVM errors use the Java exception message, since Py4J's first line only names the failed call.
    """
    message = (
        error.java_exception.getMessage()
        if isinstance(error, Py4JJavaError)
        else str(error)
    )
    return (message or type(error).__name__).strip().partition("\n")[0]
