"""Spark session setup for the CLI, and helpers for running independent jobs concurrently."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# These settings affect performance only, not results.
SPARK_CONF = {
    "spark.sql.adaptive.enabled": "true",
    # Split join partitions skewed by pooled accounts, even at the cost of an extra shuffle.
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join to avoid sorting lessons when AQE finds all cycle partitions small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Streaming and incremental jobs rerun the same plans, so reuse their generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Use all cores even for tables of a few megabytes, and skip call-site capture during planning.
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# In local mode, parallel partition discovery and per-file checksum files are not worth the
# overhead.
LOCAL_SPARK_CONF = {
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
}


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a tuned Spark session. If `master` is omitted, spark-submit provides it."""
    # The time zone only affects zone-aware source timestamps, which staging should read as UTC.
    settings = {"spark.sql.session.timeZone": "UTC", **SPARK_CONF}
    if master and master.startswith("local["):
        settings |= LOCAL_SPARK_CONF
    builder = SparkSession.builder.appName("unspent").config(
        map={**settings, **(config or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def map_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run `job` on each item concurrently, so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run independent jobs concurrently and return their results in input order."""
    return map_concurrently(spark, lambda job: job(), jobs)
