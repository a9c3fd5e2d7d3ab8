"""Build Spark sessions with the configuration that the jobs are tuned for."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.checkpoint.compress": "true",
    "spark.sql.adaptive.enabled": "true",
    # Optimize skewed joins even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Page text compresses well but is expensive to parse, so preserve parallelism for small shuffles.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Recording a Python call site for every Column makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_MAX_CONCURRENT_STEPS = 8


def build_session(
    app_name: str = "scanledger",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def run_concurrently[T](spark: SparkSession, *steps: Callable[[], T]) -> list[T]:
    """Run independent steps concurrently so that cores do not sit idle waiting for straggler tasks."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_STEPS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def build_object_store_settings(
    endpoint: str, access_key: str | None = None, secret_key: str | None = None
) -> dict[str, str]:
    """Build session settings that point ``s3a://`` paths at an S3-compatible endpoint.

    If no keys are given, Hadoop uses its default credential provider chain.
    """
    settings = {
        "endpoint": endpoint,
        "path.style.access": "true",
        "connection.ssl.enabled": "false" if endpoint.startswith("http://") else "true",
        "access.key": access_key,
        "secret.key": secret_key,
    }
    return {
        f"spark.hadoop.fs.s3a.{name}": value
        for name, value in settings.items()
        if value is not None
    }
