"""SparkSession creation and concurrent execution of independent Spark jobs."""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_JOBS = 8


def get_session(app_name: str = "pledgelens") -> SparkSession:
    """Return the active session, or create one with the master and resource settings from ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], object]]
) -> list:
    """Run actions in a thread pool so small jobs don't block each other, and return results in input order."""
    inherit_thread_context = inheritable_thread_target(spark)
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inherit_thread_context(action)) for action in actions]
        return [future.result() for future in futures]
