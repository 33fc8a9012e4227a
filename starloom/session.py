"""Create a Spark session and run independent Spark jobs concurrently."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# Results do not depend on these settings, so the library also works with your own session.
SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike Spark's default encoding, this one lets a refresh skip files by load timestamp.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Loads and streams run many similar plans. These two reduce codegen and planning overhead.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "starloom") -> SparkSession:
    """Get or create a session with ``SPARK_CONF``. ``spark-submit`` sets master, memory and paths."""
    return SparkSession.builder.appName(app_name).config(map=SPARK_CONF).getOrCreate()


def run_in_parallel(spark: SparkSession, steps: Iterable[Callable[[], T]]) -> list[T]:
    """Run steps that submit Spark jobs concurrently, so small jobs don't leave the cluster idle.

    Results are returned in input order. If a step fails, its error is raised after all steps finish.
    """
    # Wrap each step separately so that every thread gets its own copy of the job properties.
    targets = [inheritable_thread_target(spark)(step) for step in steps]
    with ThreadPoolExecutor() as pool:
        futures = [pool.submit(copy_context().run, target) for target in targets]
    return [future.result() for future in futures]
