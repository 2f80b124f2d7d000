"""SparkSession configuration and helpers for running independent pipelines concurrently."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import partial
from typing import TypeVar

from py4j.java_gateway import java_import
from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Argument = TypeVar("Argument")
Result = TypeVar("Result")

ALLOW_DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"

RUNTIME_DEFAULTS = {
    # Building the ICU case tables stalls the first `lower` call in each JVM for about ten seconds.
    # The JVM's built-in Unicode mapping has no such startup cost.
    "spark.sql.icu.caseMappings.enabled": "false",
    # Without this, a response with duplicate JSON keys fails to parse. With it, the last value wins.
    ALLOW_DUPLICATE_KEYS_CONF: "true",
}

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording a call site for each column expression makes plans slow to build.
    "spark.sql.dataFrameQueryContext.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The plan description is regenerated for listeners after each stage. The verbose form takes longer than a short stage.
    "spark.sql.ui.explainMode": "simple",
    # A flow runs many short Spark jobs, which can reuse generated code if the codegen cache is large
    # enough and is not keyed by session or stage id.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.useIdInClassName": "false",
    # Each sort and aggregate in a task allocates a full memory page up front, and a search has a dozen in one stage.
    "spark.buffer.pageSize": "2m",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the library's defaults. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName("reelwright").config(
        map=SESSION_DEFAULTS | (settings or {})
    )
    if master:
        builder = builder.master(master)
    spark = builder.getOrCreate()
    # Most DataFrame calls reference this class by its unqualified name. Importing it avoids a classpath search each time.
    java_import(spark._jvm, "org.apache.spark.api.python.PythonUtils")
    return apply_runtime_defaults(spark)


def apply_runtime_defaults(spark: SparkSession) -> SparkSession:
    """Apply ``RUNTIME_DEFAULTS`` to an existing session without overriding values that are already set."""
    for key, value in RUNTIME_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def run_concurrently(
    spark: SparkSession, *pipelines: Callable[[], Result]
) -> list[Result]:
    """Run independent ``pipelines`` in threads so their jobs share the cluster. All finish before any error is raised."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(pipeline))
            for pipeline in pipelines
        ]
        return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession,
    pipeline: Callable[[Argument], Result],
    arguments: Iterable[Argument],
) -> list[Result]:
    """Run ``pipeline`` once per argument, using ``run_concurrently``."""
    return run_concurrently(
        spark, *(partial(pipeline, argument) for argument in arguments)
    )


def get_task_slots(spark: SparkSession) -> int:
    """Return the number of tasks the cluster can run concurrently."""
    return spark.sparkContext.defaultParallelism
