"""Spark session creation and concurrent execution of independent steps."""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import partial
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


def get_session(app_name: str = "payloom") -> SparkSession:
    """Get or create a session for the CLI. Master, memory and partitions are configured through ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list:
    """Run a small number of independent steps concurrently, so that their Spark jobs share the cluster.

    Returns the results in input order. All steps finish before the first failure, if any, is raised.
    """
    if len(steps) < 2:
        return [step() for step in steps]
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Sequence[Item]
) -> list[Result]:
    """Apply ``func`` concurrently to a small number of items."""
    return run_concurrently(spark, *(partial(func, item) for item in items))
