"""Spark session configuration and concurrency helpers used by the jobs."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


def set_default_conf(spark: SparkSession, name: str, value: str) -> bool:
    """Set a Spark config unless it is already set, and return whether it was changed."""
    is_unset = spark.conf.get(name, None) is None
    if is_unset:
        spark.conf.set(name, value)
    return is_unset


@contextmanager
def temporary_default_conf(
    spark: SparkSession, name: str, value: str
) -> Iterator[None]:
    """Apply `set_default_conf` for the duration of a `with` block."""
    changed = set_default_conf(spark, name, value)
    try:
        yield
    finally:
        if changed:
            spark.conf.unset(name)


def force_skew_join_optimization(spark: SparkSession) -> None:
    """Let adaptive query execution split skewed join partitions even if that adds a shuffle.

    By default Spark keeps a hot key in one task whenever the next step groups or joins on the same
    column. The setting doesn't affect results, and a user-configured value is not overridden.
    """
    set_default_conf(spark, "spark.sql.adaptive.forceOptimizeSkewedJoin", "true")


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark actions concurrently, so that small ones don't leave the cluster idle.

    Each action inherits the caller's job group. All actions finish before the first failure is raised.
    """
    items = list(items)
    with ThreadPoolExecutor(max_workers=max(len(items), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]
