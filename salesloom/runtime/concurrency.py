"""Submit independent Spark actions concurrently, so small jobs do not wait for large ones."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import partial
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

_MAX_CONCURRENT_ACTIONS = 8


def run_concurrently(*actions: Callable[[], Any]) -> list[Any]:
    """Run the actions concurrently in the caller's job group and return their results in order."""
    spark = SparkSession.active()
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]


def map_concurrently(
    names: Iterable[str], action: Callable[[str], Result]
) -> dict[str, Result]:
    """Call `action` on every name concurrently and return the results keyed by name."""
    names = list(names)
    return dict(
        zip(names, run_concurrently(*(partial(action, name) for name in names)))
    )
