"""Run independent Spark actions concurrently so the cluster does not sit idle between them."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Any], limit: int | None = None
) -> list[Any]:
    """Run ``actions``, at most ``limit`` at a time, and return their results in input order.

    Worker threads inherit the caller's job group and tags. Exceptions propagate only after in-flight
    actions have finished, so no writes are still in progress when the caller sees the failure.
    """
    max_workers = min(limit or len(actions), len(actions))
    if max_workers <= 1:
        return [action() for action in actions]
    thread_targets = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(max_workers) as pool:
        return list(pool.map(lambda action: action(), thread_targets))
