"""Run independent Spark actions concurrently, so that short ones do not queue up."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(
    spark: SparkSession,
    first_action: Callable[[], Any],
    *other_actions: Callable[[], Any],
) -> list:
    """Run all actions and return their results in order. The first runs in the calling thread."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action))
            for action in other_actions
        ]
        return [first_action(), *(future.result() for future in futures)]
