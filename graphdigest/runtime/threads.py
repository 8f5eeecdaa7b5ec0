"""Run independent Spark actions concurrently so that straggler tasks do not leave the cluster idle."""

from __future__ import annotations

import threading
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_THREADS = 16


def together(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run ``actions`` concurrently in the caller's job group and return their results in order."""
    if len(actions) < 2:
        return [action() for action in actions]
    first_action, *other_actions = actions
    with ThreadPoolExecutor(min(len(other_actions), MAX_THREADS)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action))
            for action in other_actions
        ]
        return [first_action(), *(future.result() for future in futures)]


class ThreadSafeCachedProperty(cached_property):
    """A cached property that is computed only once, even under concurrent access."""

    def __get__(self, instance: Any, owner: type | None = None) -> Any:
        if instance is None:
            return self
        with vars(instance).setdefault(f"_{self.attrname}_lock", threading.Lock()):
            return super().__get__(instance, owner)
