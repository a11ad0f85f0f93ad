"""Run independent Spark jobs concurrently, so that small jobs do not leave the cluster idle."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(*funcs: Callable[[], object]) -> list:
    """Run the callables in a thread pool and return their results in order.

    Each inherits the caller's job group and scratch table scope.
    """
    thread_targets = [
        inheritable_thread_target(SparkSession.active())(func) for func in funcs
    ]
    with ThreadPoolExecutor(len(funcs)) as pool:
        futures = [pool.submit(copy_context().run, func) for func in thread_targets]
    return [future.result() for future in futures]
