"""Run independent Spark jobs concurrently so that short jobs don't leave the cluster idle."""

import math
import threading
import time
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor, wait
from contextlib import contextmanager
from contextvars import copy_context
from functools import cache
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from heatfeat.settings import CONCURRENT_JOBS

Item = TypeVar("Item")
Result = TypeVar("Result")


def map_concurrently(
    spark: SparkSession,
    job: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: float = math.inf,
) -> list[Result]:
    """Run ``job`` on each item, at most ``max_workers`` at a time, and return results in order.

    The jobs inherit the caller's job group and tags, so cancelling the caller cancels them too.
    They also share the caller's scope for scratch tables.
    """
    with ThreadPoolExecutor(min(max_workers, CONCURRENT_JOBS.get(spark))) as pool:
        futures = [_submit(pool, spark, job, item) for item in items]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run zero-argument jobs concurrently and return their results in order."""
    return map_concurrently(spark, lambda job: job(), jobs)


def run_with_deadline(
    spark: SparkSession, deadline: float, job: Callable[..., Result], *args: object
) -> Result | None:
    """Run ``job``, or cancel it and return None once ``time.monotonic()`` passes the deadline."""
    if time.monotonic() >= deadline:
        return None
    tag = uuid.uuid4().hex

    def run_tagged_job() -> Result:
        spark.sparkContext.addJobTag(tag)
        return job(*args)

    with ThreadPoolExecutor(1) as pool:
        future = _submit(pool, spark, run_tagged_job)
        if wait(
            [future], timeout=min(deadline - time.monotonic(), threading.TIMEOUT_MAX)
        ).done:
            return future.result()
        # A cancellation issued between two Spark jobs is lost, so retry until the future is done.
        while not wait([future], timeout=0.01).done:
            spark.sparkContext.cancelJobsWithTag(tag)
        return None


def once(factory: Callable[[], Result]) -> Callable[[], Result]:
    """Return a thread-safe getter that calls ``factory`` on first use and caches the result."""
    lock = threading.Lock()
    cached_factory = cache(factory)

    def get() -> Result:
        with lock:
            return cached_factory()

    return get


class CallBatcher:
    """Batches calls from concurrent workers so that they share one Spark job.

    ``batch_fn`` takes the argument tuples of several calls and returns one result per call.
    """

    def __init__(self, batch_fn: Callable[[Sequence[tuple]], Sequence]):
        self._answer_all = batch_fn
        self._turn = threading.Condition()
        self._members, self._waiting = set(), {}

    @contextmanager
    def joined(self) -> Iterator[Callable]:
        """Register a worker and yield a function that blocks until all workers call it or exit."""
        self._members.add(member := object())
        try:
            yield self._call
        finally:
            self._members.remove(member)
            with self._turn:
                self._turn.notify_all()

    def _call(self, *args: object) -> object:
        future, pending = Future(), self._waiting
        with self._turn:
            pending[future] = args
            try:
                self._turn.wait_for(
                    lambda: future.done() or len(pending) >= len(self._members)
                )
                if not future.done():
                    for pending_future, result in zip(
                        pending, self._answer_all([*pending.values()])
                    ):
                        pending_future.set_result(result)
                    pending.clear()
            finally:
                # If this job was cancelled, the other calls stay pending and another worker retries.
                pending.pop(future, None)
                self._turn.notify_all()
        return future.result(timeout=0)


def _submit(
    pool: ThreadPoolExecutor, spark: SparkSession, job: Callable, *args: object
) -> Future:
    return pool.submit(copy_context().run, inheritable_thread_target(spark)(job), *args)
