"""SparkSession setup and concurrent submission of independent Spark jobs."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_JOBS = 8

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Recording a Python call site for every column expression makes building wide plans five times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Methods whose bytecode exceeds this size are interpreted by the JVM instead of JIT-compiled.
_MAX_COMPILED_METHOD_BYTES = 8000
_METHOD_LIMIT_KEY = "spark.sql.codegen.hugeMethodLimit"

_active_block_counts: Counter[SparkSession] = Counter()
_active_blocks_lock = Lock()


def build_session(
    master: str | None = None, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the jobs' SparkSession. If ``master`` is omitted, the one passed to ``spark-submit`` is used."""
    builder = SparkSession.builder.appName("muster").config(
        map={**DEFAULT_SPARK_CONF, **(extra_conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def compilable_stages(spark: SparkSession) -> Iterator[None]:
    """Limit whole-stage codegen to methods small enough to JIT-compile within the block. Affects performance only.

    Blocks may overlap across threads. A limit already configured on the session is left unchanged.
    """
    with _active_blocks_lock:
        if (
            is_managed := _active_block_counts[spark]
            or spark.conf.get(_METHOD_LIMIT_KEY, None) is None
        ):
            spark.conf.set(_METHOD_LIMIT_KEY, _MAX_COMPILED_METHOD_BYTES)
            _active_block_counts[spark] += 1
    try:
        yield
    finally:
        if is_managed:
            with _active_blocks_lock:
                _active_block_counts[spark] -= 1
                if not _active_block_counts[spark]:
                    del _active_block_counts[spark]
                    spark.conf.unset(_METHOD_LIMIT_KEY)


def run_concurrently(
    spark: SparkSession,
    *actions: Callable[[], Any],
    max_workers: int = MAX_CONCURRENT_JOBS,
) -> list[Any]:
    """Run independent actions in a thread pool, so that one job's straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
