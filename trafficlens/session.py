"""Spark session creation, temporary config overrides and concurrent job execution."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import FIRST_COMPLETED, ThreadPoolExecutor, wait
from contextlib import contextmanager
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the library's defaults. If ``master`` is omitted, ``spark-submit`` sets it.

    Results do not depend on these defaults, so any other session works as well.
    """
    builder = SparkSession.builder.appName("trafficlens")
    if master is not None:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


# Maps (session, config key) to the original value followed by the active overrides.
_conf_overrides: dict[tuple[SparkSession, str], list[str | None]] = {}
_conf_lock = Lock()


@contextmanager
def scoped_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override SQL settings inside a ``with`` block and restore the original values on exit.

    Scopes in different threads may overlap. The original value is restored when the last one exits.
    """
    with _conf_lock:
        for name, value in settings.items():
            _conf_overrides.setdefault(
                (spark, name), [spark.conf.get(name, None)]
            ).append(value)
            spark.conf.set(name, value)
    try:
        yield
    finally:
        with _conf_lock:
            for name, value in settings.items():
                values = _conf_overrides[spark, name]
                del values[~values[::-1].index(value)]
                if values[-1] is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, values[-1])
                if len(values) == 1:
                    del _conf_overrides[spark, name]


def run_concurrently(
    spark: SparkSession,
    job: Callable[[Item], object],
    items: Iterable[Item],
    max_workers: int,
) -> int:
    """Run a Spark job for each item, up to ``max_workers`` at a time, and return the item count.

    Items are consumed lazily as workers become available. After a failure, no new jobs are submitted,
    and the exception is raised once the running jobs finish.
    """
    count, running = 0, set()
    with ThreadPoolExecutor(max_workers) as pool:
        for count, item in enumerate(items, start=1):
            running.add(pool.submit(inheritable_thread_target(spark)(job), item))
            if len(running) == max_workers:
                done, running = wait(running, return_when=FIRST_COMPLETED)
                for future in done:
                    future.result()
        for future in running:
            future.result()
    return count


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
