"""Spark session setup and execution helpers."""

import io
import math
import weakref
import zipfile
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from importlib import resources
from importlib.resources.abc import Traversable
from threading import Lock
from typing import TypeVar

from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import SparkSession

from moodmill.storage import FileSystemClient, new_folder

Item = TypeVar("Item")
Result = TypeVar("Result")

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Above 2,000 partitions Spark averages shuffle block sizes, which would prevent skew detection.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Saves several calls into the JVM for every column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

_shipped_contexts: weakref.WeakSet[SparkContext] = weakref.WeakSet()
_ship_lock = Lock()


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with `SESSION_DEFAULTS`. Results do not depend on them, so any session works."""
    builder = SparkSession.builder.appName("moodmill")
    return builder.config(map={**SESSION_DEFAULTS, **(settings or {})}).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply SQL settings inside the block and restore the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def estimate_num_partitions(
    spark: SparkSession, total_size: int, partition_size_range: tuple[int, int]
) -> int:
    """Estimate a partition count for data that adaptive execution cannot size, such as state or a cached DataFrame.

    Uses as many cores as the minimum partition size allows, and enough partitions to stay within the maximum size.
    """
    min_size, max_size = partition_size_range
    return max(
        1,
        min(spark.sparkContext.defaultParallelism, total_size // min_size),
        math.ceil(total_size / max_size),
    )


def run_in_parallel(
    spark: SparkSession, func: Callable[[Item], Result], items: Sequence[Item]
) -> list[Result]:
    """Run a small number of independent Spark actions concurrently to improve cluster utilization."""
    with ThreadPoolExecutor(max(1, len(items))) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python tasks even if it is not installed on the executors."""
    with _ship_lock:
        if spark.sparkContext in _shipped_contexts:
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for name, source in _iter_module_files(
                resources.files(__package__), __package__
            ):
                archive.writestr(name, source)
        path = f"{new_folder(spark, 'package')}.zip"
        FileSystemClient(spark, path).create(path, buffer.getvalue())
        spark.sparkContext.addPyFile(FileSystemClient(spark, path).absolute(path))
        _shipped_contexts.add(spark.sparkContext)


def _iter_module_files(folder: Traversable, path: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_module_files(entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{path}/{entry.name}", entry.read_bytes()
