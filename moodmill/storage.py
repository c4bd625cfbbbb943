"""Shared storage for intermediate job results, and the file operations that jobs need.

All access goes through the Hadoop FileSystem API, so any location that Spark can read is supported.
"""

import re
import tempfile
import uuid
from collections.abc import Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SUCCESS_MARKER = "_SUCCESS"
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

_MOVES_PER_THREAD = 16
_MAX_MOVE_THREADS = 32


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless Spark runs in local mode."""
    configured_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*])?", spark.sparkContext.master):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    return _get_process_temp_dir().name


@cache
def _get_process_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="moodmill-", ignore_cleanup_errors=True)


def new_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared directory."""
    return WorkFolder(spark, label).path


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint `frame` to the shared directory so that it survives executor loss."""
    sc = frame.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_folder(frame.sparkSession))
    return frame.checkpoint()


def checkpoint_with_metric(frame: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Checkpoint `frame` and return it with the aggregate `metric` observed in the same pass (0 if empty)."""
    observation = Observation()
    checkpointed_df = checkpoint(frame.observe(observation, metric.alias("measure")))
    return checkpointed_df, observation.get["measure"] or 0


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist `frame` within a `with` block. Lineage is preserved, so lost partitions are recomputed."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def store(
    frame: DataFrame,
    name: str,
    output_dir: str | None = None,
    split_by: Sequence[str] = (),
    compression: str | None = None,
) -> DataFrame:
    """Write `frame` to a new Parquet table `name` and return a DataFrame that reads from it.

    The table is written under `output_dir`, which defaults to the shared directory. An existing
    table is never overwritten. `split_by` lists the partition columns, and `compression`
    defaults to the session's codec.
    """
    spark = frame.sparkSession
    table_path = f"{output_dir}/{name}" if output_dir else new_folder(spark, name)
    frame.write.parquet(table_path, partitionBy=list(split_by), compression=compression)
    stored_df = spark.read.schema(frame.schema).parquet(table_path)
    return stored_df.select(*frame.columns) if split_by else stored_df


def glob_literal(text: str) -> str:
    """Escape Hadoop glob metacharacters so that `text` is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", text)


class WorkFolder:
    """A uniquely named working directory for this run. The library never deletes anything else.

    It is located under `parent`, or under the shared directory by default. As a context manager,
    it returns its path on entry and is deleted on exit.
    """

    def __init__(self, spark: SparkSession, label: str, parent: str | None = None):
        self._spark = spark
        self._path = f"{parent or shared_folder(spark) + '/moodmill'}/{label}-{uuid.uuid4().hex[:12]}"

    @property
    def path(self) -> str:
        return self._path

    def remove(self) -> None:
        fs, path_cls = _get_hadoop_file_system(self._spark, self._path)
        fs.delete(path_cls(self._path), True)

    def __enter__(self) -> str:
        return self._path

    def __exit__(self, *_: object) -> None:
        self.remove()


class FileSystemClient:
    """Client for the file system containing `location`. No operation overwrites an existing file."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark.sparkContext._jvm
        self._system, self._path = _get_hadoop_file_system(spark, location)

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def absolute(self, path: str) -> str:
        """Return `path` qualified with scheme and authority, in the same format as `glob` results."""
        return self._system.makeQualified(self._path(path)).toString()

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def glob(self, folder: str, pattern: str) -> list[str]:
        """Return the sorted absolute paths under `folder` that match the relative `pattern`."""
        statuses = self._system.globStatus(
            self._path(f"{glob_literal(folder)}/{pattern}")
        )
        return sorted(status.getPath().toString() for status in statuses or [])

    def has_match(self, pattern: str) -> bool:
        """Return whether any path matches the glob `pattern`."""
        return bool(self._system.globStatus(self._path(pattern)))

    def names(self, folder: str) -> list[str]:
        """List the names of the files and directories directly under `folder`."""
        return [path.rpartition("/")[2] for path in self.glob(folder, "*")]

    def read_text(self, path: str) -> str:
        """Read a small file into a string."""
        stream = self._system.open(self._path(path))
        try:
            return stream.readAllBytes().decode(errors="replace")
        finally:
            stream.close()

    def create(
        self, path: str, content: bytes = b"", compression: str = "none"
    ) -> None:
        """Create a small file containing `content`."""
        stream = self._system.create(self._path(path), False)
        try:
            if compression != "none":
                factory_cls = getattr(
                    self._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
                )
                stream = (
                    factory_cls(self._system.getConf())
                    .getCodecByName(compression)
                    .createOutputStream(stream)
                )
            stream.write(content)
        finally:
            stream.close()

    def move(self, targets_by_source: Mapping[str, str]) -> None:
        """Move each source path to its target, in parallel because renames are slow on object stores."""
        num_threads = min(
            _MAX_MOVE_THREADS, 1 + len(targets_by_source) // _MOVES_PER_THREAD
        )
        parent_dirs = {
            target.rpartition("/")[0] for target in targets_by_source.values()
        }
        with ThreadPoolExecutor(num_threads) as pool:
            list(
                pool.map(
                    lambda parent: self._system.mkdirs(self._path(parent)), parent_dirs
                )
            )
            list(
                pool.map(
                    self._rename, targets_by_source.keys(), targets_by_source.values()
                )
            )

    def _rename(self, source: str, target: str) -> None:
        if self.exists(target):
            raise FileExistsError(target)
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")


def _get_hadoop_file_system(spark: SparkSession, location: str) -> tuple:
    """Return the Hadoop `FileSystem` for `location` and the Hadoop `Path` class."""
    path_cls = getattr(spark.sparkContext._jvm, "org.apache.hadoop.fs.Path")
    return (
        path_cls(location).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        ),
        path_cls,
    )
