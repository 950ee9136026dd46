"""Utilities for small files on any Spark-accessible file system, using Hadoop's ``FileSystem`` API."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from types import SimpleNamespace

from pyspark.sql import SparkSession

# Maximum number of in-flight file system calls in `map_concurrently`.
MAX_CONCURRENT_CALLS = 32


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI. Paths without a scheme resolve against the default file system."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toString()


def mounted_path(spark: SparkSession, path: str) -> str | None:
    """Return the local OS path for a ``file:`` path, or ``None`` for any other file system."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    uri = fs.makeQualified(hadoop_path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def size(spark: SparkSession, paths: Iterable[str]) -> int:
    """Return the total size in bytes of the given files or directories."""
    resolved_paths = (_get_fs_and_path(spark, path) for path in paths)
    return sum(
        fs.getContentSummary(hadoop_path).getLength()
        for fs, hadoop_path in resolved_paths
    )


def require_absent(spark: SparkSession, *paths: str) -> None:
    """Raise ``FileExistsError`` if any path exists, so a job can fail before doing any work."""
    for path in paths:
        if exists(spark, path):
            raise FileExistsError(f"{path} already exists")


def build_output_paths(
    spark: SparkSession, prefix: str, *names: str
) -> SimpleNamespace:
    """Return a namespace of ``<prefix>_<name>`` paths, raising if any of them already exists."""
    paths = {name: f"{prefix}_{name}" for name in names}
    require_absent(spark, *paths.values())
    return SimpleNamespace(**paths)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return "".join(f"\\{char}" if char in "*?[]{}" else char for char in path)


def glob(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the paths under ``folder`` that match ``pattern``, sorted by name."""
    fs, hadoop_path = _get_fs_and_path(spark, f"{escape_glob(folder)}/{pattern}")
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def read_bytes(spark: SparkSession, path: str) -> bytes:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def read_decompressed_head(spark: SparkSession, path: str, count: int) -> bytes:
    """Read the first ``count`` bytes of a file, decompressing it as Spark's readers would."""
    codecs = getattr(spark._jvm, "org.apache.spark.io.HadoopCodecStreams")
    stream = codecs.createInputStream(
        spark._jsc.hadoopConfiguration(), _get_fs_and_path(spark, path)[1]
    )
    try:
        return bytes(stream.readNBytes(count))
    finally:
        stream.close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write to a hidden temporary file and rename it, so readers never see a partial write."""
    require_absent(spark, path)
    parent_dir, separator, _ = path.rpartition("/")
    temp_path = f"{parent_dir}{separator}_pending-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    rename(spark, temp_path, path)


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def rename(spark: SparkSession, source: str, target: str) -> None:
    _make_rename_fn(spark, source)(source, target)


def rename_all(spark: SparkSession, moves: Mapping[str, str]) -> None:
    """Rename each source path in ``moves`` to its target. All paths must be on the same file system."""
    if moves:
        map_concurrently(
            _make_rename_fn(spark, next(iter(moves))), moves, moves.values()
        )


def _make_rename_fn(spark: SparkSession, example: str) -> Callable[[str, str], None]:
    fs = _get_fs_and_path(spark, example)[0]
    path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")

    def rename_path(source: str, target: str) -> None:
        if not fs.rename(path_class(source), path_class(target)):
            raise OSError(f"could not rename {source} to {target}")

    return rename_path


def map_concurrently(func: Callable, *iterables: Iterable) -> list:
    """Map ``func`` over ``iterables`` in a thread pool, since remote file system calls are I/O-bound."""
    with ThreadPoolExecutor(MAX_CONCURRENT_CALLS) as pool:
        return list(pool.map(func, *iterables))


class OwnedPath:
    """A unique, randomly named path. Anything there was created by this run, so it is safe to delete."""

    def __init__(self, spark: SparkSession, prefix: str, suffix: str = ""):
        self._spark = spark
        self.path = f"{prefix}-{uuid.uuid4().hex}{suffix}"

    def remove(self) -> None:
        fs, hadoop_path = _get_fs_and_path(self._spark, self.path)
        fs.delete(hadoop_path, True)
