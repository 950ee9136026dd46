"""Spark session utilities: configuration, shared storage, caching and shipping this package to executors."""

from __future__ import annotations

import io
import tempfile
import threading
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from lowrank.sources import storage

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"

_shipped_contexts = weakref.WeakSet()
_ship_lock = threading.Lock()


def session_builder(name: str = "lowrank") -> SparkSession.Builder:
    """Return a session builder with the recommended settings. The library also works with any other session."""
    return (
        SparkSession.builder.appName(name)
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
    )


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names. Only a local session may go without one."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir.rstrip("/")
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            f"set {SHARED_DIR_CONFIG_KEY} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="lowrank-"))
    return sc.getCheckpointDir()


def make_unique_path(spark: SparkSession, name: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/lowrank-{uuid.uuid4().hex}/{name}"


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into a reliable checkpoint, which survives executor loss."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_dir(df.sparkSession))
    return df.checkpoint()


@contextmanager
def tuned(spark: SparkSession, settings: Mapping[str, int | bool]) -> Iterator[None]:
    """Apply performance settings for the duration of the block, skipping any that the user has already set."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for the duration of the block, unless the caller has already persisted it.

    The cache spills to disk, and partitions on a lost executor are recomputed from lineage.
    """
    if df.storageLevel != StorageLevel.NONE:
        yield df
        return
    with tuned(
        df.sparkSession,
        {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": True},
    ):
        df.persist(StorageLevel.MEMORY_AND_DISK_DESER)
    try:
        yield df
    finally:
        df.unpersist()


@contextmanager
def side_jobs(spark: SparkSession) -> Iterator[Callable[..., None]]:
    """Yield ``submit(action, *args, **kwargs)``, which runs a Spark action concurrently in the caller's job group.

    This lets small writes use the cores that a large write leaves idle. On exit, the block waits for
    all submitted actions, even after an error, and raises if any of them failed.
    """
    futures = []
    with ThreadPoolExecutor() as pool:

        def submit(action: Callable, *args, **kwargs) -> None:
            futures.append(
                pool.submit(inheritable_thread_target(spark)(action), *args, **kwargs)
            )

        yield submit
    for future in futures:
        future.result()


def ship_package(spark: SparkSession) -> None:
    """Add this package to the executors' Python path, once per application.

    Skipped if the package was imported from an archive, since ``--py-files`` has already distributed it.
    """
    package_dir = Path(__file__).parent
    with _ship_lock:
        if spark.sparkContext in _shipped_contexts or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    source.relative_to(package_dir.parent).as_posix(),
                    source.read_bytes(),
                )
        path = make_unique_path(spark, f"{package_dir.name}-{uuid.uuid4().hex}.zip")
        storage.write_bytes(spark, path, buffer.getvalue())
        spark.sparkContext.addPyFile(storage.qualify_path(spark, path))
        _shipped_contexts.add(spark.sparkContext)
