"""Write text output in input order without a shuffle.

The task that reads an input split writes its output as one part file. Spark assigns splits to tasks
by size rather than position, so each part file is then renamed once to match its split number.
"""

from __future__ import annotations

import os
import posixpath
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from lowrank.functions.kernels import map_batches
from lowrank.session import get_shuffle_partitions, tuned
from lowrank.sources import storage
from lowrank.sources.mounted_parts import (
    ATTEMPTS_DIR,
    PART_FILE,
    is_uncompressed_mount,
    write_parts,
)
from lowrank.sources.splits import DEFAULT_PARTITION_NAME

_STAGING_DIR = "aside"
_LISTING_PARALLELISM_CONFIG_KEY = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)


class _PartFile(NamedTuple):
    """A staged part file, with its source split number and file name as encoded in the directory name."""

    folder: str
    name: str
    split_no: str
    file_name: str


def ensure_split_partitioning(lines: DataFrame) -> DataFrame:
    """Return ``lines`` unchanged if it has ``split_no``; otherwise add it by range partitioning on ``line_id`` (a shuffle)."""
    if "split_no" in lines.columns:
        return lines
    partitioned_df = lines.repartitionByRange(
        get_shuffle_partitions(lines.sparkSession), "line_id"
    )
    return partitioned_df.withColumn("split_no", F.spark_partition_id())


def write_by_split(
    df: DataFrame, path: str, line: Column, per_file: bool = False
) -> None:
    """Write one ``line`` per row to a new directory. Read in name order, the part files are sorted by ``line_id``.

    All rows of a ``split_no`` must be in one partition, as they are after reads, filters and broadcast
    joins; otherwise an error is raised. With ``per_file``, each ``file_name`` gets its own
    ``file_name=NAME`` directory. Nothing is published to ``path`` until every task has succeeded.
    """
    with _stage_parts(df, path, _part_name(per_file), line, per_file):
        pass


@contextmanager
def sift_by_split(
    df: DataFrame, path: str, line: Column, aside: Column, per_file: bool = False
) -> Iterator[DataFrame]:
    """Write rows with a null ``aside`` struct like ``write_by_split``, and yield the other rows' struct fields.

    A single pass produces both the text and this side output. The text is published only when the
    ``with`` block exits successfully.
    """
    schema = df.select(aside).schema[0].dataType
    # Cast strings to binary so that invalid UTF-8 survives the JSON round trip.
    field_types = (
        BinaryType() if isinstance(field.dataType, StringType) else field.dataType
        for field in schema
    )
    binary_schema = StructType(list(map(StructField, schema.names, field_types)))
    name = F.when(aside.isNull(), _part_name(per_file)).otherwise(_STAGING_DIR)
    text = F.when(aside.isNull(), line).otherwise(F.to_json(aside.cast(binary_schema)))
    with _stage_parts(df, path, name, text, per_file) as staging_dir:
        spark = df.sparkSession
        side_output_dir = f"{staging_dir}/part={_STAGING_DIR}"
        storage.make_folder(spark, side_output_dir)
        reader = spark.read.schema(binary_schema).options(
            mode="FAILFAST", maxStringLen=2**31 - 1
        )
        side_output_df = reader.json(storage.escape_glob(side_output_dir))
        yield side_output_df.select(
            *(side_output_df[field.name].cast(field.dataType) for field in schema)
        )


def _part_name(per_file: bool) -> Column:
    return F.concat(
        F.col("split_no").cast("string"),
        F.lit("-"),
        F.col("file_name") if per_file else F.lit(""),
    )


@contextmanager
def _stage_parts(
    df: DataFrame, path: str, name: Column, text: Column, per_file: bool
) -> Iterator[str]:
    """Stage output partitioned by ``name`` in a hidden directory next to ``path``, and publish on successful exit."""
    spark = df.sparkSession
    storage.require_absent(spark, path)
    temp_dir = storage.OwnedPath(
        spark, posixpath.join(posixpath.dirname(path.rstrip("/")), "_pending")
    )
    staging_dir = f"{temp_dir.path}/parts"
    local_root = (
        storage.mounted_path(spark, temp_dir.path)
        if per_file and is_uncompressed_mount(spark, path)
        else None
    )
    try:
        parts_df = df.select(name.alias("part"), text.alias("text"), "line_id")
        lines = parts_df.sortWithinPartitions("part", "line_id").drop("line_id")
        if local_root:
            storage.make_folder(spark, temp_dir.path)
            lines = map_batches(
                lines,
                partial(write_parts, local_root, _STAGING_DIR),
                "part string, text string",
            )
        lines.write.option("maxRecordsPerFile", 0).partitionBy("part").text(staging_dir)
        yield staging_dir
        if local_root:
            _publish_mounted(
                list(_list_mounted_parts(spark, staging_dir, local_root)),
                storage.mounted_path(spark, path),
            )
        else:
            _publish(
                spark, list(_list_written_parts(spark, staging_dir)), path, per_file
            )
        storage.write_bytes(spark, f"{path}/_SUCCESS", b"")
    finally:
        temp_dir.remove()


def _publish(
    spark: SparkSession, parts: list[_PartFile], path: str, per_file: bool
) -> None:
    target_dirs, renames = _plan_renames(parts, path, per_file)
    storage.map_concurrently(partial(storage.make_folder, spark), target_dirs)
    storage.rename_all(spark, renames)


def _publish_mounted(parts: list[_PartFile], path: str) -> None:
    target_dirs, renames = _plan_renames(parts, path, per_file=True)
    for target_dir in target_dirs:
        os.makedirs(target_dir, exist_ok=True)
    for source, target in renames.items():
        os.rename(source, target)


def _plan_renames(
    parts: list[_PartFile], path: str, per_file: bool
) -> tuple[set[str], dict[str, str]]:
    """Return the directories to create and a mapping of source to target paths."""
    if len({(part.split_no, part.file_name) for part in parts}) < len(parts):
        raise ValueError(
            "the rows of a split were spread over several tasks; repartition them by split_no"
        )
    pad_width = max([5, *(len(part.split_no) for part in parts)])
    part_counts = Counter(part.file_name for part in parts)
    target_dirs = {path}
    renames = {}
    for part in parts:
        target_dir = (
            f"{path}/file_name={part.file_name or DEFAULT_PARTITION_NAME}"
            if per_file
            else path
        )
        if per_file and part_counts[part.file_name] == 1:
            # A single part file needs no numbering, so rename its whole directory.
            renames[part.folder] = target_dir
        else:
            target_dirs.add(target_dir)
            extension = part.name[part.name.rindex(".txt") :]
            renames[f"{part.folder}/{part.name}"] = (
                f"{target_dir}/part-{part.split_no.zfill(pad_width)}{extension}"
            )
    return target_dirs, renames


def _list_mounted_parts(
    spark: SparkSession, staging_dir: str, local_root: str
) -> Iterator[_PartFile]:
    """Yield the part files from each task's committed attempt."""
    manifest_dir = f"{staging_dir}/part={ATTEMPTS_DIR}"
    storage.make_folder(spark, manifest_dir)
    for (attempt_id,) in spark.read.text(storage.escape_glob(manifest_dir)).collect():
        for part_dir in os.listdir(f"{local_root}/{attempt_id}"):
            yield _PartFile(
                f"{local_root}/{attempt_id}/{part_dir}",
                PART_FILE,
                *part_dir.removeprefix("part=").split("-", 1),
            )


def _list_written_parts(spark: SparkSession, staging_dir: str) -> Iterator[_PartFile]:
    """Yield the staged part files. Listing parallelism is capped, or Spark would launch one task per directory."""
    with tuned(
        spark, {_LISTING_PARALLELISM_CONFIG_KEY: spark.sparkContext.defaultParallelism}
    ):
        staged_df = spark.read.text(
            storage.escape_glob(staging_dir), recursiveFileLookup=True
        )
    for uri in staged_df.inputFiles():
        *_, part_dir, name = unquote(uri).split("/")
        if part_dir != f"part={_STAGING_DIR}":
            yield _PartFile(
                f"{staging_dir}/{part_dir}",
                name,
                *part_dir.removeprefix("part=").split("-", 1),
            )
