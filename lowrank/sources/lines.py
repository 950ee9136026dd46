"""Read text files into DataFrames of numbered lines, and write them back as text.

These writers accept any partitioning and sort the rows. Rows that still have their input
partitioning need no global sort; see ``split_sink``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lowrank.operators.joins import LISTING_BROADCAST_BYTES, join_lookup
from lowrank.session import materialize, get_shuffle_partitions
from lowrank.sources.mounted_parts import is_uncompressed_mount
from lowrank.sources.split_sink import write_by_split
from lowrank.sources.splits import LINE_COUNT
from lowrank.sources.text_files import TextFiles

# Minimum and maximum target number of lines per part file.
LINES_PER_PART = (10_000, 4_000_000)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, directory or glob as ``line_id, file_name, line_no, line`` (see ``TextFiles``).

    Lines are counted once, without being persisted or shuffled. Large files are read by multiple tasks.
    """
    return TextFiles(spark, path).lines().drop("split_no")


def add_file_row_numbers(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` and add ``row_no``, a zero-based index over the remaining rows of each file.

    All rows of a ``split_no`` must be in one partition. They are counted locally, so only the counts are shuffled.
    """
    sorted_df = rows.sortWithinPartitions("split_no", "file_name", "line_id")
    ranked_df = materialize(
        sorted_df.withColumn("_rank", F.monotonically_increasing_id())
    )
    counts_df = ranked_df.groupBy("file_name", "split_no").agg(
        F.count("*").alias("n"), F.max("_rank").alias("last")
    )
    offset = (
        F.sum("n").over(Window.partitionBy("file_name").orderBy("split_no"))
        - 1
        - F.col("last")
    )
    offsets_df = materialize(
        counts_df.select("file_name", "split_no", offset.alias("_shift"))
    )
    joined_df = join_lookup(
        ranked_df,
        offsets_df,
        ["file_name", "split_no"],
        broadcast_bytes=LISTING_BROADCAST_BYTES,
    )
    return joined_df.select(
        *rows.columns, (F.col("_rank") + F.col("_shift")).alias("row_no")
    )


def write_lines(
    df: DataFrame,
    path: str,
    line: Column,
    order_by: str | None = None,
    single_file: bool = False,
) -> None:
    """Write one line per row to a new directory. Read in name order, the part files are sorted by ``order_by``.

    Part files are written in parallel. ``single_file`` is opt-in because it requires a single writer
    task; the lines are still computed in parallel before the shuffle.
    """
    if single_file and order_by:
        lines = (
            df.select(line.alias("_line"), order_by)
            .repartition(1)
            .sortWithinPartitions(order_by)
            .select("_line")
        )
    elif single_file:
        lines = df.select(line).repartition(1)
    else:
        lines = (_sort_by_column(df, order_by) if order_by else df).select(line)
    lines.write.text(path)


def _sort_by_column(df: DataFrame, column: str) -> DataFrame:
    """Sort by ``column``. Line IDs are uniform over a known range, so sorting by them needs no sampling pass."""
    n_lines = df.schema[column].metadata.get(LINE_COUNT)
    if not n_lines:
        return df.orderBy(column)
    min_lines, max_lines = LINES_PER_PART
    lines_per_partition = min(
        max(math.ceil(n_lines / get_shuffle_partitions(df.sparkSession)), min_lines),
        max_lines,
    )
    n_partitions = math.ceil(n_lines / lines_per_partition)
    partition_id = F.expr(
        f"int(least(greatest(`{column}` div {lines_per_partition}, 0), {n_partitions - 1}))"
    )
    return df.repartitionById(n_partitions, partition_id).sortWithinPartitions(column)


def write_line_files(df: DataFrame, path: str, line: Column, order_by: str) -> None:
    """Write one ``file_name=NAME`` partition directory per ``file_name``, with lines sorted by ``order_by``.

    Range partitioning splits a large file into multiple part files. File creation has a fixed cost
    regardless of size, so partitions are not coalesced, and file names are ordered by hash to
    distribute small files across tasks.
    """
    sort_columns = ("file_name", order_by)
    partitioned_df = df.repartitionByRange(
        get_shuffle_partitions(df.sparkSession), F.xxhash64("file_name"), *sort_columns
    )
    if is_uncompressed_mount(df.sparkSession, path):
        file_name = F.coalesce(F.col("file_name").cast("string"), F.lit(""))
        parts_df = partitioned_df.select(
            file_name, F.spark_partition_id(), order_by, line
        )
        write_by_split(
            parts_df.toDF("file_name", "split_no", "line_id", "line"),
            path,
            F.col("line"),
            per_file=True,
        )
    else:
        partitioned_df.sortWithinPartitions(*sort_columns).select(
            "file_name", line
        ).write.partitionBy("file_name").text(path)
