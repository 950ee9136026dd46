"""Deterministic input splits for text files, and a lookup table of line offsets per split.

A scan tags each line with its split and an ordinal that increases within the split. Per-split counts
then convert ordinals to line numbers without a shuffle, regardless of how many tasks read a file.
"""

from __future__ import annotations

import posixpath
import re
from collections.abc import Mapping
from urllib.parse import unquote

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lowrank.operators.joins import LISTING_BROADCAST_BYTES, join_lookup
from lowrank.sources import storage

# Columns that uniquely identify a split within a scan.
SPLIT_KEY_COLUMNS = ("_path", "_split")

# The partition directory holding one file's parts, and Spark's placeholder for an empty partition value.
PARTITION_DIR_PATTERN = re.compile(r"/file_name=([^/]*)/[^/]*\Z")
DEFAULT_PARTITION_NAME = "__HIVE_DEFAULT_PARTITION__"

# Opening a file takes about as long as parsing this many bytes. Spark's much higher default would cause
# skew, with one task reading an entire large file and the others a few small files each.
OPEN_COST_BYTES = 16 << 10

# Settings that disable file splitting and packing, so each task reads exactly one file.
TASK_PER_FILE_CONFIG = {
    "spark.sql.files.maxPartitionBytes": 1 << 50,
    "spark.sql.files.openCostInBytes": 1 << 50,
    "spark.sql.files.maxPartitionNum": 2**31 - 1,
}

# Metadata key on `line_id` for the total number of lines read.
LINE_COUNT = "line_count"

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

# Extensions of files that Spark decompresses on read.
COMPRESSED_EXTENSIONS = (
    ".bz2",
    ".deflate",
    ".gz",
    ".gzip",
    ".lz4",
    ".snappy",
    ".zst",
    ".zstd",
)

_SPLIT_COLUMN_TYPES = {
    "_path": pa.string(),
    "_split": pa.int64(),
    "file_name": pa.string(),
    "split_no": pa.int64(),
    "_to_line_no": pa.int64(),
    "_to_line_id": pa.int64(),
    "_marked_at": pa.int64(),
}


def scan_with_fixed_splits(
    spark: SparkSession, path: str, settings: Mapping[str, int] | None = None
) -> DataFrame:
    """Read each ``line`` under ``path`` with its split key and ``_file_bytes``, using deterministic partitioning.

    A DataFrame lists its files once, but Spark recomputes the splits for every job from the current
    config and executor count. It takes these from the session that created the scan, so the files
    are read through a private clone of the session that no other code can modify.
    """
    parallelism = spark.sparkContext.defaultParallelism
    defaults = {
        "spark.sql.files.openCostInBytes": OPEN_COST_BYTES,
        "spark.sql.files.minPartitionNum": parallelism,
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism,
    }
    scan_config = {
        key: spark.conf.get(key, None) or value for key, value in defaults.items()
    } | dict(settings or {})
    cloned_session = spark._jsparkSession.cloneSession()
    for key, value in scan_config.items():
        cloned_session.conf().set(key, str(value))
    text_df = DataFrame(
        cloned_session.read()
        .option("lineSep", "\n")
        .option("recursiveFileLookup", "true")
        .text(path),
        spark,
    )
    scan_df = text_df.select(
        "_metadata.file_path",
        "_metadata.file_block_start",
        "_metadata.file_size",
        "value",
    )
    # A union runs in the session of its left side. The optimiser prunes that side because it is empty.
    empty_df = spark.sql(
        "SELECT '' AS _path, 0L AS _split, 0L AS _file_bytes, '' AS line WHERE false"
    )
    return empty_df.union(scan_df)


def with_ordinals(scan_df: DataFrame) -> DataFrame:
    """Add each line's ``_ordinal`` and its size as ``_bytes``."""
    return scan_df.withColumns(
        {"_ordinal": F.monotonically_increasing_id(), "_bytes": F.octet_length("line")}
    )


def collapse_unselected_lines(
    lines: DataFrame, condition: Column, *group_columns: Column
) -> DataFrame:
    """Keep lines matching ``condition``; aggregate the rest into one null line per split and group, with ``_lines`` and ``_bytes`` totals."""
    line_keys = F.when(condition, F.col("_ordinal")).alias("_kept"), F.when(
        condition, F.col("line")
    ).alias("line")
    aggregates = (
        F.min("_ordinal").alias("_ordinal"),
        F.count("*").alias("_lines"),
        F.sum("_bytes").alias("_bytes"),
    )
    return (
        lines.groupBy(*SPLIT_KEY_COLUMNS, "_file_bytes", *line_keys, *group_columns)
        .agg(*aggregates)
        .drop("_kept")
    )


class SplitTable:
    """A lookup table with one row per input split, which is no more than Spark itself holds to plan the scan.

    ``lines`` must have ordinals and may be pre-aggregated by ``collapse_unselected_lines``. ``first_number``
    is the first non-null value of ``number`` in input order. A file is checked for a byte-order mark
    (BOM) only if ``matters`` is true for its first line.
    """

    def __init__(
        self,
        lines: DataFrame,
        number: Column | None = None,
        matters: Column | bool = True,
    ):
        number = F.lit(0) if number is None else number
        split_stats_df = lines.groupBy(*SPLIT_KEY_COLUMNS, "_file_bytes").agg(
            F.min("_ordinal").alias("first"),
            (F.sum("_lines") if "_lines" in lines.columns else F.count("*")).alias(
                "lines"
            ),
            F.sum("_bytes").alias("bytes"),
            F.min_by(number, F.when(number.isNotNull(), F.col("_ordinal"))).alias(
                "number"
            ),
            F.min_by(F.lit(matters), "_ordinal").alias("matters"),
        )
        splits = _sort_and_number_splits(split_stats_df.toArrow().to_pandas())
        has_bom = _starts_with_bom(lines.sparkSession, splits)
        offsets = splits.assign(_marked_at=np.where(has_bom, splits["first"], -1))
        self._places = pa.table(
            {
                name: pa.array(offsets[name].tolist(), dtype)
                for name, dtype in _SPLIT_COLUMN_TYPES.items()
            }
        )
        self._lookup = lines.sparkSession.createDataFrame(self._places)
        self.n_lines = int(splits["lines"].sum())
        self.has_marks = bool(has_bom.any())
        self.first_number = next(map(int, splits["number"].dropna()), None)

    def with_marks(self, lines: DataFrame) -> DataFrame:
        """The lines of the same scan, with the byte-order marks that Spark drops."""
        return self._placed(lines, restore_marks=True).select(*lines.columns)

    def numbered(self, lines: DataFrame, restore_marks: bool = True) -> DataFrame:
        """Replace the same scan's internal columns with ``line_id``, ``file_name``, ``line_no`` and ``split_no``."""
        numbered_df = self._placed(lines, restore_marks).selectExpr(
            "_ordinal + _to_line_id AS line_id",
            "file_name",
            "_ordinal + _to_line_no AS line_no",
            "split_no",
            *lines.drop(
                *SPLIT_KEY_COLUMNS, "_ordinal", "_file_bytes", "_bytes", "_lines"
            ).columns,
        )
        return numbered_df.withMetadata("line_id", {LINE_COUNT: self.n_lines})

    def _placed(self, lines: DataFrame, restore_marks: bool) -> DataFrame:
        join_options = {
            "lookup_bytes": self._places.nbytes,
            "broadcast_bytes": LISTING_BROADCAST_BYTES,
        }
        joined_df = join_lookup(
            lines,
            self._lookup,
            SPLIT_KEY_COLUMNS,
            reused=True,
            together="split_no",
            **join_options,
        )
        if not (restore_marks and self.has_marks):
            return joined_df
        bom_prefix = F.when(
            F.col("_ordinal") == F.col("_marked_at"), BYTE_ORDER_MARK
        ).otherwise("")
        return joined_df.withColumn("line", F.concat(bom_prefix, "line"))


def _starts_with_bom(spark: SparkSession, splits: pd.DataFrame) -> np.ndarray:
    """Return a boolean mask selecting the first split of each file that starts with a BOM.

    A BOM leaves three bytes of the file size unaccounted for, or two if there is no trailing newline.
    This check does not work for compressed or partially read files, so those are opened and their
    first three decompressed bytes are inspected.
    """
    missing_bytes = splits["_file_bytes"] - (splits["bytes"] + splits["lines"]).groupby(
        splits["_path"]
    ).transform("sum")
    is_candidate = ((splits["_split"] == 0) & splits["matters"]).to_numpy(bool)
    is_compressed = np.array(
        [path.lower().endswith(COMPRESSED_EXTENSIONS) for path in splits["_path"]], bool
    )
    needs_read = is_candidate & (is_compressed | missing_bytes.isna().to_numpy())
    bom = BYTE_ORDER_MARK.encode()
    has_bom = is_candidate & missing_bytes.isin([2, 3]).to_numpy()
    paths = map(unquote, splits["_path"][needs_read])
    has_bom[needs_read] = storage.map_concurrently(
        lambda path: storage.read_decompressed_head(spark, path, len(bom)) == bom, paths
    )
    return has_bom


def _sort_and_number_splits(splits: pd.DataFrame) -> pd.DataFrame:
    """Sort and number the splits, and add the offsets that convert ordinals to line numbers."""
    paths = [unquote(uri) for uri in splits["_path"]]
    splits = splits.assign(
        file_name=_get_relative_file_names(paths),
        part=[_sort_key(path) for path in paths],
    )
    splits = splits.assign(file=splits["file_name"].map(_sort_key)).sort_values(
        ["file", "part", "_split"]
    )
    end_ordinal = splits["first"] + splits["lines"]
    return splits.assign(
        split_no=np.arange(len(splits)),
        _to_line_no=splits.groupby("file_name")["lines"].cumsum() - end_ordinal,
        _to_line_id=splits["lines"].cumsum() - end_ordinal,
    )


def _get_relative_file_names(paths: list[str]) -> list[str]:
    """Return each path relative to the common parent directory, or its ``file_name`` partition value if present."""
    root_length = posixpath.commonprefix(paths).rfind("/") + 1

    def get_file_name(path: str) -> str:
        match = PARTITION_DIR_PATTERN.search(path)
        return (
            unquote(match[1]).removeprefix(DEFAULT_PARTITION_NAME)
            if match
            else path[root_length:]
        )

    return [get_file_name(path) for path in paths]


def _sort_key(name: str) -> str:
    """Zero-pad Spark part numbers so that ``part-100000`` sorts after ``part-99999``."""
    return re.sub(r"part-(\d{5,})", lambda match: f"part-{match[1]:0>12}", name)
