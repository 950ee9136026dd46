"""Read text files as numbered lines that can be rescanned instead of materialized.

Headerless matrices have no keys, so a row is identified by its position. Spark does not guarantee
row order, so the position is captured in a column at read time.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lowrank.functions.kernels import Batches, map_batches
from lowrank.session import materialize, tuned
from lowrank.sources.splits import (
    TASK_PER_FILE_CONFIG,
    SplitTable,
    collapse_unselected_lines,
    scan_with_fixed_splits,
    with_ordinals,
)

# Stopping a task early forces a Python worker restart, which costs about as much as scanning this many
# bytes. Only larger files are read partially, and each task stops searching for a header's end at this limit.
HEAD_BYTES = 64 << 20
HEAD_BATCH_BYTES = 256 << 10

Parser = Callable[[DataFrame], DataFrame]


class TextFiles:
    """A file, directory or glob whose listing and splits are computed once. The files must not change afterwards.

    Lines have the columns ``line_id, file_name, line_no, split_no, line``. ``line_no`` is zero-based within a
    file; ``line_id`` and ``split_no`` are zero-based across all files in name order. Each split is read by
    a single task. LF is the only line terminator, so CRs are preserved, as are byte-order marks (BOMs),
    even in compressed files. Part files in a ``file_name=NAME`` directory are read as a single file NAME.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path
        self._scan = scan_with_fixed_splits(spark, path)
        self._splits: SplitTable | None = None

    @property
    def unnumbered(self) -> DataFrame:
        """The ``line`` column without line numbers, which avoids a counting pass."""
        return self._scan.select("line")

    def lines(self) -> DataFrame:
        """Return the numbered lines, reread on each action. Runs a counting pass if counts are not yet cached."""
        self._splits = self._splits or SplitTable(with_ordinals(self._scan))
        return self._splits.numbered(with_ordinals(self._scan))

    def store(
        self, parser: Parser, number: Column | None = None
    ) -> tuple[DataFrame, int | None]:
        """Parse, checkpoint and number the lines. Return the result and its first non-null ``number``.

        ``parser`` must preserve the internal, underscore-prefixed columns, and may collapse several lines
        into one row as ``collapse_unselected_lines`` does. BOMs are only detected once the lines are
        counted, so input that contains any is parsed a second time.
        """
        raw_df = with_ordinals(self._scan)
        parsed_df = materialize(parser(raw_df))
        self._splits = SplitTable(parsed_df, number)
        first_number = self._splits.first_number
        if self._splits.has_marks:
            parsed_df = materialize(parser(self._splits.with_marks(raw_df)))
            first_number = SplitTable(parsed_df, number, matters=False).first_number
        return self._splits.numbered(parsed_df, restore_marks=False), first_number

    def heads(self, line_filter: Column, stop_condition: Column) -> DataFrame:
        """Return each file's lines that match ``line_filter``, at least up to the first ``stop_condition`` match.

        Both are predicates on ``line``, and ``stop_condition`` must imply ``line_filter``. The columns are
        ``file_name, line_no, line``. Every file has a row for line 0, with null text if it fails the filter.
        Large files are read only to the end of the header. Small files, and large ones whose header does not
        end early, are scanned split by split. If all files are small, this also caches the counts for ``lines``.
        """
        is_large = F.col("_file_bytes") > HEAD_BYTES
        if self._scan.filter(is_large).rdd.getNumPartitions():
            prefixes_df = self._starts(is_large, line_filter, stop_condition)
            status_df = prefixes_df.groupBy("_path").agg(
                F.bool_or(_is_head_end(stop_condition)).alias("ended")
            )
            is_incomplete = F.col("_path").isin(
                [path for path, _ in status_df.filter("NOT ended").collect()]
            )
            scanned_df = collapse_unselected_lines(
                with_ordinals(self._scan.filter(~is_large | is_incomplete)), line_filter
            )
            headers_df = materialize(
                scanned_df.union(prefixes_df.filter(~is_incomplete))
            )
            splits = SplitTable(headers_df, matters=F.col("line").isNotNull())
        else:
            headers_df = materialize(
                collapse_unselected_lines(with_ordinals(self._scan), line_filter)
            )
            splits = self._splits = SplitTable(headers_df)
        return (
            splits.numbered(headers_df)
            .filter("line IS NOT NULL OR line_no = 0")
            .select("file_name", "line_no", "line")
        )

    def _starts(
        self, file_filter: Column, line_filter: Column, stop_condition: Column
    ) -> DataFrame:
        """Read and collapse the leading lines of the matching files, using one task per file that stops early."""
        lines_df = with_ordinals(
            scan_with_fixed_splits(
                self._spark, self._path, TASK_PER_FILE_CONFIG
            ).filter(file_filter)
        )
        lines_df = lines_df.withColumns(
            {
                "_file_bytes": F.lit(None).cast("bigint"),
                "_ends": _is_head_end(stop_condition),
            }
        )
        with tuned(
            self._spark,
            {"spark.sql.execution.arrow.maxBytesPerBatch": HEAD_BATCH_BYTES},
        ):
            prefixes_df = map_batches(
                lines_df,
                partial(_take_head_batches, HEAD_BYTES),
                lines_df.schema.toNullable(),
            )
            return materialize(collapse_unselected_lines(prefixes_df, line_filter))


def _is_head_end(stop_condition: Column) -> Column:
    """Match a header's last line. Skips a task's first line (low 33 ordinal bits are 0), which may have lost a BOM."""
    return F.coalesce(stop_condition, F.lit(False)) & (
        F.col("_ordinal") % (1 << 33) > 0
    )


def _take_head_batches(most_bytes: int, batches: Batches) -> Batches:
    for batch in batches:
        end_index = pc.index(batch["_ends"], True).as_py()
        yield batch if end_index < 0 else batch.slice(0, end_index + 1)
        most_bytes -= batch["line"].nbytes
        if end_index >= 0 or most_bytes <= 0:
            return
