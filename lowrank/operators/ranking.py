"""Row numbering and deduplication within groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A window partition in `with_row_number` holds at most 2 ** ROW_BITS rows or 2 ** COUNT_BITS bucket counts.
ROW_BITS = 16
COUNT_BITS = 24


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_by: str, output: str
) -> DataFrame:
    """Add a 0-based row number per group, ordered by an integer column that is unique within the group.

    A plain ``row_number`` would sort a whole group in one task. Instead, rows are numbered within small
    buckets of consecutive IDs, then offset by the row count of the preceding buckets, which is computed
    recursively in the same way. ``df`` is scanned more than once.
    """
    weighted_df = df.withColumns(
        {"_id": F.col(order_by).cast("bigint"), "_weight": F.lit(1)}
    )
    return _with_preceding_weight(weighted_df, list(keys), 64, ROW_BITS).select(
        *df.columns, F.col("_before").alias(output)
    )


def _with_preceding_weight(
    df: DataFrame, keys: list[str], id_bits: int, window_bits: int
) -> DataFrame:
    """Add ``_before``, the total ``_weight`` of the group's rows with a lower ``_id``."""
    if id_bits <= window_bits:
        return df.withColumn("_before", _running_total(keys))
    bucketed_df = df.withColumn("_range", F.shiftright("_id", window_bits))
    bucket_totals_df = bucketed_df.groupBy(*keys, F.col("_range").alias("_id")).agg(
        F.sum("_weight").alias("_weight")
    )
    offsets_df = _with_preceding_weight(
        bucket_totals_df, keys, id_bits - window_bits, COUNT_BITS
    ).select(*keys, F.col("_id").alias("_range"), F.col("_before").alias("_offset"))
    running_totals_df = bucketed_df.withColumn(
        "_before", _running_total([*keys, "_range"])
    )
    joined_df = running_totals_df.join(offsets_df, [*keys, "_range"])
    return joined_df.withColumn("_before", F.col("_before") + F.col("_offset")).drop(
        "_range", "_offset"
    )


def _running_total(keys: list[str]) -> Column:
    window = (
        Window.partitionBy(*keys)
        .orderBy("_id")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum("_weight").over(window) - F.col("_weight")


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row that sorts last by ``order_by``.

    Partial aggregation runs before the shuffle, so even a hot key shuffles only one row per task.
    """
    value_columns = [
        column for column in df.columns if column not in (*keys, *order_by)
    ]
    latest_df = df.groupBy(*keys).agg(
        F.max(F.struct(*order_by, *value_columns)).alias("_winner")
    )
    return latest_df.select(*keys, "_winner.*").select(*df.columns)
