"""Streaming dimensionality reduction for text rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from lowrank.functions.vectors import spread
from lowrank.operators.matrix_text import diagnose_lines, parse_rows
from lowrank.operators.rows import times
from lowrank.sources.matrix_files import read_components


class LineProjection:
    """Projects a stream's ``line`` column onto components read from a text file, preserving the ``keys`` columns.

    Projected rows and quarantined lines are two partitions of the same file sink. The sink's log commits
    both atomically, so every line is written to exactly one of them, exactly once.
    """

    def __init__(
        self,
        spark: SparkSession,
        components_path: str,
        output_dir: str,
        keys: str = "line_id bigint, file_name string",
    ):
        self._spark, self._folder = spark, output_dir
        self._key_schema = keys
        self._keys = StructType.fromDDL(keys).names
        self._components = read_components(spark, components_path)
        self._coordinates = [f"c{index}" for index in range(self._components.shape[1])]

    def writer(self, lines_df: DataFrame) -> DataStreamWriter:
        width, dim = self._components.shape
        is_quarantined = F.col("reason").isNotNull()
        validated_df = diagnose_lines(parse_rows(lines_df), width)
        projected_df = validated_df.withColumn(
            "reduced",
            times(F.when(~is_quarantined, F.col("features")), self._components),
        )
        output_df = projected_df.select(
            *self._keys,
            *spread("reduced", "c", dim),
            "reason",
            "bad_field",
            F.when(is_quarantined, F.col("line")).alias("line"),
            is_quarantined.alias("quarantined"),
        )
        sink = output_df.writeStream.format("parquet").partitionBy("quarantined")
        return sink.options(
            path=f"{self._folder}/lines",
            checkpointLocation=f"{self._folder}/checkpoint",
        )

    def reduced(self) -> DataFrame:
        """Return the keys and projected coordinates of all valid lines processed so far."""
        return (
            self._outcome()
            .filter("NOT quarantined")
            .select(*self._keys, *self._coordinates)
        )

    def quarantine(self) -> DataFrame:
        """Return all lines quarantined so far, with their rejection reasons."""
        return (
            self._outcome()
            .filter("quarantined")
            .select(*self._keys, "reason", "bad_field", "line")
        )

    def _outcome(self) -> DataFrame:
        coordinate_schema = ", ".join(f"{name} double" for name in self._coordinates)
        validation_schema = (
            "reason string, bad_field int, line string, quarantined boolean"
        )
        schema = f"{self._key_schema}, {coordinate_schema}, {validation_schema}"
        return self._spark.read.schema(schema).parquet(f"{self._folder}/lines")
