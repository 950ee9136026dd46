"""Persist models and other small state as single-row Parquet files, which Spark can also read as tables."""

from __future__ import annotations

import logging
import posixpath
from collections import deque

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession

from lowrank.functions.kernels import to_arrow, to_numpy
from lowrank.linalg.model import Model
from lowrank.sources import storage

log = logging.getLogger(__name__)


def write_record(spark: SparkSession, path: str, record: dict) -> None:
    """Write ``record`` to a new Parquet file with one column per key. NumPy arrays are stored as (nested) lists."""
    columns = {
        name: (
            to_arrow(value[None])
            if isinstance(value, np.ndarray)
            else pa.array([value])
        )
        for name, value in record.items()
    }
    buffer = pa.BufferOutputStream()
    pq.write_table(pa.table(columns), buffer, use_dictionary=False)
    storage.write_bytes(spark, path, buffer.getvalue().to_pybytes())


def read_record(spark: SparkSession, path: str) -> dict:
    table = pq.ParquetFile(pa.BufferReader(storage.read_bytes(spark, path))).read(
        use_threads=False
    )
    return {
        name: (
            to_numpy(column.chunk(0))[0]
            if _is_tensor(column.type)
            else column[0].as_py()
        )
        for name, column in zip(table.column_names, table.columns)
    }


def _is_tensor(dtype: pa.DataType) -> bool:
    return pa.types.is_list(dtype) and (
        pa.types.is_floating(dtype.value_type) or _is_tensor(dtype.value_type)
    )


def save_model(spark: SparkSession, model: Model, path: str) -> None:
    """Save the model's means, components, noise variance, row count and history losslessly."""
    write_record(spark, path, model.to_record())


def load_model(spark: SparkSession, path: str) -> Model:
    return Model.from_record(read_record(spark, path))


class RecordLog:
    """A directory of versioned records, where the highest complete version is current.

    Retains the last ``keep`` of the records written by this instance.
    """

    def __init__(self, spark: SparkSession, folder: str, keep: int = 3):
        self._spark = spark
        self._folder = folder
        self._keep = keep
        self._written: deque[storage.OwnedPath] = deque()

    def append(self, version: int, record: dict) -> None:
        target = storage.OwnedPath(
            self._spark, f"{self._folder}/{version:012d}", ".parquet"
        )
        write_record(self._spark, target.path, record)
        self._written.append(target)
        if len(self._written) > self._keep:
            self._written.popleft().remove()

    def latest(self) -> tuple[int, dict] | None:
        """Return the version and contents of the latest complete record, or ``None`` if there is none."""
        for path in reversed(storage.glob(self._spark, self._folder, "[0-9]*.parquet")):
            try:
                return int(posixpath.basename(path)[:12]), read_record(
                    self._spark, path
                )
            except pa.ArrowInvalid:
                log.warning("ignoring the incomplete record %s", path)
        return None
