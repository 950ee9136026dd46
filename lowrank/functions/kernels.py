"""Arrow/NumPy interop for matrix products that have no built-in SQL function.

As a single expression, a product with more than a few dozen terms exceeds the JVM's compilation
limit, and higher-order functions are interpreted element by element. One BLAS call per batch is
faster for all but the smallest products.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lowrank.errors import BadInputError
from lowrank.functions.vectors import ColumnOrName
from lowrank.session import ship_package

Batches = Iterator[pa.RecordBatch]


def to_numpy(array: pa.Array) -> np.ndarray:
    """Convert an Arrow array to NumPy, with a row axis plus one axis per list level. Null elements become NaN."""
    if not (pa.types.is_list(array.type) or pa.types.is_large_list(array.type)):
        return array.to_numpy(zero_copy_only=False)
    if array.null_count:
        raise BadInputError("a vector is null")
    lengths = pc.min_max(array.value_lengths()).as_py()
    if lengths["min"] != lengths["max"]:
        raise BadInputError(
            f"vectors differ in width, from {lengths['min']} to {lengths['max']}"
        )
    values = to_numpy(array.flatten())
    return values.reshape(len(array), lengths["max"] or 0, *values.shape[1:])


def to_arrow(values: np.ndarray | dict[str, np.ndarray]) -> pa.Array:
    """Convert a NumPy array to Arrow (the inverse of ``to_numpy``). A dictionary of arrays becomes a struct."""
    if isinstance(values, dict):
        return pa.StructArray.from_arrays(
            [to_arrow(field) for field in values.values()], list(values)
        )
    if values.ndim == 1:
        return pa.array(values)
    n_rows, length, *inner_shape = values.shape
    offsets = np.arange(n_rows + 1, dtype=np.int32) * length
    return pa.ListArray.from_arrays(
        offsets, to_arrow(values.reshape(n_rows * length, *inner_shape))
    )


def null_to_empty(vector: ColumnOrName) -> Column:
    """Replace null vectors with empty ones. Spark's Arrow writer takes quadratic time on consecutive null lists."""
    return F.coalesce(vector, F.array())


def apply_batched(
    function: Callable[[np.ndarray], np.ndarray | dict],
    return_type: str,
    vector: ColumnOrName,
) -> Column:
    """Apply a NumPy function to batches of vectors. Returns null for null or empty vectors."""

    def evaluate(vectors: pa.Array) -> pa.Array:
        non_empty = to_numpy(vectors.value_lengths()) > 0
        if not non_empty.any():
            return pa.nulls(len(non_empty))
        if non_empty.all():
            return to_arrow(function(to_numpy(vectors)))
        results = to_arrow(function(to_numpy(vectors.filter(non_empty))))
        return results.take(pa.array(np.cumsum(non_empty) - 1, mask=~non_empty))

    return arrow_function(evaluate, return_type)(null_to_empty(vector))


def arrow_function(
    function: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Ship this package to the executors and wrap ``function`` in an ``arrow_udf``."""
    ship_package(SparkSession.active())
    return F.arrow_udf(function, return_type)


def map_batches(
    df: DataFrame, function: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Ship this package to the executors and apply ``function`` with ``mapInArrow``."""
    ship_package(df.sparkSession)
    return df.mapInArrow(function, schema)


def coalesce_batches(batches: Iterable[pa.RecordBatch], target_bytes: int) -> Batches:
    """Concatenate consecutive batches until they reach ``target_bytes``, skipping empty ones."""
    pending, pending_bytes = [], 0
    for batch in filter(len, batches):
        pending.append(batch)
        pending_bytes += batch.nbytes
        if pending_bytes >= target_bytes:
            yield pa.concat_batches(pending) if len(pending) > 1 else batch
            pending, pending_bytes = [], 0
    if pending:
        yield pa.concat_batches(pending)
