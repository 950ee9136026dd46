"""Matrix products with a per-row model, such as after a join with a model table.

Each model is serialized as a JSON string. If all models can be broadcast, each row holds only a
lookup key; otherwise it holds the full string. Each batch deserializes only its distinct models.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache, lru_cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column
from pyspark.sql import functions as F

from lowrank.functions.kernels import arrow_function, to_arrow, to_numpy
from lowrank.linalg.axes import squared_norms
from lowrank.linalg.model import Model

# Per-task budget, in bytes, for caching deserialized models across batches.
DECODED_BYTES = 64 << 20

# Returns the named part of each row's model, stacked into one array.
ModelPartGetter = Callable[[str], np.ndarray]


def pack_model(*columns: str) -> Column:
    """Losslessly serialize the given model table columns into one JSON string."""
    return F.to_json(F.struct(*columns))


@dataclass(frozen=True)
class RowModels:
    """Applies per-row models from a column of serialized models or keys into the ``shared`` broadcast."""

    shared: Broadcast | None = None

    def project(self, vector_col: str, model_col: str) -> Column:
        """Multiply each uncentred vector by its model's ``components``."""

        def project(rows: np.ndarray, get_part: ModelPartGetter) -> np.ndarray:
            return _batched_matmul(rows, get_part("components"))

        return _apply_by_model(
            project, "array<double>", self.shared, vector_col, model_col
        )

    def score(self, vector_col: str, model_col: str) -> Column:
        """Compute each vector's ``latent`` scores and squared reconstruction ``error`` under its model."""

        def score(rows: np.ndarray, get_part: ModelPartGetter) -> dict[str, np.ndarray]:
            centred = rows - get_part("means")
            latent = _batched_matmul(centred, get_part("latent_map"))
            return {
                "latent": latent,
                "error": squared_norms(
                    centred - _batched_matmul(latent, get_part("components").mT)
                ),
            }

        return _apply_by_model(
            score,
            "latent array<double>, error double",
            self.shared,
            vector_col,
            model_col,
        )


def _batched_matmul(rows: np.ndarray, matrices: np.ndarray) -> np.ndarray:
    return (rows[:, None] @ matrices)[:, 0]


def _unpack_model(packed: str) -> dict[str, np.ndarray]:
    parts = {
        name: np.array(value, dtype=float) for name, value in json.loads(packed).items()
    }
    if "noise_variance" in parts:
        parts["latent_map"] = Model(
            parts["components"], parts["noise_variance"]
        ).latent_map
    return parts


def _apply_by_model(
    function: Callable[[np.ndarray, ModelPartGetter], np.ndarray | dict],
    return_type: str,
    broadcast: Broadcast | None,
    *columns: str,
) -> Column:
    """Call ``function`` once per model shape in each batch, then restore the original row order."""

    def evaluate_batch(
        vectors: pa.Array, models: list[dict], row_model_ids: np.ndarray
    ) -> pa.Array:
        ids_by_shape = defaultdict(list)
        for model_id, model in enumerate(models):
            ids_by_shape[model["components"].shape].append(model_id)
        row_indices = [
            np.flatnonzero(np.isin(row_model_ids, model_ids))
            for model_ids in ids_by_shape.values()
        ]
        results = [
            to_arrow(
                function(
                    to_numpy(vectors.take(rows)),
                    _make_part_getter(models, model_ids, row_model_ids[rows]),
                )
            )
            for model_ids, rows in zip(ids_by_shape.values(), row_indices)
        ]
        return pa.concat_arrays(results).take(np.argsort(np.concatenate(row_indices)))

    def evaluate(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        decode = broadcast and cache(lambda key: _unpack_model(broadcast.value[key]))
        for vectors, packed in batches:
            decode = decode or lru_cache(DECODED_BYTES * len(packed) // packed.nbytes)(
                _unpack_model
            )
            dict_encoded = packed.dictionary_encode()
            models = list(map(decode, dict_encoded.dictionary.to_pylist()))
            yield evaluate_batch(vectors, models, to_numpy(dict_encoded.indices))

    return arrow_function(evaluate, return_type)(*columns)


def _make_part_getter(
    models: list[dict], model_ids: list[int], row_model_ids: np.ndarray
) -> ModelPartGetter:
    return lambda name: np.stack([models[i][name] for i in model_ids])[
        np.searchsorted(model_ids, row_model_ids)
    ]
