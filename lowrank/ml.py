"""Probabilistic PCA as a ``pyspark.ml`` estimator, for use in pipelines."""

from __future__ import annotations

from pyspark.ml import Estimator
from pyspark.ml import Model as SparkModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import (
    HasInputCol,
    HasMaxIter,
    HasOutputCol,
    HasSeed,
    HasTol,
)
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import Column, DataFrame

from lowrank.linalg.model import FitSettings, Model
from lowrank.operators.fitting import fit
from lowrank.operators.rows import times
from lowrank.sources.records import load_model, save_model


class _SharedParams(HasInputCol, HasOutputCol, HasMaxIter, HasTol, HasSeed):
    dim = Param(
        Params._dummy(), "dim", "number of output dimensions", TypeConverters.toInt
    )
    posterior = Param(
        Params._dummy(),
        "posterior",
        "'once' or 'per_row'; see FitSettings",
        TypeConverters.toString,
    )
    strategy = Param(
        Params._dummy(),
        "strategy",
        "'auto', 'scatter' or 'iterative'",
        TypeConverters.toString,
    )

    def __init__(self) -> None:
        super().__init__()
        defaults = FitSettings()
        self._setDefault(
            inputCol="features",
            outputCol="reduced",
            dim=defaults.dim,
            maxIter=defaults.max_iter,
            tol=defaults.tol,
            seed=defaults.seed,
            posterior=defaults.posterior,
            strategy="auto",
        )

    def _has_ml_vectors(self, dataset: DataFrame) -> bool:
        return isinstance(dataset.schema[self.getInputCol()].dataType, VectorUDT)

    def _vectors(self, dataset: DataFrame) -> Column:
        column = dataset[self.getInputCol()]
        return vector_to_array(column) if self._has_ml_vectors(dataset) else column


class ProbabilisticPCA(
    Estimator, _SharedParams, DefaultParamsReadable, DefaultParamsWritable
):
    """Fits probabilistic PCA on a column of arrays or ML vectors.

    Its parameters are ``inputCol``, ``outputCol``, ``dim``, ``maxIter``, ``tol``, ``seed``,
    ``posterior`` and ``strategy``.
    """

    def __init__(self, **params) -> None:
        super().__init__()
        self._set(**params)

    def _fit(self, dataset: DataFrame) -> ProbabilisticPCAModel:
        settings = FitSettings(
            *map(self.getOrDefault, ("dim", "maxIter", "tol", "seed", "posterior"))
        )
        features_df = dataset.select(self._vectors(dataset).alias("features"))
        return self._copyValues(
            ProbabilisticPCAModel(
                fit(features_df, settings, strategy=self.getOrDefault("strategy"))
            )
        )


class ProbabilisticPCAModel(
    SparkModel, _SharedParams, DefaultParamsReadable, DefaultParamsWritable
):
    """Multiplies each uncentred row by the components of ``model``. The output is an ML vector if the input is one."""

    def __init__(self, model: Model | None = None) -> None:
        super().__init__()
        self.model = model

    def _transform(self, dataset: DataFrame) -> DataFrame:
        reduced = times(self._vectors(dataset), self.model.components)
        output = array_to_vector(reduced) if self._has_ml_vectors(dataset) else reduced
        return dataset.withColumn(self.getOutputCol(), output)

    def write(self) -> _ModelWriter:
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> _ModelReader:
        return _ModelReader(cls)


class _ModelWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        save_model(self.sparkSession, self.instance.model, f"{path}/model.parquet")


class _ModelReader(DefaultParamsReader):
    def load(self, path: str) -> ProbabilisticPCAModel:
        instance = super().load(path)
        instance.model = load_model(self.sparkSession, f"{path}/model.parquet")
        return instance
