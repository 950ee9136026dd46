"""Incrementally update models and principal axes from a stream, using bounded state."""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from lowrank.errors import RankError, StateMismatchError, TooFewRowsError
from lowrank.functions.kernels import Batches, to_numpy
from lowrank.linalg.axes import Axes, principal_axes
from lowrank.linalg.em import fit_matrix
from lowrank.linalg.model import FitSettings, Model
from lowrank.linalg.moments import Moments, merge_optional
from lowrank.linalg.sketch import Sketch, sketch_size
from lowrank.operators.aggregate import tree_aggregate
from lowrank.operators.matrix import dense_matrix, moments_or_none
from lowrank.operators.rows import complete_rows
from lowrank.session import ship_package
from lowrank.sources.records import RecordLog

log = logging.getLogger(__name__)

# Number of published results that a running query retains.
MAX_RETAINED_RESULTS = 100


class _SummaryStream(ABC):
    """Aggregates each micro-batch on the executors, merges it into persisted state, and publishes the result.

    A batch's result is published before its state is saved. If the query stops between the two, the
    replay loads the previous state and recomputes the same result.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        width: int,
        column: str,
        **parameters,
    ):
        self._spark = spark
        self._folder = output_dir
        self._width = width
        self._column = column
        self._parameters = {"width": width, **parameters}
        self._states = RecordLog(spark, f"{output_dir}/state")
        self.published = RecordLog(
            spark, f"{output_dir}/published", keep=MAX_RETAINED_RESULTS
        )

    @abstractmethod
    def _summarise(self, batch_df: DataFrame):
        """Return a mergeable summary of the batch, or ``None`` if it is empty."""

    @abstractmethod
    def _restore(self, **fields):
        """Rebuild a summary from its saved fields."""

    @abstractmethod
    def _result(self, state) -> dict:
        """Build the record to publish for a summary."""

    def _prepare(self, df: DataFrame) -> DataFrame:
        return df.select(self._column)

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        ship_package(self._spark)
        last_batch_id, state = self._saved_state()

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            nonlocal last_batch_id, state
            if (
                batch_id <= last_batch_id
                or (new_state := merge_optional(state, self._summarise(batch_df)))
                is None
            ):
                return
            try:
                self.published.append(batch_id, self._result(new_state))
            except (TooFewRowsError, RankError) as error:
                log.info("batch %d: nothing to publish, as %s", batch_id, error)
            self._states.append(
                batch_id, vars(new_state) | {"parameters": self._parameters}
            )
            last_batch_id, state = batch_id, new_state

        prepared_df = self._prepare(complete_rows(stream_df, self._width, self._column))
        return prepared_df.writeStream.foreachBatch(process_batch).option(
            "checkpointLocation", f"{self._folder}/checkpoint"
        )

    def _saved_state(self) -> tuple[int, object]:
        batch_id, record = self._states.latest() or (-1, None)
        if record and (saved_params := record.pop("parameters")) != self._parameters:
            raise StateMismatchError(
                f"the saved state has the parameters {saved_params}, not {self._parameters}"
            )
        return batch_id, record and self._restore(**record)

    def _latest(self) -> dict:
        """Return the result for all rows processed so far, or raise the error that prevents computing it."""
        last_batch_id, state = self._saved_state()
        if state is None:
            raise TooFewRowsError("the stream has brought no usable row")
        published_batch_id, record = self.published.latest() or (-1, None)
        return record if published_batch_id >= last_batch_id else self._result(state)


class StreamingFit(_SummaryStream):
    """Publishes a model after each batch, equivalent to a full fit on all rows processed so far."""

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        width: int,
        settings: FitSettings = FitSettings(),
        column="features",
    ):
        super().__init__(spark, output_dir, width, column)
        self._settings = settings

    def _summarise(self, batch_df: DataFrame) -> Moments | None:
        return moments_or_none(batch_df, self._column, self._width)

    def _restore(self, **fields) -> Moments:
        return Moments(**fields)

    def _result(self, state: Moments) -> dict:
        return fit_matrix(state, self._settings).to_record()

    def model(self) -> Model:
        return Model.from_record(self._latest())


@dataclass(frozen=True)
class _DecayedMoments:
    """Exponentially decayed moments. A row's weight halves for each unit of time before ``latest``."""

    latest: float
    weight: float
    mean: np.ndarray
    scatter: np.ndarray

    @classmethod
    def of(cls, rows: np.ndarray, times: np.ndarray) -> _DecayedMoments:
        return cls(
            float(times.max()), **vars(Moments.of(rows, 0.5 ** (times.max() - times)))
        )

    def seen_from(self, reference_time: float) -> Moments:
        decay_factor = 0.5 ** (reference_time - self.latest)
        return Moments(
            self.weight * decay_factor, self.mean, self.scatter * decay_factor
        )

    def merge(self, other: _DecayedMoments) -> _DecayedMoments:
        latest = max(self.latest, other.latest)
        return _DecayedMoments(
            latest, **vars(self.seen_from(latest).merge(other.seen_from(latest)))
        )


class DecayedAxes(_SummaryStream):
    """Publishes the exponentially weighted mean and principal axes of a drifting stream.

    A row's age is measured from its event time to the latest event time seen, so arrival order does not matter.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        width: int,
        time_column: str,
        half_life_days: float = 30.0,
        count: int = 3,
        column: str = "features",
    ):
        super().__init__(
            spark, output_dir, width, column, half_life_days=half_life_days
        )
        self._time_column = time_column
        self._half_life_days = half_life_days
        self._count = count

    def _prepare(self, df: DataFrame) -> DataFrame:
        return df.select(self._column, self._time_column).dropna(
            subset=self._time_column
        )

    def _summarise(self, batch_df: DataFrame) -> _DecayedMoments | None:
        half_life_days = self._half_life_days

        def iter_partial_moments(batches: Batches) -> Iterator[_DecayedMoments]:
            for vectors, times in (
                map(to_numpy, batch.columns) for batch in batches if len(batch)
            ):
                epoch_days = (times - np.datetime64(0, "us")) / np.timedelta64(1, "D")
                yield _DecayedMoments.of(vectors, epoch_days / half_life_days)

        return tree_aggregate(
            batch_df, iter_partial_moments, _DecayedMoments.merge, 8 * self._width**2
        )

    def _restore(self, **fields) -> _DecayedMoments:
        return _DecayedMoments(**fields)

    def _result(self, state: _DecayedMoments) -> dict:
        return vars(principal_axes(state.seen_from(state.latest), self._count)) | {
            "total_weight": state.weight
        }

    def axes(self) -> tuple[Axes, float]:
        """Return the current axes and the total row weight."""
        record = dict(self._latest())
        total_weight = record.pop("total_weight")
        return Axes(**record), total_weight


class SketchedAxes(_SummaryStream):
    """Publishes approximate principal axes from a single pass over rows too wide for a covariance matrix.

    The squared residual is at most ``1 + tolerance`` times the optimum. The state is a sketch of
    ``count + count / tolerance`` rows with the same width as the matrix.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        width: int,
        count: int = 3,
        tolerance: float = 0.05,
        column="features",
    ):
        self._count = count
        self._size = sketch_size(count, tolerance)
        super().__init__(spark, output_dir, width, column, size=self._size)

    def _summarise(self, batch_df: DataFrame) -> Sketch | None:
        size = self._size
        matrix = dense_matrix(batch_df, self._column, self._width)
        return matrix.fold(
            lambda block: Sketch.of(block.rows, size),
            Sketch.merge,
            8 * size * self._width,
        )

    def _restore(self, **fields) -> Sketch:
        return Sketch(**fields)

    def _result(self, state: Sketch) -> dict:
        return vars(state.axes(self._count))

    def axes(self) -> Axes:
        return Axes(**self._latest())
