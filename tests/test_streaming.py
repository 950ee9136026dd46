"""Test streaming jobs. Each query stops after every input append and replays its last micro-batch on restart."""

from datetime import datetime, timedelta

import numpy as np
import pytest

from lowrank.errors import RankError, StateMismatchError, TooFewRowsError
from lowrank.linalg.model import FitSettings
from lowrank.sources.matrix_files import write_components
from lowrank.sources.tables import SCHEMAS
from lowrank.streaming.figures import DailyResiduals, SiteMoments
from lowrank.streaming.lines import LineProjection
from lowrank.streaming.models import DecayedAxes, SketchedAxes, StreamingFit
from tests import formulas
from tests.support import assert_close, make_low_rank_rows

ROWS = make_low_rank_rows(90)
NOON = datetime(2024, 3, 1, 12)
VECTORS_SCHEMA = "features array<double>"


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


@pytest.fixture
def deliver(spark, tmp_path):
    """Append rows and run the job, then delete the last commit to simulate a crash just after writing output."""

    def append_and_run(rows, schema, make_writer):
        landing_dir = str(tmp_path / "landing")
        spark.createDataFrame(rows, schema).coalesce(2).write.parquet(
            landing_dir, mode="append"
        )
        query = (
            make_writer(spark.readStream.schema(schema).parquet(landing_dir))
            .trigger(availableNow=True)
            .start()
        )
        assert query.awaitTermination(300)
        last_batch_id = query.lastProgress.batchId
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (tmp_path / "job" / "checkpoint" / "commits" / name).unlink()

    return append_and_run


def test_each_line_is_written_exactly_once(spark, deliver, folder, tmp_path):
    write_components(spark, formulas.patterned(8), str(tmp_path / "components"))
    valid = ",".join("1" * 8)
    for lines in (
        [(1, "a", "junk")],
        [(2, "a", valid), (3, "a", valid), (4, "b", "1,2")],
        [(5, "b", valid + "\r")],
    ):
        job = LineProjection(spark, str(tmp_path / "components"), folder)
        deliver(lines, SCHEMAS["matrix_lines"], job.writer)
    sums = formulas.patterned(8).sum(axis=0)
    assert sorted(job.reduced().collect()) == [
        (2, "a", *sums),
        (3, "a", *sums),
        (5, "b", *sums),
    ]
    assert sorted(job.quarantine().collect()) == [
        (1, "a", "not_a_number", 0, "junk"),
        (4, "b", "wrong_width", None, "1,2"),
    ]


def test_small_batch_does_not_rewrite_all_totals(spark, deliver, folder, tmp_path):
    for batches in (
        [(site, site, 1, [1.0], [[1.0]]) for site in range(50)],
        [(99, 7, 1, [3.0], [[9.0]])],
    ):
        deliver(
            batches,
            SCHEMAS["batch_sums"],
            lambda stream: SiteMoments(spark, folder).writer(stream, 1),
        )
    assert spark.read.parquet(str(max(tmp_path.glob("job/totals/0*")))).count() == 1
    assert SiteMoments(spark, folder).current().filter("n_batches > 1").collect() == [
        (7, 0, 2, 2, 2.0, 1.0)
    ]


def test_redelivered_batch_sums_are_deduplicated(spark, deliver, folder):
    first = (1, 7, 2, [4.0], [[10.0]])
    second = (2, 7, 2, [12.0], [[74.0]])
    null_site = (3, None, 1, [1.0], [[1.0]])
    for batches in (
        [first, first, null_site],
        [second],
        [first, second, (4, 8, 0, [0.0], [[0.0]])],
    ):
        deliver(
            batches,
            SCHEMAS["batch_sums"],
            lambda stream: SiteMoments(spark, folder).writer(stream, 1),
        )
    assert SiteMoments(spark, folder).current().collect() == [(7, 0, 2, 4, 4.0, 5.0)]


def test_late_arriving_row_updates_daily_aggregate(spark, deliver, folder):
    models = spark.createDataFrame(
        [(1, 7, NOON, [0.0, 0.0], [[1.0], [0.0]], 1.0)], SCHEMAS["site_models"]
    )

    def make_row(offset_hours, delay_hours, features):
        measured_at = NOON + timedelta(hours=offset_hours)
        return (
            0,
            0,
            7,
            measured_at,
            measured_at + timedelta(hours=delay_hours),
            None,
            features,
        )

    on_time_rows = [
        make_row(0, 24, [2.0, 0.0]),
        make_row(12, 1, [0.0, 2.0]),
        make_row(-1, 1, [9.0, 9.0]),
    ]
    for rows in (on_time_rows, [make_row(1, 2000, [0.0, 3.0])]):
        deliver(
            rows,
            SCHEMAS["observations"],
            lambda stream: DailyResiduals(spark, folder).writer(stream, models, 2),
        )
    assert sorted(DailyResiduals(spark, folder).current().collect()) == [
        (7, NOON.date(), 2, 1, 5.0, 9.0),
        (7, NOON.date() + timedelta(1), 1, 0, 4.0, 4.0),
    ]


def test_published_model_always_matches_batch_fit(spark, deliver, folder):
    job = StreamingFit(spark, folder, 6, FitSettings(dim=2))
    for rows, error in (
        ([None, [1.0]], TooFewRowsError),
        (ROWS[:2].tolist(), RankError),
    ):
        deliver(zip(rows), VECTORS_SCHEMA, job.writer)
        assert job.published.latest() is None
        with pytest.raises(error):
            job.model()
    for start, end in ((2, 40), (40, 90)):
        deliver(zip(ROWS[start:end].tolist()), VECTORS_SCHEMA, job.writer)
        assert job.model().n_rows == end
        assert_close(job.model().components, formulas.fit(ROWS[:end], 2).components)
    with pytest.raises(StateMismatchError):
        StreamingFit(spark, folder, 5).model()


def test_weights_decay_by_event_time_not_arrival_time(spark, deliver, folder):
    ages = np.concatenate(
        [
            np.linspace(20, 90, 30),
            np.linspace(0, 10, 30),
            np.linspace(60_000, 60_001, 30),
        ]
    )
    job = DecayedAxes(spark, folder, 6, "at", count=2)
    for batch_indices in np.split(np.arange(90), 3):
        rows = [
            (ROWS[index].tolist(), NOON - timedelta(ages[index]))
            for index in batch_indices
        ]
        deliver(
            [*rows, ([0.0] * 6, None)],
            f"{VECTORS_SCHEMA}, at timestamp_ntz",
            job.writer,
        )
    axes, total_weight = job.axes()
    weights = 0.5 ** (ages / 30)
    assert_close(total_weight, weights.sum())
    assert_close(axes.mean, np.average(ROWS, axis=0, weights=weights))
    assert_close(axes.vectors, formulas.compute_spectrum(ROWS, weights)[1][:, :2])


def test_sketch_has_bounded_state_and_near_optimal_error(
    spark, deliver, folder, tmp_path
):
    batches = [make_low_rank_rows(count, 200, seed=count) for count in (100, 300, 900)]
    job = SketchedAxes(spark, folder, 200)
    for batch in batches:
        deliver(zip(batch.tolist()), VECTORS_SCHEMA, job.writer)
    rows, axes = np.vstack(batches), job.axes()
    state_sizes = [
        path.stat().st_size for path in (tmp_path / "job" / "state").glob("0*")
    ]
    assert max(state_sizes) < 1.1 * min(state_sizes)
    assert axes.n_rows == len(rows)
    assert_close(axes.mean, rows.mean(axis=0))
    assert (
        axes.sq_residuals(rows).mean()
        <= 1.05 * formulas.compute_spectrum(rows)[0][3:].sum()
    )
