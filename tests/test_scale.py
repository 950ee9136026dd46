"""Test physical plan shapes and the code paths for large or skewed data, forced by lowering thresholds."""

import os
import re
import threading
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from lowrank import session
from lowrank.jobs.text import fit_components_file, reduce_file
from lowrank.linalg.model import FitSettings
from lowrank.operators import (
    aggregate,
    grouped,
    joins,
    labels,
    model_tables,
    ranking,
    sparse,
)
from lowrank.operators.fitting import fit
from lowrank.operators.matrix import moments_of
from lowrank.plans import reduction, statistics, text
from lowrank.plans.inputs import sparse_matrix
from lowrank.sources import lines, splits
from lowrank.sources.matrix_files import read_matrix
from tests import formulas
from tests.brute_force import ExpectedResults
from tests.support import (
    to_csv_text,
    assert_close,
    assert_same_rows,
    count_jobs,
    get_executed_plan,
    make_low_rank_rows,
    read_output_text,
    vectors,
)

ROWS = make_low_rank_rows()


@pytest.fixture
def no_broadcasts(monkeypatch, configure):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 50)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)


def test_partial_aggregates_are_merged_in_a_tree(spark, monkeypatch):
    monkeypatch.setattr(aggregate, "MAX_FAN_IN", 3)
    assert_close(
        moments_of(vectors(spark, ROWS, partitions=20)).covariance,
        np.cov(ROWS.T, bias=True),
    )
    merge_pids = aggregate.tree_aggregate(
        spark.range(0, 200, 1, 20),
        lambda batches: ([] for _ in batches),
        lambda a, b: [*a, *b, os.getpid()],
        1,
    )
    assert len(merge_pids) == 19
    assert merge_pids.count(os.getpid()) < 3


@pytest.mark.parametrize("strategy", ["scatter", "iterative"])
def test_task_retry_does_not_double_count_rows(spark, configure, strategy):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("made-up loss of an executor")

    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    df = vectors(spark, ROWS)
    model = fit(
        df.mapInArrow(fail_first_attempt, df.schema),
        FitSettings(max_iter=2),
        width=6,
        strategy=strategy,
    )
    assert model.n_rows == len(ROWS)
    assert_close(model.components, formulas.fit(ROWS, 3, steps=2).components)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_distributes_hot_key_and_matches_plain_join(
    spark, no_broadcasts, configure, how
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    facts = spark.range(9000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN NULL ELSE id % 500 END AS key"
    )
    lookup = spark.range(600).selectExpr("id % 400 AS key", "id AS payload")
    joined = joins.join_lookup(facts, lookup, ["key"], how)
    assert_same_rows(joined, facts.join(lookup, "key", how).toArrow())
    partition_sizes = [
        row["count"] for row in joined.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 4


def test_small_lookup_is_broadcast(spark):
    assert "BroadcastHashJoin" in get_executed_plan(
        joins.join_lookup(spark.range(10**12), spark.range(9), ["id"])
    )


@pytest.mark.parametrize(
    "plan", [reduction.project, reduction.latent_scores, text.arff_attribute_summary]
)
@pytest.mark.parametrize("scanned_models", [0, 1000])
def test_results_do_not_depend_on_broadcasts(
    spark, no_broadcasts, monkeypatch, awkward_dir, plan, scanned_models
):
    monkeypatch.setattr(model_tables, "MAX_SCANNED_MODELS", scanned_models)
    assert_same_rows(
        plan(spark, awkward_dir), getattr(ExpectedResults(awkward_dir), plan.__name__)()
    )


@pytest.mark.parametrize("broadcast_bytes", [0, joins.LISTING_BROADCAST_BYTES])
def test_numbered_lines_are_not_shuffled_on_each_use(
    spark, no_broadcasts, monkeypatch, tmp_path, broadcast_bytes
):
    monkeypatch.setattr(splits, "LISTING_BROADCAST_BYTES", broadcast_bytes)
    (tmp_path / "numbers.txt").write_text("\n".join(map(str, range(20_000))))
    numbered = lines.read_lines(spark, str(tmp_path))
    assert numbered.filter("line_id = line AND line_no = line").count() == 20_000
    assert "hashpartitioning" not in get_executed_plan(numbered)


def test_ids_outside_known_line_count_are_written_in_order(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(lines, "LINES_PER_PART", (1, 5))
    ids = spark.range(-10, 40).repartition(3).withMetadata("id", {lines.LINE_COUNT: 20})
    lines.write_lines(ids, str(tmp_path / "out"), F.col("id").cast("string"), "id")
    assert read_output_text(tmp_path / "out").split() == list(map(str, range(-10, 40)))


def test_large_class_list_is_encoded_by_join(spark):
    classes = [f"é{number}" for number in range(500, 0, -1)]
    df = spark.createDataFrame([("é7".encode(),), (b"\xe97",), (None,)], "label binary")
    assert dict(labels.encode_labels(df, classes).collect()) == {
        "é7".encode(): 493,
        b"\xe97": None,
        None: None,
    }


def test_row_numbers_are_consecutive_across_full_id_range(spark):
    boundary_ids = [-(2**63), -1, 0, 1, 2**16 - 1, 2**16, 2**22 - 1, 2**22]
    boundary_ids += [2**40 - 1, 2**40, 2**44, 2**44 + 2**22, 2**63 - 1]
    ids = sorted(
        {
            *boundary_ids,
            *np.random.default_rng(0).integers(-(2**25), 2**25, 300).tolist(),
        }
    )
    df = spark.createDataFrame(
        [(key, id) for key in "ab" for id in ids], "key string, id long"
    )
    numbered = ranking.with_row_number(df, ["key"], "id", "place")
    assert sorted(numbered.collect()) == [
        (key, id, row_number) for key in "ab" for row_number, id in enumerate(ids)
    ]


@pytest.mark.parametrize("rows_per_group", [4, 32, 128])
def test_grouped_moments_are_correct_when_groups_exceed_task_buffer(
    spark, configure, rows_per_group
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    rows = make_low_rank_rows(300 * rows_per_group, 200)
    keys = (
        np.arange(len(rows)) % 300
        if rows_per_group < 100
        else np.arange(len(rows)) // rows_per_group
    )
    assert 300 * 200**2 * 8 > 2 * grouped.MOMENTS_BUFFER_BYTES
    moments_by_key = grouped.collect_moments(
        vectors(spark, rows, partitions=2, key=keys), "key", 200
    )
    assert len(moments_by_key) == 300
    for key, moments in moments_by_key.items():
        assert_close(moments.covariance, np.cov(rows[keys == key].T, bias=True))


@pytest.mark.parametrize(("strategy", "passes"), [("scatter", 1), ("iterative", 5)])
def test_fit_makes_no_redundant_passes(spark, tmp_path, strategy, passes):
    vectors(spark, ROWS).write.parquet(str(tmp_path / "rows"))
    df = spark.read.parquet(str(tmp_path / "rows"))
    assert (
        count_jobs(
            spark, lambda: fit(df, FitSettings(max_iter=5), width=6, strategy=strategy)
        )
        == passes
    )
    assert not df.select("features").storageLevel.useDisk


def test_fit_does_not_unpersist_input_cached_by_caller(spark):
    with session.cached(vectors(spark, ROWS).select("features")) as df:
        fit(df, FitSettings(max_iter=1), strategy="iterative")
        assert df.storageLevel.useDisk


@pytest.mark.parametrize(
    ("plan", "python_stages"),
    [
        (statistics.center, 0),
        (statistics.row_sq_deviation, 0),
        (reduction.reduce_numeric_columns, 0),
        (reduction.reduce_embeddings, 1),
    ],
)
def test_scoring_is_single_pass_with_column_pruning_and_no_shuffle(
    spark, awkward_dir, plan, python_stages
):
    physical_plan = get_executed_plan(plan(spark, awkward_dir))
    assert "Exchange" not in physical_plan
    assert "measured_at" not in physical_plan
    assert (
        physical_plan.count("ArrowEvalPython")
        == physical_plan.count("evaluate(")
        == python_stages
    )


@pytest.mark.parametrize(
    ("job", "most_jobs"), [(reduce_file, 11), (fit_components_file, 8)]
)
def test_file_jobs_drop_raw_text_of_valid_rows_and_limit_job_count(
    spark, tmp_path, job, most_jobs
):
    (tmp_path / "m.txt").write_text("x,y\n" + to_csv_text(ROWS) + "1,2\n")
    assert read_matrix(spark, f"{tmp_path}/m.txt").lines.select(
        "line"
    ).dropna().collect() == [("x,y",), ("1,2",)]
    assert (
        count_jobs(spark, lambda: job(spark, f"{tmp_path}/m.txt", f"{tmp_path}/out"))
        <= most_jobs
    )


def test_side_jobs_run_concurrently_and_inherit_job_group(spark):
    barrier = threading.Barrier(3, timeout=60)

    def action():
        barrier.wait()
        spark.range(5).collect()

    def run():
        with session.side_jobs(spark) as submit:
            submit(action)
            submit(action)
            action()

    assert count_jobs(spark, run) == 3


def test_side_job_failure_is_raised_after_other_jobs_finish(spark, tmp_path):
    with pytest.raises(ZeroDivisionError), session.side_jobs(spark) as submit:
        submit(divmod, 1, 0)
        submit(spark.range(5).write.parquet, f"{tmp_path}/out")
    assert (tmp_path / "out" / "_SUCCESS").exists()


def test_small_model_table_adds_only_model_key_to_rows(spark, awkward_dir):
    assert re.search(
        r"evaluate\(features#\d+, _model#\d+L\)",
        get_executed_plan(reduction.project(spark, awkward_dir)),
    )


def test_sparse_entries_are_shuffled_once(spark, awkward_dir, monkeypatch):
    plans = []
    monkeypatch.setattr(
        sparse, "materialize", lambda df: plans.append(get_executed_plan(df))
    )
    sparse_matrix(spark, awkward_dir).by_rows()
    assert plans[0].count("Exchange") == len(["rows", "entries"])


def test_each_line_is_parsed_once(spark, awkward_dir):
    assert get_executed_plan(text.parse_rows(spark, awkward_dir)).count("split(") == 1


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
    configured_spark = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert session.make_unique_path(configured_spark, "rows").startswith(
        "hdfs:///shared/lowrank-"
    )
