"""Check that concurrent writes, reruns and reused identifiers never cause lost, duplicate or stale data."""

import shutil
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.ml.evaluation import RegressionEvaluator

from foldbook import (
    RunAttributes,
    TrackedCrossValidator,
    TrackedEvaluator,
    Tracker,
    Tracking,
)
from foldbook.models.linear import RidgeRegressor
from foldbook.operators import curves
from foldbook.plans import evaluation, live, runs
from foldbook.plans.curves import ingest_boosting_logs
from foldbook.sources.store import LogTable
from tests.helpers import assert_same_rows, make_df, read_pandas, stored_row_counts


def test_concurrent_config_updates_are_not_lost(spark, tracker):
    def update_configs(thread_id: int) -> None:
        thread_tracker = Tracker(
            spark, f"file://{tracker.root}/" if thread_id % 2 else tracker.root
        )
        for i in range(10):
            thread_tracker.update_configs({"run": {f"{thread_id}.{i}": i}})

    with ThreadPoolExecutor(8) as pool:
        list(pool.map(update_configs, range(8)))
    assert tracker.config.read().count() == 80


def test_appends_during_compaction_are_not_lost(spark, tmp_path):
    table = LogTable(spark, str(tmp_path), "number int")

    def append_and_compact(number: int) -> None:
        table.append(make_df(spark, "number int", (number,)))
        table.compact()

    with ThreadPoolExecutor(4) as pool:
        list(pool.map(append_and_compact, range(8)))
    assert_same_rows(table.read(), [(number,) for number in range(8)])


def test_marker_file_or_reused_load_name_adds_no_rows(spark, small_dir, tmp_path):
    input_dir = tmp_path / "regression_preds.parquet"
    store_dir = tmp_path / "store"
    input_dir.mkdir()

    def load_and_count(file_name: str, **options) -> int:
        shutil.copyfile(f"{small_dir}/regression_preds.parquet", input_dir / file_name)
        evaluation.evaluate_regression(spark, str(tmp_path), str(store_dir), **options)
        return stored_row_counts(store_dir)["metric_log"]

    initial_count = load_and_count("first.parquet")
    assert load_and_count("_SUCCESS") == initial_count
    assert (
        load_and_count("second.parquet", load="april")
        == load_and_count("third.parquet", load="april")
        == 2 * initial_count
    )


def test_rejects_reused_load_name_with_different_data(
    spark, small_dir, data_dir, tmp_path
):
    evaluation.evaluate_incremental_merge(spark, small_dir, str(tmp_path))
    with pytest.raises(ValueError, match="other rows"):
        evaluation.evaluate_incremental_merge(spark, data_dir, str(tmp_path))


def test_metric_log_above_broadcast_threshold_is_written_once(
    spark, small_dir, as_if_huge, configure, tmp_path
):
    configure("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    configure("spark.checkpoint.dir", str(tmp_path))
    runs.metric_log_append(spark, small_dir).collect()
    metric_log = read_pandas(small_dir, "metric_log")
    assert (
        stored_row_counts(tmp_path).total()
        == metric_log.seq.nunique() + metric_log.run_id.nunique()
    )


@pytest.mark.parametrize(
    ("job", "batches"), [(ingest_boosting_logs, 1), (live.stream_learning_curves, 3)]
)
def test_boosting_logs_are_parsed_once_per_batch(
    spark, small_dir, monkeypatch, job, batches
):
    parse_calls = []
    original_parse = curves._parsed_iterations
    monkeypatch.setattr(
        curves,
        "_parsed_iterations",
        lambda logs: parse_calls.append(1) or original_parse(logs),
    )
    job(spark, small_dir)
    assert len(parse_calls) == batches


@pytest.fixture
def search(spark, tracker):
    """Return a function that runs cross-validation under search ID 1 with optional overrides."""
    df = spark.range(60, numPartitions=1).selectExpr(
        "id", "id % 7 AS x", "id % 7 + id % 2 AS label", "id % 2 AS odd"
    )

    def run_search(seed=1, features=("x",), evaluator=None, **tracking_kwargs):
        ridge = RidgeRegressor(inputCols=list(features))
        return TrackedCrossValidator(
            Tracking(tracker, row_keys=["id"], search_id=1, **tracking_kwargs),
            estimator=ridge,
            estimatorParamMaps=[{ridge.regParam: 0.1}, {ridge.regParam: 9.0}],
            evaluator=evaluator or RegressionEvaluator(),
            numFolds=2,
            seed=seed,
        ).fit(df)

    return run_search


def test_search_resumes_only_with_unchanged_config(search):
    assert search().avgMetrics == search().avgMetrics
    overrides_by_component = {
        "split": {"seed": 2},
        "estimator": {"features": ["x", "odd"]},
        "evaluator": {"evaluator": RegressionEvaluator(labelCol="odd")},
    }
    for component, overrides in overrides_by_component.items():
        with pytest.raises(ValueError, match=f"another {component}$"):
            search(**overrides)


def test_per_candidate_attributes_are_applied_to_runs(search, tracker):
    attrs = RunAttributes(
        name="light",
        project="trials",
        tags=["new"],
        notes="barely penalised",
        config={"owner": 3},
    )
    search(project="prices", tags=["ridge"], candidate_runs={0: attrs})
    assert_same_rows(
        tracker.runs()
        .where("fold = 0")
        .select("candidate", "name", "project", "tags", "notes"),
        [
            (0, "light", "trials", ["ridge", "new"], "barely penalised"),
            (1, None, "prices", ["ridge"], None),
        ],
    )
    runs_with_owner_df = (
        tracker.config.read().where("config_key = 'owner'").select("run_id")
    )
    assert_same_rows(runs_with_owner_df, [("1-f0-c0",), ("1-f1-c0",), ("1-best",)])


def test_model_tuned_with_tracked_evaluator_can_be_saved_and_loaded(
    search, tracker, tmp_path
):
    model = search(
        evaluator=TrackedEvaluator(
            RegressionEvaluator(metricName="mae"), tracker.start_run()
        )
    )
    model.save(str(tmp_path / "tuned"))
    loaded_model = type(model).load(str(tmp_path / "tuned"))
    assert (loaded_model.avgMetrics, loaded_model.getEvaluator().getMetricName()) == (
        model.avgMetrics,
        "mae",
    )
