"""Tests for run tracking, model logging and log ingestion."""

import json
import math
import pickle
from types import SimpleNamespace

import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from foldbook import BoostingCallback, Tracker, load_model, log_model
from foldbook.models.linear import RidgeModel
from foldbook.operators import curves, metric_log, params
from foldbook.plans import curves_sql, runs_sql
from foldbook.plans.catalog import JOBS
from foldbook.sources.tables import read_table
from foldbook.tracking import ingest
from foldbook.tracking.artifacts import current_artifact, metadata_json
from foldbook.tracking.stages import describe_stages
from tests.helpers import (
    Stop,
    assert_same_rows,
    make_df,
    run_sql,
    raise_stop_once,
    stored_row_counts,
)


def test_run_ends_as_finished_or_failed_and_can_be_reattached(spark, tracker):
    with tracker.start_run("good", project="fraud", tags=["nightly"]) as run:
        assert_same_rows(tracker.runs().select("status"), [("running",)])
        run.log_points([("loss", 0, 0.5), ("loss", 1, 0.25)])
        run.update_config({"depth": 3, "rate": math.inf})
    with pytest.raises(Stop), tracker.start_run("bad"):
        raise Stop
    tracker.compact()

    with Tracker(spark, tracker.root).attach_run("good") as reattached_run:
        reattached_run.log({"loss": 0.375}, step=2)
        reattached_run.update_config({"depth": [4]})
    assert_same_rows(
        tracker.runs().select("run_id", "project", "tags", "status"),
        [("good", "fraud", ["nightly"], "finished"), ("bad", None, [], "failed")],
    )
    assert_same_rows(
        metric_log.run_summary(tracker.metric_log.read()),
        [("good", "loss", 0.375, 2, 0.25, 0.5, 3)],
    )
    assert_same_rows(
        tracker.config.read().select("config_key", "setting"),
        [("depth", "[4]"), ("rate", '"inf"')],
    )
    with pytest.raises(KeyError):
        tracker.attach_run("unknown")


def test_pipeline_round_trips_and_distinguishes_stages_of_same_class(spark, tracker):
    df = make_df(spark, "x double, label double", (0, 1), (1, 3), (2, 5.5))
    assemblers = [
        VectorAssembler(inputCols=[src], outputCol=dst)
        for src, dst in (("x", "v"), ("v", "features"))
    ]
    model = Pipeline(stages=[*assemblers, LinearRegression()]).fit(df)
    run = tracker.start_run("line")
    path = log_model(run, model)
    run.log_stages(params.MODEL, describe_stages(model))

    assert_same_rows(
        load_model(run).transform(df).select("prediction"),
        model.transform(df).select("prediction"),
    )
    artifact = current_artifact(run).withColumn("metadata", metadata_json()).first()
    assert (artifact.artifact_name, artifact.artifact_type) == (
        "spark-pipeline-line",
        "model",
    )
    assert artifact.saved_path == path and path.startswith(tracker.root)
    metadata = json.loads(artifact.metadata)
    assert [stage["uid"] for stage in metadata] == [stage.uid for stage in model.stages]
    assert [stage["params"].get("outputCol") for stage in metadata] == [
        "v",
        "features",
        None,
    ]
    assert_same_rows(
        tracker.config.read()
        .filter("config_key LIKE '%outputCol'")
        .select("config_key", "setting"),
        [
            ("VectorAssembler.outputCol", '"v"'),
            ("VectorAssembler#2.outputCol", '"features"'),
        ],
    )


def test_load_model_returns_latest_logged_model(tracker, tmp_path):
    run = tracker.start_run()
    path = str(tmp_path / "elsewhere")
    first_model, second_model = (
        RidgeModel(inputCols=["x"], weights=[[0, slope]]) for slope in (1, 2)
    )
    with pytest.raises(KeyError):
        load_model(run)
    log_model(run, first_model)
    with pytest.raises(FileNotFoundError):
        log_model(run, second_model, path)
    second_model.save(path)
    assert log_model(run, second_model, path) == path
    assert load_model(run).getWeights() == [[0, 2]]


def test_ingesting_callback_logs_deduplicates_steps_and_finishes_run(
    spark, tracker, tmp_path
):
    log_dir = tmp_path / "boosting_logs.parquet"
    callback = BoostingCallback(str(log_dir), "trees")
    losses = [0.5, math.nan, 0.25, 0.125]
    booster = SimpleNamespace(
        attributes=lambda: {"best_score": "0.125", "note": "tuned"},
        num_boosted_rounds=lambda: 4,
    )
    for worker in (callback, pickle.loads(pickle.dumps(callback))):
        for epoch in range(len(losses)):
            assert not worker.after_iteration(
                booster,
                epoch,
                {"valid": {"rmse": losses[: epoch + 1], "leaves": epoch}},
            )
        assert worker.after_training(booster) is booster
    assert len(list(log_dir.iterdir())) == 2 * 3

    metrics_df = ingest.ingest_boosting(
        tracker, read_table(spark, str(tmp_path), "boosting_logs"), "trees"
    )
    curve = [
        ("valid/rmse", step, None if math.isnan(loss) else loss)
        for step, loss in enumerate(losses)
    ]
    scalars = {
        "valid/leaves": 3.0,
        "best_score": 0.125,
        "note": None,
        "num_boosted_rounds": 4.0,
    }
    assert_same_rows(
        metrics_df.drop("run_id", "kind"),
        curve + [(key, None, value) for key, value in scalars.items()],
    )
    assert_same_rows(tracker.runs().select("run_id", "status"), [("trees", "finished")])


def test_callback_starts_run_before_training_and_reads_round_count_from_model(
    spark, tracker, tmp_path
):
    log_dir = str(tmp_path / "boosting_logs.parquet")
    booster = SimpleNamespace(attributes=dict, num_boosted_rounds=lambda: 51)
    crashed = BoostingCallback(
        log_dir,
        "died",
        name="first try",
        project="fraud",
        tags=["gpu"],
        notes="larger trees",
    )
    assert crashed.before_training(booster) is booster
    resumed = BoostingCallback(log_dir, "carried on")
    resumed.after_iteration(booster, 0, {"valid": {"rmse": [0.5]}})
    resumed.after_training(booster)

    metrics_df = ingest.ingest_boosting(
        tracker, read_table(spark, str(tmp_path), "boosting_logs"), "trees"
    )
    assert_same_rows(
        metrics_df.filter("kind = 'rounds'").select("run_id", "metric_value"),
        [("carried on", 51.0)],
    )
    assert_same_rows(
        tracker.runs()
        .filter("run_id = 'died'")
        .select("name", "project", "tags", "notes", "status"),
        [("first try", "fraud", ["gpu"], "larger trees", "running")],
    )


def overlapping_loads(df):
    """Split the rows into two loads that overlap by a third, with neither containing all the latest records."""
    bucket = F.pmod(F.hash("seq"), F.lit(3))
    return {"one": df.filter(bucket != 0), "other": df.filter(bucket != 2)}.items()


def test_overlapping_boosting_log_loads_match_single_load(spark, tracker, awkward_dir):
    logs_df = read_table(spark, awkward_dir, "boosting_logs")
    for load_id, load_df in overlapping_loads(logs_df):
        metrics_df = ingest.ingest_boosting(tracker, load_df, load_id)
    assert_same_rows(metrics_df, run_sql(awkward_dir, curves_sql.INGEST_BOOSTING_LOGS))
    status_sql = "SELECT run_id, if(bool_or(hook = 'end'), 'finished', 'running') FROM boosting_logs GROUP BY run_id"
    assert_same_rows(
        tracker.runs().select("run_id", "status"), run_sql(awkward_dir, status_sql)
    )
    quarantine_df = tracker.quarantine_table("boosting_logs").read()
    assert_same_rows(
        quarantine_df.select("reason").distinct(),
        [("missing_evals",), ("malformed_evals",)],
    )
    assert_same_rows(quarantine_df, curves.parse_once(logs_df).unreadable)


def test_overlapping_param_dump_loads_match_single_load(spark, tracker, awkward_dir):
    for load_id, load_df in overlapping_loads(
        read_table(spark, awkward_dir, "param_dumps")
    ):
        ingest.upsert_config(tracker, load_df, load_id)
        ingest.register_models(tracker, load_df, load_id)
    assert_same_rows(
        tracker.config.read(), run_sql(awkward_dir, runs_sql.RUN_CONFIG_UPSERT)
    )
    artifacts_df = params.summarize_artifacts(tracker.artifacts.read())
    assert_same_rows(artifacts_df, run_sql(awkward_dir, runs_sql.REGISTER_SAVED_MODELS))


def test_interrupted_merge_leaves_registry_unchanged_and_can_be_retried(
    spark, tracker, awkward_dir, monkeypatch
):
    (_, first_df), (_, second_df) = overlapping_loads(
        read_table(spark, awkward_dir, "run_events")
    )
    registry = ingest.run_registry(tracker)
    ingest.merge_run_events(tracker, first_df, "first")
    snapshot = registry.read().toArrow()

    raise_stop_once(monkeypatch, type(registry), "upsert")
    with pytest.raises(Stop):
        ingest.merge_run_events(tracker, second_df, "second")
    assert_same_rows(registry.read(), snapshot)
    ingest.merge_run_events(tracker, second_df, "second")
    assert_same_rows(registry.read(), run_sql(awkward_dir, runs_sql.RUN_REGISTRY_MERGE))


@pytest.mark.parametrize(
    ("name", "tables"),
    [
        (
            "evaluate_binary",
            {"metric_log", "config", "param_dumps", "quarantine/binary_preds"},
        ),
        ("fold_column_check", {"quarantine/training_rows"}),
        ("fold_assign_by_account", {"results/rows_by_account"}),
        ("metric_log_append", {"metric_log", "quarantine/metric_log"}),
        (
            "ingest_boosting_logs",
            {"metric_log", "run_events", "quarantine/boosting_logs"},
        ),
        ("cv_select_best", {"results/search_winners", "run_events"}),
        ("select_best_from_predictions", {"results/fold_values"}),
        ("evaluate_incremental_merge", {"multilabel_tallies"}),
    ],
)
def test_job_populates_tables_and_is_idempotent(
    spark, data_dir, tmp_path, name, tables
):
    result = JOBS[name](spark, data_dir, str(tmp_path)).toArrow()
    row_counts = stored_row_counts(tmp_path)
    assert tables <= {table for table, count in row_counts.items() if count}
    assert_same_rows(JOBS[name](spark, data_dir, str(tmp_path)), result)
    assert stored_row_counts(tmp_path) == row_counts


def test_each_best_candidate_has_one_run_tagged_best(spark, data_dir, tracker):
    best_df = JOBS["cv_select_best"](spark, data_dir, tracker.root).filter(
        "best_candidate IS NOT NULL"
    )
    assert_same_rows(
        tracker.runs()
        .filter("notes IS NOT NULL")
        .select("search_id", "candidate", "tags"),
        best_df.select("search_id", "best_candidate", F.lit(["best"])),
    )
