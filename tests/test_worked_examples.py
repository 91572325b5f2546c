"""Tests for report jobs on small tables with hand-computed expected results."""

import datetime
import json
from math import nan

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator

from foldbook import TrackedEvaluator
from foldbook.operators import curves, metric_log, runs
from foldbook.plans.catalog import JOBS
from foldbook.sources.tables import SCHEMAS, read_table
from tests.awkward_tables import write_table
from tests.helpers import assert_same_rows, make_df


def table(columns: str, *rows: tuple, **common) -> list[dict]:
    """Build row dicts with sequential IDs and timestamps one minute apart, unless overridden."""
    return [
        {
            "seq": index,
            "pred_id": index,
            "logged_at": minute(index),
            **common,
            **dict(zip(columns.split(), row)),
        }
        for index, row in enumerate(rows)
    ]


def minute(offset: int) -> datetime.datetime:
    return datetime.datetime(2025, 3, 3, 12, offset, tzinfo=datetime.UTC)


def stage(class_name: str = "Tree", **settings: str | None) -> dict:
    params = [{"name": name, "setting": setting} for name, setting in settings.items()]
    return {"class_name": class_name, "uid": f"{class_name}_1", "params": params}


@pytest.fixture
def report(spark, tmp_path):
    """Return a function that runs a job on the given tables, leaving all other tables empty."""

    def run_job(job_name: str, *args, **tables: list[dict]):
        for name in SCHEMAS:
            write_table(tmp_path / f"{name}.parquet", name, tables.get(name, []))
        return JOBS[job_name](spark, str(tmp_path), *args)

    return run_job


MULTICLASS_PREDICTIONS = table(
    "label prediction probability weight",
    (0, 0, [0.75, 0.25, 0, 0], 3),
    (1, 0, [0.75, 0.25, 0, 0], None),
    (2, 1, [0, 1, 0, 0], 4),
    (None, 1, [0, 1, 0, 0], 1),
    run_id="r",
)


def test_calibration(report):
    bins_df = report("multiclass_calibration", multiclass_preds=MULTICLASS_PREDICTIONS)
    assert_same_rows(
        bins_df, [("r", 7, 2, 4.0, 0.75, 0.75, 0.5), ("r", 9, 1, 4.0, 1.0, 0.0, 0.5)]
    )


def test_top_k_accuracy_gives_fractional_credit_for_ties(report):
    accuracy_df = report(
        "multiclass_top_k_accuracy", multiclass_preds=MULTICLASS_PREDICTIONS
    )
    assert_same_rows(
        accuracy_df,
        [("r", 1, 3, 3 / 8), ("r", 3, 3, (3 + 1 + 4 * 2 / 3) / 8), ("r", 5, 3, 1.0)],
    )


def test_validation_report_quarantines_only_invalid_rows(report, tracker):
    report(
        "prediction_validation_report",
        tracker.root,
        multiclass_preds=MULTICLASS_PREDICTIONS,
    )
    [row] = tracker.quarantine_table("multiclass_preds").read().collect()
    assert row.pred_id == 3 and "label" in row.reason


def test_lifecycle_audit(report):
    events = table(
        "run_id status logged_at",
        *[
            ("fine", "running"),
            ("fine", "finished"),
            ("open", "running"),
            ("headless", "failed"),
        ],
        *[
            ("again", "running"),
            ("again", "failed"),
            ("again", "running"),
            ("again", "finished"),
        ],
        *[("skewed", "running"), ("skewed", "finished", minute(0))],
    )
    issues = {
        "open": "left_open",
        "headless": "opening_missing",
        "again": "reopened",
        "skewed": "closed_before_start",
    }
    assert_same_rows(
        report("run_lifecycle_audit", run_events=events).select("run_id", "issue"),
        list(issues.items()),
    )


def make_search_tables(more_events=(), more_metrics=()) -> dict[str, list[dict]]:
    """Build the input tables for a two-fold search with four candidates.

    The first three have per-fold RMSE (1, 3), (2, 3) and (4, 4). The fourth has the best RMSE but is missing a fold.
    """
    fold_metrics = [
        (0, 0, 1),
        (0, 1, 3),
        (1, 0, 2),
        (1, 1, 3),
        (2, 0, 4),
        (2, 1, 4),
        (3, 0, 0),
    ]
    trials = [
        (f"c{candidate}f{fold}", candidate, fold, value)
        for candidate, fold, value in fold_metrics
    ]
    common = {
        "search_id": 1,
        "status": "finished",
        "run_role": "trial",
        "metric_key": "eval/rmse",
    }
    rows = table("run_id candidate fold metric_value", *trials, **common)
    grid = [
        {"param": "depth", "choices": ["1", "2"]},
        {"param": "rate", "choices": ["0.1", "0.5"]},
    ]
    searches = table(
        "search_id eval_family metric_name num_folds grid",
        (1, "regression", "rmse", 2, grid),
    )
    return {
        "searches": searches,
        "run_events": [*rows, *more_events],
        "metric_log": [*rows, *more_metrics],
    }


def test_close_candidates_are_within_one_standard_error_of_best(report):
    candidates_df = report("search_close_candidates", **make_search_tables())
    assert_same_rows(
        candidates_df, [(1, 0, True, 2.0, 0.0, 1.0), (1, 1, False, 2.5, 0.5, 1.0)]
    )


def test_select_best_excludes_candidates_with_missing_folds(report):
    assert_same_rows(
        report("cv_select_best", **make_search_tables()).select("best_candidate"),
        [(0,)],
    )


def test_param_effects_average_over_complete_candidates_per_param_value(report):
    expected = [
        (1, 0, 0, "depth", "1", 2, 2.25, 2.0, 2.5),
        (1, 0, 1, "depth", "2", 1, 4.0, 4.0, 4.0),
        (1, 1, 0, "rate", "0.1", 2, 3.0, 2.0, 4.0),
        (1, 1, 1, "rate", "0.5", 1, 2.5, 2.5, 2.5),
    ]
    assert_same_rows(report("search_param_effects", **make_search_tables()), expected)


def test_overfit_gap_uses_latest_metric_of_finished_refit(report):
    refits = table(
        "seq run_id status metric_value",
        *[
            (10, "refit", "finished", 0.9),
            (11, "refit", "finished", 0.5),
            (12, "broken", "failed", 0.1),
        ],
        search_id=1,
        run_role="refit",
        metric_key="train/rmse",
    )
    assert_same_rows(
        report("search_overfit_gap", **make_search_tables(refits, refits)),
        [(1, "refit", 2.0, 0.5, 1.5)],
    )


def test_winner_by_metric_respects_metric_direction_and_breaks_ties_by_lowest_index(
    report,
):
    r2_by_run = {
        "c0f0": 0.1,
        "c0f1": 0.1,
        "c1f0": 0.3,
        "c1f1": 0.3,
        "c2f0": 0.2,
        "c2f1": 0.4,
    }
    r2_rows = table(
        "seq run_id metric_value",
        *zip(range(10, 16), r2_by_run, r2_by_run.values()),
        metric_key="eval/r2",
    )
    winners_df = report(
        "search_winner_by_metric", **make_search_tables(more_metrics=r2_rows)
    )
    assert_same_rows(winners_df, [(1, "rmse", 0, 2.0, True), (1, "r2", 1, 0.3, False)])


def test_run_plan_reports_best_status_across_attempts(report):
    searches = table(
        "search_id grid",
        (1, [{"param": "depth", "choices": ["1", "2"]}]),
        (2, [{"param": "depth", "choices": []}]),
        (3, []),
        num_folds=2,
    )
    events = table(
        "run_id fold candidate status",
        *[("a", 0, 0, "running"), ("a", 0, 0, "finished"), ("b", 0, 0, "failed")],
        *[
            ("c", 1, 0, "running"),
            ("d", 1, 0, "failed"),
            ("e", 0, 1, "failed"),
            ("unplanned", 0, 7, "finished"),
        ],
        search_id=1,
        run_role="trial",
    )
    expected = [
        (1, "trial", 0, 0, 2, "done"),
        (1, "trial", 1, 0, 2, "running"),
        (1, "trial", 0, 1, 1, "failed"),
        (1, "trial", 1, 1, 0, "missing"),
        (1, "refit", None, None, 0, "missing"),
        (3, "trial", 0, 0, 0, "missing"),
        (3, "trial", 1, 0, 0, "missing"),
        (3, "refit", None, None, 0, "missing"),
    ]
    assert_same_rows(
        report("search_run_plan", searches=searches, run_events=events), expected
    )


def test_config_diff_treats_null_as_distinct_and_ignores_missing_params(report):
    events = table(
        "run_id run_role",
        ("a", "trial"),
        ("b", "trial"),
        ("c", "trial"),
        ("best", "refit"),
        search_id=1,
    )
    dumps = table(
        "run_id kind stages",
        ("a", "model", [stage(depth="9")]),
        ("a", "model", [stage(depth="1", rate="0.1", seed=None)]),
        ("a", "evaluator", [stage(depth="3")]),
        ("b", "model", [stage(depth="2", rate="0.1", seed="7")]),
        ("c", "model", [stage(depth="10")]),
        ("best", "model", [stage(depth="5", rate="0.5")]),
    )
    diff_df = report("search_config_diff", run_events=events, param_dumps=dumps)
    assert_same_rows(
        diff_df, [(1, 0, "depth", 3, ["1", "10", "2"], 3), (1, 0, "seed", 2, ["7"], 2)]
    )


def test_best_saved_models_selects_latest_saved_model_of_latest_best_run(report):
    events = table(
        "run_id search_id status tags",
        *[
            ("old", 1, "finished", ["best"]),
            ("new", 1, "finished", ["nightly", "best"]),
        ],
        *[
            ("unsaved", 2, "finished", ["best"]),
            ("broken", 3, "failed", ["best"]),
            ("other", 3, "finished", ["Best"]),
        ],
    )
    dumps = table(
        "run_id stages saved_path",
        ("new", [stage("Scaler"), stage("Tree")], "models/new"),
        ("new", [stage("Forest")], "  "),
        ("old", [stage()], "models/old"),
        ("unsaved", [stage()], None),
        kind="model",
    )
    searches = table("search_id", (1,), (2,), (3,), project="p")
    expected = [
        (1, "p", "new", "models/new", "Tree", "ready"),
        (2, "p", "unsaved", None, None, "not_saved"),
        (3, "p", None, None, None, "no_best_run"),
    ]
    assert_same_rows(
        report(
            "best_saved_models", searches=searches, run_events=events, param_dumps=dumps
        ),
        expected,
    )


def test_lowest_f1_labels_uses_latest_values_and_breaks_ties_by_lowest_label(report):
    f1_scores = [
        ("0.0", 0.1),
        ("0.0", 0.9),
        ("10.0", 0.3),
        ("2.0", 0.3),
        ("3.0", 0.2),
        ("3.0", nan),
        ("x", 0),
    ]
    points = [(f"eval/fMeasureByLabel:{label}", value) for label, value in f1_scores]
    log = table(
        "metric_key metric_value", *points, ("train/fMeasureByLabel:4.0", 0), run_id="r"
    )
    assert_same_rows(
        report("weakest_labels", metric_log=log), [("r", 3, 2.0, 0.3, 0.5)]
    )


def test_comparison_table_keeps_runs_without_metrics_and_latest_nan_value(report):
    events = table(
        "run_id status tags",
        *[
            ("full", "running", []),
            ("full", "finished", ["best"]),
            ("bare", "running", None),
        ],
        project="p",
        run_role="single",
    )
    dumps = table(
        "run_id kind stages",
        ("full", "model", [stage("Scaler"), stage("Tree")]),
        ("bare", "evaluator", []),
    )
    log = table(
        "run_id metric_key metric_value",
        *[
            ("full", "eval/rmse", 1),
            ("full", "eval/rmse", nan),
            ("full", "eval/f1", 0.5),
            ("full", "train/f1", 0.9),
        ],
        ("unknown", "eval/f1", 1),
    )
    expected = [
        (
            "full",
            "p",
            "single",
            "finished",
            True,
            2,
            "Tree",
            nan,
            None,
            0.5,
            None,
            None,
        ),
        ("bare", "p", "single", "running", False, *[None] * 7),
    ]
    assert_same_rows(
        report(
            "run_comparison_table", run_events=events, param_dumps=dumps, metric_log=log
        ),
        expected,
    )


def test_project_activity_sums_time_to_first_terminal_event_by_utc_day(report):
    events = table(
        "run_id status logged_at project",
        *[
            ("again", "running"),
            ("open", "running"),
            ("again", "failed"),
            ("again", "running"),
            ("again", "finished"),
        ],
        *[
            ("skewed", "running"),
            ("skewed", "failed", minute(0)),
            ("stray", "finished", minute(9), None),
        ],
        project="p",
        search_id=1,
    )
    day = minute(0).date()
    expected = [("p", day, 3, 1, 1, 1, 1, 120.0), (None, day, 1, 1, 0, 0, 1, 0.0)]
    assert_same_rows(report("project_activity", run_events=events * 2), expected)


def test_metric_history_orders_by_step_and_drops_steps_whose_latest_value_is_nan(
    report,
):
    points = [(5, 2), (0, 9), (0, 3), (2, 1), (2, nan), (None, 0), (7, 4)]
    log = table("step metric_value", *points, run_id="r", metric_key="loss")
    expected = [
        (0, 3.0, None, 3.0, 3.0),
        (5, 2.0, 3.0, 2.0, 3.0),
        (7, 4.0, 2.0, 2.0, 4.0),
    ]
    assert_same_rows(
        report("metric_history", metric_log=log * 2),
        [("r", "loss", *point) for point in expected],
    )


def test_metric_key_catalog_splits_keys_on_last_slash_and_first_colon(report):
    label_key = "a/b/falsePositiveRateByLabel:-1.0"
    log = table(
        "run_id metric_key",
        ("r", "rmse"),
        ("r", "rmse"),
        ("s", "rmse"),
        ("r", label_key),
        ("r", "/RMSE:1:2"),
    )
    expected = [
        ("rmse", "", "rmse", None, True, 2, 3),
        (label_key, "a/b/", "falsePositiveRateByLabel", -1.0, True, 1, 1),
        ("/RMSE:1:2", "/", "RMSE", None, False, 1, 1),
    ]
    assert_same_rows(report("metric_key_catalog", metric_log=log * 2), expected)


def test_curve_fold_average_uses_latest_finished_run_per_fold_and_skips_missing_steps(
    report,
):
    trials = [
        ("stale", 0, "finished"),
        ("long", 0, "finished"),
        ("short", 1, "finished"),
        ("broken", 2, "failed"),
    ]
    events = table(
        "run_id fold status", *trials, search_id=1, candidate=0, run_role="trial"
    )
    losses = {"stale": [9, 9, 9], "long": [4, 2], "short": [6], "broken": [0]}
    histories = [
        (run_id, json.dumps({"valid": {"rmse": values}}))
        for run_id, values in losses.items()
    ]
    logs = table("run_id evals", *histories, hook="iteration")
    expected = [
        (1, 0, "valid", "rmse", 0, 2, 5.0, 4.0, 6.0),
        (1, 0, "valid", "rmse", 1, 1, 2.0, 2.0, 2.0),
    ]
    assert_same_rows(
        report("curve_fold_average", boosting_logs=logs, run_events=events), expected
    )


def test_curve_best_round_and_early_stopping(report):
    history = (
        '{"train": {"rmse": [9, 8, 7, 6, 5, 4]}, "valid": {"rmse": [5, 3, 3, 4, 6, 2]}}'
    )
    logs = table(
        "evals", ('{"valid": {"rmse": [0]}}',), (history,), run_id="r", hook="iteration"
    )
    assert_same_rows(
        report("curve_best_round", boosting_logs=logs),
        [("r", "valid", "rmse", 5, 2.0, 5, 2.0, 4.0)],
    )
    assert_same_rows(
        report("curve_early_stopping", boosting_logs=logs),
        [("r", "rmse", True, 4, 1, 3.0, 1)],
    )


def test_evals_json_with_trailing_text_is_rejected_as_malformed(spark, tmp_path):
    valid_json = '{"valid": {"rmse": [1.5]}}'
    payloads = [
        valid_json + suffix for suffix in ("] junk", " junk", ",{}]", ",{}", "]", " ")
    ]
    logs = table("evals", *zip(payloads), run_id="r", hook="iteration")
    write_table(tmp_path / "boosting_logs.parquet", "boosting_logs", logs)
    parsed_df, malformed_df = curves.parse_once(
        read_table(spark, str(tmp_path), "boosting_logs")
    )
    assert_same_rows(parsed_df.select("seq", "value"), [(5, 1.5)])
    assert_same_rows(
        malformed_df.select("evals", "reason"),
        [(text, "malformed_evals") for text in payloads[:-1]],
    )


def test_reports_use_highest_step_for_points_logged_in_same_batch(tracker):
    with tracker.start_run() as run:
        run.log_points(
            [("eval/rmse", 2, 0.1), ("eval/rmse", 0, 0.9), ("eval/rmse", 1, 0.5)]
        )
    events = tracker.run_events.read()
    log = tracker.metric_log.read()
    assert metric_log.run_summary(log).first().latest_value == 0.1
    assert runs.leaderboard(events, log, ["eval/rmse"], 1).first().metric_value == 0.1
    assert (
        runs.comparison_table(
            events, tracker.param_dumps.read(), log, {"rmse": "eval/rmse"}
        )
        .first()
        .rmse
        == 0.1
    )


def test_run_config_includes_initial_config_and_evaluator_params(spark, tracker):
    run = tracker.start_run(name="baseline", config={"owner": "risk"})
    predictions_df = make_df(
        spark, "label double, rawPrediction double", (0, 0.2), (1, 0.7)
    )
    assert (
        TrackedEvaluator(BinaryClassificationEvaluator(numBins=10), run).evaluate(
            predictions_df
        )
        == 1
    )
    config = dict(tracker.config.read().select("config_key", "setting").collect())
    assert (config["owner"], config["BinaryClassificationEvaluator.numBins"]) == (
        '"risk"',
        "10",
    )
    assert tracker.runs().first().name == "baseline"
