"""Test training jobs against reference fits where the solution is well defined, otherwise by holdout metrics."""

import itertools
import json
import math

import numpy as np
import pandas as pd
import pytest

from foldbook import Run, Tracker, load_model
from foldbook.models.boosting import find_early_stopping_round
from foldbook.plans import training, tuning
from foldbook.plans.inputs import FEATURES
from tests.awkward_tables import write_table
from tests.helpers import Stop, assert_same_rows, read_pandas, raise_stop_once

FOLDS = {0, 1, 2}
TERMS = ["intercept", *FEATURES]


@pytest.fixture(scope="module")
def examples_dir(spark, tmp_path_factory) -> str:
    """Write training rows with a learnable signal, followed by one row per edge case, and return the directory."""
    output_dir, rng, rows = (
        tmp_path_factory.mktemp("examples"),
        np.random.default_rng(4),
        [],
    )
    for x in rng.normal(0, 1, (420, 6)):
        signal = x[:4] + x[1:5] + rng.normal(0, 1, 4)
        features = dict(zip(FEATURES, x * [1, 1, 5, 0.1, 2, 1] + [0, 0, 20, 1, 0, 0]))
        targets = {"y_value": 50 + 4 * signal.sum(), "y_flag": float(signal[0] > 0)}
        rows.append(
            {
                **features,
                **targets,
                "y_tags": np.flatnonzero(signal > 0.5).tolist(),
                "fold": rng.integers(3),
            }
        )
    edge_cases = [
        *({"x3": value} for value in (None, math.nan, -math.inf)),
        *({"fold": value} for value in (None, -1, 3)),
        *(
            {"y_value": value, "y_flag": value}
            for value in (None, math.nan, math.inf, -1.0, -0.0)
        ),
        *(
            {"y_tags": tags}
            for tags in (None, [1, 1], [0, -0.0], [4], [None], [3, -0.0])
        ),
    ]
    rows += [{**row, **edge_case} for row, edge_case in zip(rows, edge_cases)]
    rows_with_ids = [{**row, "row_id": 3 * index} for index, row in enumerate(rows)]
    write_table(output_dir / "training_rows.parquet", "training_rows", rows_with_ids)
    return str(output_dir)


def read_valid_rows(data_dir: str, label_col: str, folds=FOLDS) -> pd.DataFrame:
    df = read_pandas(data_dir, "training_rows")
    is_valid_label = {
        "y_value": np.isfinite,
        "y_flag": lambda flag: flag in (0, 1),
        "y_class": lambda label: label in range(5),
        "y_tags": lambda tags: tags is not None
        and len(set(tags) & {0, 1, 2, 3}) == len(tags),
    }[label_col]
    df = df[np.isfinite(df[FEATURES]).all(axis=1) & df[label_col].map(is_valid_label)]
    return df if folds is None else of(df, folds)


def of(df: pd.DataFrame, folds) -> pd.DataFrame:
    return df[df.fold.isin(folds)]


def design_matrix(df: pd.DataFrame) -> np.ndarray:
    return np.c_[np.ones(len(df)), df[FEATURES]]


def fit_ridge(df: pd.DataFrame, penalty: float) -> np.ndarray:
    l2_matrix = math.sqrt(len(df) * penalty / df.y_value.std(ddof=0)) * np.eye(7)[1:]
    return np.linalg.lstsq(
        np.r_[design_matrix(df), l2_matrix], np.r_[df.y_value, np.zeros(6)]
    )[0]


def ridge_residuals(
    df: pd.DataFrame, penalty: float, train_folds, eval_folds
) -> pd.Series:
    eval_df = of(df, eval_folds)
    return eval_df.y_value - design_matrix(eval_df) @ fit_ridge(
        of(df, train_folds), penalty
    )


def rmse(*arguments) -> float:
    return math.sqrt((ridge_residuals(*arguments) ** 2).mean())


def logistic_probabilities(
    train_df: pd.DataFrame, labels, penalty: float, eval_df: pd.DataFrame
) -> np.ndarray:
    x = design_matrix(train_df)
    weights = np.zeros(7)
    l2_matrix = len(train_df) * penalty * np.diag([0] + 6 * [1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ weights))
        weights -= np.linalg.solve(
            x.T * (p * (1 - p)) @ x + l2_matrix,
            x.T @ (p - labels) + l2_matrix @ weights,
        )
    return 1 / (1 + np.exp(-design_matrix(eval_df) @ weights))


def expected_trial_rows(
    df: pd.DataFrame, penalties, metric, select_best
) -> list[tuple]:
    values = np.array(
        [
            [metric(df, penalty, FOLDS - {fold}, {fold}) for fold in FOLDS]
            for penalty in penalties
        ]
    )
    best = select_best(values.mean(axis=1))
    expected = []
    for (candidate, penalty), fold in itertools.product(enumerate(penalties), FOLDS):
        scores = values[candidate]
        is_best = bool(candidate == best)
        stats = (
            scores[fold],
            scores.mean(),
            scores.std(),
            is_best,
            metric(df, penalty, FOLDS, FOLDS) if is_best else None,
        )
        expected.append((candidate, fold, float(penalty), len(of(df, {fold})), *stats))
    return expected


def validate_and_get_trials(result) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Check summary statistics against per-fold metrics, then return all trials and the best candidate's trials."""
    trials = result.toPandas().sort_values(["candidate", "fold"])
    by_candidate = trials.groupby("candidate").metric_value
    assert list(trials.avg_metric) == pytest.approx(
        list(by_candidate.transform("mean"))
    )
    assert list(trials.std_metric) == pytest.approx(
        list(by_candidate.transform("std", ddof=0))
    )
    assert trials.is_best.equals(trials.candidate == by_candidate.mean().idxmax())
    assert trials.is_best.equals(trials.train_metric.notna())
    return trials, trials[trials.is_best]


def test_regression_search(spark, examples_dir):
    expected = expected_trial_rows(
        read_valid_rows(examples_dir, "y_value"), [10, 0.1, 1], rmse, np.argmin
    )
    assert_same_rows(tuning.cross_validate_regression(spark, examples_dir), expected)


def test_multilabel_search(spark, examples_dir):
    def micro_f1(df, penalty, train_folds, eval_folds) -> float:
        train_df = of(df, train_folds)
        eval_df = of(df, eval_folds)
        true_positives = 0
        total = 0
        for tag in range(4):
            y_train, y_true = (
                np.array([tag in tags for tags in split.y_tags])
                for split in (train_df, eval_df)
            )
            y_pred = logistic_probabilities(train_df, y_train, penalty, eval_df) > 0.5
            true_positives = true_positives + (y_true & y_pred).sum()
            total = total + y_true.sum() + y_pred.sum()
        return 2 * true_positives / total

    expected = expected_trial_rows(
        read_valid_rows(examples_dir, "y_tags"), [0.1, 0.001], micro_f1, np.argmax
    )
    assert_same_rows(tuning.cross_validate_multilabel(spark, examples_dir), expected)


def test_resumed_search_matches_uninterrupted_search(spark, examples_dir):
    df = read_valid_rows(examples_dir, "y_value")
    trials = expected_trial_rows(
        df,
        [10, 0.1],
        lambda *arguments: ridge_residuals(*arguments).abs().mean(),
        np.argmin,
    )
    expected = [
        ("trial", candidate, fold, 2 if fold else 1, value)
        for candidate, fold, _, _, value, *_ in trials
    ]
    expected += {
        ("refit", candidate, None, 2, value)
        for candidate, *_, is_best, value in trials
        if is_best
    }
    assert_same_rows(tuning.cross_validate_resume(spark, examples_dir), expected)


def test_successive_halving(spark, examples_dir, tracker):
    df = read_valid_rows(examples_dir, "y_value")
    penalties = [32, 1, 8, 0.25, 16, 2, 0.5, 4]
    histories, expected = {candidate: [] for candidate in range(8)}, []
    for fold in FOLDS:
        for candidate, history in histories.items():
            history.append(rmse(df, penalties[candidate], FOLDS - {fold}, {fold}))
        promoted = sorted(
            histories, key=lambda candidate: np.mean(histories[candidate])
        )[: len(histories) // 2]
        for candidate, history in histories.items():
            stats = (history[-1], np.mean(history), candidate in promoted)
            expected.append((fold, candidate, float(penalties[candidate]), *stats))
        histories = {candidate: histories[candidate] for candidate in promoted}
    assert_same_rows(
        tuning.successive_halving_search(spark, examples_dir, tracker.root), expected
    )
    assert_same_rows(
        tracker.runs().groupBy("run_role").count(), [("trial", 8 + 4 + 2), ("refit", 1)]
    )


def test_trials_use_candidate_run_arguments_and_refit_inherits_from_best(
    spark, examples_dir, tracker
):
    df = read_valid_rows(examples_dir, "y_value")

    def polynomial_rmse(degree: int, train_folds, eval_folds) -> float:
        monomials = list(itertools.combinations_with_replacement(range(7), degree))
        train_df = of(df, train_folds)
        eval_df = of(df, eval_folds)
        weights = np.linalg.lstsq(
            design_matrix(train_df)[:, monomials].prod(axis=2), train_df.y_value
        )[0]
        return math.sqrt(
            (
                (
                    eval_df.y_value
                    - design_matrix(eval_df)[:, monomials].prod(axis=2) @ weights
                )
                ** 2
            ).mean()
        )

    values = np.array(
        [
            [polynomial_rmse(degree, FOLDS - {fold}, {fold}) for fold in FOLDS]
            for degree in (1, 2)
        ]
    )
    expected = [
        (
            "trial",
            n,
            fold,
            f"project-{n}",
            f"model-{n}",
            ["grid", f"tag-{n}"],
            f"note-{n}",
            f"team-{n}",
            value,
        )
        for (n, fold), value in np.ndenumerate(values)
    ]
    best = int(values.mean(axis=1).argmin())
    inherited_args = (
        f"project-{best}",
        f"model-{best}",
        ["best"],
        tuning.REFIT_NOTES,
        f"team-{best}",
    )
    expected.append(
        ("refit", best, None, *inherited_args, polynomial_rmse(best + 1, FOLDS, FOLDS))
    )
    assert_same_rows(
        tuning.cross_validate_run_arguments(spark, examples_dir, tracker.root),
        expected,
        tolerance=1e-7,
    )

    degrees = (
        tracker.config.read()
        .where("config_key = 'PolynomialExpansion.degree'")
        .join(tracker.runs(), "run_id")
    )
    assert_same_rows(
        degrees.selectExpr("int(setting) - candidate", "status"), [(1, "finished")] * 7
    )


def test_best_model_is_saved_and_evaluated_once_in_refit_run_after_retry(
    spark, examples_dir, tracker, monkeypatch
):
    df = read_valid_rows(examples_dir, "y_flag")
    penalties = [1, 0.01, 0.1]
    weighted_df = df.loc[df.index.repeat(np.where(df.y_flag == 1, 3, 1))].reset_index(
        drop=True
    )

    def log_loss(penalty: float, train_folds, eval_folds) -> float:
        train_df = of(weighted_df, train_folds)
        eval_df = of(weighted_df, eval_folds)
        return -np.log(
            np.abs(
                1
                - eval_df.y_flag
                - logistic_probabilities(train_df, train_df.y_flag, penalty, eval_df)
            )
        ).mean()

    raise_stop_once(monkeypatch, Tracker, "quarantine")
    with pytest.raises(Stop):
        tuning.tune_test_and_log_best(spark, examples_dir, tracker.root)
    result = tuning.tune_test_and_log_best(spark, examples_dir, tracker.root)

    mean_losses = [
        (log_loss(penalty, {1}, {2}) + log_loss(penalty, {2}, {1})) / 2
        for penalty in penalties
    ]
    best = int(np.argmin(mean_losses))
    losses = (
        mean_losses[best],
        log_loss(penalties[best], {1, 2}, {1, 2}),
        log_loss(penalties[best], {1, 2}, {0}),
    )
    assert_same_rows(
        result,
        [(len(of(df, {1, 2})), len(of(df, {0})), best, *losses, 7, 1)],
        tolerance=1e-6,
    )
    accuracies = (
        tracker.metric_log.read()
        .where("metric_key LIKE '%/accuracy'")
        .join(tracker.runs(), "run_id")
    )
    assert_same_rows(
        accuracies.groupBy("metric_key", "tags", "status").count(),
        [("eval/accuracy", [], "finished", 6)]
        + [
            (f"{split}/accuracy", ["best"], "finished", 1)
            for split in ("train", "test")
        ],
    )


@pytest.mark.parametrize("fold", [0, 2])
def test_tune_test_and_log_best_rejects_empty_fold(spark, examples_dir, tmp_path, fold):
    df = spark.read.parquet(f"{examples_dir}/training_rows.parquet")
    df.where(df.fold != fold).write.parquet(str(tmp_path / "training_rows.parquet"))
    with pytest.raises(ValueError, match="fold"):
        tuning.tune_test_and_log_best(spark, str(tmp_path))


def test_nested_cross_validation(spark, examples_dir):
    df = read_valid_rows(examples_dir, "y_value")
    penalties = [10, 0.1, 1]
    expected = []
    for outer_fold in FOLDS:
        splits = list(itertools.permutations(FOLDS - {outer_fold}))
        inner_rmses = [
            np.mean([rmse(df, penalty, {train}, {val}) for train, val in splits])
            for penalty in penalties
        ]
        best = int(np.argmin(inner_rmses))
        outer_rmse = rmse(df, penalties[best], FOLDS - {outer_fold}, {outer_fold})
        expected.append(
            (outer_fold, best, inner_rmses[best], outer_rmse, len(of(df, {outer_fold})))
        )
    assert_same_rows(tuning.nested_cross_validation(spark, examples_dir), expected)


def test_out_of_fold_predictions(spark, examples_dir):
    df = read_valid_rows(examples_dir, "y_value").set_index("row_id")
    expected = [
        (row_id, candidate, fold, df.y_value[row_id], df.y_value[row_id] - residual)
        for (candidate, penalty), fold in itertools.product(
            enumerate([10, 0.1, 1]), FOLDS
        )
        for row_id, residual in ridge_residuals(
            df, penalty, FOLDS - {fold}, {fold}
        ).items()
    ]
    assert_same_rows(tuning.cv_out_of_fold_predictions(spark, examples_dir), expected)


def test_train_validation_gap(spark, examples_dir):
    df = read_valid_rows(examples_dir, "y_value")
    expected = []
    for candidate, penalty in enumerate([10.0, 0.1, 1.0]):
        train_rmse = np.mean(
            [rmse(df, penalty, FOLDS - {fold}, FOLDS - {fold}) for fold in FOLDS]
        )
        validation_rmse = np.mean(
            [rmse(df, penalty, FOLDS - {fold}, {fold}) for fold in FOLDS]
        )
        expected.append(
            (
                candidate,
                penalty,
                "rmse",
                train_rmse,
                validation_rmse,
                validation_rmse - train_rmse,
            )
        )
    gaps = tuning.cv_train_validation_gap(spark, examples_dir).collect()
    assert_same_rows([row for row in gaps if row.metric_name == "rmse"], expected)
    assert all(
        row.gap == row.train_metric - row.validation_metric
        for row in gaps
        if row.metric_name == "r2"
    )
    assert len(gaps) == 3 * 5


def test_sub_models(spark, examples_dir):
    df = read_valid_rows(examples_dir, "y_value")
    expected = []
    for candidate, penalty in enumerate([10, 0.1]):
        coefs = np.array([fit_ridge(of(df, FOLDS - {fold}), penalty) for fold in FOLDS])
        expected += [
            (candidate, fold, *term)
            for fold in FOLDS
            for term in zip(TERMS, coefs[fold], np.ptp(coefs, 0))
        ]
    assert_same_rows(tuning.cv_collect_submodels(spark, examples_dir), expected)


def test_best_model_scores_every_row(spark, examples_dir):
    def log_loss(df, penalty, train_folds, eval_folds) -> float:
        train_df = of(df, train_folds)
        eval_df = of(df, eval_folds)
        return -np.log(
            np.abs(
                1
                - eval_df.y_flag
                - logistic_probabilities(train_df, train_df.y_flag, penalty, eval_df)
            )
        ).mean()

    df = read_valid_rows(examples_dir, "y_flag")
    raw_df = read_pandas(examples_dir, "training_rows")
    [(best, penalty)] = {
        (row[0], row[2])
        for row in expected_trial_rows(df, [1, 0.01], log_loss, np.argmin)
        if row[-2]
    }
    scorable_df = raw_df[np.isfinite(raw_df[FEATURES]).all(axis=1)]
    scores = dict(
        zip(
            scorable_df.row_id,
            logistic_probabilities(df, df.y_flag, penalty, scorable_df),
        )
    )
    expected = [
        (row_id, best, scores.get(row_id), row_id in set(df.row_id))
        for row_id in raw_df.row_id
    ]
    assert_same_rows(
        tuning.best_model_scoring(spark, examples_dir), expected, tolerance=1e-7
    )


def test_single_model_round_trips(spark, examples_dir):
    df = read_valid_rows(examples_dir, "y_value", folds=None)
    expected = [
        (*term, "spark-pipeline-single", "model", 1, len(df))
        for term in zip(TERMS, fit_ridge(df, 0))
    ]
    assert_same_rows(
        training.log_single_model(spark, examples_dir), expected, tolerance=1e-7
    )


def test_each_run_scores_with_latest_successfully_logged_model(
    spark, examples_dir, tracker
):
    df = read_valid_rows(examples_dir, "y_value")
    raw_df = read_pandas(examples_dir, "training_rows")
    scorable_df = raw_df[np.isfinite(raw_df[FEATURES]).all(axis=1)]
    expected = []
    for run_id, fold, count in (("alpha", 2, 2), ("beta", 1, 1)):
        scores = dict(
            zip(
                scorable_df.row_id,
                design_matrix(scorable_df) @ fit_ridge(of(df, FOLDS - {fold}), 0),
            )
        )
        expected += [
            (run_id, row_id, f"spark-pipeline-{run_id}", count, scores.get(row_id))
            for row_id in raw_df.row_id
        ]
    assert_same_rows(
        training.log_and_score_model_folders(spark, examples_dir, tracker.root),
        expected,
    )
    artifacts_df = (
        tracker.artifacts.read()
        .sort("seq")
        .selectExpr("run_id", "right(saved_path, 2)", "size(stages)")
    )
    assert artifacts_df.collect() == [
        ("alpha", "/0", 1),
        ("beta", "/1", 1),
        ("alpha", "/2", 1),
    ]


def test_pipeline_model_round_trips(spark, data_dir):
    [row] = training.log_staged_model(spark, data_dir).collect()
    assert (row.row_count, row.changed_rows) == (
        len(read_valid_rows(data_dir, "y_flag", folds=None)),
        0,
    )
    assert row.accuracy >= 0.76
    stages = json.loads(row.metadata)
    assert len(stages) == row.stage_count >= 3 and stages[-1]["class"].endswith(
        "LogisticRegressionModel"
    )


def test_pipelines_encode_high_cardinality_channel_without_quality_loss(
    spark, data_dir, tracker, tmp_path
):
    df = spark.read.parquet(f"{data_dir}/training_rows.parquet")
    channel_expr = "IF(pmod(hash(row_id), 3) = 0, channel, concat(channel, pmod(xxhash64(row_id), 100))) AS channel"
    df.selectExpr("* EXCEPT (channel)", channel_expr).write.parquet(
        str(tmp_path / "training_rows.parquet")
    )
    num_channels = read_valid_rows(str(tmp_path), "y_flag", folds=None).channel.nunique(
        dropna=False
    )

    assert (
        training.log_staged_model(spark, str(tmp_path), tracker.root).first().accuracy
        >= 0.76
    )
    assert (
        load_model(tracker.attach_run("staged")).stages[-1].numFeatures
        == 6 + num_channels
        >= 306
    )
    _, best_trials = validate_and_get_trials(
        tuning.cross_validate_multiclass_staged(spark, str(tmp_path))
    )
    assert best_trials.avg_metric.min() >= 0.64


def test_evaluate_fitted_model_reports_binary_and_multiclass_metrics(
    spark, examples_dir
):
    train_df = read_valid_rows(examples_dir, "y_flag", {1, 2})
    eval_df = read_valid_rows(examples_dir, "y_flag", {0})
    scores = logistic_probabilities(train_df, train_df.y_flag, 0, eval_df)
    is_positive = eval_df.y_flag == 1
    metrics = dict(training.evaluate_fitted_model(spark, examples_dir).collect())
    assert len(metrics) == 2 + 9 + 5 * 2
    assert metrics["eval/accuracy"] == pytest.approx(
        ((scores > 0.5) == is_positive).mean()
    )
    expected_auc = (scores[is_positive][:, None] > scores[~is_positive]).mean()
    assert metrics["eval/areaUnderROC"] == pytest.approx(expected_auc)


def test_binary_classifier_search_on_seeded_folds(spark, data_dir):
    trials, best_trials = validate_and_get_trials(
        tuning.cross_validate_binary(spark, data_dir)
    )
    num_rows = len(read_valid_rows(data_dir, "y_flag", folds=None))
    assert (
        set(trials.usable_rows)
        == set(trials.groupby("candidate").validation_rows.sum())
        == {num_rows}
    )
    assert (trials.validation_rows - num_rows / 3).abs().max() <= 2.5 * math.sqrt(
        num_rows
    )
    assert (
        best_trials.avg_metric.min() >= 0.8
        and (best_trials.avg_metric - best_trials.train_metric).abs().max() <= 0.02
    )


def test_search_on_seeded_train_validation_split(spark, data_dir):
    df = read_valid_rows(data_dir, "y_value", folds=None).assign(fold=0)
    trials = tuning.train_validation_search(spark, data_dir).collect()
    for trial in trials:
        r_squared = 1 - rmse(df, trial.penalty, {0}, {0}) ** 2 / df.y_value.var(ddof=0)
        assert trial.usable_rows == trial.train_rows + trial.validation_rows == len(df)
        assert trial.train_rows == pytest.approx(
            0.75 * len(df), abs=2.5 * math.sqrt(len(df))
        )
        assert trial.metric_value == pytest.approx(r_squared, abs=0.06)
        assert trial.is_best == (
            trial.metric_value == max(other.metric_value for other in trials)
        )
        assert trial.train_metric == (
            pytest.approx(r_squared) if trial.is_best else None
        )


def test_multiclass_search_does_not_drop_rows(spark, data_dir):
    trials, best_trials = validate_and_get_trials(
        tuning.cross_validate_multiclass_staged(spark, data_dir)
    )
    df = read_pandas(data_dir, "training_rows").query("y_class in [0, 1, 2, 3, 4]")
    assert list(trials.validation_rows) == 4 * [len(of(df, {fold})) for fold in FOLDS]
    assert list(zip(trials.penalty, trials.l1_share))[::3] == [
        (0.3, 0),
        (0.3, 0.5),
        (0.01, 0),
        (0.01, 0.5),
    ]
    assert best_trials.avg_metric.min() >= 0.64


def test_recommender_search_excludes_cold_start_users(spark, data_dir):
    _, best_trials = validate_and_get_trials(
        tuning.cross_validate_ranking(spark, data_dir)
    )
    df = (
        read_pandas(data_dir, "item_feedback")
        .query("0 < strength < inf")
        .dropna(subset="user_id")
    )
    shared_users = [
        set(of(df, {fold}).user_id) & set(of(df, FOLDS - {fold}).user_id)
        for fold in FOLDS
    ]
    assert list(best_trials.validation_users) == list(map(len, shared_users))
    assert 0.1 <= best_trials.avg_metric.min() < best_trials.train_metric.min()


def test_boosted_search_logs_learning_curve_per_trial(spark, data_dir):
    trials, best_trials = validate_and_get_trials(
        tuning.cross_validate_boosted_trees(spark, data_dir)
    )
    assert len(trials) == 6 and best_trials.avg_metric.min() >= 0.78
    assert all(
        len(losses) == 10 and losses[-1] < losses[0] < math.log(2)
        for losses in trials.valid_losses
    )


def test_generic_cross_validator_returns_trial_and_refit_runs(spark, data_dir):
    runs = tuning.cross_validate_any_model(spark, data_dir).toPandas()
    trials, [refit] = (
        runs[runs.run_role == "trial"],
        runs[runs.run_role == "refit"].itertuples(),
    )
    labels = read_valid_rows(data_dir, "y_class", folds=None).y_class
    means = trials.groupby("candidate").metric_value.mean()
    assert (
        len(trials) == 4 * 2
        and refit.candidate == means.idxmax()
        and list(refit.tags) == ["best"]
    )
    assert (
        set(trials.groupby("candidate").row_count.sum())
        == {refit.row_count}
        == {len(labels)}
    )
    assert means.max() > labels.value_counts(normalize=True).max()


def test_boosted_regression_logs_train_and_validation_metrics_per_step(
    spark, data_dir, tmp_path
):
    points = training.track_boosted_regression(
        spark, data_dir, str(tmp_path)
    ).toPandas()
    curves = points.pivot(
        index="step", columns=["dataset", "metric"], values="metric_value"
    )
    datasets = {
        "train": read_valid_rows(data_dir, "y_value", {1, 2}),
        "valid": read_valid_rows(data_dir, "y_value", {0}),
    }
    assert len(points) == 80 and list(curves.index) == list(range(20))
    assert set(zip(points.dataset, points.row_count)) == {
        (name, len(df)) for name, df in datasets.items()
    }
    assert all((curves[name, "mae"] <= curves[name, "rmse"]).all() for name in datasets)
    assert curves["train", "rmse"].is_monotonic_decreasing
    assert curves["valid", "rmse"][19] < 0.7 * datasets["valid"].y_value.std()
    assert_same_rows(
        Tracker(spark, str(tmp_path)).runs().select("status"), [("finished",)]
    )


def test_tracks_finished_failed_and_resumed_training_runs(spark, data_dir, monkeypatch):
    steps, original_log = [], Run.log
    monkeypatch.setattr(
        Run,
        "log",
        lambda run, values, step=None: steps.append(step)
        or original_log(run, values, step),
    )
    base, failed, resumed = runs = sorted(
        training.track_boosting_lifecycle(spark, data_dir).collect()
    )
    assert steps == [0, 1, 2, 3, 4, None, 5, 6, 7, 8, 9, None]
    assert all(
        run[1:5]
        == (
            "boosting",
            ["trees"],
            "nightly",
            len(read_valid_rows(data_dir, "y_value", {1, 2})),
        )
        for run in runs
    )
    assert failed[5:] == (False, None, [])
    assert [(*run[5:7], len(run.valid_rmse)) for run in (base, resumed)] == [
        (True, 5, 5),
        (True, 10, 5),
    ]
    assert max(resumed.valid_rmse) < base.valid_rmse[-1] < base.valid_rmse[0]
    assert resumed.valid_rmse[-1] < 0.75 * read_valid_rows(
        data_dir, "y_value", {0}
    ).y_value.std(ddof=0)


def test_staged_mse_by_channel_beats_mean_baseline(spark, data_dir):
    slices = (
        training.boosted_staged_metrics(spark, data_dir)
        .toPandas()
        .fillna({"channel": "(none)"})
    )
    eval_df = read_valid_rows(data_dir, "y_value", {0}).fillna({"channel": "(none)"})
    baseline = (
        (eval_df.y_value - read_valid_rows(data_dir, "y_value", {1, 2}).y_value.mean())
        ** 2
    ).groupby(eval_df.channel)
    assert_same_rows(
        list(slices.drop(columns="mse").itertuples(index=False)),
        [
            (channel, step, len(errors), errors.mean())
            for channel, errors in baseline
            for step in range(10)
        ],
    )
    totals = (
        slices[["mse", "baseline_mse"]]
        .mul(slices.row_count, axis=0)
        .groupby(slices.step)
        .sum()
    )
    assert totals.mse[9] < min(totals.mse[0], 0.6 * totals.baseline_mse[9])


def test_boosted_classifier_applies_early_stopping(spark, data_dir):
    [row] = training.boosted_classifier_early_stop(spark, data_dir).collect()
    train_df = read_valid_rows(data_dir, "y_flag", {1, 2})
    eval_df = read_valid_rows(data_dir, "y_flag", {0})
    assert (row.train_rows, row.validation_rows) == (len(train_df), len(eval_df))
    assert (
        len(row.valid_losses)
        == row.num_boosted_rounds
        == (find_early_stopping_round(row.valid_losses, 3) or 30)
    )
    assert (row.best_step, row.best_loss) == (
        np.argmin(row.valid_losses),
        min(row.valid_losses),
    )
    assert row.baseline_loss == pytest.approx(
        -np.log(np.abs(1 - eval_df.y_flag - train_df.y_flag.mean())).mean()
    )
    assert row.best_loss < 0.85 * row.baseline_loss
