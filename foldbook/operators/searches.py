"""Operators that reconstruct hyperparameter search results from run logs.

A *cell* is a (search, candidate, fold) combination. The metric log is always deduplicated to one row per
run and key before a join, so a run with a large share of the log cannot cause skew. Runs and candidates
are joined to their search with ``join_lookup``, since one search may account for most of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldbook.functions.grids import candidate_choices, candidate_count
from foldbook.functions.metric_keys import (
    EVAL_PREFIX,
    TRAIN_PREFIX,
    as_loss,
    is_larger_better,
)
from foldbook.functions.numbers import is_finite
from foldbook.operators import runs
from foldbook.operators.metric_log import latest_values
from foldbook.operators.params import has_saved_path, latest_models
from foldbook.operators.relational import (
    join_lookup,
    join_null_safe,
    latest_per_key,
    prefilter,
    replicate_rows,
)
from foldbook.sources.workspace import materialize

# Means that are equal when rounded to this many decimal places are treated as tied.
COMPARED_DECIMALS = 9


def expand_grids(searches: DataFrame) -> DataFrame:
    """Return one row per search and candidate, with the grid's ``params`` and the candidate's ``settings``."""
    candidates = replicate_rows(
        searches.select("search_id", "grid"), candidate_count("grid"), "candidate"
    )
    return candidates.select(
        "search_id",
        F.col("candidate").cast("int"),
        F.col("grid.param").alias("params"),
        candidate_choices(F.col("grid"), F.col("candidate"))["setting"].alias(
            "settings"
        ),
    )


def run_plan(searches: DataFrame, events: DataFrame) -> DataFrame:
    """List each search's planned trials and refit, with the ``attempts`` count and ``progress`` of each."""
    trial_counts = searches.select(
        "search_id",
        "num_folds",
        (candidate_count("grid") * F.col("num_folds")).alias("trials"),
    )
    planned = replicate_rows(
        trial_counts.filter("trials > 0"), F.col("trials") + 1, "number"
    ).selectExpr(
        "search_id",
        f"IF(number < trials, '{runs.TRIAL}', '{runs.REFIT}') AS run_role",
        "IF(number < trials, int(number % num_folds), NULL) AS fold",
        "IF(number < trials, int(number DIV num_folds), NULL) AS candidate",
    )
    join_keys = planned.columns
    trial_only_cols = [
        F.expr(f"IF(run_role = '{runs.TRIAL}', {name}, NULL) AS {name}")
        for name in join_keys[2:]
    ]
    attempts = (
        runs.run_states(events, "search_id", "run_role", "status", *trial_only_cols)
        .groupBy(*join_keys)
        .agg(
            F.expr("count(*) AS attempts"),
            F.expr(f"any(status = '{runs.FINISHED}') AS is_done"),
            F.expr(f"any(status = '{runs.RUNNING}') AS is_running"),
        )
    )
    return join_null_safe(planned, attempts, join_keys, "left").selectExpr(
        *join_keys,
        "coalesce(attempts, 0) AS attempts",
        "CASE WHEN attempts IS NULL THEN 'missing' WHEN is_done THEN 'done'"
        " WHEN is_running THEN 'running' ELSE 'failed' END AS progress",
    )


def progress(searches: DataFrame, states: DataFrame) -> DataFrame:
    """Summarize each search's progress from the current state of its runs."""
    statuses = (runs.RUNNING, runs.FAILED, runs.FINISHED)
    cells = states.groupBy(*runs.CELL_KEYS).agg(
        *[
            F.expr(f"count_if(status = '{status}') AS {status}_runs")
            for status in statuses
        ],
        F.expr(
            f"any(status = '{runs.FINISHED}' AND run_role = '{runs.REFIT}') AS has_refit"
        ),
    )
    totals = cells.groupBy("search_id").agg(
        *[F.expr(f"sum({status}_runs) AS {status}_runs") for status in statuses],
        F.expr(
            "count_if(finished_runs > 0 AND fold IS NOT NULL AND candidate IS NOT NULL) AS done_trials"
        ),
        F.expr("any(has_refit) AS has_refit"),
    )
    planned = searches.select(
        "search_id",
        (candidate_count("grid") * F.col("num_folds")).alias("planned_trials"),
    )
    return planned.join(totals, "search_id", "left").fillna(0).fillna(False)


def _with_selection_metric(
    search_runs: DataFrame, searches: DataFrame, metric_log: DataFrame, prefix: str
) -> DataFrame:
    """Join each run to its latest value of the search's selection metric."""
    search_metrics = searches.select(
        "search_id",
        "metric_name",
        "num_folds",
        F.concat(F.lit(prefix), "metric_name").alias("metric_key"),
    )
    filtered_log = prefilter(
        metric_log.filter(F.col("metric_key").startswith(prefix)),
        search_metrics.select("metric_key"),
    )
    keyed_runs = join_lookup(search_runs.drop("seq"), search_metrics, "search_id")
    return keyed_runs.join(latest_values(filtered_log), ["run_id", "metric_key"])


def metric_matrix(
    searches: DataFrame, events: DataFrame, metric_log: DataFrame
) -> DataFrame:
    """Return each cell's latest selection metric value, its run, and the number of runs that logged the metric."""
    trial_metrics = _with_selection_metric(
        runs.finished_trials(events), searches, metric_log, EVAL_PREFIX
    )
    return trial_metrics.groupBy(*runs.CELL_KEYS, "metric_name", "num_folds").agg(
        F.expr("max_by(run_id, seq) AS run_id"),
        F.expr("max_by(metric_value, seq) AS metric_value"),
        F.expr("count(*) AS run_count"),
    )


def _all_metrics_by_cell(events: DataFrame, metric_log: DataFrame) -> DataFrame:
    eval_metrics = latest_values(
        metric_log.filter(F.col("metric_key").startswith(EVAL_PREFIX))
    )
    trial_metrics = eval_metrics.join(
        runs.finished_trials(events).drop("seq"), "run_id"
    )
    return latest_per_key(trial_metrics.drop("run_id"), [*runs.CELL_KEYS, "metric_key"])


def _fold_statistics() -> list[Column]:
    return [
        F.expr("count(*) AS fold_count"),
        F.expr("avg(metric_value) AS avg_metric"),
        F.expr(
            "IF(min(metric_value) = max(metric_value), 0D, stddev_pop(metric_value)) AS std_metric"
        ),
    ]


def candidate_statistics(events: DataFrame, metric_log: DataFrame) -> DataFrame:
    """Compute each metric's mean and population standard deviation over folds; NaN if any fold is non-finite."""
    finite_value = F.when(is_finite("metric_value"), F.col("metric_value"))
    statistics = (
        _all_metrics_by_cell(events, metric_log)
        .withColumn("metric_value", finite_value)
        .groupBy("search_id", "candidate", "metric_key")
        .agg(
            *_fold_statistics(), F.expr("count(metric_value) = count(*) AS all_finite")
        )
    )
    nan_overrides = {
        name: F.expr(f"IF(all_finite, {name}, double('nan'))")
        for name in ("avg_metric", "std_metric")
    }
    return statistics.withColumns(nan_overrides).drop("all_finite")


def _complete_candidates(cells: DataFrame, *extra_keys: str) -> DataFrame:
    """Compute fold statistics for candidates with a finite value in every fold of their search.

    ``compared_mean`` uses a decimal sum. Summation order can affect a sum of large doubles within the
    first nine decimal places, which would make tie-breaking between equal candidates nondeterministic.
    """
    as_decimal = "try_cast(metric_value AS decimal(38, 15))"
    exact_mean = f"IF(count({as_decimal}) = count(*), double(try_sum({as_decimal})) / count(*), NULL)"
    compared_mean = F.expr(
        f"round(coalesce({exact_mean}, avg(metric_value)), {COMPARED_DECIMALS}) AS compared_mean"
    )
    valid_cells = cells.filter(
        is_finite("metric_value") & F.expr("fold BETWEEN 0 AND num_folds - 1")
    )
    statistics = valid_cells.groupBy(
        "search_id", "metric_name", "candidate", "num_folds", *extra_keys
    ).agg(*_fold_statistics(), compared_mean)
    return statistics.filter("fold_count = num_folds")


def _select_best_candidates(
    candidates: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    """Select the best complete candidate in each group, breaking ties by lowest candidate index."""
    loss = as_loss(F.col("compared_mean"), is_larger_better(F.col("metric_name")))
    best_candidate = F.min_by(
        F.expr("struct(candidate AS best_candidate, avg_metric, std_metric)"),
        F.struct(loss, "candidate"),
    )
    return (
        candidates.groupBy(*group_keys)
        .agg(F.count("*").alias("complete_candidates"), best_candidate.alias("winner"))
        .select(*group_keys, "complete_candidates", "winner.*")
    )


def best_candidates(
    searches: DataFrame, events: DataFrame, metric_log: DataFrame
) -> DataFrame:
    """Return each search's project and best candidate by selection metric, null if no candidate is complete."""
    best_df = _select_best_candidates(
        _complete_candidates(metric_matrix(searches, events, metric_log)), ["search_id"]
    )
    search_info = searches.select(
        "search_id",
        "project",
        is_larger_better(F.col("metric_name")).alias("larger_better"),
    )
    return search_info.join(best_df, "search_id", "left").fillna(
        {"complete_candidates": 0}
    )


def near_best_candidates(
    searches: DataFrame, events: DataFrame, metric_log: DataFrame
) -> DataFrame:
    """Return each search's best candidate and those whose ``shortfall`` from it is at most one standard error."""
    candidates = materialize(
        _complete_candidates(metric_matrix(searches, events, metric_log)), "candidates"
    )
    best_df = _select_best_candidates(
        candidates, ["search_id", "num_folds"]
    ).selectExpr(
        "search_id",
        "best_candidate",
        "avg_metric AS best_metric",
        "std_metric / sqrt(greatest(num_folds - 1, 1)) AS standard_error",
    )
    shortfalls = join_lookup(candidates, best_df, "search_id").selectExpr(
        "search_id",
        "candidate",
        "candidate = best_candidate AS is_best",
        "avg_metric",
        "abs(avg_metric - best_metric) AS shortfall",
        "standard_error",
    )
    return shortfalls.filter(
        f"round(shortfall - standard_error, {COMPARED_DECIMALS}) <= 0"
    )


def rank_candidates(cells: DataFrame) -> DataFrame:
    """Compute fold statistics for every candidate, flagging complete candidates and the best among them.

    ``cells`` must contain one ``metric_value`` per cell, with the search's ``metric_name`` and ``num_folds``.
    """
    statistics = cells.groupBy("search_id", "candidate", "num_folds").agg(
        *_fold_statistics()
    )
    best_df = _select_best_candidates(
        _complete_candidates(cells), ["search_id"]
    ).select("search_id", "best_candidate")
    return join_lookup(
        statistics, materialize(best_df, "winners"), "search_id", "left"
    ).selectExpr(
        "* EXCEPT (num_folds, best_candidate)",
        "fold_count = num_folds AS is_complete",
        "candidate <=> best_candidate AS is_best",
    )


def best_candidates_by_metric(
    searches: DataFrame, events: DataFrame, metric_log: DataFrame
) -> DataFrame:
    """Return the best candidate per logged metric, and whether it ``agrees`` with the selection metric's best."""
    metric_name = F.expr(f"substr(metric_key, {len(EVAL_PREFIX) + 1})")
    cells = join_lookup(
        _all_metrics_by_cell(events, metric_log).withColumn("metric_name", metric_name),
        searches.selectExpr("search_id", "num_folds", "metric_name AS own_metric"),
        "search_id",
    )
    best_df = _select_best_candidates(
        _complete_candidates(cells, "own_metric"),
        ["search_id", "metric_name", "own_metric"],
    )
    selected_candidate = "max(IF(metric_name = own_metric, best_candidate, NULL)) OVER (PARTITION BY search_id)"
    return best_df.selectExpr(
        "search_id",
        "metric_name",
        "best_candidate",
        "avg_metric",
        f"best_candidate = {selected_candidate} AS agrees",
    )


def param_effects(
    searches: DataFrame, events: DataFrame, metric_log: DataFrame
) -> DataFrame:
    """Aggregate the scores of complete candidates for each value of each grid parameter."""
    candidates = _complete_candidates(metric_matrix(searches, events, metric_log))
    grids = searches.select(
        "search_id", "grid", candidate_count("grid").alias("grid_size")
    )
    grid_candidates = join_lookup(candidates, grids, "search_id").filter(
        "candidate BETWEEN 0 AND grid_size - 1"
    )
    choices = F.posexplode(candidate_choices(F.col("grid"), F.col("candidate"))).alias(
        "axis_index", "choice"
    )
    return (
        grid_candidates.select("search_id", "avg_metric", choices)
        .select("*", "choice.*")
        .groupBy("search_id", "axis_index", "choice_index", "param", "setting")
        .agg(
            F.count("*").alias("candidate_count"),
            F.avg("avg_metric").alias("avg_score"),
            F.min("avg_metric").alias("min_score"),
            F.max("avg_metric").alias("max_score"),
        )
    )


def overfit_gaps(
    searches: DataFrame, events: DataFrame, metric_log: DataFrame
) -> DataFrame:
    """Compute how much better each search's refit training score is than its best cross-validation score."""
    cv_scores = (
        _complete_candidates(metric_matrix(searches, events, metric_log))
        .groupBy(
            "search_id", is_larger_better(F.col("metric_name")).alias("larger_better")
        )
        .agg(F.min("avg_metric").alias("lowest"), F.max("avg_metric").alias("highest"))
        .withColumn("cv_metric", F.expr("IF(larger_better, highest, lowest)"))
    )
    is_refit = (F.col("run_role") == runs.REFIT).alias("is_refit")
    refits = runs.finished_runs(events, "search_id", is_refit).filter("is_refit")
    refit_metrics = _with_selection_metric(
        refits, searches, metric_log, TRAIN_PREFIX
    ).selectExpr(
        "search_id", "seq", "run_id AS refit_run_id", "metric_value AS train_metric"
    )
    train_scores = latest_per_key(refit_metrics, ["search_id"]).filter(
        is_finite("train_metric")
    )
    gap = "IF(larger_better, train_metric - cv_metric, cv_metric - train_metric)"
    return train_scores.join(cv_scores, "search_id").selectExpr(
        "search_id",
        "refit_run_id",
        "cv_metric",
        "train_metric",
        f"round({gap}, {COMPARED_DECIMALS}) AS gap",
    )


def config_differences(events: DataFrame, param_dumps: DataFrame) -> DataFrame:
    """Return the parameters, by stage index, whose values differ across a search's trials."""
    is_trial = (F.col("run_role") == runs.TRIAL).alias("is_trial")
    trials = runs.run_states(events, "search_id", is_trial).filter(
        "is_trial AND search_id IS NOT NULL"
    )
    models = latest_models(param_dumps, "params_by_stage").join(trials, "run_id")
    # Count a run only at the first occurrence of each parameter name, so a plain sum gives the distinct run count.
    settings = (
        models.selectExpr(
            "search_id", "posexplode(params_by_stage) AS (stage_index, params)"
        )
        .selectExpr("*", "params.name AS names")
        .selectExpr("*", "posexplode(params) AS (param_index, param)")
        .filter("param.name IS NOT NULL")
        .groupBy(
            "search_id",
            "stage_index",
            F.expr("param.name AS param_name"),
            F.expr("param.setting AS setting"),
        )
        .agg(
            F.expr(
                "count_if(array_position(names, param.name) = param_index + 1) AS run_count"
            )
        )
    )
    differences = settings.groupBy("search_id", "stage_index", "param_name").agg(
        F.count("*").alias("setting_count"),
        F.sort_array(F.collect_list("setting")).alias("settings"),
        F.sum("run_count").alias("run_count"),
    )
    return differences.filter("setting_count > 1")


def best_saved_models(
    searches: DataFrame, events: DataFrame, param_dumps: DataFrame
) -> DataFrame:
    """Return each search with its best run's saved model, if any, and its deployment readiness."""
    tagged_runs = runs.finished_runs(
        events, "search_id", runs.is_tagged_best().alias("is_best")
    ).filter("is_best")
    best_runs = latest_per_key(
        tagged_runs.select("search_id", "run_id", "seq"), ["search_id"]
    ).drop("seq")
    saved_models = latest_models(
        param_dumps.filter(has_saved_path()), "saved_path", "model_class"
    ).drop("seq")
    return (
        searches.select("search_id", "project")
        .join(best_runs.join(saved_models, "run_id", "left"), "search_id", "left")
        .selectExpr(
            "search_id",
            "project",
            "run_id AS best_run_id",
            "saved_path",
            "model_class",
            "CASE WHEN run_id IS NULL THEN 'no_best_run' WHEN saved_path IS NULL THEN 'not_saved'"
            " ELSE 'ready' END AS outcome",
        )
    )
