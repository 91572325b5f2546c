"""DuckDB SQL equivalents of the queries in ``foldbook.plans.searches``."""

from foldbook.plans.evaluation_sql import (
    BINARY_ROWS,
    REGRESSION_ERRORS,
    REGRESSION_ROWS,
    curve_areas,
)
from foldbook.plans.runs_sql import (
    COUNTED_TRIALS,
    LATEST_MODELS,
    RUN_STATES,
    SAVED_MODELS,
    param_entries,
)

_LARGER_BETTER = "NOT regexp_matches(metric_name, '^(rmse|mse|mae|logLoss|hammingLoss|weightedFalse|falsePositive)')"

CANDIDATES = """
    WITH RECURSIVE chosen AS (
        SELECT search_id, grid, []::BIGINT[] AS places FROM searches
        UNION ALL
        SELECT search_id, grid, places || [unnest(range(len(grid[len(places) + 1].choices)))]
        FROM chosen WHERE len(places) < len(grid)
    )
    SELECT search_id, (row_number() OVER (PARTITION BY search_id ORDER BY places) - 1)::INT AS candidate, places,
        [axis.param FOR axis IN grid] AS params, [axis.choices[places[n] + 1] FOR axis, n IN grid] AS settings
    FROM chosen WHERE len(places) = len(grid)"""

_CELLS = f"""
    SELECT search_id, candidate, fold, metric_key[6:] AS metric_name, last(run_id ORDER BY m.seq) AS run_id,
        last(metric_value ORDER BY m.seq) AS metric_value, count(DISTINCT run_id) AS run_count
    FROM metric_log m JOIN ({RUN_STATES}) USING (run_id)
    WHERE starts_with(metric_key, 'eval/') AND status = 'finished'
        AND search_id IS NOT NULL AND candidate IS NOT NULL AND fold IS NOT NULL
    GROUP BY search_id, candidate, fold, metric_key"""

_COMPLETE_CANDIDATES = f"""
    SELECT search_id, candidate, c.metric_name, c.metric_name = s.metric_name AS is_own,
        list_avg(list_sort(list(metric_value))) AS avg_metric, stddev_pop(metric_value) AS std_metric,
        coalesce(stddev_samp(metric_value) / sqrt(count(*)), 0) AS standard_error
    FROM ({_CELLS}) c JOIN searches s USING (search_id)
    WHERE fold >= 0 AND fold < num_folds AND isfinite(metric_value)
    GROUP BY ALL HAVING count(*) = max(num_folds)"""

_WINNERS = f"""
    SELECT *, {_LARGER_BETTER} AS larger_better, count(*) OVER rivals AS complete_candidates
    FROM ({_COMPLETE_CANDIDATES}) WINDOW rivals AS (PARTITION BY search_id, metric_name)
    QUALIFY row_number() OVER (rivals ORDER BY round(avg_metric, 9) * if(larger_better, -1, 1), candidate) = 1"""

PARAM_GRID_EXPAND = f"SELECT search_id, candidate, params, settings FROM ({CANDIDATES})"

SEARCH_RUN_PLAN = f"""
WITH trials AS (
    SELECT search_id, 'trial' AS run_role, unnest(range(num_folds))::INT AS fold, candidate
    FROM ({CANDIDATES}) JOIN searches USING (search_id)
), planned AS (FROM trials UNION SELECT search_id, 'refit', NULL, NULL FROM trials)
SELECT p.*, count(run_id) AS attempts,
    CASE WHEN count(run_id) = 0 THEN 'missing' WHEN bool_or(status = 'finished') THEN 'done'
        WHEN bool_or(status = 'running') THEN 'running' ELSE 'failed' END AS progress
FROM planned p LEFT JOIN ({RUN_STATES}) r ON p.search_id = r.search_id AND p.run_role = r.run_role
    AND (p.run_role = 'refit' OR (p.fold = r.fold AND p.candidate = r.candidate))
GROUP BY ALL"""

CV_METRIC_MATRIX = f"""
SELECT search_id, candidate, fold, run_id, metric_name, metric_value, run_count
FROM ({_CELLS}) JOIN searches USING (search_id, metric_name)"""

CV_CANDIDATE_STATS = f"""
SELECT search_id, candidate, 'eval/' || metric_name AS metric_key, count(*) AS fold_count,
    if(count(finite) = count(*), avg(finite), 'nan') AS avg_metric,
    if(count(finite) = count(*), stddev_pop(finite), 'nan') AS std_metric
FROM (SELECT *, if(isfinite(metric_value), metric_value, NULL) AS finite FROM ({_CELLS})) GROUP BY ALL"""

CV_SELECT_BEST = f"""
SELECT search_id, {_LARGER_BETTER} AS larger_better, coalesce(complete_candidates, 0) AS complete_candidates,
    candidate AS best_candidate, avg_metric, std_metric
FROM searches LEFT JOIN ({_WINNERS}) USING (search_id, metric_name)"""

SEARCH_CLOSE_CANDIDATES = f"""
SELECT search_id, c.candidate, c.candidate = w.candidate AS is_best, c.avg_metric,
    abs(c.avg_metric - w.avg_metric) AS shortfall, w.standard_error
FROM ({_COMPLETE_CANDIDATES}) c JOIN ({_WINNERS}) w USING (search_id, metric_name)
WHERE w.is_own AND round(shortfall - w.standard_error, 9) <= 0"""

SEARCH_PARAM_EFFECTS = f"""
SELECT search_id, axis_index, choice_index, param, setting, count(*) AS candidate_count,
    avg(avg_metric) AS avg_score, min(avg_metric) AS min_score, max(avg_metric) AS max_score
FROM (
    SELECT search_id, avg_metric, unnest(range(len(places)))::INT AS axis_index,
        unnest(places)::INT AS choice_index, unnest(params) AS param, unnest(settings) AS setting
    FROM ({_COMPLETE_CANDIDATES}) JOIN ({CANDIDATES}) USING (search_id, candidate) WHERE is_own
) GROUP BY ALL"""

SEARCH_OVERFIT_GAP = f"""
WITH trained AS (
    SELECT DISTINCT ON (search_id) search_id, run_id AS refit_run_id, metric_value AS train_metric
    FROM metric_log m JOIN ({RUN_STATES}) USING (run_id) JOIN searches USING (search_id)
    WHERE status = 'finished' AND run_role = 'refit' AND metric_key = 'train/' || metric_name ORDER BY m.seq DESC
), held_out AS (
    SELECT search_id, if({_LARGER_BETTER}, 1, -1) AS direction,
        if({_LARGER_BETTER}, max(avg_metric), min(avg_metric)) AS cv_metric
    FROM ({_COMPLETE_CANDIDATES}) WHERE is_own GROUP BY search_id, metric_name
)
SELECT search_id, refit_run_id, cv_metric, train_metric, round(direction * (train_metric - cv_metric), 9) AS gap
FROM trained JOIN held_out USING (search_id) WHERE isfinite(train_metric)"""

SEARCH_WINNER_BY_METRIC = f"""
WITH winners AS ({_WINNERS})
SELECT w.search_id, w.metric_name, w.candidate AS best_candidate, w.avg_metric,
    w.candidate = own.candidate AS agrees
FROM winners w LEFT JOIN winners own ON own.search_id = w.search_id AND own.is_own"""

SEARCH_CONFIG_DIFF = f"""
SELECT search_id, stage_index, param.name AS param_name, count(DISTINCT [param.setting]) AS setting_count,
    list_sort(list_distinct(list(param.setting))) AS settings, count(DISTINCT run_id) AS run_count
FROM ({param_entries(LATEST_MODELS)}) JOIN ({RUN_STATES}) USING (run_id)
WHERE run_role = 'trial' AND search_id IS NOT NULL AND param.name IS NOT NULL
GROUP BY ALL HAVING setting_count > 1"""

BEST_SAVED_MODELS = f"""
SELECT search_id, project, run_id AS best_run_id, saved_path, stages[-1].class_name AS model_class,
    CASE WHEN run_id IS NULL THEN 'no_best_run' WHEN saved_path IS NULL THEN 'not_saved' ELSE 'ready' END
        AS outcome
FROM searches LEFT JOIN (
    SELECT search_id, arg_max(run_id, seq) AS run_id FROM ({RUN_STATES})
    WHERE status = 'finished' AND list_contains(tags, 'best') GROUP BY search_id
) USING (search_id)
LEFT JOIN (SELECT DISTINCT ON (run_id) * FROM ({SAVED_MODELS}) ORDER BY seq DESC) USING (run_id)"""

SELECT_BEST_FROM_PREDICTIONS = f"""
SELECT *, is_complete AND row_number() OVER (
        PARTITION BY search_id ORDER BY is_complete DESC, round(avg_rmse, 9), candidate) = 1 AS is_best
FROM (
    SELECT search_id, candidate, count(*) AS fold_count, avg(rmse) AS avg_rmse, stddev_pop(rmse) AS std_rmse,
        count(*) = max(num_folds) AS is_complete
    FROM (SELECT run_id, {REGRESSION_ERRORS} FROM ({REGRESSION_ROWS}) GROUP BY run_id)
    JOIN ({COUNTED_TRIALS}) USING (run_id) JOIN searches USING (search_id)
    WHERE fold >= 0 AND fold < num_folds GROUP BY ALL
)"""

_TRIAL_SCORES = f"FROM ({BINARY_ROWS}) JOIN ({COUNTED_TRIALS}) USING (run_id)"

BINARY_POOLED_OUT_OF_FOLD = f"""
SELECT search_id, candidate, count(*) AS fold_count, pooled.row_count, pooled.area_under_roc AS pooled_auc,
    avg(folds.area_under_roc) AS mean_fold_auc
FROM ({curve_areas(_TRIAL_SCORES, "search_id, candidate")}) pooled
JOIN ({curve_areas(_TRIAL_SCORES, "search_id, candidate, fold")}) folds USING (search_id, candidate)
GROUP BY ALL"""

CANDIDATE_PAIRED_COMPARISON = f"""
WITH answers AS (
    SELECT DISTINCT ON (run_id, example_id) search_id, candidate, fold, example_id, label = prediction AS hit
    FROM multiclass_preds JOIN ({COUNTED_TRIALS}) USING (run_id)
    WHERE isfinite(label) AND isfinite(prediction) ORDER BY pred_id DESC
)
SELECT search_id, a.candidate AS candidate_a, b.candidate AS candidate_b,
    count(*) FILTER (a.hit AND b.hit) AS both_right, count(*) FILTER (a.hit AND NOT b.hit) AS only_a_right,
    count(*) FILTER (b.hit AND NOT a.hit) AS only_b_right, count(*) FILTER (NOT (a.hit OR b.hit)) AS both_wrong,
    (only_a_right - only_b_right) ^ 2 / nullif(only_a_right + only_b_right, 0) AS chi_square
FROM answers a JOIN answers b USING (search_id, fold, example_id) WHERE a.candidate < b.candidate
GROUP BY search_id, a.candidate, b.candidate"""
