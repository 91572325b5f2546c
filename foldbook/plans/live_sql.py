"""DuckDB reference queries for ``foldbook.plans.live``, computed as a single batch over the full tables."""

from foldbook.plans.curves_sql import CURVE_POINTS
from foldbook.plans.evaluation_sql import (
    MULTICLASS_ROWS,
    RANKING_ROWS,
    REGRESSION_ERRORS,
    REGRESSION_ROWS,
    SCORED_ON,
    class_rates,
)
from foldbook.plans.runs_sql import RUN_STATES
from foldbook.plans.searches_sql import CANDIDATES

STREAM_REGRESSION_DAILY = f"""
SELECT run_id, {SCORED_ON} AS scored_on, {REGRESSION_ERRORS}
FROM (SELECT DISTINCT * FROM ({REGRESSION_ROWS})) GROUP BY run_id, scored_on"""

STREAM_MULTICLASS_RUNNING = f"""
SELECT run_id, class AS label, support AS true_weight, prec AS label_precision, rec AS label_recall, f AS label_f1,
    sum(correct) OVER run / sum(support) OVER run AS run_accuracy
FROM ({class_rates(MULTICLASS_ROWS, "run_id")}) WINDOW run AS (PARTITION BY run_id)"""

STREAM_RANKING_SLIDING = f"""
SELECT run_id, first_day, count(*) AS row_count, avg(found / 10) AS precision_at_10,
    avg(if(m = 0, 0, found / m)) AS recall_at_10
FROM (
    SELECT run_id, m, len([n FOR n IN hits IF n <= 10]) AS found, {SCORED_ON} - unnest(range(7))::INT AS first_day
    FROM ({RANKING_ROWS})
) GROUP BY ALL"""

STREAM_RUN_SUMMARY = f"""
SELECT DISTINCT ON (run_id, metric_key) run_id, metric_key, metric_value AS latest_value, step AS latest_step,
    m.seq AS last_seq, project, status
FROM metric_log m LEFT JOIN ({RUN_STATES}) USING (run_id) ORDER BY m.seq DESC"""

STREAM_LEARNING_CURVES = f"""
SELECT run_id, dataset, metric, count(*) AS point_count, max(step) AS final_step,
    arg_max(value, step) AS final_value, min(value) AS min_value, max(value) AS max_value
FROM ({CURVE_POINTS}) GROUP BY ALL"""

STREAM_SEARCH_PROGRESS = f"""
SELECT search_id, num_folds * coalesce(candidates, 0) AS planned_trials,
    count(*) FILTER (status = 'running') AS running_runs, count(*) FILTER (status = 'failed') AS failed_runs,
    count(*) FILTER (status = 'finished') AS finished_runs,
    count(DISTINCT fold || ' ' || candidate) FILTER (status = 'finished') AS done_trials,
    count(*) FILTER (status = 'finished' AND run_role = 'refit') > 0 AS has_refit
FROM searches LEFT JOIN ({RUN_STATES}) USING (search_id)
LEFT JOIN (SELECT search_id, count(*) AS candidates FROM ({CANDIDATES}) GROUP BY ALL) USING (search_id)
GROUP BY ALL"""
