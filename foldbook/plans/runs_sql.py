"""DuckDB reference queries for ``foldbook.plans.runs``."""

RUN_STATES = "SELECT DISTINCT ON (run_id) * FROM run_events ORDER BY seq DESC"
LATEST_MODELS = "SELECT DISTINCT ON (run_id) * FROM param_dumps WHERE kind = 'model' ORDER BY seq DESC"
SAVED_MODELS = "SELECT DISTINCT ON (seq) * FROM param_dumps WHERE kind = 'model' AND trim(saved_path, ' ') <> ''"
COUNTED_TRIALS = f"""
    SELECT DISTINCT ON (search_id, candidate, fold) run_id, search_id, candidate, fold FROM ({RUN_STATES})
    WHERE status = 'finished' AND search_id IS NOT NULL AND candidate IS NOT NULL AND fold IS NOT NULL
    ORDER BY seq DESC"""

_LATEST_VALUES = (
    "SELECT DISTINCT ON (run_id, metric_key) * FROM metric_log ORDER BY seq DESC"
)
_CLASS = r"-?[0-9]+(?:\.[0-9]+)?"


def param_entries(dumps_sql: str) -> str:
    """Build a query that flattens parameter dumps into one row per stage and parameter."""
    return f"""
    SELECT *, unnest(stage.params) AS param, (generate_subscripts(stage.params, 1) - 1)::INT AS param_index
    FROM (
        SELECT *, unnest(stages) AS stage, (generate_subscripts(stages, 1) - 1)::INT AS stage_index FROM ({dumps_sql})
    )"""


RUN_REGISTRY_MERGE = f"""
SELECT run_id, project, run_role, search_id, fold, candidate, tags, notes, status, seq AS last_seq,
    started_at, event_count
FROM ({RUN_STATES}) JOIN (
    SELECT run_id, arg_min(logged_at, seq) AS started_at, count(DISTINCT seq) AS event_count
    FROM run_events GROUP BY run_id
) USING (run_id)"""

METRIC_LOG_APPEND = f"""
SELECT run_id, if(status IS NULL, 'unknown_run', 'stored') AS outcome, project, count(*) AS delivered_rows,
    count(DISTINCT metric_log.seq) AS written_rows, count(DISTINCT metric_key) AS key_count
FROM metric_log LEFT JOIN ({RUN_STATES}) USING (run_id) GROUP BY ALL"""

RUN_CONFIG_UPSERT = f"""
SELECT run_id, split_part(stage.uid, '_', 1) || '.' || param.name AS config_key, param.setting, seq AS last_seq
FROM ({param_entries("FROM param_dumps")})
WHERE stage.uid IS NOT NULL AND param.name IS NOT NULL AND NOT (kind = 'evaluator' AND param.name LIKE '%metric%')
QUALIFY row_number() OVER (PARTITION BY run_id, config_key ORDER BY seq DESC, stage_index DESC, param_index DESC)
    = 1"""

REGISTER_SAVED_MODELS = f"""
SELECT seq, run_id, 'spark-pipeline-' || run_id AS artifact_name, 'model' AS artifact_type, saved_path,
    [s.class_name FOR s IN stages] AS stage_classes, [s.uid FOR s IN stages] AS stage_uids,
    coalesce(list_sum([len(s.params) FOR s IN stages]), 0)::INT AS param_count
FROM ({SAVED_MODELS})"""

MODEL_STAGE_PARAMS = f"""
SELECT run_id, stage_index, param_index, stage.class_name, stage.uid, param.name AS param_name, param.setting,
    len([s FOR s IN stages[stage_index + 2:] IF s.class_name = stage.class_name]) > 0 AS is_shadowed
FROM ({param_entries(LATEST_MODELS)})"""

METRIC_KEY_CATALOG = f"""
SELECT metric_key, part.key_prefix, part.metric_name,
    if(regexp_full_match(part.class, '{_CLASS}'), TRY_CAST(part.class AS DOUBLE), NULL) AS label,
    part.metric_name IN ('rmse', 'mse', 'mae', 'logLoss', 'hammingLoss', 'weightedFalsePositiveRate',
        'falsePositiveRateByLabel') AS lower_better,
    run_count, value_count
FROM (
    SELECT metric_key, count(DISTINCT run_id) AS run_count, count(DISTINCT seq) AS value_count,
        regexp_extract(metric_key, '(?s)^(.*/|)([^:]*):?(.*)$', ['key_prefix', 'metric_name', 'class']) AS part
    FROM metric_log GROUP BY metric_key
)"""

RUN_SUMMARY = """
SELECT run_id, metric_key, last(metric_value ORDER BY seq) AS latest_value, last(step ORDER BY seq) AS latest_step,
    min(metric_value) FILTER (isfinite(metric_value)) AS min_value,
    max(metric_value) FILTER (isfinite(metric_value)) AS max_value, count(DISTINCT seq) AS value_count
FROM metric_log GROUP BY ALL"""

METRIC_HISTORY = """
SELECT run_id, metric_key, step, metric_value, lag(metric_value) OVER series AS previous_value,
    min(metric_value) OVER series AS min_so_far, max(metric_value) OVER series AS max_so_far
FROM (SELECT DISTINCT ON (run_id, metric_key, step) * FROM metric_log WHERE step IS NOT NULL ORDER BY seq DESC)
WHERE isfinite(metric_value) WINDOW series AS (PARTITION BY run_id, metric_key ORDER BY step)"""

WEAKEST_LABELS = f"""
SELECT run_id, count(*) AS label_count, first(label ORDER BY metric_value, label) AS worst_label,
    min(metric_value) AS worst_f1, avg(metric_value) AS macro_f1
FROM (
    SELECT *, split_part(metric_key, ':', 2)::DOUBLE AS label FROM ({_LATEST_VALUES})
    WHERE regexp_full_match(metric_key, 'eval/f1?MeasureByLabel:{_CLASS}') AND isfinite(metric_value)
) GROUP BY run_id"""

RUN_LEADERBOARD = f"""
SELECT project, metric_key, run_id, metric_value,
    (rank() OVER (board ORDER BY if(metric_key = 'eval/rmse', metric_value, -metric_value)))::INT AS place,
    count(*) OVER board AS run_count
FROM ({_LATEST_VALUES}) JOIN ({RUN_STATES}) USING (run_id)
WHERE status = 'finished' AND isfinite(metric_value)
    AND metric_key IN ('eval/rmse', 'eval/areaUnderROC', 'eval/f1', 'eval/f1Measure', 'eval/meanAveragePrecision')
WINDOW board AS (PARTITION BY project, metric_key) QUALIFY place <= 10"""

RUN_COMPARISON_TABLE = f"""
SELECT run_id, project, run_role, status, coalesce(list_contains(tags, 'best'), false) AS tagged_best,
    len(stages)::INT AS stage_count, stages[-1].class_name AS model_class,
    max(metric_value) FILTER (metric_key = 'eval/rmse') AS rmse,
    max(metric_value) FILTER (metric_key = 'eval/areaUnderROC') AS area_under_roc,
    max(metric_value) FILTER (metric_key = 'eval/f1') AS f1,
    max(metric_value) FILTER (metric_key = 'eval/f1Measure') AS f1_measure,
    max(metric_value) FILTER (metric_key = 'eval/meanAveragePrecision') AS mean_average_precision
FROM ({RUN_STATES}) LEFT JOIN ({LATEST_MODELS}) USING (run_id) LEFT JOIN ({_LATEST_VALUES}) USING (run_id)
GROUP BY ALL"""

PROJECT_ACTIVITY = f"""
SELECT project, make_timestamp(started)::DATE AS started_on, count(*) AS run_count,
    count(*) FILTER (status = 'finished') AS finished_runs, count(*) FILTER (status = 'failed') AS failed_runs,
    count(*) FILTER (status = 'running') AS running_runs, count(DISTINCT search_id) AS search_count,
    sum(if(closed > started, closed - started, 0)) / 1e6 AS total_seconds
FROM ({RUN_STATES}) JOIN (
    SELECT run_id, arg_min(epoch_us(logged_at), seq) AS started,
        arg_min(epoch_us(logged_at), seq) FILTER (status <> 'running') AS closed
    FROM run_events GROUP BY run_id
) USING (run_id) GROUP BY ALL"""

RUN_LIFECYCLE_AUDIT = f"""
WITH lives AS (
    SELECT run_id, string_agg(if(status = 'running', 'o', 'c'), '' ORDER BY seq) AS life,
        list(logged_at ORDER BY seq) AS times
    FROM run_events GROUP BY run_id
), issues AS (
    SELECT *, 'left_open' AS issue FROM lives WHERE life LIKE '%o'
    UNION ALL SELECT *, 'opening_missing' FROM lives WHERE life LIKE 'c%'
    UNION ALL SELECT *, 'reopened' FROM lives WHERE life LIKE '%co%'
    UNION ALL SELECT *, 'closed_before_start' FROM lives WHERE times[strpos(life, 'c')] < times[1]
)
SELECT run_id, project, status, times[1] AS started_at, issue FROM issues JOIN ({RUN_STATES}) USING (run_id)"""
