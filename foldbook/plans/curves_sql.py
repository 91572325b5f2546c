"""DuckDB reference queries for ``foldbook.plans.curves``."""

from foldbook.plans.runs_sql import COUNTED_TRIALS

_REPORTED = """
    WITH objects AS (
        SELECT run_id, seq, if(json_valid(evals), evals, NULL)::JSON AS doc FROM boosting_logs
        WHERE hook = 'iteration'
    ), datasets AS (
        SELECT run_id, seq, unnest(json_keys(doc)) AS dataset, unnest(doc -> '$.*') AS metrics,
            generate_subscripts(json_keys(doc), 1) AS dataset_place
        FROM objects WHERE json_type(doc) = 'OBJECT' AND list_has_all(['OBJECT'], json_type(doc, '$.*'))
    ), metrics AS (
        SELECT *, unnest(json_keys(metrics)) AS metric, unnest(metrics -> '$.*') AS content,
            [dataset_place, generate_subscripts(json_keys(metrics), 1)] AS place
        FROM datasets
    ), elements AS (
        SELECT *, unnest(content -> '$[*]') AS element, unnest(range(json_array_length(content)::BIGINT)) AS step
        FROM metrics WHERE json_type(content) = 'ARRAY'
        UNION ALL SELECT *, content, NULL FROM metrics WHERE json_type(content) IS DISTINCT FROM 'ARRAY'
    )
    SELECT run_id, dataset, metric, step, seq, place,
        if(json_type(element) IN ('DOUBLE', 'BIGINT', 'UBIGINT'), element::DOUBLE, NULL) AS value
    FROM elements"""

CURVE_POINTS = f"""
    SELECT run_id, dataset, metric, step, value, if(metric = 'auc', -value, value) AS loss
    FROM (SELECT DISTINCT ON (run_id, dataset, metric, step) * FROM ({_REPORTED}) ORDER BY seq DESC, place DESC)
    WHERE step IS NOT NULL AND value IS NOT NULL"""

_DECIMAL = r" *[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][-+]?[0-9]+)? *"

INGEST_BOOSTING_LOGS = f"""
SELECT DISTINCT ON (run_id, kind, metric_key, step) run_id, kind, metric_key, step, metric_value
FROM (
    SELECT run_id, if(step IS NULL, 'scalar', 'curve') AS kind, dataset || '/' || metric AS metric_key, step,
        value AS metric_value, seq, place
    FROM ({_REPORTED})
    UNION ALL
    SELECT run_id, 'attribute', entry.name, NULL,
        if(regexp_full_match(entry.setting, '{_DECIMAL}'), TRY_CAST(entry.setting AS DOUBLE), NULL), seq, [n]
    FROM boosting_logs, unnest(model_attrs) WITH ORDINALITY AS attributes(entry, n)
    WHERE hook = 'end' AND entry.name IS NOT NULL
    UNION ALL
    SELECT run_id, 'rounds', 'num_boosted_rounds', NULL, max(epoch) + 1, NULL, NULL
    FROM boosting_logs GROUP BY run_id HAVING bool_or(hook = 'end')
) ORDER BY seq DESC, place DESC"""

CURVE_BEST_ROUND = f"""
WITH points AS ({CURVE_POINTS})
SELECT curves.*, train.value AS train_value
FROM (
    SELECT run_id, dataset, metric, first(step ORDER BY loss, step) AS best_step,
        first(value ORDER BY loss, step) AS best_value, max(step) AS final_step, arg_max(value, step) AS final_value
    FROM points WHERE dataset <> 'train' GROUP BY ALL
) curves LEFT JOIN points train ON train.dataset = 'train' AND train.run_id = curves.run_id
    AND train.metric = curves.metric AND train.step = curves.best_step"""

CURVE_EARLY_STOPPING = f"""
WITH judged AS (
    SELECT *, coalesce(loss < min(loss) OVER (
        PARTITION BY run_id, metric ORDER BY step ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS improves
    FROM ({CURVE_POINTS}) WHERE dataset = 'valid'
), endings AS (
    SELECT run_id, metric, bool_or(stale) AS stopped, coalesce(min(step) FILTER (stale), max(step)) AS stop_step,
        max(step) AS final_step
    FROM (
        SELECT *, NOT bool_or(improves) OVER (PARTITION BY run_id, metric ORDER BY step ROWS 2 PRECEDING) AS stale
        FROM judged
    ) GROUP BY ALL
)
SELECT run_id, metric, stopped, stop_step, max(step) AS best_step, arg_max(value, step) AS best_value,
    final_step - stop_step AS rounds_saved
FROM endings JOIN judged USING (run_id, metric) WHERE improves AND step <= stop_step GROUP BY ALL"""

CURVE_FOLD_AVERAGE = f"""
SELECT search_id, candidate, dataset, metric, step, count(*) AS fold_count, avg(value) AS avg_value,
    min(value) AS min_value, max(value) AS max_value
FROM ({CURVE_POINTS}) JOIN ({COUNTED_TRIALS}) USING (run_id) GROUP BY ALL"""
