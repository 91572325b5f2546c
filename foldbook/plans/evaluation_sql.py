"""DuckDB reference queries for ``foldbook.plans.evaluation``, using the standard metric definitions."""

_WEIGHT_IS_VALID = "(weight IS NULL OR (isfinite(weight) AND weight > 0))"
_NUMBERS_ARE_FINITE = "isfinite(label) AND isfinite(prediction)"
_LISTS_ARE_FINITE = "len([v FOR v IN label || prediction IF isfinite(v)]) = len(label) + len(prediction)"
_NO_REPEATS = (
    "list_unique(label) = len(label) AND list_unique(prediction) = len(prediction)"
)

REGRESSION_ROWS = f"""
    SELECT *, coalesce(weight, 1) AS w FROM regression_preds WHERE {_NUMBERS_ARE_FINITE} AND {_WEIGHT_IS_VALID}"""
BINARY_ROWS = f"""
    SELECT *, coalesce(weight, 1) AS w FROM binary_preds
    WHERE label IN (0, 1) AND isfinite(score) AND {_WEIGHT_IS_VALID}"""
MULTICLASS_ROWS = f"""
    SELECT * REPLACE (if(label = 0, 0, label) AS label), coalesce(weight, 1) AS w FROM multiclass_preds
    WHERE {_NUMBERS_ARE_FINITE} AND {_WEIGHT_IS_VALID}"""
MULTILABEL_ROWS = f"""
    SELECT *, len(label) AS l, len(prediction) AS p, len([v FOR v IN label IF v IN prediction]) AS i
    FROM multilabel_preds WHERE {_LISTS_ARE_FINITE} AND {_NO_REPEATS}"""
RANKING_ROWS = f"""
    SELECT *, list_unique(label)::BIGINT AS m,
        [n FOR n IN generate_series(1, len(prediction)) IF prediction[n] IN label] AS hits
    FROM ranking_preds WHERE {_LISTS_ARE_FINITE}"""


def _unpivot_metrics(wide_table: str, suffix: str = "''", keep: str = "run_id") -> str:
    return f"""
    SELECT run_id, 'eval/' || metric || {suffix} AS metric_key, metric_value
    FROM (UNPIVOT {wide_table} ON COLUMNS(* EXCLUDE ({keep})) INTO NAME metric VALUE metric_value)"""


def _curve(rows_sql: str, group_by: str) -> str:
    return f"""
    SELECT {group_by}, score, count(*) AS row_count,
        sum(sum(w * label)) OVER so_far AS tp, sum(sum(w * (1 - label))) OVER so_far AS fp,
        sum(sum(w * label)) OVER whole AS p, sum(sum(w * (1 - label))) OVER whole AS n
    FROM ({rows_sql}) GROUP BY {group_by}, score
    WINDOW whole AS (PARTITION BY {group_by}), so_far AS (PARTITION BY {group_by} ORDER BY score DESC)"""


def curve_areas(rows_sql: str, group_by: str) -> str:
    """Build a query for the ROC AUC and PR AUC of each group of ``(label, score, w)`` rows."""
    return f"""
    SELECT {group_by}, sum(row_count)::BIGINT AS row_count, max(p) AS positive_weight, max(n) AS negative_weight,
        CASE WHEN max(p) = 0 THEN 0 WHEN max(n) = 0 THEN 1 ELSE sum(roc_step) END AS area_under_roc,
        CASE WHEN max(p) = 0 THEN 0 WHEN max(n) = 0 THEN 1 ELSE sum(pr_step) END AS area_under_pr
    FROM (
        SELECT *, (fp - lag(fp, 1, 0) OVER down) / n * (tp + lag(tp, 1, 0) OVER down) / p / 2 AS roc_step,
            (tp - lag(tp, 1, 0) OVER down) / p
                * (tp / (tp + fp) + coalesce(lag(tp / (tp + fp)) OVER down, tp / (tp + fp))) / 2 AS pr_step
        FROM ({_curve(rows_sql, group_by)}) WINDOW down AS (PARTITION BY {group_by} ORDER BY score DESC)
    ) GROUP BY {group_by}"""


def class_rates(rows_sql: str, group_by: str) -> str:
    """Build a query for the weights, precision, recall and F1 per true class in each group of multiclass rows."""
    return f"""
    SELECT *, coalesce(correct / predicted, 0) AS prec, correct / support AS rec,
        if(prec + rec = 0, 0, 2 * prec * rec / (prec + rec)) AS f
    FROM (
        SELECT {group_by}, label AS class, count(*) AS row_count, sum(w) AS support,
            sum(if(label = prediction, w, 0)) AS correct
        FROM ({rows_sql}) GROUP BY ALL
    ) LEFT JOIN (SELECT {group_by}, prediction AS class, sum(w) AS predicted FROM ({rows_sql}) GROUP BY ALL)
    USING ({group_by}, class)"""


def _tag_rates(group_by: str) -> str:
    return f"""
    SELECT {group_by}, if(tag = 0, 0, tag) AS class, count(*) FILTER (tag IN label) AS true_rows,
        count(*) FILTER (tag IN prediction) AS predicted_rows,
        count(*) FILTER (tag IN label AND tag IN prediction) AS correct_rows,
        if(predicted_rows = 0, 0, correct_rows / predicted_rows) AS label_precision,
        correct_rows / true_rows AS label_recall, 2 * correct_rows / (true_rows + predicted_rows) AS label_f1
    FROM (SELECT *, unnest(list_distinct(label || prediction)) AS tag FROM ({MULTILABEL_ROWS}))
    GROUP BY {group_by}, tag HAVING true_rows > 0"""


def _ranking_means(k: str, aliases: tuple[str, str, str, str]) -> str:
    top_k_hits = f"[n FOR n IN hits IF n <= {k}]"
    ideal_dcg = f"list_sum([1 / ln(n + 1) FOR n IN generate_series(1, least(m, {k}))])"
    metric_exprs = (
        f"len({top_k_hits}) / {k}",
        f"len({top_k_hits}) / m",
        f"list_sum([j / n FOR n, j IN {top_k_hits}]) / least(m, {k})",
        f"list_sum([1 / ln(n + 1) FOR n IN {top_k_hits}]) / {ideal_dcg}",
    )
    return ", ".join(
        f"avg(if(m = 0, 0, coalesce({expr}, 0))) AS {alias}"
        for expr, alias in zip(metric_exprs, aliases)
    )


EVALUATE_REGRESSION = f"""
WITH centred AS (
    SELECT *, sum(w * label) OVER run / sum(w) OVER run AS m FROM ({REGRESSION_ROWS})
    WINDOW run AS (PARTITION BY run_id)
), sums AS (
    SELECT run_id, sum(w) AS total, sum(w * (label - prediction) ^ 2) AS e,
        sum(w * abs(label - prediction)) AS a, sum(w * (prediction - m) ^ 2) AS v,
        if(min(label) = max(label), 0, sum(w * (label - m) ^ 2) * (total - 1) / (total - sum(w * w) / total)) AS s
    FROM centred GROUP BY run_id
), wide AS (
    SELECT run_id, sqrt(e / total) AS rmse, e / total AS mse, 1 - e / s AS r2, a / total AS mae, v / total AS var
    FROM sums
) {_unpivot_metrics("wide")}"""

EVALUATE_BINARY = f"""
WITH wide AS (
    SELECT run_id, area_under_roc AS areaUnderROC, area_under_pr AS areaUnderPR
    FROM ({curve_areas(BINARY_ROWS, "run_id")})
) {_unpivot_metrics("wide")}"""

EVALUATE_MULTICLASS = f"""
WITH classes AS (
    SELECT *, (coalesce(predicted, 0) - correct) / (sum(support) OVER (PARTITION BY run_id) - support) AS fpr
    FROM ({class_rates(MULTICLASS_ROWS, "run_id")})
), losses AS (
    SELECT run_id, weighted_avg(-ln(least(greatest(chance, 1e-15), 1 - 1e-15)), w) AS loss
    FROM (
        SELECT *, if(label >= 0 AND label = floor(label), probability[TRY_CAST(label AS INT) + 1], NULL) AS chance
        FROM ({MULTICLASS_ROWS})
    ) WHERE isfinite(chance) GROUP BY run_id
), overall AS (
    SELECT run_id, weighted_avg(f, support) AS f1, f1 AS weightedFMeasure,
        sum(correct) / sum(support) AS accuracy, 1 - accuracy AS hammingLoss,
        weighted_avg(prec, support) AS weightedPrecision, weighted_avg(rec, support) AS weightedRecall,
        weightedRecall AS weightedTruePositiveRate, weighted_avg(fpr, support) AS weightedFalsePositiveRate,
        coalesce(max(loss), 'nan') AS logLoss
    FROM classes LEFT JOIN losses USING (run_id) GROUP BY run_id
), per_class AS (
    SELECT run_id, class, prec AS precisionByLabel, rec AS recallByLabel, rec AS truePositiveRateByLabel,
        fpr AS falsePositiveRateByLabel, f AS fMeasureByLabel
    FROM classes
) {_unpivot_metrics("overall")} UNION ALL {_unpivot_metrics("per_class", "':' || class", "run_id, class")}"""

EVALUATE_MULTILABEL = f"""
WITH per_class AS (
    SELECT run_id, class, label_precision AS precisionByLabel, label_recall AS recallByLabel,
        label_f1 AS f1MeasureByLabel
    FROM ({_tag_rates("run_id")})
), overall AS (
    SELECT run_id, avg((label = prediction)::INT) AS subsetAccuracy, avg(i / (l + p - i)) AS accuracy,
        avg(if(p = 0, 0, i / p)) AS "precision", avg(i / l) AS recall, avg(2 * i / (l + p)) AS f1Measure,
        sum(i) / sum(p) AS microPrecision, sum(i) / sum(l) AS microRecall,
        2 * sum(i) / sum(l + p) AS microF1Measure,
        sum(l + p - 2 * i) / (count(*) * (SELECT count(*) FROM per_class c WHERE c.run_id = r.run_id))
            AS hammingLoss
    FROM ({MULTILABEL_ROWS}) r GROUP BY run_id
) {_unpivot_metrics("overall")} UNION ALL {_unpivot_metrics("per_class", "':' || class", "run_id, class")}"""

EVALUATE_RANKING = f"""
WITH wide AS (
    SELECT run_id, avg(coalesce(list_sum([j / n FOR n, j IN hits]) / m, 0)) AS meanAveragePrecision,
        {_ranking_means("10", ("precisionAtK", "recallAtK", "meanAveragePrecisionAtK", "ndcgAtK"))}
    FROM ({RANKING_ROWS}) GROUP BY run_id
) {_unpivot_metrics("wide")} UNION ALL SELECT run_id, 'k', 10 FROM wide"""

EVALUATE_ANY_FAMILY = " UNION ALL ".join(
    f"""
    SELECT '{family}' AS eval_family, run_id, '{metric}' AS metric_name, metric_value,
        {metric != "rmse"} AS larger_better
    FROM ({sql}) WHERE metric_key = 'eval/{metric}'"""
    for family, metric, sql in (
        ("regression", "rmse", EVALUATE_REGRESSION),
        ("binary", "areaUnderROC", EVALUATE_BINARY),
        ("multiclass", "f1", EVALUATE_MULTICLASS),
        ("multilabel", "f1Measure", EVALUATE_MULTILABEL),
        ("ranking", "meanAveragePrecision", EVALUATE_RANKING),
    )
)

_BAD_WEIGHT = f"WHEN NOT {_WEIGHT_IS_VALID} THEN 'bad_weight'"

PREDICTION_VALIDATION_REPORT = " UNION ALL ".join(
    f"""
    SELECT '{family}' AS eval_family, run_id,
        CASE WHEN label IS NULL THEN 'missing_label' WHEN prediction IS NULL THEN 'missing_prediction'
            WHEN NOT ({finite_check}) THEN 'not_finite' {extra_checks} ELSE 'valid' END AS verdict,
        count(*) AS row_count, count(*) - count(DISTINCT pred_id) AS repeated_rows
    FROM {table} GROUP BY ALL"""
    for family, table, finite_check, extra_checks in (
        ("regression", "regression_preds", _NUMBERS_ARE_FINITE, _BAD_WEIGHT),
        (
            "binary",
            "(SELECT *, score AS prediction FROM binary_preds)",
            _NUMBERS_ARE_FINITE,
            f"WHEN label NOT IN (0, 1) THEN 'bad_label' {_BAD_WEIGHT}",
        ),
        ("multiclass", "multiclass_preds", _NUMBERS_ARE_FINITE, _BAD_WEIGHT),
        (
            "multilabel",
            "multilabel_preds",
            _LISTS_ARE_FINITE,
            f"WHEN NOT ({_NO_REPEATS}) THEN 'repeated_element'",
        ),
        ("ranking", "ranking_preds", _LISTS_ARE_FINITE, ""),
    )
)

LABEL_DOMAIN = """
WITH labelled AS (
    SELECT eval_family, run_id, list_distinct([v FOR v IN labels IF isfinite(v)]) AS classes,
        count(*) OVER (PARTITION BY eval_family, run_id) AS run_rows
    FROM (
        SELECT 'multiclass' AS eval_family, run_id, [label] AS labels FROM multiclass_preds
        UNION ALL SELECT 'multilabel', run_id, label FROM multilabel_preds
    ) WHERE len(classes) > 0
)
SELECT eval_family, run_id, label, count(*) AS row_count, count(*) / max(run_rows) AS row_share
FROM (SELECT *, unnest(classes) AS label FROM labelled) GROUP BY ALL"""

REGRESSION_THROUGH_ORIGIN = f"""
SELECT run_id, count(*) AS row_count, avg((label - prediction) ^ 2) AS mse,
    if(min(label) < max(label), 1 - mse / var_pop(label), NULL) AS r2,
    1 - mse / nullif(avg(label ^ 2), 0) AS r2_through_origin
FROM regression_preds WHERE {_NUMBERS_ARE_FINITE} GROUP BY run_id"""

REGRESSION_ERRORS = """
    count(*) AS row_count, sum(w) AS weight_sum, weighted_avg((label - prediction) ^ 2, w) AS mse,
    weighted_avg(abs(label - prediction), w) AS mae, sqrt(mse) AS rmse"""

REGRESSION_BY_SEGMENT = f"""
SELECT part.*, part.rmse / nullif(whole.rmse, 0) AS rmse_ratio
FROM (SELECT run_id, segment, {REGRESSION_ERRORS} FROM ({REGRESSION_ROWS}) GROUP BY run_id, segment) part
JOIN (SELECT run_id, {REGRESSION_ERRORS} FROM ({REGRESSION_ROWS}) GROUP BY run_id) whole USING (run_id)"""

BINARY_CURVE_POINTS = f"""
SELECT run_id, if(score = 0, 0, score) AS threshold, tp AS tp_weight, fp AS fp_weight,
    tp / nullif(p, 0) AS true_positive_rate, fp / nullif(n, 0) AS false_positive_rate,
    tp / (tp + fp) AS point_precision
FROM ({_curve(BINARY_ROWS, "run_id")})"""

BINARY_BEST_THRESHOLD = f"""
SELECT run_id, if(score = 0, 0, score) AS threshold, 2 * tp / (tp + fp + p) AS f1,
    tp / (tp + fp) AS point_precision, tp / p AS point_recall
FROM ({_curve(BINARY_ROWS, "run_id")}) WHERE p > 0
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY round(f1, 12) DESC, score DESC) = 1"""

BINARY_BY_SEGMENT = f"""
SELECT run_id, segment, row_count, positive_weight / (positive_weight + negative_weight) AS positive_share,
    area_under_roc, area_under_pr
FROM ({curve_areas(BINARY_ROWS, "run_id, segment")})"""

MULTICLASS_GIVEN_LABELS = f"""
WITH classes AS (
    SELECT *, if(prec + rec = 0, 0, 5 * prec * rec / (4 * prec + rec)) AS f2
    FROM ({class_rates(MULTICLASS_ROWS, "run_id")})
)
SELECT run_id,
    'holdout/' || unnest(['precisionByLabel', 'recallByLabel', 'fMeasureByLabel']) || ':' || class AS metric_key,
    unnest([prec, rec, f2]) AS metric_value
FROM classes WHERE class IN (0, 2, 5)
UNION ALL SELECT run_id, 'holdout/weightedFMeasure', weighted_avg(f2, support) FROM classes GROUP BY run_id"""

MULTICLASS_CONFUSION = f"""
SELECT run_id, label, prediction, count(*) AS row_count, sum(w) AS weight_sum,
    weight_sum / sum(weight_sum) OVER (PARTITION BY run_id, label) AS label_share,
    weight_sum / sum(weight_sum) OVER (PARTITION BY run_id, prediction) AS prediction_share
FROM ({MULTICLASS_ROWS}) GROUP BY run_id, label, prediction"""

_ONE_VS_REST_ROWS = f"""
    SELECT run_id, (place - 1)::INT AS class_index, (p.label = place - 1)::INT AS label, score,
        coalesce(weight, 1) AS w
    FROM multiclass_preds p, unnest(probability) WITH ORDINALITY AS chances(score, place)
    WHERE isfinite(p.label) AND isfinite(score) AND {_WEIGHT_IS_VALID}"""

MULTICLASS_ONE_VS_REST_AUC = f"""
SELECT run_id, class_index, positive_weight, negative_weight, area_under_roc
FROM ({curve_areas(_ONE_VS_REST_ROWS, "run_id, class_index")})"""

MULTICLASS_CALIBRATION = f"""
SELECT *, sum(weight_sum * abs(accuracy - confidence)) OVER run / sum(weight_sum) OVER run AS calibration_error
FROM (
    SELECT run_id, least(floor(chance * 10), 9)::INT AS bin, count(*) AS row_count, sum(w) AS weight_sum,
        weighted_avg(chance, w) AS confidence, weighted_avg((label = prediction)::INT, w) AS accuracy
    FROM ({MULTICLASS_ROWS}), unnest(probability) WITH ORDINALITY AS chances(chance, place)
    WHERE place - 1 = prediction AND chance BETWEEN 0 AND 1 GROUP BY run_id, bin
) WINDOW run AS (PARTITION BY run_id)"""

MULTICLASS_TOP_K_ACCURACY = f"""
SELECT run_id, k, count(*) AS row_count,
    weighted_avg(coalesce(list_avg([(place <= k)::INT FOR place IN places]), 0), w) AS accuracy
FROM (
    SELECT run_id, w, list_filter(probability, lambda p, n: n - 1 = label)[1] AS chance,
        list_reverse_sort(probability) AS ranked,
        [n FOR n IN generate_series(1, len(ranked)) IF ranked[n] = chance] AS places, unnest([1, 3, 5]) AS k
    FROM ({MULTICLASS_ROWS}) WHERE len([p FOR p IN probability IF isfinite(p)]) = len(probability)
) GROUP BY run_id, k"""

SCORED_ON = "make_timestamp(epoch_us(scored_at))::DATE"

MULTICLASS_BY_DAY = f"""
SELECT run_id, scored_on, sum(row_count)::BIGINT AS row_count, count(*) AS class_count,
    sum(correct) / sum(support) AS accuracy, weighted_avg(f, support) AS f1,
    sum(sum(correct)) OVER past / sum(sum(support)) OVER past AS earlier_accuracy
FROM ({class_rates(f"SELECT *, {SCORED_ON} AS scored_on FROM ({MULTICLASS_ROWS})", "run_id, scored_on")})
GROUP BY run_id, scored_on
WINDOW past AS (PARTITION BY run_id ORDER BY scored_on ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""

MULTILABEL_BY_SEGMENT = (
    f"""SELECT * RENAME (class AS label) FROM ({_tag_rates("run_id, segment")})"""
)

EVALUATE_INCREMENTAL_MERGE = f"""
SELECT run_id, count(DISTINCT {SCORED_ON} < DATE '2025-04-02')::INT AS load_count, count(*) AS row_count,
    sum(i) / nullif(sum(p), 0) AS micro_precision, sum(i) / nullif(sum(l), 0) AS micro_recall,
    2 * sum(i) / nullif(sum(l + p), 0) AS micro_f1,
    sum(l + p - 2 * i) / nullif(count(*) * list_unique(flatten(list(label))), 0) AS hamming_loss
FROM ({MULTILABEL_ROWS}) GROUP BY run_id"""

RANKING_BY_CUTOFF = f"""
SELECT run_id, k, {_ranking_means("k", ("precision_at_k", "recall_at_k", "map_at_k", "ndcg_at_k"))}
FROM (SELECT *, unnest([1, 3, 5, 10, 20]) AS k FROM ({RANKING_ROWS})) GROUP BY run_id, k"""
