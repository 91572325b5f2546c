"""Learning curves built from the callback logs of a boosted-tree trainer.

Every iteration logs the full history as JSON, so log size is quadratic in the number of iterations.
Arrays superseded by a later report are dropped before they are exploded, which keeps the number of
points processed linear. A curve fits in one log row, which bounds the size of every per-curve window.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldbook import settings
from foldbook.functions.dates import utc_date
from foldbook.functions.metric_keys import as_loss
from foldbook.functions.numbers import parse_decimal
from foldbook.operators.relational import with_pushdown_barrier, latest_per_key
from foldbook.sources.workspace import materialize

CURVE = ("run_id", "dataset", "metric")
START_HOOK = "start"
ITERATION_HOOK = "iteration"
END_HOOK = "end"
TRAINING_SET, VALIDATION_SET = "train", "valid"
ROUND_COUNT_KEY = "num_boosted_rounds"

# All other trainer metrics are treated as losses (lower is better).
HIGHER_IS_BETTER = ("auc",)

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


class ParsedLog(NamedTuple):
    """A log's parsed metric ``values`` and its ``unreadable`` iteration rows, each with a ``reason``."""

    values: DataFrame
    unreadable: DataFrame


def _parsed_iterations(logs: DataFrame) -> DataFrame:
    """Parse each iteration row's ``evals`` into ``datasets``, which is null unless the JSON is an object of objects.

    Repeated histories compress so well that one input split can take minutes to parse, so the rows are
    repartitioned first. The run ID is salted with ``piece``, a hash of the input split and date, to
    mitigate skew from a dominant run.

    Spark ignores trailing content after a top-level JSON value. To detect it, the text is wrapped in an array
    and accepted only if the second element is a sentinel. The sentinel is keyed by the text's hash, so the text
    cannot contain it. Maps preserve entry order, and variants distinguish numbers from numeric strings.
    """
    repartitioned = (
        logs.filter(F.col("hook") == ITERATION_HOOK)
        .withColumn("piece", F.xxhash64(F.spark_partition_id(), utc_date("logged_at")))
        .repartition(settings.shuffle_partitions(logs.sparkSession), "run_id", "piece")
    )
    sentinel = "string(xxhash64(evals))"
    wrapped_json = F.expr(f"""concat('[', evals, ',{{"', {sentinel}, '":{{}}}}]')""")
    parsed_array = F.from_json(
        wrapped_json, "array<map<string, map<string, variant>>>", _STRICT_JSON
    )
    is_well_formed = (
        f"map_contains_key(get(parsed, 1), {sentinel})"
        " AND forall(map_values(get(parsed, 0)), metrics -> metrics IS NOT NULL)"
    )
    parsed = with_pushdown_barrier(
        repartitioned.withColumn("parsed", parsed_array), "parsed"
    )
    return parsed.withColumn(
        "datasets", F.expr(f"IF({is_well_formed}, parsed[0], NULL)")
    ).drop("parsed")


def _extract_reported_values(
    logs: DataFrame, unreadable: Column, dataset_filter: Column
) -> DataFrame:
    """Extract the values that may be the latest for their step, for datasets matching ``dataset_filter``.

    Also emits one row per non-null ``unreadable``. ``step`` is null for scalars and ``value`` is null for
    non-numeric values. ``place`` orders the entries within a log row.
    """
    elements = "try_cast(content AS array<variant>)"
    reports = (
        _parsed_iterations(logs)
        .select("run_id", "piece", "seq", unreadable.alias("unreadable"), "datasets")
        .selectExpr(
            "* EXCEPT (datasets)",
            "posexplode_outer(datasets) AS (dataset_place, dataset, metrics)",
        )
        .filter(dataset_filter)
        .selectExpr(
            "* EXCEPT (metrics)",
            "posexplode_outer(metrics) AS (metric_place, metric, content)",
        )
        .filter("metric IS NOT NULL OR unreadable IS NOT NULL")
        .selectExpr(
            "* EXCEPT (dataset_place, metric_place)",
            "shiftleft(bigint(dataset_place), 32) + metric_place AS place",
            f"array_size({elements}) AS length",
        )
    )
    latest_first_window = Window.partitionBy(*CURVE, "piece").orderBy(
        F.desc("seq"), F.desc("place")
    )
    later_reports_window = latest_first_window.rowsBetween(
        Window.unboundedPreceding, -1
    )
    pruned_reports = reports.withColumns(
        {
            "steps_covered": F.zeroifnull(F.max("length").over(later_reports_window)),
            "later_scalars": F.count_if(F.isnull("length")).over(later_reports_window),
        }
    ).filter(
        "unreadable IS NOT NULL OR coalesce(length > steps_covered, later_scalars = 0)"
    )
    remaining_elements = (
        f"coalesce(slice({elements}, steps_covered + 1, length), array(content))"
    )
    return pruned_reports.selectExpr(
        "*", f"posexplode({remaining_elements}) AS (position, element)"
    ).selectExpr(
        *CURVE,
        "IF(length IS NULL, NULL, bigint(steps_covered + position)) AS step",
        "try_cast(to_json(element) AS double) AS value",
        "seq",
        "place",
        "unreadable",
    )


def parse_once(logs: DataFrame) -> ParsedLog:
    """Split a log into values and unreadable rows, materializing them together so it is parsed only once."""
    reason = F.expr("IF(evals IS NULL, 'missing_evals', 'malformed_evals') AS reason")
    unreadable = F.when(F.isnull("datasets"), F.struct(*logs.columns, reason))
    reports = materialize(
        _extract_reported_values(logs, unreadable, F.lit(True)), "reports"
    )
    return ParsedLog(
        reports.filter("unreadable IS NULL").drop("unreadable"),
        reports.filter("unreadable IS NOT NULL").select("unreadable.*"),
    )


def latest_points(values: DataFrame) -> DataFrame:
    """Return the latest parsed value and its ``seq`` per curve and ``step``; non-numeric values are null."""
    return latest_per_key(
        values.filter("step IS NOT NULL").drop("place"), [*CURVE, "step"]
    )


def curve_points(logs: DataFrame, dataset: str | None = None) -> DataFrame:
    """Return one row per curve and step whose latest value is numeric, optionally filtered to one ``dataset``."""
    predicate = F.lit(True) if dataset is None else F.col("dataset") == dataset
    values = _extract_reported_values(
        logs.select("run_id", "seq", "logged_at", "hook", "evals"),
        F.lit(None),
        predicate,
    )
    return (
        latest_points(values.drop("unreadable")).filter("value IS NOT NULL").drop("seq")
    )


def build_metric_rows(
    logs: DataFrame, parsed_values: DataFrame, runs: DataFrame
) -> DataFrame:
    """Convert a log to metric rows of kind 'curve', 'scalar' or 'attribute', deduplicated by step.

    ``runs`` is the output of ``training_runs``. Each run that has ended adds a row of kind 'rounds'.
    """
    reported_metrics = parsed_values.selectExpr(
        "run_id",
        "IF(step IS NULL, 'scalar', 'curve') AS kind",
        "concat(dataset, '/', metric) AS metric_key",
        "step",
        "value AS metric_value",
        "seq",
        "place",
    )
    attributes = (
        logs.filter(F.col("hook") == END_HOOK)
        .selectExpr(
            "run_id",
            "seq",
            "'attribute' AS kind",
            "posexplode(model_attrs) AS (place, entry)",
        )
        .filter("entry.name IS NOT NULL")
        .withColumns(
            {
                "metric_key": F.col("entry.name"),
                "metric_value": parse_decimal(F.col("entry.setting")),
            }
        )
        .drop("entry")
    )
    values = latest_per_key(
        reported_metrics.unionByName(attributes, allowMissingColumns=True),
        ["run_id", "kind", "metric_key", "step"],
        ["seq", "place"],
    )
    round_counts = runs.filter("has_ended").selectExpr(
        "run_id",
        "'rounds' AS kind",
        f"'{ROUND_COUNT_KEY}' AS metric_key",
        "last_epoch + 1D AS metric_value",
        "seq",
    )
    return values.drop("place").unionByName(round_counts, allowMissingColumns=True)


def training_runs(logs: DataFrame) -> DataFrame:
    """Return each run's highest ``seq``, ``last_epoch``, ``has_ended`` and latest start metadata (``opening``)."""

    def get_attr_sql(name: str) -> str:
        return f"get(filter(model_attrs, entry -> entry.name = '{name}'), 0).setting"

    start_metadata = F.expr(
        f"struct(seq, {get_attr_sql('name')} AS name, {get_attr_sql('project')} AS project,"
        f" from_json({get_attr_sql('tags')}, 'array<string>') AS tags, {get_attr_sql('notes')} AS notes)"
    )
    return logs.groupBy("run_id").agg(
        F.max("seq").alias("seq"),
        F.max("epoch").alias("last_epoch"),
        F.bool_or(F.col("hook") == END_HOOK).alias("has_ended"),
        F.max(F.when(F.col("hook") == START_HOOK, start_metadata)).alias("opening"),
    )


def _loss() -> Column:
    return as_loss(F.col("value"), F.col("metric").isin(*HIGHER_IS_BETTER)).alias(
        "loss"
    )


def summarize_curves(points: DataFrame) -> DataFrame:
    """Return each curve's point count, final point, and minimum and maximum values."""
    return points.groupBy(*CURVE).agg(
        F.count("*").alias("point_count"),
        F.max("step").alias("final_step"),
        F.max_by("value", "step").alias("final_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )


def best_rounds(points: DataFrame) -> DataFrame:
    """Return each held-out curve's earliest best point, its final point, and the training value at the best step."""
    is_training = F.col("dataset") == TRAINING_SET
    same_step_window = (
        Window.partitionBy("run_id", "metric").orderBy("step").rangeBetween(0, 0)
    )
    train_value = F.max(F.when(is_training, F.col("value"))).over(same_step_window)
    curves = (
        points.withColumn("train_value", train_value)
        .filter(~is_training)
        .groupBy(*CURVE)
        .agg(
            F.min(F.struct(_loss(), "step", "value", "train_value")).alias("best"),
            F.max(F.struct("step", "value")).alias("final"),
        )
    )
    return curves.selectExpr(
        *CURVE,
        "best.step AS best_step",
        "best.value AS best_value",
        "final.step AS final_step",
        "final.value AS final_value",
        "best.train_value AS train_value",
    )


def early_stopping(points: DataFrame, patience: int = 3) -> DataFrame:
    """Simulate early stopping on each curve, stopping after ``patience`` points without improvement."""
    curve_window = Window.partitionBy(*CURVE).orderBy("step")
    stopping_points = (
        points.withColumn("position", F.row_number().over(curve_window))
        .withColumn(
            "best",
            F.min(F.struct(_loss(), "position", "step", "value")).over(curve_window),
        )
        .groupBy(*CURVE)
        .agg(
            F.expr(
                f"min(IF(position - best.position >= {patience}, struct(step, best), NULL)) AS stop"
            ),
            F.expr("max(struct(step, best)) AS final"),
        )
        .withColumn("ending", F.coalesce("stop", "final"))
    )
    return stopping_points.selectExpr(
        *CURVE,
        "stop IS NOT NULL AS stopped",
        "ending.step AS stop_step",
        "ending.best.step AS best_step",
        "ending.best.value AS best_value",
        "final.step - ending.step AS rounds_saved",
    )


def average_over_folds(points: DataFrame, trials: DataFrame) -> DataFrame:
    """Average each candidate's curves over the folds that reach each step; ``trials`` maps runs to candidates."""
    return (
        points.join(trials, "run_id")
        .groupBy("search_id", "candidate", "dataset", "metric", "step")
        .agg(
            F.count("*").alias("fold_count"),
            F.avg("value").alias("avg_value"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )
