"""Operators on the run event log. Each event is a full snapshot of a run; the highest ``seq`` is current."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldbook.functions.dates import utc_date
from foldbook.functions.metric_keys import LOWER_IS_BETTER, as_loss, parse_metric_key
from foldbook.functions.numbers import is_finite
from foldbook.operators.metric_log import LOG_ORDER, latest_values
from foldbook.operators.params import latest_models
from foldbook.operators.relational import join_null_safe, latest_per_key

RUNNING = "running"
FINISHED = "finished"
FAILED = "failed"
SINGLE, TRIAL, REFIT = "single", "trial", "refit"
BEST_TAG = "best"

STATE_COLUMNS = (
    "project",
    "run_role",
    "search_id",
    "fold",
    "candidate",
    "tags",
    "notes",
    "status",
)
CELL_KEYS = ("search_id", "candidate", "fold")


def is_tagged_best() -> Column:
    """Return whether a run's ``tags`` mark it as the best run of its search; never null."""
    return F.array_contains("tags", BEST_TAG).eqNullSafe(True)


def run_states(events: DataFrame, *columns: Column | str) -> DataFrame:
    """Return ``seq`` and the given columns from each run's latest event. Other columns are pruned."""
    return latest_per_key(events.select("run_id", "seq", *columns), ["run_id"])


def finished_runs(events: DataFrame, *columns: Column | str) -> DataFrame:
    """Return ``run_states`` filtered to finished runs."""
    is_finished = (F.col("status") == FINISHED).alias("is_finished")
    return (
        run_states(events, is_finished, *columns)
        .filter("is_finished")
        .drop("is_finished")
    )


def finished_trials(events: DataFrame) -> DataFrame:
    """Return finished runs with a non-null search, candidate and fold; a retried cell may have several."""
    return finished_runs(events, *CELL_KEYS).dropna(subset=list(CELL_KEYS))


def latest_finished_trials(events: DataFrame) -> DataFrame:
    """Return the latest finished run for each search, candidate and fold."""
    return latest_per_key(finished_trials(events), CELL_KEYS).select(
        "run_id", *CELL_KEYS
    )


def run_records(events: DataFrame) -> DataFrame:
    """Return the current record for each run. ``events`` must be deduplicated on ``run_id`` and ``seq``."""
    records = events.groupBy("run_id").agg(
        F.max_by(F.struct(*STATE_COLUMNS), "seq").alias("state"),
        F.max("seq").alias("last_seq"),
        F.min_by("logged_at", "seq").alias("started_at"),
        F.count("*").alias("event_count"),
    )
    return records.select("run_id", "state.*", "last_seq", "started_at", "event_count")


def _aggregate_lifecycles(events: DataFrame) -> DataFrame:
    """Aggregate each run's latest ``state``, start time, first close time and open/close ordering flags."""
    open_seq = f"IF(status = '{RUNNING}', seq, NULL)"
    close_seq = f"IF(status = '{RUNNING}', NULL, seq)"
    return events.groupBy("run_id").agg(
        F.expr("max_by(struct(project, search_id, status), seq) AS state"),
        F.expr("min_by(logged_at, seq) AS started_at"),
        F.expr(f"min_by(logged_at, {close_seq}) AS closed_at"),
        F.expr(f"min({close_seq}) = min(seq) AS starts_closed"),
        F.expr(f"min({close_seq}) < max({open_seq}) AS was_reopened"),
    )


def lifecycle_issues(events: DataFrame) -> DataFrame:
    """Return violations of the expected open-then-close lifecycle, one row per run and ``issue``."""
    checks = {
        "left_open": f"state.status = '{RUNNING}'",
        "opening_missing": "starts_closed",
        "reopened": "was_reopened",
        "closed_before_start": "closed_at < started_at",
    }
    issues = F.array(
        *[F.when(F.expr(condition), issue) for issue, condition in checks.items()]
    )
    return (
        _aggregate_lifecycles(events)
        .select(
            "run_id",
            "state.project",
            "state.status",
            "started_at",
            F.explode(issues).alias("issue"),
        )
        .filter("issue IS NOT NULL")
    )


def project_activity(events: DataFrame) -> DataFrame:
    """Aggregate run counts by status, search counts and seconds to first close, per project and UTC start date.

    Clock skew between writers can produce negative durations, which are clamped to 0 seconds.
    """
    runs = _aggregate_lifecycles(events)
    return runs.groupBy(
        F.expr("state.project AS project"), utc_date("started_at").alias("started_on")
    ).agg(
        F.expr("count(*) AS run_count"),
        *[
            F.expr(f"count_if(state.status = '{status}') AS {status}_runs")
            for status in (FINISHED, FAILED, RUNNING)
        ],
        F.expr("count(DISTINCT state.search_id) AS search_count"),
        F.expr(
            "sum(double(greatest(unix_micros(closed_at) - unix_micros(started_at), 0))) / 1e6 AS total_seconds"
        ),
    )


def leaderboard(
    events: DataFrame, metric_log: DataFrame, metric_keys: Sequence[str], places: int
) -> DataFrame:
    """Return the finished runs ranked in the top ``places`` per project and metric key; ties share a rank.

    Ranks distinct values rather than runs, and each task emits only its top ``places`` values,
    so neither a dominant project nor a large number of ties skews a single task.
    """
    group_keys = ["project", "metric_key"]
    entries = (
        latest_values(metric_log.filter(F.col("metric_key").isin(*metric_keys)))
        .filter(is_finite("metric_value"))
        .drop("seq")
        .join(finished_runs(events, "project").drop("seq"), "run_id")
    )
    value_counts = entries.groupBy(*group_keys, "metric_value").agg(
        F.count("*").alias("runs")
    )
    larger_better = ~parse_metric_key(F.col("metric_key"))["metric_name"].isin(
        *LOWER_IS_BETTER
    )
    rank_window = Window.partitionBy(*group_keys).orderBy("loss")
    top_values = (
        value_counts.withColumn("loss", as_loss(F.col("metric_value"), larger_better))
        .withColumn("position", F.row_number().over(rank_window))
        .filter(F.col("position") <= places)
        .withColumn("place", F.sum("runs").over(rank_window) - F.col("runs") + 1)
        .filter(F.col("place") <= places)
    )
    run_counts = value_counts.groupBy(*group_keys).agg(F.sum("runs").alias("run_count"))
    ranked = join_null_safe(
        entries,
        join_null_safe(top_values, run_counts, group_keys),
        [*group_keys, "metric_value"],
    )
    return ranked.select(
        *group_keys, "run_id", "metric_value", F.col("place").cast("int"), "run_count"
    )


def comparison_table(
    events: DataFrame,
    param_dumps: DataFrame,
    metric_log: DataFrame,
    metrics: Mapping[str, str],
) -> DataFrame:
    """Return one wide row per run: state, latest model and the latest value of each ``{column: metric key}``."""
    states = run_states(
        events, "project", "run_role", "status", is_tagged_best().alias("tagged_best")
    )
    models = latest_models(param_dumps, "stage_count", "model_class")
    metric_aggs = [
        F.max_by(
            "metric_value", F.when(F.col("metric_key") == key, F.struct(*LOG_ORDER))
        ).alias(column)
        for column, key in metrics.items()
    ]
    pivoted = (
        metric_log.filter(F.col("metric_key").isin(*metrics.values()))
        .groupBy("run_id")
        .agg(*metric_aggs)
    )
    return (
        states.drop("seq")
        .join(models.drop("seq"), "run_id", "left")
        .join(pivoted, "run_id", "left")
    )
