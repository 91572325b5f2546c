"""Property-based tests for metric invariants that hold for any predictions."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from foldbook import Evaluation
from tests.helpers import make_df

few_examples = settings(max_examples=6, deadline=None, derandomize=True, database=None)


def rows_of(labels: st.SearchStrategy, outputs: st.SearchStrategy) -> st.SearchStrategy:
    return st.lists(
        st.tuples(labels, outputs, st.integers(1, 4)), min_size=8, max_size=40
    )


def evaluate(spark, family: str, **runs: list[tuple]) -> list[dict[str, float]]:
    """Evaluate runs of ``(label, output, weight)`` rows in one grouped job and return a metrics dict per run."""
    rows = [(run, *row) for run, run_rows in runs.items() for row in run_rows]
    df = make_df(spark, "run string, label double, output double, weight double", *rows)
    evaluation = Evaluation(
        family,
        prediction_col="output",
        score_col="output",
        weight_col="weight",
        prefix="",
    )
    metrics = evaluation.metrics(df, ["run"]).collect()
    return [
        {row.metric_key: row.metric_value for row in metrics if row.run == run}
        for run in runs
    ]


@few_examples
@given(rows_of(st.integers(0, 1), st.integers(-5, 5)))
def test_auc_depends_only_on_score_order(spark, rows):
    rows = [*rows, (0, 0, 1), (1, 2, 1)]
    baseline, exponentiated, negated = evaluate(
        spark,
        "binary",
        plain=rows,
        stretched=[(label, 2.0**score, weight) for label, score, weight in rows],
        mirrored=[(label, -score, weight) for label, score, weight in rows],
    )
    assert exponentiated == pytest.approx(baseline)
    assert negated["areaUnderROC"] == pytest.approx(1 - baseline["areaUnderROC"])


@few_examples
@given(rows_of(st.integers(0, 3), st.integers(0, 4)))
def test_integer_weights_are_equivalent_to_repeated_rows(spark, rows):
    repeated_rows = [
        (label, prediction, None)
        for label, prediction, weight in rows
        for _ in range(weight)
    ]
    weighted, repeated = evaluate(
        spark, "multiclass", weighted=rows, copied=repeated_rows
    )
    assert weighted == pytest.approx(repeated, nan_ok=True)
    assert (
        weighted["weightedRecall"]
        == weighted["accuracy"]
        == pytest.approx(1 - weighted["hammingLoss"])
    )
