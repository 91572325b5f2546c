"""Compare approximate and randomized jobs with exact values computed by brute force."""

import math
import tracemalloc
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from foldbook.operators.metrics import binary
from foldbook.operators.metrics.score_summary import (
    SUM_COLUMNS,
    roc_auc,
    downsample_partitions,
    downsample_points,
)
from foldbook.plans import evaluation, folds, live
from tests.awkward_tables import write_table
from tests.helpers import assert_same_rows, read_pandas


@pytest.fixture(scope="module")
def generated_dir(spark, tmp_path_factory) -> str:
    """Write prediction tables with large runs (balanced, imbalanced, tied scores), tiny runs and invalid rows."""
    output_dir = tmp_path_factory.mktemp("estimates")
    rng = np.random.default_rng(3)
    run_specs = {
        "common": (9000, 0.5, 9),
        "rare": (9000, 0.01, 9),
        "tied": (3000, 0.3, 1),
    }
    run_specs |= {"none": (5, 0, 9), "all": (1, 1, 9)}
    tables = {"binary_preds": [], "regression_preds": [], "multiclass_preds": []}
    for run_id, (size, positive_rate, decimals) in run_specs.items():
        for label in (rng.random(size) < positive_rate).astype(float):
            score = round(rng.normal(2 * label, 2), decimals)
            base_row = {
                "run_id": run_id,
                "label": label,
                "weight": rng.choice([None, 0.5, 3.0]),
            }
            tables["binary_preds"].append({**base_row, "score": score})
            tables["regression_preds"].append({**base_row, "prediction": score**3})
            tables["multiclass_preds"].append({**base_row, "prediction": 1.0})
    for name, rows in tables.items():
        invalid_rows = [
            {**rows[0], "label": label} for label in (None, math.nan, math.inf)
        ]
        write_table(output_dir / f"{name}.parquet", name, rows + invalid_rows)
    return str(output_dir)


def valid_runs(data_dir: str, table_name: str) -> dict[str, pd.DataFrame]:
    pdf = read_pandas(data_dir, table_name).fillna({"weight": 1})
    return dict(list(pdf[np.isfinite(pdf.label)].groupby("run_id")))


def collect_by_run(df) -> dict:
    return {row.run_id: row for row in df.collect()}


def class_weights_by_score(pdf: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the total positive and negative weight per distinct score, in descending score order."""
    class_weights = (pdf.weight * pdf.label, pdf.weight * (1 - pdf.label))
    return tuple(
        weights.groupby(pdf.score).sum().to_numpy()[::-1] for weights in class_weights
    )


def exact_areas(pdf: pd.DataFrame) -> tuple[float, float]:
    tp, fp = map(np.cumsum, class_weights_by_score(pdf))
    if tp[-1] == 0 or fp[-1] == 0:
        return (float(tp[-1] > 0),) * 2
    recall = np.r_[0, tp / tp[-1]]
    precision = tp / (tp + fp)
    return np.trapezoid(recall, np.r_[0, fp / fp[-1]]), np.trapezoid(
        np.r_[precision[0], precision], recall
    )


@pytest.mark.parametrize("split_groups", [False, True])
def test_binned_auc_is_within_tolerance_and_exact_for_short_curves(
    spark, generated_dir, request, split_groups
):
    if split_groups:
        request.getfixturevalue("as_if_huge")
    actual = collect_by_run(evaluation.binary_areas_binned(spark, generated_dir))
    runs = valid_runs(generated_dir, "binary_preds")
    assert actual.keys() == runs.keys()
    for run_id, pdf in runs.items():
        row, (roc, pr), is_short = (
            actual[run_id],
            exact_areas(pdf),
            pdf.score.nunique() <= 1000,
        )
        assert row.row_count == len(pdf) and row.bin_count <= 1001
        assert row.area_under_roc == pytest.approx(
            roc, abs=1e-12 if is_short else 0.001
        )
        assert row.area_under_pr == pytest.approx(pr, abs=1e-12 if is_short else 0.005)


def test_streaming_roc_auc_is_within_tolerance_with_exact_totals(spark, generated_dir):
    actual = collect_by_run(live.stream_binary_auc(spark, generated_dir))
    runs = valid_runs(generated_dir, "binary_preds")
    assert actual.keys() == runs.keys()
    for run_id, pdf in runs.items():
        assert actual[run_id][1:4] == (
            len(pdf),
            *map(np.sum, class_weights_by_score(pdf)),
        )
        assert actual[run_id].area_under_roc == pytest.approx(
            exact_areas(pdf)[0], abs=0.0005
        )


def make_wide_range_scores(size: int, positive_rate: float) -> pd.DataFrame:
    """Generate labeled scores spanning a wide range, with a few very large weights."""
    rng = np.random.default_rng(4)
    label = (rng.random(size) < positive_rate).astype(float)
    weight = rng.choice([0.5, 1, 500], size, p=[0.5, 0.4999, 0.0001])
    return pd.DataFrame(
        {"label": label, "score": 1e6 * rng.normal(2 * label, 1) ** 3, "weight": weight}
    )


@pytest.mark.parametrize("order", [[], ["score"], ["label"]])
def test_score_summary_stays_bounded_and_accurate_across_batches(order):
    pdf = make_wide_range_scores(1_000_000, 0.3).sort_values(order)
    points = pdf.assign(
        positive=pdf.weight * pdf.label,
        negative=pdf.weight * (1 - pdf.label),
        row_count=1,
    )
    summary = None
    for start in range(0, len(points), 20_000):
        summary = downsample_points(
            pd.concat([summary, points[start : start + 20_000]]), [], 4000
        )
    assert len(summary) <= 4001 and summary.row_count.sum() == len(pdf)
    assert roc_auc(summary) == pytest.approx(exact_areas(pdf)[0], abs=0.0005)


def test_binned_auc_downsamples_scores_before_shuffle(spark):
    pdf = make_wide_range_scores(300_000, 0.01)
    predictions = spark.createDataFrame(pa.table(pdf.assign(run_id="wide"))).coalesce(3)
    assert binary.score_summaries(predictions, ["run_id"], 2000).count() <= 3 * 2001
    row = binary.areas_under_curve(
        binary.binned_curve(predictions, ["run_id"]), ["run_id"]
    ).first()
    assert (row.area_under_roc, row.area_under_pr) == pytest.approx(
        exact_areas(pdf), abs=0.001
    )


@pytest.mark.parametrize("runs", [1, 500])
def test_downsampling_large_partition_uses_bounded_memory(runs):
    rng = np.random.default_rng(5)
    run_ids = np.array([f"run-{run}" for run in range(runs)], object)

    def generate_batches():
        for _ in range(220):
            label = rng.integers(2, size=10_000).astype(float)
            measures = {"positive": label, "negative": 1 - label, "row_count": 1}
            yield pd.DataFrame(
                {
                    "run_id": rng.choice(run_ids, 10_000),
                    "score": rng.random(10_000),
                    **measures,
                }
            )

    # Stub a single-partition DataFrame so the task runs in this process, where its memory can be traced.
    stub_df = SimpleNamespace(
        columns=["run_id", "score", *SUM_COLUMNS],
        schema=None,
        mapInPandas=lambda func, _: func(generate_batches()),
    )
    tracemalloc.start()
    try:
        row_count = sum(
            batch.row_count.sum()
            for batch in downsample_partitions(stub_df, ["run_id"], 2000)
        )
        peak_megabytes = tracemalloc.get_traced_memory()[1] / 2**20
    finally:
        tracemalloc.stop()
    assert row_count == 2_200_000
    assert peak_megabytes < 100


def test_score_summaries_merge_groups_across_batches_including_null_keys(
    spark, configure
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 2)
    keys = [("a", 1), ("b", 2), (None, 1), ("a", None), (None, None)]
    rows = [(*key, float(i % 2), i % 3 / 4, 0.5) for i in range(7) for key in keys]
    schema = "run_id string, fold int, label double, score double, weight double"
    predictions = spark.createDataFrame(rows, schema).coalesce(1)
    for by in (["run_id", "fold"], []):
        assert_same_rows(
            binary.score_summaries(predictions, by, 10),
            binary.score_histogram(predictions, by),
        )


def test_error_quantiles_are_within_rank_tolerance(spark, generated_dir):
    actual = collect_by_run(evaluation.regression_error_quantiles(spark, generated_dir))
    for run_id, pdf in valid_runs(generated_dir, "regression_preds").items():
        row = actual[run_id]
        errors = (pdf.label - pdf.prediction).abs()
        assert row[1:4] == pytest.approx((len(errors), errors.mean(), errors.max()))
        for estimate, quantile in zip(row[4:], (0.5, 0.9, 0.99), strict=True):
            lower = errors.quantile(quantile - 0.001, "lower")
            upper = errors.quantile(quantile + 0.001, "higher")
            assert lower <= estimate <= upper


def test_bootstrap_interval_matches_normal_approximation_and_is_reproducible(
    spark, generated_dir
):
    actual = collect_by_run(
        evaluation.accuracy_bootstrap_interval(spark, generated_dir)
    )
    for run_id, pdf in valid_runs(generated_dir, "multiclass_preds").items():
        row = actual[run_id]
        accuracy = (pdf.label == pdf.prediction).mean()
        std_error = math.sqrt(accuracy * (1 - accuracy) / len(pdf))
        assert (row.row_count, row.accuracy) == (len(pdf), accuracy)
        assert row.lower_bound == pytest.approx(
            accuracy - 1.96 * std_error, abs=0.8 * std_error
        )
        assert row.upper_bound == pytest.approx(
            accuracy + 1.96 * std_error, abs=0.8 * std_error
        )
    assert (
        collect_by_run(evaluation.accuracy_bootstrap_interval(spark, generated_dir))
        == actual
    )
    assert (
        collect_by_run(
            evaluation.accuracy_bootstrap_interval(spark, generated_dir, seed=1)
        )
        != actual
    )


def test_seeded_folds_are_balanced_independent_and_order_invariant(
    spark, data_dir, tmp_path
):
    pdf = read_pandas(data_dir, "training_rows")
    assignments_df = folds.fold_assign_seeded(spark, data_dir)
    folds_by_seed = (
        assignments_df.toPandas()
        .pivot(index="row_id", columns="seed", values="fold")
        .loc[pdf.row_id]
    )

    def is_approx_one_third(mask: pd.Series) -> bool:
        return abs(mask.sum() - len(mask) / 3) <= 2 * math.sqrt(len(mask))

    assert is_approx_one_third(folds_by_seed[1] == folds_by_seed[2])
    for subset in (folds_by_seed, folds_by_seed[(pdf.y_flag == 1).to_numpy()]):
        assert all(
            is_approx_one_third(subset[seed] == fold)
            for seed in (1, 2)
            for fold in range(3)
        )

    spark.read.parquet(f"{data_dir}/training_rows.parquet").repartition(
        5
    ).write.parquet(str(tmp_path / "training_rows.parquet"))
    assert_same_rows(folds.fold_assign_seeded(spark, str(tmp_path)), assignments_df)
