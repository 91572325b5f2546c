"""Check the scans, pushdowns and shuffles in the jobs' physical plans."""

import re

import pytest

from foldbook.operators.metrics import binary
from foldbook.plans.catalog import JOBS
from foldbook.sources.tables import read_table
from tests.helpers import final_plan


@pytest.fixture
def plan_of(spark, small_dir, configure):
    configure("spark.sql.maxMetadataStringLength", 10_000)
    return lambda job_name: final_plan(JOBS[job_name](spark, small_dir))


@pytest.mark.parametrize(
    ("name", "columns", "shuffles"),
    [
        ("regression_through_origin", {"run_id", "label", "prediction"}, 1),
        ("ranking_by_cutoff", {"run_id", "label", "prediction"}, 1),
        ("multilabel_by_segment", {"run_id", "segment", "label", "prediction"}, 1),
        ("multiclass_given_labels", {"run_id", "label", "prediction", "weight"}, 3),
        ("binary_curve_points", {"run_id", "label", "score", "weight"}, 2),
        ("fold_assign_seeded", {"row_id"}, 0),
    ],
)
def test_plan_has_single_column_pruned_scan_and_expected_shuffles(
    plan_of, name, columns, shuffles
):
    plan = plan_of(name)
    [schema] = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert set(re.findall(r"(\w+):", schema)) == columns
    assert plan.count("Exchange ") == shuffles


@pytest.mark.parametrize(
    "name", ["cv_metric_matrix", "run_leaderboard", "run_comparison_table"]
)
def test_metric_key_filter_is_pushed_down_to_scan(plan_of, name):
    assert re.search(r"PushedFilters: \[.*In\(metric_key", plan_of(name))


@pytest.mark.parametrize(
    "report",
    [binary.areas, binary.curve_points, binary.best_threshold, binary.binned_curve],
)
def test_split_curve_scans_once_and_reuses_exchange(
    spark, small_dir, as_if_huge, report
):
    plan = final_plan(report(read_table(spark, small_dir, "binary_preds"), ["run_id"]))
    assert plan.count("FileScan") == 1 and "ReusedExchange" in plan


def test_leaderboard_uses_partial_window_group_limit(plan_of):
    assert re.search(r"WindowGroupLimit .*, 10, Partial", plan_of("run_leaderboard"))
