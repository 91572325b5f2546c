"""Compare every job that can be expressed in SQL with its reference query."""

from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest

from foldbook.plans import (
    curves_sql,
    evaluation_sql,
    folds_sql,
    live_sql,
    runs_sql,
    searches_sql,
)
from foldbook.plans.catalog import JOBS
from foldbook.sources.tables import SCHEMAS
from tests.awkward_tables import write_table
from tests.helpers import assert_same_rows, run_sql

SQL = {
    name: getattr(module, name.upper())
    for module in (
        curves_sql,
        evaluation_sql,
        folds_sql,
        live_sql,
        runs_sql,
        searches_sql,
    )
    for name in JOBS
    if hasattr(module, name.upper())
}

SKEW_AWARE_JOBS = [
    "evaluate_binary",
    "binary_curve_points",
    "binary_best_threshold",
    "binary_by_segment",
    "multiclass_one_vs_rest_auc",
    "binary_pooled_out_of_fold",
    "candidate_paired_comparison",
    "metric_history",
    "metric_log_append",
    "search_param_effects",
    "search_winner_by_metric",
    "select_best_from_predictions",
]


@pytest.fixture(scope="module")
def folders(data_dir, awkward_dir, tmp_path_factory) -> dict[str, str]:
    empty_dir = tmp_path_factory.mktemp("empty")
    for name in SCHEMAS:
        write_table(empty_dir / f"{name}.parquet", name, [])
    return {"ordinary": data_dir, "awkward": awkward_dir, "empty": str(empty_dir)}


@pytest.fixture(scope="module", params=SQL)
def job(request) -> str:
    return request.param


@pytest.fixture(scope="module")
def results(spark, folders, job) -> dict[str, Future]:
    """Run the job on all datasets concurrently, since a single small job leaves most cores idle."""
    with ThreadPoolExecutor() as pool:
        return {
            kind: pool.submit(run_job, spark, job, input_dir)
            for kind, input_dir in folders.items()
        }


def run_job(spark, name: str, data_dir: str) -> pa.Table:
    return JOBS[name](spark, data_dir).toArrow()


@pytest.mark.parametrize("kind", ["ordinary", "awkward", "empty"])
def test_job_matches_reference_sql(folders, job, results, kind):
    actual = results[kind].result()
    expected = run_sql(folders[kind], SQL[job])
    assert actual.column_names == expected.column_names
    assert_same_rows(actual, expected)
    assert expected.num_rows > 0 or kind == "empty"


@pytest.mark.parametrize("name", SKEW_AWARE_JOBS)
def test_job_matches_reference_sql_with_hot_keys_split(
    spark, awkward_dir, as_if_huge, name
):
    assert_same_rows(run_job(spark, name, awkward_dir), run_sql(awkward_dir, SQL[name]))
