"""Monitors that are stopped, started again and given more files."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from foldbook.plans import live, live_sql
from foldbook.sources.replay import stream_table
from foldbook.sources.store import KeyedTable
from foldbook.streaming.logs import LearningCurves
from tests.awkward_tables import write_table
from tests.helpers import Stop, assert_same_rows, run_sql

EXACT_JOBS = [
    live.stream_regression_daily,
    live.stream_multiclass_running,
    live.stream_ranking_sliding,
    live.stream_run_summary,
    live.stream_learning_curves,
    live.stream_search_progress,
]


@pytest.mark.parametrize("job", EXACT_JOBS)
def test_a_stop_between_storing_a_batch_and_committing_it_doubles_nothing(
    spark, awkward_dir, tmp_path, job
):
    upsert = KeyedTable.upsert

    def store_then_stop(table, rows, load=None):
        stored = upsert(table, rows, load)
        if load == "batch 1":
            raise Stop
        return stored

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="Stop"
    ):
        patch.setattr(KeyedTable, "upsert", store_then_stop)
        job(spark, awkward_dir, str(tmp_path))
    expected = run_sql(awkward_dir, getattr(live_sql, job.__name__.upper()))
    assert_same_rows(job(spark, awkward_dir, str(tmp_path)), expected)


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (live.stream_regression_daily, "regression_preds"),
        (live.stream_binary_auc, "binary_preds"),
    ],
)
def test_files_that_arrive_later_give_the_same_result_as_another_cut(
    spark, awkward_dir, tmp_path, job, table
):
    rows = pq.read_table(f"{awkward_dir}/{table}.parquet")
    folder = tmp_path / f"{table}.parquet"
    folder.mkdir()
    for number, part in enumerate((rows[900:], rows[:900])):
        pq.write_table(part, folder / f"{number}.parquet")
        result = job(spark, str(tmp_path), str(tmp_path / "store"))
    assert_same_rows(result, job(spark, awkward_dir))


def test_a_run_that_moves_on_leaves_its_old_search_and_a_late_event_does_not_bring_it_back(
    spark, tmp_path
):
    listed = [{"search_id": number, "num_folds": 2, "grid": []} for number in (1, 2)]
    write_table(tmp_path / "searches.parquet", "searches", listed)
    (folder := tmp_path / "run_events.parquet").mkdir()

    def progress_after(*events: tuple[int, int, str]):
        trial = {"run_id": "a", "fold": 0, "candidate": 0}
        rows = [
            {**trial, "seq": seq, "search_id": search, "status": status}
            for seq, search, status in events
        ]
        write_table(folder / f"{events[0][0]}.parquet", "run_events", rows)
        return live.stream_search_progress(
            spark, str(tmp_path), str(tmp_path / "store")
        )

    assert_same_rows(
        progress_after((2, 1, "finished")),
        [(1, 2, 0, 0, 1, 1, False), (2, 2, 0, 0, 0, 0, False)],
    )
    moved = progress_after((3, 2, "running"), (1, 1, "failed"))
    assert_same_rows(moved, [(1, 2, 0, 0, 0, 0, False), (2, 2, 1, 0, 0, 0, False)])


def test_a_single_file_that_was_replaced_is_not_silently_ignored(
    spark, awkward_dir, tmp_path
):
    rows = pq.read_table(f"{awkward_dir}/run_events.parquet")
    path = tmp_path / "run_events.parquet"
    pq.write_table(rows[:9], path)
    stream_table(spark, str(tmp_path), "run_events", str(tmp_path / "work"))
    pq.write_table(rows, path)
    with pytest.raises(ValueError, match="has changed"):
        stream_table(spark, str(tmp_path), "run_events", str(tmp_path / "work"))


def test_unreadable_evals_are_quarantined(spark, awkward_dir, tmp_path):
    live.stream_learning_curves(spark, awkward_dir, str(tmp_path))
    quarantine = LearningCurves(
        spark, f"{tmp_path}/monitors/LearningCurves"
    ).quarantine.read()
    reasons = dict(quarantine.select("evals", "reason").collect())
    assert (
        reasons[None] == "missing_evals"
        and reasons["[]"] == "malformed_evals"
        and "{}" not in reasons
    )
