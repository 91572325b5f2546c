"""Tests for the command-line interface."""

import pytest

from foldbook import cli
from foldbook.plans.catalog import JOBS


@pytest.fixture(autouse=True)
def in_the_test_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)


def test_list_prints_all_jobs_with_options(capsys):
    cli.main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines[::2]] == list(JOBS)
    assert "evaluate_ranking [--store DIR] [--set k=10] [--set load=null]" in lines


def test_run_applies_options_and_does_not_overwrite_output(spark, small_dir, tmp_path):
    output = str(tmp_path / "result")
    command = [
        "run",
        "ranking_by_cutoff",
        "--data",
        small_dir,
        "--set",
        "cutoffs=[2,4]",
        "--output",
        output,
    ]
    cli.main(command)
    assert {row.k for row in spark.read.parquet(output).collect()} == {2, 4}
    with pytest.raises(Exception, match="already exists"):
        cli.main(command)


@pytest.mark.parametrize(
    "arguments",
    [["unknown_job"], ["run_summary", "--set", "k=3"], ["run_summary", "--set", "k"]],
)
def test_invalid_arguments_exit_with_usage_error(small_dir, arguments):
    with pytest.raises(SystemExit, match="2"):
        cli.main(["run", *arguments, "--data", small_dir])
