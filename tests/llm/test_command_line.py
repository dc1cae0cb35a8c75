"""Tests for running the corpus jobs from the command line."""

import runpy

import pytest

from loadcast.llm.jobs import secret_report
from tests.support import collect_sorted_rows


@pytest.fixture
def command(monkeypatch):
    def run(*arguments: str) -> None:
        monkeypatch.setattr("sys.argv", ["loadcast.llm", *arguments])
        runpy.run_module("loadcast.llm", run_name="__main__")

    return run


def test_job_writes_full_result(spark, small_tables, tmp_path, command):
    output = str(tmp_path / "secrets")
    command("secret_report", "--data-dir", small_tables, "--output", output)
    assert (
        collect_sorted_rows(spark.read.parquet(output))
        == collect_sorted_rows(secret_report(spark, small_tables))
        != []
    )


def test_help_lists_model_path_option(command, capsys):
    with pytest.raises(SystemExit):
        command("piece_encodings", "--help")
    assert "--model-path" in capsys.readouterr().out
