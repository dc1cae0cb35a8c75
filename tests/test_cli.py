import pytest

from loadcast.cli import main
from loadcast.jobs import JOBS


def test_every_job_has_help(capsys):
    for name in JOBS:
        with pytest.raises(SystemExit, match="0"):
            main([name, "--help"])
        assert "--data-dir" in capsys.readouterr().out


def test_write_job_requires_warehouse_dir(capsys):
    with pytest.raises(SystemExit, match="2"):
        main(["ingest_demand", "--data-dir", "anywhere"])
    assert "--warehouse-dir" in capsys.readouterr().err


def test_streaming_job_processes_backlog_and_prints_table(
    spark, small_tables, warehouse_dir, capsys
):
    dir_args = ["--data-dir", small_tables, "--warehouse-dir", warehouse_dir]
    main(["stream_daily_demand", *dir_args, "--files-per-batch", "1"])
    assert "max_value" in capsys.readouterr().out
