"""Tests for the command-line interface."""

from __future__ import annotations

import pytest

from tillwise import cli


def test_every_job_has_help(capsys):
    for argv in (["--help"], *([name, "--help"] for name in cli.discover_jobs())):
        with pytest.raises(SystemExit, match="0"):
            cli.main(argv)
        assert "usage: tillwise" in capsys.readouterr().out


def test_passes_options_to_job_and_writes_output(spark, small, tmp_path):
    assert (
        cli.main(
            ["top_customers", small, "--limit", "3", "--output", str(tmp_path / "top")]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "top")).count() == 3


@pytest.mark.usefixtures("spark")
def test_streaming_job_accepts_batch_size_and_target(small, tmp_path, capsys):
    assert (
        cli.main(
            [
                "stream_kpi_summary",
                small,
                "--target",
                str(tmp_path),
                "--batch-bytes",
                "1",
            ]
        )
        == 0
    )
    assert "total_revenue" in capsys.readouterr().out
    assert (tmp_path / "_checkpoints").is_dir()


@pytest.mark.usefixtures("spark")
def test_exit_code_distinguishes_input_errors_from_failed_checks(small, tmp_path):
    assert cli.main(["kpi_cards", str(tmp_path)]) == cli.EXIT_REFUSED
    assert (
        cli.main(["row_counts", small, "--minimum-sales", "1000000000"])
        == cli.EXIT_CHECK_FAILED
    )
    assert cli.main(["row_counts", small, "--minimum-sales", "1"]) == 0
