"""Tests for the command-line interface."""

import pyarrow.parquet as pq
import pytest

from pleamar import cli
from pleamar.jobs import discover_jobs


def test_list_prints_every_job_with_description(capsys):
    assert cli.main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(discover_jobs())
    assert all(line.endswith(".") for line in lines)


def test_run_passes_typed_parameters_to_job(spark, sample_dir, tmp_path):
    output = str(tmp_path / "result")
    options = ["--data", sample_dir, "--output", output, "--set", "days=2"]
    cli.main(["run", "rolling_statistics", *options])
    assert set(pq.read_table(output)["n_points"].to_pylist()) == {1, 2}


def test_run_rejects_unknown_parameter(sample_dir):
    with pytest.raises(SystemExit, match="it has .'days', 'home'."):
        cli.main(
            ["run", "rolling_statistics", "--data", sample_dir, "--set", "weeks=2"]
        )
