"""The command-line runner finds every job and runs one."""

from __future__ import annotations

from doclabel import cli


def test_runs_a_job(spark, sf_tiny, tmp_path):
    out = str(tmp_path / "res")
    assert cli.main(["prior_odds", "--tables", sf_tiny, "--out", out]) == 0
    row = spark.read.parquet(out).first()
    assert row.n_pos > 0 and row.n_neg > 0
