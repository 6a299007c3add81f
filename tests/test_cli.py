"""The command line lists and runs jobs."""

from __future__ import annotations

from sightline import cli


def test_runs_a_job(spark, tiny, capsys):
    assert cli.main(["top_cells_by_reports", tiny]) == 0
    assert "top_cells_by_reports:" in capsys.readouterr().out
