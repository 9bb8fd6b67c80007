"""End-to-end CLI tests, from file ingestion to reporting."""

import datetime

import pyarrow.parquet as pq
import pytest

from starloom import cli


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name, settings: spark)
    return lambda *args: cli.main([str(arg) for arg in args])


def test_help_lists_queries(run, capsys):
    with pytest.raises(SystemExit):
        run("query", "--help")
    assert "List the ten products with the highest revenue." in capsys.readouterr().out
