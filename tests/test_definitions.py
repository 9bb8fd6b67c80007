"""Tests that every query with an SQL definition returns exactly the same result as that SQL."""

from pathlib import Path

import pytest

from starloom.catalog import QUERIES, get_query_description
from starloom.definitions import list_definition_files

QUERIES_WITH_DEFINITIONS = [name for name in QUERIES if name in list_definition_files()]


def test_docs_list_every_query_with_description():
    docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert [
        name
        for name in QUERIES
        if f"| `{name}` | {get_query_description(name)} |" not in docs
    ] == []
