"""Tests for the command-line interface. The input files are synthetic test data."""

import pytest

from bidwright import cli
from bidwright.queries.streams import PURCHASE_MATCHES_SQL


def test_every_query_has_docstring():
    assert all(query.__doc__ for query in cli.find_queries().values())
