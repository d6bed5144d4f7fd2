"""Each job with a SQL statement of its result returns exactly the statement's rows."""

from __future__ import annotations

import pytest

from accountlens.plans.sql import load, names
from comparison import assert_same, data_dir
from jobs import JOBS


def test_every_statement_has_a_job():
    assert set(names()) <= set(JOBS)


@pytest.mark.parametrize("name", names())
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_statement(spark, name, scale):
    tables = data_dir(scale)
    assert_same(JOBS[name](spark, tables), tables, load(name))
