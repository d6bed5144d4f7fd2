"""The approximate run summary agrees with the exact one within the sketch's error."""

from __future__ import annotations

import pytest

from accountlens.plans import history
from comparison import data_dir, norm


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_summary_is_exact_but_for_countries(spark, scale):
    tables = data_dir(scale)
    exact = history.session_summary(spark, tables)
    approx = history.approx_session_summary(spark, tables)
    assert approx.schema == exact.schema
    key = exact.columns.index("session_id")
    cc = exact.columns.index("countries_count")
    want = {row[key]: row for row in exact.collect()}
    got = {row[key]: row for row in approx.collect()}
    assert want.keys() == got.keys()
    for sid, row in want.items():
        other = got[sid]
        for i, (a, b) in enumerate(zip(row, other)):
            if i != cc:
                assert norm(a) == norm(b)
        n, m = row[cc], other[cc]
        assert (n == 0) == (m == 0)
        assert abs(n - m) <= max(1, 0.05 * n)
