"""Account values on small hand-made histories: quantiles per run, and the portfolio over time."""

from __future__ import annotations

from helpers import money, ts, write_tables

from accountlens.plans import history


def _run(i: int, minutes: int) -> tuple:
    return (i, ts(minutes), "", "", 0, 0, 0, "success", ts(), ts())


def _profile(i: int) -> tuple:
    return (i, f"7656{i}", f"n{i}", "DE", "", 1, "", ts(), ts(), 1, 0)


def _snapshot(run: int, profile: int, library, inventory=0, games: int | None = 1) -> tuple:
    parts = [None if x is None else money(x) for x in (library, inventory)]
    return (run, profile, 1, games, *parts, None, ts(), "success", None)


def test_value_quantiles_are_interpolated(spark):
    tables = write_tables(
        spark,
        parse_sessions=[_run(1, 0), _run(2, 10), _run(3, 20), _run(4, 30)],
        profiles=[_profile(i) for i in range(1, 6)],
        # An account without a profile and one without a value don't count.
        profile_snapshots=[_snapshot(1, i, i) for i in range(1, 5)] + [_snapshot(1, 5, None), _snapshot(1, 99, 50)]
        + [_snapshot(2, 1, 7)] + [_snapshot(3, i, "0.10") for i in range(1, 4)],
    )
    found = {r.session_id: tuple(r)[1:] for r in history.value_quantiles(spark, tables).collect()}
    assert found[1] == (4, 1.75, 2.5, 3.25, 3.7)
    assert found[2] == (1, 7.0, 7.0, 7.0, 7.0)
    assert found[3] == (3, 0.1, 0.1, 0.1, 0.1)
    assert found[4] == (0, None, None, None, None)
    assert [r.session_id for r in history.value_quantiles(spark, tables, session_id=2).collect()] == [2]


def test_portfolio_keeps_the_last_known_value(spark):
    # By time the runs come in the order 2, 1, 3, 4; the last one has no snapshot.
    tables = write_tables(
        spark,
        parse_sessions=[_run(1, 10), _run(2, 0), _run(3, 20), _run(4, 30)],
        profile_snapshots=[
            _snapshot(2, 1, 10, 5, games=3), _snapshot(1, 2, 20), _snapshot(3, 1, 4, None, games=None), _snapshot(77, 3, 1000),
        ],
    )
    found = {r.session_id: tuple(r)[2:] for r in history.portfolio_value(spark, tables).collect()}
    assert found[2] == (1, 0, 3, money(10), money(5), money(15))
    assert found[1] == (2, 1, 4, money(30), money(5), money(35))
    assert found[3] == (2, 1, 1, money(24), money(0), money(20))
    assert found[4] == (2, 2, 1, money(24), money(0), money(20))
