"""Hand-worked cases of list changes between runs and account changes between snapshots.

Account ids, names and reply bodies below are made up for the tests.
"""

from __future__ import annotations

import json

from accountlens.plans import history, landed
from helpers import money, ts, write_tables

A = "76561190000000001"
B = "76561190000000002"
C = "76561190000000003"
D = "76561190000000004"


def vanity(steam_id, success=1):
    return json.dumps({"response": {"steamid": steam_id, "success": success}})


def test_roster_changes(spark):
    accounts = [
        # run 10: A, B, and B again as a vanity name; one empty input
        (10, 0, A, ts(1)),
        (10, 1, B, ts(2)),
        (10, 2, "https://steamcommunity.com/id/bee/", ts(3)),
        (10, 3, "", ts(4)),
        # run 20 (listed before run 15 by time): B, C, an unresolved name, a repeated row
        (20, 0, B, ts(60)),
        (20, 1, f"https://steamcommunity.com/profiles/{C}", ts(61)),
        (20, 2, "https://steamcommunity.com/id/nobody", ts(62)),
        (20, 2, "https://steamcommunity.com/id/nobody", ts(62)),
        # run 15 has no inputs at all
        # run 30 has no manifest: it is not part of any comparison
        (30, 0, D, ts(200)),
    ]
    responses = [
        (10, "vanity", "bee", 200, vanity(B), ts(3)),
        (20, "vanity", "nobody", 200, vanity("", 42), ts(62)),
    ]
    manifests = [
        (10, ts(0), ts(10)),
        (20, ts(120), ts(130)),
        (20, ts(120), ts(130)),
        (15, ts(100), ts(140)),
    ]
    folder = write_tables(spark, accounts=accounts, responses=responses, manifests=manifests)
    got = sorted(tuple(r) for r in landed.roster_changes(spark, folder).collect())
    assert got == sorted([
        (10, None, A, "joined"),
        (10, None, B, "joined"),
        (15, 10, A, "left"),
        (15, 10, B, "left"),
        (20, 15, B, "joined"),
        (20, 15, C, "joined"),
    ])


def test_account_changes(spark):
    sessions = [
        (1, ts(0), "03.03.2025 03:00:00", "20250303_030000", 1, 1, 0, "success", ts(0), ts(0)),
        (2, ts(100), "03.03.2025 04:40:00", "20250303_044000", 1, 1, 0, "success", ts(100), ts(100)),
        (3, ts(50), "03.03.2025 03:50:00", "20250303_035000", 1, 1, 0, "success", ts(50), ts(50)),
    ]
    snaps = [
        (1, 7, 10, 3, money(30), money(5), money(0), ts(1), "success", None),
        (2, 7, 12, 2, money(20), None, money(0), ts(101), "success", None),
        (3, 7, 11, 4, money(40), money(10), money(0), ts(51), "success", None),
        (4, 7, 99, 9, money(90), money(0), money(0), ts(1), "success", None),
        (2, 8, 5, 1, money(10), money(0), money(0), ts(101), "success", None),
    ]
    folder = write_tables(spark, parse_sessions=sessions, profile_snapshots=snaps)
    got = {(r["profile_id"], r["session_id"]): tuple(r)[3:] for r in history.account_changes(spark, folder).collect()}
    # run 4 is not stored, so its snapshot has no time and is left out
    assert got == {
        (7, 1): (None, None, None, None),
        (7, 3): (1, 1, 1, money(15)),
        (7, 2): (3, 1, -2, None),
        (8, 2): (None, None, None, None),
    }


def test_stale_profiles(spark):
    sessions = [
        (1, ts(0), "03.03.2025 03:00:00", "20250303_030000", 1, 1, 0, "success", ts(0), ts(0)),
        (2, ts(100), "03.03.2025 04:40:00", "20250303_044000", 1, 1, 0, "success", ts(100), ts(100)),
        (3, ts(50), "03.03.2025 03:50:00", "20250303_035000", 1, 1, 0, "success", ts(50), ts(50)),
    ]

    def snap(session_id, profile_id):
        return (session_id, profile_id, 10, 0, money(0), money(0), money(0), ts(0), "success", None)

    def profile(i, steam_id):
        return (i, steam_id, f"n{i}", "DE", "", 10, "u", ts(0), ts(0), None, None)

    # Account 7 was last seen in run 3 (the middle run by time); run 4 is not stored.
    folder = write_tables(
        spark,
        parse_sessions=sessions,
        profiles=[profile(7, A), profile(8, B), profile(9, C)],
        profile_snapshots=[snap(1, 7), snap(3, 7), snap(4, 7), snap(2, 8)],
    )
    got = {r["profile_id"]: (r["last_session_id"], r["last_parse_time"], r["runs_missed"])
           for r in history.stale_profiles(spark, folder).collect()}
    assert got == {7: (3, ts(50), 1), 8: (2, ts(100), 0), 9: (None, None, 3)}


def test_roster_changes_on_generated_lists(spark):
    import random

    rng = random.Random(21)
    pool = [f"7656119{i:010d}" for i in range(30)]
    run_ids = [40, 10, 30, 20, 50, 60]
    times = {rid: ts(rng.randint(0, 10_000)) for rid in run_ids}
    lists = {rid: set(rng.sample(pool, rng.randint(0, 12))) for rid in run_ids}
    lists[60] = set()
    accounts = []
    for rid, ids in lists.items():
        for pos, sid in enumerate(sorted(ids)):
            accounts.append((rid, pos * 2, sid, ts(1)))
            if rng.random() < 0.2:
                accounts.append((rid, pos * 2, sid, ts(1)))
    manifests = [(rid, times[rid], ts(20_000)) for rid in run_ids] + [(10, times[10], ts(20_000))]
    folder = write_tables(spark, accounts=accounts, manifests=manifests)

    order = sorted(run_ids, key=lambda r: (times[r], r))
    want = set()
    for i, rid in enumerate(order):
        prev = order[i - 1] if i else None
        before = lists[prev] if prev is not None else set()
        want |= {(rid, prev, sid, "joined") for sid in lists[rid] - before}
        want |= {(rid, prev, sid, "left") for sid in before - lists[rid]}
    got = {tuple(r) for r in landed.roster_changes(spark, folder).collect()}
    assert got == want


def test_stale_profiles_on_generated_history(spark):
    import random

    rng = random.Random(23)
    run_ids = list(range(1, 13))
    times = {rid: ts(rng.randint(0, 5000)) for rid in run_ids}
    sessions = [(rid, times[rid], "d", "s", 1, 1, 0, "success", ts(0), ts(0)) for rid in run_ids]
    profiles = [(i, f"7656119{i:010d}", f"n{i}", "DE", "", 1, "u", ts(0), ts(0), None, None) for i in range(1, 41)]
    seen = {i: set(rng.sample(run_ids, rng.randint(0, 5))) for i in range(1, 41)}
    snaps = [(rid, i, 1, 0, money(0), money(0), money(0), ts(0), "success", None) for i, rids in seen.items() for rid in rids]
    folder = write_tables(spark, parse_sessions=sessions, profiles=profiles, profile_snapshots=snaps)

    order = sorted(run_ids, key=lambda r: (times[r], r))
    want = {}
    for i, rids in seen.items():
        if rids:
            last = max(rids, key=order.index)
            want[i] = (last, times[last], len(order) - 1 - order.index(last))
        else:
            want[i] = (None, None, len(order))
    got = {r["profile_id"]: (r["last_session_id"], r["last_parse_time"], r["runs_missed"])
           for r in history.stale_profiles(spark, folder).collect()}
    assert got == want
