"""Profile upserts on generated stored rows and attempts against a plain-Python reading.

Account ids and attributes are made up for the test. Runs are replayed and land late, so
an attempt can be older than the writer recorded on the stored row.
"""

from __future__ import annotations

import random

from accountlens.operators import maintain as M
from accountlens.schemas import PROFILES
from helpers import ts

SUCCESS = (
    "session_id bigint, input_pos bigint, steam_id string, nickname string, country string, "
    "avatar_url string, steam_level int, profile_url string, parsed_at timestamp"
)


def test_generated_upserts_keep_the_latest_writer(spark):
    rng = random.Random(13)
    ids = [f"7656119{i:010d}" for i in range(120)]
    stored = {}
    for n, sid in enumerate(rng.sample(ids, 70)):
        writer = (rng.randint(1, 20), rng.randint(0, 30)) if rng.random() < 0.9 else (None, None)
        stored[sid] = (n * 3 + 5, sid, f"old{n}", "DE", "", 7, "u", ts(rng.randint(0, 100)), ts(200), *writer)
    attempts = []
    for _ in range(600):
        sid = rng.choice(ids)
        attempts.append((
            rng.randint(1, 25), rng.randint(0, 30), sid, rng.choice([None, f"n{rng.randint(0, 9)}"]),
            rng.choice(["US", None, ""]), "a", rng.choice([None, rng.randint(0, 99)]), "p",
            ts(rng.randint(0, 300)),
        ))
    got = M.upsert_profiles(
        spark.createDataFrame(list(stored.values()), PROFILES), spark.createDataFrame(attempts, SUCCESS)
    ).collect()

    want = {}
    for sid in ids:
        mine = [a for a in attempts if a[2] == sid]
        old = stored.get(sid)
        if not mine and old is None:
            continue
        if not mine:
            want[sid] = old
            continue
        w = max(mine, key=lambda a: (a[0], a[1]))
        first = min(a[8] for a in mine)
        old_writer = (old[9] if old[9] is not None else -(2**63), old[10] if old[10] is not None else -(2**63)) if old else None
        if old is None or (w[0], w[1]) > old_writer:
            row = (w[3], w[4], w[5], w[6], w[7], w[8], w[0], w[1])
        else:
            row = (old[2], old[3], old[4], old[5], old[6], old[8], old[9], old[10])
        want[sid] = (old[0] if old else None, sid, *row[:5], min(first, old[7]) if old else first, *row[5:])

    by_sid = {r["steam_id"]: r for r in got}
    assert set(by_sid) == set(want)
    top = max(r[0] for r in stored.values())
    fresh = sorted(sid for sid in want if sid not in stored)
    for n, sid in enumerate(fresh, start=1):
        assert by_sid[sid]["id"] == top + n
    for sid, row in want.items():
        r = by_sid[sid]
        actual = (r["nickname"], r["country"], r["avatar_url"], r["steam_level"], r["profile_url"],
                  r["first_seen"], r["last_updated"], r["last_session_id"], r["last_input_pos"])
        assert actual == (*row[2:7], row[7], row[8], row[9], row[10]), sid
        if sid in stored:
            assert r["id"] == stored[sid][0]


SNAPSHOT_SUCCESS = (
    "session_id bigint, input_pos bigint, steam_id string, steam_level int, games_count int, "
    "library_value decimal(10,2), inventory_value decimal(10,2), parsed_at timestamp"
)


def test_generated_snapshot_upserts_replace_only_their_keys(spark):
    from decimal import Decimal

    from accountlens.schemas import PROFILE_SNAPSHOTS

    rng = random.Random(17)
    accounts = [f"7656119{i:010d}" for i in range(40)]
    profiles = [(i + 1, sid, "n", "DE", "", 1, "u", ts(0), ts(0), None, None) for i, sid in enumerate(accounts)]
    pid = {sid: i + 1 for i, sid in enumerate(accounts)}
    stored = {}
    for run in range(1, 11):
        for sid in rng.sample(accounts, 15):
            stored[(run, pid[sid])] = (
                run, pid[sid], 5, 2, Decimal("20.00"), rng.choice([None, Decimal("5.00")]), Decimal("0.00"),
                ts(run), "success", None,
            )
    stored[(3, 999)] = (3, 999, 1, 1, Decimal("1.00"), Decimal("1.00"), Decimal("0.00"), ts(3), "success", None)
    attempts = []
    for _ in range(150):
        run = rng.choice([2, 5, 11, 12])
        sid = rng.choice(accounts)
        attempts.append((run, rng.randint(0, 50), sid, rng.randint(0, 90), rng.randint(0, 9),
                         Decimal(rng.randint(0, 9) * 10), rng.choice([None, Decimal("5.00")]), ts(run * 2)))
    untouched, touched = M.snapshot_upsert_parts(
        spark.createDataFrame(list(stored.values()), PROFILE_SNAPSHOTS),
        spark.createDataFrame(profiles, PROFILES),
        spark.createDataFrame(attempts, SNAPSHOT_SUCCESS),
    )

    want = dict(stored)
    for key in {(a[0], a[2]) for a in attempts}:
        w = max((a for a in attempts if (a[0], a[2]) == key), key=lambda a: a[1])
        want[(w[0], pid[w[2]])] = (w[0], pid[w[2]], w[3], w[4], w[5], w[6], None, w[7], "success", None)

    def total(lib, inv):
        return None if lib is None or inv is None else lib + inv

    expected = {
        k: (*v[:6], total(v[4], v[5]), v[7], v[8], v[9]) for k, v in want.items()
    }
    cols = ["session_id", "profile_id", "steam_level", "games_count", "library_value", "inventory_value",
            "total_value", "parsed_at", "status", "error_message"]
    got_untouched = [tuple(r[c] for c in cols) for r in untouched.collect()]
    got_touched = [tuple(r[c] for c in cols) for r in touched.collect()]
    got = {(r[0], r[1]): r for r in got_untouched + got_touched}
    assert len(got) == len(got_untouched) + len(got_touched)
    assert got == expected
    touched_runs = {a[0] for a in attempts}
    assert all(r[0] not in touched_runs for r in got_untouched)
    assert all(r[0] in touched_runs for r in got_touched)
