"""Repairing a stored history that breaks every declared rule."""

from __future__ import annotations

import random
import tempfile

import pytest
from helpers import money, ts, write_tables
from pyspark.sql import functions as F

from accountlens.plans import maintenance
from accountlens.schemas import TABLES


def _profile(i: int, steam_id: str | None, country: str = "DE") -> tuple:
    return (i, steam_id, f"n{i}", country, "", 1, "", ts(), ts(), 1, 0)


def _snapshot(run: int | None, profile: int | None) -> tuple:
    return (run, profile, 1, 1, money(2), money(3), money(99), ts(), "success", None)


def test_repair_keeps_the_rules_and_every_row_is_accounted_for(spark):
    tables = write_tables(
        spark,
        # Made-up broken rows: a wrong status, an over-long country, a missing and a repeated account id,
        # a game without a name, snapshots of refused or unknown parents, and one snapshot twice.
        parse_sessions=[(i, ts(i), "", "", 0, 0, 0, status, ts(), ts()) for i, status in ((1, "success"), (2, "lost"))],
        profiles=[_profile(1, "a", "far too long"), _profile(2, "a"), _profile(3, "a"), _profile(4, None), _profile(5, "b")],
        games=[(1, 10, None, ts()), (2, 10, "x", ts()), (3, 10, "y", ts()), (4, 11, "z", ts())],
        profile_snapshots=[_snapshot(1, 2), _snapshot(1, 5), _snapshot(1, 5), _snapshot(2, 5), _snapshot(1, 3), _snapshot(9, 2)],
    )
    out = tempfile.mkdtemp(prefix="accountlens-repair-") + "/fixed"
    found = {r.table_name: tuple(r)[1:] for r in maintenance.repair_history(spark, tables, out).collect()}
    assert found == {"parse_sessions": (2, 1, 1), "profiles": (5, 2, 3), "games": (4, 2, 2), "profile_snapshots": (6, 2, 4)}
    assert maintenance.check_constraints(spark, out).count() == 0
    assert all(r.rows_refused == 0 for r in maintenance.repair_history(spark, out).collect())

    kept = spark.read.parquet(f"{out}/profile_snapshots.parquet")
    assert {(r.session_id, r.profile_id, r.total_value) for r in kept.collect()} == {(1, 2, money(5)), (1, 5, money(5))}
    refused = {(r.id, r.rule) for r in spark.read.parquet(f"{out}/quarantine/profiles.parquet").collect()}
    assert refused == {(1, "length"), (3, "unique"), (4, "not_null")}


def test_repair_of_empty_tables(spark):
    rows = maintenance.repair_history(spark, write_tables(spark)).collect()
    assert len(rows) == 4 and all(tuple(r)[1:] == (0, 0, 0) for r in rows)


@pytest.mark.parametrize("seed", range(4))
def test_profiles_are_taken_one_by_one(spark, seed):
    rng = random.Random(seed)
    # Made-up profiles that often repeat an id, an account id or both.
    rows = [(rng.randrange(12), f"a{rng.randrange(12)}", f"n{i}", rng.choice(["DE", "DE", "far too long"]), "", 1, "", ts(), ts(), 1, 0) for i in range(36)]
    hashed = spark.createDataFrame(rows, TABLES["profiles"]).withColumn("place", F.xxhash64("*")).collect()
    ids, accounts, kept = set(), set(), set()
    for r in sorted(hashed, key=lambda r: (r.id, r.place)):
        if r.country == "DE" and r.id not in ids and r.steam_id not in accounts:
            ids.add(r.id)
            accounts.add(r.steam_id)
            kept.add(r.nickname)
    out = tempfile.mkdtemp(prefix="accountlens-repair-") + "/fixed"
    maintenance.repair_history(spark, write_tables(spark, profiles=rows), out)
    assert {r.nickname for r in spark.read.parquet(f"{out}/profiles.parquet").collect()} == kept
