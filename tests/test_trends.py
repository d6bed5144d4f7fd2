"""Series, cohorts and saved summaries of accounts against plain-Python versions and direct counts."""

from __future__ import annotations

import math
import os
import random
import tempfile
from fractions import Fraction
from itertools import combinations

import pytest
from helpers import money, ts, write_tables
from pyspark.sql import functions as F

from accountlens.operators.account_series import kept_points, segment_starts
from accountlens.plans import history, landed, trends, upkeep
from accountlens.schemas import TABLES
from accountlens.sources.tables import read_table
from comparison import data_dir


def _cheapest_division(values: list[int], least: int) -> list[int]:
    """By trying all divisions, with exact deviations."""
    n = len(values)

    def deviation(part: list[int]) -> Fraction:
        return sum(x * x for x in part) - Fraction(sum(part) ** 2, len(part))

    spread = deviation(values)
    found = []
    for k in range(n):
        for cuts in combinations(range(1, n), k):
            bounds = [0, *cuts, n]
            if k and min(b - a for a, b in zip(bounds, bounds[1:])) < least:
                continue
            exact = sum(deviation(values[a:b]) for a, b in zip(bounds, bounds[1:]))
            found.append((float(exact) + 2 * math.log(n) * float(spread) / n * (k + 1), k, bounds[:-1]))
    low = min(cost for cost, *_ in found)
    return min((k, starts) for cost, k, starts in found if cost <= low + 1e-9 * float(spread))[1]


def test_shifts_equal_the_cheapest_of_all_divisions():
    rng = random.Random(1)
    for _ in range(250):
        n, least = rng.randrange(1, 11), rng.choice([1, 2, 3])
        values, height = [], 0
        for _ in range(n):
            height = rng.choice([height, height, height, rng.randrange(5) * 10])
            values.append(height + rng.choice([0, 0, 1]))
        expected = _cheapest_division(values, least)
        assert segment_starts([float(x) for x in values], least) == expected, (values, least)
        assert segment_starts([x * 0.01 for x in values], least) == expected


def test_a_constant_series_is_one_segment():
    assert segment_starts([0.1] * 50, 3) == segment_starts([1e9 + 0.01] * 50, 3) == [0]


def _thumbnail(points: list[tuple[int, int]], n: int) -> list[int]:
    """The rule as written: groups by number, triangles by their corners."""
    m = len(points)
    if m <= n:
        return list(range(m))
    group = lambda g: range(g * (m - 2) // (n - 2) + 1, (g + 1) * (m - 2) // (n - 2) + 1) if g < n - 2 else [m - 1]
    kept = [0]
    for g in range(n - 2):
        nxt = [points[i] for i in group(g + 1)]
        cx, cy = (Fraction(sum(p[k] for p in nxt), len(nxt)) for k in (0, 1))
        ax, ay = points[kept[-1]]
        areas = {i: abs((ax - cx) * (points[i][1] - ay) - (ax - points[i][0]) * (cy - ay)) for i in group(g)}
        kept.append(min(i for i in areas if areas[i] == max(areas.values())))
    return [*kept, m - 1]


@pytest.mark.parametrize("seed", range(4))
def test_thumbnails_equal_plain_python(seed):
    rng = random.Random(seed)
    for _ in range(100):
        m, n = rng.randrange(1, 60), rng.randrange(3, 25)
        points = sorted((rng.randrange(10**15), rng.choice([0, 5, rng.randrange(10**9)])) for _ in range(m))
        assert kept_points([t for t, _ in points], [v for _, v in points], n) == _thumbnail(points, n)


def test_thumbnails_keep_ends_and_length(spark, sf001):
    whole = {r.profile_id: r for r in history.profile_history(spark, sf001).where("total_value is not null").groupBy("profile_id").agg(
        F.count("*").alias("n"), F.min_by("session_id", F.struct("parse_time", "session_id")).alias("a"), F.max_by("session_id", F.struct("parse_time", "session_id")).alias("z")
    ).collect()}
    rows = trends.history_thumbnails(spark, sf001, 5).orderBy("profile_id", "point").collect()
    for account, found in {a: [r for r in rows if r.profile_id == a] for a in whole}.items():
        assert [r.point for r in found] == list(range(1, min(5, whole[account].n) + 1))
        assert (found[0].session_id, found[-1].session_id) == (whole[account].a, whole[account].z)


def test_shifts_cover_each_series(spark, sf001):
    filled = trends.fill_outages(spark, sf001)
    sizes = filled.groupBy("profile_id").agg(F.count("steam_level").alias("level"), F.count("games_count").alias("games"), F.count("total_value").alias("value"))
    expected = {(r.profile_id, m): r[m] for r in sizes.collect() for m in ("level", "games", "value") if r[m]}
    shifts = trends.account_shifts(spark, sf001)
    assert {(r.profile_id, r.measure): r.n for r in shifts.groupBy("profile_id", "measure").agg(F.sum("runs").alias("n")).collect()} == expected
    means = shifts.groupBy("measure").agg((F.sum(F.col("mean") * F.col("runs"))).alias("s"))
    assert {r.measure: round(r.s) for r in means.collect()}["games"] == filled.agg(F.sum("games_count")).first()[0]


def test_filling_again_changes_nothing(spark, odd):
    out = tempfile.mkdtemp(prefix="accountlens-filled-")
    filled = trends.fill_outages(spark, odd, f"{out}/a")
    assert filled.where("filled_from is not null").count() > 0
    again = write_tables(spark)
    read_table(spark, odd, "parse_sessions").write.mode("append").parquet(f"{again}/parse_sessions.parquet")
    stored = filled.withColumns({"parsed_at": F.lit(ts()), "status": F.lit("success"), "error_message": F.lit(None).cast("string")})
    stored.select(*(F.col(f.name).cast(f.dataType) for f in TABLES["profile_snapshots"])).write.mode("append").parquet(f"{again}/profile_snapshots.parquet")
    values = ["session_id", "profile_id", *trends.S.VALUES]
    assert trends.fill_outages(spark, again).select(values).exceptAll(filled.select(values)).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_shared_accounts_are_close_to_exact(spark, scale):
    tables = data_dir(scale)
    months = read_table(spark, tables, "parse_sessions").select(F.trunc("parse_time", "month").alias("month"), F.col("id").alias("session_id"))
    held = {}
    for r in months.join(read_table(spark, tables, "profile_snapshots"), "session_id", "left").select("month", "profile_id").distinct().collect():
        held.setdefault(r.month, set()).update([r.profile_id] if r.profile_id is not None else [])
    rows = trends.shared_accounts(spark, tables).collect()
    assert len(rows) == len(held) * (len(held) - 1) // 2
    for r in rows:
        a, b = held[r.first_month], held[r.second_month]
        near = max(1, 0.05 * len(a | b))
        exact = [len(a), len(b), len(a & b), len(a | b), len(a - b)]
        assert r.first_month < r.second_month and all(abs(x - y) <= near for x, y in zip(list(r)[2:], exact, strict=True))


def test_saved_summaries_follow_every_kind_of_change(spark, sf001):
    def folder(**frames) -> str:
        out = tempfile.mkdtemp(prefix="accountlens-summaries-")
        for name in ("parse_sessions", "profiles", "profile_snapshots"):
            frames.get(name, read_table(spark, sf001, name)).write.parquet(f"{out}/{name}.parquet")
        return out

    store = tempfile.mkdtemp(prefix="accountlens-store-") + "/log"
    first = upkeep.save_summaries(spark, sf001, store)
    assert {r.change for r in first.collect()} == {"added"}
    assert upkeep.save_summaries(spark, sf001, store).count() == 0

    snapshots, sessions = (read_table(spark, sf001, x) for x in ("profile_snapshots", "parse_sessions"))
    gone, changed = [r.id for r in sessions.orderBy("id").limit(12).collect()][3:11:4]
    after = folder(
        parse_sessions=sessions.where(F.col("id") != gone),
        profile_snapshots=snapshots.withColumn("games_count", F.when(F.col("session_id") == changed, F.col("games_count") + 1).otherwise(F.col("games_count"))),
    )
    files = set(os.listdir(store))
    assert {(r.session_id, r.change) for r in upkeep.save_summaries(spark, after, store).collect()} == {(gone, "removed"), (changed, "changed")}
    assert files < set(os.listdir(store))
    saved = upkeep.S.saved_summaries(spark.read.parquet(store))
    current = history.session_summary(spark, after)
    assert saved.exceptAll(current).count() == current.exceptAll(saved).count() == 0


def test_clustered_history_skips_files_for_both_lookups(spark):
    # Made-up snapshots spread evenly over runs and accounts.
    rows = [(run, account, 1, run, money(account), money(1), None, ts(run), "success", None) for run in range(60) for account in range(200)]
    tables = write_tables(spark, profile_snapshots=rows)
    out = tempfile.mkdtemp(prefix="accountlens-clustered-") + "/t"
    found = {r.lookup: r for r in upkeep.cluster_history(spark, tables, 16, out).collect()}
    assert {k: (r.keys, r.rows, r.files) for k, r in found.items()} == {"session_id": (60, 12000, 16), "profile_id": (200, 12000, 16)}
    assert all(r.mean_share <= 0.5 for r in found.values())
    stored = read_table(spark, out, "profile_snapshots")
    assert stored.exceptAll(read_table(spark, tables, "profile_snapshots")).count() == 0
    sizes = [r["count"] for r in stored.groupBy("_metadata.file_path").count().collect()]
    assert max(sizes) < 2 * min(sizes)


def test_trends_of_empty_tables(spark):
    empty = write_tables(spark)
    for job in (trends.fill_outages, trends.account_shifts, trends.history_thumbnails, trends.account_retention, trends.shared_accounts, trends.countries_at_run, upkeep.refresh_summaries):
        assert job(spark, empty).collect() == []
    assert [(r.keys, r.rows) for r in upkeep.cluster_history(spark, empty).collect()] == [(0, 0), (0, 0)]


@pytest.mark.parametrize("job", [trends.countries_at_run, landed.profile_versions])
def test_replies_are_decoded_once(spark, sf001, job):
    # What is left to do reads decoded values, and no raw replies.
    files = job(spark, sf001).inputFiles()
    assert files and not any("responses.parquet" in f for f in files)
