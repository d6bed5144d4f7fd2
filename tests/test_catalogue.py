"""The game catalogue and account ownership against a plain-Python reading of the replies.

The Python side takes the successful attempts and kept replies from their own jobs
(each checked against SQL elsewhere) and applies the catalogue and ownership rules
with json.loads, one reply at a time.
"""

from __future__ import annotations

import datetime as dt
import json
import random
import math
from itertools import combinations

import pytest

from accountlens.operators import catalogue as C
from accountlens.plans import catalogue, landed
from comparison import data_dir


def _number(x) -> bool:
    return isinstance(x, (int, float)) and not isinstance(x, bool)


def _listings(spark, tables):
    """(session_id, steam_id, fetched_at, first_parsed_at, [elements]) per used games reply."""
    manifested = {r[0] for r in spark.read.parquet(f"{tables}/manifests.parquet").select("session_id").collect()}
    first = {}
    for r in landed.parse_accounts(spark, tables).filter("success").collect():
        if r["session_id"] in manifested:
            key = (r["session_id"], r["steam_id"])
            first[key] = min(first.get(key, r["parsed_at"]), r["parsed_at"])
    replies = {
        (r["session_id"], r["request_key"]): r
        for r in landed.scan_responses(spark, tables).filter("endpoint = 'games'").collect()
    }
    out = []
    for key, parsed_at in first.items():
        reply = replies.get(key)
        if reply is None or reply["body"] is None:
            continue
        try:
            v = json.loads(reply["body"])
        except ValueError:
            continue
        if not isinstance(v, dict) or not isinstance(v.get("response"), dict):
            continue
        games = v["response"].get("games")
        elements = []
        for pos, g in enumerate(games if isinstance(games, list) else []):
            if isinstance(g, dict) and _number(g.get("appid")):
                elements.append((pos, int(g["appid"]), g))
        out.append((key[0], key[1], reply["fetched_at"], parsed_at, elements))
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_catalogue_adds_latest_names(spark, scale):
    tables = data_dir(scale)
    stored = {r["app_id"]: tuple(r) for r in spark.read.parquet(f"{tables}/games.parquet").collect()}
    best = {}
    for _, _, fetched_at, _, elements in _listings(spark, tables):
        for _, app, g in elements:
            name = g.get("name")
            if isinstance(name, str):
                cand = (-fetched_at.timestamp(), name, fetched_at)
                best[app] = min(best.get(app, cand), cand)
    got = {r["app_id"]: tuple(r) for r in catalogue.upsert_game_catalog(spark, tables).collect()}
    assert set(got) == set(stored) | set(best)
    for app, row in stored.items():
        assert got[app] == row
    new = [app for app in got if app not in stored]
    assert new
    for app in new:
        assert got[app][2:] == (best[app][1], best[app][2])
    ids = [row[0] for row in got.values()]
    assert len(ids) == len(set(ids))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_ownership_from_the_latest_listing(spark, scale):
    tables = data_dir(scale)
    win = {}
    seen = {}
    for session, steam_id, _, parsed_at, elements in _listings(spark, tables):
        firsts = {}
        for pos, app, g in elements:
            firsts.setdefault(app, g)
        for app, g in firsts.items():
            key = (steam_id, app)
            seen[key] = min(seen.get(key, parsed_at), parsed_at)
            if key not in win or session > win[key][0]:
                win[key] = (session, g)

    def as_int(x):
        return int(x) if _number(x) else 0

    expected = {}
    for key, (_, g) in win.items():
        last = g.get("rtime_last_played")
        when = dt.datetime.fromtimestamp(last, dt.timezone.utc).replace(tzinfo=None) if _number(last) and last else None
        expected[key] = (as_int(g.get("playtime_forever")), as_int(g.get("playtime_2weeks")), seen[key], when)
    got = {
        (r["steam_id"], r["app_id"]): (r["playtime_forever"], r["playtime_2weeks"], r["first_seen"], r["last_played"])
        for r in catalogue.upsert_profile_games(spark, tables).collect()
    }
    assert got == expected


def test_ownership_table_is_keyed_by_profile_and_game(spark, tmp_path):
    tables = data_dir("sf0.01")
    out = str(tmp_path / "own")
    by_account = {
        (r["steam_id"], r["app_id"]): tuple(r)[2:] for r in catalogue.upsert_profile_games(spark, tables, out).collect()
    }
    profiles = {r["id"]: r["steam_id"] for r in spark.read.parquet(f"{out}/profiles.parquet").collect()}
    games = {r["id"]: r["app_id"] for r in spark.read.parquet(f"{out}/games.parquet").collect()}
    rows = spark.read.parquet(f"{out}/profile_games.parquet").collect()
    keys = [(r["profile_id"], r["game_id"]) for r in rows]
    assert rows and len(keys) == len(set(keys))
    catalogued = set(games.values())
    assert {(profiles[r["profile_id"]], games[r["game_id"]]): tuple(r)[2:] for r in rows} == {
        k: v for k, v in by_account.items() if k[1] in catalogued
    }


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_playtime_leaders(spark, scale):
    tables = data_dir(scale)
    owned = {(r["steam_id"], r["app_id"]): r for r in catalogue.upsert_profile_games(spark, tables).collect()}
    names = {r["app_id"]: r["name"] for r in catalogue.upsert_game_catalog(spark, tables).collect()}
    per_app = {}
    for (_, app), r in owned.items():
        n, total, recent = per_app.get(app, (0, 0, 0))
        per_app[app] = (n + 1, total + r["playtime_forever"], recent + r["playtime_2weeks"])
    ranked = sorted(per_app.items(), key=lambda kv: (-kv[1][1], kv[0]))[:10]
    expected = [(i + 1, app, names.get(app), *v) for i, (app, v) in enumerate(ranked)]
    got = sorted(tuple(r) for r in catalogue.playtime_leaders(spark, tables, k=10).collect())
    assert got == expected


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_playtime_trend_sums_each_reply(spark, scale):
    tables = data_dir(scale)
    want = {}
    for session, account, _, _, elements in _listings(spark, tables):
        first = {}
        for _, app, g in elements:
            first.setdefault(app, g)
        want[session, account] = tuple(
            sum(int(g[c]) for g in first.values() if _number(g.get(c))) for c in ("playtime_forever", "playtime_2weeks")
        )
    times = {r["session_id"]: r["parse_time"] for r in spark.read.parquet(f"{tables}/manifests.parquet").collect()}
    rows = catalogue.playtime_trend(spark, tables).collect()
    got = {(r["session_id"], r["steam_id"]): (r["playtime_forever"], r["playtime_2weeks"]) for r in rows}
    assert len(got) == len(rows) and got == want
    assert all(r["parse_time"] == times[r["session_id"]] for r in rows)


@pytest.mark.parametrize("seed", range(3))
def test_games_owned_together_equal_all_subsets(spark, seed):
    rng = random.Random(seed)
    libraries = {f"a{i}": {g for g in range(7) if rng.random() < 0.9 - g / 9} for i in range(20)}
    owned = [(account, game) for account, games in libraries.items() for game in games]
    accounts = len({account for account, _ in owned})
    share = lambda games: sum(set(games) <= x for x in libraries.values()) / accounts
    expected = {}
    for size in range(2, 8):
        for games in combinations(range(7), size):
            if share(games) >= 0.2 and share(games) * accounts >= 3:
                expected[games] = (round(share(games) * accounts), share(games), share(games) / math.prod(share([g]) for g in games))
    rows = C.games_owned_together(spark.createDataFrame(owned, "steam_id string, app_id int"), 0.2).collect()
    assert {tuple(r.app_ids): tuple(r)[1:] for r in rows} == {k: pytest.approx(v) for k, v in expected.items()}
    assert len(rows) == len(expected) > 0


def test_no_games_are_owned_together_by_few_accounts(spark):
    few = spark.createDataFrame([("a", 1), ("a", 2), ("b", 1), ("b", 2)], "steam_id string, app_id int")
    assert C.games_owned_together(few, 0.2).collect() == C.games_owned_together(few.limit(0), 0.2).collect() == []
