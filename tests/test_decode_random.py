"""Decoding of many generated replies against a plain-Python reading of the rules.

Account ids and reply bodies are made up for the test. Each value slot is absent, JSON
null, a number, a string, a list or an object, and some bodies are not JSON at all.
"""

from __future__ import annotations

import json
import random
from decimal import Decimal

from accountlens.plans import landed
from helpers import ts, write_tables

ABSENT = object()
BROKEN = "{\"response\": {"


def pick(rng):
    return rng.choice([ABSENT, None, rng.randint(0, 5000), "x", [1, 2], {"a": 1}])


def put(obj, key, value):
    if value is not ABSENT:
        obj[key] = value
    return obj


def shape(rng, inner):
    """A body around ``inner``: mostly {"response": inner}, sometimes odd."""
    r = rng.random()
    if r < 0.08:
        return None
    if r < 0.14:
        return BROKEN
    if r < 0.2:
        return json.dumps(rng.choice([None, [], "text", 5, {"other": 1}]))
    if r < 0.26:
        return json.dumps({"response": rng.choice([None, [], "text", 7])})
    return json.dumps({"response": inner})


def parsed(body):
    if body is None:
        return ABSENT
    try:
        return json.loads(body)
    except ValueError:
        return ABSENT


def as_int(v):
    return v if isinstance(v, int) and not isinstance(v, bool) else None


def level_of(body):
    v = parsed(body)
    if not isinstance(v, dict) or not isinstance(v.get("response"), dict) or "player_level" not in v["response"]:
        return 10
    return as_int(v["response"]["player_level"])


def games_of(body):
    v = parsed(body)
    if not isinstance(v, dict) or "response" not in v:
        return 0
    response = v["response"]
    if not isinstance(response, dict):
        return None
    if "game_count" not in response:
        return 0
    return as_int(response["game_count"])


def inventory_of(status, body):
    v = parsed(body)
    if status != 200 or not isinstance(v, dict) or not isinstance(v.get("assets"), list):
        return Decimal("0.00")
    return Decimal("5.00") * len(v["assets"])


def test_generated_replies_decode_as_the_rules_say(spark):
    rng = random.Random(11)
    accounts, responses, want = [], [], {}
    for i in range(400):
        sid = f"7656119{i:010d}"
        accounts.append((1, i, sid, ts(i)))
        level = shape(rng, put({}, "player_level", pick(rng)))
        games = shape(rng, put({"games": [{"appid": 1}]}, "game_count", pick(rng)))
        inv_list = rng.choice([ABSENT, None, [], [{"appid": 730}] * rng.randint(1, 70), "x"])
        inventory = json.dumps(put({"total_inventory_count": 0}, "assets", inv_list)) if rng.random() < 0.8 else "null"
        status = rng.choice([200, 200, 200, 403, 500])
        for endpoint, body, code in (("level", level, 200), ("games", games, 200), ("inventory", inventory, status)):
            if body is not None:
                responses.append((1, endpoint, sid, code, body, ts(i)))
        want[sid] = (
            level_of(level),
            games_of(games),
            inventory_of(status, inventory),
        )
    folder = write_tables(spark, accounts=accounts, responses=responses, manifests=[(1, ts(0), ts(500))])
    levels = {r["steam_id"]: r["steam_level"] for r in landed.player_level(spark, folder).collect()}
    counts = {r["steam_id"]: r["games_count"] for r in landed.games_count(spark, folder).collect()}
    values = {r["steam_id"]: r["inventory_value"] for r in landed.inventory_value(spark, folder).collect()}
    got = {sid: (levels[sid], counts[sid], values[sid]) for sid in want}
    bad = {sid: (got[sid], want[sid]) for sid in want if got[sid] != want[sid]}
    assert not bad, list(bad.items())[:5]
