"""Player summaries of many generated replies against a plain-Python reading of the rules.

Account ids, names and reply bodies are made up for the test.
"""

from __future__ import annotations

import json
import random

from accountlens.plans import landed
from helpers import ts, write_tables

PREFIX = "https://steamcommunity.com/profiles/"
FIELDS = {"personaname": "Неизвестно", "loccountrycode": "Неизвестно", "avatarfull": "", "profileurl": None}
TEXTS = ["Alpha", "", "  padded  ", "名字", "😀 emoji", "DE", "x" * 300]
ABSENT = object()


def player(rng):
    p = {}
    for key in FIELDS:
        value = rng.choice([ABSENT, None, *TEXTS])
        if value is not ABSENT:
            p[key] = value
    return p


def body_of(rng):
    r = rng.random()
    if r < 0.05:
        return None
    if r < 0.1:
        return '{"response": {"players": [{"personaname": "cut'
    if r < 0.15:
        return json.dumps({"response": {"players": []}})
    if r < 0.2:
        return json.dumps({"response": rng.choice([None, {}, []])})
    first = rng.choice([None, {}, 5, "text"] + [player(rng)] * 6)
    return json.dumps({"response": {"players": [first, player(rng)]}})


def expected(sid, status, body):
    url = PREFIX + sid
    placeholder = ("placeholder", "User_" + sid[-8:], "Unknown", "", url)
    if body is None or status != 200:
        return placeholder
    try:
        v = json.loads(body)
    except ValueError:
        return placeholder
    response = v.get("response") if isinstance(v, dict) else None
    players = response.get("players") if isinstance(response, dict) else None
    if not isinstance(players, list) or not players:
        return placeholder
    first = players[0]
    if first is None or first == {}:
        return ("no_player", None, None, None, None)
    p = first if isinstance(first, dict) else {}

    def field(key):
        default = FIELDS[key] if FIELDS[key] is not None else url
        return p.get(key, default) if key in p else default

    return ("player", field("personaname"), field("loccountrycode"), field("avatarfull"), field("profileurl"))


def test_generated_summaries_decode_as_the_rules_say(spark):
    rng = random.Random(5)
    accounts, responses, want = [], [], {}
    for i in range(400):
        sid = f"7656119{i:010d}" if i % 50 else str(i)
        status = rng.choice([200, 200, 200, 200, 429, 500])
        body = body_of(rng)
        accounts.append((1, i, sid, ts(i)))
        if body is not None:
            responses.append((1, "summary", sid, status, body, ts(i)))
        want[sid] = expected(sid, status, body)
    folder = write_tables(spark, accounts=accounts, responses=responses, manifests=[(1, ts(0), ts(500))])
    got = {
        r["steam_id"]: (r["outcome"], r["nickname"], r["country"], r["avatar_url"], r["profile_url"])
        for r in landed.player_summary(spark, folder).collect()
    }
    assert got.keys() == want.keys()
    bad = {sid: (got[sid], want[sid]) for sid in want if got[sid] != want[sid]}
    assert not bad, list(bad.items())[:5]
