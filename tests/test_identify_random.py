"""Identification of many generated inputs against a plain-Python reading of the rule.

The inputs are random strings made up for the test from link fragments, ids, names,
separators, spaces and non-ASCII characters.
"""

from __future__ import annotations

import random
import re

from accountlens.plans import landed
from helpers import ts, write_tables

LINK = re.compile(r"steamcommunity\.com/(?:profiles|id)/([A-Za-z0-9_]+)")

FRAGMENTS = [
    "https://", "http://", "steamcommunity.com/", "STEAMCOMMUNITY.com/", "steamcommunity.com",
    "profiles/", "id/", "profiles", "/", "-", "_", " ", "?tab=all", "games/", "steam: ",
    "7656119", "0", "42", "9" * 20, "name", "Bob", "é", "٣", "名字", "😀", "\t", ".",
]


def expected(text):
    if text is None or text == "":
        return "none", None
    m = LINK.search(text)
    if m is None:
        return "id", text
    token = m.group(1)
    if re.fullmatch(r"[0-9]+", token):
        return "id", token
    return "vanity", token


def test_random_inputs_are_identified_as_the_rule_says(spark):
    rng = random.Random(7)
    inputs = [None, ""]
    for _ in range(3000):
        inputs.append("".join(rng.choice(FRAGMENTS) for _ in range(rng.randint(1, 8))))
    rows = [(1, i, text, ts(0)) for i, text in enumerate(inputs)]
    folder = write_tables(spark, accounts=rows, manifests=[(1, ts(0), ts(1))])
    got = {r["input_pos"]: (r["kind"], r["account_key"]) for r in landed.extract_account_id(spark, folder).collect()}
    want = {i: expected(text) for i, text in enumerate(inputs)}
    assert got == want
