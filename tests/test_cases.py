"""Hand-worked cases of identification, decoding, valuation, rounding, text and upserts.

Account ids, names and reply bodies below are made up for the tests.
"""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from accountlens.functions.numbers import currency, one_decimal, whole_number
from accountlens.operators import maintain as M
from accountlens.plans import display, history, landed, maintenance
from helpers import money, ts, write_tables

A = "76561190000000001"
B = "76561190000000002"
C = "76561190000000003"
D = "76561190000000004"
E = "76561190000000005"
LONG = "7" * 60


def player(**fields):
    return json.dumps({"response": {"players": [fields]}})


def games(count, n):
    return json.dumps({"response": {"game_count": count, "games": [{"appid": i, "name": f"g{i}"} for i in range(n)]}})


def inventory(n):
    return json.dumps({"assets": [{"appid": 730, "amount": "3"} for _ in range(n)], "total_inventory_count": n})


ACCOUNT_ROWS = [
    (1, 0, A, ts(1)),
    (1, 1, f"https://steamcommunity.com/profiles/{A}/games/?tab=all", ts(2)),
    (1, 2, B, ts(3)),
    (1, 3, C, ts(4)),
    (1, 4, D, ts(5)),
    (1, 5, E, ts(6)),
    (1, 6, LONG, ts(7)),
    (1, 7, "https://steamcommunity.com/id/good-name", ts(8)),
    (1, 8, "https://steamcommunity.com/id/nomatch/", ts(9)),
    (1, 9, None, ts(10)),
    (1, 10, "", ts(11)),
    (1, 11, "https://STEAMCOMMUNITY.com/id/good", ts(12)),
    (1, 12, " " + A, ts(13)),
    (1, 12, " " + A, ts(13)),
]

RESPONSE_ROWS = [
    (1, "summary", A, 200, player(personaname="Alpha", loccountrycode="DE", avatarfull="a.jpg", profileurl="u/a"), ts(1)),
    (1, "level", A, 200, json.dumps({"response": {"player_level": 0}}), ts(1)),
    (1, "games", A, 200, games(5, 3), ts(1)),
    (1, "inventory", A, 200, inventory(60), ts(1)),
    (1, "summary", B, 200, json.dumps({"response": {"players": [{}]}}), ts(2)),
    (1, "summary", C, 500, "<html><body>Server Error</body></html>", ts(3)),
    (1, "level", C, 200, json.dumps({"response": {}}), ts(3)),
    (1, "games", C, 200, json.dumps({"response": None}), ts(3)),
    (1, "summary", D, 200, player(personaname=None, avatarfull="d.jpg"), ts(4)),
    (1, "level", D, 200, json.dumps({"response": {"player_level": None}}), ts(4)),
    (1, "inventory", D, 403, "null", ts(4)),
    (1, "summary", E, 429, "<html>429 Too Many Requests</html>", ts(5)),
    (1, "summary", E, 200, player(personaname="Echo", loccountrycode="", avatarfull="", profileurl="u/e"), ts(6)),
    (1, "level", E, 200, json.dumps({"response": {"player_level": 33}}), ts(5)),
    (1, "level", E, 502, "<html>Bad Gateway</html>", ts(6)),
    (1, "games", E, 200, '{"response":{"game_count":2,"games":[{"appid":1}', ts(5)),
    (1, "vanity", "good", 200, json.dumps({"response": {"steamid": A, "success": 1}}), ts(1)),
    (1, "vanity", "nomatch", 200, json.dumps({"response": {"success": 42, "message": "No match"}}), ts(1)),
]


@pytest.fixture(scope="module")
def landed_dir(spark):
    return write_tables(spark, accounts=ACCOUNT_ROWS, responses=RESPONSE_ROWS, manifests=[(1, ts(0), ts(30))])


def by_pos(df):
    return {r["input_pos"]: r for r in df.collect()}


def test_identification(spark, landed_dir):
    rows = by_pos(landed.extract_account_id(spark, landed_dir))
    assert (rows[1]["kind"], rows[1]["account_key"]) == ("id", A)
    assert (rows[7]["kind"], rows[7]["account_key"]) == ("vanity", "good")
    assert (rows[9]["kind"], rows[9]["account_key"]) == ("none", None)
    assert (rows[10]["kind"], rows[10]["account_key"]) == ("none", None)
    assert (rows[11]["kind"], rows[11]["account_key"]) == ("id", "https://STEAMCOMMUNITY.com/id/good")
    assert (rows[12]["kind"], rows[12]["account_key"]) == ("id", " " + A)
    assert len(rows) == 13


def test_attempts(spark, landed_dir):
    rows = by_pos(landed.parse_accounts(spark, landed_dir))
    a = rows[0]
    assert a["success"] and a["nickname"] == "Alpha" and a["country"] == "DE"
    assert a["steam_level"] == 0 and a["games_count"] == 5
    assert a["library_value"] == money(30) and a["inventory_value"] == money(300)
    assert rows[1].asDict() | {"input_pos": 0, "input": A, "parsed_at": a["parsed_at"]} == a.asDict()
    assert rows[7]["steam_id"] == A and rows[7]["success"]
    assert (rows[2]["success"], rows[2]["error"]) == (False, "no_player")
    assert (rows[3]["success"], rows[3]["error"]) == (False, "bad_payload")
    d = rows[4]
    assert d["success"] and d["nickname"] is None and d["country"] == "Неизвестно"
    assert d["steam_level"] is None and d["games_count"] == 0 and d["library_value"] == money(0)
    assert d["inventory_value"] == money(0) and d["profile_url"] == "https://steamcommunity.com/profiles/" + D
    e = rows[5]
    assert e["nickname"] == "Echo" and e["country"] == "" and e["steam_level"] == 10
    assert e["games_count"] == 0 and e["library_value"] == money(0)
    assert (rows[6]["success"], rows[6]["error"]) == (False, "constraint")
    assert (rows[8]["success"], rows[8]["error"]) == (False, "no_id")
    assert rows[9]["error"] == "no_id" and rows[10]["error"] == "no_id"
    placeholder = rows[11]
    assert placeholder["success"] and placeholder["nickname"] == "User_" + "/id/good"[-8:]
    assert placeholder["country"] == "Unknown" and placeholder["steam_level"] == 10


def test_placeholder_and_counters(spark, landed_dir):
    summary = {r["steam_id"]: r for r in landed.player_summary(spark, landed_dir).collect()}
    assert summary[C]["outcome"] == "placeholder" and summary[C]["nickname"] == "User_" + C[-8:]
    assert summary[B]["outcome"] == "no_player" and summary[B]["nickname"] is None
    counters = landed.session_counters(spark, landed_dir).collect()[0]
    assert (counters["total_profiles"], counters["successful_profiles"], counters["failed_profiles"]) == (13, 7, 6)


def test_report_entries_are_numbered_by_position(spark, landed_dir):
    details = landed.report_details(spark, landed_dir).orderBy("number").collect()
    assert [r["number"] for r in details] == list(range(1, 8))
    assert [r["input_pos"] for r in details] == sorted(r["input_pos"] for r in details)
    assert details[0]["library_text"] == "$30.00" and details[0]["report_date"] == "03.03.2025 03:00:00"
    summary = landed.report_summary(spark, landed_dir).collect()[0]
    assert summary["accounts"] == 7


def _snapshot(session, profile, level, lib="0", inv="0"):
    return (session, profile, level, 0, money(lib), money(inv), money(0), ts(), "success", None)


def test_mean_level_is_exact_and_rounded_half_up(spark):
    snaps = [_snapshot(1, i, 1) for i in range(51)] + [_snapshot(1, 100 + i, 0) for i in range(50)]
    snaps += [_snapshot(2, i, 1) for i in range(199)] + [_snapshot(2, 500, 2)]
    snaps += [_snapshot(3, 1, None, "1234.5", "-2469")]
    sessions = [(s, ts(s), "d", "t", 0, 0, 0, "success", ts(), ts()) for s in (1, 2, 3, 4)]
    folder = write_tables(spark, profile_snapshots=snaps, parse_sessions=sessions)
    rows = {r["session_id"]: r for r in history.session_summary(spark, folder).collect()}
    assert str(rows[1]["avg_level"]) == "0.50"
    assert str(rows[2]["avg_level"]) == "1.01"
    assert str(rows[3]["avg_level"]) == "0.00" and str(rows[3]["grand_total_value"]) == "-1234.50"
    assert rows[4]["total_games"] == 0 and str(rows[4]["grand_total_value"]) == "0.00"
    nullable = {r["session_id"]: r for r in history.session_summary_nullable(spark, folder).collect()}
    assert nullable[4]["avg_level"] is None and nullable[4]["countries_count"] == 0
    kpis = {r["session_id"]: r for r in display.session_kpis(spark, folder).collect()}
    assert kpis[3]["value_text"] == "$-1,234.50" and kpis[1]["avg_level_text"] == "0.5"


def test_profile_upsert_keeps_latest_writer(spark):
    profiles = spark.createDataFrame(
        [(1, A, "old", "DE", "a", 5, "u", ts(0), ts(0), 10, 3), (2, B, "b", "US", "b", 7, "u", ts(0), ts(0), None, None)],
        "id bigint, steam_id string, nickname string, country string, avatar_url string, steam_level int, "
        "profile_url string, first_seen timestamp, last_updated timestamp, last_session_id bigint, last_input_pos bigint",
    )
    attempts = spark.createDataFrame(
        [
            (5, 0, A, "late", "FR", "x", 1, "u", ts(-5)),
            (12, 4, B, None, None, "", 9, "u", ts(12)),
            (12, 2, B, "earlier", "US", "", 8, "u", ts(11)),
            (12, 1, C, "new", "SE", "", 3, "u", ts(12)),
        ],
        "session_id bigint, input_pos bigint, steam_id string, nickname string, country string, avatar_url string, "
        "steam_level int, profile_url string, parsed_at timestamp",
    )
    out = {r["steam_id"]: r for r in M.upsert_profiles(profiles, attempts).collect()}
    assert out[A]["nickname"] == "old" and out[A]["last_session_id"] == 10 and out[A]["first_seen"] == ts(-5)
    assert out[B]["nickname"] is None and out[B]["steam_level"] == 9 and out[B]["last_input_pos"] == 4
    assert out[C]["id"] == 3 and out[C]["first_seen"] == ts(12)


def test_text_formats(spark):
    row = spark.range(1).select(
        F.lit(1234.5).cast("decimal(10,2)").alias("v"), F.lit(12.25).alias("m"), F.lit(2.5).alias("w")
    ).select(
        currency(F.col("v")).alias("c"), one_decimal(F.col("m")).alias("o"), whole_number(F.col("w")).alias("n"),
    ).collect()[0]
    assert (row["c"], row["o"], row["n"]) == ("$1,234.50", "12.2", "2")


def test_defaults_fill_only_omitted_columns(spark, landed_dir):
    rows = {r["steam_id"]: r for r in landed.apply_defaults(spark, landed_dir).collect()}
    d = rows[D]
    assert d["steam_level"] is None
    assert d["status"] == "success" and d["error_message"] is None
    assert d["total_value"] == money(0)
    assert rows[A]["total_value"] == money(330) and rows[A]["steam_level"] == 0


def test_constraint_findings(spark):
    def session(i, status="success", display="03.03.2025 03:00:00"):
        return (i, ts(i), display, "20250303_030000", 1, 1, 0, status, ts(i), ts(i))

    def profile(i, steam_id, nickname="n", country="DE"):
        return (i, steam_id, nickname, country, "", 10, "u", ts(0), ts(0), None, None)

    def snap(session_id, profile_id):
        return (session_id, profile_id, 10, 0, money(0), money(0), money(0), ts(0), "success", None)

    # Every rule is broken once, on made-up rows; session 3 and profile 9 do not exist.
    folder = write_tables(
        spark,
        parse_sessions=[session(1), session(1), session(2, status="done", display="x" * 51)],
        profiles=[
            profile(1, A), profile(2, A), profile(3, None), profile(4, "9" * 51),
            profile(5, B, nickname="n" * 256, country="ABCDEFGHIJK"),
        ],
        profile_snapshots=[snap(1, 1), snap(1, 1), snap(3, 1), snap(2, 9), snap(None, 1)],
        games=[(1, 730, "Game", ts(0)), (1, 730, None, ts(0))],
    )
    got = {tuple(r) for r in maintenance.check_constraints(spark, folder).collect()}
    assert got == {
        ("parse_sessions", "unique", "1"),
        ("profiles", "unique", A),
        ("games", "unique", "1"),
        ("games", "unique", "730"),
        ("profile_snapshots", "unique", "1:1"),
        ("profiles", "not_null", "3"),
        ("games", "not_null", "1"),
        ("profile_snapshots", "foreign_key", "3:1"),
        ("profile_snapshots", "foreign_key", "2:9"),
        ("parse_sessions", "status", "2"),
        ("profiles", "length", "4"),
        ("profiles", "length", "5"),
        ("parse_sessions", "length", "2"),
    }


def test_error_breakdown(spark, landed_dir):
    got = {(r["error"], r["failed"], r["total_inputs"]) for r in landed.error_breakdown(spark, landed_dir).collect()}
    assert got == {("no_player", 1, 13), ("bad_payload", 1, 13), ("constraint", 1, 13), ("no_id", 3, 13)}
