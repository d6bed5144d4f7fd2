"""Catalogue jobs: games seen in owned-games replies and which accounts own them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from accountlens.config import scratch_location
from accountlens.operators import attempts as A
from accountlens.operators import catalogue as C
from accountlens.operators import maintain as M
from accountlens.plans.ingest import landed_runs, manifested_attempts, written_attempts
from accountlens.schemas import GAMES, PROFILE_GAMES, PROFILES
from accountlens.sources import sinks
from accountlens.sources.tables import Tables, table_exists, table_path

ACCOUNT_GAMES = "account_games"


def _listed(t: Tables, successes: DataFrame) -> DataFrame:
    ids = landed_runs(t).select("session_id")
    return C.listed_games(successes, t.responses.join(ids, "session_id", "left_semi"))


def _staged_listed(spark: SparkSession, t: Tables, successes: DataFrame, out: str) -> DataFrame:
    """The listed games written once under ``out`` and read back, so every later step (the
    upserts and the scalar offsets inside them) reads decoded rows, not the reply bodies."""
    path = f"{out}/_listed"
    _listed(t, successes).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def upsert_game_catalog(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Add every game seen in the manifested runs' replies to the catalogue (new location)."""
    t = Tables(spark, tables_dir)
    out = (out_dir or scratch_location(spark, "catalogue")).rstrip("/")
    successes = A.successes(manifested_attempts(t, landed_runs(t)))
    listed = _staged_listed(spark, t, successes, out)
    sinks.write_table(C.upsert_game_catalog(t.games, listed), out, "games", GAMES)
    return sinks.read_written(spark, out, "games", GAMES)


def upsert_profile_games(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Which games each account owns, with playtimes, from its latest owned-games reply.

    Writes to ``out_dir``: the attempts, the listed games (decoded once and read back by
    both upserts), the catalogue and profiles after their upserts, the ownership per
    (account id, app id), and the ``profile_games`` table keyed by (profile_id,
    game_id), merged with a stored one when the tables folder has it. Returns the
    ownership per (account id, app id).
    """
    t = Tables(spark, tables_dir)
    out = (out_dir or scratch_location(spark, "ownership")).rstrip("/")
    successes = A.successes(written_attempts(spark, t, landed_runs(t), out))

    listed = _staged_listed(spark, t, successes, out)

    sinks.write_table(C.upsert_game_catalog(t.games, listed), out, "games", GAMES)
    sinks.write_table(M.upsert_profiles(t.profiles, successes), out, "profiles", PROFILES)
    sinks.write_table(C.upsert_profile_games(listed), out, ACCOUNT_GAMES)
    account_games = spark.read.parquet(table_path(out, ACCOUNT_GAMES))

    stored = t.profile_games if table_exists(spark, table_path(tables_dir, "profile_games")) else None
    ownership = C.ownership_table(
        account_games,
        sinks.read_written(spark, out, "profiles", PROFILES),
        sinks.read_written(spark, out, "games", GAMES),
        stored,
    )
    sinks.write_table(ownership, out, "profile_games", PROFILE_GAMES)
    return account_games


def playtime_leaders(spark: SparkSession, tables_dir: str, k: int = 100, out_dir: str | None = None) -> DataFrame:
    """The k games with the most playtime over the tracked accounts, from their latest replies.

    Ownership and the catalogue come from the landed owned-games replies of the
    manifested runs, as ``upsert_profile_games`` and ``upsert_game_catalog`` build them;
    the listed games are decoded once and read back by both.
    """
    t = Tables(spark, tables_dir)
    out = (out_dir or scratch_location(spark, "playtime")).rstrip("/")
    successes = A.successes(manifested_attempts(t, landed_runs(t)))
    listed = _staged_listed(spark, t, successes, out)
    return C.playtime_leaders(C.upsert_profile_games(listed), C.upsert_game_catalog(t.games, listed), k)


def playtime_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Playtime over time: each account's total and two-week minutes in each manifested run."""
    t = Tables(spark, tables_dir)
    runs = landed_runs(t)
    successes = A.successes(manifested_attempts(t, runs))
    return C.playtime_trend(successes, t.responses.join(runs.select("session_id"), "session_id", "left_semi"), runs)


def library_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The games that each account gained or lost since its previous owned-games reply."""
    t = Tables(spark, tables_dir)
    successes = A.successes(manifested_attempts(t, landed_runs(t)))
    return C.library_changes(_staged_listed(spark, t, successes, scratch_location(spark, "library")))


def games_owned_together(spark: SparkSession, tables_dir: str, min_share: float = 0.2) -> DataFrame:
    """Sets of games that many tracked accounts own together, and how far that exceeds chance."""
    return C.games_owned_together(upsert_profile_games(spark, tables_dir), min_share)
