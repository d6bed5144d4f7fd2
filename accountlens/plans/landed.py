"""Jobs over landed runs: read inputs and replies, identify, decode, value and report."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accountlens.config import scratch_location
from accountlens.functions.numbers import money_total
from accountlens.functions.strings import first_chars
from accountlens.operators import attempts as A
from accountlens.operators import lookup_reports as L
from accountlens.operators import reports as R
from accountlens.operators.identify import identify, resolve_vanity
from accountlens.operators.maintain import snapshot_defaults, with_defaults
from accountlens.plans.ingest import landed_runs, manifested_attempts
from accountlens.schemas import GAME_PRICE, ITEM_PRICE, LOOKUP_ENDPOINTS, VANITY_ENDPOINT
from accountlens.sources import sinks
from accountlens.sources.landed import distinct_accounts, latest_responses, replies_by_key
from accountlens.sources.tables import Tables


def scan_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed input lists of all runs, exact repeats once, values as stored."""
    t = Tables(spark, tables_dir, verify=True)
    return distinct_accounts(t.accounts).select("session_id", "input_pos", "input", "parsed_at")


def scan_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest landed reply per (run, endpoint, request key)."""
    t = Tables(spark, tables_dir, verify=True)
    return latest_responses(t.responses)


def extract_account_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct listed input as an account id, a vanity name, or nothing."""
    t = Tables(spark, tables_dir)
    return identify(distinct_accounts(t.accounts)).select("session_id", "input_pos", "input", "kind", "account_key")


def resolve_vanity_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vanity name listed in a run with its resolved account id, or ''."""
    t = Tables(spark, tables_dir)
    identified = identify(distinct_accounts(t.accounts))
    return resolve_vanity(identified, replies_by_key(t.responses, (VANITY_ENDPOINT,)))


def _lookups(spark: SparkSession, tables_dir: str, game_price=GAME_PRICE, item_price=ITEM_PRICE) -> DataFrame:
    t = Tables(spark, tables_dir)
    keys = A.lookup_keys(A.identified_inputs(t.accounts, replies_by_key(t.responses, (VANITY_ENDPOINT,))))
    return A.lookups(keys, replies_by_key(t.responses, LOOKUP_ENDPOINTS), game_price, item_price)


def player_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each looked-up account's player summary, or its placeholder."""
    return _lookups(spark, tables_dir).select(
        "session_id", "steam_id", "outcome", "nickname", "country", "avatar_url", "profile_url"
    )


def player_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each looked-up account's level, 10 when unknown."""
    return _lookups(spark, tables_dir).select("session_id", "steam_id", "steam_level")


def owned_games(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each looked-up account's owned-games state, reported count and listed games."""
    return _lookups(spark, tables_dir).select(
        "session_id", "steam_id", F.col("games_state").alias("state"), "reported_count", "listed_games"
    )


def games_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each looked-up account's game count as the reply reports it."""
    return _lookups(spark, tables_dir).select("session_id", "steam_id", F.col("reported_count").alias("games_count"))


def library_value(spark: SparkSession, tables_dir: str, game_price: str | Decimal = GAME_PRICE) -> DataFrame:
    """Each looked-up account's library at a fixed price per listed game."""
    return _lookups(spark, tables_dir, game_price=game_price).select("session_id", "steam_id", "library_value")


def inventory_value(spark: SparkSession, tables_dir: str, item_price: str | Decimal = ITEM_PRICE) -> DataFrame:
    """Each looked-up account's inventory at a fixed price per listed asset."""
    return _lookups(spark, tables_dir, item_price=item_price).select("session_id", "steam_id", "inventory_value")


def _attempts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return A.build_attempts(t.accounts, t.responses)


def parse_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One attempt record per distinct listed input of every run."""
    return _attempts(spark, tables_dir)


def split_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The failed inputs of each run with their error codes."""
    return A.failures(_attempts(spark, tables_dir))


def session_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inputs, successes and failures per run, from its attempts."""
    return A.session_counters(_attempts(spark, tables_dir))


def error_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed inputs of each run by error code, beside the run's input total.

    A run that hit an API outage shows up as a jump in one code's share.
    """
    return A.error_breakdown(_attempts(spark, tables_dir))


def run_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One line per input: nickname and level, or the listed text and the error."""
    a = _attempts(spark, tables_dir)
    success = F.col("success")
    return a.select(
        "session_id", "input_pos", "success",
        F.when(success, F.col("nickname")).otherwise(first_chars(F.col("input"), 50)).alias("label"),
        F.when(success, F.col("steam_level").cast("string")).otherwise(F.col("error")).alias("detail"),
    )


def profile_lookup(spark: SparkSession, tables_dir: str, steam_ids: DataFrame | None = None) -> DataFrame:
    """The stored profile id of each given account id (exact match), NULL when none.

    By default the ids are those of every successful attempt.
    """
    t = Tables(spark, tables_dir)
    if steam_ids is None:
        steam_ids = A.successes(A.build_attempts(t.accounts, t.responses)).select("steam_id")
    wanted = steam_ids.select("steam_id").distinct()
    return wanted.join(t.profiles.select("steam_id", "id"), "steam_id", "left")


def _run_attempts(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    t = Tables(spark, tables_dir)
    runs = landed_runs(t)
    return manifested_attempts(t, runs), runs


def report_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report headline per manifested run with a success: count, games, level, value."""
    attempts, runs = _run_attempts(spark, tables_dir)
    return R.report_summary(attempts, runs)


def report_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report body: one numbered entry per successful input of a manifested run."""
    attempts, runs = _run_attempts(spark, tables_dir)
    return R.report_details(attempts, runs)


def apply_defaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot records of successful attempts with omitted columns filled by their defaults.

    An attempt carries no status, error message or total; those columns are added with
    their defaults, while fields present in the record keep their values, NULL included.
    """

    records = A.successes(_attempts(spark, tables_dir)).select(
        "session_id", "steam_id", "steam_level", "games_count", "library_value", "inventory_value", "parsed_at"
    )
    return with_defaults(records, snapshot_defaults()).withColumn(
        "total_value", money_total(F.col("library_value"), F.col("inventory_value"))
    )


def roster_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts that joined or left the input list in each manifested run, against the run before.

    An account is the id an input identifies (a vanity name once resolved); inputs that
    identify no account are not part of the list.
    """
    t = Tables(spark, tables_dir)
    runs = t.manifests.select("session_id", "parse_time").distinct()
    accounts = t.accounts.join(runs.select("session_id"), "session_id", "left_semi")
    responses = t.responses.filter(F.col("endpoint") == VANITY_ENDPOINT).join(runs.select("session_id"), "session_id", "left_semi")
    keys = A.lookup_keys(A.identified_inputs(accounts, replies_by_key(responses, (VANITY_ENDPOINT,))))
    return A.roster_changes(keys, runs)


def manifested_lookups(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, ...]:
    """The manifested runs, their inputs, and their replies to vanity names and to accounts."""
    t = Tables(spark, tables_dir)
    runs = landed_runs(t)
    accounts, responses = (x.join(runs.select("session_id"), "session_id", "left_semi") for x in (t.accounts, t.responses))
    vanity = replies_by_key(responses, (VANITY_ENDPOINT,))
    return runs, accounts, vanity, replies_by_key(responses, LOOKUP_ENDPOINTS)


def written_lookups(spark: SparkSession, inputs: DataFrame, replies: DataFrame) -> DataFrame:
    """The decoded lookups of identified inputs, written once and read back.

    Spark moves a filter on decoded values down to the raw replies, where each value that it names
    parses the body again. On written values it costs nothing, and every later step can share them.
    """
    found = A.lookups(A.lookup_keys(inputs), replies)
    path = sinks.write_table(found, scratch_location(spark, "lookups"), "lookups")
    return spark.read.schema(found.schema).parquet(path)


def lookup_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per manifested run and endpoint: lookups, and how many were answered, failed or got no reply.

    Failed lookups take default values, so a run's own counters don't show them.
    """
    runs, accounts, vanity, replies = manifested_lookups(spark, tables_dir)
    names = resolve_vanity(identify(distinct_accounts(accounts)), vanity).select("session_id", "vanity_name")
    keys = A.lookup_keys(A.identified_inputs(accounts, vanity))
    return L.lookup_health(runs, names, keys, vanity, replies)


def profile_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The history of each account's name, country, avatar and link, of which profiles keep only the latest."""
    runs, accounts, vanity, replies = manifested_lookups(spark, tables_dir)
    return L.profile_versions(written_lookups(spark, A.identified_inputs(accounts, vanity), replies), runs)
