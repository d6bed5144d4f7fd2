"""Attempts: one record per listed input, combining identification, lookups and values.

Plan shape: vanity replies are reduced on their own (they are few and needed first);
the lookup replies are reduced to one row per (run, request key) by a single
aggregation; the looked-up keys are the distinct (run, account id) pairs; bodies are
parsed and decoded once per key; the inputs then take the decoded scalars with one
equi-join on (run, account id). Only scalars cross that last shuffle, and a hot account
is one row on the lookup side, so the skew-join split of the input side stays cheap.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from accountlens.functions import payloads as J
from accountlens.operators import decode as D
from accountlens.operators.identify import identify, resolve_vanity, with_account_id
from accountlens.schemas import (
    ERROR_BAD_PAYLOAD,
    ERROR_CONSTRAINT,
    ERROR_NO_ID,
    ERROR_NO_PLAYER,
    GAME_PRICE,
    ITEM_PRICE,
    LOOKUP_ENDPOINTS,
    VANITY_ENDPOINT,
)
from accountlens.sources.landed import distinct_accounts, replies_by_key

ATTEMPT_COLUMNS = [
    "session_id", "input_pos", "input", "success", "error", "steam_id", "nickname", "country", "avatar_url",
    "steam_level", "games_count", "library_value", "inventory_value", "profile_url", "parsed_at",
]

LOOKUP_COLUMNS = [
    "session_id", "steam_id", "outcome", "nickname", "country", "avatar_url", "profile_url", "steam_level",
    "games_state", "reported_count", "listed_games", "library_value", "inventory_value",
]


def identified_inputs(accounts: DataFrame, vanity_replies: DataFrame) -> DataFrame:
    """Distinct inputs with ``kind``, ``account_key`` and the resolved ``account_id``.

    ``vanity_replies`` is ``replies_by_key`` output with at least the vanity endpoint.
    """
    identified = identify(distinct_accounts(accounts))
    return with_account_id(identified, resolve_vanity(identified, vanity_replies))


def lookup_keys(inputs: DataFrame) -> DataFrame:
    """Distinct (session_id, steam_id) pairs that are looked up: non-empty ids."""
    return (
        inputs.filter(F.col("account_id").isNotNull() & (F.col("account_id") != ""))
        .select("session_id", F.col("account_id").alias("steam_id"))
        .distinct()
    )


def lookups(
    keys: DataFrame,
    replies: DataFrame,
    game_price: str | Decimal = GAME_PRICE,
    item_price: str | Decimal = ITEM_PRICE,
) -> DataFrame:
    """Decoded summary, level, games and inventory per looked-up key; defaults when absent."""
    r = replies.select(
        "session_id",
        F.col("request_key").alias("steam_id"),
        F.col("summary.http_status").alias("summary_status"),
        J.parse_body(F.col("summary.body")).alias("summary_v"),
        J.parse_body(F.col("level.body")).alias("level_v"),
        J.parse_body(F.col("games.body")).alias("games_v"),
        F.col("inventory.http_status").alias("inventory_status"),
        J.parse_body(F.col("inventory.body")).alias("inventory_v"),
    )
    joined = keys.join(r, ["session_id", "steam_id"], "left")
    summary = D.summary_fields(F.col("summary_v"), F.col("summary_status"), F.col("steam_id"))
    games = D.games_fields(F.col("games_v"), game_price)
    return joined.select(
        "session_id",
        "steam_id",
        *[c.alias(name) for name, c in summary.items()],
        D.level_field(F.col("level_v")).alias("steam_level"),
        *[c.alias(name) for name, c in games.items()],
        D.inventory_value(F.col("inventory_v"), F.col("inventory_status"), item_price).alias("inventory_value"),
    )


def lookup_error(account_id: Column) -> Column:
    """Why a looked-up account can't be taken in, from its ``lookups`` columns; NULL when it can."""
    return (
        F.when(F.col("outcome") == D.OUTCOME_NO_PLAYER, F.lit(ERROR_NO_PLAYER))
        .when(F.col("games_state") == D.STATE_BAD, F.lit(ERROR_BAD_PAYLOAD))
        .when(
            (F.char_length(account_id) > 50)
            | (F.char_length(F.col("nickname")) > 255)
            | (F.char_length(F.col("country")) > 10),
            F.lit(ERROR_CONSTRAINT),
        )
    )


def build_attempts(
    accounts: DataFrame,
    responses: DataFrame,
    game_price: str | Decimal = GAME_PRICE,
    item_price: str | Decimal = ITEM_PRICE,
) -> DataFrame:
    """One attempt per distinct listed input, from the landed inputs and replies."""
    inputs = identified_inputs(accounts, replies_by_key(responses, (VANITY_ENDPOINT,)))
    return judge_inputs(inputs, lookups(lookup_keys(inputs), replies_by_key(responses, LOOKUP_ENDPOINTS), game_price, item_price))


def judge_inputs(inputs: DataFrame, found: DataFrame) -> DataFrame:
    """One attempt per identified input: success flag, error code and the record, from ``lookups`` output.

    The first failure wins: no id, no player, bad games payload, then over-long values.
    Failed attempts carry only their input and time.
    """
    joined = inputs.join(
        found.withColumnRenamed("steam_id", "account_id"), ["session_id", "account_id"], "left"
    )
    account_id = F.col("account_id")
    error = F.when(account_id.isNull() | (account_id == ""), F.lit(ERROR_NO_ID)).otherwise(lookup_error(account_id))
    ok = error.isNull()

    def kept(c, name):
        return F.when(F.col("success"), c).alias(name)

    staged = joined.withColumn("error", error).withColumn("success", ok)
    return staged.select(
        "session_id",
        "input_pos",
        "input",
        "success",
        "error",
        kept(account_id, "steam_id"),
        kept(F.col("nickname"), "nickname"),
        kept(F.col("country"), "country"),
        kept(F.col("avatar_url"), "avatar_url"),
        kept(F.col("steam_level"), "steam_level"),
        kept(F.col("reported_count"), "games_count"),
        kept(F.col("library_value"), "library_value"),
        kept(F.col("inventory_value"), "inventory_value"),
        kept(F.col("profile_url"), "profile_url"),
        "parsed_at",
    )


def successes(attempts: DataFrame) -> DataFrame:
    return attempts.filter(F.col("success"))


def failures(attempts: DataFrame) -> DataFrame:
    """Quarantined inputs: (session_id, input_pos, account, error)."""
    return attempts.filter(~F.col("success")).select(
        "session_id", "input_pos", F.col("input").alias("account"), "error"
    )


def session_counters(attempts: DataFrame) -> DataFrame:
    """Inputs, successes and failures per run; repeated inputs count each time."""
    return attempts.groupBy("session_id").agg(
        F.count(F.lit(1)).cast("int").alias("total_profiles"),
        F.count_if(F.col("success")).cast("int").alias("successful_profiles"),
        F.count_if(~F.col("success")).cast("int").alias("failed_profiles"),
    )


ROSTER_JOINED = "joined"
ROSTER_LEFT = "left"


def roster_changes(keys: DataFrame, runs: DataFrame) -> DataFrame:
    """Accounts that joined or left the list, each run against the run before it.

    ``keys`` holds the distinct (session_id, steam_id) looked up in each run, ``runs`` one
    row per run with its ``parse_time``. Each run's accounts are also tagged onto the
    next run, and one aggregation per (run, account) then tells joined (listed now, not
    before) from left (listed before, not now). The first run's accounts all join. The
    run order is a window over the run table, one row per run.
    """
    w = Window.orderBy(F.col("parse_time").asc_nulls_first(), F.col("session_id").asc())
    order = runs.select(
        "session_id",
        F.lag("session_id").over(w).alias("prev_session_id"),
        F.lead("session_id").over(w).alias("next_session_id"),
    )
    here = keys.join(order.select("session_id"), "session_id", "left_semi").select(
        "session_id", "steam_id", F.lit(True).alias("now"), F.lit(False).alias("before")
    )
    carried = keys.join(order.filter(F.col("next_session_id").isNotNull()), "session_id").select(
        F.col("next_session_id").alias("session_id"), "steam_id", F.lit(False).alias("now"), F.lit(True).alias("before")
    )
    flags = here.unionByName(carried).groupBy("session_id", "steam_id").agg(
        F.bool_or("now").alias("now"), F.bool_or("before").alias("before")
    )
    changed = flags.filter(F.col("now") != F.col("before")).join(order.select("session_id", "prev_session_id"), "session_id")
    return changed.select(
        "session_id", "prev_session_id", "steam_id",
        F.when(F.col("now"), F.lit(ROSTER_JOINED)).otherwise(F.lit(ROSTER_LEFT)).alias("change"),
    )


def error_breakdown(attempts: DataFrame) -> DataFrame:
    """Failed inputs per run and error code, with the run's input total.

    One aggregation per (run, error code) over all attempts (successes have no code) gives
    at most a handful of rows per run; the run total is a window over those rows.
    """
    per_code = attempts.groupBy("session_id", "error").agg(F.count(F.lit(1)).alias("failed"))
    total = F.sum("failed").over(Window.partitionBy("session_id"))
    return (
        per_code.withColumn("total_inputs", total)
        .filter(F.col("error").isNotNull())
        .select("session_id", "error", "failed", "total_inputs")
    )
