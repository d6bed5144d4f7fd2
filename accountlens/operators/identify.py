"""Identification of listed inputs: account id, vanity name or nothing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accountlens.functions import payloads as J
from accountlens.functions.strings import all_digits, link_token

KIND_ID = "id"
KIND_VANITY = "vanity"
KIND_NONE = "none"


def identify(accounts: DataFrame) -> DataFrame:
    """Adds ``kind`` and ``account_key``.

    The leftmost profile link in the input gives a token: all digits is an id, anything
    else a vanity name (a hyphen ends the name). Without a link the whole input, exactly
    as given, is taken as the id. NULL or empty input identifies nothing.
    """
    text = F.col("input")
    token = link_token(text)
    blank = text.isNull() | (text == "")
    kind = (
        F.when(blank, F.lit(KIND_NONE))
        .when((token == "") | all_digits(token), F.lit(KIND_ID))
        .otherwise(F.lit(KIND_VANITY))
    )
    key = F.when(blank, F.lit(None).cast("string")).when(token == "", text).otherwise(token)
    return accounts.withColumn("kind", kind).withColumn("account_key", key)


def vanity_steam_id(reply_body):
    """Account id of a vanity reply: response.steamid when response.success is the number 1
    and the id is a non-empty string; otherwise ''."""
    v = J.parse_body(reply_body)
    success = J.member(v, "$.response.success")
    steamid = J.member(v, "$.response.steamid")
    resolved = (
        J.is_object(v)
        & J.is_number(success)
        & (F.try_variant_get(success, "$", "double") == F.lit(1.0))
        & J.is_string(steamid)
        & (J.as_text(steamid) != F.lit(""))
    )
    return F.when(F.coalesce(resolved, F.lit(False)), J.as_text(steamid)).otherwise(F.lit(""))


def resolve_vanity(identified: DataFrame, replies: DataFrame) -> DataFrame:
    """One row per (session_id, vanity_name) listed, with the resolved id or ''.

    ``replies`` is ``replies_by_key`` output; a name resolves per run.
    """
    names = (
        identified.filter(F.col("kind") == KIND_VANITY)
        .select("session_id", F.col("account_key").alias("vanity_name"))
        .distinct()
    )
    vanity = replies.select("session_id", F.col("request_key").alias("vanity_name"), F.col("vanity.body").alias("body"))
    return names.join(vanity, ["session_id", "vanity_name"], "left").select(
        "session_id", "vanity_name", vanity_steam_id(F.col("body")).alias("steam_id")
    )


def with_account_id(identified: DataFrame, resolved: DataFrame) -> DataFrame:
    """Adds ``account_id``: the id itself, the resolved id of a vanity name, or NULL."""
    r = resolved.select(
        "session_id", F.col("vanity_name").alias("account_key"), F.col("steam_id").alias("resolved_id"),
        F.lit(KIND_VANITY).alias("kind"),
    )
    joined = identified.join(r, ["session_id", "kind", "account_key"], "left")
    account_id = F.when(F.col("kind") == KIND_ID, F.col("account_key")).when(
        F.col("kind") == KIND_VANITY, F.coalesce(F.col("resolved_id"), F.lit(""))
    )
    return joined.withColumn("account_id", account_id).drop("resolved_id")
