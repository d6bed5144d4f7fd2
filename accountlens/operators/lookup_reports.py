"""What the landed lookups tell beyond the attempts: how many failed, and how accounts changed their details."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from accountlens.functions import payloads as J
from accountlens.operators import attempts as A
from accountlens.operators import decode as D
from accountlens.schemas import ENDPOINTS, LOOKUP_ENDPOINTS, VANITY_ENDPOINT

#: Endpoints whose reply only counts with HTTP status 200. The others are judged by their body alone.
STATUS_ENDPOINTS = ("summary", "inventory")
ANSWERED, FAILED, MISSING = "answered", "failed", "missing"

DETAILS = ["nickname", "country", "avatar_url", "profile_url"]


def _outcome(endpoint: str) -> Column:
    reply = F.col(endpoint)
    usable = J.is_object(J.parse_body(reply["body"]))
    if endpoint in STATUS_ENDPOINTS:
        usable = usable & (reply["http_status"] == 200)
    return F.when(reply.isNull(), F.lit(MISSING)).when(usable, F.lit(ANSWERED)).otherwise(F.lit(FAILED))


def _outcomes(keys: DataFrame, replies: DataFrame, endpoints: tuple[str, ...]) -> DataFrame:
    """One row per key and endpoint; ``replies`` is ``replies_by_key`` output."""
    each = [F.struct(F.lit(e).alias("endpoint"), _outcome(e).alias("outcome")) for e in endpoints]
    return keys.join(replies, ["session_id", "request_key"], "left").select("session_id", F.inline(F.array(*each)))


def lookup_health(runs: DataFrame, names: DataFrame, accounts: DataFrame, vanity_replies: DataFrame, lookup_replies: DataFrame) -> DataFrame:
    """Lookups per run and endpoint, and how many were answered, failed or got no reply.

    ``names`` (session_id, vanity_name) and ``accounts`` (session_id, steam_id) are the distinct keys
    that the runs look up. A run without lookups for an endpoint has zeros there.
    """
    found = _outcomes(names.withColumnRenamed("vanity_name", "request_key"), vanity_replies, (VANITY_ENDPOINT,)).unionByName(
        _outcomes(accounts.withColumnRenamed("steam_id", "request_key"), lookup_replies, LOOKUP_ENDPOINTS)
    )
    counts = found.groupBy("session_id", "endpoint").agg(
        F.count(F.lit(1)).alias("lookups"), *(F.count_if(F.col("outcome") == o).alias(o) for o in (ANSWERED, FAILED, MISSING))
    )
    every = runs.select("session_id", F.explode(F.array(*map(F.lit, ENDPOINTS))).alias("endpoint"))
    return every.join(counts, ["session_id", "endpoint"], "left").fillna(0, ["lookups", ANSWERED, FAILED, MISSING])


def observed_details(found: DataFrame) -> DataFrame:
    """The details of real player summaries of accounts that were taken in, from ``lookups`` output."""
    seen = found.filter((F.col("outcome") == D.OUTCOME_PLAYER) & A.lookup_error(F.col("steam_id")).isNull())
    return seen.select("session_id", "steam_id", *DETAILS)


def profile_versions(found: DataFrame, runs: DataFrame) -> DataFrame:
    """The spans of runs over which an account's name, country, avatar and link stayed the same.

    ``found`` is ``lookups`` output. Only real player summaries of accounts that were taken in count;
    placeholders of failed lookups don't. A value that comes back later starts a new version. An
    account has one row per run, so its window is no longer than the list of runs.
    """
    seen = observed_details(found).join(runs.select("session_id", "parse_time"), "session_id")
    by_run = Window.partitionBy("steam_id").orderBy("session_id")
    same = F.lag("session_id").over(by_run).isNotNull()
    for c in DETAILS:
        same = same & F.col(c).eqNullSafe(F.lag(c).over(by_run))
    numbered = seen.withColumn("starts", (~same).cast("int")).withColumn("version", F.sum("starts").over(by_run).cast("int"))
    versions = numbered.groupBy("steam_id", "version").agg(
        F.min(F.struct("session_id", "parse_time", *DETAILS)).alias("first"), F.max("session_id").alias("last_session_id")
    )
    return versions.select(
        "steam_id", "version", *(F.col(f"first.{c}") for c in DETAILS), F.col("first.session_id").alias("first_session_id"),
        "last_session_id", F.col("first.parse_time").alias("valid_from"),
        F.lead("first.parse_time").over(Window.partitionBy("steam_id").orderBy("version")).alias("valid_to"),
    )
