"""Whether all lookups of a landed run are answered, and since when."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accountlens.functions import payloads as J
from accountlens.operators.identify import KIND_ID, KIND_VANITY, identify, vanity_steam_id
from accountlens.schemas import LOOKUP_ENDPOINTS, VANITY_ENDPOINT

COMPLETE, TIMED_OUT = "complete", "timed_out"


def asked_keys(accounts: DataFrame) -> DataFrame:
    """The distinct account ids and vanity names that each run's inputs hold."""
    found = identify(accounts).where(F.col("kind").isin(KIND_ID, KIND_VANITY) & (F.col("account_key") != ""))
    return found.select("session_id", "kind", "account_key").distinct()


def answer_facts(body: Column, endpoint: Column) -> tuple[Column, Column]:
    """All that counts of a reply's body: whether it is valid, and its text if it names the account of a vanity name."""
    return J.parse_body(body).isNotNull().alias("valid"), F.when(endpoint == VANITY_ENDPOINT, body).alias("body")


def first_answers(replies: DataFrame) -> DataFrame:
    """The earliest valid reply to each lookup; of equal times the least body counts.

    ``replies`` have their ``answer_facts`` in place of the whole body.
    """
    return earliest(replies.where("valid"))


def earliest(answers: DataFrame) -> DataFrame:
    """One answer for each lookup, also of several batches."""
    return answers.groupBy("session_id", "endpoint", "request_key").agg(F.min(F.struct("fetched_at", "body")).alias("x")).select(
        "session_id", "endpoint", "request_key", "x.fetched_at", "x.body"
    )


def run_completeness(runs: DataFrame, keys: DataFrame, answers: DataFrame, wait: str) -> DataFrame:
    """Lookups of each run and how many were settled by its deadline, ``wait`` after it landed.

    A vanity name is a lookup, and the account that its answer names has four more. ``closed_at`` is when
    the last lookup was settled, or the deadline if any is open.
    """
    deadlines = runs.select("session_id", "landed_at", (F.col("landed_at") + F.expr(f"interval {wait}")).alias("deadline"))
    settled = answers.join(deadlines.select("session_id", "deadline"), "session_id").where("fetched_at <= deadline").drop("deadline")
    names = keys.where(F.col("kind") == KIND_VANITY).select("session_id", F.lit(VANITY_ENDPOINT).alias("endpoint"), F.col("account_key").alias("request_key"))
    resolved = names.join(settled, ["session_id", "endpoint", "request_key"]).select("session_id", vanity_steam_id(F.col("body")).alias("account_key"))
    accounts = keys.where(F.col("kind") == KIND_ID).select("session_id", "account_key").union(resolved.where("account_key != ''")).distinct()
    each = F.explode(F.array(*map(F.lit, LOOKUP_ENDPOINTS))).alias("endpoint")
    lookups = names.union(accounts.select("session_id", each, F.col("account_key").alias("request_key")))
    counts = lookups.join(settled, ["session_id", "endpoint", "request_key"], "left").groupBy("session_id").agg(
        F.count(F.lit(1)).alias("lookups"), F.count("fetched_at").alias("settled"), F.max("fetched_at").alias("last_at")
    )
    none = F.lit(0).cast("bigint")
    found = deadlines.join(counts, "session_id", "left").withColumns({c: F.coalesce(c, none) for c in ("lookups", "settled")})
    complete = F.col("lookups") == F.col("settled")
    return found.select(
        "session_id", "lookups", "settled", F.when(complete, F.lit(COMPLETE)).otherwise(F.lit(TIMED_OUT)).alias("outcome"),
        F.when(complete, F.greatest("landed_at", "last_at")).otherwise(F.col("deadline")).alias("closed_at"), "deadline",
    )


def decided(found: DataFrame, clock: Column) -> DataFrame:
    """Runs about which nothing that is fetched after ``clock`` can change anything."""
    return found.where(F.col("closed_at") <= clock)
