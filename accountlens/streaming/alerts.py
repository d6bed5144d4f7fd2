"""Alerts on the growing history: an account's value jumped, or an account went silent. Each is raised once.

The state holds, for each account, only the snapshots that can still matter: the newest one, the newest
with a value, and those so new that earlier ones may still land (``late``). Each batch joins its snapshots
to them, decides what is old enough to decide, and writes the next state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from accountlens.config import scratch_location
from accountlens.functions.numbers import money_total
from accountlens.streaming.follow import State, follow
from accountlens.streaming.sources import read_stream

ALERTS = "profile_id bigint, session_id bigint, kind string, alerted_at timestamp, old_value decimal(11,2), new_value decimal(11,2)"
#: ``followed``: the account's next snapshot is known, though it may have left the state.
SEEN = "profile_id bigint, session_id bigint, parsed_at timestamp, value decimal(11,2), followed boolean"
CLOCK = "seen timestamp"


def placed_snapshots(snapshots: DataFrame) -> DataFrame:
    """Snapshots (SEEN, one row per account and run) with the value before, and the time of the next one.

    Sums that are NULL or not above 0 are no values: private accounts and failed lookups look the same.
    """
    in_time = Window.partitionBy("profile_id").orderBy("parsed_at", "session_id")
    value = F.when(F.col("value") > 0, F.col("value"))
    return snapshots.withColumn("value", value).select(
        "*", F.last("value", ignorenulls=True).over(in_time.rowsBetween(Window.unboundedPreceding, -1)).alias("old_value"),
        F.lead("parsed_at").over(in_time).alias("next_at"),
    )


def alerts(placed: DataFrame, clock: Column, jump: float, silence: str) -> DataFrame:
    """What is certain at ``clock``, up to which all snapshots have landed."""
    moved = placed.where((F.col("parsed_at") <= clock) & (F.abs(F.col("value") - F.col("old_value")) >= F.lit(str(jump)).cast("decimal(10,4)") * F.col("old_value")))
    until = F.col("parsed_at") + F.expr(f"interval {silence}")
    silent = placed.where(~F.col("followed") & (until < clock) & (F.col("next_at").isNull() | (F.col("next_at") > until)))
    none = F.lit(None).cast("decimal(11,2)")
    return moved.select("profile_id", "session_id", F.lit("value").alias("kind"), F.col("parsed_at").alias("alerted_at"), "old_value", F.col("value").alias("new_value")).union(
        silent.select("profile_id", "session_id", F.lit("silent"), until, none, none)
    )


def still_needed(placed: DataFrame, clock: Column) -> DataFrame:
    """Snapshots that later ones will be held against."""
    undecided = F.col("next_at").isNull() | (F.col("next_at") > clock)
    follows = Window.partitionBy("profile_id").orderBy("parsed_at", "session_id").rowsBetween(1, Window.unboundedFollowing)
    last_value = F.col("value").isNotNull() & (F.count(F.when(F.col("parsed_at") <= clock, F.col("value"))).over(follows) == 0)
    kept = placed.select("profile_id", "session_id", "parsed_at", "value", (F.col("followed") | ~undecided).alias("followed"), last_value.alias("last_value"))
    return kept.where("last_value or not followed").drop("last_value")


def account_alerts_stream(
    spark: SparkSession, tables_dir: str, state_dir: str, jump: float = 0.5, silence: str = "28 days", late: str = "7 days", max_files: int | None = None
) -> DataFrame:
    """Follow every snapshot landed so far and return all alerts, those of earlier starts included."""
    state = State(spark, state_dir)
    key = ["profile_id", "session_id", "kind"]

    def clock(step: int) -> Column:
        return state.read("clock", CLOCK).where(F.col("step") <= step).agg(F.max("seen")).scalar()

    def take(batch: DataFrame, step: int) -> None:
        batch.persist()
        state.write("clock", batch.agg(F.max("parsed_at").alias("seen")), step)
        total = money_total(F.col("library_value"), F.col("inventory_value"))
        fresh = batch.select("profile_id", "session_id", "parsed_at", total.alias("value"), F.lit(False).alias("followed"))
        known = state.read("seen", SEEN).where(F.col("step") == step - 2).drop("step")
        placed = placed_snapshots(known.union(fresh).dropDuplicates(["profile_id", "session_id"]))
        horizon = clock(step) - F.expr(f"interval {late}")
        state.report("alerts", ALERTS, alerts(placed, horizon, jump, silence), key, step)
        state.write("seen", still_needed(placed, horizon), step)
        batch.unpersist()

    def close(step: int) -> None:
        placed = placed_snapshots(state.read("seen", SEEN).where(F.col("step") == step - 1).drop("step"))
        state.report("alerts", ALERTS, alerts(placed, clock(step), jump, silence), key, step)

    follow(read_stream(spark, tables_dir, "profile_snapshots", max_files), state, take, close)
    return state.read("alerts", ALERTS).drop("step")


def account_alerts(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Value jumps and silent accounts of the whole history, from its snapshots read as a stream."""
    return account_alerts_stream(spark, tables_dir, state_dir or scratch_location(spark, "alerts"))
