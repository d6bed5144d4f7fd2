"""Which accounts runs have in common: retention since an account's first run, and sketches for any two periods."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: log2 of the entries of an account sketch: 32,768, for about 0.6% error. Smaller sets are counted exactly.
SKETCH_LG_K = 15


def account_retention(sessions: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Of the accounts that first appeared in a run, how many are present in it and in each later run.

    Runs are numbered in time by a window over the run table. An account's snapshots, one per run, are
    grouped once to find its first run; everything after that is one row per pair of runs.
    """
    in_time = Window.orderBy("parse_time", "id")
    runs = sessions.select(F.col("id").alias("session_id"), F.row_number().over(in_time).alias("run_no"))
    present = snapshots.select("session_id", "profile_id").distinct().join(runs, "session_id")
    first = F.min("run_no").over(Window.partitionBy("profile_id"))
    counts = present.select("run_no", first.alias("first_no")).groupBy("first_no", "run_no").agg(F.count(F.lit(1)).alias("present"))

    joined = counts.where("first_no = run_no").select("first_no", F.col("present").alias("joined"))
    last = runs.agg(F.max("run_no")).scalar()
    grid = joined.select("first_no", "joined", F.explode(F.sequence("first_no", last)).alias("run_no"))
    named = grid.join(runs, "run_no").join(runs.select(F.col("run_no").alias("first_no"), F.col("session_id").alias("first_session_id")), "first_no")
    found = named.join(counts, ["first_no", "run_no"], "left").withColumn("present", F.coalesce("present", F.lit(0).cast("bigint")))
    return found.select(
        "first_session_id", "session_id", (F.col("run_no") - F.col("first_no")).alias("runs_since"), "joined", "present",
        (F.col("present") / F.col("joined")).alias("retained"),
    )


def account_sketches(snapshots: DataFrame) -> DataFrame:
    """A sketch of the accounts of each run, of bounded size. Repeated accounts change nothing."""
    return snapshots.groupBy("session_id").agg(F.theta_sketch_agg("profile_id", SKETCH_LG_K).alias("accounts"))


def period_sketches(periods: DataFrame, sketches: DataFrame) -> DataFrame:
    """The accounts of each period, a set of runs: ``periods`` has a row (period, session_id) for each of them."""
    return periods.join(sketches, "session_id", "left").groupBy("period").agg(F.theta_union_agg("accounts", SKETCH_LG_K).alias("accounts"))


def shared_accounts(first: DataFrame, second: DataFrame, pairs: Column) -> DataFrame:
    """What the accounts of two periods have in common, for each of the ``pairs`` of ``first`` and ``second``.

    Both are ``period_sketches`` output, with columns prefixed ``first_`` and ``second_``. Only sketches are read.
    """
    size = F.theta_sketch_estimate
    a, b = F.col("first_accounts"), F.col("second_accounts")
    return first.join(second, pairs).select(
        "first_period", "second_period", size(a).alias("first_accounts"), size(b).alias("second_accounts"),
        size(F.theta_intersection(a, b)).alias("shared"), size(F.theta_union(a, b, SKETCH_LG_K)).alias("either"),
        size(F.theta_difference(a, b)).alias("only_first"),
    )
