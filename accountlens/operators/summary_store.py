"""Saved run summaries that a refresh keeps right by writing only what changed.

The store is a log: each refresh appends the summaries that differ from the saved ones, and a note for
each run that is gone. A run's newest entry counts. Saved rows are never rewritten, so a reader always
sees whole refreshes, and the log grows by changes and not by runs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accountlens.operators.summary import SUMMARY_COLUMNS

ADDED, CHANGED, REMOVED = "added", "changed", "removed"


def saved_summaries(log: DataFrame) -> DataFrame:
    """The newest entry of each run, without removed runs."""
    newest = log.groupBy("session_id").agg(F.max_by(F.struct("change", *SUMMARY_COLUMNS[1:]), "refresh").alias("x"))
    return newest.where(F.col("x.change") != REMOVED).select("session_id", *(F.col(f"x.{c}").alias(c) for c in SUMMARY_COLUMNS[1:]))


def summary_changes(saved: DataFrame, current: DataFrame) -> DataFrame:
    """The summaries to save: runs added, changed in any column, or removed (with the other columns NULL)."""
    before, after = (x.select("session_id", F.struct(*SUMMARY_COLUMNS[1:]).alias(name)) for x, name in ((saved, "before"), (current, "after")))
    same = reduce(lambda a, b: a & b, (F.col(f"before.{c}").eqNullSafe(F.col(f"after.{c}")) for c in SUMMARY_COLUMNS[1:]))
    change = F.when(F.col("before").isNull(), F.lit(ADDED)).when(F.col("after").isNull(), F.lit(REMOVED)).when(~same, F.lit(CHANGED))
    found = before.join(after, "session_id", "full_outer").withColumn("change", change)
    return found.where("change is not null").select("session_id", "change", *(F.col(f"after.{c}").alias(c) for c in SUMMARY_COLUMNS[1:]))
