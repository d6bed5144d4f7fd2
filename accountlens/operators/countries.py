"""The country that an account had at the time of a run, where profiles keep only the current one."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from accountlens.operators.summary import country_label
from accountlens.schemas import PLACEHOLDER_COUNTRY


def country_observations(lookups: DataFrame, profiles: DataFrame) -> DataFrame:
    """When which country was seen: (steam_id, session_id, country), at most one row per account and run.

    ``lookups`` holds the real player summaries (steam_id, session_id, country). A stored profile tells
    its country in the run that last wrote it (NULL: before all runs), unless a failed lookup left it
    there. A lookup of the same run counts before the profile.
    """
    stored = profiles.where(~F.col("country").eqNullSafe(F.lit(PLACEHOLDER_COUNTRY)))
    seen = lookups.select("steam_id", "session_id", "country", F.lit(1).alias("live")).union(
        stored.select("steam_id", "last_session_id", "country", F.lit(0))
    )
    return seen.groupBy("steam_id", "session_id").agg(F.max(F.struct("live", "country")).alias("seen")).select(
        "steam_id", "session_id", "seen.country"
    )


def countries_at_run(present: DataFrame, observations: DataFrame) -> DataFrame:
    """Accounts of each run (``present``: session_id, steam_id) by the country they had then.

    An account takes its latest observation up to the run, or else its earliest later one (``assumed``
    counts these and accounts without any). Both are found in one pass over the account's runs and
    observations in order, so no run is joined with all observations before it.
    """
    seen = observations.select("steam_id", "session_id", F.struct("country").alias("seen"), F.lit(0).alias("row"))
    rows = seen.union(present.select("steam_id", "session_id", F.lit(None), F.lit(1)))
    # Observations come before the run's own row.
    in_order = Window.partitionBy("steam_id").orderBy(F.col("session_id").asc_nulls_first(), "row")
    before = F.last("seen", ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    after = F.first("seen", ignorenulls=True).over(in_order.rowsBetween(1, Window.unboundedFollowing))
    placed = rows.select("session_id", "row", before.alias("before"), after.alias("after")).where("row = 1")
    country = country_label(F.coalesce("before", "after")["country"])
    return placed.groupBy("session_id", country.alias("country")).agg(
        F.count(F.lit(1)).alias("accounts"), F.count_if(F.col("before").isNull()).alias("assumed")
    )
