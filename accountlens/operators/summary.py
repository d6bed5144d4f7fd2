"""Run summaries and totals over the stored history.

Snapshots are aggregated to one row per run before they meet the sessions table, so
the join with the (small) run table carries one row per run. The country of a
snapshot is the account's current country (an equi-join on profile id).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accountlens.functions.dates import run_date
from accountlens.functions.numbers import mean_2dp, money_total
from accountlens.functions.strings import blank_to
from accountlens.operators.history import newest_runs
from accountlens.schemas import UNKNOWN_LABEL

SUMMARY_COLUMNS = [
    "session_id", "parse_time", "parse_date", "parse_time_display", "total_profiles", "successful_profiles",
    "failed_profiles", "status", "countries_count", "total_games", "avg_level", "total_library_value",
    "total_inventory_value", "grand_total_value",
]

# log2 of the HLL sketch's bucket count: 4096 buckets, about 1.6% relative error, and exact
# counting (list mode) while a run has only a few hundred distinct countries.
COUNTRY_SKETCH_LG_K = 12

_MEASURES = ["total_games", "avg_level", "total_library_value", "total_inventory_value", "grand_total_value"]


def run_measures(snapshots: DataFrame, profiles: DataFrame, approximate_countries: bool = False) -> DataFrame:
    """Per run: distinct current countries, games, exact mean level and value sums."""
    countries = profiles.select(F.col("id").alias("profile_id"), "country")
    rows = snapshots.join(countries, "profile_id", "left")
    # The sketch skips empty strings, so each country gets a first letter.
    country_count = (
        F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("_"), "country"), COUNTRY_SKETCH_LG_K))
        if approximate_countries
        else F.count_distinct("country")
    )
    return rows.groupBy("session_id").agg(
        country_count.alias("countries_count"),
        F.sum("games_count").alias("total_games"),
        F.sum("steam_level").alias("_level_sum"),
        F.count("steam_level").alias("_level_rows"),
        F.sum("library_value").alias("total_library_value"),
        F.sum("inventory_value").alias("total_inventory_value"),
        F.sum(money_total(F.col("library_value"), F.col("inventory_value"))).alias("grand_total_value"),
    ).withColumn("avg_level", mean_2dp(F.col("_level_sum"), F.col("_level_rows"))).drop("_level_sum", "_level_rows")


def newest_summaries(sessions: DataFrame, snapshots: DataFrame, profiles: DataFrame, k: int) -> DataFrame:
    """The newest k run summaries with their rank. Only those runs' snapshots are read and aggregated."""
    order = [F.col("parse_time").desc_nulls_first(), F.col("id").desc_nulls_last()]
    newest = sessions.orderBy(*order).limit(k)
    kept = snapshots.join(newest.select(F.col("id").alias("session_id")), "session_id", "left_semi")
    return newest_runs(session_summary(newest, kept, profiles), k)


def session_summary(
    sessions: DataFrame,
    snapshots: DataFrame,
    profiles: DataFrame,
    empty_as_zero: bool = True,
    approximate_countries: bool = False,
) -> DataFrame:
    """One row per stored run with its counters and snapshot measures.

    ``empty_as_zero`` gives 0 for a measure without input (the application's view);
    otherwise sums and mean stay NULL (the declared view). The country count is 0 either way.
    """
    measures = run_measures(snapshots, profiles, approximate_countries)
    s = sessions.select(
        F.col("id").alias("session_id"), "parse_time", run_date(F.col("parse_time")).alias("parse_date"),
        "parse_time_display", "total_profiles", "successful_profiles", "failed_profiles", "status",
    )
    joined = s.join(measures, "session_id", "left")
    zero = {
        "total_games": F.lit(0).cast("bigint"),
        "avg_level": F.lit(0).cast("decimal(10,2)"),
        "total_library_value": F.lit(0).cast("decimal(20,2)"),
        "total_inventory_value": F.lit(0).cast("decimal(20,2)"),
        "grand_total_value": F.lit(0).cast("decimal(21,2)"),
    }
    cols = []
    for name in SUMMARY_COLUMNS:
        if name == "countries_count":
            cols.append(F.coalesce(F.col(name), F.lit(0).cast("bigint")).alias(name))
        elif name in _MEASURES and empty_as_zero:
            cols.append(F.coalesce(F.col(name), zero[name]).alias(name))
        else:
            cols.append(F.col(name))
    return joined.select(*cols)


def global_stats(sessions: DataFrame, snapshots: DataFrame, profiles: DataFrame) -> DataFrame:
    """One row of totals over the whole history (every snapshot of every run).

    Each side is a one-row aggregate; scalar subqueries combine them without a join.
    """
    snap = snapshots.agg(
        F.count(F.lit(1)).alias("total_snapshots"),
        F.sum("games_count").alias("total_games"),
        F.sum(money_total(F.col("library_value"), F.col("inventory_value"))).alias("total_value"),
    )
    runs = sessions.agg(F.count(F.lit(1)).alias("total_sessions"), F.max("parse_time").alias("last_parse"))
    return profiles.agg(F.count(F.lit(1)).alias("total_profiles")).select(
        "total_profiles",
        runs.select("total_sessions").scalar().alias("total_sessions"),
        snap.select("total_snapshots").scalar().alias("total_snapshots"),
        runs.select("last_parse").scalar().alias("last_parse"),
        snap.select("total_games").scalar().alias("total_games"),
        snap.select("total_value").scalar().alias("total_value"),
    )


def country_label(country):
    """Current country for display: NULL and '' become the unknown label."""
    return blank_to(country, UNKNOWN_LABEL)


def country_distribution(session_rows: DataFrame) -> DataFrame:
    """Accounts per (run, display country) over ``session_profiles`` rows."""
    return (
        session_rows.groupBy("session_id", country_label(F.col("country")).alias("country"))
        .agg(F.count(F.lit(1)).alias("accounts"))
    )
